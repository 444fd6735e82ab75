"""DuckDB SQL equivalents of the ``controls`` jobs."""

from ledgerleaf.functions import rules_sql as rule

_FAILURE_CONDITIONS = {
    "bad_date": f"{rule.parse_ordinal_date('trdate')} IS NULL",
    "bad_time": f"{rule.parse_time('trtime')} IS NULL",
    "bad_value_date": f"{rule.parse_ordinal_date('treffd')} IS NULL",
    "bad_sign": "coalesce(glsign, '') NOT IN ('Db', 'Cr')",
    "null_amount": "amt IS NULL",
    "non_positive_amount": "amt <= 0",
    "blank_remark": f"coalesce({rule.trim_whitespace('trremk')}, '') = ''",
    "multiline_remark": r"regexp_matches(trremk, '[\r\n]')",
}

LEDGER_QUALITY_REPORT = "UNION ALL".join(f"""
SELECT '{name}' AS rule_name, count(*) FILTER ({condition}) AS failed_rows,
       count(DISTINCT tracct) FILTER ({condition}) AS failed_accounts, count(*) AS total_rows
FROM ledger
""" for name, condition in _FAILURE_CONDITIONS.items())

DEBIT_CREDIT_MISMATCHES = f"""
SELECT {rule.LEDGER_KEY}, glsign, amt, debit, kredit,
       if(glsign = 'Db', amt, 0) AS expected_debit, if(glsign = 'Cr', amt, 0) AS expected_kredit
FROM ledger WHERE debit IS DISTINCT FROM expected_debit OR kredit IS DISTINCT FROM expected_kredit
"""

BRANCH_JOURNAL_TOTALS = f"""
SELECT (grouping(txn_month) + grouping(trbr) + grouping(trancd))::INT AS total_level,
       txn_month, trbr, trancd, count(*) AS posting_count, count(DISTINCT tracct) AS account_count,
       {rule.sum_money("amt", "glsign = 'Db'")} AS debit_total,
       {rule.sum_money("amt", "glsign = 'Cr'")} AS credit_total,
       {rule.sum_money("amt", _FAILURE_CONDITIONS["bad_sign"])} AS other_total
FROM (SELECT *, strftime({rule.parse_ordinal_date("trdate")}, '%Y-%m') AS txn_month FROM ledger)
GROUP BY ROLLUP (txn_month, trbr, trancd)
"""

DUPLICATE_POSTINGS = f"""
SELECT {rule.LEDGER_KEY}, amt, lag(seq_numb) OVER alike AS previous_seq_numb,
       try_cast(date_diff('second', lag(moment) OVER alike, moment) AS INT) AS gap_seconds
FROM (SELECT *, {rule.POSTING_TIMESTAMP} AS moment FROM ledger)
WHERE moment IS NOT NULL AND amt IS NOT NULL
WINDOW alike AS (PARTITION BY tracct, amt, glsign, trremk ORDER BY {rule.POSTING_ORDER})
QUALIFY gap_seconds <= 60
"""

TRANSFER_LEG_RECONCILIATION = f"""
WITH transfers AS (
    SELECT seq, if(glsign = 'Db', tracct, other) AS payer,
           if(glsign = 'Db', other, tracct) AS payee,
           count(*) FILTER (glsign = 'Db') AS debit_legs,
           count(*) FILTER (glsign = 'Cr') AS credit_legs,
           {rule.sum_money("amt", "glsign = 'Db'")} AS debit_total,
           {rule.sum_money("amt", "glsign = 'Cr'")} AS credit_total
    FROM (SELECT *, {rule.INTERNAL_ACCOUNT} AS other FROM ledger)
    WHERE glsign IN ('Db', 'Cr') AND seq IS NOT NULL AND other IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN debit_legs = 0 THEN 'NO_DEBIT' WHEN credit_legs = 0 THEN 'NO_CREDIT'
               WHEN debit_legs + credit_legs > 2 THEN 'REPEATED'
               WHEN debit_total <> credit_total THEN 'AMOUNT' END AS problem
FROM transfers WHERE problem IS NOT NULL
"""

ACCOUNT_LINK_GAPS = """
WITH posted AS (SELECT tracct AS acctno, count(*) AS postings FROM ledger GROUP BY 1),
     asked AS (SELECT acctno, count(*) AS asks FROM requests WHERE acctno IS NOT NULL GROUP BY 1)
SELECT acctno, cifno,
       CASE WHEN a.acctno IS NULL THEN 'NOT_LISTED'
            WHEN coalesce(trim(cifno, ' '), '') = '' THEN 'BLANK_CIFNO'
            WHEN upper(trim(cifno, ' ')) IN (SELECT upper(trim(cifno, ' ')) FROM demography)
                THEN 'NEAR_MATCH'
            ELSE 'UNKNOWN_CUSTOMER' END AS reason,
       coalesce(postings, 0) AS posting_count, coalesce(asks, 0) AS request_count
FROM posted FULL JOIN asked USING (acctno) LEFT JOIN accounts a USING (acctno)
WHERE NOT EXISTS (FROM demography d WHERE d.cifno = a.cifno)
"""
