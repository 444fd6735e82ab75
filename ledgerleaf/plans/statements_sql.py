"""DuckDB SQL equivalents of the ``statements`` jobs."""

from ledgerleaf.functions import rules_sql as rule


def statement_lines_sql(requests: str, ledger: str = "ledger") -> str:
    """Build a subquery that returns each request's statement lines with the request's columns."""
    return f"""(
    SELECT r.*, {rule.LINE_NO} AS line_no, {rule.DISPLAY_COLUMNS}
    FROM {rule.with_period(requests)} r JOIN {ledger} ON {rule.REQUEST_JOIN_CONDITION}
)"""


BATCH_STATEMENTS = f"SELECT job_id, nip, line_no, {rule.DISPLAY_NAMES} FROM {statement_lines_sql('requests')}"

MINI_STATEMENTS = f"""
SELECT row_number() OVER (PARTITION BY tracct ORDER BY trdate DESC, trtime DESC, seq_numb DESC)
           AS line_no, {rule.DISPLAY_COLUMNS}
FROM ledger WHERE {rule.parse_ordinal_date("trdate")} IS NOT NULL
QUALIFY line_no <= 10
"""

MONTHLY_STATEMENT_RUN = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY tracct, txn_month ORDER BY {rule.POSTING_ORDER})
                  AS line_no
    FROM (SELECT *, strftime({rule.parse_ordinal_date("trdate")}, '%Y-%m') AS txn_month FROM ledger)
    WHERE txn_month IS NOT NULL
)
SELECT txn_month, {rule.PAGE_NO} AS page_no, line_no, {rule.DISPLAY_COLUMNS},
       coalesce(nama_lengkap, '-') AS full_name
FROM numbered LEFT JOIN accounts ON acctno = tracct LEFT JOIN demography USING (cifno)
"""

CUSTOMER_CONSOLIDATED_STATEMENTS = f"""
WITH owned AS (
    SELECT acctno, cifno, count(*) OVER (PARTITION BY cifno) AS account_count
    FROM accounts JOIN demography USING (cifno)
)
SELECT cifno,
       row_number() OVER (PARTITION BY cifno ORDER BY {rule.POSTING_ORDER}, tracct) AS line_no,
       {rule.DISPLAY_COLUMNS}, account_count
FROM ledger JOIN owned ON acctno = tracct
WHERE trdate BETWEEN 2024001 AND 2024091
"""

STATEMENTS_AS_OF_REQUEST = f"""
WITH versions AS (
    SELECT *, coalesce(upsert_id < max(upsert_id) OVER posting,
                       count(upsert_id) OVER posting > 0) AS superseded
    FROM (FROM ledger UNION ALL BY NAME SELECT DISTINCT * FROM ledger_upserts)
    WHERE {rule.HAS_LEDGER_KEY}
    WINDOW posting AS (PARTITION BY {rule.LEDGER_KEY})
), seen AS (
    SELECT * FROM {rule.with_period()} JOIN versions ON {rule.REQUEST_JOIN_CONDITION}
    WHERE upsert_id IS NULL OR {rule.epoch_millis("written_at")} <= job_id
    QUALIFY row_number() OVER (
        PARTITION BY job_id, nip, {rule.LEDGER_KEY} ORDER BY upsert_id DESC NULLS LAST) = 1
)
SELECT job_id, nip, {rule.LINE_NO} AS line_no, {rule.DISPLAY_COLUMNS}, upsert_id, superseded
FROM seen
"""
