"""DuckDB SQL equivalents of the ``monitoring`` jobs."""

from ledgerleaf.functions import rules_sql as rule

_DATED_POSTINGS = f"(SELECT *, {rule.parse_ordinal_date('trdate')} AS txn_day FROM ledger WHERE txn_day IS NOT NULL)"

DORMANT_ACCOUNT_REACTIVATIONS = f"""
WITH gaps AS (
    SELECT tracct, txn_day AS resumed_on,
           lag(txn_day) OVER (PARTITION BY tracct ORDER BY txn_day) AS paused_after,
           (resumed_on - paused_after)::INT AS gap_days, count(*) AS posting_count
    FROM {_DATED_POSTINGS} GROUP BY tracct, txn_day
)
SELECT gaps.*, count(asked_on) AS requests_in_gap
FROM gaps LEFT JOIN (SELECT acctno, {rule.parse_ymd_date("req_date")} AS asked_on FROM requests)
  ON acctno = tracct AND asked_on > paused_after AND asked_on < resumed_on
WHERE gap_days >= 45 GROUP BY ALL
"""

DAILY_TURNOVER_OVER_PROFILE = f"""
SELECT cifno, txn_day, sum(abs(amt)) AS turnover,
       try_cast(trx_normal_harian AS BIGINT) AS daily_limit,
       count(*) AS posting_count, count(DISTINCT tracct) AS account_count
FROM {_DATED_POSTINGS} JOIN accounts ON acctno = tracct JOIN demography USING (cifno)
WHERE amt IS NOT NULL AND regexp_full_match(trx_normal_harian, '[0-9]{{1,18}}')
GROUP BY cifno, txn_day, daily_limit HAVING turnover > daily_limit AND daily_limit > 0
"""

RECURRING_PAYMENTS = f"""
WITH payments AS (
    SELECT tracct, trim(eftacc, ' ') AS payee, amt, strftime(txn_day, '%Y-%m') AS txn_month,
           year(txn_day) * 12 + month(txn_day)
           - dense_rank() OVER (PARTITION BY tracct, payee, amt ORDER BY txn_month) AS run
    FROM {_DATED_POSTINGS} WHERE glsign = 'Db' AND amt > 0 AND trim(eftacc, ' ') <> ''
)
SELECT tracct, payee, amt, min(txn_month) AS first_month, max(txn_month) AS last_month,
       count(DISTINCT txn_month)::INT AS month_count, count(*) AS payment_count
FROM payments GROUP BY tracct, payee, amt, run HAVING month_count >= 3
"""

PEAK_DEBIT_OUTFLOW = f"""
WITH spans AS (
    SELECT tracct, moment AS peak_end, sum(amt) OVER span AS peak_total,
           count(*) OVER span AS debit_count
    FROM (SELECT *, {rule.POSTING_TIMESTAMP} AS moment FROM ledger)
    WHERE glsign = 'Db' AND amt > 0 AND moment IS NOT NULL
    WINDOW span AS (PARTITION BY tracct ORDER BY moment RANGE INTERVAL 86399 SECOND PRECEDING)
)
FROM spans QUALIFY row_number() OVER (PARTITION BY tracct ORDER BY peak_total DESC, peak_end) = 1
"""
