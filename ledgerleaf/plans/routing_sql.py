"""DuckDB SQL equivalents of the ``routing`` jobs."""

from ledgerleaf.functions import rules_sql as rule


def routing_sql(requests: str) -> str:
    """Build a query for the outcome, line count and report name of each row in ``requests``."""
    return f"""
SELECT job_id, nip, {rule.DOC_TYPE} AS doc_type, line_count,
       CASE WHEN acctno IS NULL OR first_day IS NULL OR last_day IS NULL THEN 'INVALID_REQUEST'
            WHEN line_count = 0 THEN 'NO_DATA'
            WHEN {rule.DOC_TYPE} NOT IN ('PDF', 'CSV') THEN 'INVALID_TYPE'
            ELSE 'COMPLETED' END AS outcome,
       if(outcome = 'COMPLETED', {rule.REPORT_NAME}, NULL) AS report_name
FROM (
    SELECT r.*, count(tracct) AS line_count
    FROM {rule.with_period(requests)} r LEFT JOIN ledger ON {rule.REQUEST_JOIN_CONDITION} GROUP BY ALL
)
"""


ROUTE_REQUESTS = routing_sql("requests")

EMPTY_REQUESTS = f"""
WITH empty AS (
    SELECT *, CASE WHEN first_day > last_day THEN 'REVERSED_PERIOD'
                   WHEN acctno NOT IN (SELECT tracct FROM ledger) THEN 'NO_POSTINGS'
                   ELSE 'QUIET_PERIOD' END AS reason
    FROM {rule.with_period()} ANTI JOIN ledger ON {rule.REQUEST_JOIN_CONDITION}
    WHERE acctno IS NOT NULL AND first_day IS NOT NULL AND last_day IS NOT NULL
), dated AS (
    SELECT tracct, trdate FROM ledger WHERE {rule.parse_ordinal_date("trdate")} IS NOT NULL
)
SELECT job_id, nip, acctno, reason,
       max(trdate) FILTER (reason = 'QUIET_PERIOD' AND trdate < first_day) AS previous_trdate,
       min(trdate) FILTER (reason = 'QUIET_PERIOD' AND trdate > last_day) AS next_trdate
FROM empty LEFT JOIN dated ON tracct = acctno GROUP BY ALL
"""

REUSABLE_REQUESTS = f"""
WITH valid AS (FROM {rule.with_period()} WHERE first_day <= last_day)
SELECT r.job_id, r.nip, r.acctno, s.job_id AS source_job_id, s.nip AS source_nip,
       s.first_day = r.first_day AND s.last_day = r.last_day AS same_period
FROM valid r JOIN valid s
  ON s.acctno = r.acctno AND s.first_day <= r.first_day AND s.last_day >= r.last_day
WHERE (s.job_id, s.nip) < (r.job_id, r.nip)
QUALIFY row_number() OVER (PARTITION BY r.job_id, r.nip ORDER BY s.job_id, s.nip) = 1
"""
