"""DuckDB reference queries for the ``audit`` jobs."""

from ledgerleaf.functions import rules_sql as rule

_DISCLOSED_POSTINGS = f"(FROM {rule.with_period()} JOIN ledger ON {rule.REQUEST_JOIN_CONDITION} WHERE job_status = 'COMPLETED')"

DISCLOSED_PERIODS = f"""
WITH shown AS (
    SELECT job_id, nip, acctno, {rule.parse_ymd_date("start_date")} AS first_day,
           {rule.parse_ymd_date("end_date")} AS last_day
    FROM requests WHERE job_status = 'COMPLETED' AND first_day <= last_day
), openers AS (
    SELECT DISTINCT acctno, first_day AS opened_on FROM shown s
    WHERE NOT EXISTS (FROM shown o WHERE o.acctno = s.acctno AND o.first_day < s.first_day
                                     AND o.last_day + 1 >= s.first_day)
)
SELECT s.acctno, strftime(opened_on, '%Y%m%d')::INT AS span_start,
       strftime(max(last_day), '%Y%m%d')::INT AS span_end,
       (max(last_day) - opened_on + 1)::INT AS span_days,
       count(*) AS request_count, count(DISTINCT nip) AS requester_count
FROM shown s ASOF JOIN openers o ON s.acctno = o.acctno AND first_day >= opened_on
GROUP BY s.acctno, opened_on
"""

STAFF_ACCESS_AUDIT = f"""
WITH asked AS (
    SELECT nip, req_date // 100 AS req_month, count(*) AS request_count,
           count(DISTINCT acctno) AS account_count, count(DISTINCT d.cifno) AS customer_count,
           count(*) FILTER (pep = 'Y') AS pep_requests
    FROM requests LEFT JOIN accounts a USING (acctno) LEFT JOIN demography d ON d.cifno = a.cifno
    GROUP BY 1, 2
), shown AS (
    SELECT nip, req_date // 100 AS req_month, count(*) AS line_count,
           count(DISTINCT ({rule.LEDGER_KEY})) AS posting_count
    FROM {_DISCLOSED_POSTINGS} GROUP BY 1, 2
)
SELECT a.*, coalesce(line_count, 0) AS lines_disclosed,
       coalesce(posting_count, 0) AS postings_disclosed
FROM asked a LEFT JOIN shown s ON s.nip = a.nip AND s.req_month IS NOT DISTINCT FROM a.req_month
"""

POSTING_DISCLOSURE_TRACE = f"""
SELECT {rule.LEDGER_KEY}, count(*) AS report_count, list_sort(list(DISTINCT nip)) AS requesters,
       min(job_id) AS first_job_id, first(nip ORDER BY job_id, nip) AS first_nip,
       max(job_id) AS last_job_id
FROM {_DISCLOSED_POSTINGS} GROUP BY ALL
"""
