"""DuckDB SQL equivalents of the ``desk`` jobs, excluding the run-dependent download links."""

from ledgerleaf.functions import rules_sql as rule
from ledgerleaf.plans.intake_sql import REQUESTS_FROM_FORMS, FORMS_WITH_JOB_IDS
from ledgerleaf.plans.routing_sql import routing_sql

SEQUENCED_REQUESTS = f"""
SELECT row_number() OVER (ORDER BY submitted_at, form_id) AS job_id, nip, acctno, start_date,
       end_date, job_status, req_date, NULL::VARCHAR AS link_download, doc_type, form_id,
       1 + (req_date >= 20240101)::INT + (req_date >= 20240301)::INT AS run_no
FROM {FORMS_WITH_JOB_IDS} JOIN (SELECT DISTINCT form_id, submitted_at FROM request_forms) USING (form_id)
WHERE accepted
"""


def _lookup_results_sql(round_no: int) -> str:
    """Build the query for one cycle's lookup results, after applying its own and earlier forms."""
    return f"""(
WITH posted AS (
    SELECT *, 1 + (req_date >= 20240201)::INT AS cycle_no FROM ({REQUESTS_FROM_FORMS})
    WHERE cycle_no <= {round_no}
), standing AS (
    SELECT *, 1 AS cycle_no FROM requests ANTI JOIN posted USING (job_id, nip)
    UNION ALL BY NAME FROM posted
), served AS (
    {routing_sql("(FROM standing WHERE job_status = 'SUBMITTED')")}
), shown AS (
    SELECT job_id, nip, acctno, start_date || ' - ' || end_date AS period_text,
           coalesce(outcome, job_status) AS job_status, standing.doc_type,
           if(outcome IS NULL, NULL, cycle_no) AS served_round, line_count, report_name
    FROM standing LEFT JOIN served USING (job_id, nip)
), lookups AS (
    SELECT DISTINCT lookup_id, job_id AS typed, {rule.parse_integer("job_id")} AS wanted
    FROM track_lookups WHERE 1 + (looked_at >= DATE '2024-02-01')::INT = {round_no}
)
SELECT lookup_id, {round_no} AS round_no,
       CASE WHEN coalesce(typed, '') = '' THEN 'NO_INPUT' WHEN wanted IS NULL THEN 'ERROR'
            WHEN job_id IS NULL THEN 'NOT_FOUND' ELSE 'FOUND' END AS lookup_result, shown.*
FROM lookups LEFT JOIN shown ON job_id = wanted
)"""


INCREMENTAL_LOOKUP_RESULTS = (
    f"{_lookup_results_sql(1)} UNION ALL {_lookup_results_sql(2)}"
)

SERVED_FORMS = f"""
WITH submitted AS ({REQUESTS_FROM_FORMS})
SELECT job_id, nip, form_id, acctno, outcome AS job_status, line_count, report_name
FROM submitted JOIN ({routing_sql("submitted")}) USING (job_id, nip)
"""
