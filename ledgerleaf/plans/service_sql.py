"""DuckDB SQL equivalents of the ``service`` jobs, excluding the run-specific download links."""

from ledgerleaf.plans.intake_sql import REQUESTS_FROM_FORMS, FORMS_WITH_JOB_IDS
from ledgerleaf.plans.routing_sql import routing_sql

_PENDING_REQUESTS = "(FROM requests WHERE job_status = 'SUBMITTED')"

FULFILLED_REQUESTS = f"""
SELECT job_id, nip, outcome IS NOT NULL AS served, coalesce(outcome, job_status) AS job_status,
       line_count, report_name
FROM requests LEFT JOIN ({routing_sql(_PENDING_REQUESTS)}) USING (job_id, nip)
"""

FORM_OUTCOMES = f"""
WITH submitted AS ({REQUESTS_FROM_FORMS}), served AS (
    SELECT form_id, outcome, line_count, report_name
    FROM submitted JOIN ({routing_sql("submitted")}) USING (job_id, nip)
)
SELECT form_id, if(accepted, job_id, NULL) AS job_id, if(accepted, nip, NULL) AS nip,
       coalesce(outcome, if(accepted, 'SUPERSEDED', 'REJECTED')) AS outcome, line_count, report_name
FROM {FORMS_WITH_JOB_IDS} LEFT JOIN served USING (form_id)
"""
