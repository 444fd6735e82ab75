"""DuckDB SQL equivalents of the ``upkeep`` jobs."""

from ledgerleaf.functions import rules_sql as rule

STALLED_REQUESTS = f"""
SELECT job_id, nip, r.job_status,
       count(DISTINCT update_id)
           FILTER (list_contains(set_columns, 'job_status') AND u.job_status = 'RUNNING')
           AS attempts,
       max(updated_at) AS last_updated_at, attempts < 3 AS requeued
FROM requests r ANTI JOIN {rule.COMPLETIONS} USING (job_id, nip)
LEFT JOIN request_updates u USING (job_id, nip)
WHERE r.job_status IN ('RUNNING', 'FAILED') AND job_id <= epoch_ms(TIMESTAMP '2024-03-31 23:00')
GROUP BY job_id, nip, r.job_status
HAVING count(*) FILTER (updated_at >= TIMESTAMP '2024-03-31 23:00:00.001') = 0
"""

DOWNLOAD_LINK_PROBLEMS = f"""
WITH flagged AS (
    SELECT *, coalesce(job_status = 'COMPLETED', false) AS is_complete,
           coalesce({rule.trim_whitespace("link_download")}, '') <> '' AS has_link,
           count(DISTINCT acctno) OVER (PARTITION BY link_download) > 1 AS shares_link,
           count(*) OVER (PARTITION BY job_id) > 1 AS shares_job_id
    FROM requests
), listed AS (
    SELECT job_id, nip, unnest([
               if(is_complete AND NOT has_link, 'MISSING_LINK', NULL),
               if(has_link AND NOT is_complete, 'LEFTOVER_LINK', NULL),
               if(has_link AND shares_link, 'SHARED_LINK', NULL),
               if(has_link AND is_complete AND shares_job_id, 'SHARED_JOB_ID', NULL)
           ]) AS problem, acctno, job_status, link_download
    FROM flagged
)
FROM listed WHERE problem IS NOT NULL
"""
