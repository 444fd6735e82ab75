"""DuckDB SQL equivalents of the ``tracking`` jobs."""

from ledgerleaf.functions import rules_sql as rule


def latest_value_sql(column: str, default: str) -> str:
    """Build an aggregate over updates ``u``: the last value set for ``column``, or ``default``."""
    sets_column = f"list_contains(u.set_columns, '{column}')"
    latest_value = f"last(u.{column} ORDER BY u.update_id) FILTER ({sets_column})"
    return f"if(count(*) FILTER ({sets_column}) > 0, {latest_value}, {default})"


_DISPLAY_STATUS = latest_value_sql("job_status", "'SUBMITTED'")
DISPLAY_STATUS_AND_DOWNLOAD = f"""
    {_DISPLAY_STATUS} AS job_status,
    {rule.format_download_link(_DISPLAY_STATUS, latest_value_sql("link_download", "NULL"))} AS download"""

_PAGE_COLUMNS = f"""
    acctno, start_date || ' - ' || end_date AS period_text, job_status, doc_type,
    {rule.format_download_link()} AS download"""

REQUEST_STATUS_UPSERT = f"""
SELECT job_id, nip, acctno, start_date, end_date,
       {latest_value_sql("job_status", "any_value(r.job_status)")} AS job_status, req_date,
       {latest_value_sql("link_download", "any_value(r.link_download)")} AS link_download, doc_type
FROM requests r FULL JOIN request_updates u USING (job_id, nip)
GROUP BY job_id, nip, acctno, start_date, end_date, req_date, doc_type
"""

TRACKING_VIEW = f"SELECT job_id, nip, {_PAGE_COLUMNS} FROM requests"

TRACK_REQUESTS = f"""
WITH lookups AS (
    SELECT DISTINCT lookup_id, job_id AS typed, {rule.parse_integer("job_id")} AS wanted
    FROM track_lookups
)
SELECT lookup_id,
       CASE WHEN coalesce(typed, '') = '' THEN 'NO_INPUT' WHEN wanted IS NULL THEN 'ERROR'
            WHEN job_id IS NULL THEN 'NOT_FOUND' ELSE 'FOUND' END AS lookup_result, shown.*
FROM lookups LEFT JOIN ({TRACKING_VIEW}) shown ON job_id = wanted
"""

REQUESTER_TRACKING_BOARD = f"""
SELECT job_id, nip, (row_number() OVER (PARTITION BY nip ORDER BY job_id DESC))::INT AS recency,
       {_PAGE_COLUMNS}, count(*) OVER (PARTITION BY nip) AS request_count
FROM requests QUALIFY recency <= 20
"""

STATUS_AT_LOOKUP = f"""
SELECT lookup_id, r.job_id, r.nip, {DISPLAY_STATUS_AND_DOWNLOAD}
FROM track_lookups l JOIN requests r ON r.job_id = {rule.parse_integer("l.job_id")}
LEFT JOIN request_updates u ON u.job_id = r.job_id AND u.nip = r.nip AND updated_at <= looked_at
GROUP BY lookup_id, r.job_id, r.nip
"""

REQUEST_TURNAROUND = f"""
WITH grouped AS (
    SELECT req_date, {rule.DOC_TYPE} AS doc_type, count(*) AS request_count,
           count(completed_at) AS completed_count,
           list_sort(list(greatest({rule.epoch_millis("completed_at")} - job_id, 0))
                     FILTER (completed_at IS NOT NULL)) AS waits
    FROM requests LEFT JOIN {rule.COMPLETIONS} USING (job_id, nip) GROUP BY 1, 2
)
SELECT * EXCLUDE (waits), waits[ceil(completed_count * 0.5)::BIGINT] AS p50_ms,
       waits[ceil(completed_count * 0.95)::BIGINT] AS p95_ms, waits[-1] AS max_ms
FROM grouped
"""

REQUEST_BACKLOG_HOURLY = f"""
SELECT hour_at, count(job_id) AS open_requests, min(job_id) AS oldest_job_id
FROM generate_series(TIMESTAMP '2023-12-01', TIMESTAMP '2024-04-01', INTERVAL 1 HOUR) hours(hour_at)
LEFT JOIN (FROM requests LEFT JOIN {rule.COMPLETIONS} USING (job_id, nip))
  ON job_id <= epoch_ms(hour_at) AND coalesce(completed_at, TIMESTAMP 'infinity') > hour_at
GROUP BY hour_at
"""
