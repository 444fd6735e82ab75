"""DuckDB reference queries for each streaming job's output after all input is processed."""

from ledgerleaf.functions import rules_sql as rule
from ledgerleaf.plans.intake_sql import REQUESTS_FROM_FORMS
from ledgerleaf.plans.ledger_sql import LEDGER_UPSERT, LEDGER_WITH_LAST_WRITE
from ledgerleaf.plans.statements_sql import statement_lines_sql
from ledgerleaf.plans.tracking_sql import DISPLAY_STATUS_AND_DOWNLOAD

LIVE_LEDGER = LEDGER_WITH_LAST_WRITE

LIVE_REQUESTS = REQUESTS_FROM_FORMS

PUBLISHED_LINES = f"""
SELECT job_id, nip, {rule.REPORT_NAME} AS report_name,
       if({rule.DOC_TYPE} = 'PDF', {rule.PAGE_NO}, NULL) AS page_no, line_no, {rule.DISPLAY_NAMES}
FROM {statement_lines_sql("requests")}
WHERE job_status = 'SUBMITTED' AND {rule.DOC_TYPE} IN ('PDF', 'CSV')
"""

ACCOUNT_DAY_TOTALS = f"""
SELECT tracct, trdate, count(*) AS posting_count,
       {rule.sum_money("amt", "glsign = 'Db'")} AS debit_total,
       {rule.sum_money("amt", "glsign = 'Cr'")} AS credit_total
FROM ({LEDGER_UPSERT}) GROUP BY tracct, trdate
"""

STALE_ALERTS = f"""
SELECT DISTINCT job_id, nip, upsert_id, {rule.LEDGER_KEY},
       {rule.epoch_millis("written_at")} - job_id AS delay_ms
FROM {rule.with_period()} JOIN ledger_upserts ON {rule.REQUEST_JOIN_CONDITION}
WHERE job_status = 'COMPLETED' AND {rule.HAS_LEDGER_KEY} AND delay_ms > 0
"""

TRACKING_STATUS = f"""
SELECT job_id, nip, {DISPLAY_STATUS_AND_DOWNLOAD},
       count(DISTINCT update_id)
           FILTER (list_contains(set_columns, 'job_status') AND u.job_status = 'RUNNING')
           AS attempts,
       max(updated_at) AS last_updated_at
FROM request_updates u GROUP BY job_id, nip
"""

OVERDUE_REQUESTS = f"""
SELECT job_id, nip, acctno, completed_at
FROM requests LEFT JOIN {rule.COMPLETIONS} USING (job_id, nip)
WHERE completed_at IS NULL OR {rule.epoch_millis("completed_at")} - job_id > 900000
"""

REQUESTER_BURSTS = f"""
WITH forms AS (
    SELECT form_id, {rule.parse_integer("nip")} AS nip, {rule.parse_integer("acctno")} AS acctno,
           time_bucket(INTERVAL 5 MINUTE, submitted_at)
           - unnest([INTERVAL 0 MINUTE, INTERVAL 5 MINUTE]) AS window_start
    FROM request_forms
)
SELECT nip, window_start, count(DISTINCT acctno) AS account_count,
       count(DISTINCT form_id) AS form_count
FROM forms WHERE nip IS NOT NULL AND acctno IS NOT NULL
GROUP BY nip, window_start HAVING account_count >= 5
"""

TRACKING_SESSIONS = f"""
WITH visits AS (
    SELECT *, looked_at > lag(looked_at) OVER (PARTITION BY job_id ORDER BY looked_at)
                          + INTERVAL 10 MINUTE AS after_pause
    FROM (
        SELECT DISTINCT lookup_id, looked_at, {rule.parse_integer("job_id")} AS job_id FROM track_lookups
    )
    WHERE job_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY job_id ORDER BY looked_at) AS pauses
    FROM visits
)
SELECT job_id, min(looked_at) AS session_start, max(looked_at) AS session_end,
       count(*) AS lookup_count
FROM numbered GROUP BY job_id, pauses
"""
