"""DuckDB SQL equivalents of the ``publishing`` jobs."""

from ledgerleaf.functions import rules_sql as rule
from ledgerleaf.plans.customers_sql import STATEMENT_HEADERS
from ledgerleaf.plans.ledger_sql import LEDGER_UPSERT
from ledgerleaf.plans.statements_sql import statement_lines_sql

_CSV_REQUESTS = f"(FROM requests WHERE {rule.DOC_TYPE} = 'CSV')"
_PDF_REQUESTS = f"(FROM requests WHERE {rule.DOC_TYPE} = 'PDF')"
_COMPLETED_REQUESTS = f"(FROM requests WHERE job_status = 'COMPLETED' AND {rule.DOC_TYPE} IN ('PDF', 'CSV'))"

BATCH_CSV_EXPORT = rf"""
WITH lines AS (SELECT *, {rule.REPORT_NAME} AS report_name FROM {statement_lines_sql(_CSV_REQUESTS)})
SELECT DISTINCT report_name, 0::BIGINT AS record_no,
       'NO,NOMOR REKENING,TANGGAL TRANSAKSI,JAM TRANSAKSI,'
       || 'DESKRIPSI TRANSAKSI,JENIS TRANSAKSI,NOMINAL' AS record_text
FROM lines
UNION ALL
SELECT report_name, line_no, array_to_string([
    if(regexp_matches(x, '[,"\r\n]'), '"' || replace(x, '"', '""') || '"', coalesce(x, ''))
    FOR x IN [line_no::VARCHAR, account_no::VARCHAR, txn_date, txn_time,
              description, txn_type, amount_text]], ',')
FROM lines
"""

BATCH_STATEMENT_DOCUMENTS = f"""
WITH pages AS (
    SELECT job_id, nip, {rule.PAGE_NO} AS page_no,
           list(struct_pack(line_no, {rule.DISPLAY_NAMES}) ORDER BY line_no) AS page_lines
    FROM {statement_lines_sql(_PDF_REQUESTS)} GROUP BY ALL
)
SELECT job_id, nip, page_no, count(*) OVER (PARTITION BY job_id, nip) AS page_count,
       nip::VARCHAR AS stamp, if(page_no = 1, full_name, NULL) AS full_name,
       if(page_no = 1, address, NULL) AS address, if(page_no = 1, birth_date, NULL) AS birth_date,
       if(page_no = 1, occupation, NULL) AS occupation, page_lines,
       if(page_no = page_count, 'Generated: 2024-04-01 00:00:00', NULL) AS footer
FROM pages JOIN ({STATEMENT_HEADERS}) USING (job_id, nip)
"""

REPUBLISH_CORRECTED_REPORTS = f"""
WITH old_lines AS (
    SELECT job_id, nip, line_no, {rule.DISPLAY_NAMES} FROM {statement_lines_sql(_COMPLETED_REQUESTS)}
), new_lines AS (
    SELECT job_id, nip, line_no, {rule.DISPLAY_NAMES}
    FROM {statement_lines_sql(_COMPLETED_REQUESTS, f"({LEDGER_UPSERT})")}
)
SELECT job_id, nip, count(*) FILTER (kind = 'old') AS lines_before,
       count(*) FILTER (kind = 'new') AS lines_after,
       count(*) FILTER (kind = 'changed') AS changed_lines,
       CASE WHEN lines_before = 0 THEN 'CREATED' WHEN changed_lines = 0 THEN 'KEPT'
            ELSE 'REPLACED' END AS report_action
FROM (
    SELECT job_id, nip, 'old' AS kind FROM old_lines
    UNION ALL SELECT job_id, nip, 'new' FROM new_lines
    UNION ALL SELECT job_id, nip, 'changed' FROM (FROM new_lines EXCEPT FROM old_lines)
)
GROUP BY job_id, nip HAVING lines_after > 0
"""
