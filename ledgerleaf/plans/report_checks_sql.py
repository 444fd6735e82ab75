"""DuckDB SQL equivalents of the ``report_checks`` jobs."""

from ledgerleaf.plans.publishing_sql import BATCH_CSV_EXPORT
from ledgerleaf.plans.routing_sql import routing_sql

_COMPLETED = routing_sql("(FROM requests WHERE job_status = 'COMPLETED')")

_EXPECTED_AND_RECORDS_CTES = f"""
due AS (
    SELECT job_id, nip, doc_type, line_count, report_name AS file_name
    FROM ({_COMPLETED}) WHERE outcome = 'COMPLETED'
), split AS (
    SELECT file_id, unnest(texts) AS text, generate_subscripts(texts, 1) AS place
    FROM (SELECT file_id, string_split(content, chr(10))[:-2] AS texts FROM report_files)
), marked AS (
    SELECT *, sum(length(text) - length(replace(text, '"', '')))
                  OVER (PARTITION BY file_id ORDER BY place) % 2 = 0 AS is_end
    FROM split
), numbered AS (
    SELECT *, sum(is_end::INT) OVER (PARTITION BY file_id ORDER BY place) - is_end::INT AS record_no
    FROM marked
), records AS (
    SELECT file_id, record_no,
           regexp_replace(string_agg(text, chr(10) ORDER BY place), '\\r$', '') AS record_text
    FROM numbered GROUP BY file_id, record_no HAVING bool_or(is_end)
)"""

REPORT_FOLDER_AUDIT = rf"""
WITH {_EXPECTED_AND_RECORDS_CTES}, counts AS (SELECT file_id, count(*) AS records FROM records GROUP BY ALL)
SELECT file_name, file_id,
       CASE WHEN file_id IS NULL THEN 'MISSING' WHEN job_id IS NULL THEN 'STRAY'
            WHEN doc_type = 'CSV' AND coalesce(records, 0) <= line_count THEN 'TRUNCATED'
            WHEN doc_type = 'PDF' AND NOT regexp_matches(coalesce(content, ''), '%%EOF[ \t-\r]*$')
            THEN 'TRUNCATED' END AS problem,
       job_id, nip, line_count AS expected_lines,
       if(file_id IS NULL, NULL, strlen(coalesce(content, ''))) AS byte_count
FROM report_files LEFT JOIN counts USING (file_id) FULL JOIN due USING (file_name)
WHERE problem IS NOT NULL
"""

PUBLISHED_LINE_DIFFERENCES = f"""
WITH {_EXPECTED_AND_RECORDS_CTES}, checked AS (
    SELECT file_id, file_name, job_id, nip
    FROM report_files JOIN due USING (file_name) WHERE doc_type = 'CSV'
)
SELECT file_id, job_id, nip, record_text[instr(record_text, ',') + 1:] AS line_text,
       count(*) FILTER (in_file) AS file_count, count(*) FILTER (NOT in_file) AS ledger_count
FROM (
    SELECT checked.*, record_no, record_text, true AS in_file
    FROM checked JOIN records USING (file_id)
    UNION ALL
    SELECT checked.*, record_no, record_text, false
    FROM checked JOIN ({BATCH_CSV_EXPORT}) ON report_name = file_name
)
WHERE record_no > 0 AND record_text <> ''
GROUP BY ALL HAVING file_count <> ledger_count
"""
