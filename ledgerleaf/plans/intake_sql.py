"""DuckDB SQL equivalents of the ``intake`` jobs."""

from ledgerleaf.functions import rules_sql as rule


def _field_error_sql(name: str, data_type: str, is_date: bool = False) -> str:
    text = rule.trim_whitespace(f"{name}::VARCHAR")
    value = rule.parse_integer(f"{name}::VARCHAR", data_type)
    is_invalid_date = f"{rule.parse_ymd_date(value)} IS NULL" if is_date else "false"
    return f"""
        CASE WHEN coalesce({text}, '') = '' THEN '{name}:missing'
             WHEN NOT regexp_full_match({text}, '[+-]?[0-9]+') THEN '{name}:not_integer'
             WHEN {value} IS NULL THEN '{name}:out_of_range'
             WHEN {is_invalid_date} THEN '{name}:not_date' END"""


def _validation_sql(table: str, key: str) -> str:
    return f"""
WITH checked AS (
    SELECT DISTINCT {key}, list_filter([
        {_field_error_sql("nip", "BIGINT")}, {_field_error_sql("acctno", "BIGINT")},
        {_field_error_sql("start_date", "INT", is_date=True)}, {_field_error_sql("end_date", "INT", is_date=True)},
        if(length(upper(doc_type)) > 3, 'doc_type:too_long', NULL)
    ], lambda entry: entry IS NOT NULL) AS errors
    FROM {table}
)
SELECT {key}, len(errors) = 0 AS is_valid, errors FROM checked
"""


VALIDATE_REQUEST_FORMS = _validation_sql("request_forms", "form_id")

VALIDATE_STORED_REQUESTS = _validation_sql("requests", "job_id, nip")

FORMS_WITH_JOB_IDS = f"""(
    SELECT *, length(doc_type) <= 3 AND nip IS NOT NULL AND acctno IS NOT NULL
              AND start_date IS NOT NULL AND end_date IS NOT NULL AS accepted
    FROM (
        SELECT DISTINCT form_id, nip AS typed_nip, {rule.epoch_millis("submitted_at")} AS job_id,
               {rule.parse_integer("nip")} AS nip, {rule.parse_integer("acctno")} AS acctno,
               {rule.parse_integer("start_date", "INT")} AS start_date,
               {rule.parse_integer("end_date", "INT")} AS end_date, 'SUBMITTED' AS job_status,
               strftime(submitted_at, '%Y%m%d')::INT AS req_date, {rule.DOC_TYPE} AS doc_type
        FROM request_forms
    )
)"""

REQUESTS_FROM_FORMS = f"""
SELECT job_id, nip, acctno, start_date, end_date, job_status, req_date, doc_type, form_id,
       count(*) OVER request AS form_count
FROM {FORMS_WITH_JOB_IDS} WHERE accepted
WINDOW request AS (PARTITION BY job_id, nip)
QUALIFY form_id = max(form_id) OVER request
"""

REQUEST_RECEIPTS = f"""
SELECT form_id, accepted, if(accepted, job_id, NULL) AS job_id,
       if(accepted, 'NIP ' || typed_nip || ' successfully requested document (' || doc_type
                    || '). Your job ID is ' || job_id || '.', NULL) AS receipt,
       if(accepted, NULL, 'Error: ' || array_to_string(
           list_filter(errors, lambda entry: NOT ends_with(entry, ':not_date')), ', '))
           AS error_text
FROM {FORMS_WITH_JOB_IDS} JOIN ({VALIDATE_REQUEST_FORMS}) USING (form_id)
"""

SUBMIT_REQUESTS = f"""
WITH submitted AS ({REQUESTS_FROM_FORMS})
FROM requests ANTI JOIN submitted USING (job_id, nip)
UNION ALL BY NAME
SELECT s.* EXCLUDE (form_id, form_count), link_download
FROM submitted s LEFT JOIN requests USING (job_id, nip)
"""

ASSIGN_REQUEST_SEQUENCE = """
SELECT form_id, CASE WHEN place <= 8 THEN 9223372036854775799 + place ELSE place - 8 END
           AS sequence_id
FROM (
    SELECT form_id, row_number() OVER (ORDER BY submitted_at, form_id) AS place
    FROM (SELECT DISTINCT form_id, submitted_at FROM request_forms)
)
"""
