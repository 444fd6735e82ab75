"""DuckDB SQL equivalents of the ``inspection`` views."""

from ledgerleaf.functions import rules_sql as rule
from ledgerleaf.plans.customers_sql import STATEMENT_HEADERS, address_sql

_MATCHED = f"{rule.with_period()} JOIN ledger ON {rule.REQUEST_JOIN_CONDITION}"

DECLARED_LEDGER = "SELECT * FROM ledger"

ACCOUNT_LEDGER = "SELECT * FROM ledger WHERE tracct = 799000000000017"

PERIOD_LEDGER = "SELECT * FROM ledger WHERE trdate BETWEEN 2024001 AND 2024091"

CUSTOMER_RECORD = "SELECT * FROM demography WHERE cifno = 'HUB0000000'"

REQUEST_POSTINGS = f"SELECT job_id, nip, {rule.LEDGER_KEY} FROM {_MATCHED}"

REQUEST_LINE_COUNTS = (
    f"SELECT job_id, nip, count(*) AS line_count FROM {_MATCHED} GROUP BY ALL"
)

REQUEST_SERIAL_NUMBERS = """
SELECT job_id, nip, row_number() OVER (ORDER BY job_id, nip) AS sequence_id FROM requests
"""

POSTING_LINE_NUMBERS = f"""
SELECT {rule.LEDGER_KEY},
       row_number() OVER (PARTITION BY tracct ORDER BY {rule.POSTING_ORDER}) AS line_no,
       count(*) OVER (PARTITION BY tracct) AS line_count
FROM ledger
"""

FORMATTED_POSTINGS = f"SELECT {rule.POSTING_ORDER}, {rule.DISPLAY_COLUMNS} FROM ledger"

POSTING_SIDES = f"""
SELECT {rule.LEDGER_KEY}, if(glsign = 'Db', amt, 0) AS debit, if(glsign = 'Cr', amt, 0) AS kredit
FROM ledger
"""

STATEMENT_PAGE_INDEX = f"""
SELECT job_id, nip, {rule.PAGE_NO} AS page_no, min(line_no) AS first_line,
       max(line_no) AS last_line, min(trdate) AS first_trdate, max(trdate) AS last_trdate
FROM (SELECT *, {rule.LINE_NO} AS line_no FROM {_MATCHED}) GROUP BY ALL
"""

PDF_HEADERS = f"""
SELECT headers.* FROM ({STATEMENT_HEADERS}) headers JOIN requests USING (job_id, nip)
WHERE {rule.DOC_TYPE} = 'PDF'
"""

CUSTOMER_ADDRESSES = f"""
SELECT cifno, {address_sql("alamat_id")} AS id_address,
       {address_sql("alamat_domisili", 4)} AS home_address,
       {address_sql("alamat_kantor", 4)} AS work_address
FROM demography
"""

FORM_JOB_IDS_AND_DATES = f"""
SELECT DISTINCT form_id, {rule.epoch_millis("submitted_at")} AS job_id,
       strftime(submitted_at, '%Y%m%d')::INT AS req_date
FROM request_forms
"""

REPORT_NAMES = f"""
SELECT job_id, nip, {rule.REPORT_NAME} AS report_name
FROM requests WHERE {rule.DOC_TYPE} IN ('PDF', 'CSV')
"""

PDF_WATERMARKS_AND_FOOTERS = f"""
SELECT job_id, nip, nip::VARCHAR AS stamp, 'Generated: 2024-04-01 00:00:00' AS footer
FROM requests WHERE {rule.DOC_TYPE} = 'PDF'
"""


def _value_mapping_sql(table: str, source_expr: str, mapped_expr: str) -> str:
    return f"SELECT {source_expr}, {mapped_expr}, count(*) AS row_count FROM {table} GROUP BY 1, 2"


_FORMATTED_LEDGER = f"(SELECT *, {rule.DISPLAY_COLUMNS} FROM ledger)"

POSTING_DATE_MAP = _value_mapping_sql(_FORMATTED_LEDGER, "trdate", "txn_date")

POSTING_TIME_MAP = _value_mapping_sql(_FORMATTED_LEDGER, "trtime", "txn_time")

SIGN_MAP = _value_mapping_sql(_FORMATTED_LEDGER, "glsign", "txn_type")

AMOUNT_MAP = _value_mapping_sql(_FORMATTED_LEDGER, "amt", "amount_text")

DOC_TYPE_MAP = _value_mapping_sql(
    "requests", "doc_type", f"{rule.DOC_TYPE} AS normalized_type"
)

PERIOD_END_MAP = _value_mapping_sql(
    "(SELECT unnest([start_date, end_date]) AS period_end FROM requests)",
    "period_end",
    f"strftime({rule.parse_ymd_date('period_end')}, '%Y%j')::INT AS trdate",
)

WRITE_DATE_MAP = _value_mapping_sql(
    "ledger_upserts",
    "written_at::DATE AS written_on",
    "strftime(written_at, '%Y%j')::INT AS trdate",
)
