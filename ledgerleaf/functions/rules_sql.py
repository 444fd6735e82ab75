"""DuckDB SQL equivalents of this package's business rules, used by the ``*_sql`` modules.

They are implemented independently of the Spark expressions, using parsing and formatting instead
of arithmetic, so the two implementations are unlikely to share a bug.
"""

LEDGER_KEY = "tracct, trdate, trtime, seq_numb"
POSTING_ORDER = "trdate, trtime, seq_numb"
HAS_LEDGER_KEY = " AND ".join(f"{name} IS NOT NULL" for name in LEDGER_KEY.split(", "))

SIGNED_AMOUNT = "coalesce(CASE glsign WHEN 'Cr' THEN amt WHEN 'Db' THEN -amt END, 0)"
DOC_TYPE = "upper(coalesce(doc_type, 'PDF'))"
PAGE_NO = "(CASE WHEN line_no <= 25 THEN 1 ELSE 2 + (line_no - 26) // 34 END)::BIGINT"
INTERNAL_ACCOUNT = "CASE WHEN regexp_full_match(eftacc, ' *[0-9]{1,18} *') THEN trim(eftacc, ' ')::BIGINT END"


def _parse_date(column: str, pattern: str, digits: int) -> str:
    parsed = f"try_strptime({column}::VARCHAR, '{pattern}')"
    round_trips = f"strftime({parsed}, '{pattern}') = {column}::VARCHAR"
    return f"if(length({column}::VARCHAR) = {digits} AND {round_trips}, {parsed}::DATE, NULL)"


def parse_ordinal_date(column: str) -> str:
    """Parse a ``yyyyDDD`` integer as a date, or null if invalid."""
    return _parse_date(column, "%Y%j", 7)


def parse_ymd_date(column: str) -> str:
    """Parse a ``yyyyMMdd`` integer as a date, or null if invalid."""
    return _parse_date(column, "%Y%m%d", 8)


def parse_time(column: str) -> str:
    """Parse an ``HHmmss`` integer as a time, or null if invalid."""
    digits = f"printf('%06d', {column})"
    is_valid = f"regexp_full_match({digits}, '([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]')"
    return f"(CASE WHEN {is_valid} THEN try_strptime({digits}, '%H%M%S')::TIME END)"


def trim_whitespace(column: str) -> str:
    """Strip leading and trailing ASCII whitespace."""
    return f"regexp_replace({column}, '^[[:space:]]+|[[:space:]]+$', '', 'g')"


def parse_integer(column: str, data_type: str = "BIGINT") -> str:
    """Parse optionally signed digits as an integer, or null if malformed or out of range."""
    text = trim_whitespace(column)
    return f"if(regexp_full_match({text}, '[+-]?[0-9]+'), try_cast({text} AS {data_type}), NULL)"


def epoch_millis(column: str) -> str:
    """Convert a timestamp to Unix epoch milliseconds, floored to an integer."""
    return f"((epoch_us({column}) - (epoch_us({column}) % 1000 + 1000) % 1000) // 1000)"


def format_money(column: str) -> str:
    """Format an amount for display on a statement."""
    whole, cents = (
        f"split_part(abs({column})::VARCHAR, '.', {part})" for part in (1, 2)
    )
    grouped = (
        rf"ltrim(reverse(regexp_replace(reverse({whole}), '(...)', '\1,', 'g')), ',')"
    )
    return f"('Rp. ' || if({column} < 0, '-', '') || {grouped} || '.' || {cents})"


def sum_money(value: str, condition: str = "true") -> str:
    """Sum the values matching ``condition`` as an exact decimal, or zero if there are none."""
    return f"coalesce(sum({value}) FILTER ({condition}), 0)::DECIMAL(38, 2)"


def format_download_link(
    status: str = "job_status", link: str = "link_download"
) -> str:
    """Format the download link for the tracking page."""
    return f"CASE WHEN {status} = 'COMPLETED' AND {link} <> '' THEN {link} ELSE '-' END"


def with_period(requests: str = "requests") -> str:
    """Build a subquery that adds each request's period bounds as ordinal dates."""
    return f"""(
    SELECT *, strftime({parse_ymd_date("start_date")}, '%Y%j')::INT AS first_day,
           strftime({parse_ymd_date("end_date")}, '%Y%j')::INT AS last_day
    FROM {requests}
)"""


REQUEST_JOIN_CONDITION = "tracct = acctno AND trdate BETWEEN first_day AND last_day"
POSTING_TIMESTAMP = f"({parse_ordinal_date('trdate')} + {parse_time('trtime')})"
LINE_NO = f"row_number() OVER (PARTITION BY job_id, nip ORDER BY {POSTING_ORDER})"
REPORT_NAME = f"""
    concat_ws('_', 'report', job_id, nip, acctno, start_date, end_date)
    || '.' || lower({DOC_TYPE})"""

DISPLAY_NAMES = "account_no, txn_date, txn_time, description, txn_type, amount_text"
DISPLAY_COLUMNS = f"""
    tracct AS account_no,
    strftime({parse_ordinal_date("trdate")}, '%Y-%m-%d') AS txn_date,
    printf('%02d:%02d:%02d', trtime // 10000, trtime // 100 % 100, trtime % 100) AS txn_time,
    trremk AS description,
    CASE glsign WHEN 'Db' THEN 'DEBIT' WHEN 'Cr' THEN 'CREDIT' ELSE glsign END AS txn_type,
    {format_money("amt")} AS amount_text"""

COMPLETIONS = """(
    SELECT job_id, nip, min(updated_at) AS completed_at
    FROM request_updates
    WHERE list_contains(set_columns, 'job_status') AND job_status = 'COMPLETED'
    GROUP BY ALL
)"""
