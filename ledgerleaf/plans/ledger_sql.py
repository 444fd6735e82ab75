"""DuckDB SQL equivalents of the ``ledger`` jobs."""

from ledgerleaf.functions import rules_sql as rule
from ledgerleaf.sources.schemas import LEDGER, LEDGER_KEY

_LEDGER_COLUMNS = ", ".join(LEDGER.names)
_VALUE_COLUMNS = sorted(set(LEDGER.names) - set(LEDGER_KEY))

# The required regex pattern and target type for each validated staging column.
_INTEGER = "[+-]?[0-9]+"
_DATE = "[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}"
_VALIDATION_RULES = {
    "tracct": (_INTEGER, "BIGINT"),
    "trdate": (_DATE, "DATE"),
    "trtime": (_INTEGER, "INT"),
    "seq_numb": (_INTEGER, "BIGINT"),
    "trbr": (_INTEGER, "INT"),
    "trancd": (_INTEGER, "INT"),
    "amt": ("[+-]?[0-9]+([.][0-9][0-9]?)?", "DECIMAL(32, 2)"),
    "treffd": (_DATE, "DATE"),
    "seq": (_INTEGER, "DECIMAL(9, 0)"),
    "serial": (_INTEGER, "DECIMAL(8, 0)"),
}


def _violations_sql(name: str, pattern: str, data_type: str) -> str:
    text = rule.trim_whitespace(name)
    blank_error = "'MISSING'" if name in LEDGER_KEY else "NULL"
    cast_error = "MALFORMED" if data_type == "DATE" else "OUT_OF_RANGE"
    return f"""
SELECT line_id, '{name}' AS column_name,
       CASE WHEN coalesce({text}, '') = '' THEN {blank_error}
            WHEN NOT regexp_full_match({text}, '{pattern}') THEN 'MALFORMED'
            WHEN try_cast({text} AS {data_type}) IS NULL THEN '{cast_error}' END AS problem,
       {name} AS raw_value
FROM ledger_staging WHERE problem IS NOT NULL
"""


def _cast_sql(name: str, data_type: str) -> str:
    value = f"try_cast({rule.trim_whitespace(name)} AS {data_type})"
    return (
        f"strftime({value}, '%Y%j')::INT AS {name}"
        if data_type == "DATE"
        else f"{value} AS {name}"
    )


def _upsert_sql(changes: str, order_by: str) -> str:
    return f"""(
    FROM (FROM ledger UNION ALL BY NAME FROM {changes}) WHERE {rule.HAS_LEDGER_KEY}
    QUALIFY row_number() OVER (PARTITION BY {rule.LEDGER_KEY} ORDER BY {order_by} DESC NULLS LAST) = 1
)"""


LEDGER_STAGING_VIOLATIONS = "UNION ALL".join(
    _violations_sql(name, *spec) for name, spec in _VALIDATION_RULES.items()
)

_CONVERSIONS = ", ".join(
    _cast_sql(name, data_type) for name, (_, data_type) in _VALIDATION_RULES.items()
)
_VALID_LINES = f"""(
    SELECT *, if(glsign = 'Db', amt, 0) AS debit, if(glsign = 'Cr', amt, 0) AS kredit
    FROM (SELECT * REPLACE ({_CONVERSIONS}) FROM ledger_staging)
    WHERE line_id NOT IN (SELECT line_id FROM ({LEDGER_STAGING_VIOLATIONS}))
)"""

LEDGER_STAGING_LOAD = (
    f"SELECT {_LEDGER_COLUMNS} FROM {_upsert_sql(_VALID_LINES, 'line_id')}"
)

LEDGER_WITH_LAST_WRITE = f"""
SELECT {_LEDGER_COLUMNS}, upsert_id AS last_upsert_id
FROM {_upsert_sql("ledger_upserts", "upsert_id")}
"""

LEDGER_UPSERT = f"SELECT {_LEDGER_COLUMNS} FROM ({LEDGER_WITH_LAST_WRITE})"

LEDGER_AFTER_RUNS = f"""
SELECT {_LEDGER_COLUMNS}, last_run FROM (
    SELECT *, 0 AS last_run FROM ledger
    UNION ALL BY NAME SELECT *, 1 AS last_run FROM {_VALID_LINES}
    UNION ALL BY NAME
    SELECT *, if(written_at < DATE '2024-03-31', 2, 3) AS last_run FROM ledger_upserts
)
WHERE {rule.HAS_LEDGER_KEY}
QUALIFY row_number() OVER (
    PARTITION BY {rule.LEDGER_KEY} ORDER BY last_run DESC, line_id DESC, upsert_id DESC) = 1
"""

CONTROL_TOTALS = f"""
SELECT trdate, count(*) AS row_count, count(DISTINCT tracct) AS account_count,
       {rule.sum_money("amt")} AS amt_total,
       count(*) FILTER (trremk IS NULL) AS null_remarks,
       count(*) FILTER (trremk = '') AS empty_remarks,
       coalesce(sum(length(trremk)), 0)::BIGINT AS remark_chars
FROM ledger GROUP BY trdate
"""

_CHANGES = ", ".join(
    f"if({name} IS DISTINCT FROM lag({name}) OVER posting, '{name}', NULL)"
    for name in _VALUE_COLUMNS
)

LEDGER_VERSION_HISTORY = f"""
WITH writes AS (
    SELECT DISTINCT * FROM ledger_upserts WHERE {rule.HAS_LEDGER_KEY}
), states AS (
    SELECT *, row_number() OVER posting = 1 AS is_first, [{_CHANGES}] AS differences
    FROM (FROM writes UNION ALL BY NAME FROM ledger SEMI JOIN writes USING ({rule.LEDGER_KEY}))
    WINDOW posting AS (PARTITION BY {rule.LEDGER_KEY} ORDER BY upsert_id NULLS FIRST)
)
SELECT {rule.LEDGER_KEY}, (row_number() OVER posting)::INT AS version_no, upsert_id,
       written_at AS valid_from, lead(written_at) OVER posting AS valid_to, amt, glsign, trremk,
       if(is_first, [], list_sort(list_distinct(differences))) AS changed_columns
FROM states WHERE is_first OR list_count(differences) > 0
WINDOW posting AS (PARTITION BY {rule.LEDGER_KEY} ORDER BY upsert_id NULLS FIRST)
"""

LATE_POSTING_REPORT = f"""
WITH arrivals AS (
    SELECT strftime(written_at, '%Y%j')::INT AS arrival_day,
           (written_at::DATE - {rule.parse_ordinal_date("trdate")})::INT AS lag_days
    FROM ledger_upserts ANTI JOIN ledger USING ({rule.LEDGER_KEY})
    WHERE {rule.HAS_LEDGER_KEY}
    QUALIFY row_number() OVER (PARTITION BY {rule.LEDGER_KEY} ORDER BY upsert_id) = 1
)
SELECT arrival_day, count(*) AS new_postings, count(*) FILTER (lag_days <= 0) AS on_time,
       count(*) FILTER (lag_days BETWEEN 1 AND 7) AS within_week,
       count(*) FILTER (lag_days > 7) AS over_week, count(*) FILTER (lag_days IS NULL) AS undated,
       max(lag_days) AS max_lag_days
FROM arrivals GROUP BY arrival_day
"""
