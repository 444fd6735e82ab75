"""Request lifecycle: form validation, outcome, completion and tracking."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    concat,
    length,
    lit,
    when,
)

from ledgerleaf.functions.dates import ymd_to_date
from ledgerleaf.functions.requests import (
    COMPLETED,
    DOC_TYPES,
    SUBMITTED,
    download_link,
    normalize_doc_type,
    format_period,
    report_name,
    derive_job_id_and_date,
    update_sets_column,
    update_sets_status,
)
from ledgerleaf.functions.text import (
    INTEGER_PATTERN,
    matches_pattern,
    is_blank,
    parse_integer,
)
from ledgerleaf.operators.periods import with_period
from ledgerleaf.operators.upserts import build_column_update, get_updated_value
from ledgerleaf.sources.schemas import DOC_TYPE_LENGTH, REQUEST_KEY

# The form's integer fields, in the order their errors are reported.
_FORM_INTEGER_TYPES = {
    "nip": "bigint",
    "acctno": "bigint",
    "start_date": "int",
    "end_date": "int",
}
_FORM_DATE_COLUMNS = ("start_date", "end_date")

# Request columns written by a form submission, which leaves ``link_download`` unchanged.
FORM_COLUMNS = [
    "acctno",
    "start_date",
    "end_date",
    "job_status",
    "req_date",
    "doc_type",
]

# Request columns written by workers.
WORKER_COLUMNS = ["job_status", "link_download"]


def form_errors(check_calendar: bool) -> Column:
    """Return an array of ``<field>:<problem>`` validation errors, at most one per field."""
    errors = []
    for name, data_type in _FORM_INTEGER_TYPES.items():
        raw_value = col(name)
        value = parse_integer(raw_value, data_type)
        parse_error = (
            when(is_blank(raw_value), f"{name}:missing")
            .when(matches_pattern(raw_value, INTEGER_PATTERN), f"{name}:out_of_range")
            .otherwise(f"{name}:not_integer")
        )
        error = when(value.isNull(), parse_error)
        if check_calendar and name in _FORM_DATE_COLUMNS:
            error = error.when(ymd_to_date(value).isNull(), f"{name}:not_date")
        errors.append(error)
    type_length = length(normalize_doc_type(col("doc_type")))
    errors.append(when(type_length > DOC_TYPE_LENGTH, "doc_type:too_long"))
    return array_compact(array(*errors))


def parse_forms(forms: DataFrame) -> DataFrame:
    """Parse each form into a request row, with ``form_id``, ``typed_nip`` and ``accepted``.

    A form is accepted if its values fit the request schema; dates are only checked against the
    calendar when the request is processed. Rejected forms have an ``error_text``.
    """
    job_id, req_date = derive_job_id_and_date(col("submitted_at"))
    doc_type = normalize_doc_type(col("doc_type"))
    parsed = {
        name: parse_integer(col(name), data_type)
        for name, data_type in _FORM_INTEGER_TYPES.items()
    }
    accepted = length(doc_type) <= DOC_TYPE_LENGTH
    for value in parsed.values():
        accepted &= value.isNotNull()
    error_text = concat(
        lit("Error: "), array_join(form_errors(check_calendar=False), ", ")
    )
    return forms.withColumn("accepted", accepted).select(
        "form_id",
        "submitted_at",
        "accepted",
        when(~col("accepted"), error_text).alias("error_text"),
        col("nip").alias("typed_nip"),
        job_id.alias("job_id"),
        *(value.alias(name) for name, value in parsed.items()),
        lit(SUBMITTED).alias("job_status"),
        req_date.alias("req_date"),
        doc_type.alias("doc_type"),
    )


def get_rejected_forms(parsed_forms: DataFrame) -> DataFrame:
    """Return the ``form_id`` and ``error_text`` of each parsed form that was rejected."""
    return parsed_forms.filter(~col("accepted")).select("form_id", "error_text")


def report_name_column(account_col: str = "acctno") -> Column:
    """Build the report name from the request columns. ``doc_type`` must already be normalized."""
    return report_name(
        *map(col, [*REQUEST_KEY, account_col, "start_date", "end_date", "doc_type"])
    )


def with_doc_type(requests: DataFrame) -> DataFrame:
    """Normalize each request's ``doc_type``."""
    return requests.withColumn("doc_type", normalize_doc_type(col("doc_type")))


def with_outcome(requests: DataFrame) -> DataFrame:
    """Normalize ``doc_type`` and add ``outcome`` and ``report_name``. Requires ``line_count``.

    The account and dates are checked first, then the line count, then the document type, so an
    invalid type with no lines yields ``NO_DATA``. Only ``COMPLETED`` requests have a report.
    """
    is_invalid = (
        col("acctno").isNull() | col("first_day").isNull() | col("last_day").isNull()
    )
    outcome = (
        when(is_invalid, "INVALID_REQUEST")
        .when(col("line_count") == 0, "NO_DATA")
        .when(~col("doc_type").isin(*DOC_TYPES), "INVALID_TYPE")
        .otherwise(COMPLETED)
    )
    return (
        with_period(with_doc_type(requests.fillna(0, ["line_count"])))
        .withColumn("outcome", outcome)
        .withColumn(
            "report_name", when(col("outcome") == COMPLETED, report_name_column())
        )
        .drop("first_day", "last_day")
    )


def with_completion(requests: DataFrame, updates: DataFrame) -> DataFrame:
    """Add ``completed_at``: when a worker first reported the request complete, or null."""
    completions = (
        updates.filter(update_sets_status(COMPLETED))
        .groupBy(*REQUEST_KEY)
        .agg(F.min("updated_at").alias("completed_at"))
    )
    return requests.join(completions, REQUEST_KEY, "left")


def worker_update_columns() -> dict[str, Column]:
    """Return the update, if any, a ``request_updates`` row makes to each of ``WORKER_COLUMNS``."""
    return {
        name: build_column_update(name, update_sets_column(name), "update_id")
        for name in WORKER_COLUMNS
    }


def display_status_columns(status_update: Column, link_update: Column) -> list[Column]:
    """Derive ``job_status`` and ``download`` from the latest ``worker_update_columns`` values."""
    status = get_updated_value(status_update, SUBMITTED)
    download = download_link(status, link_update["value"])
    return [status.alias("job_status"), download.alias("download")]


def tracking_columns() -> list[Column]:
    """Return the columns that follow the request key on the tracking page."""
    return [
        col("acctno"),
        format_period(col("start_date"), col("end_date")).alias("period_text"),
        col("job_status"),
        col("doc_type"),
        download_link(col("job_status"), col("link_download")).alias("download"),
    ]


def resolve_lookups(lookups: DataFrame, tracking: DataFrame) -> DataFrame:
    """Left join lookups to ``tracking`` on the entered job ID and add ``lookup_result``."""
    raw_job_id = col("job_id")
    parsed = lookups.select(
        "lookup_id",
        (raw_job_id.isNull() | (raw_job_id == "")).alias("is_empty"),
        parse_integer(raw_job_id).alias("wanted"),
    )
    result = (
        when(col("is_empty"), "NO_INPUT")
        .when(col("wanted").isNull(), "ERROR")
        .when(col("job_id").isNull(), "NOT_FOUND")
        .otherwise("FOUND")
    )
    joined = parsed.distinct().join(tracking, col("wanted") == col("job_id"), "left")
    return joined.select("lookup_id", result.alias("lookup_result"), *tracking.columns)
