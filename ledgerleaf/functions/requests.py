"""Statuses, document types, report names and download links for statement requests."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    upper,
    when,
)

from ledgerleaf.functions.dates import date_to_ymd, epoch_millis

SUBMITTED = "SUBMITTED"
RUNNING = "RUNNING"
COMPLETED = "COMPLETED"
FAILED = "FAILED"

PDF = "PDF"
CSV = "CSV"
DOC_TYPES = (PDF, CSV)


def normalize_doc_type(doc_type: Column) -> Column:
    """Uppercase the type, defaulting null to ``PDF``. Padding and empty strings are preserved."""
    return upper(coalesce(doc_type, lit(PDF)))


def derive_job_id_and_date(submitted_at: Column) -> tuple[Column, Column]:
    """Derive a submission's job id (epoch milliseconds) and request date (``yyyyMMdd``)."""
    return epoch_millis(submitted_at), date_to_ymd(submitted_at.cast("date"))


def report_name(
    job_id: Column,
    nip: Column,
    account: Column,
    start: Column,
    end: Column,
    doc_type: Column,
) -> Column:
    """Build the file name ``report_<job>_<nip>_<account>_<start>_<end>.<pdf|csv>``."""
    stem = concat_ws("_", lit("report"), job_id, nip, account, start, end)
    return concat(stem, when(doc_type == PDF, ".pdf").when(doc_type == CSV, ".csv"))


def format_period(start: Column, end: Column) -> Column:
    """Format a period for the tracking page. Return null if either bound is null."""
    return concat(start.cast("string"), lit(" - "), end.cast("string"))


def download_link(status: Column, link: Column) -> Column:
    """Return the link if the request is completed and the link is non-empty, otherwise ``-``."""
    return when((status == COMPLETED) & (link != ""), link).otherwise("-")


def update_sets_column(column_name: str) -> Column:
    """Check whether a ``request_updates`` row sets the given column."""
    return array_contains("set_columns", column_name)


def update_sets_status(status: str) -> Column:
    """Check whether a ``request_updates`` row sets ``job_status`` to ``status``."""
    return update_sets_column("job_status") & (col("job_status") == status)
