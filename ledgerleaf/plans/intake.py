"""Jobs that validate form submissions and store them as requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, format_string, lit, size, when

from ledgerleaf.operators.requests import (
    FORM_COLUMNS,
    form_errors,
    get_rejected_forms,
    parse_forms,
)
from ledgerleaf.operators.sequence import MAX_ID, assign_sequence
from ledgerleaf.operators.upserts import upsert_columns
from ledgerleaf.sources.clustered import BUCKET_COLUMN, TableLayout
from ledgerleaf.sources.schemas import REQUEST_KEY
from ledgerleaf.sources.sinks import write_clustered, write_metrics, write_table
from ledgerleaf.sources.tables import Tables, read_table
from ledgerleaf.workspace import materialize, resolve_output_folder

REQUEST_LAYOUT = TableLayout(REQUEST_KEY, buckets=3)

# Confirmation message for an accepted form. Placeholders: staff number, document type and job id.
_RECEIPT_TEMPLATE = "NIP %s successfully requested document (%s). Your job ID is %d."


def write_request_table(requests: DataFrame, out_dir: str) -> DataFrame:
    """Write the bucketed ``requests`` table, sorted newest job first, and read it back."""
    sort_order = [desc("job_id"), col("nip")]
    return write_clustered(requests, out_dir, "requests", REQUEST_LAYOUT, sort_order)


def request_clustered_write(
    spark: SparkSession, tables: Tables, out_dir: str | None = None
) -> DataFrame:
    """Write ``requests`` in three balanced buckets, sorted newest job first, and read it back."""
    return write_request_table(
        read_table(spark, tables, "requests"), resolve_output_folder(spark, out_dir)
    )


def _validate_requests(df: DataFrame, *key: str) -> DataFrame:
    validated = df.select(*key, form_errors(check_calendar=True).alias("errors"))
    return validated.select(*key, (size("errors") == 0).alias("is_valid"), "errors")


def validate_request_forms(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return all validation errors per form, including dates that would only fail when served.

    Errors have the format ``<field>:<problem>``, where the problem is ``missing``, ``not_integer``,
    ``out_of_range``, ``not_date`` or, for the document type, ``too_long``.
    """
    return _validate_requests(
        read_table(spark, tables, "request_forms").distinct(), "form_id"
    )


def validate_stored_requests(spark: SparkSession, tables: Tables) -> DataFrame:
    """Run the ``validate_request_forms`` checks on the stored requests."""
    fields = {
        name: col(name).cast("string") for name in ("acctno", "start_date", "end_date")
    }
    return _validate_requests(
        read_table(spark, tables, "requests").withColumns(fields), *REQUEST_KEY
    )


def request_receipts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Build the response to each form: a receipt with the job id, or an error message."""
    forms = parse_forms(read_table(spark, tables, "request_forms").distinct())
    receipt = format_string(_RECEIPT_TEMPLATE, "typed_nip", "doc_type", "job_id")
    is_accepted = col("accepted")
    return forms.select(
        "form_id",
        is_accepted,
        when(is_accepted, col("job_id")).alias("job_id"),
        when(is_accepted, receipt).alias("receipt"),
        "error_text",
    )


def submit_requests(
    spark: SparkSession, tables: Tables, out_dir: str | None = None
) -> DataFrame:
    """Upsert the accepted forms into the request table as ``SUBMITTED``, and return the table.

    Forms are deduplicated by key, keeping the last received, which overwrites any existing request
    except for its download link. Writes the ``requests`` and ``rejected_forms`` tables.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    forms = parse_forms(read_table(spark, tables, "request_forms"))
    write_table(get_rejected_forms(forms).distinct(), out_dir, "rejected_forms")
    requests = upsert_columns(
        read_table(spark, tables, "requests"),
        forms.filter("accepted"),
        REQUEST_KEY,
        order_by="form_id",
        sets=dict.fromkeys(FORM_COLUMNS, lit(True)),
    )
    return write_request_table(requests, out_dir).drop(BUCKET_COLUMN)


def assign_request_sequence(
    spark: SparkSession,
    tables: Tables,
    out_dir: str | None = None,
    next_value: int = MAX_ID - 7,
) -> DataFrame:
    """Assign gapless ids to all forms in submission order, as timestamp-based job ids can collide.

    Ids wrap around to 1 after the largest 64-bit integer. The ``next_value`` for the next run is
    written to the ``request_sequence`` table.
    """
    order_by = ["submitted_at", "form_id"]
    forms = materialize(
        read_table(spark, tables, "request_forms").select(*order_by).distinct()
    )
    numbered, new_next_value = assign_sequence(forms, order_by, next_value)
    write_metrics(
        spark,
        {"next_value": new_next_value},
        resolve_output_folder(spark, out_dir),
        "request_sequence",
    )
    return numbered.select("form_id", "sequence_id")
