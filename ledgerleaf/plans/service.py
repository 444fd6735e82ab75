"""Jobs that process the request queue: publish the reports, then record outcomes and links."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from ledgerleaf.functions.requests import SUBMITTED, download_link
from ledgerleaf.operators.requests import get_rejected_forms, parse_forms, with_outcome
from ledgerleaf.operators.upserts import get_latest_per_key
from ledgerleaf.plans.defaults import GENERATED_AT
from ledgerleaf.plans.intake import write_request_table
from ledgerleaf.plans.publishing import get_pending_request_lines
from ledgerleaf.reports.publish import publish_reports, report_folder
from ledgerleaf.sources.schemas import REQUEST_KEY, REQUESTS
from ledgerleaf.sources.sinks import check_replaceable, write_table
from ledgerleaf.sources.tables import Tables, read_table
from ledgerleaf.workspace import materialize, resolve_output_folder


def with_publish_outcomes(requests: DataFrame, manifest: DataFrame) -> DataFrame:
    """Set each pending request's status to its outcome and add its download link, if any.

    These rows also get ``served``, ``outcome``, ``line_count``, ``report_name`` and ``location``.
    Line counts come from the manifest, so a request is ``COMPLETED`` only if its file is complete.
    All other requests, which eventually make up most of the table, bypass the join.
    """
    is_pending = col("job_status").eqNullSafe(SUBMITTED)
    with_counts = (
        requests.filter(is_pending)
        .join(manifest.drop("report_name", "byte_count"), REQUEST_KEY, "left")
        .unionByName(requests.filter(~is_pending), allowMissingColumns=True)
    )
    result_cols = {
        name: when(is_pending, col(name))
        for name in ("outcome", "line_count", "report_name")
    }
    updates = {
        "served": is_pending,
        "job_status": coalesce(result_cols["outcome"], "job_status"),
        "link_download": coalesce("location", "link_download"),
        "doc_type": col("stored_type"),
    }
    routed = with_outcome(with_counts.withColumn("stored_type", col("doc_type")))
    return routed.withColumns(result_cols | updates).drop("stored_type")


def process_pending_requests(
    spark: SparkSession,
    tables: Tables,
    requests: DataFrame,
    out_dir: str,
    generated_at: datetime,
) -> DataFrame:
    """Publish the reports of the ``SUBMITTED`` requests; see ``with_publish_outcomes``."""
    lines = get_pending_request_lines(
        spark, tables, requests.filter(col("job_status") == SUBMITTED)
    )
    manifest = publish_reports(lines, report_folder(spark, out_dir), generated_at)
    return with_publish_outcomes(requests, manifest)


def _process_and_store_requests(
    spark: SparkSession,
    tables: Tables,
    requests: DataFrame,
    out_dir: str,
    generated_at: datetime,
) -> DataFrame:
    """Process the pending requests, write the request table and return it with the run's outcomes.

    The table is written last, so an interrupted run leaves its requests pending, and the next run
    republishes the same files.
    """
    check_replaceable(requests, out_dir, "requests")
    updated = materialize(
        process_pending_requests(spark, tables, requests, out_dir, generated_at)
    )
    write_request_table(updated.select(*REQUESTS.names), out_dir)
    return updated


def fulfil_submitted_requests(
    spark: SparkSession,
    tables: Tables,
    out_dir: str | None = None,
    generated_at: datetime = GENERATED_AT,
) -> DataFrame:
    """Process every ``SUBMITTED`` request, then write and return the updated ``requests`` table.

    A processed request's status is set to its outcome and, if completed, its link is set to the
    report location. An invalid request gets an error outcome and never fails the others.
    """
    requests = read_table(spark, tables, "requests")
    updated = _process_and_store_requests(
        spark, tables, requests, resolve_output_folder(spark, out_dir), generated_at
    )
    return updated.select(
        *REQUEST_KEY,
        "served",
        "job_status",
        "line_count",
        "report_name",
        "link_download",
    )


def form_to_download(
    spark: SparkSession,
    tables: Tables,
    out_dir: str | None = None,
    generated_at: datetime = GENERATED_AT,
) -> DataFrame:
    """Process form submissions end to end, from an empty request table to download links.

    Writes the reports and the tables ``requests`` and ``rejected_forms``. Every form gets an
    outcome: ``REJECTED``, ``SUPERSEDED`` by a later form with the same key, or that of its request.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    forms = materialize(
        parse_forms(read_table(spark, tables, "request_forms").distinct())
    )
    write_table(get_rejected_forms(forms), out_dir, "rejected_forms")
    is_accepted = col("accepted")
    requests = (
        get_latest_per_key(forms.filter(is_accepted), REQUEST_KEY, "form_id")
        .withColumn("link_download", lit(None).cast("string"))
        .select("form_id", *REQUESTS.names)
    )
    processed = _process_and_store_requests(
        spark, tables, materialize(requests), out_dir, generated_at
    )
    results = processed.select(
        "form_id", "outcome", "line_count", "report_name", "link_download"
    )
    fallback_outcome = when(is_accepted, "SUPERSEDED").otherwise("REJECTED")
    return forms.join(results, "form_id", "left").select(
        "form_id",
        *(when(is_accepted, col(name)).alias(name) for name in REQUEST_KEY),
        coalesce("outcome", fallback_outcome).alias("outcome"),
        "line_count",
        "report_name",
        download_link(col("outcome"), col("link_download")).alias("download"),
    )
