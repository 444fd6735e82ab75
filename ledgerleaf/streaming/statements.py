"""Streaming jobs for the statement service."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when
from pyspark.sql.types import StructType

from ledgerleaf.functions.documents import build_stamp_and_footer, page_of
from ledgerleaf.functions.requests import COMPLETED, PDF, SUBMITTED, download_link
from ledgerleaf.operators.joins import prefilter_for_join
from ledgerleaf.operators.requests import FORM_COLUMNS, report_name_column
from ledgerleaf.operators.statements import LINE_COLUMNS
from ledgerleaf.plans.defaults import GENERATED_AT
from ledgerleaf.plans.desk import RequestDesk
from ledgerleaf.plans.publishing import get_pending_request_lines
from ledgerleaf.plans.service import with_publish_outcomes
from ledgerleaf.reports.publish import (
    filter_doc_types,
    publish_reports,
    report_folder,
    repartition_if_few_files,
)
from ledgerleaf.sources.clock import get_or_create_batch_time
from ledgerleaf.sources.keyed import BATCH_ID_COLUMN
from ledgerleaf.sources.schemas import REQUEST_KEY, REQUESTS
from ledgerleaf.sources.tables import Tables, arrival_order
from ledgerleaf.streaming.runner import AVAILABLE_NOW, Pace, StreamJob
from ledgerleaf.workspace import materialize, materialize_with_metrics

_LINE_LOG_COLUMNS = """
    job_id BIGINT, nip BIGINT, start_date INT, end_date INT, doc_type STRING, line_count BIGINT,
    full_name STRING, address STRING, birth_date STRING, occupation STRING,
    line_no BIGINT, account_no BIGINT, txn_date STRING, txn_time STRING,
    description STRING, txn_type STRING, amount_text STRING
"""
_OUTCOME_COLUMNS = """
    job_id BIGINT, nip BIGINT,
    outcome STRING, line_count BIGINT, report_name STRING, location STRING
"""


def stream_statements(
    spark: SparkSession,
    tables: Tables,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    generated_at: datetime | None = GENERATED_AT,
) -> DataFrame:
    """Process ``SUBMITTED`` requests as they arrive and return the lines of their current reports.

    Rows that duplicate a request's latest state are ignored. A request that is overwritten, or
    resubmitted after another status, is reprocessed, superseding its earlier lines and outcome.

    Reports are written to ``reports``. ``published_lines`` logs their contents, and
    ``request_outcomes`` logs the outcome and link once a file is fully written. ``seen_requests``
    tracks the batch that last processed each request. The other input tables are reread for every
    batch, so a report reflects the ledger at processing time. With ``generated_at=None``,
    documents use the batch timestamp.
    """
    job = StreamJob(spark, "statements", tables, out_dir, pace)
    requests_df = job.source("requests").withColumn(
        "arrival", arrival_order(tables, "requests")
    )
    seen_schema = StructType([*REQUESTS, *StructType.fromDDL("served_batch BIGINT")])
    seen = job.keyed_table("seen_requests", seen_schema, REQUEST_KEY)
    line_log = job.log("published_lines", StructType.fromDDL(_LINE_LOG_COLUMNS))
    outcome_log = job.log("request_outcomes", StructType.fromDDL(_OUTCOME_COLUMNS))
    report_dir = report_folder(spark, job.out_dir)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        seen.upsert(
            _get_state_changes(spark, batch, seen.read(before=batch_id), batch_id),
            batch_id,
        )
        pending_df = seen.changes_of(batch_id).filter(col("job_status") == SUBMITTED)
        lines_df = materialize(get_pending_request_lines(spark, tables, pending_df))
        report_time = generated_at or get_or_create_batch_time(
            spark, f"{job.out_dir}/batch_times", batch_id
        )
        manifest = publish_reports(
            repartition_if_few_files(lines_df), report_dir, report_time
        )
        line_log.append(filter_doc_types(lines_df), batch_id)
        outcome_log.append(with_publish_outcomes(pending_df, manifest), batch_id)

    job.run(requests_df, process_batch)
    current_df = seen.read().select(
        *REQUEST_KEY, col("served_batch").alias(BATCH_ID_COLUMN)
    )
    return (
        line_log.read()
        .join(current_df, current_df.columns, "left_semi")
        .select(
            *REQUEST_KEY,
            report_name_column("account_no").alias("report_name"),
            when(col("doc_type") == PDF, page_of(col("line_no"))).alias("page_no"),
            *LINE_COLUMNS,
        )
    )


def _get_state_changes(
    spark: SparkSession, batch: DataFrame, seen: DataFrame, batch_id: int
) -> DataFrame:
    """Return the latest row and ``served_batch`` for each request changed by this batch."""
    state = struct(*FORM_COLUMNS)
    latest_df = batch.groupBy(*REQUEST_KEY).agg(
        F.max(struct("arrival", *FORM_COLUMNS, "link_download")).alias("last"),
        (F.min(state) != F.max(state)).alias("varies"),
    )
    latest_df, metrics = materialize_with_metrics(latest_df, spark, requests=count("*"))
    prefiltered_df = prefilter_for_join(
        seen, latest_df.select("job_id"), metrics["requests"]
    )
    previous_df = prefiltered_df.select(
        *REQUEST_KEY, state.alias("known"), "served_batch"
    )
    served_batch = coalesce(
        when(col("job_status") == SUBMITTED, batch_id), "served_batch"
    )
    return (
        latest_df.select(*REQUEST_KEY, "last.*", "varies")
        .join(previous_df, REQUEST_KEY, "left")
        .filter(col("varies") | ~state.eqNullSafe(col("known")))
        .withColumn("served_batch", served_batch)
    )


def stream_request_service(
    spark: SparkSession,
    tables: Tables,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Process form submissions end to end and write back their outcomes for tracking.

    Each batch upserts its forms into the persistent request table under ``out_dir`` (initialized
    empty if missing), then processes pending requests. A request takes its values from the accepted
    form with the highest ``form_id``, regardless of arrival order. A document's ``footer`` shows
    the UTC timestamp of the batch that generated it and is stable across replays.
    """
    job = StreamJob(spark, "request_service", tables, out_dir, pace)
    service = RequestDesk(spark, tables, job.out_dir, pace.compact_every).open(
        take_over=False
    )

    def process_batch(forms_df: DataFrame, _: int) -> None:
        service.submit(forms_df)
        service.serve()

    job.run(job.source("request_forms"), process_batch)
    status = col("job_status")
    _, footer = build_stamp_and_footer(col("nip"), col("generated_at"))
    return service.read().select(
        *REQUEST_KEY,
        "form_id",
        "acctno",
        "job_status",
        "line_count",
        "report_name",
        download_link(status, col("link_download")).alias("download"),
        when((status == COMPLETED) & (col("doc_type") == PDF), footer).alias("footer"),
    )
