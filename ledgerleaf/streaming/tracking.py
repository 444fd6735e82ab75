"""Streaming jobs for worker updates and tracking page lookups."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, floor, lit
from pyspark.sql.types import StructType

from ledgerleaf.functions.dates import epoch_millis, epoch_seconds, utc_literal
from ledgerleaf.functions.requests import COMPLETED, RUNNING, update_sets_status
from ledgerleaf.functions.text import parse_integer
from ledgerleaf.operators.intervals import with_span_start
from ledgerleaf.operators.joins import prefilter_for_join
from ledgerleaf.operators.requests import display_status_columns, worker_update_columns
from ledgerleaf.sources.keyed import TOMBSTONE_COLUMN
from ledgerleaf.sources.schemas import REQUEST_KEY
from ledgerleaf.sources.tables import Tables
from ledgerleaf.streaming.repeats import deduplicate_stream
from ledgerleaf.streaming.runner import AVAILABLE_NOW, Pace, StreamJob
from ledgerleaf.workspace import materialize_with_metrics

_SESSION_COLUMNS = "job_id BIGINT, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, lookup_count BIGINT"


def stream_tracking_status(
    spark: SparkSession,
    tables: Tables,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each job's status, download link and attempt count into ``tracking_status``.

    Each column takes its value from the highest ``update_id`` that sets it, in any arrival order.
    """
    job = StreamJob(spark, "tracking_status", tables, out_dir, pace)
    update_cols = worker_update_columns()
    status_df = (
        deduplicate_stream(job.source("request_updates"), "update_id")
        .groupBy(*REQUEST_KEY)
        .agg(
            *display_status_columns(
                F.max(update_cols["job_status"]), F.max(update_cols["link_download"])
            ),
            count_if(update_sets_status(RUNNING)).alias("attempts"),
            F.max("updated_at").alias("last_updated_at"),
        )
    )
    status_table = job.keyed_table("tracking_status", status_df.schema, REQUEST_KEY)
    job.run(status_df, status_table.upsert, "update")
    return status_table.read()


def stream_overdue_requests(
    spark: SparkSession,
    tables: Tables,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    allowed_minutes: int = 15,
    as_of: datetime | None = None,
) -> DataFrame:
    """Monitor requests and updates, and return the requests not completed by their deadline.

    ``request_watchlist`` holds every request not known to have met its deadline. An on-time
    completion deletes the entry, even if the update arrives late. Returns the entries whose
    deadline has passed at ``as_of`` (UTC), or all entries if ``as_of`` is ``None``.
    """
    job = StreamJob(spark, "overdue_requests", tables, out_dir, pace)
    allowed_ms = allowed_minutes * 60_000
    requests_df = job.source("requests").select(
        *REQUEST_KEY, "acctno", lit(True).alias("is_requested")
    )
    completions_df = (
        job.source("request_updates")
        .filter(update_sets_status(COMPLETED))
        .select(*REQUEST_KEY, "updated_at")
    )
    met_deadline = epoch_millis(col("completed_at")) - allowed_ms <= col("job_id")
    progress_df = (
        requests_df.unionByName(completions_df, allowMissingColumns=True)
        .groupBy(*REQUEST_KEY)
        .agg(
            F.max("acctno").alias("acctno"),
            F.min("updated_at").alias("completed_at"),
            bool_or("is_requested").alias("is_requested"),
        )
        .filter("is_requested")
        .drop("is_requested")
    )
    watchlist = job.keyed_table("request_watchlist", progress_df.schema, REQUEST_KEY)
    job.run(
        progress_df.withColumn(TOMBSTONE_COLUMN, coalesce(met_deadline, lit(False))),
        watchlist.upsert,
        "update",
    )
    if as_of is None:
        return watchlist.read()
    return watchlist.read().filter(
        col("job_id") < epoch_millis(utc_literal(as_of)) - allowed_ms
    )


def stream_tracking_sessions(
    spark: SparkSession,
    tables: Tables,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    gap_minutes: int = 10,
) -> DataFrame:
    """Sessionize each job's lookups by inactivity gap and upsert them into ``tracking_sessions``.

    Spark's session windows require a watermark, which would drop late events. Instead, each batch
    is merged into its jobs' stored sessions, so a late lookup can still merge two sessions.
    """
    job = StreamJob(spark, "tracking_sessions", tables, out_dir, pace)
    gap = timedelta(minutes=gap_minutes)
    lookups_df = (
        job.source("track_lookups")
        .withColumn("job_id", parse_integer(col("job_id")))
        .filter(col("job_id").isNotNull())
    )
    session_table = job.keyed_table(
        "tracking_sessions",
        StructType.fromDDL(_SESSION_COLUMNS),
        ["job_id", "session_start"],
    )

    def upsert_sessions(batch: DataFrame, batch_id: int) -> None:
        partial_df, metrics = materialize_with_metrics(
            _build_partial_sessions(batch, gap), spark, n=count("*")
        )
        prefiltered_df = prefilter_for_join(
            session_table.read(batch_id), partial_df.select("job_id"), metrics["n"]
        )
        existing_df = prefiltered_df.join(partial_df, "job_id", "left_semi")
        session_table.upsert(
            _compute_session_changes(existing_df, partial_df, gap), batch_id
        )

    job.run(deduplicate_stream(lookups_df, "lookup_id"), upsert_sessions)
    return session_table.read()


def _build_partial_sessions(lookups_df: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate lookups by job and ``gap``-sized time bucket; a bucket never spans sessions."""
    time_bucket = floor(
        epoch_seconds(col("looked_at")) / int(gap.total_seconds())
    ).alias("step")
    return (
        lookups_df.groupBy("job_id", time_bucket)
        .agg(
            F.min("looked_at").alias("session_start"),
            F.max("looked_at").alias("session_end"),
            count("*").alias("lookup_count"),
        )
        .drop("step")
    )


def _compute_session_changes(
    existing_df: DataFrame, partial_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Return new and extended sessions, plus tombstones for existing sessions merged into them."""
    combined_df = existing_df.unionByName(
        partial_df.withColumn("is_new", lit(True)), allowMissingColumns=True
    )
    spans_df = with_span_start(
        combined_df, ["job_id"], "session_start", "session_end", lit(gap)
    )
    is_superseded = col("is_new").isNull() & (col("session_start") > col("span_start"))
    merged_df = (
        spans_df.groupBy("job_id", col("span_start").alias("session_start"))
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum("lookup_count").alias("lookup_count"),
            bool_or("is_new").alias("is_new"),
        )
        .filter("is_new")
    )
    tombstones_df = spans_df.filter(is_superseded).select(
        "job_id", "session_start", lit(True).alias(TOMBSTONE_COLUMN)
    )
    return merged_df.withColumn(TOMBSTONE_COLUMN, lit(False)).unionByName(
        tombstones_df, allowMissingColumns=True
    )
