"""Jobs that track request progress: status, the tracking page and turnaround times."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    try_subtract,
    when,
)

from ledgerleaf.functions.dates import (
    epoch_millis,
    epoch_seconds,
    integer_divide,
    epoch_seconds_to_timestamp,
)
from ledgerleaf.functions.requests import update_sets_column
from ledgerleaf.functions.text import parse_integer
from ledgerleaf.operators.ordered import (
    preceding_frame,
    group_size,
    row_number,
    running_max,
    cumulative_frame,
    top_n_per_key,
    with_measures,
)
from ledgerleaf.operators.requests import (
    WORKER_COLUMNS,
    resolve_lookups,
    display_status_columns,
    tracking_columns,
    with_completion,
    with_doc_type,
    worker_update_columns,
)
from ledgerleaf.operators.skew import SLICE_COL, Slices, skew_join
from ledgerleaf.operators.upserts import upsert_columns
from ledgerleaf.plans.defaults import CYCLE_END, CYCLE_START
from ledgerleaf.plans.intake import write_request_table
from ledgerleaf.sources.clustered import BUCKET_COLUMN
from ledgerleaf.sources.schemas import REQUEST_KEY
from ledgerleaf.sources.tables import Tables, read_table
from ledgerleaf.workspace import materialize, resolve_output_folder

_HOUR_SECONDS = 3600


def requests_after_updates(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the request table with worker updates applied, without writing it.

    Status and link are resolved independently: the highest ``update_id`` that sets the column
    wins, even if it sets null. An update for an unknown request inserts a new row.
    """
    return upsert_columns(
        read_table(spark, tables, "requests"),
        read_table(spark, tables, "request_updates"),
        REQUEST_KEY,
        order_by="update_id",
        sets={name: update_sets_column(name) for name in WORKER_COLUMNS},
    )


def request_status_upsert(
    spark: SparkSession, tables: Tables, out_dir: str | None = None
) -> DataFrame:
    """Apply worker status and link updates, then write and return the ``requests`` table."""
    updated = requests_after_updates(spark, tables)
    return write_request_table(updated, resolve_output_folder(spark, out_dir)).drop(
        BUCKET_COLUMN
    )


def tracking_view(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the tracking page row for every request. Only completed requests expose a link."""
    return read_table(spark, tables, "requests").select(
        *REQUEST_KEY, *tracking_columns()
    )


def track_job(spark: SparkSession, tables: Tables, job_id: int) -> DataFrame:
    """Return the tracking rows for one job id, pushing the filter down to the sorted table scan."""
    return tracking_view(spark, tables).filter(col("job_id") == job_id)


def track_requests(spark: SparkSession, tables: Tables) -> DataFrame:
    """Resolve each tracking lookup to ``NO_INPUT``, ``ERROR``, ``NOT_FOUND`` or ``FOUND``.

    Requesters can share a job id, so a matched lookup returns one row per requester.
    """
    lookups = read_table(spark, tables, "track_lookups")
    return resolve_lookups(lookups, tracking_view(spark, tables))


def requester_tracking_board(
    spark: SparkSession, tables: Tables, newest: int = 20
) -> DataFrame:
    """Return tracking rows for each requester's latest requests, with their total request count."""
    requests = read_table(spark, tables, "requests")
    totals = requests.groupBy("nip").agg(count("*").alias("request_count"))
    latest = top_n_per_key(requests, ["nip"], ["job_id"], newest, "recency").join(
        totals, "nip"
    )
    return latest.select(*REQUEST_KEY, "recency", *tracking_columns(), "request_count")


def status_at_lookup(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the tracking page's status and download link as of each lookup.

    Lookups and updates are unioned into one timeline per request, and the latest values by update
    id are forward-filled. The cost stays proportional to row count, even for a job polled for
    weeks.
    """
    lookups = read_table(spark, tables, "track_lookups").select(
        parse_integer(col("job_id")).alias("job_id"),
        col("looked_at").alias("moment"),
        lit(True).alias("is_lookup"),
        col("lookup_id").alias("event_id"),
    )
    updates = read_table(spark, tables, "request_updates").select(
        *REQUEST_KEY,
        col("updated_at").alias("moment"),
        lit(False).alias("is_lookup"),
        col("update_id").alias("event_id"),
        *(
            update_col.alias(name)
            for name, update_col in worker_update_columns().items()
        ),
    )
    order_cols = ["moment", "is_lookup", "event_id"]
    slices = Slices.fit(
        lookups.unionByName(updates, allowMissingColumns=True), ["job_id"], order_cols
    )
    requests = read_table(spark, tables, "requests").select(*REQUEST_KEY)
    matched_lookups = skew_join(lookups.distinct(), requests, slices).drop(SLICE_COL)
    timeline = with_measures(
        matched_lookups.unionByName(updates.distinct(), allowMissingColumns=True),
        REQUEST_KEY,
        order_cols,
        {f"winning_{name}": running_max(col(name)) for name in WORKER_COLUMNS},
        slices,
    )
    return timeline.filter("is_lookup").select(
        col("event_id").alias("lookup_id"),
        *REQUEST_KEY,
        *display_status_columns(
            col("winning_job_status"), col("winning_link_download")
        ),
    )


def request_turnaround(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute completion counts and exact turnaround percentiles by request date and type.

    Turnaround is the time from submission to the first completion update. Percentiles use the
    nearest-rank method, so each is an observed value.
    """
    group_cols = ["req_date", "doc_type"]
    requests = with_completion(
        with_doc_type(read_table(spark, tables, "requests")),
        read_table(spark, tables, "request_updates"),
    )
    completed_ms = epoch_millis(col("completed_at"))
    submitted_ms = col("job_id")
    wait_ms = when(completed_ms <= submitted_ms, 0).otherwise(
        try_subtract(completed_ms, submitted_ms)
    )
    wait_times = materialize(
        requests.select(*group_cols, *REQUEST_KEY, wait_ms.alias("wait"))
    )

    is_complete = col("wait").isNotNull()
    measures = {"rank": row_number(), "size": group_size()}
    ranked = with_measures(
        wait_times.filter(is_complete), group_cols, ["wait", *REQUEST_KEY], measures
    )

    def percentile(percent: int) -> Column:
        target_rank = integer_divide(col("size") * percent + 99, 100)
        return F.max(when(col("rank") == target_rank, col("wait")))

    return (
        ranked.unionByName(wait_times.filter(~is_complete), allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("request_count"),
            count("wait").alias("completed_count"),
            percentile(50).alias("p50_ms"),
            percentile(95).alias("p95_ms"),
            F.max("wait").alias("max_ms"),
        )
    )


def request_backlog_hourly(
    spark: SparkSession,
    tables: Tables,
    start: date = CYCLE_START,
    end: date = CYCLE_END,
) -> DataFrame:
    """Return the queue depth and oldest open job at each UTC hour, through the end of ``end``.

    A request is open from submission until its first completion update. Requests are converted to
    enqueue and dequeue events and aggregated by hour, so downstream steps process only one row
    per hour.
    """
    hour_count = ((end - start).days + 1) * 24 + 1
    start_seconds = int(datetime.combine(start, time(), UTC).timestamp())

    def ceil_to_hour_index(seconds: Column) -> Column:
        """Round epoch seconds up to an hour index. Null or too-late times map to ``hour_count``."""
        hour = ceil((seconds - start_seconds) / _HOUR_SECONDS)
        return greatest(least(hour, lit(hour_count)), lit(0)).cast("long")

    requests = with_completion(
        read_table(spark, tables, "requests"),
        read_table(spark, tables, "request_updates"),
    )
    queue_intervals = requests.select(
        "job_id",
        ceil_to_hour_index(col("job_id").cast("decimal(19,0)") / 1000).alias("enters"),
        ceil_to_hour_index(epoch_seconds(col("completed_at"))).alias("leaves"),
    ).filter(col("enters") < col("leaves"))
    queue_events = queue_intervals.selectExpr(
        "stack(2, enters, 1, NULL, leaves, -1, job_id) AS (hour, change, leaving_job)"
    )
    hourly_deltas = (
        queue_events.unionByName(
            spark.range(hour_count).toDF("hour"), allowMissingColumns=True
        )
        .groupBy("hour")
        .agg(F.sum("change").alias("change"), F.min("leaving_job").alias("leaving_job"))
    )
    # Job ids are submission times, so if any job is open, the smallest id not yet dequeued is the
    # oldest open job.
    open_requests = coalesce(
        F.sum("change").over(cumulative_frame(Window.orderBy("hour"))), lit(0)
    )
    min_remaining_job_id = F.min("leaving_job").over(
        preceding_frame(Window.orderBy(desc("hour")))
    )
    return (
        hourly_deltas.select(
            "hour",
            epoch_seconds_to_timestamp(
                col("hour") * _HOUR_SECONDS + start_seconds
            ).alias("hour_at"),
            open_requests.alias("open_requests"),
            when(open_requests > 0, min_remaining_job_id).alias("oldest_job_id"),
        )
        .filter(col("hour") < hour_count)
        .drop("hour")
    )
