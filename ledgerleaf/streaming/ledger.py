"""Streaming jobs that process full-row ledger upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_subtract
from pyspark.sql.types import StructType

from ledgerleaf.functions.dates import epoch_millis
from ledgerleaf.functions.requests import COMPLETED
from ledgerleaf.operators.joins import prefilter_for_join, push_down_in_filter
from ledgerleaf.operators.periods import compute_daily_totals, match_requests
from ledgerleaf.operators.skew import Slices
from ledgerleaf.operators.upserts import has_non_null_key, get_latest_per_key
from ledgerleaf.sources.keyed import BATCH_ID_COLUMN
from ledgerleaf.sources.schemas import LEDGER, LEDGER_KEY
from ledgerleaf.sources.tables import Tables, read_table
from ledgerleaf.streaming.repeats import deduplicate_stream
from ledgerleaf.streaming.runner import AVAILABLE_NOW, Pace, StreamJob
from ledgerleaf.workspace import materialize, materialize_with_metrics

_ACCOUNT_DAY_KEY = ["tracct", "trdate"]
_DAILY_METRICS = ["posting_count", "debit_total", "credit_total"]
_ALERT_SCHEMA = """
    job_id BIGINT, nip BIGINT, upsert_id BIGINT,
    tracct BIGINT, trdate INT, trtime INT, seq_numb BIGINT, delay_ms BIGINT
"""


def _deduplicate_upserts(
    spark: SparkSession, writes: DataFrame, columns: list[str]
) -> tuple[DataFrame, int]:
    """Return the latest upsert per key, with its id as ``last_upsert_id``, and the row count."""
    latest = get_latest_per_key(
        writes.filter(has_non_null_key(LEDGER_KEY)), LEDGER_KEY, "upsert_id"
    )
    postings = latest.select(*columns, col("upsert_id").alias("last_upsert_id"))
    postings, counts = materialize_with_metrics(postings, spark, postings=F.count("*"))
    return postings, counts["postings"]


def _with_null_upsert_id(ledger: DataFrame) -> DataFrame:
    return ledger.withColumn("last_upsert_id", lit(None).cast("long"))


def _prune_to_batch(
    df: DataFrame, postings: DataFrame, posting_count: int
) -> DataFrame:
    """Prune the scan of a key-sorted table to the accounts and dates in the batch."""
    date_filtered = push_down_in_filter(df, postings.select("trdate").distinct())
    return prefilter_for_join(date_filtered, postings.select("tracct"), posting_count)


def _filter_newer_postings(postings: DataFrame, existing: DataFrame) -> DataFrame:
    """Drop postings already in ``existing`` with an equal or higher ``last_upsert_id``."""
    applied = existing.select(*LEDGER_KEY, col("last_upsert_id").alias("applied_id"))
    joined = postings.join(
        applied.filter(col("applied_id").isNotNull()), LEDGER_KEY, "left"
    )
    is_newer = coalesce(col("last_upsert_id") > col("applied_id"), lit(True))
    return joined.filter(is_newer).select(*postings.columns)


def stream_ledger_upserts(
    spark: SparkSession,
    tables: Tables,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Apply the upsert stream to ``live_ledger``, a copy of the ledger.

    Each row stores its ``last_upsert_id``, so stale or duplicate upserts are ignored without any
    streaming state. Upserts with a null key column go to ``rejected_writes``.
    """
    job = StreamJob(spark, "ledger_upserts", tables, out_dir, pace)
    upserts = job.source("ledger_upserts")
    ledger = job.seeded_table(
        "live_ledger",
        _with_null_upsert_id(read_table(spark, tables, "ledger")),
        LEDGER_KEY,
    )
    rejected = job.keyed_table("rejected_writes", upserts.schema, ["upsert_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected.upsert(
            batch_df.filter(~has_non_null_key(LEDGER_KEY)).distinct(), batch_id
        )
        postings, count = _deduplicate_upserts(spark, batch_df, LEDGER.names)
        existing = _prune_to_batch(ledger.read(before=batch_id), postings, count)
        ledger.upsert(_filter_newer_postings(postings, existing), batch_id)

    job.run(upserts, process_batch)
    return ledger.read()


def stream_account_day_totals(
    spark: SparkSession,
    tables: Tables,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update ``account_day_totals`` as postings are inserted and corrected.

    Each batch adds its postings to the totals and retracts the ones they replace. To support this,
    the narrow table ``counted_postings`` stores each posting's latest contribution.
    """
    job = StreamJob(spark, "account_day_totals", tables, out_dir, pace)
    columns = [*LEDGER_KEY, "glsign", "amt"]
    ledger = read_table(spark, tables, "ledger").select(*columns)
    contributions = job.seeded_table(
        "counted_postings", _with_null_upsert_id(ledger), LEDGER_KEY
    )
    totals = job.seeded_table(
        "account_day_totals", compute_daily_totals(ledger), _ACCOUNT_DAY_KEY
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        postings, count = _deduplicate_upserts(spark, batch_df, columns)
        prev_contributions = _prune_to_batch(
            contributions.read(before=batch_id), postings, count
        )
        existing = materialize(
            prev_contributions.join(postings, LEDGER_KEY, "left_semi")
        )
        contributions.upsert(_filter_newer_postings(postings, existing), batch_id)

        added = contributions.changes_of(batch_id)
        replaced = existing.join(added, LEDGER_KEY, "left_semi")
        prev_totals = _prune_to_batch(totals.read(before=batch_id), added, count)
        totals.upsert(_compute_updated_totals(prev_totals, added, replaced), batch_id)

    job.run(job.source("ledger_upserts"), process_batch)
    return totals.read()


def _compute_updated_totals(
    totals: DataFrame, added: DataFrame, replaced: DataFrame
) -> DataFrame:
    """Return updated totals for each account and day with added or replaced postings."""
    affected = totals.join(
        added.select(*_ACCOUNT_DAY_KEY).distinct(), _ACCOUNT_DAY_KEY, "left_semi"
    )
    retractions = compute_daily_totals(replaced).withColumns(
        {name: col(name) * -1 for name in _DAILY_METRICS}
    )
    combined = affected.unionByName(compute_daily_totals(added)).unionByName(
        retractions
    )
    return combined.groupBy(*_ACCOUNT_DAY_KEY).agg(
        *(F.sum(name).alias(name) for name in _DAILY_METRICS)
    )


def stream_stale_statements(
    spark: SparkSession,
    tables: Tables,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append to ``stale_alerts`` when an upsert affects a previously requested statement.

    Each upsert produces one alert per matching completed request, with the delay between the two
    in milliseconds. The request table is reloaded for every batch.
    """
    job = StreamJob(spark, "stale_statements", tables, out_dir, pace)
    upserts = (
        job.source("ledger_upserts")
        .filter(has_non_null_key(LEDGER_KEY))
        .select(
            "upsert_id",
            *LEDGER_KEY,
            epoch_millis(col("written_at")).alias("written_ms")
        )
    )
    alerts = job.log("stale_alerts", StructType.fromDDL(_ALERT_SCHEMA))

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        new_upserts, counts = materialize_with_metrics(
            batch_df, spark, writes=F.count("*")
        )
        accounts = new_upserts.selectExpr("tracct AS acctno")
        requests = prefilter_for_join(
            read_table(spark, tables, "requests"), accounts, counts["writes"]
        )
        completed = requests.filter(col("job_status") == COMPLETED)
        slices = Slices.fit(
            new_upserts, ["tracct"], ["trdate", "upsert_id"], counts["writes"]
        )
        matches = match_requests(completed, new_upserts, slices).filter(
            "written_ms > job_id"
        )
        alerts.append(
            matches.withColumn("delay_ms", try_subtract("written_ms", "job_id")),
            batch_id,
        )

    job.run(deduplicate_stream(upserts, "upsert_id"), write_alerts)
    return alerts.read().drop(BATCH_ID_COLUMN)
