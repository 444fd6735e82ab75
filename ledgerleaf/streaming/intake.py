"""Streaming jobs that process request form submissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from ledgerleaf.functions.text import parse_integer
from ledgerleaf.operators.requests import FORM_COLUMNS, parse_forms
from ledgerleaf.sources.schemas import REQUEST_KEY
from ledgerleaf.sources.tables import Tables
from ledgerleaf.streaming.repeats import deduplicate_stream
from ledgerleaf.streaming.runner import AVAILABLE_NOW, Pace, StreamJob
from ledgerleaf.workspace import materialize


def stream_request_intake(
    spark: SparkSession,
    tables: Tables,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert valid forms into ``live_requests`` and append invalid ones to ``rejected_forms``.

    Each request takes its values from the accepted form with the highest ``form_id``, regardless
    of arrival order. ``form_count`` is its number of distinct accepted forms.
    """
    job = StreamJob(spark, "request_intake", tables, out_dir, pace)
    forms = parse_forms(deduplicate_stream(job.source("request_forms"), "form_id"))
    # Put each rejected form in its own group, so one query can feed both tables.
    rejected_id = when(~col("accepted"), col("form_id")).alias("rejected_id")
    aggregated = (
        forms.groupBy(*REQUEST_KEY, rejected_id)
        .agg(
            F.max(struct("form_id", *FORM_COLUMNS, "error_text")).alias("form"),
            count("*").alias("form_count"),
        )
        .select(*REQUEST_KEY, "form.*", "form_count")
    )
    request_schema = aggregated.select(
        *REQUEST_KEY, *FORM_COLUMNS, "form_id", "form_count"
    ).schema
    requests = job.keyed_table("live_requests", request_schema, REQUEST_KEY)
    rejected = job.log(
        "rejected_forms", aggregated.select("form_id", "error_text").schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(batch_df, spark)
        rejected.append(updates.filter(col("error_text").isNotNull()), batch_id)
        requests.upsert(updates.filter(col("error_text").isNull()), batch_id)

    job.run(aggregated, process_batch, "update")
    return requests.read()


def stream_requester_bursts(
    spark: SparkSession,
    tables: Tables,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    min_accounts: int = 5,
) -> DataFrame:
    """Maintain ``requester_bursts``: windows where one requester asked for many distinct accounts.

    Windows last ten minutes and slide every five. Accounts are deduplicated before counting, so
    the state store holds small rows and counters rather than growing sets.
    """
    job = StreamJob(spark, "requester_bursts", tables, out_dir, pace)
    key = ["nip", "window_start"]
    forms = (
        job.source("request_forms")
        .select(
            "form_id",
            "submitted_at",
            *(parse_integer(col(name)).alias(name) for name in ("nip", "acctno")),
        )
        .dropna()
    )

    def assign_windows(df: DataFrame, column: str) -> DataFrame:
        window = F.window("submitted_at", "10 minutes", "5 minutes")
        return df.select("nip", window["start"].alias("window_start"), column)

    distinct_accounts = deduplicate_stream(
        assign_windows(forms, "acctno"), *key, "acctno"
    )
    distinct_forms = assign_windows(deduplicate_stream(forms, "form_id"), "form_id")
    bursts = (
        distinct_accounts.unionByName(distinct_forms, allowMissingColumns=True)
        .groupBy(*key)
        .agg(
            count("acctno").alias("account_count"), count("form_id").alias("form_count")
        )
        .filter(col("account_count") >= min_accounts)
    )
    table = job.keyed_table("requester_bursts", bursts.schema, key)
    job.run(bursts, table.upsert, "update")
    return table.read()
