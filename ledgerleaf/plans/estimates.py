"""Approximate ledger statistics built on sketches, so tasks shuffle summaries rather than rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    trunc,
    when,
)

from ledgerleaf.functions.dates import format_month, ordinal_to_date
from ledgerleaf.functions.money import CREDIT, DEBIT, normalize_payee
from ledgerleaf.operators.joins import fits_broadcast
from ledgerleaf.operators.ordered import cumulative_frame
from ledgerleaf.operators.skew import Slices, limit_scan_partitions, skew_join
from ledgerleaf.sources.schemas import LEDGER_KEY
from ledgerleaf.sources.tables import Tables, read_table
from ledgerleaf.workspace import materialize_with_metrics


def approx_active_accounts(
    spark: SparkSession, tables: Tables, log2_registers: int = 14
) -> DataFrame:
    """Count postings and estimate distinct accounts by branch and month, with ``ALL`` for totals.

    HyperLogLog sketches are built in one ledger scan and merged for the totals, so accounts are not
    double-counted. The default sketch size has a standard error of 0.8%.
    """
    month = trunc(ordinal_to_date(col("trdate")), "month").alias("month")
    sketch = hll_sketch_agg("tracct", log2_registers).alias("sketch")
    return (
        limit_scan_partitions(read_table(spark, tables, "ledger"))
        .groupBy("trbr", month)
        .agg(count("*").alias("postings"), sketch)
        .filter(col("month").isNotNull())
        .withColumn("branch", coalesce(col("trbr").cast("string"), lit("UNKNOWN")))
        .withColumn("txn_month", format_month(col("month")))
        .cube("branch", "txn_month")
        .agg(
            F.sum("postings").alias("posting_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("active_accounts"),
        )
        .fillna("ALL", ["branch", "txn_month"])
    )


def approx_amount_quantiles(
    spark: SparkSession,
    tables: Tables,
    percents: Sequence[int] = (25, 50, 75, 95, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate amount quantiles for each transaction code and debit/credit sign.

    Each result is an observed amount with a relative rank error of at most ``1 / accuracy``.
    Spark's sketch uses doubles, which lose precision on large amounts. Among the amounts that equal
    the estimate when cast to double, a second pass selects the one closest to the target rank.
    """
    group_cols = ["trancd", "glsign"]
    postings = (
        limit_scan_partitions(read_table(spark, tables, "ledger"))
        .filter(col("glsign").isin(DEBIT, CREDIT))
        .dropna(subset=["trancd", "amt"])
        .withColumn("rough", col("amt").cast("double"))
    )
    quantiles_expr = percentile_approx(
        "rough", [percent / 100 for percent in percents], accuracy
    )
    estimates, metrics = materialize_with_metrics(
        postings.groupBy(*group_cols).agg(
            quantiles_expr.alias("cuts"), count("*").alias("posting_count")
        ),
        groups=count("*"),
    )
    if fits_broadcast(spark, metrics["groups"]):
        with_quantiles = postings.join(broadcast(estimates), group_cols)
    else:
        with_quantiles = skew_join(
            postings, estimates, Slices.fit(postings, group_cols, LEDGER_KEY)
        )

    # Count amounts that match a quantile by exact value, and the rest by bucket between quantiles.
    amount_double = col("rough")
    quantiles = col("cuts")
    bucket = sum(
        (amount_double > quantiles[index]).cast("int") for index in range(len(percents))
    )
    candidate_amount = when(array_contains(quantiles, amount_double), col("amt"))
    counts = with_quantiles.groupBy(
        *group_cols, bucket.alias("stretch"), candidate_amount.alias("amount")
    ).count()

    rank_window = Window.partitionBy(*group_cols).orderBy(
        "stretch", asc_nulls_first("amount")
    )
    reaches_target_rank = col("last_rank") * 100 >= col("posting_count") * col("pct")
    nearest_amount = coalesce(
        F.min(when(reaches_target_rank, col("amount"))), F.max("amount")
    )
    return (
        counts.withColumn(
            "last_rank", F.sum("count").over(cumulative_frame(rank_window))
        )
        .join(estimates, group_cols)
        .select(
            "*",
            inline(
                arrays_zip(lit(list(percents)).alias("pct"), quantiles.alias("cut"))
            ),
        )
        .filter(col("amount").cast("double") == col("cut"))
        .groupBy(*group_cols, "pct", "posting_count")
        .agg(nearest_amount.alias("amount"))
    )


def approx_frequent_payees(
    spark: SparkSession, tables: Tables, min_share: float = 0.002
) -> DataFrame:
    """Find the most frequent payees (heavy hitters) of debit postings in a single ledger scan.

    Every payee with at least ``min_share`` of debit postings is returned, and none with less than
    half that share. The count error is at most ``min_share / 4`` of the total count.
    """
    top_k = math.ceil(2 / min_share)
    # A frequent-items sketch with m counters has an error below 3.5 / m of the total count.
    num_counters = math.ceil(3.5 / (min_share / 4))
    debits = limit_scan_partitions(read_table(spark, tables, "ledger")).filter(
        col("glsign") == DEBIT
    )
    top_payees = expr(f"approx_top_k(payee, {top_k}, {num_counters})")
    return (
        debits.select(normalize_payee(col("eftacc")).alias("payee"))
        .dropna()
        .agg(top_payees.alias("top"), count("*").alias("total_count"))
        .select(inline("top").alias("payee", "estimated_count"), "total_count")
        .filter(col("estimated_count") >= col("total_count") * (0.75 * min_share))
    )
