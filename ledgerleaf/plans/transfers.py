"""Jobs that analyze the graph of transfers between the bank's own accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, shiftleft, shiftright

from ledgerleaf.functions.dates import ordinal_to_date
from ledgerleaf.functions.money import internal_account, is_payment
from ledgerleaf.operators.graphs import earliest_arrivals, page_rank
from ledgerleaf.sources.tables import Tables, read_table

# The ``moment`` column packs the date into the high bits and the time into the low bits. The time
# is offset so that any signed 32-bit value sorts correctly.
_TIME_BITS = 32
_TIME_SHIFT = 2**31


def _read_internal_transfers(spark: SparkSession, tables: Tables) -> DataFrame:
    """Read payments to other accounts within the bank as edges from ``src`` to ``dst``."""
    payments = read_table(spark, tables, "ledger").filter(is_payment())
    endpoints = {"src": col("tracct"), "dst": internal_account(col("eftacc"))}
    return payments.withColumns(endpoints).filter(col("src") != col("dst"))


def exposed_funds_trace(
    spark: SparkSession, tables: Tables, min_amount: int = 1_000_000
) -> DataFrame:
    """Find accounts reachable from politically exposed customers, with the earliest arrival time.

    Paths can have any length, but each transfer must be strictly later than the previous one and
    at least ``min_amount``. The result tells investigators which statements to request.
    """
    event_time = (
        shiftleft(col("trdate").cast("long"), _TIME_BITS) + col("trtime") + _TIME_SHIFT
    )
    edges = (
        _read_internal_transfers(spark, tables)
        .filter((col("amt") >= min_amount) & ordinal_to_date(col("trdate")).isNotNull())
        .select("src", "dst", event_time.alias("moment"))
    )
    pep_customers = read_table(spark, tables, "demography").filter(col("pep") == "Y")
    sources = read_table(spark, tables, "accounts").join(
        pep_customers, "cifno", "left_semi"
    )
    return earliest_arrivals(edges, sources.select(col("acctno").alias("node"))).select(
        col("node").alias("acctno"),
        shiftright("moment", _TIME_BITS).cast("int").alias("reached_trdate"),
        (col("moment") % 2**_TIME_BITS - _TIME_SHIFT)
        .cast("int")
        .alias("reached_trtime"),
    )


def transfer_account_rank(
    spark: SparkSession, tables: Tables, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each account's PageRank and in-degree (number of payers) in the transfer graph.

    Edges are weighted by the number of transfers from payer to payee.
    """
    edges = (
        _read_internal_transfers(spark, tables)
        .groupBy("src", "dst")
        .agg(count("*").alias("weight"))
    )
    return page_rank(edges, iterations, damping).toDF(
        "acctno", "rank_score", "payer_count"
    )
