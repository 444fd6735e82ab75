"""Transaction monitoring jobs that detect patterns in account and customer activity."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    floor,
    lag,
    lit,
    row_number,
    sequence,
    struct,
    trunc,
    when,
)

from ledgerleaf.functions.dates import (
    SECONDS_PER_DAY,
    format_month,
    ordinal_to_date,
    posting_epoch_seconds,
    epoch_seconds_to_timestamp,
    ymd_to_date,
)
from ledgerleaf.functions.money import is_payment, normalize_payee
from ledgerleaf.operators.ordered import cumulative_frame
from ledgerleaf.sources.tables import Tables, read_table
from ledgerleaf.workspace import materialize

_WEEK_SECONDS = 7 * SECONDS_PER_DAY


def dormant_account_reactivations(
    spark: SparkSession, tables: Tables, min_gap_days: int = 45
) -> DataFrame:
    """Return the reactivation dates of dormant accounts, with the request count during each gap.

    Staff lookups of a dormant account shortly before reactivation are a classic sign of fraud.
    """
    postings = read_table(spark, tables, "ledger").select(
        "tracct", ordinal_to_date(col("trdate")).alias("day"), lit(True).alias("posted")
    )
    requests = read_table(spark, tables, "requests").select(
        "acctno", ymd_to_date(col("req_date")), lit(False)
    )
    daily_counts = (
        postings.union(requests)
        .dropna()
        .groupBy("tracct", "day")
        .agg(
            count_if("posted").alias("posting_count"),
            count_if(~col("posted")).alias("requests"),
        )
    )
    window = Window.partitionBy("tracct").orderBy("day")
    prev_posting_day = lag("day").over(window)
    requests_in_gap = (
        col("requests_so_far") - col("requests") - lag("requests_so_far").over(window)
    )
    return (
        daily_counts.withColumn(
            "requests_so_far", F.sum("requests").over(cumulative_frame(window))
        )
        .filter(col("posting_count") > 0)
        .select(
            "tracct",
            col("day").alias("resumed_on"),
            prev_posting_day.alias("paused_after"),
            datediff("day", prev_posting_day).alias("gap_days"),
            "posting_count",
            requests_in_gap.alias("requests_in_gap"),
        )
        .filter(col("gap_days") >= min_gap_days)
    )


def _flag_single_account_customers(
    customers: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return customers that own accounts, flagged with ``has_one_account``.

    Duplicate rows count as multiple accounts. The result is materialized so that a later join with
    the accounts gets its own shuffles, which Spark needs to split a skewed customer's partition.
    """
    with_counts = customers.join(accounts.groupBy("cifno").count(), "cifno")
    has_one_account = F.sum("count").over(Window.partitionBy("cifno")) == 1
    return materialize(
        with_counts.withColumn("has_one_account", has_one_account).drop("count")
    )


def daily_turnover_over_profile(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the days when a customer's turnover across all accounts exceeded their declared limit.

    Turnover is the sum of absolute amounts. Customers whose declared limit is not a plain positive
    integer are excluded.
    """
    raw_limit = col("trx_normal_harian")
    limits = read_table(spark, tables, "demography").select(
        "cifno",
        when(raw_limit.rlike(r"\A[0-9]{1,18}\z"), raw_limit.try_cast("bigint")).alias(
            "daily_limit"
        ),
    )
    accounts = read_table(spark, tables, "accounts")
    accounts_with_limits = accounts.join(
        _flag_single_account_customers(limits.filter(col("daily_limit") > 0), accounts),
        "cifno",
    )
    daily_turnover = (
        read_table(spark, tables, "ledger")
        .filter(col("amt").isNotNull())
        .groupBy(
            col("tracct").alias("acctno"),
            ordinal_to_date(col("trdate")).alias("txn_day"),
        )
        .agg(F.sum(F.abs("amt")).alias("turnover"), count("*").alias("postings"))
        .filter(col("txn_day").isNotNull())
    )
    return (
        daily_turnover.join(accounts_with_limits, "acctno")
        # Single-account totals are already final, so drop days within the limit before the shuffle.
        .filter(~col("has_one_account") | (col("turnover") > col("daily_limit")))
        .groupBy("cifno", "txn_day")
        .agg(
            F.sum("turnover").alias("turnover"),
            F.max("daily_limit").alias("daily_limit"),
            F.sum("postings").alias("posting_count"),
            count("*").alias("account_count"),
        )
        .filter(col("turnover") > col("daily_limit"))
    )


def recurring_payments(
    spark: SparkSession, tables: Tables, min_months: int = 3
) -> DataFrame:
    """Find each account's payments of the same amount to the same payee in consecutive months."""
    payment_key = ["tracct", "payee", "amt"]
    monthly_payments = (
        read_table(spark, tables, "ledger")
        .filter(is_payment())
        .select(
            "tracct",
            normalize_payee(col("eftacc")).alias("payee"),
            "amt",
            trunc(ordinal_to_date(col("trdate")), "month").alias("month"),
        )
        .dropna()
        .groupBy(*payment_key, "month")
        .agg(count("*").alias("payments"))
    )
    # Gaps and islands: the month minus its row number is constant across consecutive months.
    island_id = add_months(
        "month", -row_number().over(Window.partitionBy(*payment_key).orderBy("month"))
    )
    return (
        monthly_payments.withColumn("run", island_id)
        .groupBy(*payment_key, "run")
        .agg(
            format_month(F.min("month")).alias("first_month"),
            format_month(F.max("month")).alias("last_month"),
            count("*").cast("int").alias("month_count"),
            F.sum("payments").alias("payment_count"),
        )
        .filter(col("month_count") >= min_months)
        .drop("run")
    )


def peak_debit_outflow(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each account's peak rolling 24-hour debit total and its end time (earliest on ties).

    Debits are pre-aggregated by second and partitioned by week, with the preceding day replicated
    into each week. This bounds a window partition to eight days at one row per second.
    """
    second = col("second")
    debits_by_second = (
        read_table(spark, tables, "ledger")
        .filter(is_payment())
        .groupBy(
            "tracct",
            posting_epoch_seconds(col("trdate"), col("trtime")).alias("second"),
        )
        .agg(F.sum("amt").alias("amount"), count("*").alias("debits"))
        .filter(second.isNotNull())
    )
    posting_week = floor(second / _WEEK_SECONDS)
    weeks = sequence(
        posting_week, floor((second + (SECONDS_PER_DAY - 1)) / _WEEK_SECONDS)
    )
    window = Window.partitionBy("tracct", "week").orderBy("second")

    def rolling_24h_sum(col_name: str) -> Column:
        # Subtracting cumulative sums takes linear time, whereas Spark recomputes a sliding frame
        # for each row.
        cumulative_sum = F.sum(col_name).over(cumulative_frame(window))
        cumulative_sum_24h_ago = F.sum(col_name).over(
            window.rangeBetween(Window.unboundedPreceding, -SECONDS_PER_DAY)
        )
        return cumulative_sum - coalesce(cumulative_sum_24h_ago, lit(0))

    rolling_totals = struct(
        rolling_24h_sum("amount").alias("total"),
        (-second).alias("earliness"),
        rolling_24h_sum("debits").alias("debits"),
    )
    return (
        debits_by_second.withColumn("week", explode(weeks))
        .withColumn("span", rolling_totals)
        .filter(col("week") == posting_week)
        .groupBy("tracct")
        .agg(F.max("span").alias("peak"))
        .select(
            "tracct",
            epoch_seconds_to_timestamp(-col("peak.earliness")).alias("peak_end"),
            col("peak.total").alias("peak_total"),
            col("peak.debits").alias("debit_count"),
        )
    )
