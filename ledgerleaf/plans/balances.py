"""Jobs that compute balances. Accounts start at zero; credits are added and debits subtracted.

All sums use exact decimals. Except for per-line running balances, postings are pre-aggregated by
account and day, so window sizes are bounded by the number of days regardless of account activity.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    last_day,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    trunc,
    when,
)

from ledgerleaf.functions.dates import format_month, ordinal_to_date
from ledgerleaf.functions.money import format_amount, signed_amount, total
from ledgerleaf.operators.ordered import running_sum, cumulative_frame, with_measures
from ledgerleaf.operators.periods import (
    fit_account_slices,
    match_requests,
    snap_to_period_boundaries,
    prefilter_by_accounts,
    filter_valid_periods,
    with_running_totals,
)
from ledgerleaf.plans.defaults import CYCLE_END, CYCLE_START
from ledgerleaf.sources.schemas import LEDGER_KEY, POSTING_ORDER, REQUEST_KEY
from ledgerleaf.sources.tables import Tables, read_table


def statement_totals(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each request's opening and closing balances, line count, and debit and credit totals.

    Every request with an account and a valid period gets a row, even if it has no postings.
    """
    requests = filter_valid_periods(read_table(spark, tables, "requests"))
    request_count = requests.count()
    postings = snap_to_period_boundaries(
        read_table(spark, tables, "ledger"), requests, request_count
    )
    measure_cols = ["posting_count", "debit_total", "credit_total"]
    return (
        with_running_totals(requests, postings, measure_cols, request_count)
        .selectExpr(
            *REQUEST_KEY,
            "credit_total_before - debit_total_before AS opening_balance",
            "posting_count_within AS line_count",
            "debit_total_within AS debit_total",
            "credit_total_within AS credit_total",
        )
        .withColumn(
            "closing_balance", expr("opening_balance + credit_total - debit_total")
        )
    )


def statement_running_balances(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the running account balance for each line of every requested statement.

    The balance is computed once per posting over the account's full history, so it is the same in
    every statement that includes the posting.
    """
    requests = read_table(spark, tables, "requests")
    ledger = read_table(spark, tables, "ledger")
    slices = fit_account_slices(ledger)
    signed_amount_col = signed_amount(col("amt"), col("glsign")).alias("signed_amount")
    postings = with_measures(
        slices.assign(
            prefilter_by_accounts(ledger, requests).select(
                *LEDGER_KEY, signed_amount_col
            )
        ),
        ["tracct"],
        POSTING_ORDER,
        {"balance": running_sum(col("signed_amount"))},
        slices,
    )
    return match_requests(requests, postings, slices, numbered=True).select(
        *REQUEST_KEY,
        "line_no",
        "signed_amount",
        "balance",
        format_amount(col("balance")).alias("balance_text"),
    )


def _compute_balance_intervals(
    postings: DataFrame, date_col: Column, start: date, end: date
) -> DataFrame:
    """Compute totals and the closing balance for each account and day with postings.

    The balance is valid from ``held_from`` to ``held_to``, clipped to the period. Dates before the
    period are clamped to the day before ``start``, and dates after it to the day after ``end``.
    """
    day_before_start = lit(start - timedelta(days=1))
    day_after_end = lit(end + timedelta(days=1))
    daily_totals = (
        postings.filter(date_col.isNotNull())
        .groupBy(
            "tracct",
            least(greatest(date_col, day_before_start), day_after_end).alias("day"),
        )
        .agg(
            count("*").alias("posting_count"),
            F.sum(signed_amount(col("amt"), col("glsign"))).alias("net_amount"),
        )
    )
    account_window = Window.partitionBy("tracct").orderBy("day")
    return daily_totals.withColumns(
        {
            "balance": F.sum("net_amount").over(cumulative_frame(account_window)),
            "is_first": row_number().over(account_window) == 1,
            "held_from": greatest("day", lit(start)),
            "held_to": coalesce(lead("day").over(account_window), day_after_end) - 1,
        }
    )


def account_daily_balances(
    spark: SparkSession,
    tables: Tables,
    start: date = CYCLE_START,
    end: date = CYCLE_END,
) -> DataFrame:
    """Compute each account's end-of-day balances for the period, starting at its first posting.

    Balances are forward-filled on days without postings. Postings before the period count towards
    the balance; those with an invalid date are excluded.
    """
    intervals = _compute_balance_intervals(
        read_table(spark, tables, "ledger"), ordinal_to_date(col("trdate")), start, end
    )
    has_postings = col("balance_date") == col("day")
    return (
        intervals.filter(col("held_from") <= col("held_to"))
        .withColumn(
            "offset", explode(sequence(lit(0), datediff("held_to", "held_from")))
        )
        .withColumn("balance_date", date_add("held_from", "offset"))
        .select(
            "tracct",
            "balance_date",
            *(
                when(has_postings, col(name)).otherwise(0).alias(name)
                for name in ("posting_count", "net_amount")
            ),
            "balance",
        )
    )


def average_monthly_balances(
    spark: SparkSession,
    tables: Tables,
    start: date = CYCLE_START,
    end: date = CYCLE_END,
) -> DataFrame:
    """Compute the average, min and max daily balance and days overdrawn per account and month.

    A posting takes effect on its value date or, if that is invalid, on its posting date. The balance
    is zero before the first posting. Constant-balance intervals are weighted by their length rather
    than exploded into daily rows.
    """
    value_date = coalesce(
        ordinal_to_date(col("treffd")), ordinal_to_date(col("trdate"))
    )
    intervals = _compute_balance_intervals(
        read_table(spark, tables, "ledger"), value_date, start, end
    )
    balance = col("balance")
    month = col("month")
    days = col("days")
    initial_interval = struct(
        lit(start).alias("held_from"),
        (col("held_from") - 1).alias("held_to"),
        lit(0).cast("decimal(38,2)").alias("balance"),
    )
    interval_structs = array(
        struct("held_from", "held_to", balance), when(col("is_first"), initial_interval)
    )
    months = sequence(
        trunc("held_from", "month"), col("held_to"), expr("INTERVAL 1 MONTH")
    )
    clipped_end = least("held_to", last_day(month))
    return (
        intervals.select("tracct", inline(interval_structs))
        .filter(col("held_from") <= col("held_to"))
        .withColumn("month", explode(months))
        .withColumn("days", datediff(clipped_end, greatest("held_from", month)) + 1)
        .groupBy("tracct", month)
        .agg(
            (F.sum(balance * days) / F.sum(days))
            .cast("decimal(38,2)")
            .alias("average_balance"),
            F.min(balance).alias("min_balance"),
            F.max(balance).alias("max_balance"),
            total(when(balance < 0, days)).cast("int").alias("negative_days"),
        )
        .withColumn("month", format_month(month))
        .withColumnRenamed("month", "balance_month")
    )
