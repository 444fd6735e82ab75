"""Audit jobs that report which staff requested and received which customer data.

A request discloses the postings of its account and period once its status is ``COMPLETED``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    date_from_unix_date,
    datediff,
    expr,
    greatest,
    lit,
    log,
    pmod,
    sort_array,
    struct,
    try_divide,
    unix_date,
    when,
)

from ledgerleaf.functions.dates import date_to_ymd, integer_divide, ymd_to_date
from ledgerleaf.functions.money import total
from ledgerleaf.functions.requests import COMPLETED
from ledgerleaf.operators.intervals import with_span_start
from ledgerleaf.operators.ordered import row_number, with_measures
from ledgerleaf.operators.periods import join_daily_totals, filter_valid_periods
from ledgerleaf.operators.skew import Slices, skew_join
from ledgerleaf.sources.schemas import LEDGER_KEY, REQUEST_KEY
from ledgerleaf.sources.tables import Tables, read_table
from ledgerleaf.workspace import materialize, materialize_with_metrics

_HOUR_MILLIS = 3_600_000


def _read_disclosures(spark: SparkSession, tables: Tables) -> DataFrame:
    return filter_valid_periods(
        read_table(spark, tables, "requests").filter(col("job_status") == COMPLETED)
    )


def _read_requests_with_owner(spark: SparkSession, tables: Tables) -> DataFrame:
    """Read all requests with the account owner's ``cifno`` and ``is_exposed``, null if unmatched."""
    customers = read_table(spark, tables, "demography").select(
        "cifno", (col("pep") == "Y").alias("is_exposed")
    )
    owners = read_table(spark, tables, "accounts").join(customers, "cifno")
    return read_table(spark, tables, "requests").join(owners, "acctno", "left")


def disclosed_periods(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the contiguous date ranges disclosed in statements for each account.

    Periods are merged if they overlap or one starts the day after another ends.
    """
    requests = _read_disclosures(spark, tables).select(
        "acctno",
        "nip",
        ymd_to_date(col("start_date")).alias("start"),
        ymd_to_date(col("end_date")).alias("end"),
    )
    intervals = requests.groupBy("acctno", "start").agg(F.max("end").alias("end"))
    spans = with_span_start(intervals, ["acctno"], "start", "end", max_gap=1).drop(
        "end"
    )
    return (
        requests.join(spans, ["acctno", "start"])
        .groupBy("acctno", "span_start")
        .agg(
            date_to_ymd(F.max("end")).alias("span_end"),
            (datediff(F.max("end"), "span_start") + 1).alias("span_days"),
            F.count("*").alias("request_count"),
            count_distinct("nip").alias("requester_count"),
        )
        .withColumn("span_start", date_to_ymd(col("span_start")))
    )


def staff_access_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count the accounts, customers and statement lines requested per staff member and month.

    ``pep_requests`` counts requests about politically exposed customers. ``lines_disclosed`` counts
    a posting once per request that includes it; ``postings_disclosed`` counts distinct postings.
    """
    req_month = integer_divide(col("req_date"), 100).cast("int").alias("req_month")
    request_counts = (
        _read_requests_with_owner(spark, tables)
        .groupBy("nip", req_month)
        .agg(
            F.count("*").alias("request_count"),
            count_distinct("acctno").alias("account_count"),
            count_distinct("cifno").alias("customer_count"),
            count_if("is_exposed").alias("pep_requests"),
        )
    )
    # Requests cover whole days, so deduplicating by account and day also deduplicates postings.
    ledger = read_table(spark, tables, "ledger")
    disclosure_counts = (
        join_daily_totals(_read_disclosures(spark, tables), ledger)
        .groupBy("nip", req_month, "tracct", "trdate")
        .agg(
            F.sum("posting_count").alias("lines_disclosed"),
            F.max("posting_count").alias("postings_disclosed"),
        )
        .drop("tracct", "trdate")
    )
    combined = request_counts.unionByName(disclosure_counts, allowMissingColumns=True)
    return combined.groupBy("nip", "req_month").agg(
        *(total(name).alias(name) for name in combined.columns[2:])
    )


def posting_disclosure_trace(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the report count, requesters, and first and last request for each disclosed posting.

    These are identical for all postings of an account and day, so they are aggregated at that grain.
    """
    ledger = read_table(spark, tables, "ledger")
    first_request = F.min(struct(*REQUEST_KEY))
    daily_trace = (
        join_daily_totals(_read_disclosures(spark, tables), ledger)
        .groupBy("tracct", "trdate")
        .agg(
            F.count("*").alias("report_count"),
            sort_array(collect_set("nip")).alias("requesters"),
            first_request["job_id"].alias("first_job_id"),
            first_request["nip"].alias("first_nip"),
            F.max("job_id").alias("last_job_id"),
        )
    )
    slices = Slices.fit(ledger, ["tracct", "trdate"], ["trtime", "seq_numb"])
    return skew_join(ledger, daily_trace, slices).select(
        *LEDGER_KEY, *daily_trace.columns[2:]
    )


def unusual_requester_days(
    spark: SparkSession,
    tables: Tables,
    office_hours: Sequence[int] = (6, 20),
    long_period_days: int = 92,
    prior_days: float = 5.0,
    alert_score: float = 12.0,
) -> DataFrame:
    """Rank all staff members' active days by anomaly score against their individual baselines.

    Five signals are counted for each day: requests, distinct customers, requests about politically
    exposed customers, requests outside ``office_hours`` (UTC) and requests for long periods. The
    baseline is the staff member's leave-one-out daily mean, so a spike cannot mask itself. It is
    smoothed with ``prior_days`` days of the all-staff mean to stabilize short histories. A
    high-volume shared login is therefore compared with its own baseline.

    ``anomaly_score`` sums the Poisson log-likelihood ratios of the signals above baseline, and
    ``main_signal`` names the largest. ``is_suspicious`` flags scores of at least ``alert_score``.
    """
    hour = integer_divide(pmod("job_id", lit(24 * _HOUR_MILLIS)), _HOUR_MILLIS)
    period_days = (
        datediff(ymd_to_date(col("end_date")), ymd_to_date(col("start_date"))) + 1
    )
    signals = {
        "request_count": F.count("*"),
        "customer_count": count_distinct("cifno"),
        "pep_requests": count_if("is_exposed"),
        "off_hours_requests": count_if(
            (hour < office_hours[0]) | (hour >= office_hours[1])
        ),
        "long_period_requests": count_if(period_days > long_period_days),
    }
    daily_signals = (
        _read_requests_with_owner(spark, tables)
        .groupBy("nip", _request_day().alias("request_day"))
        .agg(*(signal.alias(name) for name, signal in signals.items()))
    )
    signal_scores = {
        name: _poisson_log_likelihood_ratio(col(name), col(f"usual_{name}"))
        for name in signals
    }
    score = F.round(sum(signal_scores.values()), 6)
    score_structs = (
        struct(signal_scores[name].alias("size"), lit(name).alias("name"))
        for name in signals
    )
    scored = _with_baselines(daily_signals, list(signals), prior_days).select(
        "nip",
        "request_day",
        score.alias("anomaly_score"),
        (score >= alert_score).alias("is_suspicious"),
        when(score > 0, greatest(*score_structs)["name"]).alias("main_signal"),
        *signals,
        F.round("usual_request_count", 3).alias("usual_request_count"),
    )
    with_sort_key = materialize(scored.withColumn("worst_first", -col("anomaly_score")))
    ranked = with_measures(
        with_sort_key,
        [],
        ["worst_first", "nip", "request_day"],
        {"anomaly_rank": row_number()},
    )
    return ranked.select("anomaly_rank", *scored.columns)


def _with_baselines(
    days: DataFrame, signals: Sequence[str], prior_days: float
) -> DataFrame:
    """Add ``usual_<signal>`` baseline columns to a DataFrame with one row per staff member and day."""
    days, global_means = materialize_with_metrics(
        days, **{name: avg(name) for name in signals}
    )
    staff_window = Window.partitionBy("nip")
    weight = F.count("*").over(staff_window) - 1 + prior_days
    baselines = {}
    for name in signals:
        other_days_sum = F.sum(name).over(staff_window) - col(name)
        baselines[f"usual_{name}"] = (
            other_days_sum + prior_days * (global_means[name] or 0)
        ) / weight
    return days.withColumns(baselines)


def _request_day() -> Column:
    """Return the stored request date, falling back to the job id's UTC date if it is invalid."""
    epoch_day = integer_divide(col("job_id"), 24 * _HOUR_MILLIS)
    in_date_range = epoch_day.between(0, unix_date(expr("DATE '9999-12-31'")))
    return coalesce(
        ymd_to_date(col("req_date")),
        date_from_unix_date(when(in_date_range, epoch_day).cast("int")),
    )


def _poisson_log_likelihood_ratio(count: Column, baseline: Column) -> Column:
    """Return the log-likelihood ratio of ``count`` against ``baseline``, or 0 if not above it."""
    return when(
        count > baseline, count * log(try_divide(count, baseline)) - (count - baseline)
    ).otherwise(0.0)
