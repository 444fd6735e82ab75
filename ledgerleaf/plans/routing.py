"""Dry-run jobs that determine the required work and the outcome for each stored request."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, expr, struct, when

from ledgerleaf.functions.dates import ordinal_to_date
from ledgerleaf.operators.intervals import min_over_covering_intervals
from ledgerleaf.operators.periods import (
    filter_valid_periods,
    with_running_totals,
    with_line_count,
    with_period,
)
from ledgerleaf.operators.requests import with_outcome
from ledgerleaf.operators.skew import Slices, skew_join
from ledgerleaf.sources.schemas import REQUEST_KEY
from ledgerleaf.sources.tables import Tables, read_table


def route_requests(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each request's line count, outcome and report name, regardless of its stored status.

    The outcome is the first that applies of ``INVALID_REQUEST`` (no account or an invalid date),
    ``NO_DATA``, ``INVALID_TYPE`` and ``COMPLETED``.
    """
    requests = read_table(spark, tables, "requests")
    ledger = read_table(spark, tables, "ledger")
    routed = with_outcome(with_line_count(requests, ledger))
    return routed.select(
        *REQUEST_KEY, "doc_type", "line_count", "outcome", "report_name"
    )


def empty_requests(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the well-formed requests that match no postings, with the reason.

    The reason is ``REVERSED_PERIOD``, ``NO_POSTINGS`` on the account at all, or ``QUIET_PERIOD``.
    ``QUIET_PERIOD`` rows suggest the nearest valid posting dates before and after the period.
    """
    requests = with_period(read_table(spark, tables, "requests"))
    well_formed_requests = requests.dropna(subset=["acctno", "first_day", "last_day"])
    first_day = col("first_day")
    last_day = col("last_day")
    reason = (
        when(first_day > last_day, "REVERSED_PERIOD")
        .when(col("history").isNull(), "NO_POSTINGS")
        .otherwise("QUIET_PERIOD")
    )
    valid_days = F.filter(
        "history.trdate", lambda day: ordinal_to_date(day).isNotNull()
    )
    return (
        with_running_totals(well_formed_requests, read_table(spark, tables, "ledger"))
        .filter(col("posting_count_within") == 0)
        .withColumn("days", when(first_day <= last_day, valid_days))
        .select(
            *REQUEST_KEY,
            "acctno",
            reason.alias("reason"),
            array_max(F.filter("days", lambda day: day < first_day)).alias(
                "previous_trdate"
            ),
            array_min(F.filter("days", lambda day: day > last_day)).alias(
                "next_trdate"
            ),
        )
    )


def reusable_requests(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the requests whose period is covered by an earlier request for the same account.

    The source is the first such request by ``job_id`` and ``nip``. Its lines can be filtered to
    fulfil the later request, or copied if ``same_period``.
    """
    period_key = ["acctno", "start_date", "end_date"]
    all_requests = read_table(spark, tables, "requests")
    valid_requests = filter_valid_periods(all_requests).select(
        *REQUEST_KEY, *period_key
    )
    request_struct = struct(*REQUEST_KEY, "start_date", "end_date")
    periods = valid_requests.groupBy(*period_key).agg(
        F.min(request_struct).alias("source")
    )
    sources = min_over_covering_intervals(
        periods, "acctno", "start_date", "end_date", "source"
    )

    source = col("source")
    same_period = expr("source.start_date = start_date AND source.end_date = end_date")
    return (
        skew_join(
            valid_requests, sources, Slices.fit(all_requests, period_key, REQUEST_KEY)
        )
        .filter(source < request_struct)
        .select(
            *REQUEST_KEY,
            "acctno",
            source["job_id"].alias("source_job_id"),
            source["nip"].alias("source_nip"),
            same_period.alias("same_period"),
        )
    )
