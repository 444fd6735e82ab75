"""Range joins between requests and the ledger on account and period.

Period bounds are converted to ordinal dates and compared with the raw ``trdate``. This avoids
parsing, and a posting with an invalid date still matches any period that contains its numeric value.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    get,
    lit,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
)

from ledgerleaf.functions.arrays import count_while
from ledgerleaf.functions.dates import date_to_ordinal, ymd_to_date, ymd_to_ordinal
from ledgerleaf.functions.money import CREDIT, DEBIT, total
from ledgerleaf.operators.joins import (
    MAX_PUSHDOWN_VALUES,
    NARROW_ROW_BYTES,
    WIDE_ROW_BYTES,
    hint_build_side,
    prefilter_for_join,
    push_down_in_filter,
)
from ledgerleaf.operators.ordered import (
    preceding_frame,
    cumulative_frame,
    unbounded_frame,
)
from ledgerleaf.operators.skew import SLICE_COL, Slices, skew_join
from ledgerleaf.session import built_once
from ledgerleaf.sources.schemas import POSTING_ORDER, REQUEST_KEY
from ledgerleaf.workspace import materialize_with_metrics

_REQUEST_SLICE_COL = "_request_slice"
_DAY_SLICE_COL = "_day_slice"
_STATEMENT_KEY = ["tracct", *REQUEST_KEY]


@built_once
def _period_columns() -> dict[str, Column]:
    return {
        "first_day": ymd_to_ordinal(col("start_date")),
        "last_day": ymd_to_ordinal(col("end_date")),
    }


def with_period(requests: DataFrame) -> DataFrame:
    """Add the period bounds ``first_day`` and ``last_day`` as ordinal dates, null if invalid."""
    return requests.withColumns(_period_columns())


def filter_valid_periods(requests: DataFrame) -> DataFrame:
    """Keep the requests that can match a posting: those with an account and a valid date range."""
    return with_period(requests).filter("acctno IS NOT NULL AND first_day <= last_day")


def in_period() -> Column:
    """Return a predicate that checks whether ``trdate`` is within the period, inclusive."""
    return expr("first_day <= trdate AND trdate <= last_day")


def fit_account_slices(ledger: DataFrame) -> Slices:
    """Fit slices that split the largest accounts into ranges by posting order."""
    return Slices.fit(ledger, ["tracct"], POSTING_ORDER)


def prefilter_by_accounts(
    ledger: DataFrame, requests: DataFrame, request_count: int | None = None
) -> DataFrame:
    """Filter the ledger to the requested accounts, unless that would require a shuffle."""
    count = requests.count() if request_count is None else request_count
    return prefilter_for_join(ledger, requests.selectExpr("acctno AS tracct"), count)


@dataclass(frozen=True)
class Demand:
    """Statistics on the accounts and date ranges that requests cover, collected in one pass.

    ``spans`` holds the ``first_day`` and ``last_day`` requested for each ``tracct``. ``busiest`` is
    the maximum request count per account. Requests with no account or an invalid period are excluded.
    """

    spans: DataFrame
    account_count: int
    request_count: int
    busiest: int
    earliest: int
    latest: int

    @classmethod
    def of(cls, requests: DataFrame) -> "Demand":
        """Collect statistics for the given requests."""
        by_account = filter_valid_periods(requests).groupBy(
            col("acctno").alias("tracct")
        )
        spans, metrics = materialize_with_metrics(
            by_account.agg(
                F.min("first_day").alias("first_day"),
                F.max("last_day").alias("last_day"),
                F.count("*").alias("requests"),
            ),
            account_count=F.count("*"),
            request_count=F.sum("requests"),
            busiest=F.max("requests"),
            earliest=F.min("first_day"),
            latest=F.max("last_day"),
        )
        return cls(spans, **{name: value or 0 for name, value in metrics.items()})

    def extract(self, ledger: DataFrame) -> tuple[DataFrame, Slices]:
        """Materialize the requested postings in one ledger scan; return them and their slices."""
        ledger = ledger.filter(col("trdate").between(self.earliest, self.latest))
        if self.account_count <= MAX_PUSHDOWN_VALUES:
            ledger = push_down_in_filter(ledger, self.spans.select("tracct"))
        spans = hint_build_side(
            self.spans.withColumnRenamed("tracct", "asked"), self.account_count
        )
        matched = ledger.join(
            spans, (col("tracct") == col("asked")) & in_period(), "left_semi"
        )
        postings, metrics = materialize_with_metrics(matched, postings=F.count("*"))
        return postings, Slices.fit(
            postings, ["tracct"], POSTING_ORDER, metrics["postings"]
        )


def match_requests(
    requests: DataFrame,
    ledger: DataFrame,
    slices: Slices | None = None,
    visibility_cols: Sequence[str] = (),
    numbered: bool = False,
    details: DataFrame | None = None,
    demand: Demand | None = None,
) -> DataFrame:
    """Join each request to the postings for its account and period.

    Handles skew on both sides. A large account is split into slices, and a request is replicated
    only to those its period overlaps. A slice with very many requests is in turn replicated across
    several tasks, each handling a subset of the requests.

    ``visibility_cols`` optionally names the ledger's valid-from and valid-to columns. A posting
    then matches only if ``valid_from <= job_id < valid_to``, with null meaning unbounded.
    ``numbered`` adds each request's ``line_no`` and ``line_count``, reusing the join's partitioning.
    ``details`` supplies extra columns keyed by ``acctno``; unlike ``requests`` it is evaluated only
    once, so it can be expensive. Passing a ``demand`` that covers the requests avoids computing
    their statistics here.
    """
    if demand:
        request_count = demand.request_count
        earliest = demand.earliest
        latest = demand.latest
    else:
        request_count, earliest, latest = requests.agg(
            *_request_extent_aggregates()
        ).first()
    accounts = requests.selectExpr("acctno AS tracct")
    if slices is None:
        if request_count <= MAX_PUSHDOWN_VALUES:
            ledger = push_down_in_filter(ledger, accounts)
        slices = fit_account_slices(ledger)
    postings = slices.assign(ledger.filter(col("trdate").between(earliest, latest)))

    def replicate(periods: DataFrame) -> DataFrame:
        by_account = periods.withColumnRenamed("acctno", "tracct")
        return slices.replicate(by_account, between=("first_day", "last_day"))

    periods = filter_valid_periods(requests)
    base_replicas = replicate(periods)
    replicas = (
        base_replicas
        if details is None
        else replicate(periods.join(details, "acctno", "left"))
    )
    max_per_account = demand and demand.busiest
    max_hot_replicas = 0
    if slices.any_hot:
        max_requests_per_slice = (
            max_per_account or accounts.filter(slices.is_hot()).count()
        )
        max_hot_replicas = max_requests_per_slice * slices.hot_slice_count
    max_replicas = request_count + max_hot_replicas
    request_slices = Slices.fit(
        base_replicas,
        ["tracct", SLICE_COL],
        REQUEST_KEY,
        max_replicas,
        largest_key=max_per_account,
    )
    if numbered and max_hot_replicas:
        offsets = _compute_slice_offsets(
            base_replicas, postings.filter(slices.is_hot()), visibility_cols
        )
        replicas = replicas.join(
            hint_build_side(offsets, max_hot_replicas),
            [*_STATEMENT_KEY, SLICE_COL],
            "left",
        )

    join_keys = ["tracct", SLICE_COL, _REQUEST_SLICE_COL]
    row_bytes = NARROW_ROW_BYTES if details is None else WIDE_ROW_BYTES
    matches = (
        hint_build_side(
            request_slices.assign(replicas, _REQUEST_SLICE_COL), max_replicas, row_bytes
        )
        .join(request_slices.replicate(postings, _REQUEST_SLICE_COL), join_keys)
        .filter(_is_selected(visibility_cols))
    )
    return (_with_line_numbers(matches, join_keys) if numbered else matches).drop(
        SLICE_COL, _REQUEST_SLICE_COL
    )


@built_once
def _request_extent_aggregates() -> tuple[Column, Column, Column]:
    """Return aggregates for the request count and the earliest and latest requested days."""
    earliest = F.min(ymd_to_date(col("start_date")))
    latest = F.max(ymd_to_date(col("end_date")))
    return F.count("*"), date_to_ordinal(earliest), date_to_ordinal(latest)


def _is_selected(visibility_cols: Sequence[str]) -> Column:
    if not visibility_cols:
        return in_period()
    as_of, valid_from, valid_to = map(col, ["job_id", *visibility_cols])
    return (
        in_period()
        & (valid_from.isNull() | (valid_from <= as_of))
        & (valid_to.isNull() | (as_of < valid_to))
    )


def _compute_slice_offsets(
    replicas: DataFrame, hot_postings: DataFrame, visibility_cols: Sequence[str]
) -> DataFrame:
    """For each request and hot account slice, count its lines in earlier slices and in total.

    Periods cover whole days, so posting counts per slice and day are sufficient.
    """
    daily_counts = hot_postings.groupBy(
        "tracct", SLICE_COL, "trdate", *visibility_cols
    ).count()
    statement_window = Window.partitionBy(*_STATEMENT_KEY).orderBy(SLICE_COL)
    return (
        replicas.join(daily_counts, ["tracct", SLICE_COL])
        .filter(_is_selected(visibility_cols))
        .groupBy(*_STATEMENT_KEY, SLICE_COL)
        .agg(F.sum("count").alias("lines"))
        .withColumn(
            "lines_before", F.sum("lines").over(preceding_frame(statement_window))
        )
        .withColumn(
            "lines_in_all", F.sum("lines").over(unbounded_frame(statement_window))
        )
        .drop("lines")
    )


def _with_line_numbers(matches: DataFrame, layout: Sequence[str]) -> DataFrame:
    """Number each request's postings per slice, adding any ``_compute_slice_offsets`` offsets."""
    window = Window.partitionBy(*REQUEST_KEY, *layout).orderBy(*POSTING_ORDER)
    line_no = row_number().over(window).cast("long")
    line_count = F.count("*").over(unbounded_frame(window))
    if "lines_before" in matches.columns:
        line_no += coalesce("lines_before", lit(0))
        line_count = coalesce("lines_in_all", line_count)
    numbered = matches.withColumns({"line_no": line_no, "line_count": line_count})
    return numbered.drop("lines_before", "lines_in_all")


def compute_daily_totals(ledger: DataFrame) -> DataFrame:
    """Compute the posting count and the debit and credit totals per account and raw ``trdate``.

    Even a hot account has at most one row per day in the result, so it is safe to join or window
    by account. Spark prunes the input columns of unused totals.
    """
    amount, sign = col("amt"), col("glsign")
    return ledger.groupBy("tracct", "trdate").agg(
        F.count("*").alias("posting_count"),
        total(when(sign == DEBIT, amount)).alias("debit_total"),
        total(when(sign == CREDIT, amount)).alias("credit_total"),
    )


def join_daily_totals(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Join each request to the ``compute_daily_totals`` rows for its account and period.

    An account with very many requests is split across tasks, with its totals replicated to each.
    """
    request_count = requests.count()
    request_slices = Slices.fit(requests, ["acctno"], REQUEST_KEY, request_count)
    totals = compute_daily_totals(
        prefilter_by_accounts(ledger, requests, request_count)
    )
    replicas = request_slices.replicate(
        totals.withColumn("acctno", col("tracct")), _DAY_SLICE_COL
    ).drop("acctno")
    same_slice = (col("acctno") == col("tracct")) & (
        col(SLICE_COL) == col(_DAY_SLICE_COL)
    )
    return request_slices.assign(requests).join(replicas, same_slice & in_period())


def snap_to_period_boundaries(
    ledger: DataFrame, periods: DataFrame, request_count: int
) -> DataFrame:
    """Round ``trdate`` up to the account's next period boundary; drop postings after the last one.

    A period's boundaries are ``first_day - 1`` and ``last_day``. No posting crosses a boundary, so
    the totals before and within each period are unchanged, while ``compute_daily_totals`` produces
    one row per boundary instead of one per day. Null dates stay null.
    """
    boundaries_by_account = (
        periods.selectExpr("acctno", "explode(array(first_day - 1, last_day)) AS edge")
        .groupBy("acctno")
        .agg(sort_array(collect_set("edge")).alias("edges"))
    )
    # Spark only splits a skewed account if the join shares no shuffle with an aggregation. With
    # plain equality, this join would share shuffles with the per-account aggregations around it.
    same_account = col("tracct").eqNullSafe(col("acctno"))
    boundaries = col("edges")
    trdate = col("trdate")
    next_boundary = get(
        boundaries, count_while(boundaries, lambda boundary: boundary < trdate)
    )
    return (
        ledger.join(hint_build_side(boundaries_by_account, request_count), same_account)
        .filter(trdate.isNull() | (trdate <= try_element_at(boundaries, lit(-1))))
        .withColumn("trdate", when(trdate.isNotNull(), next_boundary))
        .select(*ledger.columns)
    )


def with_running_totals(
    periods: DataFrame,
    ledger: DataFrame,
    metric_cols: Sequence[str] = ("posting_count",),
    request_count: int | None = None,
) -> DataFrame:
    """Add per-account running sums of ``compute_daily_totals`` to requests with period columns.

    ``history`` lists each ``trdate`` with the cumulative sums of ``metric_cols``. Two lookups in it
    give ``<metric>_before`` and ``<metric>_within``, the totals before and within the period. The
    latter is zero for an invalid or reversed period. An account with very many requests is split
    across tasks.
    """
    request_count = periods.count() if request_count is None else request_count
    request_slices = Slices.fit(periods, ["acctno"], REQUEST_KEY, request_count)
    running_window = cumulative_frame(Window.partitionBy("tracct").orderBy("trdate"))
    histories = (
        compute_daily_totals(prefilter_by_accounts(ledger, periods, request_count))
        .withColumns({name: F.sum(name).over(running_window) for name in metric_cols})
        .groupBy(col("tracct").alias("acctno"))
        .agg(sort_array(collect_list(struct("trdate", *metric_cols))).alias("history"))
    )
    history, first_day, last_day = map(col, ["history", "first_day", "last_day"])
    boundary_totals = {
        "_before": get(
            history, count_while(history, lambda day: day["trdate"] < first_day) - 1
        ),
        "_through": get(
            history, count_while(history, lambda day: day["trdate"] <= last_day) - 1
        ),
    }
    sums = {}
    for name in metric_cols:
        opening, closing = (
            coalesce(f"{boundary}.{name}", lit(0)) for boundary in boundary_totals
        )
        sums[f"{name}_before"] = opening
        sums[f"{name}_within"] = when(
            first_day <= last_day, closing - opening
        ).otherwise(0)
    joined = skew_join(periods, histories, request_slices, "left")
    return (
        joined.withColumns(boundary_totals)
        .withColumns(sums)
        .drop(SLICE_COL, *boundary_totals)
    )


def with_line_count(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add each request's ``line_count`` without generating the lines."""
    counted = with_running_totals(with_period(requests), ledger)
    return counted.select(
        *requests.columns, col("posting_count_within").alias("line_count")
    )


def count_lines(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the key and ``line_count`` of each request with at least one line."""
    line_counts = with_line_count(requests, ledger).select(*REQUEST_KEY, "line_count")
    return line_counts.filter(col("line_count") > 0)
