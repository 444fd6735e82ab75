"""Jobs that compute statement lines, for requests or for all accounts."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count

from ledgerleaf.functions.dates import epoch_millis, format_month, ordinal_to_date
from ledgerleaf.functions.documents import UNKNOWN
from ledgerleaf.operators.documents import paginate_lines
from ledgerleaf.operators.ordered import preceding_min, top_n_per_key, with_measures
from ledgerleaf.operators.periods import (
    fit_account_slices,
    match_requests,
    prefilter_by_accounts,
)
from ledgerleaf.operators.skew import SLICE_COL, Slices, skew_join
from ledgerleaf.operators.statements import (
    DISPLAY_SOURCE_COLUMNS,
    display_columns,
    filter_period,
    add_line_numbers,
    format_statement_lines,
)
from ledgerleaf.operators.upserts import has_non_null_key
from ledgerleaf.plans.customers import account_owner_headers
from ledgerleaf.plans.defaults import CYCLE_END, QUARTER_START
from ledgerleaf.sources.schemas import LEDGER_KEY, POSTING_ORDER, REQUEST_KEY
from ledgerleaf.sources.sinks import write_table
from ledgerleaf.sources.tables import Tables, read_table
from ledgerleaf.workspace import materialize_with_metrics, resolve_output_folder


def batch_statements(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return numbered, formatted statement lines for every request, regardless of status or type.

    Overlapping requests each include the postings they share. A request with no account, or with
    an invalid or reversed date range, produces no lines.
    """
    requests = read_table(spark, tables, "requests")
    ledger = read_table(spark, tables, "ledger")
    return format_statement_lines(
        match_requests(requests, ledger, numbered=True), *REQUEST_KEY
    )


def mini_statements(spark: SparkSession, tables: Tables, lines: int = 10) -> DataFrame:
    """Return each account's latest postings with a valid date, as lines numbered newest first."""
    valid_postings = read_table(spark, tables, "ledger").filter(
        ordinal_to_date(col("trdate")).isNotNull()
    )
    latest = top_n_per_key(valid_postings, ["tracct"], POSTING_ORDER, lines, "recency")
    return format_statement_lines(
        latest.withColumn("line_no", col("recency").cast("long"))
    )


def monthly_statement_run(
    spark: SparkSession,
    tables: Tables,
    out_dir: str | None = None,
    months: Sequence[str] = (),
) -> DataFrame:
    """Build paginated month-end statements for all accounts, with the owner's name on each line.

    Writes the ``monthly_statements`` table, partitioned by ``txn_month``. Pass ``months`` as
    ``yyyy-MM`` to overwrite only those partitions; the full table is returned either way. A
    reprocessed month with no remaining postings is cleared. Postings with an invalid date are
    excluded.
    """
    ledger = read_table(spark, tables, "ledger").select(*DISPLAY_SOURCE_COLUMNS)
    month = col("txn_month")
    if months:
        first_month, last_month = (
            date.fromisoformat(f"{bound}-01") for bound in (min(months), max(months))
        )
        ledger = filter_period(ledger, first_month, last_month + timedelta(days=30))
    postings = ledger.withColumn(
        "txn_month", format_month(ordinal_to_date(col("trdate")))
    )
    postings = postings.filter(month.isin(*months) if months else month.isNotNull())
    owner_names = account_owner_headers(spark, tables).selectExpr(
        "acctno AS tracct", "full_name"
    )

    slices = fit_account_slices(ledger)
    # Line numbering and the join share a single shuffle.
    numbered = add_line_numbers(postings, ["txn_month", "tracct"], slices=slices)
    enriched = numbered.join(
        slices.replicate(owner_names), ["tracct", SLICE_COL], "left"
    )
    paginated = paginate_lines(enriched.fillna(UNKNOWN, ["full_name"]))
    lines = paginated.select(
        "txn_month", "page_no", "line_no", *display_columns(), "full_name"
    )
    out_dir = resolve_output_folder(spark, out_dir)
    return write_table(lines, out_dir, "monthly_statements", ["txn_month"], only=months)


def customer_consolidated_statements(
    spark: SparkSession,
    tables: Tables,
    start: date = QUARTER_START,
    end: date = CYCLE_END,
) -> DataFrame:
    """Return one statement per customer, combining the postings of all their accounts.

    ``account_count`` counts all of the customer's accounts, including those with no postings.
    Postings of accounts without an owner are excluded.
    """
    ledger = read_table(spark, tables, "ledger")
    accounts = read_table(spark, tables, "accounts")
    customers = (
        accounts.groupBy("cifno")
        .agg(count("*").alias("account_count"))
        .join(read_table(spark, tables, "demography"), "cifno", "left_semi")
    )
    period_postings = filter_period(ledger, start, end).select(*DISPLAY_SOURCE_COLUMNS)
    owners = accounts.withColumnRenamed("acctno", "tracct")
    with_owners = skew_join(
        period_postings, owners, fit_account_slices(period_postings)
    ).drop(SLICE_COL)
    # Materialize the join because line numbering scans its input up to three times.
    postings, metrics = materialize_with_metrics(with_owners, postings=count("*"))
    order_cols = [*POSTING_ORDER, "tracct"]
    slices = Slices.fit(postings, ["cifno"], order_cols, metrics["postings"])
    numbered = add_line_numbers(
        skew_join(postings, customers, slices), ["cifno"], order_cols, slices
    )
    return numbered.select("cifno", "line_no", *display_columns(), "account_count")


def statements_as_of_request(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return point-in-time statements as of each request's submission, for disputes and audits.

    Each request sees the base ledger plus the upserts written up to its ``job_id`` timestamp.
    ``upsert_id`` identifies the upsert a line comes from, and is null for a base row.
    ``superseded`` indicates whether the posting has a later upsert.
    """
    requests = read_table(spark, tables, "requests")
    ledger = read_table(spark, tables, "ledger").select(*DISPLAY_SOURCE_COLUMNS)
    upserts = read_table(spark, tables, "ledger_upserts").filter(
        has_non_null_key(LEDGER_KEY)
    )
    # Include upsert_id in the sort key so a posting with many versions can be split across slices.
    all_rows = ledger.unionByName(upserts, allowMissingColumns=True)
    slices = Slices.fit(all_rows, ["tracct"], [*POSTING_ORDER, "upsert_id"])
    versions = _build_posting_versions(prefilter_by_accounts(ledger, requests), upserts)
    matched = match_requests(
        requests, versions, slices, ["shown_from", "shown_until"], numbered=True
    )
    superseded = col("shown_until").isNotNull().alias("superseded")
    return matched.select(
        *REQUEST_KEY, "line_no", *display_columns(), "upsert_id", superseded
    )


def _build_posting_versions(ledger: DataFrame, writes: DataFrame) -> DataFrame:
    """Return base rows and upserts, each with its validity interval in epoch milliseconds.

    A version is valid until any upsert with a higher ``upsert_id`` is written. Timestamps may be
    out of order relative to ids, so the interval ends at the minimum timestamp over all higher
    ids, which is not necessarily that of the next id.
    """
    timestamped = writes.select(
        *DISPLAY_SOURCE_COLUMNS,
        "upsert_id",
        bitwise_not("upsert_id").alias("newest_first"),
        epoch_millis(col("written_at")).alias("shown_from"),
    )
    upsert_versions = with_measures(
        timestamped.distinct(),
        LEDGER_KEY,
        ["newest_first"],
        {"shown_until": preceding_min(col("shown_from"))},
        Slices.fit(timestamped, LEDGER_KEY, ["newest_first"]),
    )
    first_upserts = timestamped.groupBy(*LEDGER_KEY).agg(
        F.min("shown_from").alias("shown_until")
    )
    base_versions = ledger.join(first_upserts, LEDGER_KEY, "left")
    return base_versions.unionByName(
        upsert_versions.drop("newest_first", SLICE_COL), allowMissingColumns=True
    )
