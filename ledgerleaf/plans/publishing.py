"""Batch jobs that publish requested reports as files under ``<out_dir>/reports``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from ledgerleaf.functions.documents import page_of
from ledgerleaf.functions.requests import COMPLETED, CSV, PDF
from ledgerleaf.operators.customers import build_account_headers, attach_header
from ledgerleaf.operators.documents import build_document_pages
from ledgerleaf.operators.joins import fits_broadcast
from ledgerleaf.operators.periods import (
    Demand,
    fit_account_slices,
    count_lines,
    prefilter_by_accounts,
    filter_valid_periods,
)
from ledgerleaf.operators.requests import report_name_column, with_doc_type
from ledgerleaf.operators.statements import LINE_COLUMNS, DISPLAY_SOURCE_COLUMNS
from ledgerleaf.operators.upserts import has_non_null_key, get_latest_per_key
from ledgerleaf.plans.defaults import GENERATED_AT
from ledgerleaf.reports.csv_text import CSV_HEADER, csv_record
from ledgerleaf.reports.publish import (
    export_csv,
    repartition_for_write,
    filter_doc_types,
    publish_reports,
    report_folder,
    build_report_lines,
    repartition_if_few_files,
)
from ledgerleaf.sources.schemas import LEDGER_KEY, REQUEST_KEY
from ledgerleaf.sources.tables import Tables, read_table
from ledgerleaf.workspace import materialize


def _get_owner_headers(
    spark: SparkSession,
    tables: Tables,
    requests: DataFrame,
    request_count: int | None = None,
) -> DataFrame:
    """Return ``build_account_headers`` rows covering at least the accounts in PDF requests."""
    pdf_requests = filter_doc_types(requests, (PDF,))
    accounts = read_table(spark, tables, "accounts")
    if fits_broadcast(
        spark, pdf_requests.count() if request_count is None else request_count
    ):
        # Each request has at most one account, so broadcast to avoid shuffling either large table.
        requested_accounts = broadcast(pdf_requests.select("acctno"))
        accounts = broadcast(accounts.join(requested_accounts, "acctno", "left_semi"))
    return build_account_headers(accounts, read_table(spark, tables, "demography"))


def get_document_headers(
    spark: SparkSession, tables: Tables, requests: DataFrame
) -> DataFrame:
    """Return the customer header for each PDF request. CSV files contain no customer details."""
    return attach_header(
        filter_doc_types(requests, (PDF,)), _get_owner_headers(spark, tables, requests)
    )


def get_lines_to_publish(
    spark: SparkSession, tables: Tables, requests: DataFrame
) -> DataFrame:
    """Return the report lines for the PDF and CSV ``requests``, with customer headers for PDFs."""
    owner_headers = _get_owner_headers(spark, tables, requests)
    return build_report_lines(
        filter_doc_types(requests), read_table(spark, tables, "ledger"), owner_headers
    )


def get_pending_request_lines(
    spark: SparkSession, tables: Tables, waiting: DataFrame
) -> DataFrame:
    """Return the report lines for pending requests of any type, scanning the ledger only once.

    Pending requests need only a small subset of the ledger. That subset is materialized and reused
    for all sampling, counting and line numbering.
    """
    demand = Demand.of(waiting)
    postings, slices = demand.extract(
        read_table(spark, tables, "ledger").select(*DISPLAY_SOURCE_COLUMNS)
    )
    owner_headers = _get_owner_headers(
        spark, tables, filter_valid_periods(waiting), demand.request_count
    )
    return build_report_lines(
        with_doc_type(waiting), postings, owner_headers, slices, demand
    )


def batch_csv_export(
    spark: SparkSession, tables: Tables, out_dir: str | None = None
) -> DataFrame:
    """Publish a CSV file for every CSV request that has lines, and return the files' records.

    Record 0 of a file is its header row, and record n is line n.
    """
    requests = filter_doc_types(read_table(spark, tables, "requests"), (CSV,))
    lines = materialize(
        build_report_lines(requests, read_table(spark, tables, "ledger"))
    )
    export_csv(repartition_if_few_files(lines), report_folder(spark, out_dir))
    records = lines.select(
        report_name_column("account_no").alias("report_name"),
        col("line_no").alias("record_no"),
        csv_record().alias("record_text"),
    )
    header_rows = records.filter(col("record_no") == 1).withColumns(
        {"record_no": lit(0), "record_text": lit(CSV_HEADER)}
    )
    return header_rows.unionByName(records)


def statement_csv_files(
    spark: SparkSession, tables: Tables, out_dir: str | None = None
) -> DataFrame:
    """Publish the same files as ``batch_csv_export``, but return a manifest instead of records."""
    requests = filter_doc_types(read_table(spark, tables, "requests"), (CSV,))
    return export_csv(
        build_report_lines(requests, read_table(spark, tables, "ledger")),
        report_folder(spark, out_dir),
    )


def preview_documents(
    spark: SparkSession, tables: Tables, generated_at: datetime = GENERATED_AT
) -> DataFrame:
    """Return the pages that ``batch_statement_documents`` would publish, without writing them."""
    requests = filter_doc_types(read_table(spark, tables, "requests"), (PDF,))
    return build_document_pages(
        get_lines_to_publish(spark, tables, requests), generated_at
    )


def batch_statement_documents(
    spark: SparkSession,
    tables: Tables,
    out_dir: str | None = None,
    generated_at: datetime = GENERATED_AT,
) -> DataFrame:
    """Publish a document for every PDF request that has lines, and return the documents' pages.

    Every page has the requester's stamp, the first has the customer header and the last the footer.
    """
    requests = filter_doc_types(read_table(spark, tables, "requests"), (PDF,))
    lines = materialize(get_lines_to_publish(spark, tables, requests))
    publish_reports(
        repartition_if_few_files(lines), report_folder(spark, out_dir), generated_at
    )
    return build_document_pages(lines, generated_at)


def statement_pdf_files(
    spark: SparkSession,
    tables: Tables,
    out_dir: str | None = None,
    generated_at: datetime = GENERATED_AT,
) -> DataFrame:
    """Render a letter-size, watermarked PDF file for every PDF request, and return the manifest.

    This is the cheapest way to publish documents, as lines are written directly to the files.
    """
    requests = filter_doc_types(read_table(spark, tables, "requests"), (PDF,))
    lines = get_lines_to_publish(spark, tables, requests)
    manifest = publish_reports(lines, report_folder(spark, out_dir), generated_at)
    return manifest.withColumn("page_count", page_of(col("line_count")))


def _read_completed_requests(spark: SparkSession, tables: Tables) -> DataFrame:
    """Read the ``COMPLETED`` PDF and CSV requests, whose reports have already been published."""
    return filter_doc_types(
        read_table(spark, tables, "requests").filter(col("job_status") == COMPLETED)
    )


def rebuild_report_folder(
    spark: SparkSession,
    tables: Tables,
    out_dir: str | None = None,
    generated_at: datetime = GENERATED_AT,
) -> DataFrame:
    """Publish every completed request's report from the stored ledger, and return the manifest.

    Use this to restore a lost report folder or backfill a new one.
    """
    lines = get_lines_to_publish(spark, tables, _read_completed_requests(spark, tables))
    return publish_reports(lines, report_folder(spark, out_dir), generated_at)


def republish_corrected_reports(
    spark: SparkSession,
    tables: Tables,
    out_dir: str | None = None,
    generated_at: datetime = GENERATED_AT,
) -> DataFrame:
    """Republish only the reports whose lines are changed by the pending ledger upserts.

    Each completed request that has lines afterwards gets a ``report_action``: ``CREATED`` if it had
    none before, ``KEPT`` if all lines are unchanged, else ``REPLACED``. Lines are only built for
    requests whose period contains an upsert that affects statement content.
    """
    requests = _read_completed_requests(spark, tables)
    ledger = read_table(spark, tables, "ledger").select(*DISPLAY_SOURCE_COLUMNS)
    corrections = materialize(
        _get_statement_affecting_upserts(
            ledger, read_table(spark, tables, "ledger_upserts")
        )
    )
    affected_requests = requests.join(
        count_lines(requests, corrections), REQUEST_KEY, "left_semi"
    )
    affected_requests = materialize(affected_requests)

    slices = fit_account_slices(ledger.unionByName(corrections))
    old_postings = prefilter_by_accounts(ledger, affected_requests)
    new_postings = old_postings.join(corrections, LEDGER_KEY, "left_anti").unionByName(
        corrections
    )
    owner_headers = _get_owner_headers(spark, tables, affected_requests)
    new_lines = materialize(
        build_report_lines(affected_requests, new_postings, owner_headers, slices)
    )
    changes = materialize(
        _find_changed_reports(
            build_report_lines(affected_requests, old_postings, slices=slices),
            new_lines,
        )
    )
    to_publish = repartition_for_write(
        new_lines.join(changes, REQUEST_KEY, "left_semi")
    )
    publish_reports(to_publish, report_folder(spark, out_dir), generated_at)

    old_line_counts = count_lines(requests, ledger).withColumnRenamed(
        "line_count", "lines_before"
    )
    action = (
        when(col("lines_before").isNull(), "CREATED")
        .when(col("changed_lines").isNull(), "KEPT")
        .otherwise("REPLACED")
    )
    return (
        old_line_counts.join(changes, REQUEST_KEY, "full")
        .withColumns(
            {
                "lines_after": coalesce("lines_after", "lines_before"),
                "report_action": action,
            }
        )
        .fillna(0, ["lines_before", "changed_lines"])
    )


def _get_statement_affecting_upserts(ledger: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the latest upsert per key if it inserts a posting or changes a displayed column."""
    display_values = struct(*DISPLAY_SOURCE_COLUMNS)
    latest_upserts = get_latest_per_key(
        writes.filter(has_non_null_key(LEDGER_KEY)), LEDGER_KEY, "upsert_id"
    )
    existing = ledger.join(
        writes.select(*LEDGER_KEY).distinct(), LEDGER_KEY, "left_semi"
    )
    joined = latest_upserts.join(
        existing.select(*LEDGER_KEY, display_values.alias("stored")), LEDGER_KEY, "left"
    )
    return joined.filter(~display_values.eqNullSafe(col("stored"))).select(
        *DISPLAY_SOURCE_COLUMNS
    )


def _find_changed_reports(old_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Return ``lines_after`` and ``changed_lines`` for reports with at least one changed line."""
    line_key = [*REQUEST_KEY, "line_no"]
    line = struct(*LINE_COLUMNS)
    return (
        new_lines.join(
            old_lines.select(*line_key, line.alias("old_line")), line_key, "left"
        )
        .groupBy(*REQUEST_KEY)
        .agg(
            count("*").alias("lines_after"),
            count_if(~line.eqNullSafe(col("old_line"))).alias("changed_lines"),
        )
        .filter(col("changed_lines") > 0)
    )
