"""Read-only jobs that reconcile the published reports with the requests and the ledger.

They read the ``report_files`` table, or the report files in ``folder`` if it is given. A report is
*expected* if its request is ``COMPLETED`` and would also complete if it were processed now.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from ledgerleaf.functions.requests import COMPLETED, CSV, PDF
from ledgerleaf.operators.periods import match_requests, with_line_count
from ledgerleaf.operators.requests import with_outcome
from ledgerleaf.operators.statements import format_statement_lines
from ledgerleaf.reports.csv_text import csv_record
from ledgerleaf.reports.reading import CHUNK_BYTES, StoredReports
from ledgerleaf.sources.schemas import REQUEST_KEY
from ledgerleaf.sources.tables import Tables, read_table
from ledgerleaf.workspace import materialize


def _load_stored_reports(
    spark: SparkSession, tables: Tables, folder: str, chunk_bytes: int
) -> StoredReports:
    if folder:
        return StoredReports.in_folder(spark, folder, chunk_bytes)
    return StoredReports.in_table(
        read_table(spark, tables, "report_files"), chunk_bytes
    )


def _get_expected_reports(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the requests expected to have a report, with its ``line_count`` and ``file_name``."""
    completed = read_table(spark, tables, "requests").filter(
        col("job_status") == COMPLETED
    )
    routed = with_outcome(
        with_line_count(completed, read_table(spark, tables, "ledger"))
    )
    return routed.filter(col("outcome") == COMPLETED).withColumnRenamed(
        "report_name", "file_name"
    )


def report_folder_audit(
    spark: SparkSession,
    tables: Tables,
    folder: str = "",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Find ``MISSING`` reports, unexpected (``STRAY``) files and ``TRUNCATED`` files.

    Names must match exactly, and files with duplicate names are checked separately. A PDF is
    truncated unless it ends in ``%%EOF``, ignoring trailing whitespace. A CSV is truncated unless
    it has a header record plus at least ``expected_lines`` records.
    """
    stored_reports = _load_stored_reports(spark, tables, folder, chunk_bytes)
    is_complete = when(col("doc_type") == PDF, col("ends_like_pdf")).otherwise(
        col("records") > col("line_count")
    )
    files = materialize(
        stored_reports.files.join(stored_reports.summaries(), "file_id", "left")
    )
    expected = materialize(_get_expected_reports(spark, tables))
    # Spark can split a skewed file name in these two joins, but not in a single full outer join.
    audited_files = files.join(expected, "file_name", "left").withColumn(
        "problem", when(col("job_id").isNull(), "STRAY").when(~is_complete, "TRUNCATED")
    )
    file_names = files.select("file_name").distinct()
    missing = expected.join(file_names, "file_name", "left_anti").withColumn(
        "problem", lit("MISSING")
    )
    expected_lines = col("line_count").alias("expected_lines")
    return (
        audited_files.filter("problem IS NOT NULL")
        .unionByName(missing, allowMissingColumns=True)
        .select(
            "file_name",
            "file_id",
            "problem",
            *REQUEST_KEY,
            expected_lines,
            "byte_count"
        )
    )


def verify_published_statements(
    spark: SparkSession,
    tables: Tables,
    folder: str = "",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return the lines whose counts differ between an expected CSV file and the current ledger.

    This detects stale, modified and swapped reports. Text is compared exactly, but without the
    line number, so one missing line does not cause mismatches on all subsequent lines.
    """
    stored_reports = _load_stored_reports(spark, tables, folder, chunk_bytes)
    expected = _get_expected_reports(spark, tables).filter(col("doc_type") == CSV)
    matched_files = materialize(stored_reports.files.join(expected, "file_name"))
    file_records = stored_reports.records(matched_files).filter(
        "record_no > 0 AND record_text <> ''"
    )
    postings = match_requests(matched_files, read_table(spark, tables, "ledger"))
    lines = format_statement_lines(postings.withColumn("line_no", lit(0)), "file_id")
    ledger_records = lines.select("file_id", csv_record().alias("record_text"))

    line_text = expr("substr(record_text, instr(record_text, ',') + 1) AS line_text")
    differences = (
        file_records.unionByName(ledger_records, allowMissingColumns=True)
        .groupBy("file_id", line_text)
        .agg(
            count("record_no").alias("file_count"),
            count_if(col("record_no").isNull()).alias("ledger_count"),
        )
        .filter("file_count <> ledger_count")
    )
    return differences.join(matched_files, "file_id").select(
        "file_id", *REQUEST_KEY, "line_text", "file_count", "ledger_count"
    )
