"""Publish one CSV or PDF file per request.

Each task renders and writes the lines in its partition without another shuffle. Line numbering
leaves a statement's lines co-located and sorted, so most reports are written in a single pass.
Larger reports are serialized in parallel as parts; for a PDF, prefix sums over the parts determine
their object numbers and offsets. The final step only concatenates the parts into the single file
that the requester downloads.
"""

from collections.abc import Callable, Iterator
from datetime import datetime

from pyarrow import RecordBatch
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, count, count_if, lit, when
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerleaf.functions.dates import integer_divide
from ledgerleaf.functions.documents import lines_on_page, page_of, row_on_page
from ledgerleaf.functions.requests import DOC_TYPES, PDF
from ledgerleaf.operators.documents import (
    header_on_first_line,
    stamp_and_footer_columns,
)
from ledgerleaf.operators.ordered import cumulative_frame, unbounded_frame
from ledgerleaf.operators.periods import Demand, match_requests
from ledgerleaf.operators.requests import report_name_column, with_doc_type
from ledgerleaf.operators.skew import Slices
from ledgerleaf.operators.statements import format_statement_lines
from ledgerleaf.reports import pdf_drawing
from ledgerleaf.reports.csv_text import render_csv_line
from ledgerleaf.reports.files import RECEIPT_SCHEMA, ReportWriter, batch_receipts
from ledgerleaf.session import built_once, task_count
from ledgerleaf.sources.schemas import REQUEST_KEY
from ledgerleaf.workspace import (
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
    qualify_uri,
    temporary_folder,
)

# Request columns that each line needs for publishing, in addition to the account.
REPORT_COLUMNS = [*REQUEST_KEY, "start_date", "end_date", "doc_type", "line_count"]

# Bytes of a report that a task buffers in memory.
PART_BYTES = 16 * 2**20

_PAGES_PER_RUN = 600


def report_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return the reports folder for a job's ``out_dir``."""
    return f"{resolve_output_folder(spark, out_dir)}/reports"


def filter_doc_types(
    requests: DataFrame, doc_types: tuple[str, ...] = DOC_TYPES
) -> DataFrame:
    """Normalize ``doc_type`` and filter requests to the given types."""
    return with_doc_type(requests).where(col("doc_type").isin(*doc_types))


def build_report_lines(
    requests: DataFrame,
    ledger: DataFrame,
    account_headers: DataFrame | None = None,
    slices: Slices | None = None,
    demand: Demand | None = None,
) -> DataFrame:
    """Build statement lines with ``REPORT_COLUMNS`` for requests with a normalized ``doc_type``.

    PDFs also need the output of ``build_account_headers``, attached to each report's first line.
    """
    postings = match_requests(
        requests, ledger, slices, numbered=True, details=account_headers, demand=demand
    )
    header_columns = [] if account_headers is None else header_on_first_line()
    return format_statement_lines(postings, *REPORT_COLUMNS, *header_columns)


def repartition_for_write(lines: DataFrame) -> DataFrame:
    """Repartition lines by request and page range. Row order does not affect the output files.

    The partition count is explicit because write cost depends on file count rather than data size.
    """
    page_group = integer_divide(page_of(col("line_no")), _PAGES_PER_RUN)
    partitioned = lines.repartition(
        task_count(lines.sparkSession), *REQUEST_KEY, page_group
    )
    return partitioned.sortWithinPartitions(*REQUEST_KEY, "line_no")


def repartition_if_few_files(stored_lines: DataFrame) -> DataFrame:
    """Apply ``repartition_for_write`` if there are too few input files to use all cores."""
    cores = stored_lines.sparkSession.sparkContext.defaultParallelism
    return (
        repartition_for_write(stored_lines)
        if len(stored_lines.inputFiles()) < cores
        else stored_lines
    )


def export_csv(
    lines: DataFrame, folder: str, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Publish the report lines of CSV requests and return a manifest (see ``publish_reports``)."""
    return _write_files(_render(lines, render_csv_line()), folder, part_bytes)


def publish_reports(
    lines: DataFrame, folder: str, generated_at: datetime, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Publish each report to ``folder`` as a CSV or PDF file, according to its ``doc_type``.

    ``lines`` is the output of ``build_report_lines`` with headers. A report overwrites its previous
    copy and leaves other files unchanged. Return a manifest of completed files with the request
    key, ``report_name``, ``location``, ``line_count`` and ``byte_count``. Requests with an
    unsupported type produce no file and report only their ``line_count``.
    """
    line_no = col("line_no")
    is_pdf = col("doc_type") == PDF
    _, footer = stamp_and_footer_columns(generated_at)
    customer_section = when(line_no == 1, pdf_drawing.draw_customer_section())
    pdf_text = concat_ws(
        "",
        when(row_on_page(line_no) == 0, pdf_drawing.draw_page_top(customer_section)),
        pdf_drawing.draw_line(),
        when(line_no == col("line_count"), pdf_drawing.draw_footer(footer)),
    )
    text = when(is_pdf, pdf_text).otherwise(render_csv_line())
    return _write_files(_render(lines, text), folder, part_bytes)


@built_once
def _position_columns() -> tuple[Column, ...]:
    """Return the columns that locate a line within its report.

    For unsupported document types, the first line represents the entire report.
    """
    line_no, line_count, doc_type = map(col, ["line_no", "line_count", "doc_type"])
    is_pdf = doc_type == PDF
    last_line_no = when(doc_type.isin(*DOC_TYPES), line_no).otherwise(line_count)
    return (
        *map(col, [*REQUEST_KEY, "line_no"]),
        (last_line_no + 1).alias("next_line_no"),
        line_count,
        when(line_no == 1, report_name_column("account_no")).alias("report_name"),
        when(is_pdf, page_of(line_no)).otherwise(0).alias("page_no"),
        when(is_pdf, lines_on_page(line_no, line_count))
        .otherwise(0)
        .alias("page_lines"),
    )


def _render(lines: DataFrame, text: Column) -> DataFrame:
    output_lines = lines.where(col("doc_type").isin(*DOC_TYPES) | (col("line_no") == 1))
    return output_lines.select(*_position_columns(), text.alias("text"))


def _with_extents(receipts: DataFrame) -> DataFrame:
    """Add each part's sheet and byte offsets and its report's totals.

    The window is cheap because each part is a single small row.
    """
    report_window = Window.partitionBy(*REQUEST_KEY).orderBy("line_no")
    extents = {}
    for unit, part_size in {
        "sheets": col("sheet_count"),
        "bytes": col("byte_count"),
    }.items():
        extents[f"{unit}_before"] = (
            F.sum(part_size).over(cumulative_frame(report_window)) - part_size
        )
        extents[f"{unit}_in_all"] = F.sum(part_size).over(
            unbounded_frame(report_window)
        )
    return receipts.withColumns(extents)


def _write_files(rendered_lines: DataFrame, folder: str, part_bytes: int) -> DataFrame:
    spark = rendered_lines.sparkSession
    folder_uri = qualify_uri(spark, folder)
    is_staged = col("staged_file").isNotNull()
    is_fragment = col("text").isNotNull()
    with temporary_folder(spark, folder) as staging_name:

        def apply_writer(writer_method: Callable, df: DataFrame) -> DataFrame:
            def process_partition(
                batches: Iterator[RecordBatch],
            ) -> Iterator[RecordBatch]:
                writer = ReportWriter(folder_uri, staging_name, part_bytes)
                return batch_receipts(writer_method(writer, batches))

            return df.mapInArrow(process_partition, from_arrow_schema(RECEIPT_SCHEMA))

        receipts, metrics = materialize_with_metrics(
            apply_writer(ReportWriter.write_parts, rendered_lines),
            unfinished=count_if(is_staged | is_fragment),
            fragments=count_if(is_fragment),
            paged=count("sheet_count"),
        )
        # Set the partition count explicitly, since each small row represents a large file part.
        if num_partitions := min(metrics["unfinished"], task_count(spark)):

            def repartition_and_sort(df: DataFrame, *keys: str) -> DataFrame:
                partitioned = df.repartition(num_partitions, *REQUEST_KEY, *keys)
                return partitioned.sortWithinPartitions(
                    *REQUEST_KEY, "region", "line_no"
                )

            parts = receipts.where(is_staged)
            if metrics["fragments"]:
                page_fragments = repartition_and_sort(
                    receipts.where(is_fragment), "page_no"
                )
                parts = parts.union(
                    apply_writer(ReportWriter.write_parts, page_fragments)
                )
            if metrics["fragments"] or metrics["paged"]:
                parts = apply_writer(
                    ReportWriter.number_sheets,
                    repartition_and_sort(_with_extents(parts), "line_no"),
                )
            receipts = receipts.union(
                materialize(
                    apply_writer(ReportWriter.join_parts, repartition_and_sort(parts))
                )
            )
    # Links are consumed outside this job, so they must not depend on the working directory.
    link_base = folder if folder.startswith("/") else folder_uri
    location = concat(lit(f"{link_base}/"), "report_name").alias("location")
    completed_reports = receipts.where(~is_staged & ~is_fragment)
    return completed_reports.select(
        *REQUEST_KEY, "report_name", location, "line_count", "byte_count"
    )
