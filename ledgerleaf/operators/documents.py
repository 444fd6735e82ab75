"""Statement document content: paginated lines with a header, stamp and footer."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)

from ledgerleaf.functions.dates import utc_literal
from ledgerleaf.functions.documents import (
    FIRST_PAGE_LINES,
    PAGE_LINES,
    UNKNOWN,
    build_stamp_and_footer,
    page_of,
)
from ledgerleaf.functions.requests import PDF
from ledgerleaf.operators.customers import HEADER_COLUMNS
from ledgerleaf.operators.statements import LINE_COLUMNS
from ledgerleaf.sources.schemas import REQUEST_KEY


def paginate_lines(
    lines: DataFrame,
    first_page_size: int = FIRST_PAGE_LINES,
    page_size: int = PAGE_LINES,
) -> DataFrame:
    """Add a ``page_no`` column derived from ``line_no``."""
    return lines.withColumn(
        "page_no", page_of(col("line_no"), first_page_size, page_size)
    )


def stamp_and_footer_columns(generated_at: datetime) -> tuple[Column, Column]:
    """Return the stamp and footer columns for documents generated at the given UTC time."""
    return build_stamp_and_footer(col("nip"), utc_literal(generated_at))


def header_on_first_line() -> list[Column]:
    """Return header columns populated on a PDF's first line (``-`` if unknown), otherwise null."""
    is_first_pdf_line = (col("line_no") == 1) & (col("doc_type") == PDF)
    return [
        when(is_first_pdf_line, coalesce(name, lit(UNKNOWN))).alias(name)
        for name in HEADER_COLUMNS
    ]


def build_document_lines(lines: DataFrame, generated_at: datetime) -> DataFrame:
    """Build one row per line, adding the footer to the last. Expects the header on the first."""
    stamp, footer = stamp_and_footer_columns(generated_at)
    return paginate_lines(lines).select(
        *REQUEST_KEY,
        "page_no",
        *LINE_COLUMNS,
        stamp.alias("stamp"),
        *HEADER_COLUMNS,
        when(col("line_no") == col("line_count"), footer).alias("footer"),
    )


def build_document_pages(lines: DataFrame, generated_at: datetime) -> DataFrame:
    """Build one row per page, which keeps row size bounded for long documents."""
    stamp, footer = stamp_and_footer_columns(generated_at)
    return (
        paginate_lines(lines)
        .groupBy(*REQUEST_KEY, "page_no")
        .agg(
            page_of(F.max("line_count")).alias("page_count"),
            stamp.alias("stamp"),
            *(F.max(name).alias(name) for name in HEADER_COLUMNS),
            sort_array(collect_list(struct(*LINE_COLUMNS))).alias("page_lines"),
        )
        .withColumn("footer", when(col("page_no") == col("page_count"), footer))
    )
