"""Column expressions for statement layout: address, pagination, stamp and footer."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, least, lit, substring, when

from ledgerleaf.functions.dates import integer_divide
from ledgerleaf.functions.text import trim_unicode

UNKNOWN = "-"

# The first page fits fewer lines because it also contains the customer section.
FIRST_PAGE_LINES = 25
PAGE_LINES = 34


def join_address(*parts: Column) -> Column:
    """Join the non-null address parts with spaces and trim the result. Return ``-`` if empty."""
    address = trim_unicode(concat_ws(" ", *parts))
    return when(address != "", address).otherwise(UNKNOWN)


def page_of(
    line_no: Column, first_page: int = FIRST_PAGE_LINES, per_page: int = PAGE_LINES
) -> Column:
    """Return the 1-based page number of a line."""
    later_page = integer_divide(line_no - (first_page + 1), per_page) + 2
    return when(line_no <= first_page, 1).otherwise(later_page)


def row_on_page(line_no: Column) -> Column:
    """Return the 0-based row index of a line within its page."""
    later_page_row = (line_no - (FIRST_PAGE_LINES + 1)) % PAGE_LINES
    return when(line_no <= FIRST_PAGE_LINES, line_no - 1).otherwise(later_page_row)


def build_stamp_and_footer(nip: Column, generated_at: Column) -> tuple[Column, Column]:
    """Build the requester id stamp shown on every page and the footer for the last page."""
    timestamp_text = substring(
        generated_at.cast("string"), 1, len("yyyy-MM-dd HH:mm:ss")
    )
    return nip.cast("string"), concat(lit("Generated: "), timestamp_text)


def lines_on_page(line_no: Column, line_count: Column) -> Column:
    """Count the lines on the page containing ``line_no``, given ``line_count`` lines in total."""
    capacity = when(line_no <= FIRST_PAGE_LINES, FIRST_PAGE_LINES).otherwise(PAGE_LINES)
    return least(capacity, line_count - line_no + row_on_page(line_no) + 1)
