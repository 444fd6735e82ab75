"""Column expressions that format statement lines as CSV records."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, replace, when

from ledgerleaf.operators.statements import LINE_COLUMNS, LINE_HEADERS
from ledgerleaf.session import built_once

CSV_HEADER = ",".join(LINE_HEADERS.values())

_MAY_NEED_QUOTES = ("description", "txn_type", "amount_text")


def quote_csv_field(text: Column) -> Column:
    """Quote and escape a field only if it contains a comma, a double quote or a line break."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike('[,"\r\n]'), quoted).otherwise(text)


@built_once
def csv_record() -> Column:
    """Format a statement line as CSV with no trailing newline. Nulls become empty fields."""
    fields = (
        (
            quote_csv_field(col(name))
            if name in _MAY_NEED_QUOTES
            else col(name).cast("string")
        )
        for name in LINE_COLUMNS
    )
    return concat_ws(",", *(coalesce(field, lit("")) for field in fields))


def render_csv_line() -> Column:
    """Render a newline-terminated CSV record, prepending the header to a statement's first line."""
    header = when(col("line_no") == 1, CSV_HEADER + "\n")
    return concat_ws("", header, csv_record(), lit("\n"))
