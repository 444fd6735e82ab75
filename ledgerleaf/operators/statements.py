"""Transform postings into numbered, formatted statement lines."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from ledgerleaf.functions.dates import date_to_ordinal, format_hms, ordinal_to_iso
from ledgerleaf.functions.money import format_amount, sign_label
from ledgerleaf.operators.ordered import group_size, row_number, with_measures
from ledgerleaf.operators.skew import Slices
from ledgerleaf.session import built_once
from ledgerleaf.sources.schemas import LEDGER_KEY, POSTING_ORDER

# The ledger columns needed to display and sort statement lines.
DISPLAY_SOURCE_COLUMNS = [*LEDGER_KEY, "trremk", "glsign", "amt"]

# Maps each statement line column to its report header.
LINE_HEADERS = {
    "line_no": "NO",
    "account_no": "NOMOR REKENING",
    "txn_date": "TANGGAL TRANSAKSI",
    "txn_time": "JAM TRANSAKSI",
    "description": "DESKRIPSI TRANSAKSI",
    "txn_type": "JENIS TRANSAKSI",
    "amount_text": "NOMINAL",
}
LINE_COLUMNS = list(LINE_HEADERS)


def filter_account(ledger: DataFrame, account: int) -> DataFrame:
    """Return the postings for one account."""
    return ledger.filter(col("tracct") == account)


def filter_period(ledger: DataFrame, start: date, end: date) -> DataFrame:
    """Return the postings from ``start`` to ``end``, inclusive.

    Converting the bounds rather than the column allows predicate pushdown.
    """
    return ledger.filter(
        col("trdate").between(date_to_ordinal(lit(start)), date_to_ordinal(lit(end)))
    )


@built_once
def display_columns() -> tuple[Column, ...]:
    """Return the six columns that a statement displays for each posting."""
    return (
        col("tracct").alias("account_no"),
        ordinal_to_iso(col("trdate")).alias("txn_date"),
        format_hms(col("trtime")).alias("txn_time"),
        col("trremk").alias("description"),
        sign_label(col("glsign")).alias("txn_type"),
        format_amount(col("amt")).alias("amount_text"),
    )


def format_statement_lines(
    numbered_postings: DataFrame, *leading_cols: Column | str
) -> DataFrame:
    """Format numbered postings as ``leading_cols`` followed by ``LINE_COLUMNS``."""
    return numbered_postings.select(*leading_cols, "line_no", *display_columns())


def add_line_numbers(
    postings: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = tuple(POSTING_ORDER),
    slices: Slices | None = None,
) -> DataFrame:
    """Add ``line_no`` and ``line_count`` within each statement, as identified by ``keys``."""
    measures = {"line_no": row_number(), "line_count": group_size()}
    return with_measures(postings, keys, order_by, measures, slices)


def get_account_postings(
    ledger: DataFrame, account: int, start: date, end: date
) -> DataFrame:
    """Return the postings for one account and period, with line numbers."""
    postings = filter_period(filter_account(ledger, account), start, end)
    return add_line_numbers(postings.select(*DISPLAY_SOURCE_COLUMNS), ["tracct"])
