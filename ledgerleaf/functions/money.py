"""Column expressions for posting amounts, debit/credit signs and counterparties.

Signs must match exactly: ``DB`` or a padded ``Db`` is neither a debit nor a credit.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_number,
    lit,
    nullif,
    trim,
    when,
)

DEBIT = "Db"
CREDIT = "Cr"


def sign_label(sign: Column) -> Column:
    """Map a sign to its statement label. Unknown signs pass through unchanged."""
    return when(sign == DEBIT, "DEBIT").when(sign == CREDIT, "CREDIT").otherwise(sign)


def format_amount(amount: Column, prefix: str = "Rp. ") -> Column:
    """Format an amount without precision loss (1234.5 -> ``Rp. 1,234.50``), preserving nulls."""
    return concat(lit(prefix), format_number(amount, 2))


def split_debit_credit(amount: Column, sign: Column) -> tuple[Column, Column]:
    """Return debit and credit columns: the amount where the sign matches, otherwise zero."""
    return when(sign == DEBIT, amount).otherwise(0), when(
        sign == CREDIT, amount
    ).otherwise(0)


def signed_amount(amount: Column, sign: Column) -> Column:
    """Return a posting's balance change, or zero if the amount is null or the sign is unknown."""
    change = when(sign == CREDIT, amount).when(sign == DEBIT, -amount)
    return coalesce(change, lit(0))


def normalize_payee(other_account: Column) -> Column:
    """Trim an internal or external counterparty account, returning null if blank."""
    return nullif(trim(other_account), lit(""))


def internal_account(other_account: Column) -> Column:
    """Return the counterparty's account number if it is internal to the bank, otherwise null."""
    trimmed = trim(other_account)
    return when(trimmed.rlike(r"\A[0-9]{1,18}\z"), trimmed.try_cast("bigint"))


def is_payment() -> Column:
    """Check whether a posting is a debit with a positive amount."""
    return (col("glsign") == DEBIT) & (col("amt") > 0)


def total(value: Column | str) -> Column:
    """Sum a column, returning zero instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))
