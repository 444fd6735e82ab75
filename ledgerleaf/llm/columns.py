"""Column expressions shared by the corpus operators."""

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    expr,
    get,
    lit,
    make_valid_utf8,
    size,
    struct,
    transform,
    xxhash64,
)


def named(name: str) -> Column:
    """Reference a column by its literal name, quoted so dots are not parsed as field access."""
    return col(f"`{name.replace('`', '``')}`")


def text_of(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(named(name).cast("string")), lit(""))


def document_key(id_col: str, text_col: str) -> Column:
    """Build a composite join key from a document's ``id`` and a hash of its text.

    The key is never null and sorts by id. Including the hash ensures that rows with null or
    duplicate ids still join to the results for their own text.
    """
    return struct(named(id_col).alias("id"), xxhash64(named(text_col)).alias("digest"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute prefix sums (or running maxima, with ``greatest``) of non-negative numbers.

    Each pass doubles the range that an element covers. Appending to the result one element at a
    time would take quadratic time.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(values: Column) -> Column:
        powers_of_two = expr(f"array({', '.join(str(1 << bit) for bit in range(31))})")
        strides = F.filter(powers_of_two, lambda stride: stride < size(values))
        return aggregate(strides, values, scan_step)

    return bind_once(numbers, scan)
