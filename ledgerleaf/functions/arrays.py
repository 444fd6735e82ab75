"""Binary search over sorted array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    call_function,
    greatest,
    lit,
    log2,
    sequence,
    size,
    try_element_at,
    when,
)


def count_while(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the leading values that satisfy ``predicate``, using binary search.

    All matching values must precede all non-matching values. Returns 0 for a null array.
    """

    def advance(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(predicate(try_element_at(values, candidate)), candidate).otherwise(
            count
        )

    highest_bit = log2(greatest(size(values), lit(1)) + 0.5).cast("int")
    return aggregate(sequence(highest_bit, lit(0)), lit(0), advance)
