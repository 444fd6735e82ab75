"""Gapless IDs from a sequence that wraps around after its maximum value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerleaf.operators.ordered import row_number, with_measures
from ledgerleaf.operators.skew import SLICE_COL, Slices

MAX_ID = 2**63 - 1


def assign_sequence(
    df: DataFrame,
    order_by: Sequence[str],
    next_value: int,
    low: int = 1,
    high: int = MAX_ID,
) -> tuple[DataFrame, int]:
    """Add a ``sequence_id`` ordered by ``order_by``, and also return the next run's ``next_value``.

    ``df`` is evaluated more than once, so materialize it first if it is expensive to compute.
    """
    if not low <= next_value <= high:
        raise ValueError(
            f"The next value {next_value} is outside the sequence {low}..{high}."
        )
    size = high - low + 1
    start_offset = next_value - low
    row_count = df.count()
    slices = Slices.fit(df, [], order_by, row_count)
    numbered = with_measures(
        df, [], order_by, {"sequence_id": row_number()}, slices
    ).drop(SLICE_COL)
    # Use decimal literals, because the offset would overflow 64 bits just before it wraps.
    wrapped_id = expr(
        f"cast((sequence_id - 1 + {start_offset}BD) % {size}BD + {low}BD AS BIGINT)"
    )
    return (
        numbered.withColumn("sequence_id", wrapped_id),
        low + (start_offset + row_count) % size,
    )
