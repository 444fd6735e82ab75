"""Window functions that stay parallel on heavily skewed keys.

The window is evaluated on each slice of a key (see ``skew``). Each slice of a hot key is also
aggregated to one summary row. A second window over those few rows computes each slice's carry from
the other slices, such as the preceding row count or the running balance. Without hot keys the plan
is a plain window.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from ledgerleaf.operators.skew import SLICE_COL, Slices
from ledgerleaf.workspace import materialize


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into four steps so it can be evaluated per slice.

    ``within`` computes the value within one slice. ``summary`` aggregates a slice, given the sort
    key. ``carried`` derives each slice's carry from the summaries of the key's slices, and
    ``combine`` merges that carry with the within-slice value.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carried: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _add_carry(own: Column, carried: Column) -> Column:
    return own + coalesce(carried, lit(0))


def row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number within each key."""
    return WindowMeasure(
        within=lambda window: F.row_number().over(window).cast("long"),
        summary=lambda _: count("*"),
        carried=lambda counts, window: F.sum(counts).over(preceding_frame(window)),
        combine=_add_carry,
    )


def group_size() -> WindowMeasure:
    """Return a measure for the total row count of each key."""
    return WindowMeasure(
        within=lambda window: count("*").over(unbounded_frame(window)),
        summary=lambda _: count("*"),
        carried=lambda counts, window: F.sum(counts).over(unbounded_frame(window)),
        combine=lambda own, carried: coalesce(carried, own),
    )


def running_sum(value: Column) -> WindowMeasure:
    """Return a measure for the running sum of a non-null value, including the current row."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(cumulative_frame(window)),
        summary=lambda _: F.sum(value),
        carried=lambda sums, window: F.sum(sums).over(preceding_frame(window)),
        combine=_add_carry,
    )


def running_max(value: Column) -> WindowMeasure:
    """Return a measure for the running maximum, including the current row."""
    return WindowMeasure(
        within=lambda window: F.max(value).over(cumulative_frame(window)),
        summary=lambda _: F.max(value),
        carried=lambda maxima, window: F.max(maxima).over(preceding_frame(window)),
        combine=greatest,
    )


def preceding_min(value: Column) -> WindowMeasure:
    """Return a measure for the running minimum, excluding the current row."""
    return WindowMeasure(
        within=lambda window: F.min(value).over(preceding_frame(window)),
        summary=lambda _: F.min(value),
        carried=lambda minima, window: F.min(minima).over(preceding_frame(window)),
        combine=least,
    )


def previous_row(*columns: str) -> WindowMeasure:
    """Return a measure for the previous row's ``columns`` as a struct, null on a key's first row."""
    row = struct(*columns)
    return WindowMeasure(
        within=lambda window: lag(row).over(window),
        summary=lambda sort_key: max_by(row, sort_key),
        carried=lambda last_rows, window: lag(last_rows).over(window),
        combine=coalesce,
    )


def next_row(*columns: str) -> WindowMeasure:
    """Return a measure for the next row's ``columns`` as a struct, null on a key's last row."""
    row = struct(*columns)
    return WindowMeasure(
        within=lambda window: lead(row).over(window),
        summary=lambda sort_key: min_by(row, sort_key),
        carried=lambda first_rows, window: lead(first_rows).over(window),
        combine=coalesce,
    )


def with_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, WindowMeasure],
    slices: Slices | None = None,
) -> DataFrame:
    """Add one column per measure, partitioned by ``keys`` and sorted by ``order_by`` ascending.

    ``slices`` are fitted on ``df`` by default. Slices fitted on a cheaper table, or on a subset of
    ``keys``, also work. If ``df`` already has a slice column, as after a ``skew_join``, its shuffle
    is reused. The result includes that column, so a later join or window can reuse the partitioning.
    """
    slices = slices or Slices.fit(df, keys, order_by)
    sliced = slices.assign(df)
    window = Window.partitionBy(*keys, SLICE_COL).orderBy(*order_by)
    partial_measures = {
        name: measure.within(window) for name, measure in measures.items()
    }
    if not slices.any_hot:
        return sliced.withColumns(partial_measures)

    carries = _compute_slice_carries(
        sliced.filter(slices.is_hot()), keys, order_by, measures
    )
    if set(keys) == set(slices.keys) and _has_fixed_size(carries.schema):
        carries = broadcast(
            carries
        )  # One narrow row per slice, and the slice count is capped.
    else:
        carries = materialize(
            carries
        )  # Lets Spark pick the join strategy from the actual size.

    # Without the repartition, Spark would reuse an earlier shuffle on the keys alone.
    partitioned = (
        sliced
        if SLICE_COL in df.columns
        else sliced.repartition(*slices.keys, SLICE_COL)
    )
    same_slice = (
        col(name).eqNullSafe(col(f"_carry_{name}")) for name in [*keys, SLICE_COL]
    )
    return (
        partitioned.withColumns(partial_measures)
        .join(carries, reduce(operator.and_, same_slice), "left")
        .select(
            *sliced.columns,
            *(
                measure.combine(col(name), col(f"_carry_{name}")).alias(name)
                for name, measure in measures.items()
            ),
        )
    )


def _has_fixed_size(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_has_fixed_size(field.dataType) for field in data_type)
    return not isinstance(data_type, StringType | BinaryType | ArrayType | MapType)


def _compute_slice_carries(
    hot_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    """Return one row per slice with the values carried over from the key's other slices."""
    sort_key = struct(*order_by)
    window = Window.partitionBy(*keys).orderBy(SLICE_COL)
    return (
        hot_df.groupBy(*keys, SLICE_COL)
        .agg(
            *(
                measure.summary(sort_key).alias(name)
                for name, measure in measures.items()
            )
        )
        .withColumns(
            {
                name: measure.carried(col(name), window)
                for name, measure in measures.items()
            }
        )
        .toDF(*(f"_carry_{name}" for name in [*keys, SLICE_COL, *measures]))
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per key by ``order_by`` descending, ranked in ``rank_col``.

    Spark also applies the limit on the map side, so each task shuffles at most ``n`` rows of a
    hot key.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc, order_by))
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        col(rank_col) <= n
    )
