"""Merge and compare intervals without a pairwise self-join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    count,
    explode,
    expr,
    inline,
    length,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from ledgerleaf.operators.ordered import preceding_frame, preceding_min, with_measures
from ledgerleaf.workspace import materialize


def with_span_start(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    max_gap: Column | int,
) -> DataFrame:
    """Add ``span_start``, the start of the contiguous span containing each interval.

    An interval extends a span if it starts at most ``max_gap`` after an earlier one ends. Each
    key's intervals are sorted in a single task, so pre-aggregate them to one per day or other time
    step.
    """
    window = Window.partitionBy(*keys).orderBy(start, end)
    prev_max_end = F.max(end).over(preceding_frame(window))
    is_new_span = prev_max_end.isNull() | (col(start) > prev_max_end + max_gap)
    marked = intervals.withColumn("span_start", when(is_new_span, col(start)))
    return marked.withColumn("span_start", F.max("span_start").over(window))


def min_over_covering_intervals(
    intervals: DataFrame, key: str, start: str, end: str, value: str
) -> DataFrame:
    """For each interval, return the minimum ``value`` over same-key intervals that cover it.

    Intervals must be distinct, and each covers itself. Starts are ranked per key and the ranks are
    grouped into Fenwick tree blocks, so every rank prefix is the union of a few blocks. Each
    interval emits an update row for each block containing its rank and a query row for each block
    in its prefix. Within a block, a running minimum in descending end order answers all queries.
    Each interval therefore produces O(log n) rows, however many others it covers.
    """
    # Starts are distinct dates, so each window partition has at most one row per calendar day.
    start_window = Window.partitionBy(key).orderBy(start)
    ranks = (
        intervals.select(key, start)
        .distinct()
        .select(
            key,
            start,
            row_number().over(start_window).alias("rank"),
            count("*").over(Window.partitionBy(key)).alias("rank_count"),
        )
    )
    # Block b, with lowest set bit w, covers ranks b - w + 1 through b.
    rank = col("rank")
    width = expr("shiftleft(1, level)")
    update_block = (rank - 1).bitwiseOR(width - 1) + 1
    query_block = rank - rank % width
    operations = array(
        struct(update_block.alias("block"), lit(False).alias("asks")),
        struct(query_block.alias("block"), lit(True).alias("asks")),
    )
    levels = sequence(lit(0), length(F.bin("rank_count")) - 1)
    entries = materialize(
        intervals.join(ranks, [key, start])
        .withColumn("level", explode(levels))
        .select("*", inline(operations))
        .filter(
            (col("block").bitwiseAND(width) != 0) & (col("block") <= col("rank_count"))
        )
        .select(
            key,
            start,
            end,
            value,
            "block",
            "asks",
            bitwise_not(end).alias("latest_end_first"),
        )
    )
    running_min = preceding_min(when(~col("asks"), col(value)))
    block_minima = with_measures(
        entries,
        [key, "block"],
        ["latest_end_first", "asks", start],
        {"least": running_min},
    )
    return (
        block_minima.filter("asks")
        .groupBy(key, start, end)
        .agg(F.min("least").alias(value))
    )
