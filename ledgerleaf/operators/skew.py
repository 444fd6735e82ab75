"""Mitigate data skew by splitting hot keys (accounts, jobs or customers) into slices across tasks.

Slice *fences* are range boundaries sampled from a hot key's sort order, about one slice apart.
A row's slice ID is the number of fences before it. Unlike random salting, this preserves ordering,
so a window can run on each slice independently (see ``ordered``), and a request for a period only
joins to the slices that overlap it (see ``periods``). Keys of normal size have no fences and are
not split. Sampling affects only load balancing, never the result.
"""

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode,
    from_json,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from ledgerleaf.session import task_count

SLICE_COL = "_slice"

# Keys with fewer rows than this are never split: task startup overhead would outweigh the work.
MIN_SLICE_ROWS_CONF_KEY = "spark.ledgerleaf.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 20_000

# Several slices per task balance the hash partitioning. The total is capped because fences are
# serialized with every task, and 10,000 of them take about 100 ms to load.
_SLICES_PER_TASK = 8
_MAX_SLICES = 32_768

_SAMPLES_PER_SLICE = 32
_TASK_WAVES = 3
_KEY_HASH_COL = "_key_hash"
_SALT_COL = "_salt"


def _key_hash(keys: Sequence[Column | str]) -> Column:
    return xxhash64(lit(0), *keys)


@dataclass(frozen=True)
class Slices:
    """Range boundaries for a table's hot keys. Their count scales with the cluster, not the data."""

    key_fields: StructType
    order_fields: StructType
    hot_key_hashes: frozenset[int] = frozenset()
    json_fences: tuple[str, ...] = ()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        row_count: int | None = None,
        row_cost: int = 1,
        largest_key: int | None = None,
    ) -> "Slices":
        """Sample ``df`` to compute slice boundaries. ``order_by`` should be unique within a key.

        Only the key and ordering columns are read. Pass an approximate ``row_count`` if ``df`` is
        expensive to count. ``row_cost`` is the relative cost of a row and reduces the minimum slice
        size by that factor. ``largest_key`` is the row count of the largest key, if known; sampling
        is skipped when it is small enough.
        """
        spark = df.sparkSession
        schemas = [
            StructType([df.schema[name] for name in names])
            for names in (keys, order_by)
        ]
        max_slices = min(_SLICES_PER_TASK * task_count(spark), _MAX_SLICES)
        min_slice_cost = int(
            spark.conf.get(MIN_SLICE_ROWS_CONF_KEY, str(_DEFAULT_MIN_SLICE_ROWS))
        )
        min_rows = max(1, min_slice_cost // row_cost)
        row_count = df.count() if row_count is None else row_count
        if (row_count if largest_key is None else largest_key) <= min_rows:
            return cls(*schemas)

        rows_per_slice = max(min_rows, math.ceil(row_count / max_slices))
        stride = max(1, rows_per_slice // _SAMPLES_PER_SLICE)
        # Unlike ``sample``, a hash filter is pushed down through joins and unions.
        sample = df.filter(xxhash64(*order_by) % stride == 0).select(
            _key_hash(keys).alias(_KEY_HASH_COL), *order_by
        )
        rank = row_number().over(Window.partitionBy(_KEY_HASH_COL).orderBy(*order_by))
        boundaries = (
            sample.withColumn("_rank", rank)
            .filter(col("_rank") % (rows_per_slice // stride) == 0)
            # If the row count was underestimated, hash ordering makes the limit drop boundaries
            # evenly across keys rather than leave some keys unsplit.
            .orderBy(xxhash64(_KEY_HASH_COL, "_rank"))
            .limit(2 * max_slices)
            .select(_KEY_HASH_COL, to_json(struct(_KEY_HASH_COL, *order_by)))
            .collect()
        )
        return cls(
            *schemas,
            frozenset(key_hash for key_hash, _ in boundaries),
            tuple(json_str for _, json_str in boundaries),
        )

    @property
    def keys(self) -> list[str]:
        """The names of the key columns."""
        return self.key_fields.names

    @property
    def any_hot(self) -> bool:
        """Whether any key is split into slices."""
        return bool(self.json_fences)

    @property
    def hot_slice_count(self) -> int:
        """The total number of slices across all hot keys."""
        return len(self.json_fences) + len(self.hot_key_hashes)

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return self._hash().isin(*sorted(self.hot_key_hashes))

    def assign(self, df: DataFrame, slice_col: str = SLICE_COL) -> DataFrame:
        """Add the slice ID column if it is missing. Within a key, IDs follow the sort order."""
        if slice_col in df.columns:
            return df
        if not self.any_hot:
            return df.withColumn(slice_col, lit(0))
        slice_id = self._count_fences(operator.lt, self.order_fields.names)
        return df.withColumn(slice_col, coalesce(when(self.is_hot(), slice_id), lit(0)))

    def replicate(
        self,
        df: DataFrame,
        slice_col: str = SLICE_COL,
        between: tuple[str, str] | None = None,
    ) -> DataFrame:
        """Replicate the rows of another table with the same key columns once per slice.

        ``between`` names two columns holding inclusive bounds on the first ordering column. If
        given, each row is replicated only to the slices that overlap its range.
        """
        if not self.any_hot:
            return df.withColumn(slice_col, lit(0))
        lower_cols, upper_cols = ([between[0]], [between[1]]) if between else ([], [])
        slice_range = sequence(
            self._count_fences(operator.lt, lower_cols),
            self._count_fences(operator.le, upper_cols),
        )
        slice_ids = when(self.is_hot(), slice_range).otherwise(array(lit(0)))
        return df.withColumn(slice_col, explode(slice_ids))

    def _hash(self) -> Column:
        return _key_hash([col(key.name).cast(key.dataType) for key in self.key_fields])

    def _count_fences(
        self, precedes: Callable[[Column, Column], Column], columns: Sequence[str]
    ) -> Column:
        """Count the boundaries that precede a row, using binary search.

        ``columns`` supply the row's values for the leading ordering columns.
        """
        fields = [
            StructField(_KEY_HASH_COL, LongType()),
            *self.order_fields.fields[: len(columns)],
        ]
        values = [self._hash(), *map(col, columns)]
        search_key = struct(
            *(v.cast(f.dataType).alias(f.name) for v, f in zip(values, fields))
        )
        # One JSON literal, constant-folded to an array, is far cheaper than many small literals.
        json_literal = lit(f"[{','.join(self.json_fences)}]")
        boundaries = sort_array(from_json(json_literal, ArrayType(StructType(fields))))
        steps = [
            1 << bit for bit in reversed(range(len(self.json_fences).bit_length()))
        ]

        def binary_search(target: Column) -> Column:
            def advance(index: Column, step: Column) -> Column:
                boundary = try_element_at(boundaries, index + step)
                return when(precedes(boundary, target), index + step).otherwise(index)

            return aggregate(lit(steps), lit(0), advance)

        # Pass the search key as a lambda argument so it is evaluated once, not at every step.
        return transform(array(search_key), binary_search)[0]


def skew_join(
    left: DataFrame, right: DataFrame, slices: Slices, how: str = "inner"
) -> DataFrame:
    """Inner or left join on ``slices.keys``, distributing the hot keys of ``left`` across tasks.

    The slice column stays in the result, so a window over it can reuse the join's shuffle.
    """
    return slices.assign(left).join(
        slices.replicate(right), [*slices.keys, SLICE_COL], how
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    row_count: int,
    how: str = "inner",
    largest_key: int | None = None,
) -> DataFrame:
    """Run an inner, left or semi ``skew_join`` on unordered rows, salting hot keys by row hash.

    Identical rows go to the same slice. Only hashes appear in the query plan, so confidential
    values do not leak into logs.
    """
    salted = left.withColumn(_SALT_COL, xxhash64("*"))
    slices = Slices.fit(salted, keys, [_SALT_COL], row_count, largest_key=largest_key)
    return skew_join(salted, right, slices, how).drop(SLICE_COL, _SALT_COL)


def repartition_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with fewer files than cores to parallelize expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if len(df.inputFiles()) < parallelism else df


def limit_scan_partitions(df: DataFrame) -> DataFrame:
    """Coalesce a scan to a few task waves before an aggregation with large partial results.

    The number of sketches or model sums to merge then scales with cluster size, not table size.
    """
    return df.coalesce(_TASK_WAVES * task_count(df.sparkSession))
