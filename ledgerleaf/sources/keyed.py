"""Parquet tables for streaming and incremental jobs, with one directory per batch.

Spark may replay a batch after a restart. Writes are idempotent: a replayed batch reads the table
state that preceded it and overwrites its own directory, so no rows are lost or double-counted.
"""

import math
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from ledgerleaf.operators.upserts import get_latest_per_key
from ledgerleaf.workspace import is_file, glob_paths

BATCH_ID_COLUMN = "batch_id"
TOMBSTONE_COLUMN = "is_removed"
COMPACT_EVERY = 50

_BEFORE_FIRST_BATCH = -1
_SNAPSHOT_CHANGE_RATIO = 0.25


def _glob_ids_above(batch_id: int | None) -> str:
    """Build a glob pattern matching ids greater than ``batch_id``, to skip older batches."""
    if batch_id is None or batch_id < 0:
        return "*"
    digits = str(batch_id)
    same_length_patterns = (
        f"{digits[:i]}[{int(digit) + 1}-9]{'?' * (len(digits) - i - 1)}"
        for i, digit in enumerate(digits)
        if digit != "9"
    )
    return "{" + ",".join([*same_length_patterns, "?" * len(digits) + "?*"]) + "}"


class BatchLog:
    """An append-only table, stored as plain Parquet partitioned by ``batch_id``."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch and commit it with a ``_SUCCESS`` marker."""
        writer = df.select(*self.schema.names).write.mode("overwrite")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.parquet(self._path(batch_id))

    def append_row(self, batch_id: int, **values: object) -> None:
        """Write a single-row batch."""
        columns = (
            lit(values[c.name]).cast(c.dataType).alias(c.name) for c in self.schema
        )
        self.append(self.spark.range(1, numPartitions=1).select(*columns), batch_id)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return is_file(self.spark, f"{self._path(batch_id)}/_SUCCESS")

    def batch_ids(
        self, after: int | None = None, before: int | None = None
    ) -> list[int]:
        """Return the committed batch ids in ascending order. Both bounds are exclusive."""
        markers = glob_paths(
            self.spark, f"{self._path(_glob_ids_above(after))}/_SUCCESS"
        )
        ids = (int(marker.split("/")[-2].partition("=")[2]) for marker in markers)
        low = -math.inf if after is None else after
        high = math.inf if before is None else before
        return sorted(batch_id for batch_id in ids if low < batch_id < high)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all committed ones by default) with a ``batch_id`` column."""
        batch_ids = self.batch_ids() if batch_ids is None else batch_ids
        schema = StructType([*self.schema, StructField(BATCH_ID_COLUMN, LongType())])
        if not batch_ids:
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*map(self._path, batch_ids))
        )

    def _path(self, batch_id: int | str) -> str:
        return f"{self.folder}/{BATCH_ID_COLUMN}={batch_id}"


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus a change log.

    Each batch writes only changed rows. The log is compacted every ``compact_every`` batches to
    keep reads cheap. The snapshot is rewritten only when the changes reach a set fraction of its
    row count, so write cost scales with change volume rather than table size. Snapshots and
    compacted changes are sorted by key, so filters on the leading key columns skip most data.
    Superseded directories are left for the operator's retention policy to expire.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        compact_every: int = COMPACT_EVERY,
    ) -> None:
        self.keys = list(keys)
        self.compact_every = compact_every
        change_schema = StructType(
            [*schema, StructField(TOMBSTONE_COLUMN, BooleanType())]
        )
        self._snapshots = BatchLog(spark, f"{folder}/snapshots", schema)
        self._merged = BatchLog(spark, f"{folder}/merged_changes", change_schema)
        self._changes = BatchLog(spark, f"{folder}/changes", change_schema)

    def seed(self, df: DataFrame) -> None:
        """Write ``df`` as the initial snapshot, unless a snapshot already exists."""
        if not self._snapshots.batch_ids():
            self._snapshots.append(df.orderBy(*self.keys), _BEFORE_FIRST_BATCH)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch with one row per key. A row with ``is_removed`` set deletes its key."""
        if TOMBSTONE_COLUMN not in df.columns:
            df = df.withColumn(TOMBSTONE_COLUMN, lit(False))
        self._changes.append(df, batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self._compact(batch_id)

    def next_batch_id(self) -> int:
        """Return the next batch id, for writers that do not assign their own."""
        return max(chain(*self._current_ids(None)), default=_BEFORE_FIRST_BATCH) + 1

    def changes_of(self, batch_id: int) -> DataFrame:
        """Return the changes written by one batch."""
        return self._changes.read([batch_id]).drop(BATCH_ID_COLUMN)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or the state before the given batch."""
        snapshot, changes = self._snapshot_and_changes(before)
        if changes is None:
            return snapshot
        unchanged = snapshot.join(changes, self.keys, "left_anti").select(
            *snapshot.columns
        )
        return unchanged.unionByName(
            changes.filter(~col(TOMBSTONE_COLUMN)).select(*snapshot.columns)
        )

    def _compact(self, batch_id: int) -> None:
        snapshot, changes = self._snapshot_and_changes(None)
        if changes is None:
            return  # A previous attempt at this batch already committed the snapshot.
        if changes.count() >= _SNAPSHOT_CHANGE_RATIO * snapshot.count():
            self._snapshots.append(self.read().orderBy(*self.keys), batch_id)
        elif not self._merged.has(batch_id):
            self._merged.append(changes.orderBy(*self.keys), batch_id)

    def _current_ids(
        self, before: int | None
    ) -> tuple[list[int], list[int], list[int]]:
        """Return ids of the latest snapshot, the latest compaction after it, and later batches."""
        snapshot_ids = self._snapshots.batch_ids(before=before)[-1:]
        merged_ids = self._merged.batch_ids(max(snapshot_ids, default=None), before)[
            -1:
        ]
        change_ids = self._changes.batch_ids(
            max(snapshot_ids + merged_ids, default=None), before
        )
        return snapshot_ids, merged_ids, change_ids

    def _snapshot_and_changes(
        self, before: int | None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the latest snapshot and the latest change per key since then, if any."""
        snapshot_ids, merged_ids, change_ids = self._current_ids(before)
        snapshot = self._snapshots.read(snapshot_ids).drop(BATCH_ID_COLUMN)
        if not merged_ids and not change_ids:
            return snapshot, None
        changes = self._changes.read(change_ids)
        if merged_ids:
            changes = changes.unionByName(self._merged.read(merged_ids))
        if len(merged_ids + change_ids) > 1:
            changes = get_latest_per_key(changes, self.keys, BATCH_ID_COLUMN)
        return snapshot, changes


def read_keyed_table(
    spark: SparkSession, folder: str, keys: Sequence[str]
) -> DataFrame:
    """Read the current state of a ``KeyedTable`` from outside the stream that writes it."""
    markers = glob_paths(spark, f"{folder}/*/{BATCH_ID_COLUMN}=*/_SUCCESS")
    if not markers:
        raise ValueError(f"No stream has written a table in {folder} yet.")
    schema = (
        spark.read.parquet(markers[0].removesuffix("_SUCCESS"))
        .drop(TOMBSTONE_COLUMN)
        .schema
    )
    return KeyedTable(spark, folder, schema, keys).read()
