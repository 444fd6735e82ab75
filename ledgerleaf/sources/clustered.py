"""Upsert into tables stored as evenly sized buckets of key-sorted files.

Files within a bucket cover disjoint key ranges. Each change is assigned to the file whose range
contains its key, or to the preceding file if the key falls in a gap. Only affected files are read
and merged with the changes; the rest are neither joined nor shuffled.
"""

import math
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    from_json,
    get,
    greatest,
    isnull,
    lag,
    lit,
    pmod,
    regexp_extract,
    row_number,
    sort_array,
    struct,
    substring_index,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from ledgerleaf.functions.arrays import count_while
from ledgerleaf.sources.file_merge import can_open, merge_file
from ledgerleaf.sources.keyed import BatchLog
from ledgerleaf.workspace import (
    materialize,
    materialize_with_metrics,
    qualify_uri,
    scratch_scope,
)

BUCKET_COLUMN = "bucket_no"
RANGE_COLUMN = "range_no"

# Matches a data file's path relative to the table root.
_FILE_NAME_PATTERN = (
    rf"(?:files-\w+/)?{BUCKET_COLUMN}=(\d+)/(?:{RANGE_COLUMN}=\d+/)?[^/]+\.parquet$"
)

# JSON serialization truncates timestamps to milliseconds by default.
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_LOSSLESS_JSON_OPTIONS = {
    "timestampNTZFormat": _TIME_FORMAT,
    "timestampFormat": f"{_TIME_FORMAT}XXXXX",
}


@dataclass(frozen=True)
class TableLayout:
    """A table's key columns, bucket count and target rows per file for large tables.

    Bucketing hashes the full key, so buckets stay balanced even if the leading column is skewed.
    """

    key: Sequence[str]
    buckets: int
    file_rows: int = 500_000

    def with_bucket(self, df: DataFrame) -> DataFrame:
        """Add each row's ``bucket_no``."""
        bucket = pmod(xxhash64(*self.key), lit(self.buckets))
        return df.withColumn(BUCKET_COLUMN, bucket.cast("int"))

    def with_file(self, changes: DataFrame, ranges: DataFrame) -> DataFrame:
        """Add each change's target ``file_name``, or null if its bucket is empty."""
        files = self._files_in_bucket(ranges)
        target_file = get(files, greatest(self._reached(files) - 1, lit(0)))
        return (
            self.with_bucket(changes)
            .withColumn("file_name", target_file["file_name"])
            .drop(BUCKET_COLUMN)
        )

    def ranges_of(self, df: DataFrame) -> DataFrame:
        """Compute ``bucket_no``, ``first_key``, ``last_key`` and ``row_count`` per ``file_name``."""
        key = struct(*self.key)
        path = col("_metadata.file_path").alias("file_name")
        return (
            self.with_bucket(df.select(path, *self.key))
            .groupBy("file_name", BUCKET_COLUMN)
            .agg(
                F.min(key).alias("first_key"),
                F.max(key).alias("last_key"),
                F.count("*").alias("row_count"),
            )
            .withColumn("file_name", regexp_extract("file_name", _FILE_NAME_PATTERN, 0))
        )

    def split(
        self, ranges: DataFrame, changes: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split file ranges into affected (with ``change_count``) and unaffected ranges."""
        change_counts = changes.groupBy("file_name").agg(
            F.count("*").alias("change_count")
        )
        ranges_with_counts = materialize(
            ranges.join(change_counts, "file_name", "left")
        )
        has_changes = col("change_count").isNotNull()
        return ranges_with_counts.where(has_changes), ranges_with_counts.where(
            ~has_changes
        ).drop("change_count")

    def merged(
        self,
        target: DataFrame,
        changes: DataFrame,
        other_ranges: DataFrame | None,
        row_count: int = 0,
    ) -> DataFrame:
        """Upsert ``changes`` (one row per key) and cluster the result for writing in one shuffle.

        Output files must not span ``other_ranges``. If given, each row gets an even ``range_no``
        identifying the gap between those ranges that contains it. An estimated ``row_count`` keeps
        files near ``file_rows`` when the session has too few shuffle partitions to do so.
        """
        df = target.withColumn("_age", lit(1)).unionByName(
            changes.withColumn("_age", lit(0))
        )
        df = self.with_bucket(df)
        if other_ranges is not None:
            df = df.withColumn(
                RANGE_COLUMN, self._reached(self._files_in_bucket(other_ranges)) * 2
            )
        sort_columns = [*get_partition_columns(df), *self.key]
        file_count = math.ceil(row_count / self.file_rows)
        if file_count > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
            df = df.repartitionByRange(file_count, *sort_columns)
        else:
            df = df.repartitionByRange(*sort_columns)
        recency_rank = row_number().over(
            Window.partitionBy(*sort_columns).orderBy("_age")
        )
        latest = df.withColumn("_age", recency_rank).where("_age = 1")
        return latest.drop("_age").sortWithinPartitions(*sort_columns)

    def upserted(self, target: DataFrame, changes: DataFrame) -> DataFrame:
        """Upsert ``changes`` (one row per key) and return the full table to write to a new path.

        Falls back to a full sort if the table does not have this layout yet.
        """
        uris = target.inputFiles()
        paths = {
            match[0]: unquote(uri)
            for uri in uris
            if (match := re.search(_FILE_NAME_PATTERN, uri))
        }
        if not paths or len(paths) < len(uris):
            return self.merged(target, changes, None)
        bucket_window = Window.partitionBy(BUCKET_COLUMN).orderBy(
            "first_key"
        )  # One row per file.
        ranges, metrics = materialize_with_metrics(
            self.ranges_of(target).withColumn(
                "_after", lag("last_key").over(bucket_window)
            ),
            ranges=F.count("*"),
            overlaps=count_if(col("first_key") <= col("_after")),
        )
        if metrics["overlaps"] or metrics["ranges"] != len(paths):
            return self.merged(target, changes, None)

        changes = materialize(changes)
        affected_ranges, other_ranges = self.split(
            ranges, self.with_file(changes, ranges)
        )
        reader = target.sparkSession.read.schema(target.schema)
        affected_rows = reader.parquet(
            *(paths.pop(name) for name in _collect_file_names(affected_ranges))
        )
        if not paths:
            return self.merged(affected_rows, changes, None)
        unchanged_rows = self.with_bucket(reader.parquet(*paths.values()))
        unchanged_rows = unchanged_rows.withColumn(
            RANGE_COLUMN, self._reached(self._files_in_bucket(other_ranges)) * 2 - 1
        )
        all_rows = self.merged(affected_rows, changes, other_ranges).unionByName(
            unchanged_rows
        )
        return all_rows.sortWithinPartitions(BUCKET_COLUMN, RANGE_COLUMN, *self.key)

    def _files_in_bucket(self, ranges: DataFrame) -> Column:
        """Return the ``first_key`` and ``file_name`` of each file in a row's bucket, sorted by key.

        This metadata is about the size of the file listing that Spark holds for any scan. It is
        embedded in the plan as a literal because a join would copy it into every row.
        """
        file_schema = ranges.select("first_key", "file_name").schema
        files_json = to_json(
            sort_array(collect_list(struct(*file_schema.names))), _LOSSLESS_JSON_OPTIONS
        )
        json_by_bucket = dict(ranges.groupBy(BUCKET_COLUMN).agg(files_json).collect())
        json_arrays = ",".join(
            json_by_bucket.get(bucket, "[]") for bucket in range(self.buckets)
        )
        files = from_json(
            lit(f"[{json_arrays}]"),
            ArrayType(ArrayType(file_schema)),
            _LOSSLESS_JSON_OPTIONS,
        )
        return files[col(BUCKET_COLUMN)]

    def _reached(self, files: Column) -> Column:
        """Count the files whose ``first_key`` is less than or equal to the row's key."""
        return count_while(files, lambda file: file["first_key"] <= struct(*self.key))


def get_partition_columns(df: DataFrame) -> list[str]:
    """Return the layout's partition columns that are present in ``df``."""
    return [name for name in (BUCKET_COLUMN, RANGE_COLUMN) if name in df.columns]


def _collect_file_names(ranges: DataFrame) -> list[str]:
    return [name for (name,) in ranges.select("file_name").collect()]


def _new_subfolder() -> str:
    return f"files-{uuid.uuid4().hex}"


class ClusteredTable:
    """A versioned, copy-on-write table clustered according to a ``TableLayout``.

    Each version is a manifest of files and their key ranges. An upsert writes new files for the
    affected ranges and then commits a new manifest, so it is atomic for readers. Unreferenced
    files are left for the operator's retention policy to expire.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, layout: TableLayout
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._layout = layout
        key_schema = StructType([schema[name] for name in layout.key]).toNullable()
        manifest_schema = (
            StructType()
            .add("file_name", StringType())
            .add(BUCKET_COLUMN, IntegerType())
        )
        manifest_schema.add("first_key", key_schema).add("last_key", key_schema).add(
            "row_count", LongType()
        )
        self._versions = BatchLog(spark, f"{folder}/versions", manifest_schema)

    def next_version(self) -> int:
        """Return the next version number, starting at 0."""
        return max(self._versions.batch_ids(), default=-1) + 1

    def read(self) -> DataFrame:
        """Read the latest version of the table."""
        return self._rows_of(_collect_file_names(self._ranges()))

    def read_with_places(self) -> DataFrame:
        """Read the latest version with ``bucket_no``, ``file_name`` and a per-file ``row_no``."""
        # A regular expression on the path of every row would cost more than reading the row.
        file_name = concat(
            lit("files-"), substring_index("_metadata.file_path", "/files-", -1)
        )
        bucket = substring_index(substring_index(file_name, "/", 2), "=", -1)
        return self.read().select(
            "*",
            bucket.cast("int").alias(BUCKET_COLUMN),
            file_name.alias("file_name"),
            (col("_metadata.row_index") + 1).alias("row_no"),
        )

    def upsert(self, changes: DataFrame) -> None:
        """Upsert ``changes`` by key and commit a new version.

        ``changes`` must have one row per key. It is evaluated more than once on the initial load.
        """
        changes = changes.select(*self._schema.names)
        version = self.next_version()
        with scratch_scope(self._spark):
            if version:
                live_ranges = self._merge(changes)
            else:
                live_ranges = self._sort([], changes, None, changes.count())
            self._versions.append(live_ranges.hint("rebalance"), version)

    def _merge(self, changes: DataFrame) -> DataFrame:
        """Rewrite the files affected by ``changes`` and return the ranges of all live files.

        One task merges each file with its changes, up to a combined ``2 * file_rows`` rows. Larger
        files are sorted into new ranges instead, which spreads writes to a hot range across tasks.
        All affected files fall back to this sort if PyArrow cannot open the folder.
        """
        layout, ranges = self._layout, self._ranges()
        max_rows = (
            2 * layout.file_rows
            if can_open(qualify_uri(self._spark, self._folder))
            else 0
        )
        has_no_file = isnull("file_name")
        changes, metrics = materialize_with_metrics(
            layout.with_file(changes, ranges), without_file=count_if(has_no_file)
        )
        affected_ranges, live_ranges = layout.split(ranges, changes)
        # Treat files with no row count in the manifest as oversized.
        estimated_rows = coalesce("row_count", lit(max_rows)) + col("change_count")
        row_counts = dict(affected_ranges.select("file_name", estimated_rows).collect())
        oversized_files = {
            name: count for name, count in row_counts.items() if count > max_rows
        }

        # Schedule the largest files first so the small ones fill the last wave of tasks.
        if mergeable_files := sorted(
            row_counts.keys() - oversized_files.keys(),
            key=lambda name: (-row_counts[name], name),
        ):
            live_ranges = live_ranges.unionByName(
                self._merge_each(mergeable_files, changes)
            )
        if sort_row_count := sum(oversized_files.values()) + metrics["without_file"]:
            is_oversized = col("file_name").isin(*oversized_files)
            remaining_changes = changes.where(has_no_file | is_oversized).drop(
                "file_name"
            )
            other_ranges = ranges.where(~is_oversized)
            boundary_ranges = None if other_ranges.isEmpty() else other_ranges
            live_ranges = live_ranges.unionByName(
                self._sort(
                    list(oversized_files),
                    remaining_changes,
                    boundary_ranges,
                    sort_row_count,
                )
            )
        return live_ranges

    def _merge_each(self, file_names: list[str], changes: DataFrame) -> DataFrame:
        """Merge each file with its changes and return the ranges of the replacement files.

        Only the changes are shuffled. Files are written lazily, when the result is evaluated.
        """
        file_numbers = self._spark.tvf.posexplode(lit(file_names)).toDF(
            "_file_no", "file_name"
        )
        merge = partial(
            merge_file,
            folder_uri=qualify_uri(self._spark, self._folder),
            subfolder=_new_subfolder(),
            key=list(self._layout.key),
            listing=to_arrow_schema(self._versions.schema),
        )
        return (
            changes.join(
                broadcast(file_numbers), "file_name"
            )  # One small row per file.
            .repartitionById(len(file_names), "_file_no")
            .groupBy("_file_no")
            .applyInArrow(
                lambda table: merge(table.drop_columns("_file_no")),
                self._versions.schema,
            )
        )

    def _sort(
        self,
        file_names: list[str],
        changes: DataFrame,
        other_ranges: DataFrame | None,
        row_count: int,
    ) -> DataFrame:
        """Merge the given files and changes into new sorted files, and return their ranges."""
        merged_rows = self._layout.merged(
            self._rows_of(file_names), changes, other_ranges, row_count
        )
        path = f"{self._folder}/{_new_subfolder()}"
        merged_rows.write.parquet(
            path, partitionBy=get_partition_columns(merged_rows), compression="snappy"
        )
        return self._layout.ranges_of(
            self._spark.read.schema(self._schema).parquet(path)
        )

    def _ranges(self) -> DataFrame:
        latest_manifest = self._versions.read(self._versions.batch_ids()[-1:])
        return latest_manifest.select(*self._versions.schema.names)

    def _rows_of(self, file_names: list[str]) -> DataFrame:
        paths = (f"{self._folder}/{name}" for name in file_names)
        return self._spark.read.schema(self._schema).parquet(*paths)
