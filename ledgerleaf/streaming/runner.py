"""Shared input, output and trigger handling for streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerleaf.sources.keyed import COMPACT_EVERY, BatchLog, KeyedTable
from ledgerleaf.sources.tables import Tables, read_stream
from ledgerleaf.workspace import resolve_output_folder, scratch_scope

_BATCH_BYTES_PER_CORE = 32 * 2**20


@dataclass(frozen=True)
class Pace:
    """Trigger, batch size and compaction settings for a streaming query.

    With an ``interval`` such as ``"30 seconds"``, the query runs until stopped. Without one, it
    processes the available data and terminates. ``batch_bytes`` limits the input size of each
    micro-batch; its default scales with the cluster's parallelism.
    """

    interval: str | None = None
    batch_bytes: int | None = None
    compact_every: int = COMPACT_EVERY


AVAILABLE_NOW = Pace()


class StreamJob:
    """A streaming query that stores its checkpoint and output tables under ``out_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        tables: Tables,
        out_dir: str | None,
        pace: Pace,
    ) -> None:
        self.spark = spark
        self.name = name
        self.tables = tables
        self.out_dir = resolve_output_folder(spark, out_dir)
        self.pace = pace

    def source(self, table_name: str) -> DataFrame:
        """Read an input table as a streaming DataFrame."""
        default_bytes = (
            _BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        return read_stream(
            self.spark, self.tables, table_name, self.pace.batch_bytes or default_bytes
        )

    def log(self, name: str, schema: StructType) -> BatchLog:
        """Return an append-only output table."""
        return BatchLog(self.spark, f"{self.out_dir}/{name}", schema)

    def keyed_table(
        self, name: str, schema: StructType, keys: Sequence[str]
    ) -> KeyedTable:
        """Return an output table with one row per key."""
        return KeyedTable(
            self.spark, f"{self.out_dir}/{name}", schema, keys, self.pace.compact_every
        )

    def seeded_table(
        self, name: str, seed_df: DataFrame, keys: Sequence[str]
    ) -> KeyedTable:
        """Return a ``keyed_table`` initialized with ``seed_df`` before the first batch."""
        table = self.keyed_table(name, seed_df.schema, keys)
        table.seed(seed_df)
        return table

    def run(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        output_mode: str = "append",
    ) -> None:
        """Pass each micro-batch and its ID to ``process_batch`` until the query terminates."""

        def process_batch_with_cleanup(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                process_batch(batch, batch_id)

        trigger = (
            {"processingTime": self.pace.interval}
            if self.pace.interval
            else {"availableNow": True}
        )
        query = (
            stream_df.writeStream.foreachBatch(process_batch_with_cleanup)
            .outputMode(output_mode)
            .option("checkpointLocation", f"{self.out_dir}/checkpoints/{self.name}")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
