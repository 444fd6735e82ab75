"""Spark session creation and configuration. Jobs can also run in a caller-provided session."""

from collections.abc import Callable, Mapping
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import SparkSession

_Built = TypeVar("_Built")

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Streaming and iterative jobs reuse the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SETTINGS_IF_UNSET = {
    # Above this many sketches, a task falls back to sort-based aggregation. The default is 128.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Streaming queries never drop late rows, so keep their growing state on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``settings`` override this module's defaults."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for name, value in _SETTINGS_IF_UNSET.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def task_count(spark: SparkSession) -> int:
    """Return the target task count: the larger of shuffle partitions and default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def built_once(build: Callable[[], _Built]) -> Callable[[], _Built]:
    """Memoize large column expressions for the lifetime of the Spark context.

    Each expression node requires a JVM call, which a stream would otherwise repeat per micro-batch.
    """
    cached_build = lru_cache(maxsize=1)(lambda _: build())
    return wraps(build)(lambda: cached_build(SparkContext.getOrCreate()))
