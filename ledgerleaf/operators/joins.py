"""Join strategy selection based on measured row counts.

Spark estimates a filtered table at its unfiltered size. By the time it finds that only a few
requests are pending, it has already shuffled the ledger for the join.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

# Estimated in-memory row sizes. Narrow rows hold a few numbers; wide rows add a few lines of text.
NARROW_ROW_BYTES = 64
WIDE_ROW_BYTES = 256

_MAX_HASHED_BYTES_PER_TASK = 64 * 2**20

# A longer IN list costs more in query planning than it saves in scanning.
MAX_PUSHDOWN_VALUES = 1000


def fits_broadcast(
    spark: SparkSession, row_count: int, row_bytes: int = NARROW_ROW_BYTES
) -> bool:
    """Whether that many rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", threshold.lower()).groups()
    return row_count * row_bytes <= int(number) * 1024 ** "bkmgtp".index(unit or "b")


def hint_build_side(
    df: DataFrame, max_rows: int, row_bytes: int = NARROW_ROW_BYTES
) -> DataFrame:
    """Hint ``df`` as the build side of a join if it fits in memory. It must have no hot keys.

    Small inputs are broadcast, which avoids shuffling the other side. Larger ones use a shuffle
    hash join, which avoids sorting it. Otherwise Spark uses a sort-merge join, which can spill to
    disk.
    """
    spark = df.sparkSession
    if fits_broadcast(spark, max_rows, row_bytes):
        return broadcast(df)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if max_rows * row_bytes <= _MAX_HASHED_BYTES_PER_TASK * num_partitions:
        return df.hint("shuffle_hash")
    return df


def push_down_in_filter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Push an IN filter down to the scan of ``df`` if ``keys_df`` has few enough values.

    ``keys_df`` must have a single integer column. If the table is clustered by that column, the
    scan skips data that cannot contain those values.
    """
    (column,) = keys_df.columns
    key_rows = keys_df.dropna().take(MAX_PUSHDOWN_VALUES + 1)
    if len(key_rows) > MAX_PUSHDOWN_VALUES:
        return df
    values = sorted({row[column] for row in key_rows})
    return df.filter(f"{column} IN ({', '.join(map(str, values)) or 'NULL'})")


def prefilter_for_join(df: DataFrame, keys_df: DataFrame, key_count: int) -> DataFrame:
    """Drop rows with no match in ``keys_df`` before a join, if doing so needs no shuffle."""
    if key_count <= MAX_PUSHDOWN_VALUES:
        return push_down_in_filter(df, keys_df)
    if fits_broadcast(df.sparkSession, key_count):
        return df.join(broadcast(keys_df), keys_df.columns, "left_semi")
    return df
