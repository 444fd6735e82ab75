"""Output table writers. Jobs never modify their inputs, so an interrupted job is safe to rerun."""

from collections.abc import Mapping, Sequence
from urllib.parse import quote, unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerleaf.sources.clustered import BUCKET_COLUMN, TableLayout
from ledgerleaf.sources.tables import Source, has_incremental_table, table_path
from ledgerleaf.workspace import glob_paths, qualify_uri


def _normalize_uri(uri: str) -> str:
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path)}/"


def check_replaceable(df: DataFrame, folder: str, name: str) -> None:
    """Raise ``ValueError`` if the named table is an input of ``rows``, or is a standing table."""
    path = table_path(folder, name)
    target = _normalize_uri(qualify_uri(df.sparkSession, path))
    if any(_normalize_uri(file).startswith(target) for file in df.inputFiles()):
        raise ValueError(
            f"{path} is an input of this job; choose another output folder."
        )
    if has_incremental_table(df.sparkSession, folder, name):
        raise ValueError(
            f"{folder} holds the standing table {name}; choose another output folder."
        )


def write_table(
    df: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    only: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the named table in ``folder`` with ``df`` and read it back.

    For a table with a single partition column, ``only`` can list the partition values that ``df``
    covers. Only those partitions are then overwritten, including any that have no rows in ``df``.
    """
    path = table_path(folder, name)
    spark = df.sparkSession
    check_replaceable(df, folder, name)
    for partition in (
        f"{path}/{partition_by[0]}={quote(value, safe='')}" for value in only
    ):
        if glob_paths(spark, partition):
            df.drop(*partition_by).limit(0).write.parquet(partition, mode="overwrite")
    writer = df.write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic" if only else "static")
    writer.parquet(path, partitionBy=list(partition_by) or None, compression="snappy")
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_metrics(
    spark: SparkSession, metrics: Mapping[str, int], folder: str, name: str
) -> None:
    """Write integer metrics as a single-row table."""
    columns = (
        lit(value).cast("long").alias(metric) for metric, value in metrics.items()
    )
    write_table(spark.range(1, numPartitions=1).select(*columns), folder, name)


def write_clustered(
    df: DataFrame,
    folder: str,
    name: str,
    layout: TableLayout,
    sort_by: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Write a table as sorted files partitioned by ``bucket_no`` and read it back.

    Each bucket is range-partitioned into as many files as needed. The files cover disjoint ranges
    of ``sort_by`` (the key by default), so a filter on its leading columns skips most row groups.
    """
    sort_cols = [BUCKET_COLUMN, *(sort_by or layout.key)]
    clustered_df = (
        layout.with_bucket(df)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    return write_table(clustered_df, folder, name, partition_by=[BUCKET_COLUMN])


def export_table(df: DataFrame, target: Source) -> None:
    """Write ``df`` to a new location so that it round-trips losslessly through ``scan_table``."""
    df.write.format(target.format).options(**target.write_options()).save(
        target.location
    )
