"""Manage default output folders and intermediate tables on the cluster's shared file system.

Intermediate results are materialized under ``spark.checkpoint.dir``. They survive executor loss
and give Spark accurate size statistics for broadcast decisions.
"""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

_scope_folders: ContextVar[list[str] | None] = ContextVar("scope_folders", default=None)
_scratch_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of ``location``, which resolves identically on every node."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a single file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and folders that match a Hadoop glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerleaf-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/ledgerleaf-{sc.applicationId}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if provided, otherwise a unique path under the shared folder."""
    if out_dir:
        return str(out_dir).rstrip("/")
    return f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"


def _delete_scratch_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.delete(path, True)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique name for a subfolder of ``parent`` and delete that subfolder on exit."""
    name = f"_staging-{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        _delete_scratch_folder(spark, f"{parent}/{name}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized in this scope on exit. Evaluate dependent DataFrames first."""
    folders: list[str] = []
    token = _scope_folders.set(folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in folders:
            _delete_scratch_folder(spark, folder)


def materialize(
    df: DataFrame,
    spark: SparkSession | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write ``df`` to a scratch table and read it back using ``spark`` or its own session.

    ``options`` are passed to the Parquet writer. Outside a ``scratch_scope``, the table is deleted
    when the application exits.
    """
    spark = spark or df.sparkSession
    folder = f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    if (folders := _scope_folders.get()) is not None:
        folders.append(folder)
    df.write.options(**options or {}).parquet(folder)
    if folders is None:
        file_system, path = _resolve_hadoop_path(spark, folder)
        file_system.deleteOnExit(path)
    materialized_df = spark.read.schema(df.schema).parquet(folder)
    _scratch_folders[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete tables returned by ``materialize``. Call only after their last read."""
    for df in dfs:
        _delete_scratch_folder(df.sparkSession, _scratch_folders.pop(df))


def materialize_with_metrics(
    df: DataFrame, spark: SparkSession | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return materialize(observed_df, spark), observation.get
