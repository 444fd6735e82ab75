"""Persist batch and run timestamps so retries output the same time."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql.types import LongType, StructType

from ledgerleaf.sources.keyed import BatchLog


def _open_time_log(spark: SparkSession, folder: str) -> BatchLog:
    return BatchLog(spark, folder, StructType().add("epoch_second", LongType()))


def get_or_create_batch_time(
    spark: SparkSession, folder: str, batch_id: int
) -> datetime:
    """Return the batch's UTC timestamp from ``folder``, storing the current time on first use."""
    time_log = _open_time_log(spark, folder)
    if time_log.has(batch_id):
        epoch_second = time_log.read([batch_id]).first()["epoch_second"]
    else:
        epoch_second = int(datetime.now(UTC).timestamp())
        time_log.append_row(batch_id, epoch_second=epoch_second)
    return datetime.fromtimestamp(epoch_second, UTC)


@contextmanager
def run_time(spark: SparkSession, folder: str) -> Iterator[datetime]:
    """Yield the run's UTC start time. If the run does not complete, the next run reuses it."""
    run_id = (
        max(_open_time_log(spark, f"{folder}/finished").batch_ids(), default=-1) + 1
    )
    yield get_or_create_batch_time(spark, f"{folder}/started", run_id)
    get_or_create_batch_time(spark, f"{folder}/finished", run_id)
