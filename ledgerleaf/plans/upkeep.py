"""Jobs that maintain the request table between service runs."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    when,
)

from ledgerleaf.functions.dates import epoch_millis, utc_literal
from ledgerleaf.functions.requests import (
    COMPLETED,
    FAILED,
    RUNNING,
    SUBMITTED,
    update_sets_status,
)
from ledgerleaf.functions.text import is_blank
from ledgerleaf.plans.defaults import GENERATED_AT
from ledgerleaf.plans.desk import RequestDesk
from ledgerleaf.plans.intake import write_request_table
from ledgerleaf.sources.schemas import REQUEST_KEY
from ledgerleaf.sources.tables import Tables, has_incremental_table, read_table
from ledgerleaf.workspace import materialize, resolve_output_folder


def requeue_stalled_requests(
    spark: SparkSession,
    tables: Tables,
    out_dir: str | None = None,
    now: datetime = GENERATED_AT,
    quiet_minutes: int = 60,
    max_attempts: int = 3,
) -> DataFrame:
    """Requeue requests abandoned by a worker and write the ``requests`` table.

    A ``RUNNING`` or ``FAILED`` request is stalled if its submission and all its updates are at
    least ``quiet_minutes`` old as of ``now`` (UTC), and no worker ever reported it complete. It is
    reset to ``SUBMITTED`` unless it has already been started ``max_attempts`` times. Returns the
    stalled requests with their ``attempts`` and whether they were ``requeued``.

    If ``out_dir`` contains an incremental request table, that table is read and updated instead.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    is_incremental = has_incremental_table(spark, out_dir, "requests")
    requests = read_table(spark, out_dir if is_incremental else tables, "requests")
    attempt_id = when(update_sets_status(RUNNING), col("update_id"))
    activity = (
        read_table(spark, tables, "request_updates")
        .groupBy(*REQUEST_KEY)
        .agg(
            count_distinct(attempt_id).alias("attempts"),
            count_if(update_sets_status(COMPLETED)).alias("completions"),
            F.max("updated_at").alias("last_updated_at"),
        )
    )
    last_activity_ms = greatest("job_id", epoch_millis(col("last_updated_at")))
    is_idle = last_activity_ms <= epoch_millis(
        utc_literal(now - timedelta(minutes=quiet_minutes))
    )
    stalled = materialize(
        requests.filter(col("job_status").isin(RUNNING, FAILED))
        .join(activity, REQUEST_KEY, "left")
        .fillna(0, ["attempts", "completions"])
        .filter(is_idle & (col("completions") == 0))
        .select(*REQUEST_KEY, "job_status", "attempts", "last_updated_at")
        .withColumn("requeued", col("attempts") < max_attempts)
    )
    if is_incremental:
        RequestDesk(spark, tables, out_dir).requeue(stalled.filter("requeued"))
        return stalled
    status = when(col("requeued"), SUBMITTED).otherwise(col("job_status"))
    flagged = requests.join(
        stalled.select(*REQUEST_KEY, "requeued"), REQUEST_KEY, "left"
    )
    write_request_table(
        flagged.withColumn("job_status", status).drop("requeued"), out_dir
    )
    return stalled


def download_link_problems(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find requests with a missing, stale or potentially exposed link, one row per ``problem``.

    ``MISSING_LINK``: completed, but the link is blank. ``LEFTOVER_LINK``: not completed, but has a
    link. ``SHARED_LINK``: the link is also stored for another account. ``SHARED_JOB_ID``: the
    tracking page looks up requests by job id alone, which exposes this link to another requester.
    """
    requests = read_table(spark, tables, "requests")
    is_complete = col("job_status").eqNullSafe(COMPLETED)
    has_link = ~is_blank(col("link_download"))
    checks = {
        "MISSING_LINK": is_complete & ~has_link,
        "LEFTOVER_LINK": ~is_complete & has_link,
        "SHARED_JOB_ID": is_complete & has_link & col("has_other_nip"),
    }
    problems = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    flagged = requests.join(
        _find_shared_values(requests, "job_id", "nip"), "job_id", "left"
    )
    # Many requests have no link. Filter them out so blank join keys don't skew a single task.
    with_link = requests.filter(has_link)
    shared_links = with_link.join(
        _find_shared_values(with_link, "link_download", "acctno"), "link_download"
    )
    output_cols = [*REQUEST_KEY, "problem", "acctno", "job_status", "link_download"]
    return (
        flagged.withColumn("problem", explode(problems))
        .select(*output_cols)
        .union(
            shared_links.withColumn("problem", lit("SHARED_LINK")).select(*output_cols)
        )
    )


def _find_shared_values(
    requests: DataFrame, value_col: str, owner_col: str
) -> DataFrame:
    """Return the values of ``value_col`` that have more than one distinct ``owner_col``.

    The result is materialized so that a downstream join can split skewed partitions.
    """
    flag_col = f"has_other_{owner_col}"
    return materialize(
        requests.groupBy(value_col)
        .agg((F.min(owner_col) < F.max(owner_col)).alias(flag_col))
        .filter(flag_col)
    )
