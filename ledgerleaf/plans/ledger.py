"""Jobs that load, update and write the ledger."""

import logging
from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    inline_outer,
    length,
    lit,
    min_by,
    size,
    struct,
    when,
)

from ledgerleaf.functions.dates import date_to_ordinal, ordinal_to_date
from ledgerleaf.functions.money import split_debit_credit, total
from ledgerleaf.operators.conform import conform_schema
from ledgerleaf.operators.ordered import (
    next_row,
    row_number,
    previous_row,
    with_measures,
)
from ledgerleaf.operators.skew import Slices, repartition_scan
from ledgerleaf.operators.upserts import (
    has_non_null_key,
    get_latest_per_key,
    upsert_rows,
)
from ledgerleaf.plans.defaults import CYCLE_END
from ledgerleaf.sources.clustered import get_partition_columns
from ledgerleaf.sources.schemas import LEDGER, LEDGER_KEY, ORDINAL_DATE_COLUMNS
from ledgerleaf.sources.sinks import write_clustered, write_metrics, write_table
from ledgerleaf.sources.synthetic import generate_ledger
from ledgerleaf.sources.tables import (
    LEDGER_LAYOUT,
    Source,
    Tables,
    read_table,
    scan_table,
    table_path,
)
from ledgerleaf.workspace import materialize_with_metrics, resolve_output_folder

_log = logging.getLogger(__name__)


def synthetic_ledger(
    spark: SparkSession,
    tables: Tables,
    postings_per_account: int = 40,
    as_of: date = CYCLE_END,
    seed: int = 0,
) -> DataFrame:
    """Generate a month of random postings for every account, to test loads without real data."""
    return generate_ledger(
        read_table(spark, tables, "accounts"), postings_per_account, as_of, seed=seed
    )


def parse_staging(spark: SparkSession, tables: Tables) -> DataFrame:
    """Cast staging lines to the ledger schema and add debit, credit and violations columns."""
    staging = repartition_scan(read_table(spark, tables, "ledger_staging"))
    typed = conform_schema(
        staging, LEDGER, keep=["line_id"], ordinal_dates=ORDINAL_DATE_COLUMNS
    )
    debit, credit = split_debit_credit(col("amt"), col("glsign"))
    return typed.withColumns({"debit": debit, "kredit": credit})


def ledger_staging_violations(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return one row per staging value that is ``MISSING``, ``MALFORMED`` or ``OUT_OF_RANGE``."""
    # A plain ``inline`` makes Spark add a filter that parses every line a second time.
    exploded = parse_staging(spark, tables).select(
        "line_id", inline_outer("violations")
    )
    return exploded.filter(col("problem").isNotNull())


def split_valid_and_rejected(
    spark: SparkSession, tables: Tables
) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    """Return deduplicated valid postings, rejected lines with their violations, and line counts."""
    is_valid = size("violations") == 0
    lines, counts = materialize_with_metrics(
        parse_staging(spark, tables),
        lines_loaded=count_if(is_valid),
        lines_rejected=count_if(~is_valid),
    )
    violations = lines.filter(~is_valid).select("line_id", "violations")
    rejected = read_table(spark, tables, "ledger_staging").join(violations, "line_id")
    postings = get_latest_per_key(lines.filter(is_valid), LEDGER_KEY, "line_id")
    return postings.select(*LEDGER.names), rejected, counts


def get_latest_upserts(writes: DataFrame) -> DataFrame:
    """Return the posting with the highest ``upsert_id`` per key, skipping keys containing nulls."""
    latest = get_latest_per_key(
        writes.filter(has_non_null_key(LEDGER_KEY)), LEDGER_KEY, "upsert_id"
    )
    return latest.select(*LEDGER.names)


def _upsert_and_write_ledger(
    spark: SparkSession, tables: Tables, postings: DataFrame, out_dir: str
) -> DataFrame:
    """Upsert postings into the ledger, write it bucketed and sorted by key, and read it back."""
    merged = LEDGER_LAYOUT.upserted(read_table(spark, tables, "ledger"), postings)
    return write_table(merged, out_dir, "ledger", get_partition_columns(merged)).select(
        *LEDGER.names
    )


def ledger_staging_load(
    spark: SparkSession, tables: Tables, out_dir: str | None = None
) -> DataFrame:
    """Upsert the valid staging lines into the ledger, and return the updated ledger.

    Lines are deduplicated by key, keeping the last. Writes the tables ``ledger``,
    ``rejected_staging`` (raw invalid lines with their violations) and ``load_summary`` (loaded and
    rejected counts). The ledger has the same file layout as in ``ledger_upsert``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    postings, rejected, counts = split_valid_and_rejected(spark, tables)
    ledger = _upsert_and_write_ledger(spark, tables, postings, out_dir)
    write_table(rejected, out_dir, "rejected_staging")
    write_metrics(spark, counts, out_dir, "load_summary")
    _log.info(
        "Loaded %(lines_loaded)d staging lines and rejected %(lines_rejected)d.", counts
    )
    return ledger


def ledger_after_writes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the ledger with the pending full-row upserts applied, without writing any output.

    The highest ``upsert_id`` per key wins regardless of timestamps, and its values are applied
    as is. Upserts with a null key column are ignored.
    """
    writes = read_table(spark, tables, "ledger_upserts").filter(
        has_non_null_key(LEDGER_KEY)
    )
    return upsert_rows(
        read_table(spark, tables, "ledger"), writes, LEDGER_KEY, "upsert_id"
    )


def ledger_upsert(
    spark: SparkSession, tables: Tables, out_dir: str | None = None
) -> DataFrame:
    """Apply the pending upserts with last-write-wins semantics, and return the updated ledger.

    Writes the tables ``ledger`` and ``rejected_writes`` (upserts with a null key column).
    The ledger is written in six buckets of files sorted by key. If the input already has that
    layout, unaffected files are copied without a shuffle.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    writes = read_table(spark, tables, "ledger_upserts")
    ledger = _upsert_and_write_ledger(
        spark, tables, get_latest_upserts(writes), out_dir
    )
    write_table(
        writes.filter(~has_non_null_key(LEDGER_KEY)).distinct(),
        out_dir,
        "rejected_writes",
    )
    return ledger


def ledger_clustered_write(
    spark: SparkSession, tables: Tables, out_dir: str | None = None
) -> DataFrame:
    """Write ``ledger`` in six balanced buckets of files sorted by key, and read it back."""
    ledger = read_table(spark, tables, "ledger")
    return write_clustered(
        ledger, resolve_output_folder(spark, out_dir), "ledger", LEDGER_LAYOUT
    )


def compute_control_totals(ledger: DataFrame) -> DataFrame:
    """Compute control totals per date to detect rows, digits, padding or nulls lost in a copy."""
    remark = col("trremk")
    return ledger.groupBy("trdate").agg(
        count("*").alias("row_count"),
        count_distinct("tracct").alias("account_count"),
        total("amt").alias("amt_total"),
        count_if(remark.isNull()).alias("null_remarks"),
        count_if(remark == "").alias("empty_remarks"),
        total(length(remark)).alias("remark_chars"),
    )


def source_control_totals(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute control totals for each copy of the ledger so the copies can be reconciled.

    Every source in ``tables`` is read as a ledger and labelled with its name in ``source_format``.
    If ``tables`` is a directory, its ledger is the only source and is labelled ``parquet``.
    """
    if not isinstance(tables, Mapping):
        tables = {"parquet": Source(table_path(tables, "ledger"))}
    source_totals = []
    for name, source in tables.items():
        totals = compute_control_totals(scan_table(spark, source, LEDGER))
        source_totals.append(totals.select(lit(name).alias("source_format"), "*"))
    return reduce(DataFrame.unionByName, source_totals)


def ledger_version_history(spark: SparkSession, tables: Tables) -> DataFrame:
    """Build the SCD Type 2 version history of each posting that has upserts.

    The history starts with the existing row, if any, followed by its upserts in ``upsert_id``
    order. Consecutive duplicates are dropped. Each version is valid until the next one's write
    time, and ``changed_columns`` lists the columns that differ from the previous version.
    """
    value_cols = sorted(set(LEDGER.names) - set(LEDGER_KEY))
    writes = read_table(spark, tables, "ledger_upserts").filter(
        has_non_null_key(LEDGER_KEY)
    )
    existing = read_table(spark, tables, "ledger").join(
        writes.select(*LEDGER_KEY).distinct(), LEDGER_KEY, "left_semi"
    )
    slices = Slices.fit(writes, LEDGER_KEY, ["upsert_id"])
    # Existing rows have a null ``upsert_id``, so they sort first.
    states = writes.distinct().unionByName(existing, allowMissingColumns=True)

    previous = col("before")
    changes = (when(~col(name).eqNullSafe(previous[name]), name) for name in value_cols)
    changed_cols = when(previous.isNull(), array()).otherwise(
        array_compact(array(*changes))
    )
    versions = (
        with_measures(
            states,
            LEDGER_KEY,
            ["upsert_id"],
            {"before": previous_row(*value_cols)},
            slices,
        )
        .filter(~previous.eqNullSafe(struct(*value_cols)))
        .withColumn("changed_columns", changed_cols)
    )
    measures = {"version_no": row_number(), "after": next_row("written_at")}
    numbered = with_measures(versions, LEDGER_KEY, ["upsert_id"], measures, slices)
    return numbered.select(
        *LEDGER_KEY,
        col("version_no").cast("int").alias("version_no"),
        "upsert_id",
        col("written_at").alias("valid_from"),
        col("after.written_at").alias("valid_to"),
        "amt",
        "glsign",
        "trremk",
        "changed_columns",
    )


def late_posting_report(spark: SparkSession, tables: Tables) -> DataFrame:
    """Summarize the lag of new postings by arrival date, to tell when a day's data is complete.

    A posting is new if its key is in the upserts but not in the ledger. Its arrival date is the UTC
    write date of its lowest ``upsert_id``, and its lag is the days from posting date to arrival.
    """
    writes = read_table(spark, tables, "ledger_upserts").filter(
        has_non_null_key(LEDGER_KEY)
    )
    first_writes = writes.groupBy(*LEDGER_KEY).agg(
        min_by("written_at", "upsert_id").cast("date").alias("arrival")
    )
    # Semi-join on the upserted keys first to avoid shuffling the ledger when there are few upserts.
    existing = read_table(spark, tables, "ledger").join(
        first_writes, LEDGER_KEY, "left_semi"
    )
    arrivals = first_writes.join(existing, LEDGER_KEY, "left_anti").select(
        date_to_ordinal(col("arrival")).alias("arrival_day"),
        datediff("arrival", ordinal_to_date(col("trdate"))).alias("lag"),
    )
    lag = col("lag")
    return arrivals.groupBy("arrival_day").agg(
        count("*").alias("new_postings"),
        count_if(lag <= 0).alias("on_time"),
        count_if(lag.between(1, 7)).alias("within_week"),
        count_if(lag > 7).alias("over_week"),
        count_if(lag.isNull()).alias("undated"),
        F.max(lag).alias("max_lag_days"),
    )
