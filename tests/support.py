"""Test helpers for building small input tables and comparing results."""

import io
import json
import re
import tempfile
import uuid
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerleaf.sources.schemas import SCHEMAS

NOON = datetime(2024, 1, 15, 12)
NOON_MS = 1_705_320_000_000


def posting(seq_numb, **values):
    """Build a ledger row crediting 10.00 to account 1 on 2024-01-15, overridden by ``values``."""
    defaults = {
        "tracct": 1,
        "trdate": 2024015,
        "trtime": 90000,
        "glsign": "Cr",
        "amt": Decimal(10),
    }
    return defaults | {"seq_numb": seq_numb, "trremk": f"remark {seq_numb}"} | values


def write(upsert_id, seq_numb, **values):
    """Build a ledger upsert row with the same defaults as ``posting``."""
    return {"upsert_id": upsert_id, "written_at": NOON} | posting(seq_numb, **values)


def request(job_id, **values):
    """Build a submitted CSV request by staff member 7 for account 1, covering January 2024."""
    period = {"start_date": 20240101, "end_date": 20240131, "req_date": 20240201}
    defaults = {"nip": 7, "acctno": 1, "job_status": "SUBMITTED", "doc_type": "CSV"}
    return defaults | period | {"job_id": job_id} | values


def form(form_id, **values):
    """Build a form submission for the same statement as the default ``request``."""
    fields = {
        "nip": "7",
        "acctno": "1",
        "start_date": "20240101",
        "end_date": "20240131",
    }
    return (
        fields | {"form_id": form_id, "submitted_at": NOON, "doc_type": "CSV"} | values
    )


def write_tables(folder, **tables):
    """Append one Parquet file to each named table in ``folder``. Missing columns are null."""
    for name, rows in tables.items():
        table_folder = Path(folder) / f"{name}.parquet"
        table_folder.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))
        # Spark ignores hidden files, so a running stream never reads a partially written file.
        pq.write_table(table, table_folder / ".draft")
        (table_folder / ".draft").rename(table_folder / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = [_to_hashable(row) for row in table.to_pylist()]
    try:
        return sorted(rows)
    except TypeError:
        return sorted(rows, key=repr)


def run_sql(folder, sql):
    """Run a DuckDB query over the tables in ``folder`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
        relation = connection.sql(sql)
        return relation.columns, [_to_hashable(row) for row in relation.fetchall()]


def assert_matches_sql(df, folder, sql):
    """Assert that ``df`` matches the SQL query's columns and rows, and return the row count."""
    columns, expected = run_sql(folder, sql)
    assert df.columns == columns, f"{df.columns} != {columns}"
    actual = Counter(collect_sorted_rows(df))
    expected = Counter(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not extra and not missing, f"extra: {extra[:3]}, missing: {missing[:3]}"
    return actual.total()


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_hash_shuffle_keys(df):
    """Return the partitioning column names of each hash shuffle in the physical plan."""
    shuffles = re.findall(
        r"Arguments: hashpartitioning\((.*)\), [A-Z]", get_physical_plan(df)
    )
    return [re.findall(r"(\w+)#\d+", shuffle) for shuffle in shuffles]


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def rows_moved(spark):
    """Count the Spark ``jobs`` run inside the block and the rows they ``read`` and ``shuffled``.

    The metrics are populated on exit from an event log that covers only the block.
    """
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    folder = Path(tempfile.mkdtemp())
    log_conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        log_conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    totals = Counter()
    try:
        yield totals
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_bytes().splitlines()):
        totals["jobs"] += event["Event"] == "SparkListenerJobStart"
        if metrics := event.get("Task Metrics"):
            totals["read"] += metrics["Input Metrics"]["Records Read"]
            totals["shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]


def read_files(folder):
    """Map each file name in ``folder`` to its bytes. The folder must contain only files."""
    return {path.name: path.read_bytes() for path in folder.iterdir()}
