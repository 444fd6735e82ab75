"""Read input tables from their configured sources using the declared schemas."""

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from ledgerleaf.sources.clustered import ClusteredTable, TableLayout
from ledgerleaf.sources.keyed import BATCH_ID_COLUMN, KeyedTable
from ledgerleaf.sources.schemas import (
    LEDGER,
    LEDGER_KEY,
    REQUEST_KEY,
    REQUESTS,
    SCHEMAS,
)
from ledgerleaf.workspace import is_file, glob_paths

FILE_FORMATS = ("parquet", "orc", "json", "csv")

LEDGER_LAYOUT = TableLayout(LEDGER_KEY, buckets=6)

# Tables that jobs can update in place, and the factory that opens each from its directory.
INCREMENTAL_FORMAT = "standing"
_INCREMENTAL_TABLES = {
    "ledger": partial(ClusteredTable, schema=LEDGER, layout=LEDGER_LAYOUT),
    "requests": partial(KeyedTable, schema=REQUESTS, keys=REQUEST_KEY),
}

# Spark's CSV defaults trim whitespace, escape with backslashes and split on quoted newlines.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
_FORMAT_OPTIONS = {"csv": _CSV_OPTIONS | _TIMESTAMP_OPTIONS, "json": _TIMESTAMP_OPTIONS}


@dataclass(frozen=True)
class Source:
    """The location, format and options of a table.

    ``format`` is a file format, ``table`` for the catalog table named by ``location``,
    ``standing`` for an incremental ledger or request table that jobs update in place, or any
    connector on Spark's classpath. ``options`` are passed through to Spark.
    """

    location: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def write_options(self) -> dict[str, str]:
        """Return writer options that make text formats lossless."""
        return {**_FORMAT_OPTIONS.get(self.format, {}), **self.options}

    def read_options(self) -> dict[str, str]:
        """Return matching reader options that fail on malformed records instead of nulling them."""
        strict_options = {"mode": "FAILFAST"} if self.format in _FORMAT_OPTIONS else {}
        if self.format == "csv":
            # An unquoted empty field is always null. A unique sentinel value prevents Spark
            # from reading a quoted empty field as null too.
            strict_options["nullValue"] = uuid.uuid4().hex
            # Validate the header instead of applying the schema by position.
            strict_options["enforceSchema"] = "false"
        return strict_options | self.write_options()


# Job inputs: a directory containing ``<table>.parquet``, or a mapping of table names to sources.
Tables = str | Mapping[str, Source]


def parse_sources(config: str) -> dict[str, Source]:
    """Parse JSON that maps table names to their ``location``, ``format`` and ``options``."""
    return {name: Source(**entry) for name, entry in json.loads(config).items()}


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table's Parquet file or directory in ``folder``."""
    return f"{folder}/{name}.parquet"


def incremental_table_path(folder: str, name: str) -> str:
    """Return the path of the named incremental table in ``folder``."""
    return f"{folder}/{name}.{INCREMENTAL_FORMAT}"


def has_incremental_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the named incremental table exists and its initial load is committed."""
    marker_glob = f"{incremental_table_path(folder, name)}/{{snapshots,versions}}/{BATCH_ID_COLUMN}=*/_SUCCESS"
    return name in _INCREMENTAL_TABLES and bool(glob_paths(spark, marker_glob))


def _resolve_source(tables: Tables, name: str) -> Source:
    if not isinstance(tables, Mapping):
        return Source(table_path(tables, name))
    if name not in tables:
        raise ValueError(
            f"This job reads the table {name}, but no source is given for it."
        )
    return tables[name]


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*(col(c.name).cast(c.dataType).alias(c.name) for c in schema))


def _load(
    reader: DataFrameReader | DataStreamReader,
    source: Source,
    schema: StructType,
    location: str | None,
) -> DataFrame:
    reader = reader.options(**source.read_options())
    if source.format in FILE_FORMATS:
        df = reader.format(source.format).schema(schema).load(location)
        # Spark puts partition columns last and adds undeclared ones, such as the bucket.
        return df if df.columns == schema.names else df.select(*schema.names)
    # Catalogs and connectors provide their own schema and reject a user-specified one.
    if source.format == "table":
        return _cast_to_schema(reader.table(location), schema)
    return _cast_to_schema(reader.format(source.format).load(location), schema)


def scan_table(spark: SparkSession, source: Source, schema: StructType) -> DataFrame:
    """Read a source as a table with the given schema."""
    return _load(spark.read, source, schema, source.location)


def read_table(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Read one of the input tables. In a folder, a standing table goes before the Parquet one."""
    source = _resolve_source(tables, name)
    if not isinstance(tables, Mapping) and has_incremental_table(spark, tables, name):
        source = Source(incremental_table_path(tables, name), INCREMENTAL_FORMAT)
    if source.format == INCREMENTAL_FORMAT:
        return _INCREMENTAL_TABLES[name](spark, source.location).read()
    return scan_table(spark, source, SCHEMAS[name])


def read_stream(
    spark: SparkSession, tables: Tables, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read an input table as a stream, with about ``batch_bytes`` of files per micro-batch."""
    source = _resolve_source(tables, name)
    reader = spark.readStream
    location = source.location
    if source.format in FILE_FORMATS:
        if is_file(spark, location):
            # The file stream source accepts a single file only as a glob pattern.
            parent, slash, file_name = location.rpartition("/")
            location = f"{parent}{slash}{{{file_name}}}"
        # By default, Spark silently skips files more than a week older than the newest one.
        reader = reader.option("maxFileAge", "36500d")
        if batch_bytes:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return _load(reader, source, SCHEMAS[name], location)


def arrival_order(tables: Tables, name: str) -> Column:
    """Return a sort key for micro-batch rows: file modification time, or 0 for non-file sources."""
    is_file_source = _resolve_source(tables, name).format in FILE_FORMATS
    return unix_micros("_metadata.file_modification_time") if is_file_source else lit(0)
