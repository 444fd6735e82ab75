"""Read published reports from a folder or from a snapshot table of one.

Files are read in chunks so large files can be split across tasks. Chunks are decoded as Latin-1,
which maps each byte to one character and therefore never fails on a corrupt file.

A line feed terminates a CSV record if an even number of quotes precedes it in the file. A chunk's
record boundaries therefore depend on whether it starts inside a quoted field, which is determined
from prefix sums of the per-chunk quote counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    explode,
    expr,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    right,
    rtrim,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from ledgerleaf.operators.ordered import cumulative_frame
from ledgerleaf.reports.files import resolve_filesystem
from ledgerleaf.session import task_count
from ledgerleaf.workspace import materialize, qualify_uri

CHUNK_BYTES = 4 * 2**20

_CHUNK_KEY = ["file_id", "chunk_no"]
_CSV_RECORD_PATTERN = r'\G(?:[^"\n]++|"[^"]*+")*+\n'
_PDF_END = "%%EOF"
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_BYTE_ENCODING = "ISO-8859-1"


@dataclass(frozen=True)
class StoredReports:
    """File metadata and chunked contents of published reports.

    ``files`` holds each file's ``file_id``, ``file_name`` and ``byte_count``. ``chunks`` holds
    ``file_id``, ``chunk_no`` and ``data``, with at least one chunk for every file that matches the
    report naming pattern. Unreadable files are treated as empty.
    """

    files: DataFrame
    chunks: DataFrame

    @classmethod
    def in_table(
        cls, snapshot: DataFrame, chunk_bytes: int = CHUNK_BYTES
    ) -> "StoredReports":
        """Load files from a ``report_files`` snapshot table."""
        content = coalesce("content", lit("")).cast("binary")
        files = snapshot.withColumn("byte_count", length(content).cast("long"))

        def split_into_chunks(data: Column) -> Column:
            return transform(
                _chunk_numbers(chunk_bytes).cast("array<int>"),
                lambda chunk_no: substring(
                    data, chunk_no * chunk_bytes + 1, chunk_bytes
                ),
            )

        exploded_chunks = posexplode(
            transform(array(content), split_into_chunks)[0]
        ).alias("chunk_no", "data")
        chunks = files.filter(_is_report()).select("file_id", exploded_chunks)
        return cls(
            files.select("file_id", "file_name", "byte_count"), _decode_chunks(chunks)
        )

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
    ) -> "StoredReports":
        """Load files from a folder, non-recursively. ``file_id`` is a hash of the file name."""
        uri = qualify_uri(spark, folder)

        def list_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, path = resolve_filesystem(uri)
            entries = file_system.get_file_info(
                FileSelector(path, allow_not_found=True)
            )
            rows = [
                {"file_name": f.base_name, "byte_count": f.size}
                for f in entries
                if f.is_file
            ]
            yield from pa.Table.from_pylist(rows).to_batches(10_000)

        def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, path = resolve_filesystem(uri)
            for row in (row for batch in batches for row in batch.to_pylist()):
                try:
                    with file_system.open_input_file(
                        f"{path}/{row.pop('file_name')}"
                    ) as file:
                        data = file.read_at(chunk_bytes, row["chunk_no"] * chunk_bytes)
                except OSError:
                    data = b""
                yield pa.RecordBatch.from_pylist([row | {"data": data}])

        single_row = spark.range(1, numPartitions=1)
        listing = single_row.mapInArrow(
            list_files, "file_name STRING, byte_count BIGINT"
        )
        files = materialize(listing.select(xxhash64("file_name").alias("file_id"), "*"))
        chunks = (
            files.filter(_is_report())
            .withColumn("chunk_no", explode(_chunk_numbers(chunk_bytes)))
            .select("file_name", *_CHUNK_KEY)
            .repartition(task_count(spark), *_CHUNK_KEY)
            .mapInArrow(read_chunks, "file_id BIGINT, chunk_no BIGINT, data BINARY")
        )
        return cls(files, _decode_chunks(chunks))

    def summaries(self) -> DataFrame:
        """Return each report file's CSV record count (``records``) and ``ends_like_pdf`` flag."""
        suffixes = sort_array(collect_list(struct("chunk_no", "ending")))["ending"]
        return (
            self._placed_chunks()
            .groupBy("file_id")
            .agg(
                F.sum("records").alias("records"),
                rtrim(array_join(suffixes, ""))
                .endswith(_PDF_END)
                .alias("ends_like_pdf"),
            )
        )

    def records(self, file_ids: DataFrame) -> DataFrame:
        """Return the zero-based ``record_no`` and ``record_text`` of records in the given files.

        The trailing LF or CRLF is stripped, and an unterminated final record is dropped. Only
        records that span a chunk boundary are shuffled.
        """
        chunk_stats = materialize(
            self._placed_chunks().join(file_ids, "file_id", "left_semi")
        )
        # Prepend a quote so chunks starting inside a quoted field match. It is stripped below.
        text = concat(repeat(lit('"'), col("open_quotes")), "data")

        def append_remainder(matches: Column) -> Column:
            matched_length = aggregate(
                matches, lit(0), lambda acc, record: acc + length(record)
            )
            return array_append(matches, substr(text, matched_length + 1))

        matches = regexp_extract_all(text, lit(_CSV_RECORD_PATTERN), 0)
        exploded_fragments = posexplode(
            transform(array(matches), append_remainder)[0]
        ).alias("at", "piece")
        fragments = (
            self.chunks.join(chunk_stats, _CHUNK_KEY)
            .select(*chunk_stats.columns, exploded_fragments)
            .selectExpr(
                *_CHUNK_KEY,
                "records_before + at AS record_no",
                "substr(piece, if(at = 0, open_quotes, 0) + 1) AS piece",
                "at < records AND (at > 0 OR chunk_no = 0) AS is_whole",
            )
        )
        sorted_fragments = sort_array(collect_list(struct("chunk_no", "piece")))[
            "piece"
        ]
        record_counts = chunk_stats.groupBy("file_id").agg(
            F.sum("records").alias("records")
        )
        reassembled = (
            fragments.filter("NOT is_whole AND piece <> ''")
            .join(record_counts, "file_id")
            .filter("record_no < records")
            .groupBy("file_id", "record_no")
            .agg(array_join(sorted_fragments, "").alias("piece"))
        )
        stripped_text = encode(
            regexp_replace("piece", r"\r?\n\z", ""), _BYTE_ENCODING
        ).cast("string")
        complete_records = (
            fragments.filter("is_whole").select(*reassembled.columns).union(reassembled)
        )
        return complete_records.select(
            "file_id", "record_no", make_valid_utf8(stripped_text).alias("record_text")
        )

    def _placed_chunks(self) -> DataFrame:
        """Compute per-chunk ``open_quotes`` (0 or 1), ``records``, ``records_before``, ``ending``."""
        data = col("data")
        file_window = cumulative_frame(
            Window.partitionBy("file_id").orderBy("chunk_no")
        )

        def count_occurrences(character: str) -> Column:
            return octet_length(data) - octet_length(replace(data, lit(character)))

        trimmed = rtrim(data, lit(_WHITE_SPACE))
        padding = when(trimmed == data, "").otherwise(" ")
        suffix = concat(right(trimmed, lit(len(_PDF_END))), padding)
        chunk_counts = self.chunks.select(
            *_CHUNK_KEY,
            count_occurrences('"').alias("quotes"),
            count_occurrences("\n").alias("line_feeds"),
            regexp_count(data, lit(_CSV_RECORD_PATTERN)).alias("unquoted"),
            suffix.alias("ending"),
        )
        quotes_before = F.sum("quotes").over(file_window) - col("quotes")
        return (
            chunk_counts.withColumn("open_quotes", (quotes_before % 2).cast("int"))
            .withColumn(
                "records", expr("if(open_quotes = 0, unquoted, line_feeds - unquoted)")
            )
            .withColumn(
                "records_before", F.sum("records").over(file_window) - col("records")
            )
        )


def _is_report() -> Column:
    return col("file_name").rlike(r"\Areport_[0-9_-]+\.(csv|pdf)\z")


def _chunk_numbers(chunk_bytes: int) -> Column:
    return expr(f"sequence(0L, greatest(byte_count - 1, 0) div {chunk_bytes})")


def _decode_chunks(chunks: DataFrame) -> DataFrame:
    return chunks.withColumn("data", decode("data", _BYTE_ENCODING))
