"""Helpers for running NumPy and Arrow code on size-bounded DataFrame chunks without a shuffle."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from ledgerleaf.llm.columns import named

# Input bytes a task processes at once. Temporary arrays are tens of times larger.
CHUNK_BYTES = 3 * 2**20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

ColumnValues = pa.Array | np.ndarray | list


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices, ending each once its total size reaches or exceeds ``limit``."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(ends):
        stop = int(np.searchsorted(ends, ends[start] - sizes[start] + limit)) + 1
        yield slice(start, stop)
        start = stop


def _byte_counts(values: pa.Array) -> np.ndarray:
    if not pa.types.is_list(values.type):
        return pc.binary_length(values).fill_null(0).to_numpy()
    lengths = pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64)
    if values.type.value_type in (pa.string(), pa.large_string()):
        return sum_segments(_byte_counts(values.flatten()), lengths_to_offsets(lengths))
    return lengths * 8


def _to_arrow_array(values: ColumnValues, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def map_chunks(
    df: DataFrame,
    process_chunk: Callable[[pa.RecordBatch], Iterable[Sequence[ColumnValues]]],
    schema: StructType | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk of rows to zero or more batches, each a list of columns matching ``schema``.

    Chunk size is measured on the last column, which must be a string, binary or array. Rows are
    never split. If the session has no Arrow batch size configured, this sets it to ``CHUNK_BYTES``,
    because Spark holds several copies of each batch (64 MB by default) during transfer to Python.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONF_KEY, CHUNK_BYTES)
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                _byte_counts(batch.columns[-1]), chunk_bytes
            ):
                for columns in process_chunk(batch[row_slice]):
                    arrays = list(map(_to_arrow_array, columns, arrow_schema.types))
                    yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def derive_columns(
    df: DataFrame,
    keep: Sequence[str],
    source: Column,
    compute: Callable[[pa.Array], Sequence[ColumnValues]],
    derived_ddl: str,
) -> DataFrame:
    """Return the ``keep`` columns plus the columns that ``compute`` derives from ``source``.

    ``derived_ddl`` is the schema of the derived columns, which replace ``keep`` columns by name.
    """
    derived_schema = StructType.fromDDL(derived_ddl)
    passthrough_cols = [
        name for name in keep if name.lower() not in derived_schema.names
    ]
    inputs = [*map(named, passthrough_cols), source]
    input_df = df.select(*(column.alias(f"_{i}") for i, column in enumerate(inputs)))
    passthrough_fields = [
        StructField(name, field.dataType)
        for name, field in zip(passthrough_cols, input_df.schema)
    ]
    return map_chunks(
        input_df,
        lambda chunk: [[*chunk.columns[:-1], *compute(chunk.columns[-1])]],
        StructType([*passthrough_fields, *derived_schema]),
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten non-null string or binary values into a byte array and per-value offsets."""
    binary = values.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per segment of ``data``."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array, ascii_word_chars: str) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, lowercasing A-Z, and return the words with per-text offsets.

    A word is a contiguous run of ``ascii_word_chars`` and non-ASCII characters.
    """
    byte_map = np.arange(256, dtype=np.uint8)
    byte_map[:128] = 0
    byte_map[list(ascii_word_chars.encode())] = list(ascii_word_chars.lower().encode())
    data, text_offsets = flatten_bytes(texts)
    data = byte_map[data]
    in_word = data != 0
    after_boundary = np.concatenate([[True], ~in_word])
    after_boundary[text_offsets] = True
    is_start = in_word & after_boundary[:-1]
    word_bytes = data[in_word]
    words = to_binary_array(
        word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    )
    return words.view(pa.large_string()), np.searchsorted(
        np.flatnonzero(is_start), text_offsets
    )


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
