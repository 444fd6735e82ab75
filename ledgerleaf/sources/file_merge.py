"""Executor-side upserts for a clustered table: merge one data file with its changes.

Each task attempt writes a uniquely named file. A file becomes visible only once a table version
lists it, so orphan files from failed or retried tasks are never read.
"""

import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileType

from ledgerleaf.reports.files import resolve_filesystem

_BATCH_ROWS = 100_000
_PARQUET_WRITE_OPTIONS = {
    "compression": "snappy",
    "write_page_index": True,
    "write_page_checksum": True,
}


def can_open(folder_uri: str) -> bool:
    """Return whether PyArrow can access the directory. Some Hadoop file systems are unsupported."""
    try:
        file_system, folder = resolve_filesystem(folder_uri)
        return file_system.get_file_info(folder).type == FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def merge_file(
    changes: pa.Table,
    folder_uri: str,
    subfolder: str,
    key: Sequence[str],
    listing: pa.Schema,
) -> pa.Table:
    """Merge ``changes`` with the single file they target and write the result to ``subfolder``.

    Return a manifest entry with schema ``listing``: file name, bucket, min key, max key, row count.
    """
    file_system, folder = resolve_filesystem(folder_uri)
    name = changes["file_name"][0].as_py()
    changes = changes.drop_columns("file_name")
    bucket_folder = name.split("/")[1]
    new_name = f"{subfolder}/{bucket_folder}/part-{uuid.uuid4().hex}.snappy.parquet"
    file_system.create_dir(f"{folder}/{subfolder}/{bucket_folder}")
    key_bounds, row_count = [], 0
    with (
        file_system.open_input_file(f"{folder}/{name}") as source,
        file_system.open_output_stream(f"{folder}/{new_name}", None) as target,
        pq.ParquetWriter(target, changes.schema, **_PARQUET_WRITE_OPTIONS) as writer,
    ):
        for batch in _merged(
            pq.ParquetFile(source, page_checksum_verification=True), changes, key
        ):
            writer.write_table(batch)
            key_bounds += batch.select(key).take([0, len(batch) - 1]).to_pylist()
            row_count += len(batch)
    pa.default_memory_pool().release_unused()  # Otherwise an idle worker retains the memory.
    values = [
        new_name,
        int(bucket_folder.partition("=")[2]),
        key_bounds[0],
        key_bounds[-1],
        row_count,
    ]
    return pa.Table.from_pylist([dict(zip(listing.names, values))], listing)


def _merged(
    parquet_file: pq.ParquetFile, changes: pa.Table, key: Sequence[str]
) -> Iterator[pa.Table]:
    """Yield batches of a key-sorted file with ``changes`` upserted. The file must not be empty."""
    for batch in parquet_file.iter_batches(_BATCH_ROWS, use_threads=False):
        batch = pa.table(batch).select(changes.column_names).cast(changes.schema)
        combined = pa.concat_tables([changes, batch])
        row_indices = (
            combined.select(key)
            .append_column("_place", pa.array(np.arange(len(combined))))
            .group_by(key, use_threads=False)
            .aggregate([("_place", "min"), ("_place", "max")])
            .sort_by([(name, "ascending") for name in key], null_placement="at_start")
        )
        # Defer changes beyond this batch's max key to the next batch.
        split_index = pc.index(row_indices["_place_max"], len(combined) - 1).as_py() + 1
        changes = combined.take(row_indices["_place_min"][split_index:])
        yield combined.take(row_indices["_place_min"][:split_index])
    if len(changes):
        yield changes
