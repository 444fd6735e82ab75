"""Executor-side publishing: write text rendered by Spark to named report files.

Spark's built-in writers create a folder per report, but requesters need a single file. Each file
is written to a staging folder and then renamed, which makes publishing atomic and idempotent: a
retried task only overwrites the file with identical bytes.

A *segment* is the text of consecutive lines of one report, within one page if it is paginated. A
*part* is a list of consecutive segments. A *partial page* is a segment that lacks some of its
page's lines.
"""

import os
import re
import shutil
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem

from ledgerleaf.reports.pdf_file import Extent, build_file_regions, render_sheets

# One row per completed report, staged part or partial page. Parts set ``staged_file`` and partial
# pages set ``text``. Rendered input lines have the columns up to and including ``text``.
RECEIPT_SCHEMA = pa.schema(
    {
        "job_id": pa.int64(),
        "nip": pa.int64(),
        "line_no": pa.int64(),
        "next_line_no": pa.int64(),
        "line_count": pa.int64(),
        "report_name": pa.string(),
        "page_no": pa.int64(),
        "page_lines": pa.int64(),
        "text": pa.binary(),
        "staged_file": pa.string(),
        "region": pa.int64(),
        "sheet_count": pa.int64(),
        "byte_count": pa.int64(),
    }
)

_BUFFER_BYTES = 1 << 16
_COPY_BYTES = 1 << 23
_RECEIPTS_PER_BATCH = 1000

_get_request_key = itemgetter("job_id", "nip")


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


class ReportWriter:
    """Writes reports to ``folder_uri``, staging them in its ``staging_name`` subfolder."""

    def __init__(self, folder_uri: str, staging_name: str, part_bytes: int) -> None:
        self._file_system, self._folder = resolve_filesystem(folder_uri)
        self._staging = f"{self._folder}/{staging_name}"
        self._has_staging = False
        self._part_bytes = part_bytes

    def write_parts(self, batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        """Publish single-part reports, stage other parts and pass partial pages through."""
        for part in _group_into_parts(
            _merge_partial_pages(_iter_segments(batches)), self._part_bytes
        ):
            receipt = part[0] | {"next_line_no": part[-1]["next_line_no"], "text": None}
            if _is_partial_page(part[0]):
                yield part[0]
            elif _count_lines(receipt) < receipt["line_count"]:
                yield self._stage(receipt, _encode_part(part))
            elif receipt["report_name"] is None:
                yield receipt
            else:
                contents = _encode_part(part)
                chunks = (
                    build_file_regions(contents, receipt["nip"])
                    if receipt["page_no"]
                    else contents
                )
                yield self._publish(receipt, *self._write_draft(chunks))

    def number_sheets(self, batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        """Serialize staged sheets to final PDF bytes once their offsets in the file are known."""
        for receipt in _iter_rows(batches):
            if not receipt["sheet_count"]:
                yield receipt
                continue
            with self._file_system.open_input_stream(
                receipt["staged_file"], None
            ) as file:
                sheets = pa.ipc.open_stream(file).read_all()["sheet"].to_pylist()
            offset = Extent(receipt["sheets_before"], receipt["bytes_before"])
            total = Extent(receipt["sheets_in_all"], receipt["bytes_in_all"])
            for region, data in enumerate(
                build_file_regions(sheets, receipt["nip"], offset, total)
            ):
                yield receipt | {
                    "region": region,
                    "staged_file": self._write_draft([data])[0],
                }

    def join_parts(self, batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        """Concatenate staged files and publish the resulting reports.

        Receipts must be grouped by request and sorted by region and line number.
        """
        for _, receipts in groupby(_iter_rows(batches), key=_get_request_key):
            first = next(receipts)
            if first["staged_file"] is None and first["text"] is None:
                yield first
            else:
                paths = map(
                    itemgetter("staged_file"),
                    _validate_report_completeness(chain([first], receipts)),
                )
                yield self._publish(first, *self._concatenate(paths))

    def _stage(self, receipt: dict, contents: list[bytes]) -> dict:
        sizes = {"byte_count": sum(map(len, contents))}
        if receipt["page_no"]:
            table = pa.table({"sheet": contents})
            buffer = pa.BufferOutputStream()
            with pa.ipc.new_stream(buffer, table.schema) as stream:
                stream.write_table(table)
            sizes["sheet_count"], contents = len(contents), [buffer.getvalue()]
        return receipt | sizes | {"staged_file": self._write_draft(contents)[0]}

    def _publish(self, receipt: dict, temp_path: str, byte_count: int) -> dict:
        self._file_system.move(temp_path, f"{self._folder}/{receipt['report_name']}")
        return receipt | {"staged_file": None, "byte_count": byte_count}

    def _new_draft(self) -> str:
        if not self._has_staging:
            self._file_system.create_dir(self._staging)
            self._has_staging = True
        return f"{self._staging}/{uuid.uuid4().hex}"

    def _write_draft(self, chunks: Iterable[bytes]) -> tuple[str, int]:
        path = self._new_draft()
        with self._file_system.open_output_stream(path, None, _BUFFER_BYTES) as file:
            return path, sum(map(file.write, chunks))

    def _concatenate(self, paths: Iterable[str]) -> tuple[str, int]:
        """Concatenate files into a temp file, trying an in-kernel copy on mounted file systems."""
        if not isinstance(self._file_system, LocalFileSystem):
            return self._write_draft(
                chain.from_iterable(map(self._read_in_chunks, paths))
            )
        temp_path = self._new_draft()
        with open(temp_path, "wb") as target:
            for path in paths:
                with open(path, "rb", buffering=0) as source:
                    with suppress(
                        AttributeError, OSError
                    ):  # copyfileobj copies any remainder.
                        while os.copy_file_range(
                            source.fileno(), target.fileno(), 1 << 30
                        ):
                            pass
                    shutil.copyfileobj(source, target, _COPY_BYTES)
                    target.flush()
        return temp_path, os.path.getsize(temp_path)

    def _read_in_chunks(self, path: str) -> Iterator[bytes]:
        with self._file_system.open_input_stream(path, None) as file:
            yield from iter(lambda: file.read(_COPY_BYTES), b"")


def batch_receipts(receipts: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    """Group receipts into Arrow record batches with ``RECEIPT_SCHEMA``."""
    while rows := list(islice(receipts, _RECEIPTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, RECEIPT_SCHEMA)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _count_lines(segment: dict) -> int:
    return segment["next_line_no"] - segment["line_no"]


def _is_partial_page(segment: dict) -> bool:
    return _count_lines(segment) < segment["page_lines"]


def _is_consecutive(last: dict, segment: dict) -> bool:
    return last["next_line_no"] == segment["line_no"] and _get_request_key(
        last
    ) == _get_request_key(segment)


def _encode_part(part: list[dict]) -> list[bytes]:
    """Return compressed PDF sheets for a paginated part, otherwise the text of each segment."""
    if part[0]["page_no"]:
        return [sheet for page in part for sheet in render_sheets(page["text"])]
    return [segment["text"] for segment in part]


def _iter_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each segment's first row, with the concatenated ``text`` and final ``next_line_no``."""
    for batch in filter(len, batches):
        line_no = batch["line_no"].to_numpy()
        next_line_no = batch["next_line_no"].to_numpy()
        same_segment = line_no[1:] == next_line_no[:-1]
        for values in (batch[name].to_numpy() for name in ("job_id", "nip", "page_no")):
            same_segment &= values[1:] == values[:-1]
        bounds = np.flatnonzero(np.concatenate([[True], ~same_segment, [True]]))
        texts = pa.ListArray.from_arrays(bounds, batch["text"].cast(pa.binary()))
        yield from (
            batch.drop_columns(["text", "next_line_no"])
            .take(bounds[:-1])
            .append_column("text", pc.binary_join(texts, b""))
            .append_column("next_line_no", pa.array(next_line_no[bounds[1:] - 1]))
            .to_pylist()
        )


def _merge_partial_pages(segments: Iterable[dict]) -> Iterator[dict]:
    """Reassemble pages that were split across Arrow batch boundaries."""
    last = None
    for segment in segments:
        if last and _is_partial_page(last) and _is_consecutive(last, segment):
            if last["page_no"] == segment["page_no"]:
                last.update(
                    text=last["text"] + segment["text"],
                    next_line_no=segment["next_line_no"],
                )
                continue
        if last:
            yield last
        last = segment
    if last:
        yield last


def _group_into_parts(
    segments: Iterable[dict], part_bytes: int
) -> Iterator[list[dict]]:
    """Group consecutive segments into parts of up to roughly ``part_bytes``.

    Each partial page is yielded as its own part.
    """
    part, size = [], 0
    for segment in segments:
        if _is_partial_page(segment):
            yield [segment]
            continue
        if part and (size >= part_bytes or not _is_consecutive(part[-1], segment)):
            yield part
            part, size = [], 0
        part.append(segment)
        size += len(segment["text"])
    if part:
        yield part


def _validate_report_completeness(receipts: Iterable[dict]) -> Iterator[dict]:
    """Yield receipts, raising before the file is published if any line is missing or duplicated."""
    for _, region_receipts in groupby(receipts, key=itemgetter("region")):
        next_line_no = 1
        for receipt in region_receipts:
            if receipt["line_no"] != next_line_no or receipt["staged_file"] is None:
                next_line_no = None
                break
            next_line_no = receipt["next_line_no"]
            yield receipt
        if next_line_no != receipt["line_count"] + 1:
            request_key = _get_request_key(receipt)
            raise ValueError(
                f"The lines of request {request_key} do not make a whole report."
            )
