"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is a table of *segments*. Each holds the posting lists for a few megabytes of documents,
so even the most frequent term's postings are distributed across the cluster, and neither building
nor searching the index shuffles it. A search starts from the postings of a phrase's rarest term and
intersects them with the other terms' postings, each shifted by the term's offset in the phrase.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import math
import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat_ws,
    inline,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    translate,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from ledgerleaf.llm.batches import (
    CHUNK_BYTES,
    lengths_to_offsets,
    map_chunks,
    concat_ranges,
    split_words,
    slice_by_size,
)
from ledgerleaf.llm.columns import named, text_of
from ledgerleaf.workspace import materialize, materialize_with_metrics

# Approximate size of each block of phrases sent to the tasks. Each block scans the index once.
BLOCK_BYTES = 32 * 2**20

# Options for writing an index. Its rows are large, and readers hold a whole row group in memory.
PARQUET_OPTIONS = {
    "parquet.block.size": str(CHUNK_BYTES),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CANDIDATE_BATCH_SIZE = 1_000_000
_POSITION_BITS = 32


def tokenize_words(text: Column) -> Column:
    """Split text into words using the same tokenization as the index."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)


def build_index(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    segment_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build an index of all documents, one row per segment. Write it with ``PARQUET_OPTIONS``.

    A segment lists its ``doc_ids`` with their ``doc_lengths`` in words, and its ``terms`` with
    their ``term_counts``. ``postings`` concatenates each term's ascending, segment-relative
    positions as little-endian 32-bit integers. Null text has no words. To add documents to an
    index, union it with their segments.
    """

    def to_list_array(values: pa.Array | np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays([0, len(values)], values)

    def build_segment(chunk: pa.RecordBatch) -> Iterator[list]:
        words, doc_offsets = split_words(
            chunk["text"], string.ascii_letters + string.digits
        )
        encoded = words.dictionary_encode()
        term_ids = encoded.indices.to_numpy().astype(np.int64)
        postings = np.sort(
            term_ids << _POSITION_BITS | np.arange(len(term_ids))
        ).astype("<u4")
        arrays = [
            chunk["id"],
            np.diff(doc_offsets),
            encoded.dictionary,
            np.bincount(term_ids),
        ]
        yield [*map(to_list_array, arrays), [postings.tobytes()]]

    texts = docs.select(named(id_col).alias("id"), text_of(text_col).alias("text"))
    ddl = "doc_lengths array<int>, terms array<string>, term_counts array<int>, postings binary"
    doc_ids_field = StructField("doc_ids", ArrayType(texts.schema["id"].dataType))
    schema = StructType([doc_ids_field, *StructType.fromDDL(ddl)])
    return map_chunks(texts, build_segment, schema, segment_bytes)


def get_document_lengths(index: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``n_words`` for every indexed row, without reading the postings."""
    lengths = index.select(inline(arrays_zip("doc_ids", "doc_lengths")))
    return lengths.selectExpr(
        "doc_ids AS doc_id", "CAST(doc_lengths AS BIGINT) AS n_words"
    )


def find_phrases(
    index: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    merge_overlaps: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Search for each phrase's ``words`` and return ``doc_id``, ``item_id``, ``start``, ``end``.

    Offsets are zero-based word positions, end exclusive. With ``slop``, a match is a minimal span
    (one that contains no shorter match) with the words in order and up to ``slop`` other words.
    ``merge_overlaps`` lets tasks merge an item's overlapping matches before emitting them.
    Phrases are deduplicated, and null or empty phrases match nothing.
    """
    if slop < 0:
        raise ValueError("The slop must not be negative.")
    deduped = phrases.select("item_id", "words").filter(F.size("words") > 0).distinct()
    size = F.sum(
        octet_length(concat_ws(" ", col("item_id").cast("string"), "words")) + 1
    )
    deduped, metrics = materialize_with_metrics(deduped, size=size)
    block_count = math.ceil((metrics["size"] or 1) / block_bytes)
    block_id_expr = pmod(xxhash64("item_id", "words"), lit(block_count))
    schema = StructType(
        [
            StructField("doc_id", index.schema["doc_ids"].dataType.elementType),
            deduped.schema["item_id"],
            *StructType.fromDDL("start bigint, `end` bigint"),
        ]
    )
    segments = index.select(
        "doc_ids", "doc_lengths", "terms", "term_counts", "postings"
    )

    def find_block_matches(block_id: int) -> DataFrame:
        block = _PhraseBlock(deduped.filter(block_id_expr == block_id).toArrow())

        def search_chunk(chunk: pa.RecordBatch) -> Iterator[list]:
            for row in chunk.to_struct_array():
                segment = _Segment(row)
                for matches in block.matches_in(segment, slop):
                    items, starts, ends = (
                        _merged(*matches) if merge_overlaps else matches
                    )
                    docs = segment.documents_at(starts)
                    ids = [segment.doc_ids.take(docs), block.item_ids.take(items)]
                    yield [
                        *ids,
                        starts - segment.doc_bounds[docs],
                        ends - segment.doc_bounds[docs],
                    ]

        # Materialize the matches so the block can be released from memory.
        return materialize(map_chunks(segments, search_chunk, schema))

    return reduce(DataFrame.unionByName, map(find_block_matches, range(block_count)))


class _Segment:
    """One index row, with all postings packed into a sorted array of (term, position) keys."""

    def __init__(self, row: pa.StructScalar) -> None:
        self.doc_ids = row["doc_ids"].values
        self.doc_bounds = lengths_to_offsets(row["doc_lengths"].values.to_numpy())
        self.terms = row["terms"].values
        self.counts = row["term_counts"].values.to_numpy()
        self._list_starts = lengths_to_offsets(self.counts)
        self._positions = np.frombuffer(row["postings"].as_buffer(), "<u4").astype(
            np.int64
        )
        term_ids = np.repeat(np.arange(len(self.counts)), self.counts)
        # Out-of-range lookups hit another term or a sentinel, far from any valid position.
        postings = term_ids << _POSITION_BITS | self._positions
        self._postings = np.concatenate([[-(2**62)], postings, [2**62]])

    def documents_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the document containing each position."""
        return np.searchsorted(self.doc_bounds, positions, "right") - 1

    def find(
        self, phrases: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the phrase row, start and end of every match for a matrix of term IDs."""
        phrase_length = phrases.shape[1]
        rarest_first = np.argsort(self.counts[phrases], axis=1)
        rarest = phrases[np.arange(len(phrases)), rarest_first[:, 0]]
        rows = np.repeat(np.arange(len(phrases)), self.counts[rarest])
        anchors = self._positions[
            concat_ranges(self._list_starts[rarest], self.counts[rarest])
        ]
        starts = anchors - rarest_first[rows, 0]
        for rank in range(1, phrase_length):
            offsets = rarest_first[rows, rank]
            expected = starts + offsets
            is_match = (
                self._first_from(phrases[rows, offsets], expected - slop)
                <= expected + slop
            )
            rows, starts = rows[is_match], starts[is_match]
        ends = starts + phrase_length
        if slop:
            rows, starts, ends = self._tightest_stretches(phrases, rows, starts, slop)
        in_one_document = self.documents_at(starts) == self.documents_at(ends - 1)
        return rows[in_one_document], starts[in_one_document], ends[in_one_document]

    def _tightest_stretches(
        self,
        phrases: np.ndarray,
        rows: np.ndarray,
        latest_starts: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find minimal spans: match forward, then check a backward pass reaches the same start."""
        starts = (latest_starts[:, None] - np.arange(slop + 1)).ravel()
        rows, starts = np.unique([np.repeat(rows, slop + 1), starts], axis=1)
        ends = starts
        for matched_count, term_ids in enumerate(phrases.T, 1):
            ends = self._first_from(term_ids[rows], ends) + 1
            within_slop = ends - starts <= matched_count + slop
            rows = rows[within_slop]
            starts = starts[within_slop]
            ends = ends[within_slop]
        positions = ends
        for term_ids in phrases.T[::-1]:
            positions = self._last_before(term_ids[rows], positions)
        is_minimal = positions == starts
        return rows[is_minimal], starts[is_minimal], ends[is_minimal]

    def _first_from(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        base = term_ids << _POSITION_BITS
        return self._postings[np.searchsorted(self._postings, base + positions)] - base

    def _last_before(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        base = term_ids << _POSITION_BITS
        return (
            self._postings[np.searchsorted(self._postings, base + positions) - 1] - base
        )


class _PhraseBlock:
    """Phrases encoded as matrices of word IDs, one matrix per phrase length."""

    def __init__(self, phrases: pa.Table) -> None:
        word_lists = phrases["words"].combine_chunks()
        words = word_lists.flatten().dictionary_encode(null_encoding="encode")
        items = (
            phrases["item_id"]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
        )
        self.item_ids = items.dictionary
        self._words = words.dictionary
        lengths = pc.list_value_length(word_lists).to_numpy()
        starts = lengths_to_offsets(lengths)
        self._groups = []
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            word_ids = words.indices.to_numpy()[starts[rows, None] + np.arange(length)]
            self._groups.append(
                (items.indices.to_numpy()[rows].astype(np.int64), word_ids)
            )

    def matches_in(
        self, segment: _Segment, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the item indices, starts and ends of matches, in bounded batches of candidates."""
        word_to_term = pc.index_in(self._words, segment.terms).fill_null(-1).to_numpy()
        for items, word_ids in self._groups:
            term_ids = word_to_term[word_ids]
            has_all_terms = (term_ids >= 0).all(axis=1)
            items = items[has_all_terms]
            term_ids = term_ids[has_all_terms].astype(np.int64)
            for batch in slice_by_size(
                segment.counts[term_ids].min(axis=1), _CANDIDATE_BATCH_SIZE
            ):
                rows, starts, ends = segment.find(term_ids[batch], slop)
                if len(rows):
                    yield items[batch][rows], starts, ends


def _merged(
    items: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    order = np.lexsort([starts, items])
    items = items[order]
    starts = starts[order]
    ends = ends[order]
    max_ends = np.maximum.accumulate(items << _POSITION_BITS | ends)
    group_offsets = np.flatnonzero(
        np.append(True, (items << _POSITION_BITS | starts)[1:] >= max_ends[:-1])
    )
    return (
        items[group_offsets],
        starts[group_offsets],
        np.maximum.reduceat(ends, group_offsets),
    )
