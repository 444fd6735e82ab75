"""Document fingerprints from Lempel-Ziv phrases (Raff and Nicholas, KDD 2017).

Texts are parsed as in LZ78 compression: each phrase is the shortest prefix of the remaining input
that is not yet in the dictionary. Texts that compress well together share many phrases, so the
Jaccard similarity of their phrase sets behaves like a compression distance. It is estimated from
the smallest hashes of each set (bottom-k MinHash).
"""

import zlib
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_size,
    array_union,
    lower,
    lpad,
    sort_array,
    transform,
    when,
)

from ledgerleaf.llm.batches import lengths_to_offsets, derive_columns, mix64
from ledgerleaf.llm.columns import text_of

SIGNATURE_SIZE = 128


def build_lz78_dictionary(data: bytes) -> set[bytes]:
    """Return the set of LZ78 phrases in ``data``."""
    phrases, phrase = set(), b""
    for byte in memoryview(data).cast("c"):
        phrase += byte
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = b""
    return phrases


def _compute_signature(data: bytes, size: int) -> np.ndarray:
    phrases = build_lz78_dictionary(data)
    checksums = np.fromiter(map(zlib.crc32, phrases), np.uint64, len(phrases))
    hashes = np.sort((mix64(checksums) >> np.uint64(33)).astype(np.int32))
    is_first_occurrence = np.ones(len(hashes), bool)
    is_first_occurrence[1:] = hashes[1:] != hashes[:-1]
    return hashes[is_first_occurrence][:size]


def _make_signature_fn(size: int) -> Callable[[pa.Array], pa.Array]:
    """Return a function that maps texts to signatures, parsing each distinct text once."""
    if size < 1:
        raise ValueError("A signature needs at least one hash.")

    def compute_batch_signatures(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).dictionary_encode()
        signatures = [
            _compute_signature(data, size) for data in encoded.dictionary.to_pylist()
        ]
        offsets = lengths_to_offsets(list(map(len, signatures)))
        return pa.ListArray.from_arrays(offsets, np.concatenate(signatures)).take(
            encoded.indices
        )

    return compute_batch_signatures


def compute_signatures(
    docs: DataFrame,
    size: int = SIGNATURE_SIZE,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and the ``signature`` of each row's full UTF-8 text.

    A signature holds up to ``size`` of the smallest distinct 31-bit phrase hashes, in ascending
    order. Null or empty texts get an empty signature, and identical texts get identical signatures.
    Overwrites any ``signature`` column in ``keep``. Empty input yields no rows. Does not shuffle.
    """
    signature_fn = _make_signature_fn(size)
    text = text_of(text_col)
    return derive_columns(
        docs, keep, text, lambda texts: [signature_fn(texts)], "signature array<int>"
    )


def compute_multi_column_signatures(
    df: DataFrame,
    text_cols: Sequence[str],
    size: int = SIGNATURE_SIZE,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Like ``compute_signatures``, but for rows with several texts to compare, such as revisions.

    ``signatures`` has one entry per column in ``text_cols``. Texts are deduplicated across rows
    and columns within a batch, so each is parsed once.
    """
    signature_fn = _make_signature_fn(size)

    def process_batch(text_lists: pa.Array) -> list[pa.Array]:
        offsets = np.arange(len(text_lists) + 1) * len(text_cols)
        return [pa.ListArray.from_arrays(offsets, signature_fn(text_lists.flatten()))]

    texts = array(*map(text_of, text_cols))
    return derive_columns(
        df, keep, texts, process_batch, "signatures array<array<int>>"
    )


def estimate_jaccard(left: Column, right: Column, size: int = SIGNATURE_SIZE) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two phrase sets from their signatures.

    The estimate is the fraction of the union's ``size`` smallest hashes found in both signatures.
    Returns 1 if both signatures are empty and null if either is null.
    """
    bottom_k = F.slice(sort_array(array_union(left, right)), 1, size)
    n_shared = array_size(array_intersect(bottom_k, array_intersect(left, right)))
    sample_size = array_size(bottom_k)
    return when(sample_size == 0, 1.0).otherwise(n_shared / sample_size)


def signature_to_hex(signature: Column) -> Column:
    """Encode a signature as a lowercase hex string with eight digits per hash."""
    return lower(array_join(transform(signature, lambda n: lpad(F.hex(n), 8, "0")), ""))
