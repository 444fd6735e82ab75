"""Near-duplicate detection using SimHash fingerprints.

Texts are read once for fingerprinting; the search shuffles only ids and 64-bit fingerprints.
Fingerprints are deduplicated first, so a text contributes a single point to the search no matter
how many copies of it exist.
"""

from collections.abc import Sequence
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, row_number, struct

from ledgerleaf.llm.batches import derive_columns
from ledgerleaf.llm.columns import document_key, named, unique_column_name, text_of
from ledgerleaf.llm.popcount_grid import find_spanning_edges
from ledgerleaf.operators.graphs import connected_components
from ledgerleaf.operators.skew import Slices, salted_join, skew_join
from ledgerleaf.workspace import materialize, materialize_with_metrics

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def compute_simhashes(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns plus the SimHash ``fingerprint`` of each row's full text.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64
    hash of more than half of the shingles, counting duplicates. Text with too few words forms a
    single shingle; null text or text without words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def hash_batch(texts: pa.Array) -> list[list[int]]:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return [[_simhash(text, shingle_words) for text in encoded]]

    return derive_columns(
        docs, keep, text_of(text_col), hash_batch, "fingerprint bigint"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicates and return each row's id, ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    is labeled with its smallest id. Texts without words are duplicates of each other. A row with a
    null id can link other rows but never supplies the label. Duplicate rows are preserved, other
    columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(named(id_col).alias("doc_id"), named(text_col).alias("text"))
    fingerprints, metrics = materialize_with_metrics(
        compute_simhashes(texts, shingle_words), docs=count("*")
    )
    components = _assign_component_ids(
        materialize(_cluster_fingerprints(fingerprints, max_distance))
    )
    slices = Slices.fit(fingerprints, ["fingerprint"], ["doc_id"], metrics["docs"])
    return skew_join(fingerprints, components, slices).select(
        col("doc_id").alias(id_col), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row, with all its columns, per component found by ``find_near_duplicates``.

    The row with the smallest id is kept, with nulls sorting first. Rows with the same id and text
    are deduplicated to one.
    """
    doc_key = document_key(id_col, text_col)
    key_col = unique_column_name(docs, "key")
    texts = docs.select(doc_key.alias("doc_id"), named(text_col).alias("text"))
    clusters = _cluster_fingerprints(
        compute_simhashes(texts, shingle_words), max_distance
    )
    canonical_keys = materialize(
        clusters.groupBy("root").agg(F.min("first_id").alias(key_col)).select(key_col)
    )
    # Spark also applies the first-row-per-key limit map-side. The join reuses the window's shuffle,
    # but only if both keys have exactly the same type, including field nullability.
    non_text_cols = [named(name) for name in docs.columns if name != text_col]
    dedup_window = Window.partitionBy(key_col).orderBy(
        struct(*non_text_cols).cast("string")
    )
    rank_col = unique_column_name(docs, "rank")
    return (
        docs.withColumn(key_col, doc_key.cast(canonical_keys.schema[key_col].dataType))
        .withColumn(rank_col, row_number().over(dedup_window))
        .filter(col(rank_col) == 1)
        .join(canonical_keys, key_col)
        .drop(key_col, rank_col)
    )


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``first_id`` and its component's ``root``."""
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(find_spanning_edges(distinct_df, max_distance))
    joined = distinct_df.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def _assign_component_ids(clusters: DataFrame) -> DataFrame:
    """Map each ``fingerprint`` to its ``component_id``, salting large components across tasks."""
    min_id = F.min("first_id").alias("component_id")
    size = count("*").alias("size")
    labels, metrics = materialize_with_metrics(
        clusters.groupBy("root").agg(min_id, size),
        total=F.sum("size"),
        largest=F.max("size"),
    )
    joined = salted_join(
        clusters, labels, ["root"], metrics["total"] or 0, "inner", metrics["largest"]
    )
    return joined.select("fingerprint", "component_id")
