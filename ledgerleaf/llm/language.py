"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its frequent n-grams. The filters share their hash functions
and are stored together, with one bit per language in every slot, so a few lookups return all
languages that contain an n-gram. A text is assigned to the language with the most hits, after
correcting for each filter's false positive rate.
"""

import string
import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, map_from_arrays, sqrt

from ledgerleaf.llm.batches import (
    lengths_to_offsets,
    to_code_points,
    derive_columns,
    map_chunks,
    mix64,
    split_words,
    sum_segments,
)
from ledgerleaf.llm.columns import named, text_of
from ledgerleaf.workspace import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_MAX_NGRAM_LENGTH = 4
_HASH_COUNT = 3
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageFilters:
    """A fitted model. Bit ``n`` of each row of ``masks`` corresponds to ``languages[n]``.

    Languages are sorted by training data size, descending.
    """

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def coverage(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's fraction of matching n-grams per language, and its letter count."""
        words, text_offsets = split_words(texts, string.ascii_letters)
        encoded = words.dictionary_encode()
        ngrams = _Ngrams(encoded.dictionary)
        word_indices = encoded.indices.to_numpy()

        def sum_by_text(counts_by_position: np.ndarray) -> np.ndarray:
            counts_by_word = sum_segments(counts_by_position, ngrams.word_bounds)
            return sum_segments(counts_by_word[word_indices], text_offsets)

        slots = _bloom_filter_slots(ngrams.hashes, len(self.masks))
        match_masks = np.bitwise_and.reduce(
            [self.masks.take(slot, axis=0) for slot in slots]
        )
        match_masks *= ngrams.exists[:, :, None]
        totals = np.maximum(sum_by_text(ngrams.exists.sum(axis=0, dtype=np.uint8)), 1)
        scores = np.zeros((len(texts), len(self.languages)))
        for lang_idx, rate in enumerate(self.false_positive_rates):
            bits = match_masks[:, :, lang_idx // 8] >> lang_idx % 8 & 1
            # Correct for false positives: only 1 - rate of the absent n-grams show up as misses.
            misses = (totals - sum_by_text(bits.sum(axis=0, dtype=np.uint8))) / max(
                1 - rate, 1e-9
            )
            scores[:, lang_idx] = np.maximum(1 - misses / totals, 0)
        return scores, sum_by_text(ngrams.is_letter)


class _Ngrams:
    """Character n-grams starting at each position in a list of space-padded words.

    ``hashes`` and ``exists`` have one row per n-gram length and one column per position.
    """

    def __init__(self, words: pa.Array) -> None:
        words = pc.utf8_lower(words)
        self.word_bounds = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        word_list = pa.LargeListArray.from_arrays([0, len(words)], words)
        joined = pc.binary_join(word_list, pa.scalar(" ", words.type))[0].as_py()
        code_points = to_code_points(f" {joined}{' ' * _MAX_NGRAM_LENGTH}")
        categories = np.zeros(sys.maxunicode + 1, np.uint8)
        unique_points = pc.unique(pa.array(code_points)).to_pylist()
        categories[unique_points] = [
            ord(unicodedata.category(chr(cp))[0]) for cp in unique_points
        ]
        is_letter = categories[code_points] == ord("L")
        in_word = is_letter | (categories[code_points] == ord("M"))
        code_points = np.where(in_word, code_points, _SPACE).astype(np.uint64)

        size = self.word_bounds[-1]
        self.is_letter = is_letter[:size]
        self.hashes = np.empty((_MAX_NGRAM_LENGTH, size), np.uint64)
        self.exists = np.empty((_MAX_NGRAM_LENGTH, size), bool)
        state = np.zeros(size, np.uint64)
        is_contiguous = True
        has_content = False
        for i in range(_MAX_NGRAM_LENGTH):
            self.hashes[i] = state = mix64(
                state * _HASH_MULTIPLIER + code_points[i : i + size]
            )
            has_content = has_content | in_word[i : i + size]
            self.exists[i] = has_content & is_contiguous
            if i:
                is_contiguous = is_contiguous & in_word[i : i + size]


def _bloom_filter_slots(hashes: np.ndarray, slot_count: int) -> Iterator[np.ndarray]:
    """Yield slot indices using double hashing. ``slot_count`` must be a power of two."""
    slot = hashes.astype(np.uint32)
    step = (hashes >> np.uint64(32)).astype(np.uint32) | 1
    for _ in range(_HASH_COUNT):
        yield slot & (slot_count - 1)
        slot = slot + step


def _count_ngrams(chunk: pa.RecordBatch) -> Iterator[list]:
    for language in pc.unique(chunk["lang"]):
        texts = chunk["text"].filter(pc.equal(chunk["lang"], language))
        words, counts = pc.value_counts(
            split_words(texts, string.ascii_letters)[0]
        ).flatten()
        ngrams = _Ngrams(words)
        weights = np.repeat(counts.to_numpy(), np.diff(ngrams.word_bounds))
        weights = np.broadcast_to(weights, ngrams.exists.shape)[ngrams.exists]
        encoded = pa.array(
            ngrams.hashes[ngrams.exists].view(np.int64)
        ).dictionary_encode()
        totals = np.bincount(encoded.indices.to_numpy(), weights).astype(np.int64)
        yield [pa.repeat(language, len(totals)), encoded.dictionary, totals]


def fit_language_filters(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    min_share: float = 5e-6,
    min_relative_share: float = 0.25,
    slot_bits: int = 21,
) -> LanguageFilters:
    """Fit one Bloom filter per language from the n-gram counts of all labelled rows.

    An n-gram is added to a language's filter if its relative frequency is at least ``min_share``
    and at least ``min_relative_share`` times its highest relative frequency in any language. The
    first threshold caps a filter at ``1 / min_share`` entries regardless of corpus size; the second
    keeps quotations and mislabelled rows from leaking n-grams between languages. Each filter has
    ``2 ** slot_bits`` slots. Rows with no letters or the label ``und`` are ignored, and rows are
    not deduplicated. If no rows are usable, the model has no languages. To bound the model size,
    more than ``MAX_LANGUAGES`` distinct labels raises ``ValueError``.
    """
    label = named(lang_col).cast("string").alias("lang")
    text = text_of(text_col).alias("text")
    labelled = docs.select(label, text).filter(col("lang") != UNDETERMINED)
    partial_counts = map_chunks(
        labelled, _count_ngrams, "lang string, ngram bigint, n bigint"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    )
    totals = dict(counts.groupBy("lang").sum("n").take(MAX_LANGUAGES + 1))
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(
            f"{lang_col} has over {MAX_LANGUAGES} values; are they languages?"
        )
    languages = tuple(sorted(totals, key=lambda name: (-totals[name], name)))

    slot_count = 2**slot_bits
    masks = np.zeros((slot_count, (len(languages) + 7) // 8), np.uint8)
    false_positive_rates = np.zeros(len(languages))
    if languages:
        frequent_ngrams = _filter_frequent_ngrams(
            counts, totals, min_share, min_relative_share
        )
        for lang, packed in _build_bloom_filters(frequent_ngrams, slot_count).collect():
            lang_idx = languages.index(lang)
            bits = np.unpackbits(np.frombuffer(packed, np.uint8))
            masks[:, lang_idx // 8] |= bits << lang_idx % 8
            false_positive_rates[lang_idx] = bits.mean() ** _HASH_COUNT
    return LanguageFilters(languages, masks, false_positive_rates)


def _filter_frequent_ngrams(
    counts: DataFrame,
    totals: dict[str, int],
    min_share: float,
    min_relative_share: float,
) -> DataFrame:
    totals_map = map_from_arrays(
        lit(list(totals)), lit(list(map(float, totals.values())))
    )
    n, total = col("n"), totals_map[col("lang")]
    # Subtract two standard errors so noisy counts from low-resource languages do not dominate.
    max_share = F.max((n - 2 * sqrt(n)) / total).over(Window.partitionBy("ngram"))
    return (
        counts.filter(n / total >= min_share)
        .withColumn("rival_share", max_share)
        .filter(n / total >= min_relative_share * col("rival_share"))
    )


def _build_bloom_filters(frequent_ngrams: DataFrame, slot_count: int) -> DataFrame:
    """Return one row per language with its bit-packed Bloom filter."""

    def pack_filters(ngram_lists: pa.Array) -> list[list[bytes]]:
        filters = []
        for ngrams in ngram_lists:
            bits = np.zeros(slot_count, bool)
            for slots in _bloom_filter_slots(
                ngrams.values.to_numpy().view(np.uint64), slot_count
            ):
                bits[slots] = True
            filters.append(np.packbits(bits).tobytes())
        return [filters]

    # collect_list is bounded: each language has at most 1 / min_share frequent n-grams.
    by_language = frequent_ngrams.groupBy("lang").agg(
        collect_list("ngram").alias("ngrams")
    )
    return derive_columns(
        by_language, ["lang"], col("ngrams"), pack_filters, "bits binary"
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageFilters,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns, predicted language ``lang_pred`` and ``score`` (0 to 1).

    The score is the fraction of the full text's n-grams found in the language's filter, so unknown
    languages score low. Ties go to the language with more training data. The result is ``und`` and
    0 if the text is null or has no letters, or if the model has no languages. Duplicate rows get
    identical results. Outputs overwrite same-named ``keep`` columns. Empty input yields no rows.
    """
    labels = pa.array([*model.languages, UNDETERMINED])

    def predict(texts: pa.Array) -> list:
        scores, letter_counts = model.coverage(texts)
        scores = np.column_stack([scores, np.zeros(len(texts))])
        best_idx = np.where(
            letter_counts > 0, scores.argmax(axis=1), len(model.languages)
        )
        return [labels.take(best_idx), scores[np.arange(len(texts)), best_idx]]

    return derive_columns(
        docs, keep, text_of(text_col), predict, "lang_pred string, score double"
    )
