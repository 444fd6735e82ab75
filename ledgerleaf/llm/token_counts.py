"""Unigram token counting using the Viterbi algorithm over a trie of pre-tokens.

The best segmentation of a prefix does not depend on what follows it. Each task therefore builds a
trie of the distinct pre-tokens in a chunk of texts and computes each node's forward score once, no
matter how many words share it. A pre-token's terminal node holds its token count.

Texts are split into pre-tokens between any two characters that are never adjacent in a vocabulary
piece. This includes word starts and does not affect the result.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from ledgerleaf.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    to_code_points,
    derive_columns,
    flatten_bytes,
    sum_segments,
)
from ledgerleaf.llm.columns import text_of

_UNKNOWN_PENALTY = 10.0
_CHARACTER_BITS = 21
_PAIR_SLOTS = 2**22
_UTF8_LENGTH_THRESHOLDS = [0, 0x80, 0x800, 0x10000]


def _pair_slots(code_points: np.ndarray) -> np.ndarray:
    return (code_points[:-1] * np.uint32(0x9E3779B1) + code_points[1:]) & (
        _PAIR_SLOTS - 1
    )


class PrefixTrie:
    """A trie of distinct, non-empty UTF-32 words, with nodes numbered breadth-first from root 0.

    Words are sorted, and each reuses the nodes of its common prefix with the previous word.
    ``terminals`` holds each word's terminal node. ``places`` maps each non-root node to a
    representative index in ``points``, and ``node_at`` maps each index in ``points`` to its node.
    """

    def __init__(self, words: pa.Array) -> None:
        order = pc.sort_indices(words).to_numpy()
        data, byte_offsets = flatten_bytes(words.take(order))
        self.points = data.view("<u4")
        offsets = byte_offsets // 4
        lengths = np.diff(offsets)
        positions = np.arange(offsets[-1])
        word_start = np.repeat(offsets[:-1], lengths)
        prev_length = np.repeat(np.append(0, lengths)[:-1], lengths)
        level = positions - word_start
        is_mismatch = (level >= prev_length) | (
            self.points != self.points[positions - prev_length]
        )
        mismatch_counts = lengths_to_offsets(is_mismatch)
        is_new = mismatch_counts[1:] > mismatch_counts[word_start]

        by_level = np.argsort(
            level.astype(np.min_scalar_type(level.max(initial=0))), kind="stable"
        )
        self.node_at = np.empty(len(level), np.int64)
        self.node_at[by_level] = np.cumsum(is_new[by_level])
        self.places = by_level[is_new[by_level]]
        self.depths = level[self.places] + 1
        self.terminals = np.empty(len(words), np.int64)
        self.terminals[order] = self.node_at[offsets[1:] - 1]


class UnigramModel:
    """A unigram tokenizer model defined by vocabulary pieces and their log-probabilities.

    An out-of-vocabulary character costs more than any piece. It counts as one token, or as one per
    UTF-8 byte with ``byte_fallback``. An optional ``normalizer`` is applied to texts first.

    Path values are stored as complex numbers, with cost as the real part and token count as the
    imaginary part. NumPy adds them componentwise and compares them lexicographically, so a plain
    minimum selects the lowest-cost path and breaks ties by fewest tokens.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        byte_fallback: bool = False,
        normalizer: SentencePieceProcessor | None = None,
    ) -> None:
        self._byte_fallback = byte_fallback
        self._normalizer = normalizer
        self._unknown_cost = _UNKNOWN_PENALTY - min(scores.values(), default=0.0)
        # Hash collisions and pairs spanning two pieces are harmless: they only cause fewer splits.
        self._is_joined = np.zeros(_PAIR_SLOTS, bool)
        self._is_joined[_pair_slots(to_code_points("\0".join(scores)))] = True

        # Build a trie of reversed pieces, with edges sorted by state and character.
        edges, values = {}, {}
        for piece, score in scores.items():
            state = 0
            for character in reversed(piece):
                state = edges.setdefault(
                    state << _CHARACTER_BITS | ord(character), len(edges) + 1
                )
            values[state] = complex(-score, 1)
        self._edges = np.array([*sorted(edges), np.iinfo(np.int64).max])
        self._targets = np.array([edges.get(edge, 0) for edge in self._edges.tolist()])
        self._values = np.array(
            [values.get(target, np.inf) for target in self._targets.tolist()], complex
        )

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> "UnigramModel":
        """Load a model from a local SentencePiece file, scored with ``get_piece_log_probs``."""
        processor = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        byte_fallback = processor.is_byte(processor.piece_to_id("<0x00>"))
        return cls(get_piece_log_probs(processor), byte_fallback, processor)

    def measure(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count and log-probability of each text's best segmentation."""
        if self._normalizer is not None:
            texts = list(map(self._normalizer.normalize, texts))
        code_points = to_code_points("".join(texts))
        text_offsets = lengths_to_offsets(list(map(len, texts)))
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._is_joined[_pair_slots(code_points)]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = to_binary_array(code_points, boundaries).dictionary_encode()

        trie = PrefixTrie(encoded.dictionary)
        word_values = self._forward_values(trie)[trie.terminals][
            encoded.indices.to_numpy()
        ]
        text_values = sum_segments(
            word_values, np.searchsorted(boundaries, text_offsets)
        )
        return text_values.imag.astype(np.int64), 0.0 - text_values.real

    def _forward_values(self, trie: PrefixTrie) -> np.ndarray:
        """Compute the value of the best path to each node, one trie level at a time."""
        forward = np.zeros(len(trie.places) + 1, complex)
        if not len(trie.places):
            return forward
        ends, sources, values = map(np.concatenate, zip(*self._arcs(trie)))
        order = np.argsort(ends, kind="stable")
        sources = sources[order]
        values = values[order]
        arc_offsets = lengths_to_offsets(np.bincount(ends))
        for low, high in pairwise(np.cumsum(np.bincount(trie.depths)).tolist()):
            arcs = slice(arc_offsets[low], arc_offsets[high])
            path_values = forward[sources[arcs]] + values[arcs]
            group_starts = arc_offsets[low:high] - arcs.start
            forward[low + 1 : high + 1] = np.minimum.reduceat(path_values, group_starts)
        return forward

    def _arcs(
        self, trie: PrefixTrie
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield arcs by piece length as (end indices in ``trie.places``, source nodes, values)."""
        ends = np.arange(len(trie.places))
        states = np.zeros(len(trie.places), np.int64)
        for length in count(1):
            starts = trie.places[ends] - length + 1
            edge_keys = states << _CHARACTER_BITS | trie.points[starts]
            edge_idx = np.searchsorted(self._edges, edge_keys)
            is_suffix = self._edges[edge_idx] == edge_keys
            has_more = trie.depths[ends] > length
            values = np.where(is_suffix, self._values[edge_idx], np.inf)
            if length == 1:
                is_unknown = np.isinf(values)
                byte_lengths = np.searchsorted(
                    _UTF8_LENGTH_THRESHOLDS, trie.points[starts[is_unknown]], "right"
                )
                values[is_unknown] = self._unknown_cost + 1j * (
                    byte_lengths if self._byte_fallback else 1
                )
            sources = np.where(has_more, trie.node_at[starts - 1], 0)
            is_piece = np.isfinite(values)
            yield ends[is_piece], sources[is_piece], values[is_piece]
            ends = ends[is_suffix & has_more]
            states = self._targets[edge_idx[is_suffix & has_more]]
            if not len(ends):
                return


def get_piece_log_probs(processor: SentencePieceProcessor) -> dict[str, float]:
    """Return the log-probability of each non-special piece in a SentencePiece vocabulary.

    Unigram models store these directly. BPE models store integer ranks, which are converted to
    probabilities using Zipf's law, so the resulting token counts only approximate the BPE counts.
    """
    ids = list(range(processor.get_piece_size()))
    predicates = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    ids = np.flatnonzero(
        ~np.any([predicate(ids) for predicate in predicates], axis=0)
    ).tolist()
    scores = np.array(processor.get_score(ids))
    if np.array_equal(scores, scores.round()):
        weights = 1 / (np.argsort(np.argsort(-scores, kind="stable")) + 1)
        scores = np.log(weights / weights.sum()).astype(np.float32)
    return dict(zip(processor.id_to_piece(ids), scores.tolist()))


def count_tokens(
    docs: DataFrame,
    model: UnigramModel,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns plus ``n_tokens`` and ``log_prob`` for each row's full text.

    Both come from the most probable segmentation, with ties broken by fewest tokens, and are 0 for
    null or empty text. Duplicate rows get identical results, output columns overwrite ``keep``
    columns of the same name, and empty input gives empty output. Does not shuffle.
    """
    return derive_columns(
        docs,
        keep,
        text_of(text_col),
        lambda texts: model.measure(texts.to_pylist()),
        "n_tokens bigint, log_prob double",
    )
