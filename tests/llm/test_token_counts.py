"""Tests for unigram token counts against a reference Viterbi search and the tokenizer libraries."""

import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from ledgerleaf.llm import reports
from ledgerleaf.llm.tables import SENTENCEPIECE_FILE, tokenizer_path
from ledgerleaf.llm.token_counts import (
    PrefixTrie,
    UnigramModel,
    count_tokens,
    get_piece_log_probs,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    read_document_texts,
    add_conflicting_columns,
)
from tests.support import get_hash_shuffle_keys, collect_sorted_rows


def reference_best_path(text, scores):
    """Return the Viterbi path's token count and log-probability, without pre-tokenization or a trie."""
    best_paths = [(0.0, 0)]
    max_piece_length = max(map(len, scores))
    unknown_score = min(scores.values()) - 10
    for end in range(1, len(text) + 1):
        candidates = []
        for start in range(max(0, end - max_piece_length), end):
            piece, (cost, num_tokens) = text[start:end], best_paths[start]
            if piece in scores:
                candidates.append((cost - scores[piece], num_tokens + 1))
            elif len(piece) == 1:
                candidates.append(
                    (cost - unknown_score, num_tokens + len(piece.encode()))
                )
        best_paths.append(min(candidates))
    return best_paths[-1][1], -best_paths[-1][0]


def test_trie_shares_nodes_for_common_prefixes():
    words = ["tea", "a", "team", "to", "ten", "té"]
    trie = PrefixTrie(pa.array([word.encode("utf-32-le") for word in words]))
    prefixes = {word[:end] for word in words for end in range(1, len(word) + 1)}
    assert len(trie.places) == len(prefixes)
    assert trie.depths[trie.terminals - 1].tolist() == list(map(len, words))


@pytest.mark.parametrize("seed", range(5))
def test_token_counts_match_reference_viterbi(seed):
    rng = random.Random(seed)
    # Integer-valued scores produce many ties, which exercises tie-breaking.
    pieces = (
        "".join(rng.choices("abcé ", k=rng.randint(1, 4)))
        for _ in range(10 + 15 * seed)
    )
    scores = {piece: -float(rng.randint(1, 6)) for piece in pieces}
    texts = [
        "".join(rng.choices("aabbcé 🎁\0", k=rng.randrange(40))) for _ in range(300)
    ]
    counts, log_probs = UnigramModel(scores, byte_fallback=True).measure(texts)
    assert list(zip(counts, log_probs)) == [
        reference_best_path(text, scores) for text in texts
    ]


def test_unknown_character_is_one_token_without_byte_fallback():
    assert UnigramModel({"a": -1.0}).measure(["a🎁é"])[0].tolist() == [3]


def test_count_tokens_handles_edge_cases(spark):
    scores = {"a": -2.0, "again": -3.0, " and": -3.5, "x": -4.0, "xxx": -5.0}
    model = UnigramModel(scores, byte_fallback=True)
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "a"), (None, "a")]
    docs_df = add_conflicting_columns(create_df(spark, rows))
    token_counts_df = count_tokens(docs_df, model, keep=docs_df.columns)
    expected = [
        (doc_id, *reference_best_path(text or "", scores)) for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        token_counts_df, "doc_id", "n_tokens", "log_prob"
    ) == sorted(expected, key=repr)
    assert get_hash_shuffle_keys(token_counts_df) == []
    assert collect_sorted_rows(
        count_tokens(create_documents_df(spark, [None]), model)
    ) == [(0, 0, 0.0)]
    assert (
        collect_sorted_rows(count_tokens(create_documents_df(spark, []), model)) == []
    )


def test_token_count_report_matches_library_unigram_and_approximates_bpe(
    spark, small_sample
):
    processor = SentencePieceProcessor(
        model_file=str(tokenizer_path(SENTENCEPIECE_FILE))
    )
    scores = get_piece_log_probs(processor)
    fallback_tokens = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    vocabulary = [
        *dict.fromkeys(fallback_tokens, min(scores.values())).items(),
        *scores.items(),
    ]
    reference_tokenizer = Tokenizer(models.Unigram(vocabulary, 0, True))
    texts = read_document_texts(small_sample)
    counts = dict(
        collect_sorted_rows(
            reports.token_count_report(spark, small_sample), "doc_id", "n_tokens"
        )
    )
    assert counts == {
        doc_id: len(reference_tokenizer.encode(processor.normalize(text)))
        for doc_id, text in texts.items()
    }
    bpe_token_count = sum(map(len, processor.encode(list(texts.values()))))
    assert sum(counts.values()) == pytest.approx(bpe_token_count, rel=0.03)
