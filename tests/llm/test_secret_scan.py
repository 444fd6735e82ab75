"""Tests for password guess costs and secret detection. All passwords and keys are synthetic."""

import random
import re
from functools import cache

import pytest

from ledgerleaf.llm import reports
from ledgerleaf.llm.guesses import (
    SEGMENT_BITS,
    brute_force_bits,
    guess_cost,
    find_pattern_matches,
)
from ledgerleaf.llm.secret_scan import find_secrets, rank_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    sha256,
    read_document_texts,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows

WORD_RANKS = {
    "the": 1,
    "your": 20,
    "here": 30,
    "required": 400,
    "summer": 900,
    "horse": 1500,
}

REFERENCE_RULES = {
    "assign": (
        r"(?ai)(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([\w+/.=-]+)",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


@pytest.mark.parametrize(
    ("value", "patterns"),
    [
        ("Summer2024", ["word", "date"]),
        ("p@ssw0rd", ["common"]),
        ("h0rse31.12.1999", ["word", "date"]),
        ("qwertyzzzzzz", ["walk", "repeat"]),
        ("horsehorsehorse", ["repeat"]),
        ("1qaz2wsx", ["walk", "walk"]),
        ("mnopqrsX8#k", ["sequence", "brute_force"]),
        ("", []),
    ],
)
def test_guess_cost_selects_minimum_cost_segmentation(value, patterns):
    assert [segment.pattern for segment in guess_cost(value, WORD_RANKS)[1]] == patterns


def test_guess_cost_matches_exhaustive_search():
    rng = random.Random(1)
    for _ in range(200):
        value = "".join(
            rng.choices([*WORD_RANKS, *"aaZ19!İ", "1987", "asdf", "010203", "ab"], k=5)
        )
        matches = list(find_pattern_matches(value, WORD_RANKS))

        @cache
        def compute_min_cost(start):
            ends = range(start + 1, len(value) + 1)
            candidates = [
                (end, sum(map(brute_force_bits, value[start:end]))) for end in ends
            ]
            candidates += [
                (match.end, match.bits) for match in matches if match.start == start
            ]
            return min(
                (
                    bits + SEGMENT_BITS + compute_min_cost(end)
                    for end, bits in candidates
                ),
                default=0,
            )

        bits, segments = guess_cost(value, WORD_RANKS)
        assert bits == pytest.approx(compute_min_cost(0))
        assert bits == pytest.approx(
            sum(segment.bits + SEGMENT_BITS for segment in segments)
        )
        assert (
            "".join(value[segment.start : segment.end] for segment in segments) == value
        )


def test_classifies_values_in_credential_contexts(spark):
    cases = {
        "🎁 pwd = x7#Kq!2vLp": [("credential", "x7#Kq!2vLp")],
        "The password is Tr0ub&dor9.": [("credential", "Tr0ub&dor9")],
        "postgres://app:Zk81-qpWm@db.example.com": [("credential", "Zk81-qpWm")],
        "Authorization: Bearer 9fKq.Zr7_Lm2": [("credential", "9fKq.Zr7_Lm2")],
        '{"passphrase": "qwerty123"}': [("weak_credential", "qwerty123")],
        "run --password Summer2024": [("weak_credential", "Summer2024")],
        "token=Zq8Lm2Vx9Kp4Rt": [("assign", "Zq8Lm2Vx9Kp4Rt")],
        "password = required": [],
        "pwd='your_horse'": [],
        "password: ********": [],
        "pwd=${DATABASE_PASSWORD} pwd=config.password pwd=read_input()": [],
        "The secret: patience. The password is unrecoverable.": [],
        "No context for x7#Kq!2vLp": [],
    }
    result = collect_sorted_rows(
        find_secrets(create_documents_df(spark, cases), WORD_RANKS, keep=["text"])
    )
    assert {
        text: [(span[0], text[span[3] : span[2]]) for span in spans]
        for text, spans in result
    } == cases


def test_rule_spans_match_reference_regexes(spark, small_sample, tmp_path):
    rng = random.Random(2)
    fragments = [
        *"=:\"'  é🎁\n",
        "Token=",
        "API_KEY",
        "to\u212aen=",
        "AKIA",
        "ABCDEF12",
        "0123abcd",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *read_document_texts(small_sample).values(),
        "secret=" + "Zq8" * 10_000,
    ]
    texts += [
        "".join(rng.choices(fragments + fragments[-2:] * 2, k=12)) for _ in range(1500)
    ]
    corpus_dir = write_corpus(tmp_path, documents=enumerate(texts))
    result = collect_sorted_rows(reports.secrets_report(spark, corpus_dir))
    assert len(result) == len(texts)
    for text, (_, *counts, digest, serialized_spans, _, _) in zip(texts, result):
        spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_chars) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_chars
        ]
        expected = [
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        ]
        assert digest == sha256(",".join(expected)) and set(expected) <= set(
            serialized_spans.split(",")
        )
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
    assert all(sum(row[col_index] for row in result) > 5 for col_index in range(1, 4))


def test_rank_words_excludes_repeated_password(spark):
    docs_df = create_documents_df(
        spark, ["The cat, the dog. password=xkqjzpwv"] * 5 + ["rare", None]
    )
    assert rank_words(add_conflicting_columns(docs_df)) == {
        "the": 1,
        "cat": 2,
        "dog": 3,
    }


def test_find_secrets_handles_edge_cases(spark):
    docs_df = add_conflicting_columns(
        create_df(spark, [(None, "f" * 16), (1, None), (1, None)])
    )
    secrets_df = find_secrets(docs_df, {}, keep=docs_df.columns)
    expected_span = ("hex", 0, 16, 0, None)
    assert collect_sorted_rows(secrets_df, "doc_id", "spans") == [
        (1, ()),
        (1, ()),
        (None, (expected_span,)),
    ]
    empty_df = create_documents_df(spark, [])
    assert collect_sorted_rows(find_secrets(empty_df, rank_words(empty_df))) == []
