"""Tests for Lempel-Ziv signatures against the exact Jaccard similarity of full phrase sets."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ledgerleaf.llm.batches import map_chunks
from ledgerleaf.llm.fingerprints import (
    estimate_jaccard,
    build_lz78_dictionary,
    compute_signatures,
    signature_to_hex,
    compute_multi_column_signatures,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import get_hash_shuffle_keys, collect_sorted_rows


def plain_phrases(data):
    phrases, start = [], 0
    for end in range(1, len(data) + 1):
        if data[start:end] not in phrases:
            phrases.append(data[start:end])
            start = end
    return set(phrases)


def test_lz78_dictionary_for_known_input():
    assert build_lz78_dictionary(b"abababbbaa") == {b"a", b"b", b"ab", b"abb", b"ba"}


@given(st.text("ab\0é", max_size=80))
def test_lz78_dictionary_matches_reference(text):
    assert build_lz78_dictionary(text.encode()) == plain_phrases(text.encode())


@pytest.mark.parametrize(("size", "tolerance"), [(128, 0.13), (5000, 1e-9)])
def test_jaccard_estimate_is_within_tolerance(spark, size, tolerance):
    text = generate_text(1, 400)
    other_text = generate_text(2, 400)
    comparison_texts = [
        text,
        text[:2000],
        text[:1200] + other_text[:1200],
        other_text,
        generate_text(3, 400, "0123"),
        "",
    ]
    pairs_df = spark.createDataFrame(
        [(i, text, candidate) for i, candidate in enumerate(comparison_texts)],
        ["n", "a", "b"],
    )
    left_signatures_df = compute_signatures(
        pairs_df.coalesce(1), size, "a", ["n", "b"]
    ).toDF("n", "b", "first")
    signature_pairs_df = compute_signatures(
        left_signatures_df, size, "b", ["n", "first"]
    )
    estimates = collect_sorted_rows(
        signature_pairs_df, "n", estimate_jaccard(col("first"), col("signature"), size)
    )
    left_phrases = plain_phrases(text.encode())
    for (_, estimate), right_phrases in zip(
        estimates, map(plain_phrases, map(str.encode, comparison_texts))
    ):
        assert estimate == pytest.approx(
            len(left_phrases & right_phrases) / len(left_phrases | right_phrases),
            abs=tolerance,
        )
    assert estimates == sorted(estimates, key=lambda row: -row[1])


def test_multi_column_signatures_match_single_column_signatures(spark):
    signatures_by_id = dict(
        collect_sorted_rows(
            compute_signatures(create_documents_df(spark, EDGE_CASE_TEXTS))
        )
    )
    rows = [(i, text, EDGE_CASE_TEXTS[i - 1]) for i, text in enumerate(EDGE_CASE_TEXTS)]
    pairs_df = add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, new string, old string")
    )
    signatures_df = compute_multi_column_signatures(
        pairs_df.coalesce(2), ["new", "old"]
    )
    assert collect_sorted_rows(signatures_df) == [
        (i, (signature, signatures_by_id[(i - 1) % len(rows)]))
        for i, signature in signatures_by_id.items()
    ]
    assert (
        collect_sorted_rows(
            compute_multi_column_signatures(pairs_df.limit(0), ["new", "old"])
        )
        == []
    )


def test_map_chunks_applies_byte_limit_to_string_arrays(spark):
    arrays_df = spark.range(6, numPartitions=1).selectExpr(
        "array(repeat('x', 50), '', NULL) AS texts"
    )
    chunk_sizes_df = map_chunks(
        arrays_df, lambda chunk: [[[len(chunk)]]], "n int", chunk_bytes=100
    )
    assert collect_sorted_rows(chunk_sizes_df) == [(2,)] * 3


def test_compute_signatures_handles_edge_cases(spark):
    docs_df = add_conflicting_columns(
        create_df(spark, [*enumerate(EDGE_CASE_TEXTS), (3, "a"), (None, "a")])
    )
    signatures_df = compute_signatures(docs_df, keep=docs_df.columns)
    signature_col = col("signature")
    output_cols = (
        signature_col,
        signature_to_hex(signature_col),
        estimate_jaccard(signature_col, signature_col),
    )
    result = collect_sorted_rows(signatures_df, "text", *output_cols)
    assert (len(result), len(set(result))) == (
        len(EDGE_CASE_TEXTS) + 2,
        len(EDGE_CASE_TEXTS),
    )
    for text, hashes, hex_signature, self_similarity in result:
        assert len(hashes) == min(
            128, len(build_lz78_dictionary((text or "").encode()))
        )
        assert (hex_signature, self_similarity) == (
            "".join(f"{value:08x}" for value in sorted(hashes)),
            1.0,
        )
    assert get_hash_shuffle_keys(signatures_df) == []
    assert collect_sorted_rows(compute_signatures(create_documents_df(spark, []))) == []
