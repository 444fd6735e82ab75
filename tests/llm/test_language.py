"""Tests for language identification on held-out rows and against exact n-gram sets."""

import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerleaf.llm import reports
from ledgerleaf.llm.language import fit_language_filters, identify_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    generate_text,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import get_hash_shuffle_keys, collect_sorted_rows


def extract_ngrams(text):
    padded_words = (f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower()))
    ngrams = (
        word[i : i + n]
        for word in padded_words
        for n in (1, 2, 3, 4)
        for i in range(len(word) - n + 1)
    )
    return [ngram for ngram in ngrams if ngram != " "]


def test_classifies_held_out_documents_without_label_leakage(spark, sample, tmp_path):
    source_rows = (
        pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    result = collect_sorted_rows(reports.language_report(spark, sample))
    is_correct = [
        row["lang"] == lang
        for row, (_, held_out, lang, _) in zip(source_rows, result)
        if held_out
    ]
    assert len(is_correct) > 250 and np.mean(is_correct) >= 0.97
    assert all(0 <= score <= 1 for *_, score in result)

    relabelled_rows = [
        (row["doc_id"], row["text"], "xx" if held_out else row["lang"])
        for row, (_, held_out, _, _) in zip(source_rows, result)
    ]
    relabelled_report_df = reports.language_report(
        spark, write_corpus(tmp_path, documents=relabelled_rows)
    )
    assert collect_sorted_rows(relabelled_report_df) == result


def test_scores_match_exact_ngram_sets_with_more_than_eight_languages(spark):
    rng = random.Random(1)
    alphabets = {f"l{i}": rng.sample("abcdefghijklmnéßжшλ字", 6) for i in range(11)}
    training_texts = {
        language: generate_text(language, 150, letters)
        for language, letters in alphabets.items()
    }
    training_df = create_df(
        spark, [(0, text, language) for language, text in training_texts.items()]
    )
    model = fit_language_filters(training_df, min_relative_share=0)
    texts = [
        generate_text(1, 12, letters).replace(" ", " «7» ")
        for letters in alphabets.values()
    ]
    expected = []
    for doc_id, (language, text) in enumerate(zip(alphabets, texts)):
        training_ngrams = set(extract_ngrams(training_texts[language]))
        match_rate = np.mean(
            [ngram in training_ngrams for ngram in extract_ngrams(text)]
        )
        expected.append((doc_id, language, pytest.approx(match_rate, abs=1e-6)))
    predictions_df = identify_languages(create_documents_df(spark, texts), model)
    assert collect_sorted_rows(predictions_df) == expected
    assert get_hash_shuffle_keys(predictions_df) == []


def test_false_positives_of_overloaded_filter_do_not_inflate_score(spark):
    training_df = create_df(
        spark, [(0, generate_text(1, 2500, "abcdefghijklmnop"), "full")]
    )
    model = fit_language_filters(training_df, slot_bits=13)
    assert model.false_positive_rates[0] > 0.3
    unseen_language_df = create_documents_df(
        spark, [generate_text(2, 3000, [chr(0x4E00 + i) for i in range(2000)])]
    )
    assert (
        collect_sorted_rows(identify_languages(unseen_language_df, model))[0][2] < 0.05
    )


def test_language_identification_handles_edge_cases(spark):
    training_rows = [
        (1, generate_text(1), "en"),
        (2, "zz", "zz"),
        (3, None, "de"),
        (4, "unlabelled", None),
    ]
    model = fit_language_filters(
        add_conflicting_columns(create_df(spark, training_rows))
    )
    assert model.languages == ("en", "zz")
    texts = [*EDGE_CASE_TEXTS, "\u0301", "ж"]
    docs_df = add_conflicting_columns(
        create_df(spark, [*enumerate(texts), (3, "a"), (None, "a")])
    )
    result = collect_sorted_rows(
        identify_languages(docs_df, model, keep=["doc_id", "text", "score", "odd.name"])
    )
    assert len(result) == len(texts) + 2
    for _, text, extra, language, score in result:
        has_letter = any(map(str.isalpha, text or ""))
        assert (extra, language) == ("extra", "en" if has_letter else "und")
        assert 0 <= score <= has_letter
    assert (
        collect_sorted_rows(identify_languages(create_documents_df(spark, []), model))
        == []
    )


def test_language_is_undetermined_without_training_data(spark):
    model = fit_language_filters(create_documents_df(spark, []))
    assert collect_sorted_rows(
        identify_languages(create_documents_df(spark, ["words"]), model)
    ) == [(0, "und", 0.0)]
