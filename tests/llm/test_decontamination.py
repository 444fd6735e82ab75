"""Tests for phrase search and decontamination against brute-force reference implementations."""

import random
import re

import duckdb
import pytest

from ledgerleaf.llm import reports, reports_sql
from ledgerleaf.llm.decontamination import measure_contamination, decontaminate
from ledgerleaf.llm.phrase_index import build_index, find_phrases
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import get_hash_shuffle_keys, collect_sorted_rows


def extract_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(doc_id, text, items):
    words = extract_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item_words = extract_words(item)
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        }
        for i in range(
            len(words) if ngram_size and set(item_words) & set(words) else 0
        ):
            if tuple(words[i : i + ngram_size]) in ngrams:
                matched_positions.update(range(i, i + ngram_size))
                matched_item_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(matched_positions),
        tuple(sorted(matched_item_ids - {None})),
        bool(matched_positions),
    )


def contains_subsequence(words, phrase):
    remaining_words = iter(words)
    return all(word in remaining_words for word in phrase)


@pytest.mark.parametrize("slop", [0, 2])
def test_find_phrases_matches_brute_force_search(spark, slop):
    rng = random.Random(slop)
    texts = [rng.choices("aaabbcde", k=rng.randrange(30)) for _ in range(40)]
    phrases = [rng.choices("abcdef", k=rng.randint(1, 4)) for _ in range(25)]
    expected = [
        (doc_id, item_id, start, end)
        for doc_id, words in enumerate(texts)
        for item_id, phrase in enumerate(phrases)
        for start in range(len(words))
        for end in range(
            start + len(phrase), min(start + len(phrase) + slop, len(words)) + 1
        )
        if contains_subsequence(words[start:end], phrase)
        and not contains_subsequence(words[start + 1 : end], phrase)
        and not contains_subsequence(words[start : end - 1], phrase)
    ]
    index_df = build_index(
        create_documents_df(spark, map(" ".join, texts)), segment_bytes=200
    )
    queries_df = spark.createDataFrame(
        [*enumerate(phrases), (0, phrases[0]), (90, []), (91, None), (92, [None])],
        "item_id int, words array<string>",
    )
    assert get_hash_shuffle_keys(index_df) == []
    assert (
        collect_sorted_rows(find_phrases(index_df, queries_df, slop, block_bytes=120))
        == expected
    )


def test_contamination_matches_reference_on_edge_cases(spark):
    first_passage = generate_text(1, 30)
    second_passage = generate_text(2, 14)
    items = [
        (10, first_passage),
        (9, " ".join(first_passage.split()[15:]) + " " + second_passage),
        (9, second_passage),
    ]
    items += [
        (3, "two WORDS"),
        (None, "12, 345"),
        (4, None),
        (5, "?!"),
        (6, "again and " * 6),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(3)} {first_passage.upper().replace(' ', ', ')} {second_passage}",
        " ".join(first_passage.split()[:9]),
        " ".join(first_passage.split()[9:19]),
    ]
    rows = [
        *enumerate(texts),
        (0, second_passage),
        (None, second_passage),
        (None, "clean"),
        (4, "Two Words"),
    ]
    docs_df = add_conflicting_columns(create_df(spark, rows))
    benchmark_df = create_df(spark, items, BENCHMARK_SCHEMA)
    expected = [reference_contamination(*row, items) for row in rows]
    assert sorted(
        collect_sorted_rows(measure_contamination(docs_df, benchmark_df)), key=repr
    ) == sorted(expected, key=repr)

    clean_df = decontaminate(docs_df, benchmark_df)
    expected_clean_rows = [row for row, result in zip(rows, expected) if not result[-1]]
    assert clean_df.columns == docs_df.columns
    assert sorted(collect_sorted_rows(clean_df, "doc_id", "text"), key=repr) == sorted(
        expected_clean_rows, key=repr
    )


def test_slop_matches_passage_with_inserted_word(spark):
    words = [f"word{i}" for i in range(10)]
    docs_df = create_documents_df(spark, [" ".join([*words[:5], "indeed", *words[5:]])])
    benchmark_df = create_df(spark, [(1, " ".join(words))], BENCHMARK_SCHEMA)
    assert collect_sorted_rows(
        measure_contamination(docs_df, benchmark_df, slop=1), "n_hit"
    ) == [(11,)]


def test_handles_empty_inputs(spark):
    result_df = measure_contamination(
        create_documents_df(spark, ["a b", None]),
        create_df(spark, [], BENCHMARK_SCHEMA),
    )
    assert collect_sorted_rows(result_df) == [
        (0, 2, 0, (), False),
        (1, 0, 0, (), False),
    ]
    assert (
        collect_sorted_rows(
            measure_contamination(
                create_documents_df(spark, []),
                create_df(spark, [(1, "a")], BENCHMARK_SCHEMA),
            )
        )
        == []
    )


def test_contamination_report_matches_reference_sql(spark, small_sample):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(f"{small_sample}/{table_name}.parquet").create_view(
                table_name
            )
        expected = sorted(connection.sql(reports_sql.CONTAMINATION_REPORT).fetchall())
    assert any(row[-1] for row in expected)
    assert (
        collect_sorted_rows(reports.contamination_report(spark, small_sample))
        == expected
    )
