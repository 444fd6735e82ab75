"""Tests for PII span detection and redaction. All addresses and numbers are synthetic."""

import random
import re

from ledgerleaf.llm import reports
from ledgerleaf.llm.pii import BootstrapConfig, find_personal_data, redact_personal_data
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    sha256,
    read_document_texts,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import get_physical_plan, collect_sorted_rows


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(text):
    weighted_digits = (
        digit * (1 + position % 2)
        for position, digit in enumerate(extract_digits(text)[::-1])
    )
    return sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 13 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def detect_identifiers(spark, texts, **config_kwargs):
    rows = collect_sorted_rows(
        find_personal_data(
            create_documents_df(spark, texts), BootstrapConfig(**config_kwargs)
        )
    )
    spans = ((texts[doc_id], *span) for doc_id, doc_spans in rows for span in doc_spans)
    return [
        text[start:end] for text, start, end, kind, _ in spans if kind == "identifier"
    ]


def test_rule_spans_match_reference_regexes(spark, small_sample, tmp_path):
    rng = random.Random(1)
    fragments = [*"..--  @+_(0é🎁\n", "1.2.", "255", "256", "000"]
    fragments += ["a@b.c", "4111111111111111", "+49 30"]
    texts = [*EDGE_CASE_TEXTS, *read_document_texts(small_sample).values()]
    texts += ["".join(rng.choices(fragments, k=14)) for _ in range(3000)]
    texts += [
        "a@b.c_d@e.f",
        "300.1.1.1.1",
        "0.00.0255.249",
        "1 " * 30_000,
        "a@b" + ".c" * 30_000,
    ]
    texts += ["é 10.0.0.1, " * 5000]
    corpus_dir = write_corpus(tmp_path, documents=enumerate(texts))
    result = collect_sorted_rows(reports.personal_data_report(spark, corpus_dir))
    assert len(result) == len(texts)
    for text, (_, *counts, digest, serialized_spans, _) in zip(texts, result):
        spans = reference_spans(text)
        expected = ",".join(":".join(map(str, span)) for span in spans)
        assert serialized_spans.startswith(expected) and digest == sha256(
            expected
        ), text
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
    assert all(sum(row[col_index] for row in result) > 20 for col_index in range(1, 5))


def test_bootstrap_learns_new_contexts_from_discovered_identifiers(spark):
    local_numbers = [f"555-01{i:02d}" for i in range(40)]
    texts = [f"Please call +1 202 555 {i:04d}" for i in range(500)]
    texts += [f"Please call {number}" for number in local_numbers]
    texts += [f"Its hotline {number}" for number in local_numbers]
    texts += [
        "Its hotline (030) 555 0177",
        "Please call 2024-01-15",
        "Seen elsewhere: 555-0100.",
    ]
    texts += [f"Part number 777-02{i:02d}" for i in range(30)]
    first_step_identifiers = [*local_numbers, *local_numbers, "555-0100"]
    assert detect_identifiers(spark, texts, max_steps=1) == first_step_identifiers
    assert sorted(detect_identifiers(spark, texts)) == sorted(
        [*first_step_identifiers, "(030) 555 0177"]
    )


def test_detects_every_occurrence_of_frequent_identifier(spark, cluster_plans):
    texts = [f"write to a{i}@example.com" for i in range(30)] + ["write to 555-0100"]
    texts += ["Footer 555-0100"] * 90
    assert detect_identifiers(spark, texts, max_steps=1) == ["555-0100"] * 91


def test_duplicates_of_one_seed_do_not_create_pattern(spark):
    assert (
        detect_identifiers(spark, ["order a@example.com"] * 300 + ["order 12345678"])
        == []
    )


def test_generic_context_word_does_not_create_pattern(spark):
    texts = [f"of a{i}@example.com" for i in range(30)] + ["of 12345678"]
    assert detect_identifiers(spark, texts) == ["12345678"]
    assert detect_identifiers(spark, [*texts, "Of course, of the " * 1000]) == []


def test_custom_seeds_detect_identifiers_not_covered_by_rules(spark):
    customer_ids = [f"CIF{i:07d}" for i in range(30)]
    seeds_df = spark.createDataFrame(
        [(customer_id,) for customer_id in customer_ids[:28]], "value string"
    )
    texts = [f"customer {customer_id} asked" for customer_id in customer_ids]
    texts += ["customer jo[at]example[dot]org asked", "model XK9000123 sold"]
    assert detect_identifiers(spark, texts, seeds=seeds_df) == [
        *customer_ids,
        "jo[at]example[dot]org",
    ]


def test_redaction_replaces_only_pii_spans(spark):
    expected_redactions = {
        "🎁 a@example.com\ufeff or 10.0.0.1.": "🎁 [EMAIL]\ufeff or [IP].",
        "\ufeff+1 202.555.0.123 é": "\ufeff[PHONE] é",
        "+1 202.55.0.123": "[PHONE]",
        "4111-1111-1111-1111 is not 4111-1111-1111-1112": "[CARD] is not 4111-1111-1111-1112",
        "é a@b.c," * 20_000: "é [EMAIL]," * 20_000,
    }
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *expected_redactions]),
        *((None, text) for text in list(expected_redactions)[:3] * 2),
    ]
    docs_df = add_conflicting_columns(create_df(spark, rows))
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert sorted(
        collect_sorted_rows(redacted_df, "doc_id", "text"), key=repr
    ) == sorted(
        ((doc_id, expected_redactions.get(text, text)) for doc_id, text in rows),
        key=repr,
    )
    assert not re.search("Python|Arrow", get_physical_plan(redacted_df))


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(find_personal_data(create_documents_df(spark, []))) == []
