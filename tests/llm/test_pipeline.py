"""Tests for the corpus pipeline with injected test cases. All texts and addresses are synthetic."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerleaf.llm.tables import BPE_FILE, DOCUMENT_COLUMNS, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    generate_text,
    sha256,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows

parametrize_stages = pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.PIPELINE_STAGES
)


def test_stages_handle_injected_cases_and_preserve_clean_documents(spark, tmp_path):
    clean_texts = {
        doc_id: generate_text(doc_id, 2000 if doc_id == 0 else 80)
        for doc_id in range(20)
    }
    benchmark_text = generate_text("item", 25)
    injected_texts = {
        20: None,
        21: "12 345 !!!",
        22: "совсем другой язык без разметки",
        23: clean_texts[1],
        24: f"{clean_texts[0]} the",
        25: f"{generate_text(25)} {benchmark_text} {generate_text(26)}",
        26: f"{generate_text(27)} jo@example.com",
    }
    rows = [
        (doc_id, text, "en", "web", len(text)) for doc_id, text in clean_texts.items()
    ] + [*injected_texts.items()]
    corpus_dir = write_corpus(tmp_path, documents=rows, benchmark=[(1, benchmark_text)])
    result_df = corpus_pipeline.run(spark, corpus_dir, f"{tmp_path}/out")

    def read_stage_output(name):
        return spark.read.parquet(f"{tmp_path}/out/{name}.parquet")

    retained_ids_by_stage = [
        collect_sorted_rows(read_stage_output(name), "doc_id")[20:]
        for name, _ in corpus_pipeline.PIPELINE_STAGES
    ]
    assert [[doc_id for (doc_id,) in id_rows] for id_rows in retained_ids_by_stage] == [
        [23, 24, 25, 26],
        [25, 26],
        [26],
        [26],
        [26],
    ]
    redacted_text = f"{generate_text(27)} [EMAIL]"
    expected = [*rows[:20], (26, redacted_text, None, None, len(redacted_text))]
    assert collect_sorted_rows(read_stage_output("pii_redaction")) == expected
    texts = clean_texts | {26: redacted_text}
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_path(BPE_FILE)))
    token_ids_by_doc = {
        doc_id: tuple(reference_tokenizer.encode(text).ids)
        for doc_id, text in texts.items()
    }
    assert collect_sorted_rows(result_df, "doc_id", "token_ids", "decoded_sha256") == [
        (doc_id, token_ids, sha256(reference_tokenizer.decode(token_ids)))
        for doc_id, token_ids in token_ids_by_doc.items()
    ]


@parametrize_stages
def test_stage_handles_edge_cases_and_empty_input(spark, tmp_path, name, stage):
    corpus_dir = write_corpus(tmp_path, benchmark=[(1, "two words"), (None, None)])
    labelled_rows = [
        (doc_id, text, "en" if len(text or "") < 100 else "xx")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows = [*labelled_rows, labelled_rows[3], (None, "and")]
    result_df = stage(
        spark, add_conflicting_columns(create_df(spark, rows)), corpus_dir
    )
    expected_drop_counts = {
        "language_id": 4,
        "simhash_near_dedup": 3,
        "benchmark_decontamination": 1,
    }
    assert len(collect_sorted_rows(result_df)) == len(rows) - expected_drop_counts.get(
        name, 0
    )
    assert name == "bpe_encoding" or tuple(result_df.columns) == DOCUMENT_COLUMNS
    assert (
        collect_sorted_rows(stage(spark, create_documents_df(spark, []), corpus_dir))
        == []
    )


def test_language_filter_on_unlabelled_corpus_drops_only_texts_without_letters(spark):
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, create_documents_df(spark, [None, "1", "word"]), ""
    )
    assert collect_sorted_rows(filtered_df, "text") == [("word",)]
