"""Test BPE encoding and decoding against the ``tokenizers`` library as a reference."""

import json
import random
import string
import sys
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerleaf.llm import bpe, reports
from ledgerleaf.llm.tables import BPE_FILE, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    sha256,
    read_document_texts,
    add_conflicting_columns,
)
from tests.support import get_hash_shuffle_keys, collect_sorted_rows

BYTE_LEVEL_FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def tokenizers_by_file():
    paths = {name: tokenizer_path(name) for name in (BPE_FILE, BYTE_LEVEL_FILE)}
    return {
        name: (bpe.BpeTokenizer.from_file(path), Tokenizer.from_file(str(path)))
        for name, path in paths.items()
    }


def assert_same_as_library(tokenizer, reference, texts):
    ids, offsets = tokenizer.encode(texts)
    for text, (start, end), decoded in zip(
        texts, pairwise(offsets), tokenizer.decode(ids, offsets)
    ):
        expected = reference.encode(text, add_special_tokens=False).ids
        assert ids[start:end].tolist() == expected, ascii(text[:200])
        assert decoded == reference.decode(expected, skip_special_tokens=False)


@pytest.mark.parametrize("name", [BPE_FILE, BYTE_LEVEL_FILE])
def test_matches_reference_on_edge_cases_and_long_words(tokenizers_by_file, name):
    rng = random.Random(1)
    fragments = [
        *"aaeAst'  \n\t\x1c\x85\xa0.!07²éΣİß\u0301\u0323漢🎁𞤀",
        "<|endoftext|>",
        "'ll",
        "</w>",
    ]
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "<|ENDOFTEXT|>",
        "<|startoftext|><|endoftext|>",
    ]
    texts += ["".join(rng.choices(fragments, k=12)) for _ in range(2000)]
    for length in (255, 256, 257, 5000):
        texts += [
            "a" * length,
            "-" * length,
            "".join(rng.choices(string.ascii_letters, k=length)),
        ]
    assert_same_as_library(*tokenizers_by_file[name], texts)


def test_matches_reference_across_unicode_ranges(tokenizers_by_file):
    code_points = [*range(0xD800), *range(0xE000, 0x10000), *range(0x1F000, 0x1FC00)]
    code_points += range(0x10000, sys.maxunicode, 997)
    texts = [
        f"a{chr(code_point)}\u0301"
        for code_point in code_points
        if not 0x3500 < code_point < 0x9F00
    ]
    assert_same_as_library(*tokenizers_by_file[BPE_FILE], texts)


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, tokenizers_by_file, packed):
    tokenizer, _ = tokenizers_by_file[BYTE_LEVEL_FILE]
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "a"), (None, "no id <|endoftext|>")]
    docs_df = add_conflicting_columns(create_df(spark, rows))
    decoded_df = bpe.decode(
        bpe.encode(docs_df, tokenizer, keep=docs_df.columns, packed=packed), tokenizer
    )
    assert collect_sorted_rows(decoded_df) == sorted(
        ((doc_id, text or "") for doc_id, text in rows), key=repr
    )
    assert get_hash_shuffle_keys(decoded_df) == []
    for texts in ([], [None]):
        decoded_empty_df = bpe.decode(
            bpe.encode(create_documents_df(spark, texts), tokenizer, packed=packed),
            tokenizer,
        )
        assert collect_sorted_rows(decoded_empty_df) == [(0, "")] * len(texts)


def test_decode_skips_null_unknown_and_special_ids(spark, tokenizers_by_file):
    tokenizer, reference = tokenizers_by_file[BYTE_LEVEL_FILE]
    partial_char_ids = reference.encode("🎁").ids[:1]
    token_id_lists = [None, [], [64, None, -1, 10**6, 50256, 65], partial_char_ids]
    df = spark.createDataFrame(
        list(enumerate(token_id_lists)), "doc_id int, token_ids array<bigint>"
    )
    decoded_df = bpe.decode(df, tokenizer, skip_special=True)
    assert collect_sorted_rows(decoded_df) == [
        (0, ""),
        (1, ""),
        (2, "ab"),
        (3, "\ufffd"),
    ]


def test_rejects_unsupported_normalizer():
    spec = json.loads(tokenizer_path(BPE_FILE).read_text(encoding="utf-8"))
    with pytest.raises(ValueError, match="not supported"):
        bpe.BpeTokenizer(json.dumps(spec | {"normalizer": {"type": "StripAccents"}}))


def test_encoding_report_matches_reference(spark, small_sample, tokenizers_by_file):
    reference = tokenizers_by_file[BPE_FILE][1]
    expected = []
    for doc_id, text in sorted(read_document_texts(small_sample).items()):
        ids = reference.encode(text, add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256(decoded))
        )
    assert collect_sorted_rows(reports.encoding_report(spark, small_sample)) == expected
