"""Tests for SimHash fingerprints and near-duplicate clusters against an all-pairs comparison."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from ledgerleaf.llm import reports
from ledgerleaf.llm.popcount_grid import embed_fingerprint, find_spanning_edges
from ledgerleaf.llm.simhash import drop_near_duplicates, find_near_duplicates
from ledgerleaf.operators.skew import MIN_SLICE_ROWS_CONF_KEY
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    generate_text,
    read_document_texts,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import get_physical_plan, collect_sorted_rows, settings


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64(b" ".join(shingle), 42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def label_connected_components(num_nodes, edges):
    """Return the smallest node ID in each node's connected component."""
    parents = list(range(num_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return list(map(find_root, range(num_nodes)))


def reference_components(fingerprints, max_distance=3):
    values = np.array(fingerprints, np.uint64)
    is_near_duplicate = np.bitwise_count(values[:, None] ^ values) <= max_distance
    return label_connected_components(
        len(values), np.argwhere(np.triu(is_near_duplicate, 1)).tolist()
    )


def create_fingerprint_df(spark, fingerprints):
    signed_values = np.array(fingerprints, np.uint64).view(np.int64)
    return spark.createDataFrame(pa.table({"fingerprint": signed_values})).coalesce(2)


def flip_random_bits(rng, value, num_bits, positions=range(64)):
    return value ^ sum(1 << position for position in rng.sample(positions, num_bits))


@pytest.mark.parametrize("segment_bits", [2, 8, 32])
def test_embedding_encodes_popcount_of_each_segment(spark, segment_bits):
    fingerprints = [
        0,
        2**64 - 1,
        2**63,
        *(random.Random(seed).getrandbits(64) for seed in range(20)),
    ]
    embeddings_df = create_fingerprint_df(spark, fingerprints).select(
        "*", embed_fingerprint("fingerprint", segment_bits)
    )
    mask = 2**segment_bits - 1
    for fingerprint, embedding in collect_sorted_rows(embeddings_df):
        for shift in range(0, 64, segment_bits):
            assert (
                embedding >> shift & mask
                == 2 ** (fingerprint >> shift & mask).bit_count() - 1
            )


@pytest.mark.parametrize(
    ("max_distance", "segment_bits", "tile_rows"), [(3, 2, 512), (3, 2, 16), (5, 4, 64)]
)
def test_spanning_edges_yield_same_components_as_all_pairs(
    spark, max_distance, segment_bits, tile_rows
):
    rng = random.Random(max_distance)
    fingerprints = [rng.getrandbits(64) for _ in range(300)]
    for _ in range(900):
        fingerprints.append(
            flip_random_bits(
                rng, rng.choice(fingerprints), max_distance + rng.randint(-1, 1)
            )
        )
    fingerprints += [
        flip_random_bits(rng, fingerprints[0], rng.randint(1, 6), range(0, 64, 3))
        for _ in range(600)
    ]
    fingerprints = sorted(set(fingerprints))
    index_by_fingerprint = {
        fingerprint: i for i, fingerprint in enumerate(fingerprints)
    }
    edges_df = find_spanning_edges(
        create_fingerprint_df(spark, fingerprints),
        max_distance,
        segment_bits,
        tile_rows,
    )
    edges = [
        (index_by_fingerprint[src % 2**64], index_by_fingerprint[dst % 2**64])
        for src, dst in collect_sorted_rows(edges_df)
    ]
    assert label_connected_components(len(fingerprints), edges) == reference_components(
        fingerprints, max_distance
    )


def test_dense_cluster_yields_far_fewer_edges_than_pairs(spark):
    pairs_within_three_bits = 2048 * (11 + 55 + 165) // 2
    edges_df = find_spanning_edges(create_fingerprint_df(spark, list(range(2048))), 3)
    assert 2047 <= edges_df.count() < pairs_within_three_bits / 20


def test_large_cluster_stays_one_component_when_skewed_joins_are_split(spark):
    text = generate_text(1, 400)
    texts = [f"{text} {generate_text(seed, 3)}" for seed in range(300)] + [
        generate_text(2, 400)
    ]
    fingerprints = list(map(plain_simhash, texts))
    component_ids = reference_components(fingerprints)
    assert (
        len(
            {
                fingerprint
                for fingerprint, component_id in zip(fingerprints, component_ids)
                if component_id == 0
            }
        )
        > 8
    )
    with settings(spark, {MIN_SLICE_ROWS_CONF_KEY: 4}):
        result = collect_sorted_rows(
            find_near_duplicates(create_documents_df(spark, texts)),
            "doc_id",
            "component_id",
        )
    assert result == list(enumerate(component_ids))


def test_dense_cells_preserve_connectivity_when_skewed_joins_are_split(
    spark, cluster_plans
):
    fingerprints = [*range(200), 2**63 - 1]
    edges_df = find_spanning_edges(
        create_fingerprint_df(spark, fingerprints), 1, tile_rows=8
    )
    assert label_connected_components(
        len(fingerprints), collect_sorted_rows(edges_df)
    ) == reference_components(fingerprints, 1)


def test_near_duplicate_report_matches_all_pairs_comparison(
    spark, small_sample, tmp_path
):
    suffixes = ["", " one", " one two three", " a few more words at the end"]
    texts = [
        text + suffix
        for suffix in suffixes
        for text in read_document_texts(small_sample).values()
    ]
    doc_ids = range(-5, 3 * len(texts) - 5, 3)
    corpus_dir = write_corpus(tmp_path, documents=zip(doc_ids, texts))
    fingerprints = list(map(plain_simhash, texts))
    root_indices = reference_components(fingerprints)
    assert len(set(root_indices)) < len(set(fingerprints)) < len(doc_ids)
    assert collect_sorted_rows(reports.near_duplicate_report(spark, corpus_dir)) == [
        (doc_id, f"{fingerprint:016x}", doc_ids[root_index])
        for doc_id, fingerprint, root_index in zip(doc_ids, fingerprints, root_indices)
    ]


def test_find_near_duplicates_handles_edge_cases_and_many_exact_duplicates(
    spark, cluster_plans
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *["a much copied text"] * 60]),
        (3, "a"),
        (None, "a"),
    ]
    fingerprints = [plain_simhash(text) for _, text in rows]
    expected = [
        (doc_id, fingerprint, rows[root_index][0])
        for (doc_id, _), fingerprint, root_index in zip(
            rows, fingerprints, reference_components(fingerprints)
        )
    ]
    result = collect_sorted_rows(
        find_near_duplicates(add_conflicting_columns(create_df(spark, rows)))
    )
    unsigned_rows = [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in result
    ]
    assert sorted(unsigned_rows, key=repr) == sorted(expected, key=repr)
    assert (
        collect_sorted_rows(find_near_duplicates(create_documents_df(spark, []))) == []
    )


def test_deduplication_keeps_one_row_per_cluster_and_shuffles_text_once(
    spark, cluster_plans
):
    text = generate_text(1, 3000)
    rows = [
        (7, text),
        (5, f"{text} more"),
        (6, text.upper()),
        (8, "twice"),
        (8, "twice"),
    ]
    rows += [(8, "the same id with another text"), (None, "no id"), (1, None), (2, "")]
    docs_df = add_conflicting_columns(create_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput .*text#", get_physical_plan(deduplicated_df)
            )
        )
        == 1
    )
    assert sorted(
        collect_sorted_rows(deduplicated_df, "doc_id", "text"), key=repr
    ) == sorted([rows[1], *rows[4:8]], key=repr)
