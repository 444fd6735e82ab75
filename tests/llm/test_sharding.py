"""Tests for shard assignment and for the lookup table against the published Maglev algorithm."""

from collections import Counter
from itertools import cycle

import pytest
from pyspark.errors import AnalysisException

from ledgerleaf.llm import reports
from ledgerleaf.llm.sharding import (
    assign_shards,
    fill_slots,
    get_offset_and_stride,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    read_document_texts,
    add_conflicting_columns,
)
from tests.support import get_hash_shuffle_keys, get_physical_plan, collect_sorted_rows


def test_fill_slots_assigns_preferred_free_slots_round_robin():
    shard_names = ["a", "b", "c", "d", "e"]
    table_size = 101
    shard_by_slot = {}
    for shard, _ in zip(cycle(shard_names), range(table_size)):
        offset, stride = get_offset_and_stride(shard, table_size)
        permutation = [
            (offset + step * stride) % table_size for step in range(table_size)
        ]
        assert sorted(permutation) == list(range(table_size))
        shard_by_slot[
            next(slot for slot in permutation if slot not in shard_by_slot)
        ] = shard
    assert fill_slots(dict.fromkeys(shard_names[::-1], 1), table_size) == [
        shard_by_slot[slot] for slot in range(table_size)
    ]


def test_slot_counts_are_proportional_to_weights():
    assert set(Counter(fill_slots(10, 1009)).values()) == {100, 101}
    slot_counts = Counter(fill_slots({"large": 3, "small": 1}, 1009))
    assert slot_counts["small"] == pytest.approx(1009 / 4, abs=1)


def test_adding_shard_reassigns_few_slots_between_existing_shards():
    assignment_pairs = list(zip(fill_slots(20, 10_007), fill_slots(21, 10_007)))
    assert sum(
        new not in (old, "s00020") for old, new in assignment_pairs
    ) < 0.02 * len(assignment_pairs)


@pytest.mark.parametrize(
    ("shards", "size"), [(0, 7), (8, 7), (2, 9), ({"a": 0}, 7), (2, 2**31 - 1)]
)
def test_fill_slots_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        fill_slots(shards, size)


def test_assign_shards_handles_edge_cases_and_uses_broadcast_join(spark):
    docs_df = add_conflicting_columns(
        create_df(
            spark, [*enumerate(EDGE_CASE_TEXTS), (3, "a"), (None, "b"), (None, "c")]
        )
    )
    sharded_df = assign_shards(docs_df, 5, table_size=101)
    shard_by_slot = fill_slots(5, 101)
    result = collect_sorted_rows(sharded_df, "doc_id", "slot", "shard")
    assert sorted(sharded_df.columns) == sorted(docs_df.columns)
    assert (len(result), len(set(result))) == (
        len(EDGE_CASE_TEXTS) + 3,
        len(EDGE_CASE_TEXTS) + 1,
    )
    assert all(shard_by_slot[slot] == shard for _, slot, shard in result)
    assert get_hash_shuffle_keys(
        sharded_df
    ) == [] and "BroadcastHashJoin" in get_physical_plan(sharded_df)


def test_written_shards_are_balanced_and_contain_each_document_once(
    spark, sample, tmp_path
):
    sharded_df = reports.shard_documents(spark, sample, str(tmp_path), shards=4)
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert collect_sorted_rows(written_df, "doc_id", "text") == sorted(
        read_document_texts(sample).items()
    )
    shard_sizes = Counter(
        shard for (shard,) in collect_sorted_rows(sharded_df, "shard")
    )
    assert len(shard_sizes) == 4 and max(shard_sizes.values()) < 1.3 * min(
        shard_sizes.values()
    )
    with pytest.raises(AnalysisException, match="already exists"):
        reports.shard_documents(spark, sample, str(tmp_path))


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        collect_sorted_rows(
            write_shards(
                create_documents_df(spark, []), f"{tmp_path}/shards", 3, table_size=7
            )
        )
        == []
    )
