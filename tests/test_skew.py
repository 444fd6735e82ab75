"""Hot key slicing balances the load and matches the results of plain joins and windows."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number, spark_partition_id, struct

from ledgerleaf.operators import ordered
from ledgerleaf.operators.sequence import MAX_ID, assign_sequence
from ledgerleaf.operators.skew import SLICE_COL, Slices, salted_join, skew_join
from ledgerleaf.session import task_count
from tests.support import (
    get_hash_shuffle_keys,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

ROW_COUNT = 12_000
ORDER_COLUMNS = ["day", "id"]


@pytest.fixture
def events(spark, cluster_plans):
    """Return skewed events: a third share one key and day, and a sixth have a null key."""
    return spark.range(ROW_COUNT).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 <> 1 THEN concat('k', id % 500) END AS key",
        "CASE WHEN id % 3 = 0 THEN 5 WHEN id % 11 <> 0 THEN cast(id % 10 AS INT) END AS day",
        "id",
        "pmod(hash(id), 1000) AS value",
    )


def test_slice_size_is_bounded_when_hot_key_has_single_day(events):
    slice_sizes_df = (
        Slices.fit(events, ["key"], ORDER_COLUMNS)
        .assign(events)
        .groupBy("key", SLICE_COL)
        .count()
    )
    assert (
        max(count for _, _, count in collect_sorted_rows(slice_sizes_df))
        < ROW_COUNT / 30
    )


def test_non_skewed_keys_are_not_sliced(events):
    sliced_df = Slices.fit(events, ["key"], ORDER_COLUMNS).assign(events)
    assert collect_sorted_rows(
        sliced_df.filter(col("key").startswith("k")).select(SLICE_COL).distinct()
    ) == [(0,)]


def test_slice_count_does_not_grow_with_row_count(spark, cluster_plans):
    small, large = (
        Slices.fit(spark.range(row_count), [], ["id"]) for row_count in (10**4, 10**6)
    )
    assert (
        task_count(spark)
        < small.hot_slice_count
        == pytest.approx(large.hot_slice_count, rel=0.2)
    )


def test_slice_count_is_bounded_on_large_cluster(spark, cluster_plans, monkeypatch):
    monkeypatch.setattr("ledgerleaf.operators.skew.task_count", lambda _: 10**6)
    assert Slices.fit(spark.range(500_000), [], ["id"]).hot_slice_count < 33_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_plain_join(events, how):
    labels_df = events.filter("id < 60").selectExpr("key", "id % 2 AS label").distinct()
    salted_df = salted_join(events, labels_df, ["key"], ROW_COUNT, how)
    expected_df = events.join(labels_df, "key", how)
    assert (salted_df.columns, collect_sorted_rows(salted_df)) == (
        expected_df.columns,
        collect_sorted_rows(expected_df),
    )


def test_salted_join_distributes_hot_key_without_leaking_values_into_plan(
    spark, cluster_plans
):
    df = spark.range(ROW_COUNT).selectExpr(
        "id DIV 100000 AS key", "concat('secret', id) AS value"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined_df = salted_join(df, spark.range(2).toDF("key"), ["key"], ROW_COUNT)
        partition_sizes = [
            size
            for _, size in collect_sorted_rows(
                joined_df.groupBy(spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == ROW_COUNT and max(partition_sizes) < ROW_COUNT / 3
    assert not re.search(r"secret\d", get_physical_plan(joined_df))


def test_small_tables_are_not_sliced(spark):
    assert not Slices.fit(spark.range(1000), [], ["id"]).any_hot


def test_measures_match_native_window_functions(events):
    value = col("value")
    window = Window.partitionBy("key").orderBy(*ORDER_COLUMNS)
    pairs = {
        "position": (ordered.row_number(), row_number().over(window)),
        "size": (ordered.group_size(), F.count("*").over(Window.partitionBy("key"))),
        "sum": (ordered.running_sum(value), F.sum(value).over(window)),
        "max": (ordered.running_max(value), F.max(value).over(window)),
        "min": (
            ordered.preceding_min(value),
            F.min(value).over(ordered.preceding_frame(window)),
        ),
        "before": (ordered.previous_row("day"), lag(struct("day")).over(window)),
        "after": (ordered.next_row("id"), lead(struct("id")).over(window)),
    }
    sliced_df = ordered.with_measures(
        events, ["key"], ORDER_COLUMNS, {name: pair[0] for name, pair in pairs.items()}
    )
    expected_df = events.withColumns({name: pair[1] for name, pair in pairs.items()})
    assert sorted(sliced_df.select("id", *pairs).collect()) == sorted(
        expected_df.select("id", *pairs).collect()
    )


def test_input_partitioned_by_key_is_reshuffled_by_slice(events):
    numbered_df = ordered.with_measures(
        events.repartition(8, "key"),
        ["key"],
        ORDER_COLUMNS,
        {"n": ordered.row_number()},
    )
    assert ["key", SLICE_COL] in get_hash_shuffle_keys(numbered_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_plain_join(spark, events, how):
    labels_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("k2", 3), (None, 4)], "key STRING, label INT"
    )
    joined_df = skew_join(
        events, labels_df, Slices.fit(events, ["key"], ORDER_COLUMNS), how
    )
    assert collect_sorted_rows(joined_df, "id", "label") == collect_sorted_rows(
        events.join(labels_df, "key", how), "id", "label"
    )


def test_range_is_replicated_only_to_overlapping_slices(spark, cluster_plans):
    df = spark.range(ROW_COUNT).selectExpr("1 AS key", "id div 100 AS day", "id")
    slices = Slices.fit(df, ["key"], ORDER_COLUMNS)
    period_df = spark.createDataFrame([(1, 40, 49)], "key BIGINT, low INT, high INT")
    actual_slices = set(
        collect_sorted_rows(
            slices.replicate(period_df, between=("low", "high")), SLICE_COL
        )
    )
    required_slices = set(
        collect_sorted_rows(
            slices.assign(df).filter("day BETWEEN 40 AND 49"), SLICE_COL
        )
    )
    assert required_slices <= actual_slices
    assert len(actual_slices) <= len(required_slices) + 2 < slices.hot_slice_count / 4


def test_sequence_has_no_gaps_across_slices_and_wraparound(spark, cluster_plans):
    numbered_df, next_value = assign_sequence(
        spark.range(500).repartition(7), ["id"], MAX_ID - 1
    )
    assert [value for _, value in collect_sorted_rows(numbered_df)] == [
        MAX_ID - 1,
        MAX_ID,
        *range(1, 499),
    ]
    assert next_value == 499


def test_sequence_resumes_from_returned_next_value(spark):
    _, next_value = assign_sequence(
        spark.range(3), ["id"], next_value=3, low=-1, high=5
    )
    numbered_df, _ = assign_sequence(spark.range(2), ["id"], next_value, low=-1, high=5)
    assert collect_sorted_rows(numbered_df) == [(0, -1), (1, 0)]
    with pytest.raises(ValueError, match="outside the sequence"):
        assign_sequence(spark.range(1), ["id"], next_value=0)
