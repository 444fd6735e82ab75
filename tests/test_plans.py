"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from ledgerleaf.operators.joins import hint_build_side, prefilter_for_join
from ledgerleaf.operators.skew import SLICE_COL
from ledgerleaf.plans import (
    audit,
    balances,
    controls,
    customers,
    ledger,
    monitoring,
    publishing,
    routing,
    single_statement,
    statements,
    tracking,
    upkeep,
)
from tests.support import (
    NOON,
    get_hash_shuffle_keys,
    get_physical_plan,
    posting,
    request,
    rows_moved,
    settings,
    write_tables,
)


def get_scanned_columns(plan):
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_account_and_date_filters_are_pushed_down(spark, sample):
    plan = get_physical_plan(single_statement.account_statement(spark, sample))
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", plan)
    assert "EqualTo(tracct,799000000000017)" in pushed_filters
    assert (
        "GreaterThanOrEqual(trdate,2023349), LessThanOrEqual(trdate,2024060)"
        in pushed_filters
    )
    assert [len(columns) for columns in get_scanned_columns(plan)] == [7]


def test_line_count_prunes_ledger_scan_to_two_columns(spark, sample):
    assert ["tracct", "trdate"] in get_scanned_columns(
        get_physical_plan(routing.route_requests(spark, sample))
    )


@pytest.mark.parametrize(
    "job", [statements.batch_statements, balances.statement_running_balances]
)
def test_postings_are_shuffled_once_for_join_and_windows(spark, sample, job):
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.ledgerleaf.minSliceRows": 600,
    }
    with settings(spark, spark_conf):
        plan = get_physical_plan(job(spark, sample))
    (shuffle,) = re.findall(r"\) Exchange\nInput .*seq_numb.*\nArguments: (.*)", plan)
    assert re.findall(r"(\w+)#", shuffle) == ["tracct", SLICE_COL]
    assert not re.search("NestedLoop|Cartesian|Python", plan)


@pytest.mark.parametrize(
    "job",
    [
        statements.mini_statements,
        tracking.requester_tracking_board,
        ledger.ledger_after_writes,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample, job):
    assert re.search(
        r"WindowGroupLimit\n.*\nArguments: .*Partial",
        get_physical_plan(job(spark, sample)),
    )


def get_line_shuffle_keys(df):
    """Return the partition keys of each shuffle of postings, statement lines or pages."""
    shuffles = re.findall(
        r"\) Exchange\nInput (.*)\nArguments: (.*)", get_physical_plan(df)
    )
    return [
        re.findall(r"(\w+)#", keys)
        for columns, keys in shuffles
        if re.search(r"(trtime|trremk|description|line_no|page_no)#", columns)
    ]


def test_adding_header_does_not_shuffle_document_to_one_partition(
    spark, awkward, cluster_plans
):
    slice_keys, page_keys = get_line_shuffle_keys(
        publishing.preview_documents(spark, awkward)
    )
    assert slice_keys[:2] == ["tracct", SLICE_COL]
    assert page_keys == ["job_id", "nip", "page_no"]


def test_small_batch_pushes_down_account_and_date_filters(spark, tmp_path):
    requests = [
        request(1, acctno=5),
        request(2, acctno=9, end_date=20240229),
        request(3, acctno=None),
    ]
    plan = get_physical_plan(
        statements.batch_statements(
            spark, write_tables(tmp_path, ledger=[], requests=requests)
        )
    )
    assert "In(tracct, [5,9])" in plan
    assert "GreaterThanOrEqual(trdate,2024001), LessThanOrEqual(trdate,2024060)" in plan


def test_small_batch_totals_push_down_account_filter_without_shuffling_postings(
    spark, tmp_path
):
    requests = [request(1, acctno=5), request(2, acctno=9)]
    tables = write_tables(tmp_path, ledger=[posting(1, tracct=5)], requests=requests)
    plan = get_physical_plan(balances.statement_totals(spark, tables))
    assert "In(tracct, [5,9])" in plan
    assert not re.search(r"\) Exchange\nInput .*amt#", plan)


# One posting per account per day, for 100 accounts over the first 60 days of 2024.
DAILY_POSTINGS = [
    posting(1, tracct=account, trdate=2024001 + day)
    for day in range(60)
    for account in range(100)
]


def test_totals_shuffle_daily_account_rows_once(spark, tmp_path):
    requests = [
        request(account, acctno=account, end_date=20240229) for account in range(100)
    ]
    tables = write_tables(tmp_path, ledger=DAILY_POSTINGS, requests=requests)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), rows_moved(
        spark
    ) as metrics:
        totals = balances.statement_totals(spark, tables).collect()
    assert [row.line_count for row in totals] == [60] * 100
    assert metrics["shuffled"] < 1.2 * len(DAILY_POSTINGS)
    assert metrics["read"] < 1.2 * len(DAILY_POSTINGS)


def test_single_account_days_within_limit_skip_customer_shuffle(spark, tmp_path):
    # Each account has a daily turnover of 10, which exceeds only the first customer's limit.
    tables = write_tables(
        tmp_path,
        ledger=DAILY_POSTINGS,
        accounts=[{"acctno": n, "cifno": f"C{n}"} for n in range(100)],
        demography=[
            {"cifno": f"C{n}", "trx_normal_harian": str(9 + n)} for n in range(100)
        ],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), rows_moved(
        spark
    ) as metrics:
        flagged_days = monitoring.daily_turnover_over_profile(spark, tables).collect()
    assert [row.cifno for row in flagged_days] == ["C0"] * 60
    assert metrics["shuffled"] < 2.2 * len(DAILY_POSTINGS)


def test_totals_use_aqe_skew_join_for_hot_account(spark, tmp_path):
    for part in range(4):
        ids = range(part * 3000, (part + 1) * 3000)
        write_tables(
            tmp_path, ledger=[posting(n, tracct=n % 2 * n, amt=n) for n in ids]
        )
    tables = write_tables(
        tmp_path, requests=[request(n, acctno=n) for n in range(2000)]
    )
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    with settings(spark, skew_conf):
        totals_df = balances.statement_totals(spark, tables)
        assert max(row.line_count for row in totals_df.collect()) == 6000
    assert re.search(
        r"Join\(skew=true\).*\nLeft keys .*tracct", get_physical_plan(totals_df)
    )


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Write skewed multi-file tables where half the rows share one account, customer or job key."""
    folder = tmp_path_factory.mktemp("crowded")
    for part in range(4):
        ids = range(part * 3000, (part + 1) * 3000)
        write_tables(
            folder,
            ledger=[posting(n, tracct=n) for n in ids],
            requests=[
                request(n, acctno=n % 2 * n, job_status="COMPLETED") for n in ids
            ],
            accounts=[{"acctno": n, "cifno": f"C{n % 2 * n}"} for n in ids],
            demography=[{"cifno": f"C{n}", "trx_normal_harian": "5"} for n in ids],
            track_lookups=[
                {"lookup_id": n, "looked_at": NOON, "job_id": str(n % 2 * n)}
                for n in ids
            ],
        )
    return str(folder)


@pytest.mark.parametrize(
    ("job", "hot_joins"),
    [
        (customers.statement_headers, 2),
        (tracking.track_requests, 1),
        (audit.disclosed_periods, 1),
        (audit.staff_access_audit, 2),
        (controls.account_link_gaps, 2),
        (monitoring.daily_turnover_over_profile, 1),
    ],
)
def test_aqe_splits_skewed_partitions_in_unsliced_joins(spark, crowded, job, hot_joins):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    with settings(spark, skew_conf):
        result_df = job(spark, crowded)
        result_df.collect()
    assert (
        len(
            re.findall(
                r"\(\d+\) SortMergeJoin\(skew=true\)", get_physical_plan(result_df)
            )
        )
        == hot_joins
    )


@pytest.mark.parametrize(
    "job",
    [
        routing.route_requests,
        routing.empty_requests,
        balances.statement_totals,
        audit.staff_access_audit,
        audit.posting_disclosure_trace,
    ],
)
def test_skewed_account_join_is_partitioned_by_slice(
    spark, crowded, cluster_plans, job
):
    assert ["acctno", SLICE_COL] in get_hash_shuffle_keys(job(spark, crowded))


def test_skewed_job_lookup_join_is_partitioned_by_slice(spark, awkward, cluster_plans):
    shuffle_keys = get_hash_shuffle_keys(tracking.status_at_lookup(spark, awkward))
    assert ["job_id", SLICE_COL] in shuffle_keys and ["job_id"] not in shuffle_keys


def test_requests_without_links_are_excluded_from_link_join(
    spark, awkward, cluster_plans
):
    plan = get_physical_plan(upkeep.download_link_problems(spark, awkward))
    assert re.findall(r"Right keys .*link_download.*\nJoin type: (\w+)", plan) == [
        "Inner"
    ]


@pytest.mark.parametrize(
    "job", [ledger.ledger_version_history, controls.duplicate_postings]
)
def test_remarks_are_not_broadcast_between_slices(spark, awkward, cluster_plans, job):
    broadcasts = re.findall(
        r"\) BroadcastExchange\nInput (.*)", get_physical_plan(job(spark, awkward))
    )
    assert not any(
        re.search("_carry_(before|trremk)", columns) for columns in broadcasts
    )


def test_consolidated_statements_join_ledger_once(spark, awkward, cluster_plans):
    lines_df = statements.customer_consolidated_statements(spark, awkward)
    assert not any("ledger.parquet" in path for path in lines_df.inputFiles())


@pytest.mark.parametrize(
    ("threshold", "max_rows", "join"),
    [
        ("10MB", 100_000, "BroadcastHashJoin"),
        ("1g", 1_000_000, "BroadcastHashJoin"),
        ("10485760b", 1_000_000, "ShuffledHashJoin"),
        ("-1", 1, "ShuffledHashJoin"),
        ("10MB", 10**9, "SortMergeJoin"),
    ],
)
def test_join_strategy_depends_on_build_side_size(spark, threshold, max_rows, join):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        build_df = hint_build_side(spark.range(10**10).filter("hash(id) = 0"), max_rows)
        assert join in get_physical_plan(spark.range(10**12).join(build_df, "id"))


@pytest.mark.parametrize(
    ("wanted", "kept"), [(0, 0), (10, 10), (2000, 2000), (10**7, 5000)]
)
def test_prefilter_applies_only_when_no_shuffle_is_needed(spark, wanted, kept):
    filtered_df = prefilter_for_join(spark.range(5000), spark.range(wanted), wanted)
    assert (filtered_df.count(), get_hash_shuffle_keys(filtered_df)) == (kept, [])
