"""Tests for model accuracy on held-out data, data leakage, and edge-case inputs."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerleaf.functions import rules_sql as rule
from ledgerleaf.plans import audit, models
from tests.support import posting, request, collect_sorted_rows, run_sql, write_tables


def read_parquet_rows(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def test_score_model_beats_mean_baseline_on_test_set(spark, large_sample):
    scores = dict(run_sql(large_sample, "SELECT cifno, score FROM demography")[1])
    result = collect_sorted_rows(models.customer_score_model(spark, large_sample))
    train_mean = np.mean(
        [scores[cifno] for cifno, split, _ in result if split == "TRAIN"]
    )
    actual, predicted = np.array(
        [
            (scores[cifno], prediction)
            for cifno, split, prediction in result
            if split == "TEST"
        ]
    ).T
    assert len(result) == len(scores)
    assert np.linalg.norm(actual - predicted) <= 0.7 * np.linalg.norm(
        actual - train_mean
    )


def test_score_model_ignores_test_labels_and_derived_columns(spark, sample, tmp_path):
    customers = [
        row
        | {"maxplafond1y": 1, "kategori": "X"}
        | ({"score": 1} if row["score"] and row["cifno"][-1] in "05" else {})
        for row in read_parquet_rows(sample, "demography")
    ]
    modified_df = models.customer_score_model(
        spark, write_tables(tmp_path, demography=customers)
    )
    assert collect_sorted_rows(modified_df) == [
        pytest.approx(row)
        for row in collect_sorted_rows(models.customer_score_model(spark, sample))
    ]


def test_customers_with_missing_features_get_finite_scores(spark, awkward):
    result = collect_sorted_rows(models.customer_score_model(spark, awkward))
    assert {split for _, split, _ in result} == {"TRAIN", "TEST", "UNSCORED"}
    assert all(math.isfinite(prediction) for _, _, prediction in result)


def test_score_model_predicts_zero_without_training_rows(spark, tmp_path):
    tables = write_tables(
        tmp_path, demography=[{"cifno": "C0", "score": 5}, {"cifno": "C1"}]
    )
    assert (
        collect_sorted_rows(
            models.customer_score_model(spark, tables), "predicted_score"
        )
        == [(0.0,)] * 2
    )


def test_rare_categories_and_outliers_affect_scores(spark, tmp_path):
    common = [
        {
            "cifno": f"C{n}1",
            "score": 300 + n % 7 * 20,
            "pendidikan": f"school {n % 700}",
        }
        | {"lama_bekerja_tahun": n % 7 * 5}
        for n in range(2800)
    ]
    rare = [
        common[0] | {"cifno": f"R{n}1", "score": 900, "pendidikan": "rare"}
        for n in range(3)
    ]
    cases = [
        {"pendidikan": "rare"},
        {},
        {"lama_bekerja_tahun": 70},
        {"lama_bekerja_tahun": 80},
    ]
    unscored = [{"cifno": f"U{n}"} | features for n, features in enumerate(cases)]
    tables = write_tables(tmp_path, demography=common + rare + unscored)
    scores = dict(
        collect_sorted_rows(
            models.customer_score_model(spark, tables), "cifno", "predicted_score"
        )
    )
    assert scores["U0"] > scores["U1"] + 100 and scores["U3"] > scores["U2"]


def test_transaction_code_model_is_accurate_without_label_leakage(
    spark, sample, tmp_path
):
    postings = read_parquet_rows(sample, "ledger")
    codes = {tuple(row.values())[:4]: row["trancd"] for row in postings}
    result = collect_sorted_rows(models.transaction_code_model(spark, sample))
    is_correct = [
        codes[tuple(key)] == code for *key, split, code in result if split == "TEST"
    ]
    assert len(is_correct) >= 1000
    assert np.mean(is_correct) >= 0.8

    for row in postings:
        if row["trancd"] is not None and row["seq_numb"] % 5 == 0:
            row["trancd"] = 99
        if row["trremk"] and row["trremk"].isascii():
            row["trremk"] = f"  {row['trremk'].swapcase()} "
    modified_tables = write_tables(tmp_path, ledger=postings)
    assert (
        collect_sorted_rows(models.transaction_code_model(spark, modified_tables))
        == result
    )


def test_transaction_code_model_predicts_known_codes_for_edge_cases(spark, awkward):
    predicted = {
        code
        for *_, code in collect_sorted_rows(
            models.transaction_code_model(spark, awkward)
        )
    }
    assert predicted <= {1, 2, 3, 9, 77}


def test_segments_meet_explained_variance_threshold(spark, sample):
    counts = Counter(run_sql(sample, "SELECT tracct, trancd FROM ledger")[1])
    result = collect_sorted_rows(models.account_segments(spark, sample))
    profiles = np.array(
        [
            [counts[account, code] / total for code in range(1, 10)]
            for account, total, _ in result
        ]
    )
    segments = np.array([segment for _, _, segment in result])

    def sum_of_squares(points):
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert profiles.sum(axis=1) == pytest.approx(1)
    assert set(segments) == {0, 1, 2, 3, 4}
    within_cluster_ss = sum(
        sum_of_squares(profiles[segments == label]) for label in range(5)
    )
    assert within_cluster_ss <= 0.65 * sum_of_squares(profiles)


def test_identical_profiles_share_segment_with_fewer_profiles_than_segments(
    spark, tmp_path
):
    codes_by_account = {1: [1, 2], 2: [1, 1, 2, 2, None, 77], 3: [9], 4: [0]}
    ledger = [
        posting(n, tracct=account, trancd=code)
        for account in codes_by_account
        for n, code in enumerate(codes_by_account[account])
    ]
    first, second, third = collect_sorted_rows(
        models.account_segments(spark, write_tables(tmp_path, ledger=ledger))
    )
    assert (first[1], second[1], third[1]) == (2, 4, 1)
    assert first[2] == second[2] != third[2]


def test_forecast_beats_branch_mean_baseline(spark, large_sample):
    _, branch_days = run_sql(
        large_sample,
        f"SELECT trbr, {rule.parse_ordinal_date('trdate')} AS day FROM ledger WHERE day NOTNULL",
    )
    volumes = Counter(branch_days)
    train_counts = Counter(
        branch for branch, day in branch_days if day <= date(2024, 3, 17)
    )
    result = collect_sorted_rows(models.posting_volume_forecast(spark, large_sample))
    assert len(result) == 14 * len(set(train_counts) - {None})
    assert all(actual == volumes[branch, day] for branch, day, actual, _ in result)
    model_error = sum(abs(actual - predicted) for _, _, actual, predicted in result)
    baseline_error = sum(
        abs(actual - train_counts[branch] / 108) for branch, _, actual, _ in result
    )
    assert model_error <= 0.8 * baseline_error


def test_forecast_ignores_out_of_window_and_invalid_postings(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        ledger=[posting(day, trbr=1, trdate=2024000 + day) for day in range(60, 78)],
    )
    before = collect_sorted_rows(
        models.posting_volume_forecast(spark, tables).drop("actual_count")
    )
    extra = [(1, 2024078), (2, 2024080), (None, 2024070), (3, 2023366), (4, 2023001)]
    write_tables(
        tables, ledger=[posting(0, trbr=branch, trdate=day) for branch, day in extra]
    )
    after = collect_sorted_rows(
        models.posting_volume_forecast(spark, tables).drop("actual_count")
    )
    assert after == [
        (branch, day, pytest.approx(prediction)) for branch, day, prediction in before
    ]


def test_activity_spikes_are_flagged_but_steady_high_volume_is_not(spark, tmp_path):
    def make_daily_requests(nip, day, count, hour=10, first_account=0):
        start_ms = (19_722 + day) * 86_400_000 + hour * 3_600_000
        return [
            request(
                start_ms + n, nip=nip, acctno=first_account + n, req_date=20240100 + day
            )
            for n in range(count)
        ]

    requests = [request(-(2**63), acctno=None, req_date=None, start_date=None)]
    for day in range(1, 29):
        requests += make_daily_requests(99, day, 25)
        requests += [
            row
            for nip in range(1, 7)
            for row in make_daily_requests(nip, day, 1 + (day + nip) % 3)
        ]
    requests += make_daily_requests(1, 29, 20)
    requests += make_daily_requests(2, 29, 5, hour=2)
    requests += make_daily_requests(3, 29, 4, first_account=50)
    tables = write_tables(
        tmp_path,
        requests=requests,
        accounts=[{"acctno": n, "cifno": f"C{n}"} for n in range(60)],
        demography=[
            {"cifno": f"C{n}", "pep": "Y" if n >= 50 else None} for n in range(60)
        ],
    )
    result_df = audit.unusual_requester_days(spark, tables)
    assert collect_sorted_rows(
        result_df.filter("is_suspicious"), "nip", "request_day", "main_signal"
    ) == [
        (1, date(2024, 1, 29), "customer_count"),
        (2, date(2024, 1, 29), "off_hours_requests"),
        (3, date(2024, 1, 29), "pep_requests"),
    ]
    ranks, scores, counts = zip(
        *collect_sorted_rows(
            result_df, "anomaly_rank", "anomaly_score", "request_count"
        )
    )
    assert ranks == tuple(range(1, len(ranks) + 1))
    assert list(scores) == sorted(scores, reverse=True)
    assert sum(counts) == len(requests)


def test_anomaly_scores_match_reference_implementation_on_edge_cases(
    spark, awkward, cluster_plans
):
    signal_cols = [
        "request_count",
        "customer_count",
        "pep_requests",
        "off_hours_requests",
        "long_period_requests",
    ]
    result_df = audit.unusual_requester_days(spark, awkward)
    rows = np.array(
        collect_sorted_rows(
            result_df, "anomaly_rank", "anomaly_score", "nip", *signal_cols
        )
    )
    nips, counts = rows[:, 2], rows[:, 3:]
    assert list(rows[:, 0]) == list(range(1, len(rows) + 1))
    for i, score in enumerate(rows[:, 1]):
        other_days = counts[(nips == nips[i]) & (np.arange(len(rows)) != i)]
        baseline_rates = (other_days.sum(axis=0) + 5 * counts.mean(axis=0)) / (
            len(other_days) + 5
        )
        elevated = [
            (count, rate)
            for count, rate in zip(counts[i], baseline_rates)
            if count > rate
        ]
        expected = sum(
            count * math.log(count / rate) - (count - rate) for count, rate in elevated
        )
        assert score == pytest.approx(expected, abs=1e-6)
