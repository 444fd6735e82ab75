"""Test each rule's edge cases against hand-computed results rather than a reference query."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from ledgerleaf.plans import (
    audit,
    balances,
    controls,
    inspection,
    ledger,
    monitoring,
    routing,
    statements,
    tracking,
    upkeep,
)
from ledgerleaf.sources.schemas import SCHEMAS
from tests.support import (
    NOON,
    NOON_MS,
    posting,
    request,
    collect_sorted_rows,
    write,
    write_tables,
)

MILLISECOND = timedelta(milliseconds=1)
MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given tables and collect the selected columns (all by default)."""

    def run_job(job, *columns, **tables):
        return collect_sorted_rows(
            job(spark, write_tables(tmp_path, **tables)), *columns
        )

    return run_job


@pytest.fixture
def write_unkeyed(spark, tmp_path):
    """Write input tables for ``run`` with null keys, which the declared schemas do not allow."""

    def write_nullable_tables(**tables):
        for name, rows in tables.items():
            df = spark.createDataFrame(rows, SCHEMAS[name].toNullable())
            df.write.parquet(f"{tmp_path}/{name}.parquet")

    return write_nullable_tables


def debit(seq_numb, amount, **values):
    return posting(seq_numb, glsign="Db", amt=Decimal(amount), **values)


def update(update_id, job_id, updated_at, **values):
    metadata = {
        "update_id": update_id,
        "updated_at": updated_at,
        "job_id": job_id,
        "nip": 7,
    }
    return metadata | {"set_columns": list(values)} | values


def lookup(lookup_id, job_id, looked_at=NOON):
    return {"lookup_id": lookup_id, "looked_at": looked_at, "job_id": job_id}


POSTINGS_AROUND_JANUARY = [
    posting(1, trdate=0, amt=Decimal(100)),
    debit(2, 30, trdate=2023365),
    debit(3, "1304.50", trdate=2024001),
    posting(4, glsign="Db ", amt=Decimal(999)),
    posting(5, trdate=2024031, amt=Decimal(-5)),
    posting(6, trdate=2024032),
]


def test_totals_use_inclusive_bounds_and_include_invalid_dates_in_opening_balance(run):
    requests = [request(1), request(2, acctno=2), request(3, start_date=20240201)]
    assert run(
        balances.statement_totals, ledger=POSTINGS_AROUND_JANUARY, requests=requests
    ) == [
        (1, 7, 70, 3, 1304.5, -5, -1239.5),
        (2, 7, 0, 0, 0, 0, 0),
    ]


def test_totals_handle_adjacent_overlapping_and_duplicate_periods(run, cluster_plans):
    # 2024000 is an invalid ordinal date, but it sorts numerically between the two years.
    days = [2023365, 2024000, 2024001, 2024031, 2024032, 2024033]
    rows = [posting(n, trdate=day, amt=Decimal(2**n)) for n, day in enumerate(days)]
    requests = [
        request(1),
        request(1),
        request(2, start_date=20231201, end_date=20231231),
        request(3, start_date=20240131, end_date=20240201),
        request(4, start_date=20240201, end_date=20240201),
        request(5, start_date=20230101, end_date=20230131),
    ]
    assert run(
        balances.statement_totals, ledger=[*rows, rows[4]], requests=requests
    ) == [
        (1, 7, 3, 2, 0, 12, 15),
        (1, 7, 3, 2, 0, 12, 15),
        (2, 7, 0, 1, 0, 1, 1),
        (3, 7, 7, 3, 0, 40, 47),
        (4, 7, 15, 2, 0, 32, 47),
        (5, 7, 0, 0, 0, 0, 0),
    ]


def test_totals_skip_null_accounts_and_assign_null_dates_to_first_day(
    run, write_unkeyed
):
    rows = [
        posting(1, tracct=None),
        posting(2, trdate=None),
        posting(3, amt=None),
        posting(4, glsign=None),
        posting(5, tracct=2, trdate=None),
        posting(6, tracct=2, trdate=2024032),
    ]
    write_unkeyed(ledger=rows)
    requests = [request(1), request(2, acctno=2), request(3, acctno=None)]
    assert run(balances.statement_totals, requests=requests) == [
        (1, 7, 0, 3, 0, 10, 10),
        (2, 7, 0, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize(
    ("rows", "requests", "totals"),
    [([posting(1)], [], []), ([], [request(1)], [(1, 7, 0, 0, 0, 0, 0)])],
)
def test_totals_handle_empty_input_table(run, rows, requests, totals):
    assert run(balances.statement_totals, ledger=rows, requests=requests) == totals


def test_running_balances_include_opening_balance(run):
    lines = run(
        balances.statement_running_balances,
        ledger=POSTINGS_AROUND_JANUARY,
        requests=[request(1)],
    )
    assert lines == [
        (1, 7, 1, -1304.5, -1234.5, "Rp. -1,234.50"),
        (1, 7, 2, 0, -1234.5, "Rp. -1,234.50"),
        (1, 7, 3, -5, -1239.5, "Rp. -1,239.50"),
    ]


def test_average_balance_rounds_half_away_from_zero(run):
    def compute_april_balances(spark, tables):
        return balances.average_monthly_balances(
            spark, tables, date(2024, 4, 1), date(2024, 4, 30)
        )

    # A posting on 16 April affects 15 of the 30 days; one on 17 April affects 14.
    # An invalid value date falls back to the transaction date.
    rows = [
        posting(1, treffd=2024107, amt=Decimal("0.01")),
        debit(2, "0.01", tracct=2, trdate=2024107, treffd=2023366),
        debit(3, "0.01", tracct=3, treffd=2024108),
    ]
    cent = Decimal("0.01")
    assert run(compute_april_balances, ledger=rows) == [
        (1, "2024-04", cent, 0, cent, 0),
        (2, "2024-04", -cent, -cent, 0, 15),
        (3, "2024-04", 0, -cent, 0, 14),
    ]


def test_as_of_statement_includes_upserts_in_request_millisecond(run):
    upserts = [
        write(5, 1, trremk="seen") | {"written_at": NOON + MILLISECOND - MICROSECOND},
        write(6, 1, trremk="too late") | {"written_at": NOON + MILLISECOND},
        write(4, 1, trremk="beaten"),
    ]
    assert run(
        statements.statements_as_of_request,
        *("description", "upsert_id", "superseded"),
        ledger=[posting(1), posting(2)],
        ledger_upserts=upserts,
        requests=[request(NOON_MS)],
    ) == [("remark 2", None, False), ("seen", 5, True)]


def test_lookup_applies_same_timestamp_updates_and_explicit_nulls(run):
    updates = [
        update(1, 1, NOON, job_status="COMPLETED", link_download="link"),
        update(2, 1, NOON + MICROSECOND, link_download=None),
        update(3, 1, NOON + 2 * MICROSECOND, job_status=None),
    ]
    assert run(
        tracking.status_at_lookup,
        *("lookup_id", "job_status", "download"),
        requests=[request(1, job_status="FAILED")],
        request_updates=updates,
        track_lookups=[
            lookup(offset, "1", NOON + offset * MICROSECOND) for offset in (-1, 0, 1, 2)
        ],
    ) == [
        (-1, "SUBMITTED", "-"),
        (0, "COMPLETED", "link"),
        (1, "COMPLETED", "-"),
        (2, None, "-"),
    ]


def test_turnaround_uses_nearest_rank_percentiles_and_clamps_negatives(run):
    # Twenty durations: -5 (clamped to 0), then 10, 20, ... 190. One more request never completes.
    durations_ms = [-5, *range(10, 200, 10)]
    updates = [
        update(
            n,
            NOON_MS + n,
            NOON + (n + duration_ms) * MILLISECOND,
            job_status="COMPLETED",
        )
        for n, duration_ms in enumerate(durations_ms)
    ]
    requests = [request(NOON_MS + n) for n in range(21)]
    assert run(
        tracking.request_turnaround, requests=requests, request_updates=updates
    ) == [(20240201, "CSV", 21, 20, 90, 180, 190)]


def test_backlog_interval_includes_submission_time_and_excludes_completion_time(run):
    updates = [
        update(1, NOON_MS, NOON + timedelta(hours=2), job_status="COMPLETED"),
        update(
            2,
            NOON_MS + 1,
            NOON + timedelta(hours=2) + MICROSECOND,
            job_status="COMPLETED",
        ),
    ]
    requests = [request(NOON_MS), request(NOON_MS + 1)]
    backlog = run(
        tracking.request_backlog_hourly, requests=requests, request_updates=updates
    )
    assert [
        (timestamp.hour, count, oldest) for timestamp, count, oldest in backlog if count
    ] == [
        (12, 1, NOON_MS),
        (13, 2, NOON_MS),
        (14, 1, NOON_MS + 1),
    ]


def test_noop_upsert_does_not_create_version(run):
    previous_day = NOON - timedelta(days=1)
    upserts = [
        write(1, 1),
        write(2, 1, trremk=None, trbr=3),
        write(3, 1) | {"written_at": previous_day},
    ]
    assert run(
        ledger.ledger_version_history,
        *("version_no", "upsert_id", "valid_from", "valid_to", "changed_columns"),
        ledger=[posting(1), posting(2)],
        ledger_upserts=upserts,
    ) == [
        (1, None, None, NOON, ()),
        (2, 2, NOON, previous_day, ("trbr", "trremk")),
        (3, 3, previous_day, None, ("trbr", "trremk")),
    ]


def test_posting_seven_days_late_falls_in_one_week_bucket(run):
    days = [2024016, 2024015, 2024008, 2024007, 2023365, 2023366]
    upserts = [write(n, n, trdate=day) for n, day in enumerate(days)] + [write(9, 9)]
    assert run(
        ledger.late_posting_report, ledger=[posting(9)], ledger_upserts=upserts
    ) == [(2024015, 6, 2, 1, 2, 1, 15)]


def test_empty_requests_report_nearest_valid_posting_dates(run):
    rows = [
        posting(1, trdate=day) for day in (2023300, 2023364, 2023366, 2024032, 2024040)
    ]
    requests = [
        request(1),
        request(2, acctno=2),
        request(3, acctno=2, start_date=20240201),
    ]
    requests += [request(4, end_date=20240201), request(5, end_date=20240230)]
    assert run(routing.empty_requests, ledger=rows, requests=requests) == [
        (1, 7, 1, "QUIET_PERIOD", 2023364, 2024032),
        (2, 7, 2, "NO_POSTINGS", None, None),
        (3, 7, 2, "REVERSED_PERIOD", None, None),
    ]


def test_track_requests_classifies_lookup_results(run):
    raw_job_ids = [None, "", " ", "9223372036854775808", "2", "\t+01 "]
    requests = [
        request(1, job_status="COMPLETED", link_download=" "),
        request(1, nip=8),
    ]
    assert run(
        tracking.track_requests,
        *("lookup_id", "lookup_result", "download"),
        requests=requests,
        track_lookups=[lookup(*pair) for pair in enumerate(raw_job_ids)] * 2,
    ) == [
        (0, "NO_INPUT", None),
        (1, "NO_INPUT", None),
        (2, "ERROR", None),
        (3, "ERROR", None),
        (4, "NOT_FOUND", None),
        (5, "FOUND", " "),
        (5, "FOUND", "-"),
    ]


def test_detects_each_download_link_problem(run):
    def make_completed_request(job_id, link, **values):
        return request(job_id, job_status="COMPLETED", link_download=link, **values)

    requests = [
        make_completed_request(1, " "),
        make_completed_request(2, " ", acctno=2),
        request(3, link_download="a"),
    ]
    requests += [
        make_completed_request(4, "a", acctno=2),
        make_completed_request(5, "b"),
        request(5, nip=8),
        make_completed_request(6, "b"),
    ]
    assert run(
        upkeep.download_link_problems, "job_id", "problem", requests=requests
    ) == [
        (1, "MISSING_LINK"),
        (2, "MISSING_LINK"),
        (3, "LEFTOVER_LINK"),
        (3, "SHARED_LINK"),
        (4, "SHARED_LINK"),
        (5, "SHARED_JOB_ID"),
    ]


def test_data_quality_rules_on_boundary_values(run):
    valid_values = {
        "trdate": 2024366,
        "treffd": 1000001,
        "trtime": 235959,
        "amt": Decimal("0.01"),
    }
    cases = [{}, {"trdate": 2023366}, {"trtime": 60}, {"trtime": 240000, "tracct": 2}]
    cases += [{"treffd": None, "glsign": "CR"}, {"amt": Decimal(0)}, {"trremk": " \n"}]
    rows = [posting(n, **valid_values | overrides) for n, overrides in enumerate(cases)]
    assert run(controls.ledger_quality_report, ledger=rows) == [
        ("bad_date", 1, 1, 7),
        ("bad_sign", 1, 1, 7),
        ("bad_time", 2, 2, 7),
        ("bad_value_date", 1, 1, 7),
        ("blank_remark", 1, 1, 7),
        ("multiline_remark", 1, 1, 7),
        ("non_positive_amount", 1, 1, 7),
        ("null_amount", 0, 0, 7),
    ]


def test_null_amount_is_expected_only_in_column_matching_sign(run):
    zero, ten = Decimal(0), Decimal(10)
    rows = [
        posting(1, debit=zero, kredit=ten),
        posting(2, amt=None, debit=zero),
        posting(3, amt=None, debit=zero, kredit=zero),
        posting(4, glsign="CR", debit=zero, kredit=ten),
    ]
    columns = ("seq_numb", "expected_debit", "expected_kredit")
    assert run(controls.debit_credit_mismatches, *columns, ledger=rows) == [
        (3, 0, None),
        (4, 0, 0),
    ]


def test_rollup_distinguishes_null_branch_from_subtotal(run):
    rows = [debit(1, 3, trbr=1, trancd=2), posting(2, glsign=None)]
    assert run(controls.branch_journal_totals, ledger=rows) == [
        (0, "2024-01", 1, 2, 1, 1, 3, 0, 0),
        (0, "2024-01", None, None, 1, 1, 0, 0, 10),
        (1, "2024-01", 1, None, 1, 1, 3, 0, 0),
        (1, "2024-01", None, None, 1, 1, 0, 0, 10),
        (2, "2024-01", None, None, 2, 1, 3, 0, 10),
        (3, None, None, None, 2, 1, 3, 0, 10),
    ]


def test_detects_duplicate_postings_within_sixty_seconds_across_midnight(run):
    posting_times = [(2023365, 235930), (2024001, 30), (2024001, 131), (2024001, 131)]
    rows = [
        posting(n, trdate=day, trtime=time, trremk=None)
        for n, (day, time) in enumerate(posting_times)
    ]
    columns = ("seq_numb", "previous_seq_numb", "gap_seconds")
    assert run(controls.duplicate_postings, *columns, ledger=rows) == [
        (1, 0, 60),
        (3, 2, 0),
    ]


def test_transfer_reconciliation_detects_each_mismatch_type(run):
    def make_legs(seq, debits, credits):
        debit_legs = [
            debit(seq * 9 + n, a, seq=Decimal(seq), eftacc=" 02")
            for n, a in enumerate(debits)
        ]
        credit_fields = {"tracct": 2, "seq": Decimal(seq), "eftacc": "1"}
        return debit_legs + [
            posting(seq, amt=Decimal(amount), **credit_fields) for amount in credits
        ]

    rows = (
        make_legs(1, [5], [5])
        + make_legs(2, [], [5])
        + make_legs(3, [5, 5], [])
        + make_legs(4, [2, 3], [5])
    )
    rows += make_legs(5, [5], ["5.01"])
    columns = ("seq", "payer", "payee", "problem")
    assert run(controls.transfer_leg_reconciliation, *columns, ledger=rows) == [
        (2, 1, 2, "NO_DEBIT"),
        (3, 1, 2, "NO_CREDIT"),
        (4, 1, 2, "REPEATED"),
        (5, 1, 2, "AMOUNT"),
    ]


def test_account_link_gaps_report_each_missing_owner_reason(run):
    owners = {1: "C1", 2: "  ", 3: " c1", 4: "C2", 6: None}
    assert run(
        controls.account_link_gaps,
        ledger=[posting(1, tracct=account) for account in (1, 2, 3, 4)],
        requests=[request(1, acctno=4), request(2, acctno=5), request(3, acctno=None)],
        accounts=[
            {"acctno": account, "cifno": cifno} for account, cifno in owners.items()
        ],
        demography=[{"cifno": "C1"}],
    ) == [
        (2, "  ", "BLANK_CIFNO", 1, 0),
        (3, " c1", "NEAR_MATCH", 1, 0),
        (4, "C2", "UNKNOWN_CUSTOMER", 1, 1),
        (5, None, "NOT_LISTED", 0, 1),
    ]


def test_dormancy_requires_45_days_and_excludes_boundary_dates(run):
    rows = [
        posting(n, trdate=day)
        for n, day in enumerate([2024001, 2024046, 2024046, 2024090])
    ]
    request_dates = [20240101, 20240102, 20240132, 20240214, 20240215]
    requests = [
        request(job_id, req_date=day) for job_id, day in enumerate(request_dates)
    ]
    assert run(
        monitoring.dormant_account_reactivations, ledger=rows, requests=requests
    ) == [(1, date(2024, 2, 15), date(2024, 1, 1), 45, 2, 2)]


def test_turnover_is_flagged_only_above_limit(run):
    rows = [debit(1, 100, trdate=2024014), debit(2, -60), debit(3, "40.01", tracct=2)]
    assert run(
        monitoring.daily_turnover_over_profile,
        ledger=[*rows, posting(4, amt=None)],
        accounts=[{"acctno": account, "cifno": "C1"} for account in (1, 2)],
        demography=[{"cifno": "C1", "trx_normal_harian": "100"}],
    ) == [("C1", date(2024, 1, 15), Decimal("100.01"), 100, 2, 2)]


def test_turnover_fans_out_on_duplicate_account_or_customer_rows(run):
    owners = [
        (1, "C1"),
        (2, "C2"),
        (2, "C2"),
        (3, "C3"),
        (4, "C4"),
        (1, "C4"),
        (5, "C5"),
    ]
    limits = [
        ("C1", "10"),
        ("C2", "10"),
        ("C3", "10"),
        ("C3", "15"),
        ("C4", "10"),
        ("C5", "9"),
    ]
    day = date(2024, 1, 15)
    assert run(
        monitoring.daily_turnover_over_profile,
        ledger=[posting(1, tracct=account) for account in range(1, 6)],
        accounts=[{"acctno": account, "cifno": cifno} for account, cifno in owners],
        demography=[
            {"cifno": cifno, "trx_normal_harian": limit} for cifno, limit in limits
        ],
    ) == [
        ("C2", day, 20, 10, 2, 2),
        ("C3", day, 20, 15, 2, 2),
        ("C4", day, 20, 10, 2, 2),
        ("C5", day, 10, 9, 1, 1),
    ]


def test_turnover_skips_null_keys_null_limits_and_invalid_dates(run, write_unkeyed):
    rows = [posting(1, tracct=account) for account in (1, 2, 3, None)]
    owners = [(1, "C1"), (None, "C1"), (2, None), (3, "C3")]
    limits = [("C1", "5"), (None, "5"), ("C3", None)]
    write_unkeyed(
        ledger=[*rows, posting(2, trdate=None), posting(3, trdate=2023366)],
        accounts=[{"acctno": account, "cifno": cifno} for account, cifno in owners],
        demography=[
            {"cifno": cifno, "trx_normal_harian": limit} for cifno, limit in limits
        ],
    )
    assert run(monitoring.daily_turnover_over_profile) == [
        ("C1", date(2024, 1, 15), 10, 5, 1, 1)
    ]


def test_no_turnover_is_flagged_without_customers(run):
    tables = {"ledger": [posting(1)], "accounts": [], "demography": []}
    assert run(monitoring.daily_turnover_over_profile, **tables) == []


def test_recurring_payment_requires_three_consecutive_months(run):
    days = [2023334, 2023335, 2023365, 2024031, 2024061, 2024092]
    rows = [
        debit(n, 50, trdate=day, eftacc="X9" + " " * n) for n, day in enumerate(days)
    ]
    assert run(monitoring.recurring_payments, ledger=rows) == [
        (1, "X9", 50, "2023-11", "2024-01", 3, 4)
    ]


def test_peak_outflow_window_excludes_debit_exactly_24_hours_earlier(run):
    rows = [debit(1, 5), debit(2, 5, trdate=2024016)]
    rows += [debit(3, 5, tracct=2, trtime=90001), debit(4, 5, tracct=2, trdate=2024016)]
    assert run(monitoring.peak_debit_outflow, ledger=rows) == [
        (1, datetime(2024, 1, 15, 9), 5, 1),
        (2, datetime(2024, 1, 16, 9), 10, 2),
    ]


def completed_request(job_id, start, end, **values):
    return request(
        job_id, job_status="COMPLETED", start_date=start, end_date=end, **values
    )


def test_disclosed_periods_merge_when_adjacent_but_not_across_leap_day_gap(run):
    requests = [
        completed_request(1, 20240101, 20240131),
        completed_request(2, 20240201, 20240228, nip=8),
    ]
    requests.append(completed_request(3, 20240301, 20240301))
    assert run(audit.disclosed_periods, requests=requests) == [
        (1, 20240101, 20240228, 59, 2, 2),
        (1, 20240301, 20240301, 1, 1, 1),
    ]


def test_access_audit_deduplicates_postings_across_overlapping_statements(run):
    assert run(
        audit.staff_access_audit,
        ledger=POSTINGS_AROUND_JANUARY,
        requests=[
            completed_request(1, 20240101, 20240131),
            completed_request(2, 20240131, 20240201),
            request(3),
        ],
        accounts=[{"acctno": 1, "cifno": "C1"}],
        demography=[{"cifno": "C1", "pep": "Y"}],
    ) == [(7, 202402, 3, 1, 1, 3, 5, 4)]


def test_home_and_work_addresses_include_fourth_line(run):
    address_types = ("id", "domisili", "kantor")
    lines = {
        f"alamat_{kind}{n}": f"{kind[0]}{n}"
        for kind in address_types
        for n in (1, 3, 4)
    }
    assert run(inspection.customer_addresses, demography=[{"cifno": "C1"} | lines]) == [
        ("C1", "i1 i3", "d1 d3 d4", "k1 k3 k4")
    ]
