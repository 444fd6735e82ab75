"""Test that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from ledgerleaf.functions import rules_sql as rule
from ledgerleaf.plans import estimates
from tests.support import posting, collect_sorted_rows, run_sql, write_tables


@pytest.fixture(params=["large_sample", "awkward"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_active_account_estimates_are_within_five_percent(spark, tables):
    _, exact_counts = run_sql(
        tables,
        f"""SELECT coalesce(branch, 'ALL'), coalesce(txn_month, 'ALL'),
                   count(*), count(DISTINCT tracct)
            FROM (SELECT tracct, coalesce(trbr::VARCHAR, 'UNKNOWN') AS branch,
                         strftime({rule.parse_ordinal_date("trdate")}, '%Y-%m') AS txn_month FROM ledger)
            WHERE txn_month IS NOT NULL GROUP BY CUBE (branch, txn_month)""",
    )
    assert collect_sorted_rows(estimates.approx_active_accounts(spark, tables)) == [
        (*group, pytest.approx(account_count, rel=0.05, abs=2))
        for *group, account_count in sorted(exact_counts)
    ]


def assert_quantiles_are_close(spark, tables):
    _, groups = run_sql(
        tables,
        """SELECT trancd, glsign, list(amt ORDER BY amt) FROM ledger
           WHERE trancd IS NOT NULL AND amt IS NOT NULL AND glsign IN ('Db', 'Cr') GROUP BY 1, 2""",
    )
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(estimates.approx_amount_quantiles(spark, tables))
    }
    assert len(actual) == 5 * len(groups)
    for code, sign, amounts in groups:
        previous_amount = amounts[0]
        for percentile in (25, 50, 75, 95, 99):
            count, amount = actual[code, sign, percentile]
            first_rank = bisect_left(amounts, amount) + 1
            last_rank = bisect_right(amounts, amount)
            tolerance = 0.005 * count + 1
            assert count == len(amounts)
            assert first_rank <= last_rank
            assert (
                first_rank - tolerance
                <= count * percentile / 100
                <= last_rank + tolerance
            )
            assert amount >= previous_amount
            previous_amount = amount


def test_quantiles_are_input_amounts_within_rank_tolerance(spark, tables):
    assert_quantiles_are_close(spark, tables)


def test_quantiles_distinguish_amounts_that_are_equal_as_doubles(spark, tmp_path):
    amounts = [Decimal(f"{10**28 * (1 + n % 3) + n}.01") for n in range(900)]
    ledger = [posting(n, trancd=1, amt=amount) for n, amount in enumerate(amounts)]
    assert_quantiles_are_close(spark, write_tables(tmp_path, ledger=ledger))


def assert_payees_are_close(spark, tables):
    _, counts = run_sql(
        tables,
        """SELECT trim(eftacc, ' ') AS payee, count(*) FROM ledger
           WHERE glsign = 'Db' AND payee <> '' GROUP BY 1""",
    )
    exact_counts = dict(counts)
    total = sum(exact_counts.values())
    actual = collect_sorted_rows(estimates.approx_frequent_payees(spark, tables))
    assert {payee for payee, _, _ in actual} >= {
        payee for payee in exact_counts if exact_counts[payee] >= 0.002 * total
    }
    for payee, estimate, total_count in actual:
        assert (
            exact_counts[payee] >= 0.001 * total >= abs(estimate - exact_counts[payee])
        )
        assert total_count == total


def test_frequent_payees_have_no_false_negatives(spark, tables):
    assert_payees_are_close(spark, tables)


def test_frequent_payees_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    payees = [f"X{n}" for n in range(40_000)] + [
        f"F{frequency}" for frequency in range(30, 110) for _ in range(frequency)
    ]
    ledger = [posting(n, glsign="Db", eftacc=payee) for n, payee in enumerate(payees)]
    for file_index in range(3):
        tables = write_tables(tmp_path, ledger=reversed(ledger[file_index::3]))
    assert_payees_are_close(spark, tables)
