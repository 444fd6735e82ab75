"""Test column expressions against hand-written expected values and Python's datetime."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from ledgerleaf.functions import dates, documents, money, requests, text
from tests.support import collect_sorted_rows

few_examples = hypothesis_settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def apply(spark):
    """Evaluate a column expression on values, or tuples of values, of the given Spark types."""

    def evaluate(function, types, values):
        columns = [f"c{index}" for index in range(len(types))]
        schema = ", ".join(
            ["place INT", *(f"{name} {dtype}" for name, dtype in zip(columns, types))]
        )
        rows = [
            (index, *(value if len(types) > 1 else [value]))
            for index, value in enumerate(values)
        ]
        result = spark.createDataFrame(rows, schema).select(
            "place", function(*map(col, columns))
        )
        return [value for _, value in collect_sorted_rows(result)]

    return evaluate


def debit_and_credit(amount, sign):
    return array(*money.split_debit_credit(amount, sign))


MONEY = "DECIMAL(32, 2)"
FIVE = Decimal(5)

EXAMPLES = [
    (
        dates.ymd_to_ordinal,
        ["INT"],
        {20240229: 2024060, 20241231: 2024366, 10000101: 1000001, 99991231: 9999365},
    ),
    (
        dates.ymd_to_ordinal,
        ["INT"],
        dict.fromkeys(
            [20230229, 20241301, 2024011, 9991231, 100000101, -20240101, None]
        ),
    ),
    (
        dates.ordinal_to_iso,
        ["INT"],
        {2024060: "2024-02-29", 2000366: "2000-12-31", 1582280: "1582-10-07"},
    ),
    (
        dates.ordinal_to_iso,
        ["INT"],
        dict.fromkeys([2023366, 1900366, 2025000, 999001, 20240115, 0, -(2**31), None]),
    ),
    (
        dates.format_hms,
        ["INT"],
        {
            0: "00:00:00",
            90507: "09:05:07",
            9999: "00:99:99",
            1234567: "123:45:67",
            None: None,
        },
    ),
    (
        dates.second_of_day,
        ["INT"],
        {0: 0, 235959: 86399, 60: None, 6000: None, 240000: None, -1: None},
    ),
    (
        money.sign_label,
        ["STRING"],
        {"Db": "DEBIT", "Cr": "CREDIT", "DB": "DB", "Db ": "Db ", None: None},
    ),
    (
        money.format_amount,
        [MONEY],
        {
            Decimal(0): "Rp. 0.00",
            Decimal("-1234.5"): "Rp. -1,234.50",
            Decimal("0.05"): "Rp. 0.05",
            None: None,
        },
    ),
    (
        debit_and_credit,
        [MONEY, "STRING"],
        {
            (FIVE, "Db"): (5, 0),
            (FIVE, "Cr"): (0, 5),
            (FIVE, "Rv"): (0, 0),
            (None, "Db"): (None, 0),
        },
    ),
    (
        money.signed_amount,
        [MONEY, "STRING"],
        {(FIVE, "Db"): -5, (FIVE, "Cr"): 5, (FIVE, None): 0, (None, "Cr"): 0},
    ),
    (
        money.internal_account,
        ["STRING"],
        {" 012 ": 12, "X12": None, "12\n": None, "1" * 19: None, "": None},
    ),
    (
        text.parse_integer,
        ["STRING"],
        {"\v+007\f\r\n": 7, str(-(2**63)): -(2**63), "0" * 50 + "1": 1},
    ),
    (
        text.parse_integer,
        ["STRING"],
        dict.fromkeys(
            [str(2**63), "1.0", "1e3", "1_0", "１", "\x011", "\xa01", "", None]
        ),
    ),
    (
        requests.normalize_doc_type,
        ["STRING"],
        {None: "PDF", "csv": "CSV", "": "", "pdf ": "PDF "},
    ),
    (
        requests.download_link,
        ["STRING", "STRING"],
        {
            ("COMPLETED", "/a"): "/a",
            ("COMPLETED", " "): " ",
            ("COMPLETED", ""): "-",
            ("completed", "/a"): "-",
        },
    ),
    (
        documents.join_address,
        ["STRING"] * 3,
        {
            ("a", "", "c"): "a  c",
            ("a", None, "c"): "a c",
            ("\t\xa0a", "b　", "\n"): "a b",
            ("", " ", None): "-",
        },
    ),
    (
        documents.page_of,
        ["BIGINT"],
        {1: 1, 25: 1, 26: 2, 59: 2, 60: 3, 25 + 34 * 10**10: 1 + 10**10},
    ),
    (documents.row_on_page, ["BIGINT"], {1: 0, 25: 24, 26: 0, 59: 33, 60: 0}),
]


@pytest.mark.parametrize(
    ("function", "types", "expected"),
    EXAMPLES,
    ids=[example[0].__name__ for example in EXAMPLES],
)
def test_expression_returns_expected_values(apply, function, types, expected):
    assert dict(zip(expected, apply(function, types, expected))) == expected


def test_ordinal_to_date_matches_datetime_over_two_years(apply):
    days = [date(2023, 1, 1) + timedelta(days=offset) for offset in range(731)]
    valid_dates = {int(day.strftime("%Y%j")): day for day in days}
    candidates = range(2023000, 2025000)
    assert apply(dates.ordinal_to_date, ["INT"], candidates) == list(
        map(valid_dates.get, candidates)
    )


def test_ymd_to_date_matches_datetime_over_leap_year(apply):
    days = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(366)]
    valid_dates = {int(day.strftime("%Y%m%d")): day for day in days}
    candidates = range(20240000, 20250000)
    assert apply(dates.ymd_to_date, ["INT"], candidates) == list(
        map(valid_dates.get, candidates)
    )


@few_examples
@given(st.lists(st.integers(1 - 10**32, 10**32 - 1), min_size=20))
def test_format_amount_preserves_full_precision(apply, cents):
    amounts = [Decimal(f"{value}E-2") for value in cents]
    assert apply(money.format_amount, [MONEY], amounts) == [
        f"Rp. {amount:,}" for amount in amounts
    ]


def test_job_id_and_date_use_utc_and_floor_to_milliseconds(apply):
    def derive_request_fields(timestamp):
        return array(*requests.derive_job_id_and_date(timestamp))

    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 179_999),
        datetime(1969, 12, 31, 23, 59, 59, 999_500),
    ]
    assert apply(derive_request_fields, ["TIMESTAMP_NTZ"], timestamps) == [
        (1710037800179, 20240310),
        (-1, 19691231),
    ]
