"""Small edge-case input tables with frequent hot keys, ties, boundary values and invalid data.

All data is synthetic, including the names, numbers and deliberately corrupted text.
"""

import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from ledgerleaf.plans.defaults import COLLECTION_ACCOUNT, COLLECTION_OWNER, SHARED_LOGIN
from ledgerleaf.sources.schemas import LEDGER_KEY

ACCOUNTS = [COLLECTION_ACCOUNT] * 5 + list(range(101, 111))
VALID_DAYS = [
    2023300,
    2023335,
    2023365,
    2024001,
    2024031,
    2024059,
    2024060,
    2024061,
    2024091,
    2024092,
]
DAYS = (
    VALID_DAYS * 3
    + [2024060] * 10
    + [0, 2023366, 2024000, 2024366, 20240115, 999001, -5]
)
TIMES = [
    0,
    30,
    9999,
    120000,
    120000,
    120000,
    120100,
    120101,
    235930,
    235959,
    240000,
    1234567,
]
AMOUNTS = [
    "2000000",
    "2000000",
    "2000000",
    "999999.99",
    "0",
    "-1234.5",
    "0.01",
    "9" * 27 + ".99",
    None,
]
SIGNS = ["Db"] * 5 + ["Cr"] * 3 + ["DB", "Db ", 'R,"v', "", None]
REMARKS = ["RENT"] * 8 + [
    None,
    "",
    " \t",
    "NULL",
    ' a "quoted", padded remark ',
    "two\r\nlines\rand\nmore",
    "back\\slash (in brackets",
    "café 送金 🎁",
    " ",
    "very long " * 300,
]
COUNTERPARTIES = [
    "101",
    " 102 ",
    "0103",
    "104",
    "105",
    "999",
    str(COLLECTION_ACCOUNT),
    "X77",
    "x77",
    "",
    " ",
    "1" * 19,
    "106\n",
    None,
]
REQUEST_DAYS = [
    20231201,
    20231231,
    20240101,
    20240102,
    20240131,
    20240201,
    20240229,
    20240301,
]
BAD_REQUEST_DAYS = [20230229, 20241301, 20240100, 2024011, 0, -20240101, None]
STATUSES = (
    ["COMPLETED"] * 4
    + ["SUBMITTED"] * 3
    + ["RUNNING", "completed", "COMPLETED ", "", None]
)
DOC_TYPES = ["PDF", "PDF", "CSV", "CSV", "csv", "Pdf", None, "", "XLS", "PDF ", "XLSX"]
LINKS = ["/reports/old", "/reports/new", "", " ", None]
BAD_INTEGERS = [
    None,
    "",
    " \t",
    "12x",
    "1.0",
    "1e3",
    "1 2",
    "+",
    "１２",
    "\x0112",
    "9" * 19,
    "-" + "9" * 45,
]

# In the test session's time zone, daylight saving time skips 02:00-03:00 on this date.
START = datetime(2024, 3, 10, 1, 40)
START_MS = int(START.replace(tzinfo=UTC).timestamp()) * 1000


def generate_edge_case_tables(seed=7):
    """Generate rows for all nine tables, deterministically for a given seed."""
    rng = random.Random(seed)
    ledger = list(
        {
            _get_ledger_key(row): row
            for row in (_generate_posting(rng) for _ in range(420))
        }.values()
    )
    ledger += [
        _generate_posting(rng) | {"tracct": 120, "trdate": day}
        for day in (2023335, 2024015, 2024059)
    ]
    ledger.append(_generate_posting(rng) | {"tracct": 121, "trdate": 0})
    ledger += _generate_recurring_payments()
    requests = _requests(rng)
    return {
        "ledger": ledger,
        "ledger_upserts": _shuffle_with_duplicates(rng, _generate_upserts(rng, ledger)),
        "ledger_staging": _staging(rng, ledger),
        "accounts": _generate_accounts(),
        "demography": _generate_customers(rng),
        "requests": requests,
        "request_forms": _shuffle_with_duplicates(rng, _generate_forms(rng)),
        "request_updates": _shuffle_with_duplicates(
            rng, _generate_updates(rng, requests)
        ),
        "track_lookups": _shuffle_with_duplicates(
            rng, _generate_lookups(rng, requests)
        ),
    }


def _get_ledger_key(row):
    return tuple(row[name] for name in LEDGER_KEY)


def _shuffle_with_duplicates(rng, rows):
    """Add duplicates and shuffle the rows to simulate out-of-order, at-least-once delivery."""
    rows = rows + rng.sample(rows, len(rows) // 8) + [rows[0]] * 12
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng, steps=30):
    """Return a timestamp on, just before or just after a five-minute boundary."""
    return START + timedelta(
        minutes=5 * rng.randrange(steps),
        microseconds=rng.choice([0, 0, -1, 1, 999, 1000]),
    )


def _random_integer_input(rng, value, invalid_rate):
    if rng.random() < invalid_rate:
        return rng.choice(BAD_INTEGERS)
    return rng.choice(
        ["{}", "{}", " {}\t", "\v{}\f\r\n", "+{}", "0" * 25 + "{}"]
    ).format(value)


def _generate_posting(rng):
    amount = rng.choice(AMOUNTS)
    sign = rng.choice(SIGNS)
    amount = amount and Decimal(amount)
    return {
        "tracct": rng.choice(ACCOUNTS),
        "trdate": rng.choice(DAYS),
        "trtime": rng.choice(TIMES),
        "seq_numb": rng.randrange(-5, 40),
        "treffd": rng.choice([*DAYS, None]),
        "trbr": rng.choice([1, 2, None]),
        "trancd": rng.choice([1, 2, 3, 9, 77, None]),
        "amt": amount,
        "glsign": sign,
        "debit": rng.choice([amount if sign == "Db" else Decimal(0)] * 5 + [None]),
        "kredit": amount if sign == "Cr" else Decimal(0),
        "trremk": rng.choice(REMARKS),
        "eftacc": rng.choice(COUNTERPARTIES),
        "seq": rng.choice([Decimal(1), Decimal(2), None]),
    }


def _generate_recurring_payments():
    """Generate a payment that recurs monthly, with a gap, and in bursts spanning midnight."""
    payment = {
        "tracct": 101,
        "amt": Decimal(50),
        "glsign": "Db",
        "trremk": None,
        "eftacc": "X9 ",
    }
    days = [2023244, 2023305, 2023365, 2024001, 2024060, 2024092]
    times = [0, 30, 130, 231, 120000, 120000, 235930]
    return [
        payment | {"trdate": day, "trtime": time, "seq_numb": 100 + i}
        for day in days
        for i, time in enumerate(times)
    ]


def _generate_upserts(rng, ledger):
    targets = (
        [ledger[0]] * 20 + ledger[:25] + [_generate_posting(rng) for _ in range(15)]
    )
    overrides = [
        {},
        {},
        {"trremk": None},
        {"amt": Decimal(5)},
        {"truser": "teller"},
        {"glsign": "Cr"},
    ]
    overrides += [{name: None} for name in ("tracct", "seq_numb")]
    return [
        rng.choice(targets)
        | rng.choice(overrides)
        | {"upsert_id": 3 * i - 20, "written_at": _random_timestamp(rng)}
        for i in range(130)
    ]


def _staging(rng, ledger):
    existing_rows = [
        row for row in ledger if row["trdate"] == 2024060 and row["seq_numb"] >= 0
    ][:12]
    dates = ["2024-02-29"] * 20 + [
        " 2024-03-01\t",
        "2023-02-29",
        "0999-01-01",
        "2024-2-9",
        "29/02/2024",
        "",
    ]
    amounts = ["5", " +5.5 ", "-0.25", "007.00", None, "9" * 27] * 2 + [
        "1.234",
        "5.",
        ".5",
        "1,000",
        "1" + "0" * 30,
    ]
    return [
        {
            name: _random_integer_input(rng, row[name], 0.08)
            for name in ("tracct", "trtime", "seq_numb")
        }
        | {
            "line_id": i,
            "trdate": rng.choice(dates),
            "treffd": rng.choice(dates),
            "amt": rng.choice(amounts),
            "trbr": rng.choice(["1"] * 8 + ["2147483647", "2147483648", None]),
            "seq": rng.choice(["999999999"] * 8 + ["1000000000", "1.0"]),
            "glsign": rng.choice(SIGNS),
            "trremk": rng.choice(REMARKS),
        }
        for i, row in enumerate(rng.choices(existing_rows, k=90))
    ]


def _generate_accounts():
    owners = [
        COLLECTION_OWNER,
        COLLECTION_OWNER,
        "C01",
        "C01",
        "C30",
        " c02",
        "",
        None,
        "NOBODY",
    ]
    owner_by_account = dict(zip(range(101, 110), owners)) | {
        COLLECTION_ACCOUNT: COLLECTION_OWNER,
        500: "C01",
    }
    return [
        {"acctno": account, "cifno": owner}
        for account, owner in owner_by_account.items()
    ]


def _generate_customers(rng):
    customer_ids = [COLLECTION_OWNER, *(f"C{i:02}" for i in range(1, 45))]
    # A long chain, a three-node cycle with lower IDs in its tail, a self-loop and a missing parent.
    parents = {i: customer_ids[i + 1] for i in (*range(5, 16), *range(20, 26))}
    parents |= {26: "C24", 30: "C30", 31: "NOBODY", 32: "C31", 1: "C25"}
    names = ["SITI AMINAH PUTRI"] * 6 + [
        " siti  aminah\tputri",
        "SITI AMINA PUTRA",
        "SITÍ AMINAH PUTRI",
        "BUDI",
        "",
        None,
    ]
    address_lines = ["JL MAWAR 1", "JL MAWAR 1", "", None, "\t", " BLOK B　", " RT 2\n"]
    return [
        {
            "cifno": cifno,
            "cif_induk": parents.get(i),
            "nama_lengkap": rng.choice(names),
            "tanggal_lahir": rng.choice(
                [START.date(), datetime(1900, 1, 1).date(), None]
            ),
            "jenis_pekerjaan": rng.choice(["GURU (SD)", "", None]),
            "pep": "Y" if cifno == "C01" else rng.choice(["N", "y", None]),
            "trx_normal_harian": (
                "2000000" if i < 2 else rng.choice(["0", " 5", "LOTS", None])
            ),
            "id_number": f"32.{i // 2}" if i < 24 else rng.choice(["000", "-", None]),
            "npwp": f"32-{(i + 1) // 2}" if i < 20 else None,
            "handphone": (
                rng.choice(["0811", "(0811)", "811", None]) if i >= 30 else None
            ),
            "score": rng.choice([500, 700, None]),
        }
        | {f"alamat_id{line}": rng.choice(address_lines) for line in (1, 2, 3, 4)}
        for i, cifno in enumerate(customer_ids)
    ]


def _requests(rng):
    keys = [
        (START_MS + 300_000 * step, nip)
        for step in range(30)
        for nip in (SHARED_LOGIN, 7, 8)
    ]
    rows = []
    for job_id, nip in [*keys, (5, 7), (START_MS * 2, 7)]:
        start, end = sorted(rng.choices(REQUEST_DAYS, k=2), reverse=rng.random() < 0.08)
        rows.append(
            {
                "job_id": job_id,
                "nip": nip,
                "acctno": rng.choice(
                    [COLLECTION_ACCOUNT] * 5
                    + [101] * 5
                    + [103, 106, 120, 120, 121, 404, None]
                ),
                "start_date": rng.choice([start] * 60 + BAD_REQUEST_DAYS),
                "end_date": rng.choice([end] * 9 + [99991231]),
                "req_date": rng.choice(
                    [20240115, 20240115, 20240110, 20231201, 20240199, None]
                ),
                "job_status": rng.choice(STATUSES),
                "link_download": rng.choice(LINKS),
                "doc_type": rng.choice(DOC_TYPES),
            }
        )
    return rows


def _generate_forms(rng):
    return [
        {
            "form_id": 2 * i,
            "submitted_at": _random_timestamp(rng, steps=6),
            "nip": _random_integer_input(
                rng, rng.choice([SHARED_LOGIN, SHARED_LOGIN, 7]), 0.1
            ),
            "acctno": _random_integer_input(rng, rng.choice(ACCOUNTS), 0.1),
            "start_date": _random_integer_input(
                rng, rng.choice([20231201, 20240101, 20230229]), 0.1
            ),
            "end_date": _random_integer_input(
                rng, rng.choice([20240229] * 6 + [2**31 - 1, 2**31]), 0.1
            ),
            "doc_type": rng.choice(DOC_TYPES),
        }
        for i in range(120)
    ]


def _generate_updates(rng, requests):
    targets = [requests[0]] * 20 + requests[:40] + [{"job_id": 1, "nip": 1}]
    column_lists = [["job_status"]] * 3 + [["link_download", "job_status"]] * 3
    column_lists += [
        ["link_download"],
        [],
        None,
        [None, "job_status"],
        [None],
        ["JOB_STATUS"],
    ]
    return [
        {
            "update_id": i,
            "updated_at": _random_timestamp(rng),
            "job_id": target["job_id"],
            "nip": target["nip"],
            "set_columns": rng.choice(column_lists),
            "job_status": rng.choice(STATUSES),
            "link_download": rng.choice(LINKS),
        }
        for i, target in enumerate(rng.choices(targets, k=240))
    ]


def _generate_lookups(rng, requests):
    job_ids = [row["job_id"] for row in [requests[0]] * 10 + requests[:20]] + [404]
    return [
        {
            "lookup_id": i,
            "looked_at": _random_timestamp(rng, steps=60),
            "job_id": _random_integer_input(rng, rng.choice(job_ids), 0.2),
        }
        for i in range(150)
    ]
