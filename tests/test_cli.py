"""Test the command-line interface."""

import inspect
import json
import shlex

import pytest

from ledgerleaf.cli import main
from ledgerleaf.jobs import discover_jobs
from ledgerleaf.sources.schemas import SCHEMAS
from ledgerleaf.streaming.runner import Pace, StreamJob
from tests.pdf_reader import extract_page_texts
from tests.support import posting, request, collect_sorted_rows, write_tables


@pytest.fixture
def run(spark, tmp_path):
    tables = write_tables(
        tmp_path / "in", ledger=[posting(1), posting(2)], accounts=[], demography=[]
    )
    return lambda command: main(
        [*shlex.split(command), "--tables", tables, "--out", str(tmp_path / "out")]
    )


def test_statement_is_written_with_expected_filename(run, tmp_path):
    assert run("statement 5 7 1 20240101 20240131 csv") == 0
    assert run("statement 6 7 1 20240101 20240131 Pdf") == 0
    reports_dir = tmp_path / "out/reports"
    assert (
        len(
            (reports_dir / "report_5_7_1_20240101_20240131.csv")
            .read_text()
            .splitlines()
        )
        == 3
    )
    (page,) = extract_page_texts(reports_dir / "report_6_7_1_20240101_20240131.pdf")
    assert page[page.index("NAMA LENGKAP:") + 1] == "-"
    assert page[-1].startswith("Generated: ")


@pytest.mark.parametrize(
    ("arguments", "status"),
    [
        ("2 20240101 20240131 PDF", 0),
        ("1 20240131 20240101 CSV", 0),
        ("2 20240101 20240131 XLS", 0),
        ("1 20240101 20240131 XLS", 1),
        ("1 20230229 20240131 CSV", 1),
        ("1 20240101 2024131 CSV", 1),
    ],
)
def test_no_output_for_empty_statement_or_invalid_arguments(
    run, tmp_path, arguments, status
):
    assert run(f"statement 5 7 {arguments}") == status
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "command",
    ["statement 5 7 1", "statement 5 7 1 20240101 20240131 CSV extra", "run unknown"],
)
def test_malformed_command_exits_with_usage_error(run, command):
    with pytest.raises(SystemExit, match="2"):
        run(command)


def test_run_validates_job_parameters_and_saves_result(spark, run, tmp_path, capsys):
    assert (
        run("run account_daily_balances --set start=2024-01-16 --set end=2024-01-17")
        == 0
    )
    saved_df = spark.read.parquet(f"{tmp_path}/out/account_daily_balances.parquet")
    assert collect_sorted_rows(saved_df, "posting_count", "balance") == [
        (0, 20),
        (0, 20),
    ]
    assert run("run account_daily_balances --set begin=2024-01-16") == 1
    assert "This job takes: start, end." in capsys.readouterr().err


def test_selected_months_are_written_as_output_partitions(run, tmp_path):
    assert run("run monthly_statement_run --set months=2023-12,2024-01") == 0
    assert [path.name for path in tmp_path.glob("out/*/txn_month=*")] == [
        "txn_month=2024-01"
    ]


def test_stream_job_accepts_trigger_interval_and_saves_result(
    spark, run, tmp_path, monkeypatch
):
    triggers = []
    monkeypatch.setattr(StreamJob, "run", lambda job, *_: triggers.append(job.pace))
    write_tables(tmp_path / "in", request_updates=[])
    assert run("run stream_tracking_status --set 'pace=30 seconds' --save-result") == 0
    assert triggers == [Pace(interval="30 seconds")]
    assert spark.read.parquet(
        f"{tmp_path}/out/stream_tracking_status.parquet"
    ).isEmpty()


def test_track_and_run_use_configured_sources(spark, tmp_path, capsys):
    requests = [
        request(n, job_status="COMPLETED", link_download=f"/reports/{n}")
        for n in (5, 6)
    ]
    tables = write_tables(tmp_path, requests=requests)
    config_path = tmp_path / "sources.json"
    config_path.write_text(
        json.dumps({"requests": {"location": f"{tables}/requests.parquet"}})
    )
    assert main(["track", "5", "--sources", str(config_path)]) == 0
    output = capsys.readouterr().out
    assert "20240101 - 20240131" in output
    assert ("/reports/5" in output, "/reports/6" in output) == (True, False)

    assert (
        main(["run", "route_requests", "--sources", str(config_path), "--out", tables])
        == 1
    )
    assert "reads the table ledger" in capsys.readouterr().err


def test_jobs_command_lists_every_job_with_description(capsys):
    assert main(["jobs"]) == 0
    output = capsys.readouterr().out
    assert {"batch_statements", "stream_statements"} <= set(discover_jobs())
    for name, job in discover_jobs().items():
        assert f"{name}\n    {inspect.getdoc(job).splitlines()[0]}" in output


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))


@pytest.mark.parametrize("name", discover_jobs())
def test_every_job_runs_on_empty_tables(spark, empty_tables, name):
    expected_row_counts = {
        "ledger_quality_report": 8,
        "customer_column_profile": 157,
        "request_backlog_hourly": 2929,
    }
    assert len(
        collect_sorted_rows(discover_jobs()[name](spark, empty_tables))
    ) == expected_row_counts.get(name, 0)
