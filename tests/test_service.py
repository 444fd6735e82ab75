"""Tests for request intake, queue processing, and their output files."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerleaf.plans import intake, service, tracking, upkeep
from ledgerleaf.sources.tables import Source, read_table
from tests.support import (
    NOON,
    NOON_MS,
    read_files,
    form,
    posting,
    request,
    rows_moved,
    collect_sorted_rows,
    settings,
    write_tables,
)


@pytest.fixture
def queue(tmp_path):
    requests = [
        request(1, link_download="stale"),
        request(2, doc_type=None),
        request(3, doc_type="XLS", link_download="kept"),
        request(4, doc_type="XLS", acctno=2),
        request(5, start_date=20230229),
        request(6, job_status="RUNNING", link_download="theirs"),
        request(7, job_status=None),
    ]
    ledger = [posting(1), posting(2)]
    return write_tables(
        tmp_path / "in", ledger=ledger, requests=requests, accounts=[], demography=[]
    )


def test_fulfil_sets_status_and_link_for_submitted_requests(spark, queue, tmp_path):
    result_df = service.fulfil_submitted_requests(spark, queue, str(tmp_path))
    csv_name = "report_1_7_1_20240101_20240131.csv"
    pdf_name = "report_2_7_1_20240101_20240131.pdf"
    assert collect_sorted_rows(result_df.drop("nip")) == [
        (1, True, "COMPLETED", 2, csv_name, f"{tmp_path}/reports/{csv_name}"),
        (2, True, "COMPLETED", 2, pdf_name, f"{tmp_path}/reports/{pdf_name}"),
        (3, True, "INVALID_TYPE", 2, None, "kept"),
        (4, True, "NO_DATA", 0, None, None),
        (5, True, "INVALID_REQUEST", 0, None, None),
        (6, False, "RUNNING", None, None, "theirs"),
        (7, False, None, None, None, None),
    ]
    assert set(read_files(tmp_path / "reports")) == {csv_name, pdf_name}
    stored_df = read_table(spark, str(tmp_path), "requests")
    updated_cols = ["job_status", "link_download"]
    assert collect_sorted_rows(
        stored_df, "job_id", *updated_cols
    ) == collect_sorted_rows(result_df, "job_id", *updated_cols)
    assert collect_sorted_rows(stored_df.drop(*updated_cols)) == collect_sorted_rows(
        read_table(spark, queue, "requests").drop(*updated_cols)
    )

    next_run_sources = {
        name: Source(f"{queue}/{name}.parquet")
        for name in ("ledger", "accounts", "demography")
    }
    next_run_sources["requests"] = Source(f"{tmp_path}/requests.parquet")
    assert (
        service.fulfil_submitted_requests(
            spark, next_run_sources, str(tmp_path / "next")
        )
        .filter("served")
        .isEmpty()
    )
    assert not (tmp_path / "next/reports").exists()


def test_interrupted_run_commits_no_status_and_retry_is_idempotent(
    spark, queue, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(service, "write_request_table", raise_interrupted)
        service.fulfil_submitted_requests(spark, queue, str(tmp_path))
    assert not (tmp_path / "requests.parquet").exists()
    reports_before_retry = read_files(tmp_path / "reports")

    service.fulfil_submitted_requests(spark, queue, str(tmp_path))
    assert read_files(tmp_path / "reports") == reports_before_retry
    assert (
        read_table(spark, str(tmp_path), "requests")
        .filter("job_status = 'COMPLETED'")
        .count()
        == 2
    )


def test_form_to_download_publishes_reports_and_is_idempotent(spark, queue, tmp_path):
    forms = [
        form(1, doc_type="PDF"),
        form(2),
        form(2),
        form(3, acctno="12x"),
        form(4, nip="8", acctno="2"),
    ]
    write_tables(queue, request_forms=forms)

    def run_pipeline():
        result = collect_sorted_rows(
            service.form_to_download(spark, queue, str(tmp_path))
        )
        return (
            result,
            collect_sorted_rows(read_table(spark, str(tmp_path), "requests")),
            read_files(tmp_path / "reports"),
        )

    result, stored_requests, reports = run_pipeline()
    name = f"report_{NOON_MS}_7_1_20240101_20240131.csv"
    assert result == [
        (1, NOON_MS, 7, "SUPERSEDED", None, None, "-"),
        (2, NOON_MS, 7, "COMPLETED", 2, name, f"{tmp_path}/reports/{name}"),
        (3, None, None, "REJECTED", None, None, "-"),
        (4, NOON_MS, 8, "NO_DATA", 0, None, "-"),
    ]
    assert (len(stored_requests), list(reports)) == (2, [name])
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/rejected_forms.parquet")
    ) == [(3, "Error: acctno:not_integer")]
    assert run_pipeline() == (result, stored_requests, reports)


def test_submit_upserts_request_and_preserves_download_link(spark, tmp_path):
    existing_requests = [
        request(NOON_MS, job_status="FAILED", link_download="kept"),
        request(1, job_status="FAILED"),
    ]
    forms = [
        form(2, acctno=" +09 ", doc_type=None, end_date="99"),
        form(1),
        form(3, doc_type="XLSX"),
    ]
    tables = write_tables(tmp_path, requests=existing_requests, request_forms=forms)
    assert collect_sorted_rows(intake.submit_requests(spark, tables)) == [
        (1, 7, 1, 20240101, 20240131, "FAILED", 20240201, None, "CSV"),
        (NOON_MS, 7, 9, 20240101, 99, "SUBMITTED", 20240115, "kept", "PDF"),
    ]


def test_request_table_has_three_buckets_sorted_by_job_id_descending(
    spark, sample, tmp_path
):
    intake.submit_requests(spark, sample, str(tmp_path))
    files = list(tmp_path.glob("requests.parquet/*/*.snappy.parquet"))
    assert {path.parent.name for path in files} == {
        "bucket_no=0",
        "bucket_no=1",
        "bucket_no=2",
    }
    for path in files:
        sort_keys = [
            (-row["job_id"], row["nip"])
            for row in pq.ParquetFile(path).read().to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)


def test_clustered_write_preserves_request_rows(spark, awkward):
    stored_df = intake.request_clustered_write(spark, awkward).drop("bucket_no")
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        read_table(spark, awkward, "requests")
    )


def test_receipt_preserves_raw_staff_number(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        request_forms=[
            form(1, nip=" 007", doc_type="csv"),
            form(2, nip="", doc_type="ßß"),
        ],
    )
    assert collect_sorted_rows(
        intake.request_receipts(spark, tables), "form_id", "receipt", "error_text"
    ) == [
        (
            1,
            f"NIP  007 successfully requested document (CSV). Your job ID is {NOON_MS}.",
            None,
        ),
        (2, None, "Error: nip:missing, doc_type:too_long"),
    ]


def test_next_sequence_value_is_persisted(spark, tmp_path):
    forms = [
        form(form_id, submitted_at=NOON - timedelta(seconds=form_id // 2))
        for form_id in (0, 1, 2, 3, 3)
    ]
    tables = write_tables(tmp_path, request_forms=forms)
    numbered_df = intake.assign_request_sequence(spark, tables, tables, next_value=100)
    assert collect_sorted_rows(numbered_df) == [(0, 102), (1, 103), (2, 100), (3, 101)]
    assert pq.read_table(Path(tables) / "request_sequence.parquet").to_pylist() == [
        {"next_value": 104}
    ]


def test_status_upsert_updates_only_specified_columns(spark, tmp_path):
    def make_update(update_id, job_id, set_columns, status, link):
        key = {"update_id": update_id, "updated_at": NOON, "job_id": job_id, "nip": 7}
        return key | {
            "set_columns": set_columns,
            "job_status": status,
            "link_download": link,
        }

    updates = [
        make_update(2, 1, ["job_status"], "COMPLETED", "ignored"),
        make_update(1, 1, ["job_status"], "RUNNING", None),
        make_update(3, 2, ["link_download"], "ignored", None),
        make_update(4, 3, None, "ignored", "ignored"),
    ]
    requests = [request(job_id, link_download="old") for job_id in (1, 2)]
    result_df = tracking.request_status_upsert(
        spark, write_tables(tmp_path, requests=requests, request_updates=updates)
    )
    assert collect_sorted_rows(
        result_df, "job_id", "acctno", "job_status", "link_download"
    ) == [
        (1, 1, "COMPLETED", "old"),
        (2, 1, "SUBMITTED", None),
        (3, None, None, None),
    ]


def test_requeues_only_stalled_requests_below_retry_limit(spark, tmp_path):
    def make_update(update_id, job_id, status="RUNNING", hours_ago=2):
        metadata = {
            "update_id": update_id,
            "updated_at": NOON - timedelta(hours=hours_ago),
        }
        return metadata | request(job_id, job_status=status, set_columns=["job_status"])

    requests = [request(job_id, job_status="RUNNING") for job_id in range(1, 6)]
    updates = [make_update(1, 1)] * 3 + [
        make_update(update_id, 2) for update_id in (2, 3, 4)
    ]
    updates += [make_update(5, 3, hours_ago=0.5), make_update(6, 4, "COMPLETED")]
    tables = write_tables(tmp_path / "in", requests=requests, request_updates=updates)
    stalled_df = upkeep.requeue_stalled_requests(spark, tables, str(tmp_path), now=NOON)
    assert collect_sorted_rows(stalled_df, "job_id", "attempts", "requeued") == [
        (1, 1, True),
        (2, 3, False),
        (5, 0, True),
    ]
    stored_requests = collect_sorted_rows(
        read_table(spark, str(tmp_path), "requests"), "job_id", "job_status"
    )
    assert [status for _, status in stored_requests] == [
        "SUBMITTED",
        *["RUNNING"] * 3,
        "SUBMITTED",
    ]


def test_rejects_input_folder_as_output_before_publishing(spark, queue):
    with pytest.raises(ValueError, match="is an input"):
        service.fulfil_submitted_requests(spark, queue, queue)
    assert not Path(queue, "reports").exists()


def test_large_queue_is_processed_with_single_ledger_scan(spark, tmp_path):
    requests = [
        request(n, acctno=n, doc_type=["CSV", "PDF", "XLS"][n % 3]) for n in range(1500)
    ]
    tables = write_tables(tmp_path, requests=requests, accounts=[], demography=[])
    # Account 1 is a hot key, 30 other accounts have one posting each, and the rest match no request.
    spark.range(1_000_000, numPartitions=2).selectExpr(
        "CASE WHEN id % 500 = 0 THEN 1 WHEN id < 32 THEN id ELSE id + 2000 END AS tracct",
        *("2024015 AS trdate", "0 AS trtime", "id AS seq_numb"),
    ).write.parquet(f"{tables}/ledger.parquet")
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.ledgerleaf.minSliceRows": 300,
    }
    with settings(spark, spark_conf), rows_moved(spark) as metrics:
        result_df = service.fulfil_submitted_requests(spark, tables)
    assert 1_000_000 < metrics["read"] < 1_100_000
    assert collect_sorted_rows(
        result_df.filter("job_id < 4"), "job_id", "job_status", "line_count"
    ) == [
        (0, "NO_DATA", 0),
        (1, "COMPLETED", 2001),
        (2, "INVALID_TYPE", 1),
        (3, "COMPLETED", 1),
    ]


def test_publish_outcomes_apply_only_to_submitted_requests(
    spark, tmp_path, cluster_plans
):
    requests = [
        request(1),
        request(2, job_status="COMPLETED", link_download="old"),
        request(3, job_status=None),
    ]
    requests_df = read_table(
        spark, write_tables(tmp_path, requests=requests), "requests"
    )
    manifest_df = spark.range(1, 4).selectExpr(
        "id AS job_id", "7 AS nip", "'new' AS location", "5L AS line_count"
    )
    result_df = service.with_publish_outcomes(requests_df, manifest_df)
    assert collect_sorted_rows(
        result_df, "job_id", "served", "job_status", "link_download", "line_count"
    ) == [
        (1, True, "COMPLETED", "new", 5),
        (2, False, "COMPLETED", "old", None),
        (3, False, None, None, None),
    ]
