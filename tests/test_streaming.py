"""Test that streaming results are independent of arrival order, batching and restarts."""

import os
import random
import threading
import time
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from ledgerleaf.plans import service
from ledgerleaf.plans.intake import submit_requests
from ledgerleaf.sources.keyed import BatchLog, KeyedTable, read_keyed_table
from ledgerleaf.sources.tables import Source, read_stream
from ledgerleaf.streaming import intake, ledger, results_sql, statements, tracking
from ledgerleaf.streaming.repeats import deduplicate_stream
from ledgerleaf.streaming.runner import Pace, StreamJob
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    NOON,
    NOON_MS,
    assert_matches_sql,
    read_files,
    form,
    posting,
    request,
    rows_moved,
    collect_sorted_rows,
    settings,
    write,
    write_tables,
)

# Maps each stream to its streaming source tables and the SQL for its expected result.
STREAMS = {
    statements.stream_statements: (["requests"], results_sql.PUBLISHED_LINES),
    intake.stream_request_intake: (["request_forms"], results_sql.LIVE_REQUESTS),
    intake.stream_requester_bursts: (["request_forms"], results_sql.REQUESTER_BURSTS),
    ledger.stream_ledger_upserts: (["ledger_upserts"], results_sql.LIVE_LEDGER),
    ledger.stream_account_day_totals: (
        ["ledger_upserts"],
        results_sql.ACCOUNT_DAY_TOTALS,
    ),
    ledger.stream_stale_statements: (["ledger_upserts"], results_sql.STALE_ALERTS),
    tracking.stream_tracking_status: (["request_updates"], results_sql.TRACKING_STATUS),
    tracking.stream_overdue_requests: (
        ["requests", "request_updates"],
        results_sql.OVERDUE_REQUESTS,
    ),
    tracking.stream_tracking_sessions: (
        ["track_lookups"],
        results_sql.TRACKING_SESSIONS,
    ),
}
parametrize_streams = pytest.mark.parametrize(
    "stream", STREAMS, ids=lambda stream: stream.__name__
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


def run_and_fail_before_commit(stream, *args):
    """Run the stream and fail after the next micro-batch is written but before it is committed."""
    original_run = StreamJob.run

    def failing_run(job, stream_df, process_batch, *run_args):
        def process_batch_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError("stopped by the test")

        original_run(job, stream_df, process_batch_and_fail, *run_args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(StreamJob, "run", failing_run)
        stream(*args)


@parametrize_streams
def test_matches_sql_on_sample_in_single_batch(spark, sample, stream):
    assert_matches_sql(stream(spark, sample), sample, STREAMS[stream][1])


@parametrize_streams
def test_matches_sql_on_out_of_order_edge_cases_with_replay(
    spark, tmp_path, cluster_plans, stream
):
    streaming_tables, sql = STREAMS[stream]
    rows = generate_edge_case_tables()
    tables = write_tables(
        tmp_path / "in",
        **{name: rows[name] for name in rows if name not in streaming_tables},
    )
    for name in streaming_tables:
        random.Random(name).shuffle(rows[name])
    args = (spark, tables, str(tmp_path / "out"), Pace(batch_bytes=1, compact_every=2))

    def write_chunk(offset):
        write_tables(
            tables, **{name: rows[name][offset::3] for name in streaming_tables}
        )

    write_chunk(0)
    assert_matches_sql(stream(*args), tables, sql)
    write_chunk(1)
    write_chunk(2)
    run_and_fail_before_commit(stream, *args)
    assert assert_matches_sql(stream(*args), tables, sql) > 0


def test_request_is_processed_once_against_current_ledger(spark, tmp_path):
    requests = [request(1), request(2, acctno=2), request(3, job_status="RUNNING")]
    tables = write_tables(
        tmp_path / "in",
        ledger=[posting(1)],
        requests=requests,
        accounts=[],
        demography=[],
    )
    statements.stream_statements(spark, tables, str(tmp_path))
    service.fulfil_submitted_requests(spark, tables, str(tmp_path / "batch"))
    first_reports = read_files(tmp_path / "reports")
    assert first_reports == read_files(tmp_path / "batch/reports")

    write_tables(
        tables, ledger=[posting(2)], requests=[request(1), request(4, doc_type="PDF")]
    )
    lines = statements.stream_statements(spark, tables, str(tmp_path))
    assert collect_sorted_rows(lines, "job_id", "line_no", "page_no") == [
        (1, 1, None),
        (4, 1, 1),
        (4, 2, 1),
    ]
    assert first_reports.items() < read_files(tmp_path / "reports").items()
    outcomes = spark.read.parquet(f"{tmp_path}/request_outcomes")
    assert collect_sorted_rows(outcomes, "job_id", "outcome", "location") == [
        (1, "COMPLETED", f"{tmp_path}/reports/report_1_7_1_20240101_20240131.csv"),
        (2, "NO_DATA", None),
        (4, "COMPLETED", f"{tmp_path}/reports/report_4_7_1_20240101_20240131.pdf"),
    ]


def test_day_totals_retract_replaced_posting_and_ignore_stale_upsert(spark, tmp_path):
    correction = write(9, 1, glsign="Db", amt=Decimal(3))
    tables = write_tables(
        tmp_path / "in", ledger=[posting(1), posting(2)], ledger_upserts=[correction]
    )
    write_tables(tables, ledger_upserts=[write(8, 1, amt=Decimal(500)), correction])
    totals = ledger.stream_account_day_totals(spark, tables, pace=Pace(batch_bytes=1))
    assert collect_sorted_rows(totals) == [(1, 2024015, 2, 3, 10)]


def test_duplicates_are_dropped_before_shuffle(spark, tmp_path):
    tables = write_tables(tmp_path, request_forms=[form(1)] * 5000 + [form(2)])
    forms = deduplicate_stream(read_stream(spark, tables, "request_forms"), "form_id")
    writer = forms.writeStream.format("noop").option(
        "checkpointLocation", f"{tmp_path}/checkpoint"
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert (state.numRowsTotal, state.customMetrics["numDroppedDuplicateRows"]) == (
        2,
        0,
    )


def test_late_file_with_old_modification_time_is_processed(spark, tmp_path):
    tables = write_tables(tmp_path / "in", request_forms=[form(1)])
    intake.stream_request_intake(spark, tables, str(tmp_path))
    existing_files = set(tmp_path.glob("in/*/*.parquet"))
    write_tables(tables, request_forms=[form(2, nip="8")])
    (late_file,) = set(tmp_path.glob("in/*/*.parquet")) - existing_files
    os.utime(late_file, (0, time.time() - timedelta(weeks=5).total_seconds()))
    assert intake.stream_request_intake(spark, tables, str(tmp_path)).count() == 2


def test_late_lookup_merges_two_sessions(spark, tmp_path):
    def ingest_and_collect_sessions(*minute_offsets):
        lookups = [
            {"lookup_id": n, "looked_at": NOON + timedelta(minutes=n), "job_id": "5"}
            for n in minute_offsets
        ]
        tables = write_tables(tmp_path / "in", track_lookups=lookups)
        return collect_sorted_rows(
            tracking.stream_tracking_sessions(spark, tables, str(tmp_path))
        )

    assert len(ingest_and_collect_sessions(0, 20)) == 2
    assert ingest_and_collect_sessions(10, 20) == [
        (5, NOON, NOON + timedelta(minutes=20), 3)
    ]


def test_request_is_overdue_after_deadline_until_on_time_completion_arrives(
    spark, tmp_path
):
    tables = write_tables(
        tmp_path / "in", requests=[request(NOON_MS)], request_updates=[]
    )
    deadline = NOON + timedelta(minutes=15)

    def collect_overdue(as_of):
        return collect_sorted_rows(
            tracking.stream_overdue_requests(spark, tables, str(tmp_path), as_of=as_of)
        )

    assert collect_overdue(deadline) == []
    assert collect_overdue(deadline + timedelta(milliseconds=1)) == [
        (NOON_MS, 7, 1, None)
    ]
    completion = {"update_id": 1, "updated_at": deadline, "set_columns": ["job_status"]}
    write_tables(
        tables, request_updates=[completion | request(NOON_MS, job_status="COMPLETED")]
    )
    assert collect_overdue(None) == []


def test_rejected_rows_are_reported_once(spark, tmp_path):
    for _ in range(2):
        tables = write_tables(
            tmp_path / "in",
            ledger=[],
            ledger_upserts=[write(1, None)],
            request_forms=[form(1, nip=None)],
        )
        assert intake.stream_request_intake(spark, tables, str(tmp_path)).isEmpty()
        assert ledger.stream_ledger_upserts(spark, tables, str(tmp_path)).isEmpty()
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/rejected_forms")) == [
        (1, "Error: nip:missing", 0)
    ]
    assert collect_sorted_rows(
        read_keyed_table(spark, f"{tmp_path}/rejected_writes", ["upsert_id"]),
        "upsert_id",
    ) == [(1,)]


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    tables = write_tables(tmp_path / "in", request_forms=[form(1)])

    def append_input_and_stop_query():
        for batch_id in range(2):
            deadline = time.monotonic() + 60
            while (
                not (
                    tmp_path / f"checkpoints/request_intake/commits/{batch_id}"
                ).exists()
                and time.monotonic() < deadline
            ):
                time.sleep(0.1)
            if batch_id == 0:
                write_tables(tables, request_forms=[form(2, nip="8")])
        spark.streams.active[0].stop()

    threading.Thread(target=append_input_and_stop_query).start()
    live_requests = intake.stream_request_intake(
        spark, tables, str(tmp_path), Pace(interval="1 second")
    )
    assert collect_sorted_rows(live_requests, "nip") == [(7,), (8,)]


def test_compaction_merges_small_changesets_and_snapshots_large_ones(spark, tmp_path):
    def make_changes_df(keys, value):
        changes = [(key, value, value is None) for key in keys]
        return spark.createDataFrame(changes, "key INT, value INT, is_removed BOOLEAN")

    table = KeyedTable(
        spark,
        str(tmp_path),
        make_changes_df([], 0).schema[:2],
        ["key"],
        compact_every=2,
    )
    table.seed(make_changes_df(range(100), 0))
    expected = dict.fromkeys(range(100), 0)
    batches = [
        ([1, 2], 1),
        ([2, 3], None),
        ([3], 3),
        ([4], 4),
        (range(50, 150), 5),
        ([5], None),
    ]
    for batch_id, (keys, value) in enumerate(batches):
        for _ in ("first attempt", "replay"):
            table.upsert(make_changes_df(keys, value), batch_id)
        expected |= dict.fromkeys(keys, value)
        assert dict(collect_sorted_rows(table.read())) == {
            k: v for k, v in expected.items() if v is not None
        }
    assert sorted(
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("[ms]*/*")
    ) == [
        "merged_changes/batch_id=1",
        "merged_changes/batch_id=3",
        "snapshots/batch_id=-1",
        "snapshots/batch_id=5",
    ]


@pytest.mark.parametrize("after", [-1, 0, 9, 49, 99, 199, 1000])
def test_batch_log_lists_only_later_batch_ids(spark, tmp_path, after):
    batch_ids = [*range(-1, 12), 49, 50, 99, 100, 199, 200, 999, 1000, 1001, 10_000]
    for batch_id in batch_ids:
        (tmp_path / f"batch_id={batch_id}").mkdir()
        (tmp_path / f"batch_id={batch_id}/_SUCCESS").touch()
    log = BatchLog(spark, str(tmp_path), spark.range(0).schema)
    assert log.batch_ids(after) == [
        batch_id for batch_id in batch_ids if batch_id > after
    ]


def test_keyed_table_ignores_uncommitted_batch(spark, tmp_path):
    def make_df(*pairs):
        return spark.createDataFrame(pairs, "key INT, value STRING")

    table = KeyedTable(spark, str(tmp_path), make_df().schema, ["key"])
    assert table.read().isEmpty()
    table.upsert(make_df((1, "a"), (2, "b")), 0)
    table.upsert(make_df((1, "c")), 1)
    table.upsert(make_df((2, "unfinished")), 2)
    (tmp_path / "changes/batch_id=2/_SUCCESS").unlink()
    assert collect_sorted_rows(table.read()) == [(1, "c"), (2, "b")]
    assert collect_sorted_rows(table.read(before=1)) == [(1, "a"), (2, "b")]


def test_statement_stream_reads_from_intake_stream_or_bucketed_table(spark, tmp_path):
    rows_by_table = {
        "ledger": [posting(1)],
        "accounts": [],
        "demography": [],
        "requests": [],
    }
    tables = write_tables(tmp_path / "in", request_forms=[form(1)], **rows_by_table)
    intake.stream_request_intake(spark, tables, str(tmp_path))
    submit_requests(spark, tables, str(tmp_path))
    for requests_path in ("live_requests/changes", "requests.parquet"):
        sources = {name: Source(f"{tables}/{name}.parquet") for name in rows_by_table}
        sources["requests"] = Source(f"{tmp_path}/{requests_path}")
        lines = statements.stream_statements(spark, sources)
        assert collect_sorted_rows(lines, "job_id", "description") == [
            (NOON_MS, "remark 1")
        ]


def test_overwritten_or_requeued_request_is_reprocessed(spark, tmp_path):
    postings = [posting(1), posting(2, tracct=2)]
    tables = write_tables(tmp_path / "in", ledger=postings, accounts=[], demography=[])

    def ingest_and_collect_lines(*requests_per_file):
        for requests in requests_per_file:
            write_tables(tables, requests=requests)
            time.sleep(0.02)
        lines = statements.stream_statements(
            spark, tables, str(tmp_path), generated_at=None
        )
        return collect_sorted_rows(lines, "job_id", "description")

    assert ingest_and_collect_lines([request(1), request(2)]) == [
        (1, "remark 1"),
        (2, "remark 1"),
    ]
    write_tables(tables, ledger=[posting(3)])
    first_updates = [request(1, acctno=3), request(2, job_status="FAILED")]
    second_updates = [request(1, acctno=2)]
    assert ingest_and_collect_lines(first_updates, [*second_updates, request(2)]) == [
        (1, "remark 2"),
        (2, "remark 1"),
        (2, "remark 3"),
    ]


def test_small_batch_avoids_full_snapshot_scan(spark, tmp_path):
    postings = [posting(i, tracct=i % 4000) for i in range(8000)]
    tables = write_tables(tmp_path / "in", ledger=postings, ledger_upserts=[])
    multi_file_conf = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, multi_file_conf):
        ledger.stream_account_day_totals(spark, tables, str(tmp_path))
    write_tables(tables, ledger_upserts=[write(1, 77, tracct=77, glsign="Db")])
    with rows_moved(spark) as row_metrics:
        totals = ledger.stream_account_day_totals(spark, tables, str(tmp_path))
    assert collect_sorted_rows(totals.filter("tracct = 77")) == [
        (77, 2024015, 2, 10, 10)
    ]
    assert 0 < row_metrics["read"] < (8000 + 4000) / 8
