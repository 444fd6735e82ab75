"""Tests for incremental, in-place updates to the request table and the ledger."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta
from itertools import count, groupby, pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerleaf.cli import main
from ledgerleaf.plans import (
    desk,
    desk_sql,
    intake,
    ledger,
    ledger_sql,
    standing_ledger,
    statements,
    upkeep,
)
from ledgerleaf.sources import clock
from ledgerleaf.sources.clustered import ClusteredTable, TableLayout
from ledgerleaf.sources.keyed import BatchLog, KeyedTable, read_keyed_table
from ledgerleaf.sources.schemas import LEDGER, LEDGER_KEY
from ledgerleaf.sources.tables import LEDGER_LAYOUT, read_table
from ledgerleaf.streaming.runner import Pace
from ledgerleaf.streaming.statements import stream_request_service
from tests.awkward_tables import generate_edge_case_tables
from tests.pdf_reader import extract_page_texts
from tests.support import (
    NOON,
    NOON_MS,
    assert_matches_sql,
    read_files,
    form,
    get_physical_plan,
    posting,
    request,
    rows_moved,
    collect_sorted_rows,
    settings,
    write,
    write_tables,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.fixture
def bank(tmp_path):
    rows = [posting(1), posting(2), posting(3, tracct=2)]
    return write_tables(
        tmp_path, ledger=rows, accounts=[], demography=[], requests=[request(1)]
    )


@pytest.fixture
def ticking_clock(monkeypatch):
    """Patch the clock to start at noon and advance one minute on each read."""
    minutes = count()

    class FakeDatetime(datetime):
        @classmethod
        def now(cls, tz):
            return (NOON + timedelta(minutes=next(minutes))).replace(tzinfo=UTC)

    monkeypatch.setattr(clock, "datetime", FakeDatetime)


def run_with_injected_failure(
    target, method_name, job, *job_args, when=lambda *_: True
):
    """Run a job and make it fail on the first call to ``method_name`` that satisfies ``when``."""
    original = getattr(target, method_name)

    def fail_on_match(*args, **kwargs):
        if when(*args):
            raise InterruptedError("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="by the test"
    ):
        patch.setattr(target, method_name, fail_on_match)
        job(*job_args)


def spread_over_months(rows, time_column, id_column):
    return [
        row | {time_column: row[time_column] + timedelta(days=row[id_column] % 3 * 40)}
        for row in rows
    ]


def get_report_mtimes(folder):
    return {
        path.name: path.stat().st_mtime_ns for path in Path(folder, "reports").iterdir()
    }


def test_submit_serve_and_track_share_one_folder(spark, bank, capsys):
    def run_job(job):
        assert main(["run", job, "--tables", bank, "--out", bank]) == 0

    def get_tracking_output():
        assert main(["track", str(NOON_MS), "--tables", bank]) == 0
        return capsys.readouterr().out

    write_tables(bank, request_forms=[form(1), form(2, nip="x")])
    run_job("submit_forms")
    assert "SUBMITTED" in get_tracking_output()
    run_job("serve_requests")
    assert f"{bank}/reports/report_{NOON_MS}_7_1_" in get_tracking_output()
    initial_mtimes = get_report_mtimes(bank)
    run_job("submit_forms")
    run_job("serve_requests")
    assert get_report_mtimes(bank) == initial_mtimes and len(initial_mtimes) == 2

    write_tables(bank, request_forms=[form(3, acctno="2")])
    run_job("submit_forms")
    assert "/reports/" not in get_tracking_output()
    rejected_df = read_keyed_table(
        spark, f"{bank}/rejected_forms.standing", ["form_id"]
    )
    assert collect_sorted_rows(rejected_df) == [(2, "Error: nip:not_integer")]
    with pytest.raises(ValueError, match="standing table"):
        intake.request_clustered_write(spark, bank, bank)


def test_stalled_request_is_requeued_in_place(spark, bank):
    write_tables(bank, requests=[request(2, job_status="FAILED")], request_updates=[])
    desk.RequestDesk(spark, bank, bank).open(take_over=True)
    upkeep.requeue_stalled_requests(spark, bank, bank)
    assert (
        collect_sorted_rows(read_table(spark, bank, "requests"), "job_status")
        == [("SUBMITTED",)] * 2
    )


def test_service_cycles_match_sql_after_restart(spark, tmp_path):
    table_rows = generate_edge_case_tables()
    table_rows["request_forms"] = spread_over_months(
        table_rows["request_forms"], "submitted_at", "form_id"
    )
    table_rows["track_lookups"] = spread_over_months(
        table_rows["track_lookups"], "looked_at", "lookup_id"
    )
    for lookup_id, form_row in enumerate(table_rows["request_forms"], 1000):
        job_id = str(
            int(form_row["submitted_at"].replace(tzinfo=UTC).timestamp() * 1000)
        )
        looked_at = NOON + timedelta(days=lookup_id % 2 * 90)
        table_rows["track_lookups"].append(
            {"lookup_id": lookup_id, "looked_at": looked_at, "job_id": job_id}
        )
    job_args = (spark, write_tables(tmp_path / "in", **table_rows), str(tmp_path))
    job = desk.standing_request_service
    run_with_injected_failure(
        desk.RequestDesk, "serve", job, *job_args, when=lambda *args: args[-1] == 2
    )
    initial_mtimes = get_report_mtimes(tmp_path)

    result_df = job(*job_args)
    assert_matches_sql(
        result_df.drop("download"), job_args[1], desk_sql.INCREMENTAL_LOOKUP_RESULTS
    )
    assert initial_mtimes.items() < get_report_mtimes(tmp_path).items()
    served_rows = collect_sorted_rows(
        result_df.select("served_round", "report_name", "download").dropna()
    )
    assert {round_no for round_no, _, _ in served_rows} == {1, 2}
    assert all(
        Path(link).name == name and Path(link).exists() for _, name, link in served_rows
    )


def test_sequence_continues_after_empty_run_and_restart(spark, tmp_path, cluster_plans):
    forms = spread_over_months(
        generate_edge_case_tables()["request_forms"], "submitted_at", "form_id"
    )
    job_args = (
        spark,
        write_tables(tmp_path / "in", request_forms=forms),
        str(tmp_path),
    )
    job = desk.sequenced_request_intake
    run_with_injected_failure(
        BatchLog, "append_row", job, *job_args, when=lambda _, run_no: run_no == 2
    )
    assert (
        assert_matches_sql(job(*job_args), job_args[1], desk_sql.SEQUENCED_REQUESTS) > 0
    )


def test_forms_arriving_after_failure_get_next_ids(spark, tmp_path):
    tables = write_tables(tmp_path, requests=[], request_forms=[form(5), form(6)])
    run_with_injected_failure(
        BatchLog, "append_row", desk.submit_numbered_forms, spark, tables, tables
    )
    for form_id in (1, 2):
        write_tables(tables, request_forms=[form(form_id)])
        desk.submit_numbered_forms(spark, tables, tables)
    stored_df = desk.RequestDesk(spark, tables, tables).read()
    assert collect_sorted_rows(stored_df, "job_id", "form_id") == [
        (1, 5),
        (2, 6),
        (3, 1),
        (4, 2),
    ]


def test_stream_matches_sql_with_out_of_order_batches(spark, tmp_path):
    table_rows = generate_edge_case_tables()
    forms = table_rows.pop("request_forms")
    tables = write_tables(tmp_path, request_forms=forms[::2], **table_rows)
    write_tables(tables, request_forms=forms[1::2])
    served_df = stream_request_service(
        spark, tables, pace=Pace(batch_bytes=1, compact_every=3)
    )
    assert (
        assert_matches_sql(
            served_df.drop("download", "footer"), tables, desk_sql.SERVED_FORMS
        )
        > 0
    )


def test_documents_use_batch_timestamp_and_replay_preserves_it(
    spark, bank, ticking_clock
):
    write_tables(
        bank, request_forms=[form(2, doc_type="PDF"), form(3, nip="8", doc_type="PDF")]
    )
    job_and_args = (stream_request_service, spark, bank, bank)
    run_with_injected_failure(
        KeyedTable, "upsert", *job_and_args, when=lambda _, df, batch_id: batch_id == 1
    )
    reports_before_replay = read_files(Path(bank, "reports"))
    stream_request_service(spark, bank, bank)
    assert read_files(Path(bank, "reports")) == reports_before_replay

    late_lower_id_form = form(1, nip="8", acctno="2")
    overwriting_form = form(4, acctno="2", doc_type="PDF")
    write_tables(bank, request_forms=[late_lower_id_form, overwriting_form])
    served_df = stream_request_service(spark, bank, bank)
    assert collect_sorted_rows(served_df, "nip", "acctno", "line_count", "footer") == [
        (7, 2, 1, "Generated: 2024-01-15 12:01:00"),
        (8, 1, 2, "Generated: 2024-01-15 12:00:00"),
    ]
    for link, footer in collect_sorted_rows(served_df, "download", "footer"):
        assert extract_page_texts(Path(link))[-1][-1] == footer


def test_retry_reuses_timestamp_of_failed_run(spark, tmp_path, ticking_clock):
    minutes = []
    with pytest.raises(InterruptedError), clock.run_time(spark, str(tmp_path)):
        raise InterruptedError
    for _ in range(2):
        with clock.run_time(spark, str(tmp_path)) as timestamp:
            minutes.append(timestamp.minute)
    assert minutes == [0, 2]


def assert_clustered(paths):
    """Assert six balanced buckets of Snappy files, each with strictly ascending keys throughout."""
    files = []
    for path in paths:
        file = pq.ParquetFile(path)
        assert file.metadata.row_group(0).column(0).compression == "SNAPPY"
        keys = [tuple(row.values()) for row in file.read(LEDGER_KEY).to_pylist()]
        files.append((str(path).partition("bucket_no=")[2][0], keys))
    bucket_sizes = []
    for _, bucket_files in groupby(sorted(files), key=lambda file: file[0]):
        keys = [key for _, file_keys in bucket_files for key in file_keys]
        assert all(first < second for first, second in pairwise(keys))
        bucket_sizes.append(len(keys))
    assert len(bucket_sizes) == 6 and max(bucket_sizes) <= sum(bucket_sizes) / 3


def get_active_files(df, folder):
    file_names = collect_sorted_rows(df.select("file_name").distinct())
    return {Path(folder, "ledger.standing", name) for (name,) in file_names}


def test_incremental_ledger_runs_match_sql_after_restart(spark, tmp_path):
    table_rows = generate_edge_case_tables()
    # The latest run takes precedence over the previous one, even with lower upsert IDs.
    last_run_fields = {"written_at": datetime(2024, 3, 31), "trremk": "last run"}
    for i, earlier_upsert in enumerate(table_rows["ledger_upserts"][:5], 1):
        table_rows["ledger_upserts"].append(
            earlier_upsert | last_run_fields | {"upsert_id": -1000 - i}
        )
    job_args = (
        spark,
        write_tables(tmp_path / "in", **table_rows),
        str(tmp_path / "odd name 100%"),
    )
    job = standing_ledger.standing_ledger_upkeep

    def is_second_version(log, _, batch_id):
        return log.folder.endswith("versions") and batch_id == 2

    with settings(spark, NO_COALESCE_CONF):
        run_with_injected_failure(
            BatchLog, "append", job, *job_args, when=is_second_version
        )
        result_df = job(*job_args)
    stored_df = result_df.drop("bucket_no", "file_name", "row_no")
    assert_matches_sql(stored_df, job_args[1], ledger_sql.LEDGER_AFTER_RUNS)
    assert collect_sorted_rows(result_df.select("last_run").distinct()) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]
    assert_clustered(get_active_files(result_df, job_args[2]))
    for _, file_rows in groupby(
        collect_sorted_rows(result_df, "file_name", *LEDGER_KEY, "row_no"),
        lambda r: r[0],
    ):
        row_numbers = [row[-1] for row in file_rows]
        assert row_numbers == list(range(1, len(row_numbers) + 1))


SAMPLE_UPSERTS = [
    write(1, -1),
    write(2, 700, trremk="corrected"),
    write(3, 701),
    write(4, 5000),
]


@pytest.fixture
def many_files(spark):
    with settings(spark, NO_COALESCE_CONF | {"spark.sql.shuffle.partitions": 24}):
        yield


def test_incremental_run_rewrites_only_affected_files(spark, tmp_path, many_files):
    rows = map(posting, range(0, 2400, 2))
    tables = write_tables(
        tmp_path, ledger=rows, ledger_upserts=SAMPLE_UPSERTS, requests=[request(1)]
    )
    table = standing_ledger.IncrementalLedger(spark, tables, tables).table
    files_before = get_active_files(table.read_with_places(), tables)
    standing_ledger.update_standing_ledger(spark, tables, tables)
    files_after = get_active_files(table.read_with_places(), tables)
    assert len(files_before) >= 24 and 0 < len(files_before - files_after) <= len(
        SAMPLE_UPSERTS
    )
    assert_clustered(files_after)
    lines_df = statements.batch_statements(spark, tables)
    assert collect_sorted_rows(
        lines_df.filter("description = 'corrected'"), "line_no"
    ) == [(352,)]
    assert lines_df.count() == 1203


def test_run_affecting_every_file_shuffles_only_upserts(spark, tmp_path):
    upserts = [write(i, i * 61, trremk="written") for i in range(200)]
    tables = write_tables(
        tmp_path, ledger=map(posting, range(0, 12_000, 2)), ledger_upserts=upserts
    )
    table = standing_ledger.IncrementalLedger(spark, tables, tables).table
    files_before = get_active_files(table.read_with_places(), tables)
    with rows_moved(spark) as metrics:
        result_df = standing_ledger.update_standing_ledger(spark, tables, tables)
    files_after = get_active_files(table.read_with_places(), tables)
    assert not files_before & files_after
    assert metrics["shuffled"] < 3 * len(upserts)
    assert_matches_sql(result_df.drop("last_run"), tables, ledger_sql.LEDGER_UPSERT)
    assert_clustered(files_after)


def create_ledger_df(spark, folder, rows):
    return read_table(spark, write_tables(folder, ledger=rows), "ledger")


def test_upsert_fills_empty_buckets_and_splits_oversized_files(spark, tmp_path):
    layout = replace(LEDGER_LAYOUT, file_rows=40)
    table = ClusteredTable(spark, f"{tmp_path}/ledger.standing", LEDGER, layout)
    expected = {}
    dense_and_sparse_keys = [*range(3000, 4500), *range(-500, 11_000, 250)]
    for run_no, keys in enumerate(
        [[], [5000], range(0, 10_000, 10), [], dense_and_sparse_keys]
    ):
        rows = [posting(key, trremk=f"run {run_no}") for key in keys]
        table.upsert(create_ledger_df(spark, tmp_path / str(run_no), rows))
        expected |= dict.fromkeys(keys, f"run {run_no}")
        assert collect_sorted_rows(table.read(), "seq_numb", "trremk") == sorted(
            expected.items()
        )
    locations_df = table.read_with_places()
    assert_clustered(get_active_files(locations_df, tmp_path))
    for file_name, bucket_no, row_count in collect_sorted_rows(
        locations_df.groupBy("file_name", "bucket_no").count()
    ):
        assert (
            f"/bucket_no={bucket_no}/" in file_name
            and row_count <= 2 * layout.file_rows
        )


def test_upserts_are_merged_throughout_large_file(spark, tmp_path):
    stored_df = spark.range(0, 500_000, 2).withColumn("run", lit(0))
    changes_df = (
        spark.range(-9, 500_100, 3).union(spark.range(199_997, 199_999)).distinct()
    )
    changes_df = changes_df.withColumn("run", lit(1))
    table = ClusteredTable(
        spark, str(tmp_path), stored_df.schema, TableLayout(["id"], buckets=1)
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        table.upsert(stored_df)
        table.upsert(changes_df)
    expected = sorted(
        dict(collect_sorted_rows(stored_df) + collect_sorted_rows(changes_df)).items()
    )
    assert collect_sorted_rows(table.read_with_places(), "row_no", "id", "run") == [
        (row_no, *row) for row_no, row in enumerate(expected, 1)
    ]


def test_merge_keeps_one_row_per_duplicate_or_partially_null_key(spark, tmp_path):
    ledger_df = create_ledger_df(
        spark, tmp_path / "in", [posting(1), posting(1), posting(2), posting(3)]
    )
    ledger_df = ledger_df.withColumn(
        "tracct", F.when(col("seq_numb") != 3, col("tracct"))
    )
    ledger_df.write.parquet(f"{tmp_path}/ledger.parquet")
    upserts = [write(i, i) for i in range(4, 60)]
    tables = write_tables(tmp_path, ledger_upserts=upserts, ledger_staging=[])
    result_df = standing_ledger.standing_ledger_upkeep(spark, tables, tables)
    assert collect_sorted_rows(result_df, "seq_numb") == [(i,) for i in range(1, 60)]
    assert collect_sorted_rows(result_df.filter("tracct IS NULL"), "row_no") == [(1,)]


def test_upsert_supports_manifest_without_row_counts(spark, tmp_path):
    tables = write_tables(
        tmp_path, ledger=map(posting, range(800)), ledger_upserts=SAMPLE_UPSERTS
    )
    standing_ledger.IncrementalLedger(spark, tables, tables)
    versions_dir = f"{tables}/ledger.standing/versions"
    manifest_df = spark.read.parquet(f"{versions_dir}/batch_id=0")
    manifest_df.drop("row_count").write.parquet(f"{versions_dir}/batch_id=1")
    result_df = standing_ledger.update_standing_ledger(spark, tables, tables)
    assert_matches_sql(result_df.drop("last_run"), tables, ledger_sql.LEDGER_UPSERT)


def test_upsert_supports_hadoop_only_filesystem(spark, tmp_path):
    tables = write_tables(
        tmp_path, ledger=map(posting, range(800)), ledger_upserts=SAMPLE_UPSERTS
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.bank.link./out", tmp_path.as_uri()
    )
    incremental_ledger = standing_ledger.IncrementalLedger(
        spark, tables, "viewfs://bank/out"
    )
    incremental_ledger.apply(read_table(spark, tables, "ledger_upserts"))
    assert_matches_sql(
        incremental_ledger.table.read().drop("last_run"),
        tables,
        ledger_sql.LEDGER_UPSERT,
    )
    assert_clustered(
        get_active_files(incremental_ledger.table.read_with_places(), tmp_path)
    )


def test_range_assignment_does_not_join_file_manifest(spark, tmp_path):
    table = ClusteredTable(spark, f"{tmp_path}/ledger.standing", LEDGER, LEDGER_LAYOUT)
    ledger_df = create_ledger_df(spark, tmp_path / "in", map(posting, range(100)))
    table.upsert(ledger_df)
    ranges = LEDGER_LAYOUT.ranges_of(table.read())
    assert "Join" not in get_physical_plan(
        LEDGER_LAYOUT.merged(ledger_df, ledger_df, ranges)
    )


def test_upsert_preserves_layout_and_shuffles_only_affected_files(
    spark, tmp_path, many_files
):
    rows = map(posting, range(0, 12_000, 2))
    tables = write_tables(tmp_path / "in", ledger=rows, ledger_upserts=SAMPLE_UPSERTS)
    clustered_dir = write_tables(
        tmp_path / "odd name 100%", ledger_upserts=SAMPLE_UPSERTS
    )
    ledger.ledger_clustered_write(spark, tables, clustered_dir)
    changes_df = ledger.get_latest_upserts(read_table(spark, tables, "ledger_upserts"))
    with rows_moved(spark) as metrics:
        collect_sorted_rows(
            LEDGER_LAYOUT.upserted(
                read_table(spark, clustered_dir, "ledger"), changes_df
            ),
            "trremk",
        )
    assert metrics["shuffled"] < 6000 / 3
    result_df = ledger.ledger_upsert(spark, clustered_dir, str(tmp_path))
    assert_matches_sql(result_df, tables, ledger_sql.LEDGER_UPSERT)
    assert_clustered(tmp_path.glob("ledger.parquet/**/*.snappy.parquet"))


@pytest.mark.parametrize("job", [ledger.ledger_upsert, ledger.ledger_staging_load])
def test_unclustered_ledger_is_clustered_on_write(spark, awkward, tmp_path, job):
    job(spark, awkward, str(tmp_path))
    assert_clustered(tmp_path.glob("ledger.parquet/*/*.parquet"))
