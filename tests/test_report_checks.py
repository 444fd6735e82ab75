"""Tests for report folder audits. The corrupt files used here are synthetic."""

import random

import pytest

from ledgerleaf.plans import publishing, report_checks, report_checks_sql
from ledgerleaf.reports.reading import StoredReports
from ledgerleaf.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    read_files,
    posting,
    request,
    collect_sorted_rows,
    write_tables,
)


def reference_parse_records(content):
    records, start = [], 0
    for end, char in enumerate(content):
        if char == "\n" and content.count('"', 0, end) % 2 == 0:
            records.append(content[start:end].removesuffix("\r"))
            start = end + 1
    return records


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1000])
def test_record_parsing_and_eof_detection_are_independent_of_chunk_size(
    spark, tmp_path, chunk_bytes
):
    rng = random.Random(chunk_bytes)
    tokens = [*'a"\n\n\r \té🎁\x85', "%%EOF", "%%E", "OF"]
    contents = [
        None,
        "",
        *("".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(300)),
    ]
    files = [
        {"file_id": file_id, "file_name": "report_1.csv", "content": content}
        for file_id, content in enumerate(contents)
    ]
    snapshot_df = read_table(
        spark, write_tables(tmp_path, report_files=files), "report_files"
    )
    reports = StoredReports.in_table(snapshot_df, chunk_bytes)
    texts = [text or "" for text in contents]
    assert collect_sorted_rows(reports.summaries()) == [
        (
            file_id,
            len(reference_parse_records(text)),
            text.encode().rstrip().endswith(b"%%EOF"),
        )
        for file_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(reports.records(reports.files)) == [
        (file_id, *record)
        for file_id, text in enumerate(texts)
        for record in enumerate(reference_parse_records(text))
    ]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (report_checks.report_folder_audit, report_checks_sql.REPORT_FOLDER_AUDIT),
        (
            report_checks.verify_published_statements,
            report_checks_sql.PUBLISHED_LINE_DIFFERENCES,
        ),
    ],
    ids=["audit", "lines"],
)
def test_report_checks_match_reference_sql(spark, sample, job, sql):
    assert assert_matches_sql(job(spark, sample, chunk_bytes=3000), sample, sql) > 0


def test_report_checks_detect_missing_and_corrupt_files_on_disk(spark, tmp_path):
    doc_types = {1: "CSV", 2: "CSV", 3: "CSV", 4: "PDF", 5: "PDF"}
    requests = [
        request(n, doc_type=doc_type, job_status="COMPLETED")
        for n, doc_type in doc_types.items()
    ]
    ledger = [posting(1, trremk='two\n"lines" é'), posting(2)]
    tables = write_tables(
        tmp_path, ledger=ledger, requests=requests, accounts=[], demography=[]
    )
    folder = tmp_path / "reports"

    def run_check(job, *columns):
        return collect_sorted_rows(
            job(spark, tables, folder=str(folder), chunk_bytes=64), *columns
        )

    assert run_check(report_checks.report_folder_audit, "problem") == [("MISSING",)] * 5
    publishing.rebuild_report_folder(spark, tables, tables)
    assert run_check(report_checks.report_folder_audit) == []

    first, second, third, fourth, _ = sorted(folder.iterdir())
    first.write_bytes(first.read_bytes()[:-1])
    second.write_bytes(second.read_bytes().replace(b"remark", b"\xff\x00"))
    third.rename(third.with_suffix(".CSV"))
    fourth.write_bytes(b"")
    files_before_audit = read_files(folder)
    assert run_check(
        report_checks.report_folder_audit, "file_name", "problem", "expected_lines"
    ) == [
        (first.name, "TRUNCATED", 2),
        (third.with_suffix(".CSV").name, "STRAY", None),
        (third.name, "MISSING", 2),
        (fourth.name, "TRUNCATED", 2),
    ]
    format_line = "1,2024-01-15,09:00:00,{} 2,CREDIT,Rp. 10.00".format
    columns = ("job_id", "line_text", "file_count", "ledger_count")
    assert run_check(report_checks.verify_published_statements, *columns) == [
        (1, format_line("remark"), 0, 1),
        (2, format_line("remark"), 0, 1),
        (2, format_line("\N{REPLACEMENT CHARACTER}\0"), 1, 0),
    ]
    assert read_files(folder) == files_before_audit
