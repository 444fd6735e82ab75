"""Tests for the exact bytes and page content of published CSV and PDF reports."""

import csv
import re
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from ledgerleaf.operators.statements import LINE_HEADERS
from ledgerleaf.plans import publishing
from ledgerleaf.plans.defaults import GENERATED_AT
from ledgerleaf.plans.routing_sql import routing_sql
from ledgerleaf.reports import pdf_file
from ledgerleaf.reports.publish import (
    export_csv,
    repartition_for_write,
    publish_reports,
    build_report_lines,
)
from ledgerleaf.sources.tables import read_table
from ledgerleaf.workspace import materialize
from tests.pdf_reader import (
    extract_content_streams,
    extract_note_text,
    extract_page_texts,
)
from tests.support import (
    assert_matches_sql,
    read_files,
    posting,
    request,
    collect_sorted_rows,
    settings,
    write,
    write_tables,
)

CSV_HEADER = "NO,NOMOR REKENING,TANGGAL TRANSAKSI,JAM TRANSAKSI,DESKRIPSI TRANSAKSI,JENIS TRANSAKSI,NOMINAL"

# Synthetic customer data.
ACCOUNT_OWNER_TABLES = {
    "accounts": [{"acctno": 1, "cifno": "C1"}],
    "demography": [
        {
            "cifno": "C1",
            "nama_lengkap": "SITI (IBU)",
            "alamat_id1": "JL MAWAR",
            "tanggal_lahir": date(1980, 2, 3),
        }
    ],
}


def test_csv_file_matches_expected_bytes(spark, tmp_path):
    ledger = [
        posting(9, trremk='a "q", b', amt=Decimal("-1234.5"), glsign="Db"),
        posting(3, trremk=" padded\\ é "),
        posting(
            1, trdate=2024016, trtime=9999, trremk="two\r\nlines", amt=None, glsign=None
        ),
        posting(2, trdate=2024017, trremk=""),
    ]
    tables = write_tables(
        tmp_path, ledger=ledger, requests=[request(5), request(6, acctno=2)]
    )
    publishing.statement_csv_files(spark, tables, str(tmp_path / "out"))
    expected = (
        f"{CSV_HEADER}\n"
        "1,1,2024-01-15,09:00:00, padded\\ é ,CREDIT,Rp. 10.00\n"
        '2,1,2024-01-15,09:00:00,"a ""q"", b",DEBIT,"Rp. -1,234.50"\n'
        '3,1,2024-01-16,00:99:99,"two\r\nlines",,\n'
        "4,1,2024-01-17,09:00:00,,CREDIT,Rp. 10.00\n"
    )
    assert read_files(tmp_path / "out/reports") == {
        "report_5_7_1_20240101_20240131.csv": expected.encode()
    }


def test_csv_files_match_returned_records(spark, awkward, tmp_path):
    expected = defaultdict(bytes)
    for name, _, text in collect_sorted_rows(
        publishing.batch_csv_export(spark, awkward, str(tmp_path))
    ):
        expected[name] += f"{text}\n".encode()
    assert read_files(tmp_path / "reports") == expected
    for name in expected:
        with open(tmp_path / "reports" / name, newline="", encoding="utf-8") as file:
            assert {len(record) for record in csv.reader(file, strict=True)} == {7}


def to_rendered_text(value):
    normalized = re.sub(r"(?a)\s", " ", str(value))
    return re.sub(
        r"[^ -~\xa0-\xff]", lambda match: f"[U+{ord(match[0]):04X}]", normalized
    )


def test_pdf_files_match_returned_pages(spark, awkward, tmp_path):
    pages = collect_sorted_rows(
        publishing.batch_statement_documents(spark, awkward, str(tmp_path))
    )
    rendered = {}
    for path in (tmp_path / "reports").iterdir():
        job_id, nip = map(int, path.name.split("_")[1:3])
        rendered[job_id, nip] = extract_page_texts(path), extract_note_text(path)
        watermark, sheets = extract_content_streams(path.read_bytes())
        assert set(re.findall(rb"\((.*?)\)", watermark)) == {b"%d" % nip}
        assert min(map(float, re.findall(rb"([\d.]+) Tf", b"".join(sheets)))) >= 6
    assert sum(len(texts) for texts, _ in rendered.values()) == len(pages)
    for (
        job_id,
        nip,
        page_no,
        _,
        _,
        name,
        address,
        birth_date,
        occupation,
        lines,
        footer,
    ) in pages:
        texts, notes = rendered[job_id, nip]
        expected = []
        if page_no == 1:
            expected += ["INFORMASI NASABAH", "NAMA LENGKAP:", name, "ALAMAT:", address]
            expected += [
                "TANGGAL LAHIR:",
                birth_date,
                "JENIS PEKERJAAN:",
                occupation,
                "MUTASI TRANSAKSI",
            ]
        expected += [
            *LINE_HEADERS.values(),
            *(value for line in lines for value in line),
            footer,
        ]
        expected_texts = [
            to_rendered_text(value) for value in expected if value is not None
        ]
        for text, value in zip(texts[page_no - 1], expected_texts, strict=True):
            prefix, overflow_marker, _ = text.partition("[...]")
            if overflow_marker:
                assert (
                    value.startswith(prefix)
                    and f": [...]{value[len(prefix):]}" in notes
                )
            else:
                assert (text.lstrip() if "Rp. " in text else text) == value


def test_long_remark_overflows_to_note_without_changing_pagination(spark, tmp_path):
    remark = "".join(f"{n}🎁 " for n in range(2000))
    ledger = [posting(0, trremk=remark), *map(posting, range(1, 26))]
    tables = write_tables(
        tmp_path,
        ledger=ledger,
        requests=[request(5, doc_type="PDF")],
        **ACCOUNT_OWNER_TABLES,
    )
    publishing.statement_pdf_files(spark, tables, str(tmp_path))
    (path,) = (tmp_path / "reports").iterdir()
    first_page, second_page = extract_page_texts(path)
    assert (first_page.count("CREDIT"), second_page.count("CREDIT")) == (25, 1)
    (prefix,) = (
        text.removesuffix("[...]") for text in first_page if text.endswith("[...]")
    )
    label, _, overflow = extract_note_text(path).partition(": [...]")
    assert (label, prefix + overflow) == (
        "NO 1, DESKRIPSI TRANSAKSI",
        remark.replace("🎁", "[U+1F381]"),
    )
    assert len(extract_content_streams(path.read_bytes())[1]) == 4


def test_rebuild_writes_report_for_every_completed_request(spark, awkward, tmp_path):
    manifest_df = publishing.rebuild_report_folder(spark, awkward, f"file:{tmp_path}")
    completed_sql = routing_sql("(FROM requests WHERE job_status = 'COMPLETED')")
    expected_sql = f"SELECT report_name, line_count FROM ({completed_sql}) WHERE outcome = 'COMPLETED'"
    assert (
        assert_matches_sql(
            manifest_df.select("report_name", "line_count"), awkward, expected_sql
        )
        > 0
    )
    assert dict(collect_sorted_rows(manifest_df, "location", "byte_count")) == {
        f"file:{path}": path.stat().st_size for path in (tmp_path / "reports").iterdir()
    }


def test_manifest_matches_pdf_files(spark, tmp_path):
    ledger = [posting(n) for n in range(60)]
    tables = write_tables(
        tmp_path,
        ledger=ledger,
        requests=[request(5, doc_type=None), request(6)],
        **ACCOUNT_OWNER_TABLES,
    )
    out_dir = tmp_path / "odd name 100%é"
    manifest_df = publishing.statement_pdf_files(spark, tables, str(out_dir))
    path = out_dir / "reports/report_5_7_1_20240101_20240131.pdf"
    assert collect_sorted_rows(manifest_df) == [
        (5, 7, path.name, str(path), 60, path.stat().st_size, 3)
    ]
    watermark, sheets = extract_content_streams(path.read_bytes())
    assert watermark.startswith(b"/Faint gs 0.5 g BT/Bold 18 Tf 0.866 -0.5 0.5 0.866")
    assert len(sheets) == 3 and path.stat().st_size < sum(map(len, sheets)) / 3


def test_output_is_independent_of_partitioning_and_row_order(
    spark, awkward, tmp_path, cluster_plans
):
    lines_df = materialize(
        publishing.get_lines_to_publish(
            spark, awkward, read_table(spark, awkward, "requests")
        )
    )

    def publish_and_read(subdir, df, **options):
        manifest_df = publish_reports(
            df, str(tmp_path / subdir), GENERATED_AT, **options
        )
        return collect_sorted_rows(manifest_df.drop("location")), read_files(
            tmp_path / subdir
        )

    expected = publish_and_read("whole", repartition_for_write(lines_df))
    assert publish_and_read("slices", lines_df) == expected
    assert publish_and_read("scattered", lines_df.repartition(3)) == expected
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert publish_and_read("batches", repartition_for_write(lines_df)) == expected
        assert (
            publish_and_read("parts", repartition_for_write(lines_df), part_bytes=1)
            == expected
        )


@pytest.mark.parametrize("kept", ["line_no < 60", "line_no > 1", "line_no <> 30"])
def test_csv_with_missing_lines_is_not_published(spark, tmp_path, kept):
    tables = write_tables(
        tmp_path, ledger=map(posting, range(70)), requests=[request(5)]
    )
    lines_df = build_report_lines(
        read_table(spark, tables, "requests"), read_table(spark, tables, "ledger")
    )
    with pytest.raises(Exception, match="do not make a whole report"):
        export_csv(lines_df.filter(kept), str(tmp_path / "reports"))
    assert read_files(tmp_path / "reports") == {}


@pytest.mark.parametrize("kept", ["line_no < 60", "line_no > 25", "line_no <> 30"])
def test_pdf_with_missing_lines_is_not_published(spark, tmp_path, kept):
    requests = [request(5, doc_type="PDF")]
    tables = write_tables(
        tmp_path,
        ledger=map(posting, range(70)),
        requests=requests,
        **ACCOUNT_OWNER_TABLES,
    )
    lines_df = publishing.get_lines_to_publish(
        spark, tables, read_table(spark, tables, "requests")
    )
    with pytest.raises(Exception, match="do not make a whole report"):
        publish_reports(lines_df.filter(kept), str(tmp_path / "reports"), GENERATED_AT)
    assert read_files(tmp_path / "reports") == {}


def test_concatenated_pdf_parts_match_single_part_output():
    sheets = [
        sheet
        for page in (b"one", b"two", b"three")
        for sheet in pdf_file.render_sheets(page)
    ]
    total_extent = pdf_file.Extent(3, sum(map(len, sheets)))
    first_part = pdf_file.build_file_regions(
        sheets[:1], 7, pdf_file.Extent(), total_extent
    )
    second_part = pdf_file.build_file_regions(
        sheets[1:], 7, pdf_file.Extent(1, len(sheets[0])), total_extent
    )
    pdf_bytes = b"".join(map(bytes.__add__, first_part, second_part))
    assert pdf_bytes == b"".join(pdf_file.build_file_regions(sheets, 7))
    assert [sheet.split()[-1] for sheet in extract_content_streams(pdf_bytes)[1]] == [
        b"one",
        b"two",
        b"three",
    ]


def test_publish_overwrites_existing_report_and_preserves_other_files(spark, tmp_path):
    tables = write_tables(tmp_path, ledger=[posting(1)], requests=[request(5)])
    folder = tmp_path / "out/reports"
    name = "report_5_7_1_20240101_20240131.csv"
    folder.mkdir(parents=True)
    (folder / name).write_text("an earlier, longer copy\n" * 50)
    (folder / "other.csv").write_text("untouched")
    publishing.statement_csv_files(spark, tables, str(tmp_path / "out"))
    assert read_files(folder) == {
        name: f"{CSV_HEADER}\n1,1,2024-01-15,09:00:00,remark 1,CREDIT,Rp. 10.00\n".encode(),
        "other.csv": b"untouched",
    }


@pytest.mark.parametrize("doc_type", ["CSV", "PDF"])
def test_republishes_only_reports_with_changed_lines(spark, tmp_path, doc_type):
    ledger = [posting(n, tracct=account) for account in (1, 2, 3, 4) for n in (2, 4, 6)]
    upserts = [
        write(1, 4, tracct=1, trremk="corrected"),
        write(2, 4, tracct=2, truser="not shown"),
        write(3, 3, tracct=3),
        write(4, 4, tracct=4, trremk="undone by the next write"),
        write(5, 4, tracct=4),
        write(6, 1, tracct=5),
    ]
    requests = [
        request(n, acctno=n, job_status="COMPLETED", doc_type=doc_type)
        for n in range(1, 7)
    ]
    tables = write_tables(
        tmp_path,
        ledger=ledger,
        ledger_upserts=upserts,
        requests=requests,
        **ACCOUNT_OWNER_TABLES,
    )
    out_dir = tmp_path / "out"

    def get_report_mtimes():
        return {
            int(path.name.split("_")[1]): path.stat().st_mtime_ns
            for path in (out_dir / "reports").iterdir()
        }

    publishing.rebuild_report_folder(spark, tables, str(out_dir))
    before = get_report_mtimes()
    assert collect_sorted_rows(
        publishing.republish_corrected_reports(spark, tables, str(out_dir))
    ) == [
        (1, 7, 3, 3, 1, "REPLACED"),
        (2, 7, 3, 3, 0, "KEPT"),
        (3, 7, 3, 4, 3, "REPLACED"),
        (4, 7, 3, 3, 0, "KEPT"),
        (5, 7, 0, 1, 1, "CREATED"),
    ]
    assert {
        job_id
        for job_id, mtime in get_report_mtimes().items()
        if mtime != before.get(job_id)
    } == {1, 3, 5}
    content = next((out_dir / "reports").glob("report_1_*")).read_bytes()
    if doc_type == "PDF":
        (content,) = extract_content_streams(content)[1]
    assert b"corrected" in content
    assert b"remark 4" not in content
