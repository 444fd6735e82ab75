"""Tests for sources, sinks, loads and the shared folder."""

import json
from collections import Counter
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from ledgerleaf import workspace
from ledgerleaf.functions.rules_sql import parse_ordinal_date
from ledgerleaf.operators.conform import conform_schema
from ledgerleaf.plans import ledger, ledger_sql, statements
from ledgerleaf.sources.schemas import LEDGER, LEDGER_KEY, SCHEMAS
from ledgerleaf.sources.sinks import export_table
from ledgerleaf.sources.synthetic import generate_ledger
from ledgerleaf.sources.tables import Source, parse_sources, read_table
from tests.support import (
    assert_matches_sql,
    posting,
    collect_sorted_rows,
    run_sql,
    settings,
    write,
    write_tables,
)


@pytest.mark.parametrize("name", SCHEMAS)
def test_declared_schemas_match_sample_files(spark, small_sample, name):
    stored_schema = spark.read.parquet(f"{small_sample}/{name}.parquet").schema
    assert stored_schema.simpleString() == SCHEMAS[name].simpleString()


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_values_round_trip_through_each_file_format(
    spark, awkward, tmp_path, file_format
):
    # Synthetic strings, deliberately malformed for this test.
    edge_case_strings = [
        None,
        "",
        " ",
        '""',
        '"',
        "\\N",
        "null",
        "#note",
        "\\",
        'a\\"',
        "\r",
        "\n",
        "a\r\n",
        "﻿a",
        "a\0b",
    ]
    extra_upserts = [
        write(i, i, trremk=text, glsign=text)
        for i, text in enumerate(edge_case_strings)
    ]
    original_df = read_table(spark, awkward, "ledger_upserts").union(
        read_table(
            spark,
            write_tables(tmp_path, ledger_upserts=extra_upserts),
            "ledger_upserts",
        )
    )
    config = {"ledger_upserts": {"location": f"{tmp_path}/copy", "format": file_format}}
    sources = parse_sources(json.dumps(config))
    export_table(original_df, sources["ledger_upserts"])
    assert Counter(
        collect_sorted_rows(read_table(spark, sources, "ledger_upserts"))
    ) == Counter(collect_sorted_rows(original_df))


def test_export_control_totals_match_ledger(spark, awkward, tmp_path):
    csv_source = Source(f"{tmp_path}/copy", "csv", {"sep": ";"})
    export_table(read_table(spark, awkward, "ledger"), csv_source)
    totals_df = ledger.source_control_totals(spark, {"semicolons": csv_source})
    assert_matches_sql(
        totals_df.filter("source_format = 'semicolons'").drop("source_format"),
        awkward,
        ledger_sql.CONTROL_TOTALS,
    )


def test_catalog_table_is_cast_to_declared_schema(spark):
    spark.sql(
        "SELECT 'C1' AS CIFNO, 5 AS ACCTNO, true AS extra"
    ).createOrReplaceTempView("owners")
    accounts_df = read_table(spark, {"accounts": Source("owners", "table")}, "accounts")
    assert (accounts_df.dtypes, collect_sorted_rows(accounts_df)) == (
        [("acctno", "bigint"), ("cifno", "string")],
        [(5, "C1")],
    )


@pytest.mark.parametrize(
    "text",
    ["acctno,cifno\n12x,C1\n", "cifno,acctno\n1,2\n", "acctno,cifno\r\n1,C1\r\n"],
)
def test_malformed_file_raises_instead_of_returning_wrong_values(spark, tmp_path, text):
    (tmp_path / "accounts.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        collect_sorted_rows(
            read_table(
                spark,
                {"accounts": Source(f"{tmp_path}/accounts.csv", "csv")},
                "accounts",
            )
        )


def test_clustered_write_is_balanced_sorted_and_idempotent(spark, tmp_path):
    tables = write_tables(
        tmp_path / "in", ledger=[posting(i, trtime=-i % 50) for i in range(1000)]
    )
    for _ in range(2):
        stored_df = ledger.ledger_clustered_write(spark, tables, str(tmp_path))
    assert collect_sorted_rows(stored_df.drop("bucket_no")) == collect_sorted_rows(
        read_table(spark, tables, "ledger")
    )
    bucket_sizes = dict(collect_sorted_rows(stored_df.groupBy("bucket_no").count()))
    assert list(bucket_sizes) == [0, 1, 2, 3, 4, 5]
    assert max(bucket_sizes.values()) <= 1000 / 3
    for path in tmp_path.glob("ledger.parquet/*/*.parquet"):
        file = pq.ParquetFile(path)
        keys = [tuple(row.values()) for row in file.read(LEDGER_KEY).to_pylist()]
        assert keys == sorted(keys)
        assert file.metadata.row_group(0).column(0).compression == "SNAPPY"


def test_clustering_preserves_edge_case_values(spark, awkward):
    stored_df = ledger.ledger_clustered_write(spark, awkward).drop("bucket_no")
    assert_matches_sql(stored_df, awkward, "SELECT * FROM ledger")


def test_postings_round_trip_through_staging_text(spark, awkward, tmp_path):
    valid_dates_sql = f"(SELECT *, {parse_ordinal_date('trdate')} AS day FROM ledger WHERE day IS NOT NULL)"
    columns, rows = run_sql(
        awkward, f"SELECT COLUMNS(*)::VARCHAR FROM {valid_dates_sql}"
    )
    records = (dict(zip(columns, row)) for row in rows)
    staging_rows = [
        record | {"line_id": line_id, "trdate": record["day"], "treffd": None}
        for line_id, record in enumerate(records)
    ]
    parsed_df = ledger.parse_staging(
        spark, write_tables(tmp_path, ledger_staging=staging_rows)
    )
    valid_df = parsed_df.filter("size(violations) = 0").drop(
        "line_id", "violations", "treffd"
    )
    debit_credit_sql = (
        "if(glsign = 'Db', amt, 0) AS debit, if(glsign = 'Cr', amt, 0) AS kredit"
    )
    expected_sql = f"SELECT * EXCLUDE (day, treffd) REPLACE ({debit_credit_sql}) FROM {valid_dates_sql}"
    assert assert_matches_sql(valid_df, awkward, expected_sql) > 0


def test_job_refuses_to_overwrite_its_input(spark, tmp_path):
    tables = write_tables(
        tmp_path / "odd name 100%", ledger=[posting(1)], ledger_upserts=[write(1, 2)]
    )
    with pytest.raises(ValueError, match="is an input"):
        ledger.ledger_upsert(spark, tables, out_dir=tables)
    assert read_table(spark, tables, "ledger").count() == 1


def test_upsert_keeps_latest_record_and_rejects_null_keys(spark, tmp_path):
    upserts = [
        write(9, 1, trremk=None),
        write(8, 1, trremk="older"),
        write(7, 3),
        *[write(6, 2, tracct=None)] * 2,
    ]
    tables = write_tables(
        tmp_path / "in", ledger=[posting(1), posting(2)], ledger_upserts=upserts
    )
    first_run_df = ledger.ledger_upsert(spark, tables, str(tmp_path))
    assert collect_sorted_rows(first_run_df, "seq_numb", "trremk") == [
        (1, None),
        (2, "remark 2"),
        (3, "remark 3"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/rejected_writes.parquet"), "upsert_id"
    ) == [(6,)]
    assert collect_sorted_rows(
        ledger.ledger_upsert(spark, write_tables(tmp_path, ledger_upserts=upserts))
    ) == collect_sorted_rows(first_run_df)


def test_staging_load_converts_valid_rows_and_reports_rejected_rows(spark, tmp_path):
    base_row = {
        "tracct": "001",
        "trdate": " 2024-01-15",
        "trtime": "090000",
        "seq_numb": "1",
        "glsign": "Db",
    }
    staging_rows = [
        base_row | {"line_id": line_id, "amt": amount}
        for line_id, amount in enumerate(["1", "2.5", "3,00"])
    ]
    tables = write_tables(
        tmp_path / "in", ledger=[posting(1)], ledger_staging=staging_rows
    )
    loaded_df = ledger.ledger_staging_load(spark, tables, str(tmp_path))
    assert collect_sorted_rows(loaded_df, *LEDGER_KEY, "debit", "kredit", "trremk") == [
        (1, 2024015, 90000, 1, 2.5, 0, None)
    ]
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_staging.parquet")
    assert collect_sorted_rows(rejected_df, "line_id", "tracct", "violations") == [
        (2, "001", (("amt", "MALFORMED", "3,00"),))
    ]
    assert pq.read_table(tmp_path / "load_summary.parquet").to_pylist() == [
        {"lines_loaded": 2, "lines_rejected": 1}
    ]


def test_conform_schema_validates_keys_and_lengths_and_adds_missing_columns(spark):
    df = spark.createDataFrame(
        [(1, "PDF"), (None, "XLSX")], "job_id INT, doc_type STRING"
    )
    schema = StructType.fromDDL("job_id BIGINT NOT NULL, doc_type STRING, opened DATE")
    assert collect_sorted_rows(
        conform_schema(df, schema, max_lengths={"doc_type": 3})
    ) == [
        (1, "PDF", None, ()),
        (
            None,
            "XLSX",
            None,
            (("job_id", "MISSING", None), ("doc_type", "TOO_LONG", "XLSX")),
        ),
    ]


def test_reprocessing_one_month_preserves_other_months(spark, tmp_path):
    postings = [
        posting(1, trdate=2024031),
        posting(2, trdate=2024032),
        posting(3, trdate=2024061),
    ]
    tables = write_tables(tmp_path / "in", ledger=postings, accounts=[], demography=[])
    statements.monthly_statement_run(spark, tables, str(tmp_path))
    write_tables(
        tables, ledger=[posting(4, trdate=day) for day in (2024031, 2024060, 2024061)]
    )
    reprocessed_df = statements.monthly_statement_run(
        spark, tables, str(tmp_path), months=["2024-02"]
    )
    assert collect_sorted_rows(reprocessed_df, "txn_month", "line_no", "full_name") == [
        ("2024-01", 1, "-"),
        ("2024-02", 1, "-"),
        ("2024-02", 2, "-"),
        ("2024-03", 1, "-"),
    ]


@pytest.mark.parametrize("months", [[], ["2024-02"]])
def test_rerun_removes_stale_statements_for_month_without_postings(
    spark, tmp_path, months
):
    def run_job(input_name, days, **options):
        postings = [posting(1, trdate=day) for day in days]
        tables = write_tables(
            tmp_path / input_name, ledger=postings, accounts=[], demography=[]
        )
        return statements.monthly_statement_run(spark, tables, str(tmp_path), **options)

    run_job("before", [2024031, 2024032])
    assert collect_sorted_rows(
        run_job("after", [2024031], months=months), "txn_month"
    ) == [("2024-01",)]


def test_generated_ledger_is_valid_and_independent_of_partitioning(spark):
    accounts_df = spark.range(2).toDF("acctno")
    generated_df = generate_ledger(accounts_df, 12_000, date(2024, 1, 10))
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        assert (
            generate_ledger(accounts_df, 12_000, date(2024, 1, 10))
            .exceptAll(generated_df)
            .isEmpty()
        )
    assert generated_df.schema.simpleString() == LEDGER.simpleString()
    summary_df = generated_df.selectExpr(
        "count(DISTINCT tracct, seq_numb)",
        "array(min(trdate), max(trdate), count(DISTINCT trdate))",
        "bool_and(debit + kredit = amt AND amt BETWEEN 1000 AND 100000 AND trtime % 100 < 60)",
    )
    assert collect_sorted_rows(summary_df) == [(24_000, (2023346, 2024010, 30), True)]


def test_synthetic_ledger_varies_with_seed(spark, awkward):
    first, second = (
        collect_sorted_rows(ledger.synthetic_ledger(spark, awkward, 2, seed=seed))
        for seed in (1, 2)
    )
    assert (
        len(first) == len(second) == 2 * read_table(spark, awkward, "accounts").count()
    )
    assert first != second


def test_scratch_scope_removes_only_its_own_tables(spark):
    def get_table_dir(df):
        return Path(urlsplit(df.inputFiles()[0]).path).parent

    outer_df = workspace.materialize(spark.range(3))
    with workspace.scratch_scope(spark):
        inner_dir = get_table_dir(workspace.materialize(outer_df))
        assert inner_dir.parent == Path(
            urlsplit(workspace.get_shared_folder(spark)).path
        )
    assert not inner_dir.exists()
    assert outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, applicationId="app"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert (
        workspace.get_shared_folder(configured_spark) == "hdfs:///shared/ledgerleaf-app"
    )
