"""Jobs that generate an ad hoc statement for one account, bypassing the request table."""

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, lit

from ledgerleaf.functions.documents import UNKNOWN
from ledgerleaf.functions.requests import CSV, PDF
from ledgerleaf.operators.customers import HEADER_COLUMNS, build_account_headers
from ledgerleaf.operators.documents import build_document_lines, header_on_first_line
from ledgerleaf.operators.statements import (
    LINE_COLUMNS,
    get_account_postings,
    format_statement_lines,
)
from ledgerleaf.plans.defaults import COLLECTION_ACCOUNT, GENERATED_AT, SHARED_LOGIN
from ledgerleaf.reports.publish import (
    REPORT_COLUMNS,
    export_csv,
    publish_reports,
    report_folder,
)
from ledgerleaf.sources.schemas import REQUEST_KEY
from ledgerleaf.sources.tables import Tables, read_table
from ledgerleaf.workspace import materialize_with_metrics

_log = logging.getLogger(__name__)


def _parse_date(ymd: int) -> date:
    try:
        if ymd >= 1000_01_01:
            return date(ymd // 10_000, ymd // 100 % 100, ymd % 100)
    except (ValueError, OverflowError):
        pass
    raise ValueError(f"{ymd} is not a real date written as yyyyMMdd.")


@dataclass(frozen=True)
class StatementRequest:
    """A request for one account's statement. Invalid ``yyyyMMdd`` dates raise ``ValueError``."""

    job_id: int
    nip: int
    account: int
    start_date: int
    end_date: int
    doc_type: str

    def __post_init__(self) -> None:
        self.period()

    def period(self) -> tuple[date, date]:
        """Return the start and end dates, both inclusive."""
        return _parse_date(self.start_date), _parse_date(self.end_date)

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add the request's fields as literal columns, named as in the request table."""
        return df.withColumns(
            {
                "job_id": lit(self.job_id).cast("long"),
                "nip": lit(self.nip).cast("long"),
                "start_date": lit(self.start_date),
                "end_date": lit(self.end_date),
                "doc_type": lit(self.doc_type.upper()),
            }
        )


COLLECTION_CSV = StatementRequest(
    1, SHARED_LOGIN, COLLECTION_ACCOUNT, 2023_12_15, 2024_02_29, CSV
)
COLLECTION_PDF = StatementRequest(
    2, SHARED_LOGIN, COLLECTION_ACCOUNT, 2023_12_01, 2024_03_31, PDF
)


def account_statement(
    spark: SparkSession, tables: Tables, request: StatementRequest = COLLECTION_CSV
) -> DataFrame:
    """Return the numbered, formatted lines for one account and period, without writing a report."""
    ledger = read_table(spark, tables, "ledger")
    return format_statement_lines(
        get_account_postings(ledger, request.account, *request.period())
    )


def publish_statement(
    spark: SparkSession,
    tables: Tables,
    request: StatementRequest,
    out_dir: str | None = None,
    generated_at: datetime = GENERATED_AT,
) -> DataFrame:
    """Publish one statement under ``reports`` and return its lines.

    PDF lines include their page, stamp, header and footer. An empty statement succeeds without
    writing a file; a non-empty one raises ``ValueError`` unless its type is PDF or CSV.
    """
    doc_type = request.doc_type.upper()
    folder = report_folder(spark, out_dir)
    ledger = read_table(spark, tables, "ledger")
    postings = request.add_to(
        get_account_postings(ledger, request.account, *request.period())
    )
    header_cols = []
    if doc_type == PDF:
        postings = postings.withColumns(
            _get_owner_header(spark, tables, request.account)
        )
        header_cols = header_on_first_line()
    lines = format_statement_lines(postings, *REPORT_COLUMNS, *header_cols)
    lines, metrics = materialize_with_metrics(lines, lines=count("*"))
    _log.info(
        "Job %d has %d lines to publish in %s.",
        request.job_id,
        metrics["lines"],
        folder,
    )

    if metrics["lines"]:
        if doc_type == PDF:
            publish_reports(lines, folder, generated_at)
        elif doc_type == CSV:
            export_csv(lines, folder)
        else:
            raise ValueError(
                f"The document type must be PDF or CSV, not {request.doc_type!r}."
            )
    if doc_type == PDF:
        return build_document_lines(lines, generated_at).drop(*REQUEST_KEY)
    return lines.select(*LINE_COLUMNS)


def _get_owner_header(
    spark: SparkSession, tables: Tables, account: int
) -> dict[str, Column]:
    """Return an account's four header values. ``acctno`` is unique, so at most one row matches."""
    account_df = broadcast(
        read_table(spark, tables, "accounts").filter(col("acctno") == account)
    )
    owner = build_account_headers(
        account_df, read_table(spark, tables, "demography")
    ).first()
    return {name: lit(owner[name] if owner else UNKNOWN) for name in HEADER_COLUMNS}


def account_statement_csv(
    spark: SparkSession, tables: Tables, out_dir: str | None = None
) -> DataFrame:
    """Publish the collection account's statement as one CSV file, and return its lines."""
    return publish_statement(spark, tables, COLLECTION_CSV, out_dir)


def account_statement_document(
    spark: SparkSession, tables: Tables, out_dir: str | None = None
) -> DataFrame:
    """Publish the collection account's statement as one PDF, and return its paginated lines."""
    return publish_statement(spark, tables, COLLECTION_PDF, out_dir)
