"""Debug views of individual statement pipeline steps, for tracing report values to their source.

The first group traces rows from the source tables to the rendered page. Each view in the second
group covers one formatting rule and lists every raw value with its output and row count.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode

from ledgerleaf.functions.dates import (
    date_to_ordinal,
    format_hms,
    ordinal_to_iso,
    ymd_to_ordinal,
)
from ledgerleaf.functions.documents import join_address
from ledgerleaf.functions.money import format_amount, sign_label, split_debit_credit
from ledgerleaf.functions.requests import (
    PDF,
    normalize_doc_type,
    derive_job_id_and_date,
)
from ledgerleaf.operators.customers import lookup_customer
from ledgerleaf.operators.documents import stamp_and_footer_columns, paginate_lines
from ledgerleaf.operators.periods import count_lines, match_requests
from ledgerleaf.operators.requests import report_name_column
from ledgerleaf.operators.sequence import assign_sequence
from ledgerleaf.operators.skew import SLICE_COL
from ledgerleaf.operators.statements import (
    display_columns,
    filter_account,
    filter_period,
    add_line_numbers,
)
from ledgerleaf.plans import defaults
from ledgerleaf.plans.publishing import get_document_headers
from ledgerleaf.reports.publish import filter_doc_types
from ledgerleaf.sources.schemas import LEDGER_KEY, POSTING_ORDER, REQUEST_KEY
from ledgerleaf.sources.tables import Tables, read_table


def declared_ledger(spark: SparkSession, tables: Tables) -> DataFrame:
    """Read the ledger as jobs do, from its configured source with the declared schema."""
    return read_table(spark, tables, "ledger")


def account_ledger(
    spark: SparkSession, tables: Tables, account: int = defaults.COLLECTION_ACCOUNT
) -> DataFrame:
    """Return the postings for one account, with all columns."""
    return filter_account(read_table(spark, tables, "ledger"), account)


def period_ledger(
    spark: SparkSession,
    tables: Tables,
    start: date = defaults.QUARTER_START,
    end: date = defaults.CYCLE_END,
) -> DataFrame:
    """Return the postings in a date range, with all columns."""
    return filter_period(read_table(spark, tables, "ledger"), start, end)


def customer_record(
    spark: SparkSession, tables: Tables, cifno: str = defaults.COLLECTION_OWNER
) -> DataFrame:
    """Return one customer's record, with all columns."""
    return lookup_customer(read_table(spark, tables, "demography"), cifno)


def request_postings(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the request key and ledger key of every matching request-posting pair."""
    matches = match_requests(
        read_table(spark, tables, "requests"), read_table(spark, tables, "ledger")
    )
    return matches.select(*REQUEST_KEY, *LEDGER_KEY)


def request_line_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count statement lines per request, omitting requests with no lines."""
    return count_lines(
        read_table(spark, tables, "requests"), read_table(spark, tables, "ledger")
    )


def request_serial_numbers(
    spark: SparkSession, tables: Tables, next_value: int = 1
) -> DataFrame:
    """Preview the sequence ids that would be assigned to the stored requests, in key order."""
    keys = read_table(spark, tables, "requests").select(*REQUEST_KEY)
    return assign_sequence(keys, REQUEST_KEY, next_value)[0]


def posting_line_numbers(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each posting's line number and the line count over its account's full history."""
    return add_line_numbers(
        read_table(spark, tables, "ledger").select(*LEDGER_KEY), ["tracct"]
    ).drop(SLICE_COL)


def printed_postings(spark: SparkSession, tables: Tables) -> DataFrame:
    """Format every posting as it would appear on a statement."""
    return read_table(spark, tables, "ledger").select(
        *POSTING_ORDER, *display_columns()
    )


def posting_sides(spark: SparkSession, tables: Tables) -> DataFrame:
    """Derive debit and credit columns from each posting's amount and sign."""
    debit, credit = split_debit_credit(col("amt"), col("glsign"))
    return read_table(spark, tables, "ledger").select(
        *LEDGER_KEY, debit.alias("debit"), credit.alias("kredit")
    )


def statement_page_index(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the line range and date range of each statement page, per request."""
    postings = match_requests(
        read_table(spark, tables, "requests"),
        read_table(spark, tables, "ledger"),
        numbered=True,
    )
    return (
        paginate_lines(postings)
        .groupBy(*REQUEST_KEY, "page_no")
        .agg(
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
            F.min("trdate").alias("first_trdate"),
            F.max("trdate").alias("last_trdate"),
        )
    )


def printed_headers(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the customer details exposed to the requester in each PDF header."""
    return get_document_headers(spark, tables, read_table(spark, tables, "requests"))


def customer_addresses(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each customer's ID card address and full home and work addresses.

    As on statements, the ID card address includes only the first three of its four lines.
    """
    address_specs = [
        ("id_address", "id", 3),
        ("home_address", "domisili", 4),
        ("work_address", "kantor", 4),
    ]
    addresses = (
        join_address(*(col(f"alamat_{kind}{i + 1}") for i in range(num_lines))).alias(
            name
        )
        for name, kind, num_lines in address_specs
    )
    return read_table(spark, tables, "demography").select("cifno", *addresses)


def form_stamps(spark: SparkSession, tables: Tables) -> DataFrame:
    """Derive each form's job id and request date from its submission timestamp."""
    job_id, req_date = derive_job_id_and_date(col("submitted_at"))
    forms = read_table(spark, tables, "request_forms")
    return forms.select(
        "form_id", job_id.alias("job_id"), req_date.alias("req_date")
    ).distinct()


def report_names(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the file name each PDF or CSV request is published under if it has lines."""
    requests = filter_doc_types(read_table(spark, tables, "requests"))
    return requests.select(*REQUEST_KEY, report_name_column().alias("report_name"))


def printed_marks(
    spark: SparkSession, tables: Tables, generated_at: datetime = defaults.GENERATED_AT
) -> DataFrame:
    """Return the watermark and footer text for each PDF request."""
    watermark, footer = stamp_and_footer_columns(generated_at)
    requests = filter_doc_types(read_table(spark, tables, "requests"), (PDF,))
    return requests.select(
        *REQUEST_KEY, watermark.alias("stamp"), footer.alias("footer")
    )


def _count_value_mappings(
    df: DataFrame, source_col: str, mapped_expr: Column
) -> DataFrame:
    return df.groupBy(source_col).agg(mapped_expr, count("*").alias("row_count"))


def posting_date_map(spark: SparkSession, tables: Tables) -> DataFrame:
    """Map each raw posting date to its display value, or null if the date is invalid."""
    formatted = ordinal_to_iso(col("trdate")).alias("txn_date")
    return _count_value_mappings(
        read_table(spark, tables, "ledger"), "trdate", formatted
    )


def posting_time_map(spark: SparkSession, tables: Tables) -> DataFrame:
    """Map each raw posting time to its display value."""
    formatted = format_hms(col("trtime")).alias("txn_time")
    return _count_value_mappings(
        read_table(spark, tables, "ledger"), "trtime", formatted
    )


def sign_map(spark: SparkSession, tables: Tables) -> DataFrame:
    """Map each raw debit/credit sign to its display label."""
    formatted = sign_label(col("glsign")).alias("txn_type")
    return _count_value_mappings(
        read_table(spark, tables, "ledger"), "glsign", formatted
    )


def amount_map(spark: SparkSession, tables: Tables) -> DataFrame:
    """Map each raw amount to its display value."""
    formatted = format_amount(col("amt")).alias("amount_text")
    return _count_value_mappings(read_table(spark, tables, "ledger"), "amt", formatted)


def doc_type_map(spark: SparkSession, tables: Tables) -> DataFrame:
    """Map each raw document type to its normalized value."""
    normalized = normalize_doc_type(col("doc_type")).alias("normalized_type")
    return _count_value_mappings(
        read_table(spark, tables, "requests"), "doc_type", normalized
    )


def period_end_map(spark: SparkSession, tables: Tables) -> DataFrame:
    """Map each requested start or end date to its ordinal ledger date, or null if invalid."""
    bounds = read_table(spark, tables, "requests").select(
        explode(array("start_date", "end_date")).alias("period_end")
    )
    return _count_value_mappings(
        bounds, "period_end", ymd_to_ordinal(col("period_end")).alias("trdate")
    )


def write_date_map(spark: SparkSession, tables: Tables) -> DataFrame:
    """Map each upsert write date to its ordinal ledger date."""
    write_dates = read_table(spark, tables, "ledger_upserts").select(
        col("written_at").cast("date").alias("written_on")
    )
    return _count_value_mappings(
        write_dates, "written_on", date_to_ordinal(col("written_on")).alias("trdate")
    )
