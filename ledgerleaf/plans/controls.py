"""Data quality checks and control totals to review before statements are issued."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    grouping_id,
    inline,
    lit,
    struct,
    trim,
    trunc,
    upper,
    when,
)

from ledgerleaf.functions.dates import (
    format_month,
    ordinal_to_date,
    posting_epoch_seconds,
    second_of_day,
)
from ledgerleaf.functions.money import (
    CREDIT,
    DEBIT,
    internal_account,
    split_debit_credit,
    total,
)
from ledgerleaf.functions.text import is_blank
from ledgerleaf.operators.ordered import previous_row, with_measures
from ledgerleaf.operators.skew import Slices
from ledgerleaf.sources.schemas import LEDGER_KEY, POSTING_ORDER
from ledgerleaf.sources.tables import Tables, read_table
from ledgerleaf.workspace import materialize


def _quality_rules() -> dict[str, Column]:
    """Map each rule name to a condition that is true when a posting fails the rule."""
    sign = col("glsign")
    amount = col("amt")
    remark = col("trremk")
    return {
        "bad_date": ordinal_to_date(col("trdate")).isNull(),
        "bad_time": second_of_day(col("trtime")).isNull(),
        "bad_value_date": ordinal_to_date(col("treffd")).isNull(),
        "bad_sign": sign.isNull() | ~sign.isin(DEBIT, CREDIT),
        "null_amount": amount.isNull(),
        "non_positive_amount": amount <= 0,
        "blank_remark": is_blank(remark),
        "multiline_remark": remark.contains("\n") | remark.contains("\r"),
    }


def ledger_quality_report(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count, per rule, the postings and accounts that would render incorrectly on a statement."""
    rules = _quality_rules()
    account_counts = (
        read_table(spark, tables, "ledger")
        .groupBy("tracct")
        .agg(
            count("*").alias("postings"),
            *(count_if(condition).alias(name) for name, condition in rules.items()),
        )
    )
    rule_metrics = (
        struct(
            lit(name).alias("rule_name"),
            total(name).alias("failed_rows"),
            count_if(col(name) > 0).alias("failed_accounts"),
            total("postings").alias("total_rows"),
        )
        for name in rules
    )
    return account_counts.agg(array(*rule_metrics).alias("findings")).select(
        inline("findings")
    )


def debit_credit_mismatches(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return postings whose stored debit or credit does not match their amount and sign."""
    expected_debit, expected_credit = split_debit_credit(col("amt"), col("glsign"))
    return (
        read_table(spark, tables, "ledger")
        .filter(
            ~(
                col("debit").eqNullSafe(expected_debit)
                & col("kredit").eqNullSafe(expected_credit)
            )
        )
        .select(*LEDGER_KEY, "glsign", "amt", "debit", "kredit")
        .withColumns(
            {"expected_debit": expected_debit, "expected_kredit": expected_credit}
        )
    )


def branch_journal_totals(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute exact ledger totals by month, branch and transaction code, with subtotals.

    ``total_level`` is the number of rolled-up columns, from 0 to 3 (the grand total). It
    distinguishes a subtotal from a group whose month, branch or code is null.
    """
    group_cols = ["txn_month", "trbr", "trancd"]
    sign, amount = col("glsign"), col("amt")
    amount_exprs = {
        "debit_total": when(sign == DEBIT, amount),
        "credit_total": when(sign == CREDIT, amount),
        "other_total": when(sign.isNull() | ~sign.isin(DEBIT, CREDIT), amount),
    }
    postings = read_table(spark, tables, "ledger").withColumn(
        "txn_month", trunc(ordinal_to_date(col("trdate")), "month")
    )
    # Rollup replicates its input once per level, so pre-aggregate the amounts. Only account numbers
    # are passed as individual rows, because distinct counts must be recomputed at each level.
    partial_totals = postings.groupBy(*group_cols).agg(
        count("*").alias("postings"),
        *(F.sum(expr).alias(name) for name, expr in amount_exprs.items()),
    )
    distinct_accounts = postings.select(*group_cols, "tracct").distinct()
    return (
        partial_totals.unionByName(distinct_accounts, allowMissingColumns=True)
        .rollup(*group_cols)
        .agg(
            bit_count(grouping_id()).alias("total_level"),
            F.sum("postings").alias("posting_count"),
            count_distinct("tracct").alias("account_count"),
            *(total(name).alias(name) for name in amount_exprs),
        )
        .withColumn("txn_month", format_month(col("txn_month")))
        .select(
            "total_level", *group_cols, "posting_count", "account_count", *amount_exprs
        )
    )


def duplicate_postings(
    spark: SparkSession, tables: Tables, max_gap_seconds: int = 60
) -> DataFrame:
    """Find likely duplicate postings with different keys, which an upsert cannot deduplicate.

    A posting is flagged if the previous one with the same account, amount, sign and remark is at
    most ``max_gap_seconds`` older. Postings without an amount or a valid timestamp are ignored.
    """
    match_cols = ["tracct", "amt", "glsign", "trremk"]
    ledger = read_table(spark, tables, "ledger")
    timestamped = ledger.withColumn(
        "second", posting_epoch_seconds(col("trdate"), col("trtime"))
    )
    with_previous = with_measures(
        timestamped.dropna(subset=["second", "amt"]),
        match_cols,
        POSTING_ORDER,
        {"before": previous_row("seq_numb", "second")},
        Slices.fit(ledger, match_cols, POSTING_ORDER),
    )
    gap_seconds = col("second") - col("before.second")
    return with_previous.filter(gap_seconds <= max_gap_seconds).select(
        *LEDGER_KEY,
        "amt",
        col("before.seq_numb").alias("previous_seq_numb"),
        gap_seconds.cast("int").alias("gap_seconds"),
    )


def transfer_leg_reconciliation(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return internal transfers whose debit and credit legs do not reconcile.

    Legs are matched on journal number, payer and payee. ``problem`` is the first applicable code
    among ``NO_DEBIT``, ``NO_CREDIT``, ``REPEATED`` and ``AMOUNT``.
    """
    is_debit = col("glsign") == DEBIT
    account = col("tracct")
    counterparty = col("other")
    legs = (
        read_table(spark, tables, "ledger")
        .withColumn("other", internal_account(col("eftacc")))
        .filter(
            col("glsign").isin(DEBIT, CREDIT)
            & col("seq").isNotNull()
            & counterparty.isNotNull()
        )
    )
    transfers = legs.groupBy(
        "seq",
        when(is_debit, account).otherwise(counterparty).alias("payer"),
        when(is_debit, counterparty).otherwise(account).alias("payee"),
    ).agg(
        count_if(is_debit).alias("debit_legs"),
        count_if(~is_debit).alias("credit_legs"),
        total(when(is_debit, col("amt"))).alias("debit_total"),
        total(when(~is_debit, col("amt"))).alias("credit_total"),
    )
    problem = (
        when(col("debit_legs") == 0, "NO_DEBIT")
        .when(col("credit_legs") == 0, "NO_CREDIT")
        .when(greatest("debit_legs", "credit_legs") > 1, "REPEATED")
        .when(col("debit_total") != col("credit_total"), "AMOUNT")
    )
    return transfers.withColumn("problem", problem).filter(col("problem").isNotNull())


def account_link_gaps(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find accounts with postings or requests but no matching customer for the statement header.

    ``reason`` is ``NOT_LISTED`` (missing from ``accounts``), ``BLANK_CIFNO``, ``NEAR_MATCH``
    (differs from a customer number only in case or padding) or ``UNKNOWN_CUSTOMER``.
    """
    accounts = read_table(spark, tables, "accounts")
    customers = read_table(spark, tables, "demography").select("cifno")
    postings = read_table(spark, tables, "ledger").select(
        col("tracct").alias("acctno"), lit(True).alias("posted")
    )
    requests = read_table(spark, tables, "requests").select(
        "acctno", lit(False).alias("posted")
    )
    account_refs = postings.unionByName(requests).filter(col("acctno").isNotNull())
    usage_counts = account_refs.groupBy("acctno").agg(
        count_if("posted").alias("posting_count"),
        count_if(~col("posted")).alias("request_count"),
    )

    normalized_cifno = upper(trim("cifno"))
    is_near_match = col("loose_cifno").isNotNull()
    cifno_lookup = materialize(
        customers.select(normalized_cifno.alias("loose_cifno")).distinct()
    )
    owners = customers.withColumn("has_owner", lit(True))
    classified_accounts = (
        accounts.join(owners, "cifno", "left")
        .join(cifno_lookup, normalized_cifno == col("loose_cifno"), "left")
        .select(
            "acctno",
            "cifno",
            "has_owner",
            when(coalesce(normalized_cifno, lit("")) == "", "BLANK_CIFNO")
            .when(is_near_match, "NEAR_MATCH")
            .otherwise("UNKNOWN_CUSTOMER")
            .alias("reason"),
        )
    )
    return (
        usage_counts.join(classified_accounts, "acctno", "left")
        .filter(col("has_owner").isNull())
        .fillna("NOT_LISTED", ["reason"])
        .select("acctno", "cifno", "reason", "posting_count", "request_count")
    )
