"""Deterministic synthetic ledger data for load tests and demos."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    explode,
    least,
    lit,
    lpad,
    pmod,
    sequence,
    when,
    xxhash64,
)

from ledgerleaf.functions.dates import date_to_ordinal
from ledgerleaf.functions.money import CREDIT, DEBIT, split_debit_credit
from ledgerleaf.session import task_count
from ledgerleaf.sources.schemas import LEDGER

_POSTINGS_PER_BLOCK = 10_000


def generate_ledger(
    accounts: DataFrame,
    postings_per_account: int,
    as_of: date,
    days: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Generate random postings for each ``acctno`` over the ``days`` days ending on ``as_of``.

    Values are derived from a hash of the seed, account and sequence number, so the output does not
    depend on partitioning or retries. Each account's postings are repartitioned in blocks, so even
    a single very large account is spread across all executors.
    """
    if postings_per_account < 1:
        raise ValueError("postings_per_account must be at least 1.")
    max_seq = lit(postings_per_account).cast("long")
    block_starts = sequence(lit(1).cast("long"), max_seq, lit(_POSTINGS_PER_BLOCK))
    block_end = least(col("block_start") + (_POSTINGS_PER_BLOCK - 1), max_seq)
    keys = (
        accounts.select(
            col("acctno").alias("tracct"), explode(block_starts).alias("block_start")
        )
        .repartition(task_count(accounts.sparkSession))
        .select("tracct", explode(sequence("block_start", block_end)).alias("seq_numb"))
    )

    def seeded_hash(salt: str) -> Column:
        return xxhash64(lit(f"{seed}:{salt}"), "tracct", "seq_numb")

    def randint(salt: str, low: int, high: int) -> Column:
        return pmod(seeded_hash(salt), lit(high - low + 1)) + low

    posting_date = date_to_ordinal(
        date_sub(lit(as_of), randint("age", 0, days - 1).cast("int"))
    )
    posting_time = (
        randint("hour", 0, 23) * 10_000
        + randint("minute", 0, 59) * 100
        + randint("second", 0, 59)
    )
    amount = randint("cents", 1_000_00, 100_000_00).cast("decimal(12,0)") / 100
    sign = when(randint("side", 0, 1) == 0, DEBIT).otherwise(CREDIT)
    debit, credit = split_debit_credit(amount, sign)
    # Expression for each column. Unlisted columns default to an empty string.
    column_exprs = {
        "tracct": col("tracct"),
        "trdate": posting_date,
        "trtime": posting_time,
        "seq_numb": col("seq_numb"),
        "trbr": randint("branch", 1, 10),
        "trancd": randint("code", 1, 9),
        "amt": amount,
        "auxtrc": randint("finer code", 1000, 9999),
        "trremk": lpad(F.hex(seeded_hash("remark")), 16, "0"),
        "treffd": posting_date,
        "truser": randint("teller", 1_000_000, 9_999_999),
        "seq": randint("journal", 100_000_000, 999_999_999),
        "serial": randint("slip", 10_000_000, 99_999_999),
        "tlbds1": lit("desc1"),
        "tlbds2": lit("desc2"),
        "debit": debit,
        "kredit": credit,
        "glsign": sign,
    }
    return keys.select(
        *(
            column_exprs.get(c.name, lit("")).cast(c.dataType).alias(c.name)
            for c in LEDGER
        )
    )
