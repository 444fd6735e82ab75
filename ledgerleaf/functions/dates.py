"""Conversions for the integer-encoded dates and times in the ledger and request tables.

Ordinal dates use ``yyyyDDD``, request dates use ``yyyyMMdd`` and times use ``HHmmss``. A date is
valid if it has a four-digit year and exists in the calendar. Timestamps are timezone-naive and
interpreted as UTC; nothing here depends on the session time zone.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat_ws,
    date_add,
    dayofmonth,
    dayofyear,
    expr,
    floor,
    format_string,
    get,
    lit,
    make_date,
    split,
    substring,
    try_make_timestamp_ntz,
    unix_date,
    when,
)

SECONDS_PER_DAY = 86_400

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide and truncate the result toward zero."""
    return call_function("div", dividend, lit(divisor))


def ordinal_to_date(ordinal: Column) -> Column:
    """Convert ``yyyyDDD`` to a date (2024060 -> 2024-02-29), or null if invalid."""
    year = when(
        ordinal.between(1000_001, 9999_365), integer_divide(ordinal, 1000).cast("int")
    )
    date_col = date_add(make_date(year, lit(1), lit(1)), ordinal % 1000 - 1)
    return when(F.year(date_col) == year, date_col)


def ymd_to_date(ymd: Column) -> Column:
    """Convert ``yyyyMMdd`` to a date (20240229 -> 2024-02-29), or null if invalid."""
    year = when(ymd.between(1000_01_01, 9999_12_31), integer_divide(ymd, 10_000))
    month = integer_divide(ymd, 100) % 100
    day = ymd % 100
    midnight = [lit(0)] * 3
    return try_make_timestamp_ntz(year, month, day, *midnight).cast("date")


def date_to_ordinal(date_col: Column) -> Column:
    """Convert a date to ``yyyyDDD`` (2024-02-29 -> 2024060)."""
    return F.year(date_col) * 1000 + dayofyear(date_col)


def date_to_ymd(date_col: Column) -> Column:
    """Convert a date to ``yyyyMMdd`` (2024-02-29 -> 20240229)."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + dayofmonth(date_col)


def ymd_to_ordinal(ymd: Column) -> Column:
    """Convert ``yyyyMMdd`` to ``yyyyDDD`` (20240229 -> 2024060), or null if invalid."""
    return date_to_ordinal(ymd_to_date(ymd))


def ordinal_to_iso(ordinal: Column) -> Column:
    """Convert ``yyyyDDD`` to an ISO string (2024060 -> ``2024-02-29``), or null if invalid."""
    return ordinal_to_date(ordinal).cast("string")


def format_month(date_col: Column) -> Column:
    """Format a valid date as ``yyyy-MM``."""
    return substring(date_col.cast("string"), 1, 7)


def format_hms(packed: Column) -> Column:
    """Format ``HHmmss`` without validation (90507 -> ``09:05:07``, 9999 -> ``00:99:99``)."""
    two_digits = split(lit(" ".join(f"{number:02}" for number in range(100))), " ")
    parts = (
        integer_divide(packed, 10_000),
        integer_divide(packed, 100) % 100,
        packed % 100,
    )
    fast_path = concat_ws(":", *(get(two_digits, part) for part in parts))
    # format_string is many times slower than the lookup, so use it only for out-of-range values.
    fallback = format_string(
        "%02d:%02d:%02d",
        floor(packed / 10_000),
        floor(packed % 10_000 / 100),
        packed % 100,
    )
    return when(packed.between(0, 99_99_99), fast_path).when(
        packed.isNotNull(), fallback
    )


def second_of_day(packed: Column) -> Column:
    """Return seconds since midnight, or null if ``packed`` is not a valid ``HHmmss`` time."""
    minutes = integer_divide(packed % 10_000, 100)
    seconds = packed % 100
    is_valid = packed.between(0, 23_59_59) & (minutes < 60) & (seconds < 60)
    return when(
        is_valid, integer_divide(packed, 10_000) * 3600 + minutes * 60 + seconds
    )


def posting_epoch_seconds(ordinal: Column, packed_time: Column) -> Column:
    """Return Unix epoch seconds, or null if the date or time is invalid."""
    days = unix_date(ordinal_to_date(ordinal)).cast("long")
    return days * SECONDS_PER_DAY + second_of_day(packed_time)


def utc_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal in UTC. Naive datetimes are assumed to be UTC."""
    naive_utc = (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
    return lit(naive_utc.isoformat()).cast("timestamp_ntz")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to Unix epoch seconds as an exact decimal."""
    return (timestamp - expr(_EPOCH)).cast("decimal(19,6)")


def epoch_millis(timestamp: Column) -> Column:
    """Convert a timestamp to Unix epoch milliseconds, floored to an integer."""
    return floor(epoch_seconds(timestamp) * 1000).cast("long")


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a timestamp."""
    return expr(_EPOCH) + expr("INTERVAL 1 SECOND") * seconds


def date_bucket_conditions(timestamp: Column, cutoffs: Sequence[date]) -> list[Column]:
    """Return one predicate per ``[start, end)`` date bucket; the outer buckets are unbounded."""
    reached = [
        timestamp >= lit(day.isoformat()).cast("timestamp_ntz")
        for day in sorted(cutoffs)
    ]
    starts = [lit(True), *reached]
    ends = [*reached, lit(False)]
    return [started & ~ended for started, ended in zip(starts, ends)]
