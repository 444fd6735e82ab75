"""Schema enforcement that casts rows to a declared schema and records violations in a column."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    isnull,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
)

from ledgerleaf.functions.dates import date_to_ordinal
from ledgerleaf.functions.text import INTEGER_PATTERN, matches_pattern, is_blank

_DATE_PATTERN = "[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}"
_VIOLATION_SCHEMA = "struct<column_name: string, problem: string, raw_value: string>"


def conform_schema(
    df: DataFrame,
    schema: StructType,
    keep: Sequence[str] = (),
    ordinal_dates: Collection[str] = (),
    max_lengths: Mapping[str, int] | None = None,
) -> DataFrame:
    """Cast to ``schema`` and return the ``keep`` columns, the typed columns and ``violations``.

    Numbers and dates may be padded, and become null if blank or unparseable. Strings are unchanged,
    and missing columns are filled with null. Dates are parsed as ``yyyy-MM-dd``; those listed in
    ``ordinal_dates`` are stored as ``yyyyDDD``.

    Each violation has a ``column_name``, ``raw_value`` and ``problem``: ``MISSING`` (non-nullable
    columns only), ``MALFORMED``, ``OUT_OF_RANGE`` or ``TOO_LONG`` (exceeds ``max_lengths``).
    """
    typed_cols = {}
    violations = [lit(None).cast(_VIOLATION_SCHEMA)]
    for field in schema:
        name, typed_name = field.name, f"_typed_{field.name}"
        text = (col(name) if name in df.columns else lit(None)).cast("string")
        parse_type = DateType() if name in ordinal_dates else field.dataType
        parsed = _parse(text, parse_type)
        typed_cols[typed_name] = (
            date_to_ordinal(parsed) if name in ordinal_dates else parsed
        )

        error_code = when(is_blank(text), None if field.nullable else "MISSING")
        if not isinstance(parse_type, StringType):
            error_code = when(
                isnull(typed_name),
                error_code.otherwise(_parse_failure_reason(text, parse_type)),
            )
        elif name in (max_lengths or {}):
            error_code = when(length(text) > max_lengths[name], "TOO_LONG").otherwise(
                error_code
            )
        elif field.nullable:
            continue
        violations.append(
            when(
                error_code.isNotNull(),
                struct(lit(name), error_code, text).cast(_VIOLATION_SCHEMA),
            )
        )
    return df.withColumns(typed_cols).select(
        *keep,
        *(
            col(typed_name).alias(name)
            for typed_name, name in zip(typed_cols, schema.names)
        ),
        array_compact(array(*violations)).alias("violations"),
    )


def _pattern_for_type(data_type: DataType) -> str:
    if isinstance(data_type, DateType):
        return _DATE_PATTERN
    if isinstance(data_type, DecimalType) and data_type.scale:
        return rf"{INTEGER_PATTERN}(\.[0-9]{{1,{data_type.scale}}})?"
    if isinstance(data_type, DecimalType | IntegralType):
        return INTEGER_PATTERN
    raise TypeError(f"Cannot conform text to {data_type.simpleString()}.")


def _parse(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return text
    return when(
        matches_pattern(text, _pattern_for_type(data_type)), text.try_cast(data_type)
    )


def _parse_failure_reason(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, DateType):
        return lit("MALFORMED")
    return when(
        matches_pattern(text, _pattern_for_type(data_type)), "OUT_OF_RANGE"
    ).otherwise("MALFORMED")
