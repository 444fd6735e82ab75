"""Trimming and strict parsing of user-entered text.

In Spark regexes, ``\\s`` matches ASCII whitespace. Spark casts ignore this padding but accept more
formats than we allow, so values are validated against a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, when

INTEGER_PATTERN = "[+-]?[0-9]+"

# All characters that ``str.strip`` removes; the highest is the ideographic space (U+3000).
_UNICODE_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def trim_unicode(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` only strips spaces."""
    return btrim(text, lit(_UNICODE_WHITE_SPACE))


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the text fully matches the pattern, ignoring surrounding ASCII whitespace."""
    return text.rlike(rf"\A\s*+{pattern}\s*\z")


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only ASCII whitespace."""
    return text.isNull() | matches_pattern(text, "")


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as an integer, or null if malformed or out of range."""
    return when(matches_pattern(text, INTEGER_PATTERN), text.try_cast(data_type))
