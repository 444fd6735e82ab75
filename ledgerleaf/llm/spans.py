"""Spark expressions for finding and replacing text spans.

Offsets are zero-based code point positions, end exclusive. Runtime is close to linear in the text
length, even if the text consists entirely of matches.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from ledgerleaf.llm.columns import bind_once, prefix_scan

# Decoding strips a leading byte order mark, so prepend one to each slice to preserve its content.
_UTF32_BOM = b"\x00\x00\xfe\xff"


def find_spans(
    text: Column,
    pattern: str,
    predicate: Callable[[Column], Column],
    build_fields: Callable[[Column, Column, Column], list[Column]],
) -> Column:
    """Return the leftmost non-overlapping matches that satisfy ``predicate`` as a struct array.

    Each struct has ``start``, ``end`` and the fields returned by ``build_fields``, which receives
    the match and the unmatched text on either side, up to the adjacent matches. The pattern must
    not match the empty string.
    """

    def build_spans(matches: Column, mask: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            offsets = [(end - length(matches[i])).alias("start"), end.alias("end")]
            fields = build_fields(matches[i], gaps[i], gaps[i + 1])
            return when(mask[i], struct(*offsets, *fields))

        lengths = transform(matches, lambda match, i: length(gaps[i]) + length(match))
        return array_compact(transform(prefix_scan(lengths), build_span))

    def build_spans_or_empty(matches: Column, mask: Column) -> Column:
        spans = bind_once(
            split(text, pattern), lambda gaps: build_spans(matches, mask, gaps)
        )
        return when(array_contains(mask, True), spans).otherwise(array())

    return bind_once(
        regexp_extract_all(text, lit(pattern), 0),
        lambda matches: bind_once(
            transform(matches, predicate),
            lambda mask: build_spans_or_empty(matches, mask),
        ),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace ``spans`` in ``text``. The spans must be sorted by ``start``.

    Overlapping spans are merged and use the first span's replacement.
    """

    def rewrite(encoded: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 is fixed-width, so unlike UTF-8 it can be sliced without scanning from the start.
            segment = substring(encoded, start * 4 + 1, (end - start) * 4)
            return decode(concat(lit(_UTF32_BOM), segment), "UTF-32")

        def replace_span(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            segment = concat(slice_text(prev_end, span["start"]), replacement(span))
            return when(span["start"] >= prev_end, segment)

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, replace_span), ""), suffix)

    rewritten = bind_once(
        encode(text, "UTF-32"),
        lambda encoded: bind_once(
            prefix_scan(spans["end"], greatest), lambda ends: rewrite(encoded, ends)
        ),
    )
    return when(size(spans) > 0, rewritten).otherwise(text)
