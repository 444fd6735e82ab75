"""Detect and redact PII using rules and context patterns learned from the corpus.

Rules match well-formed email addresses, IP addresses, card numbers and phone numbers, which serve
as seeds. Every identifier-like string in the corpus is a *candidate*, and the words around its
mentions are *patterns*. In the bipartite graph of the two, a pattern's confidence is based on the
fraction of its candidates that are PII, and a candidate takes the confidence of its best pattern.
Iterating lets reliable patterns discover identifiers the rules miss, whose other contexts become
patterns in turn.

Generic context words such as "of" do not predict what follows. A second pass over the corpus counts
the occurrences of each eligible context, and such patterns are pruned from the graph.
Everything is implemented with native Spark expressions.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    arrays_zip,
    broadcast,
    btrim,
    coalesce,
    collect_set,
    concat,
    exists,
    explode,
    flatten,
    get,
    greatest,
    inline,
    inline_outer,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    substring,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from ledgerleaf.llm.columns import document_key, bind_once, unique_column_name, text_of
from ledgerleaf.llm.spans import find_spans, replace_spans
from ledgerleaf.operators.skew import salted_join
from ledgerleaf.session import built_once
from ledgerleaf.workspace import materialize, materialize_with_metrics

IDENTIFIER = "identifier"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return value.rlike(r"\A(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?(?:\.|\z)){4}\z")


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            digit = substring(digits, -position, 1).cast("int")
            doubled = when(digit < 5, digit * 2).otherwise(digit * 2 - 9)
            return acc + when(position % 2 == 0, doubled).otherwise(digit)

        checksum = aggregate(sequence(lit(1), length(digits)), lit(0), add_digit)
        return when(length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)

    return bind_once(_extract_digits(value), passes_luhn)


# Regex and validator for each kind of PII. The lookbehinds and possessive quantifiers do not change
# what matches; they prevent quadratic runtime and stack overflows on long runs of characters.
_LOCAL_PART = "[A-Za-z0-9._%+-]"
_RULES = {
    "email": (
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": (r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
}
RULE_KINDS = tuple(_RULES)

# A candidate is an alphanumeric run containing a digit or an at sign (possibly spelled out), with
# single punctuation marks between its parts. Short digit groups may also be separated by spaces.
_TRIGGER_PATTERN = r"[0-9@]|[\[(](?i:at|dot)[\])]"
_CANDIDATE_PATTERN = (
    rf"(?<![A-Za-z0-9_.+-])(?:\((?=[0-9]{{1,5}}\))|[A-Za-z_.+-]*+)(?:{_TRIGGER_PATTERN})"
    rf"(?:[A-Za-z_]|{_TRIGGER_PATTERN}|[.:/+-](?=[A-Za-z0-9])"
    r"|(?<=[0-9])(?<![0-9.:/-]{6})[ ()]{1,2}(?=[0-9]{1,8}+(?![.:/]?[0-9])))*+"
)
_MIN_CHARS, _MAX_CHARS, _MIN_DIGITS = 7, 254, 4

# Dates, times, year ranges, decimals and round amounts are always negative evidence for a pattern.
_NON_PII_PATTERN = (
    r"\A(?:[0-9]{4}[./-][0-9]{1,2}[./-][0-9]{1,2}(?:t[0-9:.+z-]+)?"
    r"|[0-9]{1,2}[./:-][0-9]{1,2}[./:-][0-9]{2,4}"
    r"|(?:1[0-9]|20)[0-9]{2}[ /-](?:1[0-9]|20)?[0-9]{2}"
    r"|[+-]?[0-9]+\.[0-9]+"
    r"|[1-9][0-9 .]{0,4}0[0 .]{4,})\z"
)

_CONTEXT_CHARS = 60
_CONTEXT_SLOTS = 2**22
_WILSON_Z_SCORE = 1.645


@dataclass(frozen=True)
class BootstrapConfig:
    """Configuration for bootstrapping context patterns.

    A pattern is trusted once the fraction of PII among its distinct candidates is at least
    ``min_confidence``, at a 95% confidence level; duplicate texts add no evidence. Its words must
    also be adjacent to a candidate in at least ``min_specificity`` of their occurrences. An
    identifier may be up to ``max_steps`` patterns away from a seed, which limits semantic drift.
    ``seeds`` may supply more known identifiers, such as customer numbers, in a ``value`` column.
    """

    min_confidence: float = 0.7
    min_specificity: float = 0.02
    max_steps: int = 4
    seeds: DataFrame | None = None


def find_rule_spans(text: Column) -> Column:
    """Return the ``start``, ``end``, ``kind`` and ``confidence`` of every rule match in a text."""

    def find_spans_for_kind(kind: str) -> Column:
        fields = [lit(kind).alias("kind"), lit(1.0).alias("confidence")]
        return find_spans(text, *_RULES[kind], lambda *_: fields)

    return concat(*map(find_spans_for_kind, _RULES))


def _may_contain_pii(text: Column) -> Column:
    """Check for a character that can start a trigger. Much cheaper than any of the regexes."""
    return bind_once(
        text, lambda col: reduce(operator.or_, map(col.contains, "0123456789@[("))
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def _extract_mentions(text: Column) -> Column:
    """Return the ``start``, ``end``, ``value`` and ``patterns`` of every candidate in a text."""

    def is_candidate(value: Column) -> Column:
        is_id_like = (length(_extract_digits(value)) >= _MIN_DIGITS) | value.rlike(
            r"@|(?i)\Wat\W"
        )
        return length(value).between(_MIN_CHARS, _MAX_CHARS) & is_id_like

    def build_patterns(left: Column, right: Column) -> Column:
        far_left, near_left = (try_element_at(left, lit(index)) for index in (-2, -1))
        near_right = get(right, 0)
        far_right = get(right, 1)
        return array_compact(
            array(
                concat(near_left, lit(" _")),
                concat(far_left, lit(" "), near_left, lit(" _")),
                concat(lit("_ "), near_right, lit(" "), far_right),
            )
        )

    def build_fields(value: Column, before: Column, after: Column) -> list[Column]:
        left = _words(F.right(before, lit(_CONTEXT_CHARS)))
        right = _words(F.left(after, lit(_CONTEXT_CHARS)))
        patterns = bind_once(
            array(left, right), lambda sides: build_patterns(sides[0], sides[1])
        )
        return [lower(value).alias("value"), patterns.alias("patterns")]

    return find_spans(text, _CANDIDATE_PATTERN, is_candidate, build_fields)


@built_once
def _extract_spans_and_mentions() -> Column:
    """Extract rule ``spans`` and ``mentions`` from ``text``, or nulls if it cannot contain PII."""

    def extract(text: Column) -> Column:
        result = struct(
            find_rule_spans(text).alias("spans"),
            _extract_mentions(text).alias("mentions"),
        )
        return when(_may_contain_pii(text), result)

    return inline_outer(transform(array("text"), extract))


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval for a proportion."""
    z = _WILSON_Z_SCORE
    margin = z * sqrt(successes * (trials - successes) / trials + z * z / 4)
    return (successes + z * z / 2 - margin) / (trials + z * z)


def _materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` as a scratch table and return it with its row count."""
    materialized, metrics = materialize_with_metrics(df, total=F.count("*"))
    return materialized, metrics["total"]


def _count_pattern_occurrences(patterns: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the corpus-wide ``count`` of each pattern's words, adjacent to a candidate or not."""
    hashed_patterns = patterns.withColumn(
        "context", xxhash64(btrim("pattern", lit("_ ")))
    )
    bucket = pmod("context", lit(_CONTEXT_SLOTS)).alias("slot")
    words = F.col("words")
    bigrams = arrays_zip(words, F.slice(words, 2, size(words)).alias("next"))
    ngram_hashes = array(xxhash64(words), xxhash64(concat(words, lit(" "), "next")))
    contexts = (
        texts.select(_words(F.col("text")).alias("words"))
        .select(inline_outer(bigrams))
        .select(explode(ngram_hashes).alias("context"))
    )
    # Patterns are unbounded but their hash buckets are not; broadcast those to reduce the shuffle.
    buckets = broadcast(hashed_patterns.select(bucket).distinct())
    prefiltered = contexts.select("context", bucket).join(buckets, "slot", "left_semi")
    return hashed_patterns.join(prefiltered.groupBy("context").count(), "context")


def _build_pattern_graph(
    mentions: DataFrame, texts: DataFrame, config: BootstrapConfig
) -> tuple[DataFrame, int]:
    """Return the edges of patterns that could discover new identifiers, and the edge count.

    An edge has a ``pattern``, a candidate's ``value``, and its ``prior``: 1 for a seed, 0 for known
    non-PII, otherwise null.
    """
    value = F.col("value")
    rule_matches = (
        exists(regexp_extract_all(value, lit(pattern), 0), is_valid)
        for pattern, is_valid in _RULES.values()
    )
    prior = when(greatest(*rule_matches), 1.0).when(value.rlike(_NON_PII_PATTERN), 0.0)
    pairs = mentions.select(value, explode("patterns").alias("pattern"))
    pair_counts = pairs.groupBy("pattern", "value").count()
    edges, edge_count = _materialize_and_count(pair_counts.withColumn("prior", prior))

    max_confidence = _wilson_lower_bound(F.count("*").cast("double"), F.count("*"))
    is_eligible = (max_confidence >= config.min_confidence) & (
        F.count("prior") < F.count("*")
    )
    patterns = edges.groupBy("pattern").agg(
        F.sum("count").alias("mentions"), is_eligible.alias("is_promising")
    )
    patterns, pattern_count = _materialize_and_count(patterns.filter("is_promising"))
    if pattern_count:
        is_specific = F.col("mentions") >= config.min_specificity * F.col("count")
        patterns, pattern_count = _materialize_and_count(
            _count_pattern_occurrences(patterns, texts).filter(is_specific)
        )
    if not pattern_count:
        return edges.limit(0), 0
    return _materialize_and_count(
        salted_join(edges, patterns, ["pattern"], edge_count, "left_semi")
    )


def _discover_identifiers(
    mentions: DataFrame, texts: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return the ``value`` and ``confidence`` of all identifiers that the rules do not cover."""
    raw_seeds = mentions.limit(0) if config.seeds is None else config.seeds
    seeds = raw_seeds.select(
        lower(text_of("value")).alias("value"), lit(1.0).alias("confidence")
    )
    identifiers, previous_count = seeds.distinct(), 0
    edges, edge_count = _build_pattern_graph(mentions, texts, config)
    if not edge_count:
        return identifiers
    unlabeled_edges = edges.filter("prior IS NULL")
    # Decimal sums are order-independent, so reruns select the same trusted patterns.
    evidence = F.sum(coalesce("confidence", "prior", lit(0.0)).cast("decimal(8, 6)"))
    for _ in range(config.max_steps):
        trusted = (
            salted_join(edges, identifiers, ["value"], edge_count, "left")
            .groupBy("pattern")
            .agg(
                _wilson_lower_bound(evidence.cast("double"), F.count("*")).alias(
                    "confidence"
                )
            )
            .filter(F.col("confidence") >= config.min_confidence)
        )
        scored = salted_join(
            unlabeled_edges, materialize(trusted), ["pattern"], edge_count
        )
        best = (
            seeds.unionByName(scored.select(*seeds.columns))
            .groupBy("value")
            .max("confidence")
        )
        identifiers, count = _materialize_and_count(best.toDF(*seeds.columns))
        if count == previous_count:
            break
        previous_count = count
    return identifiers


def _find_all_spans(
    docs: DataFrame, config: BootstrapConfig, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``key`` and sorted ``spans``."""
    texts = docs.select(
        document_key(id_col, text_col).alias("key"), text_of(text_col).alias("text")
    )
    scanned, metrics = materialize_with_metrics(
        texts.select("key", _extract_spans_and_mentions()),
        mentions=F.sum(array_size("mentions")),
    )
    mentions = scanned.select("key", inline("mentions"))
    identifiers = _discover_identifiers(mentions, texts, config)
    span = struct("start", "end", lit(IDENTIFIER).alias("kind"), "confidence")
    learned = (
        salted_join(
            mentions.drop("patterns"), identifiers, ["value"], metrics["mentions"] or 0
        )
        .groupBy("key")
        .agg(collect_set(span).alias("learned"))
    )
    spans = sort_array(flatten(array_compact(array("spans", "learned"))))
    return scanned.join(materialize(learned), "key", "left").select(
        "key", spans.alias("spans")
    )


def find_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ID and the PII ``spans`` in its full text.

    A span has ``start`` and ``end`` in code points, end exclusive, a ``kind`` and a ``confidence``.
    Rule matches have confidence 1. Values learned from context have kind ``identifier`` and are
    flagged wherever they occur. Spans may overlap, and are sorted by their fields.

    Null or empty text has no spans. Rows with a null or duplicate ID each get the spans of their
    own text. Other columns are ignored, and empty input produces empty output.
    """
    doc_spans = _find_all_spans(docs, config, id_col, text_col)
    return doc_spans.select(F.col("key.id").alias(id_col), "spans")


def redact_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Replace the PII detected by ``find_personal_data`` with tags, keeping all rows and columns.

    A tag is the uppercased kind, e.g. ``[EMAIL]``. Overlapping spans merge into one tag. Texts with
    no spans, including nulls, are unchanged; those that cannot contain PII also skip the shuffle.
    """
    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "spans")
    doc_spans = _find_all_spans(docs, config, id_col, text_col).filter(
        size("spans") > 0
    )
    doc_spans = materialize(doc_spans.distinct().toDF(key_col, spans_col))
    text = text_of(text_col)
    redacted_text = replace_spans(
        text,
        F.col(spans_col),
        lambda span: concat(lit("["), upper(span["kind"]), lit("]")),
    )
    redacted_docs = (
        docs.filter(_may_contain_pii(text))
        .join(doc_spans, document_key(id_col, text_col) == F.col(key_col), "left")
        .withColumn(text_col, redacted_text)
        .drop(key_col, spans_col)
    )
    return docs.filter(~_may_contain_pii(text)).union(redacted_docs)
