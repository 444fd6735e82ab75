"""Secret detection using regex rules and guess-entropy scoring of values in credential contexts.

Rules match known key formats. In addition, any value following a keyword such as "password" is
scored by ``guesses``, using word ranks learned from the corpus. High-entropy values are classified
as credentials. Low-entropy values are weak credentials if they follow common password patterns, and
are ignored if they are plain words or masked.
"""

import string
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache, partial

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerleaf.llm.batches import derive_columns, map_chunks, split_words
from ledgerleaf.llm.columns import text_of
from ledgerleaf.llm.guesses import MAX_WORD_CHARS, MIN_WORD_CHARS, Segment, guess_cost
from ledgerleaf.workspace import materialize_with_metrics

STRONG_ENTROPY_BITS = 30.0

# Pattern and minimum length for each kind. The matching capture group is always the secret. The
# patterns also run in Arrow in linear time, which prefilters the texts Python has to scan.
_RULES = {
    "assign": (
        r"(?i)(?:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]{14,})", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
RULE_KINDS = tuple(_RULES)
KINDS = (*RULE_KINDS, "credential", "weak_credential")

_CREDENTIAL_NAME_PATTERN = r"pass(?:word|wd|phrase|code)|pwd|secret|token|(?:api|access|auth|private|secret)[_-]?key"
_CREDENTIAL_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"',;.)]))"""
_CREDENTIAL_CONTEXT_PATTERN = (
    rf"(?i)(?:(?:{_CREDENTIAL_NAME_PATTERN})[\"']?[ \t]*(?:=>|:=|[:=])[ \t]*"
    rf"|--(?:{_CREDENTIAL_NAME_PATTERN}) +"
    r"|pass(?:word|phrase|code) (?:is|was):? +"
    rf"|bearer +){_CREDENTIAL_VALUE_PATTERN}"
    r"|://[^\s:/@]+:([^\s/@]+)@"
)
_MIN_VALUE_CHARS = 6
# False positives: variables, placeholders, masks, and unquoted code (calls, subscripts, attributes).
_PLACEHOLDER_PATTERN = regex.compile(
    r"\$[{(]|\$[A-Z_]+$|\{.*\}$|<.*>$|\[.*\]$|%.*[%s]$|[*xX#•]+$"
)
_CODE_PATTERN = regex.compile(r"[A-Za-z_.]++[(\[]|[A-Za-z]++(?:[._]++[A-Za-z]++)++$")
_PROSE_WORD_PATTERN = regex.compile(r"(?:\p{Lu}?[\p{Ll}-]+|\p{Lu}+)[!?:]*$")

_GuessCostFn = Callable[[str], tuple[float, list[Segment]]]


def _count_words(chunk: pa.RecordBatch) -> Iterator[list[pa.Array]]:
    # Strip credentials so that a widely duplicated password does not enter the vocabulary.
    texts = pc.replace_substring_regex(chunk["text"], _CREDENTIAL_CONTEXT_PATTERN, " ")
    word_counts = pc.value_counts(split_words(texts, string.ascii_letters)[0])
    lengths = pc.utf8_length(word_counts.field("values")).to_numpy()
    yield word_counts.filter(
        (MIN_WORD_CHARS <= lengths) & (lengths <= MAX_WORD_CHARS)
    ).flatten()


def rank_words(
    docs: DataFrame, text_col: str = "text", min_count: int = 3, min_share: float = 2e-6
) -> dict[str, int]:
    """Rank words by corpus frequency, starting at 1, to model an attacker's dictionary.

    A word must occur at least ``min_count`` times and account for at least ``min_share`` of the
    occurrences of all such words, which caps the vocabulary at ``1 / min_share`` entries. Rarer
    words are scored by their substrings or by brute-force cost. Ties are broken alphabetically.
    """
    texts = docs.select(text_of(text_col).alias("text"))
    partial_counts = map_chunks(texts, _count_words, "word string, n bigint")
    counts = partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
    counts, metrics = materialize_with_metrics(
        counts.filter(col("n") >= min_count), n=F.sum("n")
    )
    frequent_words = counts.filter(
        col("n") >= min_share * (metrics["n"] or 0)
    ).toArrow()
    sorted_words = frequent_words.sort_by([("n", "descending"), ("word", "ascending")])[
        "word"
    ]
    return {word: rank for rank, word in enumerate(sorted_words.to_pylist(), 1)}


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, "regex.Match"]]:
    """Yield ``(row index, match)`` for the leftmost non-overlapping matches in each text."""
    compiled = regex.compile(pattern, regex.ASCII)
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        for match in compiled.finditer(texts[row].as_py()):
            yield row, match


def _is_literal(match: "regex.Match") -> bool:
    """Return whether the matched value is a literal rather than a placeholder, code or prose."""
    value = match[match.lastindex]
    prefix = match.string[match.start() : match.start(match.lastindex)]
    if len(value) < _MIN_VALUE_CHARS or _PLACEHOLDER_PATTERN.match(value):
        return False
    if prefix.endswith(('"', "'")) or prefix.startswith("://"):
        return True
    may_be_prose = "=" not in prefix and not prefix.startswith("--")
    return not _CODE_PATTERN.match(value) and not (
        may_be_prose and _PROSE_WORD_PATTERN.match(value)
    )


def _classify_credential(
    value: str, cost_fn: _GuessCostFn, strong_bits: float
) -> str | None:
    bits, segments = cost_fn(value)
    if bits >= strong_bits:
        return "credential"
    non_word_parts = (
        value[seg.start : seg.end] for seg in segments if seg.pattern != "word"
    )
    is_plain_words = not any(part.strip(" _-") for part in non_word_parts)
    return (
        None
        if is_plain_words and not regex.search(r"[0-9@$]", value)
        else "weak_credential"
    )


def find_secrets(
    docs: DataFrame,
    word_ranks: Mapping[str, int],
    strong_bits: float = STRONG_ENTROPY_BITS,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Scan each row's full text and return the ``keep`` columns plus the ``spans`` of any secrets.

    Each span has a ``kind`` from ``KINDS``, ``start`` and ``end`` offsets in code points (end
    exclusive) and, in a credential context, the guess cost in ``bits``. An ``assign`` span includes
    the variable name; ``value_start`` is the offset of the secret itself. Values scoring at least
    ``strong_bits`` are reported as ``credential``, unless already reported in an ``assign`` span.
    Spans are sorted by start offset, then by ``KINDS`` order.

    Null or empty text has no spans. Duplicate rows get identical results, ``spans`` overwrites a
    ``keep`` column of the same name, and empty input gives empty output. Does not shuffle.
    """

    def scan_batch(texts: pa.Array) -> list[list]:
        cost_fn = cache(partial(guess_cost, ranks=word_ranks))
        spans_by_row = [[] for _ in range(len(texts))]
        seen_assignments = set()
        for kind, (pattern, min_chars) in _RULES.items():
            for row, match in _iter_matches(texts, pattern):
                if len(match[1]) < min_chars:
                    continue
                bits = None
                if kind == "assign":
                    bits = cost_fn(match[1])[0]
                    seen_assignments.add((row, *match.span(1)))
                spans_by_row[row].append((kind, *match.span(), match.start(1), bits))
        for row, match in _iter_matches(texts, _CREDENTIAL_CONTEXT_PATTERN):
            value, (start, end) = match[match.lastindex], match.span(match.lastindex)
            if (row, start, end) not in seen_assignments and _is_literal(match):
                if kind := _classify_credential(value, cost_fn, strong_bits):
                    spans_by_row[row].append(
                        (kind, start, end, start, cost_fn(value)[0])
                    )
        return [
            [
                sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))
                for spans in spans_by_row
            ]
        ]

    span_schema = (
        "struct<kind: string, start: int, `end`: int, value_start: int, bits: double>"
    )
    return derive_columns(
        docs, keep, text_of(text_col), scan_batch, f"spans array<{span_schema}>"
    )
