"""Password strength estimation based on Wheeler's "zxcvbn" (USENIX Security 2016).

The attacker is assumed to try combinations of words, dates, repeats and keyboard walks, and to
brute-force the rest. A value is scored by its minimum-cost segmentation, found in one dynamic
programming pass. Costs are measured in bits: log2 of the number of guesses.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import chain, pairwise
from math import inf, log2
from typing import NamedTuple

MIN_WORD_CHARS, MAX_WORD_CHARS = 3, 24

# Common passwords that do not rank highly in ordinary text, most common first.
COMMON_PASSWORDS = (
    "password admin iloveyou welcome monkey dragon letmein login master sunshine princess football "
    "baseball shadow superman root changeme hunter trustno guest"
).split()

# US keyboard rows, unshifted and shifted.
_KEYBOARD = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
_SHIFTED_KEYBOARD = ("~!@#$%^&*()_+", " QWERTYUIOP{}|", ' ASDFGHJKL:"', " ZXCVBNM<>?")
_KEY_POSITIONS = {
    key: (row, column)
    for layer in (_KEYBOARD, _SHIFTED_KEYBOARD)
    for row, keys in enumerate(layer)
    for column, key in enumerate(keys)
    if key != " "
}
_SHIFTED_KEYS = frozenset("".join(_SHIFTED_KEYBOARD))
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

_LEET_SUBSTITUTIONS = str.maketrans("@4310$57", "aaeiosst")
_COMMON_PASSWORD_RANKS = {word: rank for rank, word in enumerate(COMMON_PASSWORDS, 1)}

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"
# Date formats, each paired with the size of its search space.
_DATE_PATTERNS = [(re.compile(f"(?=({_YEAR}))"), 120)] + [
    (re.compile(rf"(?=({first}([./_-]?){second}\2{third}))"), 120 * 366)
    for year in (_YEAR, "[0-9]{2}")
    for first, second, third in (
        (_DAY, _MONTH, year),
        (_MONTH, _DAY, year),
        (year, _MONTH, _DAY),
    )
]
_REPEAT_PATTERNS = (
    re.compile(r"(.{1,32}?)\1+", re.DOTALL),
    re.compile(r"(.{2,32})\1+", re.DOTALL),
)

# Per-segment cost of guessing the pattern type.
SEGMENT_BITS = 2.0


class Segment(NamedTuple):
    """A span of a value, the ``pattern`` it matches, and its guessing cost in bits."""

    start: int
    end: int
    pattern: str
    bits: float


def brute_force_bits(character: str) -> float:
    """Return a character's brute-force cost based on its class: digit, lowercase or other."""
    if character in string.digits:
        return log2(10)
    return log2(36 if character in string.ascii_lowercase else 95)


def _words(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    lowered = "".join(character.lower()[0] for character in value)
    for match in re.finditer(r"[^\W\d_]+", lowered.translate(_LEET_SUBSTITUTIONS)):
        for start in range(*match.span()):
            for end in range(
                start + MIN_WORD_CHARS, min(start + MAX_WORD_CHARS, match.end()) + 1
            ):
                word = match.string[start:end]
                if rank := _COMMON_PASSWORD_RANKS.get(word) or ranks.get(word):
                    raw = value[start:end]
                    variant_bits = (
                        1 if raw == word.upper() else sum(map(str.__ne__, word, raw))
                    )
                    pattern = "common" if word in _COMMON_PASSWORD_RANKS else "word"
                    yield Segment(start, end, pattern, log2(rank) + variant_bits)


def _find_dates(value: str) -> Iterator[Segment]:
    for regex, n_guesses in _DATE_PATTERNS:
        for match in regex.finditer(value):
            separator_bits = 0 if match[1].isdigit() else 2
            yield Segment(*match.span(1), "date", log2(n_guesses) + separator_bits)


def _find_repeats(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    for match in chain.from_iterable(
        regex.finditer(value) for regex in _REPEAT_PATTERNS
    ):
        unit = match[1][: (match[1] * 2).index(match[1], 1)]
        unit_bits = guess_cost(unit, ranks)[0] - SEGMENT_BITS
        yield Segment(
            *match.span(), "repeat", unit_bits + log2(len(match[0]) / len(unit))
        )


def _key_step(first: str, second: str) -> tuple[int, int] | None:
    if first not in _KEY_POSITIONS or second not in _KEY_POSITIONS:
        return None
    (row, column), (next_row, next_column) = (
        _KEY_POSITIONS[first],
        _KEY_POSITIONS[second],
    )
    step = (next_row - row, next_column - column)
    return step if step in _ADJACENT_KEY_OFFSETS else None


def _alphabet_step(first: str, second: str) -> int | None:
    step = ord(second) - ord(first)
    return step if abs(step) == 1 and first.isalnum() and second.isalnum() else None


def _find_sequences(value: str) -> Iterator[Segment]:
    """Yield keyboard walks and character sequences, scored by start, length, turns and shift use."""
    matchers = (("walk", _key_step, 47, 6), ("sequence", _alphabet_step, 36, 2))
    for pattern, step_fn, n_start_keys, n_directions in matchers:
        steps = [step_fn(*pair) for pair in pairwise(value)]
        for start in range(len(steps)):
            bits = log2(n_start_keys * n_directions) + (value[start] in _SHIFTED_KEYS)
            for i in range(start + 1, min(start + MAX_WORD_CHARS, len(steps))):
                if steps[i - 1] is None or steps[i] is None:
                    break
                bits += (steps[i] != steps[i - 1]) * (1 + log2(n_directions))
                bits += (value[i] in _SHIFTED_KEYS) != (value[i + 1] in _SHIFTED_KEYS)
                yield Segment(start, i + 2, pattern, bits + log2(i + 2 - start))


def find_pattern_matches(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    """Find all pattern matches in ``value``. ``ranks`` maps words to their 1-based rank."""
    return chain(
        _words(value, ranks),
        _find_dates(value),
        _find_repeats(value, ranks),
        _find_sequences(value),
    )


def guess_cost(value: str, ranks: Mapping[str, int]) -> tuple[float, list[Segment]]:
    """Return the cost in bits and the segments of the cheapest segmentation, in linear time."""
    matches_by_end = defaultdict(list)
    for segment in find_pattern_matches(value, ranks):
        matches_by_end[segment.end].append(segment)

    # For each prefix, track the minimum cost and the last segment of an optimal segmentation.
    costs, backpointers = [0.0], [None]
    fallback = Segment(0, 0, "brute_force", inf)
    for i, character in enumerate(value):
        should_extend = costs[fallback.start] + fallback.bits <= costs[i]
        start, bits = (fallback.start, fallback.bits) if should_extend else (i, 0.0)
        fallback = Segment(
            start, i + 1, "brute_force", bits + brute_force_bits(character)
        )
        best = min(
            [*matches_by_end[i + 1], fallback],
            key=lambda seg: costs[seg.start] + seg.bits,
        )
        costs.append(costs[best.start] + best.bits + SEGMENT_BITS)
        backpointers.append(best)

    segments, end = [], len(value)
    while end:
        segments.append(backpointers[end])
        end = backpointers[end].start
    return costs[-1], segments[::-1]
