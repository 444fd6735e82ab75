"""Normalize and pre-tokenize text according to a ``tokenizer.json`` file."""

import json
import re
import unicodedata
from collections.abc import Callable, Mapping
from functools import partial
from itertools import count, groupby
from typing import Any

import regex
import tokenizers

# The ByteLevel pre-tokenizer's built-in split pattern, applied when use_regex is enabled.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_EMOJI = r"\U0001f300-\U0001faff"


def byte_alphabet() -> list[str]:
    """Return the character that represents each byte in a byte-level vocabulary.

    Visible Latin-1 characters map to themselves; other bytes map to code points from U+0100 up.
    """
    fallback_codes = count(256)
    is_visible = (chr(byte).isprintable() and chr(byte) != " " for byte in range(256))
    return [
        chr(byte if visible else next(fallback_codes))
        for byte, visible in enumerate(is_visible)
    ]


def _unicode_version_sensitive_pattern() -> re.Pattern:
    """Build a regex for characters whose class, case or composition may vary by Unicode version."""

    def is_stable(code_point: int) -> bool:
        category = unicodedata.ucd_3_2_0.category(chr(code_point))
        return category == unicodedata.category(chr(code_point)) and category not in (
            "Cn",
            "Cs",
        )

    runs = (list(run) for stable, run in groupby(range(0x10000), is_stable) if stable)
    stable_ranges = "".join(rf"\u{run[0]:04x}-\u{run[-1]:04x}" for run in runs)
    return re.compile(f"[^{stable_ranges}{_EMOJI}]")


def _flatten_steps(
    spec: Mapping[str, Any] | None, steps_key: str
) -> list[Mapping[str, Any]]:
    if spec is None:
        return []
    if spec["type"] != "Sequence":
        return [spec]
    return [
        step for child in spec[steps_key] for step in _flatten_steps(child, steps_key)
    ]


def _normalizer(step: Mapping[str, Any]) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # The tokenizers library lowercases per character, so the final-sigma rule never applies.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            # Equivalent replacement that avoids matching every lone space.
            whitespace_pattern = regex.compile(r"\s(?:\s+|(?<! ))")
            return lambda text: whitespace_pattern.sub(" ", text, concurrent=False)
    raise ValueError(f"The normalizer {step} is not supported.")


def _get_split_pattern(spec: Mapping[str, Any] | None) -> str:
    match _flatten_steps(spec, "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "behavior": "Removed",
                "invert": True,
                "pattern": {"Regex": pattern},
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"The pre-tokenizer {spec} is not supported.")


class PreTokenizer:
    """The normalization and pre-tokenization steps that run before BPE merges.

    Python's string functions are faster here than the tokenizers library, which also tracks
    offsets. The two use different Unicode versions, though, so text with recently added characters
    falls back to the library, since models are trained on its token IDs.
    """

    def __init__(self, spec: Mapping[str, Any]) -> None:
        self._normalizers = list(
            map(_normalizer, _flatten_steps(spec["normalizer"], "normalizers"))
        )
        self._pattern = regex.compile(_get_split_pattern(spec["pre_tokenizer"]))
        self._unsettled = _unicode_version_sensitive_pattern()
        steps = {name: spec[name] for name in ("normalizer", "pre_tokenizer")}
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self._library = tokenizers.Tokenizer.from_str(
            json.dumps(steps | {"model": empty_model})
        )
        self._byte_of = {
            ord(character): byte for byte, character in enumerate(byte_alphabet())
        }

    def split(self, text: str) -> list[str]:
        """Normalize text and split it into pre-tokens."""
        if not text.isascii() and self._unsettled.search(text):
            return self._split_by_library(text)
        for normalize in self._normalizers:
            text = normalize(text)
        return self._pattern.findall(text, concurrent=False)

    def _split_by_library(self, text: str) -> list[str]:
        if self._library.normalizer is not None:
            text = self._library.normalizer.normalize_str(text)
        pieces = self._library.pre_tokenizer.pre_tokenize_str(text)
        return [
            piece.translate(self._byte_of).encode("latin-1").decode()
            for piece, _ in pieces
        ]
