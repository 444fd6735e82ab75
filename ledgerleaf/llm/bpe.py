"""Byte-level BPE encoding and decoding that matches the output of the tokenizers library.

Each task deduplicates the pre-tokens in a chunk of texts and applies merges using rank arrays (see
``merges``). No shuffle is needed, and only the vocabulary is sent to the tasks.
"""

import json
import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerleaf.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    derive_columns,
    flatten_bytes,
)
from ledgerleaf.llm.columns import named, text_of
from ledgerleaf.llm.merges import MergeTable
from ledgerleaf.llm.pre_tokens import PreTokenizer, byte_alphabet

_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class BpeTokenizer:
    """A byte-level BPE tokenizer built from the contents of a ``tokenizer.json`` file.

    Configurations that require unsupported features are rejected.
    """

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        decoder = spec["decoder"] and spec["decoder"]["type"]
        if (
            model["type"] != "BPE"
            or decoder not in (None, "ByteLevel")
            or any(map(model.get, _UNSUPPORTED_MODEL_OPTIONS))
            or any(
                token[option]
                for token in added_tokens
                for option in _UNSUPPORTED_TOKEN_OPTIONS
            )
        ):
            raise ValueError("Only plain byte-level BPE tokenizers are supported.")
        self._pre_tokenizer = PreTokenizer(spec)

        vocab = model["vocab"]
        alphabet = byte_alphabet()
        suffix = model["end_of_word_suffix"] or ""
        self._byte_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._last_byte_ids = np.array(
            [vocab[char + suffix] for char in alphabet], np.int32
        )
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        self._merges = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )

        self._added_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._added_ids, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._special_ids = [token["id"] for token in added_tokens if token["special"]]

        # Without a decoder, tokens decode to their raw vocabulary strings, joined by spaces.
        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            token_id: (
                token.translate(char_to_byte).encode("latin-1")
                if decoder
                else token.encode()
            )
            for token, token_id in vocab.items()
            if token not in self._added_ids
        } | {token_id: token.encode() for token, token_id in self._added_ids.items()}
        self._printed = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )
        self._separator = b"" if decoder else b" "

    @classmethod
    def from_file(cls, path: str | Path) -> "BpeTokenizer":
        """Load a local ``tokenizer.json`` file. Executors do not need access to the file."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token ids and per-text offsets."""
        words = []
        word_offsets = [0]
        added_positions = []
        added_ids = []
        for text in texts:
            for i, piece in enumerate(self._added.split(text)):
                if i % 2:
                    added_positions.append(len(words))
                    added_ids.append([self._added_ids[piece]])
                    words.append(piece)
                else:
                    words += self._pre_tokenizer.split(piece)
            word_offsets.append(len(words))

        dict_encoded = pa.array(words, pa.large_string()).dictionary_encode()
        data, offsets = flatten_bytes(dict_encoded.dictionary)
        symbols = self._byte_ids[data]
        last_positions = offsets[1:] - 1
        symbols[last_positions] = self._last_byte_ids[data[last_positions]]
        merged = self._merges.apply(symbols, offsets)

        indices = dict_encoded.indices.to_numpy().copy()
        indices[added_positions] = len(merged) + np.arange(len(added_ids))
        ids_by_word = pa.concat_arrays([merged, pa.array(added_ids, merged.type)]).take(
            indices
        )
        return (
            ids_by_word.values.to_numpy(),
            ids_by_word.offsets.to_numpy()[word_offsets],
        )

    def decode(
        self, ids: np.ndarray, offsets: np.ndarray, skip_special: bool = False
    ) -> list[str]:
        """Decode each segment of ``ids`` to a string, skipping out-of-vocabulary ids."""
        should_emit = self._printed.is_valid().to_numpy(zero_copy_only=False)
        should_emit[self._special_ids] = not skip_special
        mask = (
            (0 <= ids) & (ids < len(should_emit)) & should_emit.take(ids, mode="clip")
        )
        tokens = pa.ListArray.from_arrays(
            lengths_to_offsets(mask)[offsets], self._printed.take(ids[mask])
        )
        joined = pc.binary_join(tokens, self._separator)
        return [data.decode(errors="replace") for data in joined.to_pylist()]


def encode(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row's full text and return the ``keep`` columns, ``n_tokens`` and ``token_ids``.

    Ids are returned as an array or, if ``packed``, as binary little-endian uint32 values. Setting
    ``round_trip`` adds a ``decoded`` text column without a second pass through Python.

    Special tokens are not added, but any that appear in the text are mapped to their ids. Merge
    ties are resolved leftmost first. Null and empty texts produce no tokens. Duplicate rows get
    identical results, output columns replace ``keep`` columns of the same name, and empty input
    produces empty output.
    """

    def encode_chunk(texts: pa.Array) -> list:
        ids, offsets = tokenizer.encode(texts.to_pylist())
        decoded = [tokenizer.decode(ids, offsets)] if round_trip else []
        if packed:
            return [
                np.diff(offsets),
                to_binary_array(ids.astype("<u4"), offsets),
                *decoded,
            ]
        return [np.diff(offsets), pa.ListArray.from_arrays(offsets, ids), *decoded]

    derived_ddl = f"n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
    derived_ddl += ", decoded string" if round_trip else ""
    return derive_columns(docs, keep, text_of(text_col), encode_chunk, derived_ddl)


def decode(
    df: DataFrame,
    tokenizer: BpeTokenizer,
    ids_col: str = "token_ids",
    keep: Sequence[str] = ("doc_id",),
    skip_special: bool = False,
) -> DataFrame:
    """Decode array or packed token ids and return the ``keep`` columns and ``decoded`` text.

    Null and unknown ids are skipped, and a null list decodes to an empty string. Invalid UTF-8 is
    replaced with U+FFFD. A tokenizer that normalizes its input does not recover the original text.
    """

    def decode_chunk(id_lists: pa.Array) -> list[list[str]]:
        if pa.types.is_list(id_lists.type):
            ids = id_lists.flatten().fill_null(-1).to_numpy()
            offsets = lengths_to_offsets(
                pc.list_value_length(id_lists).fill_null(0).to_numpy()
            )
        else:
            data, byte_offsets = flatten_bytes(id_lists.fill_null(b""))
            if (byte_offsets % 4).any():
                raise ValueError("Packed ids must have four bytes each.")
            ids, offsets = data.view("<u4"), byte_offsets // 4
        return [tokenizer.decode(ids, offsets, skip_special)]

    return derive_columns(df, keep, named(ids_col), decode_chunk, "decoded string")
