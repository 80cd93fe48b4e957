"""Byte-level BPE encoding and decoding as a tree reduction.

Encodings form a monoid: `join` combines the encodings of two byte strings into the encoding of
their concatenation. A string is encoded by recursively encoding and joining its halves, so repeated
substrings are encoded once and a very long word costs about O(n log n). Decoding concatenates
tokens bottom-up in a tree.

`join` relies on this property: a token sequence is the encoding of its bytes if every adjacent
pair, re-encoded in isolation, yields the same two tokens. This holds because the first merge across
a boundary would be the best one available within those two tokens' bytes, so it would also be
applied to the pair in isolation.
"""

import base64
import heapq
import os
import struct
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from townscope.llm.batches import (
    add_columns,
    expand_lengths,
    flatten_bytes,
    make_list_array,
    lengths_to_offsets,
)

# Pre-tokenization pattern for byte-level vocabularies. Each matched word is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Tokens = tuple[bytes, ...]

_CACHE_MAX_ENTRIES = 500_000
_CACHE_MAX_KEY_LENGTH = 48
_DECODE_FAN_IN = 64


def load_ranks(
    filename: str = "byte_bpe_50k.tiktoken", directory: str | None = None
) -> dict[bytes, int]:
    """Load a file with one base64 token and its rank per line, by default from TOKENIZER_DIR."""
    lines = (
        Path(directory or os.environ["TOKENIZER_DIR"], filename)
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


class _BoundedCache(dict):
    """Memoization cache that stores results for short keys only and is cleared when full."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        value = self._compute(key)
        if len(key) <= _CACHE_MAX_KEY_LENGTH:
            if len(self) >= _CACHE_MAX_ENTRIES:
                self.clear()
            self[key] = value
        return value


class TreeEncoder:
    """BPE encoder that merges the adjacent pair forming the lowest-ranked token first."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("the vocabulary must hold every single byte")
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        self._merged = _BoundedCache(self.merge)
        self._reduced = _BoundedCache(self.reduce)
        self._words = _BoundedCache(self._encode_word)

    def merge(self, data: bytes) -> Tokens:
        """Encode a boundary window directly by applying BPE merges one at a time."""
        size, get_rank = len(data), self._ranks.get
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = [(get_rank(data[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1)]
        heap = [pair for pair in heap if pair[0] is not None]
        heapq.heapify(heap)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(data[prev_starts[start] : end])) is not None:
                heapq.heappush(heap, (rank, prev_starts[start], start, end))
            if end < size and (rank := get_rank(data[start : ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, end, ends[end]))
        return tuple([data[start:end] for start, end in enumerate(ends) if end])

    def _stable(self, left: bytes, right: bytes) -> bool:
        return self._merged[left + right] == (left, right)

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Join two encodings by re-encoding a boundary window, doubled until both ends are stable."""
        if not left or not right or self._stable(left[-1], right[0]):
            return left + right
        n_left = n_right = 1
        while True:
            window = self._merged[b"".join(left[-n_left:] + right[:n_right])]
            left_stable = n_left >= len(left) or self._stable(
                left[-n_left - 1], window[0]
            )
            right_stable = n_right >= len(right) or self._stable(
                window[-1], right[n_right]
            )
            if left_stable and right_stable:
                return left[:-n_left] + window + right[n_right:]
            n_left *= 1 if left_stable else 2
            n_right *= 1 if right_stable else 2

    def reduce(self, data: bytes) -> Tokens:
        """Encode bytes by recursively encoding each half and joining the results."""
        if len(data) <= 1:
            return (data,) if data else ()
        middle = len(data) // 2
        return self.join(self._reduced[data[:middle]], self._reduced[data[middle:]])

    def _encode_word(self, word: str) -> bytes:
        data = word.encode()
        tokens = (data,) if data in self._ranks else self.reduce(data)
        return struct.pack(f"<{len(tokens)}I", *map(self._ranks.__getitem__, tokens))

    def encode(self, text: str) -> bytes:
        """Return a text's token IDs as little-endian 32-bit integers. No token spans two words."""
        return b"".join(
            map(self._words.__getitem__, self._pattern.findall(text, concurrent=False))
        )


def _flatten_ids(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened token IDs and row offsets of a list or packed binary column."""
    if pa.types.is_nested(column.type):
        return column.flatten(), lengths_to_offsets(
            column.value_lengths().fill_null(0).to_numpy()
        )
    data, offsets = flatten_bytes(column)
    if (offsets % 4).any():
        raise ValueError("packed ids must be whole 32-bit integers")
    return pa.array(data.view("<i4")), offsets // 4


class TreeDecoder:
    """BPE decoder that looks up each ID's token and concatenates adjacent tokens level by level."""

    def __init__(self, ranks: Mapping[bytes, int]):
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 2)], pa.binary()
        )

    def decode(self, column: pa.Array) -> pa.Array:
        """Decode each list of token IDs to bytes, or to null if any ID is null or unknown."""
        ids, offsets = _flatten_ids(column)
        unknown_id = len(self._tokens) - 1
        ids = ids.fill_null(unknown_id).to_numpy()
        nodes = self._tokens.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        while (np.diff(offsets) != 1).any():
            parent_counts = np.maximum(-(-np.diff(offsets) // _DECODE_FAN_IN), 1)
            row_indices, parent_indices = expand_lengths(parent_counts)
            child_offsets = np.append(
                offsets[row_indices] + parent_indices * _DECODE_FAN_IN, offsets[-1]
            )
            nodes = pc.binary_join(make_list_array(child_offsets, nodes), b"")
            offsets = lengths_to_offsets(parent_counts)
        return nodes


def encode_texts(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    packed: bool = False,
    verify: bool = False,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Tokenize each text in full and add `token_ids` and `n_tokens` columns, without a shuffle.

    `token_ids` is an array or, if `packed`, a binary value of little-endian 32-bit integers, the
    format used by training shards. No special tokens are added, and a null text yields no IDs.
    `verify` decodes the IDs and adds `round_trip`, which is true if the result matches the text.
    Duplicate rows get identical IDs, empty input gives empty output, and existing columns with
    these names are overwritten.
    """
    encoder = TreeEncoder(ranks, pattern)
    decoder = TreeDecoder(ranks)

    def encode_batch(texts: pa.Array) -> list:
        texts = texts.fill_null("")
        encoded = pa.array(
            [encoder.encode(text) for text in texts.to_pylist()], pa.binary()
        )
        ids, offsets = _flatten_ids(encoded)
        columns = [
            encoded if packed else make_list_array(offsets, ids),
            np.diff(offsets),
        ]
        if verify:
            columns.append(pc.equal(decoder.decode(encoded), texts.cast(pa.binary())))
        return columns

    added_schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    return add_columns(
        docs, "text", added_schema + ", round_trip boolean" * verify, encode_batch, keep
    )


def decode_tokens(
    df: DataFrame, ranks: Mapping[bytes, int], keep: Sequence[str] | None = None
) -> DataFrame:
    """Decode each row's `token_ids`, packed or not, into a binary `decoded` column.

    A null list decodes to empty bytes. A list with a null or unknown ID decodes to null. Rows are
    decoded independently, including duplicates, and an existing `decoded` column is overwritten.
    """
    decoder = TreeDecoder(ranks)
    return add_columns(
        df, "token_ids", "decoded binary", lambda ids: [decoder.decode(ids)], keep
    )
