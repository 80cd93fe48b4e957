"""Shingle sets and their parity sketches, for use inside tasks.

A parity sketch is built by XOR, so what two sets share cancels out, and each shingle that only one
has can change just one place. The Hamming distance of two sketches is therefore at most the size
of the sets' symmetric difference, whether the places are single bits or blocks of 64.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from townscope.llm.batches import (
    expand_lengths,
    flatten_bytes,
    lengths_to_offsets,
    run_offsets,
    token_bounds,
)
from townscope.llm.hashing import PrefixHashes, mix64

# The least set size of each size band. Each band is about a third wider than the one before.
_BAND_STARTS = np.unique(np.ceil(1.35 ** np.arange(75)).astype(np.int64))
# Polynomial hashes modulo 2**64 have known collisions among longer words.
_LONG_WORD = 64


@dataclass(frozen=True)
class ShingleSets:
    """For each of some texts, the sorted distinct 64-bit hashes of its word shingles."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Shingle texts. A text of fewer than `width` words has them all as its one shingle."""
        data, offsets = flatten_bytes(pc.ascii_lower(texts))
        starts, ends = token_bounds(
            (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
        )
        words = PrefixHashes(data).of_tokens(starts, ends)
        for at in np.flatnonzero(ends - starts > _LONG_WORD):
            words[at] = xxhash.xxh3_64_intdigest(data[starts[at] : ends[at]])

        word_offsets = np.searchsorted(starts, offsets)
        word_counts = np.diff(word_offsets)
        counts = np.maximum(word_counts - width + 1, word_counts > 0)
        owners, numbers = expand_lengths(counts)
        first = word_offsets[owners] + numbers
        lengths = np.minimum(word_counts, width)[owners]
        hashes = PrefixHashes(words).of_tokens(first, first + lengths)
        for start, end in pairwise(lengths_to_offsets(counts).tolist()):
            hashes[start:end].sort()
        distinct = run_offsets(owners, hashes)[:-1]
        return cls(
            hashes[distinct], np.searchsorted(distinct, lengths_to_offsets(counts))
        )

    def __getitem__(self, index: int) -> np.ndarray:
        return self.hashes[self.offsets[index] : self.offsets[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The number of distinct shingles of each text."""
        return np.diff(self.offsets)

    def digests(self) -> Iterator[np.ndarray]:
        """Yield the two halves of a 128-bit hash of each set."""
        for values in (self.hashes, mix64(self.hashes)):
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
            yield np.diff(sums[self.offsets]).view(np.int64)

    def block_sketches(self, chosen: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Return, end to end, sketches of `blocks[i]` 64-bit blocks for the sets `chosen[i]`."""
        sketches, numbers = expand_lengths(self.sizes[chosen])
        hashes = self.hashes[self.offsets[chosen][sketches] + numbers]
        offsets = lengths_to_offsets(blocks)
        places = ((hashes >> 32).view(np.int64) * blocks[sketches]) >> 32
        parity = np.zeros(offsets[-1], np.uint64)
        np.bitwise_xor.at(parity, offsets[sketches] + places, hashes)
        return parity

    def bit_sketches(self, words: int) -> np.ndarray:
        """Return a row of 64 * `words` bits for each set, of which each shingle flips one."""
        owners, _ = expand_lengths(self.sizes)
        places = ((self.hashes >> 32).view(np.int64) * words) >> 32
        parity = np.zeros(len(self.sizes) * words, np.uint64)
        np.bitwise_xor.at(
            parity, owners * words + places, np.uint64(1) << (self.hashes & 63)
        )
        return parity.reshape(-1, words)


@dataclass(frozen=True)
class Signatures:
    """The join keys of some sets: one sketch for each size band in which a set may have a partner.

    Two linked sets have a key in common even if each leaves out the `spare` keys that come last in
    any fixed order. Sketch `i` belongs to set `owners[i]`.
    """

    owners: np.ndarray
    bands: np.ndarray
    spare: np.ndarray
    keys: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, sets: ShingleSets, threshold: Fraction) -> "Signatures":
        """A pair meets in the band of its smaller set, with more blocks than it can differ in."""
        share, whole = threshold.as_integer_ratio()
        sizes = sets.sizes
        highest = np.searchsorted(_BAND_STARTS, sizes, "right") - 1
        lowest = np.searchsorted(_BAND_STARTS, -(-sizes * share // whole), "right") - 1
        owners, numbers = expand_lengths((highest - lowest + 1) * (sizes > 0))
        bands = lowest[owners] + numbers

        band_limit = (_BAND_STARTS[bands + 1] - 1) * (whole - share) // share
        own_limit = np.minimum(band_limit, sizes[owners] * (whole - share) // share)
        blocks = band_limit + 4 + band_limit // 6
        sketches, places = expand_lengths(blocks)
        labels = mix64(((bands[sketches] << 32) + places).view(np.uint64))
        keys = (sets.block_sketches(owners, blocks) ^ labels).view(np.int64)
        return cls(
            owners, bands, blocks - own_limit - 1, keys, lengths_to_offsets(blocks)
        )


class SimilarityVerifier:
    """Decides which of a tile's sets are linked: by Hamming distance first, and then exactly."""

    def __init__(self, sets: ShingleSets, threshold: Fraction):
        self._sets, self._sizes = sets, sets.sizes
        self._share, self._whole = threshold.as_integer_ratio()
        self._sketches = sets.bit_sketches(int(self._sizes.mean()) // 32 + 1)

    def partners(self, member: int, others: np.ndarray) -> Iterator[tuple[int, float]]:
        """Yield those of `others` that reach the threshold with `member`, and their similarity."""
        share, whole = self._share, self._whole
        differing = self._sketches[others] ^ self._sketches[member]
        distances = np.bitwise_count(differing).sum(axis=1, dtype=np.int64)
        totals = self._sizes[others] + self._sizes[member]
        own = self._sets[member]
        for other in others[
            distances * (whole + share) <= totals * (whole - share)
        ].tolist():
            theirs = self._sets[other]
            common = np.count_nonzero(
                own.take(own.searchsorted(theirs), mode="clip") == theirs
            )
            union = len(own) + len(theirs) - common
            if common and common * whole >= union * share:
                yield other, common / union
