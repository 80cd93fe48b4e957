"""Polynomial hashes of many stretches of a buffer at once, for use inside tasks."""

from collections.abc import Callable

import numpy as np

HASH_BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the finalizer of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


class PrefixHashes:
    """Hashes, modulo 2**64, of all prefixes of a buffer. Any stretch's hash follows from two."""

    def __init__(self, symbols: np.ndarray, base: int = HASH_BASE):
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        terms = _powers(base, len(symbols))
        terms *= symbols
        np.cumsum(terms, out=self._sums[1:])
        self._unshift = _powers(pow(base, -1, 2**64), len(symbols) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return hashes that can be compared between stretches of one length."""
        return (self._sums[ends] - self._sums[starts]) * self._unshift[starts]

    def of_prefixes(self, starts: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function from lengths to hashes, for probing the same starts many times."""
        before = self._sums[starts]
        unshift = self._unshift[starts]
        return lambda lengths: (self._sums[starts + lengths] - before) * unshift

    def of_tokens(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return well-mixed hashes that can be compared between stretches of any length."""
        return mix64(self.of(starts, ends) + ((ends - starts).astype(np.uint64) << 32))

    def of_windows(self, width: int) -> np.ndarray:
        """Return the hash of every stretch of `width` symbols."""
        return (self._sums[width:] - self._sums[:-width]) * self._unshift[:-width]
