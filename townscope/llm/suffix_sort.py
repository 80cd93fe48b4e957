"""Sort suffixes by mergesort, comparing them through prefix hashes. For use inside tasks.

Binary search on hashes finds the common extension of two suffixes, and the byte after it decides
their order, so a comparison costs a logarithm of the depth. All comparisons of a merge step run
side by side.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from townscope.llm.batches import expand_lengths, run_offsets
from townscope.llm.hashing import HASH_BASE, PrefixHashes

# Suffixes are first split by this many leading bytes, which keeps the runs to merge short.
_RADIX_BYTES = 2


class SuffixSorter:
    """Orders suffixes of `data` by their first `depth` bytes, which each of them must have."""

    def __init__(self, data: np.ndarray, depth: int, base: int = HASH_BASE):
        self._data, self._depth = data, depth
        self._hashes = PrefixHashes(data, base)

    def common_extensions(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return for how many bytes, up to the depth, the hashes of two suffixes agree."""
        ours = self._hashes.of_prefixes(left)
        theirs = self._hashes.of_prefixes(right)
        lengths = np.zeros(len(left), np.int64)
        for bit in reversed(range(self._depth.bit_length())):
            trial = np.minimum(lengths + (1 << bit), self._depth)
            np.maximum(lengths, trial * (ours(trial) == theirs(trial)), out=lengths)
        return lengths

    def _not_after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        deciding = np.minimum(self.common_extensions(left, right), self._depth - 1)
        return self._data[left + deciding] <= self._data[right + deciding]

    def _mergesort(self, starts: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        order = np.arange(len(starts))
        width = 1
        while len(movers := np.flatnonzero(ranks & width)):
            # Each suffix of a right-hand run finds its place in the run on its left.
            current = starts[order]
            run_ends = movers - (ranks[movers] & (width - 1))
            low, high = run_ends - width, run_ends.copy()
            while len(active := np.flatnonzero(low < high)):
                middle = (low[active] + high[active]) // 2
                beyond = self._not_after(current[middle], current[movers[active]])
                low[active[beyond]], high[active[~beyond]] = (
                    middle[beyond] + 1,
                    middle[~beyond],
                )
            # Places never fall within a run; enforcing that keeps a collision from losing a suffix.
            targets = np.maximum.accumulate(low) + movers - run_ends
            merged = np.empty_like(order)
            free = np.ones(len(order), bool)
            merged[targets], free[targets] = order[movers], False
            merged[free] = order[(ranks & width) == 0]
            order, width = merged, width * 2
        return order

    def sort(
        self, starts: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort each bucket of suffixes. Return their order and the offsets of the runs of equals.

        Neighbours are then compared on their bytes. If a hash collision has misplaced one, the
        bytes decide the order instead, so the result never rests on a hash.
        """
        buckets, ranks = expand_lengths(np.diff(offsets))
        strings = sliding_window_view(self._data, self._depth)[starts].view(
            f"S{self._depth}"
        )[:, 0]
        leads = buckets
        for place in range(min(_RADIX_BYTES, self._depth)):
            leads = leads * 256 + self._data[starts + place]
        order = np.argsort(leads, kind="stable")
        order = order[
            self._mergesort(
                starts[order], expand_lengths(np.diff(run_offsets(leads[order])))[1]
            )
        ]
        ordered = strings[order]
        if ((ordered[1:] < ordered[:-1]) & (ranks[1:] > 0)).any():
            order = np.lexsort((strings, buckets))
            ordered = strings[order]
        edges = np.ones(len(order) + 1, bool)
        edges[1:-1] = (ordered[1:] != ordered[:-1]) | (ranks[1:] == 0)
        return order, np.flatnonzero(edges)
