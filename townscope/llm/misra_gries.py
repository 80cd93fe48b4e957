"""Misra-Gries frequent-items summary, with the merge algorithm of Agarwal et al. (2012)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from townscope.llm.batches import run_offsets


@dataclass(frozen=True)
class MisraGriesSummary:
    """Counters for 32-bit keys. Each counter underestimates the true count by at most `error`.

    A key without a counter has an estimated count of 0. Exact counts are a summary with error 0.
    """

    keys: np.ndarray
    counts: np.ndarray
    error: int = 0

    @classmethod
    def merge(
        cls, summaries: list[MisraGriesSummary], capacity: int
    ) -> MisraGriesSummary:
        """Sum the summaries, then decrement all counters equally until at most `capacity` remain.

        Each unit of error decrements more than `capacity` counters, so regardless of merge order,
        the error never exceeds the total count divided by (`capacity` + 1).
        """
        keys = np.concatenate([summary.keys for summary in summaries], dtype=np.uint64)
        counts = np.concatenate(
            [summary.counts for summary in summaries], dtype=np.int64
        )
        # Packing each key and its position into one integer and sorting is much faster than argsort.
        packed = np.sort(keys << 32 | np.arange(len(keys), dtype=np.uint64))
        keys = packed >> 32
        positions = packed.astype(np.uint32)
        run_starts = run_offsets(keys)[:-1]
        totals = np.add.reduceat(counts[positions], run_starts)
        decrement = int(np.sort(totals)[-capacity - 1]) if len(totals) > capacity else 0
        retained_indices = np.flatnonzero(totals > decrement)
        error = decrement + sum(summary.error for summary in summaries)
        return cls(
            keys[run_starts[retained_indices]],
            totals[retained_indices] - decrement,
            error,
        )

    def reaching(self, threshold: int) -> np.ndarray:
        """Return the keys whose true count may be at least `threshold`, which must exceed `error`."""
        if self.error >= threshold:
            raise ValueError("the summary is too small to rule out any key")
        return self.keys[self.counts + self.error >= threshold]
