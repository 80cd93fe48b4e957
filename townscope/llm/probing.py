"""Adaptive probing: choose how many index partitions to scan to reach a target recall cheaply.

A query near the centre of a partition has all its neighbours there, while one near a boundary has
them spread over several. A fixed probe count treats both alike. Instead, each query scans its top
`num_probes` partitions, plus any others whose router log probability reaches a cutoff.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Number of candidate probe counts to evaluate, evenly spaced on a log scale.
_CHOICES = 16


def should_probe(log_probs: np.ndarray, num_probes: int, cutoff: float) -> np.ndarray:
    """Return a mask of partitions to probe, given each query's descending log probabilities."""
    return (np.arange(log_probs.shape[1]) < num_probes) | (log_probs >= cutoff)


@dataclass(frozen=True)
class CalibrationQueries:
    """Queries with ground-truth neighbours: one row per query, with partitions in probe order.

    For each partition, `odds` holds the log probability, `sizes` the row count and `hits` the
    number of true neighbours.
    """

    odds: np.ndarray
    sizes: np.ndarray
    hits: np.ndarray

    def recall(self, num_probes: int, cutoff: float) -> float:
        """Return the fraction of true neighbours in probed partitions, or 1 if none exist."""
        num_hits = self.hits[should_probe(self.odds, num_probes, cutoff)].sum()
        return float(num_hits / self.hits.sum()) if self.hits.any() else 1.0

    def rows_compared(self, num_probes: int, cutoff: float) -> int:
        """Return the number of rows in probed partitions, summed over all queries."""
        return int(self.sizes[should_probe(self.odds, num_probes, cutoff)].sum())

    def fewest_probes(self, target_recall: float, cutoff: float = math.inf) -> int:
        """Return the minimum probe count that reaches `target_recall` at the given cutoff.

        Falls back to probing every partition if there are no ground-truth neighbours.
        """
        num_partitions = self.odds.shape[1]
        if not self.hits.any():
            return num_partitions
        hits_below_cutoff = np.where(self.odds < cutoff, self.hits, 0).sum(axis=0)
        cumulative_hits = (
            self.hits.sum() - hits_below_cutoff.sum() + np.cumsum(hits_below_cutoff)
        )
        return min(
            int(np.searchsorted(cumulative_hits / self.hits.sum(), target_recall)) + 1,
            num_partitions,
        )

    def cheapest(self, target_recall: float) -> tuple[int, float]:
        """Return a probe count and cutoff that reach `target_recall` at the lowest cost found.

        The result never scans more rows than a fixed probe count with no cutoff would.
        """
        max_probes = self.fewest_probes(target_recall)
        probe_counts = sorted(
            set(np.geomspace(1, max_probes, _CHOICES).astype(int).tolist())
            - {max_probes}
        )
        plans = [
            (count, self._cutoff(target_recall, count))
            for count in probe_counts
            if self.hits.any()
        ]
        return min(
            [(max_probes, math.inf), *plans], key=lambda plan: self.rows_compared(*plan)
        )

    def _cutoff(self, target_recall: float, num_probes: int) -> float:
        """Return the highest cutoff that reaches `target_recall` when `num_probes` falls short."""
        missed_hits = self.hits[:, num_probes:].ravel()
        missed_log_probs = np.sort(
            np.repeat(self.odds[:, num_probes:].ravel(), missed_hits)
        )[::-1]
        cumulative_hits = self.hits[:, :num_probes].sum() + np.arange(
            1, len(missed_log_probs) + 1
        )
        return float(
            missed_log_probs.take(
                np.searchsorted(cumulative_hits / self.hits.sum(), target_recall),
                mode="clip",
            )
        )
