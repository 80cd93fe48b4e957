"""A small classifier that predicts which k-NN graph partitions contain a vector's neighbours."""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np

from townscope.llm.adam import Adam
from townscope.llm.graph_partition import partition_graph, build_knn_graph

_BATCH_ROWS = 256
_LEARNING_RATE = 0.01
# Clip inputs at this multiple of the typical deviation so outliers cannot overflow the network.
_MAX_DISTANCE = 1e4


@dataclass(frozen=True)
class Router:
    """A softmax classifier over partitions, with one hidden layer and a linear skip connection."""

    centre: np.ndarray
    scale: float
    entry: np.ndarray
    readout: np.ndarray

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        parts: int,
        num_neighbours: int = 10,
        hidden_units: int = 64,
        num_steps: int = 500,
        seed: int = 0,
    ) -> Router:
        """Split the sample's k-NN graph into `parts` partitions and train a router on them.

        Each row's soft label is the distribution of partitions over the row itself and its
        `num_neighbours` nearest neighbours.
        """
        rng = np.random.default_rng(seed)
        centre = np.median(sample, axis=0)
        dim = sample.shape[1]
        deviations = np.abs(sample - centre).mean(axis=1)
        scale = float(
            np.quantile(deviations, 0.9, method="lower") or deviations.max() or 1.0
        )
        input_weights = rng.standard_normal(
            (dim + 1, hidden_units), np.float32
        ) / np.float32(np.sqrt(dim))
        router = cls(
            centre,
            scale,
            input_weights,
            np.zeros((dim + 1 + hidden_units, parts), np.float32),
        )

        inputs = router._inputs(sample)
        graph = build_knn_graph(inputs, num_neighbours)
        neighbour_partitions = partition_graph(inputs, graph, parts)[graph]
        optimizer = Adam([router.entry, router.readout])
        for step in range(num_steps):
            batch_indices = rng.integers(len(sample), size=_BATCH_ROWS)
            gradients = router._gradients(
                inputs[batch_indices], neighbour_partitions[batch_indices]
            )
            optimizer.step(gradients, _LEARNING_RATE * (1 - step / num_steps))
        return router

    @classmethod
    def from_bytes(cls, data: bytes) -> Router:
        """Deserialize a router from the output of `to_bytes`."""
        arrays = np.load(io.BytesIO(data))
        return cls(
            arrays["centre"], float(arrays["scale"]), arrays["entry"], arrays["readout"]
        )

    def to_bytes(self) -> bytes:
        """Serialize the weights as plain NumPy arrays, which load without executing any code."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @property
    def parts(self) -> int:
        """The number of partitions."""
        return self.readout.shape[1]

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        """Return one row of partition logits per vector; higher means more probable."""
        return self._features(self._inputs(vectors)) @ self.readout

    def _inputs(self, vectors: np.ndarray) -> np.ndarray:
        limit = _MAX_DISTANCE * self.scale
        scaled = np.clip(vectors - self.centre, -limit, limit) / self.scale
        return np.hstack([scaled, np.ones((len(vectors), 1))], dtype=np.float32)

    def _features(self, inputs: np.ndarray) -> np.ndarray:
        return np.hstack([inputs, np.maximum(inputs @ self.entry, 0)])

    def _gradients(
        self, inputs: np.ndarray, neighbour_partitions: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the cross-entropy loss with respect to `entry` and `readout`."""
        features = self._features(inputs)
        hidden_slice = slice(inputs.shape[1], None)
        logits = features @ self.readout
        grad_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        grad_logits /= grad_logits.sum(axis=1, keepdims=True)
        for partition_ids in neighbour_partitions.T:
            grad_logits[np.arange(len(inputs)), partition_ids] -= (
                1 / neighbour_partitions.shape[1]
            )
        grad_hidden = (grad_logits @ self.readout[hidden_slice].T) * (
            features[:, hidden_slice] > 0
        )
        return [inputs.T @ grad_hidden, features.T @ grad_logits]
