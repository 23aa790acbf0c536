"""Route vector queries by splitting a neighbour graph into balanced partitions and training a network to predict them.

This is the training step of Neural LSH (Dong, Indyk, Razenshteyn and Wagner, 2020). It uses a bounded sample, which
limits the number of partitions, so large tables get a second level of networks, each trained on its own sample.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_SMOOTHING_STEPS = 60
_SWAP_ROUNDS = 20
_HIDDEN_UNITS = 128
_TRAINING_STEPS = 600
_BATCH_SIZE = 256
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.1
_RANKS_PER_BATCH = 1 << 22


def partition_graph(
    num_nodes: int, edges: np.ndarray, num_partitions: int, seed: int = 0
) -> np.ndarray:
    """Assign each node a partition id by recursive bisection, keeping the edge cut small.

    ``edges`` has one node pair per row. Partition sizes differ by at most one.
    """
    if num_partitions == 1:
        return np.zeros(num_nodes, np.int64)
    left_partitions = num_partitions // 2
    right_mask = _bisect(
        num_nodes,
        edges,
        num_nodes * left_partitions // num_partitions,
        np.random.default_rng([seed, num_nodes, num_partitions]),
    )
    partition_ids = np.empty(num_nodes, np.int64)
    for mask, offset, count in (
        (~right_mask, 0, left_partitions),
        (right_mask, left_partitions, num_partitions - left_partitions),
    ):
        subgraph_edges = (np.cumsum(mask) - 1)[edges[mask[edges].all(axis=1)]]
        partition_ids[mask] = offset + partition_graph(
            int(mask.sum()), subgraph_edges, count, seed
        )
    return partition_ids


def _bisect(
    num_nodes: int, edges: np.ndarray, left_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Split the graph by spectral bisection, then swap node pairs to reduce the edge cut."""
    src, dst = np.concatenate([edges, edges[:, ::-1]]).T
    degrees = np.maximum(np.bincount(src, minlength=num_nodes), 1)
    embedding = rng.standard_normal(num_nodes)
    for _ in range(_SMOOTHING_STEPS):
        embedding += np.bincount(src, embedding[dst], num_nodes) / degrees
        embedding -= embedding.mean()
        embedding /= np.abs(embedding).max() or 1

    sign = np.ones(num_nodes)
    sign[np.argsort(embedding)[:left_size]] = -1
    max_swaps = num_nodes
    for _ in range(_SWAP_ROUNDS):
        gain = -sign * np.bincount(src, sign[dst], num_nodes)
        by_gain = np.argsort(-gain, kind="stable")
        pairs = np.array(
            list(
                zip(by_gain[sign[by_gain] < 0][:max_swaps], by_gain[sign[by_gain] > 0])
            ),
            np.int64,
        ).reshape(-1, 2)
        pairs = pairs[gain[pairs].sum(axis=1) > 0]
        candidate_sign = sign.copy()
        candidate_sign[pairs] *= -1
        if candidate_sign[src] @ candidate_sign[dst] > sign[src] @ sign[dst]:
            sign = candidate_sign
        else:
            max_swaps = len(pairs) // 2
    return sign > 0


class Router(NamedTuple):
    """A neural network with one hidden layer that ranks the partitions for a vector."""

    centre: np.ndarray
    scale: float
    layers: list[np.ndarray]

    @classmethod
    def train(cls, vectors: np.ndarray, targets: np.ndarray, seed: int = 0) -> "Router":
        """Train with Adam on cross-entropy loss. Each row of ``targets`` is a vector's distribution over partitions."""
        rng = np.random.default_rng(seed)
        centre = np.median(vectors, axis=0)
        input_dim = vectors.shape[1]
        output_dim = targets.shape[1]
        layers = [
            rng.standard_normal((input_dim, _HIDDEN_UNITS)) / np.sqrt(input_dim),
            np.zeros(_HIDDEN_UNITS),
        ]
        layers += [np.zeros((_HIDDEN_UNITS, output_dim)), np.zeros(output_dim)]
        router = cls(
            centre,
            float(np.median(np.abs(vectors - centre).mean(axis=1))) or 1.0,
            layers,
        )
        moments = [(np.zeros_like(layer), np.zeros_like(layer)) for layer in layers]
        for step in range(1, _TRAINING_STEPS + 1):
            batch_idx = rng.integers(len(vectors), size=_BATCH_SIZE)
            learning_rate = _LEARNING_RATE * (1 - step / _TRAINING_STEPS)
            for layer, grad, (exp_avg, exp_avg_sq) in zip(
                layers, router._slopes(vectors[batch_idx], targets[batch_idx]), moments
            ):
                exp_avg += 0.1 * (grad - exp_avg)
                exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
                layer -= learning_rate * (
                    exp_avg / (np.sqrt(exp_avg_sq) + 1e-8) + _WEIGHT_DECAY * layer
                )
        return router

    @property
    def partitions(self) -> int:
        return len(self.layers[-1])

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        """Return logits with one row per vector and one column per partition; higher is more probable."""
        return self._activations(vectors)[-1]

    def log_probabilities(self, vectors: np.ndarray) -> np.ndarray:
        logits = self.logits(vectors)
        return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)

    def _activations(
        self, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.layers
        scaled = np.clip((vectors - self.centre) / self.scale, -100, 100)
        hidden = np.maximum(scaled @ hidden_weights + hidden_bias, 0)
        return scaled, hidden, hidden @ output_weights + output_bias

    def _slopes(self, vectors: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        scaled, hidden, logits = self._activations(vectors)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        output_grad = (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets
        ) / len(vectors)
        hidden_grad = output_grad @ self.layers[2].T * (hidden > 0)
        return [
            scaled.T @ hidden_grad,
            hidden_grad.sum(axis=0),
            hidden.T @ output_grad,
            output_grad.sum(axis=0),
        ]


class RouterTree(NamedTuple):
    """A two-level router. ``children`` maps partitions of ``top`` to the routers that subdivide them."""

    top: Router
    children: dict[int, Router]

    @property
    def partitions(self) -> int:
        return int(self._firsts()[-1])

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf partition that stores each vector, choosing the most probable partition at each level."""
        parent_ids = self.top.logits(vectors).argmax(axis=1)
        partition_ids = self._firsts()[parent_ids]
        for parent_id, child in self.children.items():
            partition_ids[parent_ids == parent_id] += child.logits(
                vectors[parent_ids == parent_id]
            ).argmax(axis=1)
        return partition_ids

    def rankings(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's partitions ranked by descending probability, in batches of bounded size."""
        offsets = self._firsts()
        batch_size = max(1, _RANKS_PER_BATCH // offsets[-1])
        for start in range(0, len(vectors), batch_size):
            batch = vectors[start : start + batch_size]
            joint_log_probs = np.repeat(
                self.top.log_probabilities(batch), np.diff(offsets), axis=1
            )
            for parent_id, child in self.children.items():
                joint_log_probs[
                    :, offsets[parent_id] : offsets[parent_id + 1]
                ] += child.log_probabilities(batch)
            yield np.argsort(-joint_log_probs, axis=1, kind="stable")

    def _firsts(self) -> np.ndarray:
        """Return the first leaf partition id of each top-level partition, followed by the total leaf count."""
        leaf_counts = np.ones(self.top.partitions, np.int64)
        leaf_counts[list(self.children)] = [
            child.partitions for child in self.children.values()
        ]
        return np.r_[0, np.cumsum(leaf_counts)]
