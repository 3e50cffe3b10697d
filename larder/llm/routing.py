"""Learn a partitioning of a vector space from a bounded sample.

See Dong et al., "Learning Space Partitions for Nearest Neighbor Search" (ICLR 2020). The sample's
k-NN graph is split into balanced partitions, and a small classifier generalizes the assignment to
all vectors.
"""

import math
from dataclasses import dataclass

import numpy as np

from larder.llm.common.arrays import ranges, find_runs

_CLIP_LIMIT = 100.0


@dataclass(frozen=True)
class Router:
    """A neural network with one hidden layer that scores each partition for a vector."""

    centre: np.ndarray
    scale: float
    layers: list[np.ndarray]

    def route(
        self, vectors: np.ndarray, top_k: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's ``top_k`` most probable partitions and their log probabilities."""
        _, scores = _forward(
            self.layers, _standardize(vectors, self.centre, self.scale)
        )
        top_partitions = np.argsort(-scores, axis=1, kind="stable")[:, :top_k]
        scores -= scores.max(axis=1, keepdims=True)
        scores -= np.log(np.exp(scores).sum(axis=1, keepdims=True))
        return top_partitions, np.take_along_axis(scores, top_partitions, axis=1)


def fit_router(
    vectors: np.ndarray, edges: np.ndarray, n_partitions: int, seed: int = 0
) -> Router:
    """Partition the graph of (vector, neighbour) ``edges`` and train a router on the result.

    Each vector's soft label is the fraction of its neighbourhood in each partition, so the
    classifier gives a high rank to every partition that is likely to contain a neighbour.
    """
    rng = np.random.default_rng(seed)
    centre = np.median(vectors, axis=0)
    deviations = np.abs(vectors - centre)
    scale = (
        float(np.median(deviations[deviations > 0])) * 1.5 if deviations.any() else 1.0
    )
    inputs = _standardize(vectors, centre, scale)
    labels = balanced_partition(inputs, edges, n_partitions, rng)
    targets = _count_neighbours_by_partition(edges, labels, n_partitions).astype(
        np.float32
    )
    targets[np.arange(len(labels)), labels] += 1
    targets /= targets.sum(axis=1, keepdims=True)
    return Router(centre, scale, _train(inputs, targets, rng))


def balanced_partition(
    vectors: np.ndarray,
    edges: np.ndarray,
    n_partitions: int,
    rng: np.random.Generator,
    max_imbalance: float = 0.1,
    passes: int = 30,
) -> np.ndarray:
    """Assign each vector to a partition, keeping the edge cut small and the sizes balanced.

    Recursive bisection along principal axes produces equal-sized partitions. Each refinement pass
    then moves some vectors to the partition with most of their neighbours, highest gain first,
    while keeping sizes within the fraction ``max_imbalance`` of the mean.
    """
    n_vectors = len(vectors)
    undirected_edges = np.concatenate([edges, edges[:, ::-1]])
    labels = _bisect(vectors, n_partitions)
    mean_size = n_vectors / n_partitions
    min_size = math.floor(mean_size * (1 - max_imbalance))
    max_size = math.ceil(mean_size * (1 + max_imbalance))
    for _ in range(passes):
        neighbour_counts = _count_neighbours_by_partition(
            undirected_edges, labels, n_partitions
        )
        row_idx = np.arange(n_vectors)
        best_labels = neighbour_counts.argmax(axis=1)
        gains = (
            neighbour_counts[row_idx, best_labels] - neighbour_counts[row_idx, labels]
        )
        # Move only a random half, since neighbours that all move at once would just swap partitions.
        candidates = np.flatnonzero((gains > 0) & (rng.random(n_vectors) < 0.5))
        sizes = np.bincount(labels, minlength=n_partitions)
        for partition_ids, quota in (
            (best_labels, max_size - sizes),
            (labels, sizes - min_size),
        ):
            candidates = candidates[
                np.lexsort((-gains[candidates], partition_ids[candidates]))
            ]
            candidates = candidates[
                ranges(0, find_runs(partition_ids[candidates])[1])
                < quota[partition_ids[candidates]]
            ]
        labels[candidates] = best_labels[candidates]
    return labels


def _standardize(vectors: np.ndarray, centre: np.ndarray, scale: float) -> np.ndarray:
    return np.clip((vectors - centre) / scale, -_CLIP_LIMIT, _CLIP_LIMIT).astype(
        np.float32
    )


def _bisect(vectors: np.ndarray, n_partitions: int) -> np.ndarray:
    labels = np.zeros(len(vectors), np.int64)
    if n_partitions > 1 and len(vectors) > 1:
        centred = vectors - vectors.mean(axis=0)
        n_left = n_partitions // 2
        order = np.argsort(centred @ np.linalg.svd(centred, full_matrices=False)[2][0])
        left, right = np.split(order, [len(order) * n_left // n_partitions])
        labels[left] = _bisect(vectors[left], n_left)
        labels[right] = _bisect(vectors[right], n_partitions - n_left) + n_left
    return labels


def _count_neighbours_by_partition(
    edges: np.ndarray, labels: np.ndarray, n_partitions: int
) -> np.ndarray:
    """Count each vector's neighbours in each partition."""
    flat_idx = edges[:, 0] * n_partitions + labels[edges[:, 1]]
    return np.bincount(flat_idx, minlength=len(labels) * n_partitions).reshape(
        -1, n_partitions
    )


def _forward(
    layers: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(inputs @ layers[0] + layers[1], 0)
    return hidden, hidden @ layers[2] + layers[3]


def _train(
    inputs: np.ndarray,
    targets: np.ndarray,
    rng: np.random.Generator,
    hidden_size: int = 128,
    steps: int = 600,
    batch_size: int = 256,
    learning_rate: float = 0.01,
) -> list[np.ndarray]:
    """Minimize cross-entropy loss with Adam, decaying the learning rate linearly to zero."""
    layers = []
    for fan_in, fan_out in (
        (inputs.shape[1], hidden_size),
        (hidden_size, targets.shape[1]),
    ):
        weights = rng.normal(0, 0.5 / math.sqrt(fan_in), (fan_in, fan_out))
        layers += [weights.astype(np.float32), np.zeros(fan_out, np.float32)]
    first_moments, second_moments = (
        [np.zeros_like(layer) for layer in layers] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(len(inputs), size=batch_size)
        hidden, logits = _forward(layers, inputs[batch])
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        grad_logits = (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets[batch]
        ) / batch_size
        grad_hidden = grad_logits @ layers[2].T * (hidden > 0)
        gradients = [
            inputs[batch].T @ grad_hidden,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]
        step_size = (
            learning_rate
            * (1 - step / steps)
            * math.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for layer, gradient, m, v in zip(
            layers, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            layer -= step_size * m / (np.sqrt(v) + 1e-8)
    return layers
