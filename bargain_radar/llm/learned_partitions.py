"""Learn a partitioning of a vector space from a bounded sample.

The sample's k-nearest-neighbour graph is split into balanced partitions with few cut edges. A small
neural network is then trained to predict which partitions contain a given vector's neighbours
(Dong, Indyk, Razenshteyn and Wagner, "Learning Space Partitions for Nearest Neighbor Search").
"""

from dataclasses import dataclass

import numpy as np

from bargain_radar.llm.arrays import mark_run_starts

_GRAPH_DEGREE = 10
_MAX_IMBALANCE = 1.05
_REFINEMENT_PASSES = 12
_ROWS_PER_BATCH = 256

_HIDDEN_UNITS = 128
_TRAINING_STEPS = 1500
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 2.0


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length, avoiding overflow on very large components."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def build_knn_graph(points: np.ndarray, degree: int = _GRAPH_DEGREE) -> np.ndarray:
    """Return each point's own index, followed by the indices of its nearest neighbours."""
    degree = min(degree, len(points) - 1)
    neighbour_batches = []
    for start in range(0, len(points), _ROWS_PER_BATCH):
        distances = -points[start : start + _ROWS_PER_BATCH] @ points.T
        np.fill_diagonal(distances[:, start:], -np.inf)
        neighbour_batches.append(
            np.argpartition(distances, (0, degree), axis=1)[:, : degree + 1].copy()
        )
    return np.concatenate(neighbour_batches)


def partition_graph(
    points: np.ndarray, graph: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Assign each node to a partition, keeping partitions balanced and the edge cut small.

    Partitions are initialized with capacity-constrained k-means. Each refinement pass then moves a
    random half of the nodes to the partition they share the most edges with, subject to capacity.
    """
    rng = np.random.default_rng(0)
    capacity = np.full(
        num_partitions, int(np.ceil(_MAX_IMBALANCE * len(points) / num_partitions))
    )
    centroids = points[rng.choice(len(points), num_partitions, replace=False)]
    for _ in range(_REFINEMENT_PASSES):
        similarities = points @ centroids.T
        labels = _assign_with_capacity(similarities, capacity)
        np.add.at(centroids, labels, points)
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)

    sources = np.repeat(graph[:, 0], graph.shape[1] - 1)
    targets = graph[:, 1:].ravel()
    nodes = np.append(sources, targets)
    neighbours = np.append(targets, sources)
    for _ in range(_REFINEMENT_PASSES):
        edge_counts = np.bincount(
            nodes * num_partitions + labels[neighbours], minlength=similarities.size
        )
        is_movable = rng.random(len(points)) < 0.5
        scores = (
            edge_counts.reshape(similarities.shape)[is_movable]
            + similarities[is_movable] / 2
        )
        labels[is_movable] = _assign_with_capacity(
            scores,
            capacity - np.bincount(labels[~is_movable], minlength=num_partitions),
        )
    return labels


def _assign_with_capacity(scores: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Assign each row to its best-scoring column with spare capacity, highest scores first."""
    assignments = np.empty(len(scores), np.intp)
    pending = np.arange(len(scores))
    capacity = capacity.copy()
    while len(pending):
        preferred = np.where(capacity > 0, scores[pending], -np.inf).argmax(axis=1)
        order = np.lexsort((-scores[pending, preferred], preferred))
        pending = pending[order]
        preferred = preferred[order]
        positions = np.arange(len(preferred))
        fits = (
            positions - np.maximum.accumulate(positions * mark_run_starts(preferred))
            < capacity[preferred]
        )
        assignments[pending[fits]] = preferred[fits]
        capacity -= np.bincount(preferred[fits], minlength=len(capacity))
        pending = pending[~fits]
    return assignments


@dataclass(frozen=True)
class Router:
    """A neural network with one hidden layer and a skip connection from input to output."""

    hidden: np.ndarray
    output: np.ndarray

    @classmethod
    def learn(cls, sample: np.ndarray, num_partitions: int) -> "Router":
        points = l2_normalize(sample).astype(np.float32)
        graph = build_knn_graph(points)
        neighbour_partitions = partition_graph(points, graph, num_partitions)[graph]

        rng = np.random.default_rng(0)
        input_dim = points.shape[1] + 1
        hidden = rng.normal(0, input_dim**-0.5, (input_dim, _HIDDEN_UNITS)).astype(
            np.float32
        )
        router = cls(
            hidden, np.zeros((_HIDDEN_UNITS + input_dim, num_partitions), np.float32)
        )
        moments = [
            np.zeros((2, *layer.shape), np.float32) for layer in (hidden, router.output)
        ]
        for step in range(_TRAINING_STEPS):
            batch_idx = rng.integers(
                len(points), size=min(_ROWS_PER_BATCH, len(points))
            )
            target_counts = np.zeros((len(batch_idx), num_partitions), np.float32)
            np.add.at(
                target_counts,
                (np.arange(len(batch_idx))[:, None], neighbour_partitions[batch_idx]),
                1,
            )
            gradients = router._gradients(
                points[batch_idx], target_counts / graph.shape[1]
            )
            learning_rate = _LEARNING_RATE * (1 - step / _TRAINING_STEPS)
            for layer, gradient, (mean, mean_square) in zip(
                (hidden, router.output), gradients, moments
            ):
                mean += 0.1 * (gradient - mean)
                mean_square += 0.01 * (gradient**2 - mean_square)
                layer -= learning_rate * (
                    mean / (np.sqrt(mean_square) + 1e-8) + _WEIGHT_DECAY * layer
                )
        return router

    @property
    def parts(self) -> int:
        return self.output.shape[1]

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's unnormalized log-probability of a neighbour in each partition."""
        return self._layers(l2_normalize(vectors))[1] @ self.output

    def ranked_parts(self, vectors: np.ndarray) -> np.ndarray:
        return np.argsort(-self.logits(vectors), axis=1, kind="stable")

    def _layers(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = np.pad(
            points * points.shape[1] ** 0.5, ((0, 0), (0, 1)), constant_values=1
        )
        return inputs, np.hstack((np.maximum(inputs @ self.hidden, 0), inputs))

    def _gradients(
        self, points: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the cross-entropy loss for the hidden and output layers."""
        inputs, features = self._layers(points)
        logits = features @ self.output
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        output_error = (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets
        ) / len(points)
        hidden_error = (
            output_error
            @ self.output[:_HIDDEN_UNITS].T
            * (features[:, :_HIDDEN_UNITS] > 0)
        )
        return inputs.T @ hidden_error, features.T @ output_error
