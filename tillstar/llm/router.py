"""Learned space partitioning: split a sample's k-NN graph into balanced partitions and train a classifier on them.

See Dong, Indyk, Razenshteyn and Wagner, "Learning Space Partitions for Nearest Neighbor Search" (2020).
"""

from dataclasses import dataclass

import numpy as np

GRAPH_DEGREE = 10
HOLDOUT_INTERVAL = 8

_SMOOTHING_STEPS = 20
_SWAP_STEPS = 10
_TRAINING_STEPS = 300
_BATCH_ROWS = 512
_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class Router:
    """A softmax classifier over the partitions, with the number of partitions to probe per query.

    `recall` is the fraction of held-out vectors' true neighbours in the sample that are found with this probe count.
    """

    weights: np.ndarray
    biases: np.ndarray
    probes: int
    recall: float

    def likeliest(self, points: np.ndarray, k: int) -> np.ndarray:
        """Return the top `k` partitions for each point, in descending order of probability."""
        logits = l2_normalize(points) @ self.weights + self.biases
        if k == 1:
            return logits.argmax(axis=1)[:, None]
        return np.argsort(-logits, axis=1, kind="stable")[:, :k]


def rescale_vectors(points: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow or underflow when squaring. Cosines are unchanged."""
    return np.ldexp(
        points, -np.frexp(np.abs(points).max(axis=1, initial=0))[1][:, None]
    )


def l2_normalize(points: np.ndarray) -> np.ndarray:
    points = rescale_vectors(points)
    return points / np.maximum(
        np.linalg.norm(points, axis=1, keepdims=True), np.finfo(float).tiny
    )


def train_router(sample: np.ndarray, levels: int, target_recall: float) -> Router:
    """Learn 2^`levels` partitions from a shuffled sample and find the fewest probes that reach `target_recall`."""
    if levels == 0:
        return Router(np.zeros((sample.shape[1], 1)), np.zeros(1), probes=1, recall=1.0)
    points = l2_normalize(sample).astype(np.float32)
    held_out, points = np.split(points, [len(points) // HOLDOUT_INTERVAL])
    graph = find_nearest_rows(points, points, GRAPH_DEGREE + 1)
    partition_ids = partition_graph(points, graph, levels)
    weights, biases = _fit_softmax(points, partition_ids[graph], 1 << levels)

    router = Router(weights, biases, probes=1 << levels, recall=1.0)
    assigned_partitions = router.likeliest(points, 1)[:, 0]
    probe_ranks = np.argsort(router.likeliest(held_out, router.probes), axis=1) + 1
    required_probes = np.take_along_axis(
        probe_ranks,
        assigned_partitions[find_nearest_rows(held_out, points, GRAPH_DEGREE)],
        axis=1,
    )
    probes = int(np.quantile(required_probes, target_recall, method="higher"))
    return Router(
        weights, biases, probes, recall=float(np.mean(required_probes <= probes))
    )


def find_nearest_rows(queries: np.ndarray, points: np.ndarray, k: int) -> np.ndarray:
    """Return the unordered row indices of the top `k` points by inner product for each query."""
    nearest = np.empty((len(queries), k), np.intp)
    for start in range(0, len(queries), 128):
        query_slice = slice(start, start + 128)
        nearest[query_slice] = np.argpartition(
            queries[query_slice] @ points.T, -k, axis=1
        )[:, -k:]
    return nearest


def partition_graph(points: np.ndarray, graph: np.ndarray, levels: int) -> np.ndarray:
    """Bisect every partition `levels` times, cutting few edges of the adjacency list `graph`.

    Repeatedly averaging a random projection over neighbours approximates the graph's Fiedler vector, whose median
    gives a good cut. Nodes then move to their neighbours' side in balanced swaps to refine the cut.
    """
    num_nodes = len(points)
    src, dst = np.repeat(np.arange(num_nodes), graph.shape[1]), graph.ravel()
    src, dst = np.concatenate([src, dst]), np.concatenate([dst, src])
    partition_ids, rng = np.zeros(num_nodes, np.intp), np.random.default_rng(0)

    def average_over_neighbours(values: np.ndarray) -> np.ndarray:
        return (np.bincount(src, values[dst], num_nodes) + values) / degrees

    def split_at_median(values: np.ndarray) -> np.ndarray:
        ranks = np.empty(num_nodes, np.intp)
        ranks[np.lexsort((values, partition_ids))] = np.arange(num_nodes)
        return (
            ranks >= (np.cumsum(partition_sizes) - partition_sizes // 2)[partition_ids]
        )

    for _ in range(levels):
        is_internal_edge = partition_ids[src] == partition_ids[dst]
        src, dst = src[is_internal_edge], dst[is_internal_edge]
        partition_sizes, degrees = (
            np.bincount(partition_ids),
            np.bincount(src, minlength=num_nodes) + 1,
        )
        projection = points @ rng.standard_normal(points.shape[1])
        for _ in range(_SMOOTHING_STEPS):
            projection = average_over_neighbours(projection)
        sides = split_at_median(projection)
        for _ in range(_SWAP_STEPS):
            sides = split_at_median(average_over_neighbours(sides.astype(float)))
        partition_ids = 2 * partition_ids + sides
    return partition_ids


def _fit_softmax(
    points: np.ndarray, neighbour_partitions: np.ndarray, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a softmax classifier with Adam and return its weights and biases.

    The soft labels are the fraction of each point's neighbours in each partition, since a query needs to probe the
    partitions that contain its neighbours.
    """
    mean = points.mean(axis=0)
    std = max(float((points - mean).std()), 1e-6)
    inputs = np.column_stack([(points - mean) / std, np.ones(len(points))])
    weights, first_moment, second_moment = np.zeros((3, inputs.shape[1], num_classes))
    rng = np.random.default_rng(0)
    for step in range(1, _TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(points), size=_BATCH_ROWS)
        logits = inputs[batch_indices] @ weights
        errors = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors /= errors.sum(axis=1, keepdims=True)
        np.subtract.at(
            errors,
            (np.arange(_BATCH_ROWS)[:, None], neighbour_partitions[batch_indices]),
            1 / neighbour_partitions.shape[1],
        )
        gradient = inputs[batch_indices].T @ errors / _BATCH_ROWS
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
    return weights[:-1] / std, weights[-1] - mean @ weights[:-1] / std
