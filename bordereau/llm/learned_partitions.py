"""Learn a space partition from a k-NN graph (Dong, Indyk, Razenshteyn and Wagner, 2020).

The k-NN graph of a sample is split into balanced partitions with a small edge cut. A small neural
network is then trained to predict which partitions contain any given point's neighbours.
"""

from dataclasses import dataclass

import numpy as np

from bordereau.llm.fitting import Weights, minimize_adam

_SMOOTHING_STEPS = 30
_REFINING_STEPS = 20
# Maximum relative deviation from the mean partition size allowed during refinement.
_MAX_IMBALANCE = 0.1

_HIDDEN_UNITS = 128
_TRAINING_STEPS = 600
_BATCH_ROWS = 256


def balanced_partition(
    neighbours: np.ndarray, num_partitions: int, seed: int
) -> np.ndarray:
    """Return a partition label for each node, given one row of neighbours per node.

    Recursive spectral bisection produces equal-sized partitions. Refinement then moves nodes to the
    partition containing most of their neighbours, subject to the balance constraint.
    """
    rng = np.random.default_rng(seed)
    num_nodes = len(neighbours)
    directed_edges = np.array(
        [np.repeat(np.arange(num_nodes), neighbours.shape[1]), neighbours.ravel()]
    )
    edges = np.concatenate([directed_edges, directed_edges[::-1]], axis=1)
    labels = _bisect(edges, num_nodes, num_partitions, rng)
    for _ in range(_REFINING_STEPS):
        _refine(labels, edges, num_partitions, rng)
    return labels


def _bisect(
    edges: np.ndarray, num_nodes: int, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Recursively bisect the graph by smoothing noise over neighbours and splitting by rank."""
    labels = np.zeros(num_nodes, np.int64)
    if num_partitions == 1:
        return labels
    signal = rng.normal(size=num_nodes)
    degree = np.bincount(edges[0], minlength=num_nodes) + 1
    for _ in range(_SMOOTHING_STEPS):
        signal = (signal + np.bincount(edges[0], signal[edges[1]], num_nodes)) / degree
        signal -= signal.mean()
    left_partitions = num_partitions // 2
    is_left = (
        np.argsort(np.argsort(signal)) < num_nodes * left_partitions // num_partitions
    )
    sides = (is_left, left_partitions, 0), (
        ~is_left,
        num_partitions - left_partitions,
        left_partitions,
    )
    for mask, side_partitions, label_offset in sides:
        subgraph_edges = (np.cumsum(mask) - 1)[edges[:, mask[edges].all(axis=0)]]
        labels[mask] = label_offset + _bisect(
            subgraph_edges, mask.sum(), side_partitions, rng
        )
    return labels


def _refine(
    labels: np.ndarray, edges: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> None:
    """Reassign a random half of the nodes with positive gain in place, highest gain first."""
    num_nodes = len(labels)
    pair_keys, votes = np.unique(
        edges[0] * num_partitions + labels[edges[1]], return_counts=True
    )
    nodes, targets = np.divmod(pair_keys, num_partitions)
    gains = (
        votes - np.bincount(nodes, votes * (targets == labels[nodes]), num_nodes)[nodes]
    )
    can_move = rng.random(num_nodes) < 0.5
    moves = np.flatnonzero((gains > 0) & can_move[nodes])
    sizes = np.bincount(labels, minlength=num_partitions)
    mean_size = num_nodes / num_partitions
    for move in moves[np.argsort(-gains[moves], kind="stable")]:
        node, target = nodes[move], targets[move]
        has_capacity = sizes[target] + 1 <= mean_size * (1 + _MAX_IMBALANCE)
        if (
            can_move[node]
            and has_capacity
            and sizes[labels[node]] - 1 >= mean_size * (1 - _MAX_IMBALANCE)
        ):
            sizes[labels[node]] -= 1
            sizes[target] += 1
            labels[node], can_move[node] = target, False


@dataclass(frozen=True)
class Router:
    """A classifier with one hidden layer that scores every partition for a vector."""

    centre: np.ndarray
    scale: float
    weights: Weights

    @classmethod
    def fit(
        cls,
        vectors: np.ndarray,
        neighbour_labels: np.ndarray,
        num_partitions: int,
        seed: int,
    ) -> "Router":
        """Train to predict the partition distribution in each vector's ``neighbour_labels`` row."""
        rng = np.random.default_rng(seed)
        centre = np.median(vectors, axis=0)
        scale = float(np.median(np.abs(vectors - centre).mean(axis=1))) or 1.0
        inputs = _standardize(vectors, centre, scale)
        input_dim = vectors.shape[1]

        def compute_gradients(*weights: np.ndarray) -> Weights:
            batch = rng.integers(len(inputs), size=_BATCH_ROWS)
            hidden, logits = _forward(inputs[batch], weights)
            d_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            d_logits /= d_logits.sum(axis=1, keepdims=True)
            label_indices = np.arange(_BATCH_ROWS)[:, None], neighbour_labels[batch]
            np.subtract.at(
                d_logits, label_indices, np.float32(1 / neighbour_labels.shape[1])
            )
            d_hidden = d_logits @ weights[2].T * (hidden > 0)
            return (
                inputs[batch].T @ d_hidden,
                d_hidden.sum(axis=0),
                hidden.T @ d_logits,
                d_logits.sum(axis=0),
            )

        init_weights = (
            rng.normal(0, input_dim**-0.5, (input_dim, _HIDDEN_UNITS)),
            np.zeros(_HIDDEN_UNITS),
            np.zeros((_HIDDEN_UNITS, num_partitions)),
            np.zeros(num_partitions),
        )
        init_weights = [param.astype(np.float32) for param in init_weights]
        return cls(
            centre,
            scale,
            minimize_adam(compute_gradients, init_weights, _TRAINING_STEPS, rate=0.01),
        )

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Return one row of partition logits per vector. Higher means more likely."""
        return _forward(_standardize(vectors, self.centre, self.scale), self.weights)[1]


def _standardize(vectors: np.ndarray, centre: np.ndarray, scale: float) -> np.ndarray:
    return np.clip((vectors - centre) / scale, -30, 30).astype(np.float32)


def _forward(inputs: np.ndarray, weights: Weights) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(inputs @ weights[0] + weights[1], 0)
    return hidden, hidden @ weights[2] + weights[3]
