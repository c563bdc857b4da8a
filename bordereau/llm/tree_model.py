"""A tree-structured conditional random field that labels each node as content or non-content.

A node's features give the log-odds that it is content, and each edge has a table of potentials for
the four parent-child state combinations. Sum-product message passing computes exact marginals with
an upward and a downward pass over all trees in a batch, one level at a time.
"""

from dataclasses import dataclass

import numpy as np

from bordereau.llm.fitting import Weights, minimize_adam, sigmoid
from bordereau.llm.ragged import run_offsets

_TRAINING_STEPS = 200
_PENALTY = 0.1


class Forest:
    """Trees stored as parent and depth arrays. Parents must precede their children."""

    def __init__(self, parent: np.ndarray, depth: np.ndarray):
        self.parent = parent
        self.tree = np.cumsum(depth == 0) - 1
        by_depth = np.argsort(depth, kind="stable")
        self.roots, *self.levels = np.split(
            by_depth, run_offsets(depth[by_depth])[1:-1]
        )

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        totals = values.astype(float)
        for level in reversed(self.levels):
            np.add.at(totals, self.parent[level], totals[level])
        return totals

    def path_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        totals = values.astype(float)
        for level in self.levels:
            totals[level] += totals[self.parent[level]]
        return totals


@dataclass(frozen=True)
class ObservedForest:
    """A forest with a row of ``features`` per node and the ``kind`` of each node's parent edge."""

    forest: Forest
    features: np.ndarray
    kind: np.ndarray


@dataclass(frozen=True)
class TreeModel:
    """Feature weights, and log-potentials indexed by edge kind, parent state and child state."""

    weights: np.ndarray
    potentials: np.ndarray

    @classmethod
    def fit(
        cls, observed: ObservedForest, is_content: np.ndarray, n_kinds: int
    ) -> "TreeModel":
        """Maximize the L2-regularized log-likelihood, using observed minus expected counts."""
        parent = observed.forest.parent
        children = np.flatnonzero(parent >= 0)

        def count_edge_states(
            probs: np.ndarray, conditionals: np.ndarray
        ) -> np.ndarray:
            p_parent = probs[parent[children]]
            p_child = conditionals[:, children]
            joint = np.array([1 - p_parent, p_parent])[:, None] * np.stack(
                [1 - p_child, p_child], axis=1
            )
            kind = observed.kind[children]
            counts = [
                np.bincount(kind, p_state, n_kinds) for p_state in joint.reshape(4, -1)
            ]
            return np.transpose(counts).reshape(n_kinds, 2, 2)

        labels = is_content.astype(float)
        observed_counts = count_edge_states(labels, np.array([labels, labels]))

        def compute_gradients(weights: np.ndarray, potentials: np.ndarray) -> Weights:
            probs, conditionals = cls(weights, potentials)._sum_product(observed)
            return (
                (probs - labels) @ observed.features + _PENALTY * weights,
                count_edge_states(probs, conditionals)
                - observed_counts
                + _PENALTY * potentials,
            )

        initial_params = np.zeros(observed.features.shape[1]), np.zeros((n_kinds, 2, 2))
        return cls(
            *minimize_adam(compute_gradients, initial_params, _TRAINING_STEPS, rate=0.5)
        )

    def marginals(self, observed: ObservedForest) -> np.ndarray:
        """Return the probability that each node is content."""
        return self._sum_product(observed)[0]

    def _sum_product(self, observed: ObservedForest) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's marginal and its conditional probability given each parent state."""
        forest = observed.forest
        # With binary states a message is a scalar: a subtree's contribution to its parent's log-odds.
        log_odds = observed.features @ self.weights
        conditionals = np.zeros((2, len(log_odds)))
        for level in reversed(forest.levels):
            non_content_score, content_score = self.potentials[observed.kind[level]].T
            content_score = content_score + log_odds[level]
            message = np.logaddexp(non_content_score, content_score)
            conditionals[:, level] = np.exp(content_score - message)
            np.add.at(log_odds, forest.parent[level], message[1] - message[0])

        probs = np.zeros(len(log_odds))
        probs[forest.roots] = sigmoid(log_odds[forest.roots])
        for level in forest.levels:
            p_parent = probs[forest.parent[level]]
            probs[level] = (1 - p_parent) * conditionals[
                0, level
            ] + p_parent * conditionals[1, level]
        return probs, conditionals
