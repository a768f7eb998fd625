"""A tree-structured conditional random field (CRF) that classifies each page node as content or boilerplate.

A node's unary potential is linear in its features. The pairwise potential between a parent and a child
is a table selected by the child's type. Sum-product message passing, with an upward and a downward
pass, gives exact marginals. Since labels are binary, each message is a single log-odds value.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from dockwatch.llm.html.features import Forest
from dockwatch.llm.html.tree import NODE_TYPES
from dockwatch.llm.numerics import minimize_adam, sigmoid

_TRAINING_STEPS = 300
_LEARNING_RATE = 0.3
_L2_PENALTY = 0.1


def sum_product(
    forest: Forest, unary: np.ndarray, pairwise: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's marginal content probability and its conditional probability given each parent label.

    ``unary`` holds each node's log-potential for the content label, and ``pairwise[type, parent, child]``
    holds the edge log-potentials.
    """
    subtree_logits = unary.copy()
    edge_potentials = pairwise[forest.types]
    for nodes in reversed(forest.levels):
        messages = np.logaddexp(
            edge_potentials[nodes, :, 0],
            edge_potentials[nodes, :, 1] + subtree_logits[nodes, None],
        )
        np.add.at(
            subtree_logits, forest.parents[nodes], messages[:, 1] - messages[:, 0]
        )
    conditionals = sigmoid(
        edge_potentials[:, :, 1] - edge_potentials[:, :, 0] + subtree_logits[:, None]
    )
    marginals = sigmoid(subtree_logits)
    for nodes in forest.levels:
        parent_marginals = marginals[forest.parents[nodes]]
        marginals[nodes] = (1 - parent_marginals) * conditionals[
            nodes, 0
        ] + parent_marginals * conditionals[nodes, 1]
    return marginals, conditionals


@dataclass(frozen=True)
class ContentModel:
    """CRF parameters: node feature weights and a table of parent-child log-potentials for each node type."""

    weights: np.ndarray
    tables: np.ndarray

    @classmethod
    def fit(cls, forest: Forest, is_content: np.ndarray) -> ContentModel:
        """Fit by L2-regularized maximum likelihood, labelling an element as content if any text node under it is."""
        labels = (forest.sums(is_content & forest.is_text) > 0).astype(np.float64)
        model = cls(
            np.zeros(forest.features.shape[1]), np.zeros((len(NODE_TYPES), 2, 2))
        )
        edge_types = np.eye(len(NODE_TYPES))[forest.types].T * (
            forest.parents != np.arange(len(labels))
        )

        def compute_sufficient_stats(
            marginals: np.ndarray, conditionals: np.ndarray
        ) -> list[np.ndarray]:
            parent_marginals = np.column_stack([1 - marginals, marginals])[
                forest.parents
            ]
            joint = np.stack(
                [
                    parent_marginals * (1 - conditionals),
                    parent_marginals * conditionals,
                ],
                axis=2,
            )
            return [
                marginals @ forest.features,
                (edge_types @ joint.reshape(-1, 4)).reshape(model.tables.shape),
            ]

        def compute_gradients() -> list[np.ndarray]:
            model_stats = compute_sufficient_stats(
                *sum_product(forest, forest.features @ model.weights, model.tables)
            )
            return [
                expected - observed + _L2_PENALTY * param
                for expected, observed, param in zip(model_stats, data_stats, params)
            ]

        data_stats = compute_sufficient_stats(labels, labels[:, None])
        params = [model.weights, model.tables]
        minimize_adam(params, compute_gradients, _TRAINING_STEPS, _LEARNING_RATE)
        return model

    def marginals(self, forest: Forest) -> np.ndarray:
        """Return each node's marginal probability of being content."""
        return sum_product(forest, forest.features @ self.weights, self.tables)[0]
