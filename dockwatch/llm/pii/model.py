"""Weakly supervised span classification from labeler votes, as in Dawid and Skene (1979) and Ratner et al. (2016).

The label model and the classifier are both fitted on distinct span descriptors and their relative frequencies,
so neither depends on corpus size. Their priors also have a fixed weight, giving unseen cases sensible defaults.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from dockwatch.llm.numerics import logit, sigmoid
from dockwatch.llm.pii.labelers import LABELERS, FEATURE_CARDINALITIES
from dockwatch.llm.pii.patterns import KINDS

# A candidate span on which every labeler abstains is probably not PII.
_PRIOR_POSITIVE_RATE = 0.25
_PRIOR_RELIABILITY = 0.9
_PRIOR_WEIGHT = 0.05
_L2_PENALTY = 0.02
_MAX_STEPS = 200


def _build_model_inputs(
    descriptors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the base-span mask, the votes and the feature matrix (intercept, votes and one-hot categoricals)."""
    votes, categoricals = np.split(descriptors[:, 2:], [len(LABELERS)], axis=1)
    one_hot = [
        np.eye(cardinality)[codes]
        for cardinality, codes in zip(FEATURE_CARDINALITIES, categoricals.T)
    ]
    return (
        descriptors[:, 1] == 1,
        votes,
        np.column_stack([np.ones(len(votes)), votes, *one_hot]),
    )


def estimate_reliabilities(
    votes: np.ndarray, frequencies: np.ndarray, is_known_pii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy when it votes, and the probability that each span is PII.

    Expectation-maximisation alternates between the two. ``is_known_pii`` spans have a fixed probability of 1.
    A single vote on any other span can't be cross-checked, so it is excluded from the reliability estimates.
    """
    frequencies = frequencies * (is_known_pii | (np.count_nonzero(votes, axis=1) > 1))
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_MAX_STEPS):
        posteriors = np.where(
            is_known_pii,
            1.0,
            sigmoid(logit(_PRIOR_POSITIVE_RATE) + votes @ logit(reliabilities)),
        )
        expected_correct = (frequencies * posteriors) @ (votes > 0) + (
            frequencies * (1 - posteriors)
        ) @ (votes < 0)
        updated = (expected_correct + _PRIOR_WEIGHT * _PRIOR_RELIABILITY) / (
            frequencies @ (votes != 0) + _PRIOR_WEIGHT
        )
        reliabilities, previous = np.maximum(updated, 0.5), reliabilities
        if np.allclose(reliabilities, previous, rtol=0, atol=1e-9):
            break
    return reliabilities, posteriors


def _fit_span_kind(
    descriptors: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate labeler reliabilities for one span kind, then fit a logistic regression on the inferred labels."""
    is_base, votes, features = _build_model_inputs(descriptors)
    reliabilities, posteriors = estimate_reliabilities(
        votes, counts / max(counts.sum(), 1), is_base
    )

    # Base spans always count as PII, so train only on the other spans, weighted by label confidence.
    # A span without votes is unlabelled and uses the prior probability as its target.
    targets = np.where(votes.any(axis=1), posteriors >= 0.5, posteriors)
    features = features[~is_base]
    posteriors = posteriors[~is_base]
    targets = targets[~is_base]
    sample_weights = (
        np.abs(2 * posteriors - 1) * counts[~is_base] / max(counts[~is_base].sum(), 1)
    )
    prior = np.concatenate(
        [
            [logit(_PRIOR_POSITIVE_RATE)],
            logit(reliabilities),
            np.zeros(sum(FEATURE_CARDINALITIES)),
        ]
    )
    # Using an upper bound on the Hessian guarantees that every step reduces the loss.
    inverse_hessian_bound = np.linalg.inv(
        (features.T * sample_weights) @ features / 4 + _L2_PENALTY * np.eye(len(prior))
    )
    weights = np.zeros(len(prior))
    for _ in range(_MAX_STEPS):
        errors = sigmoid(features @ weights) - targets
        weights -= inverse_hessian_bound @ (
            (sample_weights * errors) @ features + _L2_PENALTY * (weights - prior)
        )
    return reliabilities, weights


@dataclass(frozen=True)
class SpanModel:
    """Labeler reliabilities and classifier weights, each with one row per span kind."""

    reliabilities: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, descriptors: np.ndarray, counts: np.ndarray) -> SpanModel:
        """Fit on distinct span descriptors and their counts. Kinds with no examples fall back to the priors."""
        descriptors = descriptors.reshape(
            -1, 2 + len(LABELERS) + len(FEATURE_CARDINALITIES)
        )
        kind_masks = (descriptors[:, 0] == kind for kind in range(len(KINDS)))
        return cls(
            *map(
                np.array,
                zip(
                    *(
                        _fit_span_kind(descriptors[mask], counts[mask])
                        for mask in kind_masks
                    )
                ),
            )
        )

    def scores(self, descriptors: np.ndarray) -> np.ndarray:
        """Return the probability that each span is PII. Base spans always score 1."""
        is_base, _, features = _build_model_inputs(descriptors)
        return np.where(
            is_base,
            1.0,
            sigmoid((features * self.weights[descriptors[:, 0]]).sum(axis=1)),
        )
