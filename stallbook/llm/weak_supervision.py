"""Weak supervision: train a classifier from labeler votes, without ground-truth labels.

Candidates with identical votes and features are interchangeable, so both the label model and the
classifier are fitted on distinct combinations weighted by count. The number of combinations stays
small regardless of corpus size.
"""

from dataclasses import dataclass

import numpy as np

# Weight of a labeler's prior reliability, as a pseudo-count of votes.
PRIOR_VOTES = 20
# Labelers are assumed to be better than chance, but never perfect.
RELIABILITY_RANGE = (0.55, 0.99)
# Probability assigned to a candidate when every labeler abstains.
UNSUPPORTED_PROBABILITY = 0.02

_MAX_STEPS = 500
_PRIOR_BIAS = -0.5


@dataclass(frozen=True)
class WeakModel:
    """Labeler reliabilities and the logistic classifier trained on the resulting soft labels.

    ``weights`` are ordered as positive votes, negative votes, then additional features.
    """

    reliabilities: tuple[float, ...]
    bias: float
    weights: tuple[float, ...]


def fit_weak_model(
    features: np.ndarray, counts: np.ndarray, prior_reliabilities: np.ndarray
) -> WeakModel:
    """Fit on binary features ordered like the weights. Empty input returns the prior model."""
    num_labelers = len(prior_reliabilities)
    votes = features[:, :num_labelers] - features[:, num_labelers : 2 * num_labelers]
    reliabilities = estimate_reliabilities(votes, counts, prior_reliabilities)
    targets = np.where(
        votes.any(axis=1),
        _logistic(votes @ _logit(reliabilities)),
        UNSUPPORTED_PROBABILITY,
    )

    extra_feature_prior = np.zeros(features.shape[1] - 2 * num_labelers)
    prior = np.hstack(
        [
            _PRIOR_BIAS,
            _logit(reliabilities),
            -_logit(reliabilities),
            extra_feature_prior,
        ]
    )
    inputs = np.column_stack([np.ones(len(features)), features])
    bias, *weights = _fit_logistic(inputs, targets, counts, prior).tolist()
    return WeakModel(tuple(reliabilities.tolist()), bias, tuple(weights))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, prior_reliabilities: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation.

    Votes are 1, -1, or 0 to abstain. Uses the Dawid-Skene model (1979) with one reliability per
    labeler and a uniform class prior. Rows with fewer than two votes carry no information about
    reliability and are skipped.
    """
    has_overlap = np.count_nonzero(votes, axis=1) > 1
    votes = votes[has_overlap]
    counts = counts[has_overlap]
    reliabilities = prior_reliabilities
    for _ in range(_MAX_STEPS):
        posterior = _logistic(votes @ _logit(reliabilities))[:, None]
        expected_correct = counts @ (
            (votes > 0) * posterior + (votes < 0) * (1 - posterior)
        )
        estimate = (expected_correct + PRIOR_VOTES * prior_reliabilities) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = estimate.clip(*RELIABILITY_RANGE)
        if np.allclose(previous, reliabilities, rtol=0, atol=1e-7):
            break
    return reliabilities


def _fit_logistic(
    inputs: np.ndarray, targets: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression on soft targets, with a unit Gaussian prior around ``prior``.

    Uses Newton's method with a fixed upper bound on the Hessian to prevent overshooting.
    """
    hessian_bound = inputs.T @ (inputs * counts[:, None]) / 4 + np.eye(len(prior))
    inverse_hessian = np.linalg.inv(hessian_bound)
    weights = prior
    for _ in range(_MAX_STEPS):
        gradient = (
            inputs.T @ (counts * (_logistic(inputs @ weights) - targets))
            + weights
            - prior
        )
        weights = weights - inverse_hessian @ gradient
    return weights


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
