"""Multiple-instance learning: a bag is positive if any of its instances is positive.

Each instance has a logistic score, and a bag's score is their noisy-or, 1 - prod(1 - p). Only bags
are labelled. Weights are non-negative, so adding features never lowers an instance's score.

A leak term shared by all bags accounts for positive bags that no feature explains. Absorbing these
into the instance bias instead would classify every sufficiently large bag as positive.
"""

from collections.abc import Iterable, Sequence

import numpy as np

STEPS = 250
LEARNING_RATE = 0.4
# Logit of an instance with no features. A bag needs over two million of these to score positive.
BIAS = -15.0

# An instance is encoded as its occurrence count in the bag, followed by its feature indexes.
Instance = Sequence[int]


def fit_noisy_or(
    bags: Iterable[tuple[bool, Sequence[Instance]]], penalties: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit the leak, as -log(1 - p), and the weights by maximum likelihood using projected Adam.

    Args:
        bags: A (label, instances) pair for each bag.
        penalties: Elastic-net regularization strength for each feature's weight.
    """
    bags = [(label, instances) for label, instances in bags if instances]
    labels = np.array([label for label, _ in bags], bool)
    instances = [instance for _, bag in bags for instance in bag]
    bag_ids = np.repeat(np.arange(len(bags)), [len(bag) for _, bag in bags])
    counts = np.array([instance[0] for instance in instances])
    features = np.array(
        [feature for instance in instances for feature in instance[1:]], np.intp
    )
    instance_ids = np.repeat(
        np.arange(len(instances)), [len(instance) - 1 for instance in instances]
    )

    def compute_gradient(leak: float, weights: np.ndarray) -> np.ndarray:
        """Return the loss gradient with respect to log(leak), followed by each weight."""
        logits = BIAS + np.bincount(instance_ids, weights[features], len(instances))
        hazards = np.logaddexp(0, logits)
        bag_hazards = leak + np.bincount(bag_ids, counts * hazards, len(bags))
        bag_grad = np.where(labels, -1 / np.expm1(bag_hazards.clip(max=50)), 1)
        instance_grad = bag_grad[bag_ids] * counts * -np.expm1(-hazards)
        weight_grad = np.bincount(features, instance_grad[instance_ids], len(weights))
        return np.append(
            leak * bag_grad.sum() - 1,
            weight_grad + penalties * (1 - 2 * weights / BIAS),
        )

    # Initialize the leak near zero so that positive bags are attributed to features first.
    params = np.append(2 * BIAS, np.zeros(len(penalties)))
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, STEPS + 1):
        grad = compute_gradient(np.exp(params[0]), params[1:])
        first_moment += (grad - first_moment) / min(step, 5)
        second_moment += (grad**2 - second_moment) / min(step, 10)
        params -= (
            LEARNING_RATE
            * (1 - step / STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-6)
        )
        params[1:] = params[1:].clip(0)
    return float(np.exp(params[0])), params[1:]
