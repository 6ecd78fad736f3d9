"""Weak supervision models trained on labeling function votes, without ground truth labels.

Both models are fitted to counts of distinct patterns, which Spark aggregates over all rows. The
number of patterns is bounded by the labeling functions and features, not by the dataset size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Priors for accuracy and positive class rate, and their weight as a pseudo-count.
PRIOR_ACCURACY = 0.85
PRIOR_SHARE = 0.1
PRIOR_WEIGHT = 20
# Assume each labeling function is better than chance but never perfect.
ACCURACY_RANGE = 0.55, 0.99


@dataclass(frozen=True)
class LabelModel:
    """Estimated accuracy per labeling function and positive class probability per vote pattern."""

    accuracies: np.ndarray
    posteriors: np.ndarray


def fit_label_model(
    votes: np.ndarray,
    group_ids: np.ndarray,
    counts: np.ndarray,
    anchor_labels: np.ndarray,
    max_iter: int = 500,
) -> LabelModel:
    """Estimate labeling function accuracies by expectation-maximization (Dawid and Skene, 1979).

    Each row of ``votes`` holds 1, -1 or 0 (abstain) per labeling function, and ``counts`` gives its
    frequency. Each group in ``group_ids`` has its own class prior. Some rows have fixed labels to
    anchor the classes: ``anchor_labels`` of 1 or -1 mark a row as positive or negative, and any
    other row with no positive vote is negative.
    """
    has_positive_evidence = (votes > 0).any(axis=1) | (anchor_labels > 0)
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    class_priors = np.full(group_ids.max(initial=0) + 1, PRIOR_SHARE)
    posteriors = np.zeros(len(votes))
    for _ in range(max_iter):
        prev_posteriors = posteriors
        log_odds = _logit(class_priors)[group_ids] + votes @ _logit(accuracies)
        posteriors = np.where(
            anchor_labels != 0,
            anchor_labels > 0,
            _sigmoid(log_odds) * has_positive_evidence,
        )
        if np.allclose(posteriors, prev_posteriors, rtol=0, atol=1e-9):
            break
        correct_counts = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        accuracies = _smoothed_rate(
            correct_counts, counts @ (votes != 0), PRIOR_ACCURACY
        ).clip(*ACCURACY_RANGE)
        positive_counts, candidate_counts = (
            np.bincount(group_ids, counts * x)
            for x in (posteriors, has_positive_evidence)
        )
        class_priors = _smoothed_rate(positive_counts, candidate_counts, PRIOR_SHARE)
    return LabelModel(accuracies, posteriors)


def fit_classifier(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    l2_penalty: float = 0.01,
) -> np.ndarray:
    """Fit a ridge logistic regression to soft labels by Newton's method and return its weights."""

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (
            counts @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + l2_penalty * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    while True:
        probabilities = _sigmoid(features @ weights)
        gradient = (
            features.T @ (counts * (probabilities - labels)) + l2_penalty * weights
        )
        hessian = (
            features.T * (counts * probabilities * (1 - probabilities))
        ) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient)
        next_weights = min(
            (weights - step / 2**halvings for halvings in range(10)), key=compute_loss
        )
        if compute_loss(next_weights) >= compute_loss(weights) * (1 - 1e-9):
            return weights
        weights = next_weights


def _smoothed_rate(
    successes: np.ndarray, trials: np.ndarray, prior: float
) -> np.ndarray:
    return (successes + PRIOR_WEIGHT * prior) / (trials + PRIOR_WEIGHT)


def _logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
