"""Calibrated logistic regression for training sets that fit in memory."""

from dataclasses import dataclass

import numpy as np

_FOLDS = 3
_RIDGE = 0.1
_MAX_STEPS = 50


@dataclass(frozen=True)
class LinearModel:
    """Linear model that predicts log-odds from features."""

    weights: np.ndarray
    bias: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the Laplace-smoothed log-odds of a positive label."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def fit_calibrated(
    features: np.ndarray,
    labels: np.ndarray,
    pseudo_features: np.ndarray,
    pseudo_labels: np.ndarray,
    pseudo_weight: float,
) -> LinearModel:
    """Fit on true labels and pseudo-labels, then calibrate with Platt scaling.

    Calibration uses out-of-fold predictions for the true labels only. Falls back to the prior if
    either class has too few labels for cross-validation or the model is no better than chance.
    """
    prior = LinearModel(np.zeros(features.shape[1]), prior_log_odds(labels))
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    if min(num_positive, num_negative) < _FOLDS:
        return prior

    samples = np.vstack([features, pseudo_features])
    targets = np.append(labels, pseudo_labels)
    sample_weights = np.append(
        np.ones(len(labels)), np.full(len(pseudo_labels), pseudo_weight)
    )
    fold_ids = np.full(len(samples), -1)
    fold_ids[np.argsort(labels, kind="stable")] = np.arange(len(labels)) % _FOLDS
    oof_logits = np.zeros(len(samples))
    for holdout in (fold_ids == fold for fold in range(_FOLDS)):
        oof_logits[holdout] = _fit(
            samples[~holdout], targets[~holdout], sample_weights[~holdout]
        )(samples[holdout])

    smoothed_labels = np.where(
        labels > 0, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    calibrator = _fit(
        oof_logits[: len(labels), None], smoothed_labels, np.ones(len(labels))
    )
    model = _fit(samples, targets, sample_weights)
    slope = calibrator.weights[0]
    return (
        LinearModel(slope * model.weights, slope * model.bias + calibrator.bias)
        if slope > 0
        else prior
    )


def _fit(
    features: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
) -> LinearModel:
    """Minimize the weighted log-loss with a ridge penalty using damped Newton steps."""
    design_matrix = np.column_stack([features, np.ones(len(features))])
    ridge = np.append(np.full(features.shape[1], _RIDGE), 1e-6)

    def compute_loss(coefficients: np.ndarray) -> float:
        logits = design_matrix @ coefficients
        return (
            sample_weights @ (np.logaddexp(0, logits) - targets * logits)
            + ridge @ coefficients**2 / 2
        )

    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_STEPS):
        probs = (1 + np.tanh(design_matrix @ coefficients / 2)) / 2
        gradient = (
            design_matrix.T @ (sample_weights * (probs - targets))
            + ridge * coefficients
        )
        weighted_design = (
            design_matrix * np.sqrt(sample_weights * probs * (1 - probs))[:, None]
        )
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(ridge), gradient
        )
        current_loss = compute_loss(coefficients)
        if gradient @ step < 1e-4 * current_loss:
            break
        while compute_loss(coefficients - step) > current_loss:
            step /= 2
        coefficients -= step
    return LinearModel(coefficients[:-1], float(coefficients[-1]))
