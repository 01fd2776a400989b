"""A linear classifier trained on positive and unlabelled (PU) examples with the non-negative risk estimator.

The unlabelled data contains positives at a known rate, the class prior. The negative risk is therefore the risk of
classifying all unlabelled examples as negative, minus the prior times that of classifying the positives as negative.
Overfitting drives this estimate below zero, so it is clipped at zero, and training uses gradient ascent while it is
negative (Kiryo, Niu, du Plessis and Sugiyama, "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MOMENTUM, _SCALE_DECAY = 0.9, 0.999
_MAX_BIAS = -1.0


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    n_rows: int
    n_columns: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def margins(self, model: np.ndarray) -> np.ndarray:
        """Compute the linear model's margin for each row. The last element of `model` is the bias."""
        return (
            np.bincount(self.rows, self.values * model[self.columns], self.n_rows)
            + model[-1]
        )

    def mean_gradient(self, margin_gradients: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean loss from each row's loss derivative with respect to its margin."""
        weight_gradients = np.bincount(
            self.columns, self.values * margin_gradients[self.rows], self.n_columns
        )
        return np.append(weight_gradients, margin_gradients.sum()) / self.n_rows


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(margins / 2))


def bias_from_prior(prior: float) -> float:
    """Return the initial bias: the log odds of the prior, capped at `_MAX_BIAS`."""
    return min(float(np.log((prior + 1e-9) / (1 - prior + 1e-9))), _MAX_BIAS)


def fit_non_negative_pu(
    positives: SparseRows,
    unlabelled: SparseRows,
    prior: float,
    l1: float = 1e-4,
    n_steps: int = 300,
    learning_rate: float = 0.1,
) -> np.ndarray:
    """Fit the weights and bias with Adam, minimising the non-negative risk under the sigmoid loss.

    Weights are constrained to be non-negative, so that other content can never outweigh an example's positive features.
    The bias is kept negative, so that an example with no evidence is not classified as positive, whatever the prior.
    """
    model = np.append(np.zeros(positives.n_columns), bias_from_prior(prior))
    first_moment = second_moment = 0.0
    for step in range(1, n_steps + 1):
        positive_scores = sigmoid(positives.margins(model))
        unlabelled_scores = sigmoid(unlabelled.margins(model))
        positive_gradient = prior * positives.mean_gradient(
            positive_scores * (1 - positive_scores)
        )
        negative_risk = unlabelled_scores.mean() - prior * positive_scores.mean()
        gradient = (
            unlabelled.mean_gradient(unlabelled_scores * (1 - unlabelled_scores))
            - positive_gradient
        )
        gradient = gradient - positive_gradient if negative_risk >= 0 else -gradient
        gradient[:-1] += l1

        first_moment = _MOMENTUM * first_moment + (1 - _MOMENTUM) * gradient
        second_moment = _SCALE_DECAY * second_moment + (1 - _SCALE_DECAY) * gradient**2
        model -= (
            learning_rate
            * first_moment
            / (1 - _MOMENTUM**step)
            / (np.sqrt(second_moment / (1 - _SCALE_DECAY**step)) + 1e-12)
        )
        model[:-1], model[-1] = np.maximum(model[:-1], 0), min(model[-1], _MAX_BIAS)
    return model
