"""Non-negative positive-unlabelled learning (Kiryo et al., 2017) of a linear model on sparse features."""

from dataclasses import dataclass

import numpy as np

_STEPS = 400
_LEARNING_RATE = 0.2
# Decay rates for Adam's first and second moment estimates (beta1 and beta2).
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.99


@dataclass(frozen=True)
class Examples:
    """Sparse feature matrix of `count` examples, stored in COO format as `rows`, `features` and `values`."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray
    count: int

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the log-odds of each example. The last weight is the bias."""
        return (
            np.bincount(self.rows, weights[self.features] * self.values, self.count)
            + weights[-1]
        )

    def mean_gradient(self, margin_grads: np.ndarray, num_params: int) -> np.ndarray:
        """Return the gradient of the mean loss, given the loss derivative at each example's margin."""
        feature_grads = np.bincount(
            self.features, margin_grads[self.rows] * self.values, num_params - 1
        )
        return np.append(feature_grads, margin_grads.sum()) / self.count


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def logistic_risks(
    weights: np.ndarray, positive: Examples, unlabelled: Examples, prior: float
) -> tuple[float, float]:
    """Estimate the logistic risk of the positive class and of the unobserved negative class.

    `prior` is the fraction of unlabelled examples that are positive. The negative risk is therefore the risk of
    classifying all unlabelled examples as negative, minus `prior` times that of classifying positives as negative.
    """
    pos_margins = positive.margins(weights)
    unlabelled_margins = unlabelled.margins(weights)
    neg_risk = (
        np.logaddexp(0, unlabelled_margins).mean()
        - prior * np.logaddexp(0, pos_margins).mean()
    )
    return prior * np.logaddexp(0, -pos_margins).mean(), neg_risk


def fit(
    positive: Examples,
    unlabelled: Examples,
    prior: float,
    features: int,
    penalty: float,
) -> np.ndarray:
    """Fit `features` weights and a bias by minimising the risk plus the L2 term `penalty * weight ** 2 / 2`.

    The estimated negative risk only drops below zero when the model overfits. When it does, the update performs
    gradient ascent on that risk instead of gradient descent on the total risk.
    """
    dim = features + 1
    weights = np.append(np.zeros(dim - 1), np.log(prior / (1 - prior)))
    first_moment = np.zeros(dim)
    second_moment = np.zeros(dim)
    for step in range(1, _STEPS + 1):
        pos_probs = sigmoid(positive.margins(weights))
        unlabelled_probs = sigmoid(unlabelled.margins(weights))
        neg_risk_grad = unlabelled.mean_gradient(
            unlabelled_probs, dim
        ) - prior * positive.mean_gradient(pos_probs, dim)
        if logistic_risks(weights, positive, unlabelled, prior)[1] < 0:
            grad = -neg_risk_grad
        else:
            grad = prior * positive.mean_gradient(pos_probs - 1, dim) + neg_risk_grad
        grad[:-1] += penalty * weights[:-1]

        first_moment += (1 - _MOMENTUM) * (grad - first_moment)
        second_moment += (1 - _SQUARE_MOMENTUM) * (grad**2 - second_moment)
        denominator = np.sqrt(second_moment / (1 - _SQUARE_MOMENTUM**step)) + 1e-12
        weights -= (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * first_moment
            / (1 - _MOMENTUM**step)
            / denominator
        )
    return weights
