"""Linear baseline: class-weighted multinomial logistic regression on the cleaned features.

Adjacent lags are almost collinear, so MLlib's L-BFGS needs hundreds of passes over the data to converge.
With only 123 parameters, tasks can also aggregate the exact Hessian, and Newton's method needs about six passes.
A model is a matrix with one row per class: the intercept followed by 40 coefficients.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.defaults import CLASS_WEIGHTS, FEATURES, LABELS
from tickloom.functions.features import feature_array
from tickloom.learning.batches import Examples, sum_over_tasks
from tickloom.learning.training import count_classes

# Objective = weighted mean loss + L2_PENALTY * sum of squared coefficients.
L2_PENALTY = 0.005
MODEL_SHAPE = (len(LABELS), 1 + len(FEATURES))
# Stop when the next step's predicted decrease in the objective is below this tolerance.
TOLERANCE = 1e-10
MAX_ITERATIONS = 100


def linear_logits(model: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the three logits for each row; -inf for a class that was absent from the training data."""
    return features @ model[:, 1:].T + model[:, 0]


def fit_linear(df: DataFrame, penalty: float = L2_PENALTY) -> np.ndarray:
    """Fit the baseline to convergence. A class that does not occur in `df` gets probability 0."""
    weighted_counts = np.multiply(count_classes(df), CLASS_WEIGHTS)
    train_df = df.where(col("target").isin(*LABELS)).select(
        feature_array().alias("features"), "target"
    )
    model = np.zeros(MODEL_SHAPE)
    l2_diagonal = np.full(MODEL_SHAPE, 2 * penalty)
    model[:, 0] = np.log(
        weighted_counts,
        out=np.full(len(weighted_counts), -np.inf),
        where=weighted_counts > 0,
    )
    l2_diagonal[:, 0] = 0

    best_loss, step = np.inf, np.zeros(MODEL_SHAPE)
    for _ in range(MAX_ITERATIONS):
        candidate = model - step
        loss, grad, hessian = (
            total / weighted_counts.sum()
            for total in _loss_and_derivatives(train_df, candidate)
        )
        loss += penalty * np.square(candidate[:, 1:]).sum()
        if loss > best_loss:
            step /= 2
            continue
        grad[:, 1:] += 2 * penalty * candidate[:, 1:]
        # Softmax is invariant to adding a constant to all intercepts, so the Hessian is singular.
        newton_step = np.linalg.lstsq(
            hessian + np.diag(l2_diagonal.ravel()), grad.ravel(), rcond=1e-12
        )[0]
        model = candidate
        best_loss = loss
        step = newton_step.reshape(MODEL_SHAPE)
        if np.vdot(grad, step) < TOLERANCE:
            return model - step
    raise ArithmeticError(
        f"the linear baseline did not converge in {MAX_ITERATIONS} passes"
    )


def _loss_and_derivatives(
    df: DataFrame, model: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the class-weighted loss summed over all rows, with its gradient and Hessian."""

    def aggregate_partition(examples: Examples) -> np.ndarray:
        loss = 0.0
        grad = np.zeros(MODEL_SHAPE)
        hessian = np.zeros(MODEL_SHAPE + MODEL_SHAPE)
        for features, targets in examples:
            inputs = np.c_[np.ones(len(targets)), features]
            weights = np.take(CLASS_WEIGHTS, targets)
            logits = linear_logits(model, features)
            log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
            probs = np.exp(log_probs)
            one_hot = targets[:, None] == LABELS
            loss -= weights @ log_probs[one_hot]
            grad += (probs - one_hot).T * weights @ inputs
            for i, j in combinations_with_replacement(LABELS, 2):
                hessian[i, :, j] += (
                    inputs.T
                    * (weights * probs[:, i] * ((i == j) - probs[:, j]))
                    @ inputs
                )
                hessian[j, :, i] = hessian[i, :, j]
        return np.r_[loss, grad.ravel(), hessian.ravel()]

    loss, grad, hessian = np.split(
        sum_over_tasks(df, aggregate_partition), [1, 1 + model.size]
    )
    return loss[0], grad.reshape(MODEL_SHAPE), hessian.reshape(model.size, model.size)
