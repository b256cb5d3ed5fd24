"""Linear SVM and logistic regression on a few hundred dense features, using damped Newton steps."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from growthflow.llm.training import as_matrix, sum_over

_MAX_STEPS = 30
_STEP_SIZES = 0.7 ** np.arange(16)


def fit_svm(
    examples: DataFrame, n_features: int, cost: float, tolerance: float = 0.01
) -> np.ndarray:
    """Fit a linear SVM, minimizing half the squared L2 norm plus ``cost`` times squared hinge loss.

    Each iteration makes two passes over the data, aggregating on the executors: one to compute the
    Newton direction and one for a line search, since full steps are not guaranteed to converge.

    Args:
        examples: Rows with a ``label`` of 0 or 1 and ``features`` packed as float16 bytes.
        n_features: The number of features.
        cost: The weight of the loss term (the SVM's C parameter).
        tolerance: Stop once the relative improvement predicted by the quadratic approximation is
            at most this value.
    """

    def compute_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
        features, signs = _extract_features_and_signs(batch)
        is_support = signs * (features @ weights.astype(np.float32)) < 1
        support_vectors = features[is_support].astype(np.float64)
        return np.vstack(
            [support_vectors.T @ support_vectors, signs[is_support] @ support_vectors]
        )

    def compute_losses(batch: pa.RecordBatch) -> np.ndarray:
        features, signs = _extract_features_and_signs(batch)
        margins = signs * (candidates.astype(np.float32) @ features.T)
        return (np.maximum(1 - margins, 0) ** 2).sum(axis=1)

    weights = np.zeros(n_features)
    for _ in range(_MAX_STEPS):
        sums = (
            2
            * cost
            * sum_over(examples, compute_normal_equations).reshape(
                n_features + 1, n_features
            )
        )
        hessian = np.eye(n_features) + sums[:-1]
        direction = np.linalg.solve(hessian, sums[-1]) - weights
        candidates = weights + np.outer(_STEP_SIZES, direction)
        objective = (candidates**2).sum(axis=1) / 2 + cost * sum_over(
            examples, compute_losses
        )
        weights = candidates[objective.argmin()]
        if direction @ hessian @ direction / 2 <= tolerance * objective.min():
            break
    return weights


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, sample_weight: np.ndarray
) -> np.ndarray:
    """Fit weighted logistic regression with an L2 penalty of 1 on a bounded in-memory sample."""
    weights = np.zeros(features.shape[1])
    signs = 2 * labels - 1
    for _ in range(_MAX_STEPS):
        probs = sigmoid(features @ weights)
        hessian = (features.T * (sample_weight * probs * (1 - probs))) @ features
        gradient = features.T @ (sample_weight * (probs - labels)) + weights
        direction = -np.linalg.solve(hessian + np.eye(len(weights)), gradient)
        candidates = weights + np.outer(_STEP_SIZES, direction)
        losses = np.logaddexp(0, -signs * (candidates @ features.T)) @ sample_weight
        weights = candidates[(losses + (candidates**2).sum(axis=1) / 2).argmin()]
    return weights


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(values / 2))


def _extract_features_and_signs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return as_matrix(batch["features"], np.float16), 2 * batch["label"].to_numpy() - 1
