"""Sparse logistic regression on a bounded sample of rows."""

from typing import NamedTuple

import numpy as np

# Minimum G statistic against the target for a feature to be considered. About one in 2,000 passes by chance.
MIN_ASSOCIATION = 12.0

# Maximum number of features added to the active set in one pass.
_NEW_FEATURES_PER_PASS = 48

# Number of coordinate descent sweeps per Newton step.
_COORDINATE_DESCENT_SWEEPS = 12


class SparseBinaryMatrix(NamedTuple):
    """A binary matrix in coordinate (COO) format, stored as the indices of its nonzero entries."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        column_positions = np.full(self.shape[1], -1, np.int32)
        column_positions[columns] = np.arange(len(columns))
        selected = np.flatnonzero((column_positions >= 0)[self.columns])
        values = np.zeros((self.shape[0], len(columns)), np.float32)
        values[self.rows[selected], column_positions[self.columns[selected]]] = 1
        return values


class LogisticFit(NamedTuple):
    """A fitted model: the selected ``columns`` and their ``weights``, the dense weights, and each row's margin."""

    columns: np.ndarray
    weights: np.ndarray
    dense_weights: np.ndarray
    margins: np.ndarray


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def fit_logistic(
    features: SparseBinaryMatrix,
    dense: np.ndarray,
    target: np.ndarray,
    train_mask: np.ndarray,
    max_features: int,
    l1: float,
    l2: float,
) -> LogisticFit:
    """Minimise the elastic-net penalised log loss over the ``train_mask`` rows. ``dense`` inputs have no L1 penalty.

    Each pass adds the associated features whose gradient most exceeds the penalty to the active set, refits, and drops
    those with zero weight. Fitting stops when the loss no longer improves or ``max_features`` are selected.
    """
    is_associated = (_g_statistic(features, target, train_mask) >= MIN_ASSOCIATION)[
        features.columns
    ]
    features = SparseBinaryMatrix(
        features.rows[is_associated], features.columns[is_associated], features.shape
    )
    num_dense = dense.shape[1]
    columns = np.empty(0, np.int64)
    inputs = dense.astype(np.float32)
    weights = np.zeros(num_dense)
    previous_loss = np.inf
    while True:
        penalties = np.where(np.arange(len(weights)) < num_dense, 0, l1)
        weights, loss = _proximal_newton(
            inputs[train_mask], target[train_mask], weights, penalties, l2
        )
        is_active = (weights != 0) | (penalties == 0)
        columns = columns[is_active[num_dense:]]
        inputs = inputs[:, is_active]
        weights = weights[is_active]

        margins = inputs @ weights.astype(np.float32)
        probabilities = sigmoid(margins)
        gradient = _column_sums(features, (probabilities - target) * train_mask)
        curvature = _column_sums(
            features, probabilities * (1 - probabilities) * train_mask
        )
        gains = np.maximum(np.abs(gradient) - l1, 0) ** 2 / (curvature + 1)
        gains[columns] = 0
        candidates = np.flatnonzero(gains)
        new_columns = candidates[
            np.argsort(-gains[candidates], kind="stable")[
                : min(_NEW_FEATURES_PER_PASS, max_features - len(columns))
            ]
        ]
        if not len(new_columns) or loss > previous_loss * 0.98:
            return LogisticFit(
                columns, weights[num_dense:], weights[:num_dense], margins
            )
        columns = np.concatenate([columns, new_columns])
        inputs = np.hstack([inputs, features.dense(new_columns)])
        weights = np.concatenate([weights, np.zeros(len(new_columns))])
        previous_loss = loss


def _g_statistic(
    features: SparseBinaryMatrix, target: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Compute the G statistic of each feature's 2x2 contingency table with the target."""

    def log_likelihood(positive: np.ndarray, total: np.ndarray) -> np.ndarray:
        return sum(
            count * np.log(np.maximum(count, 1) / np.maximum(total, 1))
            for count in (positive, total - positive)
        )

    num_positives = (target * train_mask).sum()
    num_rows = train_mask.sum()
    positive_counts = _column_sums(features, target * train_mask)
    total_counts = _column_sums(features, train_mask)
    split_log_likelihood = log_likelihood(
        positive_counts, total_counts
    ) + log_likelihood(num_positives - positive_counts, num_rows - total_counts)
    return 2 * (split_log_likelihood - log_likelihood(num_positives, num_rows))


def _column_sums(features: SparseBinaryMatrix, row_values: np.ndarray) -> np.ndarray:
    sums = np.zeros(features.shape[1])
    chunk_size = 1 << 20
    for start in range(0, len(features.rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        sums += np.bincount(
            features.columns[chunk], row_values[features.rows[chunk]], len(sums)
        )
    return sums


def _proximal_newton(
    inputs: np.ndarray,
    target: np.ndarray,
    weights: np.ndarray,
    l1: np.ndarray,
    l2: float,
) -> tuple[np.ndarray, float]:
    def objective(candidate: np.ndarray) -> float:
        margins = (inputs @ candidate.astype(np.float32)).astype(np.float64)
        penalty = l1 @ np.abs(candidate) + l2 / 2 * candidate @ candidate
        return (np.logaddexp(0, margins) - target * margins).sum() + penalty

    loss = objective(weights)
    while True:
        probabilities = sigmoid(inputs @ weights.astype(np.float32))
        gradient = (probabilities - target).astype(np.float32) @ inputs + l2 * weights
        scaled_inputs = inputs * np.sqrt(probabilities * (1 - probabilities))[:, None]
        step = (
            _solve_lasso(
                scaled_inputs.T @ scaled_inputs + l2 * np.eye(len(weights)),
                gradient,
                weights,
                l1,
            )
            - weights
        )
        while (new_loss := objective(weights + step)) > loss and np.abs(
            step
        ).max() > 1e-6:
            step /= 2
        if loss - new_loss <= 1e-4 * loss:
            return weights + step, new_loss
        weights, loss = weights + step, new_loss


def _solve_lasso(
    hessian: np.ndarray,
    gradient: np.ndarray,
    initial_weights: np.ndarray,
    l1: np.ndarray,
) -> np.ndarray:
    """Run coordinate descent on the L1-penalised quadratic approximation of the loss around ``initial_weights``."""
    weights = initial_weights.copy()
    gradient = gradient.copy()
    for _ in range(_COORDINATE_DESCENT_SWEEPS):
        for index, row in enumerate(hessian):
            rho = weights[index] * row[index] - gradient[index]
            delta = (
                np.copysign(max(abs(rho) - l1[index], 0), rho) / row[index]
                - weights[index]
            )
            if delta:
                weights[index] += delta
                gradient += delta * row
    return weights
