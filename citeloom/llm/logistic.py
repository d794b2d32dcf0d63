"""Calibrated logistic regression on a bounded sample of sparse rows.

All features are eligible for a weight. An elastic-net penalty keeps most weights at zero, so that
noise from the many words of a long text does not accumulate in its score. The active-set solver
optimises the non-zero weights plus the features that most violate the optimality (KKT) conditions,
and stops only when no feature outside the active set violates them.
"""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from citeloom.llm.batches import lengths_to_offsets, split_ranges_by_size, concat_ranges

# The indices and values of a row's non-zero features.
SparseRow = tuple[np.ndarray, np.ndarray]

LASSO, RIDGE = 1.0, 1.0
# Below this class size, both penalties are scaled down proportionally so they do not dominate.
_MIN_ROWS = 10
_CALIBRATION_RIDGE = 0.1

_N_FOLDS = 3
_INITIAL_FEATURES = 128
_ENTRIES_PER_BATCH = 1 << 16
_LBFGS_HISTORY_SIZE = 12
# A fit has converged when no component of the pseudo-gradient exceeds this in magnitude.
_CONVERGENCE_TOLERANCE = 0.02


@dataclass(frozen=True)
class Classifier:
    """A linear classifier whose score is the log odds of the positive class."""

    weights: np.ndarray
    bias: float

    def score(self, row: SparseRow) -> float:
        indices, values = row
        return float(self.weights.take(indices) @ values) + self.bias

    def probability(self, row: SparseRow) -> float:
        return float(_sigmoid(self.score(row)))


@dataclass(frozen=True)
class Columns:
    """A compressed sparse column (CSC) matrix. Entries of ``features[j]`` start at ``bounds[j]``."""

    shape: tuple[int, int]
    features: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[SparseRow], n_features: int) -> "Columns":
        counts = np.zeros(n_features, np.int32)
        for indices, _ in rows:
            counts[indices] += 1
        cursors = lengths_to_offsets(counts)
        row_indices = np.empty(cursors[-1], np.min_scalar_type(len(rows)))
        data = np.empty(cursors[-1], np.float32)
        for i, (indices, values) in enumerate(rows):
            positions = cursors[indices]
            row_indices[positions], data[positions], cursors[indices] = (
                i,
                values,
                positions + 1,
            )
        features = np.flatnonzero(counts)
        return cls(
            (len(rows), n_features),
            features,
            lengths_to_offsets(counts[features]),
            row_indices,
            data,
        )

    def take(self, columns: np.ndarray) -> "Columns":
        counts = self.bounds[columns + 1] - self.bounds[columns]
        positions = concat_ranges(self.bounds[columns], counts)
        entries = self.rows[positions].astype(np.intp), self.values[positions]
        return Columns(
            self.shape, self.features[columns], lengths_to_offsets(counts), *entries
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        products = weights.repeat(np.diff(self.bounds)) * self.values
        return np.bincount(self.rows, products, self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        sums = np.empty(len(self.features))
        for start, stop in split_ranges_by_size(
            np.diff(self.bounds), _ENTRIES_PER_BATCH
        ):
            batch = slice(self.bounds[start], self.bounds[stop])
            products = vector.take(self.rows[batch]) * self.values[batch]
            sums[start:stop] = np.add.reduceat(
                products, self.bounds[start:stop] - batch.start
            )
        return sums


def fit(inputs: Columns, labels: np.ndarray) -> Classifier | None:
    """Fit a classifier to 0/1 ``labels`` (NaN is unlabelled), or return None if a class is missing.

    The model is calibrated on out-of-fold scores. A class with a single row cannot be held out, so
    in that case calibration falls back to in-sample scores.
    """
    is_positive = labels == 1
    is_negative = labels == 0
    if not (n_minority := min(is_positive.sum(), is_negative.sum())):
        return None
    is_labelled = is_positive | is_negative
    weights, bias, scores = fit_logistic_regression(inputs, is_positive, is_labelled)
    folds = (
        np.where(is_positive, np.cumsum(is_positive), np.cumsum(is_negative)) % _N_FOLDS
    )
    for fold in range(_N_FOLDS if n_minority > 1 else 0):
        *_, fold_scores = fit_logistic_regression(
            inputs, is_positive, is_labelled & (folds != fold), (weights, bias)
        )
        scores[folds == fold] = fold_scores[folds == fold]
    slope, intercept = calibrate(scores[is_labelled], is_positive[is_labelled])
    dense_weights = np.zeros(inputs.shape[1], np.float32)
    dense_weights[inputs.features] = slope * weights
    return Classifier(dense_weights, slope * bias + intercept)


def calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map scores to log odds by Platt scaling (Platt, 1999).

    Scores that are uninformative or negatively correlated with the labels get a slope of zero, so
    every row is assigned the class prior.
    """
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    score_column = Columns.of([([0], [score]) for score in scores], 1)
    loss_fn = _make_log_loss(
        score_column, targets, np.ones(len(scores)), _CALIBRATION_RIDGE
    )
    slope, intercept = _descend(loss_fn, np.zeros(2), np.zeros(2)).tolist()
    return (
        (slope, intercept)
        if slope > 0
        else (0.0, float(np.log(n_positive / n_negative)))
    )


def fit_logistic_regression(
    inputs: Columns,
    labels: np.ndarray,
    train_mask: np.ndarray,
    warm_start: tuple | None = None,
) -> tuple[np.ndarray, float, np.ndarray]:
    """Minimise the penalised loss on ``train_mask``; return weights, bias and scores for all rows."""
    positive_rate = labels[train_mask].mean()
    penalty_scale = min(
        train_mask.sum() * min(positive_rate, 1 - positive_rate) / _MIN_ROWS, 1
    )
    weights, bias = warm_start or (
        np.zeros(len(inputs.features)),
        np.log(positive_rate / (1 - positive_rate)),
    )
    weights, active_set = weights.copy(), np.flatnonzero(weights)
    while True:
        active_inputs = inputs.take(active_set)
        l1_penalties = np.append(np.full(len(active_set), penalty_scale * LASSO), 0)
        loss_fn = _make_log_loss(
            active_inputs, labels, train_mask, penalty_scale * RIDGE
        )
        solution = _descend(loss_fn, np.append(weights[active_set], bias), l1_penalties)
        weights[active_set], bias = solution[:-1], float(solution[-1])
        scores = active_inputs.times(weights[active_set]) + bias
        violations = (
            np.abs(inputs.transposed_times(train_mask * (_sigmoid(scores) - labels)))
            - penalty_scale * LASSO
        )
        violations[active_set] = 0
        if not len(
            violators := np.flatnonzero(violations > 2 * _CONVERGENCE_TOLERANCE)
        ):
            return weights, bias, scores
        active_set = np.flatnonzero(weights)
        ranked_violators = violators[np.argsort(-violations[violators], kind="stable")]
        active_set = np.union1d(
            active_set, ranked_violators[: max(2 * len(active_set), _INITIAL_FEATURES)]
        )


def _make_log_loss(
    inputs: Columns, targets: np.ndarray, sample_weights: np.ndarray, ridge: float
) -> Callable:
    """Build a function mapping ``[*weights, bias]`` to the L2-penalised log loss and its gradient."""

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        logits = inputs.times(params[:-1]) + params[-1]
        loss = (sample_weights * (np.logaddexp(0, logits) - targets * logits)).sum()
        residuals = sample_weights * (_sigmoid(logits) - targets)
        weight_gradient = inputs.transposed_times(residuals) + ridge * weights
        return loss + ridge * (weights @ weights) / 2, np.append(
            weight_gradient, residuals.sum()
        )

    return loss_and_gradient


def _descend(
    loss_fn: Callable, params: np.ndarray, l1_penalties: np.ndarray
) -> np.ndarray:
    """Minimise ``loss_fn`` plus a weighted L1 penalty using OWL-QN (Andrew and Gao, 2007)."""
    (loss, gradient), history = loss_fn(params), deque(maxlen=_LBFGS_HISTORY_SIZE)
    while True:
        soft_thresholded = gradient - np.clip(gradient, -l1_penalties, l1_penalties)
        pseudo_gradient = np.where(
            params == 0, soft_thresholded, gradient + l1_penalties * np.sign(params)
        )
        if np.abs(pseudo_gradient).max() <= _CONVERGENCE_TOLERANCE:
            return params
        step = -_lbfgs_direction(pseudo_gradient, history)
        orthant = np.sign(np.where(params == 0, -pseudo_gradient, params))
        while True:
            new_params = np.where(
                (orthant * (params + step) <= 0) & (l1_penalties > 0), 0, params + step
            )
            new_loss, new_gradient = loss_fn(new_params)
            if new_loss + l1_penalties @ np.abs(
                new_params
            ) < loss + l1_penalties @ np.abs(params):
                break
            if np.abs(step := step / 2).max() < 1e-12:
                return params
        if (new_params - params) @ (new_gradient - gradient) > 0:
            history.append(
                (
                    new_params - params,
                    (new_gradient - gradient) * (new_params != params),
                )
            )
        params = new_params
        loss = new_loss
        gradient = new_gradient


def _lbfgs_direction(gradient: np.ndarray, history: Sequence[tuple]) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion).

    ``history`` holds recent ``(s, y)`` pairs of parameter and gradient differences.
    """
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for s, y in reversed(history):
        alphas.append(s @ direction / (s @ y))
        direction -= alphas[-1] * y
    s, y = history[-1]
    direction *= s @ y / (y @ y)
    for s, y in history:
        direction += (alphas.pop() - y @ direction / (s @ y)) * s
    return direction


def _sigmoid(logits):
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
