"""Cumulative-link model for ordinal labels (McCullagh, 1980): P(level > k) = sigmoid(score - thresholds[k])."""

from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from trimeter.llm.batches import chunk_ranges_by_size

# Added to each column's centered sum of squares, so that a word seen only once or twice cannot have a steep slope.
SLOPE_DAMPING = 0.01

# A slope of this many standard errors is shrunk by half, since with many columns some reach that size by chance.
SHRINKAGE_MIDPOINT = 3.0

# Number of past steps that L-BFGS stores, and the relative loss improvement below which it has converged.
LBFGS_HISTORY_SIZE = 10
TOLERANCE = 1e-5

# Matrix-vector products are computed in blocks of about this many entries.
BLOCK_ENTRIES = 1 << 19


class SparseRows(NamedTuple):
    """A CSR matrix: row ``i`` holds the ``columns`` and ``values`` from ``offsets[i]`` up to ``offsets[i + 1]``."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        products = np.zeros(len(self.offsets) - 1)
        for rows, (columns, values, offsets) in self._blocks():
            is_nonempty = np.diff(offsets) > 0
            products[rows][is_nonempty] = np.add.reduceat(
                weights.take(columns) * values, offsets[:-1][is_nonempty]
            )
        return products

    def transposed_times(self, vector: np.ndarray, n_columns: int) -> np.ndarray:
        sums = np.zeros(n_columns)
        for rows, (columns, values, offsets) in self._blocks():
            sums += np.bincount(
                columns, np.repeat(vector[rows], np.diff(offsets)) * values, n_columns
            )
        return sums

    def _blocks(self) -> Iterator[tuple[slice, "SparseRows"]]:
        for start, end in chunk_ranges_by_size(np.diff(self.offsets), BLOCK_ENTRIES):
            offsets = self.offsets[start : end + 1]
            entries = slice(offsets[0], offsets[-1])
            yield slice(start, end), SparseRows(
                self.columns[entries], self.values[entries], offsets - offsets[0]
            )


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(level >= k) for each score and each level k. The probability for the lowest level is 1."""
    return _sigmoid(scores[:, None] - np.concatenate([[-np.inf], thresholds]))


def fit_ordinal(
    features: SparseRows, levels: np.ndarray, n_columns: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by penalized maximum likelihood. Every level from 0 to the highest must be present.

    Every non-empty column gets a weight. The ridge penalty is adaptive: the steeper and more significant a column's
    univariate slope, the less its weight is penalized, so that rare but predictive words are not outweighed by noise.
    """
    scales = _shrunken_slopes(features, levels, n_columns).astype(np.float32)
    is_active = np.zeros(n_columns, bool)
    is_active[features.columns] = True
    active_columns = np.flatnonzero(is_active)
    compact_indices = np.cumsum(is_active, dtype=np.int32) - 1
    scaled = SparseRows(
        compact_indices[features.columns],
        features.values * scales[features.columns],
        features.offsets,
    )

    cumulative_probs = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    prior_logits = np.log(cumulative_probs / (1 - cumulative_probs))
    initial = np.concatenate(
        [np.zeros(len(active_columns)), prior_logits[:1], np.log(np.diff(prior_logits))]
    )
    fitted = _minimize_lbfgs(
        lambda params: penalized_loss(
            params, scaled, levels, len(active_columns), penalty
        ),
        initial,
    )
    weights = np.zeros(n_columns)
    weights[active_columns] = fitted[: len(active_columns)] * scales[active_columns]
    return weights, np.cumsum(_threshold_increments(fitted[len(active_columns) :]))


def penalized_loss(
    params: np.ndarray,
    features: SparseRows,
    levels: np.ndarray,
    n_columns: int,
    penalty: float,
) -> tuple[float, np.ndarray]:
    """Return the penalized negative log likelihood and its gradient.

    ``params`` holds the weights, the first threshold and the logarithms of the gaps between consecutive thresholds.
    This parameterization keeps the thresholds ordered.
    """
    weights = params[:n_columns]
    increments = _threshold_increments(params[n_columns:])
    cutpoints = np.concatenate([[-np.inf], np.cumsum(increments), [np.inf]])
    scores = features.times(weights)
    lower_logits = cutpoints[levels] - scores
    upper_logits = scores - cutpoints[levels + 1]
    gaps = np.diff(cutpoints)[levels]
    losses = (
        np.logaddexp(0, lower_logits)
        + np.logaddexp(0, upper_logits)
        - np.log(-np.expm1(-gaps))
    )

    gap_term = np.exp(-gaps) / -np.expm1(-gaps)
    cutpoint_grad = np.bincount(
        levels, _sigmoid(lower_logits) + gap_term, len(cutpoints)
    )
    cutpoint_grad -= np.bincount(
        levels + 1, _sigmoid(upper_logits) + gap_term, len(cutpoints)
    )
    increment_grad = np.cumsum(cutpoint_grad[-2:0:-1])[::-1]
    increment_grad[1:] *= increments[1:]
    weight_grad = (
        features.transposed_times(
            _sigmoid(upper_logits) - _sigmoid(lower_logits), n_columns
        )
        + penalty * weights
    )
    return losses.sum() + penalty / 2 * np.square(weights).sum(), np.concatenate(
        [weight_grad, increment_grad]
    )


def _shrunken_slopes(
    features: SparseRows, levels: np.ndarray, n_columns: int
) -> np.ndarray:
    """Return each column's absolute univariate slope, shrunk towards 0 the less statistically significant it is.

    Each threshold is evaluated separately, since a word that indicates a middle level has no slope across all levels.
    """
    ones = np.ones(len(levels))
    sum_squares = features._replace(values=np.square(features.values)).transposed_times(
        ones, n_columns
    )
    scatter = (
        np.maximum(
            sum_squares - features.transposed_times(ones, n_columns) ** 2 / len(levels),
            0,
        )
        + SLOPE_DAMPING
    )
    max_slopes = np.zeros(n_columns)
    for level in range(levels.max()):
        is_above = levels > level
        slopes = (
            np.abs(features.transposed_times(is_above - is_above.mean(), n_columns))
            / scatter
        )
        odds = (slopes * np.sqrt(scatter / is_above.var()) / SHRINKAGE_MIDPOINT) ** 4
        max_slopes = np.maximum(max_slopes, slopes * odds / (1 + odds))
    return max_slopes


def _threshold_increments(raw_params: np.ndarray) -> np.ndarray:
    return np.concatenate([raw_params[:1], np.exp(np.clip(raw_params[1:], -20, 20))])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimize_lbfgs(objective: Callable, params: np.ndarray) -> np.ndarray:
    """Minimize ``objective`` using L-BFGS with a backtracking line search.

    The loss has a positive minimum, so the relative improvement eventually falls below the tolerance.
    """
    (loss, gradient), history = objective(params), deque(maxlen=LBFGS_HISTORY_SIZE)
    while True:
        direction = _lbfgs_direction(gradient, history)
        if not np.isfinite(loss + gradient @ direction):
            raise ArithmeticError(
                "the ordinal regression does not converge: its loss or gradient is not finite"
            )
        new_loss, new_gradient = objective(params + direction)
        while not new_loss <= loss + 1e-4 * (gradient @ direction):
            direction /= 2
            new_loss, new_gradient = objective(params + direction)
        if direction @ (grad_delta := new_gradient - gradient) > 0:
            history.append((direction, grad_delta))
        improvement = loss - new_loss
        params = params + direction
        loss = new_loss
        gradient = new_gradient
        if improvement <= TOLERANCE * loss:
            return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append((step @ direction) / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= (step @ grad_delta) / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - (grad_delta @ direction) / (step @ grad_delta)
        ) * step
    return direction
