"""Sparse logistic regression on binary term features, for a sample that fits in memory."""

import warnings
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from askonce.llm.arrays import changes, concat_ranges, runs

# L1 penalty for a term whose univariate log odds exceed the baseline by one.
_L1_PENALTY = 1.5
# Additive smoothing: number of pseudo-examples at the base rate added to each term's counts.
_SMOOTHING = 10
# A term gets full confidence once positives / (negatives + 1) reaches this ratio.
_DECISIVE_ODDS = 30
_RIDGE = 0.02
# Dense features are barely penalised, so they are preferred over equally informative terms.
_INPUT_PENALTY = 0.002

_PAIRS_PER_SORT = 1 << 20
_NEW_TERMS_PER_STEP = 32
_TOLERANCE = 1e-5
_MAX_STEPS = 1000


class TermMatrix:
    """Sparse binary matrix with ``count`` rows, built from distinct (32-bit term, row) pairs."""

    def __init__(
        self, terms: np.ndarray, rows: np.ndarray, count: int, min_rows: int = 1
    ):
        bits = (len(terms) // _PAIRS_PER_SORT).bit_length()
        boundaries = [i << 32 - bits for i in range((1 << bits) + 1)]
        partitions = []
        for low, high in pairwise(boundaries):
            idx = np.flatnonzero((terms >= low) & (terms < high))
            pairs = np.sort(
                terms[idx].astype(np.uint64) << 32 | rows[idx].astype(np.uint64)
            )
            starts, sizes = runs(changes(pairs >> 32))
            is_frequent = sizes >= min_rows
            row_ids = pairs[np.repeat(is_frequent, sizes)].astype(
                np.min_scalar_type(count)
            )
            partitions.append(
                (
                    (pairs[starts[is_frequent]] >> 32).astype(np.uint32),
                    sizes[is_frequent],
                    row_ids,
                )
            )
        self.terms, self._sizes, self._rows = map(np.concatenate, zip(*partitions))
        self._starts = np.cumsum(self._sizes) - self._sizes
        self.count = count

    def sum_per_term(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the rows that contain each term."""
        return np.add.reduceat(values.astype(np.float32)[self._rows], self._starts)

    def cells(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the coordinates of the nonzero entries in the selected columns.

        ``columns`` indexes into ``terms``. The result is (row indices, positions in ``columns``).
        """
        sizes = self._sizes[columns]
        rows = self._rows[concat_ranges(self._starts[columns], sizes)]
        return rows, np.repeat(np.arange(len(columns)), sizes)


@dataclass(frozen=True)
class TermModel:
    """Logistic regression model with positive ``weights`` for ``terms`` in ascending order.

    ``dense`` holds the bias followed by the dense feature weights.
    """

    terms: np.ndarray
    weights: np.ndarray
    dense: np.ndarray

    def predict(self, matrix: TermMatrix, dense_features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        _, columns, model_idx = np.intersect1d(
            matrix.terms, self.terms, True, return_indices=True
        )
        rows, term_idx = matrix.cells(columns)
        term_logits = np.bincount(rows, self.weights[model_idx][term_idx], matrix.count)
        return _sigmoid(self.dense[0] + dense_features @ self.dense[1:] + term_logits)


def fit_term_model(
    matrix: TermMatrix, dense_features: np.ndarray, labels: np.ndarray
) -> TermModel:
    """Fit a model by minimising L1-regularised log loss. Only the bias can be negative.

    Rows with a NaN label are treated as unlabelled. As in the adaptive lasso, terms that are
    predictive on their own get a smaller penalty. Each projected Newton step updates the active set
    plus the highest-gain candidate terms. Fitting stops when the loss no longer improves, and warns
    if it does not converge.
    """
    is_labelled = ~np.isnan(labels)
    y_true = labels > 0
    dense_design = np.column_stack([np.ones(matrix.count), dense_features])
    n_dense = dense_design.shape[1]
    active = np.empty(0, np.int64)
    weights = np.zeros(n_dense)
    if not y_true.any():
        return TermModel(
            matrix.terms[active], weights[n_dense:], np.append(-np.inf, weights[1:])
        )

    prior = y_true.sum() / (1 + is_labelled.sum())
    weights[0], y_prob = np.log(prior / (1 - prior)), np.full(matrix.count, prior)
    positives = matrix.sum_per_term(y_true)
    negatives = matrix.sum_per_term(is_labelled & ~y_true)
    log_odds = np.log(
        (positives + _SMOOTHING * prior) / (negatives + _SMOOTHING * (1 - prior))
    )
    penalties = _L1_PENALTY / np.maximum(log_odds - weights[0], 1e-3) ** 2
    for _ in range(_MAX_STEPS):
        kkt_violation = matrix.sum_per_term(is_labelled * (y_true - y_prob)) - penalties
        kkt_violation[active] = 0
        curvature = matrix.sum_per_term(is_labelled * y_prob * (1 - y_prob)) + 1
        candidates = np.flatnonzero(kkt_violation > 0)
        by_gain = np.argsort(
            -kkt_violation[candidates] ** 2 / curvature[candidates], kind="stable"
        )
        added = candidates[by_gain[:_NEW_TERMS_PER_STEP]]
        active = np.append(active, added)
        weights = np.append(weights, np.zeros(len(added)))

        design = np.zeros((matrix.count, len(weights)), np.float32)
        design[:, :n_dense] = dense_design
        design[:, n_dense:][matrix.cells(active)] = 1
        l1 = np.concatenate(
            [[0], np.full(n_dense - 1, _INPUT_PENALTY), penalties[active]]
        )
        is_term = np.arange(len(weights)) >= n_dense
        l2 = np.where(is_term, _RIDGE, _INPUT_PENALTY)
        weights, improvement = _newton_step(
            design, y_true, is_labelled, weights, l1, l2
        )
        y_prob = _sigmoid(design @ weights.astype(np.float32))
        is_active = ~is_term | (weights > 0)
        active = active[is_active[n_dense:]]
        weights = weights[is_active]
        if improvement < _TOLERANCE:
            break
    else:
        warnings.warn(f"The fit did not converge in {_MAX_STEPS} steps", RuntimeWarning)
    # Highly predictive terms tend to co-occur and split the weight. Boost them so that each is
    # sufficient on its own.
    confidence = np.minimum(positives / (_DECISIVE_ODDS * (negatives + 1)), 1)
    boosted_weights = np.maximum(
        weights[n_dense:], (confidence * (log_odds - weights[0]))[active]
    )
    order = np.argsort(active)
    return TermModel(
        matrix.terms[active[order]], boosted_weights[order], weights[:n_dense]
    )


def _newton_step(
    design: np.ndarray,
    y_true: np.ndarray,
    sample_weight: np.ndarray,
    weights: np.ndarray,
    l1: np.ndarray,
    l2: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Take one projected Newton step and return the new weights and relative loss reduction.

    Weights with an L1 penalty are constrained to be non-negative.
    """

    def compute_loss(candidate: np.ndarray) -> float:
        logits = (design @ candidate.astype(np.float32)).astype(np.float64)
        log_losses = np.logaddexp(0, logits) - y_true * logits
        return log_losses @ sample_weight + l1 @ candidate + l2 @ candidate**2 / 2

    y_prob = _sigmoid(design @ weights.astype(np.float32))
    gradient = (sample_weight * (y_prob - y_true)) @ design + l1 + l2 * weights
    scaled = design * np.sqrt(sample_weight * y_prob * (1 - y_prob))[:, None]
    hessian = scaled.T @ scaled + np.diag(l2)

    # Run coordinate descent on the quadratic approximation, enforcing the non-negativity bounds.
    proposal = weights.copy()
    for _ in range(_MAX_STEPS // 20):
        for i, penalty in enumerate(l1):
            delta = -gradient[i] / hessian[i, i]
            delta = max(delta, -proposal[i]) if penalty else delta
            if delta:
                proposal[i] += delta
                gradient += delta * hessian[i]
    old_loss = compute_loss(weights)
    for n_backtracks in range(20):
        candidate = proposal + (weights - proposal) * (1 - 0.5**n_backtracks)
        if (new_loss := compute_loss(candidate)) < old_loss:
            return candidate, 1 - new_loss / old_loss
    return weights, 0.0


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
