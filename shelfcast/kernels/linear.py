"""Fit a generalized linear model from sufficient statistics, and score rows with it."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Keeps scores finite and positive on rows far outside the training data.
MAX_MARGIN = 30
# Offset added before the outer logarithm to keep zero-sales days finite.
SMALL_LABEL = 0.1
# Initial score for a label of 0 in the first IRLS iteration.
_INITIAL_SCORE = 0.1


@dataclass(frozen=True)
class LinearModel:
    """A generalized linear model with a log link and one coefficient per feature, in ``features`` order.

    Attributes:
        logarithmic: Mask of the features that ``log_transform`` applies to.
        lowest, highest: Each term's range in the training data. Terms are clipped to it so that time-based
            features don't extrapolate the training trend indefinitely.
    """

    features: list[str]
    logarithmic: list[bool]
    coefficients: list[float]
    intercept: float
    lowest: list[float]
    highest: list[float]

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the score for each row of feature values."""
        terms = log_transform(rows, self.logarithmic).clip(self.lowest, self.highest)
        margins = (terms * self.coefficients).sum(axis=1) + self.intercept
        return np.exp(margins.clip(-MAX_MARGIN, MAX_MARGIN))


def log_transform(rows: np.ndarray, column_mask: list[bool]) -> np.ndarray:
    """Transform the selected columns to the log-log margin scale: margins are log labels, and labels are log sales."""
    terms = rows.copy()
    terms[:, column_mask] = squashed(rows[:, column_mask])
    return terms


def squashed(values: np.ndarray) -> np.ndarray:
    """Apply the signed log-log transform used by ``log_transform`` to every element of ``values``."""
    return np.copysign(np.log1p(np.log1p(np.abs(values)) / SMALL_LABEL), values)


def linear_margins(model: LinearModel, terms: Sequence[np.ndarray]) -> np.ndarray:
    """Compute the linear predictor from ``terms`` that broadcast to one matrix, summing same-shaped terms first."""
    sums_by_shape = {
        shape: np.zeros(shape) for shape in sorted({term.shape for term in terms})
    }
    for coefficient, term in zip(model.coefficients, terms):
        sums_by_shape[term.shape] += coefficient * term
    return sum(sums_by_shape.values(), model.intercept)


def irls_targets_and_weights(
    sales: np.ndarray, margins: np.ndarray | None, power: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return IRLS targets and weights for ``margins``, or initial ones if it is None. Missing sales get zero weight."""
    is_observed = sales >= 0
    label = np.log1p(np.where(is_observed, sales, 0))
    if margins is None:
        return np.log(np.where(label > 0, label, _INITIAL_SCORE)), is_observed.astype(
            float
        )
    margins = margins.clip(-MAX_MARGIN, MAX_MARGIN)
    return margins + label * np.exp(-margins) - 1, is_observed * np.exp(
        (2 - power) * margins
    )


def weighted_gram_matrix(
    terms: Sequence[np.ndarray], weights: np.ndarray
) -> np.ndarray:
    """Compute the weighted inner product of every pair of ``terms``, which must broadcast to the shape of ``weights``.

    Terms that are a single row or column are never expanded to the full matrix.
    """
    height, width = weights.shape
    kinds = np.array(
        [
            0 if term.shape == weights.shape else 1 if len(term) == height else 2
            for term in terms
        ]
    )
    row_terms, col_terms = (
        np.reshape(
            [np.broadcast_to(terms[i], shape) for i in np.flatnonzero(kinds == kind)],
            (-1, np.prod(shape)),
        )
        for kind, shape in enumerate([(height, 1), (1, width)], start=1)
    )
    # Scaling both operands by sqrt(weights) makes the largest matrix product symmetric, which halves its cost.
    sqrt_weights = np.sqrt(weights)
    full_terms = np.empty((np.count_nonzero(kinds == 0), height, width))
    for buffer, i in zip(full_terms, np.flatnonzero(kinds == 0)):
        np.multiply(terms[i], sqrt_weights, out=buffer)
    full_by_row = np.einsum("khw,hw->kh", full_terms, sqrt_weights) @ row_terms.T
    full_by_col = np.einsum("khw,hw->kw", full_terms, sqrt_weights) @ col_terms.T
    full_terms = full_terms.reshape(len(full_terms), height * width)
    row_by_col = row_terms @ weights @ col_terms.T
    blocks = [
        [full_terms @ full_terms.T, full_by_row, full_by_col],
        [full_by_row.T, row_terms * weights.sum(axis=1) @ row_terms.T, row_by_col],
        [full_by_col.T, row_by_col.T, col_terms * weights.sum(axis=0) @ col_terms.T],
    ]
    inverse_order = np.argsort(np.argsort(kinds, kind="stable"))
    return np.block(blocks)[np.ix_(inverse_order, inverse_order)]


def ridge(
    gram: np.ndarray, is_varying: np.ndarray, penalty: float, standardized: bool
) -> tuple[np.ndarray, float]:
    """Solve a ridge regression and return its coefficients and intercept.

    Args:
        gram: The ``weighted_gram_matrix`` of an all-ones term, the feature terms and the target, in that order.
        is_varying: Mask of the non-constant terms. Constant terms get a coefficient of 0.
        standardized: Whether to apply ``penalty`` as if the terms and target were scaled to unit variance.
    """
    means = gram[0, 1:] / gram[0, 0]
    covariance = gram[1:, 1:] / gram[0, 0] - np.outer(means, means)
    active = np.flatnonzero(is_varying)
    penalties = np.full(len(active), float(penalty))
    coefficients = np.zeros(len(is_varying))
    if standardized and covariance[-1, -1] > 0:
        penalties *= covariance[active, active] / np.sqrt(covariance[-1, -1])
    system = covariance[np.ix_(active, active)] + np.diag(penalties)
    scale = np.sqrt(np.maximum(system.diagonal(), np.finfo(float).eps))
    coefficients[active] = (
        np.linalg.lstsq(
            system / np.outer(scale, scale), covariance[active, -1] / scale
        )[0]
        / scale
    )
    return coefficients, float(means[-1] - means[:-1] @ coefficients)
