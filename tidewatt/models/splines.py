"""Cubic splines in cardinal form: basis function j is 1 at knot j and 0 at the other knots.

A spline's coefficients are therefore its values at the knots, and the basis sums to 1. Natural splines extrapolate
linearly beyond the boundary knots. Cyclic splines wrap the last knot to the first and have one fewer basis function.
See Wood (2017), Generalized Additive Models, section 5.3.
"""

from functools import lru_cache

import numpy as np

# Large enough for all knot sets of a model, each of which is reused for the basis, penalty and forecasts.
_KNOT_CACHE_SIZE = 64


def place_knots(values: np.ndarray, n_knots: int) -> np.ndarray:
    """Place knots at evenly spaced quantiles of the distinct values, or at every value if there are too few."""
    distinct = np.unique(values[~np.isnan(values)])
    if len(distinct) <= n_knots:
        return distinct
    return np.interp(
        np.arange(n_knots) * (len(distinct) - 1) / (n_knots - 1),
        np.arange(len(distinct)),
        distinct,
    )


def curvatures(knots: np.ndarray, cyclic: bool = False) -> np.ndarray:
    """Return the second derivative of each basis function (columns) at each knot (rows)."""
    return (
        _basis_at_knots(len(knots), cyclic)
        @ _curvature_matrices(tuple(knots), cyclic)[1]
    )


def roughness_penalty(knots: np.ndarray, cyclic: bool = False) -> np.ndarray:
    """Return the matrix S such that ``coefficients @ S @ coefficients`` is the integrated squared second derivative."""
    slope_changes, second_derivatives = _curvature_matrices(tuple(knots), cyclic)
    return slope_changes.T @ second_derivatives


def evaluate_basis(
    x: np.ndarray, knots: np.ndarray, cyclic: bool = False
) -> np.ndarray:
    """Evaluate each basis function (columns) at each point in ``x`` (rows)."""
    if cyclic:
        x = knots[0] + (x - knots[0]) % (knots[-1] - knots[0])
    interval = np.searchsorted(knots[1:-1], x, side="right")
    width = np.diff(knots)[interval]
    second_derivatives = curvatures(knots, cyclic)
    fraction = (x - knots[interval]) / width
    n_functions = second_derivatives.shape[1]
    row_offsets = n_functions * np.arange(len(x))
    basis_idx = np.arange(len(knots)) % n_functions

    def compute_knot_contribution(
        knot_idx: np.ndarray, weight: np.ndarray
    ) -> np.ndarray:
        contribution = second_derivatives.take(knot_idx, axis=0)
        contribution *= ((np.maximum(weight, 0) ** 3 - weight) * width**2 / 6)[:, None]
        contribution.ravel()[row_offsets + basis_idx[knot_idx]] += weight
        return contribution

    left = compute_knot_contribution(interval, 1 - fraction)
    return np.add(left, compute_knot_contribution(interval + 1, fraction), out=left)


def row_products(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the tensor-product basis: the row-wise Kronecker product of ``first`` and ``second``."""
    return np.einsum("ri,rj->rij", first, second).reshape(len(first), -1)


def _basis_at_knots(n_knots: int, cyclic: bool) -> np.ndarray:
    n_functions = n_knots - cyclic
    return np.eye(n_functions)[np.arange(n_knots) % n_functions]


@lru_cache(_KNOT_CACHE_SIZE)
def _curvature_matrices(
    knots: tuple[float, ...], cyclic: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the change in secant slope at each knot and the second derivatives that keep the slope continuous."""
    widths = np.diff(knots)[:, None]
    basis_diffs = np.diff(_basis_at_knots(len(knots), cyclic), axis=0)
    slope_changes = -basis_diffs.T @ (basis_diffs / widths)
    incidence = np.abs(basis_diffs)
    gram = (
        incidence.T @ (incidence * widths) + np.diag((incidence * widths).sum(axis=0))
    ) / 6
    free_knots = slice(None) if cyclic else slice(1, -1)
    second_derivatives = np.zeros_like(slope_changes)
    second_derivatives[free_knots] = np.linalg.solve(
        gram[free_knots, free_knots], slope_changes[free_knots]
    )
    return slope_changes, second_derivatives
