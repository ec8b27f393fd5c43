"""Penalised least squares with smoothing parameters selected by generalised cross-validation (GCV).

All computations use the cross-products of the design matrix, so their cost is independent of the row count.
"""

from dataclasses import dataclass, replace

import numpy as np

# Added to every coefficient's penalty, relative to its column's scale, so that collinear terms always have a solution.
_MIN_RIDGE = 1e-8
_LOG_SMOOTHING_RANGE = (-12.0, 20.0)
_MAX_STEP = 4.0
_MAX_ITERATIONS = 50
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class PenalizedFit:
    """Fit result for one set of smoothing parameters. ``column_edf`` holds the effective degrees of freedom per column.

    ``converged`` is false if the smoothing search was still improving when it reached the iteration limit.
    """

    smoothing: np.ndarray
    coefficients: np.ndarray
    inverse: np.ndarray
    column_edf: np.ndarray
    rss: float
    n_rows: int
    converged: bool = True

    @property
    def edf(self) -> float:
        """The effective degrees of freedom: the trace of the hat matrix, including the intercept."""
        return 1 + float(self.column_edf.sum())

    @property
    def gcv(self) -> float:
        """The generalised cross-validation score, an estimate of the out-of-sample squared error."""
        return self.n_rows * self.rss / max(self.n_rows - self.edf, 1e-6) ** 2


def choose_smoothing(
    gram: np.ndarray,
    xty: np.ndarray,
    total_ss: float,
    n_rows: int,
    penalties: np.ndarray,
    ridge: float = 0.0,
) -> PenalizedFit:
    """Minimise the GCV score by Newton's method, with one parameter per diagonal penalty (row of ``penalties``).

    ``gram``, ``xty`` and ``total_ss`` are X'X, X'y and y'y of the centred design matrix and target. Every penalised
    column also gets a fixed ``ridge`` penalty, given as a fraction of its sum of squares.
    """
    # Normalise columns to unit length, and scale each penalty to shrink its median column by half at smoothing 1.
    norms = np.sqrt(np.where(gram.diagonal() > 1e-12, gram.diagonal(), 1.0))
    gram, xty, penalties = (
        gram / np.outer(norms, norms),
        xty / norms,
        penalties / norms**2,
    )
    medians = np.array([np.median(penalty[penalty > 0]) for penalty in penalties])
    penalties, fixed = penalties / medians[:, None], _MIN_RIDGE + ridge * penalties.any(
        axis=0
    )
    # Only the diagonal changes between trials. Use Fortran order because LAPACK is column-major.
    system = np.array(gram, order="F")
    work = np.empty((3, *gram.shape))

    def solve(log_smoothing: np.ndarray) -> PenalizedFit:
        smoothing = np.exp(np.clip(log_smoothing, *_LOG_SMOOTHING_RANGE))
        total_penalty = smoothing @ penalties + fixed
        np.fill_diagonal(system, gram.diagonal() + total_penalty)
        inverse = np.linalg.inv(system)
        beta = inverse @ xty
        rss = max(total_ss - beta @ (2 * xty - gram @ beta), 0.0)
        return PenalizedFit(
            smoothing,
            beta,
            inverse,
            1 - total_penalty * inverse.diagonal(),
            rss,
            n_rows,
        )

    fit = solve(np.full(len(penalties), -1.0))
    for _ in range(_MAX_ITERATIONS if len(penalties) else 0):
        if fit.rss <= 1e-12 * total_ss:
            break
        step, prev_fit = _newton_step(fit, penalties, fixed, work), fit
        trials = (
            solve(np.log(prev_fit.smoothing) + step / 3**attempt)
            for attempt in range(5)
        )
        fit = next((trial for trial in trials if trial.gcv < prev_fit.gcv), prev_fit)
        if fit.gcv > prev_fit.gcv * (1 - _TOLERANCE):
            break
    else:
        fit = replace(fit, converged=not len(penalties))
    inverse = fit.inverse / np.outer(norms, norms)
    return replace(
        fit,
        smoothing=fit.smoothing / medians,
        coefficients=fit.coefficients / norms,
        inverse=inverse,
    )


def _newton_step(
    fit: PenalizedFit, penalties: np.ndarray, fixed: np.ndarray, work: np.ndarray
) -> np.ndarray:
    """Compute a descent step for the log smoothing parameters from the exact gradient and Hessian of ``log(gcv)``.

    Square intermediates reuse the three ``work`` buffers, because allocating new ones would thrash the CPU cache.
    """
    weighted_penalties = fit.smoothing[:, None] * penalties
    beta = fit.coefficients
    inverse = fit.inverse
    shrinkage = np.multiply(
        inverse, weighted_penalties.sum(axis=0) + fixed, out=work[0]
    )
    sandwich = np.subtract(
        inverse, np.matmul(shrinkage, inverse, out=work[1]), out=work[1]
    )
    bias = shrinkage @ beta
    residual_dof = fit.n_rows - fit.edf

    rss_grad = weighted_penalties @ (2 * bias * beta) / fit.rss
    edf_grad = -weighted_penalties @ sandwich.diagonal() / residual_dof
    grad = rss_grad + 2 * edf_grad

    cross_term = np.multiply(
        inverse, np.einsum("i,j->ij", bias, beta, out=work[0]), out=work[0]
    )
    column_hessian = np.multiply(
        sandwich, np.einsum("i,j->ij", beta, beta, out=work[2]), out=work[2]
    )
    column_hessian -= cross_term
    column_hessian -= cross_term.T
    column_hessian /= fit.rss / 2
    column_hessian += np.divide(
        np.multiply(inverse, sandwich, out=sandwich), residual_dof / 4, out=sandwich
    )
    hessian = weighted_penalties @ column_hessian @ weighted_penalties.T + np.diag(grad)
    hessian += 2 * np.outer(edf_grad, edf_grad) - np.outer(rss_grad, rss_grad)

    # Use absolute curvature and cap the step so that flat or concave directions never give an unbounded or uphill step.
    curvature, eigvecs = np.linalg.eigh(hessian)
    rotated_grad = eigvecs.T @ grad
    step = -eigvecs @ (
        rotated_grad
        / np.maximum(np.abs(curvature), np.abs(rotated_grad) / _MAX_STEP + 1e-12)
    )
    return np.clip(step, -_MAX_STEP, _MAX_STEP)
