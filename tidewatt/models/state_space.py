"""Kalman filtering and smoothing for a single series.

The model is ``y = x @ theta + noise``, where the state ``theta`` follows a Gaussian random walk with one step per row.
``drift`` is the process noise variance of each coefficient, and ``noise_var`` is the observation noise variance.
A row whose ``y`` is NaN gets a forecast but no measurement update.
"""

from dataclasses import dataclass

import numpy as np

from tidewatt.models.triangular import invert_lower

# Rows per filter update. Chunking replaces a loop over rows with equivalent matrix operations.
_CHUNK_ROWS = 40
_SMALL_BUFFER = 64
# Rows per chunk when all chunks of a series are stacked into one array.
_STACK_SIZE = 16
_LARGE = 1e150


@dataclass(frozen=True)
class Belief:
    """State estimate: the mean and covariance of the coefficients."""

    theta: np.ndarray
    covariance: np.ndarray

    @classmethod
    def standard(cls, dim: int) -> "Belief":
        """Return a state with zero mean and identity covariance."""
        return cls(np.zeros(dim), np.eye(dim))


@dataclass(frozen=True)
class LikelihoodResult:
    """The log-likelihood, its gradients with respect to the variances, and each row's smoothing error (``pulls``).

    ``smoothed_start`` is the state estimate at the first row given all observations.
    """

    log_likelihood: float
    noise_slope: float
    drift_slopes: np.ndarray
    pulls: np.ndarray
    smoothed_start: Belief


def run_filter(
    x: np.ndarray,
    y: np.ndarray,
    prior: Belief,
    drift: np.ndarray | float = 0.0,
    noise_var: float = 1.0,
) -> tuple[np.ndarray, np.ndarray, Belief]:
    """Return each row's one-step-ahead predictive mean and standard deviation, and the state after the last row.

    Within a chunk, the Cholesky factor of the observation covariance whitens the residuals into independent
    innovations, in time order. Each forecast uses only the innovations of earlier rows.
    """
    state = prior
    drift = np.broadcast_to(drift, len(prior.theta))
    means, variances = np.empty((2, len(y)))
    for offset in range(0, len(y), _CHUNK_ROWS):
        chunk = slice(offset, offset + _CHUNK_ROWS)
        design = x[chunk]
        observed = np.flatnonzero(~np.isnan(y[chunk]))
        steps = np.arange(len(design))
        obs_cov, cross_cov = _covariances(
            design, steps, state.covariance, drift, noise_var
        )
        predicted = design @ state.theta
        chol_inv = np.linalg.inv(np.linalg.cholesky(obs_cov[observed][:, observed]))
        innovations = chol_inv @ (y[chunk] - predicted)[observed]
        gain = chol_inv @ cross_cov.T[observed]
        forecast_gain = chol_inv @ obs_cov[observed] * (observed[:, None] < steps)
        means[chunk] = predicted + innovations @ forecast_gain
        variances[chunk] = obs_cov.diagonal() - np.square(forecast_gain).sum(axis=0)
        state = Belief(
            state.theta + innovations @ gain,
            state.covariance + np.diag(drift * len(design)) - gain.T @ gain,
        )
    return means, np.sqrt(variances), state


def score_drifts(
    x: np.ndarray, y: np.ndarray, drifts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run a batch of filters, one per row of ``drifts``, with a standard normal prior and unit observation noise.

    Returns each filter's mean profile log-likelihood, up to a constant, and the noise variance that maximises it.
    """
    (n_filters, dim), observed = drifts.shape, np.flatnonzero(~np.isnan(y))
    # Append each filter's mean to its covariance as a last column, so that one product and one update cover both.
    states = np.repeat(np.eye(dim, dim + 1)[:, :, None], n_filters, axis=2)
    states_2d = states.reshape(dim, -1)
    diagonal = states.reshape(-1, n_filters)[:: dim + 2]
    products = np.empty(states.shape[1:])
    gain = np.empty((dim, n_filters))
    update = np.empty(states.shape)
    flat_products = products.reshape(-1)
    cross_cov = products[:-1]
    error = products[-1]
    gain_3d = gain[:, None]
    errors, variances = np.empty((2, len(observed), n_filters))
    drifts = np.ascontiguousarray(drifts.T)
    ones = np.ones(n_filters)
    gaps = np.diff(observed, prepend=0).tolist()
    errors[:] = y[observed, None]
    with np.errstate():
        # With the default buffer size, NumPy would copy both operands of every update. errstate restores it on exit.
        np.setbufsize(_SMALL_BUFFER)
        for row, target, variance, steps in zip(
            x[observed], errors, variances, gaps, strict=True
        ):
            diagonal += drifts if steps == 1 else steps * drifts
            row.dot(states_2d, flat_products)
            np.add(row.dot(cross_cov), ones, variance)
            target[:] = np.subtract(error, target, error)
            np.divide(cross_cov, variance, gain)
            states -= np.multiply(gain_3d, products, update)
    noise_var = np.maximum(
        np.mean(errors * errors / variances, axis=0), np.finfo(float).tiny
    )
    return -(np.log(variances).mean(axis=0) + np.log(noise_var)) / 2, noise_var


def evaluate_likelihood(
    x: np.ndarray, y: np.ndarray, prior: Belief, drift: np.ndarray, noise_var: float
) -> LikelihoodResult:
    """Run a forward filter and a backward disturbance smoother (Durbin and Koopman, 2012, sections 4.5 and 7.3).

    A chunk's observations are jointly Gaussian given the preceding state, and are processed in one update. Only the
    recursions between chunks run sequentially; everything else is vectorised across chunks.
    """
    observed = np.flatnonzero(~np.isnan(y))
    dim = x.shape[1]
    design = _to_padded_chunks(x[observed])
    steps = _to_padded_chunks(np.diff(observed, prepend=0)).cumsum(axis=1)[:, None]
    shared_steps = np.minimum(steps, steps.mT)
    chol = _factor_chunks(
        design, _to_padded_chunks(y[observed]), shared_steps, prior, drift, noise_var
    )
    chol_inv = invert_lower(chol[:, :_STACK_SIZE])
    whitened_gain = chol[:, _STACK_SIZE:-1]
    innovations = chol[:, -1:]
    stddevs = chol.diagonal(axis1=1, axis2=2).ravel()[: len(observed)]
    log_likelihood = (
        -len(observed) * np.log(2 * np.pi) / 2
        - np.log(stddevs).sum()
        - np.square(innovations).sum() / 2
    )

    whitened = chol_inv @ design
    transition = np.eye(dim) - whitened_gain @ whitened
    score = innovations @ whitened
    info = whitened.mT @ whitened
    cum_score = np.zeros((len(design) + 1, 1, dim))
    cum_info = np.zeros((len(design) + 1, dim, dim))
    for i in reversed(range(len(design))):
        cum_score[i] = score[i] + cum_score[i + 1].dot(transition[i])
        cum_info[i] = info[i] + transition[i].T.dot(cum_info[i + 1]).dot(transition[i])

    next_score = cum_score[1:]
    next_info = cum_info[1:]
    gain = whitened_gain @ chol_inv
    chunk_errors = (innovations - next_score @ whitened_gain) @ chol_inv
    weighted_gain = next_info @ gain
    cov_grad = np.hstack([chunk_errors, -chol_inv, -gain]).mT @ np.hstack(
        [chunk_errors, chol_inv, weighted_gain]
    )
    noise_grad = cov_grad.diagonal(axis1=1, axis2=2).ravel()[: len(observed)].sum() / 2
    cross_term = (next_score.mT * chunk_errors + weighted_gain) * steps
    drift_grad = np.einsum(
        "crk,crk->k", cov_grad * shared_steps @ design / 2 + cross_term.mT, design
    )
    drift_grad += (
        steps[:, 0, -1]
        @ (np.square(next_score[:, 0]) - next_info.diagonal(axis1=1, axis2=2))
        / 2
    )
    smoothing_errors = np.zeros(len(y))
    smoothing_errors[observed] = chunk_errors.ravel()[: len(observed)]
    smoothed_cov = prior.covariance - prior.covariance @ cum_info[0] @ prior.covariance
    smoothed_start = Belief(
        prior.theta + prior.covariance @ cum_score[0, 0],
        (smoothed_cov + smoothed_cov.T) / 2,
    )
    return LikelihoodResult(
        float(log_likelihood),
        float(noise_grad),
        drift_grad,
        smoothing_errors,
        smoothed_start,
    )


def smooth(
    x: np.ndarray, y: np.ndarray, prior: Belief, drift: np.ndarray, noise_var: float
) -> np.ndarray:
    """Return each row's smoothed state mean. It depends on future observations, so never use it in a forecast."""
    scores = x * evaluate_likelihood(x, y, prior, drift, noise_var).pulls[:, None]
    cum_score = np.cumsum(scores[::-1], axis=0)[::-1]
    initial_mean = prior.theta + prior.covariance @ cum_score[0]
    return np.cumsum(np.vstack([initial_mean, drift * cum_score[1:]]), axis=0)


def _to_padded_chunks(values: np.ndarray) -> np.ndarray:
    """Split into equal chunks, zero-padding the last one. Padding does not affect the state estimate."""
    padding = np.zeros((-len(values) % _STACK_SIZE, *values.shape[1:]))
    return np.concatenate([values, padding]).reshape(-1, _STACK_SIZE, *values.shape[1:])


def _factor_chunks(
    design: np.ndarray,
    y: np.ndarray,
    shared_steps: np.ndarray,
    prior: Belief,
    drift: np.ndarray,
    noise_var: float,
) -> np.ndarray:
    """Return each chunk's observation Cholesky factor, whitened gain and innovations, stacked vertically.

    Together they are the leading columns of an augmented matrix's Cholesky factor. They do not depend on its
    lower-right block, which only needs to be large enough to keep the matrix positive definite.
    """
    (n_chunks, _, dim), scaled_design = design.shape, design * drift
    blocks = np.tile(
        np.diag([noise_var] * _STACK_SIZE + [_LARGE] * (dim + 1)), (n_chunks, 1, 1)
    )
    obs_covs = blocks[:, :_STACK_SIZE, :_STACK_SIZE]
    borders = blocks[:, _STACK_SIZE:, :_STACK_SIZE]
    obs_covs += scaled_design @ design.mT * shared_steps
    borders[:, :-1], borders[:, -1] = scaled_design.mT * shared_steps[:, -1:], y
    process_covs = shared_steps[:, -1:, -1:] * (np.eye(dim + 1, dim) * drift)
    state = np.vstack([prior.covariance, -prior.theta])
    for block, obs_cov, border, x, process_cov in zip(
        blocks, obs_covs, borders, design, process_covs, strict=True
    ):
        projection = state.dot(x.T)
        obs_cov += x.dot(projection[:-1])
        border += projection
        block[:] = np.linalg.cholesky(block)
        state = state + process_cov - border @ border[:-1].T
    return blocks[:, :, :_STACK_SIZE]


def _covariances(
    design: np.ndarray,
    steps: np.ndarray,
    state_cov: np.ndarray,
    drift: np.ndarray,
    noise_var: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the covariance of observations ``steps`` rows ahead, and their cross-covariance with later states."""
    cross_cov = state_cov @ design.T
    scaled_design = design * drift
    obs_cov = design @ cross_cov + scaled_design @ design.T * np.minimum.outer(
        steps, steps
    )
    obs_cov.flat[:: len(design) + 1] += noise_var
    return obs_cov, cross_cov + scaled_design.T * steps
