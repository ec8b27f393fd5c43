"""Test the numerical routines that run inside Spark tasks. These tests need no Spark session."""

import itertools

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tidewatt.models import smoothing, splines, state_space, terms
from tidewatt.models.additive import additive_fit_predict
from tidewatt.models.smoothing import choose_smoothing
from tidewatt.models.tails import chi_square_tail, f_tail

any_seed = given(st.integers(0, 2**32))
few_examples = settings(max_examples=20, deadline=None, database=None, derandomize=True)


@few_examples
@any_seed
def test_spline_bases_match_reference_implementations(seed):
    rng = np.random.default_rng(seed)
    knots = np.cumsum(rng.uniform(0.2, 2, rng.integers(3, 12)))
    x = np.concatenate([knots, rng.uniform(-5, 25, 30)])
    np.testing.assert_allclose(
        splines.evaluate_basis(x, knots), brute_force.natural_basis(x, knots), atol=1e-7
    )
    np.testing.assert_allclose(splines.evaluate_basis(x, knots) @ knots, x, atol=1e-9)
    np.testing.assert_allclose(
        splines.evaluate_basis(x, knots, cyclic=True),
        brute_force.periodic_basis(x, knots),
        atol=1e-9,
    )


@pytest.mark.parametrize(
    ("statistic", "degrees"),
    [(3.841459, 1), (5.991465, 2), (11.070498, 5), (21.026070, 12)],
)
def test_chi_square_tail_at_critical_values(statistic, degrees):
    assert chi_square_tail(statistic, degrees) == pytest.approx(0.05, abs=1e-7)


@pytest.mark.parametrize(
    ("statistic", "first", "second"),
    [(4.964603, 1, 10), (2.710890, 5, 20), (2.447237, 4, 120)],
)
def test_f_tail_at_critical_values(statistic, first, second):
    assert f_tail(statistic, first, second) == pytest.approx(0.05, abs=1e-7)
    assert f_tail(1 / statistic, second, first) == pytest.approx(0.95, abs=1e-7)


@pytest.mark.parametrize(
    ("drift", "means", "variances"),
    [
        (0, [0, 1, 2, 3, 3], [2, 1.5, 4 / 3, 1.25, 1.25]),
        (1, [0, 1, 2.8, 4.769231, 4.769231], [2, 2.5, 2.6, 2.615385, 3.615385]),
    ],
)
def test_kalman_filter_matches_hand_computed_values(drift, means, variances):
    y = np.array([2, 4, 6, np.nan, np.nan])
    mean, sd, _ = state_space.run_filter(
        np.ones((5, 1)), y, state_space.Belief.standard(1), drift
    )
    assert mean == pytest.approx(means) and sd**2 == pytest.approx(variances)


@few_examples
@any_seed
def test_chunked_likelihood_matches_reference_rts_smoother(seed):
    rng = np.random.default_rng(seed)
    n = rng.integers(2, 120)
    drift = rng.uniform(0.01, 1, 3)
    noise = rng.uniform(0.1, 2)
    x = rng.normal(size=(n, 3))
    y = np.where(rng.random(n) < 0.2, np.nan, rng.normal(size=n))
    y[n // 2], prior = 1.0, state_space.Belief.standard(3)
    smoothed_states, next_noise, next_drift = brute_force.reference_rts_smoother(
        x, y, drift, noise
    )
    likelihood = state_space.evaluate_likelihood(x, y, prior, drift, noise)
    np.testing.assert_allclose(
        state_space.smooth(x, y, prior, drift, noise), smoothed_states, atol=1e-9
    )
    np.testing.assert_allclose(
        drift + 2 * drift**2 * likelihood.drift_slopes / (n - 1), next_drift
    )
    assert noise + 2 * noise**2 * likelihood.noise_slope / np.isfinite(
        y
    ).sum() == pytest.approx(next_noise)
    next_theta, next_covariance = brute_force.smoothed_start(x, y, drift, noise)
    np.testing.assert_allclose(likelihood.smoothed_start.theta, next_theta, atol=1e-9)
    np.testing.assert_allclose(
        likelihood.smoothed_start.covariance, next_covariance, atol=1e-9
    )


@few_examples
@any_seed
def test_likelihood_is_numerically_stable_for_exact_fit(seed):
    rng = np.random.default_rng(seed)
    x = np.sin(np.arange(400)[:, None] / rng.uniform(1, 300, 18))
    y = x @ rng.normal(size=18)
    model = (state_space.Belief.standard(18), np.full(18, 1e-12), 1e-6)
    mean, sd, _ = state_space.run_filter(x, y, *model)
    expected = -(np.log(2 * np.pi * sd**2) + ((y - mean) / sd) ** 2).sum() / 2
    assert state_space.evaluate_likelihood(
        x, y, *model
    ).log_likelihood == pytest.approx(expected)


def test_newtons_method_matches_grid_search_gcv(monkeypatch):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 12))
    y = x @ np.geomspace(1, 0.01, 12) + rng.normal(size=200)
    x, y, penalties = (
        x - x.mean(axis=0),
        y - y.mean(),
        np.kron(np.eye(2), np.arange(1.0, 7)),
    )

    def gcv(lambdas) -> float:
        hat = x @ np.linalg.solve(x.T @ x + np.diag(lambdas @ penalties), x.T)
        return 200 * ((y - hat @ y) ** 2).sum() / (200 - 1 - np.trace(hat)) ** 2

    fit = choose_smoothing(x.T @ x, x.T @ y, y @ y, 200, penalties)
    assert fit.gcv == pytest.approx(gcv(fit.smoothing))
    assert fit.gcv <= 1.0001 * min(
        map(gcv, itertools.product(np.geomspace(1e-3, 1e6, 30), repeat=2))
    )
    monkeypatch.setattr(smoothing, "_MAX_ITERATIONS", 1)
    assert (
        fit.converged
        and not choose_smoothing(x.T @ x, x.T @ y, y @ y, 200, penalties).converged
    )


def test_additive_model_recovers_curves_despite_degenerate_and_overlapping_terms():
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({name: rng.random(1500) for name in ("a", "b", "gappy")})
    pdf = pdf.assign(
        level=rng.integers(0, 3, 1500), constant=1.0, absent=np.nan, flag=pdf.a > 0.5
    )
    pdf["gappy"] = pdf.gappy.mask(pdf.gappy < 0.3)
    ground_truth = np.sin(2 * np.pi * pdf.a) + pdf.level * pdf.b**2
    pdf["net_demand"] = ground_truth + rng.normal(0, 0.1, 1500)
    model = [
        terms.cyclic("a", 12),
        terms.factor("level"),
        terms.smooth_by("b_by_level", "b", "level"),
    ]
    model += [
        terms.smooth(name) for name in ("b", "gappy", "constant", "absent", "flag")
    ]
    forecast = additive_fit_predict(model)(pdf[:1200], pdf[1200:])
    assert brute_force.root_mean_square(forecast - ground_truth[1200:]) < 0.03
