"""The smoothing parameter search runs for every series and block, so it must avoid redundant computation."""

import tracemalloc

import numpy as np

from tidewatt.models import smoothing, splines


def test_newton_step_does_not_allocate_square_matrix(monkeypatch):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(900, 300))
    y = x[:, :150].sum(axis=1) + rng.normal(size=900)
    gram = x.T @ x
    original_step = smoothing._newton_step
    peak_bytes = []

    def traced_step(*args):
        tracemalloc.start()
        try:
            return original_step(*args)
        finally:
            peak_bytes.append(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()

    monkeypatch.setattr(smoothing, "_newton_step", traced_step)
    fit = smoothing.choose_smoothing(
        gram, x.T @ y, y @ y, len(y), np.eye(2).repeat(150, axis=1)
    )
    assert fit.converged and fit.smoothing[1] > 100 * fit.smoothing[0]
    assert max(peak_bytes) < gram.nbytes


def test_basis_and_penalty_share_one_linear_solve(monkeypatch):
    knots = np.array([0.1, 0.7, 1.3, 4.9])
    solve = np.linalg.solve
    calls = []
    monkeypatch.setattr(
        np.linalg, "solve", lambda *args: calls.append(args) or solve(*args)
    )
    np.testing.assert_allclose(
        splines.evaluate_basis(knots, knots), np.eye(4), atol=1e-12
    )
    np.testing.assert_allclose(splines.roughness_penalty(knots) @ knots, 0, atol=1e-12)
    assert len(calls) == 1
