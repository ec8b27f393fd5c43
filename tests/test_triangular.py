"""Tests for batched inversion of the triangular factors of all chunks in a series."""

import numpy as np
import pytest

from tidewatt.models.state_space import Belief, run_filter, evaluate_likelihood


@pytest.mark.parametrize("n_targets", [0, 1, 16, 17, 100])
def test_likelihood_matches_filter_without_general_matrix_inverse(
    monkeypatch, n_targets
):
    rng = np.random.default_rng(n_targets)
    y = np.where(rng.permutation(100) < n_targets, rng.normal(size=100), np.nan)
    model_args = rng.normal(size=(100, 3)), y, Belief.standard(3), np.full(3, 0.1), 0.3
    mean, sd, _ = run_filter(*model_args)
    monkeypatch.delattr(np.linalg, "inv")
    expected = -np.nansum(np.log(2 * np.pi * sd**2) + ((y - mean) / sd) ** 2) / 2
    assert evaluate_likelihood(*model_args).log_likelihood == pytest.approx(expected)
