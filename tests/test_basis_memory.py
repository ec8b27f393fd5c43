"""A spline basis is evaluated without full-size intermediate results."""

import tracemalloc

import numpy as np

from tests import brute_force
from tidewatt.models import splines


def test_basis_peak_memory_is_under_three_times_output_size():
    x = np.random.default_rng(0).uniform(-1, 2, 1000)
    knots = np.linspace(0, 1, 30)
    tracemalloc.start()
    try:
        basis = splines.evaluate_basis(x, knots, cyclic=True)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    np.testing.assert_allclose(basis, brute_force.periodic_basis(x, knots), atol=1e-9)
    assert peak_bytes < 3 * basis.nbytes
