"""Upper tail probabilities (survival functions) for significance tests, which neither Spark nor NumPy provides."""

import math

import numpy as np

_MAX_TERMS, _TERMS_AT_ONCE = 10_000, 500


def chi_square_tail(statistic: float, dof: int) -> float:
    """Return the upper tail probability of the chi-squared distribution with integer degrees of freedom."""
    if statistic <= 0:
        return 1.0
    half_stat = statistic / 2
    powers = [step / 2 for step in range(dof % 2, dof, 2)]
    tail = sum(
        math.exp(power * math.log(half_stat) - half_stat - math.lgamma(power + 1))
        for power in powers
    )
    return min(1.0, tail + (math.erfc(math.sqrt(half_stat)) if dof % 2 else 0.0))


def f_tail(statistic: float, numerator_dof: float, denominator_dof: float) -> float:
    """Return the upper tail probability of the F distribution."""
    if statistic <= 0:
        return 1.0
    x = denominator_dof / (denominator_dof + numerator_dof * statistic)
    a, b = denominator_dof / 2, numerator_dof / 2
    return (
        _regularized_incomplete_beta(x, a, b)
        if x < (a + 1) / (a + b + 2)
        else 1 - _regularized_incomplete_beta(1 - x, b, a)
    )


def _regularized_incomplete_beta(x: float, a: float, b: float) -> float:
    """Evaluate the regularised incomplete beta function by hypergeometric series, for x <= (a + 1) / (a + b + 2)."""
    if x <= 0:
        return 0.0
    term = total = 1.0
    for offset in range(0, _MAX_TERMS, _TERMS_AT_ONCE):
        n = np.arange(offset, offset + _TERMS_AT_ONCE, dtype=float)
        terms = np.concatenate([[term], (a + b + n) / (a + 1 + n) * x]).cumprod()
        terms[0] = total
        term = float(terms[-1])
        total = float(terms.cumsum()[-1])
        if term < 1e-17 * total:
            break
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) * total / a
