"""Per-row value transforms. A null operand or a zero divisor gives null, never an error or an infinity."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    exp,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    size,
    sort_array,
    try_divide,
    when,
)

from tidewatt.functions import ColumnOrName, as_column


def membership_flag(value: ColumnOrName, members: Sequence) -> Column:
    """Return 1 if the value is in ``members``, else 0."""
    return as_column(value).isin(*members).cast("int")


def threshold_flag(value: ColumnOrName, threshold: float) -> Column:
    """Return 1 if the value is at or below ``threshold``, else 0."""
    return (as_column(value) <= threshold).cast("int")


def indicator(value: ColumnOrName, category) -> Column:
    """Return 1 if the value equals ``category``, else 0. Unlike the flag functions, the comparison is null-safe."""
    return as_column(value).eqNullSafe(category).cast("int")


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide ``numerator`` by ``denominator``."""
    return try_divide(numerator, denominator)


def unit_scale(value: ColumnOrName, min_value: Column, max_value: Column) -> Column:
    """Apply min-max scaling, mapping ``min_value`` to 0 and ``max_value`` to 1."""
    return try_divide(as_column(value) - min_value, max_value - min_value)


def z_score(value: ColumnOrName, mean: ColumnOrName, sd: ColumnOrName) -> Column:
    """Standardize the value using the given mean and standard deviation."""
    return try_divide(as_column(value) - as_column(mean), sd)


def from_z_score(score: ColumnOrName, mean: ColumnOrName, sd: ColumnOrName) -> Column:
    """Invert :func:`z_score` to restore the original scale."""
    return as_column(score) * as_column(sd) + as_column(mean)


def softplus(value: ColumnOrName) -> Column:
    """Compute ``ln(1 + exp(value))`` without overflow."""
    value = as_column(value)
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))


def inverse_softplus(value: ColumnOrName) -> Column:
    """Compute ``ln(exp(value) - 1)`` without overflow, returning null for non-positive values."""
    value = as_column(value)
    return when(value > 0, value + log(-expm1(-value)))


def gaussian_quantile(level: float, mean: ColumnOrName, sd: ColumnOrName) -> Column:
    """Return the ``level`` quantile of a normal distribution."""
    return as_column(mean) + as_column(sd) * NormalDist().inv_cdf(level)


def mean_of(forecasts: Sequence[ColumnOrName]) -> Column:
    """Return the unweighted mean of the forecasts, or null if any is null, to avoid averaging a partial ensemble."""
    return sum(as_column(forecast) for forecast in forecasts) / len(forecasts)


def weighted_blend(
    weight: float | Column, first: ColumnOrName, second: ColumnOrName
) -> Column:
    """Return the weighted average of two forecasts, with weights ``weight`` and ``1 - weight``."""
    return as_column(first) * weight + as_column(second) * (1 - weight)


def array_mean(values: Column) -> Column:
    """Return the mean of a numeric array."""
    return try_divide(aggregate(values, lit(0.0), lambda acc, x: acc + x), size(values))


def trimmed_mean(values: Column, trim: int = 1) -> Column:
    """Return the mean of an array, excluding its ``trim`` lowest and ``trim`` highest elements."""
    return array_mean(
        F.slice(sort_array(values), trim + 1, greatest(size(values) - 2 * trim, lit(0)))
    )


def dot(weights: ColumnOrName, values: Sequence[ColumnOrName]) -> Column:
    """Return the dot product of the ``weights`` array and the ``values`` columns."""
    weights = as_column(weights)
    return sum(weights[i] * as_column(value) for i, value in enumerate(values))
