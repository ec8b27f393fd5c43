"""Forecast accuracy metrics as aggregate expressions over residuals, for use in any ``groupBy().agg()``.

A residual is actual minus forecast, so a positive residual means that demand was under-forecast.
All metrics except :func:`mape` ignore null residuals.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    count,
    greatest,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from tidewatt.conventions import SCORED_LEVEL
from tidewatt.functions import ColumnOrName, as_column


def residual(actual: ColumnOrName, forecast: ColumnOrName) -> Column:
    """Return actual minus forecast for each row."""
    return as_column(actual) - as_column(forecast)


def pinball_loss(error: ColumnOrName, level: float | Column = SCORED_LEVEL) -> Column:
    """Return the per-row pinball loss at quantile ``level``."""
    error = as_column(error)
    return greatest(error * level, error * (level - 1))


def pinball(error: ColumnOrName, level: float | Column = SCORED_LEVEL) -> Column:
    """Return the mean pinball loss."""
    return avg(pinball_loss(error, level))


def pinball_by_quantile(
    actual: ColumnOrName, levels: Mapping[str, float]
) -> dict[str, Column]:
    """Return the mean pinball loss of each quantile column at its corresponding level."""
    return {
        name: pinball(residual(actual, name), level) for name, level in levels.items()
    }


def mean_pinball(actual: ColumnOrName, levels: Mapping[str, float]) -> Column:
    """Return the unweighted mean of :func:`pinball_by_quantile`, or null if any column has only null residuals."""
    return sum(pinball_by_quantile(actual, levels).values()) / len(levels)


def coverage(error: ColumnOrName, slack: float = 0.0) -> Column:
    """Return the fraction of actuals at or below forecast plus ``slack``. Matches the quantile level if calibrated."""
    return avg((as_column(error) <= slack).cast("double"))


def mse(error: ColumnOrName) -> Column:
    """Return the mean squared error."""
    error = as_column(error)
    return avg(error * error)


def rmse(error: ColumnOrName, digits: int | None = None) -> Column:
    """Return the root mean squared error, rounded half to even if ``digits`` is given."""
    unrounded = sqrt(mse(error))
    return unrounded if digits is None else bround(unrounded, digits)


def mae(error: ColumnOrName) -> Column:
    """Return the mean absolute error."""
    return avg(F.abs(error))


def bias(error: ColumnOrName) -> Column:
    """Return the mean error."""
    return avg(error)


def mape(error: ColumnOrName, actual: ColumnOrName, digits: int = 2) -> Column:
    """Return the mean absolute percentage error, or null if any row has a null residual or a zero actual."""
    relative_error = try_divide(F.abs(error), F.abs(actual))
    return when(
        count(relative_error) == count("*"), bround(100 * avg(relative_error), digits)
    )


def sample_sd(value: ColumnOrName) -> Column:
    """Return the sample standard deviation: exactly zero for constant input, however partial aggregates are merged."""
    return stddev_samp(value) * (F.min(value) < F.max(value)).cast("double")
