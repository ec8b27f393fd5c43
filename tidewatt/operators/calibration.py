"""Convert a mean forecast to a quantile forecast by adding a shift estimated from past residuals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, percentile_approx, stddev_samp, when

from tidewatt.functions.transforms import gaussian_quantile
from tidewatt.operators.boxplots import SKETCH_ACCURACY
from tidewatt.operators.groups import with_group_statistics
from tidewatt.operators.panel import series_window


def gaussian_shift(error: Column, level: float, training: Column) -> Column:
    """Return the ``level`` quantile of a Gaussian fit to the series' ``training`` residuals; null if fewer than two."""
    train_error = when(training, error)
    return gaussian_quantile(
        level,
        avg(train_error).over(series_window()),
        stddev_samp(train_error).over(series_window()),
    )


def with_pooled_shift(
    panel: DataFrame, by: Sequence[str], error: Column, level: float, training: Column
) -> DataFrame:
    """Add a nonparametric ``shift``: the group's ``shift_factor`` times the series' residual standard deviation.

    The factor is an approximate quantile of the group's training residuals, each divided by its series' standard
    deviation. Series whose training residuals have zero or undefined variance are dropped.
    """
    stddev = stddev_samp(when(training, error)).over(series_window())
    with_stddev = panel.withColumn("deviation", stddev).filter(col("deviation") > 0)
    factor = percentile_approx(
        when(training, error / col("deviation")), level, SKETCH_ACCURACY
    )
    with_factor = with_group_statistics(with_stddev, by, {"shift_factor": factor})
    return with_factor.withColumn("shift", col("shift_factor") * col("deviation")).drop(
        "deviation"
    )
