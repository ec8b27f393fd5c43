"""Per-series scaling with statistics computed from the training rows only.

An *anchor* is a column whose statistics are used for scaling. They are held in ``<anchor>_center`` and
``<anchor>_spread``, added either inline by :func:`with_moments` or by joining a saved :func:`fit_moments` table.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, stddev_samp, when

from tidewatt.conventions import SERIES
from tidewatt.functions import ColumnOrName, as_column
from tidewatt.functions.metrics import sample_sd
from tidewatt.functions.transforms import from_z_score, unit_scale, z_score
from tidewatt.operators.panel import series_window


def moment_names(anchor: str) -> tuple[str, str]:
    """Return the column names for an anchor's mean and sample standard deviation."""
    return f"{anchor}_center", f"{anchor}_spread"


def fit_moments(
    panel: DataFrame, anchors: Iterable[str], training: Column | None = None
) -> DataFrame:
    """Compute each anchor's mean and standard deviation per series over the ``training`` rows, ignoring nulls."""
    statistics = []
    for anchor in anchors:
        center, spread = moment_names(anchor)
        value = _only(anchor, training)
        statistics += [avg(value).alias(center), sample_sd(value).alias(spread)]
    return panel.groupBy(SERIES).agg(*statistics)


def with_moments(
    panel: DataFrame, anchors: Iterable[str], training: Column | None = None
) -> DataFrame:
    """Add the :func:`fit_moments` statistics to every row, using a window to avoid a second scan and a join."""
    window = series_window()
    statistics = {}
    for anchor in anchors:
        center, spread = moment_names(anchor)
        value = _only(anchor, training)
        statistics |= {
            center: avg(value).over(window),
            spread: stddev_samp(value).over(window),
        }
    return panel.withColumns(statistics)


def moments_by_feature(
    moments: DataFrame, feature_groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Unpivot fitted statistics to ``series_id, feature_name, center, spread``, one row per series and feature."""
    entries = [
        f"named_struct('feature_name', '{name}', 'center', {center}, 'spread', {spread})"
        for (center, spread), names in zip(
            map(moment_names, feature_groups), feature_groups.values(), strict=True
        )
        for name in names
    ]
    return moments.selectExpr(SERIES, f"inline(array({', '.join(entries)}))")


def moments_by_series(feature_moments: DataFrame, anchors: Iterable[str]) -> DataFrame:
    """Pivot fitted statistics to one row per series. Inverse of :func:`moments_by_feature`."""
    statistics = [
        F.max(when(col("feature_name") == anchor, col(moment))).alias(name)
        for anchor in anchors
        for moment, name in zip(("center", "spread"), moment_names(anchor), strict=True)
    ]
    return feature_moments.groupBy(SERIES).agg(*statistics)


def standardize(
    panel: DataFrame, feature_groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Z-score each feature group with its anchor's statistics, so that a value and its lags stay comparable."""
    return panel.withColumns(
        {
            name: z_score(name, *moment_names(anchor))
            for anchor, names in feature_groups.items()
            for name in names
        }
    )


def unstandardize(score: ColumnOrName, anchor: str) -> Column:
    """Convert a z-score back to the anchor's original units."""
    return from_z_score(score, *moment_names(anchor))


def min_max_scale(
    value: ColumnOrName, *extra_keys: ColumnOrName, training: Column | None = None
) -> Column:
    """Min-max scale the value to [0, 1] per series and ``extra_keys``. Returns null where the value is constant."""
    window = series_window(*extra_keys)
    train_value = _only(value, training)
    return unit_scale(
        value, F.min(train_value).over(window), F.max(train_value).over(window)
    )


def rescale_years(
    column: str,
    years: Sequence[int],
    bounds: tuple[float, float],
    year_col: str = "cal_year",
) -> Column:
    """Min-max scale the column to ``bounds`` within each of ``years``, leaving other years unchanged."""
    lower, upper = bounds
    rescaled = lower + min_max_scale(column, year_col) * (upper - lower)
    return when(col(year_col).isin(*years), rescaled).otherwise(col(column))


def _only(value: ColumnOrName, condition: Column | None) -> Column:
    return as_column(value) if condition is None else when(condition, as_column(value))
