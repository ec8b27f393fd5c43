"""Test panel operators against hand-computed values and pandas."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, pandas_udf, year

from tests.support import (
    day,
    to_sorted_pandas,
    collect_sorted_column,
    create_panel,
    create_df,
)
from tidewatt.operators import panel, rolling, scaling
from tidewatt.operators.calibration import gaussian_shift
from tidewatt.operators.categories import fit_levels, load_levels, one_hot
from tidewatt.operators.columns import sanitize_names


def evaluate_column(df, column):
    return collect_sorted_column(df.withColumn("result", column), "result")


def test_rolling_mean_and_backfill(spark):
    df = create_panel(spark, {1: [*range(1, 10), None], 2: [1, 2]}).withColumn(
        "mean", rolling.rolling_mean("x", 7)
    )
    assert collect_sorted_column(df, "mean") == [None] * 6 + [4, 5, 6] + [None] * 3
    assert (
        evaluate_column(df, rolling.backfill_head("mean", 7))
        == [4] * 7 + [5, 6] + [None] * 3
    )


def test_lags_respect_date_gaps_and_series_boundaries(spark):
    df = create_panel(spark, {1: {0: 1, 1: 2, 3: 4}, 2: {4: 9}})
    assert evaluate_column(df, panel.lag_by_days("x", 1)) == [None, 1, None, None]
    lagged = panel.with_lags(df, {"x": "x"}, [1])
    assert collect_sorted_column(lagged, "x_1") == [None, 1, 2, None, None]
    assert collect_sorted_column(lagged, "is_gap") == [False, False, True, False, False]


def test_filters_rows_by_position_and_date(spark):
    df = create_panel(spark, {1: {0: 1, 5: 2, 6: 3}, 2: [9]})
    slices = [
        collect_sorted_column(op(df, 2), "x")
        for op in (panel.head, panel.tail, panel.drop_head, panel.drop_tail)
    ]
    assert slices == [[1, 2, 9], [2, 3, 9], [3], [1]]
    assert collect_sorted_column(panel.between_dates(df, day(5), day(6)), "x") == [2, 3]


@pytest.mark.parametrize("width", [1, 4, 30])
def test_wide_windows_match_pandas_rolling(spark, width):
    rng = np.random.default_rng(width)
    values = pd.Series(1e6 + rng.normal(size=70)).mask(rng.random(70) < 0.3)
    values[10:16] = 0.1
    df = create_panel(spark, {1: values.replace(np.nan, None).tolist()})
    summary_df = rolling.with_preceding_summary(df, "x", width, "s")
    stats_df = rolling.with_trailing_means(summary_df, {"trailing": (col("x"), width)})
    result = to_sorted_pandas(stats_df.select("*", "s.*"))
    preceding = values.shift().rolling(width, min_periods=0)
    expected = {
        "n": preceding.count(),
        "mean": preceding.mean(),
        "min": preceding.min(),
        "max": preceding.max(),
    }
    expected |= {
        "sd": preceding.apply(pd.Series.std),
        "trailing": values.rolling(width, min_periods=1).mean(),
    }
    for name, expected_values in expected.items():
        np.testing.assert_allclose(
            result[name].astype(float),
            expected_values,
            rtol=1e-9,
            atol=1e-8,
            err_msg=name,
        )


def test_rolling_apply_accepts_pandas_udf(spark):
    @pandas_udf("double")
    def net_change(windows: pd.Series) -> pd.Series:
        return windows.map(lambda values: values[-1] - values[0], na_action="ignore")

    df = rolling.rolling_apply(
        create_panel(spark, {1: [None, 1, 4, 9, None]}), ["x"], 2, net_change, "rise"
    )
    assert collect_sorted_column(df, "x_rise") == [None, None, 3, 5, None]


def test_scaling_is_fitted_on_training_rows_only(spark):
    df = create_panel(spark, {1: [1, 2, 3, 10], 2: [0.1, 0.1, 0.1, 7], 3: [5]})
    is_train = col("obs_date") < day(3)
    inline_df = scaling.with_moments(df, ["x"], is_train)
    joined_df = df.join(scaling.fit_moments(df, ["x"], is_train), "series_id")
    for fitted in (inline_df, joined_df):
        scaled = scaling.standardize(fitted, {"x": ["x"]})
        assert collect_sorted_column(scaled, "x") == [-1, 0, 1, 8] + [None] * 5
        assert evaluate_column(scaled, scaling.unstandardize("x", "x"))[:4] == [
            1,
            2,
            3,
            10,
        ]
    assert evaluate_column(df, scaling.min_max_scale("x", training=is_train))[:4] == [
        0,
        0.5,
        1,
        4.5,
    ]


def test_only_selected_years_are_rescaled(spark):
    df = create_panel(spark, {1: {0: 10, 1: 20, 2: 30, 400: 5, 401: 5, 800: 1}})
    df = df.withColumn("cal_year", year("obs_date"))
    assert evaluate_column(df, scaling.rescale_years("x", [2020, 2021], (58, 96))) == [
        58,
        77,
        96,
        None,
        None,
        1,
    ]


def test_gaussian_shift(spark):
    shift = gaussian_shift(col("x"), 0.8, col("obs_date") < day(4))
    assert evaluate_column(
        create_panel(spark, {1: [2, -5, 0, 4, 1000]}), shift
    ) == pytest.approx([3.500518] * 5)


def test_one_hot_encodes_new_rows_with_fitted_levels(spark):
    train_df = create_df(spark, [(10,), (2,), (None,), (2,)], "kind int")
    levels = load_levels(fit_levels(train_df, ["kind"], {"n_rows": lit(True)}))
    encoded = one_hot(create_df(spark, [(10,), (7,), (None,)], "kind int"), levels)
    assert encoded.columns == ["kind_2", "kind_10"] and encoded.collect() == [
        (0, 1),
        (0, 0),
        (0, 0),
    ]


def test_sanitize_names_renames_columns_and_rejects_collisions(spark):
    df = spark.range(1).select("id", "id")
    assert sanitize_names(df.toDF("Load.1", "Temp"), {"temp": "temp_k"}).columns == [
        "load_1",
        "temp_k",
    ]
    with pytest.raises(ValueError, match="load_1"):
        sanitize_names(df.toDF("Load.1", "load_1"))
