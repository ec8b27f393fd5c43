"""Test column expressions against hand-computed values."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from tests.support import create_df
from tidewatt.functions import calendar, metrics, transforms

SCORED = [(10.0, 8.0), (20.0, 25.0), (30.0, 30.0), (40.0, 36.0)]


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def scores(spark, rows):
    error = metrics.residual("y", "yhat")
    aggregates = [
        metrics.rmse(error),
        metrics.rmse(error, 0),
        metrics.mse(error),
        metrics.mae(error),
    ]
    aggregates += [
        metrics.bias(error),
        metrics.pinball(error),
        metrics.coverage(error),
        metrics.mape(error, "y"),
    ]
    return list(
        create_df(spark, rows, "y double, yhat double").agg(*aggregates).first()
    )


def test_metrics(spark):
    assert scores(spark, SCORED) == pytest.approx(
        [3.354102, 3, 11.25, 2.75, 0.25, 1.45, 0.5, 13.75]
    )


def test_only_mape_returns_null_instead_of_skipping_invalid_rows(spark):
    assert scores(spark, [*SCORED, (None, 1.0)]) == [*scores(spark, SCORED)[:-1], None]
    assert scores(spark, [*SCORED, (0.0, 1.0)])[-1] is None
    assert scores(spark, [(None, 1.0)]) == [None] * 8


def test_rounding_is_half_to_even(spark):
    assert [scores(spark, [(error, 0.0)])[1] for error in (2.5, 3.5)] == [2, 4]


def test_pinball_loss_at_multiple_quantiles(spark):
    quantiles = {"low": 0.2, "middle": 0.5, "high": 0.8}
    df = create_df(spark, SCORED, "y double, yhat double").withColumns(
        dict.fromkeys(quantiles, col("yhat"))
    )
    losses = df.agg(
        *metrics.pinball_by_quantile("y", quantiles).values(),
        metrics.mean_pinball("y", quantiles)
    )
    assert list(losses.first()) == pytest.approx([1.3, 1.375, 1.45, 1.375])


def test_cyclical_calendar_encoding(spark):
    year_end = lit(date(2013, 12, 31))
    saturday = lit(date(2013, 3, 2))
    encoded = evaluate(
        spark,
        *calendar.encode_day_of_year(year_end),
        *calendar.encode_day_of_week(saturday)
    )
    assert encoded == pytest.approx(
        [0.999411, -0.034328, 0.623490, -0.781831], abs=1e-6
    )


def test_splits_are_disjoint_at_their_boundaries(spark):
    days = [date(2021, 9, 1), date(2021, 9, 2), date(2022, 9, 1), date(2022, 9, 2)]
    names = evaluate(spark, *(calendar.split_name(lit(day)) for day in days))
    assert names == ["train", "validation", "validation", "test"]


def test_session_config_overrides_split_dates(spark):
    settings = {
        "spark.tidewatt.trainEnd": "2024-12-31",
        "spark.tidewatt.historyEnd": "2025-06-30",
    }
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        splits = [
            calendar.split_name(lit(date(year, 1, 1))) for year in (2024, 2025, 2026)
        ]
        result = evaluate(spark, *splits, calendar.future_date_at_position(lit(1)))
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert result == ["train", "validation", "test", date(2025, 7, 1)]


def test_parse_date_accepts_only_valid_iso_dates(spark):
    texts = [
        "2020-02-29",
        "2021-02-29",
        "2020-2-9",
        "2020-02-09 ",
        "2020-02-09T00",
        "0000-01-01",
        "2020-02-09\n",
        "",
    ]
    assert (
        evaluate(spark, *(calendar.parse_date(lit(text)) for text in texts))
        == [date(2020, 2, 29)] + [None] * 7
    )


def test_flags_propagate_nulls_and_indicators_do_not(spark):
    null_col = lit(None).cast("double")
    flags = [
        transforms.threshold_flag(value, 288.15)
        for value in (lit(288.15), lit(288.16), null_col)
    ]
    others = transforms.membership_flag(null_col, [0, 4]), transforms.indicator(
        null_col, 0
    )
    assert evaluate(spark, *flags, *others) == [1, 0, None, None, 0]


def test_zero_divisors_and_null_blend_inputs_return_null(spark):
    one, zero = lit(1.0), lit(0.0)
    quotients = (
        transforms.ratio(one, zero),
        transforms.z_score(one, one, zero),
        transforms.unit_scale(one, one, one),
    )
    blends = transforms.mean_of([one, lit(None)]), transforms.weighted_blend(
        1.0, one, lit(None)
    )
    assert evaluate(spark, *quotients, *blends) == [None] * 5


def test_softplus_round_trips_without_overflow(spark):
    values = [1e-12, 0.5, 30.0, 1e6, 0.0, -1.0]
    decoded = evaluate(
        spark,
        *(
            transforms.softplus(transforms.inverse_softplus(lit(value)))
            for value in values
        )
    )
    assert decoded[:4] == pytest.approx(values[:4], rel=1e-12) and decoded[4:] == [
        None,
        None,
    ]
