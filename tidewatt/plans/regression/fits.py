"""Lightweight regression models: fast to fit, and precise enough to check a validation scheme or modelling choice."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    sqrt,
    when,
)

from tidewatt.conventions import AREA, DATE, DAY_KEY, SERIES, TARGET
from tidewatt.functions.calendar import in_training, split_name
from tidewatt.functions.metrics import mse, pinball, residual
from tidewatt.functions.transforms import dot
from tidewatt.models.linear import fit_least_squares, linear_fit_predict
from tidewatt.models.spline_fits import (
    MIN_DISTINCT_VALUES,
    compare_nested,
    find_missed_effects,
    trace_smoothing,
)
from tidewatt.operators.bases import expand_basis, learn_knots
from tidewatt.operators.categories import indicator_names, one_hot
from tidewatt.operators.folds import FitPredict, out_of_block_forecasts
from tidewatt.operators.groups import join_groups
from tidewatt.operators.panel import series_window
from tidewatt.operators.per_series import filter_series_by_min_rows
from tidewatt.operators.selection import mark_best
from tidewatt.plans.delivered import additive_residuals
from tidewatt.sources.inputs import Inputs
from tidewatt.sources.workspace import Scratch, Workspace

WEEKDAY_LEVELS = {"weekdays": range(7)}
LINEAR_INPUTS = ["net_demand_1", "net_demand_7", "temp_k", "wind"]
LINEAR_FEATURES = [*LINEAR_INPUTS, *indicator_names(WEEKDAY_LEVELS)]
MIN_LINEAR_ROWS = 366


def blocked_cv_residuals(
    spark: SparkSession, input_dir: str, *, fit_predict: FitPredict | None = None
) -> DataFrame:
    """Compute each training day's out-of-block forecast and residual with 10-fold blocked cross-validation per series.

    The default model is least squares on two lags, temperature, wind and weekday. Pass ``fit_predict`` to override it.
    """
    history = Inputs(spark, input_dir).history(
        "weekdays", required=[TARGET, *LINEAR_INPUTS]
    )
    training = one_hot(
        filter_series_by_min_rows(history.filter(in_training()), MIN_LINEAR_ROWS),
        WEEKDAY_LEVELS,
    )
    forecasts = out_of_block_forecasts(
        training, fit_predict or linear_fit_predict(LINEAR_FEATURES)
    )
    return forecasts.withColumn("cv_rmse", sqrt(mse("residual").over(series_window())))


def holdout_refit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate a linear model per series on the last year of history, then refit it on all history and forecast.

    Saves both fits in ``linear_coefficients``, each keyed by the name of the split it forecasts.
    """
    inputs = Inputs(spark, input_dir)
    history = one_hot(
        inputs.history("weekdays", required=[TARGET, *LINEAR_INPUTS]), WEEKDAY_LEVELS
    )
    forecast_splits = when(in_training(), lit(["validation", "test"])).otherwise(
        lit(["test"])
    )
    training = history.withColumn("split_name", explode(forecast_splits))
    fits = fit_least_squares(training, [SERIES, "split_name"], LINEAR_FEATURES)
    has_validation_fit = (
        (col("split_name") == "validation")
        & (col("n_rows") >= MIN_LINEAR_ROWS)
        & isnotnull("coefficients")
    )
    models = Workspace(spark, output_dir).save(
        "linear_coefficients", filter_series_by_min_rows(fits, 1, has_validation_fit)
    )

    days = inputs.days(TARGET, "weekdays", required=LINEAR_INPUTS)
    forecast_days = days.filter(~in_training() & (col("is_future") | isnotnull(TARGET)))
    joined = one_hot(
        forecast_days.withColumn("split_name", split_name()).join(
            models, [SERIES, "split_name"]
        ),
        WEEKDAY_LEVELS,
    )
    error = residual(TARGET, "forecast")
    return joined.withColumn("forecast", dot("coefficients", LINEAR_FEATURES)).select(
        *DAY_KEY,
        "split_name",
        "forecast",
        pinball(error).over(series_window()).alias("validation_pinball"),
        sqrt(mse(error).over(series_window())).alias("validation_rmse"),
    )


def area_weekday_smooth(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each future day with a spline regression on the previous day's demand, pooled by grid area and weekday.

    Pooling covers series that have no history of their own. Saves knots and coefficients as ``area_weekday_curves``.
    """
    inputs = Inputs(spark, input_dir)
    group_keys = [AREA, "weekdays"]
    lag_column = "net_demand_1"
    basis_names = [f"b{i}" for i in range(10)]
    with Scratch(spark) as scratch:
        training = scratch.store(
            inputs.history(*group_keys, required=[TARGET, lag_column]).drop(*DAY_KEY)
        )
        knots = scratch.store(
            learn_knots(
                training, group_keys, lag_column, len(basis_names), MIN_DISTINCT_VALUES
            )
        )
        fits = fit_least_squares(
            expand_basis(
                join_groups(training, knots, group_keys), lag_column, basis_names
            ),
            group_keys,
            basis_names,
        ).drop("n_rows")
        row_counts = training.groupBy(*group_keys).agg(count("*").alias("n_train"))
        curves = Workspace(spark, output_dir).save(
            "area_weekday_curves",
            row_counts.join(knots.join(fits, group_keys), group_keys, "left"),
        )

    future = expand_basis(
        join_groups(inputs.future(*group_keys, lag_column), curves, group_keys, "left"),
        lag_column,
        basis_names,
    )
    return future.select(
        *DAY_KEY,
        AREA,
        coalesce("n_train", lit(0)).alias("n_train"),
        dot("coefficients", basis_names).alias("forecast"),
    )


def gcv_smoothing_search(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate eight smoothing penalties for each series' temperature spline, and flag the one with the lowest GCV."""
    history = Inputs(spark, input_dir).history(required=[TARGET, "temp_k"])
    return mark_best(
        trace_smoothing(history, "temp_k", range(-1, 7)),
        [SERIES],
        "gcv",
        -col("log_lambda"),
        0.0,
    )


def residual_smooth_test(spark: SparkSession, input_dir: str) -> DataFrame:
    """Test each of five covariates per series for a remaining smooth effect on the additive model's residuals."""
    covariates = ["temp_k", "temp_s95", "wind", "nebulosity", "net_demand_7"]
    return find_missed_effects(
        additive_residuals(Inputs(spark, input_dir), *covariates),
        "residual",
        covariates,
    )


def nested_model_test(spark: SparkSession, input_dir: str) -> DataFrame:
    """Test per series whether the effect of cloud cover changes over the years, as it does when solar capacity grows."""
    covariates = ["temp_k", "wind", "nebulosity", "net_demand_1"]
    history = one_hot(
        Inputs(spark, input_dir).history("weekdays", required=[TARGET, *covariates]),
        WEEKDAY_LEVELS,
    )
    basis_sizes = {DATE: 4} | dict.fromkeys(covariates, 5)
    return compare_nested(
        history, indicator_names(WEEKDAY_LEVELS), basis_sizes, (DATE, "nebulosity")
    )
