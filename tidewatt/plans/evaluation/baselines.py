"""Baseline forecasts for benchmarking, and shifts that convert a mean forecast into a quantile forecast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    first,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tidewatt.conventions import (
    AREA,
    DAY_KEY,
    SCORED_LEVEL,
    SERIES,
    TARGET,
    TIE_TOLERANCE,
)
from tidewatt.functions.calendar import in_training
from tidewatt.functions.metrics import coverage, mae, pinball, residual
from tidewatt.operators.calibration import gaussian_shift, with_pooled_shift
from tidewatt.operators.columns import unpivot_models, drop_incomplete
from tidewatt.operators.folds import HOLDOUT_STEPS
from tidewatt.operators.panel import lag_by_days, series_window
from tidewatt.operators.per_series import filter_series_by_min_rows
from tidewatt.operators.rolling import previous_days_mean
from tidewatt.operators.selection import mark_best
from tidewatt.operators.sequences import with_naive_holdout
from tidewatt.plans.delivered import additive_residuals
from tidewatt.sources.inputs import Inputs

# Ordered from simplest to most complex; this order is the tie-breaker.
BASELINES = ["lag_1", "mean_7", "mean_7_shifted"]
SHIFT_LEVELS_PCT = (80, 95)


def naive_holdout(spark: SparkSession, input_dir: str) -> DataFrame:
    """Hold out each series' last two history rows, and forecast them with the last target observed before them."""
    history_df = filter_series_by_min_rows(
        Inputs(spark, input_dir).history(TARGET), HOLDOUT_STEPS + 1
    )
    holdout_df = with_naive_holdout(history_df).filter(isnotnull("step_no"))
    error = residual(TARGET, "naive")
    return holdout_df.select(
        *DAY_KEY,
        "step_no",
        col(TARGET).alias("actual"),
        col("naive").alias("forecast"),
        F.abs(error).alias("abs_error"),
        mae(error).over(series_window()).alias("series_mae"),
    )


def baseline_quantile_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backtest the 1-day lag, 7-day mean and Gaussian-shifted 7-day mean on each series' last year."""
    history_df = Inputs(spark, input_dir).history(required=[TARGET])
    baselines_df = history_df.withColumns(
        {"lag_1": lag_by_days(TARGET, 1), "mean_7": previous_days_mean(TARGET, 7)}
    )
    shift = gaussian_shift(residual(TARGET, "mean_7"), SCORED_LEVEL, in_training())
    validation_df = baselines_df.withColumn(
        "mean_7_shifted", col("mean_7") + shift
    ).filter(~in_training())
    scores = (
        unpivot_models(
            drop_incomplete(validation_df, BASELINES), [SERIES, TARGET], BASELINES
        )
        .groupBy(SERIES, "model_name")
        .agg(
            count("*").alias("n_days"),
            pinball(residual(TARGET, "forecast")).alias("pinball"),
        )
    )
    return mark_best(
        scores, [SERIES], "pinball", array_position(lit(BASELINES), col("model_name"))
    )


def residual_quantile_shift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Shift the additive forecast to two Gaussian quantiles of its training residuals, and score the last year."""
    is_training = in_training()
    shifts = [
        struct(
            lit(pct).alias("level_pct"),
            gaussian_shift(col("residual"), pct / 100, is_training).alias("shift"),
        )
        for pct in SHIFT_LEVELS_PCT
    ]
    unshifted_error = when(~is_training, col("residual"))
    level = col("level_pct") / 100
    return (
        additive_residuals(Inputs(spark, input_dir))
        .withColumn("shifts", array(*shifts))
        .select("*", inline("shifts"))
        .filter(isnotnull("shift"))
        .groupBy(SERIES, "level_pct")
        .agg(
            count_if(is_training).alias("n_train"),
            count_if(~is_training).alias("n_validation"),
            first("shift").alias("shift"),
            pinball(unshifted_error - col("shift"), level).alias("pinball"),
            coverage(unshifted_error - col("shift")).alias("coverage"),
            pinball(unshifted_error, level).alias("unshifted_pinball"),
        )
    )


def approx_quantile_shift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Shift the additive forecast by a quantile of each grid area's pooled residuals, and score the last year."""
    is_training = in_training()
    residuals = additive_residuals(Inputs(spark, input_dir), AREA)
    error = when(~is_training, col("residual") - col("shift"))
    return (
        with_pooled_shift(residuals, [AREA], col("residual"), SCORED_LEVEL, is_training)
        .groupBy(AREA)
        .agg(
            count_if(is_training).alias("n_train"),
            count_if(~is_training).alias("n_validation"),
            first("shift_factor").alias("shift_factor"),
            pinball(error).alias("pinball"),
            coverage(error, slack=TIE_TOLERANCE).alias("coverage"),
        )
    )
