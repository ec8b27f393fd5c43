"""Align and blend the delivered forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tidewatt.conventions import AREA, DAY_KEY, SERIES, TARGET
from tidewatt.functions.calendar import in_history, validation_period
from tidewatt.functions.metrics import pinball_loss, residual
from tidewatt.functions.transforms import mean_of
from tidewatt.operators.alignment import drop_warmup, with_first_day
from tidewatt.operators.blending import blend_at_step, sweep_weights
from tidewatt.operators.columns import union_all
from tidewatt.operators.panel import between_dates, join_days
from tidewatt.operators.selection import mark_best
from tidewatt.plans.delivered import (
    FAMILIES,
    FORECAST_COLUMNS,
    align_with_forecasts,
    join_forecast_families,
    load_delivered_forecasts,
)
from tidewatt.sources.inputs import Inputs
from tidewatt.sources.workspace import Workspace

AVERAGED_MODELS = ["q0", "additive", "boosted"]
WEIGHTED_MODELS = ["additive", "boosted"]


def align_forecasts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Inner join all ten forecasts and the actuals on series and day, excluding each series' warm-up year.

    Saves ``aligned_forecasts``, and the number of days dropped per model family as ``alignment_report``.
    """
    inputs = Inputs(spark, input_dir)
    workspace = Workspace(spark, output_dir)
    joined_df = align_with_forecasts(inputs, inputs.days(AREA, TARGET))
    columns = [
        *DAY_KEY,
        AREA,
        "is_future",
        col(TARGET).alias("target"),
        *FORECAST_COLUMNS,
    ]
    aligned_df = workspace.save("aligned_forecasts", joined_df.select(*columns))
    delivered_df = union_all(
        *(
            load_delivered_forecasts(inputs, family).select(
                lit(family).alias("model_name")
            )
            for family in FAMILIES
        )
    )
    counts = delivered_df.groupBy("model_name").agg(count("*").alias("n_days"))
    workspace.save(
        "alignment_report",
        counts.withColumn("n_dropped", col("n_days") - aligned_df.count()),
    )
    return aligned_df


def mean_blend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Average three models into one daily forecast, and compute its pinball loss where actuals are available."""
    inputs = Inputs(spark, input_dir)
    base_forecasts = join_forecast_families(inputs, ["quantile", "additive", "boosted"])
    blend = mean_of(AVERAGED_MODELS)
    return join_days(base_forecasts, inputs.history(TARGET), how="left").select(
        *DAY_KEY,
        blend.alias("blend"),
        col(TARGET).alias("target"),
        pinball_loss(residual(TARGET, blend)).alias("loss"),
    )


def blend_sweep(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute pinball loss per series as weight shifts from the boosted to the additive model in steps of 0.1."""
    inputs = Inputs(spark, input_dir)
    joined_df = join_days(
        inputs.history(required=[TARGET]),
        join_forecast_families(inputs, WEIGHTED_MODELS, complete=True),
    )
    return sweep_weights(
        drop_warmup(with_first_day(joined_df, inputs.raw("demand_history"))),
        *WEIGHTED_MODELS,
    )


def best_blend_forecast(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune each series' blend weight on the last year of history, and apply it to the future days.

    Saves ``blend_weights`` and ``blended_forecasts``.
    """
    inputs = Inputs(spark, input_dir)
    workspace = Workspace(spark, output_dir)
    base_forecasts = join_forecast_families(inputs, WEIGHTED_MODELS)
    validation_df = between_dates(
        join_days(inputs.history(TARGET), base_forecasts), *validation_period()
    )
    best_df = mark_best(
        sweep_weights(validation_df, *WEIGHTED_MODELS),
        [SERIES],
        "pinball",
        "weight_step",
    ).filter("is_best")
    weights = workspace.save(
        "blend_weights",
        best_df.select(
            SERIES, "weight_step", col("pinball").alias("validation_pinball")
        ),
    )
    future_df = base_forecasts.filter(~in_history()).join(weights, SERIES)
    forecast = blend_at_step(*WEIGHTED_MODELS).alias("forecast")
    return workspace.save(
        "blended_forecasts",
        future_df.select(*DAY_KEY, "weight_step", "validation_pinball", forecast),
    )
