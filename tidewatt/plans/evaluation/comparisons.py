"""Compare the models' forecasts on future days, where actuals are not yet available."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    count,
    desc_nulls_last,
    isnotnull,
    rank,
    trunc,
    when,
)

from tidewatt.conventions import AREA, DATE, DAY_KEY, QUANTILES, SERIES
from tidewatt.functions.calendar import in_history
from tidewatt.functions.metrics import bias, mse, residual
from tidewatt.operators.columns import unpivot_models, to_long
from tidewatt.operators.panel import join_days, series_window
from tidewatt.operators.profiling import histogram
from tidewatt.operators.selection import mark_best
from tidewatt.plans.delivered import join_forecast_families
from tidewatt.sources.inputs import Inputs

COMPARED_PAIRS = [("boosted", "additive"), ("boosted", "q0"), ("q0", "additive")]


def model_disagreement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the squared difference between model pairs on each future day, with its monthly mean and its rank."""
    future_df = _future_forecasts(
        Inputs(spark, input_dir), ["additive", "boosted", "quantile"]
    ).repartition(SERIES)
    diffs = {
        f"{first}-{second}": residual(first, second) for first, second in COMPARED_PAIRS
    }
    squared_diffs_df = future_df.withColumns(
        {name: diff * diff for name, diff in diffs.items()}
    )
    day_rank = rank().over(
        series_window("pair_name").orderBy(desc_nulls_last("squared_gap"))
    )
    return to_long(
        squared_diffs_df, DAY_KEY, list(diffs), "pair_name", "squared_gap"
    ).withColumns(
        {
            "month_mean": avg("squared_gap").over(
                series_window("pair_name", trunc(DATE, "month"))
            ),
            "day_rank": when(isnotnull("squared_gap"), day_rank),
        }
    )


def closest_quantile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each quantile forecast with the additive forecast per series, and flag the closest by MSE."""
    future_df = _future_forecasts(
        Inputs(spark, input_dir), ["additive", "quantile"], complete=True
    )
    diff = residual("forecast", "additive")
    diff_stats = (
        unpivot_models(future_df, [SERIES, "additive"], QUANTILES)
        .groupBy(SERIES, "model_name")
        .agg(
            count("*").alias("n_days"),
            bias(diff).alias("mean_gap"),
            mse(diff).alias("mean_square_gap"),
        )
    )
    flagged_df = mark_best(
        diff_stats, [SERIES], "mean_square_gap", "model_name", tolerance=0.0
    )
    return flagged_df.withColumnRenamed("is_best", "is_closest")


def quantile_gap_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a 50-bin histogram per grid area of each quantile forecast's difference from the additive forecast."""
    inputs = Inputs(spark, input_dir)
    future_df = join_days(
        inputs.future(AREA), _future_forecasts(inputs, ["additive", "quantile"])
    )
    diffs_df = unpivot_models(future_df, [AREA, "additive"], QUANTILES).withColumn(
        "gap", residual("forecast", "additive")
    )
    return histogram(diffs_df, [AREA, "model_name"], "gap")


def _future_forecasts(
    inputs: Inputs, families: list[str], complete: bool = False
) -> DataFrame:
    return join_forecast_families(inputs, families, complete).filter(~in_history())
