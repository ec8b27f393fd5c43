"""Helpers shared by all model families for rescaling, publishing and scoring predictions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull

from tidewatt.conventions import DAY_KEY, TARGET
from tidewatt.functions.calendar import in_history
from tidewatt.functions.metrics import pinball, residual, rmse
from tidewatt.operators.panel import join_days
from tidewatt.operators.scaling import fit_moments, unstandardize
from tidewatt.plans.features.designs import TARGET_MOMENTS
from tidewatt.sources.workspace import Workspace


def is_future() -> Column:
    """Return the ``is_future`` column of a published forecast."""
    return (~in_history()).alias("is_future")


def filter_forecastable_series(design: DataFrame) -> DataFrame:
    """Keep series whose training target has non-zero variance, which is required to convert z-scores back to MW."""
    return design.filter(col(TARGET_MOMENTS[1]) > 0)


def to_megawatts(
    predictions: DataFrame, forecast_column: str = "forecast"
) -> DataFrame:
    """Convert z-scored predictions to a forecast table in MW. The input must include the target's scaling columns."""
    return predictions.select(
        *DAY_KEY,
        is_future(),
        unstandardize("prediction", TARGET).alias(forecast_column),
    )


def save_target_scaling(
    workspace: Workspace, model_name: str, treated: DataFrame
) -> DataFrame:
    """Save the statistics that convert a model's output to MW as ``<model_name>_scaling``, and read them back."""
    return workspace.save(f"{model_name}_scaling", fit_moments(treated, [TARGET]))


def training_scores(
    forecasts: DataFrame, treated: DataFrame, forecast_column: str = "forecast"
) -> DataFrame:
    """Return one row with the in-sample ``pinball`` loss and ``rmse`` over all ``n_days`` with a non-null target."""
    error = residual(TARGET, forecast_column)
    fitted = join_days(
        forecasts, treated.filter(isnotnull(TARGET)).select(*DAY_KEY, TARGET)
    )
    return fitted.agg(
        count("*").alias("n_days"),
        pinball(error).alias("pinball"),
        rmse(error).alias("rmse"),
    )
