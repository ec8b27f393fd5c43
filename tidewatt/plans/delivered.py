"""Load and join the forecasts delivered by external model runs, keyed by series and day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidewatt.conventions import QUANTILES, TARGET
from tidewatt.functions.metrics import residual
from tidewatt.operators.alignment import (
    drop_warmup,
    assign_dates_by_position,
    with_first_day,
)
from tidewatt.operators.panel import join_days
from tidewatt.sources.inputs import Inputs

# Maps each model family to its forecast columns.
FAMILIES = {
    "forest": ["forest"],
    "quantile": QUANTILES,
    "additive": ["additive"],
    "boosted": ["boosted"],
}
FORECAST_COLUMNS = [column for columns in FAMILIES.values() for column in columns]


def load_delivered_forecasts(
    inputs: Inputs, family: str, complete: bool = False
) -> DataFrame:
    """Load one model family's forecasts by series and day. If ``complete`` is set, drop rows with any null forecast.

    Forest rows keep the ``first_day`` column used to derive their dates.
    """
    df = inputs.table(f"preds_{family}", required=FAMILIES[family] if complete else ())
    return (
        assign_dates_by_position(with_first_day(df, inputs.raw("demand_history")))
        if family == "forest"
        else df
    )


def join_forecast_families(
    inputs: Inputs, families: Sequence[str] = tuple(FAMILIES), complete: bool = False
) -> DataFrame:
    """Inner join the forecasts of the given model families on series and day."""
    return join_days(
        *(load_delivered_forecasts(inputs, family, complete) for family in families)
    )


def align_with_forecasts(inputs: Inputs, daily_df: DataFrame) -> DataFrame:
    """Inner join daily rows with the forecasts of all model families, and drop the warm-up year."""
    return drop_warmup(join_days(daily_df, join_forecast_families(inputs)))


def additive_residuals(inputs: Inputs, *columns: str) -> DataFrame:
    """Return the additive model's ``residual`` and the given history columns for days with a target and a forecast."""
    joined_df = join_days(
        inputs.history(*columns, required=[TARGET]),
        load_delivered_forecasts(inputs, "additive", complete=True),
    )
    return joined_df.withColumn("residual", residual(TARGET, "additive")).drop(
        TARGET, "additive"
    )
