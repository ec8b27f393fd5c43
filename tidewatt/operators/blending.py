"""Blend two forecasts with a weight chosen by grid search."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, posexplode

from tidewatt.conventions import SERIES, TARGET
from tidewatt.functions.metrics import pinball, residual
from tidewatt.functions.transforms import weighted_blend
from tidewatt.operators.columns import drop_incomplete

WEIGHT_STEPS = 10


def blend_at_step(first: str, second: str, steps: int = WEIGHT_STEPS) -> Column:
    """Blend two forecasts, weighting the first by ``weight_step / steps``."""
    return weighted_blend(col("weight_step") / steps, first, second)


def sweep_weights(
    panel: DataFrame, first: str, second: str, steps: int = WEIGHT_STEPS
) -> DataFrame:
    """Compute ``pinball`` loss per series and ``weight_step``, over the ``n_days`` with a target and both forecasts."""
    losses = [
        pinball(residual(TARGET, weighted_blend(step / steps, first, second)))
        for step in range(steps + 1)
    ]
    return (
        drop_incomplete(panel, [TARGET, first, second])
        .groupBy(SERIES)
        .agg(count("*").alias("n_days"), array(*losses).alias("losses"))
        .select(SERIES, "n_days", posexplode("losses").alias("weight_step", "pinball"))
        .select(SERIES, "weight_step", "n_days", "pinball")
    )
