"""Pooled additive models per grid area, which also cover series too short to fit individually."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, sqrt

from tidewatt.conventions import AREA, DATE, DAY_KEY, TARGET
from tidewatt.functions.calendar import in_training
from tidewatt.functions.metrics import bias, residual, rmse
from tidewatt.models.pooled_additive import (
    BLOCK,
    PooledModel,
    fit_pooled,
    out_of_block_predictions,
    predict_pooled,
)
from tidewatt.operators.columns import drop_incomplete
from tidewatt.operators.scaling import unstandardize
from tidewatt.plans.features.designs import TARGET_MOMENTS, scale_target_with
from tidewatt.plans.features.treated import get_or_build_treated_table
from tidewatt.plans.forecasts.publishing import is_future, save_target_scaling
from tidewatt.sources.inputs import Inputs
from tidewatt.sources.workspace import Scratch, Workspace

AREA_MODEL = PooledModel(
    factor="weekdays",
    levels=range(7),
    flags=["bh"],
    natural=dict.fromkeys(
        ["temp_k", "temp_s99", "load_1", "load_7", "wind", "net_demand_1"], 10
    )
    | {"nebulosity": 7},
    cyclic={"toy": 30},
    log_lambdas=range(-6, 2),
    min_rows=730,
)


def area_additive_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model: PooledModel = AREA_MODEL
) -> DataFrame:
    """Fit each area's model to the z-scored history of all its series, and publish fitted values and forecasts in MW.

    Each day with complete inputs includes its area's ``n_train``, ``log_lambda`` and ``edf``. Saves ``area_models``
    (ranges, coefficients and penalty), the per-series ``area_scaling``, and ``area_forecasts``.
    """
    workspace = Workspace(spark, output_dir)
    with Scratch(spark) as scratch:
        rows = scratch.store(_complete_rows(Inputs(spark, input_dir), workspace, model))
        fits = workspace.save(
            "area_models",
            fit_pooled(rows.filter(isnotnull(TARGET)), AREA, model, scratch),
        )
        forecast = unstandardize("prediction", TARGET).alias("forecast")
        columns = [
            *DAY_KEY,
            AREA,
            is_future(),
            "n_train",
            "log_lambda",
            "edf",
            forecast,
        ]
        return workspace.save(
            "area_forecasts", predict_pooled(rows, fits, [AREA], model).select(columns)
        )


def area_blocked_cv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model: PooledModel = AREA_MODEL
) -> DataFrame:
    """Evaluate each area's model with 10-fold blocked cross-validation on its training days.

    Returns per-block errors in MW, the naive (previous-day) RMSE, and the overall RMSE across blocks as ``cv_rmse``.
    Saves ``area_block_residuals`` by series and day, and the per-series ``area_scaling``.
    """
    workspace = Workspace(spark, output_dir)
    target_sd = col(TARGET_MOMENTS[1])
    with Scratch(spark) as scratch:
        training = _complete_rows(Inputs(spark, input_dir), workspace, model).filter(
            in_training() & isnotnull(TARGET)
        )
        predictions = out_of_block_predictions(
            scratch.store(training), AREA, model, scratch
        )
        residuals = predictions.select(
            *(*DAY_KEY, AREA, BLOCK, "log_lambda"),
            (residual(TARGET, "prediction") * target_sd).alias("residual"),
            (residual(TARGET, "net_demand_1") * target_sd).alias("naive_residual"),
        )
        saved_residuals = workspace.save("area_block_residuals", residuals)
    block_metrics = saved_residuals.groupBy(AREA, BLOCK).agg(
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
        count("*").alias("n_rows"),
        F.max("log_lambda").alias("log_lambda"),
        rmse("residual").alias("rmse"),
        bias("residual").alias("bias"),
        rmse("naive_residual").alias("naive_rmse"),
    )
    area_window = Window.partitionBy(AREA)
    rss = F.sum(col("n_rows") * F.pow("rmse", 2)).over(area_window)
    n_rows = F.sum("n_rows").over(area_window)
    return block_metrics.withColumn("cv_rmse", sqrt(rss / n_rows))


def _complete_rows(
    inputs: Inputs, workspace: Workspace, model: PooledModel
) -> DataFrame:
    treated = get_or_build_treated_table(inputs, workspace)
    scaled = scale_target_with(treated, save_target_scaling(workspace, "area", treated))
    return drop_incomplete(
        scaled.select(*DAY_KEY, AREA, TARGET, *TARGET_MOMENTS, *model.inputs),
        model.inputs,
    )
