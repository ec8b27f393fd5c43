"""Validation, explanation and forecasting jobs for the per-series additive model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, first, inline, isnotnull, sqrt, try_divide

from tidewatt.conventions import DAY_KEY, SERIES, TARGET
from tidewatt.functions.calendar import in_history, in_training
from tidewatt.functions.metrics import bias, pinball, residual, rmse, sample_sd
from tidewatt.functions.transforms import gaussian_quantile
from tidewatt.models.additive import (
    BASE_MODEL,
    MIN_TRAINING_ROWS,
    RESIDUAL_MODEL,
    additive_fit_predict,
    explain,
    fit_additive,
)
from tidewatt.models.spline_fits import find_missed_effects, with_verdict
from tidewatt.models.terms import Term, input_columns
from tidewatt.operators.columns import drop_incomplete
from tidewatt.operators.folds import out_of_block_forecasts
from tidewatt.operators.panel import join_days
from tidewatt.operators.per_series import (
    filter_series_by_min_rows,
    repartition_by_series,
)
from tidewatt.plans.features.treated import (
    TREND,
    WEATHER_FEATURES,
    treated_fingerprint,
    get_or_build_treated_table,
)
from tidewatt.sources.inputs import Inputs
from tidewatt.sources.schemas import LAGS
from tidewatt.sources.workspace import Workspace

VALIDATION_LEVEL = 0.95
# Numeric features that the base model does not use.
UNUSED_COVARIATES = [
    name
    for name in (*LAGS, TREND, *WEATHER_FEATURES)
    if name not in input_columns(BASE_MODEL)
]


def select_model_rows(treated: DataFrame, terms: Sequence[Term]) -> DataFrame:
    """Drop rows that are missing any of the model's inputs."""
    return drop_incomplete(treated, input_columns(terms))


def block_residuals(inputs: Inputs, workspace: Workspace) -> DataFrame:
    """Return the base model's out-of-block residuals on the training set, cached as ``additive_block_residuals``."""
    training = select_model_rows(
        get_or_build_treated_table(inputs, workspace), BASE_MODEL
    ).filter(isnotnull(TARGET) & in_training())
    rows = repartition_by_series(
        training.select(*DAY_KEY, TARGET, *input_columns(BASE_MODEL))
    )
    residuals = out_of_block_forecasts(
        filter_series_by_min_rows(rows, MIN_TRAINING_ROWS),
        additive_fit_predict(BASE_MODEL),
    )
    return workspace.read_or_build(
        "additive_block_residuals", treated_fingerprint(workspace), lambda: residuals
    )


def additive_validation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate each series' base model with 10-fold blocked cross-validation and on the last year of history.

    That year is also scored as a 0.95 quantile forecast, with a Gaussian ``shift`` from the out-of-block residuals.
    Saves ``additive_block_residuals`` and ``additive_validation_models``.
    """
    workspace = Workspace(spark, output_dir)
    labelled = _base_rows(spark, input_dir, workspace).filter(isnotnull(TARGET))
    training = labelled.filter(in_training())
    validation = labelled.filter(~in_training())
    cv_metrics = (
        block_residuals(Inputs(spark, input_dir), workspace)
        .groupBy(SERIES)
        .agg(
            count("*").alias("n_train"),
            rmse("residual").alias("cv_rmse"),
            gaussian_quantile(
                VALIDATION_LEVEL, bias("residual"), sample_sd("residual")
            ).alias("shift"),
        )
    )
    models = workspace.save(
        "additive_validation_models", fit_additive(training, BASE_MODEL)
    )
    error = residual(TARGET, "forecast")
    return (
        explain(validation, models, BASE_MODEL, [TARGET, "net_demand_1"])
        .join(cv_metrics, SERIES)
        .groupBy(SERIES)
        .agg(
            first("n_train").alias("n_train"),
            count("*").alias("n_validation"),
            first("cv_rmse").alias("cv_rmse"),
            rmse(error).alias("validation_rmse"),
            rmse(residual(TARGET, "net_demand_1")).alias("naive_rmse"),
            first("shift").alias("shift"),
            pinball(error - col("shift"), VALIDATION_LEVEL).alias("validation_pinball"),
        )
    )


def additive_candidate_terms(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test per series which unused covariates explain the base model's out-of-block residuals.

    Reuses the residuals from :func:`additive_validation` if they are in the output directory, and saves them otherwise.
    """
    workspace = Workspace(spark, output_dir)
    training = _base_rows(spark, input_dir, workspace).filter(
        isnotnull(TARGET) & in_training()
    )
    residuals = block_residuals(Inputs(spark, input_dir), workspace)
    return find_missed_effects(
        join_days(residuals, training), "residual", UNUSED_COVARIATES
    )


def additive_corrected_forecast(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each future day with the base model, corrected by a second additive model fitted to its residuals.

    Saves ``additive_models`` and ``additive_residual_models``.
    """
    workspace = Workspace(spark, output_dir)
    rows = _base_rows(spark, input_dir, workspace)
    base_models = _fit_base(rows, workspace)
    keep_columns = [TARGET, *input_columns(RESIDUAL_MODEL)]

    fitted = explain(
        rows.filter(isnotnull(TARGET)), base_models, BASE_MODEL, keep_columns
    )
    residual_fits = fit_additive(
        fitted.withColumn("residual", residual(TARGET, "forecast")),
        RESIDUAL_MODEL,
        "residual",
    )
    residual_models = workspace.save("additive_residual_models", residual_fits)

    base = explain(rows.filter(~in_history()), base_models, BASE_MODEL, keep_columns)
    combined = explain(
        base.withColumnRenamed("forecast", "base_forecast"),
        residual_models,
        RESIDUAL_MODEL,
        ["base_forecast"],
    )
    return combined.select(
        *DAY_KEY,
        "base_forecast",
        col("forecast").alias("correction"),
        (col("base_forecast") + col("forecast")).alias("forecast"),
    )


def additive_terms(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decompose each base forecast into an intercept and per-term contributions in MW. Saves ``additive_models``."""
    workspace = Workspace(spark, output_dir)
    rows = _base_rows(spark, input_dir, workspace)
    return explain(rows, _fit_base(rows, workspace), BASE_MODEL)


def additive_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each series' degrees of freedom, explained deviance and GCV score. Saves ``additive_models``."""
    workspace = Workspace(spark, output_dir)
    rows = _base_rows(spark, input_dir, workspace)
    naive_metrics = rows.groupBy(SERIES).agg(
        rmse(residual(TARGET, "net_demand_1")).alias("naive_rmse")
    )
    return (
        _fit_base(rows, workspace)
        .join(naive_metrics, SERIES)
        .select(
            *(SERIES, "n_rows", "total_ss", "rss", "edf"),
            (1 - try_divide("rss", "total_ss")).alias("deviance_explained"),
            (sqrt(col("n_rows") * col("rss")) / (col("n_rows") - col("edf"))).alias(
                "root_gcv"
            ),
            "naive_rmse",
        )
    )


def additive_term_tests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each term's degrees of freedom, effect size in MW and significance per series, for term selection.

    The p-values are approximate, since the smoothing was selected on the same rows. Saves ``additive_models``.
    """
    workspace = Workspace(spark, output_dir)
    terms = _fit_base(_base_rows(spark, input_dir, workspace), workspace).select(
        SERIES, "n_rows", inline("terms")
    )
    return with_verdict(
        terms.select(
            SERIES,
            col("name").alias("term_name"),
            "n_rows",
            "edf",
            "effect_sd",
            "f_statistic",
            "p_value",
        )
    )


def _base_rows(spark: SparkSession, input_dir: str, workspace: Workspace) -> DataFrame:
    return select_model_rows(
        get_or_build_treated_table(Inputs(spark, input_dir), workspace), BASE_MODEL
    )


def _fit_base(df: DataFrame, workspace: Workspace) -> DataFrame:
    return workspace.save("additive_models", fit_additive(df, BASE_MODEL))
