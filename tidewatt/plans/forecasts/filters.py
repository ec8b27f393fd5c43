"""Online regression of demand on its two lags, temperature and wind, using one Kalman filter per series."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    posexplode,
    stddev_samp,
    when,
)

from tidewatt.conventions import DAY_KEY, SCORED_LEVEL, SERIES, TARGET
from tidewatt.functions.calendar import in_history, in_training
from tidewatt.functions.metrics import bias, pinball, pinball_loss, residual, rmse
from tidewatt.functions.transforms import gaussian_quantile
from tidewatt.models import kalman
from tidewatt.models.variances import learn_by_em, learn_by_grid
from tidewatt.operators.columns import drop_incomplete, union_all
from tidewatt.operators.panel import join_days, series_window
from tidewatt.operators.readings import current_actuals
from tidewatt.sources.inputs import Inputs
from tidewatt.sources.workspace import Workspace

FILTER_INPUTS = ["net_demand_1", "net_demand_7", "temp_k", "wind"]
FEATURES = [*FILTER_INPUTS, kalman.INTERCEPT]
# Drift (process noise) variance that lets the coefficients adapt to a new demand pattern within about a month.
DEFAULT_DRIFT = 2.0**-10


def kalman_static(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forecast the one-step-ahead mean and standard deviation. Coefficients are not updated on future days."""
    return kalman.filter_series(
        _all_days(Inputs(spark, input_dir)), FEATURES, keep=["is_future"]
    )


def kalman_smoother(spark: SparkSession, input_dir: str) -> DataFrame:
    """Filter and smooth time-varying coefficients to show how each series' demand pattern changed."""
    return kalman.filter_series(
        _all_days(Inputs(spark, input_dir)), FEATURES, DEFAULT_DRIFT, smoothed=True
    )


def kalman_quantile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert the static filter's future forecasts to 0.8 quantiles, and score them against the feed's readings."""
    inputs = Inputs(spark, input_dir)
    forecasts = kalman.filter_series(
        _all_days(inputs), FEATURES, keep=["is_future", TARGET]
    )
    return score_quantile_forecasts(forecasts, inputs).drop("forecast_sd")


def score_quantile_forecasts(forecasts: DataFrame, inputs: Inputs) -> DataFrame:
    """Return a static filter's 0.8 quantile for each future day, with the feed's ``actual`` and the pinball ``loss``.

    The filter assumes unit noise variance, so ``forecast_sd`` is scaled by the SD of the series' historical residuals.
    """
    residual_sd = stddev_samp(residual(TARGET, "forecast")).over(series_window())
    future = forecasts.withColumn("residual_sd", residual_sd).filter("is_future")
    quantile = gaussian_quantile(
        SCORED_LEVEL, "forecast", col("forecast_sd") * col("residual_sd")
    )
    return join_days(
        future, current_actuals(inputs.raw("demand_feed")), how="left"
    ).select(
        *DAY_KEY,
        "forecast",
        "forecast_sd",
        "residual_sd",
        quantile.alias("quantile_80"),
        "actual",
        pinball_loss(residual("actual", quantile)).alias("loss"),
    )


def kalman_em(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each series' noise and drift variances by expectation-maximisation. Saves ``em_variances``."""
    estimates = learn_by_em(_scaled_history(Inputs(spark, input_dir)), FEATURES)
    saved_estimates = Workspace(spark, output_dir).save("em_variances", estimates)
    return saved_estimates.select(
        *(SERIES, "n_targets", col("n_steps").alias("n_rounds"), "noise_variance"),
        *_array_to_feature_columns("drift", "q"),
        *("start_log_likelihood", "log_likelihood"),
    )


def kalman_grid(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select each series' drift variances from powers of two by greedy likelihood search. Saves ``drift_exponents``."""
    estimates = learn_by_grid(_scaled_history(Inputs(spark, input_dir)), FEATURES)
    saved_estimates = Workspace(spark, output_dir).save("drift_exponents", estimates)
    return saved_estimates.select(
        SERIES,
        "n_targets",
        *_array_to_feature_columns("exponents", "exp"),
        "noise_variance",
        "start_score",
        "score",
    )


def kalman_resume(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each filter's state after the training period, then resume from it on the remaining history only.

    Saves ``states_saved`` and ``states_resumed``, and returns both with one row per coefficient.
    """
    history = Inputs(spark, input_dir).history(TARGET, required=FILTER_INPUTS)
    workspace = Workspace(spark, output_dir)
    training = history.filter(in_training())
    validation = history.filter(~in_training())
    saved = workspace.save("states_saved", fit_filter_states(training))
    resumed = workspace.save(
        "states_resumed", kalman.advance_states(saved, validation, FILTER_INPUTS)
    )

    states_by_name = {"saved": saved, "resumed": resumed}
    states = union_all(
        *(df.withColumn("state_name", lit(name)) for name, df in states_by_name.items())
    )
    position = col("position")
    return states.select(
        "*", posexplode(lit(FEATURES)).alias("position", "term_name")
    ).select(
        *(SERIES, "state_name", "term_name"),
        col("theta")[position].alias("theta"),
        col("covariance")[position * (len(FEATURES) + 1)].alias("theta_variance"),
        *("n_updates", "last_date"),
    )


def fit_filter_states(history: DataFrame) -> DataFrame:
    """Return each series' static filter state after processing ``history``, which also determines the input scaling."""
    return kalman.advance_states(
        kalman.initial_states(history, FILTER_INPUTS), history, FILTER_INPUTS
    )


def kalman_adaptation_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backtest the benefit of online learning on the future days, using actuals from the feed.

    After the history ends, ``frozen`` stops updating, ``static`` keeps updating, and ``dynamic`` updates with drift.
    """
    inputs = Inputs(spark, input_dir)
    actuals = current_actuals(inputs.raw("demand_feed"))
    days = join_days(inputs.days(TARGET, required=FILTER_INPUTS), actuals, how="left")
    design = _build_design(
        days.withColumn(
            "observed", when(col("is_future"), col("actual")).otherwise(col(TARGET))
        )
    )
    methods = {
        "frozen": (TARGET, 0.0),
        "static": ("observed", 0.0),
        "dynamic": ("observed", DEFAULT_DRIFT),
    }
    forecasts = kalman.compare_filters(
        design, FEATURES, methods, keep=["is_future", "actual"]
    )
    error = residual("actual", "forecast")
    return (
        forecasts.filter(col("is_future") & isnotnull("actual"))
        .unpivot([SERIES, "actual"], list(methods), "method_name", "forecast")
        .groupBy(SERIES, "method_name")
        .agg(
            count("*").alias("n_days"),
            rmse(error).alias("rmse"),
            bias(error).alias("bias"),
            pinball(error).alias("pinball"),
        )
    )


def _all_days(inputs: Inputs) -> DataFrame:
    return _build_design(inputs.days(TARGET, required=FILTER_INPUTS))


def _scaled_history(inputs: Inputs) -> DataFrame:
    """Return the history with both inputs and target z-scored, so that variances are comparable across series."""
    return _build_design(inputs.history(TARGET, required=FILTER_INPUTS), TARGET)


def _build_design(days: DataFrame, *extra_scaled_columns: str) -> DataFrame:
    scaled = kalman.regression_design(
        days, [*FILTER_INPUTS, *extra_scaled_columns], in_history()
    )
    return drop_incomplete(scaled, FILTER_INPUTS)


def _array_to_feature_columns(array_column: str, prefix: str) -> list[Column]:
    return [
        col(array_column)[position].alias(f"{prefix}_{name}")
        for position, name in enumerate(FEATURES)
    ]
