"""Window-based features and labels per series: lags, rolling aggregates, CV folds and forecast origins."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, lag, lead, posexplode, struct, when

from tidewatt.conventions import DATE, DAY_KEY, SERIES, TARGET
from tidewatt.functions.calendar import split_name
from tidewatt.functions.transforms import trimmed_mean
from tidewatt.operators.folds import (
    HOLDOUT_STEPS,
    block_number,
    fold_number,
    holdout_step,
)
from tidewatt.operators.panel import (
    drop_tail,
    ordered_series_window,
    join_signals,
    time_index,
    with_lags,
)
from tidewatt.operators.readings import current_readings
from tidewatt.operators.rolling import (
    rolling_apply,
    with_preceding_summary,
    with_trailing_means,
)
from tidewatt.operators.sequences import (
    MAX_ENCODER_ROWS,
    MIN_ENCODER_ROWS,
    pad_horizon,
    with_encoder_span,
)
from tidewatt.sources.inputs import Inputs
from tidewatt.sources.schemas import LAG_DAYS, LAG_PREFIXES, LAGS, MEASURES

# Fill values for consumers that cannot handle nulls: a typical national demand in MW, and no policy in force.
HORIZON_FILLS = {"target_filled": 40000.0, "response_filled": 0.0}


def lag_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a gap-free daily panel with one-day and seven-day lags from the feed's latest readings."""
    lagged = with_lags(
        current_readings(Inputs(spark, input_dir).raw("demand_feed")),
        LAG_PREFIXES,
        LAG_DAYS,
    )
    return lagged.select(
        *DAY_KEY, time_index().alias("time_idx"), "is_gap", *MEASURES, *LAGS
    )


def rolling_custom_aggregate(
    spark: SparkSession,
    input_dir: str,
    *,
    columns: Sequence[str] = ("net_demand_1", "load_1", "temp_k"),
    width: int = 7,
    aggregate: Callable[[Column], Column] = trimmed_mean,
    suffix: str = "trimmed",
) -> DataFrame:
    """Apply an aggregate over rolling windows. Defaults to a robust trend: the 7-day mean excluding the extremes."""
    trends = rolling_apply(
        Inputs(spark, input_dir).days(*columns), columns, width, aggregate, suffix
    )
    return trends.drop("is_future", *columns)


def time_folds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label every day with its time split, cross-validation block, tuning fold and holdout flag."""
    is_history = ~col("is_future")
    days = (
        Inputs(spark, input_dir)
        .days()
        .repartition(SERIES)
        .withColumn("split_name", split_name())
    )
    return days.select(
        *DAY_KEY,
        "split_name",
        when(col("split_name") == "train", block_number("split_name")).alias(
            "block_no"
        ),
        when(is_history, fold_number("is_future")).alias("fold_no"),
        (is_history & holdout_step("is_future").isNotNull()).alias("is_holdout"),
    )


def sequence_windows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build sliding-window samples with encoder statistics and up to two targets from each non-holdout history."""
    history = drop_tail(Inputs(spark, input_dir).history(TARGET), HOLDOUT_STEPS)
    samples = with_preceding_summary(
        with_encoder_span(history), TARGET, MAX_ENCODER_ROWS, "encoder"
    ).select(
        *DAY_KEY,
        "time_idx",
        "encoder_length",
        "encoder_start",
        "encoder_end",
        (col("encoder_length") - col("encoder.n")).cast("int").alias("encoder_nulls"),
        *(
            col(f"encoder.{stat}").alias(f"encoder_{stat}")
            for stat in ("mean", "sd", "min", "max")
        ),
        count("*")
        .over(ordered_series_window().rowsBetween(0, 1))
        .cast("int")
        .alias("horizon_length"),
        col(TARGET).alias("target_1"),
        lead(TARGET).over(ordered_series_window()).alias("target_2"),
    )
    return samples.filter(col("encoder_length") >= MIN_ENCODER_ROWS)


def rolling_origin_windows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return two horizon rows for each forecast origin with a full encoder window, padding the last origin.

    Both steps use the origin's lag as ``known_lag``, so the first step's target does not leak into the second.
    """
    inputs = Inputs(spark, input_dir)
    window = ordered_series_window()
    days = join_signals(
        inputs.days(TARGET, "net_demand_1", "temp_k"), inputs.raw("policy_indices")
    )
    renamed = days.withColumnsRenamed(
        {TARGET: "target_filled", "government_response_index": "response_filled"}
    )
    padded = with_encoder_span(pad_horizon(renamed.fillna(HORIZON_FILLS)))
    step_struct = struct(
        col(DATE).alias("horizon_date"),
        "time_idx",
        "is_padding",
        "temp_k",
        *HORIZON_FILLS,
    )
    origins = (
        with_trailing_means(
            padded, {"encoder_mean": (col("net_demand_1"), MAX_ENCODER_ROWS)}
        )
        .withColumn("encoder_mean", lag("encoder_mean").over(window))
        .withColumn("steps", array(step_struct, lead(step_struct).over(window)))
        .filter(~col("is_padding") & (col("encoder_length") == MAX_ENCODER_ROWS))
    )
    return origins.select("*", posexplode("steps").alias("offset", "step")).select(
        SERIES,
        col(DATE).alias("origin_date"),
        (col("offset") + 1).alias("step_no"),
        *(
            "step.horizon_date",
            "step.time_idx",
            "step.is_padding",
            "encoder_start",
            "encoder_end",
            "encoder_mean",
        ),
        col("net_demand_1").alias("known_lag"),
        *("step.temp_k", "step.target_filled", "step.response_filled"),
    )
