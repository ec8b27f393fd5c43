"""Build ``treated``, the preprocessed feature table shared by all models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, inline, lit, struct

from tidewatt.conventions import AREA, DATE, SERIES, TARGET
from tidewatt.functions.calendar import (
    encode_day_of_week,
    encode_day_of_year,
    in_history,
)
from tidewatt.functions.transforms import membership_flag, ratio, threshold_flag
from tidewatt.operators import scaling
from tidewatt.operators.panel import join_signals
from tidewatt.operators.profiling import count_nulls
from tidewatt.operators.rolling import backfill_head, rolling_mean
from tidewatt.sources.inputs import Inputs, series_partition_count
from tidewatt.sources.schemas import (
    COVARIATES,
    DAY_FLAGS,
    LAGS,
    POLICY_INDICES,
    TEMPERATURES,
)
from tidewatt.sources.workspace import Workspace, cached

TREATED_TABLE = "treated"
RAW_TABLES = ("demand_history", "demand_future", "policy_indices")

# Cloud cover had a different offset and gain in each of these years. The bounds are its typical range since then (%).
UNSTABLE_CLOUD_YEARS = range(2013, 2018)
CLOUD_BOUNDS = {"nebulosity": (58, 96), "nebulosity_weighted": (65, 96)}

TREND = "net_demand_1_trend"
TREND_DAYS = 7
# Heating starts at 15 degrees Celsius.
HEATING_KELVIN = 288.15
MONDAY_AND_FRIDAY = (0, 4)

WEATHER_FEATURES = [
    *TEMPERATURES,
    "wind",
    "wind_weighted_ratio",
    "nebulosity",
    "nebulosity_weighted_ratio",
]
CYCLICAL_FEATURES = ["x_dayofyear", "y_dayofyear", "x_dayofweek", "y_dayofweek"]

# Maps each reference column to the columns z-scored with its statistics. The target and its lags stay in MW.
SCALED_FAMILIES = {
    **{name: [name] for name in [*WEATHER_FEATURES, TREND]},
    **{
        f"{prefix}_1": [f"{prefix}_1", f"{prefix}_7"]
        for prefix in ("load", "solar_power", "wind_power")
    },
}

TREATED_COLUMNS = [
    *(
        SERIES,
        AREA,
        DATE,
        TARGET,
        *LAGS,
        *WEATHER_FEATURES,
        "toy",
        "year_scaled",
        "weekdays",
        *DAY_FLAGS,
    ),
    *(
        "bh_holiday",
        TREND,
        *CYCLICAL_FEATURES,
        "monday_friday",
        "flag_temp",
        *POLICY_INDICES,
    ),
]


def prepare_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    in_buckets: bool = False,
) -> DataFrame:
    """Build the treated feature table from the raw labelled and unlabelled daily data.

    Returns one row per series and day. Validates the inputs, then saves ``missing_values``, ``feature_scaling`` and
    ``treated``, in that order. With ``in_buckets``, ``treated`` is bucketed by series so the models avoid a shuffle.
    """
    inputs = Inputs(spark, input_dir)
    workspace = Workspace(spark, output_dir)
    inputs.check(*RAW_TABLES)
    fingerprint = inputs.fingerprint(*RAW_TABLES)
    n_buckets = treated_bucket_count(inputs) if in_buckets else 0
    return prepare_treated_table(
        _days_by_series(inputs),
        inputs.raw("policy_indices"),
        workspace,
        fingerprint,
        n_buckets,
    )


def prepare_treated_table(
    daily_df: DataFrame,
    policy_indices: DataFrame,
    workspace: Workspace,
    fingerprint: str | None = None,
    n_buckets: int = 0,
) -> DataFrame:
    """Build and save the :func:`prepare_features` tables from deduplicated raw rows, computing the features once."""
    with cached(
        engineer_features(daily_df.withColumn("raw_cloud_cover", struct(*CLOUD_BOUNDS)))
    ) as features_df:
        raw_df = features_df.drop(*CLOUD_BOUNDS).select("*", "raw_cloud_cover.*")
        workspace.save(
            "missing_values", count_nulls(raw_df, ["is_future"], [TARGET, *COVARIATES])
        )
        moments = scaling.fit_moments(features_df, SCALED_FAMILIES, in_history())
        feature_scaling = workspace.save(
            "feature_scaling", scaling.moments_by_feature(moments, SCALED_FAMILIES)
        )
        treated_df = scale_with_saved(
            features_df, feature_scaling, policy_indices
        ).select(*TREATED_COLUMNS)
        return workspace.table(TREATED_TABLE).write(treated_df, fingerprint, n_buckets)


def scale_with_saved(
    features_df: DataFrame, feature_scaling: DataFrame, policy_indices: DataFrame
) -> DataFrame:
    """Z-score the engineered features with saved statistics, and join the policy indices."""
    with_moments_df = features_df.join(
        scaling.moments_by_series(feature_scaling, SCALED_FAMILIES), SERIES, "left"
    )
    return join_signals(
        scaling.standardize(with_moments_df, SCALED_FAMILIES), policy_indices
    )


def cloud_repair_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize cloud cover before and after rescaling the unstable years, by series, year and column.

    ``n_lost`` counts the values that become null because the sensor was stuck for the whole year.
    """
    daily_df = Inputs(spark, input_dir).days("cal_year", *CLOUD_BOUNDS)
    versions = [
        struct(
            lit(name).alias("column_name"),
            col(name).alias("raw"),
            repaired.alias("repaired"),
        )
        for name, repaired in _repaired_cloud_cover().items()
    ]
    summary_aggs = [
        agg_fn(version).alias(f"{version}_{name}")
        for version in ("raw", "repaired")
        for name, agg_fn in {"min": F.min, "mean": avg, "max": F.max}.items()
    ]
    return (
        daily_df.withColumn("versions", array(*versions))
        .select(SERIES, "cal_year", inline("versions"))
        .groupBy(SERIES, "cal_year", "column_name")
        .agg(
            count("raw").alias("n_values"),
            (count("raw") - count("repaired")).alias("n_lost"),
            *summary_aggs,
        )
    )


def build_treated_features(
    inputs: Inputs, is_training: Column | None = None
) -> DataFrame:
    """Lazily build the treated features, z-scored with statistics from the ``is_training`` rows (default: history)."""
    is_training = in_history() if is_training is None else is_training
    return _scale_and_enrich(
        engineer_features(_days_by_series(inputs)), inputs, is_training
    )


def get_or_build_treated_table(inputs: Inputs, workspace: Workspace) -> DataFrame:
    """Return the workspace's treated table, building it first if it is missing or the inputs have changed.

    The table is bucketed by series, so per-series operations avoid another shuffle of these wide rows.
    """
    table = workspace.table(TREATED_TABLE)
    fingerprint = inputs.fingerprint(*RAW_TABLES)
    if table.rests_on(fingerprint):
        return table.read()
    return table.write(
        build_treated_features(inputs), fingerprint, treated_bucket_count(inputs)
    )


def treated_bucket_count(inputs: Inputs) -> int:
    """Return the bucket count, which equals the number of partitions used to compute the treated features."""
    return series_partition_count(inputs.spark, inputs.raw_days().count())


def treated_fingerprint(workspace: Workspace, *settings: object) -> str:
    """Return the fingerprint of a stage that depends on the current treated table and the given settings."""
    return f"{workspace.table(TREATED_TABLE).current()} {settings}"


def engineer_features(daily_df: DataFrame) -> DataFrame:
    """Repair the cloud cover and derive the ratio, trend and calendar features, without standardizing them."""
    features_df = daily_df.withColumns(_repaired_cloud_cover()).withColumns(
        {
            "wind_weighted_ratio": ratio("wind_weighted", "wind"),
            "nebulosity_weighted_ratio": ratio("nebulosity_weighted", "nebulosity"),
            TREND: rolling_mean("net_demand_1", TREND_DAYS),
            **dict(
                zip(
                    CYCLICAL_FEATURES,
                    [*encode_day_of_year(), *encode_day_of_week()],
                    strict=True,
                )
            ),
            "monday_friday": membership_flag("weekdays", MONDAY_AND_FRIDAY),
            "flag_temp": threshold_flag("temp_k", HEATING_KELVIN),
        }
    )
    return features_df.withColumn(TREND, backfill_head(TREND, TREND_DAYS)).withColumn(
        "year_scaled", scaling.min_max_scale("cal_year")
    )


def _repaired_cloud_cover() -> dict[str, Column]:
    return {
        name: scaling.rescale_years(name, UNSTABLE_CLOUD_YEARS, bounds)
        for name, bounds in CLOUD_BOUNDS.items()
    }


def _days_by_series(inputs: Inputs) -> DataFrame:
    """Load the raw daily rows, partitioned once for all downstream windows over series or over series and year."""
    return inputs.days_by_series(AREA, TARGET, *COVARIATES)


def _scale_and_enrich(
    features_df: DataFrame, inputs: Inputs, is_training: Column
) -> DataFrame:
    with_moments_df = scaling.with_moments(
        features_df.withColumn("training", is_training),
        SCALED_FAMILIES,
        col("training"),
    )
    scaled_df = scaling.standardize(with_moments_df, SCALED_FAMILIES)
    return join_signals(scaled_df, inputs.raw("policy_indices")).select(
        *TREATED_COLUMNS
    )
