"""Design matrices for the tree models, including categorical encoding and target scaling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, dayofyear, lit

from tidewatt.conventions import DATE, DAY_KEY, SERIES, TARGET
from tidewatt.functions.calendar import in_history, month_label, split_name
from tidewatt.functions.transforms import inverse_softplus, membership_flag, softplus
from tidewatt.models.ensembles import Encoding
from tidewatt.operators import scaling
from tidewatt.operators.categories import (
    indicator_names,
    fit_levels,
    load_levels,
    one_hot,
)
from tidewatt.operators.columns import assemble_features
from tidewatt.operators.panel import time_index
from tidewatt.plans.features.treated import (
    CYCLICAL_FEATURES,
    TREND,
    WEATHER_FEATURES,
    build_treated_features,
)
from tidewatt.sources.inputs import Inputs
from tidewatt.sources.schemas import (
    BANK_HOLIDAY_FLAGS,
    DAY_FLAGS,
    LAGS,
    POLICY_INDICES,
    SCHOOL_HOLIDAY_FLAGS,
    SEASON_FLAGS,
)
from tidewatt.sources.workspace import Workspace

# Lags are scaled with the target's statistics, so equal values stay equal after scaling.
TARGET_FAMILY = {TARGET: [TARGET, "net_demand_1", "net_demand_7"]}
TARGET_MOMENTS = scaling.moment_names(TARGET)

# Weekdays start at Monday = 0. bh_holiday is encoded as 10 * bank holiday flag + school holiday flag.
INDICATOR_LEVELS = {"weekdays": [0, 1, 2, 3, 4, 5, 6], "bh_holiday": [0, 1, 10, 11]}
WEEKEND = (5, 6)

# Input features of each tree model. Order matters because saved trees reference features by index.
BOOSTING_FEATURES = [
    *(
        "load_1",
        "load_7",
        *WEATHER_FEATURES,
        *BANK_HOLIDAY_FLAGS,
        "year_scaled",
        *SEASON_FLAGS,
        *SCHOOL_HOLIDAY_FLAGS,
    ),
    *(
        "solar_power_1",
        "solar_power_7",
        "wind_power_1",
        "wind_power_7",
        "net_demand_1",
        "net_demand_7",
        TREND,
    ),
    *(
        *CYCLICAL_FEATURES,
        "monday_friday",
        "flag_temp",
        *POLICY_INDICES,
        "time_idx",
        *indicator_names(INDICATOR_LEVELS),
    ),
]
FOREST_FEATURES = [
    *(
        *LAGS,
        *WEATHER_FEATURES,
        "year_scaled",
        "weekdays",
        *DAY_FLAGS,
        "bh_holiday",
        TREND,
    ),
    *(
        "monday_friday",
        "flag_temp",
        *POLICY_INDICES,
        "dayofyear_scaled",
        "month_label",
        "weekend",
    ),
]
FOREST_CATEGORIES = ["weekdays", "bh_holiday", "month_label"]
BOOSTING_ENCODING = Encoding(BOOSTING_FEATURES, {})


def scale_target(treated_df: DataFrame, is_training: Column | None = None) -> DataFrame:
    """Z-score the target and its lags per series, keeping the statistics needed to convert back to MW.

    The target statistics are computed over the ``is_training`` rows, or over all rows by default.
    """
    return scaling.standardize(
        scaling.with_moments(treated_df, [TARGET], is_training), TARGET_FAMILY
    )


def scale_target_with(treated_df: DataFrame, moments: DataFrame) -> DataFrame:
    """Scale as in :func:`scale_target`, using saved statistics. Series without statistics are dropped."""
    return scaling.standardize(treated_df.join(moments, SERIES), TARGET_FAMILY)


def boosting_design(
    treated_df: DataFrame, is_training: Column | None = None
) -> DataFrame:
    """Return the treated table with a scaled target and all ``BOOSTING_FEATURES``."""
    return one_hot(
        scale_target(treated_df.withColumn("time_idx", time_index()), is_training),
        INDICATOR_LEVELS,
    )


def forest_design(
    treated_df: DataFrame, is_training: Column | None = None
) -> DataFrame:
    """Return the treated table with a scaled target and all ``FOREST_FEATURES``.

    Trees split on one column at a time, so plain calendar features work better than sine/cosine encodings.
    """
    return with_forest_calendar(
        scale_target(treated_df, is_training), scaling.min_max_scale(dayofyear(DATE))
    )


def with_forest_calendar(df: DataFrame, dayofyear_scaled: Column) -> DataFrame:
    """Add the calendar features used by :func:`forest_design`."""
    weekend = membership_flag("weekdays", WEEKEND)
    return df.withColumns(
        {
            "dayofyear_scaled": dayofyear_scaled,
            "month_label": month_label(),
            "weekend": weekend,
        }
    )


def forest_levels(design_df: DataFrame) -> DataFrame:
    """Return the levels observed in the history for each of the forest's categorical features."""
    categories = design_df.filter(in_history()).select(
        *(col(name).cast("int") for name in FOREST_CATEGORIES)
    )
    return fit_levels(categories, FOREST_CATEGORIES, {"n_history": lit(True)})


def forest_encoding(levels: DataFrame) -> Encoding:
    """Build the forest's feature encoding from the output of :func:`forest_levels`."""
    return Encoding(FOREST_FEATURES, load_levels(levels))


def boosting_design_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assemble the z-scored target and the boosted model's 51 numeric features, by series and day."""
    design_df = boosting_design(build_treated_features(Inputs(spark, input_dir)))
    labelled_df = design_df.withColumns(
        {"is_future": ~in_history(), "target": col(TARGET)}
    )
    return assemble_features(
        labelled_df, [*DAY_KEY, "is_future", "target"], BOOSTING_FEATURES
    )


def forest_design_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assemble the z-scored target, the forest's 40 features and the time split, by series and day."""
    design_df = forest_design(build_treated_features(Inputs(spark, input_dir)))
    return design_df.select(
        *DAY_KEY, split_name().alias("split_name"), TARGET, *FOREST_FEATURES
    )


def category_levels(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the sorted levels of each categorical column, with their counts. Saves ``category_levels``."""
    columns = ["weekdays", "bh_holiday", "cal_month"]
    count_conditions = {"n_history": ~col("is_future"), "n_future": col("is_future")}
    levels = fit_levels(
        Inputs(spark, input_dir).days(*columns), columns, count_conditions
    )
    return Workspace(spark, output_dir).save("category_levels", levels)


def target_scaler_store(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each series' target statistics as ``target_scaling``, then scale and unscale with the reloaded table."""
    inputs = Inputs(spark, input_dir)
    moments = Workspace(spark, output_dir).save(
        "target_scaling", scaling.fit_moments(inputs.history(TARGET), [TARGET])
    )
    daily_df = inputs.days(*TARGET_FAMILY[TARGET]).join(moments, SERIES, "left")
    mean_column, std_column = TARGET_MOMENTS
    return scaling.standardize(daily_df, TARGET_FAMILY).select(
        *DAY_KEY,
        col(mean_column).alias("center"),
        col(std_column).alias("spread"),
        col(TARGET).alias("target_z"),
        col("net_demand_1").alias("lag_1_z"),
        col("net_demand_7").alias("lag_7_z"),
        scaling.unstandardize(TARGET, TARGET).alias("restored"),
    )


def softplus_normalize(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode the history targets so that any model output decodes to a positive demand.

    The encoding is the per-series z-score of the inverse softplus. Non-positive targets are encoded as null.
    """
    unbounded_df = (
        Inputs(spark, input_dir)
        .history(TARGET)
        .withColumn("encoded", inverse_softplus(TARGET))
    )
    encoded_df = scaling.standardize(
        scaling.with_moments(unbounded_df, ["encoded"]), {"encoded": ["encoded"]}
    )
    mean_column, std_column = scaling.moment_names("encoded")
    return encoded_df.select(
        *DAY_KEY,
        col(mean_column).alias("center"),
        col(std_column).alias("spread"),
        "encoded",
        softplus(scaling.unstandardize("encoded", "encoded")).alias("decoded"),
    )
