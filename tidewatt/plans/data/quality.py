"""Data quality checks and profiling for the demand tables, run before model training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    first,
    greatest,
    isnull,
    lag,
    lit,
)

from tidewatt.conventions import AREA, DATE, DAY_KEY, SERIES, TARGET
from tidewatt.operators.boxplots import box_stats, sketched_box_stats
from tidewatt.operators.panel import lag_by_days, ordered_series_window
from tidewatt.operators.profiling import correlations, count_nulls
from tidewatt.sources.inputs import Inputs
from tidewatt.sources.schemas import COVARIATES, LAG_DAYS, LAGS, MEASURES, WEATHER
from tidewatt.sources.workspace import Workspace

# Measures are reported in whole MW, so smaller differences come from rounding.
TOLERANCE_MW = 0.5


def panel_validation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check each series for duplicates, date gaps, null targets, and inconsistent lags or demand components.

    Validates the schema of both demand tables first, and saves the report as ``panel_validation``.
    """
    inputs = Inputs(spark, input_dir)
    inputs.check("demand_history", "demand_future")
    value_columns = ["is_future", *MEASURES, *(f"{TARGET}_{days}" for days in LAG_DAYS)]
    deduplicated_df = (
        inputs.raw_days()
        .groupBy(*DAY_KEY)
        .agg(
            count("*").alias("copies"),
            *(first(name).alias(name) for name in value_columns),
        )
    )
    violations = {
        "null_targets": ~col("is_future") & isnull(TARGET),
        **{
            f"lag_{days}_mismatches": _exceeds_tolerance(
                f"{TARGET}_{days}", lag_by_days(TARGET, days)
            )
            for days in LAG_DAYS
        },
        "balance_errors": _exceeds_tolerance(
            TARGET, col("load_mw") - col("solar_power") - col("wind_power")
        ),
    }
    gap_days = coalesce(
        datediff(DATE, lag(DATE).over(ordered_series_window())) - 1, lit(0)
    ).cast("bigint")
    report = (
        deduplicated_df.withColumns({"gap": gap_days, **violations})
        .groupBy(SERIES)
        .agg(
            F.sum("copies").alias("n_rows"),
            count("*").alias("n_days"),
            F.min(DATE).alias("first_date"),
            F.max(DATE).alias("last_date"),
            F.sum("gap").alias("missing_days"),
            F.max("gap").alias("longest_gap"),
            *(count_if(name).alias(name) for name in violations),
        )
    )
    is_clean = (col("n_rows") == col("n_days")) & (
        greatest("missing_days", *violations) == 0
    )
    return Workspace(spark, output_dir).save(
        "panel_validation", report.withColumn("is_clean", is_clean)
    )


def null_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count nulls in the target and each covariate by grid area, across history and future days."""
    columns = [TARGET, *COVARIATES]
    return count_nulls(Inputs(spark, input_dir).days(AREA, *columns), [AREA], columns)


def correlation_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Correlate all demand, production and weather columns in each grid area, using history rows without nulls."""
    columns = [*MEASURES, *LAGS, *WEATHER]
    return correlations(
        Inputs(spark, input_dir).history(AREA, required=columns), [AREA], columns
    )


def weekday_box_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact box plot statistics of net demand by grid area and weekday."""
    group_columns = [AREA, "weekdays"]
    return box_stats(
        Inputs(spark, input_dir).history(*group_columns, required=[TARGET]),
        group_columns,
        TARGET,
    )


def approx_box_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate box plot statistics of net demand by grid area and weekday, using a quantile sketch to avoid a sort."""
    group_columns = [AREA, "weekdays"]
    return sketched_box_stats(
        Inputs(spark, input_dir).history(*group_columns, required=[TARGET]),
        group_columns,
        TARGET,
    )


def _exceeds_tolerance(column: str, expected: Column) -> Column:
    return F.abs(col(column) - expected) > TOLERANCE_MW
