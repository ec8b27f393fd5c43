"""Ingest incoming CSV files and upsert them into the history and forecast stores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, isnotnull, isnull, lit, when, year

from tidewatt.conventions import AREA, DATE, DAY_KEY
from tidewatt.operators.columns import unpivot_models, union_all
from tidewatt.operators.readings import latest_by
from tidewatt.plans.delivered import FAMILIES, load_delivered_forecasts
from tidewatt.sources.deliveries import (
    filter_invalid_lines,
    filter_valid_lines,
    parse_daily,
    parse_forecasts,
)
from tidewatt.sources.inputs import Inputs
from tidewatt.sources.schemas import DAILY_VALUES
from tidewatt.sources.workspace import Workspace, cached

# Stored rows keep these lineage columns, so the result does not depend on how merges are ordered or batched.
DELIVERY_ORDER = ["received_at", "file_id", "line_no"]


def ingest_daily_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the daily extracts into one typed row per valid line.

    Saves valid lines to ``daily_lines``, and invalid lines with their rejection reasons to ``daily_quarantine``.
    """
    lines = _ingest_daily_lines(Inputs(spark, input_dir), Workspace(spark, output_dir))
    return lines.select("file_id", "line_no", *DAY_KEY, *DAILY_VALUES)


def ingest_forecast_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the four forecast file formats into one dated row per line and model.

    Saves valid lines to ``forecast_lines``, and invalid lines with their rejection reasons to ``forecast_quarantine``.
    """
    lines = _ingest_forecast_lines(
        Inputs(spark, input_dir), Workspace(spark, output_dir)
    )
    return lines.select("file_id", "line_no", "model_name", *DAY_KEY, "forecast")


def merge_daily_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert restated and backfilled days into ``history_store``, which is initialized from the history.

    The latest delivered line replaces a day's whole row. ``change_kind`` indicates how each day compares with the
    original history: ``kept``, ``updated`` or ``inserted``.
    """
    inputs = Inputs(spark, input_dir)
    workspace = Workspace(spark, output_dir)
    initial_df = inputs.history().withColumn("is_original", lit(True))
    updates_df = _ingest_daily_lines(inputs, workspace).withColumn(
        "is_original", lit(False)
    )
    merged_df = _upsert(
        workspace,
        "history_store",
        DAY_KEY,
        initial_df,
        updates_df,
        lasting=[AREA, "is_original"],
    )
    change_kind = (
        when(isnull("file_id"), "kept")
        .when(col("is_original"), "updated")
        .otherwise("inserted")
    )
    return merged_df.select(
        *DAY_KEY,
        change_kind.alias("change_kind"),
        col("file_id").alias("source_file_id"),
        *DAILY_VALUES
    )


def forecast_store_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert model rerun files into ``forecast_store``, which is initialized from the four forecast tables.

    The store has one row per series, day and model. Null forecasts are never stored.
    """
    inputs = Inputs(spark, input_dir)
    workspace = Workspace(spark, output_dir)
    key_columns = [*DAY_KEY, "model_name"]
    initial_df = union_all(
        *(
            unpivot_models(load_delivered_forecasts(inputs, family), DAY_KEY, models)
            for family, models in FAMILIES.items()
        )
    )
    merged_df = _upsert(
        workspace,
        "forecast_store",
        key_columns,
        initial_df.filter(isnotnull("forecast")),
        _ingest_forecast_lines(inputs, workspace).filter(isnotnull("forecast")),
    )
    return merged_df.select(
        *key_columns, "forecast", col("file_id").alias("source_file_id")
    )


def _ingest_daily_lines(inputs: Inputs, workspace: Workspace) -> DataFrame:
    with cached(parse_daily(inputs.raw("inbox_files"))) as lines:
        workspace.save("daily_quarantine", filter_invalid_lines(lines))
        return workspace.save(
            "daily_lines", filter_valid_lines(lines).drop("file_kind")
        )


def _ingest_forecast_lines(inputs: Inputs, workspace: Workspace) -> DataFrame:
    with cached(parse_forecasts(inputs.raw("inbox_files"))) as lines:
        workspace.save("forecast_quarantine", filter_invalid_lines(lines))
        forecasts = filter_valid_lines(lines).select(
            *DELIVERY_ORDER, *DAY_KEY, inline("forecasts")
        )
        return workspace.save("forecast_lines", forecasts)


def _upsert(
    workspace: Workspace,
    table_name: str,
    key_columns: Sequence[str],
    initial_df: DataFrame,
    updates_df: DataFrame,
    lasting: Sequence[str] = (),
) -> DataFrame:
    """Upsert into a year-partitioned table, creating it from ``initial_df`` if needed, and return its contents.

    Only affected partitions are rewritten. The latest delivery replaces the whole row for its key, except for the
    ``lasting`` columns, which keep their maximum value per key.
    """
    initial_df, updates_df = (
        df.withColumn("year", year(DATE)) for df in (initial_df, updates_df)
    )
    initial_df = union_all(initial_df, updates_df.limit(0))
    table = workspace.partitioned(table_name, "year", initial_df.schema)
    if not table.exists():
        table.write(initial_df)
    preserved_aggs = {column: F.max(column) for column in lasting}
    table.merge(
        updates_df,
        key_columns,
        lambda df: latest_by(df, key_columns, DELIVERY_ORDER, **preserved_aggs),
    )
    return table.read()
