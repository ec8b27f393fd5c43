"""Apply a numerical function to each series of a panel.

A series has at most one row per calendar day, so it always fits in a single task. Panels grow by adding series, which
only adds tasks.
"""

from collections.abc import Callable, Mapping, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewatt.conventions import DATE, SERIES
from tidewatt.operators.panel import bucket_count, series_window


def repartition_by_series(df: DataFrame) -> DataFrame:
    """Repartition by series into several tasks per core, before a computation that costs far more than the shuffle.

    Adaptive query execution sizes partitions by bytes, which would leave most cores idle during a CPU-bound fit.
    Bucketed input gets one task per bucket, and Spark skips the shuffle if that partitioning is still intact.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        bucket_count(df)
        or shuffle_partitions + 2 * spark.sparkContext.defaultParallelism,
        SERIES,
    )


def filter_series_by_min_rows(
    panel: DataFrame, min_rows: int, condition: Column | None = None
) -> DataFrame:
    """Keep series with at least ``min_rows`` rows, counting only rows that match ``condition`` if it is given."""
    row_count = count("*") if condition is None else count_if(condition)
    return (
        panel.withColumn("_n", row_count.over(series_window()))
        .where(col("_n") >= min_rows)
        .drop("_n")
    )


def apply_per_series(
    panel: DataFrame, func: Callable[[pd.DataFrame], pd.DataFrame | None], schema: str
) -> DataFrame:
    """Call ``func`` on each series' rows in date order, and add the series key to its output.

    ``schema`` describes the output without the key. ``func`` can return None to skip a series.
    """

    def apply_group(pdf: pd.DataFrame) -> pd.DataFrame:
        return _add_series_key(func(_sort_by_date(pdf)), pdf)

    return panel.groupBy(SERIES).applyInPandas(
        apply_group, _schema_with_key(panel, schema)
    )


def apply_per_fitted_series(
    panel: DataFrame,
    models: DataFrame,
    func: Callable[[pd.DataFrame, pd.Series], pd.DataFrame | None],
    schema: str,
    include_empty: bool = False,
) -> DataFrame:
    """Like :func:`apply_per_series`, but also pass ``func`` the series' single row from ``models``.

    Series without a model are skipped, as are models without data rows unless ``include_empty`` is set. Models are
    cogrouped with their rows in a shuffle, so they are neither broadcast nor duplicated on every row.
    """

    def apply_group(pdf: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        if model.empty or (pdf.empty and not include_empty):
            return pd.DataFrame()
        return _add_series_key(func(_sort_by_date(pdf), model.iloc[0]), model)

    return _cogroup_with_models(panel, models).applyInPandas(
        apply_group, _schema_with_key(panel, schema)
    )


def apply_per_fitted_series_in_arrow(
    panel: DataFrame,
    models: DataFrame,
    func: Callable[[pa.Table, dict], Mapping[str, Sequence]],
    schema: str,
    include_empty: bool = False,
) -> DataFrame:
    """Arrow variant of :func:`apply_per_fitted_series`, for when pandas conversion would cost more than ``func``.

    ``func`` takes the rows as an Arrow table and the model as a dict, and returns columns by name. NaN becomes null.
    """
    spark_schema = StructType.fromDDL(_schema_with_key(panel, schema))
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_group(table: pa.Table, model: pa.Table) -> pa.Table:
        if not model.num_rows or not (table.num_rows or include_empty):
            return arrow_schema.empty_table()
        record = model.to_pylist()[0]
        result = func(table.sort_by(DATE), record)
        columns = {
            **result,
            SERIES: [record[SERIES]] * len(result[arrow_schema.names[-1]]),
        }
        return pa.table(
            [pa.array(columns[f.name], f.type, from_pandas=True) for f in arrow_schema],
            schema=arrow_schema,
        )

    return _cogroup_with_models(panel, models).applyInArrow(apply_group, spark_schema)


def _cogroup_with_models(panel: DataFrame, models: DataFrame) -> PandasCogroupedOps:
    # Re-alias the columns to avoid ambiguous references when the models are derived from this same panel.
    aliased_models = models.select(*(col(name).alias(name) for name in models.columns))
    return panel.groupBy(SERIES).cogroup(aliased_models.groupBy(SERIES))


def _schema_with_key(panel: DataFrame, schema: str) -> str:
    return f"{SERIES} {panel.schema[SERIES].dataType.simpleString()}, {schema}"


def _sort_by_date(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.sort_values(DATE, ignore_index=True)


def _add_series_key(result: pd.DataFrame | None, group: pd.DataFrame) -> pd.DataFrame:
    if result is None or result.empty:
        return pd.DataFrame()
    return result.assign(**{SERIES: group[SERIES].iloc[0]})
