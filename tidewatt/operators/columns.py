"""Select, rename and reshape columns."""

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tidewatt.conventions import DAY_KEY


def sanitize_names(
    df: DataFrame, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Lowercase the column names, replace dots (which Spark parses as struct access) and apply ``aliases``."""
    normalized = [name.lower().replace(".", "_") for name in df.columns]
    names = [(aliases or {}).get(name, name) for name in normalized]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"column names collide: {', '.join(duplicates)}")
    return df.toDF(*names)


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this allows predicate pushdown to the scan."""
    return (
        df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
        if columns
        else df
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def assemble_features(
    df: DataFrame, keep_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Select ``keep_cols``, followed by the features cast to double in the given order."""
    return df.select(*keep_cols, *(col(name).cast("double") for name in features))


def to_long(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot columns of the same type into ``name_col`` and ``value_col``, keeping nulls.

    Unlike ``unpivot``, this preserves partitioning, so downstream per-series operations need no extra shuffle.
    """
    pairs = ", ".join(f"'{column}', `{column}`" for column in columns)
    return df.selectExpr(
        *id_cols, f"stack({len(columns)}, {pairs}) AS ({name_col}, {value_col})"
    )


def unpivot_models(
    df: DataFrame, id_cols: Sequence[str], models: Sequence[str]
) -> DataFrame:
    """Unpivot one forecast column per model into ``model_name`` and ``forecast``."""
    return to_long(df, id_cols, models, "model_name", "forecast")


def pivot_models(forecasts: DataFrame, models: Sequence[str]) -> DataFrame:
    """Pivot to one row per series and date, with one column per model. Inverse of :func:`unpivot_models`."""
    columns = [
        F.max(when(col("model_name") == name, col("forecast"))).alias(name)
        for name in models
    ]
    return forecasts.groupBy(*DAY_KEY).agg(*columns)
