"""Fit the levels of categorical columns once and reuse them for one-hot encoding."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import concat_ws, count_if, isnotnull, row_number

from tidewatt.functions.transforms import indicator

MAX_LEVELS = 10_000


def fit_levels(
    df: DataFrame, columns: Sequence[str], count_conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one row per column and non-null level, indexed from 1 in ascending order.

    Each entry in ``count_conditions`` adds a column of that name, counting the level's rows that match the condition.
    """
    flagged = df.select(
        *columns,
        *(condition.alias(name) for name, condition in count_conditions.items()),
    )
    levels = (
        flagged.unpivot(
            list(count_conditions), list(columns), "column_name", "level_value"
        )
        .filter(isnotnull("level_value"))
        .groupBy("column_name", "level_value")
        .agg(*(count_if(name).alias(name) for name in count_conditions))
    )
    return levels.select(
        "column_name",
        "level_value",
        row_number()
        .over(Window.partitionBy("column_name").orderBy("level_value"))
        .alias("level_index"),
        concat_ws("_", "column_name", "level_value").alias("indicator_name"),
        *count_conditions,
    )


def load_levels(levels: DataFrame) -> dict[str, list]:
    """Collect the output of :func:`fit_levels` into the column-to-levels mapping that :func:`one_hot` expects."""
    rows = levels.select("column_name", "level_index", "level_value").take(
        MAX_LEVELS + 1
    )
    if len(rows) > MAX_LEVELS:
        raise ValueError(
            f"more than {MAX_LEVELS} levels cannot become indicator columns"
        )
    levels_by_column: dict[str, list] = {}
    for column, _, level in sorted(rows):
        levels_by_column.setdefault(column, []).append(level)
    return levels_by_column


def indicator_names(levels: Mapping[str, Sequence]) -> list[str]:
    """Return the names of the columns that :func:`one_hot` adds."""
    return [
        f"{column}_{level}" for column, values in levels.items() for level in values
    ]


def one_hot(df: DataFrame, levels: Mapping[str, Sequence]) -> DataFrame:
    """Replace each column with one 0/1 indicator per level. Null and unseen values are encoded as all zeros."""
    indicators = [
        indicator(column, level)
        for column, values in levels.items()
        for level in values
    ]
    return df.withColumns(
        dict(zip(indicator_names(levels), indicators, strict=True))
    ).drop(*levels)
