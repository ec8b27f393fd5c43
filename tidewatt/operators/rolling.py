"""Rolling window aggregates for each series."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    floor,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    nth_value,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from tidewatt.conventions import DATE
from tidewatt.functions import ColumnOrName
from tidewatt.operators.panel import (
    day_range_window,
    ordered_series_window,
    time_index,
    series_window,
)


def rolling_mean(value: ColumnOrName, width: int) -> Column:
    """Return the mean of the current and ``width - 1`` preceding rows, or null if any value is missing."""
    return _full_mean(value, ordered_series_window().rowsBetween(1 - width, 0), width)


def previous_days_mean(value: ColumnOrName, days: int) -> Column:
    """Return the mean of the preceding ``days`` calendar days, or null if any value is missing."""
    return _full_mean(value, day_range_window(-days, -1), days)


def backfill_head(column: str, first_full_row: int) -> Column:
    """Backfill the rows before ``first_full_row`` (1-based) with that row's value.

    This looks ahead, so use it only to fill the start of a rolling feature. Later nulls are not filled.
    """
    full_frame = ordered_series_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fill_value = nth_value(column, first_full_row).over(full_frame)
    return when(time_index() + 1 < first_full_row, fill_value).otherwise(col(column))


def rolling_apply(
    panel: DataFrame,
    columns: Sequence[str],
    width: int,
    aggregate: Callable[[Column], Column],
    suffix: str,
) -> DataFrame:
    """Add ``<column>_<suffix>`` by applying ``aggregate`` to the current and ``width - 1`` preceding rows.

    ``aggregate`` maps an array column, oldest value first, to one value. It can be an expression or a pandas UDF.
    If any value in a frame is missing, both the array and the result are null.
    """
    frame = ordered_series_window().rowsBetween(1 - width, 0)
    frame_arrays = {
        f"{name}_{suffix}": when(
            count(name).over(frame) == width, collect_list(name).over(frame)
        )
        for name in columns
    }
    results = {
        name: when(isnotnull(name), aggregate(col(name))) for name in frame_arrays
    }
    return panel.withColumns(frame_arrays).withColumns(results)


def with_trailing_means(
    panel: DataFrame, specs: dict[str, tuple[Column, int]]
) -> DataFrame:
    """For each ``name: (value, width)``, add the mean of the non-null values in the last ``width`` rows.

    The frame includes the current row. Spark recomputes a sliding frame's sum for every row, so this subtracts two
    cumulative sums instead, which costs the same for any width.
    """
    window = ordered_series_window()
    cumulative = window.rowsBetween(Window.unboundedPreceding, 0)
    totals = {
        name: struct(
            F.sum(value).over(cumulative).alias("total"),
            count(value).over(cumulative).alias("n"),
        )
        for name, (value, _) in specs.items()
    }

    def trailing_sum(cumulative_col: str, width: int) -> Column:
        return col(cumulative_col) - coalesce(
            lag(cumulative_col, width).over(window), lit(0)
        )

    return panel.withColumns(totals).withColumns(
        {
            name: try_divide(
                trailing_sum(f"{name}.total", width), trailing_sum(f"{name}.n", width)
            )
            for name, (_, width) in specs.items()
        }
    )


def with_preceding_summary(
    panel: DataFrame, column: str, width: int, output_col: str
) -> DataFrame:
    """Add a struct of ``n, mean, sd, min, max`` over the non-null values in the ``width`` rows before each row.

    Each series is split into chunks of ``width`` rows, so every frame is a suffix of one chunk plus a prefix of the
    next. Both are running aggregates, so the cost per row is independent of the width.
    """

    def summarize(frame: WindowSpec) -> Column:
        n = count(column).over(frame)
        return struct(
            n.alias("n"),
            F.sum(column).over(frame).alias("total"),
            (var_pop(column).over(frame) * n).alias("squares"),
            F.min(column).over(frame).alias("min"),
            F.max(column).over(frame).alias("max"),
        )

    def sum_field(field: str) -> Column:
        return coalesce(f"_older.{field}", lit(0)) + coalesce(f"_newer.{field}", lit(0))

    chunk_window = series_window("_chunk")
    partials = (
        panel.withColumn("_chunk", floor(time_index() / width))
        .withColumn(
            "_newer",
            summarize(
                chunk_window.orderBy(DATE).rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn(
            "_older",
            summarize(
                chunk_window.orderBy(desc(DATE)).rowsBetween(
                    Window.unboundedPreceding, 0
                )
            ),
        )
        .withColumn("_older", lag("_older", width).over(ordered_series_window()))
    )
    n = sum_field("n")
    mean_diff = try_divide("_older.total", "_older.n") - try_divide(
        "_newer.total", "_newer.n"
    )
    ss_between = coalesce(
        try_divide(mean_diff * mean_diff * col("_older.n") * col("_newer.n"), n),
        lit(0.0),
    )
    minimum = least("_older.min", "_newer.min")
    maximum = greatest("_older.max", "_newer.max")
    sd = (
        when(n < 2, None)
        .when(minimum == maximum, 0.0)
        .otherwise(sqrt((sum_field("squares") + ss_between) / (n - 1)))
    )
    merged = struct(
        n.alias("n"),
        try_divide(sum_field("total"), n).alias("mean"),
        sd.alias("sd"),
        minimum.alias("min"),
        maximum.alias("max"),
    )
    return partials.withColumn(output_col, merged).drop("_chunk", "_older", "_newer")


def _full_mean(value: ColumnOrName, frame: WindowSpec, size: int) -> Column:
    return when(count(value).over(frame) == size, avg(value).over(frame))
