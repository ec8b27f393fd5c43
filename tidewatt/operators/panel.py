"""Per-series windows, lags, gap filling and joins for panel data."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    date_sub,
    explode,
    isnotnull,
    lag,
    lead,
    map_from_entries,
    row_number,
    sequence,
    struct,
    try_element_at,
    unix_date,
    when,
)

from tidewatt.conventions import BUCKETS, DATE, DAY_KEY, SERIES
from tidewatt.functions import ColumnOrName


def series_window(*extra_keys: ColumnOrName) -> WindowSpec:
    """Return a window partitioned by series and any ``extra_keys``."""
    return Window.partitionBy(SERIES, *extra_keys)


def ordered_series_window(*extra_keys: ColumnOrName) -> WindowSpec:
    """Return a window partitioned by series and any ``extra_keys``, ordered by date."""
    return series_window(*extra_keys).orderBy(DATE)


def day_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-series range window from ``start`` to ``end`` calendar days ahead; negative offsets look back."""
    return series_window().orderBy(unix_date(DATE)).rangeBetween(start, end)


def time_index() -> Column:
    """Return the 0-based position of a row in its series. Missing dates are not counted."""
    return row_number().over(ordered_series_window()) - 1


def count_following_rows(*extra_keys: ColumnOrName) -> Column:
    """Count the rows after the current row with the same series and ``extra_keys``."""
    full_frame = ordered_series_window(*extra_keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        F.count("*").over(full_frame)
        - row_number().over(ordered_series_window(*extra_keys))
    ).cast("int")


def lag_by_days(value: ColumnOrName, days: int) -> Column:
    """Return the value exactly ``days`` calendar days earlier, or null if that date has no row."""
    return F.first(value).over(day_range_window(-days, -days))


def with_lags(
    panel: DataFrame, prefixes: Mapping[str, str], lags: Sequence[int]
) -> DataFrame:
    """Add ``<prefix>_<days>`` for each column in ``prefixes``. Date gaps are filled first, so lags are exact."""
    window = ordered_series_window()
    return complete_calendar(panel).withColumns(
        {
            f"{prefix}_{days}": lag(column, days).over(window)
            for column, prefix in prefixes.items()
            for days in lags
        }
    )


def complete_calendar(panel: DataFrame) -> DataFrame:
    """Add an all-null row, flagged ``is_gap``, for every missing date between a series' first and last dates."""
    fill_end = coalesce(
        date_sub(lead(DATE).over(ordered_series_window()), 1), col(DATE)
    )
    exploded = panel.withColumn("_last", fill_end).withColumn(
        "_day", explode(sequence(DATE, "_last"))
    )
    is_gap = col("_day") != col(DATE)
    values = [
        when(~is_gap, col(name)).alias(name)
        for name in panel.columns
        if name not in DAY_KEY
    ]
    return exploded.select(
        SERIES, col("_day").alias(DATE), is_gap.alias("is_gap"), *values
    )


def between_dates(panel: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Filter to an inclusive date range."""
    return panel.filter(col(DATE).between(start_date, end_date))


def head(panel: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` rows of each series."""
    return _filter_by_window(panel, time_index() < count)


def tail(panel: DataFrame, count: int) -> DataFrame:
    """Return the last ``count`` rows of each series."""
    return _filter_by_window(panel, count_following_rows() < count)


def drop_head(panel: DataFrame, count: int) -> DataFrame:
    """Drop the first ``count`` rows of each series."""
    return _filter_by_window(panel, time_index() >= count)


def drop_tail(panel: DataFrame, count: int) -> DataFrame:
    """Drop the last ``count`` rows of each series."""
    return _filter_by_window(panel, count_following_rows() >= count)


def sort_by_time(panel: DataFrame, stored: bool = False) -> DataFrame:
    """Colocate each series in one partition and sort it by date, as file consumers expect, without a global sort.

    A ``stored`` panel (one read directly from its files) is shuffled only if a series spans multiple file splits.
    """
    partitioned = (
        panel
        if stored and _find_fragmented_series(panel).isEmpty()
        else panel.repartition(SERIES)
    )
    return partitioned.sortWithinPartitions(*DAY_KEY)


def join_days(first: DataFrame, *others: DataFrame, how: str = "inner") -> DataFrame:
    """Join panels on series and date. Tables from ``Inputs`` are already co-partitioned and need no shuffle."""
    return reduce(lambda left, right: left.join(right, DAY_KEY, how), others, first)


def bucket_count(panel: DataFrame) -> int:
    """Return the number of series buckets in the panel's source table, or 0. This never affects results."""
    return panel.schema[SERIES].metadata.get(BUCKETS, 0)


def with_daily_value(panel: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """Left-join ``column`` from ``values``, which must have at most one row per series and date.

    Joining on date would reshuffle a bucketed panel, so in that case the values are joined as one map per series.
    """
    if not bucket_count(panel):
        return join_days(panel, values.select(*DAY_KEY, column), how="left")
    date_map = map_from_entries(collect_list(struct(DATE, column))).alias(column)
    lookup = (
        values.filter(isnotnull(DATE))
        .repartition(bucket_count(panel), SERIES)
        .groupBy(SERIES)
        .agg(date_map)
    )
    return panel.join(lookup.hint("merge"), SERIES, "left").withColumn(
        column, try_element_at(column, DATE)
    )


def join_signals(panel: DataFrame, signals: DataFrame) -> DataFrame:
    """Left-join signals shared by all series on date; unmatched dates get nulls.

    The broadcast side is deduplicated by date, so its size depends on the number of dates, not the number of series.
    """
    return panel.join(broadcast(signals.dropDuplicates([DATE])), DATE, "left")


def _filter_by_window(panel: DataFrame, window_condition: Column) -> DataFrame:
    return panel.withColumn("_kept", window_condition).filter("_kept").drop("_kept")


def _find_fragmented_series(stored: DataFrame) -> DataFrame:
    splits = stored.select(
        SERIES, "_metadata.file_path", "_metadata.file_block_start"
    ).distinct()
    return splits.groupBy(SERIES).count().filter(col("count") > 1)
