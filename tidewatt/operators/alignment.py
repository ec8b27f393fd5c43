"""Assign dates to forecasts and align them with each other and with the submission template."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, min_by, when

from tidewatt.conventions import DATE, DAY_KEY, SERIES, TARGET, WARMUP_DAYS
from tidewatt.functions.calendar import (
    in_history,
    date_at_position,
    future_date_at_position,
)


def with_first_day(df: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``first_day``: the series' earliest date in ``history``, or null if it has no history."""
    return df.join(
        history.groupBy(SERIES).agg(F.min(DATE).alias("first_day")), SERIES, "left"
    )


def assign_dates_by_position(lines: DataFrame) -> DataFrame:
    """Replace ``split_name`` and ``line_no`` with the date they map to. Missing lines do not shift later dates.

    ``train`` lines are offset from the series' ``first_day``, and ``test`` lines from the first future date. Lines from
    other splits are dropped, as are train lines that have no history or fall after its end.
    """
    is_train = col("split_name") == "train"
    is_test = col("split_name") == "test"
    date = when(is_train, date_at_position("first_day", "line_no")).otherwise(
        future_date_at_position("line_no")
    )
    return (
        lines.withColumn(DATE, date)
        .filter(is_test | (is_train & in_history()))
        .drop("split_name", "line_no")
    )


def drop_warmup(df: DataFrame, warmup_days: int = WARMUP_DAYS) -> DataFrame:
    """Keep rows at least ``warmup_days`` after ``first_day`` and add ``time_idx``, the days since that cutoff."""
    return df.withColumn("time_idx", datediff(DATE, "first_day") - warmup_days).filter(
        col("time_idx") >= 0
    )


def fill_template(
    template: DataFrame, future: DataFrame, forecasts: DataFrame, column: str
) -> DataFrame:
    """Return every submission template line with the forecast for its date, or null if there is none.

    ``future`` maps lines to dates. If a line maps to several dates, the earliest is used.
    """
    joined = future.select(*DAY_KEY, "line_no").join(
        forecasts.select(*DAY_KEY, column), DAY_KEY, "left"
    )
    line_forecasts = joined.groupBy(SERIES, "line_no").agg(
        min_by(column, DATE).alias(TARGET)
    )
    return template.select(SERIES, "line_no").join(
        line_forecasts, [SERIES, "line_no"], "left"
    )
