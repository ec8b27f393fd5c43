"""Dates: strict parsing, time splits and calendar features."""

import math
from datetime import date, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    cos,
    date_add,
    dayofweek,
    dayofyear,
    lit,
    lpad,
    month,
    sin,
    when,
)

from tidewatt.conventions import DATE, HISTORY_END, TRAIN_END
from tidewatt.functions import ColumnOrName, as_column

_ISO_DAY = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd`` string, returning null for other formats and invalid dates."""
    text = as_column(text)
    return when(text.rlike(_ISO_DAY), text.try_cast("date"))


def train_end() -> date:
    """Return the last date of the training period."""
    return _session_date("spark.tidewatt.trainEnd", TRAIN_END)


def history_end() -> date:
    """Return the last date of the historical period."""
    return _session_date("spark.tidewatt.historyEnd", HISTORY_END)


def validation_period() -> tuple[date, date]:
    """Return the inclusive start and end dates of the validation period."""
    return train_end() + timedelta(days=1), history_end()


def in_training(date_col: ColumnOrName = DATE) -> Column:
    """Return true for dates on or before :func:`train_end`."""
    return as_column(date_col) <= lit(train_end())


def in_history(date_col: ColumnOrName = DATE) -> Column:
    """Return true for dates on or before :func:`history_end`."""
    return as_column(date_col) <= lit(history_end())


def split_name(date_col: ColumnOrName = DATE) -> Column:
    """Assign each date to one of three disjoint, consecutive splits: ``train``, ``validation`` or ``test``."""
    return (
        when(in_training(date_col), "train")
        .when(in_history(date_col), "validation")
        .otherwise("test")
    )


def date_at_position(start_date: ColumnOrName, position: ColumnOrName) -> Column:
    """Convert a 1-based row position to a date, assuming one row per day from ``start_date``."""
    return date_add(start_date, as_column(position) - 1)


def future_date_at_position(position: ColumnOrName) -> Column:
    """Convert a forecast row position to a date, where position 1 is the day after :func:`history_end`."""
    return date_add(lit(history_end()), as_column(position))


def month_label(date_col: ColumnOrName = DATE) -> Column:
    """Return the month as a zero-padded, two-digit string."""
    return lpad(month(date_col).cast("string"), 2, "0")


def encode_day_of_year(date_col: ColumnOrName = DATE) -> tuple[Column, Column]:
    """Encode the day of year as cosine and sine with a 366-day period, so the encoding wraps around at year end."""
    return _encode_cyclical(dayofyear(date_col) - 1, 366)


def encode_day_of_week(date_col: ColumnOrName = DATE) -> tuple[Column, Column]:
    """Encode the day of week as cosine and sine, with Sunday at angle zero."""
    return _encode_cyclical(dayofweek(date_col) - 1, 7)


def _session_date(conf_key: str, default: date) -> date:
    return date.fromisoformat(
        SparkSession.active().conf.get(conf_key, default.isoformat())
    )


def _encode_cyclical(step: Column, period: int) -> tuple[Column, Column]:
    angle = step * math.tau / period
    return cos(angle), sin(angle)
