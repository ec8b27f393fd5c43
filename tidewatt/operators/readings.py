"""Deduplicate revised and repeated messages to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, max_by, struct

from tidewatt.conventions import DATE, DAY_KEY, SERIES, TARGET
from tidewatt.sources.schemas import MEASURES

MESSAGE_ORDER = ["received_at", "message_id"]


def latest_by(
    df: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the entire latest row per key by ``order``, including its nulls. Nulls in ``order`` sort first.

    Columns named in ``aggregates`` are computed over all the key's rows instead. This uses an aggregate rather than a
    window, so skewed keys are partially aggregated in each task before the shuffle.
    """
    value_cols = [
        name for name in df.columns if name not in key and name not in aggregates
    ]
    latest_row = max_by(struct(*value_cols), struct(*order)).alias("winner")
    aggregated = df.groupBy(*key).agg(
        latest_row, *(value.alias(name) for name, value in aggregates.items())
    )
    return aggregated.select(*key, "winner.*", *aggregates)


def is_valid_reading() -> Column:
    """Return whether a feed message has a non-null series, date and demand."""
    return isnotnull(SERIES) & isnotnull(DATE) & isnotnull(TARGET)


def current_readings(
    feed: DataFrame, measures: Sequence[str] = tuple(MEASURES)
) -> DataFrame:
    """Return the measures from the latest valid message per series and date."""
    valid_df = feed.filter(is_valid_reading()).select(
        *DAY_KEY, *MESSAGE_ORDER, *measures
    )
    return latest_by(valid_df, DAY_KEY, MESSAGE_ORDER).drop(*MESSAGE_ORDER)


def current_actuals(feed: DataFrame) -> DataFrame:
    """Return the latest reported demand per series and date, as ``actual``."""
    return current_readings(feed, [TARGET]).withColumnRenamed(TARGET, "actual")
