"""Derive lag and trend features from the feed, using readings as first reported."""

from dataclasses import replace
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, isnotnull, isnull
from pyspark.sql.streaming import DataStreamWriter

from tidewatt.conventions import DATE, SERIES, TARGET
from tidewatt.plans.features.treated import TREND, TREND_DAYS
from tidewatt.sources.inputs import Inputs
from tidewatt.sources.workspace import Workspace, cached
from tidewatt.streaming import run_available_now, quarantine
from tidewatt.streaming.day_order import (
    WATERMARK_DELAY,
    READING_SCHEMA,
    OrderedDayProcessor,
)

_FEATURE_SCHEMA = f"{SERIES} bigint, feature_date date, net_demand_1 double, net_demand_7 double, {TREND} double"


def _compute_trend_features(
    carry: np.ndarray, days: pd.DataFrame
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Compute the 7-day lag and trend. ``carry`` holds the last week's readings as flattened (day, demand) pairs."""
    readings = np.vstack([carry.reshape(-1, 2), days[["day", TARGET]].to_numpy(float)])
    demand_by_day = pd.Series(readings[:, 1], readings[:, 0].astype(int))
    feature_days = days["day"].to_numpy() + 1
    lagged_demand = np.column_stack(
        [demand_by_day.reindex(feature_days - lag) for lag in range(1, TREND_DAYS + 1)]
    )
    return readings[-TREND_DAYS:].ravel(), {
        "net_demand_7": lagged_demand[:, 6],
        TREND: lagged_demand.mean(axis=1),
    }


ONLINE_TREND = OrderedDayProcessor(
    "trend_features",
    keep="first",
    step=_compute_trend_features,
    derived=("net_demand_7", TREND),
)


class TrendStream:
    """Trend stream for one output folder. Appends to ``trend_features``; late readings go to ``trend_quarantine``."""

    def __init__(self, workspace: Workspace, disorder: timedelta = WATERMARK_DELAY):
        self.workspace = workspace
        self.order = replace(ONLINE_TREND, disorder=disorder)
        self.features = workspace.log(
            "trend_features", f"{_FEATURE_SCHEMA}, n_messages bigint"
        )
        self.quarantine = workspace.log("trend_quarantine", READING_SCHEMA)

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        """Build a writer that appends next-day features for each finalized reading."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(batch):
                quarantine(self.quarantine, batch_id, batch.where(isnotnull("reason")))
                self.features.append(
                    batch_id, _select_features(batch.where(isnull("reason")))
                )

        writer = self.order.finished(feed).writeStream.foreachBatch(process_batch)
        return writer.option(
            "checkpointLocation", self.order.checkpoint(self.workspace)
        )

    def result(self) -> DataFrame:
        """Return features from finalized days and provisional features from open days, including ``n_messages``."""
        return self.features.read().unionByName(
            _select_features(self.order.still_open(self.workspace))
        )


def stream_demand_trend(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    disorder: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Derive next-day lags and the weekly trend from each day's first on-time reading. See :class:`TrendStream`."""
    stream = TrendStream(Workspace(spark, output_dir), disorder)
    run_available_now(stream.writer(Inputs(spark, input_dir).stream("demand_feed")))
    return stream.result().drop("n_messages")


def _select_features(days: DataFrame) -> DataFrame:
    feature_date = date_add(DATE, 1).alias("feature_date")
    lag_1 = col(TARGET).alias("net_demand_1")
    return days.select(SERIES, feature_date, lag_1, *ONLINE_TREND.derived, "n_messages")
