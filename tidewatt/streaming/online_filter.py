"""Update each series' Kalman filter incrementally from the feed."""

from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, isnotnull, isnull, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tidewatt.conventions import DATE, DAY_KEY, SERIES, TARGET
from tidewatt.functions.transforms import z_score
from tidewatt.models.kalman import belief_of
from tidewatt.models.state_space import run_filter
from tidewatt.models.training_rows import as_matrix
from tidewatt.operators.columns import union_all
from tidewatt.operators.per_series import apply_per_fitted_series_in_arrow
from tidewatt.operators.readings import latest_by
from tidewatt.plans.forecasts.filters import FILTER_INPUTS, fit_filter_states
from tidewatt.sources.inputs import InputError, Inputs
from tidewatt.sources.workspace import Workspace, cached
from tidewatt.streaming import (
    cluster_by_date,
    run_available_now,
    batch_date_filter,
    quarantine,
)
from tidewatt.streaming.day_order import (
    WATERMARK_DELAY,
    READING_SCHEMA,
    OrderedDayProcessor,
)

NO_FILTER_REASON = "its series has no filter, or its day no inputs"

_FILTERED_DAY_SCHEMA = f"{DATE} date, update_no int, actual double, forecast double, forecast_sd double, n_messages bigint"
_FILTER_STATE_SCHEMA = "theta array<double>, covariance array<double>"


class KalmanFilterStream:
    """Kalman filter stream for one output folder. Initial states are fitted on the history, which must not change.

    Appends to ``filtered_days`` and ``filter_states``. Readings that cannot be applied go to ``filter_quarantine``.
    """

    def __init__(
        self,
        inputs: Inputs,
        workspace: Workspace,
        disorder: timedelta = WATERMARK_DELAY,
    ):
        self.workspace = workspace
        self.order = OrderedDayProcessor(
            "filtered_days", keep="last", disorder=disorder
        )
        self.days = workspace.log(
            "filtered_days", f"{SERIES} bigint, {_FILTERED_DAY_SCHEMA}"
        )
        self.states = workspace.log(
            "filter_states",
            f"{SERIES} bigint, update_no int, {_FILTER_STATE_SCHEMA}",
            _get_latest_states,
        )
        self.quarantine = workspace.log("filter_quarantine", READING_SCHEMA)

        history_fingerprint = inputs.fingerprint("demand_history")
        start_table = workspace.table("filter_start")
        if workspace.files("filtered_days").matching("*") and not start_table.rests_on(
            history_fingerprint
        ):
            raise InputError(
                "the history has changed since these filters started: give the stream a new output folder"
            )
        initial_states = workspace.read_or_build(
            "filter_start",
            history_fingerprint,
            lambda: fit_filter_states(inputs.history(TARGET, required=FILTER_INPUTS)),
        )
        self.start = initial_states.select(
            SERIES, lit(0).alias("update_no"), "theta", "covariance"
        )
        z_scores = [
            z_score(name, col("centers")[i], col("spreads")[i])
            for i, name in enumerate(FILTER_INPUTS)
        ]
        future = inputs.future(required=FILTER_INPUTS).join(initial_states, SERIES)
        self.covariates = workspace.read_or_build(
            "filter_covariates",
            f"{history_fingerprint} {inputs.fingerprint('demand_future')}",
            lambda: cluster_by_date(
                future.select(*DAY_KEY, array(*z_scores, lit(1.0)).alias("x"))
            ),
        )

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        """Build a writer that updates the filters with finalized days. A batch reads covariates for its dates only."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(batch), cached(self._with_inputs(batch)) as readings:
                quarantine(
                    self.quarantine, batch_id, readings.filter(isnotnull("reason"))
                )
                with cached(
                    self._filter(readings, self.states.before(batch_id))
                ) as filtered:
                    self.days.append(batch_id, filtered)
                    self.states.append(batch_id, filtered.filter(isnotnull("theta")))

        writer = self.order.finished(feed).writeStream.foreachBatch(process_batch)
        return writer.option(
            "checkpointLocation", self.order.checkpoint(self.workspace)
        )

    def result(self) -> DataFrame:
        """Return results for finalized days and provisional results for open days, including ``n_messages``."""
        provisional = self._filter(
            self._with_inputs(self.order.still_open(self.workspace)), self.states.read()
        )
        return self.days.read().unionByName(provisional.drop("theta", "covariance"))

    def _with_inputs(self, readings: DataFrame) -> DataFrame:
        joined = readings.join(
            self.covariates.filter(batch_date_filter(readings)), DAY_KEY, "left"
        )
        return joined.withColumn(
            "reason", coalesce("reason", when(isnull("x"), NO_FILTER_REASON))
        )

    def _filter(self, readings: DataFrame, states: DataFrame) -> DataFrame:
        valid_readings = readings.filter(isnull("reason"))
        matched_states = union_all(self.start, states).join(
            valid_readings.select(SERIES).distinct(), SERIES, "left_semi"
        )
        return apply_per_fitted_series_in_arrow(
            valid_readings,
            _get_latest_states(matched_states),
            _run_kalman_filter,
            f"{_FILTERED_DAY_SCHEMA}, {_FILTER_STATE_SCHEMA}",
        )


def stream_kalman(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    disorder: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Run predict and update on each future day's latest on-time reading, in order. See :class:`KalmanFilterStream`."""
    inputs = Inputs(spark, input_dir)
    stream = KalmanFilterStream(inputs, Workspace(spark, output_dir), disorder)
    run_available_now(stream.writer(inputs.stream("demand_feed")))
    return stream.result().drop("n_messages")


def _get_latest_states(states: DataFrame) -> DataFrame:
    return latest_by(states, [SERIES], ["update_no"])


def _run_kalman_filter(days: pa.Table, state: dict) -> dict:
    """Run the Kalman filter over one series' days. Only the last row holds the posterior state."""
    x = as_matrix(days["x"].combine_chunks())
    y = days[TARGET].to_numpy()
    null_padding = [None] * (len(days) - 1)
    forecast, forecast_sd, posterior = run_filter(
        x, y, belief_of(state["theta"], state["covariance"])
    )
    return {name: days[name].combine_chunks() for name in (DATE, "n_messages")} | {
        "update_no": state["update_no"] + np.arange(1, len(days) + 1),
        "actual": y,
        "forecast": forecast,
        "forecast_sd": forecast_sd,
        "theta": [*null_padding, posterior.theta],
        "covariance": [*null_padding, posterior.covariance.ravel()],
    }
