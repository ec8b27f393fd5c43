"""Process each series' days once, in date order, despite late, revised and duplicate messages.

A message is *on time* if received within 72 hours of the start of its day. Until the watermark on receipt time passes
that deadline the day is *open*, and its deduplicated message is buffered in the series' state. The day is then
*finalized* and emitted. The state holds a few open days and a fixed-size accumulator (``carry``), and it never expires,
however long a series stays idle.

No on-time message is lost. One that arrives behind the watermark is still applied if its series has not finalized that
day or a later one. Otherwise it is emitted with a ``reason`` so that it can be quarantined.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from typing import Literal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnull,
    lit,
    size,
    timestamp_micros,
    unix_date,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewatt.conventions import DATE, SERIES, TARGET
from tidewatt.operators.readings import is_valid_reading
from tidewatt.sources.schemas import columns_of_type
from tidewatt.sources.workspace import Workspace

DEADLINE_DAYS = 3
# How far out of receipt order files may arrive before a message can miss its day's finalization. Increasing this
# adds the same latency to every day. Order within a micro-batch does not matter.
WATERMARK_DELAY = timedelta(hours=1)
OUT_OF_ORDER_REASON = "landed after its series had finished the day"
# The message kept for a day, and the number of on-time messages before deduplication.
READING_SCHEMA = f"{SERIES} bigint, {DATE} date, message_id bigint, {TARGET} double, n_messages bigint, reason string"

_MILLIS_PER_DAY = 86_400_000
_PENDING_DAY_COLUMNS = {"day": "int", TARGET: "double"} | columns_of_type(
    ["received_micros", "message_id", "n_messages"], "bigint"
)

# Use plain NumPy arrays: a series has few days per batch, so pandas overhead would dominate the runtime.
ColumnArrays = dict[str, np.ndarray]
StepFunction = Callable[[np.ndarray, pd.DataFrame], tuple[np.ndarray, ColumnArrays]]


@dataclass(frozen=True)
class OrderedDayProcessor:
    """Stateful processor for each series' finalized days, checkpointed under ``name``.

    ``keep`` selects the first or last message received for each day. ``step`` takes the series' accumulator, which is
    initially empty, and days in date order, with ``day`` in days since the Unix epoch. It returns the updated
    accumulator and the ``derived`` columns for those days.
    """

    name: str
    keep: Literal["first", "last"]
    step: StepFunction = lambda carry, days: (carry, {})
    derived: tuple[str, ...] = ()
    disorder: timedelta = WATERMARK_DELAY

    def messages(self, feed: DataFrame) -> DataFrame:
        """Return the valid, on-time messages, deduplicated by series and day within each Arrow batch.

        Deduplicating before the shuffle limits skew, so a hot series cannot overload the task that holds its state.
        """
        epoch_seconds = expr(
            "cast(received_at - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS decimal(18, 6))"
        )
        timestamped = feed.where(is_valid_reading()).withColumns(
            {
                "day": unix_date(DATE),
                "received_micros": (epoch_seconds * 1_000_000).cast("bigint"),
            }
        )
        on_time = timestamped.where(
            col("received_micros") < _deadline_millis(col("day").cast("bigint")) * 1000
        )
        with_counts = on_time.withColumn("n_messages", lit(1).cast("bigint")).select(
            SERIES, *_PENDING_DAY_COLUMNS
        )
        return with_counts.mapInPandas(self._thin, with_counts.schema)

    def finished(self, feed: DataFrame) -> DataFrame:
        """Return a stream of finalized days, plus late-arriving messages flagged with a ``reason``."""
        # Spark drops rows behind the watermark, so duplicate each message: one copy advances the watermark, and the
        # other, with a null event time, reaches the stateful operator.
        event_times = explode(array(timestamp_micros("received_micros"), lit(None)))
        watermarked = (
            self.messages(feed)
            .withColumn("clock", event_times)
            .withWatermark("clock", f"{self._slack} milliseconds")
        )
        array_fields = ", ".join(
            f"{name} array<{sql_type}>"
            for name, sql_type in _PENDING_DAY_COLUMNS.items()
        )
        state_schema = f"carry array<double>, last_finished int, {array_fields}"
        by_series = watermarked.where(isnull("clock")).groupBy(SERIES)
        return by_series.applyInPandasWithState(
            self._update,
            self.schema,
            state_schema,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )

    def still_open(self, workspace: Workspace) -> DataFrame:
        """Return provisional results for the stopped stream's open days, without modifying its state."""
        if not workspace.files(f"{self.name}_checkpoint").matching("commits/[0-9]*"):
            return workspace.spark.createDataFrame([], self.schema)
        states = workspace.spark.read.format("statestore").load(
            self.checkpoint(workspace)
        )
        pending = states.select(f"key.{SERIES}", "value.groupState.*").where(
            size("day") > 0
        )
        return workspace.save(
            f"{self.name}_open", pending.mapInPandas(self._preview, self.schema)
        )

    def checkpoint(self, workspace: Workspace) -> str:
        """Return the checkpoint location that the stream must use."""
        return workspace.path(f"{self.name}_checkpoint")

    @property
    def schema(self) -> str:
        """The output schema for finalized and open days."""
        return ", ".join([READING_SCHEMA, *(f"{name} double" for name in self.derived)])

    @property
    def _slack(self) -> int:
        return self.disorder // timedelta(milliseconds=1)

    def _best(self, messages: ColumnArrays, key_columns: list[str]) -> ColumnArrays:
        order = np.lexsort(
            [
                messages[name]
                for name in reversed([*key_columns, "received_micros", "message_id"])
            ]
        )
        boundaries = np.flatnonzero(
            np.any([np.diff(messages[name][order]) for name in key_columns], axis=0)
        )
        group_starts = np.append(0, boundaries + 1)
        group_ends = np.append(boundaries, len(order) - 1)
        deduplicated = _select_rows(
            messages, order[group_starts if self.keep == "first" else group_ends]
        )
        return deduplicated | {
            "n_messages": np.add.reduceat(messages["n_messages"][order], group_starts)
        }

    def _thin(self, batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            yield pd.DataFrame(
                self._best(
                    {name: values.to_numpy() for name, values in batch.items()},
                    [SERIES, "day"],
                )
            )

    def _absorb(self, days: ColumnArrays, batch: pd.DataFrame) -> ColumnArrays:
        messages = {name: batch[name].to_numpy() for name in _PENDING_DAY_COLUMNS}
        if len(days.get("day", ())):
            messages = {
                name: np.concatenate([days[name], values])
                for name, values in messages.items()
            }
        return self._best(messages, ["day"])

    def _update(
        self, key: tuple, batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        carry, last_finished, *arrays = state.get if state.exists else ([], None)
        pending = {
            name: np.array(values, float if None in values else None)
            for name, values in zip(_PENDING_DAY_COLUMNS, arrays)
        }
        days = reduce(self._absorb, filter(len, batches), pending)
        if (
            last_finished is not None
            and (is_late := days["day"] <= last_finished).any()
        ):
            yield _build_readings(
                key[0],
                _select_rows(days, is_late),
                dict.fromkeys(self.derived, np.nan),
                OUT_OF_ORDER_REASON,
            )
            days = _select_rows(days, ~is_late)

        # Anticipate the next watermark from this series' messages, so a backlog never has to be buffered in state.
        series_watermark_ms = (
            max(days["received_micros"].tolist(), default=0) // 1000 - self._slack
        )
        is_due = _deadline_millis(days["day"].astype(np.int64)) <= max(
            state.getCurrentWatermarkMs(), series_watermark_ms
        )
        if is_due.any():
            due_days, days = _select_rows(days, is_due), _select_rows(days, ~is_due)
            carry, derived = self.step(np.array(carry), pd.DataFrame(due_days))
            yield _build_readings(key[0], due_days, derived)
            last_finished = int(due_days["day"].max())
        state.update(
            (
                np.array(carry).tolist(),
                last_finished,
                *(days[name].tolist() for name in _PENDING_DAY_COLUMNS),
            )
        )
        if len(days["day"]):
            state.setTimeoutTimestamp(_deadline_millis(int(days["day"].min())))

    def _preview(self, batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def derive_columns(state: dict) -> ColumnArrays:
            return self.step(
                np.array(state["carry"]),
                pd.DataFrame({name: state[name] for name in _PENDING_DAY_COLUMNS}),
            )[1]

        for batch in filter(len, batches):
            by_series = [derive_columns(state) for state in batch.to_dict("records")]
            derived = {
                name: np.concatenate([columns[name] for columns in by_series])
                for name in self.derived
            }
            days = {
                name: np.concatenate(batch[name].tolist())
                for name in _PENDING_DAY_COLUMNS
            }
            yield _build_readings(
                batch[SERIES].to_numpy().repeat(batch["day"].map(len)), days, derived
            )


def _select_rows(columns: ColumnArrays, indexer: np.ndarray) -> ColumnArrays:
    return {name: values[indexer] for name, values in columns.items()}


def _build_readings(
    series: int | np.ndarray,
    days: ColumnArrays,
    derived: dict,
    reason: str | None = None,
) -> pd.DataFrame:
    base_columns = {
        SERIES: series,
        DATE: days["day"].astype("datetime64[D]").astype(object),
        "reason": reason,
    }
    return pd.DataFrame(
        base_columns
        | {name: days[name] for name in ("message_id", TARGET, "n_messages")}
        | derived
    )


def _deadline_millis(day: int | pd.Series | Column) -> int | pd.Series | Column:
    return (day + DEADLINE_DAYS) * _MILLIS_PER_DAY
