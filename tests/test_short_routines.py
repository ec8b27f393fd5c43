"""Per-series functions on small groups return the same results without the overhead of pandas operations."""

from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from tests.support import create_panel, create_df
from tidewatt.operators.per_series import apply_per_fitted_series_in_arrow
from tidewatt.streaming.day_order import OUT_OF_ORDER_REASON, OrderedDayProcessor


@pytest.mark.parametrize(("without_rows", "idle"), [(False, []), (True, [(3, 0, 5.0)])])
def test_per_series_function_receives_model_and_date_sorted_rows(
    spark, without_rows, idle
):
    def scale_values(rows, model):
        values = np.append(1, rows["x"].to_numpy()) * model["factor"]
        return {"position": np.arange(len(values)), "value": values}

    panel = create_panel(spark, {1: [3, None, 4], 2: [1]})
    models = create_df(spark, [(1, 2.0), (3, 5.0)], "series_id bigint, factor double")
    result = apply_per_fitted_series_in_arrow(
        panel, models, scale_values, "position int, value double", without_rows
    )
    assert sorted(result.collect()) == [
        (1, 0, 2.0),
        (1, 1, 6.0),
        (1, 2, None),
        (1, 3, 8.0),
        *idle,
    ]


@pytest.mark.parametrize(("keep", "reading"), [("first", 1.0), ("last", 3.0)])
def test_open_days_are_updated_without_pandas_groupby(monkeypatch, keep, reading):
    day_micros = 86_400_000_000
    updates = []
    timeouts = []
    state = SimpleNamespace(
        exists=True,
        get=([], 9, [10], [1.0], [10 * day_micros], [1], [2]),
        getCurrentWatermarkMs=lambda: 0,
        update=updates.append,
        setTimeoutTimestamp=timeouts.append,
    )
    messages = [
        (10, 3.0, 11, 3, 1),
        (10, 2.0, 11, 2, 1),
        (9, 4.0, 11, 4, 1),
        (14, 5.0, 15, 5, 1),
    ]
    batch = pd.DataFrame(
        messages,
        columns=["day", "net_demand", "received_micros", "message_id", "n_messages"],
    )
    batch["received_micros"] *= day_micros
    monkeypatch.setattr(pd.DataFrame, "groupby", None)

    late, finalized = OrderedDayProcessor("days", keep)._update(
        (7,), [batch[:1], batch[1:]], state
    )
    assert late[["message_id", "reason"]].values.tolist() == [[4, OUT_OF_ORDER_REASON]]
    assert finalized[
        ["series_id", "net_demand", "n_messages", "reason"]
    ].values.tolist() == [[7, reading, 4, None]]
    assert updates == [
        ([], 10, [14], [5.0], [15 * day_micros], [5], [1])
    ] and timeouts == [17 * day_micros // 1000]
