"""Pooled models train on distributed data and produce results that can be recomputed independently."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from tidewatt.operators import partial_sums
from tidewatt.sources.tables import Table

N_ROWS = 3000
FEATURES = ["a", "b", "kind", "noise"]


@pytest.mark.parametrize("fan_in", [2, 64])
def test_tree_aggregation_sums_vectors_at_any_depth(rows, monkeypatch, fan_in):
    def count_and_sum(batch):
        return np.array([len(batch), batch["a"].to_numpy().sum()])

    monkeypatch.setattr(partial_sums, "FAN_IN", fan_in)
    df = rows.repartition(7)
    expected = rows.toPandas().groupby(["series_id", "fold_no"]).a.agg(["size", "sum"])
    np.testing.assert_allclose(
        partial_sums.sum_all(df, count_and_sum, 7), expected.sum()
    )
    sums_by_key = sorted(
        partial_sums.sum_by(df, ["series_id", "fold_no"], count_and_sum).collect()
    )
    assert [row[:2] for row in sums_by_key] == expected.index.tolist()
    np.testing.assert_allclose(
        [np.frombuffer(row.sums) for row in sums_by_key], expected, atol=1e-9
    )
