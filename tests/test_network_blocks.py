"""Neural network samples are stored once, and a pass over many blocks requires few Spark tasks."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from tidewatt.operators import partial_sums


def test_sum_all_tree_aggregates_rdd_partitions(spark, monkeypatch):
    monkeypatch.setattr(partial_sums, "FAN_IN", 2)
    rdd = spark.sparkContext.parallelize([1, 20, 300], 5)
    assert partial_sums.sum_all(
        rdd, lambda partition: [len(partition), sum(partition)], 5
    ).tolist() == [3, 321]
