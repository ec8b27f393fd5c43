"""Shuffling and partitioning of training data for iterative models."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from tidewatt.conventions import DAY_KEY
from tidewatt.sources.workspace import cached, reliable_checkpoint

# Random draws are derived from this hash of the row key, so task retries are deterministic.
ROW_HASH = "row_hash"
PARTITION_BYTES = 16 << 20
# Lower bound on the row size estimate: narrower rows take about as long to train on.
_MIN_ROW_BYTES = 400
_SPREAD_PARTITIONS, _SPREAD_ROWS = 8, 4096


def shuffle_training_rows(
    panel: DataFrame,
    columns: Sequence[Column | str],
    row_bytes: int,
    parallelize: bool = False,
) -> tuple[DataFrame, int]:
    """Shuffle and checkpoint a panel's ``row_hash`` and ``columns``, returning the result and its row count.

    Rows are hash-partitioned, so partitions stay within ``PARTITION_BYTES`` regardless of skew across series or
    areas, and the partition count scales with the data. No task holds the full dataset. With ``parallelize``, there
    are at least :func:`parallel_partition_count` partitions.
    """
    with cached(
        panel.select(xxhash64(*DAY_KEY).alias(ROW_HASH), *columns)
    ) as hashed_df:
        n_rows = hashed_df.count()
        n_partitions = max(
            partition_count(n_rows, row_bytes),
            parallel_partition_count(n_rows) if parallelize else 0,
        )
        return reliable_checkpoint(partition_by_hash(hashed_df, n_partitions)), n_rows


def partition_count(n_rows: float, row_bytes: int) -> int:
    """Return the partition count needed for the estimated data size, with a minimum of two."""
    return max(2, math.ceil(n_rows * max(row_bytes, _MIN_ROW_BYTES) / PARTITION_BYTES))


def parallel_partition_count(
    n_rows: int, min_partition_rows: int = _SPREAD_ROWS
) -> int:
    """Return a partition count that parallelises a small panel. Results never depend on the actual core count."""
    return min(_SPREAD_PARTITIONS, n_rows // min_partition_rows)


def partition_by_hash(df: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition by ``row_hash`` and sort within partitions, giving a deterministic layout."""
    return df.repartition(n_partitions, ROW_HASH).sortWithinPartitions(ROW_HASH)


def coalesce_partitions(df: DataFrame, max_per_task: int) -> DataFrame:
    """Coalesce up to ``max_per_task`` partitions into each task to reduce the task count while using all cores."""
    n_partitions = df.rdd.getNumPartitions()
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = n_cores * math.ceil(n_partitions / (n_cores * max_per_task))
    return df.coalesce(n_tasks) if n_tasks < n_partitions else df


def as_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )
