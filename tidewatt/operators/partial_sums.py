"""Sum large statistics vectors by partial aggregation. Each task emits one vector per key, whatever its row count."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

# Maps a batch of rows to its statistics, as a fixed-length vector of doubles.
Measure = Callable[[pa.RecordBatch], np.ndarray]

SUMS = "sums"
# Maximum number of partial vectors that the final task, or the driver, receives per sum.
FAN_IN = 64


def sum_all(
    rows: DataFrame | RDD,
    measure: Measure | Callable[[list], np.ndarray],
    n_partitions: int,
) -> np.ndarray:
    """Sum ``measure`` over an input with ``n_partitions`` partitions, using tree aggregation in a deterministic order.

    For an RDD, ``measure`` receives each partition's items as a list.
    """
    partial = (
        _sum_partitions(rows, measure)
        if isinstance(rows, RDD)
        else _sum_runs(rows, [], measure)
    )
    while n_partitions > FAN_IN:
        n_partitions = -(-n_partitions // FAN_IN)
        tagged = partial.withColumn("origin", spark_partition_id())
        shuffled = tagged.repartitionById(
            n_partitions, col("origin") % n_partitions
        ).sortWithinPartitions("origin")
        partial = _sum_runs(shuffled, [], _add_vectors)
    return sum(np.frombuffer(row[SUMS]) for row in partial.collect())


def sum_by(rows: DataFrame, by: Sequence[str], measure: Measure) -> DataFrame:
    """Sum ``measure`` per non-null key into a binary ``sums`` column. Only partial sums are shuffled, not rows."""
    partial = _sum_runs(rows.sortWithinPartitions(*by), by, measure)
    salted = partial.withColumn("salt", spark_partition_id() % FAN_IN).repartition(
        *by, "salt"
    )
    combined = _sum_runs(salted.sortWithinPartitions(*by), by, _add_vectors)
    return _sum_runs(
        combined.repartition(*by).sortWithinPartitions(*by), by, _add_vectors
    )


def _sum_partitions(rdd: RDD, measure: Callable[[list], np.ndarray]) -> DataFrame:
    """Compute one partial sum vector per partition."""
    return (
        rdd.glom()
        .map(lambda items: (np.asarray(measure(items), float).tobytes(),))
        .toDF(f"{SUMS} binary")
    )


def _sum_runs(rows: DataFrame, by: Sequence[str], measure: Measure) -> DataFrame:
    """Compute one partial sum vector per run of consecutive equal keys within each partition."""

    def split_by_key(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = [batch[name].to_numpy(zero_copy_only=False) for name in by]
            boundaries = (
                np.flatnonzero(
                    np.any([values[1:] != values[:-1] for values in keys], axis=0)
                )
                + 1
            )
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield [batch[name][start] for name in by], batch[start:end]

    def sum_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, group in groupby(split_by_key(batches), itemgetter(0)):
            total = sum(np.asarray(measure(batch), float) for _, batch in group)
            yield pa.record_batch(
                [pa.array([value]) for value in (*key, total.tobytes())], [*by, SUMS]
            )

    return rows.mapInArrow(
        sum_batches,
        ", ".join(
            [*(f"{name} {dict(rows.dtypes)[name]}" for name in by), f"{SUMS} binary"]
        ),
    )


def _add_vectors(partial: pa.RecordBatch) -> np.ndarray:
    return sum(np.frombuffer(vector.as_buffer()) for vector in partial[SUMS])
