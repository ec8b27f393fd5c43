"""DataFrame helpers shared by the corpus operators. All of them avoid sending a hot key to a single task."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    max_by,
    shiftright,
    struct,
    to_json,
)

from tidewatt.sources.workspace import Scratch

# Each per-document decision is a few numbers, so this limit corresponds to a broadcast of about 50 MB.
MAX_BROADCAST_DECISIONS = 1_000_000
_STEP_SETTINGS = {
    # Steps never reuse shuffle files from earlier steps.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A Python worker holds two batches at a time, outside Spark-managed memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}
_SETTINGS_LOCK = Lock()
# One entry per active operator in a session, holding the session's settings from before the first operator started.
_ACTIVE_SESSION_SETTINGS: dict[SparkSession, list[dict[str, str]]] = {}


class StepScratch(Scratch):
    """Scratch space that can coalesce narrow tables to avoid writing one small file per shuffle partition."""

    _max_files: int | None = None

    def size_like(self, reference_df: DataFrame) -> None:
        """Cap files per write at a stored table's file count (which scales with the data) or core count, if larger."""
        self._max_files = max(
            len(reference_df.inputFiles()), self.spark.sparkContext.defaultParallelism
        )

    def in_few_files(self, df: DataFrame) -> DataFrame:
        """Coalesce to the file limit, if set. Tasks read shuffle partitions sequentially, so need no extra memory."""
        return df.coalesce(self._max_files) if self._max_files else df

    def store(self, df: DataFrame) -> DataFrame:
        """Coalesce with :meth:`in_few_files` and write the result to truncate its lineage."""
        return super().store(self.in_few_files(df))


@contextmanager
def stepwise(spark: SparkSession) -> Iterator[StepScratch]:
    """Provide scratch space and Spark settings for an operator that materializes each step.

    The settings are session-wide, so when operators run concurrently, the last one to exit restores them.
    """
    with _SETTINGS_LOCK:
        conf_stack = _ACTIVE_SESSION_SETTINGS.setdefault(spark, [])
        conf_stack.append(
            conf_stack[0]
            if conf_stack
            else {name: spark.conf.get(name) for name in _STEP_SETTINGS}
        )
        for name, value in _STEP_SETTINGS.items():
            spark.conf.set(name, value)
    try:
        with StepScratch(spark) as scratch:
            yield scratch
    finally:
        with _SETTINGS_LOCK:
            original_conf = conf_stack.pop()
            if not conf_stack:
                del _ACTIVE_SESSION_SETTINGS[spark]
                for name, value in original_conf.items():
                    spark.conf.set(name, value)


def deduplicate_by_key(df: DataFrame, key: str, *order_cols: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``order_cols`` for each key.

    Keys are almost always unique, so check for duplicates first, which only scans the key column.
    """
    keyed_df = df.filter(isnotnull(key))
    if keyed_df.groupBy(col(key).alias("key")).count().filter("count > 1").isEmpty():
        return keyed_df
    row_struct = struct("*")
    ranked_df = keyed_df.select(
        key,
        row_struct.alias("row"),
        struct(*order_cols, to_json(row_struct)).alias("rank"),
    )
    return (
        ranked_df.groupBy(key).agg(max_by("row", "rank").alias("row")).select("row.*")
    )


def texts_by_id(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return one row per ``doc_id`` with ``text`` as UTF-8 bytes (empty if null), plus any ``extra_cols``."""
    text = coalesce("text", lit("")).cast("binary").alias("text")
    return deduplicate_by_key(
        documents.select(col("doc_id").cast("bigint"), text, *extra_cols),
        "doc_id",
        "text",
    )


def broadcast_if_small(decisions: DataFrame, n_entries: Column | int = 1) -> DataFrame:
    """Add a broadcast hint to a stored decisions table if it is small enough, to avoid a shuffle join with documents.

    ``n_entries`` is the number of decisions per row. Spark's auto-broadcast threshold does not account for the much
    higher cost of shuffling the texts.
    """
    total = decisions.agg(F.sum(lit(n_entries))).first()[0] or 0
    return broadcast(decisions) if total <= MAX_BROADCAST_DECISIONS else decisions


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by ``key`` so that the result can be joined back to skewed data.

    Spark only splits skewed join partitions if it shuffles both sides for that join. Also grouping by the key's hash
    leaves the groups unchanged, but prevents the join from reusing the aggregate's partitioning.
    """
    return (
        df.groupBy(key, F.hash(key).alias("key_hash")).agg(*aggregates).drop("key_hash")
    )


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    amount: Column,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add the exclusive prefix sum of ``amount``, partitioned by non-null ``keys`` and sorted by ``order_by``.

    ``bucket`` splits the sort order into contiguous ranges. Each bucket is sorted independently, and only the bucket
    totals are combined.
    """

    def prefix_sum(
        value: Column | str,
        partition_cols: Sequence[str],
        order_cols: Sequence[Column | str],
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(value).over(window), lit(0))

    bucketed_df = df.withColumn("slab", bucket)
    bucket_keys = [*keys, "slab"]
    totals_df = bucketed_df.groupBy(*bucket_keys).agg(F.sum(amount).alias("slab_total"))
    bucket_offsets_df = totals_df.select(
        *bucket_keys, prefix_sum("slab_total", keys, ["slab"]).alias("slab_base")
    )
    offset = col("slab_base") + prefix_sum(amount, bucket_keys, order_by)
    return bucketed_df.join(bucket_offsets_df, bucket_keys).select(
        *df.columns, offset.alias(output_col)
    )


def hash_range_bucket(spark: SparkSession, hash_col: Column) -> Column:
    """Range-bucket a 64-bit hash by its leading bits, using enough bits for a few buckets per shuffle partition."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return shiftright(hash_col, 64 - (2 * n_partitions).bit_length())
