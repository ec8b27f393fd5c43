"""Hard negative mining for contrastive training, using a secondary sort on pair scores.

Each pair is encoded as a binary key that sorts by anchor, descending score and id. The shuffle sorts the keys, and a
single pass opens a score window at each positive and fills it with the negatives that follow.

Anchors are broadcast in blocks of bounded size, so scoring needs no shuffle of the vectors. Each task emits only its
local top-k pairs for the anchor's label and for each window. An initial scan determines the window bounds. A pair is
pruned only when at least k others outrank it, so the result is exact.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, collect_list, desc, row_number, size, xxhash64

from tidewatt.llm.best_pairs import (
    SCORE_LIMIT,
    Leaders,
    Vectors,
    quantise,
    update_top_candidates,
)
from tidewatt.llm.expressions import integer_divide
from tidewatt.llm.rows import (
    hash_range_bucket,
    deduplicate_by_key,
    stepwise,
    with_prefix_sum,
)
from tidewatt.sources.workspace import materialize

BLOCK_BYTES = 32 << 20
_TRIPLET_SCHEMA = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
_PAIR_SCHEMA = "anchor_id bigint, score bigint, is_negative boolean, vec_id bigint"
# Sort key layout: anchor_id, descending score, is_negative, vec_id. Positives must sort before negatives with the same
# score, because a window's upper bound is inclusive.
_KEY, _SIGN = ">QQ?Q", 1 << 63


@dataclass(frozen=True)
class MiningSettings:
    """Settings for hard negative mining.

    A negative must score between ``least_percent`` and 100 percent of its positive's score. Vector components are
    quantised as floor(``scale`` * x).
    """

    n_positives: int = 5
    n_negatives: int = 5
    least_percent: int = 80
    scale: float = 256

    def __post_init__(self):
        if (
            min(self.n_positives, self.n_negatives) < 1
            or not 0 <= self.least_percent <= 100
        ):
            raise ValueError(
                "the counts must be positive, and the percentage between 0 and 100"
            )

    def floor(self, score: np.ndarray | int) -> np.ndarray | int:
        """Return the lower bound of a positive's score window, avoiding integer overflow."""
        return (
            score // 100 * self.least_percent
            - (score % 100 * self.least_percent) // -100
        )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    settings: MiningSettings = MiningSettings(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Mine (anchor, positive, negative) triplets from labelled embeddings.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Input rows have a ``vec_id``, an integer ``label`` and an ``embedding``. For each anchor, they are ranked by
    descending inner product of the quantised vectors, with ties broken by ascending id. The positives are the top rows
    with the anchor's label, excluding the anchor itself. Each positive is paired with the top rows of other labels
    within its score window; the window is empty if the positive scores below zero.

    Rows are dropped if their id, label or vector is null, if a component is null or not finite, or if the squared norm
    of the quantised vector reaches 2^62, where scores could overflow. Only vectors of the same dimension are compared,
    and empty vectors score 0. Rows are deduplicated by id, keeping the greatest vector and label. Other columns are
    used only by ``is_anchor``. The result is empty if the input is empty or has no anchors.
    """
    spark = embeddings.sparkSession
    bigint_cols = [col(name).cast("bigint") for name in ("vec_id", "label")]
    non_null = embeddings.select(
        *bigint_cols, "embedding", is_anchor.eqNullSafe(True).alias("is_anchor")
    ).dropna()
    vectors = deduplicate_by_key(non_null, "vec_id", "embedding", "label")
    with stepwise(spark) as scratch:
        anchors = scratch.store(
            _assign_blocks(
                scratch.store(vectors.filter("is_anchor")), settings, block_bytes
            )
        )
        paths = [
            scratch.path()
            for _ in range(anchors.selectExpr("nvl(max(block), 0) + 1").first()[0])
        ]
        for block_id, path in enumerate(paths):
            block = (
                anchors.filter(col("block") == block_id)
                .toArrow()
                .sort_by("vec_id")
                .combine_chunks()
            )
            _mine_block(block, vectors.drop("is_anchor"), settings, path)
        return materialize(spark.read.schema(_TRIPLET_SCHEMA).parquet(*paths))


def encode_sort_key(
    anchor_id: int, score: int, is_negative: bool, vec_id: int
) -> bytes:
    """Encode a pair as bytes that sort by anchor, descending score, positives first, then id."""
    return struct.pack(
        _KEY, _SIGN + anchor_id, _SIGN - score, is_negative, _SIGN + vec_id
    )


def unpack_key(key: bytes) -> tuple[int, int, bool, int]:
    """Decode a key produced by :func:`encode_sort_key`."""
    anchor_id, score, is_negative, vec_id = struct.unpack(_KEY, key)
    return anchor_id - _SIGN, _SIGN - score, is_negative, vec_id - _SIGN


def sweep_windows(
    keys: Iterable[bytes], settings: MiningSettings
) -> Iterator[tuple[int, ...]]:
    """Yield triplets from sorted keys, keeping only the current anchor's open windows and their counts in memory."""
    for anchor_id, pairs in groupby(map(unpack_key, keys), itemgetter(0)):
        n_opened, window_counts = 0, {}
        for _, score, is_negative, vec_id in pairs:
            if is_negative:
                window_counts = {
                    (positive_id, positive_score): rank + 1
                    for (positive_id, positive_score), rank in window_counts.items()
                    if rank < settings.n_negatives
                    and score >= settings.floor(positive_score)
                }
                for (positive_id, positive_score), rank in window_counts.items():
                    yield anchor_id, positive_id, rank, vec_id, positive_score, score
            elif n_opened < settings.n_positives:
                n_opened, window_counts[vec_id, score] = n_opened + 1, 0


def _assign_blocks(
    anchors: DataFrame, settings: MiningSettings, block_bytes: int
) -> DataFrame:
    """Assign each anchor to a ``block``.

    A block's quantised vectors and top-k buffers use at most ``block_bytes`` per task, plus the size of one anchor.
    """
    n_bytes = 8 * size("embedding") + 24 * settings.n_positives * (
        settings.n_negatives + 2
    )
    id_hash = xxhash64("vec_id")
    with_offsets = with_prefix_sum(
        anchors,
        "offset",
        n_bytes,
        [],
        hash_range_bucket(anchors.sparkSession, id_hash),
        [id_hash, "vec_id"],
    )
    return with_offsets.select(
        "vec_id",
        "label",
        "embedding",
        integer_divide(col("offset"), block_bytes).alias("block"),
    )


def _mine_block(
    block: pa.Table, vectors: DataFrame, settings: MiningSettings, path: str
) -> None:
    spark = vectors.sparkSession
    anchors_bc = spark.sparkContext.broadcast(
        list(map(tuple, quantise(block.to_batches(), settings.scale)))
    )
    positive_scores_bc = spark.sparkContext.broadcast(
        _positive_scores(
            _top_candidate_pairs(vectors, anchors_bc, None, settings), settings
        )
    )
    keyed = _top_candidate_pairs(
        vectors, anchors_bc, positive_scores_bc, settings
    ).rdd.map(lambda pair: (encode_sort_key(*pair), None))
    by_anchor = keyed.repartitionAndSortWithinPartitions(
        keyed.getNumPartitions() or 1, lambda key: zlib.crc32(key[:8])
    )
    triplets = by_anchor.keys().mapPartitions(partial(sweep_windows, settings=settings))
    spark.createDataFrame(triplets, _TRIPLET_SCHEMA, verifySchema=False).write.parquet(
        path
    )
    anchors_bc.destroy()
    positive_scores_bc.destroy()


def _positive_scores(
    pairs: DataFrame, settings: MiningSettings
) -> dict[int, list[int]]:
    """Collect the scores of the top positives for each anchor in a block."""
    rank = row_number().over(Window.partitionBy("anchor_id").orderBy(desc("score")))
    positives = pairs.withColumn("rank", rank).filter(
        col("rank") <= settings.n_positives
    )
    return dict(positives.groupBy("anchor_id").agg(collect_list("score")).collect())


def _top_candidate_pairs(
    vectors: DataFrame,
    anchors_bc: Broadcast,
    positive_scores_bc: Broadcast | None,
    settings: MiningSettings,
) -> DataFrame:
    """Return each task's top-k positives and, if ``positive_scores_bc`` is given, its top-k negatives per window."""

    def create_buffers(anchor_batch: tuple) -> list[Leaders]:
        anchors = Vectors(*anchor_batch)
        positives = Leaders.of_own_label(anchors, settings.n_positives)
        if positive_scores_bc is None:
            return [positives]
        upper_bounds = np.full((len(anchors.ids), settings.n_positives), -SCORE_LIMIT)
        for row, anchor_id in zip(upper_bounds, anchors.ids.tolist(), strict=True):
            positive_scores = positive_scores_bc.value.get(anchor_id, [])
            row[: len(positive_scores)] = positive_scores
        lower_bounds = settings.floor(upper_bounds)
        lower_bounds[lower_bounds > upper_bounds] = SCORE_LIMIT
        return [
            positives,
            Leaders(anchors, False, settings.n_negatives, lower_bounds, upper_bounds),
        ]

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer_groups = list(map(create_buffers, anchors_bc.value))
        update_top_candidates(buffer_groups, batches, settings.scale)
        for buffers in buffer_groups:
            for top_k in buffers:
                anchor_ids, scores, ids = map(np.ascontiguousarray, top_k.pairs())
                is_negative = np.full(len(ids), not top_k.same_label)
                yield pa.record_batch(
                    {
                        "anchor_id": anchor_ids,
                        "score": scores,
                        "is_negative": is_negative,
                        "vec_id": ids,
                    }
                )

    return vectors.mapInArrow(score_partition, _PAIR_SCHEMA)
