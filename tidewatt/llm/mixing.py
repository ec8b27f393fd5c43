"""Mix the sources of a corpus to target weights and distribute the result over shuffled shards.

Each source's documents are concatenated in random order, repeated for as many epochs as its target requires, and split
into fixed-size blocks, giving the source an exact block quota. A tree of hypergeometric draws splits the quotas across
shards, a permutation maps the draws to blocks without replacement, and each shard shuffles its documents. Documents
are never split: each is assigned to the block that contains its midpoint.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log1p,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tidewatt.llm.expressions import index_range, integer_divide, words
from tidewatt.llm.hypergeometric import split_quotas
from tidewatt.llm.rows import (
    hash_range_bucket,
    deduplicate_by_key,
    stepwise,
    broadcast_if_small,
    with_prefix_sum,
)
from tidewatt.sources.workspace import Scratch, materialize

# Maps a source's name and zero-based index (ordered by name, nulls last) to its weight.
Weights = Callable[[Column, Column], Column]

# The largest prime below 2^63. It is coprime to every quota, so multiplying by it permutes the blocks.
_PRIME = 2**63 - 25


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``share`` times the corpus word count, with each source capped at ``max_epochs`` epochs."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1 << 12
    shard_words: int = 1 << 22
    seed: int = 1

    def __post_init__(self):
        if (
            self.share < 0
            or min(self.max_epochs, self.block_words, self.shard_words) < 1
        ):
            raise ValueError(
                "the share must not be negative, and epochs, blocks and shards need a positive size"
            )


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weights:
    """Return a function that looks up weights by source name, falling back to ``default_weight``."""

    def get_weight(source: Column, _: Column) -> Column:
        cases = (
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return coalesce(*cases, lit(default_weight))

    return get_weight


def cyclic_weights(weights: Sequence[float]) -> Weights:
    """Return a function that assigns ``weights`` round-robin to the sources, ordered by name."""
    return lambda _, index: lit([float(weight) for weight in weights])[
        index % len(weights)
    ]


def plan_mix(
    documents: DataFrame, weights: Weights, settings: MixSettings | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken`` and ``places``.

    Sizes are in words. The word budget is allocated to sources by weight, and any excess over a source's cap is
    redistributed to the others by weight. ``places`` lists the ``shard`` and ``position`` of every copy of the
    document, and ``taken`` is their total word count. Each source is within half a document of its ``target``. The
    result does not depend on row order or partitioning.

    A null source is treated as a regular source. Sources without a positive weight and documents without words are
    not sampled. Rows with a null id are dropped, and the rest are deduplicated by id, keeping the greatest text and
    then source. Other columns are ignored. Long texts are never truncated. Empty input returns an empty result.
    """
    settings = settings or MixSettings()
    spark = documents.sparkSession
    deduplicated = deduplicate_by_key(
        documents.select("doc_id", "source", "text"), "doc_id", "text", "source"
    )
    with stepwise(spark) as scratch:
        source_key = struct(
            isnull("source").alias("is_null"), coalesce("source", lit("")).alias("text")
        )
        size = F.size(words(col("text"))).cast("bigint")
        sizes = scratch.store(
            deduplicated.select(
                "doc_id", "source", source_key.alias("name"), size.alias("size")
            )
        )
        sources = scratch.store(
            _with_targets(_weighted_sources(sizes, weights, scratch), settings)
        )
        doc_stats = scratch.store(sizes.join(sources, "name").drop("name"))

        n_words = sources.agg(F.sum(ceil("target"))).first()[0] or 0
        n_shards = max(1, math.ceil(n_words / settings.shard_words))
        ranges = scratch.store(
            split_quotas(sources, n_shards, settings.seed, scratch.store)
        )
        draws = ranges.selectExpr(
            "shard", "source_no", "explode(sequence(first, first + count - 1)) AS draw"
        )
        assigned = _explode_epochs(doc_stats, settings).join(
            draws, ["source_no", "draw"]
        )

        sort_hash = xxhash64(lit(settings.seed), "doc_id", "epoch")
        position = (
            row_number().over(
                Window.partitionBy("shard").orderBy(sort_hash, "doc_id", "epoch")
            )
            - 1
        )
        positioned = assigned.select(
            "doc_id", struct("shard", position.alias("position")).alias("place")
        )
        placements = positioned.groupBy("doc_id").agg(
            sort_array(collect_list("place")).alias("places")
        )
        plan = doc_stats.join(placements, "doc_id", "left").withColumn(
            "places", coalesce("places", array())
        )
        sampled_words = (col("size") * F.size("places")).alias("taken")
        return materialize(
            plan.select(
                "doc_id",
                "source",
                "size",
                "source_size",
                "target",
                sampled_words,
                "places",
            )
        )


def mix_sources(
    documents: DataFrame, weights: Weights, settings: MixSettings | None = None
) -> DataFrame:
    """Apply :func:`plan_mix` and return one row per sampled copy of a document, with all input columns.

    Each shard is a single partition in shuffled order, and this layout is preserved on write.
    """
    placements = plan_mix(documents, weights, settings).select(
        "doc_id", inline("places")
    )
    rows = deduplicate_by_key(documents, "doc_id", "text", "source").select(
        "doc_id", struct("*").alias("row")
    )
    n_shards = (placements.agg(F.max("shard")).first()[0] or 0) + 1
    shards = rows.join(broadcast_if_small(placements), "doc_id").repartitionById(
        n_shards, col("shard").cast("int")
    )
    return shards.sortWithinPartitions("position").select("row.*")


def _weighted_sources(
    sizes: DataFrame, weights: Weights, scratch: Scratch
) -> DataFrame:
    totals = scratch.store(
        sizes.groupBy("name", "source").agg(F.sum("size").alias("source_size"))
    )
    partitioned = scratch.store(
        totals.repartitionByRange("name").withColumn("range_no", spark_partition_id())
    )
    indexed = with_prefix_sum(
        partitioned, "source_no", lit(1), [], col("range_no"), ["name"]
    )
    weight = greatest(weights(col("source"), col("source_no")).cast("double"), lit(0.0))
    return scratch.store(
        indexed.select("name", "source_no", "source_size", weight.alias("weight"))
    )


def _with_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add each source's ``target`` word count and block ``quota`` using weighted water-filling.

    As the level (words per unit of weight) rises, sources saturate in order of cap / weight. Assuming that a prefix of
    that order is saturated gives a lower bound on the level. The bound is exact for the correct prefix, so the level
    is the maximum over all prefixes.
    """
    cap = col("source_size") * settings.max_epochs
    budget = settings.share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    eligible = sources.filter("weight > 0").withColumn("room", cap / col("weight"))
    bucket = floor(16 * log1p("room"))
    sort_keys = [col("room"), col("source_no")]
    prefix_caps = with_prefix_sum(eligible, "filled", cap, [], bucket, sort_keys)
    suffix_weights = with_prefix_sum(
        eligible, "later_weight", col("weight"), [], -bucket, [-k for k in sort_keys]
    )
    levels = prefix_caps.join(
        suffix_weights.select("source_no", "later_weight"), "source_no"
    )
    level = (
        levels.agg(
            F.max((budget - col("filled")) / (col("weight") + col("later_weight")))
        ).first()[0]
        or 0.0
    )
    targets = sources.withColumn(
        "target", least(level * col("weight"), cap.cast("double"))
    )
    return targets.withColumn("quota", ceil(col("target") / settings.block_words))


def _explode_epochs(doc_stats: DataFrame, settings: MixSettings) -> DataFrame:
    """Return one row per document and ``epoch`` whose midpoint is within the target, with its block's ``draw``."""
    sort_hash = xxhash64(lit(settings.seed), "doc_id")
    bucket = hash_range_bucket(doc_stats.sparkSession, sort_hash)
    sort_keys = [sort_hash, "doc_id"]
    offsets = with_prefix_sum(
        doc_stats.filter("size > 0"),
        "start",
        col("size"),
        ["source_no"],
        bucket,
        sort_keys,
    )
    epochs = offsets.withColumn(
        "epoch", explode(index_range(ceil(col("target") / col("source_size"))))
    )
    twice_midpoint = 2 * (col("epoch") * col("source_size") + col("start")) + col(
        "size"
    )
    block = integer_divide(twice_midpoint, 2 * settings.block_words).cast(
        "decimal(18, 0)"
    )
    draw = pmod(
        block * _PRIME + xxhash64(lit(settings.seed), "source_no"), "quota"
    ).cast("bigint")
    return epochs.filter(twice_midpoint < 2 * col("target")).select(
        "doc_id", "epoch", "source_no", draw.alias("draw")
    )
