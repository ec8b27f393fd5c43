"""Split quotas across shards using a tree of multivariate hypergeometric draws, built from column expressions.

This is equivalent to randomly permuting all blocks and partitioning them into shards, but operates only on counts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tidewatt.llm.expressions import let, integer_divide

# Less than 1e-20 of the probability mass lies further than _TAIL_WIDTH * sqrt(draws) from the mean.
_TAIL_WIDTH = 5
# Maximum number of sources in the group held by one node row. Group totals are sampled first, then split within groups.
_SOURCES_PER_GROUP = 1024
_LEVELS_PER_SHUFFLE = 6


def split_quotas(
    quotas: DataFrame,
    n_shards: int,
    seed: int,
    persist: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Split each ``source_no``'s ``quota`` of draws across shards. ``persist`` stores DataFrames that are read twice.

    Returns ``shard``, ``source_no`` and the range of draws assigned to the shard: ``count`` draws starting at
    ``first``. A source's ranges cover its quota exactly, and shard totals differ by at most one.
    """
    return _build_tree_levels(
        quotas.filter("quota > 0"), n_shards, seed, persist, tier=0
    )[-1].select("shard", inline("ranges"))


def _build_tree_levels(
    quotas: DataFrame,
    n_shards: int,
    seed: int,
    persist: Callable[[DataFrame], DataFrame],
    tier: int,
) -> list[DataFrame]:
    """Return the nodes of each tree level. Multiple source groups recursively become the sources of the next tier."""
    groups = quotas.groupBy(
        integer_divide(col("source_no"), _SOURCES_PER_GROUP).alias("family")
    )
    group_levels = None
    if not quotas.filter(col("source_no") >= _SOURCES_PER_GROUP).isEmpty():
        group_levels = _build_tree_levels(
            groups.sum("quota").toDF("source_no", "quota"),
            n_shards,
            seed,
            persist,
            tier + 1,
        )

    source_range = struct(
        "source_no", lit(0).cast("bigint").alias("first"), col("quota").alias("count")
    )
    roots = groups.agg(sort_array(collect_list(source_range)).alias("ranges"))
    levels = [
        roots.withColumns(
            {"shard": lit(0).cast("bigint"), "n_shards": lit(n_shards).cast("bigint")}
        )
    ]
    children = inline(
        _split_node(
            *map(col, ["ranges", "shard", "n_shards", "draws"]), lit(f"{seed} {tier}")
        )
    )
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = levels[-1].withColumn("draws", lit(None).cast("bigint"))
        if group_levels:
            group_ranges = group_levels[level].select(
                "shard", "n_shards", inline("ranges")
            )
            left_counts = group_ranges.selectExpr(
                "source_no AS family", "shard", "n_shards AS n_left", "count"
            )
            parents = nodes.withColumn("n_left", expr("n_shards div 2"))
            nodes = parents.join(
                left_counts, ["family", "shard", "n_left"], "left"
            ).withColumn("draws", zeroifnull("count"))
        nodes = nodes.select("family", children)
        if level % _LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition("family", "shard")
        levels.append(persist(nodes) if tier else nodes)
    return levels


def sample_hypergeometric(
    successes: Column, total: Column, draws: Column, uniform: Column
) -> Column:
    """Sample how many of ``draws`` from ``total`` items are among the ``successes``, by inverting the CDF."""
    mean = successes * (draws / greatest(total, lit(1)))
    half_width = _TAIL_WIDTH * sqrt(
        least(successes, total - successes, draws, total - draws)
    )
    low = greatest(lit(0), draws - (total - successes), floor(mean - half_width))
    high = least(successes, draws, ceil(mean + half_width))

    def accumulate_mass(start: Column, target: Column) -> Column:
        """Sum probabilities, relative to that of ``start``, until the cumulative mass exceeds ``target``."""

        def step(state: Column, value: Column) -> Column:
            ratio = (
                (successes - value)
                / (value + 1)
                * ((draws - value) / (total - successes - draws + value + 1))
            )
            next_state = _named_struct(
                value=value,
                mass=state["mass"] + state["next"],
                next=state["next"] * ratio,
            )
            return when(state["mass"] > target, state).otherwise(next_state)

        return aggregate(
            sequence(start, high),
            _named_struct(value=start, mass=lit(0.0), next=lit(1.0)),
            step,
        )

    def invert_cdf(start: Column) -> Column:
        return let(
            uniform * accumulate_mass(start, lit(float("inf")))["mass"],
            lambda target: accumulate_mass(start, target)["value"],
        )

    return let(low, invert_cdf)


def _split_node(
    ranges: Column, shard: Column, n_shards: Column, left_draws: Column, seed: Column
) -> Column:
    """Split a node into two children, dropping empty ones.

    The left child samples ``left_draws`` blocks, or its proportional share if that is null, one source at a time.
    """
    n_left = integer_divide(n_shards, 2)

    def sample_source(state: Column, source_range: Column) -> Column:
        hashed = xxhash64(seed, shard, n_shards, source_range["source_no"])
        sampled = sample_hypergeometric(
            source_range["count"],
            state["total"],
            state["draws"],
            shiftrightunsigned(hashed, 11) / 2**53,
        )
        return let(
            sampled,
            lambda count: _named_struct(
                total=state["total"] - source_range["count"],
                draws=state["draws"] - count,
                got=array_append(state["got"], count),
            ),
        )

    def sample_left_counts(total: Column) -> Column:
        share = integer_divide(total, n_shards) * n_left + integer_divide(
            total % n_shards * n_left, n_shards
        )
        draws = coalesce(left_draws, share)
        return aggregate(
            ranges,
            _named_struct(total=total, draws=draws, got=array().cast("array<bigint>")),
            sample_source,
        )["got"]

    def build_children(left_counts: Column) -> Column:
        def slice_range(source_range: Column, offset: Column, count: Column) -> Column:
            return _named_struct(
                source_no=source_range["source_no"],
                first=source_range["first"] + offset,
                count=count,
            )

        def build_node(
            first_shard: Column, shard_count: Column, child_ranges: Column
        ) -> Column:
            return _named_struct(
                shard=first_shard,
                n_shards=shard_count,
                ranges=F.filter(child_ranges, lambda r: r["count"] > 0),
            )

        left = zip_with(
            ranges, left_counts, lambda r, count: slice_range(r, lit(0), count)
        )
        right = zip_with(
            ranges,
            left_counts,
            lambda r, count: slice_range(r, count, r["count"] - count),
        )
        children = array(
            build_node(shard, n_left, left),
            build_node(shard + n_left, n_shards - n_left, right),
        )
        return F.filter(children, lambda child: size(child["ranges"]) > 0)

    total = aggregate(
        ranges["count"], lit(0).cast("bigint"), lambda acc, count: acc + count
    )
    return let(let(total, sample_left_counts), build_children)


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
