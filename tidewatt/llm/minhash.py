"""Group near-duplicate documents using MinHash with LSH banding.

Documents with the same MinHash values in a band share a bucket. A pair from a bucket gets an edge if its signatures
agree closely enough and its full shingle sets then meet the similarity threshold. A skewed bucket can hold a third of
the corpus, so its pairs are never fully materialised:

1. Documents with identical shingle sets are deduplicated to the one with the smallest id.
2. Every member of a bucket is compared with the bucket's first member. This takes linear time and connects nearly
   all documents that can be connected.
3. A bucket that still spans several components is unresolved. A document is pruned from these buckets if too few of
   its shingles occur in other components to form an edge, as with pages that share only boilerplate.
4. All remaining cross-component pairs are compared in tiles (pairs of blocks) of bounded size.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tidewatt.llm.components import connected_components, with_component
from tidewatt.llm.expressions import index_range
from tidewatt.llm.rows import (
    deduplicate_by_key,
    aggregate_for_skew_join,
    stepwise,
    texts_by_id,
    broadcast_if_small,
)
from tidewatt.llm.signatures import (
    SKETCH_SCHEMA,
    MinHashSettings,
    link_tiles,
    sketch,
    text_to_shingles,
)
from tidewatt.sources.workspace import Scratch, materialize

# Approximate number of shingles per block (one side of a tile). Each document counts as at least 1/1024 of a block.
BLOCK_SHINGLES = 1 << 20


def near_duplicate_groups(
    documents: DataFrame,
    settings: MinHashSettings | None = None,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Group near-duplicates, returning each document's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    A document's shingle set holds 64-bit hashes of the distinct word n-grams (n = ``shingle_words``) in its full text,
    with ASCII letters lowercased. A shorter text is a single shingle. Null or blank text has an empty set and matches
    nothing. ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``.

    Rows with a null id are dropped, and the rest are deduplicated by id, keeping the greatest text. Other columns are
    ignored. Empty input produces an empty result.
    """
    settings = settings or MinHashSettings()
    texts = texts_by_id(documents)
    with stepwise(documents.sparkSession) as scratch:
        sketches = scratch.store(
            texts.mapInArrow(partial(sketch, settings=settings), SKETCH_SCHEMA)
        )
        scratch.size_like(sketches)
        canonical_ids = scratch.store(_with_canonical_id(sketches))
        unique_sketches = sketches.join(
            canonical_ids.filter("doc_id = original AND n_shingles > 0"),
            "doc_id",
            "left_semi",
        )
        members = scratch.store(_candidate_buckets(unique_sketches))

        candidates = sketches.select("doc_id", "n_shingles", "signature").join(
            members, "doc_id", "left_semi"
        )
        schema = f"{candidates.schema.toDDL()}, shingles array<bigint>"
        with_texts = candidates.join(texts, "doc_id")
        shingle_sets = scratch.store(
            with_texts.mapInArrow(partial(text_to_shingles, settings=settings), schema)
        )

        components = connected_components(
            _edges_to_first_member(members, shingle_sets, settings), scratch
        )
        extra_edges = scratch.store(
            _remaining_edges(
                members, shingle_sets, components, settings, block_shingles, scratch
            )
        )
        if not extra_edges.isEmpty():
            components = connected_components(extra_edges.union(components), scratch)
        grouped = with_component(
            canonical_ids, "original", components
        ).withColumnRenamed("component", "component_id")
        groups = grouped.selectExpr(
            "doc_id", "n_shingles", "component_id", "doc_id = component_id AS kept"
        )
        return materialize(scratch.in_few_files(groups))


def drop_near_duplicates(
    documents: DataFrame, settings: MinHashSettings | None = None
) -> DataFrame:
    """Keep the document with the smallest id in each of the :func:`near_duplicate_groups`, with all its columns."""
    duplicate_ids = (
        near_duplicate_groups(documents, settings).filter("NOT kept").select("doc_id")
    )
    return deduplicate_by_key(documents, "doc_id", "text").join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    )


def _with_canonical_id(sketches: DataFrame) -> DataFrame:
    """Map each document to its ``original``: the smallest id with the same non-empty shingle set, or its own id."""
    min_ids = aggregate_for_skew_join(
        sketches.filter("n_shingles > 0"), "digest", F.min("doc_id").alias("first")
    )
    joined = sketches.join(min_ids, "digest", "left")
    return joined.select(
        "doc_id", "n_shingles", coalesce("first", "doc_id").alias("original")
    )


def _candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, with each bucket's ``first`` member and ``n_members``."""
    members = sketches.select("doc_id", explode("buckets").alias("bucket"))
    buckets = aggregate_for_skew_join(
        members, "bucket", F.min("doc_id").alias("first"), count("*").alias("n_members")
    )
    return members.join(buckets.filter("n_members > 1"), "bucket")


def _edges_to_first_member(
    members: DataFrame, shingle_sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return verified edges ``(a, b)`` between each bucket's members and its first member."""

    def build_join_side(name: str) -> DataFrame:
        return shingle_sets.select(
            col("doc_id").alias(name), struct(*shingle_sets.columns).alias(f"of_{name}")
        )

    pairs = (
        members.filter("doc_id <> first")
        .selectExpr("doc_id AS a", "first AS b")
        .distinct()
    )
    n_matching_hashes = size(
        array_remove(
            zip_with("of_a.signature", "of_b.signature", lambda x, y: x == y), False
        )
    )
    overlap = size(array_intersect("of_a.shingles", "of_b.shingles")).cast("bigint")
    is_similar = settings.reaches_threshold(
        overlap, col("of_a.n_shingles") + col("of_b.n_shingles") - overlap
    )
    joined = pairs.join(build_join_side("b"), "b").join(build_join_side("a"), "a")
    return joined.filter(
        when(n_matching_hashes >= settings.least_agreement, is_similar)
    ).select("a", "b")


def _remaining_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    components: DataFrame,
    settings: MinHashSettings,
    block_shingles: int,
    scratch: Scratch,
) -> DataFrame:
    """Find cross-component edges ``(a, b)`` among pairs in which neither document is its bucket's first member."""
    labelled = with_component(
        members.filter("n_members > 2 AND doc_id <> first"), "doc_id", components
    )
    unresolved = scratch.store(
        _filter_cross_component_keys(
            labelled.select("bucket", "doc_id", "component"), "bucket"
        )
    )
    candidates = _filter_by_min_overlap(
        shingle_sets.join(
            unresolved.select("doc_id", "component").distinct(), "doc_id"
        ),
        settings,
    )
    weights = candidates.select(
        "doc_id", greatest("n_shingles", lit(block_shingles // 1024)).alias("weight")
    )
    bucket_groups = scratch.store(
        _group_buckets_by_component(scratch.store(unresolved.join(weights, "doc_id")))
    )
    tiles = (
        _build_block_pairs(bucket_groups, block_shingles)
        .join(shingle_sets, "doc_id")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiles.mapInArrow(
        partial(link_tiles, settings=settings), "a bigint, b bigint"
    )


def _filter_cross_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` occurs in more than one component."""
    key_stats = aggregate_for_skew_join(
        df, key, (F.min("component") < F.max("component")).alias("spans")
    )
    return df.join(key_stats.filter("spans"), key, "left_semi")


def _filter_by_min_overlap(
    shingle_sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Keep documents that share enough of their shingles with other components to possibly meet the threshold."""
    shingles = shingle_sets.select(
        "doc_id", "component", "n_shingles", explode("shingles").alias("shingle")
    )
    counts = (
        _filter_cross_component_keys(shingles, "shingle")
        .groupBy("doc_id", "n_shingles")
        .count()
    )
    return counts.filter(settings.reaches_threshold(col("count"), col("n_shingles")))


def _group_buckets_by_component(members: DataFrame) -> DataFrame:
    """Group unresolved buckets by their dominant (highest-weight) component, stored in ``arena``.

    That component's shingle sets are then shuffled once rather than once per band.
    """
    component_weights = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    dominant = F.max(struct("weight", "component"))["component"]
    buckets = aggregate_for_skew_join(
        component_weights,
        "bucket",
        dominant.alias("arena"),
        count("*").alias("n_components"),
    )
    joined = members.join(buckets.filter("n_components > 1"), "bucket")
    return joined.select("arena", "doc_id", "component", "weight").distinct()


def _build_block_pairs(bucket_groups: DataFrame, block_shingles: int) -> DataFrame:
    """Split each bucket group into blocks, and pair every outer block with itself and with all other blocks.

    Outer blocks hold the documents outside the group's dominant component. That component's own (inner) blocks are
    numbered last and are never paired with each other.
    """
    is_outer = col("component") != col("arena")
    block_counts = aggregate_for_skew_join(
        bucket_groups,
        "arena",
        ceil(F.sum(when(is_outer, col("weight"))) / block_shingles).alias("n_outer"),
        ceil(F.sum(when(~is_outer, col("weight"))) / block_shingles).alias("n_inner"),
    )
    n_outer = col("n_outer")
    n_inner = col("n_inner")
    id_hash = xxhash64("doc_id")
    block_pairs = bucket_groups.join(block_counts, "arena").select(
        "arena",
        "doc_id",
        "component",
        when(is_outer, pmod(id_hash, n_outer))
        .otherwise(n_outer + pmod(id_hash, n_inner))
        .alias("block"),
        explode(
            index_range(when(is_outer, n_outer + n_inner).otherwise(n_outer))
        ).alias("partner"),
    )
    return block_pairs.selectExpr(
        "xxhash64(arena, least(block, partner), greatest(block, partner)) AS tile",
        "block <= partner AS is_left",
        "block >= partner AS is_right",
        "doc_id",
        "component",
    )
