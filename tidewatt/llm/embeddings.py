"""Group near-duplicate embeddings with an exact similarity search over int8-quantised tiles.

Exact duplicates are represented by the one with the smallest id. The distinct vectors are partitioned by direction into
*cells*: narrow cones, plus one cell per dimension for unclustered vectors. Each cell is split into tiles of bounded
size. Each tile pair is compared once using only int8 codes, unless its cones are provably too far apart. A vector is
shuffled in full precision only to the tile pairs where its quantisation error bound allows a match. There are no false
negatives, but the number of dot products grows quadratically when the vectors do not cluster.
"""

import logging
import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    forall,
    greatest,
    inline,
    least,
    sha2,
    size,
    unhex,
    when,
    zeroifnull,
)

from tidewatt.llm.components import connected_components, with_component
from tidewatt.llm.cones import (
    MAX_CONES,
    fit_centroids,
    find_candidate_cone_pairs,
    with_cone,
)
from tidewatt.llm.quantised import (
    TILE_SCHEMA,
    VECTOR_OVERHEAD,
    link_suspects,
    pack_tiles,
    screen_tiles,
)
from tidewatt.llm.rows import (
    deduplicate_by_key,
    aggregate_for_skew_join,
    stepwise,
    with_prefix_sum,
)
from tidewatt.sources.tables import records_to_dataframe
from tidewatt.sources.workspace import Scratch, materialize

log = logging.getLogger(__name__)

# A tile is replicated once for every other tile, so larger tiles reduce shuffle volume. A task holds two tiles and, in
# the worst case, their vectors in double precision.
TILE_BYTES = 1 << 21
_TILE_PAIRS_PER_TASK = 16


def embedding_groups(
    embeddings: DataFrame, threshold: float = 0.95, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Group near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each vector.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``. ``n_links`` counts a
    vector's direct links, ``component_id`` is the smallest id in its connected component, and ``kept`` flags the vector
    with that id. An ``embedding`` that is null, empty or zero, or has a null or non-finite element, has no links.
    Vectors of different dimensions are never linked.

    Rows with a null id are dropped, and the rest are deduplicated by id, keeping the greatest vector. Other columns are
    ignored. Empty input produces an empty result. The percentage of tile pairs pruned is logged.
    """
    if not -1 <= threshold <= 1 or tile_bytes < 1:
        raise ValueError(
            "the threshold must be a cosine, and a tile needs a positive size"
        )
    vectors = deduplicate_by_key(
        embeddings.select(col("vec_id").cast("bigint"), "embedding"),
        "vec_id",
        "embedding",
    )
    with stepwise(embeddings.sparkSession) as scratch:
        id_mapping = scratch.store(_with_canonical_id(vectors, scratch))
        canonical_ids = id_mapping.filter(
            "vec_id = original AND n_copies IS NOT NULL"
        ).select("vec_id", "n_copies")
        assigned, cell_pairs = _assign_cells(
            vectors.join(canonical_ids, "vec_id"), threshold, tile_bytes, scratch
        )
        cells = scratch.store(_with_tile_ranges(assigned, tile_bytes))
        tile = expr("first_tile + pmod(xxhash64(vec_id), n_tiles)").alias("tile")
        tiled = assigned.join(cells, "cell").select(
            "vec_id", "embedding", "n_copies", tile
        )
        prefilter = partial(screen_tiles, threshold=threshold)
        candidates = _build_tile_pairs(tiled, cells, cell_pairs).mapInArrow(
            prefilter, "meeting bigint, vec_id bigint"
        )
        candidate_vectors = candidates.join(tiled, "vec_id")
        partitioned = candidate_vectors.repartition("meeting").sortWithinPartitions(
            "meeting", "vec_id"
        )
        verify = partial(link_suspects, threshold=threshold)
        links = scratch.store(
            partitioned.mapInArrow(verify, "vec_id bigint, n_links bigint, root bigint")
        )

        components = connected_components(
            links.selectExpr("vec_id AS a", "root AS b"), scratch
        )
        degrees = aggregate_for_skew_join(
            links.withColumnRenamed("vec_id", "original"),
            "original",
            F.sum("n_links").alias("degree"),
        )
        groups = with_component(
            id_mapping.join(degrees, "original", "left"), "original", components
        ).selectExpr(
            "vec_id",
            "coalesce(degree, 0) + coalesce(n_copies - 1, 0) AS n_links",
            "component AS component_id",
            "vec_id = component AS kept",
        )
        return materialize(groups)


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & exists(vector, lambda value: value != 0)


def _with_canonical_id(vectors: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each vector to the smallest id (``original``) and size (``n_copies``) of its exact-duplicate group.

    ``n_copies`` is null unless the vector is finite and nonzero.
    """
    vector = col("embedding")
    digest = when(_is_finite_nonzero(vector), unhex(sha2(vector.cast("string"), 256)))
    digests = scratch.store(vectors.select("vec_id", digest.alias("digest")))
    groups = aggregate_for_skew_join(
        digests, "digest", F.min("vec_id").alias("first"), count("*").alias("n_copies")
    )
    joined = digests.join(groups, "digest", "left")
    return joined.select(
        "vec_id", coalesce("first", "vec_id").alias("original"), "n_copies"
    )


def _assign_cells(
    vectors: DataFrame, threshold: float, tile_bytes: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the vectors with their ``cell``, and the (``cell``, ``other``) pairs that must be compared.

    A cone becomes a cell if it fills at least an eighth of a tile. All remaining vectors get cell id ``-dimension``.
    """
    n_bytes = F.sum(size("embedding") + VECTOR_OVERHEAD)
    dimension = size("embedding").cast("bigint")
    total, max_dim = vectors.agg(
        zeroifnull(n_bytes), zeroifnull(F.max(dimension))
    ).first()
    centroids = (
        fit_centroids(vectors, min(2 * total // tile_bytes, MAX_CONES), max_dim)
        if total > tile_bytes
        else {}
    )
    assigned = scratch.store(with_cone(vectors, centroids))
    cones = (
        assigned.filter("cone >= 0")
        .groupBy("cone")
        .agg(F.max(dimension), F.max("angle"), n_bytes.alias("n_bytes"))
    )
    large_cones = cones.filter(8 * col("n_bytes") >= tile_bytes).collect()

    radii = {cone: radius for cone, _, radius, _ in large_cones}
    pairs = [
        pair
        for group in centroids.values()
        for pair in find_candidate_cone_pairs(group, radii, threshold)
    ]
    pairs += [
        pair for cone, dim, *_ in large_cones for pair in ((cone, -dim), (-dim, cone))
    ]
    records = [{"cell": cell, "other": other} for cell, other in pairs]
    cell = when(col("cone").isin(list(radii)), col("cone")).otherwise(-dimension)
    return assigned.withColumn("cell", cell), records_to_dataframe(
        scratch.spark, records, "cell bigint, other bigint"
    )


def _with_tile_ranges(vectors: DataFrame, tile_bytes: int) -> DataFrame:
    """Return each ``cell`` with its ``dimension`` and its range of ``n_tiles`` tiles starting at ``first_tile``.

    Uses as few tiles as the size limit allows, but splits unclustered cells enough to give each core 1-2 tile pairs.
    """
    n_vectors = count("*")
    dimension = size("embedding")
    tiles_for_size = ceil(F.sum(dimension + VECTOR_OVERHEAD) / tile_bytes)
    tiles_for_cores = when(
        col("cell") < 0,
        math.isqrt(4 * vectors.sparkSession.sparkContext.defaultParallelism),
    )
    n_tiles = least(greatest(tiles_for_size, tiles_for_cores), n_vectors).alias(
        "n_tiles"
    )
    counts = vectors.groupBy("cell").agg(n_tiles, F.max(dimension).alias("dimension"))
    return with_prefix_sum(
        counts, "first_tile", col("n_tiles"), [], col("cell"), ["cell"]
    )


def _build_tile_pairs(
    tiled: DataFrame, cells: DataFrame, cell_pairs: DataFrame
) -> DataFrame:
    """Replicate each quantised tile once per ``partner``, partitioned and sorted by tile pair id (``meeting``)."""
    tile_id = explode(expr("sequence(first_tile, first_tile + n_tiles - 1)"))
    other_cells = cells.selectExpr(
        "cell AS other", "struct(first_tile, n_tiles) AS tiles"
    )
    partner_ranges = cell_pairs.union(cells.select("cell", "cell")).join(
        other_cells, "other"
    )
    adjacency = cells.join(
        partner_ranges.groupBy("cell").agg(collect_list("tiles").alias("partners")),
        "cell",
    )
    n_partners = expr("aggregate(partners, 0L, (total, one) -> total + one.n_tiles)")
    by_dimension = adjacency.groupBy("dimension").agg(
        F.sum("n_tiles"), F.sum(col("n_tiles") * (n_partners + 1))
    )
    totals = by_dimension.toDF("dimension", "n", "met").selectExpr(
        "sum(n)", "sum(met) div 2", "sum(n * (n + 1)) div 2"
    )
    n_tiles, n_candidate_pairs, n_pairs = totals.fillna(1).first()
    log.info(
        "skipped %.1f%% of %d pairs of tiles",
        100 * (1 - n_candidate_pairs / n_pairs),
        n_pairs,
    )
    n_tasks = max(
        tiled.sparkSession.sparkContext.defaultParallelism,
        n_candidate_pairs // _TILE_PAIRS_PER_TASK,
    )

    partitioned = tiled.drop("n_copies").repartitionById(
        n_tiles, col("tile").cast("int")
    )
    tiles = partitioned.sortWithinPartitions("tile", "vec_id").mapInArrow(
        pack_tiles, TILE_SCHEMA
    )
    ranges = tiles.join(
        adjacency.select(tile_id.alias("tile"), "partners"), "tile", "left"
    )
    replicas = ranges.select("tile", "packed", inline("partners")).select(
        "tile", "packed", tile_id.alias("partner")
    )
    pair_id = least("tile", "partner") * n_tiles + greatest("tile", "partner")
    return (
        replicas.withColumn("meeting", pair_id)
        .repartition(n_tasks, "meeting")
        .sortWithinPartitions("meeting")
    )
