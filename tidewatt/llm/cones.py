"""Cluster vectors by direction to prune cluster pairs that cannot reach the similarity threshold.

A *cone* is a centroid and the vectors assigned to it; its radius is their maximum angle to the centroid. By the
triangle inequality, the angle between two vectors is at least the angle between their centroids minus both radii.
Centroids are fitted on a bounded sample, which affects how much is pruned but never which matches are found.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tidewatt.llm.quantised import unit_vectors

MAX_CONES = 512
_SAMPLE_NUMBERS, _SAMPLE_PER_CONE = 1 << 22, 64
_KMEANS_ITERATIONS = 3
# Wider cones overlap too much to be pruned, so vectors beyond this angle are left unassigned.
_MAX_ANGLE = np.pi / 4
# Allows for rounding error in angles, which near zero is about the square root of the error in their cosines.
_ANGLE_TOLERANCE = 1e-5


class Centroids(NamedTuple):
    """Unit-length centroids (``units``) for one embedding dimension, with cone ids starting at ``first``."""

    first: int
    units: np.ndarray


def fit_centroids(
    vectors: DataFrame, n_cones: int, max_dimension: int
) -> dict[int, Centroids]:
    """Fit up to ``n_cones`` centroids on a sample using spherical k-means, and return them keyed by dimension."""
    sample_size = min(n_cones * _SAMPLE_PER_CONE, _SAMPLE_NUMBERS // max_dimension)
    sample = (
        vectors.orderBy(xxhash64("vec_id"), "vec_id")
        .limit(sample_size)
        .select("embedding")
        .toArrow()
    )
    centroids, offset = {}, 0
    for _, units in _split_by_dimension(sample.combine_chunks().to_batches()):
        if count := n_cones * len(units) // max(len(sample), n_cones):
            centroids[units.shape[1]], offset = (
                Centroids(offset, _spherical_kmeans(units, count)),
                offset + count,
            )
    return centroids


def with_cone(vectors: DataFrame, centroids: dict[int, Centroids]) -> DataFrame:
    """Add each vector's ``cone`` (-1 if no centroid is close enough) and its ``angle`` to the nearest centroid."""
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(
        {dim: tuple(group) for dim, group in centroids.items()}
    )

    def assign_cones(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, units in _split_by_dimension(batches):
            offset, centroid_matrix = centroids_bc.value.get(
                units.shape[1], (0, np.zeros_like(units[:1]))
            )
            cosines = units @ centroid_matrix.T
            angles = _angles(cosines.max(axis=1))
            cones = np.where(angles <= _MAX_ANGLE, offset + cosines.argmax(axis=1), -1)
            yield rows.append_column("cone", pa.array(cones)).append_column(
                "angle", pa.array(angles)
            )

    return vectors.mapInArrow(
        assign_cones, f"{vectors.schema.toDDL()}, cone bigint, angle double"
    )


def find_candidate_cone_pairs(
    centroids: Centroids, radii: dict[int, float], threshold: float
) -> list[tuple[int, int]]:
    """Return the ordered pairs of distinct cones in ``radii`` whose vectors could reach the cosine threshold."""
    cones = np.array(
        [cone for cone in radii if 0 <= cone - centroids.first < len(centroids.units)],
        int,
    )
    units = centroids.units[cones - centroids.first]
    radius = np.array([radii[cone] for cone in cones])
    left, right = np.nonzero(
        _angles(units @ units.T) - radius - radius[:, None]
        <= _angles(threshold) + _ANGLE_TOLERANCE
    )
    return [
        pair
        for pair in zip(cones[left].tolist(), cones[right].tolist())
        if pair[0] != pair[1]
    ]


def _split_by_dimension(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        dimensions = pc.list_value_length(batch["embedding"]).to_numpy()
        for dimension in np.unique(dimensions):
            yield (rows := batch.filter(dimensions == dimension)), unit_vectors(rows)


def _spherical_kmeans(units: np.ndarray, n_clusters: int) -> np.ndarray:
    """Run spherical k-means with k-means++ style seeding, weighted by squared cosine distance to the nearest seed."""
    rng = np.random.default_rng(0)
    distances = np.full(len(units), 2.0)
    seed_indices = []
    for _ in range(n_clusters):
        weights = distances**2 + 1e-30
        seed_indices.append(rng.choice(len(units), p=weights / weights.sum()))
        distances = np.minimum(distances, 1 - units @ units[seed_indices[-1]])
    centroids = units[seed_indices]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (units @ centroids.T).argmax(axis=1), units)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids, where=norms > 1e-6)
    return centroids


def _angles(cosines: np.ndarray | float) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))
