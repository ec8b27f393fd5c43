"""Test embedding groups against brute-force cosine similarity in double precision."""

import logging

import numpy as np
import pytest

from tests.llm.corpus import (
    index_by_key,
    reference_components,
    with_conflicting_columns,
)
from tests.support import create_df
from tidewatt.llm.embeddings import embedding_groups
from tidewatt.llm.quantised import VECTOR_OVERHEAD, Tile

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vector_at_cosine(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.normal(size=len(vector))
    return cosine * units(vector) + np.sqrt(1 - cosine**2) * units(
        noise - noise @ units(vector) * units(vector)
    )


def test_groups_are_exact_across_tiles_and_near_threshold(spark):
    rng = np.random.default_rng(1)
    base_vectors = list(rng.normal(size=(150, 24)))
    chain = [rng.normal(size=24)]
    for _ in range(30):
        chain.append(make_vector_at_cosine(rng, chain[-1], 0.96))
    cluster = [
        make_vector_at_cosine(rng, base_vectors[0], cosine) * rng.uniform(0.1, 9)
        for cosine in rng.uniform(0.94, 1, 200)
    ]
    near_threshold = [
        make_vector_at_cosine(rng, base_vectors[i], 0.95 + (-1) ** i * 1e-9)
        for i in range(1, 41)
    ]
    vectors = rng.permutation(
        [
            *base_vectors,
            *chain,
            *cluster,
            *near_threshold,
            *[cluster[0]] * 100,
            *[base_vectors[99]] * 3,
        ]
    )
    adjacency = (units(vectors) @ units(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = reference_components(range(len(vectors)), zip(*np.nonzero(adjacency)))
    expected = {
        i: (i, adjacency[i].sum(), root, root == i) for i, root in roots.items()
    }

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    singleton_rows = [
        (-1 - i, vector) for i, vector in enumerate([*invalid_vectors, [1.0, 1.0]])
    ]
    expected |= {vec_id: (vec_id, 0, vec_id, True) for vec_id, _ in singleton_rows}
    extreme_rows = [
        (2**40, [1e300] * 3),
        (2**40, [-1.0] * 3),
        (2**41, [1e-300] * 3),
        (None, [1.0] * 3),
    ]
    expected |= {2**40: (2**40, 1, 2**40, True), 2**41: (2**41, 1, 2**40, False)}
    rows = [
        *enumerate(vectors.tolist()),
        *singleton_rows,
        *extreme_rows,
        extreme_rows[0],
    ]
    result_df = embedding_groups(
        with_conflicting_columns(create_df(spark, rows, EMBEDDING_SCHEMA)),
        tile_bytes=50 * (24 + VECTOR_OVERHEAD),
    )
    assert index_by_key(result_df, "vec_id") == expected


def test_prunes_distant_clusters_without_losing_edges(spark, caplog):
    rng = np.random.default_rng(3)
    centres = list(rng.normal(size=(12, 24)))
    centres += [make_vector_at_cosine(rng, centre, 0.96) for centre in centres[:4]]
    clustered = [
        make_vector_at_cosine(rng, centre, cosine)
        for centre in centres
        for cosine in rng.uniform(0.95, 1, 60)
    ]
    vectors = rng.permutation([*clustered, *rng.normal(size=(3, 24))])
    adjacency = (units(vectors) @ units(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = reference_components(range(len(vectors)), zip(*np.nonzero(adjacency)))
    with caplog.at_level(logging.INFO, "tidewatt.llm.embeddings"):
        embeddings_df = create_df(
            spark, list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA
        )
        actual = index_by_key(
            embedding_groups(embeddings_df, tile_bytes=40 * (24 + VECTOR_OVERHEAD)),
            "vec_id",
        )
    assert actual == {
        i: (i, adjacency[i].sum(), root, root == i) for i, root in roots.items()
    }
    [(percent_skipped, _)] = [
        record.args
        for record in caplog.records
        if record.name == "tidewatt.llm.embeddings"
    ]
    assert percent_skipped > 70


def test_similarity_threshold_is_inclusive(spark):
    pair_df = create_df(
        spark,
        [(1, [1.0, 0.0, 0.0, 0.0, 0.0]), (2, [19.0, 5.0, 3.0, 2.0, 1.0])],
        EMBEDDING_SCHEMA,
    )
    assert index_by_key(embedding_groups(pair_df, 19 / 20), "vec_id") == {
        1: (1, 1, 1, True),
        2: (2, 1, 1, False),
    }


@pytest.mark.parametrize("dimension", [2, 64, 1500])
def test_similarity_bound_keeps_all_matches_and_prunes_dissimilar_pairs(dimension):
    rng = np.random.default_rng(dimension)
    vectors = rng.standard_t(2, size=(300, dimension))
    vectors = np.array(
        [
            *vectors,
            *(make_vector_at_cosine(rng, vector, 0.9500001) for vector in vectors),
        ]
    )
    is_candidate = np.zeros((600, 600), bool)
    cosines = units(vectors) @ units(vectors).T
    for pairs in Tile.of(vectors).possible_pairs(Tile.of(vectors), 0.95):
        is_candidate[pairs] = True
    assert is_candidate[cosines >= 0.95].all() and not is_candidate[cosines < 0.7].any()


def test_finds_pairs_in_every_block_of_large_tile():
    vectors = np.random.default_rng(2).normal(size=(5000, 64))
    blocks = Tile.of(vectors).possible_pairs(Tile.of(vectors[::-1]), 0.95)
    assert sorted(pair for block in blocks for pair in zip(*block)) == [
        (i, 4999 - i) for i in range(5000)
    ]


def test_empty_tiles_add_no_edges(spark):
    similar_df = create_df(
        spark, [(i, [1.0, i / 1000]) for i in range(12)], EMBEDDING_SCHEMA
    )
    assert index_by_key(embedding_groups(similar_df, tile_bytes=1), "vec_id") == {
        i: (i, 11, 0, i == 0) for i in range(12)
    }


def test_empty_input_returns_no_groups(spark):
    assert embedding_groups(create_df(spark, [], EMBEDDING_SCHEMA)).isEmpty()
