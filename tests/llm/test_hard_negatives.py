"""Test that hard negative mining matches a full sort per anchor, regardless of how anchors and rows are partitioned."""

import math
import operator
import random

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df
from tidewatt.llm import queries
from tidewatt.llm.hard_negatives import (
    MiningSettings,
    mine_hard_negatives,
    encode_sort_key,
    sweep_windows,
    unpack_key,
)

EMBEDDING_SCHEMA = "vec_id bigint, label int, embedding array<double>"
IDS = st.integers(-(2**63), 2**63 - 1)
SCORES = st.integers(-(2**62), 2**62)


def reference_hard_negatives(
    rows: list[tuple], anchor_step: int, settings: MiningSettings = MiningSettings()
) -> list[tuple]:
    valid_by_id = {
        vec_id: (label, [math.floor(settings.scale * x) for x in vector])
        for vec_id, label, vector in rows
        if None not in (vec_id, label, vector)
        and all(x is not None and abs(x) < 1e7 for x in vector)
    }
    triples = []
    for anchor_id, (label, codes) in valid_by_id.items():
        if anchor_id % anchor_step:
            continue
        candidates = {
            key: entry
            for key, entry in valid_by_id.items()
            if key != anchor_id and len(entry[1]) == len(codes)
        }
        scores = {
            key: sum(map(operator.mul, codes, entry[1]))
            for key, entry in candidates.items()
        }
        ranked_ids = sorted(candidates, key=lambda key: (-scores[key], key))
        for positive_id in [key for key in ranked_ids if candidates[key][0] == label][
            : settings.n_positives
        ]:
            low, high = (
                settings.least_percent * scores[positive_id],
                100 * scores[positive_id],
            )
            negative_ids = [
                key
                for key in ranked_ids
                if candidates[key][0] != label and low <= 100 * scores[key] <= high
            ]
            for rank, key in enumerate(negative_ids[: settings.n_negatives], 1):
                triples.append(
                    (
                        anchor_id,
                        positive_id,
                        rank,
                        key,
                        scores[positive_id],
                        scores[key],
                    )
                )
    return sorted(triples)


def edge_case_vectors() -> list[tuple]:
    """Return coarsely quantised vectors with many ties (a third are identical), plus invalid, huge and mixed-dimension rows."""
    rng = random.Random(5)
    quantised = [[rng.randint(-2, 2) / 200 for _ in range(3)] for _ in range(300)]
    rows = [
        (i - 100, rng.choice([0, 0, 1, -2]), [0.01] * 3 if i % 3 == 0 else quantised[i])
        for i in range(300)
    ]
    invalid_vectors = [
        None,
        [None, 1.0, 1.0],
        [math.nan, 1.0, 1.0],
        [math.inf, 1.0, 1.0],
        [1e300, 1.0, 1.0],
        [],
        [],
        [],
        [],
    ]
    rows += [(1000 + 5 * i, i % 2, vector) for i, vector in enumerate(invalid_vectors)]
    rows += [(2**62 + i, i % 2, [5e6 + i / 256, 4e6 + 1 / 256]) for i in range(40)]
    return [
        *rows,
        rows[0],
        rows[1],
        (None, 0, [1.0] * 3),
        (2000, None, [1.0] * 3),
        (3000, 9, [1.0] * 3),
    ]


@given(st.lists(st.tuples(IDS, SCORES, st.booleans(), IDS)))
def test_keys_sort_by_anchor_then_descending_score_then_id(pairs):
    decoded = [
        unpack_key(key) for key in sorted(encode_sort_key(*pair) for pair in pairs)
    ]
    assert decoded == sorted(pairs, key=lambda pair: (pair[0], -pair[1], *pair[2:]))


@given(SCORES, st.integers(0, 100))
def test_score_window_lower_bound_is_exact(score, percent):
    lower_bound = MiningSettings(least_percent=percent).floor(score)
    assert 100 * (lower_bound - 1) < percent * score <= 100 * lower_bound


def test_sweep_yields_triples_before_consuming_all_anchor_keys():
    keys = iter(
        [
            encode_sort_key(1, 100, False, 9),
            encode_sort_key(1, 100, True, 2),
            encode_sort_key(1, 80, True, 3),
            b"unread",
        ]
    )
    triples = sweep_windows(keys, MiningSettings())
    assert [next(triples), next(triples), next(keys)] == [
        (1, 9, 1, 2, 100, 100),
        (1, 9, 2, 3, 100, 80),
        b"unread",
    ]


@pytest.mark.parametrize(
    ("settings", "n_partitions", "block_bytes"),
    [
        (MiningSettings(), 7, 12_000),
        (MiningSettings(70, 2, 100), 1, 1 << 20),
        (MiningSettings(90, 3, 0), 2, 1 << 20),
    ],
)
def test_handles_ties_duplicates_and_edge_case_rows(
    spark, settings, n_partitions, block_bytes
):
    rows = edge_case_vectors()
    embeddings_df = (
        with_conflicting_columns(create_df(spark, rows, EMBEDDING_SCHEMA))
        .withColumn("is_anchor", lit(0))
        .repartition(n_partitions)
    )
    actual = mine_hard_negatives(
        embeddings_df, col("vec_id") % 10 == 0, settings, block_bytes
    ).collect()
    assert (
        sorted(map(tuple, actual)) == reference_hard_negatives(rows, 10, settings) != []
    )


def test_per_task_pruning_loses_no_triples(spark):
    rng = random.Random(1)
    rows = [
        (i, rng.randrange(3), [rng.randint(-3, 3) / 256 for _ in range(4)])
        for i in range(15_000)
    ]
    actual = mine_hard_negatives(
        create_df(spark, rows, EMBEDDING_SCHEMA).repartition(3),
        col("vec_id") % 500 == 0,
    ).collect()
    assert sorted(map(tuple, actual)) == reference_hard_negatives(rows, 500)


def test_job_matches_reference_on_sample_data(spark, data_dir):
    table = pq.read_table(
        data_dir / "sf0.1" / "embeddings.parquet",
        columns=["vec_id", "label", "embedding"],
    )
    expected = reference_hard_negatives(
        [tuple(row.values()) for row in table.to_pylist()], 100
    )
    assert (
        sorted(
            map(
                tuple,
                queries.hard_negative_triples(spark, str(data_dir / "sf0.1")).collect(),
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, 0, [1.0]), (2, 0, [1.0]), (3, 1, [1.0])], [(0, 0, [math.nan])]]
)
def test_returns_no_triples_without_anchors(spark, rows):
    result_df = queries.mine_sampled_anchors(create_df(spark, rows, EMBEDDING_SCHEMA))
    assert result_df.count() == 0 and dict(result_df.dtypes)["rank"] == "int"
