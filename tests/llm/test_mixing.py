"""Test source mixing: per-source targets, exact shard allocation and the sampling distribution."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm import corpus
from tests.llm.corpus import index_by_key, create_documents_df, generate_text
from tests.support import create_df
from tidewatt.llm.hypergeometric import sample_hypergeometric, split_quotas
from tidewatt.llm.mixing import (
    MixSettings,
    mix_sources,
    named_weights,
    plan_mix,
    cyclic_weights,
)
from tidewatt.llm.queries import source_mix_report

SMALL_SHARDS = MixSettings(block_words=64, shard_words=8000)


def assert_plan_matches_weights(plan: dict, rows: list[tuple]) -> None:
    """Check a plan with weights 5, 2, 1 against a reference that iteratively redistributes capped sources' excess."""
    word_counts = {
        doc_id: len(corpus.split_words(text))
        for doc_id, text in corpus.get_texts_by_id(rows).items()
    }
    ids_by_source = defaultdict(set)
    for doc_id, _, source in rows:
        if doc_id is not None:
            ids_by_source[source].add(doc_id)
    source_names = sorted(ids_by_source, key=lambda name: (name is None, name))
    totals = {
        name: sum(map(word_counts.get, ids_by_source[name])) for name in source_names
    }
    weights, targets = {
        name: (5, 2, 1)[i % 3] for i, name in enumerate(source_names)
    }, {}
    while weights:
        words_per_weight = (sum(totals.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            name
            for name, weight in weights.items()
            if words_per_weight * weight > 3 * totals[name]
        ]
        targets |= {
            name: min(words_per_weight * weights.pop(name), 3 * totals[name])
            for name in capped or list(weights)
        }

    assert {doc_id: row.size for doc_id, row in plan.items()} == word_counts
    for name in source_names:
        source_rows = [plan[doc_id] for doc_id in ids_by_source[name]]
        assert all(
            (row.source_size, row.target)
            == (totals[name], pytest.approx(targets[name]))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[name])
            <= max(row.size for row in source_rows) / 2
        )
        copy_counts = {len(row.places) for row in source_rows if row.size} or {0}
        assert max(copy_counts) <= min(3, min(copy_counts) + 1)


def test_plan_meets_source_targets_in_balanced_shards_regardless_of_partitioning(
    spark, native
):
    source_names = ["a"] * 6 + ["B", "é", "\U0001f600", "\uffff", "zz", None]
    rows = [
        (doc_id, generate_text(doc_id, 5 + doc_id % 60), source_names[doc_id % 12])
        for doc_id in range(2400)
    ]
    rows += [
        (5000, "tiny source", "A"),
        (5001, "", "wordless"),
        *corpus.edge_case_rows(),
    ]
    documents_df = create_documents_df(spark, rows)
    weights = cyclic_weights([5, 2, 1])
    plan = index_by_key(plan_mix(documents_df, weights, SMALL_SHARDS))
    assert_plan_matches_weights(plan, rows)

    assignments = sorted(
        assignment for row in plan.values() for assignment in row.places
    )
    rows_per_shard = Counter(shard for shard, _ in assignments)
    assert len(rows_per_shard) == math.ceil(
        sum(row.size for row in plan.values()) / 8000
    )
    assert assignments == [
        (shard, position)
        for shard in sorted(rows_per_shard)
        for position in range(rows_per_shard[shard])
    ]
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    try:
        assert (
            index_by_key(
                plan_mix(
                    create_documents_df(spark, rows[::-1]).coalesce(1),
                    weights,
                    SMALL_SHARDS,
                )
            )
            == plan
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)


def test_job_matches_weights_on_sample_data(spark, data_dir):
    input_dir = data_dir / "sf0.01"
    assert_plan_matches_weights(
        index_by_key(source_mix_report(spark, str(input_dir))),
        corpus.read_document_rows(input_dir),
    )


def test_mix_upsamples_whole_rows_up_to_repeat_limit(spark):
    documents_df = create_documents_df(
        spark,
        [
            (1, "one two", "a"),
            (2, "three four", None),
            (3, generate_text(3, 100), "unwanted"),
        ],
    )
    mixed_df = mix_sources(documents_df, named_weights({"a": 1, None: 3}))
    assert Counter(mixed_df.collect()) == dict.fromkeys(
        documents_df.filter("doc_id < 3").collect(), 3
    )


@pytest.mark.parametrize(
    ("quotas", "n_shards"),
    [([5_000_000, 70, 0, 1, 333_333], 77), ([1] * 1030, 3), ([1] * 2050, 3)],
)
def test_split_quotas_assigns_each_sample_exactly_once(spark, quotas, n_shards):
    ranges_df = split_quotas(
        create_df(spark, list(enumerate(quotas)), "source_no bigint, quota bigint"),
        n_shards,
        1,
    )
    source_offsets = Counter()
    shard_totals = Counter()
    for shard, source_no, start, count in sorted(ranges_df.collect()):
        assert start == source_offsets[source_no] and count > 0
        source_offsets[source_no] += count
        shard_totals[shard] += count
        assert abs(count - quotas[source_no] / n_shards) <= 1 + 6 * math.sqrt(
            quotas[source_no] / n_shards
        )
    assert [source_offsets[source_no] for source_no in range(len(quotas))] == quotas
    assert sorted(shard_totals) == list(range(n_shards))
    assert max(shard_totals.values()) - min(shard_totals.values()) <= 1


def test_variance_across_source_groups_matches_single_hypergeometric_draw(spark):
    quotas_df = spark.range(400).selectExpr("id * 1024 AS source_no", "100L AS quota")
    counts = [
        row["count"]
        for row in split_quotas(quotas_df, 2, 1).filter("shard = 0").collect()
    ]
    assert sum(counts) == 20_000 and np.var(counts) == pytest.approx(25, rel=0.25)


@pytest.mark.parametrize(
    ("marked", "total", "draws"), [(7, 20, 15), (300, 1000, 400), (5, 5, 2), (3, 9, 0)]
)
def test_samples_follow_hypergeometric_distribution(spark, marked, total, draws):
    param_cols = (lit(value).cast("bigint") for value in (marked, total, draws))
    samples = (
        spark.range(5000)
        .select(sample_hypergeometric(*param_cols, (col("id") + 0.5) / 5000))
        .toArrow()[0]
        .to_numpy()
    )
    outcome_counts = [
        math.comb(marked, k) * math.comb(total - marked, draws - k)
        for k in range(draws + 1)
    ]
    expected_pmf = [count / math.comb(total, draws) for count in outcome_counts]
    np.testing.assert_allclose(
        np.bincount(samples, minlength=draws + 1) / 5000, expected_pmf, atol=1 / 5000
    )
