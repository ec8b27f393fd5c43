"""Test MinHash near-duplicate groups against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpus
from tests.llm.corpus import (
    index_by_key,
    create_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support import create_df
from tidewatt.llm.batches import iter_groups
from tidewatt.llm.components import connected_components
from tidewatt.llm.minhash import near_duplicate_groups
from tidewatt.llm.queries import minhash_groups
from tidewatt.llm.signatures import MinHashSettings, sketch
from tidewatt.sources.workspace import Scratch


def shingles(text: str, shingle_size: int) -> set[tuple]:
    words = corpus.split_words(corpus.ascii_lowercase(text))
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def reference_duplicate_groups(
    rows: list[tuple], shingle_size: int
) -> dict[int, tuple]:
    hashes_by_id = {
        doc_id: set(map(hash, shingles(text, shingle_size)))
        for doc_id, text in corpus.get_texts_by_id(rows).items()
    }
    non_empty_docs = [
        (doc_id, hashes, len(hashes))
        for doc_id, hashes in hashes_by_id.items()
        if hashes
    ]
    edges = [
        (a, b)
        for (a, x, m), (b, y, n) in combinations(non_empty_docs, 2)
        if 9 * len(x & y) >= 4 * (m + n)
    ]
    roots = corpus.reference_components(hashes_by_id, edges)
    return {
        doc_id: (doc_id, len(hashes), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, hashes in hashes_by_id.items()
    }


def test_groups_are_exact_with_skewed_buckets_and_edge_case_rows(spark):
    base_text = generate_text(1, 200)
    boilerplate = generate_text(2, 120)
    unique_words = [f"w{i}" for i in range(104)]
    chain = [generate_text(3, 300)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 4))
    texts = [
        *[base_text] * 150,
        *(replace_random_words(base_text, seed, 1 + seed % 8) for seed in range(120)),
        *(
            f"{boilerplate} {generate_text(seed, 8 + seed % 30)}"
            for seed in range(100, 220)
        ),
        *chain,
        # Sharing 80 of 100 shingles exactly meets the Jaccard threshold; 63 of 80 is just below it.
        *(" ".join(unique_words[:n_words]) for n_words in (104, 84, 67)),
    ]
    random.Random(0).shuffle(texts)
    rows = [
        (doc_id, text, "a") for doc_id, text in enumerate(texts)
    ] + corpus.edge_case_rows()
    assert index_by_key(
        near_duplicate_groups(create_documents_df(spark, rows), block_shingles=2048)
    ) == reference_duplicate_groups(rows, 5)


def test_finds_duplicate_pair_when_first_document_in_each_bucket_does_not_match(spark):
    """Many earlier documents share the passage but contain too much other text to match any document."""
    passage = generate_text(1, 400)
    non_duplicates = [
        (seed, f"{passage} {generate_text(seed, 110)}", "a") for seed in range(10, 70)
    ]
    rows = [
        *non_duplicates,
        (100, f"{passage} {generate_text(100, 30)}", "a"),
        (101, f"{passage} {generate_text(101, 30)}", "a"),
    ]
    groups = index_by_key(near_duplicate_groups(create_documents_df(spark, rows)))
    assert [
        (row.doc_id, row.component_id) for row in groups.values() if not row.kept
    ] == [(101, 100)]


def test_job_matches_reference_on_sample_data(spark, data_dir):
    input_dir = data_dir / "sf0.01"
    assert index_by_key(
        minhash_groups(spark, str(input_dir))
    ) == reference_duplicate_groups(corpus.read_document_rows(input_dir), 4)


def test_signature_agreement_approximates_jaccard_similarity():
    texts = [
        generate_text(1, 2000),
        replace_random_words(generate_text(1, 2000), 1, 100),
    ]
    batch = pa.record_batch(
        {"doc_id": [1, 2], "text": [text.encode() for text in texts]}
    )
    [signature_batch] = sketch([batch], MinHashSettings(n_bands=1000))
    shingles_a, shingles_b = (shingles(text, 5) for text in texts)
    agreement = np.equal(*signature_batch["signature"].to_pylist()).mean()
    assert agreement == pytest.approx(
        len(shingles_a & shingles_b) / len(shingles_a | shingles_b), abs=0.025
    )


def test_connected_components_handles_long_paths_and_hubs(spark):
    nodes = random.Random(1).sample(range(-500, 500), 400)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[100], node) for node in nodes[101:300]),
        (nodes[1], nodes[0]),
    ]
    with Scratch(spark) as scratch:
        edges_df = create_df(spark, [*edges, (7, 7), (None, 3)], "a bigint, b bigint")
        actual = dict(connected_components(edges_df, scratch).collect())
    assert actual == {
        node: root
        for node, root in corpus.reference_components(nodes, edges).items()
        if node != root
    }


@pytest.mark.parametrize("size", [1, 2, 3, 5, 20])
def test_iter_groups_preserves_groups_across_batch_boundaries(size):
    keys = [1, 2, 2, 2, 2, 2, 3, 3, 4, 9, 9]
    batches = pa.table({"key": keys}).to_batches(size)
    groups = [group["key"].to_pylist() for group in iter_groups(batches, "key")]
    assert groups == [[1], [2] * 5, [3, 3], [4], [9, 9]]
