"""Tests for language model scores against sequential reference implementations."""

import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm import corpus
from tests.llm.corpus import index_by_key, create_documents_df, generate_text
from tidewatt.llm.queries import language_model_scores
from tidewatt.llm.scoring import context_tree_scores, unigram_scores


class ReferenceContextTree:
    """Bitwise context-tree weighting (CTW). Each prediction is the ratio of the root probability after and before a bit."""

    def __init__(self, depth: int):
        self.depth = depth
        # Per node: zero count, one count, and logs of the KT estimate, the product over children and their mean.
        self.nodes = defaultdict(lambda: (0, 0, 0.0, 0.0, 0.0))

    def decisions(self, text: str) -> Iterator[tuple[bytes, str, int]]:
        data = b"\xfe" * self.depth + corpus.ascii_lowercase(text).encode() + b"\xff"
        for i in range(self.depth, len(data)):
            bits = f"{data[i]:08b}"
            yield from (
                (data[i - self.depth : i], bits[:bit_index], int(bits[bit_index]))
                for bit_index in range(8)
            )

    def step(self, context: bytes, prefix: str, bit: int, learn: bool) -> float:
        delta = 0.0
        for start in range(self.depth + 1):
            *counts, log_kt, log_children, log_weighted = self.nodes[
                context[start:], prefix
            ]
            log_kt = log_kt + math.log((counts[bit] + 0.5) / (sum(counts) + 1))
            log_children = log_children + delta
            counts[bit] += 1
            delta = (
                float(np.logaddexp(log_kt, log_children)) - math.log(2)
                if start
                else log_kt
            ) - log_weighted
            if learn:
                self.nodes[context[start:], prefix] = (
                    *counts,
                    log_kt,
                    log_children,
                    log_weighted + delta,
                )
        return delta

    def read(self, text: str, learn: bool = False) -> float:
        return sum(
            self.step(*decision, learn) for decision in self.decisions(text)
        ) / math.log(10)


def reference_unigram_scores(
    texts: dict[int, str], train_ids: set[int]
) -> dict[int, tuple]:
    tokens = {
        doc_id: [*corpus.split_words(corpus.ascii_lowercase(text)), None]
        for doc_id, text in texts.items()
    }
    counts = Counter(token for doc_id in train_ids for token in tokens[doc_id])
    total = counts.total()
    return {
        doc_id: (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in doc_tokens
            ),
        )
        for doc_id, doc_tokens in tokens.items()
    }


@pytest.mark.parametrize(
    ("depth", "n_broadcast", "longest"), [(0, 0, math.inf), (4, 300, 5000)]
)
def test_context_tree_scores_match_sequential_reference(
    spark, depth, n_broadcast, longest
):
    edge_rows = [row for row in corpus.edge_case_rows() if len(row[1] or "") < longest]
    rows = [
        (doc_id, generate_text(doc_id, 40), "a") for doc_id in range(12)
    ] + edge_rows
    texts = corpus.get_texts_by_id(rows)
    reference = ReferenceContextTree(depth)
    for doc_id, text in texts.items():
        reference.read(text, learn=doc_id % 3 != 0)
    scores = index_by_key(
        context_tree_scores(
            create_documents_df(spark, rows), col("doc_id") % 3 == 0, depth, n_broadcast
        )
    )
    assert scores.keys() == texts.keys()
    for doc_id, text in texts.items():
        n_bytes = len(text.encode())
        expected = reference.read(text)
        assert scores[doc_id][1:] == pytest.approx(
            (n_bytes, expected, -expected * math.log2(10) / (n_bytes + 1))
        )


def test_unigram_scores_match_reference_when_rare_words_are_joined(spark):
    rows = [
        (doc_id, generate_text(doc_id, 200), "a") for doc_id in range(20)
    ] + corpus.edge_case_rows()
    texts = corpus.get_texts_by_id(rows)
    expected = reference_unigram_scores(
        texts, {doc_id for doc_id in texts if doc_id % 2}
    )
    scores = index_by_key(
        unigram_scores(
            create_documents_df(spark, rows), col("doc_id") % 2 == 0, n_broadcast=100
        )
    )
    assert {doc_id: row[1:] for doc_id, row in scores.items()} == {
        k: pytest.approx(v) for k, v in expected.items()
    }


def test_job_holds_out_one_seventh_and_separates_prose_from_noise(spark, tmp_path):
    held_out_ids = [
        doc_id
        for doc_id in range(-10, 200)
        if zlib.crc32(str(doc_id).encode()) % 7 == 2
    ]
    *_, clean_id, reversed_id = held_out_ids
    rows = [
        (clean_id, generate_text(7, 300), "a"),
        (reversed_id, generate_text(7, 300)[::-1], "a"),
        (1000, generate_text(9, 9000), "a"),
    ]
    rows += corpus.edge_case_rows()
    texts = corpus.get_texts_by_id(rows)
    train_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 != 2
    }
    scores = index_by_key(
        language_model_scores(spark, corpus.write_documents(tmp_path, rows))
    )
    for doc_id, expected in reference_unigram_scores(texts, train_ids).items():
        assert scores[doc_id].held_out == (doc_id not in train_ids)
        assert scores[doc_id][2:6] == pytest.approx(expected)
        assert (
            scores[doc_id].n_bytes == len(texts[doc_id].encode())
            and scores[doc_id].score < 0
        )
    assert (
        scores[clean_id].bits_per_byte < 2.2 and scores[reversed_id].bits_per_byte > 6
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    [row] = context_tree_scores(
        create_documents_df(spark, [(1, "abc", "a")]), lit(True), depth=1
    ).collect()
    assert row.bits_per_byte == pytest.approx(8)


def test_empty_corpus_returns_no_scores(spark, tmp_path):
    assert language_model_scores(spark, corpus.write_documents(tmp_path, [])).isEmpty()
