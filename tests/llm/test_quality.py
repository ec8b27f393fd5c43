"""Tests for quality scoring: exact text statistics, unsupervised accuracy estimates and low-quality filtering."""

import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm import corpus
from tests.llm.corpus import index_by_key, create_documents_df, generate_text
from tidewatt.llm.label_model import fit_label_model
from tidewatt.llm.quality import score_quality
from tidewatt.llm.queries import quality_verdicts
from tidewatt.llm.text_measures import compute_text_stats

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text: str) -> list:
    words = corpus.split_words(text)
    lines = [line for line in text.split("\n") if corpus.split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    covered = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 10 or 100 * len(covered) > 20 * len(words)
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
        failed,
    ]


def test_rejects_junk_but_tolerates_single_negative_vote(spark, native):
    # Corrupt texts to simulate navigation menus, symbol spam and all-caps text.
    corruptions = [
        lambda text: text.replace(" ", " | "),
        lambda text: text.replace(" ", "### "),
        lambda text: text.upper().replace(" ", "!! "),
    ]
    clean = [(doc_id, generate_text(doc_id, 12 + doc_id), "a") for doc_id in range(200)]
    junk = [
        (doc_id, corruptions[doc_id % 3](generate_text(doc_id, 150)), "a")
        for doc_id in range(200, 245)
    ]
    borderline = (300, generate_text(300, 200).replace(".\n", "\n").rstrip("."), "a")
    edge_texts = [
        "a b c d e x a b c d e f",
        "A b c d e a b c d e",
        "x x x x x x",
        "q\n \n \nq\nq\r\n q",
        "a b c d",
    ]
    rows = [
        *clean,
        *junk,
        borderline,
        *((400 + i, text, "a") for i, text in enumerate(edge_texts)),
        *corpus.edge_case_rows(),
    ]

    scored = index_by_key(score_quality(create_documents_df(spark, rows)))
    texts = corpus.get_texts_by_id(rows)
    assert {
        key: [row[name] for name in COUNT_COLUMNS] for key, row in scored.items()
    } == {doc_id: reference_counts(text) for doc_id, text in texts.items()}
    assert all(scored[doc_id].kept for doc_id, *_ in clean) and scored[-8].kept
    assert not any(
        scored[doc_id].kept or scored[doc_id].base_failed for doc_id, *_ in junk
    )
    assert scored[300].votes.closed_lines == -1 and scored[300].kept
    assert not any(row.kept for row in scored.values() if row.base_failed)


def test_closed_line_count_ignores_trailing_whitespace(spark):
    lines = ["One." + " " * 9, 'Two!")' + "\t" * 5000, "Three. four", "Five"]
    assert (
        spark.range(1)
        .select(compute_text_stats(lit("\n".join(lines))))
        .first()[0]
        .n_closed_lines
        == 2
    )


def test_keeps_all_documents_in_clean_corpus(spark):
    rows = [
        (doc_id, generate_text(doc_id, 10 + doc_id % 300), "a")
        for doc_id in range(1500)
    ]
    assert score_quality(create_documents_df(spark, rows)).filter("NOT kept").isEmpty()


def test_verdicts_match_unseen_labels(spark, data_dir):
    input_dir = data_dir / "sf0.1"
    verdicts = index_by_key(quality_verdicts(spark, str(input_dir)))
    all_labels = pq.read_table(input_dir / "labels.parquet").to_pylist()
    labels = [row for row in all_labels if not verdicts[row["doc_id"]].base_failed]
    for quality, min_recall in ((1, 0.995), (0, 0.95)):
        assert (
            np.mean(
                [
                    verdicts[row["doc_id"]].kept == quality
                    for row in labels
                    if row["quality"] == quality
                ]
            )
            > min_recall
        )


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.99, 0.9, 0.8, 0.95, 0.7])
    accuracy_on_bad = np.array([0.5, 0.9, 0.7, 0.8, 0.6])
    is_good = rng.random((200_000, 1)) < 0.7
    is_correct = rng.random((200_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((200_000, 5)) < 0.8)
    model = fit_label_model(Counter(map(tuple, votes.tolist())), 5)
    assert model.converged and model.good_share == pytest.approx(0.7, abs=0.01)
    np.testing.assert_allclose(
        [model.accuracy_on_good, model.accuracy_on_bad],
        [accuracy_on_good, accuracy_on_bad],
        atol=0.01,
    )
