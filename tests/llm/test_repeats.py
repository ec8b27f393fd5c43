"""Tests for repeated span detection against a brute-force sliding window count."""

import hashlib
import random
import re
from collections import Counter

import pytest

from tests.llm import corpus
from tests.llm.corpus import index_by_key, create_documents_df, generate_text
from tidewatt.llm.queries import repeated_passage_report
from tidewatt.llm.repeats import remove_repeats, repeated_spans


def reference_repeated_spans(
    rows: list[tuple], window: int
) -> dict[int, list[tuple[int, int]]]:
    texts = {
        doc_id: text.encode() for doc_id, text in corpus.get_texts_by_id(rows).items()
    }
    window_counts = Counter(
        data[i : i + window]
        for data in texts.values()
        for i in range(len(data) - window + 1)
    )
    spans = {}
    for doc_id, data in texts.items():
        repeat_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if window_counts[data[i : i + window]] > 1:
                repeat_mask[i : i + window] = b"x" * window
        spans[doc_id] = [match.span() for match in re.finditer(b"x+", repeat_mask)]
    return spans


def assert_spans_match_reference(
    spark, rows: list[tuple], window: int, **options
) -> None:
    actual = dict(
        repeated_spans(create_documents_df(spark, rows), window, **options).collect()
    )
    assert actual == {
        doc_id: spans
        for doc_id, spans in reference_repeated_spans(rows, window).items()
        if spans
    }


def test_spans_match_reference_when_passage_fills_many_buckets(spark):
    passage = generate_text(1, 70)
    digits = "".join(random.Random(1).choices("0123456789", k=1000))
    texts = [
        f"{generate_text(seed, 40)} {passage} {generate_text(seed % 40 + 500, 40)}"
        for seed in range(10, 130)
    ]
    # Boundary cases: shared substrings of 199 and 200 bytes, one split across two documents, and two adjacent spans.
    texts += [
        f"a{digits[:199]}b",
        f"c{digits[:199]}d",
        f"a{digits[200:400]}b",
        digits[200:400],
    ]
    texts += [
        digits[400:500],
        digits[500:600],
        digits[400:600],
        digits[600:800],
        digits[800:],
        digits[600:],
    ]
    texts += [
        "z" * 200,
        "y" * 201,
        f"{generate_text(2, 60)} | {generate_text(2, 60)}",
        generate_text(-8, 60_000)[150_000:220_000],
    ]
    rows = [
        (doc_id, text, "a") for doc_id, text in enumerate(texts)
    ] + corpus.edge_case_rows()
    assert_spans_match_reference(spark, rows, 200, bucket_bytes=1600)


@pytest.mark.parametrize("window", [1, 13])
def test_spans_match_reference_on_binary_alphabet(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(90))), "a")
        for doc_id in range(60)
    ]
    assert_spans_match_reference(
        spark, [*rows, (99, "c", "a")], window, bucket_bytes=512
    )


def test_remove_repeats_preserves_character_boundaries_and_columns(spark):
    # These characters share their first or last UTF-8 byte, so the repeated span starts and ends mid-character.
    passage = generate_text(1, 60)
    rows = [
        (1, f"one ©{passage}é two", "a"),
        (2, f"three é{passage}è four", None),
        (3, None, "a"),
        (4, passage, "a"),
    ]
    documents_df = create_documents_df(spark, [*rows, (5, "untouched", "a")])
    deduplicated_df = remove_repeats(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    texts = {
        doc_id: (row.text, row.spans)
        for doc_id, row in index_by_key(deduplicated_df).items()
    }
    expected = ["one  two", "three  four", None, "", "untouched"]
    assert texts == {doc_id: (text, "mine") for doc_id, text in enumerate(expected, 1)}


def test_report_matches_reference_for_every_document(spark, data_dir, tmp_path):
    rows = [
        *corpus.read_document_rows(data_dir / "sf0.001"),
        (-1, None, None),
        (-2, "", None),
    ]
    report = index_by_key(
        repeated_passage_report(spark, corpus.write_documents(tmp_path, rows))
    )
    texts, expected = corpus.get_texts_by_id(rows), {}
    for doc_id, spans in reference_repeated_spans(rows, 200).items():
        remaining = bytearray(data := texts[doc_id].encode())
        for start, end in reversed(spans):
            del remaining[start:end]
        expected[doc_id] = (
            doc_id,
            len(data),
            len(data) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
    assert report == expected
