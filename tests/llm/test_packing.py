"""Test that sequence packing places every token exactly once, with little padding."""

import json
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import corpus
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df
from tidewatt.llm.packing import assemble_sequences, pack_pieces, plan_patterns
from tidewatt.llm.queries import TOKENIZER, packing_report
from tidewatt.llm.tokens import (
    ID_TYPE,
    WordEncoder,
    tokenize_into_chunks,
    tokenizer_path,
)

# Text fragments whose boundaries are edge cases for a byte-level tokenizer.
FRAGMENTS = [
    *" \n\t.,'sZ9é\u00a0\u2003\u3000\u0085\x1c\x00«…<",
    "  ",
    "'ll",
    "the",
    "...",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(TOKENIZER))


@pytest.fixture(scope="module", params=[TOKENIZER, "word_bpe_49k.json"])
def encoders(request) -> tuple[WordEncoder, Tokenizer]:
    tokenizer_json = Path(tokenizer_path(request.param)).read_text("utf-8")
    encoder = WordEncoder(tokenizer_json)
    assert encoder.cuts_words == (json.loads(tokenizer_json)["normalizer"] is None)
    return encoder, Tokenizer.from_str(tokenizer_json)


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def packing_efficiency(chunks: list, capacity: int) -> float:
    """Return the fraction of sequence capacity used, asserting that sequence IDs and offsets are contiguous."""
    end_offsets = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == end_offsets[chunk.sequence_id]
        end_offsets[chunk.sequence_id] += chunk.length
    assert (
        sorted(end_offsets) == list(range(len(end_offsets)))
        and max(end_offsets.values()) <= capacity
    )
    return sum(end_offsets.values()) / (capacity * len(end_offsets))


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_word_encoder_matches_full_text_tokenization(encoders, texts):
    encoder, reference_tokenizer = encoders
    ids, offsets = encoder.encode(pa.array([text.encode() for text in texts]))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        encode_text(reference_tokenizer, text) for text in texts
    ]


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 10**12), min_size=1))
def test_patterns_cover_length_histogram_exactly(histogram):
    patterns = plan_patterns(histogram, 32)
    packed_counts = Counter()
    for pattern in patterns:
        assert (
            pattern.filled
            == sum(length * n_chunks for length, n_chunks in pattern.runs)
            <= 32
        )
        packed_counts.update(
            {length: n_chunks * pattern.count for length, n_chunks in pattern.runs}
        )
    assert packed_counts == histogram and len(patterns) <= 2 * len(histogram)


def reference_pack_sizes(lengths: list[int], capacity: int) -> list[int]:
    """Return sorted pack sizes from worst-fit-decreasing packing, filling each new pack with equal-length chunks."""
    pack_sizes, remaining = [], Counter(lengths)
    for length in sorted(remaining, reverse=True):
        while remaining[length]:
            fits = pack_sizes and min(pack_sizes) + length <= capacity
            count = 1 if fits else min(remaining[length], capacity // length)
            pack_sizes.append(
                (pack_sizes.pop(pack_sizes.index(min(pack_sizes))) if fits else 0)
                + count * length
            )
            remaining[length] -= count
    return sorted(pack_sizes)


@given(st.lists(st.integers(1, 20), max_size=80))
def test_patterns_match_sequential_packing(lengths):
    pack_sizes = [
        pattern.filled
        for pattern in plan_patterns(Counter(lengths), 20)
        for _ in range(pattern.count)
    ]
    assert sorted(pack_sizes) == reference_pack_sizes(lengths, 20)


def test_duplicates_are_packed_as_planned_without_clustering(spark):
    chunks_df = spark.range(6000).selectExpr(
        "id div 3 AS doc_id", "0 AS start", "1 + pmod(hash(id div 3), 16) AS length"
    )
    packed_pdf = pack_pieces(chunks_df, 16, by_position=True).toPandas()
    sequences = packed_pdf.groupby("sequence_id").length
    assert sorted(sequences.sum()) == reference_pack_sizes(
        packed_pdf.length.tolist(), 16
    )
    assert packed_pdf.groupby("doc_id").sequence_id.agg(np.ptp).mean() == pytest.approx(
        sequences.ngroups / 2, rel=0.05
    )
    assert abs(np.corrcoef(sequences.max(), range(sequences.ngroups))[0, 1]) < 0.05


def test_assigns_chunks_to_shortest_pack_first():
    patterns = plan_patterns({8: 1, 6: 2, 2: 1}, 10)
    assert {(pattern.runs, pattern.count) for pattern in patterns} == {
        (((8, 1),), 1),
        (((6, 1), (2, 1)), 1),
        (((6, 1),), 1),
    }


def test_packing_round_trips_all_rows_including_duplicates(spark, tokenizer):
    rows = [
        (doc_id, generate_text(doc_id, doc_id % 50), "a") for doc_id in range(200)
    ] + corpus.edge_case_rows()
    rows += [(900, "A third of all rows.", "a")] * 100
    packed_df = pack_pieces(
        tokenize_into_chunks(
            create_documents_df(spark, rows), tokenizer_path(TOKENIZER), 64, 0
        ),
        64,
    )
    chunks = packed_df.collect()
    assert packing_efficiency(chunks, 64) > 0.99

    sequence_rows = assemble_sequences(packed_df, 64, 7).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE) for row in sequence_rows
    }
    actual = Counter(
        (
            chunk.doc_id,
            chunk.start,
            chunk.doc_tokens,
            *sequences[chunk.sequence_id][chunk.offset :][: chunk.length],
        )
        for chunk in chunks
    )
    documents = [
        (doc_id, [*encode_text(tokenizer, text), 0]) for doc_id, text, _ in rows
    ]
    assert actual == Counter(
        (doc_id, start, len(ids), *ids[start : start + 64])
        for doc_id, ids in documents
        for start in range(0, len(ids), 64)
    )


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [
        (length, 0, length, length, np.arange(length, dtype=ID_TYPE).tobytes())
        for length in (3, 4)
    ]
    packed_df = create_df(
        spark,
        rows,
        "sequence_id bigint, offset bigint, doc_id bigint, length bigint, ids binary",
    )
    actual = [
        np.frombuffer(row.ids, ID_TYPE).tolist()
        for row in sorted(assemble_sequences(packed_df, 8, 300).collect())
    ]
    assert actual == [[0, 1, 2, 300, 300, 300, 300, 300], [0, 1, 2, 3]]


def test_equal_length_chunks_fill_sequences_and_preserve_extra_columns(spark):
    base_df = with_conflicting_columns(spark.range(1000)).drop("start", "length")
    chunks_df = base_df.selectExpr("*", "id doc_id", "0 start", "10 length")
    packed_rows = pack_pieces(chunks_df, 100).collect()
    assert packing_efficiency(packed_rows, 100) == 1 and {
        row.rank for row in packed_rows
    } == {"mine"}
    with pytest.raises(ValueError, match="1000 pieces"):
        pack_pieces(chunks_df, 9)


def test_job_packs_sample_data_efficiently(spark, data_dir, tokenizer):
    input_dir = data_dir / "sf0.01"
    chunks = packing_report(spark, str(input_dir)).collect()
    assert packing_efficiency(chunks, 1024) > 0.99
    documents = {
        row[0]: np.array([*encode_text(tokenizer, row[1]), 0], ID_TYPE)
        for row in corpus.read_document_rows(input_dir)
    }
    assert sorted(chunk[:5] for chunk in chunks) == [
        (
            doc_id,
            start,
            len(ids[start : start + 1024]),
            zlib.crc32(ids[start : start + 1024]),
            len(ids),
        )
        for doc_id, ids in sorted(documents.items())
        for start in range(0, len(ids), 1024)
    ]
