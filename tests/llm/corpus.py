"""Helpers for building small test corpora. All text is synthetic, and data quality issues are intentional."""

import random
import re
import string
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "count key row rank slab size start end length offset kept digest spans shard position status tile".split()

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ter",
    "un",
    "sha",
    "ré",
    "vo",
    "in",
    "dü",
    "pe",
    "so",
    "a",
    "ni",
]
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, n_words: int) -> str:
    """Generate seeded random text with ten words per sentence and four sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 4]) for i in range(0, len(sentences), 4)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new ones."""
    words = text.split(" ")
    for i in random.Random(seed).sample(range(len(words)), n_edits):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column; empty, blank, repetitive and very long texts; duplicate rows and IDs."""
    return [
        (-5, None, "a"),
        (-4, "", None),
        (-3, " \t\n\x0b\x0c\r", "a"),
        (-2, "One", "b"),
        (-1, " ONE\n", "b"),
        (-6, "É\u00a0é\u2003x\x00y \U0001f600 \u0085z\x1c", ""),
        (-7, "la " * 400, "b"),
        (-8, generate_text(-8, 60_000), None),
        (2**40, generate_text(1040, 50), "b"),
        (2**40, generate_text(1040, 50), "b"),
        (2**41, "a lesser text", "a"),
        (2**41, "the greater text", "a"),
        (None, generate_text(1041, 50), "a"),
        (None, None, None),
    ]


def create_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame that includes the conflicting columns."""
    return with_conflicting_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA)
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))


def get_texts_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Map each non-null ID to its lexicographically greatest text, treating null text as empty."""
    sorted_pairs = sorted(
        (doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None
    )
    return dict(sorted_pairs)


def read_document_rows(input_dir: Path) -> list[tuple]:
    """Read the documents table in ``input_dir`` as ``(doc_id, text, source)`` tuples."""
    table = pq.read_table(
        input_dir / "documents.parquet", columns=["doc_id", "text", "source"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def write_documents(input_dir: Path, rows: Sequence[tuple]) -> str:
    """Write the rows to ``documents.parquet`` in ``input_dir`` and return the directory path."""
    columns = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "lang": pa.string(),
    }
    records = [dict(zip(columns, row), n_chars=len(row[1] or "")) for row in rows]
    table = pa.Table.from_pylist(records, pa.schema(columns | {"n_chars": pa.int64()}))
    pq.write_table(table, input_dir / "documents.parquet")
    return str(input_dir)


def index_by_key(df: DataFrame, key: str = "doc_id") -> dict[int, Row]:
    """Collect a DataFrame into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lowercase(text: str) -> str:
    """Lowercase ASCII letters only."""
    return text.translate(_TO_LOWER)


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> Mapping[int, int]:
    """Map each node to the smallest node in its connected component using naive union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}
