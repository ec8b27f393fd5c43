"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The first stage drops
rows with a null id or a null or empty text, and deduplicates by id. Extra columns are passed through until
tokenization. Every stage processes texts without truncation and accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tidewatt.command_line import run_named_job
from tidewatt.llm.minhash import drop_near_duplicates
from tidewatt.llm.mixing import mix_sources
from tidewatt.llm.packing import pack_pieces
from tidewatt.llm.quality import drop_low_quality
from tidewatt.llm.queries import (
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    token_pieces_with_checksums,
    read_table,
)
from tidewatt.llm.repeats import remove_repeats
from tidewatt.sources.workspace import Workspace, passing_results


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the weighted quality rules."""
    return drop_low_quality(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (five-word shingles, similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated substrings of 200 bytes or more and recompute ``n_chars``."""
    return remove_repeats(docs).withColumn("n_chars", length("text").cast("bigint"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the source weights. Copies keep their ``doc_id``."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its chunks with their token ``ids`` and their position in a packed sequence.

    The random ordering depends on each row's position in the mix, to keep copies of a document apart.
    """
    return pack_pieces(
        token_pieces_with_checksums(docs), SEQUENCE_TOKENS, by_position=True
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("minhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is saved under the stage name and read back. Its intermediate results are cleaned up.
    """
    workspace = Workspace(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with passing_results(spark):
            docs = workspace.save(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    run_named_job("corpus_pipeline.py", {"run": run})
