"""Jobs that run the corpus operators on a directory with ``documents``, ``labels``, ``pages`` and ``embeddings``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_count,
    sha2,
    size,
)

from tidewatt.llm.derivatives import build_derivatives
from tidewatt.llm.embeddings import embedding_groups
from tidewatt.llm.expressions import words
from tidewatt.llm.filter_audit import audit_filters
from tidewatt.llm.hard_negatives import mine_hard_negatives
from tidewatt.llm.licences import scan_licences
from tidewatt.llm.minhash import near_duplicate_groups
from tidewatt.llm.mixing import plan_mix, cyclic_weights
from tidewatt.llm.packing import pack_pieces
from tidewatt.llm.quality import score_quality
from tidewatt.llm.repeats import remove_spans, repeated_spans
from tidewatt.llm.rows import texts_by_id
from tidewatt.llm.scoring import context_tree_scores, unigram_scores
from tidewatt.llm.signatures import MinHashSettings
from tidewatt.llm.tokens import tokenize_into_chunks, tokenizer_path
from tidewatt.llm.toxicity import fit_toxicity, score_toxicity
from tidewatt.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls

URL_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
SOURCE_WEIGHTS = cyclic_weights([5, 2, 1])
TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 0


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the input directory."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def minhash_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group the documents whose sets of four-word shingles have a Jaccard similarity of 0.8 or more."""
    return near_duplicate_groups(
        read_table(spark, input_dir, "documents"), MinHashSettings(shingle_words=4)
    )


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document with context-tree weighting and a unigram baseline, holding out 1/7 of the documents."""
    documents = read_table(spark, input_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    baseline = unigram_scores(documents, held_out).withColumnRenamed(
        "score", "base_score"
    )
    scores = baseline.join(context_tree_scores(documents, held_out), "doc_id")
    counts = ["n_tokens", "n_known", "train_tokens"]
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        *counts,
        "base_score",
        "score",
        "n_bytes",
        "bits_per_byte",
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to decision trees trained on the rule-labelled pages."""
    return classify_urls(read_table(spark, input_dir, "pages"), URL_RULES)


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mark each document as kept or rejected based on the weighted votes of the quality rules."""
    scored = score_quality(read_table(spark, input_dir, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select("doc_id", *counts, "base_failed", "kept", "quality")


def licence_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect known licences that match a whole document or a standalone line or paragraph within it."""
    return scan_licences(read_table(spark, input_dir, "documents"))


def archive_derivatives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive the linked metadata and plain-text records of every WARC ``record`` in the table ``warc_records``."""
    return build_derivatives(read_table(spark, input_dir, "warc_records"))


def repeated_passage_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how much of each document is in duplicate substrings of 200+ bytes, and the SHA-256 of the remainder."""
    documents = read_table(spark, input_dir, "documents")
    with_spans = texts_by_id(documents).join(
        repeated_spans(documents), "doc_id", "left"
    )
    return with_spans.withColumn(
        "rest", remove_spans(col("text"), col("spans"))
    ).select(
        "doc_id",
        length("text").cast("bigint").alias("n_bytes"),
        (length("text") - length("rest")).cast("bigint").alias("n_removed"),
        coalesce(array_size("spans"), lit(0)).cast("bigint").alias("n_spans"),
        sha2("rest", 256).alias("kept_sha256"),
    )


def source_mix_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's sampled word count and shard positions in a mix with source weights 5, 2, 1."""
    plan = plan_mix(read_table(spark, input_dir, "documents"), SOURCE_WEIGHTS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "places"
    )


def packing_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document chunk's position in the packed 1,024-token sequences, with a checksum of its token ids."""
    return pack_pieces(
        token_pieces_with_checksums(read_table(spark, input_dir, "documents")).drop(
            "ids"
        ),
        SEQUENCE_TOKENS,
    )


def token_pieces_with_checksums(documents: DataFrame) -> DataFrame:
    """Tokenize the documents into chunks and add the CRC-32 of each chunk's token ids."""
    chunks = tokenize_into_chunks(
        documents, tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def embedding_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group the embeddings whose cosine similarity is 0.95 or more."""
    return embedding_groups(read_table(spark, input_dir, "embeddings"))


def hard_negative_triples(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mine the top five positives for every hundredth embedding, and five similarly scored negatives per positive."""
    return mine_sampled_anchors(read_table(spark, input_dir, "embeddings"))


def mine_sampled_anchors(embeddings: DataFrame) -> DataFrame:
    """Mine hard negatives from all rows for the anchors whose id is divisible by 100."""
    return mine_hard_negatives(embeddings, col("vec_id") % 100 == 0)


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document by its abusive clauses, using a grammar tuned on the labels of an 80% training split."""
    documents = read_table(spark, input_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    scored = score_toxicity(
        documents,
        fit_toxicity(
            documents, read_table(spark, input_dir, "labels").filter(~held_out)
        ),
    )
    n_matched = size("clauses").alias("n_matched_clauses")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", n_matched
    )


def filter_interactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the total, good and toxic documents removed by five filters, per language and filter ordering.

    The filters reject short texts (A), repetitive texts (B), excessive uppercase (C), special characters (D) and
    duplicates after the first occurrence (E).
    """
    text = col("text")
    filters = {
        "A": size(words(text)) < 200,
        "B": 2 * size(array_distinct(words(text))) < size(words(text)),
        "C": 100 * regexp_count(text, lit("[A-Z]")).cast("bigint")
        > 3 * length(text).cast("bigint"),
        "D": text.rlike("[#$%&*|]"),
    }
    labels = read_table(spark, input_dir, "labels").selectExpr(
        "doc_id", "quality = 1 AS good", "toxic = 1 AS toxic"
    )
    return audit_filters(
        read_table(spark, input_dir, "documents"),
        filters,
        "lang",
        copy_filter="E",
        marks=labels,
    )
