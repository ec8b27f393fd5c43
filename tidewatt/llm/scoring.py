"""Score documents with language models trained on the corpus itself.

Both models train on the rows where ``held_out`` is not true, then score every row with the counts frozen. To score a
corpus against a trusted one, union the two and hold out the first. Texts are read in full with A to Z lowercased, and
null is treated as empty. Rows with a null id are dropped, and rows are deduplicated by id, keeping the greatest text.
Other columns are ignored. Empty input produces an empty result.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10

from tidewatt.llm.batches import word_hashes
from tidewatt.llm.context_tree import MAX_DEPTH, byte_grams, gram_log_probabilities
from tidewatt.llm.frequencies import MAX_BROADCAST_TOKENS, count_tokens, sum_over_tokens
from tidewatt.llm.rows import stepwise, texts_by_id
from tidewatt.sources.workspace import materialize

# The end-of-text token is the hash of the empty string, which never occurs as a word.
_END_OF_TEXT = np.uint64(xxhash.xxh3_64_intdigest(b""))


def context_tree_scores(
    documents: DataFrame,
    held_out: Column,
    depth: int = 4,
    n_broadcast: int = MAX_BROADCAST_TOKENS,
) -> DataFrame:
    """Compute each document's log10 probability ``score`` and ``bits_per_byte`` under context-tree weighting.

    The model encodes the text's ``n_bytes`` followed by an end-of-text symbol, which counts as a byte in the mean.
    With no training data, every symbol costs eight bits.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"the depth must lie between 0 and {MAX_DEPTH} bytes")
    texts = _texts_with_holdout_flag(documents, held_out)
    tokenize = partial(byte_grams, depth=depth)
    with stepwise(documents.sparkSession) as scratch:
        model = scratch.store(
            gram_log_probabilities(
                scratch.store(count_tokens(texts, tokenize)), depth, scratch
            )
        )
        scores = sum_over_tokens(
            texts, tokenize, model, ["log10_p"], n_broadcast, scratch
        ).select(
            "doc_id",
            (col("n_tokens") - 1).alias("n_bytes"),
            col("log10_p").alias("score"),
            (-col("log10_p") * math.log2(10) / col("n_tokens")).alias("bits_per_byte"),
        )
        return materialize(scores)


def unigram_scores(
    documents: DataFrame, held_out: Column, n_broadcast: int = MAX_BROADCAST_TOKENS
) -> DataFrame:
    """Compute each document's log10 probability ``score`` under a baseline unigram model with add-one smoothing.

    Tokens are words, identified by 64-bit hashes, plus one end-of-text token. ``n_known`` is how many of a document's
    ``n_tokens`` occur in the training data, which has ``train_tokens`` tokens in total.
    """
    texts = _texts_with_holdout_flag(documents, held_out)
    with stepwise(documents.sparkSession) as scratch:
        counts = scratch.store(count_tokens(texts, _word_tokens))
        is_known = col("n_train") > 0
        n_tokens, vocab_size = counts.agg(
            coalesce(F.sum("n_train"), lit(0)), count_if(is_known)
        ).first()
        probability = (col("n_train") + 1) / (n_tokens + vocab_size + 1)
        model = counts.withColumns(
            {"log10_p": log10(probability), "n_known": is_known.cast("double")}
        )
        scores = sum_over_tokens(
            texts, _word_tokens, model, ["log10_p", "n_known"], n_broadcast, scratch
        ).select(
            "doc_id",
            "n_tokens",
            col("n_known").cast("bigint"),
            lit(n_tokens).cast("bigint").alias("train_tokens"),
            col("log10_p").alias("score"),
        )
        return materialize(scores)


def _texts_with_holdout_flag(documents: DataFrame, held_out: Column) -> DataFrame:
    return texts_by_id(documents, coalesce(held_out, lit(False)).alias("held_out"))


def _word_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, row_idx = word_hashes(texts)
    n_words = np.bincount(row_idx, minlength=len(texts))
    return (
        np.insert(hashes, np.cumsum(n_words), _END_OF_TEXT).view(np.int64),
        n_words + 1,
    )
