"""Count token frequencies in a corpus and sum per-token values for each document.

A token is a 64-bit integer: a word hash, or a byte with its context. A ``Splitter`` tokenises texts and returns a flat
array of all tokens and the token count per text, which is always at least one.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, length

from tidewatt.llm.batches import run_start_mask, split_batches_by_bytes
from tidewatt.sources.workspace import Scratch

Splitter = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Maximum number of tokens to broadcast. Each token and each of its values takes 8 bytes.
MAX_BROADCAST_TOKENS = 1 << 20
_MAX_BUFFERED_COUNTS = 1 << 20
_BATCH_BYTES = 1 << 19


def count_tokens(texts: DataFrame, tokenize: Splitter) -> DataFrame:
    """Count each distinct ``token`` in all texts (``n_all``) and in those not ``held_out`` (``n_train``)."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for rows in split_batches_by_bytes(batches, _BATCH_BYTES):
            tokens, lengths = tokenize(rows["text"])
            encoded = pa.array(tokens).dictionary_encode()
            codes = encoded.indices.to_numpy()
            n_all = np.bincount(codes)
            held_out_codes = codes[
                np.repeat(rows["held_out"].to_numpy(zero_copy_only=False), lengths)
            ]
            n_train = n_all - np.bincount(held_out_codes, minlength=len(n_all))
            buffer.append(
                pa.record_batch(
                    {"token": encoded.dictionary, "n_all": n_all, "n_train": n_train}
                )
            )
            if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                buffer = [_merge_counts(buffer)]
                if len(buffer[0]) > _MAX_BUFFERED_COUNTS // 2:
                    yield buffer.pop()
        if buffer:
            yield _merge_counts(buffer)

    partial = texts.select("text", "held_out").mapInArrow(
        count_partition, "token bigint, n_all bigint, n_train bigint"
    )
    return partial.groupBy("token").agg(
        F.sum("n_all").alias("n_all"), F.sum("n_train").alias("n_train")
    )


def sum_over_tokens(
    texts: DataFrame,
    tokenize: Splitter,
    vocab: DataFrame,
    value_cols: Sequence[str],
    n_broadcast: int,
    scratch: Scratch,
) -> DataFrame:
    """Return ``n_tokens`` and the sums of ``value_cols``, looked up per token in ``vocab``, for each ``doc_id``.

    ``vocab`` must contain every token with its ``n_all``. The most frequent tokens are broadcast for a map-side lookup,
    so the join for the remaining tokens has no hot keys. The result does not depend on the broadcast cutoff.
    """
    is_frequent = col("n_all") >= _min_broadcast_count(vocab, n_broadcast)
    frequent = (
        vocab.where(is_frequent)
        .select("token", *(col(name).cast("double") for name in value_cols))
        .toArrow()
    )
    # Lookup misses get index -1, so append a zero to each column as their default value.
    columns = {name: np.append(frequent[name].to_numpy(), 0.0) for name in value_cols}
    lookup_bc = texts.sparkSession.sparkContext.broadcast(
        (pd.Index(frequent["token"].to_numpy()), columns)
    )

    def sum_frequent_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index, value_arrays = lookup_bc.value
        for rows in split_batches_by_bytes(batches, _BATCH_BYTES):
            tokens, lengths = tokenize(rows["text"])
            positions, offsets = index.get_indexer(tokens), np.append(
                0, np.cumsum(lengths)
            )
            sums = {
                name: np.add.reduceat(column[positions], offsets[:-1])
                for name, column in value_arrays.items()
            }
            misses = np.flatnonzero(positions < 0)
            rare = pa.ListArray.from_arrays(
                pc.cast(np.searchsorted(misses, offsets), pa.int32()), tokens[misses]
            )
            yield pa.record_batch(
                {"doc_id": rows["doc_id"], "n_tokens": lengths, "rare": rare, **sums}
            )

    fields = ", ".join(f"{name} double" for name in value_cols)
    schema = f"doc_id bigint, n_tokens bigint, rare array<bigint>, {fields}"
    partial = scratch.store(
        texts.select("doc_id", "text").mapInArrow(sum_frequent_tokens, schema)
    )
    rare_values = partial.select("doc_id", explode("rare").alias("token")).join(
        vocab.where(~is_frequent), "token"
    )
    combined = partial.drop("rare").unionByName(
        rare_values.select("doc_id", *value_cols), allowMissingColumns=True
    )
    return combined.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in ["n_tokens", *value_cols])
    )


def _merge_counts(counts: list[pa.RecordBatch]) -> pa.RecordBatch:
    def concat_column(name: str) -> np.ndarray:
        return np.concatenate([batch[name].to_numpy() for batch in counts])

    order = np.argsort(concat_column("token"))
    tokens = concat_column("token")[order]
    run_starts = np.flatnonzero(run_start_mask(tokens))
    sums = {
        name: np.add.reduceat(concat_column(name)[order], run_starts)
        for name in ("n_all", "n_train")
    }
    return pa.record_batch({"token": tokens[run_starts], **sums})


def _min_broadcast_count(vocab: DataFrame, n_broadcast: int) -> int:
    """Return the smallest power-of-two count threshold that selects at most ``n_broadcast`` tokens."""
    n_tokens = 0
    for n_bits, count in sorted(
        vocab.groupBy(length(F.bin("n_all"))).count().collect(), reverse=True
    ):
        n_tokens += count
        if n_tokens > n_broadcast:
            return 1 << n_bits
    return 1
