"""Pack document chunks into sequences using shortest-pack-first histogram packing (Krell et al., 2021).

Packing is planned on the histogram of chunk lengths, whose size depends on the capacity rather than the corpus. Chunks
of equal length are interchangeable, so each is assigned a slot in the plan by its rank within that length.
"""

import heapq
import itertools
import math
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tidewatt.llm.expressions import integer_divide
from tidewatt.llm.rows import hash_range_bucket, stepwise, with_prefix_sum
from tidewatt.llm.tokens import ID_TYPE
from tidewatt.sources.tables import records_to_dataframe
from tidewatt.sources.workspace import materialize


class Pattern(NamedTuple):
    """A layout shared by ``count`` sequences of ``filled`` tokens each, stored as ``runs`` of (length, chunk count)."""

    filled: int
    runs: tuple[tuple[int, int], ...]
    count: int


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Build packing patterns by assigning chunks, longest first, to the shortest packs that can fit them.

    Remaining chunks start new packs, each holding as many chunks of that length as fit. Each length adds at most two
    patterns, so there are at most ``2 * capacity`` in total.
    """
    packs: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and packs and packs[0].filled + length <= capacity:
            shortest = heapq.heappop(packs)
            n_assigned = min(remaining, shortest.count)
            *prefix, (last_length, last_count) = shortest.runs
            runs = (
                (*prefix, (length, last_count + 1))
                if last_length == length
                else (*shortest.runs, (length, 1))
            )
            heapq.heappush(packs, Pattern(shortest.filled + length, runs, n_assigned))
            if n_assigned < shortest.count:
                heapq.heappush(
                    packs, shortest._replace(count=shortest.count - n_assigned)
                )
            remaining -= n_assigned
        n_full, remainder = divmod(remaining, capacity // length)
        for n_chunks, count in ((capacity // length, n_full), (remainder, 1)):
            if n_chunks and count:
                heapq.heappush(
                    packs, Pattern(n_chunks * length, ((length, n_chunks),), count)
                )
    return sorted(packs, reverse=True)


def pack_pieces(
    chunks: DataFrame, capacity: int, by_position: bool = False
) -> DataFrame:
    """Assign each chunk (``doc_id``, ``start``, ``length``) a zero-based ``sequence_id`` and an ``offset`` within it.

    Sequences are filled contiguously from offset 0. All input columns are kept, except that existing ``sequence_id``
    and ``offset`` columns are replaced. Duplicate rows are each packed, and null ids are allowed. A length that is null
    or not between 1 and ``capacity`` raises a ``ValueError``. Empty input returns an empty result.

    Chunks are assigned to slots in hash order, and the sequences of all patterns are interleaved. With ``by_position``
    the hash also includes the row's position in its partition, which spreads out duplicates but makes the result
    depend on the partitioning.
    """
    salt = [monotonically_increasing_id()] if by_position else []
    sort_hash = xxhash64("doc_id", "start", *salt).alias("lottery")
    nested = chunks.drop("sequence_id", "offset").select(
        "length", sort_hash, struct("*").alias("piece")
    )
    with stepwise(chunks.sparkSession):
        rows = materialize(nested)
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    schema = "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, n_pieces bigint, base bigint"
    patterns = plan_patterns(histogram, capacity)
    slots = records_to_dataframe(
        chunks.sparkSession, list(_iter_slots(patterns)), schema
    )
    bucket = hash_range_bucket(chunks.sparkSession, col("lottery"))
    order = ["lottery", "piece.doc_id", "piece.start"]
    ranked = with_prefix_sum(rows, "rank", lit(1), ["length"], bucket, order)
    assigned = ranked.join(broadcast(slots), "length").filter(
        "first_rank <= rank AND rank < end_rank"
    )
    relative_rank = col("rank") - col("first_rank")
    sequence = col("first_sequence") + integer_divide(relative_rank, col("n_pieces"))
    return assigned.select(
        "piece.*",
        _golden_ratio_permutation(
            sequence, sum(pattern.count for pattern in patterns) or 1
        ).alias("sequence_id"),
        (col("base") + relative_rank % col("n_pieces") * col("length")).alias("offset"),
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per ``sequence_id`` with its chunks' ``doc_ids``, ``lengths`` and concatenated token ``ids``.

    Each sequence is padded to ``capacity`` unless its length is already a power of two.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    padded_bytes = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(capacity)
        * ID_TYPE.itemsize
    )
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        rpad(
            ids,
            padded_bytes.cast("int"),
            lit(pad_id.to_bytes(ID_TYPE.itemsize, "little")),
        ).alias("ids"),
    )


def _golden_ratio_permutation(index: Column, count: int) -> Column:
    """Permute the indices in ``[0, count)`` with a golden-ratio stride, which spreads consecutive indices evenly."""
    stride = next(
        step
        for step in itertools.count(int(count * (5**0.5 - 1) / 2))
        if math.gcd(step, count) == 1
    )
    return (index.cast("decimal(18, 0)") * stride % count).cast("bigint")


def _iter_slots(patterns: list[Pattern]) -> Iterator[dict[str, int]]:
    """Yield the chunk rank range, first sequence and base offset for each run of each pattern."""
    next_rank, first_sequence = Counter(), 0
    for pattern in patterns:
        base_offset = 0
        for length, n_chunks in pattern.runs:
            first_rank = next_rank[length]
            next_rank[length] += n_chunks * pattern.count
            yield {
                "length": length,
                "first_rank": first_rank,
                "end_rank": next_rank[length],
                "first_sequence": first_sequence,
                "n_pieces": n_chunks,
                "base": base_offset,
            }
            base_offset += n_chunks * length
        first_sequence += pattern.count
