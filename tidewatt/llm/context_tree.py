"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995), computed from counts.

A byte is encoded as eight binary decisions. Each decision, identified by the preceding bits of its byte, has a tree of
contexts of 0 to ``depth`` preceding bytes. A node's weighted probability is the mean of its Krichevsky-Trofimov (KT)
estimate and the product over its children. The estimate depends on the node's counts of zeros and ones, not on their
order, so the sequential algorithm reduces to one bottom-up aggregation and one top-down join per level.

A gram is an integer that packs the context bytes, oldest first, and the next byte. A node id is the same integer with
the decision in place of the last byte, so dropping its leading byte gives the parent id.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    getbit,
    greatest,
    inline,
    lit,
    log,
    log10,
    log1p,
    shiftright,
    struct,
    when,
)

from tidewatt.llm.batches import flatten_bytes, lower_ascii, sliding_uint64
from tidewatt.sources.workspace import Scratch

# A gram must fit in a positive 64-bit integer.
MAX_DEPTH = 6
# Sentinel bytes that never occur in UTF-8: start-of-text padding and the end-of-text marker.
START, END = 0xFE, 0xFF


def byte_grams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the gram for every byte and end marker after ASCII lowercasing, and the gram count per text."""
    data, offsets = flatten_bytes(lower_ascii(texts))
    pad = np.array([END] + [START] * depth, np.uint8)
    padded = np.concatenate(
        [
            pad[1:],
            np.insert(
                data, np.repeat(offsets[1:], depth + 1), np.tile(pad, len(texts))
            ),
        ]
    )
    is_symbol = np.ones(len(padded) - depth, bool)
    ends = offsets[1:] + np.arange(len(texts)) * (depth + 1)
    is_symbol[ends[:, None] + np.arange(1, depth + 1)] = False
    grams = sliding_uint64(padded)[: len(is_symbol)][is_symbol] >> (56 - 8 * depth)
    return grams.view(np.int64), np.diff(offsets) + 1


def gram_log_probabilities(
    counts: DataFrame, depth: int, scratch: Scratch
) -> DataFrame:
    """Compute ``log10_p`` of each gram's last byte given its context, from ``token``, ``n_all`` and ``n_train``."""
    decisions = counts.select(
        "token", "n_all", "n_train", inline(_decisions(col("token")))
    )
    bit_probability = when(col("bit") == 1, col("p_one")).otherwise(1 - col("p_one"))
    predictions = decisions.join(
        _mix_predictions(_compute_node_weights(decisions, depth, scratch)), "node"
    )
    return predictions.groupBy("token", "n_all").agg(
        F.sum(log10(bit_probability)).alias("log10_p")
    )


def _decisions(gram: Column) -> Column:
    """Return the leaf ``node`` and ``bit`` of a gram's eight decisions. A leading 1 bit marks the prefix length."""
    byte = gram.bitwiseAND(255)
    return array(
        *(
            struct(
                (gram - byte + shiftright(byte + 256, bit_index + 1)).alias("node"),
                getbit(byte, lit(bit_index)).alias("bit"),
            )
            for bit_index in range(8)
        )
    )


def _parent(depth: int) -> Column:
    return col("node").bitwiseAND(256**depth - 1)


def _compute_node_weights(
    decisions: DataFrame, depth: int, scratch: Scratch
) -> list[DataFrame]:
    """Return the nodes of each level, root first, with counts and the posterior ``weight`` of their KT estimate."""
    log_kt = _log_kt_estimate(col("total") - col("ones"), col("ones"))
    leaves = decisions.groupBy("node").agg(
        F.sum("n_train").alias("total"),
        F.sum(col("n_train") * col("bit")).alias("ones"),
    )
    levels = [
        scratch.store(leaves.withColumns({"log_weighted": log_kt, "weight": lit(1.0)}))
    ]
    for level in range(depth, 0, -1):
        parents = (
            levels[0]
            .groupBy(_parent(level).alias("node"))
            .agg(
                F.sum("total").alias("total"),
                F.sum("ones").alias("ones"),
                F.sum("log_weighted").alias("split"),
            )
        )
        log_sum = greatest("own", "split") + log1p(
            exp(-F.abs(col("own") - col("split")))
        )
        weight_cols = {
            "log_weighted": log_sum - math.log(2),
            "weight": exp(col("own") - log_sum),
        }
        levels.insert(
            0,
            scratch.store(
                parents.withColumn("own", log_kt)
                .withColumns(weight_cols)
                .drop("own", "split")
            ),
        )
    return levels


def _mix_predictions(levels: list[DataFrame]) -> DataFrame:
    """Compute ``p_one``, the probability of a 1 bit, at each leaf.

    Each node on the path from the root contributes its estimate, scaled by its weight and the remaining mixture mass.
    """
    weight = col("weight")
    estimate = (col("ones") + 0.5) / (col("total") + 1)
    mixture_cols = [
        col("node"),
        (col("p_one") + col("left") * weight * estimate).alias("p_one"),
        (col("left") * (1 - weight)).alias("left"),
    ]
    mixed = (
        levels[0]
        .withColumns({"p_one": lit(0.0), "left": lit(1.0)})
        .select(*mixture_cols)
    )
    for depth, nodes in enumerate(levels[1:], 1):
        parents = mixed.withColumnRenamed("node", "parent")
        mixed = (
            nodes.withColumn("parent", _parent(depth))
            .join(parents, "parent")
            .select(*mixture_cols)
        )
    return mixed.select("node", "p_one")


def _log_kt_estimate(zeros: Column, ones: Column) -> Column:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given bit counts."""
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series, evaluated at ``x + 8`` for accuracy to 11 decimal places."""
    z = x + 8
    inverse_square = 1 / (z * z)
    series = (
        1 / 12
        - (1 / 360 - (1 / 1260 - inverse_square / 1680) * inverse_square)
        * inverse_square
    ) / z
    rising_factorial = math.prod(x + i for i in range(8))
    return (
        (z - 0.5) * log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - log(rising_factorial)
    )
