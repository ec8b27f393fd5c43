"""Shingling, MinHash signatures, and task-local pairwise comparison of the documents in a tile."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

from tidewatt.llm.batches import (
    iter_groups,
    run_start_mask,
    split_batches_by_bytes,
    word_hashes,
)
from tidewatt.llm.components import union_edges

SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>, signature array<tinyint>"

# The odd integer closest to 2^64 divided by the golden ratio, a common bit-mixing multiplier.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold has a 1 in 8 million chance of sharing no band, and the signature
    filter rejects it with probability at most ``miss_chance``. False negatives are far rarer for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 40
    band_size: int = 5
    miss_chance: float = 1e-7
    seed: int = 1

    def __post_init__(self):
        if (
            min(self.shingle_words, self.n_bands, self.band_size) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "shingles and bands need a positive size, and the threshold must lie in (0, 1]"
            )

    @property
    def n_hashes(self) -> int:
        """The length of a signature."""
        return self.n_bands * self.band_size

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching signature positions required to compare two shingle sets."""
        n = self.n_hashes
        p = Fraction(str(self.threshold))
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(
            k
            for k, probability in enumerate(binomial_cdf)
            if probability > self.miss_chance
        )

    def reaches_threshold(self, numerator, denominator):
        """Check ``numerator / denominator >= threshold`` using exact arithmetic. Accepts arrays or columns."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return numerator * ratio.denominator >= denominator * ratio.numerator


def sketch(
    batches: Iterable[pa.RecordBatch], settings: MinHashSettings
) -> Iterator[pa.RecordBatch]:
    """Compute each document's shingle count, set digest, LSH bucket per band, and signature (one byte per MinHash).

    The hash functions are drawn from the multiply-add-shift family, which is strongly universal on 32-bit keys.
    """
    factors, addends = np.random.default_rng(settings.seed).integers(
        2**64, size=(2, settings.n_hashes), dtype=np.uint64
    )
    for batch in split_batches_by_bytes(batches):
        shingle_sets = _shingle_sets(batch["text"], settings.shingle_words)
        minhashes = np.full(
            (len(batch), settings.n_hashes), np.iinfo(np.uint64).max, np.uint64
        )
        for doc_minhashes, shingles in zip(minhashes, shingle_sets, strict=True):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                hashed = (
                    shingles[start : start + _SHINGLE_BATCH_SIZE, None] >> 32
                ) * factors
                hashed += addends
                np.minimum(doc_minhashes, hashed.min(axis=0), out=doc_minhashes)
        minhashes >>= 32
        band_ids = np.broadcast_to(
            np.arange(settings.n_bands, dtype=np.uint64), (len(batch), settings.n_bands)
        )
        buckets = _combine_hashes(
            [band_ids, *np.split(minhashes, settings.band_size, axis=1)]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "digest": pa.array(
                    [
                        xxhash.xxh3_128_digest(shingles.tobytes())
                        for shingles in shingle_sets
                    ],
                    pa.binary(),
                ),
                "buckets": pa.array(list(buckets.view(np.int64)), pa.list_(pa.int64())),
                "signature": pa.array(
                    list(minhashes.astype(np.int8)), pa.list_(pa.int8())
                ),
            }
        )


def text_to_shingles(
    batches: Iterable[pa.RecordBatch], settings: MinHashSettings
) -> Iterator[pa.RecordBatch]:
    """Drop the ``text`` column and append a ``shingles`` column with each text's shingle set."""
    for batch in split_batches_by_bytes(batches):
        shingle_sets = [
            shingles.view(np.int64)
            for shingles in _shingle_sets(batch["text"], settings.shingle_words)
        ]
        yield batch.drop_columns("text").append_column(
            "shingles", pa.array(shingle_sets, pa.list_(pa.int64()))
        )


def link_tiles(
    batches: Iterable[pa.RecordBatch], settings: MinHashSettings
) -> Iterator[pa.RecordBatch]:
    """Compare the left and right rows of each ``tile`` and yield edges ``(a, b)`` between matching components.

    Pairs that are already connected are skipped, so a tile yields fewer edges than it has rows.
    """
    min_matches = settings.least_agreement
    for tile in iter_groups(batches, "tile"):
        components, component_idx = np.unique(
            tile["component"].to_numpy(), return_inverse=True
        )
        signatures = tile["signature"].flatten().to_numpy().reshape(len(tile), -1)
        sizes = tile["n_shingles"].to_numpy()
        dict_encoded = tile["shingles"].flatten().dictionary_encode()
        shingle_sets = np.split(dict_encoded.indices.to_numpy(), np.cumsum(sizes[:-1]))
        left, right = (
            np.flatnonzero(tile[side].to_numpy(zero_copy_only=False))
            for side in ("is_left", "is_right")
        )
        roots = np.arange(len(components))
        in_left_set = np.zeros(len(dict_encoded.dictionary), np.int64)
        for row in left:
            candidates = right[roots[component_idx[right]] != roots[component_idx[row]]]
            candidates = candidates[
                np.count_nonzero(signatures[candidates] == signatures[row], axis=1)
                >= min_matches
            ]
            if len(candidates):
                in_left_set[shingle_sets[row]] = 1
                matches = in_left_set[
                    np.concatenate(
                        [shingle_sets[candidate] for candidate in candidates]
                    )
                ]
                in_left_set[shingle_sets[row]] = 0
                overlap = np.add.reduceat(
                    matches, np.cumsum(sizes[candidates]) - sizes[candidates]
                )
                linked = component_idx[
                    candidates[
                        settings.reaches_threshold(
                            overlap, sizes[row] + sizes[candidates] - overlap
                        )
                    ]
                ]
                roots = union_edges(
                    roots, linked, np.full(len(linked), component_idx[row])
                )
        merged = np.flatnonzero(roots != np.arange(len(roots)))
        if len(merged):
            yield pa.record_batch(
                {"a": components[merged], "b": components[roots[merged]]}
            )


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles."""
    hashes, row_idx = word_hashes(texts)
    n_words = np.bincount(row_idx, minlength=len(texts))
    # Zero-pad each text so that one shorter than the shingle width still produces a single shingle.
    padded = np.zeros(len(hashes) + len(texts) * width, np.uint64)
    padded[np.arange(len(hashes)) + row_idx * width] = hashes
    shingles = _combine_hashes(
        [padded[lag : len(padded) - width + 1 + lag] for lag in range(width)]
    )
    starts = np.cumsum(n_words + width) - n_words - width
    ends = starts + np.maximum(n_words - width + 1, n_words > 0)
    sorted_shingles = (
        np.sort(shingles[start:end]) for start, end in zip(starts, ends, strict=True)
    )
    return [
        doc_shingles[run_start_mask(doc_shingles)] for doc_shingles in sorted_shingles
    ]


def _combine_hashes(arrays: list[np.ndarray]) -> np.ndarray:
    """Combine several arrays into an order-sensitive elementwise hash."""
    state = np.zeros(arrays[0].shape, np.uint64)
    for array in arrays:
        state += array
        state *= _GOLDEN_RATIO_64
        state ^= state >> 29
    return state
