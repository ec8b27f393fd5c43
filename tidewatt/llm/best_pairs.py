"""Streaming top-k search over one task's rows for a block of anchors."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Exclusive upper bound on scores, since vectors whose squared norm reaches it are dropped.
SCORE_LIMIT = 1 << 62
# Sums of integer products are exact in double precision below this.
_DOUBLE_EXACT_LIMIT = 2.0**52
_PATCH_ANCHORS, _PATCH_ROWS = 256, 2048


class Vectors(NamedTuple):
    """Vectors of equal dimension. Integer ``codes`` are stored as doubles, and ``reach`` is their maximum L2 norm."""

    ids: np.ndarray
    labels: np.ndarray
    codes: np.ndarray
    reach: float

    def scores(self, other: "Vectors") -> np.ndarray:
        """Return the exact pairwise inner products between these vectors and ``other``."""
        if self.reach * other.reach < _DOUBLE_EXACT_LIMIT:
            return (self.codes @ other.codes.T).astype(np.int64)
        return self.codes.astype(np.int64) @ other.codes.astype(np.int64).T


class Leaders:
    """Track the top ``count`` candidates per anchor and score window, by descending score and then ascending id.

    ``floors`` and ``ceilings`` are inclusive score bounds, with one row per anchor and one column per window.
    """

    def __init__(
        self,
        anchors: Vectors,
        same_label: bool,
        count: int,
        floors: np.ndarray,
        ceilings: np.ndarray,
    ):
        self.anchors = anchors
        self.same_label = same_label
        self.count = count
        self.floors = floors.copy()
        self.ceilings = ceilings
        self.held = np.empty((3, 0), np.int64)

    @classmethod
    def of_own_label(cls, anchors: Vectors, count: int) -> "Leaders":
        """Create a tracker with one window per anchor that accepts other rows with the same label at any score."""
        ceilings = np.full((len(anchors.ids), 1), SCORE_LIMIT)
        return cls(anchors, True, count, -ceilings, ceilings)

    def offer(self, candidates: Vectors, scores: np.ndarray) -> None:
        """Merge candidates into the top k. A full window's floor is raised to its k-th score to prune later rows."""
        anchor, row = np.nonzero(scores >= self.floors.min(axis=1, keepdims=True))
        is_eligible = (
            self.anchors.labels[anchor] == candidates.labels[row]
        ) == self.same_label
        is_eligible &= self.anchors.ids[anchor] != candidates.ids[row]
        anchor = anchor[is_eligible]
        row = row[is_eligible]
        score = scores[anchor, row]
        pair, window = np.nonzero(
            (self.floors[anchor] <= score[:, None])
            & (score[:, None] <= self.ceilings[anchor])
        )
        if not len(pair):
            return
        new_entries = [
            anchor[pair] * self.floors.shape[1] + window,
            score[pair],
            candidates.ids[row[pair]],
        ]
        entries = np.hstack([self.held, new_entries])
        entries = entries[:, np.lexsort((entries[2], -entries[1], entries[0]))]
        ranks = np.arange(entries.shape[1]) - np.searchsorted(entries[0], entries[0])
        self.held, kth_entries = (
            entries[:, ranks < self.count],
            entries[:, ranks == self.count - 1],
        )
        self.floors.flat[kth_entries[0]] = kth_entries[1]

    def pairs(self) -> np.ndarray:
        """Return a 3-row array of anchor ids, scores and candidate ids, deduplicated across windows."""
        windows, scores, ids = self.held
        return np.unique(
            [self.anchors.ids[windows // self.floors.shape[1]], scores, ids], axis=1
        )


def quantise(
    batches: Iterable[pa.RecordBatch], scale: float, block_size: int = _PATCH_ANCHORS
) -> Iterator[Vectors]:
    """Yield ``floor(scale * x)`` codes in blocks of equal dimension, dropping non-finite or too-large vectors."""
    for batch in batches:
        dimensions = pc.list_value_length(batch["embedding"]).to_numpy()
        for dimension in np.unique(dimensions):
            rows = batch.filter(dimensions == dimension)
            values = (
                rows["embedding"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .astype(np.float64)
            )
            with np.errstate(over="ignore", invalid="ignore"):
                codes = np.floor(scale * values).reshape(len(rows), dimension)
                squared_norms = np.einsum("ij,ij->i", codes, codes)
            ids = rows["vec_id"].to_numpy()
            labels = rows["label"].to_numpy()
            valid_indices = np.flatnonzero(squared_norms < SCORE_LIMIT)
            for start in range(0, len(valid_indices), block_size):
                block = valid_indices[start : start + block_size]
                yield Vectors(
                    ids[block],
                    labels[block],
                    codes[block],
                    squared_norms[block].max() ** 0.5,
                )


def update_top_candidates(
    groups: Iterable[list[Leaders]], batches: Iterable[pa.RecordBatch], scale: float
) -> None:
    """Update each group of top-k trackers with all rows. A group shares its anchors, so scores are computed once."""
    for candidates in quantise(batches, scale, _PATCH_ROWS):
        for trackers in groups:
            if trackers[0].anchors.codes.shape[1] == candidates.codes.shape[1]:
                scores = trackers[0].anchors.scores(candidates)
                for tracker in trackers:
                    tracker.offer(candidates, scores)
