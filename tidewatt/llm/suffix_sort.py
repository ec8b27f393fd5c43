"""The two task-local steps of duplicate window detection: anchor (minimizer) selection and radix sorting."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from tidewatt.llm.batches import (
    flatten_bytes,
    sliding_uint64,
    run_start_mask,
    split_batches_by_bytes,
    rebatch_on_key_boundaries,
)

RUN_SCHEMA = (
    "doc_id bigint, origin int, start int, n_windows int, anchor bigint, n_anchors int"
)
MATCH_SCHEMA = "doc_id bigint, origin int, n_windows int, text binary"

# Number of windows per chunk when computing anchors, regardless of text length.
_STRIDE = 1 << 15
_SORT_BATCH_BYTES = 1 << 17


def anchored_runs(
    batches: Iterable[pa.RecordBatch], window: int, anchor_bytes: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Group the sliding windows of each ``text`` into consecutive runs with the same ``anchor``.

    A window's anchor is its minimizer: the smallest rolling hash among its substrings of length ``anchor_bytes``. It
    depends only on the window's bytes, so identical windows have the same anchor and adjacent windows usually do too.
    ``n_anchors`` counts the anchor positions in a run. Periodic text has several, and only then can a run contain
    duplicate windows.
    """
    span = _STRIDE + window
    position_mask = np.uint64((1 << span.bit_length()) - 1)
    base = int(np.random.default_rng(seed).integers(2**61)) * 8 + 5
    powers, inverse_powers = (
        np.full(span, factor, np.uint64).cumprod()
        for factor in (base, pow(base, -1, 2**64))
    )
    # Multiply by the base once more so that even the first byte of a substring affects the high bits.
    inverse_powers *= np.uint64(base)
    for batch in batches:
        data, offsets = flatten_bytes(batch["text"])
        # Runs also end at text boundaries, and where their windows would start to overlap the next text.
        breaks = np.sort(
            np.concatenate(
                [offsets, np.maximum(offsets[:-1], offsets[1:] - window + 1)]
            )
        )
        for chunk_start in range(0, len(data) - window + 1, _STRIDE):
            chunk = data[chunk_start : chunk_start + span - 1]
            sums = np.append(np.uint64(0), np.cumsum(chunk * powers[: len(chunk)]))
            hashes = (sums[anchor_bytes:] - sums[:-anchor_bytes]) * inverse_powers[
                : len(sums) - anchor_bytes
            ]
            indexed_hashes = (hashes & ~position_mask) | np.arange(
                len(hashes), dtype=np.uint64
            )
            anchor_pos = (
                _sliding_minimum(indexed_hashes, window - anchor_bytes + 1)
                & position_mask
            )

            is_start = run_start_mask(anchor_pos)
            is_start[
                breaks[
                    slice(
                        *np.searchsorted(
                            breaks, [chunk_start, chunk_start + len(anchor_pos)]
                        )
                    )
                ]
                - chunk_start
            ] = True
            starts = np.flatnonzero(is_start)
            row_idx = np.searchsorted(offsets, chunk_start + starts, side="right") - 1
            in_bounds = chunk_start + starts + window <= offsets[row_idx + 1]
            lengths = np.diff(starts, append=len(anchor_pos))[in_bounds]
            starts = starts[in_bounds]
            row_idx = row_idx[in_bounds]
            anchors = hashes[anchor_pos[starts]]
            run_starts = np.flatnonzero(
                run_start_mask(anchors) | run_start_mask(row_idx)
            )
            if len(run_starts):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(row_idx[run_starts]),
                        "origin": batch["origin"].take(row_idx[run_starts]),
                        "start": (chunk_start + starts - offsets[row_idx])[
                            run_starts
                        ].astype(np.int32),
                        "n_windows": np.add.reduceat(lengths, run_starts).astype(
                            np.int32
                        ),
                        "anchor": anchors[run_starts].view(np.int64),
                        "n_anchors": np.diff(run_starts, append=len(anchors)).astype(
                            np.int32
                        ),
                    }
                )


def sort_buckets(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Radix sort the windows in each ``bucket``. Input rows hold the ``text`` of runs and must be sorted by bucket.

    Runs of duplicate windows are emitted with a null text. A bucket split from a larger one (``is_part``) also emits
    one copy of each distinct window, as runs with their text, for comparison with the other parts.
    """
    for batch in rebatch_on_key_boundaries(
        split_batches_by_bytes(batches, _SORT_BATCH_BYTES), "bucket"
    ):
        data, offsets = flatten_bytes(batch["text"])
        row_idx = np.repeat(np.arange(len(batch)), np.diff(offsets))
        starts = np.flatnonzero(np.arange(len(data)) + window <= offsets[row_idx + 1])
        duplicates, is_group_start = _find_duplicate_windows(
            data,
            starts,
            run_start_mask(batch["bucket"].to_numpy()[row_idx[starts]]),
            window,
        )
        is_duplicate, is_forwarded = np.zeros((2, len(data)), bool)
        is_duplicate[duplicates] = True
        is_forwarded[starts] = batch["is_part"].to_numpy(zero_copy_only=False)[
            row_idx[starts]
        ]
        is_forwarded[duplicates[~is_group_start]] = False
        for mask in (is_duplicate, is_forwarded):
            breaks = np.flatnonzero(run_start_mask(mask) | run_start_mask(row_idx))
            run_starts, lengths = (
                breaks[mask[breaks]],
                np.diff(breaks, append=len(data))[mask[breaks]],
            )
            texts = [None] * len(run_starts)
            if mask is is_forwarded:
                texts = [
                    data[start:end].tobytes()
                    for start, end in zip(run_starts, run_starts + lengths + window - 1)
                ]
            origins = (
                batch["origin"].to_numpy()[row_idx[run_starts]]
                + run_starts
                - offsets[row_idx[run_starts]]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx[run_starts]),
                    "origin": origins.astype(np.int32),
                    "n_windows": lengths.astype(np.int32),
                    "text": pa.array(texts, pa.binary()),
                }
            )


def _find_duplicate_windows(
    data: np.ndarray, starts: np.ndarray, is_group_start: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find duplicate windows by MSD radix sorting suffixes on their first ``window`` bytes, using 8-byte digits.

    ``is_group_start`` marks the first entry of each group in ``starts``. Each pass sorts and splits the groups whose
    next digits differ, then drops singleton groups. Returns the groups of identical windows in the same
    ``(starts, is_group_start)`` format.
    """
    digits = sliding_uint64(data)
    starts = starts.copy()
    for depth in range(0, window, 8):
        digit = digits[depth:].take(starts) >> 8 * max(0, depth + 8 - window)
        is_mismatch = run_start_mask(digit) & ~is_group_start
        if is_mismatch.any():
            group_ids = np.cumsum(is_group_start, dtype=np.int32)
            needs_split = np.zeros(group_ids[-1] + 1, bool)
            needs_split[group_ids[is_mismatch]] = True
            indices = np.flatnonzero(needs_split.take(group_ids))
            order = indices[np.lexsort((digit[indices], group_ids[indices]))]
            starts[indices], digit[indices] = starts[order], digit[order]
            is_group_start = is_group_start | run_start_mask(digit)
        has_match = ~(is_group_start & np.append(is_group_start[1:], True))
        starts = starts[has_match]
        is_group_start = is_group_start[has_match]
    return starts, is_group_start


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
