"""Helpers for rebatching a task's Arrow batches by size or key and viewing their text as NumPy arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 21
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding at most ``max_bytes`` of ``text``, plus one row."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        for start, end in iter_run_bounds(
            (np.cumsum(lengths, dtype=np.int64) - lengths) // max_bytes
        ):
            yield batch.slice(start, end - start)
    # The Python worker is reused, and its next task may need memory outside the Arrow pool.
    pa.default_memory_pool().release_unused()


def rebatch_on_key_boundaries(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans two batches. The input must be sorted by ``key``."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per key. The input must be sorted by ``key``."""
    for batch in rebatch_on_key_boundaries(batches, key):
        for start, end in iter_run_bounds(batch[key].to_numpy()):
            yield batch.slice(start, end - start)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def iter_run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the half-open ``(start, end)`` bounds of each run of equal values."""
    return pairwise([*np.flatnonzero(run_start_mask(values)).tolist(), len(values)])


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their offsets, starting at 0."""
    binary = texts.cast(pa.large_binary())
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(binary.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the 8-byte window starting at each position as a big-endian integer, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word and the index of the text that contains it."""
    token_lists = pc.ascii_split_whitespace(lower_ascii(texts))
    tokens = token_lists.flatten().view(pa.large_binary())
    is_word = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_word).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return (
        hashes[encoded.indices.to_numpy()],
        pc.list_parent_indices(token_lists).filter(is_word).to_numpy(),
    )


def lower_ascii(texts: pa.Array) -> pa.Array:
    """Lowercase the ASCII letters in each text. The input bytes need not be valid UTF-8."""
    return pc.ascii_lower(
        unflatten_bytes(*flatten_bytes(texts)).view(pa.large_string())
    )
