"""Int8 quantisation of vectors and tiled dot products, computed within a task.

A unit vector ``u`` is stored as ``u_hat = scale * codes``, and ``error`` is the norm of ``u - u_hat``. By the
Cauchy-Schwarz inequality, ``dot(u, v) <= dot(u_hat, v_hat) + error_u + error_v + error_u * error_v``, so any pair whose
upper bound is below the threshold can be pruned.
"""

from collections.abc import Iterable, Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tidewatt.llm.batches import iter_groups
from tidewatt.llm.components import union_edges

TILE_SCHEMA = "tile bigint, packed struct<vec_ids: binary, codes: binary, scales: binary, errors: binary>"
# Bytes stored per vector in a tile in addition to its codes: id, scale and error.
VECTOR_OVERHEAD = 16

# Added to each error to cover single-precision rounding in the bound itself.
_ROUNDING_TOLERANCE = 1e-5
# Sums of int8 products are exact in single precision up to this many dimensions.
_MAX_EXACT_DIMENSIONS = 2**24 // 127**2
# Matrix products are computed in blocks that fit in a core's cache.
_PATCH_ROWS, _PATCH_COLUMNS = 128, 2048
_MAX_GATHER_ELEMENTS = 1 << 20


class Tile(NamedTuple):
    """A batch of quantised vectors: int8 ``codes`` (one row per vector) with their ``scales`` and ``errors``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Tile":
        """L2-normalise non-zero vectors and quantise them to int8."""
        normalised = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        scales = (np.abs(normalised).max(axis=1) / 127).astype(np.float32)
        codes = np.rint(normalised / scales[:, None])
        errors = (
            np.linalg.norm(normalised - codes * scales[:, None], axis=1)
            + _ROUNDING_TOLERANCE
        )
        return cls(codes.astype(np.int8), scales, errors.astype(np.float32))

    def possible_pairs(
        self, other: "Tile", threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per block, the row indices in both tiles of pairs whose cosine similarity may reach ``threshold``."""
        dtype = (
            np.float32 if self.codes.shape[1] <= _MAX_EXACT_DIMENSIONS else np.float64
        )
        codes = self.codes.astype(dtype)
        other_codes = other.codes.astype(dtype)
        for col, row in product(
            range(0, len(other_codes), _PATCH_COLUMNS),
            range(0, len(codes), _PATCH_ROWS),
        ):
            row_slice = slice(row, row + _PATCH_ROWS)
            col_slice = slice(col, col + _PATCH_COLUMNS)
            estimates = codes[row_slice] @ other_codes[col_slice].T
            estimates *= other.scales[col_slice]
            scales = self.scales[row_slice]
            errors = self.errors[row_slice]
            other_errors = other.errors[col_slice]
            max_margins = errors + (1 + errors) * other_errors.max()
            candidates = np.flatnonzero(
                estimates.max(axis=1) * scales + max_margins >= threshold
            )
            margins = (
                errors[candidates, None] + (1 + errors[candidates, None]) * other_errors
            )
            row_idx, col_idx = np.nonzero(
                estimates[candidates] * scales[candidates, None] + margins >= threshold
            )
            yield row + candidates[row_idx], col + col_idx


def pack_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Quantise the vectors of each ``tile`` and serialise them into one row."""
    for rows in iter_groups(batches, "tile"):
        arrays = {
            "vec_ids": rows["vec_id"].to_numpy(),
            **Tile.of(_to_scaled_matrix(rows))._asdict(),
        }
        packed = pa.record_batch(
            {name: [array.tobytes()] for name, array in arrays.items()}
        ).to_struct_array()
        yield rows.select(["tile"])[:1].append_column("packed", packed)


def screen_tiles(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield the ids of vectors with a candidate match in each (``tile``, ``partner``) pair, keyed by ``meeting``."""
    for rows in iter_groups(batches, "meeting"):
        packed_tiles = {row["tile"]: row["packed"] for row in rows.to_pylist()}
        pair_id, tile, partner = (
            rows[name][0].as_py() for name in ("meeting", "tile", "partner")
        )
        # A tile with no assigned vectors has no input row.
        if partner not in packed_tiles:
            continue
        (left_ids, left), (right_ids, right) = _unpack(packed_tiles[tile]), _unpack(
            packed_tiles[partner]
        )
        left_mask = np.zeros(len(left_ids), bool)
        right_mask = np.zeros(len(right_ids), bool)
        for left_idx, right_idx in left.possible_pairs(right, threshold):
            is_distinct = left_ids[left_idx] != right_ids[right_idx]
            left_mask[left_idx[is_distinct]] = right_mask[right_idx[is_distinct]] = True
        candidate_ids = np.union1d(left_ids[left_mask], right_ids[right_mask])
        if len(candidate_ids):
            yield pa.record_batch(
                {
                    "meeting": np.full(len(candidate_ids), pair_id),
                    "vec_id": candidate_ids,
                }
            )


def link_suspects(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Verify the candidate matches of each tile pair (``meeting``) in double precision.

    Individual edges are not emitted. Each matched vector is returned once per tile pair, with its edge count including
    duplicates (``n_links``) and the ``root`` of its connected component within that tile pair.
    """
    for rows in iter_groups(batches, "meeting"):
        ids, tiles, n_copies = (
            rows[name].to_numpy() for name in ("vec_id", "tile", "n_copies")
        )
        vectors = _to_scaled_matrix(rows)
        squared_norms = np.einsum("ij,ij->i", vectors, vectors)
        left = np.flatnonzero(tiles == tiles.min())
        right = np.flatnonzero(tiles == tiles.max())
        roots = np.arange(len(rows))
        n_links = np.zeros(len(rows), np.int64)
        batch_size = max(1, _MAX_GATHER_ELEMENTS // vectors.shape[1])
        for left_idx, right_idx in Tile.of(vectors[left]).possible_pairs(
            Tile.of(vectors[right]), threshold
        ):
            for start in range(0, len(left_idx), batch_size):
                a = left[left_idx[start : start + batch_size]]
                b = right[right_idx[start : start + batch_size]]
                cosines = np.einsum("ij,ij->i", vectors[a], vectors[b]) / np.sqrt(
                    squared_norms[a] * squared_norms[b]
                )
                is_match = (cosines >= threshold) & ((tiles[a] != tiles[b]) | (a < b))
                a, b = a[is_match], b[is_match]
                np.add.at(n_links, np.append(a, b), n_copies[np.append(b, a)])
                roots = union_edges(roots, a, b)
        matched = np.flatnonzero(n_links)
        yield pa.record_batch(
            {
                "vec_id": ids[matched],
                "n_links": n_links[matched],
                "root": ids[roots[matched]],
            }
        )


def unit_vectors(rows: pa.RecordBatch) -> np.ndarray:
    """Return the L2-normalised ``embedding`` vectors, which must be non-zero and of equal dimension."""
    vectors = _to_scaled_matrix(rows)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _to_scaled_matrix(rows: pa.RecordBatch) -> np.ndarray:
    """Return the vectors as doubles, each scaled by a power of two to avoid overflow and underflow when squared."""
    vectors = (
        rows["embedding"].flatten().to_numpy().astype(np.float64).reshape(len(rows), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _unpack(packed: dict) -> tuple[np.ndarray, Tile]:
    ids = np.frombuffer(packed["vec_ids"], np.int64)
    codes = np.frombuffer(packed["codes"], np.int8).reshape(len(ids), -1)
    return ids, Tile(
        codes,
        np.frombuffer(packed["scales"], np.float32),
        np.frombuffer(packed["errors"], np.float32),
    )
