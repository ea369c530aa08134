"""Exact products and sums of integer matrix tiles.

A tile is a ``side`` by ``side`` submatrix, serialised in sparse form as two lists: ``places``, the
row-major indices of its stored cells, and ``values``, the values of those cells.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa

# Doubles represent every integer below this exactly, so smaller sums can use the fast float matmul.
EXACT_FLOAT_LIMIT = 2.0**53

Batches = Iterable[pa.RecordBatch]
# A tile's origin (first row and column), its dense values, and a boolean mask of its stored cells.
Tile = tuple[tuple[int, int], np.ndarray, np.ndarray]


def multiply_tiles(side: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Multiply each row's ``left`` and ``right`` tiles, summing adjacent products by origin."""

    def iter_products() -> Iterator[Tile]:
        for batch in batches:
            for origin, left, right in zip(
                _iter_tile_origins(batch), batch["left"], batch["right"]
            ):
                (a, mask_a), (b, mask_b) = _unpack_tile(left, side), _unpack_tile(
                    right, side
                )
                rows = mask_a.any(axis=1)
                cols = mask_b.any(axis=0)
                product = np.zeros_like(a)
                product_mask = np.zeros_like(mask_a)
                product[np.ix_(rows, cols)] = _exact_matmul(a[rows], b[:, cols])
                product_mask[np.ix_(rows, cols)] = (
                    mask_a[rows].astype(np.float32) @ mask_b[:, cols]
                )
                yield origin, product, product_mask

    for (row_id, col_id), dense, mask in _sum_adjacent_tiles(iter_products()):
        fields = [np.flatnonzero(mask).astype(np.int32)], [dense[mask]]
        tile = pa.StructArray.from_arrays(
            list(map(pa.array, fields)), ["places", "values"]
        )
        yield pa.record_batch({"row_id": [row_id], "col_id": [col_id], "value": tile})


def add_tiles(side: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Sum adjacent tiles with the same origin and yield one row per cell of the result."""
    tiles = (
        (origin, *_unpack_tile(tile, side))
        for batch in batches
        for origin, tile in zip(_iter_tile_origins(batch), batch["value"])
    )
    for (row_id, col_id), dense, mask in _sum_adjacent_tiles(tiles):
        rows, cols = np.nonzero(mask)
        yield pa.record_batch(
            {
                "row_id": row_id + rows,
                "col_id": col_id + cols,
                "value": dense[rows, cols],
            }
        )


def _iter_tile_origins(batch: pa.RecordBatch) -> Iterator[tuple[int, int]]:
    return zip(batch["row_id"].to_pylist(), batch["col_id"].to_pylist())


def _unpack_tile(tile: pa.StructScalar, side: int) -> tuple[np.ndarray, np.ndarray]:
    dense = np.zeros(side * side, np.int64)
    mask = np.zeros(side * side, bool)
    indices = tile["places"].values.to_numpy()
    dense[indices], mask[indices] = tile["values"].values.to_numpy(), True
    return dense.reshape(side, side), mask.reshape(side, side)


def _sum_adjacent_tiles(tiles: Iterable[Tile]) -> Iterator[Tile]:
    """Sum adjacent tiles with the same origin. Raises ``OverflowError`` on int64 overflow."""
    for origin, group in groupby(tiles, lambda tile: tile[0]):
        _, total, total_mask = next(group)
        for _, dense, mask in group:
            prev_total = total
            total = total + dense
            total_mask = total_mask | mask
            if ((total < prev_total) != (dense < 0)).any():
                raise OverflowError("a cell of the product does not fit 64 bits")
        yield origin, total, total_mask


def _exact_matmul(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Multiply integer matrices exactly, using floating point where it loses no precision.

    Only rows with terms too large for doubles fall back to integer arithmetic, which is far slower.
    Raises ``OverflowError`` if a result does not fit in 64 bits.
    """
    float_a = a.astype(np.float64)
    float_b = b.astype(np.float64)
    bounds = 2 * (np.abs(float_a) @ np.abs(float_b)).max(axis=1)
    fits_float = bounds < EXACT_FLOAT_LIMIT
    needs_bigint = bounds >= np.iinfo(np.int64).max
    product = np.empty((len(a), b.shape[1]), np.int64)
    product[fits_float] = float_a[fits_float] @ float_b
    product[~fits_float & ~needs_bigint] = a[~fits_float & ~needs_bigint] @ b
    if needs_bigint.any():
        product[needs_bigint] = a[needs_bigint].astype(object) @ b.astype(object)
    return product
