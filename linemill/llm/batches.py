"""Utilities for processing Arrow batches within a task in size-bounded slices."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.llm.columns import sanitized_text

# Intermediate arrays use a few dozen times as much memory as the input text.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 1024

KeyGroup = dict[str, np.ndarray]


def map_text(
    kernel: Callable[..., pa.Array], result_type: str, *extra_cols: Column
) -> Column:
    """Apply ``kernel(texts, *extra_cols)`` to the ``text`` column, treating nulls as empty."""

    def apply(*arrays: pa.Array) -> pa.Array:
        slices = iter_slice_ranges(pc.binary_length(arrays[0]).to_numpy())
        return pa.concat_arrays(
            [kernel(*(array[rows] for array in arrays)) for rows in slices]
        )

    # Mark the UDF nondeterministic so Spark does not duplicate it in every filter on its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()(
        sanitized_text(), *extra_cols
    )


def iter_slice_ranges(
    sizes: np.ndarray, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield consecutive row slices within both limits. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        )
        stop = max(start + 1, min(max_stop, start + max_rows))
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_rows: int = SLICE_ROWS
) -> Iterator[pa.RecordBatch]:
    """Split batches with ``iter_slice_ranges``, using the byte lengths of ``column``."""
    for batch in batches:
        for rows in iter_slice_ranges(
            pc.binary_length(batch[column]).to_numpy(), max_rows=max_rows
        ):
            yield batch[rows]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int, target_rows: float = math.inf
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until either target is reached, skipping empty batches."""
    buffer, n_bytes, n_rows = [], 0, 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_bytes = n_bytes + batch.nbytes
        n_rows = n_rows + len(batch)
        if n_bytes >= target_bytes or n_rows >= target_rows:
            combined = pa.concat_batches(buffer)
            buffer = []
            n_bytes = 0
            n_rows = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[KeyGroup], KeyGroup],
    schema: str,
    max_rows: int | None = None,
) -> DataFrame:
    """Apply ``kernel`` to each key group in sorted partitions, passed as NumPy columns.

    Groups larger than ``max_rows`` are split. Unlike a grouped map, this avoids a JVM round trip
    per group, which matters when most groups have only a few rows.
    """

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results, n_rows = [], 0
        for group in _iter_key_groups(batches, keys, max_rows):
            results.append(kernel(group))
            n_rows += len(group[keys[0]])
            if n_rows >= SLICE_ROWS:
                yield pa.record_batch(_concat_groups(results))
                results, n_rows = [], 0
        if results:
            yield pa.record_batch(_concat_groups(results))

    return df.mapInArrow(apply, schema)


def _iter_key_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], max_rows: int | None
) -> Iterator[KeyGroup]:
    pending: list[KeyGroup] = []
    for batch in filter(len, batches):
        incoming = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }
        columns = _concat_groups([*pending, incoming])
        n_rows = len(columns[keys[0]])
        key_changed = np.any(
            [columns[key][1:] != columns[key][:-1] for key in keys], axis=0
        )
        bounds = pairwise([0, *(np.flatnonzero(key_changed) + 1), n_rows])
        splits = [
            i for start, stop in bounds for i in range(start, stop, max_rows or n_rows)
        ]
        for start, stop in pairwise(splits):
            yield {name: values[start:stop] for name, values in columns.items()}
        pending = [{name: values[splits[-1] :] for name, values in columns.items()}]
    yield from pending


def _concat_groups(groups: Sequence[KeyGroup]) -> KeyGroup:
    return {
        name: np.concatenate([group[name] for group in groups]) for name in groups[0]
    }


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive range, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the range that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def offsets_to_local_positions(offsets: np.ndarray) -> np.ndarray:
    """Return each element's position relative to the start of its range."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query value in the sorted ``keys``, or -1 if it is missing."""
    if len(keys) == 0:
        return np.full(len(queries), -1)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, indices, -1)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from ``data`` and value offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list array with one list per row."""
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def struct_array(**fields: np.ndarray | pa.Array | list) -> pa.Array:
    """Build a struct array from equal-length columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
