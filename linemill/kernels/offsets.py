"""Compute the byte offsets of lines and words in passages.

An offset is a cumulative sum over the text. Built-in expressions would need a window function,
which shuffles and sorts every word, so these kernels sum over the batch's UTF-8 bytes instead.
Input batches have the columns ``start`` and ``text``; all others are repeated on each output row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

LF, CR = b"\n\r"
WHITE_SPACE = b" \t\n\r\f"
SLICE_BYTES = 256 * 1024

Batches = Iterable[pa.RecordBatch]
Slices = Iterable[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]


def locate_lines(batches: Batches) -> Batches:
    """Yield one row per line, with ``line_offset`` and ``line``."""
    for batch, data, bounds in _iter_slices(batches):
        starts = _find_line_starts(data, bounds)
        rows, shift = _locate_positions(batch, bounds, starts)
        lines = _build_string_array(data, (data != LF) & (data != CR), starts)
        yield _build_output_batch(batch, rows, line_offset=starts + shift, line=lines)


def locate_words(batches: Batches) -> Batches:
    """Yield one row per word, with ``byte_offset``, ``word`` and ``nominal_offset``."""
    for batch, rows, word_columns in _tokenize_slices(_iter_slices(batches)):
        yield _build_output_batch(batch, rows, **word_columns)


def list_offsets(offset: str, batches: Batches) -> Batches:
    """Yield one row per passage and distinct ``word``, with its ``offsets`` in text order."""
    for batch, rows, word_columns in _tokenize_slices(_iter_slices(batches)):
        keys = rows << 32 | word_columns["word"].dictionary_encode().indices.to_numpy()
        order = np.argsort(keys, kind="stable")
        group_bounds = np.flatnonzero(
            np.diff(keys[order], prepend=-1, append=-1)
        ).astype(np.int32)
        first_idx = order[group_bounds[:-1]]
        offsets = pa.ListArray.from_arrays(group_bounds, word_columns[offset][order])
        yield _build_output_batch(
            batch,
            rows[first_idx],
            word=word_columns["word"].take(first_idx),
            offsets=offsets,
        )


def quote_lines(batches: Batches) -> Batches:
    """Group each passage's ``hits`` into one row per word and line, with the text of that line.

    ``hits`` must be sorted ``(word, offset)`` pairs. ``line_no`` continues from the passage's
    ``lines_before``.
    """
    for batch, data, bounds in _iter_slices(batches):
        rows = batch["hits"].value_parent_indices().to_numpy()
        words, offsets = batch["hits"].flatten().flatten()
        starts = _find_line_starts(data, bounds)
        positions = offsets.to_numpy() - (batch["start"].to_numpy() - bounds[:-1])[rows]
        line_idx = np.searchsorted(starts, positions, side="right") - 1
        keys = line_idx << 32 | words.dictionary_encode().indices.to_numpy()
        group_bounds = np.flatnonzero(np.diff(keys, prepend=-1, append=-1)).astype(
            np.int32
        )
        rows = rows[group_bounds[:-1]]
        line_idx = line_idx[group_bounds[:-1]]
        line_no_shift = (
            batch["lines_before"].to_numpy() + 1 - np.searchsorted(starts, bounds[:-1])
        )
        yield pa.record_batch(
            {
                "word": words.take(group_bounds[:-1]),
                "file_name": batch["file_name"].take(rows),
                "line_no": line_no_shift[rows] + line_idx,
                "line": _build_string_array(
                    data, (data != LF) & (data != CR), starts
                ).take(line_idx),
                "offsets": pa.ListArray.from_arrays(group_bounds, offsets),
            }
        )


def _tokenize_slices(
    slices: Slices,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, dict]]:
    """Yield ``(batch, row index of each word, word columns)`` for each slice that has words."""
    is_word_byte = ~np.isin(np.arange(256), list(WHITE_SPACE))
    for batch, data, bounds in slices:
        word_mask = is_word_byte[data]
        after_delimiter = np.append(True, ~word_mask)
        after_delimiter[bounds] = True
        starts = np.flatnonzero(word_mask & after_delimiter[:-1])
        if not len(starts):
            continue
        # A character is one UTF-16 code unit, or two if its UTF-8 encoding has four bytes.
        code_units = (word_mask & (data >> 6 != 0b10)).astype(np.int8) + (data >= 0xF0)
        widths = np.add.reduceat(code_units, starts, dtype=np.int64) + 1
        prefix_sums = np.cumsum(widths) - widths
        line_starts = _find_line_starts(data, bounds)
        line_idx = np.searchsorted(line_starts, starts, side="right") - 1
        first_word = np.searchsorted(starts, line_starts)[line_idx]
        rows, shift = _locate_positions(batch, bounds, starts)
        word_columns = {
            "byte_offset": starts + shift,
            "word": _build_string_array(data, word_mask, starts),
            "nominal_offset": line_starts[line_idx]
            + shift
            + prefix_sums
            - prefix_sums[first_word],
        }
        yield batch, rows, word_columns


def _iter_slices(batches: Batches) -> Slices:
    """Yield ``(batch slice, text bytes, row boundaries)`` with about ``SLICE_BYTES`` of text."""
    for batch in batches:
        text = batch["text"].fill_null("").cast(pa.large_binary())
        _, offsets_buffer, data_buffer = text.buffers()
        bounds = np.frombuffer(
            offsets_buffer, np.int64, len(text) + 1, offset=8 * text.offset
        )
        split_points = np.flatnonzero(np.diff(bounds[:-1] // SLICE_BYTES)) + 1
        for start, end in pairwise([0, *split_points, len(text)]):
            if bounds[end] > bounds[start]:
                data = np.frombuffer(data_buffer, np.uint8)[bounds[start] : bounds[end]]
                yield batch[start:end], data, bounds[start : end + 1] - bounds[start]


def _find_line_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    before_lf = np.append(data[1:] == LF, False)
    is_start = np.append(True, (data == LF) | ((data == CR) & ~before_lf))
    is_start[bounds] = True
    return np.flatnonzero(is_start[:-1])


def _locate_positions(
    batch: pa.RecordBatch, bounds: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's row index and the shift that converts it to a file offset."""
    rows = np.searchsorted(bounds, positions, side="right") - 1
    return rows, (batch["start"].to_numpy() - bounds[:-1])[rows]


def _build_string_array(
    data: np.ndarray, mask: np.ndarray, starts: np.ndarray
) -> pa.StringArray:
    """Split ``data`` into strings at ``starts``, keeping only the bytes selected by ``mask``."""
    bounds = np.append(0, np.cumsum(np.add.reduceat(mask, starts, dtype=np.int64)))
    buffers = pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data[mask])
    return pa.StringArray.from_buffers(len(starts), *buffers)


def _build_output_batch(
    batch: pa.RecordBatch, rows: np.ndarray, **columns
) -> pa.RecordBatch:
    passthrough_cols = [
        name for name in batch.schema.names if name not in ("start", "text")
    ]
    return pa.record_batch(
        {**{name: batch[name].take(rows) for name in passthrough_cols}, **columns}
    )
