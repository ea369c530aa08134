"""Build inverted index lines by concatenating posting list fragments after Spark's sort."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linemill.kernels.offsets import Batches


def join_lines(per_line: int, batches: Batches) -> Batches:
    """Concatenate sorted rows into lines, buffering at most one line between batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        lines = _merge_adjacent_postings(pa.concat_batches([*pending, batch]), per_line)
        yield lines[:-1]
        pending = [lines[-1:]]
    yield from pending


def _merge_adjacent_postings(batch: pa.RecordBatch, limit: int) -> pa.RecordBatch:
    """Merge adjacent rows for the same word into rows of at most ``limit`` postings."""
    words = batch["word"]
    counts = batch["n"].to_numpy()
    is_new_word = np.append(True, pc.not_equal(words[1:], words[:-1]))
    prefix_sums = np.cumsum(counts) - counts
    line_no, line_pos = np.divmod(
        prefix_sums - np.maximum.accumulate(prefix_sums * is_new_word), limit
    )
    is_full = (np.diff(line_no, prepend=0) > 0) | (line_pos + counts > limit)
    starts = np.flatnonzero(is_new_word | is_full)
    grouped_postings = pa.ListArray.from_arrays(
        np.append(starts, len(batch)), batch["postings"]
    )
    return (
        batch.drop_columns(["n", "postings"])
        .take(starts)
        .append_column("n", pa.array(np.add.reduceat(counts, starts)))
        .append_column("postings", pc.binary_join(grouped_postings, ""))
    )
