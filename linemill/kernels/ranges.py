"""Read byte ranges of text files as passages.

Spark's text source exposes neither line offsets nor line terminators, so tasks that need offsets
read the bytes directly through Arrow's file systems. A line belongs to the range it starts in.
"""

from __future__ import annotations

import io
import math
import re
from collections.abc import Iterable, Iterator
from itertools import pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem

BATCH_BYTES = 8 * 1024**2
LZ4_FRAME_MAGIC = b"\x04\x22\x4d\x18"


def read_ranges(
    passage_size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read ranges ``(file_id, file_name, uri, codec, first, end)`` as passages of raw bytes."""
    for batch in batches:
        buffer, n_bytes = [], 0
        for row, byte_range in enumerate(
            batch.select(["uri", "codec", "first", "end"]).to_pylist()
        ):
            for start, text in _read_text_chunks(passage_size, **byte_range):
                buffer.append((row, start, text))
                n_bytes += len(text)
                if n_bytes >= BATCH_BYTES:
                    yield _to_record_batch(batch, buffer)
                    buffer, n_bytes = [], 0
        if buffer:
            yield _to_record_batch(batch, buffer)


def without_lz4_frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Filter out ``(uri, codec)`` rows whose file is in the standard LZ4 frame format."""

    def is_lz4_frame(uri: str, codec: str) -> bool:
        if codec != "lz4":
            return False
        fs, path = resolve_uri(uri)
        with fs.open_input_file(path) as file:
            return file.read(len(LZ4_FRAME_MAGIC)) == LZ4_FRAME_MAGIC

    for batch in batches:
        yield batch.filter([not is_lz4_frame(**row) for row in batch.to_pylist()])


def join_lines(
    passage_size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate ``(file, line)`` rows into passages ``(file, start, text)``.

    The input must consist of whole files, split on line feeds.
    """
    current_file, start = None, 0
    for batch in batches:
        files = batch["file"].to_numpy()
        lines = batch["line"]
        passage_ids = np.cumsum(pc.binary_length(lines).to_numpy() + 1) // passage_size
        split_points = (
            np.flatnonzero(
                (files[1:] != files[:-1]) | (passage_ids[1:] != passage_ids[:-1])
            )
            + 1
        )
        passages = []
        for first, end in pairwise([0, *split_points, len(batch)]):
            current_file, start = files[first], (
                start if files[first] == current_file else 0
            )
            text = b"\n".join(lines[first:end].to_pylist()) + b"\n"
            passages.append((current_file, start, text))
            start += len(text)
        yield pa.record_batch(
            list(map(pa.array, zip(*passages))), ["file", "start", "text"]
        )


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark file URI to an Arrow file system and a path within it."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="%/:@"))


def _read_text_chunks(
    size: int, uri: str, codec: str | None, first: int, end: float
) -> Iterator[tuple[int, bytes]]:
    fs, path = resolve_uri(uri)
    stream = fs.open_input_file(path)
    if codec:
        stream = pa.CompressedInputStream(stream, codec)
        end = math.inf
    else:
        stream.seek(max(first - 1, 0))
    # Latin-1 maps each byte to one character, and newline="" recognises LF, CR and CRLF without
    # translating them.
    with io.TextIOWrapper(
        io.BufferedReader(stream, 8 * size), "latin-1", newline=""
    ) as reader:
        start = first - 1 + len(reader.readline()) if first else 0
        while start < end and (
            passage := reader.read(min(size, end - start) - 1) + reader.readline()
        ):
            yield start, passage.encode("latin-1")
            start += len(passage)


def _to_record_batch(
    ranges: pa.RecordBatch, passages: list[tuple[int, int, bytes]]
) -> pa.RecordBatch:
    rows, starts, texts = map(pa.array, zip(*passages))
    files = ranges.select(["file_id", "file_name"]).take(rows)
    return files.append_column("start", starts).append_column("text", texts)
