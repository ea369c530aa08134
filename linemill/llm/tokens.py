"""Byte-level BPE tokenization of documents."""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.batches import (
    binary_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    offsets_to_local_positions,
    to_byte_buffer,
    iter_slice_ranges,
)
from linemill.llm.columns import sanitized_text

# Pre-tokenization regex of the public byte-level BPE vocabularies. Whitespace is matched 65,536
# characters at a time, because a much longer run would overflow the regex engine's stack.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,65536}(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Per-task limits: bytes of text encoded at once, and segments cached between those batches.
ENCODING_BYTES = 2 << 20
SEGMENT_CACHE_SIZE = 200_000
MAX_CACHED_CHARS = 64


def load_encoding(
    path: str | None = None, markers: Sequence[str] = ()
) -> tiktoken.Encoding:
    """Load a ``.tiktoken`` rank file, assigning the next free ids to end-of-text and ``markers``.

    ``path`` defaults to ``DEFAULT_VOCABULARY`` in the ``TOKENIZER_DIR`` directory.
    """
    if not (path or "TOKENIZER_DIR" in os.environ):
        raise ValueError("pass the path of a vocabulary, or set TOKENIZER_DIR")
    vocab_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    lines = vocab_path.read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    special_tokens = dict(zip([END_OF_TEXT, *markers], count(max(ranks.values()) + 1)))
    return tiktoken.Encoding(
        "bpe",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def select_unsigned_dtype(n_values: int) -> np.dtype:
    """Return little-endian uint16 if it holds all values below ``n_values``, otherwise uint32."""
    return np.dtype("<u2" if n_values <= 1 << 16 else "<u4")


def tokenize_into_chunks(
    documents: DataFrame, encoding: tiktoken.Encoding, max_tokens: int
) -> DataFrame:
    """Tokenize documents into ``(doc_id, token_start, n_tokens, ids)`` chunks without truncation.

    Each document ends with the end-of-text id, which is the only token of a null or empty text. A
    literal end-of-text string inside a text is encoded as ordinary text. ``ids`` holds at most
    ``max_tokens`` values of the dtype that ``select_unsigned_dtype`` picks for the vocabulary, and
    ``token_start`` is the chunk's token offset within its document.
    """
    encoding_broadcast = documents.sparkSession.sparkContext.broadcast(encoding)

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = make_text_encoder(encoding_broadcast.value)
        for batch in batches:
            text_sizes = pc.binary_length(batch["text"]).to_numpy()
            for row_slice in iter_slice_ranges(text_sizes, ENCODING_BYTES, len(batch)):
                ids, offsets = encode(batch["text"][row_slice])
                chunk_offsets = lengths_to_offsets(-(-np.diff(offsets) // max_tokens))
                doc_indices = offsets_to_parent_indices(chunk_offsets)
                token_start = offsets_to_local_positions(chunk_offsets) * max_tokens
                boundaries = np.append(offsets[doc_indices] + token_start, len(ids))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                        "token_start": token_start,
                        "n_tokens": np.diff(boundaries),
                        "ids": binary_array(ids, boundaries * ids.itemsize).cast(
                            pa.binary()
                        ),
                    }
                )

    texts_df = documents.select(
        F.col("doc_id").cast("bigint"), sanitized_text().alias("text")
    )
    return texts_df.mapInArrow(
        tokenize_partition,
        "doc_id bigint, token_start bigint, n_tokens bigint, ids binary",
    )


def make_text_encoder(
    encoding: tiktoken.Encoding,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build a function that encodes texts into concatenated token ids and per-text offsets.

    Each text is followed by the end-of-text id. ``SPLIT_PATTERN`` always splits before a space that
    is adjacent to a visible character, so the segments between such spaces can be encoded
    independently and repeated segments need only be encoded once.
    """
    id_dtype = select_unsigned_dtype(encoding.n_vocab)
    cache = {}

    def encode_segment(segment: str) -> bytes:
        ids = encoding.encode_ordinary(segment)
        packed = struct.pack(f"<{len(ids)}{id_dtype.char}", *ids)
        if len(segment) <= MAX_CACHED_CHARS and len(cache) < SEGMENT_CACHE_SIZE:
            cache[segment] = packed
        return packed

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_byte_buffer(texts)
        is_visible = (data > ord(" ")) & (data <= ord("~"))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-2] = (data[1:-1] == ord(" ")) & (
            is_visible[:-2] | is_visible[2:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = (
            binary_array(data, boundaries).view(pa.large_string()).dictionary_encode()
        )
        distinct = segments.dictionary.to_numpy(zero_copy_only=False)
        packed = [cache.get(segment) or encode_segment(segment) for segment in distinct]
        id_bytes, byte_offsets = to_byte_buffer(
            pa.array(packed, pa.large_binary()).take(segments.indices)
        )
        token_offsets = (
            byte_offsets[np.searchsorted(boundaries, offsets)] // id_dtype.itemsize
        )
        ids = np.insert(id_bytes.view(id_dtype), token_offsets[1:], encoding.eot_token)
        return ids, token_offsets + np.arange(len(token_offsets))

    return encode
