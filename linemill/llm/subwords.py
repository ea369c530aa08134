"""Batch tokenization with any tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
import struct

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from linemill.llm.batches import binary_array, to_byte_buffer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")
# Maximum number of fragments whose token ids each worker caches (about 70 MB).
FRAGMENT_CACHE_SIZE = 400_000
MAX_CACHED_CHARS = 32

# A byte-level tokenizer splits between two bytes whose flags share a bit: between a visible
# character and a space, and between a letter and clause-ending punctuation or a newline.
FLAGS_BEFORE_BOUNDARY = bytes(
    (0x20 < byte < 0x7F) | (chr(byte) in string.ascii_letters) << 1
    for byte in range(256)
)
FLAGS_AFTER_BOUNDARY = bytes(
    (byte == 0x20) | (byte in b".,;:!?\n") << 1 for byte in range(256)
)


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a tokenizer from a JSON file, with truncation and padding disabled.

    ``path`` defaults to ``DEFAULT_TOKENIZER`` in the ``TOKENIZER_DIR`` directory.
    """
    if not (path or "TOKENIZER_DIR" in os.environ):
        raise ValueError("pass the path of a tokenizer, or set TOKENIZER_DIR")
    tokenizer = Tokenizer.from_file(
        path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class BatchEncoder:
    """Encode texts like ``tokenizer.encode(text, add_special_tokens=False)``, appending ``end_id``.

    A byte-level tokenizer encodes the fragments between safe boundaries independently, so their
    ids are cached instead of recomputed. Other tokenizers receive whole texts. Encoders that use
    the same tokenizer can share a fragment cache through ``memory``.
    """

    def __init__(
        self, tokenizer: Tokenizer, end_id: int, memory: dict | None = None
    ) -> None:
        self._tokenizer, self._end_id = tokenizer, end_id
        self._by_fragments = _supports_fragment_encoding(tokenizer)
        self._remembered: dict[str, bytes] = {} if memory is None else memory

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, offsets = to_byte_buffer(texts)
        is_boundary = (
            _find_safe_boundaries(data)
            if self._by_fragments
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = (
            binary_array(data, boundaries).view(pa.large_string()).dictionary_encode()
        )
        distinct = fragments.dictionary.to_numpy(zero_copy_only=False)
        packed = [
            self._remembered.get(fragment) or self._encode(fragment)
            for fragment in distinct
        ]
        id_bytes, byte_offsets = to_byte_buffer(
            pa.array(packed, pa.large_binary()).take(fragments.indices)
        )
        token_offsets = (
            byte_offsets[np.searchsorted(boundaries, offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        ids = np.insert(id_bytes.view(TOKEN_ID_DTYPE), token_offsets[1:], self._end_id)
        return ids, token_offsets + np.arange(len(token_offsets))

    def _encode(self, fragment: str) -> bytes:
        ids = self._tokenizer.encode(fragment, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if (
            len(fragment) <= MAX_CACHED_CHARS
            and len(self._remembered) < FRAGMENT_CACHE_SIZE
        ):
            self._remembered[fragment] = packed
        return packed


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where a byte-level tokenizer always splits.

    The mask has one entry per offset, including both ends of the buffer.
    """
    before, after = (
        np.frombuffer(data.tobytes().translate(flags), np.uint8)
        for flags in (FLAGS_BEFORE_BOUNDARY, FLAGS_AFTER_BOUNDARY)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = before[:-1] & after[1:]
    # A space followed by a visible character starts a new fragment, regardless of what precedes it.
    is_boundary[:-2] |= (after[:-1] & before[1:] & 1).view(bool)
    return is_boundary


def _supports_fragment_encoding(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    if tokenizer.normalizer is not None or not isinstance(pre_tokenizer, ByteLevel):
        return False
    spans_boundary = (
        token.lstrip
        or token.rstrip
        or token.single_word
        or _find_safe_boundaries(
            np.frombuffer(f"{token.content}_".encode(), np.uint8)
        ).any()
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(spans_boundary)
    )
