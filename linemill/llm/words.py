"""Word splitting and n-gram hashing for batches of texts."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from linemill.llm.batches import binary_array, lengths_to_offsets, to_byte_buffer

# Tables for bytes.translate. Both lowercase A-Z; the second also replaces non-alphanumeric ASCII
# characters with spaces.
KEEP_PUNCTUATION = bytes(range(256)).lower()
BLANK_PUNCTUATION = bytes(
    (
        byte
        if byte >= 0x80 or chr(byte) in string.ascii_lowercase + string.digits
        else ord(" ")
    )
    for byte in KEEP_PUNCTUATION
)

# 2^64 divided by the golden ratio: an odd multiplier that mixes bits well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words of a batch. Text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word, hashing each distinct word only once."""
        return hash_bytes(self.vocabulary.to_numpy(zero_copy_only=False))[self.codes]


def split_words(texts: pa.Array, translation_table: bytes) -> EncodedWords:
    """Map each text's bytes through ``translation_table`` and split on ASCII whitespace."""
    data, offsets = to_byte_buffer(texts)
    translated = binary_array(data.tobytes().translate(translation_table), offsets)
    word_lists = pc.ascii_split_whitespace(translated.view(pa.large_string()))
    words = word_lists.flatten().view(pa.large_binary())
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    codes = encoded.indices.to_numpy()[is_nonempty]
    return EncodedWords(
        encoded.dictionary,
        codes,
        lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()],
    )


def hash_bytes(values: Iterable[bytes]) -> np.ndarray:
    """Return a 64-bit hash per value that is stable across processes."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64)


def iter_window_hashes(word_hashes: np.ndarray, max_width: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all sliding word windows, for each width from 1 to ``max_width``."""
    window_hashes = word_hashes
    yield window_hashes
    for offset in range(1, max_width):
        prefix_hashes = window_hashes[:-1]
        window_hashes = (
            prefix_hashes ^ (prefix_hashes >> 29)
        ) * HASH_MULTIPLIER + word_hashes[offset:]
        yield window_hashes
