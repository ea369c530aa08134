"""Normalize spacing and punctuation across writing systems for word and line features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linemill.llm.batches import to_byte_buffer

# Letters of scripts that do not separate words with spaces.
UNSPACED_LETTERS = (
    r"\p{Han}\p{Hiragana}\p{Katakana}ー\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
)
# Typographic, East Asian, Indic and Arabic punctuation, keyed by its ASCII replacement.
ASCII_PUNCTUATION_MAP = {
    ". ": "。．…।۔",
    ", ": "，、،",
    "; ": "；؛",
    ": ": "：",
    "! ": "！",
    "? ": "？؟",
    '"': "“”„「」『』《》",
    "'": "‘’",
    "(": "（",
    ")": "）",
    "-": "–—",
    "|": "｜",
}
# All of the characters above have a UTF-8 lead byte of at least this value.
FIRST_LEAD_BYTE = 0xD8


def normalize_spacing(texts: pa.Array, letters_per_word: int) -> pa.Array:
    """Convert punctuation to ASCII and split unspaced scripts every ``letters_per_word`` chars."""
    data, offsets = to_byte_buffer(texts)
    needs_normalization = (
        np.diff(np.searchsorted(np.flatnonzero(data >= FIRST_LEAD_BYTE), offsets)) > 0
    )
    if not needs_normalization.any():
        return texts
    word_pattern = rf"([{UNSPACED_LETTERS}]{{1,{letters_per_word}}}\pP*) ?"
    normalized = pc.replace_substring_regex(
        texts.filter(needs_normalization), word_pattern, r"\1 "
    )
    for replacement, chars in ASCII_PUNCTUATION_MAP.items():
        optional_space = " ?" if replacement.endswith(" ") else ""
        normalized = pc.replace_substring_regex(
            normalized, f"[{chars}]{optional_space}", replacement
        )
    return pc.replace_with_mask(
        texts, pa.array(needs_normalization), pc.ascii_rtrim(normalized, " ")
    )
