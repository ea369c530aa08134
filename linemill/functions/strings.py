"""Splitting, trimming and formatting of text. Quoting and escaping are not supported."""

from __future__ import annotations

import re
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace is space, tab, LF, CR and form feed; padding is U+0000 to U+0020.
WHITE_SPACE = " \t\n\r\f"
PADDING = "".join(map(chr, range(0x21)))
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

PADDING_PATTERN = r"[\x00-\x20]*+"
LINE_END_PATTERN = r"(?:\r\n?|\n)"


def is_trimmed(text: Column) -> Column:
    """Return whether the text both starts and ends with a non-padding character."""
    return (text >= "!") & (F.substring(text, -1, 1) >= "!")


def trim_padding(text: Column) -> Column:
    """Strip spaces and control characters from both ends; Spark's ``trim`` strips only spaces."""
    # Fast path: most text is already trimmed, and two comparisons are much cheaper than btrim.
    return F.when(is_trimmed(text), text).otherwise(F.btrim(text, F.lit(PADDING)))


def split_words(text: Column) -> Column:
    """Split the text into words on whitespace, preserving case and punctuation."""
    # Splitting on a single character bypasses the regex engine, which outweighs the replace cost.
    for char in WHITE_SPACE.replace(" ", ""):
        text = F.replace(text, F.lit(char), F.lit(" "))
    return split_tokens(text, " ")


def is_non_blank(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return text.rlike(f"[^{WHITE_SPACE}]")


def split_tokens(text: Column, delimiter: str) -> Column:
    """Split on a literal delimiter and drop all empty tokens, shifting later tokens left."""
    return F.array_remove(F.split(text, re.escape(delimiter)), "")


def split_fields(text: Column, delimiter: str) -> Column:
    """Split on a literal delimiter from left to right, dropping only trailing empty fields.

    An empty string yields one empty field, while a string of only delimiters yields none.
    """
    fields = F.split(text, re.escape(delimiter))
    last_non_empty = F.try_element_at(F.array_remove(fields, ""), F.lit(-1))
    n_fields = (
        F.size(fields)
        + 1
        - F.array_position(F.reverse(fields), last_non_empty).cast("int")
    )
    truncated = F.slice(fields, 1, F.coalesce(n_fields, F.lit(0)))
    return F.when(text.endswith(delimiter), truncated).otherwise(fields)


def split_lines(text: Column) -> Column:
    """Split the text into lines on LF, CRLF or CR. A trailing line ending adds no empty line."""
    return F.regexp_extract_all(
        text, F.lit(rf"(?!\z)([^\r\n]*+){LINE_END_PATTERN}?"), 1
    )


def render(template: str) -> Column:
    """Render a template such as ``"{word} {n}"``, where each placeholder is a column name.

    Nulls render as empty strings, so they neither null out the line nor shift later fields.
    """
    parts = []
    for literal, col_name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if col_name is not None:
            parts.append(F.col(col_name).cast("string"))
    return F.concat_ws("", *parts)
