"""Format conversations for fine-tuning, with a loss mask aligned by token offsets.

Each conversation is rendered in full and tokenized once, so its tokens are exactly those the model
will see. The mask is built by intersecting the byte spans of the turns with those of the tokens.
Template markers are special tokens, so no token crosses the boundary of a turn's text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.llm.batches import SLICE_BYTES, lengths_to_offsets
from linemill.llm.columns import sanitized_text
from linemill.llm.tokens import END_OF_TEXT
from linemill.operators.joins import join_per_key
from linemill.plans.lineage import checkpoint

FORMATTED_SCHEMA = "conv_id bigint, part bigint, text string, input_ids array<int>, loss_mask array<boolean>"
# Tokenizing with offsets uses a few dozen times as much memory as the input text.
MAX_CONVERSATION_BYTES = 2 << 20
# Per-turn overhead in addition to its text.
TURN_OVERHEAD_BYTES = 32
# Tied turns are range-partitioned on a text prefix of this length, then sorted on the full text.
RANGE_KEY_CHARS = 64

Turn = tuple[str, str]


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``start``, role, ``separator``, text and ``end``.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character
    of each control string (the markers and ``reserved`` strings). The loss covers the texts of
    ``learned_roles`` and, with ``learn_end``, their end marker, so the model learns to stop.
    """

    start: str = "<|turn|>"
    separator: str = "<|text|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = (END_OF_TEXT,)
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_end: bool = False

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The strings that must be registered as special tokens, e.g. by ``load_encoding``."""
        return self.start, self.separator, self.end

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings that must be escaped to prevent special-token injection."""
        return *self.markers, *self.reserved

    def escape(self, text: str) -> str:
        """Escape backslashes and control strings in ``text``."""
        text = text.replace("\\", "\\\\")
        for control in self.controls:
            while control in text:
                text = text.replace(control, f"{control[0]}\\{control[1:]}")
        return text

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse ``escape``. Also works on a concatenation of escaped texts."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(self, turns: Iterable[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered conversation and the UTF-8 byte spans included in the loss."""
        rendered = bytearray()
        spans = []
        end = self.end.encode()
        for role, text in turns:
            rendered += (self.start + self.escape(role) + self.separator).encode()
            text_start = len(rendered)
            rendered += self.escape(text).encode() + end
            if role in self.learned_roles:
                spans.append(
                    (text_start, len(rendered) - (0 if self.learn_end else len(end)))
                )
        return rendered.decode(), spans

    def parse(self, rendered: str) -> list[Turn]:
        """Parse the text produced by ``render`` back into turns."""
        pattern = "(.*?)".join(map(re.escape, (self.start, self.separator, self.end)))
        turns = re.findall(pattern, rendered, flags=re.DOTALL)
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate,
    encoding: tiktoken.Encoding,
    max_bytes: int = MAX_CONVERSATION_BYTES,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as one ``FORMATTED_SCHEMA`` row per conversation.

    Rows are ordered by ``turn`` (nulls last), then by role and text; duplicate rows are kept as
    separate turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form
    one conversation. Other columns are ignored, and empty input produces empty output.

    ``part`` is null unless a conversation exceeds ``max_bytes``. Such a conversation is split at
    turn boundaries, regardless of turn numbering, into parts that fit the limit or hold a single
    turn. Concatenating its rows in ``part`` order gives the full text, token ids and mask. Split
    points and ``part`` values depend only on the turns.
    """
    if missing := set(template.markers) - encoding.special_tokens_set:
        raise ValueError(f"the encoding has no token for the markers {sorted(missing)}")
    tokens = encoding.decode_tokens_bytes(range(encoding.n_vocab))
    encoding_bc = turns.sparkSession.sparkContext.broadcast(
        (encoding, np.array([*map(len, tokens)]))
    )

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in _chunk_by_size(_group_conversations(batches), SLICE_BYTES):
            yield _encode(parts, template, *encoding_bc.value)

    turns = turns.select(
        F.col("conv_id").cast("bigint"),
        F.col("turn").cast("bigint"),
        F.make_valid_utf8(F.coalesce("role", F.lit(""))).alias("role"),
        sanitized_text().alias("text"),
    ).withColumn(
        "size", F.octet_length("text") + F.octet_length("role") + TURN_OVERHEAD_BYTES
    )
    return _partition_and_sort_turns(turns, max_bytes).mapInArrow(
        encode, FORMATTED_SCHEMA
    )


def loss_mask(
    token_offsets: np.ndarray, loss_spans: Iterable[tuple[int, int]]
) -> np.ndarray:
    """Return a mask of the tokens that overlap a loss span, given their boundary offsets."""
    mask = np.zeros(len(token_offsets) - 1, bool)
    for start, end in loss_spans:
        if start < end:
            first_token = np.searchsorted(token_offsets, start, side="right") - 1
            mask[first_token : np.searchsorted(token_offsets, end, side="left")] = True
    return mask


def _partition_and_sort_turns(turns: DataFrame, max_bytes: int) -> DataFrame:
    """Add ``part``, then repartition and sort so each part's turns are contiguous and ordered."""
    turns = turns.withColumn("key", F.struct("conv_id"))
    sizes = turns.groupBy("key").agg((F.sum("size") > max_bytes).alias("oversized"))
    oversized = checkpoint(sizes.filter("oversized"))
    if oversized.isEmpty():
        turns = turns.withColumn("part", F.lit(None).cast("bigint"))
    else:
        turns = join_per_key(turns, oversized, "key")
        unsplit_df = turns.filter(F.isnull("oversized"))
        split_df = _split_into_parts(turns.filter("oversized"), max_bytes)
        turns = unsplit_df.unionByName(split_df, allowMissingColumns=True)
    return (
        turns.repartition("conv_id", "part")
        .sortWithinPartitions("conv_id", "part", *_turn_sort_keys(), "text")
        .select("conv_id", "part", "role", "text", "size")
    )


def _turn_sort_keys() -> list[Column]:
    return [F.isnull("turn"), F.col("turn"), F.col("role")]


def _split_into_parts(turns: DataFrame, max_bytes: int) -> DataFrame:
    """Add ``part`` by bucketing each turn's start offset into buckets of half ``max_bytes``.

    A turn larger than a bucket is the last to start in it and gets its own part. Offsets are prefix
    sums over range partitions, so one conversation can be spread across many tasks.
    """
    sort_keys = ["conv_id", *_turn_sort_keys()]
    ranges = turns.repartitionByRange(
        *sort_keys, F.left("text", F.lit(RANGE_KEY_CHARS))
    )
    ranges = checkpoint(ranges.withColumn("range", F.spark_partition_id()))
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    range_keys = ["key", "range"]
    base_offset = F.sum(F.sum("size")).over(
        preceding.partitionBy("key").orderBy("range")
    )
    # Only a range's first conversation can start in an earlier one: at most one row per partition.
    offsets_df = (
        ranges.groupBy(range_keys)
        .agg(base_offset.alias("carried"))
        .dropna(subset="carried")
    )
    local_offset = F.sum("size").over(
        preceding.partitionBy(*range_keys).orderBy(*sort_keys, "text")
    )
    start = F.zeroifnull("carried") + F.zeroifnull(local_offset)
    bucket_size = max(max_bytes // 2, 1)
    part = 2 * F.floor(start / bucket_size) + (F.col("size") > bucket_size).cast("int")
    return ranges.join(F.broadcast(offsets_df), range_keys, "left").withColumn(
        "part", part
    )


def _group_conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Group sorted turns into one record per conversation, or per part of an oversized one."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for (conv_id, part), group in groupby(rows, itemgetter("conv_id", "part")):
        turns = list(group)
        size = sum(turn["size"] for turn in turns)
        yield {"conv_id": conv_id, "part": part, "turns": turns, "size": size}


def _chunk_by_size(items: Iterable[dict], max_bytes: int) -> Iterator[list[dict]]:
    """Chunk items up to a total ``size`` of ``max_bytes``. An oversized item gets its own chunk."""
    chunk, n_bytes = [], 0
    for item in items:
        if chunk and n_bytes + item["size"] > max_bytes:
            yield chunk
            chunk, n_bytes = [], 0
        chunk.append(item)
        n_bytes += item["size"]
    if chunk:
        yield chunk


def _encode(
    parts: list[dict],
    template: ChatTemplate,
    encoding: tiktoken.Encoding,
    token_lengths: np.ndarray,
) -> pa.RecordBatch:
    """Render, tokenize and mask each part. ``token_lengths`` maps token ids to byte lengths."""
    texts = []
    ids = []
    masks = []
    markers = set(template.markers)
    for turns in map(itemgetter("turns"), parts):
        text, loss_spans = template.render(
            (turn["role"], turn["text"]) for turn in turns
        )
        tokens = encoding.encode_to_numpy(
            text, allowed_special=markers, disallowed_special=()
        )
        texts.append(text)
        ids.append(tokens.astype(np.int32))
        masks.append(loss_mask(lengths_to_offsets(token_lengths[tokens]), loss_spans))
    return pa.record_batch(
        {
            "conv_id": pa.array(map(itemgetter("conv_id"), parts), pa.int64()),
            "part": pa.array(map(itemgetter("part"), parts), pa.int64()),
            "text": pa.array(texts, pa.string()),
            "input_ids": pa.array(ids, pa.list_(pa.int32())),
            "loss_mask": pa.array(masks, pa.list_(pa.bool_())),
        }
    )
