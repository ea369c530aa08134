"""Sequence packing for multiple context sizes, with training steps load-balanced across ranks.

Follows Yao et al., "Hierarchical Balance Packing" (2025). Each task tokenizes and packs the
documents it reads, one bounded shard at a time, so text and tokens are never shuffled and no source
or group of duplicates can cause skew. Steps are then assigned across all sequences by sorting only
their metadata.

The sequence schema is ``(sequence_id, capacity, n_tokens, pieces, input_ids)``. ``input_ids`` holds
``n_tokens`` little-endian uint32 values, which the trainer pads to ``capacity``. Each entry of
``pieces`` describes a chunk at ``offset`` in ``input_ids``: ``length`` tokens from position
``start`` of document ``doc_id``, which has ``doc_tokens`` tokens in total.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linemill.llm.batches import (
    binary_array,
    coalesce_batches,
    list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    split_batches,
)
from linemill.llm.columns import sanitized_text
from linemill.llm.subwords import BatchEncoder
from linemill.llm.tiers import TierConfig, plan_windows
from linemill.operators.ordering import with_row_number
from linemill.plans.lineage import checkpoint

# Holds thousands of documents, enough to fill nearly every gap with one of matching length.
SHARD_BYTES = 12 << 20
PACKED_SCHEMA = (
    "capacity int, n_tokens int, pieces array<struct<doc_id: bigint, start: bigint, "
    "length: bigint, doc_tokens: bigint, offset: bigint>>, input_ids binary"
)


def pack_tiers(
    documents: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    tiers: TierConfig = TierConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack every token into one sequence.

    A null or empty text yields only ``end_id``, and a very long text spans multiple sequences.
    Duplicate rows and rows with a null id are packed like any other, chunks of equal length are
    placed in row order, and other columns are ignored. Empty input gives empty output. In each
    shard of ``shard_bytes`` of ids, all but two sequences have less padding than ``tiers.min_cut``.
    """
    # Each worker reuses its copy of the broadcast dict across tasks, preserving the encoder cache.
    encoder_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"tokenizer": tokenizer, "memory": {}}
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = BatchEncoder(end_id=end_id, **encoder_broadcast.value)
        for batch in split_batches(batches):
            ids = list_array(*encode(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_shard(shard, tiers)
            for shard in coalesce_batches(tokenize_batches(batches), shard_bytes)
        )

    texts_df = documents.select(
        F.col("doc_id").cast("bigint"), sanitized_text().alias("text")
    )
    packed_df = texts_df.mapInArrow(pack_partition, PACKED_SCHEMA)
    return packed_df.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def balance_steps(sequences: DataFrame, n_ranks: int, rank_tokens: int) -> DataFrame:
    """Assign each sequence a ``step`` and ``rank``, and return the schedule without ``input_ids``.

    A step is keyed by ``capacity`` and ``step``, so it has a single context size. Each of the
    ``n_ranks`` ranks gets as many sequences as fit in ``rank_tokens``, and at least one. Sequences
    are sorted by ``attention_cost``, the sum of their squared chunk lengths, grouped into steps,
    and assigned to ranks in snake order. Ties are broken by a deterministic hash, which mixes the
    sources. Only the last step of each size can be incomplete. Shuffle the steps before training.
    """
    if min(n_ranks, rank_tokens) < 1:
        raise ValueError("need at least one rank and one token for it")
    lengths = F.col("pieces.length")
    zero = F.lit(0).cast("bigint")
    cost = F.aggregate(lengths, zero, lambda acc, length: acc + length * length)
    metadata_df = sequences.drop("input_ids", "step").withColumn("attention_cost", cost)
    sort_keys = [F.desc("attention_cost"), F.xxhash64("sequence_id"), "sequence_id"]
    numbered_df = with_row_number(
        checkpoint(metadata_df), sort_keys, ["capacity"], "step"
    )
    sequences_per_step = n_ranks * F.greatest(
        F.floor(rank_tokens / F.col("capacity")), F.lit(1)
    )
    snake_index = (F.col("step") - 1) % sequences_per_step % (2 * n_ranks)
    return numbered_df.withColumns(
        {
            "step": F.floor((F.col("step") - 1) / sequences_per_step),
            "rank": F.least(snake_index, 2 * n_ranks - 1 - snake_index).cast("int"),
        }
    )


def _pack_shard(shard: pa.RecordBatch, tiers: TierConfig) -> pa.RecordBatch:
    doc_tokens = pc.list_value_length(shard["ids"]).to_numpy().astype(np.int64)
    windows = plan_windows(doc_tokens.tolist(), tiers)
    doc_indices, starts, lengths = np.array(
        [chunk for window in windows for chunk in window.pieces]
    ).T
    window_offsets = lengths_to_offsets([len(window.pieces) for window in windows])
    token_offsets = lengths_to_offsets(lengths)
    source_ids = shard["ids"].flatten().to_numpy()
    source_starts = lengths_to_offsets(doc_tokens)[doc_indices] + starts
    ids = np.concatenate(
        [source_ids[start : start + n] for start, n in zip(source_starts, lengths)]
    )
    chunks = pa.record_batch(
        {
            "doc_id": shard["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "offset": token_offsets[:-1]
            - token_offsets[window_offsets[offsets_to_parent_indices(window_offsets)]],
        }
    )
    return pa.record_batch(
        {
            "capacity": pa.array([window.capacity for window in windows], pa.int32()),
            "n_tokens": np.diff(token_offsets[window_offsets]).astype(np.int32),
            "pieces": list_array(chunks.to_struct_array(), window_offsets),
            "input_ids": binary_array(
                ids, token_offsets[window_offsets] * ids.itemsize
            ).cast(pa.binary()),
        }
    )
