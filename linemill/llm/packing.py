"""Pack tokenised documents into fixed-length or variable-length training sequences.

A document is split only if it exceeds the maximum sequence length. The chunks are hash-partitioned
into shards of bounded size, and each shard is packed in one task. This single shuffle moves two
bytes per token, spreads sources and duplicates evenly, and makes the result independent of the
input partitioning. A row with more exact duplicates (including the id) than fit in one shard is
aggregated to a count and distributed across shards.

A sequence is one row of ``SEQUENCE_SCHEMA``. Segment ``i`` spans ``cu_seqlens[i]`` to
``cu_seqlens[i + 1]`` and holds the tokens of document ``doc_ids[i]`` starting at offset
``token_starts[i]``. ``input_ids`` and ``position_ids`` each hold ``capacity`` little-endian unsigned
integers. Positions restart at 0 in every segment. Padding uses the end-of-text id and position 0,
and belongs to no segment.

Every input row is packed, including duplicates and rows with a null id. A null or empty text
yields only the end-of-text token. Empty input gives empty output.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm.batches import (
    binary_array,
    list_array,
    lengths_to_offsets,
    to_byte_buffer,
)
from linemill.llm.bins import best_fit_decreasing, variable_best_fit
from linemill.llm.tokens import tokenize_into_chunks, select_unsigned_dtype
from linemill.plans.sizing import get_shuffle_partitions

SEQUENCE_SCHEMA = (
    "sequence_id bigint, capacity int, n_tokens int, doc_ids array<bigint>, "
    "token_starts array<bigint>, cu_seqlens array<int>, input_ids binary, position_ids binary"
)
# Target input text size per shard. With thousands of documents, best fit needs little padding.
SHARD_BYTES = 8 << 20
# Memory overhead per document in a task, excluding its tokens.
ROW_OVERHEAD_BYTES = 64

Planner = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def pack_fixed_length(
    documents: DataFrame,
    encoding: tiktoken.Encoding,
    length: int = 2048,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack documents into sequences of ``length`` tokens using best-fit decreasing."""
    planner = partial(best_fit_decreasing, capacity=length)
    return _pack_documents(documents, encoding, length, planner, shard_bytes)


def pack_variable_length(
    documents: DataFrame,
    encoding: tiktoken.Encoding,
    costs: Mapping[int, float],
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack documents into the sequence lengths in ``costs``, chosen jointly for a low total cost."""
    if not costs or min(costs) < 1 or min(costs.values()) <= 0:
        raise ValueError(
            "give at least one length; lengths and their costs must be positive"
        )
    planner = partial(variable_best_fit, costs=dict(costs))
    return _pack_documents(documents, encoding, max(costs), planner, shard_bytes)


def training_cost(
    length: int, overhead: int = 64, attention_parity: int = 16384
) -> float:
    """Estimate a sequence's training cost in tokens as constant, linear and quadratic terms.

    ``attention_parity`` is the length at which attention costs as much as all other layers.
    """
    return overhead + length * (1 + length / attention_parity)


def write_sequences(sequences: DataFrame, path: str) -> None:
    """Write sequences as Parquet, partitioned by capacity. Fails if the path exists."""
    sequences.write.partitionBy("capacity").parquet(path)


def read_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Read sequences written by ``write_sequences``."""
    return spark.read.schema(SEQUENCE_SCHEMA).parquet(path)


def as_matrix(rows: pa.Array, capacity: int) -> np.ndarray:
    """Return a zero-copy 2D view of ``input_ids`` or ``position_ids`` for sequences of one capacity."""
    data, _ = to_byte_buffer(rows)
    item_bytes = len(data) // (len(rows) * capacity) if len(rows) else 2
    return data.view(f"<u{item_bytes}").reshape(len(rows), capacity)


def _pack_documents(
    documents: DataFrame,
    encoding: tiktoken.Encoding,
    max_tokens: int,
    planner: Planner,
    shard_bytes: int,
) -> DataFrame:
    if max_tokens < 1:
        raise ValueError("a sequence needs room for at least one token")
    n_bytes, max_duplicate_bytes = _measure_input_bytes(documents)
    n_shards = math.ceil(n_bytes / shard_bytes)
    base_shard = F.pmod(F.xxhash64("doc_id", "token_start", "ids"), F.lit(n_shards))
    shard = ((base_shard + F.col("bundle")) % n_shards).cast("int")
    pad_token = select_unsigned_dtype(encoding.n_vocab).type(encoding.eot_token)
    position_range = np.arange(max_tokens, dtype=select_unsigned_dtype(max_tokens))

    def pack_shard(chunks: pa.Table) -> pa.Table:
        sort_keys = [(name, "ascending") for name in ("doc_id", "token_start", "ids")]
        order = pc.sort_indices(chunks, sort_keys).to_numpy()
        chunks = chunks.take(np.repeat(order, chunks["copies"].to_numpy()[order]))
        return _assemble_sequences(
            chunks, *planner(chunks["n_tokens"].to_numpy()), pad_token, position_range
        )

    chunks = tokenize_into_chunks(documents, encoding, max_tokens)
    if max_duplicate_bytes < shard_bytes:
        chunks = chunks.withColumns({"bundle": F.lit(0), "copies": F.lit(1)})
    else:
        chunks = _bundle_duplicates(chunks, shard_bytes)
    chunks = chunks.withColumn("shard", shard).drop("bundle")
    # Partition by shard id directly: hash partitioning so few keys would cause heavy task skew.
    partitioned = chunks.repartitionById(
        min(n_shards, get_shuffle_partitions(chunks.sparkSession)), "shard"
    )
    return partitioned.groupBy("shard").applyInArrow(pack_shard, SEQUENCE_SCHEMA)


def _measure_input_bytes(documents: DataFrame) -> tuple[int, int]:
    """Return the total input bytes and the maximum bytes per id, excluding that id's largest row."""
    row_bytes = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + ROW_OVERHEAD_BYTES
    )
    by_id = documents.groupBy("doc_id").agg(
        F.sum(row_bytes).alias("all"), F.max(row_bytes).alias("largest")
    )
    n_bytes, max_duplicate_bytes = by_id.agg(
        F.sum("all"), F.max(F.col("all") - F.col("largest"))
    ).first()
    return n_bytes or 1, max_duplicate_bytes or 0


def _bundle_duplicates(chunks: DataFrame, shard_bytes: int) -> DataFrame:
    """Collapse identical chunks into one row per ``bundle``, with ``copies`` capped to fit a shard."""
    max_copies = F.ceil(shard_bytes / (F.col("n_tokens") - 1 + ROW_OVERHEAD_BYTES))
    remaining = F.posexplode(F.sequence("count", F.lit(1), -max_copies))
    return (
        chunks.groupBy(chunks.columns)
        .count()
        .select(*chunks.columns, remaining.alias("bundle", "copies"))
        .withColumn("copies", F.least("copies", max_copies))
    )


def _assemble_sequences(
    chunks: pa.Table,
    bins: np.ndarray,
    capacities: np.ndarray,
    pad_token: np.generic,
    position_range: np.ndarray,
) -> pa.Table:
    """Concatenate each bin's chunks into a sequence. ``position_range`` must cover the longest chunk."""
    order = np.argsort(bins, kind="stable")
    chunks, bins = chunks.take(order), bins[order]
    bin_offsets = lengths_to_offsets(np.bincount(bins))
    token_offsets = lengths_to_offsets(chunks["n_tokens"].to_numpy())
    row_offsets = lengths_to_offsets(capacities)
    chunk_sizes = np.diff(token_offsets)
    segment_ends = token_offsets[1:] - token_offsets[bin_offsets[bins]]

    tokens = to_byte_buffer(chunks["ids"].combine_chunks())[0].view(pad_token.dtype)
    ids = np.full(row_offsets[-1], pad_token)
    positions = np.zeros(row_offsets[-1], position_range.dtype)
    copy_ranges = np.column_stack(
        [
            token_offsets[:-1],
            row_offsets[bins] + segment_ends - chunk_sizes,
            chunk_sizes,
        ]
    )
    for source, target, size in copy_ranges.tolist():
        ids[target : target + size] = tokens[source : source + size]
        positions[target : target + size] = position_range[:size]

    cu_seqlens = np.insert(segment_ends, bin_offsets[:-1], 0).astype(np.int32)
    return pa.table(
        {
            "sequence_id": (chunks["shard"][0].as_py() << 32)
            + np.arange(len(capacities)),
            "capacity": capacities.astype(np.int32),
            "n_tokens": np.diff(token_offsets[bin_offsets]).astype(np.int32),
            "doc_ids": list_array(chunks["doc_id"].combine_chunks(), bin_offsets),
            "token_starts": list_array(
                chunks["token_start"].combine_chunks(), bin_offsets
            ),
            "cu_seqlens": list_array(
                cu_seqlens, bin_offsets + np.arange(len(bin_offsets))
            ),
            "input_ids": binary_array(ids, row_offsets * ids.itemsize).cast(
                pa.binary()
            ),
            "position_ids": binary_array(
                positions, row_offsets * positions.itemsize
            ).cast(pa.binary()),
        }
    )
