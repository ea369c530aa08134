"""Look up each text's keys in a table of any size and average the values.

The most frequently used keys (the head) are broadcast, and the rest (the tail) are hash-partitioned
into shards. Each block of texts sends one packed message per shard with the keys missing from the
head, and the shard returns one sum per text. The lookup shuffles neither the texts nor a row per
(text, key) pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.batches import (
    binary_array,
    find_sorted,
    coalesce_batches,
    list_array,
    map_text,
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_byte_buffer,
    matrix_to_list_array,
    split_batches,
)
from linemill.llm.columns import temp_column_name, sanitized_text
from linemill.llm.words import HASH_MULTIPLIER
from linemill.plans.lineage import checkpoint
from linemill.plans.sizing import get_shuffle_partitions, source_bytes

# Each task holds one shard and serves lookups for at most TASK_CORPUS_BYTES of the stored corpus.
SHARD_KEYS = 1 << 18
TASK_CORPUS_BYTES = 256 << 20
# Bytes a task buffers before sending a message to each shard.
BLOCK_BYTES = 8 << 20
# Message kinds, in the order a shard reads them. Their payloads are, respectively: the values for
# table keys, the keys of the texts requesting table keys, and the per-text sums from the head.
ENTRIES, REQUESTS, HEAD_SUMS = range(3)
MESSAGES = "shard int, kind int, keys binary, payload binary"

# Splits texts into items. Returns a row of keys per distinct item, the row index of each item
# occurrence, and each text's offset into those occurrences.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]


class InMemoryTable:
    """In-memory lookup table with one row of values per key. Missing keys map to zeros."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(keys)
        self.keys = keys[order]
        self.values = np.vstack([values[order], np.zeros(values.shape[1])])

    def sums(
        self, keys: np.ndarray, item_indices: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's value sums followed by its item count, and a mask of missing keys."""
        positions = find_sorted(self.keys, keys.ravel()).reshape(keys.shape)
        text_indices = offsets_to_parent_indices(offsets)
        item_sums = self.values[positions].sum(axis=1)
        n_items = np.diff(offsets)
        sums = (
            np.bincount(text_indices, values[item_indices], len(n_items))
            for values in item_sums.T
        )
        return np.column_stack([*sums, n_items]).astype(float), positions < 0


@dataclass(frozen=True)
class HeadTailTable:
    """A lookup table split into an in-memory ``head`` and an optional ``tail`` of ``n_tail`` rows."""

    head: InMemoryTable
    tail: DataFrame | None
    n_tail: int


def split_table(
    table: DataFrame, max_broadcast: int, tail_path: str | None = None
) -> HeadTailTable:
    """Split a lookup table into a head and a tail by weight.

    ``table`` has a unique ``key``, a positive ``weight`` and value columns of type double. The head
    has at most ``max_broadcast`` rows. The tail is written to ``tail_path``, which must not exist
    yet and is owned by the caller. Without a path, the tail is a checkpoint that lives as long as
    the result.
    """
    weight_bucket, n_head, n_tail, min_head_bucket = (
        F.floor(4 * F.log2("weight")),
        0,
        0,
        math.inf,
    )
    for bucket, n_rows in sorted(
        table.groupBy(weight_bucket).count().collect(), reverse=True
    ):
        if n_tail == 0 and n_head + n_rows <= max_broadcast:
            n_head, min_head_bucket = n_head + n_rows, bucket
        else:
            n_tail += n_rows
    head, tail = (
        table.filter(condition).drop("weight")
        for condition in (
            weight_bucket >= min_head_bucket,
            weight_bucket < min_head_bucket,
        )
    )
    head = InMemoryTable(*_as_arrays(head.toArrow()))
    if n_tail == 0:
        return HeadTailTable(head, None, 0)
    if tail_path is None:
        return HeadTailTable(head, checkpoint(tail), n_tail)
    tail.write.parquet(tail_path)
    return HeadTailTable(
        head, table.sparkSession.read.schema(tail.schema).parquet(tail_path), n_tail
    )


def with_lookup_means(
    documents: DataFrame, table: HeadTailTable, extract_keys: KeyExtractor, name: str
) -> DataFrame:
    """Add an array column with each value summed over an item's keys and averaged over the items.

    The elements are null for a text with no items. A table without a tail needs no shuffle. With a
    tail, the documents are scanned a second time, and any columns used downstream are shuffled for
    the join with the means.
    """
    head = table.head
    width = table.head.values.shape[1]
    if table.tail is None:
        sums = map_text(
            lambda texts: matrix_to_list_array(head.sums(*extract_keys(texts))[0]),
            "array<double>",
        )
        summed = documents.withColumn(name, sums)
    else:
        # Duplicate rows share a join key, so their sums and counts add up and the means are unchanged.
        text_key = temp_column_name()
        keyed = documents.withColumn(text_key, F.xxhash64("doc_id", sanitized_text()))
        partial_sums = _partial_sums(
            keyed.select(text_key, sanitized_text().alias("text")), table, extract_keys
        )
        sums = partial_sums.groupBy("text_key").agg(
            F.array(*map(F.sum, partial_sums.columns[1:]))
        )
        summed = keyed.join(sums.toDF(text_key, name), text_key, "left").drop(text_key)
    sums = F.col(name)
    means = F.array(*(F.try_divide(sums[i], sums[width]) for i in range(width)))
    return summed.withColumn(name, means)


def _partial_sums(
    texts: DataFrame, table: HeadTailTable, extract_keys: KeyExtractor
) -> DataFrame:
    """Return partial ``InMemoryTable.sums`` rows per ``text_key``, from the head and each shard."""
    head = table.head
    n_shards = math.ceil(table.n_tail / SHARD_KEYS)
    width = head.values.shape[1]

    def lookup_head(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            keys, item_indices, offsets = extract_keys(chunk["text"])
            sums, is_missing = head.sums(keys, item_indices, offsets)
            positions, columns = np.nonzero(is_missing[item_indices])
            missing_keys = list_array(
                keys[item_indices[positions], columns],
                np.searchsorted(positions, offsets),
            )
            head_results = {
                "text_key": chunk[0],
                "sums": matrix_to_list_array(sums),
                "lacking": missing_keys,
            }
            yield pa.record_batch(head_results)

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in coalesce_batches(lookup_head(batches), BLOCK_BYTES):
            text_keys = block["text_key"].to_numpy()
            missing_keys = block["lacking"]
            request_text_keys = text_keys[
                pc.list_parent_indices(missing_keys).to_numpy()
            ]
            yield _build_shard_messages(
                REQUESTS,
                missing_keys.flatten().to_numpy(),
                request_text_keys[:, None],
                n_shards,
            )
            sums = block["sums"].flatten().to_numpy().reshape(len(block), -1)
            yield _build_shard_messages(HEAD_SUMS, text_keys, sums, n_shards)

    def shard_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in coalesce_batches(batches, BLOCK_BYTES):
            yield _build_shard_messages(ENTRIES, *_as_arrays(block), n_shards)

    def process_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text_keys, sums in _lookup_shard(_unpack_messages(batches), width):
            yield pa.record_batch(
                [text_keys, *np.ascontiguousarray(sums.T)], column_names
            )

    # Replicate each shard for a large corpus, which also spreads the load from hot keys.
    spark = texts.sparkSession
    corpus_bytes = source_bytes(texts)
    n_tasks = (
        get_shuffle_partitions(spark)
        if corpus_bytes is None
        else corpus_bytes / TASK_CORPUS_BYTES
    )
    n_replicas = max(math.ceil(n_tasks / n_shards), 1)
    first_replica = F.col("shard") * n_replicas
    entries = table.tail.mapInArrow(shard_entries, MESSAGES)
    requests = texts.mapInArrow(build_requests, MESSAGES)
    entries = entries.withColumn(
        "shard", F.explode(F.sequence(first_replica, first_replica + n_replicas - 1))
    )
    requests = requests.withColumn(
        "shard", first_replica + F.spark_partition_id() % n_replicas
    )
    column_names = ["text_key", *(f"sum_{i}" for i in range(width + 1))]
    schema = ", ".join(
        ["text_key bigint", *(f"{name} double" for name in column_names[1:])]
    )
    partitioned = entries.union(requests).repartitionById(
        n_shards * n_replicas, "shard"
    )
    return partitioned.sortWithinPartitions("kind").mapInArrow(process_shard, schema)


def _as_arrays(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    keys, *values = (column.to_numpy() for column in rows.columns)
    return keys, np.column_stack(values)


def _build_shard_messages(
    kind: int, keys: np.ndarray, payload: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Pack keys and their payload rows into one ``MESSAGES`` row per shard, preserving order."""
    shards = ((keys.view(np.uint64) * HASH_MULTIPLIER >> 33) % n_shards).astype(
        np.int32
    )
    order = np.argsort(shards, kind="stable")
    shards, sizes = np.unique(shards, return_counts=True)
    offsets = lengths_to_offsets(sizes) * keys.itemsize
    return pa.record_batch(
        {
            "shard": shards,
            "kind": np.full_like(shards, kind),
            "keys": binary_array(keys[order], offsets).cast(pa.binary()),
            "payload": binary_array(payload[order], offsets * payload.shape[1]).cast(
                pa.binary()
            ),
        }
    )


def _unpack_messages(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(kind, keys, payload bytes)`` for small batches of messages of the same kind."""
    for chunk in split_batches(batches, "keys"):
        for kind in np.unique(chunk["kind"]).tolist():
            messages = chunk.filter(pc.equal(chunk["kind"], kind))
            yield kind, to_byte_buffer(messages["keys"])[0].view(
                np.int64
            ), to_byte_buffer(messages["payload"])[0]


def _lookup_shard(
    messages: Iterable[tuple[int, np.ndarray, np.ndarray]], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Process one shard's messages and yield text keys with their partial sums."""
    entries, shard = [(np.empty(0, np.int64), np.empty((0, width)))], None
    for kind, keys, payload in messages:
        if kind == ENTRIES:
            entries.append((keys, payload.view(float).reshape(-1, width)))
        elif kind == HEAD_SUMS:
            yield keys, payload.view(float).reshape(-1, width + 1)
        else:
            shard = shard or InMemoryTable(*map(np.concatenate, zip(*entries)))
            positions = find_sorted(shard.keys, keys)
            text_keys, text_indices = np.unique(
                payload.view(np.int64)[positions >= 0], return_inverse=True
            )
            sums = (
                np.bincount(text_indices, values)
                for values in shard.values[positions[positions >= 0]].T
            )
            yield text_keys, np.column_stack([*sums, np.zeros(len(text_keys))])
