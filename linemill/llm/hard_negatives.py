"""Hard negative mining: build (anchor, positive, negative) triplets for contrastive training.

Vectors are quantised to integers, so scores are exact and ranks do not depend on summation order.
Anchors and candidates are each hash-partitioned into bands, and each task handles one pair of
bands. It multiplies them tile by tile and keeps each anchor's top-k candidates in bounded heaps,
which are then merged across tasks. A first search finds the positives, and a second finds the
negatives in the score window derived from each positive. No vectors are collected to the driver.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    offsets_to_local_positions,
)
from linemill.llm.scratch import ScratchStorage
from linemill.llm.strassen import inner_products
from linemill.operators.ordering import top_k_per_group
from linemill.plans.lineage import checkpoint

LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
# Estimated task memory per candidate stored in an anchor's heaps.
HEAP_ENTRY_BYTES = 128


@dataclass(frozen=True)
class MiningConfig:
    """Settings for mining up to ``positives`` per anchor and up to ``negatives`` per positive.

    A negative scores between ``low_percent`` and ``high_percent`` of its positive's score. Each
    component ``x`` is quantised to ``floor(scale * x)``. ``tile_rows`` and ``band_bytes`` control
    task size and do not affect the results.
    """

    positives: int = 5
    negatives: int = 5
    low_percent: int = 80
    high_percent: int = 100
    scale: int = 256
    tile_rows: int = 512
    band_bytes: int = 64 << 20

    def __post_init__(self) -> None:
        if (
            min(
                self.positives,
                self.negatives,
                self.scale,
                self.tile_rows,
                self.band_bytes,
            )
            < 1
        ):
            raise ValueError("counts, sizes and the scale must be at least 1")
        if not 0 <= self.low_percent <= self.high_percent:
            raise ValueError("need 0 <= low_percent <= high_percent")


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``; other columns are used only by
    ``is_anchor``. The score is the inner product with the anchor. Candidates are ordered by
    descending score, with ties broken by ascending id. Positives are the top other rows with the
    anchor's label. Negatives are the top rows with a different label in a positive's score window,
    with a 1-based ``rank``. An anchor without positives, a positive with an empty window, and an
    empty input produce no rows.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Rows
    are deduplicated by id, keeping the greatest by label and vector. Shorter vectors, including
    empty ones, are zero-padded. Raises ``ValueError`` if a score could overflow 64 bits.
    """
    with ScratchStorage(embeddings.sparkSession) as scratch:
        rows = scratch.save(_quantise(embeddings, is_anchor, config.scale))
        grid = _plan_task_grid(rows, config)
        anchors = rows.filter("is_anchor")
        unbounded_anchors = anchors.withColumn(
            "windows", F.array(_score_range(LOWEST + 1, HIGHEST))
        )
        positives = grid.search(
            unbounded_anchors, rows, config.positives, same_label=True
        )
        positives = scratch.save(
            positives.drop("slot").toDF(
                "anchor_id", "slot", "positive_id", "positive_score"
            )
        )
        windowed_anchors = anchors.join(_windows(positives, config), "vec_id")
        negatives = grid.search(
            windowed_anchors, rows, config.negatives, same_label=False
        )
        triplets = negatives.join(positives, ["anchor_id", "slot"]).select(
            "anchor_id",
            "positive_id",
            F.col("place").alias("rank"),
            F.col("vec_id").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        )
        return checkpoint(triplets)


def _quantise(embeddings: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """Quantise valid rows to ``(vec_id, label, vector, is_anchor)``, deduplicated by id."""
    vector = F.col("embedding").cast("array<double>")
    valid_rows = embeddings.filter(
        F.isnotnull("vec_id")
        & F.isnotnull("label")
        & F.forall(vector, lambda value: F.abs(value) < math.inf)
    )
    row = F.struct(
        "label",
        F.transform(vector, lambda value: F.floor(value * scale)).alias("vector"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    by_id = valid_rows.groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
    rows = by_id.agg(F.max(row).alias("row")).select("vec_id", "row.*")
    return rows.withColumn("label", F.xxhash64("label"))


def _score_range(low: Column | int, high: Column | int) -> Column:
    return F.struct(F.lit(low).alias("low"), F.lit(high).alias("high"))


def _windows(positives: DataFrame, config: MiningConfig) -> DataFrame:
    """Return each anchor's integer score windows for negatives, ordered by positive rank."""

    def floor_div_100(number: Column) -> Column:
        return F.call_function("div", number - F.pmod(number, F.lit(100)), F.lit(100))

    score = F.col("positive_score")
    low = -floor_div_100(-score * config.low_percent)
    high = floor_div_100(score * config.high_percent)
    sorted_windows = F.sort_array(
        F.collect_list(F.struct("slot", _score_range(low, high).alias("window")))
    )
    return (
        positives.groupBy("anchor_id")
        .agg(sorted_windows["window"])
        .toDF("vec_id", "windows")
    )


@dataclass(frozen=True)
class _TaskGrid:
    """Cross product of anchor bands and candidate bands, with one task per cell."""

    anchor_bands: int
    candidate_bands: int
    width: int
    tile_rows: int

    def search(
        self, anchors: DataFrame, rows: DataFrame, k: int, same_label: bool
    ) -> DataFrame:
        """Return the top ``k`` rows per window as ``(anchor_id, slot, place, vec_id, score)``."""
        search_cell = partial(_search_cell, self.width, self.tile_rows, k, same_label)
        grid_rows = self.anchor_bands
        grid_cols = self.candidate_bands
        row_start = (
            F.pmod(F.xxhash64("vec_id"), F.lit(grid_rows)).cast("int") * grid_cols
        )
        col_index = F.pmod(F.xxhash64("vec_id"), F.lit(grid_cols)).cast("int")
        anchor_cells = F.sequence(row_start, row_start + grid_cols - 1)
        candidate_cells = F.sequence(
            col_index, F.lit(grid_rows * grid_cols - 1), F.lit(grid_cols)
        )
        cells = anchors.withColumn("cell", F.explode(anchor_cells)).unionByName(
            rows.withColumn("cell", F.explode(candidate_cells)),
            allowMissingColumns=True,
        )
        # Sort by label so that most tile pairs contain no positives and skip the matrix product.
        local_top_k = (
            cells.repartitionById(grid_rows * grid_cols, "cell")
            .sortWithinPartitions(F.isnull("windows"), "label")
            .mapInArrow(
                search_cell,
                "anchor_id bigint, slot bigint, vec_id bigint, score bigint",
            )
        )
        return top_k_per_group(
            local_top_k, ["anchor_id", "slot"], [F.desc("score"), "vec_id"], k
        )


def _plan_task_grid(rows: DataFrame, config: MiningConfig) -> _TaskGrid:
    """Choose band counts that keep each band within ``band_bytes`` and use all cores."""
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, value: acc + F.pow(value, 2)
    )
    n_rows, n_anchors, width, max_squared_norm = rows.agg(
        F.count("*"),
        F.count_if("is_anchor"),
        F.max(F.size("vector")),
        F.max(squared_norm),
    ).first()
    if (max_squared_norm or 0) * max(config.high_percent, 100) >= HIGHEST:
        raise ValueError(
            "the vectors are too long for exact 64-bit scores; lower the scale"
        )
    width = width or 1
    anchor_bytes = 8 * width + HEAP_ENTRY_BYTES * config.positives * config.negatives
    anchor_bands = max(math.ceil(n_anchors * anchor_bytes / config.band_bytes), 1)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    bands_for_parallelism = min(cores / anchor_bands, n_rows / config.tile_rows)
    candidate_bands = math.ceil(
        max(n_rows * 8 * width / config.band_bytes, bands_for_parallelism, 1)
    )
    return _TaskGrid(anchor_bands, candidate_bands, width, config.tile_rows)


def _search_cell(
    width: int,
    tile_rows: int,
    k: int,
    same_label: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Buffer a cell's anchors, which sort first, then score the streamed candidates against them."""

    def iter_tiles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return (
            batch.slice(offset, tile_rows) for offset in range(0, len(batch), tile_rows)
        )

    anchor_tiles: list[_AnchorTile] = []
    for batch in batches:
        n_anchors = len(batch) - batch["windows"].null_count
        anchor_tiles += (
            _AnchorTile(tile, width, k, same_label)
            for tile in iter_tiles(batch[:n_anchors])
        )
        for tile in iter_tiles(batch[n_anchors:]):
            candidates = _Tile(tile.sort_by("vec_id"), width)
            for anchor_tile in anchor_tiles:
                anchor_tile.meet(candidates)
    yield from (anchor_tile.best() for anchor_tile in anchor_tiles)


class _Tile:
    """A block of rows with their vectors stored as a zero-padded matrix."""

    def __init__(self, rows: pa.RecordBatch, width: int) -> None:
        self.ids, self.labels = (
            rows[name].to_numpy().copy() for name in ("vec_id", "label")
        )
        offsets = lengths_to_offsets(pc.list_value_length(rows["vector"]).to_numpy())
        self.vectors = np.zeros((len(rows), width), np.int64)
        self.vectors[
            offsets_to_parent_indices(offsets), offsets_to_local_positions(offsets)
        ] = rows["vector"].flatten()


class _AnchorTile(_Tile):
    """Anchors with one min-heap per window. Entries are ``(score, -id)``, so the worst is on top."""

    def __init__(
        self, rows: pa.RecordBatch, width: int, k: int, same_label: bool
    ) -> None:
        super().__init__(rows, width)
        offsets = lengths_to_offsets(pc.list_value_length(rows["windows"]).to_numpy())
        self._owners = offsets_to_parent_indices(offsets)
        self._slots = offsets_to_local_positions(offsets) + 1
        self._low, self._high = (
            np.array(bounds) for bounds in rows["windows"].flatten().flatten()
        )
        self._heaps: list[list[tuple[int, int]]] = [[] for _ in self._owners]
        self._k, self._same_label = k, same_label

    def meet(self, candidates: _Tile) -> None:
        """Update each heap with the eligible candidates. ``candidates`` must be sorted by id."""
        is_eligible = (self.labels[:, None] == candidates.labels) == self._same_label
        is_eligible &= self.ids[:, None] != candidates.ids
        if not is_eligible.any():
            return
        scores = np.where(
            is_eligible, inner_products(self.vectors, candidates.vectors), LOWEST
        )
        windows = np.flatnonzero(scores.max(axis=1)[self._owners] >= self._low)
        scores = scores[self._owners[windows]]
        scores[scores > self._high[windows, None]] = LOWEST
        for _ in range(self._k):
            rows = np.arange(len(windows))
            best = scores.argmax(axis=1)
            entries = np.column_stack(
                [windows, scores[rows, best], candidates.ids[best]]
            )
            scores[rows, best] = LOWEST
            in_window = entries[:, 1] >= self._low[windows]
            for entry in entries[in_window].tolist():
                self._push(*entry)
            windows = windows[in_window]
            scores = scores[in_window]

    def best(self) -> pa.RecordBatch:
        """Return the contents of all heaps as a record batch."""
        windows = np.repeat(np.arange(len(self._heaps)), [*map(len, self._heaps)])
        entries = [entry for heap in self._heaps for entry in heap]
        return pa.record_batch(
            {
                "anchor_id": self.ids[self._owners[windows]],
                "slot": self._slots[windows],
                "vec_id": pa.array(
                    [-negated_id for _, negated_id in entries], pa.int64()
                ),
                "score": pa.array([score for score, _ in entries], pa.int64()),
            }
        )

    def _push(self, window: int, score: int, vec_id: int) -> None:
        heap = self._heaps[window]
        (heapq.heappush if len(heap) < self._k else heapq.heappushpop)(
            heap, (score, -vec_id)
        )
        if len(heap) == self._k:
            self._low[window] = heap[0][0]
