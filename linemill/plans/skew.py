"""Key salting for skewed joins.

Adaptive query execution splits a skewed join partition only if both sides come directly from a
shuffle, and never in a full outer join. It also measures skew by input bytes, not by output rows
per key. It therefore misses lookups against an aggregate, full joins and matrix products.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.functions.rows import row_hash
from linemill.plans.sizing import is_estimated_broadcastable, get_shuffle_partitions

JoinType = Literal["inner", "left", "right", "full"]

# Hot keys are split into shards. Many shards per partition smooth out uneven hash distribution.
SHARDS_PER_PARTITION = 64
MIN_SHARD_ROWS = 250
# Keys that need at most this many shards are not salted.
COLD_SHARDS = 4


@dataclass(frozen=True)
class HotKeys:
    """The join keys that are too large for a single task, each with a grid of shards.

    For a hot key, each left row is hashed to a grid row and replicated across it, and each right
    row likewise to a grid column, so every pair joins in exactly one shard. Other keys have a
    single shard.
    """

    on: list[str]
    grids: DataFrame | None = None

    @property
    def salted_on(self) -> list[str]:
        """The join key columns, including the salt column if there are hot keys."""
        return self.on if self.grids is None else [*self.on, "_shard"]

    def salt(self, df: DataFrame, side: Literal["left", "right"]) -> DataFrame:
        """Salt one side of the join, replicating the rows of hot keys across their shards."""
        if self.grids is None:
            return df
        height, width = (F.coalesce(name, F.lit(1)) for name in ("_height", "_width"))
        if side == "left":
            first_shard = F.pmod("_hash", height) * width
            shards = F.sequence(first_shard, first_shard + width - 1)
        else:
            shards = F.sequence(F.pmod("_hash", width), height * width - 1, width)
        return (
            df.withColumn("_hash", row_hash(df))
            .join(F.broadcast(self.grids), self.on, "left")
            .select(
                *df.columns,
                F.coalesce("_paired", F.lit(False)).alias(f"_{side}_paired"),
                F.explode(shards).alias("_shard"),
            )
        )

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        how: JoinType = "inner",
        hint: str | None = None,
    ) -> DataFrame:
        """Return the result of ``left.join(right, on, how)``, salting hot keys across shards."""
        if self.grids is not None:
            # A fixed partition count stops AQE coalescing shards with small input but large output.
            n_partitions = get_shuffle_partitions(left.sparkSession)
            left = self.salt(left, "left").repartition(n_partitions, *self.salted_on)
            right = self.salt(right, "right").repartition(n_partitions, *self.salted_on)
        joined = left.join(right.hint(hint) if hint else right, self.salted_on, how)
        if self.grids is None:
            return joined
        # Drop replicas that are unmatched in their own shard but whose key matches in other shards.
        is_matched = (
            F.col("_left_paired").isNotNull() & F.col("_right_paired").isNotNull()
        )
        is_unmatched = ~F.coalesce("_left_paired", "_right_paired")
        return joined.filter(is_matched | is_unmatched).drop(
            "_shard", "_left_paired", "_right_paired"
        )


def find_hot_keys(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: JoinType = "full",
    counts: DataFrame | None = None,
) -> HotKeys:
    """Count the join keys on both sides and build a salt grid for each hot key.

    A shard is a fixed fraction of the total join cost, so there are fewer than
    ``SHARDS_PER_PARTITION / COLD_SHARDS`` hot keys per shuffle partition, and the data collected
    and broadcast does not grow with the input. Counting is skipped if Spark will broadcast a side
    for join type ``how``, since rows are then not shuffled by key, or if precomputed ``counts``
    from ``count_keys`` are given.
    """
    on = list(on)
    if _can_skip_salting(left, right, how):
        return HotKeys(on)
    counts = count_keys(left, right, on) if counts is None else counts
    # The cost of a key is its input rows plus its output rows.
    key_cost = (F.col("n_left") + 1.0) * (F.col("n_right") + 1.0) - 1
    total_shards = get_shuffle_partitions(left.sparkSession) * SHARDS_PER_PARTITION
    cost_per_shard = F.greatest(
        counts.agg(F.sum(key_cost)).scalar() / total_shards, F.lit(MIN_SHARD_ROWS)
    )
    shard_counts = counts.withColumn("n_shards", F.ceil(key_cost / cost_per_shard))
    grids = _build_salt_grids(
        shard_counts.filter(F.col("n_shards") > COLD_SHARDS), on
    ).toArrow()
    return HotKeys(
        on, left.sparkSession.createDataFrame(grids) if grids.num_rows else None
    )


def count_keys(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the row counts ``n_left`` and ``n_right`` per key, in one pre-aggregated shuffle."""
    tagged_keys = left.select(*on, F.lit(True).alias("_left")).unionByName(
        right.select(*on, F.lit(False).alias("_left"))
    )
    return tagged_keys.groupBy(*on).agg(
        F.count_if("_left").alias("n_left"),
        F.count_if(~F.col("_left")).alias("n_right"),
    )


def _build_salt_grids(hot_key_counts: DataFrame, on: list[str]) -> DataFrame:
    n_left = F.col("n_left")
    n_right = F.col("n_right")
    n_shards = F.col("n_shards")
    # This height minimises row replication for the given number of shards.
    optimal_height = F.round(F.sqrt(n_shards * F.try_divide(n_left, n_right))).cast(
        "bigint"
    )
    height = F.greatest(F.least(optimal_height, n_shards), F.lit(1))
    return hot_key_counts.select(
        *on,
        height.alias("_height"),
        F.ceil(n_shards / height).alias("_width"),
        ((n_left > 0) & (n_right > 0)).alias("_paired"),
    )


def _can_skip_salting(left: DataFrame, right: DataFrame, how: JoinType) -> bool:
    if how == "inner":
        return is_estimated_broadcastable(right) or is_estimated_broadcastable(left)
    if how == "left":
        return is_estimated_broadcastable(right)
    if how == "right":
        return is_estimated_broadcastable(left)
    if how == "full":
        return is_estimated_broadcastable(right) and is_estimated_broadcastable(left)
    raise ValueError(f"unknown join type {how!r}")
