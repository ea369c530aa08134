"""Sorting, row numbering and top-k operators that never shuffle a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.functions.rows import position_in_partition, row_hash
from linemill.plans.lineage import checkpoint
from linemill.plans.sizing import get_num_partitions

Order = Sequence[Column | str]


def sort_by_key(df: DataFrame, keys: Order) -> DataFrame:
    """Sort globally across partitions, comparing strings by code point and numbers by value.

    Rows with equal keys have no guaranteed order and may span several consecutive partitions.
    """
    return (
        df.withColumn("_scatter", row_hash(df))
        .orderBy(*keys, "_scatter")
        .drop("_scatter")
    )


def secondary_sort(
    df: DataFrame, group_cols: Sequence[str], order_cols: Order
) -> DataFrame:
    """Sort by group, then within each group. A large group may span several partitions."""
    return sort_by_key(df, [*group_cols, *order_cols])


def with_row_number(
    df: DataFrame, order_cols: Order, group_cols: Sequence[str] = (), name: str = "seq"
) -> DataFrame:
    """Sort by group and order, and add a 1-based row number per group. The order must have no ties.

    The sort produces range partitions of similar size. Each partition numbers its rows locally,
    then offsets them by the group's row count in the preceding partitions.
    """
    sorted_df = checkpoint(
        df.orderBy(*group_cols, *order_cols).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier one, so each has at most one offset.
    offsets_df = (
        sorted_df.groupBy("_range", *group_cols)
        .count()
        .select(
            "_range",
            *group_cols,
            F.sum("count").over(preceding_window).alias("_before"),
        )
        .filter(F.col("_before") > 0)
        .withColumnsRenamed({col: f"_carried_{col}" for col in group_cols})
    )
    is_same_group = F.lit(True)
    for col in group_cols:
        is_same_group &= F.col(col).eqNullSafe(F.col(f"_carried_{col}"))
    row_offset = F.coalesce(F.when(is_same_group, F.col("_before")), F.lit(0))
    return (
        _number_within_ranges(sorted_df, group_cols, order_cols)
        .join(F.broadcast(offsets_df), "_range", "left")
        .select(*df.columns, (F.col("_number") + row_offset).alias(name))
    )


def top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``place``. Each task emits only its local top k."""
    require_positive(k)
    return with_rank(df.orderBy(*order).limit(k), order)


def with_rank(df: DataFrame, order: Order) -> DataFrame:
    """Sort a small DataFrame and prepend each row's rank as ``place``."""
    return df.select(F.row_number().over(Window.orderBy(*order)).alias("place"), "*")


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``place``.

    Spark applies the limit before the shuffle, so a skewed group sends only ``k`` rows per task.
    This holds for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, 1,000 by default.
    """
    require_positive(k)
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    other_cols = [name for name in df.columns if name not in group_cols]
    return df.select(*group_cols, rank.alias("place"), *other_cols).filter(
        F.col("place") <= k
    )


def require_positive(value: int, name: str = "k") -> None:
    """Raise ``ValueError`` if ``value`` is less than 1."""
    if value < 1:
        raise ValueError(f"{name} must be at least 1, not {value}")


def _number_within_ranges(
    sorted_df: DataFrame, group_cols: Sequence[str], order_cols: Order
) -> DataFrame:
    if not group_cols:
        return sorted_df.withColumn("_number", position_in_partition() + 1)
    # Use the range ID as the partition ID to preserve the global sort order.
    partitioned_df = sorted_df.repartitionById(
        max(get_num_partitions(sorted_df), 1), "_range"
    )
    range_window = Window.partitionBy("_range", *group_cols).orderBy(*order_cols)
    return partitioned_df.withColumn("_number", F.row_number().over(range_window))
