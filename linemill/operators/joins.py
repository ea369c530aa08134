"""Equi-joins and lookup joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.plans.lineage import checkpoint
from linemill.plans.sizing import fits_broadcast, is_estimated_broadcastable
from linemill.plans.skew import JoinType, find_hot_keys

JoinKeys = str | Sequence[str]


def equi_join(
    left: DataFrame, right: DataFrame, on: JoinKeys, how: JoinType
) -> DataFrame:
    """Join on equal keys, salting hot keys. Duplicate keys fan out; null keys never match."""
    return find_hot_keys(left, right, _names(on), how).join(left, right, how)


def join_inner(left: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    """Perform a skew-aware inner join."""
    return equi_join(left, right, on, "inner")


def join_left(left: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    """Perform a skew-aware left outer join."""
    return equi_join(left, right, on, "left")


def join_right(left: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    """Perform a skew-aware right outer join."""
    return equi_join(left, right, on, "right")


def join_full(left: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    """Perform a skew-aware full outer join, coalescing the join keys from both sides."""
    return equi_join(left, right, on, "full")


def latest_per_key(df: DataFrame, on: JoinKeys, order_by: str) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key, using map-side aggregation."""
    keys = _names(on)
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(keys).agg(
        F.max_by(F.struct(*value_cols), order_by).alias("_latest")
    )
    return latest.select(
        [name if name in keys else f"_latest.{name}" for name in df.columns]
    )


def prepare_lookup_table(dim: DataFrame, on: JoinKeys, order_by: str) -> DataFrame:
    """Deduplicate ``dim`` to the latest row per key, checkpointed for both sizing and joining."""
    return checkpoint(latest_per_key(dim, on, order_by).drop(order_by))


def lookup_join_shuffle(
    facts: DataFrame,
    dim: DataFrame,
    on: JoinKeys,
    order_by: str,
    default: str | None = "",
) -> DataFrame:
    """Enrich ``facts`` with the latest ``dim`` row per key, using a shuffle join for large inputs.

    Returns exactly one row per fact. For unmatched facts, the added string columns are ``default``.
    """
    lookup_df = prepare_lookup_table(dim, on, order_by)
    return fill_lookup_defaults(
        _join_per_key_shuffled(facts, lookup_df, _names(on)), facts, default
    )


def lookup_join_broadcast(
    facts: DataFrame,
    dim: DataFrame,
    on: JoinKeys,
    order_by: str,
    default: str | None = "null",
) -> DataFrame:
    """Like ``lookup_join_shuffle``, but broadcast ``dim`` if its measured size is small enough."""
    lookup_df = prepare_lookup_table(dim, on, order_by)
    return fill_lookup_defaults(
        _join_per_key_by_size(facts, lookup_df, _names(on)), facts, default
    )


def join_per_key(df: DataFrame, lookup_df: DataFrame, on: JoinKeys) -> DataFrame:
    """Left-join a lookup table with one row per key, typically an aggregate of ``df``.

    This replaces a window partitioned by the key, which would send a hot key's rows to one task.
    Spark assumes an aggregate of a large input is also large, so its actual size is measured first.
    """
    if is_estimated_broadcastable(lookup_df):
        return df.join(lookup_df, _names(on), "left")
    return _join_per_key_by_size(df, checkpoint(lookup_df), _names(on))


def fill_lookup_defaults(
    joined: DataFrame, facts: DataFrame, default: str | None
) -> DataFrame:
    """Move lookup columns after the fact columns and fill their null strings with ``default``."""
    lookup_cols = [name for name in joined.columns if name not in facts.columns]
    reordered = joined.select(*facts.columns, *lookup_cols)
    return reordered if default is None else reordered.fillna(default, lookup_cols)


def _join_per_key_by_size(
    df: DataFrame, lookup_df: DataFrame, on: list[str]
) -> DataFrame:
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), on, "left")
    return _join_per_key_shuffled(df, lookup_df, on)


def _join_per_key_shuffled(
    df: DataFrame, lookup_df: DataFrame, on: list[str]
) -> DataFrame:
    return find_hot_keys(df, lookup_df, on).join(df, lookup_df, "left", hint="merge")


def _names(on: JoinKeys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
