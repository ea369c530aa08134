"""Factories for incrementally updated tables: running totals and upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from linemill.operators.aggregates import group_sums
from linemill.operators.joins import JoinKeys, latest_per_key
from linemill.sources.stored import StoredTable


def make_totals_table(
    path: str, template_df: DataFrame, keys: Sequence[str]
) -> StoredTable:
    """Create a running-totals table that sums the non-key columns of ``template_df`` per key.

    Merges are not idempotent, so they should include receipts to avoid double counting.
    """
    schema = group_sums(template_df, keys).schema
    return StoredTable(
        template_df.sparkSession, path, schema, lambda df: group_sums(df, keys)
    )


def make_upsert_table(
    path: str, template_df: DataFrame, keys: JoinKeys, order_by: str
) -> StoredTable:
    """Create a table that keeps the row with the greatest ``order_by`` for each key.

    The schema comes from ``template_df``. Batches may arrive out of order or more than once.
    """
    return StoredTable(
        template_df.sparkSession,
        path,
        template_df.schema,
        lambda df: latest_per_key(df, keys, order_by),
    )
