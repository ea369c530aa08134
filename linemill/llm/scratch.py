"""Temporary tables in shared storage, and join helpers that avoid an extra shuffle or count."""

from __future__ import annotations

from typing import Literal, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm.columns import temp_column_name
from linemill.plans.bitmap import split_by_key_bitmap
from linemill.plans.lineage import get_checkpoint_dir
from linemill.plans.skew import find_hot_keys
from linemill.session import settings
from linemill.sources.filesystem import ScratchFolders

# With an id and one or two numeric columns, this many rows make a hash table of about 50 MB.
MAX_BROADCAST_IDS = 1_000_000
# Without this, shuffle files stay on the executors until the driver runs garbage collection.
FREE_SHUFFLE_FILES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}


class ScratchStorage:
    """Temporary Parquet tables that truncate lineage and survive executor loss.

    The tables are deleted when the ``with`` block exits. A saved table also has accurate size
    statistics and no partitioning. Spark therefore broadcasts it only if it is small, and can
    otherwise split skewed join keys across tasks, which it cannot do when joining directly with
    an aggregate.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._parent = get_checkpoint_dir(spark)
        self._folders = ScratchFolders(spark, self._parent)
        self._names: list[str] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for name in self._names:
            self._folders.discard(name)

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back, cleaning up its shuffle files."""
        self._names.append(self._folders.new_name())
        path = f"{self._parent}/{self._names[-1]}"
        with settings(self._spark, FREE_SHUFFLE_FILES):
            df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


def join_with_group_sizes(
    rows: DataFrame, groups: DataFrame, on: str, how: Literal["inner", "left"] = "inner"
) -> DataFrame:
    """Join ``rows`` with a materialized ``groups`` table that has an ``n_rows`` count per key.

    The counts identify hot keys, so these can be salted without another scan of ``rows``.
    ``n_rows`` is used for nothing else and is dropped from the result.
    """
    key_counts = groups.select(on, "n_rows", F.lit(1)).toDF(on, "n_left", "n_right")
    groups = groups.drop("n_rows")
    return find_hot_keys(rows, groups, [on], "left", key_counts).join(rows, groups, how)


def filter_by_ids(rows: DataFrame, ids: DataFrame, on: str = "doc_id") -> DataFrame:
    """Inner join ``rows`` with a narrow table of distinct ``ids``, appending its other columns.

    ``ids`` is counted and broadcast if it is small enough. Otherwise a bitmap of the ids is
    broadcast as a prefilter, and only the rows that pass it are shuffled.
    """
    if ids.count() <= MAX_BROADCAST_IDS:
        ids = F.broadcast(ids)
    else:
        rows, _ = split_by_key_bitmap(rows, ids, on)
    right_key = temp_column_name()
    return rows.join(
        ids.withColumnRenamed(on, right_key), F.col(on) == F.col(right_key)
    ).drop(right_key)


def exclude_ids(rows: DataFrame, ids: DataFrame, on: str = "doc_id") -> DataFrame:
    """Return the rows that ``filter_by_ids`` drops, including those with a null id.

    Uses the same broadcast or bitmap strategy to minimize the shuffle.
    """
    right_key = temp_column_name()
    renamed_ids = ids.select(F.col(on).alias(right_key))
    join_condition = F.col(on) == F.col(right_key)
    if ids.count() <= MAX_BROADCAST_IDS:
        return rows.join(F.broadcast(renamed_ids), join_condition, "left_anti")
    candidates, non_candidates = split_by_key_bitmap(rows, ids, on)
    # Use a left join: Spark would push an anti join below the bitmap filter and shuffle every row.
    unmatched = (
        candidates.join(renamed_ids, join_condition, "left")
        .filter(F.isnull(right_key))
        .drop(right_key)
    )
    return non_candidates.union(unmatched)
