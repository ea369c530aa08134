"""Partition-aware row expressions: position within a partition and row hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def position_in_partition() -> Column:
    """Return the 0-based row index in the partition: the low 33 bits of Spark's monotonic id."""
    return F.monotonically_increasing_id().bitwiseAND(2**33 - 1)


def row_hash(df: DataFrame) -> Column:
    """Hash each row, salted with its partition id to spread duplicates from different partitions.

    The hash is stable across task retries because it does not depend on row order within a
    partition, which a retry may change.
    """
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.xxhash64(*hashable_cols, F.spark_partition_id())
