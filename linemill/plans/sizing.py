"""Size checks for broadcasts, collects and the parallelism of small inputs."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

# Per-field overhead in a broadcast table, excluding variable-length data.
FIELD_BYTES = 16
# Minimum on-disk input size that justifies a separate task.
MIN_TASK_BYTES = 256 * 1024


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return _get_sql_conf(spark).autoBroadcastJoinThreshold()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return _get_sql_conf(spark).numShufflePartitions()


def get_max_partition_bytes(spark: SparkSession) -> int:
    """``spark.sql.files.maxPartitionBytes`` in bytes."""
    return _get_sql_conf(spark).filesMaxPartitionBytes()


def get_num_partitions(df: DataFrame) -> int:
    """Return the number of partitions of a DataFrame that is already cached or checkpointed."""
    return df.rdd.getNumPartitions()


def is_estimated_broadcastable(df: DataFrame) -> bool:
    """Check whether Spark's size estimate is within the auto-broadcast threshold. Reads no data."""
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= get_broadcast_threshold(df.sparkSession)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the measured size is within the broadcast threshold. Scans the data once."""
    row_bytes = F.lit(FIELD_BYTES * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif not isinstance(field.dataType, AtomicType):
            # Each nested value takes at least one character when cast to a string.
            string_length = F.octet_length(F.col(field.name).cast("string"))
            row_bytes += (
                F.coalesce(string_length.cast("bigint"), F.lit(0)) * FIELD_BYTES
            )
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= get_broadcast_threshold(df.sparkSession)


def collect_bounded(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect the rows as an Arrow table, or return ``None`` if there are over ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def source_bytes(df: DataFrame) -> int | None:
    """Return the total on-disk size of the DataFrame's sources, or ``None`` if it is unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )
    return (
        total_bytes
        if total_bytes < _get_sql_conf(df.sparkSession).defaultSizeInBytes()
        else None
    )


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across the cores before expensive work if the scan may be unbalanced.

    An input read in a single wave of tasks, such as a streaming micro-batch, is as slow as its
    largest row group. A larger input balances out over several waves and is returned unchanged.
    """
    if df.isStreaming:
        return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    spark = df.sparkSession
    input_bytes = source_bytes(df)
    bytes_per_wave = (
        spark.sparkContext.defaultParallelism
        * _get_sql_conf(spark).filesMaxPartitionBytes()
    )
    if input_bytes is None or not MIN_TASK_BYTES < input_bytes <= bytes_per_wave:
        return df
    return df.repartition(estimate_parallelism(spark, input_bytes), *keys)


def estimate_scan_tasks(spark: SparkSession, n_bytes: int) -> int:
    """Estimate the task count to scan ``n_bytes``, with at most ``maxPartitionBytes`` per task."""
    min_tasks = math.ceil(n_bytes / _get_sql_conf(spark).filesMaxPartitionBytes())
    return max(min_tasks, estimate_parallelism(spark, n_bytes))


def estimate_parallelism(spark: SparkSession, n_bytes: float) -> int:
    """Estimate how many cores are worth using for ``n_bytes`` of on-disk input."""
    return max(
        1,
        min(spark.sparkContext.defaultParallelism, math.ceil(n_bytes / MIN_TASK_BYTES)),
    )


def _get_sql_conf(spark: SparkSession):
    """Return the session's JVM ``SQLConf``, which parses sizes such as ``10m`` into bytes."""
    return spark._jsparkSession.sessionState().conf()
