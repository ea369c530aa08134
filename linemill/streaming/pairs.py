"""A skew-tolerant stream-stream inner join with no time bound between matching rows.

State can never be evicted, so a batch must find its matches without scanning all of it. Spark's
stream-stream join on RocksDB does that by looking up each incoming key. However, it permanently
assigns all rows of a key to one task, and hot keys are not known in advance.

The job therefore has two stages. The first counts rows per key in each batch. When a key is hot on
one side, it spills those rows to Parquet and emits a single placeholder row instead. The second
joins regular rows and placeholders in keyed state. It then loads only the spilled rows whose
placeholders matched, and joins them with a salted join that is spread across all tasks.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linemill.operators.joins import join_per_key
from linemill.plans.lineage import checkpoint
from linemill.plans.sizing import get_shuffle_partitions
from linemill.plans.skew import find_hot_keys
from linemill.session import settings
from linemill.sources import filesystem
from linemill.streaming.inputs import stream_table
from linemill.streaming.outputs import (
    StreamChain,
    StreamJob,
    read_appended,
    write_batch,
)

SIDES = ("left", "right")
# A key with more rows than this on one side of a batch is hot, and those rows are spilled.
FLOOD_ROWS = 2000
# Maximum number of hash buckets for the spilled rows of each batch and side.
FLOOD_BUCKETS = 1024

KEYED_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint only each batch's changes, and use one state store per task instead of four.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    "spark.sql.streaming.join.stateFormatVersion": 3,
}


def join_streams(
    left: DataFrame, right: DataFrame, on: str, folder: str
) -> StreamChain:
    """Inner-join two streams on ``on``, appending each match once, as soon as both rows arrive.

    Duplicate rows produce duplicate matches, and null keys never match. The number of state
    partitions is fixed to the shuffle partition count when the job first starts.
    """
    spark = left.sparkSession
    combined = _to_join_entries(left, on, "left").unionByName(
        _to_join_entries(right, on, "right"), allowMissingColumns=True
    )
    schema = combined.withColumn("flood", F.lit(None).cast("bigint")).schema
    spill_store = _SpillStore(f"{folder}/arrivals", schema)
    join_folder = f"{folder}/pairs"

    def write_pairs(batch: DataFrame, batch_id: int) -> None:
        pairs = spill_store.redeem(checkpoint(batch))
        write_batch(
            pairs.select(F.col("key").alias(on), "left.*", "right.*"),
            join_folder,
            batch_id,
        )

    entries = stream_table(
        spark, spill_store.entries, schema, get_shuffle_partitions(spark)
    )
    left_df, right_df = (
        _select_side(entries.filter(F.col("side") == side), side) for side in SIDES
    )
    spill_job = StreamJob(
        combined.writeStream.foreachBatch(spill_store.set_aside),
        spill_store.folder,
        partial(read_appended, spark, spill_store.folder, schema),
    )
    join_job = StreamJob(
        left_df.join(right_df, "key").writeStream.foreachBatch(write_pairs),
        join_folder,
        partial(read_appended, spark, join_folder, left.join(right, on).schema),
        partial(settings, spark, KEYED_STATE),
    )
    return StreamChain((spill_job, join_job))


def _to_join_entries(rows: DataFrame, on: str, side: str) -> DataFrame:
    """Drop null keys and select ``key``, ``side`` and a payload struct named after the side."""
    # Parquet cannot store an empty struct.
    payload = [rows[name] for name in rows.columns if name != on] or [
        F.lit(0).alias(f"_{side}")
    ]
    return rows.filter(F.isnotnull(on)).select(
        F.col(on).alias("key"),
        F.lit(side).alias("side"),
        F.struct(*payload).alias(side),
    )


def _select_side(entries: DataFrame, side: str) -> DataFrame:
    return entries.select("key", side, F.col("flood").alias(f"{side}_flood"))


class _SpillStore:
    """Storage for spilled hot-key rows and the remaining ``entries``: other rows and placeholders.

    A placeholder has a key and a side but no payload. Its ``flood`` column holds the batch id.
    """

    def __init__(self, folder: str, schema: StructType) -> None:
        self.folder = folder
        self.entries = f"{folder}/result/*"
        self._schema = schema

    def set_aside(self, batch: DataFrame, batch_id: int) -> None:
        """Spill a batch's hot keys, then publish its entries atomically and only once."""
        spark = batch.sparkSession
        target = f"{self.folder}/result/_batch={batch_id}"
        if filesystem.exists(spark, target):
            return
        entries = checkpoint(batch)
        group_cols = ["key", "side"]
        hot_keys = (
            entries.groupBy(group_cols).count().filter(F.col("count") > FLOOD_ROWS)
        )
        placeholders = checkpoint(
            hot_keys.select(*group_cols, F.lit(batch_id).cast("bigint").alias("flood"))
        )
        if not placeholders.isEmpty():
            flagged = join_per_key(entries, placeholders, group_cols)
            spilled = flagged.filter(F.isnotnull("flood")).withColumn(
                "bucket", _key_bucket()
            )
            writer = spilled.hint("rebalance", "side", "bucket").write.partitionBy(
                "side", "bucket"
            )
            writer.parquet(f"{self.folder}/floods/{batch_id}", mode="overwrite")
            entries = flagged.filter(F.isnull("flood")).unionByName(
                placeholders, allowMissingColumns=True
            )
        staging_path = f"{self.folder}/drafts/{batch_id}"
        entries.coalesce(get_shuffle_partitions(spark)).write.parquet(
            staging_path, mode="overwrite"
        )
        filesystem.publish(spark, staging_path, target)

    def redeem(self, matches: DataFrame) -> DataFrame:
        """Expand each placeholder match into one match per spilled row."""
        pairs = matches
        reader = matches.sparkSession.read.schema(self._schema)
        for side in SIDES:
            spill_col = f"{side}_flood"
            # Collects one row per partition to read, which is smaller than Spark's own file listing.
            partitions = (
                matches.select(spill_col, _key_bucket()).dropna().distinct().collect()
            )
            if partitions:
                paths = (
                    f"{self.folder}/floods/{batch_id}/side={side}/bucket={bucket}"
                    for batch_id, bucket in partitions
                )
                spilled = _select_side(reader.parquet(*paths), side)
                unresolved = pairs.filter(F.isnotnull(spill_col)).drop(side)
                resolved = find_hot_keys(unresolved, spilled, ["key", spill_col]).join(
                    unresolved, spilled
                )
                pairs = pairs.filter(F.isnull(spill_col)).unionByName(resolved)
        return pairs


def _key_bucket() -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(FLOOD_BUCKETS))
