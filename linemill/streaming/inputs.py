"""File-based streaming sources."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linemill.plans.lineage import new_scratch_path
from linemill.plans.sizing import source_bytes, estimate_parallelism
from linemill.sources.tables import SCHEMAS, load_table, table_path
from linemill.sources.text import input_base_name

REPLAY_BATCHES = 3


def stream_text(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``(file_name, line)`` rows from the text files that arrive in ``folder``."""
    lines = spark.readStream.options(**max_files_option(files_per_batch)).text(folder)
    return lines.select(
        input_base_name().alias("file_name"), F.col("value").alias("line")
    )


def stream_table(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from the Parquet files that arrive in ``folder``."""
    return (
        spark.readStream.schema(schema)
        .options(**max_files_option(files_per_batch))
        .parquet(folder)
    )


def replay_table(
    spark: SparkSession, tables_dir: str, name: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table in about ``num_batches`` micro-batches to backfill a streaming job.

    A table with enough files is read in place. Otherwise its rows are first copied, unchanged,
    into enough files to give every batch several tasks.
    """
    folder = table_path(tables_dir, name)
    table = load_table(spark, tables_dir, name)
    if len(table.inputFiles()) < max(num_batches, 2):
        num_files = num_batches * estimate_parallelism(
            spark, source_bytes(table) / num_batches
        )
        folder = new_scratch_path(spark, f"{name}-arrivals")
        table.write.option(
            "maxRecordsPerFile", math.ceil(table.count() / num_files)
        ).parquet(folder)
        table = spark.read.schema(table.schema).parquet(folder)
    return stream_table(
        spark, folder, SCHEMAS[name], math.ceil(len(table.inputFiles()) / num_batches)
    )


def max_files_option(files_per_batch: int | None) -> dict[str, int]:
    """Return the reader option that limits the number of files per micro-batch."""
    return {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
