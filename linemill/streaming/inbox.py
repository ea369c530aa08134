"""Ingest text files from an inbox folder into a line table that any streaming job can read."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linemill.plans.lineage import checkpoint
from linemill.sources import filesystem
from linemill.sources.passages import (
    compression_codec,
    select_file_metadata,
    explode_lines_with_offsets,
    read_files,
)
from linemill.streaming.inputs import max_files_option, stream_table
from linemill.streaming.outputs import StreamJob, read_appended, write_batch

INGESTED_SCHEMA = "file_name string, line_offset bigint, line_id bigint, line string, received_at timestamp_ntz"

# The fixed schema of Spark's binaryFile source.
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def run_stream_text_inbox(spark: SparkSession, inbox: str, folder: str) -> DataFrame:
    """Append the text files that have arrived since the last run to the line table in FOLDER."""
    return ingest_text(spark, inbox, folder).catch_up()


def ingest_text(
    spark: SparkSession, inbox: str, folder: str, files_per_batch: int | None = None
) -> StreamJob:
    """Append each line of the files in ``inbox`` exactly once, using ``INGESTED_SCHEMA``.

    Files must arrive fully written. ``line_id`` is the line's byte offset in all ingested files,
    concatenated in arrival order. It needs no sort, increases within a file and across batches, and
    is stable on retry. ``received_at`` is the file's modification time in the session time zone.
    """

    def end_offset_path(batch_id: int) -> str:
        return f"{folder}/ends/{batch_id:010d}"

    def ingest_batch(files: DataFrame, batch_id: int) -> None:
        if filesystem.exists(spark, end_offset_path(batch_id)):
            return
        offset = (
            int(filesystem.read_text(spark, end_offset_path(batch_id - 1)))
            if batch_id
            else 0
        )
        files = checkpoint(_assign_global_offsets(checkpoint(files), offset))
        file_info = F.struct(
            "first_id", F.col("modified_at").cast("timestamp_ntz").alias("at")
        )
        lines = explode_lines_with_offsets(
            read_files(files.withColumn("file_id", file_info))
        ).select(
            "file_name",
            "line_offset",
            (F.col("file_id.first_id") + F.col("line_offset")).alias("line_id"),
            "line",
            F.col("file_id.at").alias("received_at"),
        )
        write_batch(lines, folder, batch_id)
        offset += files.agg(F.sum("size")).first()[0] or 0
        filesystem.publish_text(spark, end_offset_path(batch_id), str(offset))

    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    file_stream = select_file_metadata(
        reader.options(**max_files_option(files_per_batch)).load(inbox)
    )
    read_result = partial(
        read_appended, spark, folder, StructType.fromDDL(INGESTED_SCHEMA)
    )
    return StreamJob(
        file_stream.writeStream.foreachBatch(ingest_batch), folder, read_result
    )


def stream_inbox(spark: SparkSession, inbox: str, folder: str) -> DataFrame:
    """Ingest new files into ``folder``/lines and return all ingested lines as a stream."""
    ingest_text(spark, inbox, f"{folder}/lines").catch_up()
    return stream_table(spark, f"{folder}/lines/result/*", INGESTED_SCHEMA)


def _assign_global_offsets(files: DataFrame, start_offset: int) -> DataFrame:
    """Add each file's uncompressed ``size`` and its first line id, ``first_id``.

    The window has only one row per file in the batch. Only compressed files are read for sizing.
    """
    size = F.col("length")
    compressed = files.filter(compression_codec().isNotNull())
    if not compressed.isEmpty():
        text_size = F.sum(F.octet_length("text")).alias("plain")
        files = files.join(
            read_files(compressed).groupBy("file_id").agg(text_size), "file_id", "left"
        )
        size = F.coalesce("plain", size)
    running_total = F.sum(size).over(Window.orderBy("modified_at", "uri"))
    return files.withColumns(
        {"size": size, "first_id": start_offset + running_total - size}
    )
