"""Streaming sinks with exactly-once semantics: appended rows, running totals and summaries.

Each job owns one folder, which holds both its checkpoint and its result. Recreating the job with
the same folder resumes from that checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from linemill.operators.incremental import make_totals_table
from linemill.plans.lineage import checkpoint
from linemill.sources import filesystem
from linemill.sources.stored import CommitMarkers, StoredTable


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start; ``result`` reads its output so far.

    The query starts inside the ``configured()`` context and keeps the session settings set there.
    """

    writer: DataStreamWriter
    folder: str
    result: Callable[[], DataFrame]
    configured: Callable[[], AbstractContextManager] = nullcontext

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query with a processing-time trigger of ``interval``."""
        return self._start(processingTime=interval)

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self._start(availableNow=True).awaitTermination()
        return self.result()

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        with self.configured():
            writer = self.writer.trigger(**trigger)
            return writer.start(checkpointLocation=f"{self.folder}/progress")


@dataclass(frozen=True)
class StreamChain:
    """A pipeline of streaming jobs in which each stage reads the previous stage's output."""

    stages: Sequence[StreamJob]

    def start(self, interval: str = "1 minute") -> list[StreamingQuery]:
        """Start all stages. Each query can be stopped at any time."""
        return [stage.start(interval) for stage in self.stages]

    def catch_up(self) -> DataFrame:
        """Process all available input, one stage at a time, and return the result."""
        for stage in self.stages:
            stage.catch_up()
        return self.result()

    def result(self) -> DataFrame:
        """Read the last stage's output so far."""
        return self.stages[-1].result()


def append_rows(rows: DataFrame, folder: str) -> StreamJob:
    """Append rows as Parquet. The file sink's metadata log hides files from uncommitted batches."""
    writer = rows.writeStream.format("parquet").option("path", f"{folder}/result")
    return StreamJob(
        writer, folder, partial(read_appended, rows.sparkSession, folder, rows.schema)
    )


def write_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Write a micro-batch to its own partition, which is overwritten if the batch is retried."""
    rows.write.parquet(f"{folder}/result/_batch={batch_id}", mode="overwrite")


def read_appended(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the rows that a job has appended. The result is empty before the first batch."""
    path = f"{folder}/result"
    paths = [path] if filesystem.exists(spark, path) else []
    return spark.read.schema(schema).parquet(*paths).select(schema.names)


def maintain_totals(amounts: DataFrame, keys: Sequence[str], folder: str) -> StreamJob:
    """Maintain running sums of all non-key columns, for an unbounded number of keys.

    Each batch is merged into the stored table, which is the only copy of the totals. There is no
    state store, so no watermark is needed and late rows are always counted.
    """
    table = make_totals_table(f"{folder}/result", amounts, keys)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_commit_marker(batch_id))

    return StreamJob(amounts.writeStream.foreachBatch(merge_batch), folder, table.read)


def maintain_summary(
    aggregated: DataFrame, finalise: Callable[[DataFrame], DataFrame], folder: str
) -> StreamJob:
    """Overwrite the result with ``finalise(aggregated)`` after each batch.

    Intended for low-cardinality aggregations, whose groups are kept in Spark's state store.
    """
    table = StoredTable(
        aggregated.sparkSession, f"{folder}/result", finalise(aggregated).schema
    )

    def replace_summary(batch: DataFrame, _: int) -> None:
        # State is committed only when it is fully read, which ``finalise`` alone may not do.
        table.replace(finalise(checkpoint(batch)))

    writer = aggregated.writeStream.outputMode("complete").foreachBatch(replace_summary)
    return StreamJob(writer, folder, table.read)


def batch_commit_marker(batch_id: int) -> CommitMarkers:
    """Return the commit marker that lets a stored table detect a retried micro-batch."""
    return {"stream": batch_id}
