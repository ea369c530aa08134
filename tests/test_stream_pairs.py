"""Stream-stream join emits each pair once despite hot keys and failures, without state scans."""

import random
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from linemill.sources import filesystem
from linemill.streaming import pairs
from linemill.streaming.inputs import stream_table
from tests.support import assert_rows, frame

ARRIVAL_SCHEMA = "is_left boolean, code string, n bigint"


class StreamJoinHarness:
    """Write rows for both join sides to an input directory and build the job that joins them."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.folder = base_dir
        self.arrived = []
        (base_dir / "inbox").mkdir()

    def deliver(self, rows):
        self.arrived += rows
        writer = frame(self.spark, ARRIVAL_SCHEMA, rows).coalesce(1).write
        writer.parquet(str(self.folder / "inbox"), mode="append")

    def job(self):
        stream = stream_table(self.spark, str(self.folder / "inbox"), ARRIVAL_SCHEMA, 1)
        left = stream.filter("is_left").selectExpr("code", "n AS key")
        right = stream.filter("NOT is_left").selectExpr("code", "n AS side")
        return pairs.join_streams(left, right, "code", str(self.folder / "job"))

    def expected(self):
        right_rows = [
            (code, n) for is_left, code, n in self.arrived if not is_left and code
        ]
        left_rows = [(code, n) for is_left, code, n in self.arrived if is_left]
        return [
            (code, n, m)
            for code, n in left_rows
            for other, m in right_rows
            if code == other
        ]


@pytest.fixture
def inbox(spark, tmp_path, as_if_large, monkeypatch):
    monkeypatch.setattr(pairs, "FLOOD_ROWS", 10)
    return StreamJoinHarness(spark, tmp_path)


def flood(is_left, code, n_rows=30):
    return [(is_left, code, n // 2) for n in range(n_rows)]


def fail_after(func):
    def run_then_fail(*args):
        func(*args)
        raise RuntimeError("stopped by the test")

    return run_then_fail


def test_join_is_exactly_once_with_hot_keys_unordered_input_and_failures(spark, inbox):
    rng = random.Random(0)
    hot_key_batches = [
        flood(True, "a"),
        flood(False, "a") + flood(False, "b"),
        flood(True, "b"),
    ]
    failure_patches = [
        mock.patch.object(filesystem, "publish", fail_after(lambda *_: None)),
        mock.patch.object(pairs, "write_batch", fail_after(pairs.write_batch)),
        mock.patch.object(filesystem, "publish", fail_after(filesystem.publish)),
    ]
    for hot_rows, failure_patch in zip(hot_key_batches, failure_patches):
        random_rows = [
            (n % 2 == 0, rng.choice([*"abcdef", None]), n) for n in range(30)
        ]
        inbox.deliver(hot_rows + random_rows + flood(True, None))
        with failure_patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            inbox.job().catch_up()
    assert_rows(inbox.job().catch_up(), inbox.expected())
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_batch_with_unordered_keys_does_not_read_unrelated_state(spark, inbox):
    def measure_batch(rows):
        """Process rows and return (input rows, state lookups, state bytes scanned, state rows)."""
        inbox.deliver(rows)
        seen = {
            batch["batchId"]
            for batch in queries[-1].recentProgress
            if batch["numInputRows"]
        }
        for query in queries:
            query.processAllAvailable()
        batches = [
            batch for batch in queries[-1].recentProgress if batch["numInputRows"]
        ]
        batches = [batch for batch in batches if batch["batchId"] not in seen]
        states = [batch["stateOperators"][0] for batch in batches]
        metric_names = ("rocksdbGetCount", "rocksdbTotalBytesReadThroughIterator")
        metrics = [
            sum(state["customMetrics"][name] for state in states)
            for name in metric_names
        ]
        n_input_rows = sum(batch["numInputRows"] for batch in batches)
        return n_input_rows, *metrics, states[-1]["numRowsTotal"]

    def rows_across_key_range(is_left, remainder):
        return [(is_left, f"{n:05}", n) for n in range(remainder, 20_000, 1000)]

    job = inbox.job()
    queries = job.start("100 milliseconds")
    try:
        measure_batch(
            rows_across_key_range(True, 0)
            + rows_across_key_range(True, 1)
            + flood(True, "hot")
        )
        *baseline, _ = measure_batch(
            rows_across_key_range(False, 0) + [(False, "hot", 0)]
        )
        unrelated_rows = [(True, f"{n:05}", n) for n in range(20_000) if n % 1000 > 1]
        *_, n_state_rows = measure_batch(
            unrelated_rows + flood(True, "turns hot later", 10_000)
        )
        # Corrupt the unrelated hot key's files so that any attempt to read them fails.
        for file in (inbox.folder / "job/arrivals/floods/2").rglob("*.parquet"):
            file.write_bytes(b"spoilt")
        *final, _ = measure_batch(rows_across_key_range(False, 1) + [(False, "hot", 1)])
    finally:
        for query in queries:
            query.stop()
    assert (
        all(after <= before for after, before in zip(final, baseline))
        and final[0] == 21
    )
    assert 20_000 < n_state_rows < 20_100
    assert_rows(job.result(), inbox.expected())


def test_joins_key_only_streams_with_different_key_types(spark, inbox):
    inbox.deliver([(True, "a", 1)] * 11 + [(False, "a", 1), (False, "a", 2)])
    stream = stream_table(spark, str(inbox.folder / "inbox"), ARRIVAL_SCHEMA)
    left = stream.filter("is_left").select("n")
    right = stream.filter("NOT is_left").select(F.col("n").cast("int"))
    assert_rows(
        pairs.join_streams(left, right, "n", f"{inbox.folder}/job").catch_up(),
        [(1,)] * 11,
    )
