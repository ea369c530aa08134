"""Test stored tables: idempotent replays, crash recovery and write amplification."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from linemill.jobs.matrices import IncrementalMatrixProduct
from linemill.jobs.products import upsert_codes, upsert_listings
from linemill.operators.incremental import make_totals_table
from linemill.sources import filesystem, stored
from tests.support import assert_rows, frame, stopping_before_publish

TOTALS_SCHEMA = "key bigint, n bigint"


@pytest.fixture
def table(spark, tmp_path):
    return make_totals_table(
        str(tmp_path / "table"), frame(spark, TOTALS_SCHEMA, []), ["key"]
    )


def add(table, amounts, receipts):
    table.merge(frame(table.spark, TOTALS_SCHEMA, amounts), receipts)


def test_replayed_batch_is_merged_once(table):
    assert table.read().collect() == []
    for source_id in "abacb":
        add(table, [(1, 5), (1, 5)], {source_id: 0})
    assert_rows(table.read(), [(1, 30)])


def test_receipts_evicted_from_version_still_deduplicate_replays(table, monkeypatch):
    monkeypatch.setattr(stored, "RECENT_RECEIPTS", 2)
    add(table, [(1, 1)], {"a/1": 3})
    add(table, [(1, 1)], {"b": 0})
    with stopping_before_publish():
        add(table, [(1, 1)], {"c": 0})
    for receipts in (
        {"c": 0},
        {"a/1": 2},
        {"a/1": 3},
        {"a/1": 4},
        {"b": 0},
        {"d": 0},
        {"c": 0},
    ):
        add(table, [(1, 1)], receipts)
    assert table.version().receipts == {"a/1": 4, "d": 0}
    assert_rows(table.read(), [(1, 5)])


def test_reads_latest_version(table):
    for batch_id in range(9):
        add(table, [(1, 1)], {"stream": batch_id})
        assert table.version().receipts == {"stream": batch_id}
    add(table, [(1, 1)], {"stream": 4})
    assert_rows(table.read(), [(1, 9)])


def test_failed_write_preserves_last_committed_version(spark, table):
    add(table, [(1, 5)], {"a": 0})
    failing_df = frame(spark, TOTALS_SCHEMA, [(2, 1)]).withColumn(
        "n", F.raise_error("stop").cast("bigint")
    )
    with pytest.raises(Exception, match="stop"):
        table.merge(failing_df, {"b": 0})
    with stopping_before_publish():
        add(table, [(2, 1)], {"b": 0})
    assert_rows(table.read(), [(1, 5)])
    add(table, [(2, 1)], {"b": 0})
    assert_rows(table.read(), [(1, 5), (2, 1)])


def test_published_version_cannot_be_overwritten(spark, tmp_path):
    path = str(tmp_path / "version")
    filesystem.publish_text(spark, path, "first")
    with pytest.raises(FileExistsError):
        filesystem.publish_text(spark, path, "second")
    assert filesystem.read_text(spark, path) == "first"


def test_small_batches_do_not_rewrite_large_table(table, monkeypatch):
    monkeypatch.setattr(stored, "SMALL_FOLDER_BYTES", 0)
    add(table, [(key, 0) for key in range(9000)], {"bulk": 0})
    initial_df = table.read()
    for batch_id in range(6):
        add(table, [(7, 1)], {"stream": batch_id})
        assert len(table.version().folders) <= 3
    assert set(initial_df.inputFiles()) < set(table.read().inputFiles())
    assert_rows(initial_df, [(key, 0) for key in range(9000)])
    expected = [(key, 6 * (key == 7)) for key in range(9000)]
    assert_rows(table.read(), expected)
    table.compact()
    assert len(table.version().folders) == 1
    assert_rows(table.read(), expected)


def test_large_table_is_compacted_once_enough_updates_accumulate(table, monkeypatch):
    monkeypatch.setattr(stored, "SMALL_FOLDER_BYTES", 0)
    for batch_id, n_folders in enumerate([1, 2, 1]):
        add(table, [(key, 1) for key in range(900)], {"stream": batch_id})
        assert len(table.version().folders) == n_folders
    assert_rows(table.read(), [(key, 3) for key in range(900)])


def test_writer_deletes_only_its_own_superseded_directories(spark, table):
    add(table, [(1, 1)], {"earlier run": 0})
    snapshots = [table.read()]
    writer = stored.StoredTable(
        spark, table.path, TOTALS_SCHEMA, table.fold, grace_updates=2
    )
    for batch_id in range(6):
        add(writer, [(1, 1)], {"stream": batch_id})
        snapshots.append(writer.read())
    assert len(list(Path(table.path, "data").iterdir())) == 4
    assert [snapshots[i].first().n for i in (0, 4, 5, 6)] == [1, 5, 6, 7]


def test_upsert_listings_ignores_stale_records(spark, tmp_path):
    schema = "product_id string, price string, code string, line_id bigint"
    old = [("7", "1", "K", 1), ("007", "2", "K", 2)]
    new = [("7", "3", "K", 3)]
    for batch in (new, old, old):
        listings = upsert_listings(frame(spark, schema, batch), str(tmp_path))
    assert_rows(listings, [old[1], new[0]])


def test_upsert_codes_is_idempotent(spark, tmp_path):
    schema = "line_id bigint, code string, description string"
    path = str(tmp_path)
    upsert_codes(frame(spark, schema, [(9, "a", "old"), (8, "b", "kept")]), path)
    updates = frame(
        spark, schema, [(1, "a", "lost"), (2, "a", "new"), (3, "c", "added")]
    )
    with stopping_before_publish():
        upsert_codes(updates, path)
    outcomes = upsert_codes(updates, path).select("description", "outcome")
    assert_rows(
        outcomes, [("new", "updated"), ("kept", "unchanged"), ("added", "inserted")]
    )
    assert_rows(upsert_codes(updates, path).select("outcome"), [("unchanged",)] * 3)


def test_each_delta_file_is_applied_exactly_once(spark, tmp_path):
    schema = "file_name string, row_id bigint, col_id bigint, value bigint"
    base = ("a", 0, 0, 1)
    delta_1 = ("delta_1", 0, 0, 10)
    delta_2 = ("delta_2", 0, 0, 100)
    product = IncrementalMatrixProduct(
        str(tmp_path), frame(spark, schema, [("b", 0, 3, 2)])
    )
    product.start(frame(spark, schema, [base]))
    with stopping_before_publish():
        product.correct(frame(spark, schema, [delta_1]))
    product.start(frame(spark, schema, [base]))
    for deltas in ([delta_1], [delta_1, delta_2], [delta_2]):
        product.correct(frame(spark, schema, deltas))
    assert_rows(product.read(), [(0, 3, 222)])
