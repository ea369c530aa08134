"""Stream jobs that stop and resume give what an unbroken run gives."""

import gzip
import os
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from linemill.jobs import corpus, products, staff, trips
from linemill.operators.kmeans import Centres
from linemill.sources import filesystem
from linemill.sources.layouts import EMPLOYEES, POINTS
from linemill.sources.records import parse_records
from linemill.sources.tables import SCHEMAS
from linemill.streaming.inbox import ingest_text
from linemill.streaming.inputs import replay_table, stream_table, stream_text
from linemill.streaming.kmeans import fit_streaming_kmeans, track_clusters
from linemill.streaming.outputs import StreamJob, append_rows
from tests.support import (
    QUERIES,
    SQL,
    assert_matches_sql,
    assert_rows,
    frame,
    write_files,
)
from tests.test_sources import expected_lines

LINE_SCHEMA = SCHEMAS["relation_lines"]
STREAM_QUERIES = [name for name in SQL if name.startswith("stream_")]


@pytest.fixture
def stops(monkeypatch) -> list[int]:
    """Kills each job once, after its second batch is stored but before Spark has noted that."""
    stopped = []
    for_each_batch = DataStreamWriter.foreachBatch
    catch_up = StreamJob.catch_up

    def with_a_stop(writer, handle):
        def handle_then_stop(batch, batch_id):
            handle(batch, batch_id)
            if batch_id == 1 and not stopped:
                stopped.append(batch_id)
                raise RuntimeError("stopped by the test")

        return for_each_batch(writer, handle_then_stop)

    def resuming(job):
        try:
            return catch_up(job)
        except StreamingQueryException as error:
            assert "stopped by the test" in str(error)
            return catch_up(job)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", with_a_stop)
    monkeypatch.setattr(StreamJob, "catch_up", resuming)
    return stopped


@pytest.mark.parametrize("name", sorted({*STREAM_QUERIES} - {"stream_high_salaries"}))
def test_a_batch_that_runs_twice_counts_once(spark, awkward_tables, stops, name):
    assert_matches_sql(QUERIES[name](spark, awkward_tables), SQL[name], awkward_tables)
    assert stops == [1]


def test_a_lookup_in_a_large_dictionary_counts_once(
    spark, awkward_tables, stops, as_if_large
):
    name = "stream_product_lookup"
    assert_matches_sql(QUERIES[name](spark, awkward_tables), SQL[name], awkward_tables)
    assert stops == [1]


def append_to_stream(spark, inbox: Path, *lines: tuple):
    """Land lines in the inbox, and return the inbox as a new stream."""
    frame(spark, LINE_SCHEMA, lines).coalesce(1).write.mode("append").parquet(
        str(inbox)
    )
    return stream_table(spark, str(inbox), LINE_SCHEMA)


def test_a_new_run_appends_only_new_rows(spark, tmp_path):
    for line_id in (1, 2):
        lines = append_to_stream(
            spark, tmp_path / "inbox", (line_id, "staff", "e1|d1|3500000|x")
        )
        job = staff.stream_high_earners(
            parse_records(lines, EMPLOYEES), str(tmp_path / "job")
        )
        assert job.result().count() == line_id - 1
        job.catch_up()
    assert_rows(job.catch_up(), [(1, "e1", 3500000), (2, "e1", 3500000)])


def test_the_files_of_a_stopped_batch_stay_hidden(spark, tmp_path):
    for line_id in range(4):
        lines = append_to_stream(
            spark, tmp_path / "inbox", (line_id, "staff", "e1|d1|3500000|x")
        )
    employees = parse_records(lines, EMPLOYEES)
    folder = str(tmp_path / "job")
    failing = employees.filter(F.isnull(F.assert_true(F.col("line_id") != 3)))
    with pytest.raises(StreamingQueryException):
        staff.stream_high_earners(failing, folder).catch_up()
    resumed = staff.stream_high_earners(employees, folder)
    assert_rows(resumed.result(), [])
    assert_rows(resumed.catch_up(), [(line_id, "e1", 3500000) for line_id in range(4)])


def test_partners_meet_across_runs(spark, tmp_path):
    arrivals = [("relation_a", "p1|5|K"), ("codes", "K|Toys"), ("relation_a", "p2|5|K")]
    for line_id, arrival in enumerate(arrivals):
        lines = append_to_stream(spark, tmp_path / "inbox", (line_id, *arrival))
        sides = products.read_products(spark, lines), products.read_codes(spark, lines)
        pairs = products.append_code_matches(*sides, str(tmp_path / "job")).catch_up()
        assert pairs.count() == line_id
    assert_rows(pairs.select("product_line_id", "code_line_id"), [(0, 1), (2, 1)])


def deliver(inbox: Path, files: dict, at: datetime) -> str:
    folder = write_files(inbox, files)
    for name in files:
        os.utime(inbox / name, (at.timestamp(), at.timestamp()))
    return folder


def test_landed_lines_keep_their_ids_and_times_through_stops(
    spark, tmp_path, stops, monkeypatch
):
    files = {
        "c": "é\r\n\r\nx",
        "b b": "same\rsame\r",
        "a.gz": "long\n" * 300,
        "d": "last\n",
    }
    arrivals = {name: datetime(2024, 1, day, 12) for day, name in enumerate(files, 1)}
    inbox = tmp_path / "inbox"
    for name, text in files.items():
        write_files(inbox, {name: text})
        if name.endswith(".gz"):
            (inbox / name).write_bytes(gzip.compress(text.encode()))
        os.utime(inbox / name, (arrivals[name].timestamp(),) * 2)

    def land(name):
        return (
            ingest_text(spark, str(inbox), str(tmp_path / name), 1)
            .catch_up()
            .orderBy("line_id")
        )

    landed = land("stopped after storing").collect()
    assert stops == [1] and len({row.line_id for row in landed}) == len(landed)
    lines = [(row.file_name, row.line_offset, row.line) for row in landed]
    assert lines == list(expected_lines(files))
    assert all(row.received_at == arrivals[row.file_name] for row in landed)

    publish = filesystem.publish_text
    failures = ["0000000002"]

    def publish_or_stop(session, path, text):
        if failures and path.endswith(failures[0]):
            raise RuntimeError(f"stopped by the test at {failures.pop()}")
        publish(session, path, text)

    monkeypatch.setattr(filesystem, "publish_text", publish_or_stop)
    assert land("stopped while storing").collect() == landed and not failures


def test_stream_jobs_take_an_inbox_and_resume(spark, tmp_path, stops):
    dictionary = write_files(tmp_path / "dictionary", {"codes": ["K|Toys"]})

    def look_up(session, inbox, folder):
        return products.run_stream_product_lookup(session, inbox, dictionary, folder)

    def join(session, inbox, folder):
        pairs = products.run_stream_product_code_join(session, inbox, folder)
        return pairs.select("product_line_id", "code_line_id", "description")

    rich = ["e1|d|3500000|x"]
    product = {"relation_a": ["p1|5|K"]}
    report = ["B1,1/3/2024,1,7"]
    cases = [
        (staff.run_stream_high_salaries, {"a": rich}, {"b": rich}),
        (look_up, product, {"relation_a2": ["p2|6|L"]}),
        (join, product, {"codes": ["K|Toys"]}),
        (trips.run_stream_weekly_trips, {"a": report}, {"b": report}),
    ]
    results = [
        [(0, "e1", 3500000), (15, "e1", 3500000)],
        [(0, "p1", "5", "K", "Toys"), (7, "p2", "6", "L", "null")],
        [(0, 7, "Toys")],
        [("B1", date(2023, 12, 31), 2, 14, 1, 7)],
    ]
    for (run, early, late), expected in zip(cases, results):
        inbox, folder = tmp_path / run.__name__ / "inbox", str(
            tmp_path / run.__name__ / "job"
        )
        stops.clear()
        assert run(spark, write_files(inbox, {}), folder).count() == 0
        run(spark, deliver(inbox, early, datetime(2024, 1, 4)), folder)
        run(spark, deliver(inbox, late, datetime(2024, 1, 9)), folder)
        assert_rows(run(spark, str(inbox), folder), expected)
        assert stops == [1]


def test_a_running_job_picks_up_text_files(spark, tmp_path):
    inbox = write_files(tmp_path / "inbox", {"first.txt": ["to be"]})
    job = corpus.stream_word_counts(stream_text(spark, inbox), str(tmp_path / "job"))
    query = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
        frame(spark, "line string", [("or to",)]).write.mode("append").text(inbox)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.result(), [("to", 2), ("be", 1), ("or", 1)])


@pytest.mark.parametrize("n_files", [1, 6])
def test_a_table_is_replayed_whole_in_several_batches(spark, tmp_path, n_files):
    lines = [(no, "a.txt", f"line {no}") for no in range(60)]
    table = frame(spark, LINE_SCHEMA, lines).repartition(n_files)
    table.write.parquet(str(tmp_path / "movie_lines.parquet"))
    job = append_rows(
        replay_table(spark, str(tmp_path), "movie_lines"), str(tmp_path / "job")
    )
    assert_rows(job.catch_up(), lines)
    assert len(list((tmp_path / "job" / "progress" / "commits").glob("[0-9]*"))) == 3


def test_tracking_no_centres_gives_no_rows(spark, tmp_path):
    points = parse_records(
        append_to_stream(spark, tmp_path / "inbox", (1, "a.csv", "1,2")), POINTS
    )
    assert_rows(
        track_clusters(points, Centres.numbered([]), str(tmp_path / "job")).catch_up(),
        [],
    )


def learn_from(
    spark, folder: Path, start: Centres, batches, decay: float = 1.0
) -> list:
    """Feed each batch of points to a run of its own; returns the final centres."""
    for number, points in enumerate(batches):
        inbox = write_files(
            folder / "inbox", {f"{number}.csv": [f"{x},{y}" for x, y in points]}
        )
        stream = parse_records(stream_text(spark, inbox), POINTS)
        centres = fit_streaming_kmeans(
            stream, start, str(folder / "job"), decay
        ).catch_up()
    return centres.orderBy("x").collect()


def test_streamed_centres_find_the_clouds_despite_a_stop(spark, tmp_path, stops):
    clouds = np.array([(0.0, 0.0), (50.0, 0.0), (100.0, 80.0)])
    batches = np.repeat(clouds, 100, axis=0) + np.random.default_rng(0).normal(
        size=(3, 300, 2)
    )
    start = Centres.numbered([(10.0, 10.0), (45.0, 5.0), (5000.0, -5000.0)])
    centres = learn_from(spark, tmp_path, start, batches)
    assert stops == [1]
    assert [centre.n for centre in centres] == [300, 300, 300]
    assert np.allclose([(centre.x, centre.y) for centre in centres], clouds, atol=0.3)


@pytest.mark.parametrize(("decay", "x"), [(1.0, 3.0), (0.5, 4.0)])
def test_decay_favours_later_batches(spark, tmp_path, decay, x):
    start = Centres.numbered([(9.0, 9.0)])
    [centre] = learn_from(spark, tmp_path, start, [[(0, 0)], [(6, 0)]], decay)
    assert (centre.x, centre.y, centre.n) == (x, 0.0, 2)
