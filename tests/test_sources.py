"""Test reading text files from disk: lines, file routing, record parsing and byte offsets."""

import gzip
import random

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from linemill.operators.index import token_offsets
from linemill.sources import layouts, passages
from linemill.sources.passages import read_lines_with_offsets, read_passages
from linemill.sources.records import classify_lines, parse_records, read_records
from linemill.sources.sinks import export_lines
from linemill.sources.text import read_lines, read_tagged
from tests.awkward_tables import random_text
from tests.support import (
    assert_rows,
    frame,
    make_lines_df,
    get_physical_plan,
    rows,
    settings,
    write_files,
)

SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": 61,
    "spark.sql.files.openCostInBytes": 0,
}
BOM = "\N{BYTE ORDER MARK}"

FILES = {
    "mixed ends.txt": random_text(random.Random(1), 150),
    "100%+é.txt": "é  be\r\n to\n",
    "marked.txt": BOM + random_text(random.Random(2), 60),
    "unended.txt": "a\r\rb",
    "long line.txt": "x" * 200 + "\r\ny\r",
    "empty.txt": "",
}


def expected_lines(files):
    for name, text in files.items():
        offset = 0
        for raw_line in text.encode().splitlines(keepends=True):
            yield name, offset, raw_line.rstrip(b"\r\n").decode()
            offset += len(raw_line)


@pytest.mark.parametrize(
    "splits", [{}, SMALL_SPLIT_CONF], ids=["whole files", "split files"]
)
def test_line_offsets_from_directory(spark, tmp_path, splits):
    with settings(spark, splits):
        lines = read_lines_with_offsets(spark, write_files(tmp_path, FILES))
        assert_rows(lines.drop("file_id"), expected_lines(FILES))


@pytest.mark.parametrize("end", ["\n", "\r\n", "\r"])
def test_large_file_is_split_across_tasks_in_bounded_chunks(
    spark, tmp_path, monkeypatch, end
):
    # An odd split size puts boundaries inside multi-byte characters and between CR and LF.
    files = {"large.txt": "".join(f"é𝒶{'x' * (i % 9)}{end}" for i in range(3000))}
    monkeypatch.setattr(passages, "PASSAGE_SIZE", 50)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 3001}):
        input_dir = write_files(tmp_path, files)
        chunks = (
            read_passages(spark, input_dir)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
        assert_rows(
            read_lines_with_offsets(spark, input_dir).drop("file_id"),
            expected_lines(files),
        )
    assert max(len(row.text.encode()) for row in chunks) < 70
    assert len({row.task for row in chunks}) > 10


def test_directory_read_does_not_shuffle_file_contents(spark, tmp_path):
    plan = get_physical_plan(
        read_lines_with_offsets(spark, write_files(tmp_path, FILES))
    )
    assert (
        plan.count("FileScan") == plan.count("Exchange") == 1 and "content" not in plan
    )
    assert plan.index("Exchange") > plan.rindex("MapInArrow")


def test_line_offsets_from_dataframe(spark, as_if_large):
    files = [(file_id, *file) for file_id, file in enumerate(FILES.items())]
    files_df = frame(spark, "file_id bigint, file_name string, body string", files)
    assert_rows(
        read_lines_with_offsets(spark, files_df).drop("file_id"), expected_lines(FILES)
    )


def test_offsets_in_compressed_file_count_uncompressed_bytes(spark, tmp_path):
    (tmp_path / "a.gz").write_bytes(gzip.compress(b"ab\r\nc\n"))
    lines = read_lines_with_offsets(spark, str(tmp_path))
    assert_rows(lines.select("line_offset", "line"), [(0, "ab"), (4, "c")])


@pytest.mark.parametrize("codec", ["snappy", "lz4", "bzip2", "deflate"])
def test_offsets_in_spark_compressed_files(spark, tmp_path, codec):
    input_lines = [
        *(f"line {i}" for i in range(40_000)),
        "long " * 150_000,
        "",
        "é",
        "end",
    ]
    input_df = frame(spark, "line string", zip(input_lines)).coalesce(1)
    input_df.write.text(str(tmp_path / "text"), compression=codec)
    lines = (
        read_lines_with_offsets(spark, str(tmp_path / "text"))
        .toArrow()
        .sort_by("line_offset")
    )
    assert lines["line"].to_pylist() == input_lines
    assert lines["line_offset"][-1].as_py() == sum(
        len(line.encode()) + 1 for line in input_lines[:-1]
    )


def test_mixed_codec_directory_preserves_file_names_line_boundaries_and_offsets(
    spark, tmp_path, as_if_large
):
    text = "ab\r\n\né\rc\n" * 30
    input_dir = tmp_path / "mixed"
    files = dict.fromkeys(
        ["a [1] 100%.snappy", "b{*}é.lz4", "frame.lz4", "plain"], text
    )
    write_files(input_dir, files)
    (input_dir / "frame.lz4").write_bytes(
        pa.compress(text.encode(), "lz4", asbytes=True)
    )
    for name, codec in zip(files, ["snappy", "lz4"]):
        content_df = frame(spark, "line string", [(text[:-1],)]).coalesce(1)
        content_df.write.text(str(tmp_path / codec), compression=codec)
        (input_dir / name).write_bytes(
            next((tmp_path / codec).glob("part-*")).read_bytes()
        )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        lines = read_lines_with_offsets(spark, str(input_dir))
        assert_rows(lines.drop("file_id"), expected_lines(files))
    lz4_frame_lines = read_lines_with_offsets(spark, str(input_dir / "frame.lz4"))
    assert_rows(lz4_frame_lines.drop("file_id"), expected_lines({"frame.lz4": text}))


def test_truncated_lz4_frame_is_rejected(spark, tmp_path):
    # Deliberately corrupt the file by dropping its trailing bytes.
    (tmp_path / "cut.lz4").write_bytes(
        pa.compress(b"line\n" * 1000, "lz4", asbytes=True)[:-9]
    )
    with pytest.raises(Exception, match="Truncated"):
        read_lines_with_offsets(spark, str(tmp_path)).collect()


def test_token_offsets_point_to_token_bytes(spark, tmp_path, as_if_large):
    with settings(spark, SMALL_SPLIT_CONF):
        tokens = token_offsets(
            read_passages(spark, write_files(tmp_path, FILES))
        ).collect()
    assert len(tokens) > 200
    for token in tokens:
        assert (
            FILES[token.file_name]
            .encode()
            .startswith(token.word.encode(), token.byte_offset)
        )


def test_line_ids_are_ordered_by_path_and_position_across_splits(spark, tmp_path):
    files = {
        name: [f"{name} {i}" for i in range(size)]
        for name, size in [("a", 30), ("b", 90)]
    }
    with settings(spark, SMALL_SPLIT_CONF):
        lines = (
            read_lines(spark, write_files(tmp_path, files)).orderBy("line_id").collect()
        )
    assert [row.line for row in lines] == files["a"] + files["b"]


def test_files_are_routed_by_base_name_only(spark, tmp_path):
    names = ["x relation_a.txt", "relationXa", "Relation_A"]
    input_dir = write_files(tmp_path / "relation_a", {name: [name] for name in names})
    rules = {"products": F.col("file_name").contains("relation_a")}
    routed_df = read_tagged(spark, input_dir, rules, default="codes").select(
        "relation", "file_name"
    )
    assert_rows(routed_df, zip(["products", "codes", "codes"], names))
    assert_rows(read_tagged(spark, input_dir, rules).select("line"), [(names[0],)])


def test_unmatched_files_are_never_opened(spark, tmp_path):
    # The second file is deliberately corrupt, so opening it would fail the read.
    input_dir = write_files(
        tmp_path, {"wanted.txt": ["a"], "other.gz": "not compressed"}
    )
    tagged_df = read_tagged(
        spark, input_dir, {"wanted": F.col("file_name") == "wanted.txt"}
    )
    assert [row.line for row in tagged_df.collect()] == ["a"]


def test_exported_lines_round_trip(spark, tmp_path):
    lines = [BOM + "a", BOM + "b", "", ' "q" \t', "\x00𝒶"]
    export_lines(
        make_lines_df(spark, [None, *lines]).coalesce(1), str(tmp_path / "lines")
    )
    assert [
        row.line for row in read_lines(spark, str(tmp_path / "lines")).collect()
    ] == lines


def test_lines_are_classified_as_valid_short_or_bad(spark):
    statuses = {
        "e1|d1|35|x|extra": "valid",
        " | | +035 | ": "valid",
        "e1||35|x": "short",
        "": "short",
        None: "short",
        "id|dept|salary|info": "bad",
        f"e1|d1|{2**63}|x": "bad",
    }
    classified_df = classify_lines(make_lines_df(spark, statuses), layouts.EMPLOYEES)
    assert dict(rows(classified_df.select("line", "status"))) == statuses


@pytest.mark.parametrize(
    ("layout", "line", "record"),
    [
        (layouts.MOVIES, "3::Gamma:: Two::A||B::::", ("3", "Gamma:: Two", "A||B")),
        (layouts.MOVIES, "3::Gamma:::", ("3", "Gamma", ":")),
        (layouts.VIDEOS, "v6||15|Music|65| 1.0 ", ("v6", "15", "65", 1.0)),
        (layouts.VIDEOS, "v7|u7|4", ("v7", "", "", 4.0)),
        (layouts.TRIPS, " B1 ,,x, 1,2\t", ("B1", "x", 1, 2)),
        (layouts.TRIPS_UNPADDED, " B1,,1,2,", (" B1", "", 1, 2)),
        (layouts.PRODUCTS_NUMERIC, "01|2||x", (1, 2, "")),
        (layouts.MATRIX, " 01\t2  -3 # note", (1, 2, -3)),
        (layouts.POINTS, "1e1,, .5,z", (10.0, 0.5)),
    ],
)
def test_fields_are_parsed_by_position(spark, layout, line, record):
    records = parse_records(make_lines_df(spark, [line]).select("line"), layout)
    assert rows(records) == [record]


def test_strict_mode_raises_regardless_of_downstream_filters(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"staff": ["id|dept|salary|info", "short", "e1|d1|5|x"]}
    )
    assert read_records(spark, input_dir, layouts.EMPLOYEES, strict=False).count() == 1
    records = read_records(spark, input_dir, layouts.EMPLOYEES)
    for df in (records, records.filter("salary > 9"), records.filter("emp_id = 'e1'")):
        with pytest.raises(
            PySparkException, match=r"bad salary in employee line: id\|dept"
        ):
            df.count()
