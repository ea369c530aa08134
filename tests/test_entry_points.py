"""End-to-end CLI tests for each job, from input text files to the output directory."""

from dataclasses import dataclass
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from linemill import cli
from linemill.operators.kmeans import Centres, kmeans_assign
from linemill.sources.stored import StoredTable
from tests.support import (
    SQL,
    assert_matches_sql,
    assert_rows,
    frame,
    write_files,
    read_output_lines,
)

MOVIES = [
    "1::Alpha (1995)::Comedy|Drama",
    "2::Beta (1996)::Drama",
    "3::Gamma:: The Return (1997)::Action||Drama",
    "4::No genres::",
]
TRIPS = [
    "B1,1/1/2015,10,100",
    "B1,1/8/2015,20,200",
    "B1,1/13/2015,5,50",
    "B2,oops,1,7",
    "B2,1/1/2015,3",
    "B1 x, 1/1/2015, 1, 2",
]
VIDEOS = [
    "v1|u1|10|Music|60|4.0",
    "v2|u2|11|Music|61|5.0",
    "v3|u3|12|Comedy|62|3.0",
    "v4|u4|13|Sports|63|4.0",
    "v5|u5|14|News|64|3.0",
    "v6||15|Music|65|1.0",
]
EMPLOYEES = [
    "e1|d1|3500000|x",
    "e2|d1|3499999|x",
    " e3 |d2| 4000000 |x",
    "e4||5000000|x",
]
RELATIONS = {
    "relation_a": ["10|100|K1", "2|300|K2", "4|400|K9"],
    "relation_b": ["K1|Books", "K2|Toys", "K3|Tools", "K2|Games, board"],
}
CORPUS = {"a.txt": "to be\nor to\n", "b.txt": "é  be\r\n to\n"}
MATRICES = {
    "matrix_a.txt": ["0 0 1", "0 1 2", "10 0 3", "2 1 2147483647"],
    "matrix_b.txt": ["0 0 5", "1 0 7", "02 1 1", "0\t1\t-2"],
    "matrix_a.txt.bak": ["0 0 100"],
}
POINTS = ["0,0", "0,2", "2,0", "2,2", "8,8", "8,10", "10,8", "10,10"]


@dataclass
class CommandCase:
    """A CLI command with its input files, expected output and an optional line that fails strict mode."""

    command: str
    files: dict
    lines: list[str]
    bad_line: str | None = None


OVERWRITE_CASES = [
    CommandCase(
        "genre-count IN OUT", {"movies": MOVIES}, ["Action\t1", "Comedy\t1", "Drama\t3"]
    ),
    CommandCase(
        "weekday-totals-day-first IN OUT",
        {"trips": TRIPS},
        [
            "B1 x,THR\t2,1",
            "B1,FRI\t50,5",
            "B1,SAT\t200,20",
            "B1,THR\t100,10",
            "B2,\t7,1",
        ],
        "base,date,vehicles,trips",
    ),
    CommandCase(
        "top-categories-by-rating IN OUT 3",
        {"videos": VIDEOS},
        ["Comedy\t3.0", "Sports\t4.0", "Music\t4.5"],
        "v7|NaN",
    ),
    CommandCase(
        "inverted-index IN OUT",
        CORPUS,
        [
            "be\ta.txt:3 b.txt:2 ",
            "or\ta.txt:6 ",
            "to\ta.txt:0 a.txt:9 b.txt:8 ",
            "é\tb.txt:0 ",
        ],
    ),
    CommandCase(
        "lookup-join-large IN OUT",
        RELATIONS,
        ["10\t100 Books", "2\t300 Games, board", "4\t400 "],
    ),
    CommandCase(
        "lookup-join-small IN/relation_a IN/relation_b OUT",
        RELATIONS,
        ["10\t100,Books", "2\t300,Games, board", "4\t400,null"],
    ),
    CommandCase(
        "matrix-add-folder IN OUT",
        MATRICES,
        ["0,0\t106", "0,1\t0", "1,0\t7", "2,1\t2147483648", "10,0\t3"],
        "0 0 1.5",
    ),
    CommandCase(
        "matrix-multiply IN OUT",
        MATRICES,
        ["0 0\t19", "0 1\t-2", "2 0\t15032385529", "10 0\t15", "10 1\t-6"],
        "0 0 ?",
    ),
    CommandCase(
        "kmeans-fit IN OUT", {"points": POINTS}, ["0\t9.0,9.0", "1\t1.0,1.0"], "x,y"
    ),
    CommandCase(
        "kmeans-fit IN OUT --k 1 --iterations 2", {"points": POINTS}, ["0\t5.0,5.0"]
    ),
    CommandCase(
        "kmeans-single-round IN OUT",
        {"a": POINTS[:1], "b": POINTS[1:]},
        ["0\t5.0,5.0"],
        "x,y",
    ),
]
ERROR_IF_EXISTS_CASES = [
    CommandCase(
        "genre-count-third-field IN OUT",
        {"movies": MOVIES},
        [" The Return (1997) 1", "Comedy 1", "Drama 2"],
    ),
    CommandCase(
        "weekday-totals-month-first IN OUT",
        {"trips": TRIPS[:-1]},
        ["(B1,THR,300,30)", "(B1,TUE,50,5)", "(B2,,7,1)"],
        TRIPS[-1],
    ),
    CommandCase(
        "word-count IN OUT", {"text": ["a  b ", " a", "", "  "]}, [" 3", "a 2", "b 1"]
    ),
    CommandCase(
        "matrix-add-pair IN/matrix_a.txt IN/matrix_b.txt OUT",
        MATRICES,
        ["(0,0,6)", "(0,1,2)", "(1,0,7)", "(10,0,3)", "(2,1,2147483648)"],
        "0  0 1",
    ),
]


def parametrize_cases(cases):
    return pytest.mark.parametrize("case", cases, ids=lambda case: case.command)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a CLI runner that resolves IN and OUT under ``tmp_path`` and returns the OUT path."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(command: str, files: dict, *extra_args: str) -> Path:
        write_files(tmp_path / "IN", files)
        args = command.split()
        cli.main(
            [str(tmp_path / arg) if arg[0].isupper() else arg for arg in args]
            + [*extra_args]
        )
        return tmp_path / "OUT"

    return run_command


@parametrize_cases(OVERWRITE_CASES)
def test_overwrites_existing_output_with_sorted_lines(run, tmp_path, case):
    write_files(tmp_path / "OUT", {"part-99999": ["left over"]})
    assert read_output_lines(run(case.command, case.files)) == case.lines


@parametrize_cases(OVERWRITE_CASES)
def test_output_is_sorted_across_part_files(run, as_if_large, case):
    assert read_output_lines(run(case.command, case.files)) == case.lines


@parametrize_cases(ERROR_IF_EXISTS_CASES)
def test_raises_if_output_exists(run, case):
    output = run(case.command, case.files)
    assert sorted(read_output_lines(output)) == case.lines
    original_files = sorted(output.iterdir())
    with pytest.raises(FileExistsError):
        run(case.command, case.files)
    assert sorted(output.iterdir()) == original_files


@parametrize_cases(
    [case for case in OVERWRITE_CASES + ERROR_IF_EXISTS_CASES if case.bad_line]
)
def test_malformed_number_fails_only_in_strict_mode(run, tmp_path, case):
    name, lines = next(iter(case.files.items()))
    files = {**case.files, name: [*lines, case.bad_line]}
    with pytest.raises(PySparkException, match="bad .* line"):
        run(case.command, files, "--strict")
    assert not (tmp_path / "OUT").exists()
    assert sorted(read_output_lines(run(case.command, files))) == sorted(case.lines)


@parametrize_cases(OVERWRITE_CASES)
def test_refuses_to_overwrite_input(run, tmp_path, case):
    with pytest.raises(ValueError, match="would replace the input"):
        run(case.command.replace("OUT", "IN"), case.files)
    assert {file.name for file in (tmp_path / "IN").iterdir()} == set(case.files)


@pytest.mark.parametrize(
    "command",
    [
        "top-categories-by-rating IN OUT 0",
        "kmeans-fit IN OUT --k 0",
        "kmeans-fit IN OUT --iterations 0",
    ],
)
def test_rejects_counts_below_one(run, command):
    with pytest.raises(ValueError, match="at least 1"):
        run(command, {"input": POINTS})


def test_high_salaries_overwrites_only_its_subdirectory(run, tmp_path):
    write_files(tmp_path / "IN" / "relation", {"staff": EMPLOYEES})
    write_files(tmp_path / "OUT" / "prosel", {"part-99999": ["left over"]})
    write_files(tmp_path / "OUT", {"other": "kept"})
    output = run("select-high-salaries IN OUT", {})
    assert read_output_lines(output / "prosel") == ["e1|3500000\t", "e3|4000000\t"]
    assert (output / "other").read_text() == "kept"
    write_files(tmp_path / "IN" / "relation", {"header": ["id|dept|salary|info"]})
    with pytest.raises(Exception, match="bad salary"):
        run("select-high-salaries IN OUT --strict", {})


def test_inverted_index_with_byte_offsets_and_custom_separator(run):
    output = run("inverted-index IN OUT --mode bytes", CORPUS, "--separator", " : ")
    assert read_output_lines(output)[0] == "be\ta.txt : 3 b.txt : 4 "


def test_product_code_joins_preserve_field_positions(run):
    prefix = run("product-code-joins IN/relation_a IN/relation_b OUT", RELATIONS)
    matched = ["K1|10|100|Books", "K2|2|300|Games, board", "K2|2|300|Toys"]
    expected = {
        "_join": matched,
        "_leftOuterJoin": [*matched, "K9|4|400|"],
        "_rightOuterJoin": [*matched, "K3|||Tools"],
        "_fullOuterJoin": [*matched, "K3|||Tools", "K9|4|400|"],
    }
    assert {
        suffix: sorted(read_output_lines(f"{prefix}{suffix}")) for suffix in expected
    } == expected


def test_product_code_joins_write_no_partial_output(run, tmp_path):
    command = "product-code-joins IN/relation_a IN/relation_b OUT"
    with pytest.raises(PySparkException, match="bad price"):
        run(command, {**RELATIONS, "relation_a": ["1|n/a|K1"]}, "--strict")
    (tmp_path / "OUT_fullOuterJoin").mkdir()
    with pytest.raises(FileExistsError):
        run(command, RELATIONS)
    assert not (tmp_path / "OUT_join").exists()


def test_every_trip_line_is_loaded_or_rejected(run, spark):
    run("load-trips IN OUT", {"trips": ["stale", "B9,1/1/2015,1,1"]})
    output = run("load-trips IN OUT", {"trips": [*TRIPS, "a,b,c,d"]})
    loaded_df = spark.read.parquet(str(output / "trips")).select("weekday", "trips")
    assert_rows(
        loaded_df, [("THR", 100), ("THR", 200), ("TUE", 50), ("", 7), ("THR", 2)]
    )
    rejected_df = spark.read.parquet(str(output / "rejected")).drop("line_id")
    assert_rows(
        rejected_df, [("trips", "short", "B2,1/1/2015,3"), ("trips", "bad", "a,b,c,d")]
    )


@pytest.mark.parametrize(
    ("command", "lines", "expected"),
    [
        (
            "weekday-totals-merge IN monday OUT/result",
            TRIPS[:2],
            [("B1", "THR", 300, 30, 2)],
        ),
        ("stream-weekday-totals IN OUT", TRIPS[:2], [("B1", "THR", 300, 30)]),
        ("stream-top-categories IN OUT 1", VIDEOS, [(1, "Music", 2, 4.5)]),
        ("stream-word-count IN OUT", ["a b a"], [("a", 2), ("b", 1)]),
        ("stream-matrix-sum IN OUT", ["0 1 2", "0 1 3"], [(0, 1, 5)]),
        (
            "code-dictionary-upsert IN OUT/result",
            ["K1|old", "K1|new"],
            [("K1", "new", 1)],
        ),
    ],
)
def test_rerun_on_same_files_is_idempotent(run, spark, command, lines, expected):
    run(command, {"input": lines})
    path = run(command, {}) / "result"
    [folder] = StoredTable(spark, str(path), schema="").version().folders
    assert_rows(spark.read.parquet(str(path / "data" / folder)), expected)


def test_runs_query_by_name(run, spark, awkward_tables):
    result_df = spark.read.parquet(
        str(run(f"query join_key_audit {awkward_tables} OUT", {}))
    )
    assert_matches_sql(result_df, SQL["join_key_audit"], awkward_tables)
    with pytest.raises(ValueError, match="unknown query"):
        run(f"query nothing {awkward_tables} OUT", {})


def read_rows_in_file_order(folder: Path, *columns: str) -> list[tuple]:
    parts = sorted(folder.glob("part-*"))
    assert len(parts) > 1
    tables = (pq.read_table(part, columns=list(columns)) for part in parts)
    return [tuple(row.values()) for table in tables for row in table.to_pylist()]


def test_secondary_sort_orders_trips_by_base_then_date(run, as_if_large):
    lines = [
        f"{base},1/{day}/2024,1,{day}" for day in range(30, 0, -1) for base in "BAB"
    ]
    output = run("secondary-sort-trips IN OUT", {"trips": ["A,unknown,1,99", *lines]})
    expected_a = [
        ("A", trips, seq) for seq, trips in enumerate([*range(1, 31), 99], start=1)
    ]
    expected_b = [("B", (seq + 1) // 2, seq) for seq in range(1, 61)]
    assert (
        read_rows_in_file_order(output, "base", "trips", "seq")
        == expected_a + expected_b
    )


def test_products_are_sorted_by_key_across_part_files(run, as_if_large):
    ids = [str(number) for number in range(100)]
    output = run(
        "sort-products-by-key IN OUT",
        {"relation_a": [f"{product_id}|5|K1" for product_id in ids]},
    )
    assert read_rows_in_file_order(output, "seq", "product_id") == list(
        enumerate(sorted(ids), 1)
    )


def test_saved_centres_can_assign_new_points(run, spark):
    output = run("kmeans-auto-start IN OUT 2", {"points": POINTS})
    centres = Centres.from_frame(spark.read.parquet(str(output)))
    new_points_df = frame(spark, "x double, y double", [(1.0, 4.0), (9.0, 9.0)])
    assert_rows(
        kmeans_assign(new_points_df, centres).select("distance"), [(3.0,), (0.0,)]
    )
