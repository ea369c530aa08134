"""Test report queries on small synthetic inputs against hand-calculated results."""

from datetime import date, datetime
from math import log, sqrt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linemill.sources.tables import SCHEMAS
from tests.support import QUERIES, assert_rows

ALL_SCHEMAS = SCHEMAS | {"embeddings": "vec_id bigint, embedding array<float>"}


@pytest.fixture
def over(spark, tmp_path):
    """Return a factory that writes the input tables (empty if omitted) and gives a query runner."""

    def write_tables(**tables):
        for name, ddl in ALL_SCHEMAS.items():
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
            pq.write_table(
                pa.Table.from_pylist(records, schema), tmp_path / f"{name}.parquet"
            )
        return lambda query_name: QUERIES[query_name](spark, str(tmp_path))

    return write_tables


def lines(*texts, **files):
    """Build line-table rows with IDs from 1, from lines of a default file or lists by file name."""
    rows = [
        (name, line)
        for name, content in {"input": texts, **files}.items()
        for line in content
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows, 1)]


def test_date_order_detection(over):
    # 13 January 2024 is a Saturday. Parsed month-first, 13/1 rolls over to Wednesday 1 January 2025.
    files = {
        "us": ["U,1/13/2024,1,10", "U,1/2/2024,1,20"],
        "eu": ["E,13/1/2024,1,10", "E,1/2/2024,1,20", "E,soon,1,5"],
        "tie": ["T,3/3/2024,1,1"],
    }
    query = over(trip_lines=lines(**files))
    audit = [("us", 2, 1, 0, 0, 2, "mdy"), ("eu", 3, 0, 1, 1, 2, "dmy")]
    assert_rows(query("date_order_audit"), [*audit, ("tie", 1, 0, 0, 0, 0, "unknown")])
    totals = [
        ("U", "SAT", 10),
        ("U", "TUE", 20),
        ("E", "SAT", 10),
        ("E", "THR", 20),
        ("E", "", 5),
    ]
    actual = query("weekday_totals_detected_order").drop("active_vehicles")
    assert_rows(actual, [*totals, ("T", "SUN", 1)])


def test_busiest_weekday_and_vehicle_use(over):
    # 7 January 2024 is a Sunday.
    sunday = ["A,1/7/2024,2,6", "B,1/7/2024,1,3", "C,1/7/2024,0,4"]
    query = over(
        trip_lines=lines(*sunday, "A,1/8/2024,4,6", "C,1/8/2024,-1,-4", "D,never,1,1")
    )
    busiest = [("A", "SUN", 6, 0.5), ("B", "SUN", 3, 1.0), ("C", "SUN", 4, None)]
    assert_rows(query("busiest_weekday_per_base"), busiest)
    ranked = [
        ("SUN", 1, "A", 6, 2, 3.0),
        ("SUN", 2, "B", 3, 1, 3.0),
        ("MON", 1, "A", 6, 4, 1.5),
    ]
    assert_rows(query("top_bases_by_vehicle_use"), ranked)


def test_rolling_week_window_uses_calendar_days(over):
    reports = [
        "A,1/1/2024,1,1",
        "A,1/1/2024,1,1",
        "A,1/7/2024,1,10",
        "A,1/8/2024,1,100",
    ]
    actual = over(trip_lines=lines(*reports, "A,1/32/2024,1,-5"))("trip_running_totals")
    days = [
        (1, 1, 2, 2, 2),
        (1, 7, 10, 12, 12),
        (1, 8, 100, 112, 110),
        (2, 1, -5, 107, -5),
    ]
    assert_rows(
        actual, [("A", date(2024, month, day), *sums) for month, day, *sums in days]
    )


def test_late_report_cutoff_is_start_of_tuesday(over):
    arrival_times = [datetime(2024, 1, 15, 23, 59, 59), datetime(2024, 1, 16), None]
    reports = [
        (i, "a", f"A,1/13/2024,1,{10**i}", ts) for i, ts in enumerate(arrival_times)
    ]
    query = over(trip_lines=[*reports, (9, "a", "A,1/14/2024,1,5", arrival_times[1])])
    weeks = [
        ("A", date(2024, 1, 7), 3, 111, 1, 10),
        ("A", date(2024, 1, 14), 1, 5, 0, 0),
    ]
    assert_rows(query("stream_weekly_trips"), weeks)


def test_genre_pair_counts_and_top_genres_by_year(over):
    movies = [
        "1::X (1999) ::B|A|B",
        "2::Y (1999)::D|C",
        "3::(1999) Z::A",
        "4::W (99)::B|A",
    ]
    query = over(movie_lines=lines(*movies))
    assert_rows(query("genre_pair_counts"), [("A", "B", 2, 3, 2), ("C", "D", 1, 1, 1)])
    with_year = [(1999, 1, "B", 2), (1999, 2, "A", 1), (1999, 3, "C", 1)]
    assert_rows(
        query("top_genres_by_year"), [*with_year, (None, 1, "A", 2), (None, 2, "B", 1)]
    )


def test_top_videos_are_ranked_by_max_rating(over):
    ratings = [
        ("g", 5),
        ("g", 0),
        *((video, 4) for video in "fedcba"),
        ("h", 1),
        ("i", 0),
    ]
    query = over(
        video_lines=lines(*(f"{video}|u|1|Music|{rating}" for video, rating in ratings))
    )
    top = enumerate([("g", 5.0), *((video, 4.0) for video in "abcd")], 1)
    assert_rows(
        query("top_videos_per_category"),
        [("Music", rank, *row, 3.0) for rank, row in top],
    )


def test_top_uploaders_require_at_least_five_ratings(over):
    ratings = {"b": [3] * 5, "a": [1, 2, 3, 4, 5], "c": [4] * 6, "few": [5] * 4}
    videos = [
        f"v|{name}|1|Music|{rating}"
        for name, values in ratings.items()
        for rating in values
    ]
    actual = over(video_lines=lines(*videos, *["v|5"] * 5))("top_uploaders_by_rating")
    assert_rows(actual, [(1, "c", 6, 4.0), (2, "a", 5, 3.0), (3, "b", 5, 3.0)])


def test_department_salary_reports(over):
    staff = [
        "a|d|3500000|x",
        "b| d |3499999|x",
        "c|d|-999|x",
        "e|D|7|x",
        "f|D|7|x",
        "g|d|lots|x",
    ]
    query = over(employee_lines=lines(*staff))
    summary = [("d", 3, 6999000, 2333000.0, 1), ("D", 2, 14, 7.0, 0)]
    assert_rows(query("dept_salary_summary"), summary)
    above_mean = [(1, "a", "d", 3500000, 2333000.0), (2, "b", "d", 3499999, 2333000.0)]
    assert_rows(query("salaries_above_dept_mean"), above_mean)


def test_mean_price_and_join_key_audit(over):
    products = ["1| 10 |K", "2|21|L", "3|free|L", "4|n/a|M"]
    codes = ["K|Old", "K|Toys", "L|Toys", "L|Toys", "N|Unsold"]
    query = over(relation_lines=lines(relation_a=products, codes=codes))
    assert_rows(
        query("mean_price_by_description"), [("Toys", 3, 2, 15.5), ("", 1, 0, None)]
    )
    matched = [("K", 1, 2, 2, 2, "conflict"), ("L", 2, 2, 1, 4, "ok")]
    unmatched = [("M", 1, 0, 0, 0, "missing"), ("N", 0, 1, 1, 0, "unused")]
    assert_rows(query("join_key_audit"), matched + unmatched)


CORPUS = [
    (1, "x", "a b a\nc"),
    (2, "y", "b\ta"),
    (3, "x", "a a"),
    (4, "z", " "),
    (5, "n", None),
]


def test_word_statistics(over):
    query = over(corpus_files=CORPUS)
    assert_rows(
        query("top_words"), [(1, "a", 5, 5 / 8), (2, "b", 2, 7 / 8), (3, "c", 1, 1.0)]
    )
    bigrams = [("a", "b", 1, 0.5), ("a", "a", 1, 0.5), ("b", "a", 2, 1.0)]
    assert_rows(query("word_pair_counts"), bigrams)
    first_file = [(1, 1, "c", 1, log(3)), (1, 2, "b", 1, log(1.5)), (1, 3, "a", 2, 0.0)]
    other_files = [(2, 1, "b", 1, log(1.5)), (2, 2, "a", 1, 0.0), (3, 1, "a", 2, 0.0)]
    assert_rows(query("file_keywords"), first_file + other_files)


def test_search_queries(over):
    phrases = [(1, "b a b"), (2, "c unknown"), (3, "a"), (4, None), (5, "A")]
    query = over(corpus_files=CORPUS, search_phrases=phrases)
    assert_rows(
        query("search_all_words"),
        [(1, 1, 3), (1, 2, 2), (3, 1, 2), (3, 2, 1), (3, 3, 2)],
    )
    assert_rows(query("search_stored_index"), [(1, "y", 2), (3, "y", 1), (3, "x", 2)])
    ranked = [
        (1, 1, 1, log(1.5)),
        (1, 2, 2, log(1.5)),
        (1, 3, 3, 0.0),
        (2, 1, 1, log(3)),
    ]
    assert_rows(query("search_ranked"), ranked + [(3, i, i, 0.0) for i in (1, 2, 3)])


def test_matrix_column_similarity_and_shape_report(over):
    cells = {
        "matrix_a.txt": ["0 0 3", "1 0 4", "0 1 2", "1 3 5", "01 3 -5"],
        "m": ["-1 0 1", "x"],
    }
    query = over(matrix_lines=lines(**cells))
    scores = [
        (0, 0, 25, 1.0),
        (0, 1, 6, 0.6),
        (1, 1, 4, 1.0),
        (0, 3, 0, None),
        (3, 3, 0, None),
    ]
    assert_rows(query("matrix_column_similarity"), scores)
    shapes = [("matrix_a.txt", 2, 4, 4, 1, 1, 0.5), ("m", 0, 1, 1, 0, 0, None)]
    assert_rows(query("matrix_shape_report"), shapes)


def test_outlier_distances_use_fitted_centres(over):
    initial = [("k16", 5, 0.0, 0.0), ("k16", 9, 90.0, 0.0), ("k16", 2, 900.0, 0.0)]
    query = over(point_lines=lines("0,0", "0,0", "6,0", "100,1"), start_centres=initial)
    first_cluster = [
        (5, 1, 3, 6.0, 0.0, 4.0),
        (5, 2, 1, 0.0, 0.0, 2.0),
        (5, 3, 2, 0.0, 0.0, 2.0),
    ]
    assert_rows(query("cluster_outliers"), [*first_cluster, (9, 1, 4, 100.0, 1.0, 0.0)])


def test_vector_kmeans_initialises_from_ten_smallest_ids(over):
    vectors = [(i, [100.0 * i] * 64) for i in range(10)] + [(10, [902.0] * 64)]
    actual = over(embeddings=[(-1, [1.0] * 63), (-2, None), *vectors])("kmeans_vectors")
    assert_rows(
        actual, [(i, i, 0.0) for i in range(9)] + [(9, 9, sqrt(64)), (10, 9, sqrt(64))]
    )


def test_input_validation_report(over):
    query = over(
        trip_lines=lines("A,never,1,1", None, "A,1/1/2024,x,1", "base,date,n,trips"),
        relation_lines=lines(relation_a=["K|Toys"], codes=["K|Toys"]),
    )
    expected = [
        ("trip_lines", "input", 4, 1, 1, 2, 3),
        ("relation_lines", "relation_a", 1, 0, 1, 0, None),
        ("relation_lines", "codes", 1, 1, 0, 0, None),
    ]
    assert_rows(query("validate_inputs"), expected)
