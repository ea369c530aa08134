"""DuckDB SQL equivalents of the record layouts, used as subqueries by the ``..._SQL`` constants."""

from __future__ import annotations


def trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing spaces and control characters."""
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def integer(expr: str) -> str:
    """Return SQL that parses a string as a 64-bit integer, or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


def decimal(expr: str) -> str:
    """Return SQL that parses a string as a finite double, or null if invalid."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    number = f"TRY_CAST({expr} AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{pattern}') AND isfinite({number}), {number}, NULL)"


def tokens(expr: str, delimiter: str) -> str:
    """Return SQL that splits a string on the delimiter and drops all empty parts."""
    return (
        f"list_filter(string_split({expr}, '{delimiter}'), lambda piece: piece <> '')"
    )


def fields(expr: str, delimiter: str) -> str:
    """Return SQL that splits a string on the delimiter and drops trailing empty parts."""
    parts = f"string_split({expr}, '{delimiter}')"
    return f"{parts}[:list_max(list_transform({parts}, lambda piece, i: if(piece = '', 0, i)))]"


def words(expr: str) -> str:
    """Return SQL that splits a string on whitespace."""
    return rf"regexp_extract_all({expr}, '[^ \t\n\r\f]+')"


def weekday(date_expr: str) -> str:
    """Return SQL for the weekday label of a date, or an empty string if the date is null."""
    return f"coalesce(['SUN', 'MON', 'TUE', 'WED', 'THR', 'FRI', 'SAT'][dayofweek({date_expr}) + 1], '')"


def classify_lines_sql(
    relation: str,
    split_expr: str,
    min_parts: int,
    columns: str,
    numeric_columns: str = "0",
) -> str:
    """Return SQL that adds a ``status`` to each line; ``columns`` sees the split line as ``p``."""
    return f"""(
        SELECT *, CASE WHEN coalesce(len(p), 0) < {min_parts} THEN 'short'
                       WHEN list_count([{numeric_columns}]) < len([{numeric_columns}]) THEN 'bad'
                       ELSE 'valid' END AS status
        FROM (SELECT *, {columns} FROM (SELECT *, {split_expr} AS p FROM {relation})))"""


def valid(relation: str) -> str:
    """Return SQL that filters the output of ``classify_lines_sql`` to valid lines."""
    return f"(SELECT * FROM {relation} WHERE status = 'valid')"


def parse_dates_sql(relation: str) -> str:
    """Return SQL that adds date components ``a`` and ``b``, and month-first and day-first dates."""
    pattern = "^([0-9]{1,2})/([0-9]{1,2})/(1[6-9][0-9]{2}|2[0-9]{3})([^0-9]|$)"
    a, b, year = (
        f"TRY_CAST(regexp_extract({trim_sql('date')}, '{pattern}', {group}) AS INTEGER)"
        for group in (1, 2, 3)
    )
    return f"""(
        SELECT *, (make_date(year, 1, 1) + to_months(a - 1) + to_days(b - 1))::DATE AS trip_date,
                  (make_date(year, 1, 1) + to_months(b - 1) + to_days(a - 1))::DATE AS day_first
        FROM (SELECT *, {a} AS a, {b} AS b, {year} AS year FROM {relation}))"""


TRIP_LINES = classify_lines_sql(
    "trip_lines",
    tokens("line", ","),
    4,
    f"""{trim_sql("p[1]")} AS base, p[2] AS date, {integer(trim_sql("p[3]"))} AS active_vehicles,
        {integer(trim_sql("p[4]"))} AS trips""",
    "active_vehicles, trips",
)
MOVIE_LINES = classify_lines_sql(
    "movie_lines",
    fields("line", "::"),
    3,
    f"""p[1] AS movie_id, array_to_string(p[2:-2], '::') AS title,
        {tokens("p[-1]", "|")} AS genres""",
)
VIDEO_LINES = classify_lines_sql(
    "video_lines",
    tokens("line", "|"),
    1,
    f"""p[1] AS video_id, if(len(p) < 4, '', p[2]) AS uploader, coalesce(p[4], '') AS category,
        {decimal(trim_sql("p[-1]"))} AS rating""",
    "rating",
)
EMPLOYEE_LINES = classify_lines_sql(
    "employee_lines",
    tokens("line", "|"),
    4,
    f"""{trim_sql("p[1]")} AS emp_id, {trim_sql("p[2]")} AS dept_id,
        {integer(trim_sql("p[3]"))} AS salary, {trim_sql("p[4]")} AS emp_info""",
    "salary",
)
PRODUCT_FILES = "relation_lines WHERE contains(file_name, 'relation_a')"
CODE_FILES = "relation_lines WHERE NOT contains(file_name, 'relation_a')"
PRODUCT_LINES = classify_lines_sql(
    PRODUCT_FILES,
    tokens("line", "|"),
    3,
    "p[1] AS product_id, p[2] AS price, p[3] AS code",
)
CODE_LINES = classify_lines_sql(
    CODE_FILES, tokens("line", "|"), 2, "p[1] AS code, p[2] AS description"
)
DICTIONARY_LINES = classify_lines_sql(
    "dictionary_lines", tokens("line", "|"), 2, "p[1] AS code, p[2] AS description"
)
MATRIX_COLUMNS = f"{integer('p[1]')} AS row_id, {integer('p[2]')} AS col_id, {integer('p[3]')} AS value"
MATRIX_LINES = classify_lines_sql(
    "matrix_lines", words("line"), 3, MATRIX_COLUMNS, "row_id, col_id, value"
)
DENSE_LINES = classify_lines_sql(
    "dense_lines", words("line"), 3, MATRIX_COLUMNS, "row_id, col_id, value"
)
POINT_LINES = classify_lines_sql(
    "point_lines",
    tokens("line", ","),
    2,
    f"{decimal(trim_sql('p[1]'))} AS x, {decimal(trim_sql('p[2]'))} AS y",
    "x, y",
)
