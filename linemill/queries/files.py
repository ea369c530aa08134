"""Queries for file routing, validation and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.jobs.matrices import LEFT_MATRIX_FILE, RIGHT_MATRIX_FILE
from linemill.jobs.products import is_product_file
from linemill.jobs.validation import build_validation_report
from linemill.operators.aggregates import group_count
from linemill.operators.relational import union_all
from linemill.plans.lineage import new_scratch_path
from linemill.queries import record_sql as sql
from linemill.sources import layouts, records, sinks, text
from linemill.sources.tables import load_table


def _load_tagged_relations(spark: SparkSession, tables: str) -> DataFrame:
    lines = load_table(spark, tables, "relation_lines")
    return text.read_tagged(
        spark, lines, {"products": is_product_file()}, default="codes"
    )


def drop_short_records(spark: SparkSession, tables: str) -> DataFrame:
    """Return raw trip lines that have all four fields, even if numeric fields fail to parse."""
    lines = load_table(spark, tables, "trip_lines").select("line_id", "line")
    return records.drop_short_records(lines, layouts.TRIPS)


DROP_SHORT_RECORDS_SQL = (
    f"SELECT line_id, line FROM {sql.TRIP_LINES} WHERE status <> 'short'"
)


def route_files_by_name(spark: SparkSession, tables: str) -> DataFrame:
    """Tag product, code and operand matrix lines with a relation based on their file name."""
    file_name = F.col("file_name")
    operand_filters = {
        "matrix_a": file_name == LEFT_MATRIX_FILE,
        "matrix_b": file_name == RIGHT_MATRIX_FILE,
    }
    matrices = text.read_tagged(
        spark, load_table(spark, tables, "matrix_lines"), operand_filters
    )
    return union_all(_load_tagged_relations(spark, tables), matrices)


ROUTE_FILES_BY_NAME_SQL = f"""
SELECT 'products' AS relation, * FROM {sql.PRODUCT_FILES}
UNION ALL SELECT 'codes', * FROM {sql.CODE_FILES}
UNION ALL SELECT 'matrix_a', * FROM matrix_lines WHERE file_name = 'matrix_a.txt'
UNION ALL SELECT 'matrix_b', * FROM matrix_lines WHERE file_name = 'matrix_b.txt'"""


def read_tagged(spark: SparkSession, tables: str) -> DataFrame:
    """Count lines by assigned relation and file in the mixed input, to detect misnamed files."""
    return group_count(
        _load_tagged_relations(spark, tables), "relation", "file_name", name="n_lines"
    )


READ_TAGGED_SQL = """
SELECT if(contains(file_name, 'relation_a'), 'products', 'codes') AS relation, file_name,
       count(*) AS n_lines
FROM relation_lines
GROUP BY ALL"""


def write_key_values(spark: SparkSession, tables: str) -> DataFrame:
    """Write valid employee records as tab-separated key-value lines and read them back."""
    output_path = new_scratch_path(spark, "staff")
    lines = load_table(spark, tables, "employee_lines")
    employees = records.parse_records(lines, layouts.EMPLOYEES)
    sinks.write_key_values(employees, output_path, "{emp_id}", "{dept_id},{salary}")
    return text.read_lines(spark, output_path).select("line")


WRITE_KEY_VALUES_SQL = f"""
SELECT emp_id || chr(9) || dept_id || ',' || salary AS line FROM {sql.valid(sql.EMPLOYEE_LINES)}"""


def write_formatted(spark: SparkSession, tables: str) -> DataFrame:
    """Write valid matrix records as single-space-delimited lines and read them back."""
    output_path = new_scratch_path(spark, "cells")
    cells = records.parse_records(
        load_table(spark, tables, "matrix_lines"), layouts.MATRIX
    )
    sinks.write_formatted(cells, output_path, "{row_id} {col_id} {value}")
    return text.read_lines(spark, output_path).select("line")


WRITE_FORMATTED_SQL = f"""
SELECT concat_ws(' ', row_id, col_id, value) AS line FROM {sql.valid(sql.MATRIX_LINES)}"""


def validate_inputs(spark: SparkSession, tables: str) -> DataFrame:
    """Count valid, short and malformed lines per file in each line table."""
    all_files = F.lit(True)
    inputs = [
        ("trip_lines", all_files, layouts.TRIPS),
        ("movie_lines", all_files, layouts.MOVIES),
        ("video_lines", all_files, layouts.VIDEOS),
        ("employee_lines", all_files, layouts.EMPLOYEES),
        ("relation_lines", is_product_file(), layouts.PRODUCTS),
        ("relation_lines", ~is_product_file(), layouts.CODES),
        ("dictionary_lines", all_files, layouts.CODES),
        ("matrix_lines", all_files, layouts.MATRIX),
        ("point_lines", all_files, layouts.POINTS),
    ]
    reports = []
    for table_name, file_filter, layout in inputs:
        report = build_validation_report(
            load_table(spark, tables, table_name).filter(file_filter), layout
        )
        reports.append(report.select(F.lit(table_name).alias("table_name"), "*"))
    return union_all(*reports)


VALIDATE_INPUTS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table_name}' AS table_name, file_name, count(*) AS n_lines,
           count(*) FILTER (status = 'valid') AS n_valid,
           count(*) FILTER (status = 'short') AS n_short,
           count(*) FILTER (status = 'bad') AS n_bad,
           min(line_id) FILTER (status = 'bad') AS first_bad_line_id
    FROM {lines_sql} GROUP BY file_name"""
    for table_name, lines_sql in [
        ("trip_lines", sql.TRIP_LINES),
        ("movie_lines", sql.MOVIE_LINES),
        ("video_lines", sql.VIDEO_LINES),
        ("employee_lines", sql.EMPLOYEE_LINES),
        ("relation_lines", sql.PRODUCT_LINES),
        ("relation_lines", sql.CODE_LINES),
        ("dictionary_lines", sql.DICTIONARY_LINES),
        ("matrix_lines", sql.MATRIX_LINES),
        ("point_lines", sql.POINT_LINES),
    ]
)
