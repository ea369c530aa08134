"""Queries over ``employee_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linemill.jobs import staff
from linemill.operators import aggregates, ordering, sketches
from linemill.plans.lineage import new_scratch_path
from linemill.queries import record_sql as sql
from linemill.sources.layouts import EMPLOYEES
from linemill.sources.records import parse_records, read_records
from linemill.sources.sinks import export_lines
from linemill.sources.tables import load_table
from linemill.streaming.inputs import replay_table

_EMPLOYEES = sql.valid(sql.EMPLOYEE_LINES)


def _load_lines(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, "employee_lines")


def _load_employees(spark: SparkSession, tables: str) -> DataFrame:
    employees = parse_records(_load_lines(spark, tables), EMPLOYEES)
    return employees.select("line_id", "emp_id", "dept_id", "salary")


def load_employees_from_files(
    spark: SparkSession, tables: str, strict: bool = False
) -> DataFrame:
    """Export the employee lines to text files and read them back as typed records."""
    export_dir = new_scratch_path(spark, "staff")
    export_lines(_load_lines(spark, tables), export_dir)
    return read_records(spark, export_dir, EMPLOYEES, strict).drop(
        "line_id", "file_name"
    )


LOAD_EMPLOYEES_FROM_FILES_SQL = (
    f"SELECT emp_id, dept_id, salary, emp_info FROM {_EMPLOYEES}"
)


def select_high_salaries(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ID and salary of employees earning at least 3,500,000."""
    return staff.run_select_high_salaries(
        spark, _load_lines(spark, tables), new_scratch_path(spark, "staff")
    )


SELECT_HIGH_SALARIES_SQL = (
    f"SELECT emp_id, salary FROM {_EMPLOYEES} WHERE salary >= 3500000"
)


def stream_high_salaries(spark: SparkSession, tables: str) -> DataFrame:
    """Replay all employee lines as a stream and return the high earners appended to the sink."""
    employee_stream = parse_records(
        replay_table(spark, tables, "employee_lines"), EMPLOYEES
    )
    return staff.stream_high_earners(
        employee_stream, new_scratch_path(spark, "high-earners")
    ).catch_up()


STREAM_HIGH_SALARIES_SQL = f"""
SELECT line_id, emp_id, salary FROM {_EMPLOYEES} WHERE salary >= 3500000"""


def dept_salary_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return the headcount, total salary, mean salary and high-earner count per department."""
    return staff.summarize_departments(_load_employees(spark, tables))


DEPT_SALARY_SUMMARY_SQL = f"""
SELECT dept_id, count(*) AS n, sum(salary)::BIGINT AS total_salary, avg(salary) AS mean_salary,
       count(*) FILTER (salary >= 3500000) AS n_high
FROM {_EMPLOYEES}
GROUP BY dept_id"""


def salaries_above_dept_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Return employees who earn more than their department's mean salary."""
    return staff.filter_above_department_mean(_load_employees(spark, tables))


SALARIES_ABOVE_DEPT_MEAN_SQL = f"""
SELECT line_id, emp_id, dept_id, salary, avg(salary) OVER dept AS dept_mean
FROM {_EMPLOYEES}
WINDOW dept AS (PARTITION BY dept_id)
QUALIFY salary::HUGEINT * count(*) OVER dept > sum(salary) OVER dept"""


def top_k_by_average(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten departments by mean salary, in ascending order."""
    return aggregates.top_k_by_average(
        _load_employees(spark, tables), "dept_id", "salary", k=10
    )


TOP_K_BY_AVERAGE_SQL = f"""
SELECT row_number() OVER (ORDER BY round(average, 9), dept_id)::INTEGER AS place, *
FROM (SELECT dept_id, count(*) AS n, avg(salary) AS average FROM {_EMPLOYEES}
      GROUP BY dept_id ORDER BY round(average, 9) DESC, dept_id LIMIT 10)"""


def sort_by_key(spark: SparkSession, tables: str) -> DataFrame:
    """Sort all employee records by ID so that duplicate IDs are adjacent."""
    return ordering.sort_by_key(_load_employees(spark, tables), ["emp_id"])


SORT_BY_KEY_SQL = (
    f"SELECT line_id, emp_id, dept_id, salary FROM {_EMPLOYEES} ORDER BY emp_id"
)


def approx_salary_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate salary percentiles per department, to help choose a filter threshold."""
    employees = _load_employees(spark, tables)
    return sketches.estimate_percentiles(
        employees, "dept_id", "salary", pcts=(25, 50, 75, 90, 99)
    )
