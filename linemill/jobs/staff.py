"""Salary analysis of employee records stored as ``id|department|salary|info`` lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.numbers import exact_sum
from linemill.jobs.results import validate_output_path
from linemill.operators.joins import join_per_key
from linemill.operators.relational import select_project
from linemill.plans.lineage import checkpoint
from linemill.sources.layouts import EMPLOYEES
from linemill.sources.records import parse_records, read_records
from linemill.sources.sinks import write_key_values
from linemill.streaming.inbox import stream_inbox
from linemill.streaming.outputs import StreamJob, append_rows

# Minimum salary (inclusive) to count as a high earner.
HIGH_SALARY_THRESHOLD = 3_500_000


def run_select_high_salaries(
    spark: SparkSession, source: str | DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Write the high earners in SOURCE/relation to OUTPUT/prosel, overwriting only that directory."""
    employee_source = source if isinstance(source, DataFrame) else f"{source}/relation"
    validate_output_path(spark, f"{output}/prosel", employee_source)
    high_earners_df = high_earners(
        read_records(spark, employee_source, EMPLOYEES, strict)
    )
    if strict:
        # Materialize first so a malformed line fails the job before the output is overwritten.
        high_earners_df = checkpoint(high_earners_df)
    write_key_values(high_earners_df, f"{output}/prosel", "{emp_id}|{salary}", "")
    return high_earners_df


def run_stream_high_salaries(spark: SparkSession, inbox: str, folder: str) -> DataFrame:
    """Append the high earners from files added since the last run to FOLDER."""
    employees = parse_records(stream_inbox(spark, inbox, folder), EMPLOYEES)
    return stream_high_earners(employees, folder).catch_up()


def high_earners(
    employees: DataFrame, cols: Sequence[str] = ("emp_id", "salary")
) -> DataFrame:
    """Select ``cols`` for employees with a salary of at least ``HIGH_SALARY_THRESHOLD``."""
    return select_project(employees, F.col("salary") >= HIGH_SALARY_THRESHOLD, cols)


def summarize_departments(employees: DataFrame) -> DataFrame:
    """Compute the headcount, total salary, mean salary and high-earner count per department."""
    total_salary = exact_sum(F.col("salary"))
    return employees.groupBy("dept_id").agg(
        F.count("*").alias("n"),
        total_salary.alias("total_salary"),
        (total_salary / F.count("*")).alias("mean_salary"),
        F.count_if(F.col("salary") >= HIGH_SALARY_THRESHOLD).alias("n_high"),
    )


def filter_above_department_mean(employees: DataFrame) -> DataFrame:
    """Return employees earning more than their department's mean, adding a ``dept_mean`` column.

    An integer salary exceeds the mean if and only if it exceeds the floor of the mean, so the
    comparison uses integers to avoid floating-point rounding errors.
    """
    total_salary = F.sum(F.col("salary").cast("decimal(20,0)"))
    n = F.count("*")
    dept_means = employees.groupBy("dept_id").agg(
        (total_salary.cast("double") / n).alias("dept_mean"),
        ((total_salary - F.pmod(total_salary, n)) / n)
        .cast("bigint")
        .alias("mean_floor"),
    )
    above_mean = join_per_key(employees, dept_means, "dept_id").filter(
        F.col("salary") > F.col("mean_floor")
    )
    return above_mean.select(*employees.columns, "dept_mean")


def stream_high_earners(employees: DataFrame, folder: str) -> StreamJob:
    """Append each high-earner record from an employee stream exactly once."""
    return append_rows(high_earners(employees, ["line_id", "emp_id", "salary"]), folder)
