"""Loading and totalling daily reports of ride dispatch bases: ``base,date,vehicles,trips``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.dates import DateOrder, parse_date, week_start, weekday_label
from linemill.functions.strings import render
from linemill.jobs.results import (
    write_new_result,
    validate_output_path,
    overwrite_result,
)
from linemill.operators.aggregates import group_sums
from linemill.operators.incremental import make_totals_table
from linemill.operators.ordering import with_row_number
from linemill.operators.relational import with_weekday
from linemill.sources.layouts import TRIPS, TRIPS_UNPADDED
from linemill.sources.records import classify_lines, parse_records, read_records
from linemill.sources.sinks import write_table
from linemill.sources.text import Source, read_lines
from linemill.streaming.inbox import stream_inbox
from linemill.streaming.inputs import stream_text
from linemill.streaming.outputs import StreamJob, maintain_totals

BASE_AND_WEEKDAY = ["base", "weekday"]

# Counted from the start of the week (Sunday): reports are due before the following week's Tuesday.
LATE_THRESHOLD_DAYS = 9


def run_weekday_totals_month_first(
    spark: SparkSession, source: Source, output: str, strict: bool = False
) -> DataFrame:
    """Sum unpadded, month-first reports by base and weekday into a new output directory."""
    totals = weekday_totals(read_records(spark, source, TRIPS_UNPADDED, strict), "mdy")
    return write_new_result(
        totals, output, "({base},{weekday},{trips},{active_vehicles})"
    )


def run_weekday_totals_day_first(
    spark: SparkSession, source: Source, output: str, strict: bool = False
) -> DataFrame:
    """Sum day-first reports by base and weekday, and overwrite the output with sorted lines."""
    totals = weekday_totals(read_records(spark, source, TRIPS, strict), "dmy")
    key = "{base},{weekday}"
    value = "{trips},{active_vehicles}"
    return overwrite_result(totals, output, [source], key, value, order=[render(key)])


def run_load_trips(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Load reports into the Parquet tables OUTPUT/trips and OUTPUT/rejected, overwriting both."""
    loaded_path = f"{output}/trips"
    rejected_path = f"{output}/rejected"
    for path in (loaded_path, rejected_path):
        validate_output_path(spark, path, source)
    lines = read_lines(spark, source)
    if "received_at" not in lines.columns:
        lines = lines.withColumn("received_at", F.lit(None).cast("timestamp_ntz"))
    rejected = classify_lines(lines, TRIPS).filter(F.col("status") != "valid")
    reason = F.col("status").alias("reason")
    write_table(rejected.select("line_id", "file_name", reason, "line"), rejected_path)
    weekday = weekday_label(F.col("trip_date")).alias("weekday")
    loaded = with_trip_date(parse_records(lines, TRIPS)).select(
        "line_id",
        "base",
        "trip_date",
        weekday,
        "active_vehicles",
        "trips",
        "received_at",
    )
    return write_table(loaded, loaded_path)


def run_secondary_sort_trips(
    spark: SparkSession, source: Source, output: str
) -> DataFrame:
    """Write reports to Parquet, grouped by base and numbered in date order."""
    validate_output_path(spark, output, source)
    trips = with_trip_date(read_records(spark, source, TRIPS, strict=False))
    numbered = with_row_number(
        trips.select("line_id", "base", "trip_date", "trips"),
        order_cols=[F.asc_nulls_last("trip_date"), "line_id"],
        group_cols=["base"],
    )
    return write_table(numbered, output)


def run_weekday_totals_merge(
    spark: SparkSession, source: Source, delivery: str, table: str
) -> DataFrame:
    """Merge a delivery into the stored weekday totals, unless its name was already merged."""
    return merge_weekday_totals(
        read_records(spark, source, TRIPS, strict=False), delivery, table
    )


def run_stream_weekday_totals(
    spark: SparkSession, inbox: str, folder: str
) -> DataFrame:
    """Update the weekday totals in FOLDER with report files that arrived since the last run."""
    return keep_weekday_totals(
        parse_records(stream_text(spark, inbox), TRIPS), folder
    ).catch_up()


def run_stream_weekly_trips(spark: SparkSession, inbox: str, folder: str) -> DataFrame:
    """Update the weekly totals in FOLDER with new report files, tracking late arrivals."""
    trips = parse_records(stream_inbox(spark, inbox, folder), TRIPS)
    return keep_weekly_trips(trips, folder).catch_up()


def with_trip_date(trips: DataFrame) -> DataFrame:
    """Add ``trip_date``, parsed month-first. Unparseable dates become null."""
    return trips.withColumn("trip_date", parse_date(F.col("date")))


def filter_valid_dates(trips: DataFrame) -> DataFrame:
    """Add ``trip_date`` and drop reports whose date cannot be parsed."""
    # Predicates are not pushed below a generator, so the date is parsed only once, however many
    # filters reference it.
    date = F.explode(F.array(parse_date(F.col("date"))))
    return trips.withColumn("trip_date", date).filter(F.col("trip_date").isNotNull())


def weekday_totals(trips: DataFrame, order: DateOrder = "mdy") -> DataFrame:
    """Sum trips and active vehicles by base and weekday. Unparseable dates get an empty weekday."""
    return group_sums(_select_weekday_metrics(trips, order), BASE_AND_WEEKDAY)


def merge_weekday_totals(trips: DataFrame, delivery: str, path: str) -> DataFrame:
    """Idempotently merge a named delivery into the totals at ``path`` and return the totals."""
    metrics = _select_weekday_metrics(trips).withColumn("n_reports", F.lit(1))
    table = make_totals_table(path, metrics, BASE_AND_WEEKDAY)
    table.merge(metrics, {delivery: 0})
    return table.read()


def keep_weekday_totals(trips: DataFrame, folder: str) -> StreamJob:
    """Incrementally maintain ``weekday_totals`` for a stream of reports."""
    return maintain_totals(_select_weekday_metrics(trips), BASE_AND_WEEKDAY, folder)


def keep_weekly_trips(trips: DataFrame, folder: str) -> StreamJob:
    """Maintain total and late counts of reports and trips per base and week (starting Sunday)."""
    weekly = filter_valid_dates(trips).withColumn(
        "week_start", week_start(F.col("trip_date"))
    )
    is_late = F.col("received_at") >= F.date_add(
        "week_start", LATE_THRESHOLD_DAYS
    ).cast("timestamp_ntz")
    metrics = weekly.select(
        "base",
        "week_start",
        F.lit(1).alias("n_reports"),
        "trips",
        F.when(is_late, 1).otherwise(0).alias("n_late"),
        F.when(is_late, F.col("trips")).otherwise(0).alias("late_trips"),
    )
    return maintain_totals(metrics, ["base", "week_start"], folder)


def _select_weekday_metrics(trips: DataFrame, order: DateOrder = "mdy") -> DataFrame:
    return with_weekday(trips, "date", order).select(
        *BASE_AND_WEEKDAY, "trips", "active_vehicles"
    )
