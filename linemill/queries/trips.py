"""Queries over ``trip_lines``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.jobs import trip_demand, trip_reports, trips
from linemill.operators import relational
from linemill.plans.lineage import new_scratch_path
from linemill.queries import record_sql as sql
from linemill.sources.layouts import TRIPS
from linemill.sources.records import parse_records
from linemill.sources.tables import load_table
from linemill.streaming.inputs import replay_table

_TRIPS = sql.parse_dates_sql(sql.valid(sql.TRIP_LINES))
_DATED = f"(SELECT * FROM {_TRIPS} WHERE trip_date IS NOT NULL)"
_UNPADDED_LINES = sql.classify_lines_sql(
    "trip_lines",
    sql.fields("line", ","),
    4,
    f"""p[1] AS base, p[2] AS date, {sql.integer("p[3]")} AS active_vehicles,
        {sql.integer("p[4]")} AS trips""",
    "active_vehicles, trips",
)
_WEEKDAY = f"{sql.weekday('trip_date')} AS weekday"
_SUMS = "sum(trips)::BIGINT AS trips, sum(active_vehicles)::BIGINT AS active_vehicles"


def _load_lines(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, "trip_lines")


def _load_trips(spark: SparkSession, tables: str) -> DataFrame:
    return parse_records(_load_lines(spark, tables), TRIPS)


def _stream_trips(spark: SparkSession, tables: str) -> DataFrame:
    return parse_records(replay_table(spark, tables, "trip_lines"), TRIPS)


def with_weekday(spark: SparkSession, tables: str) -> DataFrame:
    """Return each trip record's original date string and its weekday."""
    return relational.with_weekday(
        _load_trips(spark, tables).select("line_id", "date"), "date"
    )


WITH_WEEKDAY_SQL = (
    f"SELECT line_id, {sql.trim_sql('date')} AS date, {_WEEKDAY} FROM {_TRIPS}"
)


def weekday_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Sum trips and active vehicles per base and weekday (trimmed fields, month-first dates)."""
    return trips.weekday_totals(_load_trips(spark, tables))


WEEKDAY_TOTALS_SQL = f"SELECT base, {_WEEKDAY}, {_SUMS} FROM {_TRIPS} GROUP BY ALL"


def weekday_totals_month_first(spark: SparkSession, tables: str) -> DataFrame:
    """Compute weekday totals from untrimmed positional fields, parsing dates as month-first."""
    output_path = new_scratch_path(spark, "weekday-totals")
    return trips.run_weekday_totals_month_first(
        spark, _load_lines(spark, tables), output_path
    )


WEEKDAY_TOTALS_MONTH_FIRST_SQL = f"""
SELECT base, {_WEEKDAY}, {_SUMS} FROM {sql.parse_dates_sql(sql.valid(_UNPADDED_LINES))} GROUP BY ALL"""


def weekday_totals_day_first(spark: SparkSession, tables: str) -> DataFrame:
    """Compute weekday totals, parsing dates as day-first."""
    output_path = new_scratch_path(spark, "weekday-totals")
    return trips.run_weekday_totals_day_first(
        spark, _load_lines(spark, tables), output_path
    )


WEEKDAY_TOTALS_DAY_FIRST_SQL = f"""
SELECT base, {sql.weekday("day_first")} AS weekday, {_SUMS} FROM {_TRIPS} GROUP BY ALL"""


def date_order_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Infer each file's date order (month-first or day-first) and count the weekdays it affects."""
    return trip_reports.infer_date_orders(_load_trips(spark, tables))


DATE_ORDER_AUDIT_SQL = f"""
SELECT file_name, count(*) AS n_records,
       count(*) FILTER (mdy AND NOT dmy) AS n_month_first,
       count(*) FILTER (dmy AND NOT mdy) AS n_day_first,
       count(*) FILTER (trip_date IS NULL) AS n_unreadable,
       count(*) FILTER (dayofweek(trip_date) <> dayofweek(day_first)) AS n_weekday_differs,
       CASE sign(n_month_first - n_day_first) WHEN 1 THEN 'mdy' WHEN -1 THEN 'dmy'
            ELSE 'unknown' END AS verdict
FROM (SELECT *, month(trip_date) = a AND day(trip_date) = b AS mdy,
                month(day_first) = b AND day(day_first) = a AS dmy
      FROM {_TRIPS})
GROUP BY file_name"""


def weekday_totals_detected_order(spark: SparkSession, tables: str) -> DataFrame:
    """Compute weekday totals using the date order inferred for each file."""
    return trip_reports.weekday_totals_by_inferred_order(_load_trips(spark, tables))


WEEKDAY_TOTALS_DETECTED_ORDER_SQL = f"""
SELECT base, {sql.weekday("if(verdict = 'dmy', day_first, trip_date)")} AS weekday, {_SUMS}
FROM {_TRIPS} JOIN ({DATE_ORDER_AUDIT_SQL}) USING (file_name)
GROUP BY ALL"""


def load_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Load trip records into a typed table, quarantining invalid lines."""
    return trips.run_load_trips(
        spark, _load_lines(spark, tables), new_scratch_path(spark, "trips")
    )


LOAD_TRIPS_SQL = f"""
SELECT line_id, base, trip_date, {_WEEKDAY}, active_vehicles, trips, received_at FROM {_TRIPS}"""


def secondary_sort_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Write trip records clustered by base and numbered in date order within each base."""
    return trips.run_secondary_sort_trips(
        spark, _load_lines(spark, tables), new_scratch_path(spark, "trips")
    )


SECONDARY_SORT_TRIPS_SQL = f"""
SELECT line_id, base, trip_date, trips,
       row_number() OVER (PARTITION BY base ORDER BY trip_date NULLS LAST, line_id) AS seq
FROM {_TRIPS}"""


def weekday_totals_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Merge three batches, split by arrival time, into stored weekday totals, replaying one."""
    path = new_scratch_path(spark, "weekday-totals")
    received_at = F.col("received_at")
    january, july = (
        F.lit(day).cast("timestamp_ntz") for day in ("2024-01-01", "2024-07-01")
    )
    batch_filters = {
        "first": received_at < january,
        "second": (received_at >= january) & (received_at < july),
        "third": (received_at >= july) | received_at.isNull(),
    }
    for batch_id in ("first", "second", "second", "third"):
        batch_df = _load_trips(spark, tables).filter(batch_filters[batch_id])
        totals = trips.merge_weekday_totals(batch_df, batch_id, path)
    return totals


WEEKDAY_TOTALS_MERGE_SQL = f"""
SELECT base, {_WEEKDAY}, {_SUMS}, count(*) AS n_reports FROM {_TRIPS} GROUP BY ALL"""


def busiest_weekday_per_base(spark: SparkSession, tables: str) -> DataFrame:
    """Return each base's busiest weekday and that day's share of the base's trips."""
    return trip_reports.find_busiest_weekdays(_load_trips(spark, tables))


BUSIEST_WEEKDAY_PER_BASE_SQL = f"""
SELECT base, weekday, trips, trips / nullif(sum(trips) OVER (PARTITION BY base), 0) AS trip_share
FROM (SELECT base, dayofweek(trip_date) AS day_no, {_WEEKDAY}, {_SUMS} FROM {_DATED} GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY base ORDER BY trips DESC, day_no) = 1"""


def top_bases_by_vehicle_use(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten bases by trips per active vehicle for each weekday."""
    return trip_reports.top_bases_by_utilization(_load_trips(spark, tables), k=10)


TOP_BASES_BY_VEHICLE_USE_SQL = f"""
SELECT weekday, row_number() OVER best::INTEGER AS place, base, trips, active_vehicles,
       trips / active_vehicles AS trips_per_vehicle
FROM (SELECT base, {_WEEKDAY}, {_SUMS} FROM {_DATED} GROUP BY ALL)
WHERE active_vehicles > 0
WINDOW best AS (PARTITION BY weekday ORDER BY trips / active_vehicles DESC, base)
QUALIFY place <= 10"""


def trip_running_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Return daily trips per base with a running total and a 7-day rolling sum."""
    return trip_reports.compute_running_totals(_load_trips(spark, tables))


TRIP_RUNNING_TOTALS_SQL = f"""
SELECT base, trip_date, trips, sum(trips) OVER days::BIGINT AS running_trips,
       sum(trips) OVER (days RANGE INTERVAL 6 DAYS PRECEDING)::BIGINT AS trips_7d
FROM (SELECT base, trip_date, {_SUMS} FROM {_DATED} GROUP BY ALL)
WINDOW days AS (PARTITION BY base ORDER BY trip_date)"""


def stream_weekday_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Replay all trip lines as a stream and return the final weekday totals."""
    output_path = new_scratch_path(spark, "weekday-totals")
    return trips.keep_weekday_totals(
        _stream_trips(spark, tables), output_path
    ).catch_up()


STREAM_WEEKDAY_TOTALS_SQL = WEEKDAY_TOTALS_SQL


def stream_weekly_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Return streaming totals per base and calendar week, including late-arrival counts."""
    output_path = new_scratch_path(spark, "weekly-trips")
    return trips.keep_weekly_trips(_stream_trips(spark, tables), output_path).catch_up()


STREAM_WEEKLY_TRIPS_SQL = f"""
SELECT base, week_start, count(*) AS n_reports, sum(trips)::BIGINT AS trips,
       count(*) FILTER (late) AS n_late, coalesce(sum(trips) FILTER (late), 0)::BIGINT AS late_trips
FROM (SELECT *, trip_date - dayofweek(trip_date)::INTEGER AS week_start,
                received_at >= week_start + 9 AS late
      FROM {_DATED})
GROUP BY ALL"""


def base_profile_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Group bases into four clusters by their distribution of trips across weekdays."""
    return trip_reports.cluster_weekly_profiles(_load_trips(spark, tables), k=4)


def trip_demand_model(spark: SparkSession, tables: str) -> DataFrame:
    """Train on records before October 2024 and predict trips for records from then on."""
    return trip_demand.backtest_demand(
        _load_trips(spark, tables), cutoff=date(2024, 10, 1)
    )
