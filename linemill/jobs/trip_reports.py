"""Reports over typed trip records: rankings, running totals, date checks and weekly profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemill.functions.dates import (
    WEEKDAYS,
    is_calendar_date,
    parse_date,
    weekday_label,
    weekday_number,
)
from linemill.jobs.trips import BASE_AND_WEEKDAY, filter_valid_dates
from linemill.operators.aggregates import group_sums
from linemill.operators.joins import join_per_key
from linemill.operators.kmeans import kmeans_assign
from linemill.operators.ordering import top_k_per_group
from linemill.operators.seeding import fit_centres
from linemill.plans.lineage import checkpoint


def find_busiest_weekdays(trips: DataFrame) -> DataFrame:
    """Return each base's busiest weekday and its ``trip_share``. Ties go to the earliest day."""
    rank_key = F.struct("trips", (-weekday_number(F.col("weekday"))).alias("earliness"))
    return (
        _valid_weekday_totals(trips)
        .groupBy("base")
        .agg(
            F.max_by("weekday", rank_key).alias("weekday"),
            F.max("trips").alias("trips"),
            F.try_divide(F.max("trips"), F.sum("trips")).alias("trip_share"),
        )
    )


def top_bases_by_utilization(trips: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` bases with the most trips per active vehicle for each weekday."""
    active = _valid_weekday_totals(trips).filter(F.col("active_vehicles") > 0)
    utilization = active.withColumn(
        "trips_per_vehicle", F.col("trips") / F.col("active_vehicles")
    )
    return top_k_per_group(
        utilization, ["weekday"], [F.desc("trips_per_vehicle"), "base"], k
    )


def compute_running_totals(trips: DataFrame) -> DataFrame:
    """Compute daily, cumulative and rolling 7-day trip totals per base and reported date.

    The windows run over daily aggregates, so even the busiest base's partition has at most one
    row per date.
    """
    daily = group_sums(
        filter_valid_dates(trips).select("base", "trip_date", "trips"),
        ["base", "trip_date"],
    )
    window = Window.partitionBy("base").orderBy("day_no")
    return daily.withColumn("day_no", F.unix_date("trip_date")).select(
        *daily.columns,
        F.sum("trips").over(window).alias("running_trips"),
        F.sum("trips").over(window.rangeBetween(-6, 0)).alias("trips_7d"),
    )


def infer_date_orders(trips: DataFrame) -> DataFrame:
    """Count month-first and day-first dates per file, and put the inferred order in ``verdict``.

    A date counts towards an order only if it is a valid calendar date in that order alone.
    """
    date_str = F.col("date")
    weekday_mdy, weekday_dmy = (
        F.dayofweek(parse_date(date_str, order)) for order in ("mdy", "dmy")
    )
    date_flags = trips.select(
        "file_name",
        is_calendar_date(date_str, "mdy").alias("mdy"),
        is_calendar_date(date_str, "dmy").alias("dmy"),
        (weekday_mdy != weekday_dmy).alias("moves"),
    )
    month_first = F.col("n_month_first")
    day_first = F.col("n_day_first")
    inferred_order = F.when(month_first > day_first, "mdy").when(
        month_first < day_first, "dmy"
    )
    return (
        date_flags.groupBy("file_name")
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(F.col("mdy") & ~F.col("dmy")).alias("n_month_first"),
            F.count_if(F.col("dmy") & ~F.col("mdy")).alias("n_day_first"),
            F.count_if(F.isnull("mdy")).alias("n_unreadable"),
            F.count_if("moves").alias("n_weekday_differs"),
        )
        .withColumn("verdict", inferred_order.otherwise("unknown"))
    )


def weekday_totals_by_inferred_order(trips: DataFrame) -> DataFrame:
    """Compute ``weekday_totals`` for files with differing date orders.

    A file is parsed day-first if ``infer_date_orders`` detects that order, otherwise month-first.
    """
    date_orders = infer_date_orders(trips).select("file_name", "verdict")
    date_str = F.col("date")
    date = F.when(F.col("verdict") == "dmy", parse_date(date_str, "dmy")).otherwise(
        parse_date(date_str)
    )
    metrics = join_per_key(trips, date_orders, "file_name").select(
        "base", weekday_label(date).alias("weekday"), "trips", "active_vehicles"
    )
    return group_sums(metrics, BASE_AND_WEEKDAY)


def build_weekly_profiles(trips: DataFrame, min_reports: int) -> DataFrame:
    """Compute each base's share of trips per weekday, from Sunday to Saturday.

    Only bases with a positive trip total and at least ``min_reports`` dated reports are included.
    """
    reports = filter_valid_dates(trips).select(
        "base", F.dayofweek("trip_date").alias("day"), "trips"
    )
    total = F.sum("trips")
    shares = (
        F.try_divide(
            F.sum(F.when(F.col("day") == day, F.col("trips")).otherwise(0)), total
        )
        for day in range(1, len(WEEKDAYS) + 1)
    )
    is_usable = (F.count("*") >= min_reports) & (total > 0)
    profiles = reports.groupBy("base").agg(
        F.array(*shares).alias("profile"), is_usable.alias("usable")
    )
    return profiles.filter("usable").drop("usable")


def cluster_weekly_profiles(
    trips: DataFrame, k: int, min_reports: int = 28
) -> DataFrame:
    """Group bases into ``k`` clusters by running k-means on ``build_weekly_profiles``."""
    profiles = checkpoint(build_weekly_profiles(trips, min_reports))
    centres, _ = fit_centres(
        profiles, F.col("profile"), k, grid={WEEKDAYS.index("SAT"): k}
    )
    return kmeans_assign(profiles, centres, F.col("profile")).drop("distance")


def _valid_weekday_totals(trips: DataFrame) -> DataFrame:
    weekday = weekday_label(F.col("trip_date")).alias("weekday")
    metrics = filter_valid_dates(trips).select(
        "base", weekday, "trips", "active_vehicles"
    )
    return group_sums(metrics, BASE_AND_WEEKDAY)
