"""Predict a report's trip count from its base, weekday and number of active vehicles.

Trips are modelled as active vehicles times a rate per base and weekday. Each rate is shrunk towards
the base's overall rate, more strongly when it is based on fewer vehicles. The shrinkage is
estimated by Bühlmann-Straub credibility, so weekday effects that are only noise are ignored.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from linemill.functions.dates import WEEKDAYS
from linemill.jobs.trips import filter_valid_dates
from linemill.operators.joins import join_per_key
from linemill.plans.lineage import checkpoint


@dataclass(frozen=True)
class DemandModel:
    """Trips-per-vehicle rates as ``(base, day, rate)``, with weekday defaults for unseen bases."""

    rates: DataFrame
    default_rates: list[float]

    def predict(self, reports: DataFrame) -> DataFrame:
        """Add ``predicted_trips`` to rows with ``base``, ``trip_date`` and ``active_vehicles``."""
        rate = F.coalesce("rate", F.try_element_at(F.lit(self.default_rates), "day"))
        predicted = F.greatest(F.col("active_vehicles") * rate, F.lit(0.0))
        with_day = reports.withColumn("day", F.dayofweek("trip_date"))
        with_rates = join_per_key(with_day, self.rates, ["base", "day"])
        return with_rates.select(*reports.columns, predicted.alias("predicted_trips"))


def fit_demand_model(reports: DataFrame) -> DemandModel:
    """Fit the rates in a single pass over reports that have a ``trip_date``."""
    weekday_stats = checkpoint(_aggregate_weekday_stats(reports))
    # The rollup has one row per weekday, plus a grand total row with a null day.
    pooled = {row.day: row for row in _compute_pooled_stats(weekday_stats).collect()}
    global_rate = pooled[None].rate if pooled else 0.0
    credibility = F.col("vehicles") / (
        F.col("vehicles") + _estimate_prior_weight(pooled.get(None))
    )
    rate = credibility * F.col("rate") + (1 - credibility) * F.col("base_rate")
    weekdays = list(range(1, len(WEEKDAYS) + 1))
    rates = (
        weekday_stats.groupBy("base", "base_rate")
        .agg(F.map_from_entries(F.collect_list(F.struct("day", rate))).alias("seen"))
        .withColumn("day", F.explode(F.lit(weekdays)))
        .withColumn("rate", F.coalesce(F.try_element_at("seen", "day"), "base_rate"))
        .select("base", "day", "rate")
    )
    return DemandModel(
        rates, [pooled[day].rate if day in pooled else global_rate for day in weekdays]
    )


def backtest_demand(trips: DataFrame, cutoff: date) -> DataFrame:
    """Train on reports dated before ``cutoff`` and predict those dated on or after it."""
    reports = filter_valid_dates(trips).select(
        "line_id", "base", "trip_date", "active_vehicles", "trips"
    )
    is_train = F.col("trip_date") < F.lit(cutoff)
    model = fit_demand_model(reports.filter(is_train))
    return model.predict(reports.filter(~is_train)).drop("active_vehicles")


def _aggregate_weekday_stats(reports: DataFrame) -> DataFrame:
    """Aggregate reports with active vehicles by base and weekday, and add base-level stats."""
    trips = F.col("trips").cast("double")
    vehicles = F.col("active_vehicles").cast("double")
    base_window = Window.partitionBy("base")
    return (
        reports.filter(vehicles > 0)
        .groupBy("base", F.dayofweek("trip_date").alias("day"))
        .agg(
            F.count("*").alias("n"),
            F.sum(trips).alias("trips"),
            F.sum(vehicles).alias("vehicles"),
            F.sum(trips * trips / vehicles).alias("squares"),
        )
        .withColumns(
            {
                "rate": F.col("trips") / F.col("vehicles"),
                "base_rate": F.sum("trips").over(base_window)
                / F.sum("vehicles").over(base_window),
                "base_vehicles": F.sum("vehicles").over(base_window),
                "base_days": F.count("*").over(base_window),
            }
        )
    )


def _compute_pooled_stats(weekday_stats: DataFrame) -> DataFrame:
    """Compute the rate pooled across bases and the within- and between-weekday ANOVA terms."""
    vehicles = F.col("vehicles")
    return weekday_stats.rollup("day").agg(
        (F.sum("trips") / F.sum(vehicles)).alias("rate"),
        F.sum(F.col("squares") - F.col("trips") * F.col("rate")).alias("within"),
        F.sum(F.col("n") - 1).alias("within_freedom"),
        F.sum(vehicles * (F.col("rate") - F.col("base_rate")) ** 2).alias("between"),
        F.sum(1 - 1 / F.col("base_days")).alias("between_freedom"),
        F.sum(vehicles * (1 - vehicles / F.col("base_vehicles"))).alias("exposure"),
    )


def _estimate_prior_weight(stats: Row | None) -> float:
    """Estimate the credibility constant: within-weekday over between-weekday variance.

    This is the vehicle count at which a weekday's observed rate gets a weight of 0.5.
    """
    if stats is None or not stats.within_freedom or stats.exposure <= 0:
        return math.inf
    within_var = max(stats.within, 0.0) / stats.within_freedom
    between_var = (stats.between - within_var * stats.between_freedom) / stats.exposure
    return within_var / between_var if between_var > 0 else math.inf
