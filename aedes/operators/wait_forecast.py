"""Forecast each hospital's waits an hour ahead from its own log.

A forecast starts from the hospital's mean so far and moves towards its last
hours and towards what it usually has at that time of day.  How far it moves is
fitted once, on the weeks before the forecasts begin.  Every figure comes from
earlier hours only, so later waits cannot change a forecast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FORECAST_DAYS = 14
RECENT_HOURS = 3


def with_history(trend: DataFrame) -> DataFrame:
    """Hourly waits with ``level`` (the mean of all earlier hours) and how far recent hours and this time of day lie from it."""
    wait = F.avg("avg_wait_minutes")
    before = Window.partitionBy("hospital_name").orderBy("hour_start")
    this_hour = Window.partitionBy("hospital_name", F.hour("hour_start")).orderBy("hour_start")
    so_far = Window.unboundedPreceding, -1
    known = trend.select(
        "hospital_name", "hour_start", F.col("avg_wait_minutes").alias("actual_minutes"), wait.over(before.rowsBetween(*so_far)).alias("level"),
        wait.over(before.rowsBetween(-RECENT_HOURS, -1)).alias("recent"), wait.over(this_hour.rowsBetween(*so_far)).alias("usual"))
    return known.select("hospital_name", "hour_start", "actual_minutes", "level", (F.col("recent") - F.col("level")).alias("recent"),
                        F.coalesce(F.col("usual") - F.col("level"), F.lit(0.0)).alias("usual"))


def fitted_shares(learning: DataFrame) -> tuple[float, float]:
    """The shares of ``recent`` and ``usual`` that bring the level nearest to the actual waits, by least squares."""
    y, r, u = F.col("actual_minutes") - F.col("level"), F.col("recent"), F.col("usual")
    sums = learning.where(F.col("level").isNotNull()).agg(*[F.coalesce(F.sum(x), F.lit(0.0)) for x in (r * r, r * u, u * u, r * y, u * y)])
    rr, ru, uu, ry, uy = sums.first()
    det = rr * uu - ru * ru
    if det <= 1e-9 * max(rr * uu, 1e-9):
        return 0.0, 0.0
    # Rounded, so that the order in which Spark adds the rows does not show.
    return round((ry * uu - uy * ru) / det, 6), round((uy * rr - ry * ru) / det, 6)


def forecast_hospital_waits(trend: DataFrame) -> DataFrame:
    """Forecasts for the last ``FORECAST_DAYS`` days of ``trend``, of hospitals that have earlier waits.

    Returns ``baseline_minutes`` too: the hospital's mean before those days.
    """
    start = trend.select(F.timestamp_add("DAY", F.lit(-FORECAST_DAYS), F.max("hour_start"))).first()[0]
    if start is None:
        start = F.lit(None).cast("timestamp_ntz")
    history = with_history(trend)
    recent, usual = fitted_shares(history.where(F.col("hour_start") < start))
    means = trend.where(F.col("hour_start") < start).groupBy("hospital_name").agg(F.avg("avg_wait_minutes").alias("baseline_minutes"))
    predicted = F.greatest(F.lit(0.0), F.col("level") + F.lit(recent) * F.col("recent") + F.lit(usual) * F.col("usual"))
    return history.where(F.col("hour_start") >= start).join(means, "hospital_name").select(
        "hospital_name", "hour_start", "actual_minutes", predicted.alias("predicted_minutes"), "baseline_minutes")


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """One row: the mean absolute error of the forecasts and that of the hospitals' earlier means."""
    error = lambda c: F.avg(F.abs(F.col("actual_minutes") - F.col(c)))
    return forecasts.agg(error("predicted_minutes").alias("forecast_error"), error("baseline_minutes").alias("baseline_error"))
