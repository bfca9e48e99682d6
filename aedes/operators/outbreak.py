"""Rainfall and dengue: how past weeks of rain relate to later surges in cluster cases.

Rainfall areas carry postal districts from the area keyword rules.  A cluster's
postal sector names a region, and the same keyword rules give that region its
district.  Both sides are reduced to a row for each district and day before
they meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aedes.functions.rules import RuleBook

LAG_WEEKS = range(4, 9)
MIN_PAIRS = 3


def _week(col):
    return F.date_trunc("week", col).cast("date")


def case_surges(simple: DataFrame, typed: DataFrame, rules: RuleBook) -> DataFrame:
    """Per district that ever has clusters and snapshot date but the first: cases minus those of the snapshot before."""
    dates = typed.where(F.col("snapshot_date").isNotNull()).select("snapshot_file", "snapshot_date").distinct()
    district = rules.area_district(rules.sector_region(F.col("POSTAL_PREFIX"))).alias("postal_district")
    cases = (
        simple.where(F.col("POSTAL_PREFIX") != "").join(dates, "snapshot_file")
        .groupBy(district, "snapshot_date").agg(F.sum("CASE_SIZE").alias("cases"))
    )
    # One date a week: small enough to be a value.
    every_date = dates.select(F.collect_set("snapshot_date")).scalar()
    grid = cases.select("postal_district").distinct().select("postal_district", F.explode(every_date).alias("snapshot_date"))
    series = grid.join(cases, ["postal_district", "snapshot_date"], "left").withColumn("cases", F.coalesce("cases", F.lit(0)))
    before = F.lag("cases").over(Window.partitionBy("postal_district").orderBy("snapshot_date"))
    return series.select("postal_district", "snapshot_date", (F.col("cases") - before).alias("surge"))


def catalyst_days_by_district(history: DataFrame) -> DataFrame:
    """Per postal district and week: areas reporting, area-days recorded and breeding-catalyst days flagged."""
    return history.groupBy(F.col("postal_prefix").alias("postal_district"), _week(F.col("record_date")).alias("week")).agg(
        F.count_distinct("area_name").alias("areas"),
        F.count(F.lit(1)).alias("area_days"),
        F.count_if(F.col("is_catalyst_day")).alias("catalyst_days"),
    )


def cluster_case_growth(typed: DataFrame) -> DataFrame:
    """Per cluster (OBJECTID) and snapshot: cases, change since its previous snapshot, and weeks active.

    Clusters recur in consecutive weekly snapshots; the window is partitioned
    by cluster id, so its size is the number of snapshots a cluster appears in.
    """
    per = (
        typed.where(F.col("object_id").isNotNull())
        .groupBy("object_id", "snapshot_date")
        .agg(F.sum("case_size").cast("bigint").alias("cases"), F.max("locality").alias("locality"))
    )
    w = Window.partitionBy("object_id").orderBy("snapshot_date")
    return per.select(
        "object_id",
        "snapshot_date",
        "locality",
        "cases",
        (F.col("cases") - F.lag("cases").over(w)).alias("new_cases"),
        F.row_number().over(w).alias("snapshots_seen"),
    )


def rainfall_dengue_lag(history: DataFrame, simple: DataFrame, typed: DataFrame, rules: RuleBook) -> DataFrame:
    """Per district and lag in weeks: how a week's mean rain relates to the surge in cases that many weeks later.

    Snapshot dates whose week of rain has no record are no pairs.  The
    correlation is null below three pairs or where either side never varies.
    """
    surges = case_surges(simple, typed, rules).select("*", F.explode(F.array(*[F.lit(n) for n in LAG_WEEKS])).alias("lag_weeks"))
    end = F.date_sub("snapshot_date", F.col("lag_weeks") * 7)
    days = surges.select("*", F.explode(F.sequence(F.date_sub(end, 6), end)).alias("record_date"))
    rain = history.where(F.col("total_rainfall_mm").isNotNull()).groupBy(F.col("postal_prefix").alias("postal_district"), "record_date").agg(
        F.sum("total_rainfall_mm").alias("mm"), F.count(F.lit(1)).alias("n"))
    weeks = days.join(rain, ["postal_district", "record_date"], "left").groupBy("postal_district", "lag_weeks", "snapshot_date").agg(
        F.first("surge").alias("surge"), (F.sum("mm").cast("double") / F.sum("n")).alias("rain"))
    pair = F.col("surge").isNotNull() & F.col("rain").isNotNull()
    rain, surge = F.when(pair, F.col("rain")), F.when(pair, F.col("surge").cast("double"))
    varies = (F.min(rain) < F.max(rain)) & (F.min(surge) < F.max(surge))
    return weeks.groupBy("postal_district", "lag_weeks").agg(
        F.count_if(pair).alias("pairs"), F.avg(rain).alias("avg_rain_mm"), F.avg(surge).alias("avg_surge"),
        F.when((F.count_if(pair) >= MIN_PAIRS) & varies, F.corr(rain, surge)).alias("correlation"))
