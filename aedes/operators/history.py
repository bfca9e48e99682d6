"""Daily rainfall history: page selection, station-day totals, station naming, catalyst days.

Station-day sums are computed inside each payload row with array functions, so
the 288 five-minute points of a page never leave their row; only one narrow
row per (payload, station) is shuffled.  Naming a station "as of" a date and
the wet/dry pattern are windows partitioned by station or area, whose size is
bounded by the number of dates, not by the number of readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aedes.functions.rules import RuleBook

HISTORY_COLUMNS = ["area_name", "postal_prefix", "record_date", "total_rainfall_mm", "is_catalyst_day"]
WET_MIN_MM = 2.0
WET_MAX_MM = 10.0
_SUM_TYPE = "decimal(28,10)"


def successful_pages(rain_days: DataFrame) -> DataFrame:
    return rain_days.where((F.col("code") == 0) & F.col("data").isNotNull())


def read_rainfall_range(rain_days: DataFrame, as_of: dt.date = dt.date(2026, 8, 31), days_back: int = 60) -> DataFrame:
    """Successful pages requested in [as_of - days_back, as_of], one row per payload."""
    start = as_of - dt.timedelta(days=days_back)
    ok = successful_pages(rain_days).where(F.col("requested_date").between(F.lit(start), F.lit(as_of)))
    # Sizes are taken before de-duplication so only narrow rows are shuffled.
    return ok.select(
        "payload_id",
        "requested_date",
        "page",
        "fetched_at",
        F.size("data.stations").alias("n_stations"),
        F.size("data.readings").alias("n_readings"),
    ).dropDuplicates(["payload_id"])


def station_sums(pages: DataFrame) -> DataFrame:
    """Per payload and station id: the sum of its non-null points.  Copies of a payload count once.

    Every stored copy of a page is summed by itself, mostly before the shuffle, so no whole page is moved.
    """
    # Numbered in a step of its own: beside the explode, every reading would get a number.
    copies = pages.select("payload_id", "requested_date", F.monotonically_increasing_id().alias("copy"), F.col("data.readings").alias("readings"))
    readings = copies.select("payload_id", "requested_date", "copy", F.explode("readings").alias("r"))
    points = readings.select("payload_id", "requested_date", "copy", F.explode("r.data").alias("p"))
    points = points.where(F.col("p.stationId").isNotNull() & F.col("p.value").isNotNull() & ~F.isnan("p.value"))
    sums = points.groupBy("payload_id", "requested_date", F.col("p.stationId").alias("station_id"), "copy").agg(
        F.sum(F.col("p.value").cast(_SUM_TYPE)).cast(_SUM_TYPE).alias("total"))
    return sums.drop("copy").dropDuplicates(["payload_id", "station_id"])


def counted_pages(rain_days: DataFrame) -> DataFrame:
    """Payload ids that count: the latest fetch (then greatest id) per (requested_date, page)."""
    meta = successful_pages(rain_days).select("payload_id", "requested_date", "page", "fetched_at")
    return meta.groupBy("requested_date", "page").agg(
        F.max_by("payload_id", F.struct("fetched_at", "payload_id")).alias("payload_id")
    )


def daily_rainfall(rain_days: DataFrame) -> DataFrame:
    """Per station id and requested date: rounded sum of non-null points, named as of that date."""
    ok = successful_pages(rain_days)
    winners = counted_pages(rain_days).select("payload_id")
    sums = station_sums(ok).join(winners, "payload_id", "left_semi")
    totals = sums.groupBy("station_id", F.col("requested_date").alias("record_date")).agg(F.sum("total").alias("total"))

    st = ok.join(winners, "payload_id", "left_semi").select(
        "payload_id", "requested_date", "page", F.posexplode("data.stations").alias("pos", "s")
    )
    sid = F.coalesce(F.nullif(F.col("s.id"), F.lit("")), F.nullif(F.col("s.device_id"), F.lit("")))
    name = F.coalesce(F.nullif(F.col("s.name"), F.lit("")), F.nullif(F.col("s.area"), F.lit("")))
    meta = (
        st.select(sid.alias("station_id"), F.col("requested_date").alias("record_date"), name.alias("name"),
                  F.struct("page", "payload_id", "pos").alias("o"))
        .where(F.col("station_id").isNotNull() & F.col("name").isNotNull())
        .groupBy("station_id", "record_date")
        .agg(F.max_by("name", "o").alias("name"))
    )
    events = totals.select("station_id", "record_date", F.lit(None).cast("string").alias("name"), F.lit(1).alias("kind"), "total").unionByName(
        meta.select("station_id", "record_date", "name", F.lit(0).alias("kind"), F.lit(None).cast(_SUM_TYPE).alias("total"))
    )
    w = Window.partitionBy("station_id").orderBy("record_date", "kind").rowsBetween(Window.unboundedPreceding, 0)
    named = events.withColumn("known", F.last("name", ignorenulls=True).over(w)).where(F.col("kind") == 1)
    return named.select(
        "station_id",
        "record_date",
        F.coalesce(F.col("known"), F.concat(F.lit("Station-"), F.col("station_id"))).alias("station_name"),
        F.round(F.col("total"), 2).cast("decimal(7,2)").alias("total_rainfall_mm"),
    )


def flag_catalyst_days(daily: DataFrame, rules: RuleBook) -> DataFrame:
    """Flag the third dry day after three wet days (2-10 mm) in each area's ordered series."""
    per_area = (
        daily.groupBy(F.col("station_name").alias("area_name"), "record_date")
        .agg(F.max_by("total_rainfall_mm", "station_id").alias("total"))
        .select("area_name", "record_date", F.col("total").try_cast("decimal(5,2)").alias("total_rainfall_mm"))
    )
    mm = F.col("total_rainfall_mm")
    wet = F.when(mm.between(F.lit(WET_MIN_MM), F.lit(WET_MAX_MM)), 1).otherwise(0)
    dry = F.when(mm == F.lit(0), 1).otherwise(0)
    w = Window.partitionBy("area_name").orderBy("record_date")
    flagged = per_area.select(
        "*",
        F.sum(dry).over(w.rowsBetween(-2, 0)).alias("_dry"),
        F.sum(wet).over(w.rowsBetween(-5, -3)).alias("_wet"),
        F.count(F.lit(1)).over(w.rowsBetween(-5, 0)).alias("_n"),
    )
    return flagged.select(
        "area_name",
        rules.area_district(F.col("area_name")).alias("postal_prefix"),
        "record_date",
        "total_rainfall_mm",
        ((F.col("_n") == 6) & (F.col("_dry") == 3) & (F.col("_wet") == 3)).alias("is_catalyst_day"),
    )


def sequence_by_date(df: DataFrame, date_col: str, name_col: str, out: str = "seq") -> DataFrame:
    """Number rows 1.. in (date, name) order without funnelling every row through one task.

    Per-date row counts (one row per date) are prefix-summed, then each row adds
    its rank within its own date, computed in a date-partitioned window.
    """
    per_day = df.groupBy(date_col).agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_day.select(
        date_col, (F.sum("_n").over(Window.orderBy(date_col).rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    )
    ranked = df.withColumn("_r", F.row_number().over(Window.partitionBy(date_col).orderBy(name_col)))
    return ranked.join(offsets, date_col).withColumn(out, (F.coalesce("_off", F.lit(0)) + F.col("_r")).cast("bigint")).drop(
        "_r", "_off"
    )


def rainfall_series(history: DataFrame) -> DataFrame:
    """Every area-day total numbered in (record_date, area_name) order."""
    base = history.select("record_date", "area_name", "total_rainfall_mm")
    return sequence_by_date(base, "record_date", "area_name").select("seq", "record_date", "area_name", "total_rainfall_mm")


def recent_rainfall(history: DataFrame, rows: int = 60) -> DataFrame:
    """The last ``rows`` rows of the series (across all areas), renumbered from 1."""
    last = history.orderBy(F.col("record_date").desc(), F.col("area_name").desc()).limit(rows)
    w = Window.orderBy("record_date", "area_name")
    return last.select(F.row_number().over(w).cast("bigint").alias("seq"), "record_date", "area_name", "total_rainfall_mm")
