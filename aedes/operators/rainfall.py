"""Live rainfall: flattening polls, area districts, the upserted real-time table, hourly counts.

A poll is one batch; applying batches in (fetched_at, poll_id) order with
"last row per key wins" equals keeping, per (area_name, recorded_at), the
row with the greatest (fetched_at, poll_id, reading_pos, point_pos) among
accepted polls, which is one partial-aggregating ``max_by``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aedes.functions.rules import RuleBook
from aedes.functions.timeparse import parse_iso_local

HEAVY_RAIN_MM = 10.0
UNKNOWN_AREA = "Unknown Area"
REALTIME_COLUMNS = ["area_name", "postal_prefix", "reading_value", "is_heavy_rain", "recorded_at"]
MAX_AREA = 100
# Up to this length, searching a poll's list of stations costs less than a join.
LONGEST_SEARCH = 4096


def _reading_value(value: Column) -> Column:
    return F.coalesce(F.nanvl(value, F.lit(None).cast("double")), F.lit(0.0))


def _breaks_table(area: Column, value: Column) -> Column:
    """True when a reading breaks a weather_realtime constraint (name length, decimal(5,2) range)."""
    return area.isNull() | (F.char_length(area) > MAX_AREA) | F.round(value, 2).try_cast("decimal(5,2)").isNull()


def _timed_points(polls: DataFrame, *keep: Column) -> DataFrame:
    """One row per reading point, with its reading's time and the columns ``keep`` of its poll."""
    readings = polls.select("poll_id", "fetched_at", *keep, F.posexplode("data.readings").alias("reading_pos", "r"))
    # Times are parsed in a step of their own, once for a reading and not for each of its points.
    timed = readings.withColumn("recorded_at", parse_iso_local(F.col("r.timestamp"), F.col("fetched_at"))).withColumn("points", F.col("r.data")).drop("r")
    points = timed.select("*", F.posexplode("points").alias("point_pos", "p")).drop("points")
    return points.select("*", F.col("p.stationId").alias("station_id"), _reading_value(F.col("p.value")).alias("value")).drop("p")


def _points_by_search(polls: DataFrame) -> DataFrame:
    """Points with the area of their station, searched for in the poll's own list.

    The search compares hashes, which takes about a nanosecond each; ids are
    searched for only if two ids of a list share a hash.
    """
    # Reversed, as the last station of a list with an id names it.
    polls = polls.withColumn("listed", F.coalesce(F.reverse("data.stations"), F.array()))
    ids = F.col("listed.id")
    hashes = F.transform(ids, lambda i: F.when(i.isNotNull(), F.xxhash64(i)))
    points = _timed_points(polls, hashes.alias("hashes"), ids.alias("ids"), F.col("listed.name").alias("names"))
    at = F.coalesce(F.array_position("hashes", F.when(F.col("station_id").isNotNull(), F.xxhash64("station_id"))), F.lit(0))
    points = points.withColumn("at", at.cast("int"))
    same = F.get("ids", F.col("at") - 1) == F.col("station_id")
    points = points.withColumn("at", F.when((F.col("at") == 0) | same, F.col("at")).otherwise(F.array_position("ids", F.col("station_id")).cast("int")))
    area = F.when(F.col("at") == 0, F.lit(UNKNOWN_AREA)).otherwise(F.get("names", F.col("at") - 1))
    return points.withColumn("area_name", area).drop("hashes", "ids", "names", "at")


def _points_by_join(polls: DataFrame) -> DataFrame:
    """Points with the area of their station, joined to the poll's stations."""
    each = polls.select("poll_id", F.posexplode("data.stations").alias("n", "s"))
    stations = each.groupBy("poll_id", F.col("s.id").alias("station_id")).agg(F.max_by(F.struct("s.name"), "n").alias("station"))
    # Exploded lists are far larger than Spark expects, so they are never broadcast.
    points = _timed_points(polls).join(stations.hint("merge"), ["poll_id", "station_id"], "left")
    area = F.when(F.col("station").isNull(), F.lit(UNKNOWN_AREA)).otherwise(F.col("station.name"))
    return points.withColumn("area_name", area).drop("station")


def rainfall_rows(polls: DataFrame, rules: RuleBook, longest_search: int = LONGEST_SEARCH) -> DataFrame:
    """One row per reading point of every successful poll, plus ``fetched_at`` and ``poll_rejected``.

    Points find their station in the poll's own list, which needs no shuffle.
    Polls that list more than ``longest_search`` stations are joined to them
    instead, so the work grows with the points, not with points times stations.
    A poll is rejected if any of its points breaks a constraint.
    """
    ok = polls.where((F.col("code") == 0) & F.col("data").isNotNull())
    long = F.coalesce(F.size("data.stations"), F.lit(0)) > longest_search
    broken = F.max(_breaks_table(F.col("area_name"), F.col("value"))).over(Window.partitionBy("poll_id"))
    # Copies are dropped after the split, so that each poll is moved once.
    short_polls, long_polls = [ok.where(c).dropDuplicates(["poll_id"]) for c in (~long, long)]
    searched = _points_by_search(short_polls).withColumn("poll_rejected", broken)
    points = searched.unionByName(_points_by_join(long_polls).withColumn("poll_rejected", broken))
    return points.select(
        "poll_id",
        "reading_pos",
        "point_pos",
        "station_id",
        "area_name",
        rules.area_district(F.col("area_name")).alias("postal_prefix"),
        F.col("value").alias("reading_value"),
        (F.col("value") >= F.lit(HEAVY_RAIN_MM)).alias("is_heavy_rain"),
        "recorded_at",
        "fetched_at",
        "poll_rejected",
    )


def flatten_rainfall(polls: DataFrame, rules: RuleBook) -> DataFrame:
    return rainfall_rows(polls, rules).drop("fetched_at", "poll_rejected")


def area_districts(names: DataFrame, rules: RuleBook) -> DataFrame:
    """Postal district of every distinct area name (first keyword rule, else D01; empty is Unknown)."""
    spark = names.sparkSession
    unknown = spark.createDataFrame([(UNKNOWN_AREA,)], "area_name string")
    distinct = names.select("area_name").where(F.col("area_name").isNotNull()).unionByName(unknown).distinct()
    return distinct.select("area_name", rules.area_district(F.col("area_name")).alias("postal_prefix"))


def payload_area_names(rain_polls: DataFrame, rain_days: DataFrame, forecast_polls: DataFrame) -> DataFrame:
    """Every station name, station area and forecast area in the payload tables (any code)."""
    def station_names(df: DataFrame) -> DataFrame:
        st = df.select(F.explode("data.stations").alias("s"))
        return st.select(F.col("s.name").alias("area_name")).unionByName(st.select(F.col("s.area").alias("area_name")))

    fc = forecast_polls.select(F.explode("data.items").alias("i")).select(F.explode("i.forecasts").alias("f"))
    return (
        station_names(rain_polls)
        .unionByName(station_names(rain_days))
        .unionByName(fc.select(F.col("f.area").alias("area_name")))
    )


def realtime_violations(rows: DataFrame) -> DataFrame:
    """Rows with the weather_realtime constraints they break."""
    dec = F.round(F.col("reading_value"), 2).try_cast("decimal(5,2)")
    v = F.array_compact(
        F.array(
            F.when(F.col("area_name").isNull(), F.lit("area_name_null")),
            F.when(F.char_length("area_name") > MAX_AREA, F.lit("area_name_too_long")),
            F.when(dec.isNull(), F.lit("reading_out_of_range")),
        )
    )
    return rows.withColumn("violations", v)


def accepted_rainfall_rows(rows: DataFrame) -> DataFrame:
    """Rows of polls none of whose rows breaks a constraint (a poll is rejected whole)."""
    if "poll_rejected" in rows.columns:
        return rows.where(~F.col("poll_rejected"))
    rejected = realtime_violations(rows).where(F.size("violations") > 0).select("poll_id").distinct()
    return rows.join(rejected, "poll_id", "left_anti")


def apply_rainfall_batches(rows: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The real-time table after applying accepted polls in (fetched_at, poll_id) order."""
    accepted = accepted_rainfall_rows(rows)
    payload = F.struct("postal_prefix", F.round(F.col("reading_value"), 2).cast("decimal(5,2)").alias("reading_value"), "is_heavy_rain")
    order = F.struct(F.lit(1).alias("_b"), "fetched_at", "poll_id", "reading_pos", "point_pos")
    incoming = accepted.select("area_name", "recorded_at", payload.alias("p"), order.alias("o"))
    if existing is not None:
        old = F.struct(
            F.lit(0).alias("_b"),
            F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
            F.lit(None).cast("bigint").alias("poll_id"),
            F.lit(None).cast("int").alias("reading_pos"),
            F.lit(None).cast("int").alias("point_pos"),
        )
        incoming = incoming.unionByName(
            existing.select("area_name", "recorded_at", F.struct("postal_prefix", "reading_value", "is_heavy_rain").alias("p"), old.alias("o"))
        )
    # Few readings repeat, so combining them before the shuffle would only sort all rows once more.
    gathered = incoming.repartition("area_name", "recorded_at")
    # Rows are sorted by the first key, and numbers sort far faster than names that begin alike.
    return gathered.groupBy(F.xxhash64("area_name", "recorded_at").alias("k"), "area_name", "recorded_at").agg(F.max_by("p", "o").alias("p")).select("*", "p.*").select(*REALTIME_COLUMNS)


def rejected_rainfall_polls(rows: DataFrame) -> DataFrame:
    if "poll_rejected" in rows.columns:
        rows = rows.where("poll_rejected")
    return realtime_violations(rows).where(F.size("violations") > 0)


def heavy_rain_hours(realtime: DataFrame) -> DataFrame:
    """Per area and clock hour: readings, heavy-rain readings and the largest reading."""
    hour = F.date_trunc("hour", F.col("recorded_at")).cast("timestamp_ntz")
    return realtime.groupBy("area_name", "postal_prefix", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("is_heavy_rain")).alias("heavy_readings"),
        F.max("reading_value").alias("max_reading"),
    )


def heavy_rain_windows(realtime: DataFrame, minutes: int = 30) -> DataFrame:
    """Per area and tumbling event-time window: readings, heavy readings, largest reading."""
    w = F.window(F.col("recorded_at"), f"{minutes} minutes")
    return (
        realtime.groupBy("area_name", w.alias("w"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(F.col("is_heavy_rain")).alias("heavy_readings"),
            F.max("reading_value").alias("max_reading"),
        )
        .select(
            "area_name",
            F.col("w.start").cast("timestamp_ntz").alias("window_start"),
            F.col("w.end").cast("timestamp_ntz").alias("window_end"),
            "readings",
            "heavy_readings",
            "max_reading",
        )
    )
