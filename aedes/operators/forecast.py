"""Two-hour area forecasts: flattening, constraint checks, ordered upsert, rain flags.

Applying polls one at a time "in fetched_at order, last row per area wins" is
the same as keeping, per area, the row with the greatest (fetched_at, poll_id,
forecast_pos) among accepted polls.  That is a single partial-aggregating
``max_by`` instead of a sequential loop, so it parallelises over any number of
polls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aedes.functions.rules import RuleBook
from aedes.functions.timeparse import parse_iso_local

FORECAST_COLUMNS = ["area_name", "postal_prefix", "forecast_text", "will_rain", "updated_at"]
MAX_TEXT = 100
MAX_PREFIX = 10


def _breaks_table(area: Column, text: Column, prefix: Column) -> Column:
    """True when a forecast row breaks a weather_forecast constraint."""
    return (
        area.isNull()
        | (area == F.lit(""))
        | (F.char_length(area) > MAX_TEXT)
        | text.isNull()
        | (F.char_length(text) > MAX_TEXT)
        | F.coalesce(F.char_length(prefix) > MAX_PREFIX, F.lit(False))
    )


def forecast_rows(polls: DataFrame, rules: RuleBook) -> DataFrame:
    """Flattened forecast rows plus the poll's ``fetched_at`` (to order batches) and ``poll_rejected``.

    A poll is rejected whole if any of its rows breaks a constraint.  Its rows
    are still side by side after it is exploded, so this needs no shuffle.
    """
    ok = polls.dropDuplicates(["poll_id"]).where((F.col("code") == 0) & F.col("data").isNotNull())
    item = F.get(F.col("data.items"), 0)
    df = ok.select("poll_id", "fetched_at", item.alias("item")).where(F.col("item").isNotNull())
    # Times are parsed once for a poll and not for each of its rows.
    df = df.withColumn("updated_at", parse_iso_local(F.col("item.update_timestamp"), F.col("fetched_at")))
    df = df.select("poll_id", "fetched_at", "updated_at", F.posexplode("item.forecasts").alias("forecast_pos", "f"))
    df = df.withColumn("postal_prefix", rules.area_district(F.col("f.area")))
    broken = _breaks_table(F.col("f.area"), F.col("f.forecast"), F.col("postal_prefix"))
    df = df.withColumn("poll_rejected", F.max(broken).over(Window.partitionBy("poll_id")))
    return df.select(
        "poll_id",
        "forecast_pos",
        F.col("f.area").alias("area_name"),
        "postal_prefix",
        F.col("f.forecast").alias("forecast_text"),
        rules.rain_phrase_match(F.col("f.forecast")).alias("will_rain"),
        "updated_at",
        "fetched_at",
        "poll_rejected",
    )


def flatten_forecast(polls: DataFrame, rules: RuleBook) -> DataFrame:
    """One row per area of the first item of every successful poll."""
    return forecast_rows(polls, rules).drop("fetched_at", "poll_rejected")


def forecast_violations(rows: DataFrame) -> DataFrame:
    """Rows with the list of forecast-table constraints they break (empty list when clean)."""
    area, text, prefix = F.col("area_name"), F.col("forecast_text"), F.col("postal_prefix")
    v = F.array_compact(
        F.array(
            F.when(area.isNull() | (area == F.lit("")), F.lit("area_name_null")),
            F.when(F.char_length(area) > MAX_TEXT, F.lit("area_name_too_long")),
            F.when(text.isNull(), F.lit("forecast_text_null")),
            F.when(F.char_length(text) > MAX_TEXT, F.lit("forecast_text_too_long")),
            F.when(F.char_length(prefix) > MAX_PREFIX, F.lit("postal_prefix_too_long")),
        )
    )
    return rows.withColumn("violations", v)


def quarantine_forecast_rows(rows: DataFrame) -> DataFrame:
    return forecast_violations(rows).where(F.size("violations") > 0).select("poll_id", "forecast_pos", "area_name", "violations")


def accepted_forecast_rows(rows: DataFrame) -> DataFrame:
    """Rows of polls with no violating row (a poll is rejected whole)."""
    if "poll_rejected" in rows.columns:
        return rows.where(~F.col("poll_rejected"))
    rejected = forecast_violations(rows).where(F.size("violations") > 0).select("poll_id").distinct()
    return rows.join(rejected, "poll_id", "left_anti")


def apply_forecast_batches(rows: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Forecast table after applying accepted rows in (fetched_at, poll_id, forecast_pos) order.

    ``existing`` rows (the stored table before this refresh) rank below every
    incoming row, so an area absent from the new polls keeps its old row.
    """
    order = F.struct(F.lit(1).alias("_batch"), "fetched_at", "poll_id", "forecast_pos")
    payload = F.struct(*FORECAST_COLUMNS)
    incoming = accepted_forecast_rows(rows).select("area_name", payload.alias("p"), order.alias("o"))
    if existing is not None:
        old_order = F.struct(
            F.lit(0).alias("_batch"),
            F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
            F.lit(None).cast("bigint").alias("poll_id"),
            F.lit(None).cast("int").alias("forecast_pos"),
        )
        incoming = incoming.unionByName(existing.select("area_name", payload.alias("p"), old_order.alias("o")))
    return incoming.groupBy("area_name").agg(F.max_by("p", "o").alias("p")).select("p.*")


def region_list(spark: SparkSession, rules: RuleBook) -> DataFrame:
    """The routing regions: distinct values of the postal-sector rules (bounded by the rule table)."""
    regions = rules.values("postal_sector")
    return spark.createDataFrame([(r,) for r in regions], "region string")


def region_rain_flags(forecast_table: DataFrame, rules: RuleBook) -> DataFrame:
    """Per region: the smallest area name containing it (ignoring case) and that area's rain flag.

    Each forecast row finds the regions it names with an array ``filter`` over
    the (bounded) region list, so there is no join between regions and areas.
    """
    spark = forecast_table.sparkSession
    regions = rules.values("postal_sector")
    arr = F.array(*[F.lit(r) for r in regions]) if regions else F.array().cast("array<string>")
    low = F.lower(F.col("area_name"))
    hits = forecast_table.select(
        F.explode(F.filter(arr, lambda r: F.contains(low, F.lower(r)))).alias("region"), "area_name", "will_rain"
    )
    best = hits.groupBy("region").agg(F.min_by(F.struct("area_name", "will_rain"), F.col("area_name")).alias("m"))
    return (
        region_list(spark, rules)
        .join(best, "region", "left")
        .select(
            "region",
            F.col("m.area_name").alias("matched_area"),
            F.coalesce(F.col("m.will_rain"), F.lit(False)).alias("will_rain"),
        )
    )


def forecast_summary(forecast_table: DataFrame) -> DataFrame:
    """Zones monitored, zones expecting rain, and an overall status (one row)."""
    agg = forecast_table.agg(
        F.count(F.lit(1)).alias("zones"), F.count_if(F.col("will_rain")).alias("rain_zones")
    )
    status: Column = (
        F.when(F.col("rain_zones") > 0, F.lit("warning")).when(F.col("zones") > 0, F.lit("clear")).otherwise(F.lit("unavailable"))
    )
    return agg.select("zones", "rain_zones", status.alias("status"))
