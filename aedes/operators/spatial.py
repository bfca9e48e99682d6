"""Reverse geocoding: addresses near polygon probes, building choice, the two-pass geocoder.

The radius join is a grid equi-join: every probe is expanded to the cells its
box touches (more longitude cells away from the equator), joined on the cell
key, filtered by haversine distance and cut to the nearest ``limit`` with a
``row_number`` window (Spark applies that group limit before the shuffle).
The first grid has cells one radius tall and each further one halves them.  A
probe uses the finest grid on which its own cell holds enough addresses, so it
meets about as many addresses in a dense town as in a sparse one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aedes.functions.geo import degrees_for_metres, haversine_m
from aedes.functions.text import strip_ws
from aedes.operators.clusters import FEATURE_KEY, prop

PROBE_KEY = FEATURE_KEY + ["probe_pos"]
# Reach and longitude spans are widened slightly so that the box always covers the circle.
_MARGIN = 1.01
# The cells of this grid are 1/64 of the radius tall.
FINEST_GRID = 6


def _cell_range(lo: Column, hi: Column, size: Column) -> Column:
    return F.sequence(F.floor(lo / size), F.floor(hi / size))


def _in_grids(places: DataFrame, lat: str, lon: str, cell: float) -> DataFrame:
    """``places`` once for each grid, with its ``level``, the ``size`` of its cells and the cell that holds the place."""
    levels = places.select("*", F.explode(F.sequence(F.lit(0), F.lit(FINEST_GRID))).alias("level"))
    sized = levels.withColumn("size", F.lit(cell) / F.pow(F.lit(2.0), F.col("level")))
    return sized.select("*", F.floor(F.col(lat) / F.col("size")).alias("cy"), F.floor(F.col(lon) / F.col("size")).alias("cx"))


def _with_reach(probes: DataFrame, placed: DataFrame, cell: float, limit: int) -> DataFrame:
    """Probes with a ``level`` and the degrees of latitude within which their nearest addresses lie, at most ``cell``.

    If a probe's own cell holds ``limit`` addresses, none of the nearest is farther away than its farthest corner.
    """
    crowded = placed.groupBy("level", "cy", "cx").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= limit).drop("n")
    own = _in_grids(probes, "p_lat", "p_lon", cell).join(crowded.withColumn("crowded", F.lit(True)), ["level", "cy", "cx"], "left")
    to_edge = lambda at, c: F.greatest(F.col(at) - F.col(c) * F.col("size"), (F.col(c) + 1) * F.col("size") - F.col(at))
    corner = F.sqrt(F.pow(to_edge("p_lat", "cy"), F.lit(2.0)) + F.pow(to_edge("p_lon", "cx"), F.lit(2.0))) * F.lit(_MARGIN)
    finest = F.max(F.when(F.col("crowded"), F.struct("level", corner.alias("reach"))))
    found = own.groupBy(*PROBE_KEY, "p_lat", "p_lon").agg(finest.alias("f"))
    return found.select(*PROBE_KEY, "p_lat", "p_lon", F.coalesce("f.level", F.lit(0)).alias("level"),
                        F.least(F.coalesce("f.reach", F.lit(cell)), F.lit(cell)).alias("reach"))


def addresses_in_reach(probes: DataFrame, gazetteer: DataFrame, radius_m: float, limit: int) -> DataFrame:
    """Addresses within ``radius_m`` of every probe, among them its ``limit`` nearest; most others are left out."""
    cell = degrees_for_metres(radius_m)
    g = gazetteer.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "address_id", F.col("latitude").alias("g_lat"), F.col("longitude").alias("g_lon"))
    placed = _in_grids(g, "g_lat", "g_lon", cell).drop("size")
    p = _with_reach(probes.select(*PROBE_KEY, F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon")), placed, cell, limit)
    cos_lat = F.greatest(F.cos(F.radians(F.col("p_lat"))), F.lit(math.cos(math.radians(89.0))))
    size, dlon = F.lit(cell) / F.pow(F.lit(2.0), F.col("level")), F.col("reach") * F.lit(_MARGIN) / cos_lat
    p = p.select(
        "*",
        F.explode(_cell_range(F.col("p_lat") - F.col("reach"), F.col("p_lat") + F.col("reach"), size)).alias("cy"),
        _cell_range(F.col("p_lon") - dlon, F.col("p_lon") + dlon, size).alias("cxs"),
    ).select("*", F.explode("cxs").alias("cx")).drop("cxs")
    d = haversine_m(F.col("p_lat"), F.col("p_lon"), F.col("g_lat"), F.col("g_lon"))
    reach_m = F.when(F.col("reach") < F.lit(cell), F.col("reach") * F.lit(radius_m / cell)).otherwise(F.lit(radius_m))
    near = p.join(placed, ["level", "cy", "cx"]).select(*PROBE_KEY, "address_id", d.alias("distance_m"), reach_m.alias("reach_m"))
    return near.where(F.col("distance_m") <= F.col("reach_m")).drop("reach_m")


def buildings_near_probes(probes: DataFrame, gazetteer: DataFrame, radius_m: float = 500.0, limit: int = 10) -> DataFrame:
    """The ``limit`` nearest addresses within ``radius_m`` of every probe (ties by address_id)."""
    near = addresses_in_reach(probes, gazetteer, radius_m, limit)
    w = Window.partitionBy(*PROBE_KEY).orderBy("distance_m", "address_id")
    return near.withColumn("hit_rank", F.row_number().over(w)).where(F.col("hit_rank") <= limit).select(
        *PROBE_KEY, "hit_rank", "address_id", "distance_m"
    )


def unresolved_features(features: DataFrame, resolved: DataFrame) -> DataFrame:
    """Features with a non-empty stripped LOCALITY property and no text query yielding a postal code."""
    with_locality = features.select(*FEATURE_KEY, strip_ws(F.coalesce(prop("LOCALITY"), F.lit(""))).alias("loc")).where(
        F.col("loc") != F.lit("")
    ).select(*FEATURE_KEY).distinct()
    found = resolved.where(F.col("POSTAL") != F.lit("")).select(*FEATURE_KEY).distinct()
    return with_locality.join(found, FEATURE_KEY, "left_anti")


def _address_text(blk: Column, road: Column, building: Column) -> Column:
    parts = F.array(blk, road, F.upper(building))
    return F.array_join(F.filter(parts, lambda x: x.isNotNull() & (x != F.lit("")) & (x != F.lit("NULL"))), " ")


def choose_buildings(unresolved: DataFrame, hits: DataFrame, probes: DataFrame, gazetteer: DataFrame,
                     roads: DataFrame) -> DataFrame:
    """Postal codes of buildings near unresolved clusters, on-road ones preferred."""
    g = gazetteer.select(
        "address_id", F.col("postal").alias("POSTAL"), "blk_no", "road_name", "building",
        F.col("latitude").alias("a_lat"), F.col("longitude").alias("a_lon"),
    )
    pr = probes.select(*PROBE_KEY, F.col("latitude").alias("q_lat"), F.col("longitude").alias("q_lon"))
    df = (
        hits.join(unresolved, FEATURE_KEY, "left_semi")
        .join(g, "address_id")
        .where(F.col("POSTAL").isNotNull() & ~F.col("POSTAL").isin("", "NIL"))
        .join(pr, PROBE_KEY)
        .join(roads, FEATURE_KEY, "left")
    )
    road_up = F.upper(F.col("road_name"))
    on_road = F.coalesce(F.array_contains(F.col("roads"), road_up), F.lit(False))
    row = F.struct(
        F.format_string("%.6f,%.6f", F.col("q_lat"), F.col("q_lon")).alias("QUERY"),
        _address_text(F.col("blk_no"), road_up, F.col("building")).alias("ADDRESS"),
        F.coalesce(F.col("blk_no"), F.lit("")).alias("BLK_NO"),
        road_up.alias("ROAD_NAME"),
        F.coalesce(F.col("building"), F.lit("")).alias("BUILDING"),
        F.col("a_lat").alias("LATITUDE"),
        F.col("a_lon").alias("LONGITUDE"),
    )
    firsts = (
        df.select(*FEATURE_KEY, "POSTAL", on_road.alias("on_road"), row.alias("r"), F.struct("probe_pos", "hit_rank").alias("o"))
        .groupBy(*FEATURE_KEY, "on_road", "POSTAL")
        .agg(F.min_by("r", "o").alias("r"))
    )
    feat = Window.partitionBy(*FEATURE_KEY)
    kept = firsts.withColumn("_any_on", F.max(F.col("on_road").cast("int")).over(feat)).where(
        F.col("on_road").cast("int") == F.col("_any_on")
    )
    return kept.select(
        *FEATURE_KEY,
        F.row_number().over(feat.orderBy("POSTAL")).alias("building_pos"),
        F.lit("geometry").alias("SOURCE"),
        F.col("r.QUERY").alias("QUERY"),
        F.lit("reverse_geocode").alias("QUERY_TYPE"),
        "POSTAL",
        F.when(F.col("on_road"), F.lit("Y")).otherwise(F.lit("N")).alias("VERIFIED"),
        F.col("r.ADDRESS").alias("ADDRESS"),
        F.col("r.BLK_NO").alias("BLK_NO"),
        F.col("r.ROAD_NAME").alias("ROAD_NAME"),
        F.col("r.BUILDING").alias("BUILDING"),
        F.col("r.LATITUDE").alias("LATITUDE"),
        F.col("r.LONGITUDE").alias("LONGITUDE"),
        F.lit(1).alias("MATCH_COUNT"),
    )


TWO_PASS_COLUMNS = [
    "snapshot_file", "feature_pos", "query_pos", "OBJECTID", "LOCALITY", "CASE_SIZE", "SOURCE", "QUERY", "QUERY_TYPE",
    "POSTAL", "POSTAL_PREFIX", "VERIFIED", "ADDRESS", "BLK_NO", "ROAD_NAME", "BUILDING", "LATITUDE", "LONGITUDE",
    "MATCH_COUNT",
]


def geocode_clusters_two_pass(features: DataFrame, resolved: DataFrame, buildings: DataFrame | None) -> DataFrame:
    """Text rows per feature, then building rows for features no text query resolved."""
    feats = features.select(
        *FEATURE_KEY,
        F.coalesce(prop("OBJECTID"), F.lit("")).alias("OBJECTID"),
        strip_ws(F.coalesce(prop("LOCALITY"), F.lit(""))).alias("LOCALITY"),
        F.coalesce(prop("CASE_SIZE"), F.lit("")).alias("CASE_SIZE"),
    ).where(F.col("LOCALITY") != F.lit("")).dropDuplicates(FEATURE_KEY)
    cols = ["QUERY", "QUERY_TYPE", "POSTAL", "VERIFIED", "ADDRESS", "BLK_NO", "ROAD_NAME", "BUILDING", "LATITUDE",
            "LONGITUDE", "MATCH_COUNT"]
    text = resolved.select(*FEATURE_KEY, "query_pos", F.lit("locality").alias("SOURCE"), *cols)
    rows = text
    if buildings is not None:
        n_text = text.groupBy(*FEATURE_KEY).agg(F.max("query_pos").alias("_n"))
        geo = buildings.join(n_text, FEATURE_KEY, "left").select(
            *FEATURE_KEY, (F.coalesce("_n", F.lit(0)) + F.col("building_pos")).alias("query_pos"), "SOURCE", *cols
        )
        rows = rows.unionByName(geo)
    return rows.join(feats, FEATURE_KEY).select(
        *FEATURE_KEY,
        "query_pos",
        "OBJECTID",
        "LOCALITY",
        "CASE_SIZE",
        "SOURCE",
        "QUERY",
        "QUERY_TYPE",
        "POSTAL",
        F.substring(F.coalesce("POSTAL", F.lit("")), 1, 2).alias("POSTAL_PREFIX"),
        "VERIFIED",
        "ADDRESS",
        "BLK_NO",
        "ROAD_NAME",
        "BUILDING",
        "LATITUDE",
        "LONGITUDE",
        "MATCH_COUNT",
    )


def geocode_coverage(two_pass: DataFrame, typed: DataFrame) -> DataFrame:
    """Per snapshot file: output rows, rows and distinct codes found, clusters resolved and total."""
    has = F.col("POSTAL") != F.lit("")
    agg = two_pass.groupBy("snapshot_file").agg(
        F.count(F.lit(1)).alias("output_rows"),
        F.count_if(has).alias("rows_with_postal"),
        F.count_distinct(F.when(has, F.col("POSTAL"))).alias("distinct_postals"),
        F.count_distinct(F.when(has, F.col("feature_pos"))).alias("clusters_resolved"),
    )
    totals = typed.groupBy("snapshot_file").agg(F.count_distinct("feature_pos").alias("clusters_total"))
    return totals.join(agg, "snapshot_file", "left").select(
        "snapshot_file",
        F.coalesce("output_rows", F.lit(0)).alias("output_rows"),
        F.coalesce("rows_with_postal", F.lit(0)).alias("rows_with_postal"),
        F.coalesce("distinct_postals", F.lit(0)).alias("distinct_postals"),
        F.coalesce("clusters_resolved", F.lit(0)).alias("clusters_resolved"),
        "clusters_total",
    )
