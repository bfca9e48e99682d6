"""Cluster features, locality parsing, gazetteer search and reverse geocoding."""

import json
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aedes.functions.geo import EARTH_RADIUS_M
from aedes.functions.rules import RuleBook
from aedes.operators import clusters as cl
from aedes.operators import geocode as gc
from aedes.operators import spatial as sp
from aedes.plans import jobs
from aedes.sources.schemas import INPUT_SCHEMAS
from tests.conftest import rows

RULES = [
    ("street_abbrev", 1, "AVE", "AVENUE"),
    ("street_abbrev", 2, "CL", "CLOSE"),
    ("street_abbrev", 3, "DR", "DRIVE"),
    ("street_abbrev", 4, "JLN", "JALAN"),
    ("street_abbrev", 5, "RD", "ROAD"),
    ("street_abbrev", 6, "GDNS", "GARDENS"),
    ("locality_sector", 1, "luxus hill", "80"),
    ("locality_sector", 2, "lilac", "80"),
    ("locality_sector", 3, "countryside", "78"),
]


@pytest.fixture(scope="module")
def rules(spark):
    return RuleBook.from_table(spark.createDataFrame(RULES, "rule_set string, priority int, pattern string, value string"))


def features(spark, items):
    """Feature rows: (file, pos, props, geometry type, coordinates)."""
    data = [(f, p, "Feature", {"type": gt, "coordinates": json.dumps(c)}, props) for f, p, props, gt, c in items]
    return spark.createDataFrame(data, INPUT_SCHEMAS["cluster_features"])


SQUARE = [[[0, 0], [2, 0], [2, 2], [0, 2], [0, 0]]]


def test_read_features_resolves_aliases(spark):
    df = features(spark, [
        ("clusters_2026-08-16.geojson", 0, {"LOCALITY": "", "name": " x ", "CASE_SIZE": "0", "case_size": "12.7", "FMEL_UPD_D": "20260815101010"}, "Polygon", SQUARE),
        ("clusters_2026-08-16.geojson", 1, {"NAME": "Only Name", "NO_OF_CASES": "n/a", "date": "2026-08-01"}, "Polygon", SQUARE),
        ("clusters_2026-08-16.geojson", 1, {"NAME": "Only Name", "NO_OF_CASES": "n/a", "date": "2026-08-01"}, "Polygon", SQUARE),
        ("clusters_2026-08-16.geojson", 2, {"OBJECTID": "7"}, "Polygon", SQUARE),
    ])
    got = rows(cl.read_cluster_features(df), "feature_pos", "object_id", "locality", "case_size", "update_stamp")
    assert got == [(0, None, " x ", 12, "20260815101010"), (1, None, "Only Name", 0, "2026-08-01"), (2, "7", "", 0, "")]


def test_primary_roads_and_localities(spark, rules):
    df = spark.createDataFrame(
        [("Senja Cl (Blk 647A, 647B)",), ("Luxus Hill Ave, Dr, View",), ("Nim Rd / Nim Rd (Nim Gdns)",), ("A (b) / c",), ("",)],
        "locality string",
    )
    assert [r[0] for r in df.select(cl.primary_road(F.col("locality"))).collect()] == ["Senja Cl", "Luxus Hill Ave", "Nim Rd", "A", ""]
    got = [[(q["query"], q["kind"]) for q in r[0]] for r in df.select(cl.locality_queries(F.col("locality"))).collect()]
    assert got[0] == [("647A Senja Cl", "block"), ("647B Senja Cl", "block")]
    assert got[1] == [("Luxus Hill Ave", "road"), ("Luxus Hill Dr", "road"), ("Luxus Hill View", "road")]
    assert got[2] == [("Nim Rd", "road"), ("Nim Gdns", "building")]
    assert got[4] == []
    names = df.select(F.transform(cl.locality_queries(F.col("locality")), lambda q: cl.expanded_name(q["query"], q["kind"], rules))).collect()
    assert names[0][0] == ["SENJA CLOSE", "SENJA CLOSE"]
    assert names[2][0] == ["NIM ROAD", "NIM GARDENS"]


def test_centroid_and_probes(spark):
    ten = [[[math.cos(k / 10 * 2 * math.pi), math.sin(k / 10 * 2 * math.pi)] for k in range(9)] + [[1.0, 0.0]]]
    df = features(spark, [
        ("f_2026-01-01", 0, {}, "Polygon", SQUARE),
        ("f_2026-01-01", 1, {}, "Polygon", [[[0, 0], [3, 3], [0, 0]]]),
        ("f_2026-01-01", 2, {}, "MultiPolygon", [[[[0, 0], [1, 0], [0, 0]]], ten]),
        ("f_2026-01-01", 3, {}, "Polygon", [[[0, 0], [1, 1]]]),
    ])
    cents = {r.feature_pos: r for r in cl.cluster_centroids(cl.read_cluster_features(df)).collect()}
    assert set(cents) == {0, 1, 2}
    assert (round(cents[0].longitude, 9), round(cents[0].latitude, 9), cents[0].ring_points) == (1.0, 1.0, 5)
    assert (round(cents[1].longitude, 9), round(cents[1].latitude, 9)) == (1.0, 1.0)
    probes = cl.probe_points(cl.cluster_centroids(cl.read_cluster_features(df)))
    p2 = sorted((r.probe_pos, round(r.longitude, 9)) for r in probes.where("feature_pos = 2").collect())
    expect = [round(ten[0][i][0], 9) for i in (0, 2, 4, 6)]
    assert [x for _, x in p2[1:]] == expect and len(p2) == 5


def _haversine(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(h)))


def test_grid_join_equals_brute_force(spark, sf001):
    ci = jobs.ClusterInputs(spark, sf001)
    probes = [r.asDict() for r in ci.probes().collect()]
    gaz = [r.asDict() for r in ci.t.gazetteer.collect() if r.latitude is not None and r.longitude is not None]
    expect = []
    for p in probes:
        near = sorted((_haversine((p["latitude"], p["longitude"]), (g["latitude"], g["longitude"])), g["address_id"]) for g in gaz)
        near = [x for x in near if x[0] <= 500.0][:10]
        expect += [(p["snapshot_file"], p["feature_pos"], p["probe_pos"], k + 1, a) for k, (_, a) in enumerate(near)]
    got = rows(jobs.buildings_near_probes(spark, sf001), "snapshot_file", "feature_pos", "probe_pos", "hit_rank", "address_id")
    assert got == sorted(expect, key=repr)


def test_search_matches_brute_force(spark, sf001):
    ci = jobs.ClusterInputs(spark, sf001)
    abbrev = {r.pattern.upper(): r.value for r in ci.t.lookup_rules.where("rule_set = 'street_abbrev'").collect()}
    gaz = pq.read_table(f"{sf001}/gazetteer.parquet").to_pylist()
    results = {r.query: r for r in ci.search().collect()}
    for q, r in results.items():
        toks = {abbrev.get(w.upper(), w.upper()) for w in q.split()}
        cands = [g for g in gaz if toks <= set(g["address"].upper().split())]
        assert r.hit_count == min(10, len(cands))
        if cands:
            best = min(cands, key=lambda g: (len(g["address"].upper().split()), g["postal"], g["address_id"]))
            assert r.address_id == best["address_id"]
        else:
            assert r.address_id is None


def test_simple_geocoder_keyword_fallback_with_empty_gazetteer(spark, rules):
    df = features(spark, [
        ("c_2026-08-18.geojson", 0, {"LOCALITY": "Countryside Rd", "CASE_SIZE": "243", "FMEL_UPD_D": "20260818000000"}, "Polygon", SQUARE),
        ("c_2026-08-18.geojson", 1, {"LOCALITY": "Lilac Dr", "CASE_SIZE": "49"}, "Polygon", SQUARE),
        ("c_2026-08-18.geojson", 2, {"LOCALITY": "Elsewhere St", "CASE_SIZE": "2"}, "Polygon", SQUARE),
    ])
    empty_gaz = spark.createDataFrame([], INPUT_SCHEMAS["gazetteer"])
    typed = cl.read_cluster_features(df)
    simple = gc.geocode_clusters_simple(typed, gc.search_gazetteer(gc.simple_queries(typed), empty_gaz, rules), rules)
    got = rows(simple, "feature_pos", "POSTAL", "POSTAL_PREFIX", "VERIFIED", "ROAD_NAME", "MATCH_COUNT")
    assert got == [(0, "780000", "78", "Y", "countryside", 1), (1, "800000", "80", "Y", "lilac", 1), (2, "", "", "N", "", 0)]
    graded = gc.classify_clusters(simple.withColumn("CASE_SIZE", F.col("CASE_SIZE").cast("string")))
    assert rows(graded, "postal_district", "case_count", "cluster_severity", "report_month") == [
        ("D78", 243, "High", "2026-08"), ("D80", 49, "High", "2026-08"), ("Unknown", 2, "Low", "2026-08")]


def test_choose_buildings_prefers_on_road(spark):
    unresolved = spark.createDataFrame([("f", 0)], "snapshot_file string, feature_pos int")
    probes = spark.createDataFrame([("f", 0, 0, 1.30, 103.80), ("f", 0, 1, 1.301, 103.80)],
                                   "snapshot_file string, feature_pos int, probe_pos int, latitude double, longitude double")
    gaz = spark.createDataFrame([
        (1, "111111", "A", "1", "Nim Road", None, 1.3, 103.8),
        (2, "222222", "B", "NIL", "Other Road", "NULL", 1.3, 103.8),
        (3, "111111", "C", "9", "Nim Road", "Tower", 1.3, 103.8),
        (4, "NIL", "D", "2", "Nim Road", None, 1.3, 103.8),
    ], INPUT_SCHEMAS["gazetteer"])
    hits = spark.createDataFrame([("f", 0, 0, 1, 2, 1.0), ("f", 0, 0, 2, 4, 2.0), ("f", 0, 1, 1, 3, 1.0), ("f", 0, 1, 2, 1, 2.0)],
                                 "snapshot_file string, feature_pos int, probe_pos int, hit_rank int, address_id bigint, distance_m double")
    roads = spark.createDataFrame([("f", 0, ["NIM ROAD"])], "snapshot_file string, feature_pos int, roads array<string>")
    got = rows(sp.choose_buildings(unresolved, hits, probes, gaz, roads), "building_pos", "POSTAL", "VERIFIED", "ADDRESS", "QUERY")
    assert got == [(1, "111111", "Y", "9 NIM ROAD TOWER", "1.301000,103.800000")]
    roads_none = spark.createDataFrame([("f", 0, ["ELSEWHERE"])], "snapshot_file string, feature_pos int, roads array<string>")
    got2 = rows(sp.choose_buildings(unresolved, hits, probes, gaz, roads_none), "POSTAL", "VERIFIED", "ADDRESS")
    assert got2 == [("111111", "N", "9 NIM ROAD TOWER"), ("222222", "N", "NIL OTHER ROAD")]


def test_two_pass_and_coverage_are_consistent(spark, sf001):
    ci = jobs.ClusterInputs(spark, sf001)
    two = ci.two_pass()
    cov = {r.snapshot_file: r for r in sp.geocode_coverage(two, ci.typed()).collect()}
    by_file = {}
    for r in two.collect():
        by_file.setdefault(r.snapshot_file, []).append(r)
    for f, rs in by_file.items():
        assert cov[f].output_rows == len(rs)
        assert cov[f].rows_with_postal == sum(1 for r in rs if r.POSTAL)
        feats = {}
        for r in rs:
            feats.setdefault(r.feature_pos, []).append(r.query_pos)
        assert all(sorted(v) == list(range(1, len(v) + 1)) for v in feats.values())
