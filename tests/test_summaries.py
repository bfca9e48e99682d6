"""Jobs and summaries against results worked out by hand."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from aedes.functions.rules import RuleBook
from aedes.operators import clusters as cl
from aedes.operators import geocode as gc
from aedes.operators import routing as rt
from aedes.operators import waits as wt
from aedes.plans import refresh
from aedes.sources.schemas import INPUT_SCHEMAS, SIMPLE_GEOCODER_COLUMNS
from aedes.sources.store import TableStore
from tests.conftest import rows

T0 = dt.datetime(2026, 5, 1, 8, 0)
CLEAN = "hospital_name string, patients_waiting_count int, doctor_wait_minutes int, wait_time_hrs decimal(4,2), updated_at timestamp_ntz"
RULES = [("street_abbrev", 1, "AVE", "AVENUE"), ("street_abbrev", 2, "JLN", "JALAN"), ("street_abbrev", 3, "RD", "ROAD")]
SQUARE = {"type": "Polygon", "coordinates": "[[[103.7,1.3],[103.8,1.3],[103.8,1.4],[103.7,1.3]]]"}


@pytest.fixture()
def tables(spark):
    """A function that stores small input tables in a folder of its own; those not given are empty."""
    base = tempfile.mkdtemp(prefix="aedes-tables-")

    def write(**given):
        for name, schema in INPUT_SCHEMAS.items():
            spark.createDataFrame(given.get(name, []), schema).write.parquet(f"{base}/{name}.parquet")
        return base

    return write


@pytest.fixture()
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="aedes-store-"))


def feature(day, pos, **properties):
    return (f"clusters_{day}.geojson", pos, "Feature", SQUARE, properties)


def test_refresh_appends_whole_batches(spark, tables, store):
    page = ('<table class="dataTable"><tr><th></th><th>{}</th><th>{}</th></tr><tr><td>Patients Waiting</td><td>4</td><td>5</td></tr>'
            "<tr><td>Time to See Doctor</td><td>30 min</td><td>{}</td></tr></table>")
    feed = [(1, "s", "Alpha", "3", "90 min", T0), (1, "s", "Alpha", "3", "90 min", T0), (2, "s", "Alpha", "3", "90 min", T0),
            (3, "s", "x" * 101, "3", "90 min", T0), (4, "s", "Beta", "3", "N/A", T0)]
    pages = [(7, "table", None, page.format("Gamma", "Delta", "1 hour"), T0), (8, "table", None, page.format("Gamma", "Delta", "200 hours"), T0)]
    base = tables(wait_feed=feed, wait_pages=pages)
    got = rows(refresh.refresh_wait_times(spark, base, store), "source_kind", "source_id", "hospital_name", "patients_waiting_count", "wait_time_hrs")
    assert got == [("feed", 1, "Alpha", 3, Decimal("1.50")), ("feed", 2, "Alpha", 3, Decimal("1.50")),
                   ("table", 7, "Delta", 5, Decimal("1.00")), ("table", 7, "Gamma", 4, Decimal("0.50"))]
    assert store.read("hospital_wait_times").count() == 4
    refresh.refresh_wait_times(spark, base, store)
    assert store.read("hospital_wait_times").count() == 8


def test_newest_clusters_are_graded_and_totalled(spark, tables, store):
    addresses = [(1, "670001", "1 SENJA ROAD", "1", "SENJA ROAD", "NIL", 1.38, 103.76), (2, "50002", "2 TEMPLE LANE", "2", "TEMPLE LANE", "NIL", 1.28, 103.84)]
    clusters = [feature("2026-08-09", 0, LOCALITY="Senja Rd", CASE_SIZE="99"),
                feature("2026-08-16", 0, LOCALITY="Senja Rd", CASE_SIZE="12", FMEL_UPD_D="20260715101010"),
                feature("2026-08-16", 1, LOCALITY=" Senja Road ", CASE_SIZE="2"),
                feature("2026-08-16", 2, LOCALITY="Nowhere", CASE_SIZE="3")]
    base = tables(cluster_features=clusters, gazetteer=addresses, lookup_rules=RULES)
    found = refresh.refresh_dengue_clusters(spark, base, store)
    assert rows(found, "postal_district", "location_name", "case_count", "report_month") == [
        ("D67", "Senja Rd", 12, "2026-07"), ("D67", "Senja Road", 2, "2026-08"), ("Unknown", "Nowhere", 3, "2026-08")]
    assert rows(refresh.cases_by_district(spark, base, store)) == [("D67", 2, 14, 1), ("Unknown", 1, 3, 2)]


def test_top_districts(spark):
    # Districts 3 and 4 have equal cases; the last two of ten fall out.
    cases = [10, 9, 7, 7, 6, 5, 4, 3, 2, 1]
    clusters = spark.createDataFrame([(f"D{n:02d}", c) for n, c in enumerate(cases, 1)] + [("D01", 5)], "postal_district string, case_count int")
    got = rows(gc.top_districts(gc.cases_by_district(clusters)), "rank", "postal_district", "clusters", "cases")
    assert got == [(n, f"D{n:02d}", 2 if n == 1 else 1, c + 5 * (n == 1)) for n, c in enumerate(cases[:8], 1)]


def test_clean_geocoded_types_text_and_counts_duplicates(spark):
    def row(file, **given):
        return (file, *[given.get(c) for c in SIMPLE_GEOCODER_COLUMNS])

    text = [row("a", LOCALITY=" x ", CASE_SIZE="7.9", POSTAL="1234", LATITUDE="1.5", LONGITUDE="east", MATCH_COUNT="2")] * 3
    text += [row("a", POSTAL="1234567", CASE_SIZE="many"), row("b", POSTAL="12a")]
    frame = spark.createDataFrame(text, ", ".join(f"{c} string" for c in ["snapshot_file", *SIMPLE_GEOCODER_COLUMNS]))
    got = rows(gc.clean_geocoded(frame), "snapshot_file", "LOCALITY", "CASE_SIZE", "POSTAL", "LATITUDE", "LONGITUDE", "MATCH_COUNT", "dropped_rows")
    assert got == [("a", " x ", 7, "001234", 1.5, None, 2, 2), ("a", "", 0, "1234567", None, None, 1, 2), ("b", "", 0, "12a", None, None, 1, 0)]


def test_locality_roads_are_expanded_names(spark):
    rules = RuleBook.from_table(spark.createDataFrame(RULES, "rule_set string, priority int, pattern string, value string"))
    df = spark.createDataFrame([feature("2026-08-16", 0, LOCALITY="Jln Kayu (Blk 12, 14) / Senja Rd (Senja Court) / jln  kayu"), feature("2026-08-16", 1, LOCALITY="")],
                               INPUT_SCHEMAS["cluster_features"])
    assert rows(cl.locality_roads(cl.explode_localities(df), rules), "feature_pos", "roads") == [(0, ["JALAN KAYU", "SENJA COURT", "SENJA ROAD"])]


def test_wait_summaries(spark):
    later = T0 + dt.timedelta(minutes=59)
    clean = spark.createDataFrame([("A", 4, 30, Decimal("0.50"), T0), ("A", None, 61, Decimal("1.02"), later), ("A", 9, 5, Decimal("0.08"), T0 + dt.timedelta(hours=1)),
                                   ("B", None, 10, Decimal("0.17"), T0), ("B", 1, 20, Decimal("0.33"), None)], CLEAN)
    assert rows(wt.hourly_wait_trend(clean)) == [
        ("A", T0, 2, 45.5, 61, 4.0), ("A", T0 + dt.timedelta(hours=1), 1, 5.0, 5, 9.0), ("B", T0, 1, 10.0, 10, None)]
    assert rows(wt.approx_wait_quantiles(clean)) == [("A", 3, 30.0, 61.0), ("B", 2, 10.0, 20.0)]
    latest = spark.createDataFrame([("C", 1, 30, Decimal("0.50"), T0), ("A", 2, 30, Decimal("0.50"), None), ("B", None, 6, Decimal("0.10"), T0)], CLEAN)
    assert rows(wt.wait_leaderboard(latest)) == [(1, "B", Decimal("0.10"), None, T0), (2, "A", Decimal("0.50"), 2, None), (3, "C", Decimal("0.50"), 1, T0)]


def test_demand_counts_first_choices(spark):
    answers = [(1, "North", 1, "A", 20.0, True), (1, "North", 2, "B", 21.0, True), (2, "North", 1, "A", 41.0, False), (3, "East", 1, "B", 9.5, True)]
    frame = spark.createDataFrame(answers, "request_id long, region string, rank int, hospital_name string, total_minutes double, within_30 boolean")
    assert rows(rt.regional_demand_summary(frame)) == [("East", "B", 1, 1, 9.5), ("North", "A", 2, 1, 30.5)]


def test_scenario_ranking_equals_travel_plus_wait(spark):
    hospitals = spark.createDataFrame([("A", "a", 10.0), ("B", "b", 12.0), ("C", "c", 30.0), ("D", "d", 11.0)], INPUT_SCHEMAS["hospitals"])
    hours = {"A": "2.05", "B": "0.33", "C": "0.00", "D": "9.00"}
    latest = spark.createDataFrame([(h, 1, 1, Decimal(w), T0) for h, w in hours.items()], CLEAN)
    scenarios = rt.travel_time_scenarios(latest, hospitals)
    travel = {(r.will_rain, r.peak_factor, r.hospital_name): r.travel_minutes for r in scenarios.collect()}
    assert len(travel) == 24
    waits = {"A": 122, "B": 19, "C": 0, "D": 540}  # whole minutes of the stored hours
    want = []
    for rain, peak in {k[:2] for k in travel}:
        best = sorted((travel[rain, peak, h] + w, h) for h, w in waits.items())[:3]
        want += [(rain, peak, n, h, t) for n, (t, h) in enumerate(best, 1)]
    columns = ["will_rain", "peak_factor", "rank", "hospital_name", "total_minutes"]
    assert rows(rt.rank_hospitals_by_scenario(latest, hospitals), *columns) == sorted(want, key=repr)
    assert rows(rt.routing_by_scenario(scenarios, latest), *columns) == sorted(want, key=repr)
