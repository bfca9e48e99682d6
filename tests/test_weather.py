"""Forecasts, live rainfall and the daily rainfall history."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from aedes.functions.rules import RuleBook
from aedes.functions.timeparse import parse_iso_local
from aedes.operators import forecast as fc
from aedes.operators import history as hs
from aedes.operators import rainfall as rf
from aedes.plans import jobs
from aedes.sources.schemas import INPUT_SCHEMAS
from tests.conftest import rows

RULES = [
    ("area_district", 1, "Ang Mo Kio", "D20"),
    ("area_district", 5, "Bedok", "D16"),
    ("area_district", 7, "Jurong", "D22"),
    ("rain_phrase", 1, "Light Rain", "true"),
    ("rain_phrase", 2, "Moderate Rain", "true"),
    ("rain_phrase", 3, "Heavy Rain", "true"),
    ("rain_phrase", 4, "Showers", "true"),
    ("rain_phrase", 5, "Thundery Showers", "true"),
    ("postal_sector", 1, "56", "Ang Mo Kio"),
    ("postal_sector", 2, "46", "Bedok"),
]


@pytest.fixture(scope="module")
def rules(spark):
    return RuleBook.from_table(spark.createDataFrame(RULES, "rule_set string, priority int, pattern string, value string"))


def test_area_district_rule_order(spark, rules):
    df = spark.createDataFrame([("Jurong near Bedok",), ("Sentosa",), ("",), ("   ",), ("ang mo kio",), (None,)], "a string")
    got = [r[0] for r in df.select(rules.area_district(F.col("a"))).collect()]
    assert got == ["D16", "D01", "Unknown", "D01", "D20", None]


def test_rain_phrases(spark, rules):
    df = spark.createDataFrame([("Thundery Showers",), ("light rain",), ("Rain",), ("Cloudy",), (None,), ("HEAVY RAIN",)], "t string")
    assert [r[0] for r in df.select(rules.rain_phrase_match(F.col("t"))).collect()] == [True, True, False, False, False, True]


def test_iso_times_become_local(spark):
    fb = dt.datetime(2026, 5, 1, 0, 0)
    df = spark.createDataFrame(
        [("2026-05-01T02:55:00+08:00",), ("2026-05-01T02:55:00Z",), ("2026-05-01T02:55:00",), ("N/A",), ("",), (None,),
         ("2026-05-01T02:55:00-05:30",)],
        "t string",
    )
    got = [r[0] for r in df.select(parse_iso_local(F.col("t"), F.lit(fb).cast("timestamp_ntz"))).collect()]
    assert got == [dt.datetime(2026, 5, 1, 2, 55), dt.datetime(2026, 5, 1, 10, 55), dt.datetime(2026, 5, 1, 2, 55), fb, fb, fb,
                   dt.datetime(2026, 5, 1, 16, 25)]


def _polls(spark, polls):
    return spark.createDataFrame(polls, INPUT_SCHEMAS["forecast_polls"])


def test_forecast_batches_apply_in_fetch_order_and_reject_whole_polls(spark, rules):
    t = dt.datetime(2026, 5, 1, 8)
    def item(ts, fs):
        return {"items": [{"update_timestamp": ts, "forecasts": [{"area": a, "forecast": f} for a, f in fs]}]}

    polls = _polls(spark, [
        (2, t + dt.timedelta(hours=2), 0, None, item("2026-05-01T10:00:00+08:00", [("Bedok", "Cloudy")])),
        (1, t, 0, None, item(None, [("Bedok", "Showers"), ("Jurong", "Light Rain")])),
        (3, t + dt.timedelta(hours=3), 0, None, item(None, [("Jurong", "Fair"), (None, "Rain")])),
        (4, t + dt.timedelta(hours=4), 1, "boom", None),
        (2, t + dt.timedelta(hours=2), 0, None, item("2026-05-01T10:00:00+08:00", [("Bedok", "Cloudy")])),
    ])
    table = fc.apply_forecast_batches(fc.forecast_rows(polls, rules))
    assert rows(table, "area_name", "forecast_text", "will_rain") == [("Bedok", "Cloudy", False), ("Jurong", "Light Rain", True)]
    q = rows(fc.quarantine_forecast_rows(fc.forecast_rows(polls, rules)), "poll_id", "violations")
    assert q == [(3, ["area_name_null"])]
    summary = fc.forecast_summary(table).first()
    assert (summary.zones, summary.rain_zones, summary.status) == (2, 1, "warning")
    flags = rows(fc.region_rain_flags(table, rules), "region", "matched_area", "will_rain")
    assert flags == [("Ang Mo Kio", None, False), ("Bedok", "Bedok", False)]


def test_forecast_summary_unavailable_on_empty(spark):
    empty = spark.createDataFrame([], "area_name string, will_rain boolean")
    assert tuple(fc.forecast_summary(empty).first()) == (0, 0, "unavailable")


def _history_df(spark, series):
    data = [(area, dt.date(2026, 5, 1) + dt.timedelta(days=k), v) for area, vals in series.items() for k, v in enumerate(map(float, vals))]
    return spark.createDataFrame(data, "station_name string, record_date date, v double").select(
        F.col("station_name").alias("station_id"), "station_name", "record_date",
        F.col("v").cast("decimal(7,2)").alias("total_rainfall_mm"),
    )


def test_catalyst_pattern(spark, rules):
    df = _history_df(spark, {"A": [2, 10, 5, 0, 0, 0, 0], "B": [2, 10.01, 5, 0, 0, 0], "C": [5, 5, 5], "D": [0, 0, 0]})
    got = {}
    for r in hs.flag_catalyst_days(df, rules).collect():
        got.setdefault(r.area_name, []).append((r.record_date, r.is_catalyst_day))
    flags = {k: [f for _, f in sorted(v)] for k, v in got.items()}
    assert flags["A"] == [False, False, False, False, False, True, False]
    assert not any(flags["B"]) and not any(flags["C"]) and not any(flags["D"])


def test_daily_rainfall_brute_force(spark, sf001):
    """Station-day totals equal a direct walk over the counted pages."""
    import pyarrow.parquet as pq
    from decimal import ROUND_HALF_UP, Decimal

    pages = pq.read_table(f"{sf001}/rain_days.parquet").to_pylist()
    seen, ok = set(), []
    for p in pages:
        if p["payload_id"] in seen or p["code"] != 0 or p["data"] is None:
            continue
        seen.add(p["payload_id"])
        ok.append(p)
    best = {}
    for p in ok:
        k = (p["requested_date"], p["page"])
        if k not in best or (p["fetched_at"], p["payload_id"]) > (best[k]["fetched_at"], best[k]["payload_id"]):
            best[k] = p
    sums = {}
    for p in best.values():
        for rd in p["data"]["readings"] or []:
            for pt in rd["data"] or []:
                if pt["value"] is not None and pt["stationId"] is not None:
                    key = (pt["stationId"], p["requested_date"])
                    sums[key] = sums.get(key, Decimal(0)) + Decimal(repr(pt["value"]))
    expect = sorted((k[0], k[1], v.quantize(Decimal("0.01"), ROUND_HALF_UP)) for k, v in sums.items())
    got = sorted((r.station_id, r.record_date, r.total_rainfall_mm) for r in jobs.daily_rainfall(spark, sf001).collect())
    assert got == expect


def test_rainfall_series_numbering(spark, sf001):
    series = jobs.rainfall_series(spark, sf001).collect()
    ordered = sorted(series, key=lambda r: (r.record_date, r.area_name))
    assert [r.seq for r in ordered] == list(range(1, len(series) + 1))
    recent = sorted(jobs.recent_rainfall(spark, sf001).collect(), key=lambda r: r.seq)
    assert [(r.record_date, r.area_name) for r in recent] == [(r.record_date, r.area_name) for r in ordered[-60:]]


def test_realtime_table_keeps_last_applied_reading(spark, rules):
    t = dt.datetime(2026, 5, 1, 8)

    def poll(pid, fetched, ts, val, name="Bedok North"):
        return (pid, fetched, 0, {"stations": [{"id": "S1", "device_id": None, "name": name, "area": None}],
                                  "readings": [{"timestamp": ts, "data": [{"stationId": "S1", "value": val},
                                                                          {"stationId": "S9", "value": None}]}]})

    polls = spark.createDataFrame([
        poll(2, t + dt.timedelta(minutes=5), "2026-05-01T08:00:00+08:00", 3.0),
        poll(1, t, "2026-05-01T08:00:00+08:00", 12.0),
        poll(3, t + dt.timedelta(minutes=9), "2026-05-01T08:05:00+08:00", 2000.0),
        poll(4, t + dt.timedelta(minutes=9), "2026-05-01T08:05:00+08:00", 9.99),
    ], INPUT_SCHEMAS["rain_polls"])
    table = rf.apply_rainfall_batches(rf.rainfall_rows(polls, rules))
    got = rows(table, "area_name", "postal_prefix", "recorded_at", "reading_value", "is_heavy_rain")
    assert [(a, p, ts, float(v), h) for a, p, ts, v, h in got] == [
        ("Bedok North", "D16", dt.datetime(2026, 5, 1, 8, 0), 3.0, False),
        ("Bedok North", "D16", dt.datetime(2026, 5, 1, 8, 5), 9.99, False),
        ("Unknown Area", "D01", dt.datetime(2026, 5, 1, 8, 0), 0.0, False),
        ("Unknown Area", "D01", dt.datetime(2026, 5, 1, 8, 5), 0.0, False),
    ]


def test_points_find_their_station_in_a_long_list(spark, rules):
    """A search through all stations for each point would take minutes here."""
    n = 20_000
    stations = [(f"S{k}", None, f"Area {k}", None) for k in range(n)] + [("S7", None, "Bedok", None), ("S8", None, None, None), (None, None, "Lost", None)]
    points = [(f"S{k}", 1.0) for k in range(n)] + [("none", 2.0), (None, None)]
    at = dt.datetime(2026, 5, 1)
    polls = spark.createDataFrame([(1, at, 0, (stations, [("2026-05-01T02:55:00Z", points), (None, None)]))], INPUT_SCHEMAS["rain_polls"])
    begun = time.monotonic()
    got = {r["point_pos"]: r for r in rf.flatten_rainfall(polls, rules).collect()}
    assert time.monotonic() - begun < 30
    assert len(got) == n + 2 and got[9]["area_name"] == "Area 9" and got[8]["area_name"] is None
    assert (got[7]["area_name"], got[7]["postal_prefix"], got[7]["recorded_at"]) == ("Bedok", "D16", dt.datetime(2026, 5, 1, 10, 55))
    assert [(got[k]["area_name"], got[k]["reading_value"]) for k in (n, n + 1)] == [("Unknown Area", 2.0), ("Unknown Area", 0.0)]


def test_short_station_lists_need_no_shuffle_of_points(spark, rules):
    """Found by search or by join, points get the same stations; only the search leaves them where they are."""
    at = dt.datetime(2026, 5, 1)
    stations = [("S1", None, "Bedok", None), ("S2", None, None, None), (None, None, "Lost", None), ("S1", None, "Jurong", None)]
    points = [("S1", 1.0), ("S2", 2.0), ("S3", 3.0), (None, 4.0)]
    polls = [(n, at, 0, (s, [("2026-05-01T08:00:00", points)])) for n, s in enumerate([stations, stations[:1], [], None])]
    polls = spark.createDataFrame(polls, INPUT_SCHEMAS["rain_polls"])
    found = rf.rainfall_rows(polls, rules)
    columns = ["poll_id", "point_pos", "area_name", "reading_value", "poll_rejected"]
    assert rows(found, *columns) == rows(rf.rainfall_rows(polls, rules, longest_search=0), *columns)
    assert [r["area_name"] for r in found.where("poll_id = 0").orderBy("point_pos").collect()] == ["Jurong", None, rf.UNKNOWN_AREA, rf.UNKNOWN_AREA]
    plan = rf._points_by_search(polls)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan


def test_forecast_districts_are_looked_up_once_for_each_row(spark, rules):
    polls = spark.createDataFrame([], INPUT_SCHEMAS["forecast_polls"])
    plan = fc.forecast_rows(polls, rules)._jdf.queryExecution()
    # The one left is the search for rain phrases.
    assert plan.optimizedPlan().toString().count("exists(") == 1
    assert plan.executedPlan().toString().count("Exchange hashpartitioning") == 1
