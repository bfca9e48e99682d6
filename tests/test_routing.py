"""Routing: request validation, peak bands, travel scenarios and recommendations."""

import datetime as dt
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F

from aedes.functions.rules import RuleBook
from aedes.operators import routing as rt
from aedes.plans import jobs
from tests.conftest import rows


@pytest.mark.parametrize(
    "hhmmss,factor",
    [("07:29:59", 1.00), ("07:30:00", 1.30), ("09:30:59", 1.30), ("09:31:00", 1.00),
     ("17:30:00", 1.35), ("20:00:59", 1.35), ("20:01:00", 1.00)],
)
def test_peak_band_bounds(spark, hhmmss, factor):
    ts = dt.datetime.fromisoformat(f"2026-05-02T{hhmmss}")
    df = spark.createDataFrame([(1, "123456", ts)], "request_id bigint, postal_code string, request_ts timestamp_ntz")
    assert rt.tag_peak_band(df).first().peak_factor == factor


@pytest.mark.parametrize(
    "base,rain,peak,travel,within",
    [(15.0, False, 1.35, 23.2, True), (20.0, False, 1.35, 30.0, True), (18.0, True, 1.30, 31.1, False)],
)
def test_adjusted_travel(spark, base, rain, peak, travel, within):
    df = spark.createDataFrame([(base, rain, peak)], "b double, r boolean, p double")
    t, w = rt.adjusted_travel(F.col("b"), F.col("r"), F.col("p"))
    got = df.select(t.alias("t"), w.alias("w"), rt.delay_factors(F.col("r"), F.col("p")).alias("f")).first()
    assert (got.t, got.w) == (travel, within)
    assert got.f == (["Rain Congestion (+20%)"] if rain else []) + [
        {1.30: "Peak Hour Traffic (30%)", 1.35: "Peak Hour Traffic (35%)"}[peak]
    ]


def test_validation_and_regions(spark):
    reqs = spark.createDataFrame(
        [(1, " 560123\t"), (2, "740000"), (3, "5"), (4, "１２３４５６"), (5, None), (6, "56 0123"), (6, "56 0123"),
         (7, "NIL"), (8, "0912345")],
        "request_id bigint, postal_code string",
    )
    rules = RuleBook.from_table(
        spark.createDataFrame([("postal_sector", 1, "56", "Ang Mo Kio")], "rule_set string, priority int, pattern string, value string")
    )
    v = rt.validate_requests(reqs)
    assert rows(v, "request_id", "is_valid") == [(1, True), (2, True), (3, False), (4, False), (5, False), (6, False),
                                                 (7, False), (8, False)]
    assert rows(rt.request_regions(v, rules), "request_id", "region") == [(1, "Ang Mo Kio"), (2, "Central Area")]


def _round1(x: float) -> float:
    return float(Decimal(repr(x)).quantize(Decimal("0.1"), rounding=ROUND_HALF_EVEN))


def test_recommendations_equal_per_request_ranking(spark, sf001):
    """Scenario ranking shared by requests equals ranking every request on its own."""
    i = jobs.Inputs(spark, sf001)
    got = {(r.request_id, r.rank): r for r in i.recommendations().collect()}
    latest = [r.asDict() for r in i.latest_waits().collect()]
    base = {r.hospital_name: r.base_travel_minutes for r in i.t.hospitals.collect()}
    flags = {r.region: r.will_rain for r in i.rain_flags().collect()}
    reqs = rt.routable_requests(i.t.requests, i.rules).collect()
    assert reqs, "the table must hold routable requests"
    for r in reqs:
        rain = flags.get(r.region, False)
        scored = []
        for h in latest:
            raw = base.get(h["hospital_name"], 20.0) * ((1.2 if rain else 1.0) * r.peak_factor) + 3
            wait = int(float(h["wait_time_hrs"]) * 60 // 1)
            scored.append((_round1(raw) + wait, h["hospital_name"], _round1(raw), wait, raw <= 30))
        scored.sort()
        for k, (total, name, travel, wait, within) in enumerate(scored[:3], start=1):
            g = got[(r.request_id, k)]
            assert (g.hospital_name, g.travel_minutes, g.wait_minutes, g.total_minutes, g.within_30, g.will_rain) == (
                name, travel, wait, total, within, rain)
    assert len({k[0] for k in got}) == len(reqs)


def test_recommendation_plan_has_no_python_or_cartesian_nodes(spark, sf001):
    plan = jobs.recommend_hospitals(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
