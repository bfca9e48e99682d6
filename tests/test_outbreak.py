"""Rain and later dengue surges: hand-computed lags, and counts against direct ones."""

import datetime as dt

import pytest

from aedes.functions.rules import RuleBook
from aedes.operators import outbreak as ob
from aedes.plans import jobs

RULES = [("postal_sector", 1, "56", "Ang Mo Kio"), ("postal_sector", 2, "46", "Bedok"), ("area_district", 1, "ang mo", "D20"), ("area_district", 2, "bedok", "D16")]


def test_lags_by_hand(spark):
    rules = RuleBook.from_table(spark.createDataFrame(RULES, "rule_set string, priority int, pattern string, value string"))
    first = dt.date(2026, 7, 5)
    day = lambda weeks, days=0: first + dt.timedelta(weeks=weeks, days=days)
    typed = spark.createDataFrame([(f"s{k}", day(k)) for k in range(4)], "snapshot_file string, snapshot_date date")
    # D20 has 10, 30, 0 (no cluster) and 5 cases; D16 appears once; a cluster without a postal code counts nowhere.
    simple = spark.createDataFrame(
        [("s0", "56", 4), ("s0", "56", 6), ("s1", "56", 30), ("s3", "56", 5), ("s2", "46", 7), ("s1", "", 99)],
        "snapshot_file string, POSTAL_PREFIX string, CASE_SIZE int")
    # The week that counts for snapshot k at lag 4 ends on day(k - 4): its last and first days count, the day before does not.
    rain = [("D20", day(-3), "8.00"), ("D20", day(-3, -6), "2.00"), ("D20", day(-3, -7), "50.00"), ("D20", day(-2), "1.00"), ("D20", day(-1), "3.00"), ("D20", day(-1), None)]
    history = spark.createDataFrame(rain, "postal_prefix string, record_date date, mm string").selectExpr(
        "postal_prefix", "record_date", "cast(mm as decimal(5,2)) total_rainfall_mm")
    got = {(r[0], r[1]): tuple(r)[2:] for r in ob.rainfall_dengue_lag(history, simple, typed, rules).collect()}
    assert set(got) == {(d, lag) for d in ("D20", "D16") for lag in range(4, 9)}
    # Pairs of rain and surge: (5, 20), (1, -30), (3, 5).
    assert got["D20", 4] == pytest.approx((3, 3.0, -5 / 3, 50 * 2 / (8 * (20**2 + 30**2 + 5**2 - 3 * (5 / 3) ** 2)) ** 0.5))
    assert got["D20", 6] == (2, 27.5, -12.5, None)
    assert got["D20", 8] == got["D16", 4] == (0, None, None, None)


def test_catalyst_days_and_cluster_growth_match_direct_counts(spark, sf001):
    hist = jobs.Inputs(spark, sf001).history().collect()
    expect = {}
    for r in hist:
        wk = r.record_date - dt.timedelta(days=r.record_date.weekday())
        e = expect.setdefault((r.postal_prefix, wk), [set(), 0, 0])
        e[0].add(r.area_name)
        e[1] += 1
        e[2] += int(r.is_catalyst_day)
    got = {(r.postal_district, r.week): [r.areas, r.area_days, r.catalyst_days] for r in jobs.catalyst_days_by_district(spark, sf001).collect()}
    assert got == {k: [len(v[0]), v[1], v[2]] for k, v in expect.items()}

    typed = jobs.ClusterInputs(spark, sf001).typed().collect()
    cases = {}
    for r in typed:
        if r.object_id is not None:
            cases[(r.object_id, r.snapshot_date)] = cases.get((r.object_id, r.snapshot_date), 0) + r.case_size
    growth = {(r.object_id, r.snapshot_date): (r.cases, r.new_cases, r.snapshots_seen) for r in jobs.cluster_case_growth(spark, sf001).collect()}
    for oid in {k[0] for k in cases}:
        days = sorted(d for o, d in cases if o == oid)
        for n, d in enumerate(days):
            prev = cases[(oid, days[n - 1])] if n else None
            assert growth[(oid, d)] == (cases[(oid, d)], None if prev is None else cases[(oid, d)] - prev, n + 1)
