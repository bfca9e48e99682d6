"""Stored-table semantics, refresh chains and streaming equivalence with the batch jobs."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from aedes.plans import jobs, refresh
from aedes.sources import tables
from aedes.sources.store import TableStore
from tests.conftest import rows

BATCH_BYTES = tables.BATCH_BYTES


@pytest.fixture()
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="aedes-store-test-"))


def test_upsert_is_idempotent_and_keeps_absent_keys(spark, store):
    schema = "area_name string, postal_prefix string, forecast_text string, will_rain boolean, updated_at timestamp_ntz"
    first = spark.createDataFrame([("A", "D01", "Fair", False, None), ("B", "D01", "Rain", False, None)], schema)
    second = spark.createDataFrame([("B", "D02", "Showers", True, None)], schema)
    store.upsert("weather_forecast", first, ["area_name"])
    once = rows(store.upsert("weather_forecast", second, ["area_name"]))
    twice = rows(store.upsert("weather_forecast", second, ["area_name"]))
    assert once == twice == [("A", "D01", "Fair", False, None), ("B", "D02", "Showers", True, None)]


def test_replace_with_empty_leaves_old_table_and_append_counts(spark, store):
    schema = "postal_district string, location_name string, case_count int, cluster_severity string, report_month string"
    assert store.replace("dengue_clusters", spark.createDataFrame([("D80", "x", 3, "Low", "2026-08")], schema))
    assert not store.replace("dengue_clusters", spark.createDataFrame([], schema))
    assert store.read("dengue_clusters").count() == 1
    waits = "hospital_name string, patients_waiting_count int, doctor_wait_minutes int, wait_time_hrs decimal(4,2), updated_at timestamp_ntz"
    assert store.append("hospital_wait_times", spark.createDataFrame([("H", 1, 10, None, None)], waits)) == 1
    assert store.append("hospital_wait_times", spark.createDataFrame([], waits)) == 0
    assert store.read("hospital_wait_times").count() == 1
    store.reset()
    assert all(store.read(t).count() == 0 for t in ("hospital_wait_times", "dengue_clusters"))


def test_refresh_forecast_twice_gives_same_table(spark, sf001, store):
    a = rows(refresh.refresh_forecast(spark, sf001, store))
    b = rows(refresh.refresh_forecast(spark, sf001, store))
    assert a == b and a == rows(jobs.Inputs(spark, sf001).forecast_table())


def test_archive_round_trip(spark, sf001, store):
    counts = {(r.source, r.snapshot_date): r.rows for r in refresh.archive_raw_payloads(spark, sf001, store).collect()}
    again = {(r.source, r.snapshot_date): r.rows for r in refresh.archive_raw_payloads(spark, sf001, store).collect()}
    assert counts == again
    back = refresh.read_archive(spark, store.path("archive"), "forecast_polls").drop("snapshot_date")
    orig = jobs.Inputs(spark, sf001).t.forecast_polls
    assert back.count() == orig.count() == sum(v for (s, _), v in counts.items() if s == "forecast_polls")
    assert back.exceptAll(orig).count() == 0


@pytest.fixture(scope="module")
def split_tables(sf001):
    """The stream source tables split into several files, so streams run several micro-batches."""
    out = tempfile.mkdtemp(prefix="aedes-split-")
    for name, key in [("wait_feed", "ingest_seq"), ("rain_polls", "poll_id"), ("forecast_polls", "poll_id"), ("requests", "request_id")]:
        t = pq.read_table(f"{sf001}/{name}.parquet").sort_by(key)
        os.makedirs(f"{out}/{name}.parquet")
        step = max(1, t.num_rows // 4 + 1)
        for k in range(0, t.num_rows, step):
            pq.write_table(t.slice(k, step), f"{out}/{name}.parquet/part-{k:08d}.parquet")
    for name in ["wait_pages", "hospitals", "lookup_rules", "gazetteer", "rain_days", "cluster_features"]:
        os.symlink(f"{sf001}/{name}.parquet", f"{out}/{name}.parquet")
    return out


def test_incremental_history_equals_sequential_refreshes(spark, sf001, store):
    daily = [r.asDict() for r in jobs.daily_rainfall(spark, sf001).collect()]
    lo = min(r["record_date"] for r in daily)
    hi = max(r["record_date"] for r in daily)
    ends, k = [], 0
    while lo + dt.timedelta(days=7 * k) < hi:
        ends.append(lo + dt.timedelta(days=7 * k))
        k += 1
    ends.append(hi)
    table = {}
    for end in ends:
        window = [r for r in daily if end - dt.timedelta(days=60) <= r["record_date"] <= end]
        best = {}
        for r in window:
            key = (r["station_name"], r["record_date"])
            if key not in best or r["station_id"] > best[key]["station_id"]:
                best[key] = r
        by_area = {}
        for (area, day), r in best.items():
            by_area.setdefault(area, []).append((day, r["total_rainfall_mm"]))
        for area, series in by_area.items():
            series.sort()
            for i, (day, mm) in enumerate(series):
                flag = i >= 5 and all(x == 0 for _, x in series[i - 2:i + 1]) and all(2 <= x <= 10 for _, x in series[i - 5:i - 2])
                table[(area, day)] = (mm, flag)
    got = {(r.area_name, r.record_date): (r.total_rainfall_mm, r.is_catalyst_day)
           for r in refresh.incremental_history_refresh(spark, sf001, store).collect()}
    assert got == table


def test_constraint_violations_follow_declared_schema(spark):
    from aedes.sources.store import constraint_violations

    df = spark.createDataFrame(
        [(None, "D01", "x", True, None), ("A" * 101, "D0123456789", None, None, None), ("ok", None, "Fair", False, None)],
        "area_name string, postal_prefix string, forecast_text string, will_rain boolean, updated_at timestamp_ntz",
    )
    got = [r.violations for r in constraint_violations(df, "weather_forecast").collect()]
    assert got == [["area_name_null"], ["area_name_too_long", "postal_prefix_too_long", "forecast_text_null", "will_rain_null"], []]
    hist = spark.createDataFrame([("a", None, dt.date(2026, 5, 1), 1234.5, None)],
                                 "area_name string, postal_prefix string, record_date date, total_rainfall_mm double, is_catalyst_day boolean")
    assert constraint_violations(hist, "weather_history").first().violations == ["total_rainfall_mm_out_of_range"]


def test_realtime_refresh_touches_only_its_days_and_is_idempotent(spark, sf001, store):
    first = rows(refresh.refresh_realtime_rainfall(spark, sf001, store))
    again = rows(refresh.refresh_realtime_rainfall(spark, sf001, store))
    assert first == again == rows(jobs.Inputs(spark, sf001).realtime_table())
    history = rows(refresh.refresh_rain_history(spark, sf001, store))
    assert history == rows(refresh.refresh_rain_history(spark, sf001, store))
    store.reset(["weather_realtime"])
    assert store.read("weather_realtime").count() == 0


def test_one_bad_row_rejects_the_whole_history_batch(spark, store):
    schema = "area_name string, postal_prefix string, record_date date, total_rainfall_mm decimal(5,2), is_catalyst_day boolean"
    day = dt.date(2026, 5, 1)
    good = [("Bedok", "D16", day, Decimal("1.50"), False), ("Yishun", None, day, Decimal("0.00"), True)]
    bad = [("Bedok", "D16", day, Decimal("9.00"), False), ("x" * 101, "D01", day, Decimal("1.00"), False)]
    assert rows(refresh._upsert_history(store, spark.createDataFrame(bad, schema))) == []
    assert rows(refresh._upsert_history(store, spark.createDataFrame(good, schema))) == sorted(good, key=repr)
    assert rows(refresh._upsert_history(store, spark.createDataFrame(bad, schema))) == sorted(good, key=repr)


def test_a_day_is_written_to_few_files(spark, tmp_path):
    """Without gathering its rows, each of the 16 parts would write a file for every day."""
    hours = spark.range(0, 240, 1, 16).selectExpr("'Bedok' area_name", "'D16' postal_prefix", "1.0 reading_value", "false is_heavy_rain",
                                                  "timestamp_ntz'2026-05-01 00:00:00' + make_dt_interval(0, cast(id * 7 % 240 as int)) recorded_at")
    table = TableStore(spark, str(tmp_path)).write_version("weather_realtime", hours)
    assert table.count() == 240 and len(table.inputFiles()) == 10


def test_batches_of_one_name_are_stored_apart(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    first = store.write_batch("waits", spark.createDataFrame([("a", 1)], "name string, n int"))
    second = store.write_batch("waits", spark.createDataFrame([("b", None)], "name string, n int"))
    assert rows(first) == [("a", 1)]
    assert rows(second) == [("b", None)]
