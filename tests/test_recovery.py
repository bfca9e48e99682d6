"""Recovery of the stored tables from archived payloads and from CSV exports."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from aedes.plans import refresh
from aedes.plans.jobs import Inputs
from aedes.sources.store import TableStore
from aedes.sources.tables import ArchivedTables
from tests.conftest import rows


@pytest.fixture()
def stores(spark):
    return [TableStore(spark, tempfile.mkdtemp(prefix="aedes-recovery-")) for _ in range(2)]


def test_tables_rebuilt_from_the_archive_equal_the_originals(spark, sf0001, stores):
    replayed, direct = stores
    report = refresh.replay_archive(spark, sf0001, replayed).collect()
    refresh.full_refresh(spark, sf0001, direct)
    for table in ("weather_realtime", "weather_forecast", "weather_history", "dengue_clusters"):
        assert rows(replayed.read(table)) == rows(direct.read(table)), table
    i = Inputs(spark, sf0001)
    pages = i.clean_waits().where("source_kind <> 'feed'").select(*replayed.read("hospital_wait_times").columns)
    assert rows(replayed.read("hospital_wait_times")) == rows(pages)

    total = lambda source, column: sum(r[column] for r in report if r["source"] == source)
    assert total("wait_pages", "payloads") == i.t.wait_pages.count()
    assert total("rain_polls", "payloads") == i.t.rain_polls.select("poll_id").distinct().count()
    days = {r["payload_id"]: r for r in i.t.rain_days.collect()}.values()
    points = [sum(p["value"] is not None for g in (r["data"]["readings"] or []) for p in (g["data"] or [])) if r["code"] == 0 and r["data"] else 0 for r in days]
    assert (total("rain_days", "payloads"), total("rain_days", "records"), total("rain_days", "empty_payloads")) == (len(points), sum(points), points.count(0))


def test_any_text_survives_export_and_load(spark, stores):
    store, at = stores[0], dt.datetime(2026, 5, 1, 8, 0, 0, 123)
    texts = ["", " ", "\\N", "\\\\N", "\\r", "\r", "\\\r\n\\", 'say "hi"', '"', ",", "a\n\nb\r\nc", "\t x ", "#", "NULL", "é ", None]
    data = [(t, t, n, None if n % 2 else "High", "2026-05") for n, t in enumerate(texts)] + [(None, None, None, None, None)] * 2
    store.write_version("dengue_clusters", spark.createDataFrame(data, store.empty("dengue_clusters").schema))
    waits = [("A", 1, None, Decimal("1.50"), at), ("A", 1, None, Decimal("1.50"), at), ("B", None, 3, Decimal("0.00"), None)]
    store.write_version("hospital_wait_times", spark.createDataFrame(waits, store.empty("hospital_wait_times").schema))
    for table in ("dengue_clusters", "hospital_wait_times", "weather_forecast"):
        assert rows(store.read_export(table, store.export_table(table))) == rows(store.read(table)), table


def test_restored_tables_equal_the_exported_ones_with_defaults(spark, sf0001, stores):
    restored, direct = stores
    report = {(r[0], r[1]): tuple(r)[2:] for r in refresh.restore_stored_tables(spark, sf0001, restored).collect()}
    refresh.full_refresh(spark, sf0001, direct)
    waits = direct.read("hospital_wait_times")
    expected = waits.withColumn("updated_at", F.coalesce("updated_at", F.lit("2026-09-01 00:00:00").cast("timestamp_ntz")))
    assert rows(restored.read("hospital_wait_times")) == rows(expected)
    assert rows(restored.read("weather_history")) == rows(direct.read("weather_history"))
    missing = waits.where("updated_at is null").count()
    assert missing and report["hospital_wait_times", "updated_at"] == (waits.count(), missing, 0, expected.select("updated_at").distinct().count())


def test_each_archived_source_is_parsed_once(spark, sf0001, stores):
    refresh.archive_raw_payloads(spark, sf0001, stores[0])
    parsed = []
    landed = ArchivedTables(spark, sf0001, stores[0].path("archive"), keep=lambda name, df: parsed.append(name) or df)
    assert landed.forecast_polls.count() == landed.landed("forecast_polls").count() == Inputs(spark, sf0001).t.forecast_polls.count()
    assert parsed == ["forecast_polls"]
