"""Refresh chains that validate batches and write the five stored tables, plus dashboard and archive.

Each job takes ``(spark, base_dir)`` and an optional :class:`TableStore`; by
default a fresh store is opened under the session's shared checkpoint folder.
Batches that break a stored-table constraint are quarantined whole and never
reach the table.  Every job returns the rows it stored, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aedes.operators import clusters as cl
from aedes.operators import forecast as fc
from aedes.operators import geocode as gc
from aedes.operators import history as hs
from aedes.operators import rainfall as rf
from aedes.operators import spatial as sp
from aedes.operators import wait_forecast as wf
from aedes.operators import waits as wt
from aedes.plans.jobs import ClusterInputs, Inputs
from aedes.session import materialize
from aedes.sources.schemas import SIMPLE_GEOCODER_COLUMNS, STORED_KEYS, STORED_TABLES, TWO_PASS_GEOCODER_COLUMNS, stored_defaults
from aedes.sources.store import TableStore, constraint_violations
from aedes.sources.tables import ARCHIVE_TIME_FORMAT, ARCHIVED_SOURCES, ArchivedTables, read_archive

WAIT_OUT = ["source_kind", "source_id", "hospital_name", "patients_waiting_count", "doctor_wait_minutes", "wait_time_hrs", "updated_at"]


def _store(spark: SparkSession, store: TableStore | None) -> TableStore:
    return store if store is not None else TableStore.for_run(spark)


# ------------------------------------------------------------------- waits
def refresh_wait_times(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Extract, union, clean and validate waits; append accepted batches; return the appended rows.

    A batch is one page or one feed record; a constraint violation (name over
    100 characters, hours above 99.99) in any of its rows rejects it whole.
    """
    st = _store(spark, store)
    # Quarantine, batch rejection and cleaning all read the extracted rows; extract once.
    raw = materialize(Inputs(spark, base_dir).raw_waits())
    q = wt.quarantine_wait_records(raw)
    st.quarantine("hospital_wait_times", q)
    batch = F.struct("source_kind", "source_id")
    bad = q.where(F.exists("reasons", lambda r: r.isin("hours_overflow", "name_too_long"))).select(batch.alias("b")).distinct()
    accepted = raw.withColumn("b", batch).join(bad, "b", "left_anti").drop("b")
    clean = wt.clean_wait_records(accepted).select(*WAIT_OUT)
    out_path = st.path("_batches", "hospital_wait_times")
    clean.write.mode("overwrite").parquet(out_path)
    appended = spark.read.parquet(out_path)
    count = spark.range(1).select(F.lit(st.append("hospital_wait_times", appended)).cast("long").alias("appended_rows"))
    count.write.mode("append").parquet(st.path("_reports", "hospital_wait_times_appended"))
    st.export_csv("hospital_wait_times", appended)
    return appended


def quarantine_wait_records(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write the wait records that cleaning or validation rejects to the quarantine table and return them."""
    st = _store(spark, store)
    return spark.read.parquet(st.quarantine("hospital_wait_times", wt.quarantine_wait_records(Inputs(spark, base_dir).raw_waits())))


def quarantine_forecast_rows(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write forecast rows that break a constraint to the quarantine table, and list their polls as rejected."""
    st = _store(spark, store)
    rows = spark.read.parquet(st.quarantine("weather_forecast", fc.quarantine_forecast_rows(Inputs(spark, base_dir).forecast_rows())))
    st.quarantine("rejected_forecast_polls", rows.select("poll_id").distinct())
    return rows


def forecast_hospital_waits(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Forecast the last two weeks of hourly waits, each from earlier hours only, and report how far off the forecasts are."""
    st = _store(spark, store)
    trend = materialize(wt.hourly_wait_trend(Inputs(spark, base_dir).clean_waits()))
    forecasts = materialize(wf.forecast_hospital_waits(trend))
    wf.forecast_errors(forecasts).write.mode("overwrite").parquet(st.path("_reports", "wait_forecast_errors"))
    return forecasts.drop("baseline_minutes")


# ---------------------------------------------------------------- rainfall
def refresh_realtime_rainfall(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Upsert live rainfall polls (one batch each, in fetch order) into weather_realtime."""
    st = _store(spark, store)
    i = Inputs(spark, base_dir)
    # The steps below read few columns or few rows each, which Parquet finds without reading the others.
    rows = st.write_batch("weather_realtime", i.rainfall_rows())
    st.quarantine("weather_realtime", rf.rejected_rainfall_polls(rows))
    days = rf.accepted_rainfall_rows(rows).select(F.to_date("recorded_at").alias("day")).distinct()
    final = rf.apply_rainfall_batches(rows, existing=st.read_days("weather_realtime", days))
    table = st.write_days("weather_realtime", final)
    st.export_csv("weather_realtime", rf.accepted_rainfall_rows(rows).select("poll_id", *rf.REALTIME_COLUMNS))
    return table


def refresh_forecast(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Upsert forecast polls (one batch each, in fetch order) into weather_forecast on area_name."""
    st = _store(spark, store)
    rows = materialize(Inputs(spark, base_dir).forecast_rows())
    st.quarantine("weather_forecast", fc.quarantine_forecast_rows(rows))
    final = fc.apply_forecast_batches(rows, existing=st.read("weather_forecast"))
    table = st.write_version("weather_forecast", final)
    st.export_csv("weather_forecast", fc.accepted_forecast_rows(rows).select("poll_id", *fc.FORECAST_COLUMNS))
    return table


def _history_violations(df: DataFrame) -> DataFrame:
    return constraint_violations(df, "weather_history")


def refresh_rain_history(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Area-day totals with catalyst flags, upserted into weather_history as one batch.

    If any row breaks a constraint of the table, the rows at fault go to the
    quarantine and the table stays as it is.
    """
    st = _store(spark, store)
    return _upsert_history(st, Inputs(spark, base_dir).history())


def _upsert_history(st: TableStore, batch: DataFrame) -> DataFrame:
    # The check, the export and the upsert read the batch; compute it once.
    checked = materialize(_history_violations(batch))
    bad = checked.where(F.size("violations") > 0)
    if not bad.isEmpty():
        st.quarantine("weather_history", bad)
        return st.read("weather_history")
    batch = checked.drop("violations")
    st.export_csv("weather_history", batch)
    return st.upsert("weather_history", batch, STORED_KEYS["weather_history"])


def incremental_history_refresh(spark: SparkSession, base_dir: str, store: TableStore | None = None,
                                days_back: int = 60, step_days: int = 7) -> DataFrame:
    """Replay 61-day refreshes ending every ``step_days`` days into weather_history.

    Each window's catalyst flags see only that window's rows (as a real
    refresh would), and a later window overwrites earlier ones, so each
    (area, date) keeps the row of the last window containing it.  All windows
    are computed in one job: every daily row is copied into the windows that
    contain it and flagged within (window, area) partitions.
    """
    st = _store(spark, store)
    i = Inputs(spark, base_dir)
    daily = hs.daily_rainfall(i.t.rain_days)
    # Refreshes end on lo, lo + step, ... and finally on hi; a row belongs to every
    # refresh ending within days_back days after its date.  The window ends are
    # computed per row, so no join is needed.
    bounded = daily.select(
        "*",
        daily.select(F.min("record_date")).scalar().alias("_lo"),
        daily.select(F.max("record_date")).scalar().alias("_hi"),
    )
    offset = F.datediff(F.col("record_date"), F.col("_lo"))
    k_first = F.ceil(offset / F.lit(step_days)).cast("int")
    k_last = F.floor((offset + F.lit(days_back)) / F.lit(step_days)).cast("int")
    ends = F.transform(F.sequence(k_first, k_last), lambda k: F.least(F.date_add(F.col("_lo"), k * step_days), F.col("_hi")))
    in_window = (
        bounded.select("*", F.explode(F.array_distinct(ends)).alias("as_of"))
        .where(F.col("as_of") >= F.col("record_date"))
        .drop("_lo", "_hi")
    )
    per_area = (
        in_window.groupBy("as_of", F.col("station_name").alias("area_name"), "record_date")
        .agg(F.max_by("total_rainfall_mm", "station_id").try_cast("decimal(5,2)").alias("total_rainfall_mm"))
    )
    mm = F.col("total_rainfall_mm")
    w = Window.partitionBy("as_of", "area_name").orderBy("record_date")
    flagged = per_area.select(
        "*",
        F.sum(F.when(mm == 0, 1).otherwise(0)).over(w.rowsBetween(-2, 0)).alias("_dry"),
        F.sum(F.when(mm.between(hs.WET_MIN_MM, hs.WET_MAX_MM), 1).otherwise(0)).over(w.rowsBetween(-5, -3)).alias("_wet"),
        F.count(F.lit(1)).over(w.rowsBetween(-5, 0)).alias("_n"),
    ).withColumn("is_catalyst_day", (F.col("_n") == 6) & (F.col("_dry") == 3) & (F.col("_wet") == 3))
    payload = F.struct(
        "area_name", i.rules.area_district(F.col("area_name")).alias("postal_prefix"), "record_date",
        "total_rainfall_mm", "is_catalyst_day",
    )
    last = flagged.groupBy("area_name", "record_date").agg(F.max_by(payload, "as_of").alias("p")).select("p.*")
    checked = materialize(_history_violations(last))
    st.quarantine("weather_history_replay", checked.where(F.size("violations") > 0))
    return st.upsert("weather_history", checked.where(F.size("violations") == 0).drop("violations"), STORED_KEYS["weather_history"])


# ---------------------------------------------------------------- clusters
def _simple_csv(st: TableStore, simple: DataFrame, name: str) -> DataFrame:
    """Write the 13-column geocoder output (plus snapshot_file) as CSV and read it back as text."""
    cols = ["snapshot_file", *SIMPLE_GEOCODER_COLUMNS]
    path = st.export_csv(name, simple.select(*[F.col(c).cast("string").alias(c) for c in cols]))
    return st.read_csv_text(path, cols)


def clean_geocoded_csv(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    st = _store(spark, store)
    text = _simple_csv(st, ClusterInputs(spark, base_dir).simple(), "dengue_cluster_postal_codes")
    return gc.clean_geocoded(text)


def refresh_dengue_clusters(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Geocode the newest snapshot, clean and grade it, and replace dengue_clusters with it."""
    st = _store(spark, store)
    ci = ClusterInputs(spark, base_dir)
    text = _simple_csv(st, ci.simple(newest_only=True), "dengue_cluster_postal_codes_latest")
    dropped_duplicate_rows(text).write.mode("overwrite").parquet(st.path("_reports", "dengue_clusters_dropped"))
    graded = gc.classify_clusters(text.dropDuplicates(SIMPLE_GEOCODER_COLUMNS))
    st.replace("dengue_clusters", graded)
    return st.read("dengue_clusters")


def dropped_duplicate_rows(text: DataFrame) -> DataFrame:
    """How many exact-duplicate geocoder rows a whole-row distinct drops, per snapshot file."""
    return text.groupBy("snapshot_file").agg(
        (F.count(F.lit(1)) - F.count_distinct(F.struct(*SIMPLE_GEOCODER_COLUMNS))).alias("dropped_rows")
    )


def geocode_clusters_two_pass(spark: SparkSession, base_dir: str, store: TableStore | None = None,
                              fallback: bool = True, max_points: int = 5) -> DataFrame:
    """Two-pass geocoder output, exported as its own 16-column CSV, with a report of its coverage.

    ``max_points`` is how many points of an unresolved polygon are probed for buildings.
    """
    st = _store(spark, store)
    inputs = ClusterInputs(spark, base_dir)
    rows = inputs.two_pass(fallback=fallback, max_points=max_points)
    path = st.path("_batches", "geocode_two_pass")
    rows.write.mode("overwrite").parquet(path)
    out = spark.read.parquet(path)
    sp.geocode_coverage(out, inputs.typed()).write.mode("overwrite").parquet(st.path("_reports", "geocode_coverage"))
    st.export_csv("dengue_cluster_postal_codes_two_pass", out.select("snapshot_file", *TWO_PASS_GEOCODER_COLUMNS))
    return out


# --------------------------------------------------------------- dashboard
def build_dashboard(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write the six dashboard datasets; return one row per dataset with its row count."""
    st = _store(spark, store)
    clusters = refresh_dengue_clusters(spark, base_dir, st)
    by_district = gc.cases_by_district(clusters)
    i = Inputs(spark, base_dir)
    history = st.read("weather_history") if st.exists(st.path("weather_history")) else refresh_rain_history(spark, base_dir, st)
    forecast = st.read("weather_forecast") if st.exists(st.path("weather_forecast")) else refresh_forecast(spark, base_dir, st)
    datasets = {
        "cases_by_district": by_district,
        "top_districts": gc.top_districts(by_district),
        "wait_leaderboard": wt.wait_leaderboard(i.latest_waits()),
        "rainfall_series": hs.rainfall_series(history),
        "recent_rainfall": hs.recent_rainfall(history),
        "forecast_summary": fc.forecast_summary(forecast),
    }
    parts = []
    for name, df in datasets.items():
        path = st.path("dashboard", name)
        df.write.mode("overwrite").parquet(path)
        parts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "rows"))
    return _union(parts)


# ------------------------------------------------------------------- reset
def reset_tables(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Recreate the five stored tables empty; one row per (table, column) of their declared schemas."""
    st = _store(spark, store)
    tables = st.reset()
    rows = []
    for name, df in tables.items():
        declared = {c.name: c for c in STORED_TABLES[name]}
        for pos, field in enumerate(df.schema.fields, start=1):
            c = declared[field.name]
            rows.append((name, pos, field.name, field.dataType.simpleString(), c.nullable, c.max_length))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, nullable boolean, max_length int"
    )


# ----------------------------------------------------------------- archive
def archive_raw_payloads(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Archive every raw row as JSON under source=/snapshot_date=, overwriting only those partitions."""
    st = _store(spark, store)
    t = Inputs(spark, base_dir).t
    root = st.path("archive")
    for source in ARCHIVED_SOURCES:
        df = getattr(t, source)
        if source == "cluster_features":
            day = F.to_date(F.regexp_extract("snapshot_file", r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd")
        else:
            day = F.to_date("fetched_at")
        (
            df.withColumn("snapshot_date", day)
            .withColumn("source", F.lit(source))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("source", "snapshot_date")
            .option("timestampNTZFormat", ARCHIVE_TIME_FORMAT)
            .json(root)
        )
    parts = [
        read_archive(spark, root, source)
        .groupBy(F.lit(source).alias("source"), F.col("snapshot_date").cast("date").alias("snapshot_date"))
        .agg(F.count(F.lit(1)).alias("rows"))
        for source in ARCHIVED_SOURCES
    ]
    return _union(parts)


def _landed_records(i: Inputs, source: str) -> tuple[list[str], DataFrame]:
    """The columns that name a payload of ``source``, and its records."""
    if source == "wait_pages":
        pages = i.t.wait_pages
        return ["page_id"], wt.extract_wait_matrix(pages).select("page_id").unionByName(wt.extract_wait_cards(pages).select("page_id"))
    if source == "rain_polls":
        return ["poll_id"], rf.flatten_rainfall(i.t.rain_polls, i.rules)
    if source == "forecast_polls":
        return ["poll_id"], fc.flatten_forecast(i.t.forecast_polls, i.rules)
    if source == "cluster_features":
        return ["snapshot_file", "feature_pos"], cl.read_cluster_features(i.t.cluster_features)
    days = i.t.rain_days.dropDuplicates(["payload_id"]).where("code = 0").select("payload_id", F.explode("data.readings").alias("r"))
    return ["payload_id"], days.select("payload_id", F.explode("r.data").alias("p")).where(F.col("p.value").isNotNull())


def replay_archive(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Archive all payloads, rebuild the stored tables from the files alone, and count what each day's files gave.

    Waits come back from pages only, since the wait feed is not archived.
    """
    st = _store(spark, store)
    archive_raw_payloads(spark, base_dir, st)
    landed = ArchivedTables(spark, base_dir, st.path("archive"), keep=st.write_batch)
    for refresh in (refresh_wait_times, refresh_realtime_rainfall, refresh_forecast, refresh_rain_history, refresh_dengue_clusters):
        refresh(spark, landed, st)
    i, parts = Inputs(spark, landed), []
    for source in ARCHIVED_SOURCES:
        key, records = _landed_records(i, source)
        payloads = landed.landed(source).select(*key, "snapshot_date").distinct()
        given = payloads.join(records.groupBy(*key).agg(F.count(F.lit(1)).alias("n")), key, "left")
        parts.append(given.groupBy(F.lit(source).alias("source"), F.col("snapshot_date").cast("date").alias("snapshot_date")).agg(
            F.count(F.lit(1)).alias("payloads"), F.coalesce(F.sum("n"), F.lit(0)).alias("records"), F.count_if(F.col("n").isNull()).alias("empty_payloads")))
    return _union(parts)


def restore_stored_tables(spark: SparkSession, base_dir: str, store: TableStore | None = None,
                          load_time: str = "2026-09-01 00:00:00") -> DataFrame:
    """Fill the stored tables, export them as CSV, empty them and load the files back; report each column's values.

    Missing values take the defaults of ``schemas.stored_defaults``, with
    ``load_time`` for times.
    """
    st = _store(spark, store)
    full_refresh(spark, base_dir, st)
    exports = {name: st.export_table(name) for name in STORED_TABLES}
    st.reset()
    parts = []
    for name, path in exports.items():
        found = st.write_batch(f"{name}_export", st.read_export(name, path))
        defaults = stored_defaults(name, load_time)
        loaded = st.write_version(name, found.select(
            *[F.coalesce(c, defaults[c]).alias(c) if c in defaults else F.col(c) for c in found.columns]))
        missing = found.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in found.columns])
        distinct = loaded.agg(*[F.count_distinct(c).alias(f"d_{c}") for c in loaded.columns])
        counts = {**missing.first().asDict(), **distinct.first().asDict()}
        parts += [(name, c, counts["rows"], counts[c] if c in defaults else 0, 0 if c in defaults else counts[c], counts[f"d_{c}"]) for c in found.columns]
    return spark.createDataFrame(parts, "table_name string, column_name string, rows bigint, defaulted bigint, nulls bigint, distinct_values bigint")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------ full refresh
def full_refresh(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Run the five refresh chains into one store; one row per stored table with its row count."""
    st = _store(spark, store)
    refresh_wait_times(spark, base_dir, st)
    refresh_realtime_rainfall(spark, base_dir, st)
    refresh_forecast(spark, base_dir, st)
    refresh_rain_history(spark, base_dir, st)
    refresh_dengue_clusters(spark, base_dir, st)
    parts = [st.read(t).select(F.lit(t).alias("table_name")).groupBy("table_name").count() for t in STORED_TABLES]
    return _union(parts).withColumnRenamed("count", "rows")


def cases_by_district(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    return gc.cases_by_district(refresh_dengue_clusters(spark, base_dir, store))


def top_districts(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    return gc.top_districts(cases_by_district(spark, base_dir, store))
