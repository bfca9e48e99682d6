"""Table jobs: each function reads the raw tables under ``base_dir`` and returns a DataFrame.

These are the entry points a scheduler (or the command line in
``aedes.plans.cli``) calls.  Every job reads whole tables with explicit schemas
and builds one lazy plan from the operators in :mod:`aedes.operators`; jobs
that store results write them through :mod:`aedes.sources.store` first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aedes.functions.rules import RuleBook
from aedes.operators import asof
from aedes.operators import clusters as cl
from aedes.operators import forecast as fc
from aedes.operators import geocode as gc
from aedes.operators import history as hs
from aedes.operators import outbreak as ob
from aedes.operators import proximity as px
from aedes.operators import rainfall as rf
from aedes.operators import routing as rt
from aedes.operators import spatial as sp
from aedes.operators import waits as wt
from aedes.session import materialize
from aedes.sources.tables import Tables


class Inputs:
    """Raw tables of one base directory plus the compiled rule book."""

    def __init__(self, spark: SparkSession, base_dir: str | Tables):
        self.spark = spark
        self.t = base_dir if isinstance(base_dir, Tables) else Tables(spark, base_dir)
        self._rules: RuleBook | None = None

    @property
    def rules(self) -> RuleBook:
        if self._rules is None:
            self._rules = RuleBook.from_table(self.t.lookup_rules)
        return self._rules

    # ---- hospital waits
    def raw_waits(self) -> DataFrame:
        pages = self.t.wait_pages
        return wt.union_wait_feeds(wt.extract_wait_matrix(pages), wt.extract_wait_cards(pages), self.t.wait_feed)

    def clean_waits(self) -> DataFrame:
        return wt.clean_wait_records(self.raw_waits())

    def latest_waits(self) -> DataFrame:
        return wt.latest_waits(self.clean_waits())

    # ---- forecasts
    def forecast_rows(self) -> DataFrame:
        return fc.forecast_rows(self.t.forecast_polls, self.rules)

    def forecast_table(self) -> DataFrame:
        return fc.apply_forecast_batches(self.forecast_rows())

    def rain_flags(self) -> DataFrame:
        return fc.region_rain_flags(self.forecast_table(), self.rules)

    # ---- rainfall
    def rainfall_rows(self) -> DataFrame:
        return rf.rainfall_rows(self.t.rain_polls, self.rules)

    def realtime_table(self) -> DataFrame:
        return rf.apply_rainfall_batches(self.rainfall_rows())

    def history(self) -> DataFrame:
        return hs.flag_catalyst_days(hs.daily_rainfall(self.t.rain_days), self.rules)

    # ---- routing
    def scenarios(self) -> DataFrame:
        return rt.travel_time_scenarios(self.latest_waits(), self.t.hospitals)

    def ranked(self) -> DataFrame:
        return rt.rank_hospitals_by_scenario(self.latest_waits(), self.t.hospitals)

    def recommendations(self) -> DataFrame:
        return rt.recommend_hospitals(self.t.requests, self.rain_flags(), self.ranked(), self.rules)


# ----------------------------------------------------------------- wait jobs
def extract_wait_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return wt.extract_wait_matrix(Inputs(spark, base_dir).t.wait_pages)


def extract_wait_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    return wt.extract_wait_cards(Inputs(spark, base_dir).t.wait_pages)


def union_wait_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).raw_waits()


def clean_wait_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).clean_waits()


def quarantine_wait_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return wt.quarantine_wait_records(Inputs(spark, base_dir).raw_waits())


def latest_waits(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).latest_waits()


def wait_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    return wt.wait_leaderboard(Inputs(spark, base_dir).latest_waits())


def hourly_wait_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return wt.hourly_wait_trend(Inputs(spark, base_dir).clean_waits())


def approx_wait_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return wt.approx_wait_quantiles(Inputs(spark, base_dir).clean_waits())


# ------------------------------------------------------------- forecast jobs
def flatten_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return fc.flatten_forecast(i.t.forecast_polls, i.rules)


def quarantine_forecast_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return fc.quarantine_forecast_rows(Inputs(spark, base_dir).forecast_rows())


def forecast_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return fc.forecast_summary(Inputs(spark, base_dir).forecast_table())


def region_rain_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).rain_flags()


# -------------------------------------------------------------- routing jobs
def validate_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return rt.validate_requests(Inputs(spark, base_dir).t.requests)


def request_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return rt.request_regions(rt.validate_requests(i.t.requests), i.rules)


def tag_peak_band(spark: SparkSession, base_dir: str) -> DataFrame:
    return rt.tag_peak_band(Inputs(spark, base_dir).t.requests)


def travel_time_scenarios(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).scenarios()


def routing_by_scenario(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).ranked().drop("factors")


def recommend_hospitals(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).recommendations()


def regional_demand_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return rt.regional_demand_summary(Inputs(spark, base_dir).recommendations())


def top_request_postcodes(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    return rt.top_request_postcodes(rt.validate_requests(Inputs(spark, base_dir).t.requests), k)


def approx_distinct_postcodes(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return rt.approx_distinct_postcodes(rt.validate_requests(i.t.requests), i.rules)


# -------------------------------------------------------------- rainfall jobs
def flatten_rainfall(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return rf.flatten_rainfall(i.t.rain_polls, i.rules)


def area_districts(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    names = rf.payload_area_names(i.t.rain_polls, i.t.rain_days, i.t.forecast_polls)
    return rf.area_districts(names, i.rules)


def heavy_rain_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return rf.heavy_rain_hours(Inputs(spark, base_dir).realtime_table())


def read_rainfall_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return hs.read_rainfall_range(Inputs(spark, base_dir).t.rain_days)


def daily_rainfall(spark: SparkSession, base_dir: str) -> DataFrame:
    return hs.daily_rainfall(Inputs(spark, base_dir).t.rain_days)


def flag_catalyst_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).history()


def rainfall_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return hs.rainfall_series(Inputs(spark, base_dir).history())


def recent_rainfall(spark: SparkSession, base_dir: str) -> DataFrame:
    return hs.recent_rainfall(Inputs(spark, base_dir).history())


# --------------------------------------------------------------- cluster jobs
class ClusterInputs(Inputs):
    """Cluster features and the gazetteer searches derived from them."""

    def typed(self, newest_only: bool = False) -> DataFrame:
        features = self.t.cluster_features
        if newest_only:
            features = features.where(F.col("snapshot_file") == features.select(F.max("snapshot_file")).scalar())
        return cl.read_cluster_features(features)

    def exploded(self) -> DataFrame:
        return cl.explode_localities(self.t.cluster_features)

    def search(self, simple_only: bool = False) -> DataFrame:
        queries = gc.simple_queries(self.typed())
        if not simple_only:
            queries = queries.unionByName(self.exploded().select("query"))
        return gc.search_gazetteer(queries, self.t.gazetteer, self.rules)

    def simple(self, newest_only: bool = False) -> DataFrame:
        typed = self.typed(newest_only)
        found = gc.search_gazetteer(gc.simple_queries(typed), self.t.gazetteer, self.rules)
        return gc.geocode_clusters_simple(typed, found, self.rules)

    def resolved(self) -> DataFrame:
        exploded = self.exploded()
        return gc.resolve_localities(exploded, gc.search_gazetteer(exploded.select("query"), self.t.gazetteer, self.rules), self.rules)

    def roads(self) -> DataFrame:
        return cl.locality_roads(self.exploded(), self.rules)

    def centroids(self) -> DataFrame:
        return cl.cluster_centroids(self.typed())

    def probes(self, max_points: int = 5) -> DataFrame:
        return cl.probe_points(self.centroids(), max_points)

    def hits(self) -> DataFrame:
        return sp.buildings_near_probes(self.probes(), self.t.gazetteer)

    def buildings(self, resolved: DataFrame, max_points: int = 5) -> DataFrame:
        unresolved = sp.unresolved_features(self.t.cluster_features, resolved)
        probes = self.probes(max_points).join(unresolved, cl.FEATURE_KEY, "left_semi")
        hits = sp.buildings_near_probes(probes, self.t.gazetteer)
        return sp.choose_buildings(unresolved, hits, probes, self.t.gazetteer, self.roads())

    def two_pass(self, fallback: bool = True, max_points: int = 5) -> DataFrame:
        # The text pass feeds both the output rows and the choice of clusters
        # for the second pass; computing it once keeps the search out of both.
        resolved = materialize(self.resolved()) if fallback else self.resolved()
        buildings = self.buildings(resolved, max_points) if fallback else None
        return sp.geocode_clusters_two_pass(self.t.cluster_features, resolved, buildings)


def read_cluster_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return ClusterInputs(spark, base_dir).typed().drop("properties")


def dedupe_cluster_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return cl.dedupe_cluster_features(ClusterInputs(spark, base_dir).t.cluster_features)


def cluster_severity_by_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return cl.cluster_severity_by_snapshot(ClusterInputs(spark, base_dir).typed())


def primary_roads(spark: SparkSession, base_dir: str) -> DataFrame:
    return cl.primary_roads(ClusterInputs(spark, base_dir).typed())


def explode_localities(spark: SparkSession, base_dir: str) -> DataFrame:
    return ClusterInputs(spark, base_dir).exploded()


def locality_roads(spark: SparkSession, base_dir: str) -> DataFrame:
    return ClusterInputs(spark, base_dir).roads()


def search_gazetteer(spark: SparkSession, base_dir: str) -> DataFrame:
    return ClusterInputs(spark, base_dir).search()


def resolve_localities(spark: SparkSession, base_dir: str) -> DataFrame:
    return ClusterInputs(spark, base_dir).resolved()


def geocode_clusters_simple(spark: SparkSession, base_dir: str) -> DataFrame:
    return ClusterInputs(spark, base_dir).simple()


def cluster_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    return ClusterInputs(spark, base_dir).centroids().drop("ring")


def probe_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return ClusterInputs(spark, base_dir).probes()


def buildings_near_probes(spark: SparkSession, base_dir: str) -> DataFrame:
    return ClusterInputs(spark, base_dir).hits()


def choose_buildings(spark: SparkSession, base_dir: str) -> DataFrame:
    ci = ClusterInputs(spark, base_dir)
    return ci.buildings(materialize(ci.resolved()))


def geocode_clusters_two_pass(spark: SparkSession, base_dir: str) -> DataFrame:
    return ClusterInputs(spark, base_dir).two_pass()


def geocode_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    ci = ClusterInputs(spark, base_dir)
    return sp.geocode_coverage(ci.two_pass(), ci.typed())


# ------------------------------------------------------------ point-in-time
def recommend_hospitals_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    clean = materialize(i.clean_waits())
    return asof.recommend_hospitals_asof(i.t.requests, clean, i.forecast_rows(), i.t.hospitals, i.rules)


def routing_time_saved(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    clean = materialize(i.clean_waits())
    return asof.routing_time_saved(i.t.requests, clean, i.forecast_rows(), i.t.hospitals, i.rules)


# ---------------------------------------------------------------- outbreak
def rainfall_dengue_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    ci = ClusterInputs(spark, base_dir)
    return ob.rainfall_dengue_lag(ci.history(), materialize(ci.simple()), ci.typed(), ci.rules)


def catalyst_days_by_district(spark: SparkSession, base_dir: str) -> DataFrame:
    return ob.catalyst_days_by_district(Inputs(spark, base_dir).history())


def cluster_case_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return ob.cluster_case_growth(ClusterInputs(spark, base_dir).typed())


def outbreak_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    return px.outbreak_zones(ClusterInputs(spark, base_dir).typed())


def request_cluster_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    ci = ClusterInputs(spark, base_dir)
    return px.request_cluster_exposure(ci.t.requests, ci.t.gazetteer, ci.typed())
