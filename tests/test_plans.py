"""Plan checks: jobs stay in the JVM, never form Cartesian products and prune their scans."""

import re

import pytest

from aedes.plans import jobs

# The jobs that write nothing on their way.
PURE_JOBS = [
    "extract_wait_matrix", "extract_wait_cards", "union_wait_feeds", "clean_wait_records", "quarantine_wait_records",
    "latest_waits", "wait_leaderboard", "hourly_wait_trend", "approx_wait_quantiles", "flatten_forecast",
    "quarantine_forecast_rows", "forecast_summary", "region_rain_flags", "validate_requests", "request_regions",
    "tag_peak_band", "travel_time_scenarios", "routing_by_scenario", "recommend_hospitals", "regional_demand_summary",
    "top_request_postcodes", "approx_distinct_postcodes", "flatten_rainfall", "area_districts", "heavy_rain_hours",
    "read_rainfall_range", "daily_rainfall", "flag_catalyst_days", "rainfall_series", "recent_rainfall",
    "read_cluster_features", "dedupe_cluster_features", "cluster_severity_by_snapshot", "primary_roads",
    "explode_localities", "locality_roads", "search_gazetteer", "resolve_localities", "geocode_clusters_simple",
    "cluster_centroids", "probe_points", "buildings_near_probes", "choose_buildings", "geocode_clusters_two_pass",
    "geocode_coverage", "rainfall_dengue_lag", "catalyst_days_by_district", "cluster_case_growth",
]


@pytest.mark.parametrize("name", PURE_JOBS)
def test_plan_is_jvm_only_without_cartesian_products(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct"):
        assert node not in plan, node
    assert "BroadcastNestedLoopJoin" not in plan


def test_request_scan_reads_only_needed_columns(spark, sf0001):
    plan = jobs.recommend_hospitals(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: (struct<request_id[^\n]*)", plan)
    assert schemas and all("channel" not in s and "received_at" not in s for s in schemas)
