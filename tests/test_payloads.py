"""Landed payload files read into the table layouts the jobs use."""

import json
import tempfile
from pathlib import Path

from aedes.operators import clusters as cl
from aedes.sources.payloads import read_forecast_payloads, read_geojson_features, read_rainfall_payloads


def test_geojson_collection_to_feature_rows(spark):
    folder = Path(tempfile.mkdtemp(prefix="aedes-geojson-"))
    doc = {
        "type": "FeatureCollection",
        "name": "clusters",
        "features": [
            {"type": "Feature", "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [2, 0], [2, 2], [0, 2], [0, 0]]]},
             "properties": {"OBJECTID": "1", "LOCALITY": "Senja Cl (Blk 647A, 647B)", "CASE_SIZE": "12", "SHAPE.AREA": "1.5"}},
            {"type": "Feature", "geometry": {"type": "MultiPolygon", "coordinates": [[[[0, 0], [1, 0], [1, 1], [0, 0]]]]},
             "properties": {"OBJECTID": "2", "name": "Lilac Dr", "case_size": "3"}},
        ],
    }
    (folder / "clusters_2026-08-18.geojson").write_text(json.dumps(doc, indent=2))
    feats = read_geojson_features(spark, str(folder))
    typed = {r.feature_pos: r for r in cl.read_cluster_features(feats).collect()}
    assert typed[0].snapshot_file == "clusters_2026-08-18.geojson" and str(typed[0].snapshot_date) == "2026-08-18"
    assert (typed[0].locality, typed[0].case_size, typed[0].geometry_type) == ("Senja Cl (Blk 647A, 647B)", 12, "Polygon")
    assert (typed[1].locality, typed[1].case_size, typed[1].geometry_type) == ("Lilac Dr", 3, "MultiPolygon")
    cents = {r.feature_pos: r for r in cl.cluster_centroids(cl.read_cluster_features(feats)).collect()}
    assert round(cents[0].longitude, 9) == 1.0 and cents[1].ring_points == 4


def test_poll_documents(spark):
    folder = Path(tempfile.mkdtemp(prefix="aedes-polls-"))
    rain = {"code": 0, "data": {"stations": [{"id": "S1", "name": "Bedok"}],
                                "readings": [{"timestamp": "2026-05-01T08:00:00+08:00", "data": [{"stationId": "S1", "value": 1.2}]}]}}
    (folder / "rain.json").write_text(json.dumps(rain))
    r = read_rainfall_payloads(spark, str(folder / "rain.json")).first()
    assert r.code == 0 and r.data.readings[0].data[0].value == 1.2 and r.fetched_at is not None
    fc = {"code": 1, "errorMsg": "unavailable", "data": None}
    (folder / "fc.json").write_text(json.dumps(fc))
    f = read_forecast_payloads(spark, str(folder / "fc.json")).first()
    assert (f.code, f.error_msg, f.data) == (1, "unavailable", None)
