import math
import random

from aedes.functions.geo import EARTH_RADIUS_M
from aedes.operators import spatial as sp


def _metres(a, b):
    (y, x), (v, u) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(h)))


def test_a_dense_town_gives_the_nearest_addresses_without_ranking_all(spark):
    rnd = random.Random(5)
    near = lambda lat, lon, spread: (lat + rnd.uniform(-spread, spread), lon + rnd.uniform(-spread, spread))
    # A dense town, a sparse one far north, and a house with many addresses.
    places = [near(1.35, 103.8, 0.004) for _ in range(3000)] + [near(60.0, 10.0, 0.01) for _ in range(60)] + [(1.36, 103.9)] * 30
    probes = [near(1.35, 103.8, 0.003) for _ in range(40)] + [near(1.35, 103.8, 0.007) for _ in range(20)] + [near(60.0, 10.0, 0.01) for _ in range(20)] + [(1.36, 103.9), (1.3601, 103.9001)]
    addresses = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "address_id long, latitude double, longitude double")
    asked = spark.createDataFrame([("a", 1, i, *p) for i, p in enumerate(probes)], "snapshot_file string, feature_pos int, probe_pos int, latitude double, longitude double")

    expected, in_radius = {}, 0
    for i, p in enumerate(probes):
        found = sorted((d, k) for k, q in enumerate(places) if (d := _metres(p, q)) <= 500)
        in_radius += len(found) if i < 40 else 0
        expected |= {(i, n): k for n, (_, k) in enumerate(found[:10], 1)}
    hits = {(r.probe_pos, r.hit_rank): r.address_id for r in sp.buildings_near_probes(asked, addresses).collect()}
    assert hits == expected
    assert sp.addresses_in_reach(asked.where("probe_pos < 40"), addresses, 500.0, 10).count() < in_radius / 10
