"""Outbreak zones and distances to clusters, against comparisons of all points with each other."""

import datetime as dt
import json
import math
import random

import pytest

from aedes.functions.graph import components
from tests.conftest import rows

TYPED = "snapshot_file string, feature_pos int, snapshot_date date, case_size int, geometry_type string, coordinates string"
DAYS = [dt.date(2026, 5, 3), dt.date(2026, 5, 10), dt.date(2026, 5, 17)]


def metres(a, b):
    (p, x), (q, y) = [(math.radians(v[0]), math.radians(v[1])) for v in (a, b)]
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


def clusters():
    """Polygons with holes, multi-polygons, shapes without points, and some near a pole and on the date line."""
    rng = random.Random(8)
    out = []
    for day in DAYS[:2]:
        for pos in range(45):
            lat, lon = (1.3 + rng.random() * 0.07, 103.8 + rng.random() * 0.07) if pos < 40 else (rng.choice([80, -60]), 179.999 * rng.choice([1, -1]))
            ring = lambda: [[lon + rng.random() * 0.003, lat + rng.random() * 0.003] for _ in range(rng.randrange(1, 6))]
            rings = [ring(), ring()]
            shape = [("Polygon", rings), ("MultiPolygon", [[rings[0]], [rings[1]]])][pos % 2]
            out.append((f"c_{day}", pos, day, rng.randrange(9), *shape))
        out.append((f"c_{day}", 50, day, 5, "Polygon", []))
        out.append((f"c_{day}", 51, day, 5, "Point", [1.0, 2.0]))
    return out + [(f"c_{DAYS[2]}", 0, DAYS[2], 5, "Polygon", [[]])]


def points_of(shape, coordinates):
    rings = coordinates if shape == "Polygon" else [r for p in coordinates for r in p] if shape == "MultiPolygon" else []
    return [(lat, lon) for r in rings for lon, lat in r]


def typed(spark, features):
    return spark.createDataFrame([(*f[:5], json.dumps(f[5])) for f in features], TYPED)


def test_components_of_a_long_chain(spark):
    order = random.Random(2).sample(range(200), 200)
    chain = spark.createDataFrame([*zip(order, order[1:]), (500, 501), (501, 500), (600, 600)], "a int, b int")
    assert rows(components(chain)) == sorted([(n, 0) for n in range(1, 200)] + [(501, 500)], key=repr)
