"""Great-circle geometry as Spark expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Haversine distance in metres between two (lat, lon) points in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius_m) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def degrees_for_metres(metres: float, radius_m: float = EARTH_RADIUS_M) -> float:
    """Latitude span in degrees of an arc of ``metres`` on the sphere."""
    return math.degrees(metres / radius_m)


def cube(lat: Column, lon: Column, size_m: float) -> Column:
    """struct(x, y, z) of the cube with edges of ``size_m`` that holds a point of the sphere.

    Points at most ``size_m`` apart lie in the same or in touching cubes, at any
    latitude and across the date line.
    """
    p, q = F.radians(lat), F.radians(lon)
    axes = {"x": F.cos(p) * F.cos(q), "y": F.cos(p) * F.sin(q), "z": F.sin(p)}
    return F.struct(*[F.floor(v * F.lit(EARTH_RADIUS_M / size_m)).cast("int").alias(k) for k, v in axes.items()])


def touching_cubes(c: Column) -> Column:
    """A cube and the 26 that touch it."""
    steps = F.array(*[F.struct(*[F.lit(d).alias(k) for k, d in zip("xyz", (i, j, k))]) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)])
    return F.transform(steps, lambda s: F.struct(*[(c[k] + s[k]).alias(k) for k in "xyz"]))
