"""Dengue-cluster features: typed rows, duplicates, locality parsing, polygon centroids and probes.

GeoJSON coordinates arrive as text; they are decoded with ``from_json`` per
geometry type and reduced with ``aggregate`` in vertex order (the shoelace
terms cancel heavily, so the fold must be sequential, not a shuffled sum).
Locality strings are parsed with ``split``/``transform``/``array_distinct``.
Everything here is row-local: no shuffle except deduplication of features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aedes.functions.rules import RuleBook
from aedes.functions.text import WS, strip_ws, words

FEATURE_KEY = ["snapshot_file", "feature_pos"]
HIGH_CASES = 10
MEDIUM_CASES = 5


def prop(name: str) -> Column:
    """A GeoJSON property by exact key, null when absent."""
    return F.try_element_at(F.col("properties"), F.lit(name))


def _first_non_empty(*cols: Column) -> Column:
    return F.coalesce(*[F.nullif(c, F.lit("")) for c in cols])


def case_number(text: Column) -> Column:
    """Integer text gives its value, a fractional number is truncated, other text gives 0."""
    as_int = F.when(text.rlike(r"^\s*[+-]?[0-9]+\s*$"), strip_ws(text).try_cast("int"))
    as_num = text.try_cast("double").try_cast("int")
    return F.coalesce(as_int, as_num, F.lit(0))


def severity(cases: Column) -> Column:
    return F.when(cases >= HIGH_CASES, F.lit("High")).when(cases >= MEDIUM_CASES, F.lit("Medium")).otherwise(F.lit("Low"))


def distinct_features(features: DataFrame) -> DataFrame:
    """Features distinct by (snapshot_file, feature_pos); copies of a key are identical."""
    return features.dropDuplicates(FEATURE_KEY)


def read_cluster_features(features: DataFrame) -> DataFrame:
    """Typed cluster rows with locality, case count and update stamp resolved across property aliases."""
    case_candidates = [prop(k) for k in ("CASE_SIZE", "case_size", "NO_OF_CASES")]
    chosen_case = F.coalesce(
        *[
            F.when(c.isNotNull() & (c != F.lit("")) & ~F.coalesce(c.try_cast("double") == F.lit(0.0), F.lit(False)), c)
            for c in case_candidates
        ]
    )
    return distinct_features(features).select(
        "snapshot_file",
        "feature_pos",
        F.to_date(F.regexp_extract("snapshot_file", r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd").alias("snapshot_date"),
        prop("OBJECTID").alias("object_id"),
        F.coalesce(_first_non_empty(prop("LOCALITY"), prop("name"), prop("NAME")), F.lit("")).alias("locality"),
        F.when(chosen_case.isNull(), F.lit(0)).otherwise(case_number(chosen_case)).alias("case_size"),
        F.coalesce(_first_non_empty(prop("FMEL_UPD_D"), prop("date")), F.lit("")).alias("update_stamp"),
        F.col("geometry.type").alias("geometry_type"),
        F.col("geometry.coordinates").alias("coordinates"),
        F.col("properties"),
    )


def dedupe_cluster_features(features: DataFrame) -> DataFrame:
    """Per snapshot file: all rows, rows distinct over every column, and how many a distinct drops."""
    props = F.array_sort(F.map_entries(F.col("properties")))
    grouped = features.groupBy("snapshot_file", "feature_pos", "type", "geometry", props.alias("p")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return grouped.groupBy("snapshot_file").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).select("snapshot_file", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("dropped"))


def cluster_severity_by_snapshot(typed: DataFrame) -> DataFrame:
    return typed.groupBy("snapshot_date", severity(F.col("case_size")).alias("severity")).agg(
        F.count(F.lit(1)).alias("clusters"), F.sum("case_size").cast("bigint").alias("cases")
    )


def primary_road(locality: Column) -> Column:
    """First road of a locality: bracketed spans removed, text before the first '/' then ','."""
    no_paren = F.regexp_replace(locality, r"\([^)]*\)", "")
    return strip_ws(F.split_part(F.split_part(no_paren, F.lit("/"), F.lit(1)), F.lit(","), F.lit(1)))


def primary_roads(typed: DataFrame) -> DataFrame:
    return typed.select("snapshot_file", "feature_pos", primary_road(F.col("locality")).alias("search_text"))


def _non_empty_items(text: Column, sep: str) -> Column:
    return F.filter(F.transform(F.split(text, sep), strip_ws), lambda s: s != F.lit(""))


def _closing_bracket(segment: Column) -> Column:
    """The text of the bracket that ends a segment, or null."""
    last = F.substring_index(F.substring(segment, F.lit(1), F.length(segment) - 1), ")", -1)
    return F.when(segment.endswith(")") & last.contains("("), F.substring(last, F.instr(last, "(") + 1, F.length(last)))


def locality_queries(locality: Column) -> Column:
    """array<struct<query, kind>>: ordered, de-duplicated address queries of a locality."""

    def segment_queries(seg: Column) -> Column:
        bracket = _closing_bracket(seg)
        before = F.substring(seg, F.lit(1), F.length(seg) - F.length(bracket) - 2)
        road_text = F.coalesce(strip_ws(before), seg)
        paren = strip_ws(bracket)
        items = _non_empty_items(road_text, ",")
        first_words = words(F.get(items, 0))
        base = F.array_join(F.slice(first_words, 1, F.greatest(F.size(first_words) - 1, F.lit(0))), " ")
        base = F.when(F.size(first_words) > 1, base).otherwise(F.lit(""))
        roads = F.transform(
            items,
            lambda x, i: F.when((i == 0) | (base == F.lit("")), x).otherwise(F.concat(base, F.lit(" "), x)),
        )
        has_paren = paren.isNotNull() & (paren != F.lit(""))
        is_blk = has_paren & paren.rlike(r"(?i)^blk\b")
        blocks = _non_empty_items(F.regexp_replace(paren, r"(?i)^blk\b", ""), ",")
        block_q = F.flatten(
            F.transform(
                roads,
                lambda r: F.transform(blocks, lambda b: F.struct(F.concat(b, F.lit(" "), r).alias("query"), F.lit("block").alias("kind"))),
            )
        )
        road_q = F.transform(roads, lambda r: F.struct(r.alias("query"), F.lit("road").alias("kind")))
        building = F.array(F.struct(paren.alias("query"), F.lit("building").alias("kind")))
        other_q = F.when(has_paren, F.concat(building, road_q)).otherwise(road_q)
        return F.when(is_blk, block_q).otherwise(other_q)

    segments = _non_empty_items(locality, "/")
    return F.array_distinct(F.flatten(F.transform(segments, segment_queries)))


def locality_property(features: DataFrame) -> Column:
    """The raw LOCALITY property, stripped; absent is empty."""
    return strip_ws(F.coalesce(prop("LOCALITY"), F.lit("")))


def explode_localities(features: DataFrame) -> DataFrame:
    """One row per (feature, query) with its 1-based position and kind (block, building, road)."""
    narrow = features.select(*FEATURE_KEY, locality_property(features).alias("loc")).dropDuplicates(FEATURE_KEY)
    df = narrow.select(*FEATURE_KEY, locality_queries(F.col("loc")).alias("q"))
    return df.select(*FEATURE_KEY, F.posexplode("q").alias("pos", "x")).select(
        *FEATURE_KEY, (F.col("pos") + 1).alias("query_pos"), F.col("x.query").alias("query"), F.col("x.kind").alias("kind")
    )


def expanded_words(query: Column, rules: RuleBook) -> Column:
    """Upper-cased, abbreviation-expanded words of a query."""
    return rules.expand_words(words(query))


def expanded_name(query: Column, kind: Column, rules: RuleBook) -> Column:
    """Expanded name of a query; block queries lose their first word (the block number)."""
    ew = expanded_words(query, rules)
    kept = F.when(kind == F.lit("block"), F.slice(ew, 2, F.greatest(F.size(ew), F.lit(1)))).otherwise(ew)
    return F.array_join(kept, " ")


def locality_roads(exploded: DataFrame, rules: RuleBook) -> DataFrame:
    """Sorted distinct expanded road and building names per feature."""
    return exploded.groupBy(*FEATURE_KEY).agg(
        F.array_sort(F.collect_set(expanded_name(F.col("query"), F.col("kind"), rules))).alias("roads")
    )


# ------------------------------------------------------------------ geometry
def rings(geometry_type: Column, coordinates: Column) -> Column:
    """All rings (holes included) of a Polygon or MultiPolygon as array<array<array<double>>>."""
    poly = F.from_json(coordinates, "array<array<array<double>>>")
    multi = F.flatten(F.from_json(coordinates, "array<array<array<array<double>>>>"))
    return F.when(geometry_type == F.lit("Polygon"), poly).when(geometry_type == F.lit("MultiPolygon"), multi)


def chosen_ring(geometry_type: Column, coordinates: Column) -> Column:
    """The first ring with the most points among rings of three or more points (null if none)."""
    usable = F.filter(rings(geometry_type, coordinates), lambda r: F.size(r) >= 3)
    sizes = F.transform(usable, F.size)
    idx = F.array_position(sizes, F.array_max(sizes))
    return F.when(F.size(usable) > 0, F.element_at(usable, idx.cast("int")))


def ring_centroid(ring: Column) -> Column:
    """struct(longitude, latitude): shoelace centroid of a ring, or the mean of its points if the area is 0."""
    n = F.size(ring)
    zero = F.lit(0.0)
    init = F.struct(zero.alias("a"), zero.alias("cx"), zero.alias("cy"))

    def step(acc: Column, i: Column) -> Column:
        p0, p1 = F.get(ring, i), F.get(ring, i + 1)
        x0, y0, x1, y1 = F.get(p0, 0), F.get(p0, 1), F.get(p1, 0), F.get(p1, 1)
        c = x0 * y1 - x1 * y0
        return F.struct(
            (acc["a"] + c).alias("a"), (acc["cx"] + (x0 + x1) * c).alias("cx"), (acc["cy"] + (y0 + y1) * c).alias("cy")
        )

    s = F.aggregate(F.sequence(F.lit(0), n - 2), init, step)
    mean = F.aggregate(
        ring,
        F.struct(zero.alias("x"), zero.alias("y")),
        lambda acc, p: F.struct((acc["x"] + F.get(p, 0)).alias("x"), (acc["y"] + F.get(p, 1)).alias("y")),
    )
    lon = F.when(s["a"] == 0, mean["x"] / n).otherwise(s["cx"] / (F.lit(3.0) * s["a"]))
    lat = F.when(s["a"] == 0, mean["y"] / n).otherwise(s["cy"] / (F.lit(3.0) * s["a"]))
    return F.struct(lon.alias("longitude"), lat.alias("latitude"))


def cluster_centroids(typed: DataFrame) -> DataFrame:
    """Per feature with a usable ring: the chosen ring's point count and centroid."""
    df = typed.select(*FEATURE_KEY, chosen_ring(F.col("geometry_type"), F.col("coordinates")).alias("ring")).where(
        F.col("ring").isNotNull()
    )
    return df.select(
        *FEATURE_KEY, F.size("ring").alias("ring_points"), ring_centroid(F.col("ring")).alias("c"), "ring"
    ).select(*FEATURE_KEY, "ring_points", "c.longitude", "c.latitude", "ring")


def probe_points(centroids: DataFrame, max_points: int = 5) -> DataFrame:
    """Centroid plus up to ``max_points - 1`` ring vertices spread at stride max(1, n div k)."""
    k = max(max_points - 1, 0)
    n = F.col("ring_points")
    step = F.greatest(F.lit(1), F.floor(n / F.lit(k)).cast("int")) if k else F.lit(1)
    count = F.least(F.lit(k), F.floor((n - 1) / step).cast("int") + 1)
    idx = F.when(count > 0, F.transform(F.sequence(F.lit(0), count - 1), lambda j: j * step)).otherwise(
        F.array().cast("array<int>")
    )
    verts = F.transform(idx, lambda i: F.struct(F.get(F.get(F.col("ring"), i), 1).alias("latitude"),
                                               F.get(F.get(F.col("ring"), i), 0).alias("longitude")))
    centroid = F.array(F.struct(F.col("latitude").alias("latitude"), F.col("longitude").alias("longitude")))
    probes = F.concat(centroid, verts) if k else centroid
    return centroids.select(*FEATURE_KEY, F.posexplode(probes).alias("probe_pos", "p")).select(
        *FEATURE_KEY, "probe_pos", F.col("p.latitude").alias("latitude"), F.col("p.longitude").alias("longitude")
    )
