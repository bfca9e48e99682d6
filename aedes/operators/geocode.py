"""Text geocoding of cluster localities against the address gazetteer.

Search is an inverted-index join: every gazetteer address is exploded into its
distinct upper-case words, each query joins only on its *rarest* word (so a
road name shared by a large share of addresses does not drive the join), and
candidates are then checked for containing every query word.  The token side
is salted across ``salt_buckets`` so that a hot word still spreads over many
tasks; per-query results are partial-aggregating ``min_by``/``count``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aedes.functions.rules import RuleBook
from aedes.functions.text import strip_ws, words
from aedes.operators.clusters import FEATURE_KEY, case_number, expanded_words, primary_road, severity

PAGE_SIZE = 10
NO_POSTAL = "NIL"
ADDRESS_FIELDS = ["address_id", "postal", "address", "blk_no", "road_name", "building", "latitude", "longitude"]


def address_words(gazetteer: DataFrame) -> DataFrame:
    """Gazetteer rows with their upper-cased address words (``aw``) and word count (``n_words``)."""
    aw = words(F.upper(F.col("address")))
    return gazetteer.select(*ADDRESS_FIELDS, aw.alias("aw")).select(
        "*", F.size("aw").alias("n_words"), F.array_distinct("aw").alias("tokens")
    )


def search_gazetteer(queries: DataFrame, gazetteer: DataFrame, rules: RuleBook, salt_buckets: int = 8,
                     page_size: int = PAGE_SIZE) -> DataFrame:
    """Top address and first-page hit count for every distinct query string.

    The top hit has the fewest address words, then the smallest postal code,
    then the smallest ``address_id``.  Queries without candidates keep a row
    with null address fields and ``hit_count`` 0.
    """
    q = queries.select("query").where(F.col("query").isNotNull()).distinct()
    q = q.select("query", F.array_distinct(expanded_words(F.col("query"), rules)).alias("qt"))

    gaz = address_words(gazetteer)
    posting = gaz.select("address_id", F.explode("tokens").alias("token"))
    freq = posting.groupBy("token").agg(F.count(F.lit(1)).alias("df"))

    qtok = q.select("query", F.explode("qt").alias("token"))
    rarest = (
        qtok.join(freq, "token", "left")
        .groupBy("query")
        .agg(
            F.min_by("token", F.struct(F.coalesce("df", F.lit(0)), "token")).alias("token"),
            F.min(F.coalesce("df", F.lit(0))).alias("df"),
        )
        .where(F.col("df") > 0)
        .join(q, "query")
    )
    salted_q = rarest.select("query", "qt", "token", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))).alias("salt"))
    salted_p = gaz.select(*ADDRESS_FIELDS, "tokens", "n_words", F.explode("tokens").alias("token")).withColumn(
        "salt", F.pmod(F.col("address_id"), F.lit(salt_buckets)).cast("int")
    )
    cand = salted_q.join(salted_p, ["token", "salt"])
    cand = cand.where(F.forall("qt", lambda t: F.array_contains(F.col("tokens"), t)))
    hit = F.struct(*ADDRESS_FIELDS)
    best = cand.groupBy("query").agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by(hit, F.struct("n_words", "postal", "address_id")).alias("h"),
    )
    return q.join(best, "query", "left").select(
        "query",
        F.least(F.coalesce("n", F.lit(0)), F.lit(page_size)).cast("int").alias("hit_count"),
        *[F.col(f"h.{c}").alias(c) for c in ADDRESS_FIELDS],
    )


def _blank_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def resolve_localities(exploded: DataFrame, results: DataFrame, rules: RuleBook) -> DataFrame:
    """Every locality query with its top hit; verified when the address names the queried place."""
    df = exploded.join(results, "query", "left")
    ew = expanded_words(F.col("query"), rules)
    e = F.array_join(ew, " ")
    rest = F.array_join(F.slice(ew, 2, F.greatest(F.size(ew), F.lit(1))), " ")
    addr = F.upper(F.col("address"))
    has_hit = F.col("address_id").isNotNull()
    verified = has_hit & (F.contains(addr, e) | ((F.size(ew) > 1) & F.contains(addr, rest)))
    postal_ok = verified & F.col("postal").isNotNull() & (F.col("postal") != F.lit(NO_POSTAL))
    return df.select(
        *FEATURE_KEY,
        "query_pos",
        F.col("query").alias("QUERY"),
        F.col("kind").alias("QUERY_TYPE"),
        F.when(postal_ok, F.col("postal")).otherwise(F.lit("")).alias("POSTAL"),
        F.when(verified, F.lit("Y")).otherwise(F.lit("N")).alias("VERIFIED"),
        _blank_if_null(F.col("address")).alias("ADDRESS"),
        _blank_if_null(F.col("blk_no")).alias("BLK_NO"),
        _blank_if_null(F.col("road_name")).alias("ROAD_NAME"),
        _blank_if_null(F.col("building")).alias("BUILDING"),
        F.col("latitude").alias("LATITUDE"),
        F.col("longitude").alias("LONGITUDE"),
        F.coalesce(F.col("hit_count"), F.lit(0)).alias("MATCH_COUNT"),
    )


SIMPLE_COLUMNS = [
    "snapshot_file", "feature_pos", "LOCALITY", "CASE_SIZE", "FMEL_UPD_D", "POSTAL", "POSTAL_PREFIX", "VERIFIED",
    "ADDRESS", "BLK_NO", "ROAD_NAME", "BUILDING", "LATITUDE", "LONGITUDE", "MATCH_COUNT",
]


def simple_queries(typed: DataFrame) -> DataFrame:
    """Distinct non-empty first-road search strings of the features."""
    return typed.select(primary_road(F.col("locality")).alias("query")).where(F.col("query") != F.lit("")).distinct()


def geocode_clusters_simple(typed: DataFrame, results: DataFrame, rules: RuleBook) -> DataFrame:
    """One 13-column geocoder row per feature: search hit on the first road, else locality keyword."""
    df = typed.select("*", primary_road(F.col("locality")).alias("query")).join(results, "query", "left")
    from_hit = (F.col("query") != F.lit("")) & F.col("postal").isNotNull() & ~F.col("postal").isin("", NO_POSTAL)
    kw = rules.locality_sector(F.col("locality"))
    from_kw = ~from_hit & kw.isNotNull()
    postal = F.when(from_hit, F.col("postal")).when(from_kw, F.concat(kw["value"], F.lit("0000"))).otherwise(F.lit(""))

    def pick(hit_val: Column, kw_val: Column) -> Column:
        return F.when(from_hit, _blank_if_null(hit_val)).when(from_kw, kw_val).otherwise(F.lit(""))

    has_postal = postal != F.lit("")
    return df.select(
        "snapshot_file",
        "feature_pos",
        F.col("locality").alias("LOCALITY"),
        F.col("case_size").alias("CASE_SIZE"),
        F.col("update_stamp").alias("FMEL_UPD_D"),
        postal.alias("POSTAL"),
        F.substring(postal, 1, 2).alias("POSTAL_PREFIX"),
        F.when(has_postal, F.lit("Y")).otherwise(F.lit("N")).alias("VERIFIED"),
        pick(F.col("address"), F.col("locality")).alias("ADDRESS"),
        pick(F.col("blk_no"), F.lit("")).alias("BLK_NO"),
        pick(F.col("road_name"), kw["pattern"]).alias("ROAD_NAME"),
        pick(F.col("building"), F.lit("")).alias("BUILDING"),
        F.when(from_hit, F.col("latitude")).alias("LATITUDE"),
        F.when(from_hit, F.col("longitude")).alias("LONGITUDE"),
        F.when(has_postal, F.lit(1)).otherwise(F.lit(0)).alias("MATCH_COUNT"),
    )


def clean_geocoded(csv_rows: DataFrame) -> DataFrame:
    """Typed rows from the geocoder CSV read back as text; exact duplicates dropped and counted per file."""
    cols = set(csv_rows.columns)
    text = ["LOCALITY", "FMEL_UPD_D", "POSTAL", "POSTAL_PREFIX", "VERIFIED", "ADDRESS", "BLK_NO", "ROAD_NAME", "BUILDING"]

    def col(name: str, default: str = "") -> Column:
        return F.coalesce(F.col(name), F.lit(default)) if name in cols else F.lit(default)

    postal = col("POSTAL")
    postal = F.when(postal.rlike(r"^[0-9]{1,5}$"), F.lpad(postal, 6, "0")).otherwise(postal)
    exprs = {"snapshot_file": col("snapshot_file"), "LOCALITY": col("LOCALITY"), "CASE_SIZE": case_number(col("CASE_SIZE"))}
    exprs.update({c: (postal if c == "POSTAL" else col(c)) for c in text[1:]})
    exprs.update(
        {
            "LATITUDE": col("LATITUDE").try_cast("double"),
            "LONGITUDE": col("LONGITUDE").try_cast("double"),
            "MATCH_COUNT": case_number(col("MATCH_COUNT", "1")),
        }
    )
    order = ["snapshot_file", "LOCALITY", "CASE_SIZE", "FMEL_UPD_D"] + text[2:] + ["LATITUDE", "LONGITUDE", "MATCH_COUNT"]
    typed = csv_rows.select(*[exprs[c].alias(c) for c in order])
    counted = typed.groupBy(*order).agg(F.count(F.lit(1)).alias("_n"))
    dropped = counted.groupBy("snapshot_file").agg((F.sum("_n") - F.count(F.lit(1))).alias("dropped_rows"))
    return counted.drop("_n").join(dropped, "snapshot_file").select(*order, "dropped_rows")


def classify_clusters(rows: DataFrame) -> DataFrame:
    """Stored dengue-cluster rows: district, trimmed location, cases, severity and report month."""
    prefix = F.split_part(F.coalesce(F.col("POSTAL_PREFIX"), F.lit("")), F.lit("."), F.lit(1))
    padded = F.when(prefix.rlike(r"^[0-9]$"), F.lpad(prefix, 2, "0")).otherwise(prefix)
    district = F.when(prefix == F.lit(""), F.lit("Unknown")).otherwise(F.concat(F.lit("D"), padded))
    cases = case_number(F.coalesce(F.col("CASE_SIZE").cast("string"), F.lit("")))
    stamp = F.coalesce(F.col("FMEL_UPD_D"), F.lit(""))
    file_month = F.regexp_extract(F.col("snapshot_file"), r"([0-9]{4}-[0-9]{2})-[0-9]{2}", 1)
    month = F.when(stamp.rlike(r"^[0-9]{14}$"), F.concat(F.substring(stamp, 1, 4), F.lit("-"), F.substring(stamp, 5, 2))).otherwise(
        file_month
    )
    return rows.select(
        district.alias("postal_district"),
        strip_ws(F.coalesce(F.col("LOCALITY"), F.lit(""))).alias("location_name"),
        cases.alias("case_count"),
        severity(cases).alias("cluster_severity"),
        month.alias("report_month"),
    )


def cases_by_district(clusters: DataFrame) -> DataFrame:
    """Clusters and cases per postal district, ranked by cases (ties by district)."""
    from pyspark.sql import Window

    agg = clusters.groupBy("postal_district").agg(
        F.count(F.lit(1)).alias("clusters"), F.sum("case_count").cast("bigint").alias("cases")
    )
    w = Window.orderBy(F.col("cases").desc(), F.col("postal_district"))
    return agg.select("postal_district", "clusters", "cases", F.row_number().over(w).alias("rank"))


def top_districts(by_district: DataFrame, n: int = 8) -> DataFrame:
    return by_district.where(F.col("rank") <= n)
