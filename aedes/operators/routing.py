"""Emergency routing: which hospital treats a patient soonest.

Base travel time does not depend on where the patient is, so a request's
ranking depends only on its rain flag and traffic band: at most six scenarios.
Hospitals are ranked once per scenario (a table of at most 18 rows) and that
table is broadcast to the requests, so requests are scanned, deduplicated by
``request_id`` (the only shuffle of the large side) and never paired with every
hospital.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aedes.functions.rules import RuleBook
from aedes.functions.text import strip_ws

RAIN_FACTOR = 1.2
PEAK_BANDS = [("morning", 450, 570, 1.30), ("evening", 1050, 1200, 1.35)]
PEAK_FACTORS = [1.00, 1.30, 1.35]
DEFAULT_BASE_MINUTES = 20.0
FIXED_OVERHEAD_MINUTES = 3.0
WITHIN_MINUTES = 30.0
TOP_K = 3

# Delay-factor labels attached to a recommendation.
RAIN_LABEL = "Rain Congestion (+20%)"
PEAK_LABELS = {1.30: "Peak Hour Traffic (30%)", 1.35: "Peak Hour Traffic (35%)"}

RECOMMEND_COLUMNS = [
    "request_id",
    "rank",
    "region",
    "will_rain",
    "peak_factor",
    "hospital_name",
    "travel_minutes",
    "wait_minutes",
    "total_minutes",
    "within_30",
    "factors",
]


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Requests deduplicated by id (copies of one id are identical rows)."""
    return requests.dropDuplicates(["request_id"])


def _is_valid(code: Column) -> Column:
    return F.coalesce(code.rlike(r"^[0-9]{6}$"), F.lit(False))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Trimmed postal code and whether it is exactly six ASCII digits, one row per request."""
    code = strip_ws(F.col("postal_code"))
    return distinct_requests(requests).select("request_id", code.alias("postal_code"), _is_valid(code).alias("is_valid"))


def request_regions(validated: DataFrame, rules: RuleBook) -> DataFrame:
    """Sector (first two digits) and region of every valid request."""
    sector = F.substring(F.col("postal_code"), 1, 2)
    return validated.where("is_valid").select("request_id", sector.alias("sector"), rules.sector_region(sector).alias("region"))


def peak_band(ts: Column) -> tuple[Column, Column]:
    """(band, factor) for a request time; seconds are ignored and bounds are inclusive."""
    m = F.hour(ts) * 60 + F.minute(ts)
    band = F.lit("off_peak")
    factor = F.lit(1.0)
    for name, lo, hi, f in reversed(PEAK_BANDS):
        band = F.when(m.between(lo, hi), F.lit(name)).otherwise(band)
        factor = F.when(m.between(lo, hi), F.lit(f)).otherwise(factor)
    return band, factor


def tag_peak_band(requests: DataFrame) -> DataFrame:
    band, factor = peak_band(F.col("request_ts"))
    return (
        distinct_requests(requests)
        .where(F.col("request_ts").isNotNull())
        .select("request_id", band.alias("band"), factor.alias("peak_factor"))
    )


def scenarios() -> Column:
    return F.array(
        *[
            F.struct(F.lit(rain).alias("will_rain"), F.lit(p).alias("peak_factor"))
            for rain in (False, True)
            for p in PEAK_FACTORS
        ]
    )


def delay_factors(will_rain: Column, peak_factor: Column) -> Column:
    return F.array_compact(
        F.array(
            F.when(will_rain, F.lit(RAIN_LABEL)),
            *[F.when(peak_factor == F.lit(p), F.lit(label)) for p, label in PEAK_LABELS.items()],
        )
    )


def adjusted_travel(base: Column, will_rain: Column, peak_factor: Column) -> tuple[Column, Column]:
    """(travel_minutes rounded half-even to 0.1, within_30 on the unrounded value)."""
    raw = base * (F.when(will_rain, F.lit(RAIN_FACTOR)).otherwise(F.lit(1.0)) * peak_factor) + F.lit(FIXED_OVERHEAD_MINUTES)
    return F.bround(raw, 1), raw <= F.lit(WITHIN_MINUTES)


def travel_time_scenarios(hospital_names: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Each hospital's adjusted travel time under the six rain x traffic scenarios."""
    base = hospitals.select("hospital_name", F.col("base_travel_minutes").alias("_base")).dropDuplicates(["hospital_name"])
    df = (
        hospital_names.select("hospital_name")
        .distinct()
        .join(base, "hospital_name", "left")
        .select("hospital_name", F.coalesce("_base", F.lit(DEFAULT_BASE_MINUTES)).alias("base_minutes"),
                F.explode(scenarios()).alias("s"))
        .select("hospital_name", "s.will_rain", "s.peak_factor", "base_minutes")
    )
    travel, within = adjusted_travel(F.col("base_minutes"), F.col("will_rain"), F.col("peak_factor"))
    return df.select(
        "hospital_name",
        "will_rain",
        "peak_factor",
        "base_minutes",
        travel.alias("travel_minutes"),
        within.alias("within_30"),
        delay_factors(F.col("will_rain"), F.col("peak_factor")).alias("factors"),
    )


def wait_minutes(hours: Column) -> Column:
    """Whole minutes from stored hours, multiplied as double (2.05 h gives 122)."""
    return F.floor(hours.cast("double") * F.lit(60.0)).cast("int")


def routing_by_scenario(scenarios: DataFrame, latest: DataFrame, top_k: int = TOP_K) -> DataFrame:
    """Top hospitals per (will_rain, peak_factor) by travel plus current wait, ties by name."""
    df = scenarios.join(latest.select("hospital_name", "wait_time_hrs"), "hospital_name").withColumn(
        "wait_minutes", wait_minutes(F.col("wait_time_hrs"))
    )
    df = df.withColumn("total_minutes", F.col("travel_minutes") + F.col("wait_minutes"))
    w = Window.partitionBy("will_rain", "peak_factor").orderBy("total_minutes", "hospital_name")
    return (
        df.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top_k)
        .select(
            "will_rain", "peak_factor", "rank", "hospital_name", "travel_minutes", "wait_minutes", "total_minutes",
            "within_30", "factors",
        )
    )


def rank_hospitals_by_scenario(latest: DataFrame, hospitals: DataFrame, top_k: int = TOP_K) -> DataFrame:
    """Top hospitals per (will_rain, peak_factor), reading the latest-wait table once.

    Same result as ``routing_by_scenario(travel_time_scenarios(latest, ...), latest)``,
    but the wait carried along with the hospital name, so the plan that
    produces ``latest`` runs a single time.
    """
    base = hospitals.select("hospital_name", F.col("base_travel_minutes").alias("_base")).dropDuplicates(["hospital_name"])
    df = (
        latest.select("hospital_name", "wait_time_hrs")
        .join(base, "hospital_name", "left")
        .select(
            "hospital_name",
            wait_minutes(F.col("wait_time_hrs")).alias("wait_minutes"),
            F.coalesce("_base", F.lit(DEFAULT_BASE_MINUTES)).alias("base_minutes"),
            F.explode(scenarios()).alias("s"),
        )
        .select("hospital_name", "wait_minutes", "base_minutes", "s.will_rain", "s.peak_factor")
    )
    travel, within = adjusted_travel(F.col("base_minutes"), F.col("will_rain"), F.col("peak_factor"))
    df = df.select(
        "will_rain",
        "peak_factor",
        "hospital_name",
        travel.alias("travel_minutes"),
        "wait_minutes",
        (travel + F.col("wait_minutes")).alias("total_minutes"),
        within.alias("within_30"),
        delay_factors(F.col("will_rain"), F.col("peak_factor")).alias("factors"),
    )
    w = Window.partitionBy("will_rain", "peak_factor").orderBy("total_minutes", "hospital_name")
    return (
        df.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top_k)
        .select(
            "will_rain", "peak_factor", "rank", "hospital_name", "travel_minutes", "wait_minutes", "total_minutes",
            "within_30", "factors",
        )
    )


def routable_requests(requests: DataFrame, rules: RuleBook) -> DataFrame:
    """Distinct valid requests with a time, tagged with region and peak factor."""
    code = strip_ws(F.col("postal_code"))
    _, factor = peak_band(F.col("request_ts"))
    # Copies of a request are identical rows, so filtering before the
    # de-duplication is exact and keeps invalid rows out of the shuffle.
    return (
        distinct_requests(requests.where(_is_valid(code) & F.col("request_ts").isNotNull()))
        .select(
            "request_id",
            "request_ts",
            rules.sector_region(F.substring(code, 1, 2)).alias("region"),
            factor.alias("peak_factor"),
        )
    )


def recommend_hospitals(requests: DataFrame, rain_flags: DataFrame, ranked: DataFrame, rules: RuleBook) -> DataFrame:
    """Best three hospitals for every routable request, one row per (request, rank).

    ``rain_flags`` has one row per region (bounded by the rule table) and
    ``ranked`` at most 6 x top-k rows, so both are broadcast; the request side
    is never shuffled again after its deduplication.
    """
    req = routable_requests(requests, rules)
    flags = F.broadcast(rain_flags.select("region", "will_rain"))
    answers = F.broadcast(ranked)
    return (
        req.join(flags, "region", "left")
        .withColumn("will_rain", F.coalesce(F.col("will_rain"), F.lit(False)))
        .join(answers, ["will_rain", "peak_factor"])
        .select(*RECOMMEND_COLUMNS)
    )


def regional_demand_summary(recommendations: DataFrame) -> DataFrame:
    """Per region and first-choice hospital: requests, those within 30 minutes, mean total."""
    return (
        recommendations.where(F.col("rank") == 1)
        .groupBy("region", "hospital_name")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if("within_30").alias("within_30_requests"),
            F.avg("total_minutes").alias("avg_total_minutes"),
        )
    )


def top_request_postcodes(validated: DataFrame, k: int = 20) -> DataFrame:
    """The k postal codes with the most valid requests, with their share of all valid requests."""
    valid = validated.where("is_valid")
    counts = valid.groupBy("postal_code").agg(F.count(F.lit(1)).alias("requests"))
    total = valid.select(F.count(F.lit(1))).scalar()
    w = Window.orderBy(F.col("requests").desc(), F.col("postal_code"))
    top = counts.orderBy(F.col("requests").desc(), F.col("postal_code")).limit(k)
    return top.select(
        F.row_number().over(w).alias("rank"),
        "postal_code",
        "requests",
        (F.col("requests") / total).alias("share"),
    )


def approx_distinct_postcodes(validated: DataFrame, rules: RuleBook, rsd: float = 0.01) -> DataFrame:
    """Per region: exact request count and HyperLogLog++ estimate of distinct postal codes."""
    sector = F.substring(F.col("postal_code"), 1, 2)
    return (
        validated.where("is_valid")
        .select("request_id", "postal_code", rules.sector_region(sector).alias("region"))
        .groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.approx_count_distinct("postal_code", rsd).cast("double").alias("distinct_postcodes"),
        )
    )
