"""Hospital waiting times: page extraction, union, cleaning, latest wait per hospital.

Pages are parsed with Java regular expressions and higher-order array
functions, one page per row, so extraction is a narrow (shuffle-free) stage
that scales with the number of pages.  Aggregations that pick one row per
hospital use ``max`` over an ordering struct, which Spark pre-aggregates on the
map side; a hospital that owns a third of the log therefore never lands whole
in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aedes.functions.text import first_int, first_int_text, strip_tags, strip_ws

RAW_WAIT_COLUMNS = ["source_kind", "source_id", "hospital_name", "patients_waiting", "doctor_wait_time", "updated_at"]

MAX_NAME_LENGTH = 100
MAX_WAIT_HOURS = 99.99

# An opening tag's class attribute that lists a class, quoted or not.
_HAS_CLASS = r"\b[^>]*\bclass\s*=\s*(?:[\"'](?:[^\"']*\s)?(?-i:{0})(?:\s[^\"']*)?[\"']|(?-i:{0})(?=[\s>]))"
_TABLE_OPEN_RE = r"(?is)<table" + _HAS_CLASS.format("dataTable") + "[^>]*>"
_TABLE_RE = _TABLE_OPEN_RE + r"(.*?)(?:</table\s*>|$)"
_ROW_RE = r"(?is)<tr\b[^>]*>(.*?)(?=</tr\s*>|<tr\b|</table|$)"
_CELL_TAG_RE = r"(?is)<(t[dh])\b[^>]*>"
_CELL_RE = r"(?is)<t[dh]\b[^>]*>(.*?)(?=</t[dh]\s*>|<t[dh]\b|$)"
_CARD_START_RE = r"(?is)(?=<div" + _HAS_CLASS.format("s-edq-primary-card") + ")"
_DIV_TAG_RE = r"(?is)(?=</?div\b)"


def _cells(row_html: Column) -> Column:
    """array<struct<tag, text>> of a table row's td/th cells, in order."""
    tags = F.regexp_extract_all(row_html, F.lit(_CELL_TAG_RE), 1)
    texts = F.regexp_extract_all(row_html, F.lit(_CELL_RE), 1)
    return F.zip_with(tags, texts, lambda t, c: F.struct(F.lower(t).alias("tag"), strip_tags(c).alias("text")))


def extract_wait_matrix(pages: DataFrame) -> DataFrame:
    """One row per (table page, hospital) with the raw patients-waiting and doctor-wait texts.

    The first ``table.dataTable`` is transposed: the first row names hospitals
    (its th cells, else its td cells, after the first cell); later rows with at
    least two td cells are metric rows labelled by their first cell.  For each
    hospital the last write wins, walking rows in order and, for a name that
    repeats in the header, its positions in order.
    """
    table = F.regexp_extract(F.col("html"), _TABLE_RE, 1)
    has_table = F.col("html").rlike(_TABLE_OPEN_RE)
    rows = F.transform(F.regexp_extract_all(table, F.lit(_ROW_RE), 1), _cells)

    df = pages.where(F.col("layout") == "table").select(
        "page_id", F.col("fetched_at").alias("updated_at"), F.when(has_table, rows).alias("rows")
    ).where(F.size("rows") > 0)

    header = F.get(F.col("rows"), 0)
    th = F.filter(header, lambda c: c["tag"] == "th")
    names = F.transform(F.when(F.size(th) > 0, th).otherwise(F.filter(header, lambda c: c["tag"] == "td")),
                        lambda c: c["text"])
    metric_rows = F.transform(
        F.filter(
            F.slice(F.col("rows"), 2, F.greatest(F.size("rows") - 1, F.lit(1))),
            lambda r: F.size(F.filter(r, lambda c: c["tag"] == "td")) >= 2,
        ),
        lambda r: F.transform(F.filter(r, lambda c: c["tag"] == "td"), lambda c: c["text"]),
    )
    df = df.select(
        "page_id",
        "updated_at",
        names.alias("names"),
        F.when(F.size("rows") > 1, metric_rows).otherwise(F.array().cast("array<array<string>>")).alias("mrows"),
    )
    positions = F.when(F.size("names") > 1, F.sequence(F.lit(1), F.size("names") - 1)).otherwise(
        F.array().cast("array<int>")
    )
    df = df.withColumn("positions", positions)
    distinct_names = F.array_distinct(
        F.filter(F.transform(F.col("positions"), lambda i: F.get(F.col("names"), i)), lambda n: n != F.lit(""))
    )

    def last_write(name: Column, label_test) -> Column:
        pos = F.filter(F.col("positions"), lambda i: F.get(F.col("names"), i) == name)
        writes = F.flatten(
            F.transform(
                F.filter(F.col("mrows"), lambda r: label_test(F.get(r, 0))),
                lambda r: F.transform(F.filter(pos, lambda p: p < F.size(r)), lambda p: F.get(r, p)),
            )
        )
        return F.try_element_at(writes, F.lit(-1))

    def is_patients(label: Column) -> Column:
        return F.contains(label, F.lit("Patients Waiting"))

    def is_doctor(label: Column) -> Column:
        return ~F.contains(label, F.lit("Patients Waiting")) & F.contains(label, F.lit("Time to See Doctor"))

    per_name = F.transform(
        distinct_names,
        lambda n: F.struct(
            n.alias("hospital_name"),
            last_write(n, is_patients).alias("patients_waiting"),
            last_write(n, is_doctor).alias("doctor_wait_time"),
        ),
    )
    return df.select("page_id", "updated_at", F.inline(per_name)).select(
        "page_id", "hospital_name", "patients_waiting", "doctor_wait_time", "updated_at"
    )


def _card_html(segment: Column) -> Column:
    """The card's own HTML: the segment cut where its opening div is balanced."""
    pieces = F.filter(F.split(segment, _DIV_TAG_RE), lambda p: p != F.lit(""))
    init = F.struct(F.lit(0).alias("depth"), F.lit(False).alias("done"), F.lit("").alias("acc"))

    def step(state: Column, piece: Column) -> Column:
        closing = piece.rlike(r"(?is)^</div\b")
        opening = piece.rlike(r"(?is)^<div\b")
        depth = state["depth"] + F.when(closing, F.lit(-1)).when(opening, F.lit(1)).otherwise(F.lit(0))
        return (
            F.when(state["done"], state)
            .when(closing & (depth <= 0), F.struct(depth.alias("depth"), F.lit(True).alias("done"), state["acc"].alias("acc")))
            .otherwise(F.struct(depth.alias("depth"), F.lit(False).alias("done"), F.concat(state["acc"], piece).alias("acc")))
        )

    return F.aggregate(pieces, init, step)["acc"]


def extract_wait_cards(pages: DataFrame) -> DataFrame:
    """One wait record per card page, from its ``div.s-edq-primary-card`` blocks in document order."""
    segments = F.split(F.concat(F.lit("\u0001"), F.col("html")), _CARD_START_RE)
    cards = F.transform(F.slice(segments, 2, F.greatest(F.size(segments) - 1, F.lit(1))), lambda s: strip_tags(_card_html(s)))
    cards = F.when(F.size(segments) > 1, cards).otherwise(F.array().cast("array<string>"))

    def card_value(text: Column, kind: str) -> Column:
        n = first_int_text(text)
        patient = F.contains(text, F.lit("Patient"))
        if kind == "patients":
            return F.when(patient & n.isNotNull(), F.concat(n, F.lit(" patient(s)")))
        wait = ~patient & (F.contains(text, F.lit("min")) | F.contains(text, F.lit("Hour")))
        return F.when(
            wait & n.isNotNull(),
            F.when(F.contains(text, F.lit("Hour")), F.concat(n, F.lit(" hour(s)"))).otherwise(F.concat(n, F.lit(" min"))),
        )

    def last_set(kind: str) -> Column:
        vals = F.filter(F.transform(F.col("cards"), lambda t: card_value(t, kind)), lambda v: v.isNotNull())
        return F.coalesce(F.try_element_at(vals, F.lit(-1)), F.lit("N/A"))

    return (
        pages.where(F.col("layout") == "cards")
        .select("page_id", "hospital_name", "fetched_at", cards.alias("cards"))
        .select(
            "page_id",
            "hospital_name",
            last_set("patients").alias("patients_waiting"),
            last_set("wait").alias("doctor_wait_time"),
            F.col("fetched_at").alias("updated_at"),
        )
    )


def union_wait_feeds(matrix: DataFrame | None, cards: DataFrame | None, feed: DataFrame | None) -> DataFrame:
    """Bag union of both page extractors and the wait feed (copies of one ingest_seq once)."""
    parts = []
    if matrix is not None:
        parts.append(matrix.select(F.lit("table").alias("source_kind"), F.col("page_id").alias("source_id"), *RAW_WAIT_COLUMNS[2:]))
    if cards is not None:
        parts.append(cards.select(F.lit("cards").alias("source_kind"), F.col("page_id").alias("source_id"), *RAW_WAIT_COLUMNS[2:]))
    if feed is not None:
        parts.append(
            feed.dropDuplicates(["ingest_seq"]).select(
                F.lit("feed").alias("source_kind"), F.col("ingest_seq").alias("source_id"), *RAW_WAIT_COLUMNS[2:]
            )
        )
    if not parts:
        raise ValueError("no wait source given")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def _parsed(raw: DataFrame) -> DataFrame:
    """Raw wait rows with the parsed fields and the validity tests used by cleaning and quarantine."""
    digits = first_int_text(F.col("doctor_wait_time"))
    low = F.lower(F.col("doctor_wait_time"))
    mult = F.when(F.contains(low, F.lit("hour")) | F.contains(low, F.lit("hr")), F.lit(60)).otherwise(F.lit(1))
    # A number too large for an int can only be an overflow; it is null here.
    minutes = first_int(F.col("doctor_wait_time")).cast("bigint") * mult
    hours = F.round(minutes / F.lit(60), 2)
    name = strip_ws(F.col("hospital_name"))
    return raw.select(
        "*",
        name.alias("_name"),
        first_int(F.col("patients_waiting")).alias("_patients"),
        digits.isNotNull().alias("_has_wait"),
        minutes.alias("_minutes"),
        hours.alias("_hours"),
        (digits.isNotNull() & (hours.isNull() | (hours > F.lit(MAX_WAIT_HOURS)))).alias("_overflow"),
        (name.isNull() | (name == F.lit(""))).alias("_no_name"),
        (F.char_length(name) > F.lit(MAX_NAME_LENGTH)).alias("_too_long"),
    )


def clean_wait_records(raw: DataFrame) -> DataFrame:
    """Typed wait records: patient count, waiting minutes, hours (2 dp) and an ``H hr M min`` label."""
    p = _parsed(raw)
    minutes = F.col("_minutes").cast("int")
    # Both tests name a parsed field once: Spark repeats the parsing for every mention in a filter.
    return p.where((F.col("_name") != F.lit("")) & (F.col("_hours") <= F.lit(MAX_WAIT_HOURS))).select(
        "source_kind",
        "source_id",
        F.col("_name").alias("hospital_name"),
        F.col("_patients").alias("patients_waiting_count"),
        minutes.alias("doctor_wait_minutes"),
        F.col("_hours").cast("decimal(4,2)").alias("wait_time_hrs"),
        F.concat(F.floor(minutes / 60).cast("string"), F.lit(" hr "), F.pmod(minutes, F.lit(60)).cast("string"), F.lit(" min")).alias(
            "formatted_wait_time"
        ),
        "updated_at",
    )


def quarantine_wait_records(raw: DataFrame) -> DataFrame:
    """Raw wait rows that cleaning or the stored-table constraints reject, with every reason."""
    p = _parsed(raw)
    reasons = F.array_compact(
        F.array(
            F.when(F.col("_no_name"), F.lit("no_name")),
            F.when(~F.col("_has_wait"), F.lit("no_wait")),
            F.when(F.col("_overflow"), F.lit("hours_overflow")),
            F.when(F.coalesce(F.col("_too_long"), F.lit(False)), F.lit("name_too_long")),
        )
    )
    return p.select("source_kind", "source_id", "hospital_name", "doctor_wait_time", reasons.alias("reasons")).where(
        F.size("reasons") > 0
    )


def newest_first_key(ts: Column, *tiebreak: Column) -> Column:
    """Ordering struct where a null time counts as newer than any time."""
    return F.struct(ts.isNull().alias("_null_ts"), ts.alias("_ts"), *[t.alias(f"_t{i}") for i, t in enumerate(tiebreak)])


def latest_waits(clean: DataFrame) -> DataFrame:
    """Newest clean record per exact hospital name (null time newest; ties by source_id, source_kind)."""
    payload = F.struct("patients_waiting_count", "doctor_wait_minutes", "wait_time_hrs", "updated_at")
    key = newest_first_key(F.col("updated_at"), F.col("source_id"), F.col("source_kind"))
    return (
        clean.groupBy("hospital_name")
        .agg(F.max_by(payload, key).alias("w"))
        .select("hospital_name", "w.*")
    )


def wait_leaderboard(latest: DataFrame) -> DataFrame:
    """Current waits numbered from the shortest; one row per hospital (a small, bounded table)."""
    from pyspark.sql import Window

    w = Window.orderBy(F.col("wait_time_hrs").asc_nulls_last(), F.col("hospital_name"))
    return latest.select(
        F.row_number().over(w).alias("position"), "hospital_name", "wait_time_hrs", "patients_waiting_count", "updated_at"
    )


def hourly_wait_trend(clean: DataFrame) -> DataFrame:
    """Per hospital and clock hour: record count, mean and max waiting minutes, mean patients."""
    return (
        clean.where(F.col("updated_at").isNotNull())
        .groupBy("hospital_name", F.date_trunc("hour", F.col("updated_at")).cast("timestamp_ntz").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.avg("doctor_wait_minutes").alias("avg_wait_minutes"),
            F.max("doctor_wait_minutes").alias("max_wait_minutes"),
            F.avg("patients_waiting_count").alias("avg_patients"),
        )
    )


def approx_wait_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per hospital: exact record count and approximate p50 / p90 waiting minutes (mergeable sketch)."""
    q = F.percentile_approx("doctor_wait_minutes", [0.5, 0.9], accuracy)
    return clean.groupBy("hospital_name").agg(F.count(F.lit(1)).alias("records"), q.alias("q")).select(
        "hospital_name",
        "records",
        F.get(F.col("q"), 0).cast("double").alias("p50_minutes"),
        F.get(F.col("q"), 1).cast("double").alias("p90_minutes"),
    )
