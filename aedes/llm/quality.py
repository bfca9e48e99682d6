"""Quality rules whose thresholds limit how many good documents they reject, in Spark expressions only.

Documents are measured in one pass.  Cutoffs may reject documents only if
labelled documents prove them safe: in each stratum, an exact binomial bound on
the share of good documents that the cutoffs of all measures reject together
must stay within the limit.  They are tightened in an order that does not depend
on good documents, up to the first that fails, so the number of cutoffs costs no
confidence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aedes.llm.text import WORD, stored

# Measures and the cutoffs tried for each; a document is rejected above a cutoff.
CUTOFFS = {
    "symbols_per_word": [0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.8, 1.2, 2.0, 3.0],
    "marks_per_word": [0.15, 0.3, 0.5, 0.8, 1.2, 1.6, 2.0, 3.0],
    "capitals_per_char": [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8],
    "repeated_words": [0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.5],
    "repeated_lines": [0.05, 0.1, 0.2, 0.3, 0.5, 0.7],
}
# All cutoffs from loosest to strictest, by their place among those of their measure.
STEPS = [(m, c) for _, m, c in sorted(((len(cs) - i) / len(cs), m, c) for m, cs in CUTOFFS.items() for i, c in enumerate(cs))]


def measure_quality(docs: DataFrame, text_col: str = "text", window: int = 5, keep: list[str] | None = None) -> DataFrame:
    """Add word and repetition counts of every whole text and store the result; a null text has none.

    ``n_repeat_words`` counts words inside any run of ``window`` words that
    occurs at least twice in the text.  ``keep`` names the columns to store beside
    the counts (all by default).  Runs are compared by 64-bit hashes less
    the bits that number them, so texts of 20,000 words keep 49 bits.
    """
    text = F.coalesce(text_col, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD))
    out = docs.withColumns({"_hashes": F.transform(words, lambda w: F.xxhash64(w)), "_lines": lines})
    n = F.size("_hashes")
    out = out.withColumns({"n_words": n.cast("long"), "_bits": F.length(F.bin(n))})

    def numbered(i: Column) -> Column:
        run = F.xxhash64(*[F.get("_hashes", i + k) for k in range(window)])
        return F.coalesce(F.call_function("shiftleft", run, F.col("_bits")).bitwiseOR(i.cast("long")), F.lit(0).cast("long"))

    runs = F.when(n >= window, F.transform(F.sequence(F.lit(0), n - window), numbered)).otherwise(F.array().cast("array<bigint>"))
    out = out.withColumn("_runs", F.sort_array(runs))
    key = lambda x: F.call_function("shiftright", x, F.col("_bits"))
    twice = F.filter("_runs", lambda x, i: F.coalesce(key(x) == key(F.get("_runs", i + 1)), F.lit(False))
                     | ((i > 0) & F.coalesce(key(x) == key(F.get("_runs", i - 1)), F.lit(False))))
    place = lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1)
    out = out.withColumn("_places", F.sort_array(F.transform(twice, place)))
    covered = F.transform("_places", lambda p, i: F.least(F.lit(window).cast("long"), F.coalesce(F.get("_places", i + 1) - p, F.lit(window).cast("long"))))
    zero = F.lit(0).cast("long")
    counts = {
        "word_chars": F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_marks": F.regexp_count(text, F.lit(r"[!-/:-@\[-`{-~]")).cast("long"),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.aggregate(covered, zero, lambda a, x: a + x),
    }
    keep = [c for c in (docs.columns if keep is None else keep) if c not in counts and c != "n_words"]
    # Stored, because Spark would otherwise measure again wherever a count is used.
    return stored(out.select(*keep, "n_words", *[c.alias(k) for k, c in counts.items()]), "quality")


def base_failed() -> Column:
    """Too short to judge, or more than a fifth of the words repeated."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _measures() -> dict[str, Column]:
    share = lambda a, b: F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(0.0)
    return {"symbols_per_word": share("n_symbols", "n_words"), "marks_per_word": share("n_marks", "n_words"),
            "capitals_per_char": share("n_capitals", "word_chars"), "repeated_words": share("n_repeat_words", "n_words"),
            "repeated_lines": share("n_dup_lines", "n_lines")}


def chance_of_at_most(k: Column, n: Column, p: Column) -> Column:
    """The exact binomial probability of at most ``k`` hits in ``n`` trials of chance ``p``, summed from logarithms."""
    step = lambda a, j: F.struct(
        (a["term"] + F.log((n - j + 1) / j) + F.log(p / (1 - p))).alias("term"),
        (F.greatest(a["sum"], a["term"] + F.log((n - j + 1) / j) + F.log(p / (1 - p)))
         + F.log1p(F.exp(-F.abs(a["sum"] - (a["term"] + F.log((n - j + 1) / j) + F.log(p / (1 - p))))))).alias("sum"))
    none = n * F.log1p(-p)
    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k.cast("long"))).otherwise(F.array().cast("array<bigint>"))
    return F.exp(F.aggregate(steps, F.struct(none.alias("term"), none.alias("sum")), step)["sum"])


def safe_cutoffs(measured: DataFrame, labels: DataFrame, stratum_col: str = "lang", limit: float = 0.01,
                 error: float = 0.05) -> DataFrame:
    """The cutoffs of each stratum that together reject most labelled bad documents among those proved safe.

    ``limit`` bounds the share of a stratum's good documents that all measures
    together may reject, with probability ``1 - error`` over all strata at once
    (Bonferroni).  Cutoffs are added in the order of ``STEPS``, without those that
    reject no further labelled bad document.  Each step rejects at least what the
    one before did, so those that pass the test are the ones before the first
    failure.  Too few labels prove nothing, and then no cutoff is returned: 4
    strata need 436 good labels each, more if a good document is rejected.  A step
    must also reject more bad than good documents; of equal ones the loosest wins.
    """
    judged = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality is not null")
    known = measured.where(~base_failed()).select("doc_id", F.col(stratum_col).alias("stratum"), *[c.alias(m) for m, c in _measures().items()])
    over = F.array_compact(F.array(*[F.when(F.col(m) > c, F.lit(i)) for i, (m, c) in enumerate(STEPS)]))
    known = known.join(judged, "doc_id").select("stratum", "quality", over.alias("over"))
    good, bad = F.count_if(F.col("quality") > 0), F.count_if(F.col("quality") <= 0)
    # From here on there is a row per stratum and combination of cutoffs.
    known = stored(known.groupBy("stratum", "over").agg(good.alias("good"), bad.alias("bad")), "levels")
    per = Window.partitionBy("stratum")
    useful = F.collect_set(F.when(F.col("bad") > 0, F.array_min("over"))).over(per)
    steps = known.withColumn("useful", useful).groupBy("stratum", F.array_min(F.array_intersect("over", "useful")).alias("step")).agg(
        F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    so_far = per.orderBy(F.asc_nulls_last("step"))
    sums = steps.select("stratum", "step", F.sum("good").over(per).alias("n"), F.sum("good").over(so_far).alias("k"),
                        F.sum("bad").over(so_far).alias("hits")).where("step is not null")
    n_strata = max(1, known.select("stratum").distinct().count())
    # Above the limit itself no bound can hold, so the sum below has few terms.
    proved = sums.where(F.col("k") <= F.col("n") * limit).where(
        chance_of_at_most(F.col("k"), F.col("n"), F.lit(limit)) <= error / n_strata)
    gain = F.when(F.col("hits") > F.col("k"), F.struct(F.col("hits") - F.col("k"), -F.col("step")))
    taken = proved.withColumn("last", F.max_by("step", gain).over(per)).where("step <= last")
    cutoff = F.get(F.array(*[F.struct(F.lit(m).alias("measure"), F.lit(c).alias("cutoff")) for m, c in STEPS]), F.col("step"))
    return taken.select("stratum", cutoff.alias("x")).groupBy("stratum", "x.measure").agg(F.min("x.cutoff").alias("cutoff"))


def judge_quality(measured: DataFrame, labels: DataFrame, stratum_col: str = "lang", limit: float = 0.01) -> DataFrame:
    """Add ``base_failed`` and ``kept``: rejected are documents that fail the base rules or exceed a safe cutoff.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null is ignored, of
    several the lowest counts).  A null stratum is a stratum.  Every row of
    ``measured`` stays, with its columns.
    """
    cutoffs = safe_cutoffs(measured, labels, stratum_col, limit).groupBy(F.col("stratum").alias("_stratum")).agg(
        F.map_from_entries(F.collect_list(F.struct("measure", "cutoff"))).alias("_cutoffs"))
    over = F.lit(False)
    for name, measure in _measures().items():
        over = over | F.coalesce(measure > F.col("_cutoffs")[name], F.lit(False))
    out = measured.join(cutoffs, F.col(stratum_col).eqNullSafe(F.col("_stratum")), "left")
    return out.withColumns({"base_failed": base_failed(), "kept": ~base_failed() & ~over}).drop("_stratum", "_cutoffs")
