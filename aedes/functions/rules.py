"""Rule data (``lookup_rules``) turned into column expressions.

The rule table is configuration: a few dozen ordered keyword rules per set.
It is read once, its size is checked against ``MAX_RULES``, and each set is
compiled into a literal expression (an ordered array or a map) so that every
lookup runs inside whole-stage codegen on the executors, with no join and no
shuffle of the fact data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RULES = 10_000


@dataclass(frozen=True)
class Rule:
    priority: int
    pattern: str
    value: str


class RuleBook:
    """Ordered rule sets keyed by ``rule_set``; copies of (rule_set, priority) count once."""

    def __init__(self, sets: dict[str, list[Rule]]):
        self.sets = sets

    @classmethod
    def from_table(cls, rules: DataFrame) -> "RuleBook":
        bounded = rules.select("rule_set", "priority", "pattern", "value").dropDuplicates(["rule_set", "priority"])
        rows = bounded.limit(MAX_RULES + 1).collect()
        if len(rows) > MAX_RULES:
            raise ValueError(f"lookup_rules holds more than {MAX_RULES} rules; it is not rule data")
        sets: dict[str, list[Rule]] = {}
        for r in rows:
            if r["rule_set"] is None or r["pattern"] is None or r["value"] is None:
                continue
            sets.setdefault(r["rule_set"], []).append(Rule(int(r["priority"]), r["pattern"], r["value"]))
        for rs in sets.values():
            rs.sort(key=lambda rule: rule.priority)
        return cls(sets)

    def rules(self, rule_set: str) -> list[Rule]:
        return self.sets.get(rule_set, [])

    # ------------------------------------------------------------------ helpers
    def first_contained(self, rule_set: str, text: Column, lower: bool = True) -> Column:
        """Struct(pattern, value) of the first rule (by priority) whose pattern occurs in ``text``."""
        rules = self.rules(rule_set)
        if not rules:
            return F.lit(None).cast("struct<pattern:string,value:string>")
        fold = F.lower if lower else lambda c: c
        sought = lambda r: fold(F.lit(r.pattern)).alias("sought")
        arr = F.array(*[F.struct(F.lit(r.pattern).alias("pattern"), F.lit(r.value).alias("value"), sought(r)) for r in rules])
        # As the element of an array, the text is folded once and not for every rule.
        hits = F.transform(F.array(fold(text)), lambda hay: F.get(F.filter(arr, lambda r: F.contains(hay, r["sought"])), 0))
        return F.get(hits, 0)

    def value_map(self, rule_set: str, upper_keys: bool = False) -> Column:
        """Map pattern -> value of a set (first rule by priority wins on repeats)."""
        seen: dict[str, str] = {}
        for r in self.rules(rule_set):
            key = r.pattern.upper() if upper_keys else r.pattern
            seen.setdefault(key, r.value)
        if not seen:
            return F.create_map().cast("map<string,string>")
        return F.map_from_arrays(F.array(*[F.lit(k) for k in seen]), F.array(*[F.lit(v) for v in seen.values()]))

    def values(self, rule_set: str) -> list[str]:
        out: list[str] = []
        for r in self.rules(rule_set):
            if r.value not in out:
                out.append(r.value)
        return out

    def patterns(self, rule_set: str) -> list[str]:
        return [r.pattern for r in self.rules(rule_set)]

    # ------------------------------------------------------------- rule sets
    def area_district(self, area_name: Column) -> Column:
        """Postal district of an area name: first keyword rule, else D01; empty gives Unknown."""
        hit = self.first_contained("area_district", area_name)
        return (
            F.when(area_name.isNull(), F.lit(None).cast("string"))
            .when(area_name == F.lit(""), F.lit("Unknown"))
            .otherwise(F.coalesce(hit["value"], F.lit("D01")))
        )

    def sector_region(self, sector: Column, default: str = "Central Area") -> Column:
        return F.coalesce(F.try_element_at(self.value_map("postal_sector"), sector), F.lit(default))

    def rain_phrase_match(self, text: Column) -> Column:
        """True when the lower-cased text contains any lower-cased rain phrase; null text is false."""
        phrases = [p.lower() for p in self.patterns("rain_phrase")]
        if not phrases:
            return F.lit(False)
        arr = F.array(*[F.lit(p) for p in phrases])
        low = F.lower(text)
        return F.coalesce(F.exists(arr, lambda p: F.contains(low, p)), F.lit(False))

    def expand_words(self, words: Column) -> Column:
        """Upper-case each word and replace street abbreviations by their full word."""
        m = self.value_map("street_abbrev", upper_keys=True)
        return F.transform(words, lambda w: F.coalesce(F.try_element_at(m, F.upper(w)), F.upper(w)))

    def locality_sector(self, locality: Column) -> Column:
        """Struct(pattern, value) of the first locality keyword found in the lower-cased locality."""
        return self.first_contained("locality_sector", locality)
