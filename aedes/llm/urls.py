"""URL filters: a trie over reversed host labels and path segments, with the longest rule winning."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULES_PER_TRIE = 200_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def build_trie(rules: list[tuple[str, str, str]]) -> dict:
    """Nested dictionaries by host label, last label first, then, under ``None``, by path segment."""
    hosts: dict = {}
    for rule in rules:
        host, path, _ = rule
        node = hosts
        for label in reversed(host.split(".")) if host else ():
            node = node.setdefault(label, {})
        *whole, rest = path.split("/")
        node = node.setdefault(None, {})
        for segment in whole:
            node = node.setdefault(segment, {})
        node.setdefault(None, []).append((rest, rule))
    return hosts


def longest_rule(trie: dict, host: str, path: str) -> tuple[str, str, str] | None:
    """The rule with most host labels, then the longest path; block goes before allow."""
    node, found = trie, [trie.get(None)]
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        found.append(node.get(None))
    segments = path.split("/")
    for paths in reversed(found):
        best = None
        for segment in segments if paths else ():
            for rest, rule in paths.get(None, ()):
                if segment.startswith(rest):
                    best = max(best or rule, rule, key=lambda r: (len(r[1]), r[2] == "block"))
            paths = paths.get(segment)
            if paths is None:
                break
        if best:
            return best
    return None


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).  A
    rule holds for its host and all subdomains, where the path starts with its
    path; an empty host holds everywhere.  Without a rule the verdict is
    ``default`` and ``rule`` is null.  A null URL, or one without ``://``, has an
    empty host and path.  Rules are broadcast as tries of at most
    ``RULES_PER_TRIE`` rules; longer lists take several tries, one after the other.
    """
    spark = pages.sparkSession
    rules = rules.select(F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict").distinct()
    tries = -(-rules.count() // RULES_PER_TRIE)
    keys = list({"host", "path", "rule", "verdict"} & set(pages.columns))
    out = pages.drop(*keys).withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
    best = F.lit(None).cast("struct<labels:int,chars:int,block:boolean,host:string,path:string,verdict:string>")
    for k in range(tries):
        part = rules.where(F.pmod(F.xxhash64("host", "path", "verdict"), F.lit(tries)) == k)
        trie = spark.sparkContext.broadcast(build_trie([tuple(r) for r in part.collect()]))

        @F.pandas_udf("labels int, chars int, block boolean, host string, path string, verdict string")
        def look_up(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
            for hosts, paths in batches:
                found = [longest_rule(trie.value, h, p) or (None, None, None) for h, p in zip(hosts, paths)]
                yield pd.DataFrame({
                    "labels": pd.array([None if h is None else len(h.split(".")) if h else 0 for h, _, _ in found], "Int32"),
                    "chars": pd.array([None if p is None else len(p) for _, p, _ in found], "Int32"),
                    "block": [v == "block" for _, _, v in found], "host": [h for h, _, _ in found],
                    "path": [p for _, p, _ in found], "verdict": [v for _, _, v in found]})

        out = out.withColumn(f"_found{k}", look_up("host", "path"))
        found = F.when(F.col(f"_found{k}.verdict").isNotNull(), F.col(f"_found{k}"))
        best = found if tries == 1 else F.greatest(best, found)
    best = F.struct(best.alias("r"))["r"]
    rule = F.concat(best["host"], best["path"])
    return out.withColumns({"rule": rule, "verdict": F.coalesce(best["verdict"], F.lit(default))}).drop(*[f"_found{k}" for k in range(tries)])
