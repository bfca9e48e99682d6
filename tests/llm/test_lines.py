"""Removal of repeated lines, against a plain version over all lines."""

from collections import defaultdict

from aedes.llm.lines import drop_repeated_lines

SCHEMA = "doc_id long, text string, lost string, n_lines long, pos long, version string"
BLANKS = " \t\n\v\f\r"


def key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def plain(docs, min_chars=10, min_docs=2):
    where = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            where[key(line)].add(doc_id)
    out = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        lost = lambda k: len(k) >= min_chars and len(where[k]) >= min_docs and min(where[k]) != doc_id
        kept = [line for line in lines if not lost(key(line))]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


def run(spark, docs, **limits):
    # The extra columns clash with names that the operator uses itself.
    rows = [(d, t, "x", 7, 7, "x") for d, t in docs]
    return sorted(tuple(r) for r in drop_repeated_lines(spark.createDataFrame(rows, SCHEMA), **limits).collect())


def test_equals_a_plain_version_on_odd_texts(spark):
    notice = "All rights reserved"
    docs = [
        (5, f"{notice}\nown line of five\n\n{notice}"), (3, f"  {notice.upper()}\t\nshort"), (9, f"short\n{notice}\n"), (4, None), (8, ""),
        (6, "ÄRGER im Flughafen"), (7, "ärger im Flughafen\nÄRGER im Flughafen "), (1, "twice in one document\ntwice in one document"),
        (2, "\n\n"), (12, "ends with the notice\r\n" + notice), (13, "\x0b" + notice + "\x00"), (10, "nine char"), (11, "nine char"),
    ]
    assert run(spark, docs) == plain(docs)
    assert run(spark, docs, min_chars=5, min_docs=3) == plain(docs, 5, 3)


def test_long_text_keeps_every_other_line(spark):
    lines = [f"line number {i} of a long text" for i in range(30_000)]
    docs = [(1, "\n".join(lines[::2])), (2, "\n".join(lines))]
    assert run(spark, docs)[1] == (2, "\n".join(lines[1::2]), 30_000, 15_000)


def test_repeated_ids_missing_ids_and_no_rows(spark):
    line = "a line that is shared"
    docs = spark.createDataFrame([(1, line), (2, line), (2, line), (2, f"other\n{line}"), (None, line)], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["text"], r["n_dropped"]) for r in drop_repeated_lines(docs).collect())
    assert got == [(0, line, 0), (1, line, 0), (2, "", 1), (2, "", 1), (2, "other", 1)]
    assert drop_repeated_lines(docs.limit(0)).count() == 0
