"""Loose matches beside fixed ones.  All numbers and addresses are made up for the test."""

import random

from aedes.llm.identifiers import KINDS, LOOSE, fixed_spans, loose_spans


def test_loose_spans_touch_no_others():
    draw = random.Random(5)
    parts = ["+49 30 1234567", "0301 234567", "555-0142", "a@b.example", "a [at] b.example", "10.0.0.1", "4111 1111 1111 1111", "word", ","]
    for _ in range(200):
        text = draw.choice(["", " "]).join(draw.choices(parts, k=12))
        fixed = fixed_spans(text)
        taken, want = [(a, b) for a, _, b in fixed], []
        for a, kind, b in sorted((m.start(), KINDS.index(k), m.end()) for k, p in LOOSE.items() for m in p.finditer(text)):
            if all(b <= x or y <= a for x, y in taken):
                want.append((a, kind, b))
                taken.append((a, b))
        assert loose_spans(text, fixed) == want


def test_a_megabyte_of_numbers_has_all_its_spans():
    text = "0301 234567, " * 80_000
    assert len(loose_spans(text, fixed_spans(text))) == 80_000
