"""Connected components against a plain search, and word-wise encoding against the tokenizer itself."""

import os
import random

import numpy as np
import pytest

from aedes.llm.components import connected_components
from aedes.llm.token_output import TextEncoder


def roots_by_search(edges):
    root = {n: n for e in edges for n in e}
    while True:
        before = dict(root)
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root


def test_components_of_chains_stars_and_repeated_edges(spark):
    ids = random.Random(7).sample(range(10_000), 90)
    chain = list(zip(ids[:40], ids[1:40]))
    star = [(ids[40], other) for other in ids[41:80]]
    pairs = [(ids[80], ids[81]), (ids[81], ids[80]), (ids[82], ids[83]), (ids[82], ids[83]), (ids[82], ids[82])]
    edges = chain + star + pairs
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.root for r in found} == roots_by_search(edges)


def test_no_edges_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).isEmpty()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_words_around_line_breaks_are_encoded_as_in_the_whole_text():
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Made up for the test: odd white space, marks, accents and a control string.
    texts = ["", "a\nb", "a\n\nb c", "x \n y", "\na b", "a b\n", "é\nété o'\n's a\n's", "a 1\n2\n3 .\n.", "a b\r\nc", "a b\n c",
             "a b\n<|x|>", "it'\ns b'\ns", "one, two.\nThree two, one.", "a b \nc", "a b\n c d"]
    whole = encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    for _ in range(2):  # the second time all words are known
        assert encoder.encode(texts) == [np.array(e.ids, "<u4").tobytes() for e in whole]
