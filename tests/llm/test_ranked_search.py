"""Ranked search against plain Python, on small texts made up for the test."""

import math
import random
import re
from collections import Counter

import pytest

from gleaner.llm import ranked_search


def split(text):
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, top):
    """Every document scored for every item."""
    counts = {i: Counter(split(t)) for i, t in docs}
    n_docs, n_terms = sum(1 for c in counts.values() if c), sum(c.total() for c in counts.values())
    held = Counter(t for c in counts.values() for t in c)
    out = []
    for item, text in items:
        scored = []
        for doc, c in counts.items():
            m = 10 + 90 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(split(text)) if c[t])
            if score > 0:
                scored.append((-score, doc))
        out += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("block", [40, 5000])
def test_search_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", block)
    monkeypatch.setattr(ranked_search, "STRIDE", 16)
    rng = random.Random(9)
    vocabulary = ["the"] * 60 + ["of", "And"] * 20 + [f"w{k}" for k in range(40)] * 2 + [f"rare{k}é" for k in range(300)] + ["漢字", "x_y", "A1"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", "-", "\n", " ... "]) for _ in range(n))
    docs = [text(rng.randint(1, 40)) for _ in range(900)] + [None, "", " .. ", text(20_000)]
    docs += docs[:30]  # copies have equal scores
    items = [text(rng.randint(1, 30)) for _ in range(25)] + ["the", "of the", None, "nowhere", "", docs[3]]
    rows = spark.createDataFrame([(i * 3, t, "clash", 1) for i, t in enumerate(docs)], "doc_id long, text string, terms string, rank int")
    queries = spark.createDataFrame([(i, t, 5) for i, t in enumerate(items)], "item_id long, text string, doc_id long")
    for top in (10, 3):
        got = ranked_search.rank_documents(rows.repartition(3), queries, top).collect()
        assert sorted(map(tuple, got)) == ranked([(i * 3, t) for i, t in enumerate(docs)], list(enumerate(items)), top)


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "one two")], none.schema)
    assert ranked_search.rank_documents(none, some).collect() == [] == ranked_search.rank_documents(some, none).collect()
