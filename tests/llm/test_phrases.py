"""Phrase mining against plain Python, on small texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from gleaner.llm import phrases


def mined(rows, least, top):
    """All phrases by brute force: the same rule, counted with dictionaries."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = [w for w in re.split("[ \t]+", piece) if w]
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in often.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in often.items()):
                continue
            score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


def test_collocations_equal_brute_force(spark):
    rng = random.Random(5)
    vocabulary = ["the", "of", "Red", "tape", "émile", "New", "york", "city", "x", "漢字", "a|b"]
    line = lambda: "".join(rng.choice(vocabulary) + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n", "\x0b"]) for _ in range(rng.randint(0, 60)))
    rows = [(line(), rng.choice(["en", "fr", None])) for _ in range(300)]
    rows += [(None, "en"), ("", None), (" \n.", "de"), ("new york city " * 4000, "en"), rows[0], rows[0]]
    docs = spark.createDataFrame([(t, lang, 1, "clash", 2) for t, lang in rows], "text string, lang string, n int, phrase string, size int")
    for least, top in ((10, 2000), (40, 15)):
        got = phrases.collocations(docs.repartition(5), least=least, top=top).collect()
        assert sorted(map(tuple, got)) == mined(rows, least, top)


def test_phrases_that_the_sample_misses_are_found(spark, monkeypatch):
    # With an almost empty sample all proposals come from the border, one length after the other.
    monkeypatch.setattr(phrases, "SAMPLE", 10**9)
    docs = spark.createDataFrame([("one two three four", "en")] * 12 + [("two three", "en")] * 3, "text string, lang string")
    got = {r["phrase"]: r["n"] for r in phrases.frequent_phrases(docs, 10, 4).collect()}
    assert got == {"": 54, "one": 12, "two": 15, "three": 15, "four": 12, "one two": 12, "two three": 15, "three four": 12,
                   "one two three": 12, "two three four": 12, "one two three four": 12}


def test_only_frequent_phrases_are_sent_as_text(spark, monkeypatch):
    for name in ("HASHED", "CHUNK", "BLOCK"):  # many blocks in each task
        monkeypatch.setattr(phrases, name, 500)
    rows = [(f"rare{i} only{i} once{i}. new york city, rare{i}".encode(), "en") for i in range(300)]
    texts = spark.createDataFrame(rows, "text binary, lang string").repartition(3)
    for parts in (0, 4):
        frequent = phrases._frequent(texts, 3, 300, np.zeros(1 << (phrases.BITS - 3), dtype=np.uint8), parts)
        sent = {r["phrase"]: r["n"] for r in phrases._counted(texts, 3, frequent).collect()}
        assert sent == {"": 2100} | dict.fromkeys(["new", "york", "city", "new york", "york city", "new york city"], 300)


def test_empty_table_gives_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
