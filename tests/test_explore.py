"""Dashboard word counts under a filter, against a plain-Python computation."""

import re
from collections import Counter

from gleaner import jobs
from gleaner.operators.explore import Selection

CLASSES = {"NN": "noun", "NNP": "noun", "NNS": "noun", "VB": "verb", "VBD": "verb", "VBG": "verb", "VBN": "verb",
           "VBP": "verb", "VBZ": "verb", "JJR": "adjective", "JJS": "adjective"}


def _plain_counts(rows, lexicon):
    best = {}
    for word, tag, freq in sorted(lexicon, key=lambda r: (r[0], -r[2], r[1])):
        best.setdefault(word, tag)
    counts = Counter()
    for text in rows:
        for tok in re.sub(r"[.,!?]", " ", text).split():
            tag = best.get(tok) or best.get(tok.lower())
            if tag in CLASSES:
                counts[(CLASSES[tag], tok)] += 1
    out = []
    for cls in ("noun", "verb", "adjective"):
        ranked = sorted(((w, n) for (c, w), n in counts.items() if c == cls), key=lambda x: (-x[1], x[0]))
        out += [(cls, w, n, i + 1) for i, (w, n) in enumerate(ranked)]
    return sorted(out)


def test_filtered_word_counts_match_plain_python(spark, sf001):
    agg = jobs.cap_amount(spark, sf001).collect()
    in_range = [r for r in agg if r["gender"] == "female" and r["usdollar"] is not None and 100 <= r["usdollar"] <= 600]
    question = Counter(r["question"] for r in in_range).most_common(1)[0][0]
    sel = Selection(genders=("female",), questions=(question,), min_amount=100, max_amount=600)
    top = max(r["usdollar"] for r in agg if r["usdollar"] is not None)
    active = sel.min_amount > 1 or sel.max_amount < top
    rows = [r["agg_response"] for r in agg if r["gender"] == "female" and r["question"] == question
            and (not active or (r["usdollar"] is not None and 100 <= r["usdollar"] <= 600))]
    lexicon = [(r["word"], r["tag"], r["freq"]) for r in jobs.table(spark, sf001, "word_tags").collect()]
    got = sorted(tuple(r) for r in jobs.explore_word_counts(spark, sf001, sel).collect())
    assert got == _plain_counts(rows, lexicon)
    assert got


def test_empty_selection_gives_no_rows(spark, sf001):
    sel = Selection(campaigns=("no such campaign",))
    assert jobs.explore_word_counts(spark, sf001, sel).count() == 0
    assert jobs.explore_cloud(spark, sf001, sel).count() == 0
