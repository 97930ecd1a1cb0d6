"""Document operators against plain Python on small rows made up for the tests, odd rows included."""

import itertools
import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gleaner import tables
from gleaner.llm import decontaminate, katz, ngram_join, outliers, packing, queries, suffix_dedup
from gleaner.session import checkpoint_root, local_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, row string, start long"


def table(spark, texts, first=0):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(first + i, t, "en" if i % 3 else None, f"s{i % 4}", None, "x", "y", 5) for i, t in enumerate(texts)], SCHEMA)


def sentence(rng, n):
    return " ".join(rng.choice("abcdefghijklmnopqrstuvwxyz") + rng.choice("aeiou") * rng.randint(1, 3) + str(rng.randint(0, 60)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [sentence(rng, n) for n in (90, 120, 60, 400)]
    shared = sentence(rng, 55)
    near = []
    for k in range(12):
        words = base[k % 3].split()
        words[rng.randrange(len(words))] = f"new{k}"
        near.append(" ".join(words))
    quoting = [f"{sentence(rng, 70)} {shared} {sentence(rng, 70)}" for _ in range(3)]
    return [*base, *near, *quoting, base[0], base[0].upper(), None, "", " \n ", "one two", "One  two", "one two three", sentence(rng, 30_000)]


def words(text):
    return (text or "").encode().lower().split()


def test_near_duplicates_equal_brute_force(spark, texts):
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in map(words, texts)]
    root = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    docs = table(spark, texts)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similar_groups(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    kept = ngram_join.keep_one(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(root)


def test_repeated_passages_equal_brute_force(spark, texts):
    places = {}
    for i, text in enumerate(texts):
        w = words(text)
        for k in range(len(w) - 49):
            places.setdefault(tuple(w[k : k + 50]), []).append((i, k))
    want = {(i, (i, k) != min(v), x) for v in places.values() if len(v) > 1 for i, k in v for x in range(k, k + 50)}
    docs = table(spark, texts)
    spans = suffix_dedup.repeated_spans(docs).collect()
    assert {(r["doc_id"], r["copied"], x) for r in spans for x in range(r["start"], r["end"])} == want
    left = {r["doc_id"]: r["text"] for r in suffix_dedup.cut_repeats(docs).collect()}
    for i, text in enumerate(texts):
        assert words(left[i]) == [w for k, w in enumerate(words(text)) if (i, True, k) not in want]
    assert left[texts.index(None)] is None


def test_edited_test_items_are_found(spark):
    rng = random.Random(5)
    items = [sentence(rng, 40) for _ in range(5)]
    edited = items[1].split()
    edited[7] = edited[20] = "changed"
    del edited[30]
    docs = table(spark, [f"{sentence(rng, 200)} {items[0]} {sentence(rng, 50)}", " ".join(edited), sentence(rng, 300), None, ""])
    tests = spark.createDataFrame([*enumerate(items), (9, None), (10, "too short")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r for r in decontaminate.contaminated(docs, tests).collect()}
    assert set(got) == {(0, 0), (1, 1)}
    assert (got[0, 0]["score"], got[0, 0]["start"], got[0, 0]["end"]) == (1.0, 200, 240)
    assert [r["doc_id"] for r in decontaminate.keep_clean(docs, tests).orderBy("doc_id").collect()] == [2, 3, 4]


def test_test_items_with_a_fifth_of_their_words_edited_are_found(spark):
    rng = random.Random(6)
    items = [sentence(rng, 50) for _ in range(4)]
    edits = [lambda k, w: [f"new{k}"], lambda k, w: [w, f"new{k}"], lambda k, w: []]  # replaced, inserted, deleted
    copies = [" ".join(x for k, w in enumerate(item.split()) for x in (edit(k, w) if k % 5 == 4 else [w]))
              for item, edit in zip(items, [*edits, edits[0]], strict=True)]
    # The last item also stands in full in other documents.
    docs = table(spark, [*(f"{sentence(rng, 90)} {x} {sentence(rng, 90)}" for x in copies), *[items[3]] * 5, sentence(rng, 300)])
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["score"] for r in decontaminate.contaminated(docs, tests).collect()}
    assert set(got) == {(0, 0), (1, 1), (2, 2), (3, 3), *((k, 3) for k in range(4, 9))}
    assert got[0, 0] == got[3, 3] == 0.62
    assert [r["doc_id"] for r in decontaminate.keep_clean(docs, tests).collect()] == [9]


def test_quality_rules_count_and_reject(spark):
    rng = random.Random(8)
    good = [sentence(rng, rng.randint(60, 400)) for _ in range(300)]
    odd = ["$$$ ### &&& " * 3 + " ".join(w + "#$%&" for w in sentence(rng, 100).split()), None, "", "a b c " * 40, "é x\n\né x\n \ny"]
    got = {r["doc_id"]: r for r in outliers.quality_verdicts(table(spark, good + odd)).collect()}
    assert all(got[i]["kept"] for i in range(300))
    assert not got[300]["base_failed"] and not got[300]["kept"]
    assert [got[i]["base_failed"] for i in range(301, 305)] == [True] * 4
    assert [got[303][c] for c in outliers.STATISTICS] == [120, 120, 0, 0, 120]
    assert [got[304][c] for c in outliers.STATISTICS] == [5, 5, 0, 1, 0]


def test_packing_respects_conflicts_and_loses_nothing(spark, texts):
    rows = packing.pack(table(spark, texts), capacity=256).collect()
    bins, tokens = {}, {}
    for r in rows:
        bins.setdefault((r["block"], r["bin"]), []).append(r)
        tokens[r["doc_id"]] = tokens.get(r["doc_id"], 0) + r["n_tokens"]
    assert tokens == {i: len(words(t)) + 1 for i, t in enumerate(texts)}
    for held in bins.values():
        held.sort(key=lambda r: r["offset"])
        assert all(a["offset"] + a["n_tokens"] == b["offset"] for a, b in itertools.pairwise(held))
        assert held[-1]["offset"] + held[-1]["n_tokens"] <= 256
        assert len({r["doc_id"] % 4 for r in held}) == len({texts[r["doc_id"]] for r in held}) == len(held)
    # The tightest bin without a conflict, not the tightest.
    assert packing.best_fit([7, 6, 3], [1, 2, 1], 10) == [(0, 0), (1, 0), (1, 6)]


def test_near_duplicates_never_share_a_sequence(spark, tmp_path):
    rng = random.Random(4)
    base = sentence(rng, 100).split()
    texts = [" ".join([*base[:k], f"new{k}", *base[k + 1 :]]) for k in (3, 30, 60, 90)] + [sentence(rng, 100), None, None, "", ""]
    docs = spark.createDataFrame([(i, t, f"s{i}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.packed_sequences(spark, str(tmp_path)).collect()
    assert sorted((r["doc_id"], r["n_tokens"]) for r in rows) == [(i, len(words(t)) + 1) for i, t in enumerate(texts)]
    for copies in (range(4), (5, 6), (7, 8)):
        assert len({(r["block"], r["bin"]) for r in rows if r["doc_id"] in copies}) == len(copies)


def katz_by_hand(train, texts):
    """Log10 probabilities of ``texts`` under a backoff model with plain dictionaries, and the model itself."""
    sentences = [[None, *words(t), None] for t in train]
    single = Counter(w for s in sentences for w in s[1:])
    double = Counter(p for s in sentences for p in itertools.pairwise(s))
    tokens = sum(single.values())
    of_words, of_pairs = (katz.discounts(Counter(c.values())) for c in (single, double))
    kept = {w: n * (of_words[n] if n <= 5 else 1) for w, n in single.items()}
    unknown = max(1 - sum(kept.values()) / tokens, 1 / (tokens + 1))
    alone = {w: k * (1 - unknown) / sum(kept.values()) for w, k in kept.items()}
    left = {p: min(n * (of_pairs[n] if n <= 5 else 1), n - katz.CUT) for p, n in double.items()}
    lost, taken = Counter(), Counter()
    for (a, b), n in double.items():
        lost[a] += n - left[a, b]
        taken[a] += alone[b]

    def chance(a, b):
        if (a, b) in left:
            return left[a, b] / single[a]
        return alone.get(b, unknown) * (lost[a] / single[a] / (1 - taken[a]) if a in single else 1)

    scores = [sum(math.log10(chance(a, b)) for a, b in itertools.pairwise([None, *words(t), None])) for t in texts]
    return scores, chance, single


@pytest.mark.parametrize("share", [40, 500_000])
def test_backoff_scores_equal_a_model_of_all_pairs(spark, monkeypatch, share):
    """With a small share nearly all words and pairs are looked up by joins, with a large one none."""
    monkeypatch.setattr(katz, "SHARE", share)
    rng = random.Random(2)
    vocabulary = [f"w{k}" for k in range(300)]
    texts = [" ".join(rng.choices(vocabulary, [1 / (k + 1) for k in range(300)], k=rng.randint(1, 60))) for _ in range(400)]
    texts += [None, "", "", "rare words here", "rare", "never seen BEFORE"]
    train = [t for i, t in enumerate(texts) if i % 5]
    want, chance, single = katz_by_hand(train, texts)
    for before in ("w0", "w7", "w250", "rare", None, "unseen"):
        assert abs(sum(chance(before, w) for w in [*single, "unknown"]) - 1) < 1e-9
    rows = {r["doc_id"]: r for r in katz.score_texts(table(spark, texts), F.col("doc_id") % 5 == 0).collect()}
    assert [rows[i]["score"] for i in range(len(texts))] == pytest.approx(want)
    known = [sum(w in single for w in [*words(t), None]) for t in texts]
    assert [rows[i]["n_known"] for i in range(len(texts))] == known
    size = math.log10(sum(single.values()) + len(single) + 1)
    plain = [sum(math.log10(single[w] + 1) - size for w in [*words(t), None]) for t in texts]
    assert [rows[i]["base_score"] for i in range(len(texts))] == pytest.approx(plain)


@pytest.mark.parametrize("share", [0, 40, 500_000])
def test_backoff_scores_do_not_depend_on_blocks_and_groups(spark, monkeypatch, share):
    for name, value in (("SHARE", share), ("BLOCK", 2000), ("GROUP", 700)):
        monkeypatch.setattr(katz, name, value)
    rng = random.Random(5)
    texts = [" ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(rng.randint(0, 40))) for _ in range(1500)]
    want, _, _ = katz_by_hand([t for i, t in enumerate(texts) if i % 5], texts)
    rows = {r["doc_id"]: r["score"] for r in katz.score_texts(table(spark, texts).coalesce(2), F.col("doc_id") % 5 == 0).collect()}
    assert [rows[i] for i in range(len(texts))] == pytest.approx(want)


def test_backoff_tables_take_few_bytes_a_pair(spark, monkeypatch):
    """All tables that are written on the way count, also those deleted since."""
    monkeypatch.setattr(tables._FS, "delete", lambda *_: None)
    monkeypatch.setattr(katz, "SHARE", 2000)  # enough for all words, not for all pairs
    folder = Path(local_path(checkpoint_root(spark)))
    size = lambda: sum(x.stat().st_size for x in folder.rglob("*.parquet"))
    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randrange(1000)}" for _ in range(4000)) for _ in range(100)]
    pairs = len({p for t in texts for p in itertools.pairwise(t.split())})
    before = size()
    assert katz.score_texts(table(spark, texts).coalesce(2), F.col("doc_id") % 7 == 2).count() == len(texts)
    assert size() - before < 5 * pairs


def test_empty_tables_give_no_rows(spark):
    none = table(spark, ["x"]).limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    for found in (ngram_join.similar_groups(none), suffix_dedup.repeated_spans(none), suffix_dedup.cut_repeats(none), decontaminate.contaminated(none, items),
                  outliers.quality_verdicts(none), packing.pack(none), katz.score_texts(none, F.lit(False))):
        assert found.count() == 0


def test_alike_texts_of_one_group_get_fewer_links_than_texts():
    sets = [ngram_join.pack(np.delete(np.arange(100, dtype=np.uint64) << np.uint64(16), i)) for i in range(60)]
    rows = lambda ids: pa.table({"node": ids, "root": ids, "tokens": [sets[i] for i in ids]})
    links = ngram_join._compare(80)(rows(list(range(30))), rows(list(range(60)))).to_pylist()
    assert len(links) == 59
    reached = {0}
    for _ in links:
        reached |= {x for link in links if reached & set(link.values()) for x in link.values()}
    assert reached == set(range(60))
