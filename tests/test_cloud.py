"""The distributed word cloud equals a plain-Python one over the aggregate text."""

from gleaner import jobs
from tests.cloud_reference import cloud


def test_cloud_matches_plain_python(spark, sf0001):
    texts = [r["agg_response"] for r in jobs.cap_amount(spark, sf0001).collect()]
    terms, colloc, weights = cloud(texts, set(jobs.stop_words_of(spark, sf0001, lower=True)))
    model = jobs.cloud_model(spark, sf0001)
    assert {r["term"]: r["n"] for r in model.terms.collect()} == terms
    got = {r["pair"]: (r["n"], r["llr"]) for r in model.collocations().collect()}
    assert set(got) == set(colloc)
    for pair, (n, score) in colloc.items():
        assert got[pair][0] == n and abs(got[pair][1] - score) < 1e-6
    got_w = sorted((r["term"], r["n"], round(r["weight"], 9)) for r in model.weights(200).collect())
    assert got_w == sorted((t, n, round(w, 9)) for t, n, w in weights)


def test_filtered_cloud_matches_plain_python(spark, sf0001):
    from gleaner.operators.explore import Selection

    agg = jobs.cap_amount(spark, sf0001).collect()
    sel = Selection(genders=("male",), min_amount=50, max_amount=800)
    texts = [r["agg_response"] for r in agg
             if r["gender"] == "male" and r["usdollar"] is not None and 50 <= r["usdollar"] <= 800]
    _, _, weights = cloud(texts, set(jobs.stop_words_of(spark, sf0001, lower=True)), max_words=50)
    got = sorted((r["term"], r["n"], round(r["weight"], 9)) for r in jobs.explore_cloud(spark, sf0001, sel, 50).collect())
    assert got and got == sorted((t, n, round(w, 9)) for t, n, w in weights)
