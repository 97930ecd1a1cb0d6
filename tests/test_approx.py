"""Approximate summaries against exact computations."""

import math

from pyspark.sql import functions as F

from gleaner import jobs
from gleaner.functions import text
from gleaner.operators import analytics


def test_distinct_estimates(spark, sf001):
    got = jobs.approx_respondents_by_campaign(spark, sf001)
    v, r = jobs.table(spark, sf001, "recipient_versions"), jobs.table(spark, sf001, "survey_responses")
    exact = r.join(analytics.latest_columns(v, "campaign"), "recipient_id").groupBy("campaign", "year").agg(
        F.count_distinct("recipient_id").alias("er"), F.count_distinct("recipient_id", "payment").alias("es"))
    rows = got.join(exact, ["campaign", "year"], "full").collect()
    assert rows
    for row in rows:
        for est, true in ((row["approx_recipients"], row["er"]), (row["approx_surveys"], row["es"])):
            if true <= 1000:
                assert est == true
            else:
                assert abs(est - true) <= 0.05 * true


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    got = {r["campaign"]: r for r in jobs.approx_amount_quantiles(spark, sf001).collect()}
    paid = analytics.paid_surveys(jobs.table(spark, sf001, "recipient_versions"),
                                  jobs.table(spark, sf001, "survey_responses"))
    per = paid.groupBy("campaign").agg(F.sort_array(F.collect_list("usdollar")).alias("v")).collect()
    assert per
    for row in per:
        values, n = row["v"], len(row["v"])
        assert got[row["campaign"]]["n_surveys"] == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            rank = math.ceil(q * n)
            lo, hi = max(1, math.floor(rank - 0.01 * n)), min(n, math.ceil(rank + 0.01 * n))
            assert got[row["campaign"]][name] in values[lo - 1:hi]


def test_heavy_words_bounds(spark, sf001):
    got = {r["word"]: r["approx_n"] for r in jobs.approx_heavy_words(spark, sf001).collect()}
    r = jobs.table(spark, sf001, "survey_responses")
    exact = {row["t"]: row["n"] for row in r.select(F.explode(text.word_tokens("response")).alias("t"))
             .groupBy("t").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(exact.values())
    for word, n in exact.items():
        if n > 0.001 * total:
            assert word in got
        if n < 0.0005 * total:
            assert word not in got
    for word, est in got.items():
        assert abs(est - exact[word]) <= 0.0005 * total
