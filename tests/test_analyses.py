"""Analyses of answers against hand-made cases and plain Python. All answers and pages are made up for the tests."""

import math
import random
import re
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gleaner import schemas
from gleaner.operators import analytics
from gleaner.streaming import jobs as streams
from tests.compare import normalised


def answers(spark, rows):
    """survey_responses from (recipient_id, payment, question, response)."""
    return spark.createDataFrame([(str(k), i, 2026, p, None, None, q, a) for k, (i, p, q, a) in enumerate(rows)], schemas.SURVEY_RESPONSES)


def recipients(spark, campaigns):
    rows = spark.createDataFrame([(i, "N", None, "X", None, False, c) for i, c in campaigns.items()],
                                 "recipient_id long, name string, age long, country string, occupation string, completed boolean, campaign string")
    return rows.withColumn("last_updated", F.lit("2026-01-01").cast("timestamp"))


def test_each_survey_gets_its_status_against_the_page(spark):
    survey = lambda name, *pairs: f'<div id="{name}">' + "".join(
        f'<div class="survey-prompt">{q}</div><div class="survey-answer">{a}</div>' for q, a in pairs) + "</div>"
    html = (survey("enrollment", ("Q", "a &amp; b"), ("Q", "c")) + survey("payment_1", ("Q", "new")) + survey("payment_2", ("Q", "x"), ("Q", "x"))
            + survey("payment_4") + "payment_5")
    pages = spark.createDataFrame([(1, "202612", None, "u", 200, html, None)], schemas.PROFILE_PAGES)
    pages = pages.withColumn("fetched_at", F.current_timestamp())
    stored = answers(spark, [(1, 0, "Q", " c "), (1, 0, "Q", "a & b"), (1, 0, "Q", "c"), (1, 2, "Q", "X"), (1, 3, "Q", "gone"), (2, 1, "Q", "no page")])
    got = analytics.reconcile_surveys_with_pages(pages, stored)
    assert normalised(got.collect()) == normalised([
        (1, 0, "same", 2, 2), (1, 1, "not_stored", 1, 0), (1, 2, "changed", 1, 1), (1, 3, "not_on_page", 0, 1)])


def test_campaign_words_equal_plain_python(spark):
    rng = random.Random(4)
    words = ["goat", "Goat", "roof", "school", "the", "fees", "maize", "bike"]
    campaigns = {1: "A", 2: "A", 3: "B", 4: "C"}
    rows = [(rng.choice([1, 2, 3, 4, 9]), 1, "Q", " ".join(rng.choices(words, range(1, 9) if k % 2 else None, k=12))) for k in range(60)]
    counts = {c: Counter() for c in "ABC"}
    for i, _, _, text in rows:
        if i in campaigns:
            counts[campaigns[i]].update(w for w in re.findall(r"\w+", text.lower()) if w != "the")
    want, total = [], sum(c.total() for c in counts.values())
    for campaign, own in counts.items():
        scored = []
        for word, n in own.items():
            uses, size = sum(c[word] for c in counts.values()), own.total()
            expected, elsewhere = size * uses / total, (total - size) * uses / total
            if n > expected:
                rest = uses - n
                scored.append((-2 * (n * math.log(n / expected) + (rest * math.log(rest / elsewhere) if rest else 0)), word, n, n / size))
        want += [(campaign, w, n, share, -score, k + 1) for k, (score, w, n, share) in enumerate(sorted(scored)[:3])]
    got = analytics.distinctive_words_by_campaign(recipients(spark, campaigns), answers(spark, rows), ["The"], top=3)
    assert normalised(got.collect()) == normalised(want)


def test_plans_are_compared_with_spending_per_recipient(spark):
    plan, spent = analytics.PLAN_QUESTION, analytics.SPENDING_QUESTION
    rows = [(1, 0, plan, "Goat roof buy"), (1, 0, plan, "goat"), (1, 2, f" {spent.upper()} ", "goat. maize"), (2, 0, plan, "roof"),
            (2, 1, spent, "goat"), (3, 0, plan, "roof"), (4, 1, plan, "roof"), (4, 1, spent, "roof")]
    tags = spark.createDataFrame([(w, "NN", 1) for w in ("goat", "roof", "maize")] + [("buy", "VB", 1)], schemas.WORD_TAGS)
    got = analytics.planned_vs_spent(answers(spark, rows), tags, ["maize"])
    assert normalised(got.collect()) == normalised([("goat", 1, 2, 1, 1.0), ("roof", 2, 0, 0, 0.0)])


def test_noun_use_compares_ages_of_users_and_others(spark):
    versions = spark.createDataFrame([(1, 20, 1), (1, 30, 2), (2, 50, 1), (3, 40, 2), (3, None, 3), (4, 99, 1), (5, 70, 1)], "recipient_id long, age long, day int")
    versions = versions.select("recipient_id", F.lit("N").alias("name"), "age", F.lit("X").alias("country"), F.lit(None).cast("string").alias("occupation"),
                               F.lit(False).alias("completed"), F.lit("A").alias("campaign"), F.timestamp_seconds("day").alias("last_updated"))
    said = [(1, 0, "Q", "Goat goat, roof"), (1, 0, "Q", "Goat goat, roof"), (2, 1, "Q", "buy goat maize"), (3, 0, "Q", "roof cow"), (5, 0, "Q", "goat"), (6, 0, "Q", "cow")]
    tags = spark.createDataFrame([(w, "NN", 1) for w in ("goat", "roof", "maize", "cow")] + [("buy", "VB", 1)], schemas.WORD_TAGS)
    got = analytics.noun_use_by_age(answers(spark, said), versions, tags, ["maize"])
    assert normalised(got.collect()) == normalised([("goat", 3, 50.0, None), ("roof", 1, 30.0, 60.0)])
    assert analytics.noun_use_by_age(answers(spark, said[-1:]), versions, tags, []).count() == 0


def test_selection_sizes_count_respondents_once(spark):
    facts = [("f", "Q1", "A", 1), ("f", "Q1", "A", 1), ("f", "Q2", "A", 1), ("m", "Q1", "B", 2)]
    got = analytics.selection_sizes(spark.createDataFrame(facts, "gender string, question string, campaign string, recipient_id long"))
    want = {}
    for row in facts:
        for mask in range(8):
            key = tuple(v if mask >> k & 1 else None for k, v in enumerate(row[:3]))
            n, who = want.setdefault(key, [0, set()])
            want[key][0], _ = n + 1, who.add(row[3])
    assert normalised(got.collect()) == normalised([(*key, n, len(who)) for key, (n, who) in want.items()])


def test_sentiment_is_the_same_for_any_arrival_and_after_a_restart(spark):
    texts = ["Good. good and hard", "poor, sick", "nothing", "thank you", "debt better", "goodness"]
    rows = answers(spark, [(k % 4, k % 2, "Q", texts[k % 6]) for k in range(48)])
    campaigns, results = recipients(spark, {0: "A", 1: "B", 2: "A"}), []
    for files in (1, 6):
        root = tempfile.mkdtemp(prefix="gleaner-stream-")
        parts = [rows.filter(F.abs(F.xxhash64("response_id")) % files == k) for k in range(files)]
        for stop in range(2):  # the second start finds what arrived meanwhile
            for part in parts[stop::2]:
                part.coalesce(1).write.mode("append").parquet(f"{root}/landing")
            streams.sentiment_stream(spark, f"{root}/landing", campaigns, f"{root}/state", f"{root}/progress", max_files=2).awaitTermination()
        results.append(normalised(streams.current_sentiment(spark, f"{root}/state").collect()))
    score = lambda t: sum((w in streams.POSITIVE) - (w in streams.NEGATIVE) for w in re.findall("[a-z]+", t.lower()))
    groups = {}
    for k in range(48):
        groups.setdefault(({0: "A", 1: "B", 2: "A"}.get(k % 4), k % 2), []).append(score(texts[k % 6]))
    want = [(*key, sum(s > 0 for s in g), sum(s == 0 for s in g), sum(s < 0 for s in g), sum(g) / len(g)) for key, g in groups.items()]
    assert results == [normalised(want)] * 2
