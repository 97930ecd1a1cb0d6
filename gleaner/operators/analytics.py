"""Reports over the stored tables: coverage, amounts, genders, data quality,
word trends and approximate summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleaner.functions import pages as page_fns
from gleaner.functions import surveys, text
from gleaner.operators import aggregate, extract, incremental, words
from gleaner.session import materialize

RESPONSE_COLUMNS = extract.RESPONSE_COLUMNS


def latest_columns(versions: DataFrame, *cols: str) -> DataFrame:
    """recipient_id and ``cols`` of each recipient's newest version."""
    return incremental.latest_versions(versions).select("recipient_id", *cols)


def responses_by_campaign_year(versions: DataFrame, responses: DataFrame) -> DataFrame:
    """Responses, respondents and surveys per (campaign, year, payment)."""
    answered = responses.groupBy("recipient_id", "year", "payment").agg(F.count(F.lit(1)).alias("n"))
    # A recipient has one campaign, so each row below is another recipient of its group.
    return answered.join(latest_columns(versions, "campaign"), "recipient_id").groupBy("campaign", "year", "payment").agg(
        F.sum("n").alias("n_responses"), F.count("recipient_id").alias("n_recipients"), F.count("payment").alias("n_surveys"))


def paid_surveys(versions: DataFrame, responses: DataFrame) -> DataFrame:
    """Distinct (recipient_id, payment, usdollar) of paid surveys with an amount, with campaign and country."""
    s = responses.filter((F.col("payment") > 0) & F.col("usdollar").isNotNull()).select(
        "recipient_id", "payment", "usdollar").distinct()
    return s.join(latest_columns(versions, "campaign", "country"), "recipient_id")


def amount_summary_by_campaign(versions: DataFrame, responses: DataFrame, cap: int = 1000) -> DataFrame:
    """Distribution of dollar amounts per survey, per (campaign, country)."""
    u = F.col("usdollar")
    return paid_surveys(versions, responses).groupBy("campaign", "country").agg(
        F.count(F.lit(1)).alias("n_surveys"), F.sum(u).cast("bigint").alias("total_usd"),
        F.min(u).alias("min_usd"), F.max(u).alias("max_usd"), F.avg(u).cast("double").alias("avg_usd"),
        F.count_if(u >= cap).alias("n_over_cap"),
    )


def gender_share_by_campaign(versions: DataFrame, name_genders: DataFrame) -> DataFrame:
    """Share of recipients by inferred gender within each campaign ('unclassified' when unmatched)."""
    g = aggregate.best_gender_rows(name_genders).select("name", "gender", "probabilityCalibrated")
    r = latest_columns(versions, "name", "campaign").join(g, "name", "left")
    per = r.groupBy("campaign", F.coalesce("gender", F.lit("unclassified")).alias("gender")).agg(
        F.count_distinct("recipient_id").alias("n_recipients"),
        F.avg("probabilityCalibrated").alias("avg_probability"),
    )
    total = F.sum("n_recipients").over(Window.partitionBy("campaign"))
    return per.select("campaign", "gender", "n_recipients",
                      (F.col("n_recipients") / total).cast("double").alias("share"), "avg_probability")


def survey_coverage_per_recipient(versions: DataFrame, responses: DataFrame) -> DataFrame:
    """Per recipient: loaded surveys and responses, latest payment, years, gaps, completion."""
    per_survey = responses.groupBy("recipient_id", "payment").agg(
        F.count(F.lit(1)).alias("n"), F.min("year").alias("first"), F.max("year").alias("last"))
    r = per_survey.groupBy("recipient_id").agg(
        F.count("payment").alias("n_surveys"), F.sum("n").alias("n_responses"),
        F.max("payment").alias("max_payment"), F.min("first").alias("first_year"), F.max("last").alias("last_year"),
        F.count_if(F.col("payment") >= 0).alias("_n_nonneg"),
    )
    v = latest_columns(versions, "completed")
    j = v.join(r, "recipient_id", "full")
    return j.select(
        "recipient_id",
        F.coalesce("n_surveys", F.lit(0)).cast("bigint").alias("n_surveys"),
        F.coalesce("n_responses", F.lit(0)).cast("bigint").alias("n_responses"),
        "max_payment", "first_year", "last_year",
        (F.col("max_payment") + 1 - F.col("_n_nonneg")).cast("bigint").alias("missing_payments"),
        "completed",
    )


def duplicate_response_rows(responses: DataFrame) -> DataFrame:
    """Full rows stored more than once, with their number of copies."""
    return responses.groupBy(*RESPONSE_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def response_id_audit(responses: DataFrame) -> DataFrame:
    """response_ids that break the formula or are shared by differing rows."""
    ok = F.col("response_id") == surveys.response_id("recipient_id", surveys.survey_name(F.col("payment")), "response")
    rows = responses.groupBy(*RESPONSE_COLUMNS).agg(F.count(F.lit(1)).alias("_c")).withColumn(
        "_ok", F.coalesce(ok, F.lit(False)))
    per = rows.groupBy("response_id").agg(
        F.sum("_c").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"),
        F.bool_and("_ok").alias("formula_ok"),
    )
    return per.filter(~F.col("formula_ok") | (F.col("n_distinct") > 1))


def unclassified_names(versions: DataFrame, name_genders: DataFrame, responses: DataFrame) -> DataFrame:
    """Latest names without a classified gender row, and the recipients and responses they cost."""
    classified = name_genders.filter(F.col("gender").isNotNull()).select("name").distinct()
    lost = latest_columns(versions, "name").join(classified, "name", "left_anti")
    per_rid = responses.groupBy("recipient_id").agg(F.count(F.lit(1)).alias("_n"))
    return lost.join(per_rid, "recipient_id", "left").groupBy("name").agg(
        F.count_distinct("recipient_id").alias("n_recipients"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_responses"),
    )


def response_length_by_question(responses: DataFrame, long_tokens: int = 300) -> DataFrame:
    """Answer length in word tokens per exact question."""
    n = F.size(text.word_tokens("response"))
    t = responses.select("question", n.alias("n"))
    return t.groupBy("question").agg(
        F.count(F.lit(1)).alias("n_responses"), F.avg("n").cast("double").alias("avg_tokens"),
        F.max("n").cast("bigint").alias("max_tokens"), F.count_if(F.col("n") > long_tokens).alias("n_long"),
        F.count_if(F.col("n") == 0).alias("n_empty"),
    )


def stop_word_share_by_question(responses: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Share of whitespace tokens that are stop words, per exact question."""
    stops = sorted(set(stop_words))
    toks = text.whitespace_tokens("response")
    t = responses.select("question", F.size(toks).alias("n"),
                         F.size(F.filter(toks, lambda x: x.isin(stops))).alias("s"))
    agg = t.groupBy("question").agg(F.sum("n").cast("bigint").alias("n_tokens"),
                                     F.sum("s").cast("bigint").alias("n_stop"))
    share = F.when(F.col("n_tokens") > 0, F.col("n_stop") / F.col("n_tokens"))
    return agg.withColumn("share", share.cast("double"))


def latest_page_per_recipient(pages: DataFrame) -> DataFrame:
    """Each recipient's most recent usable page across months (late rows count by fetched_at)."""
    ok = (F.col("http_status") == 200) & F.col("fetch_error").isNull() & page_fns.is_usable_html("html")
    usable = pages.filter(ok).select("recipient_id", "snapshot_month", "fetched_at", "url", "html")
    order = [F.col("fetched_at").desc(), F.col("snapshot_month").desc(), F.col("html").asc()]
    return incremental.latest_page(usable, order)


def keyword_search_responses(versions: DataFrame, responses: DataFrame, word: str = "cow") -> DataFrame:
    """Responses with a word-cloud token equal to ``word`` ignoring case, with campaign."""
    fold = lambda c: F.lower(F.upper(c))  # upper case first, so that "straße" meets "STRASSE"
    hit = fold("response").contains(fold(F.lit(word))) & F.exists(
        text.cloud_tokens("response"), lambda t: fold(t) == fold(F.lit(word)))
    found = responses.filter(hit).select("response_id", "recipient_id", "payment", "question", "response")
    return found.join(latest_columns(versions, "campaign"), "recipient_id", "left").select(
        "response_id", "recipient_id", "payment", "question", "response", "campaign")


def page_fetch_health(pages: DataFrame) -> DataFrame:
    """Per snapshot month: rows, ids, successes, failures, empties, not-found pages, repeats, late rows."""
    nf = F.coalesce(page_fns.is_not_found("html"), F.lit(False))
    month_start = F.to_timestamp(F.concat(F.col("snapshot_month"), F.lit("01")), "yyyyMMdd")
    ok = (F.col("http_status") == 200) & (F.length("html") > 0) & ~nf
    error = ~nf & (F.col("fetch_error").isNotNull() | F.col("http_status").isNull() | (F.col("http_status") != 200))
    key = ["snapshot_month", "recipient_id", "fetched_at", "url", "http_status", "fetch_error"]
    rows = pages.select(*key, F.length("html").alias("_len"), F.md5("html").alias("_md5"),
                        nf.alias("_nf"), F.coalesce(ok, F.lit(False)).alias("_ok"),
                        F.coalesce(error, F.lit(False)).alias("_err"),
                        (F.col("html") == "").alias("_empty"),
                        (F.col("fetched_at") < month_start).alias("_late"))
    copies = rows.groupBy(*key, "_len", "_md5", "_nf", "_ok", "_err", "_empty", "_late").agg(
        F.count(F.lit(1)).alias("_c"))
    return copies.groupBy("snapshot_month").agg(
        F.sum("_c").cast("bigint").alias("n_rows"), F.count_distinct("recipient_id").alias("n_ids"),
        F.sum(F.when(F.col("_ok"), F.col("_c")).otherwise(0)).cast("bigint").alias("n_ok"),
        F.sum(F.when(F.col("_nf"), F.col("_c")).otherwise(0)).cast("bigint").alias("n_not_found"),
        F.sum(F.when(F.col("_err"), F.col("_c")).otherwise(0)).cast("bigint").alias("n_error"),
        F.sum(F.when(F.coalesce("_empty", F.lit(False)), F.col("_c")).otherwise(0)).cast("bigint").alias("n_empty"),
        F.sum(F.col("_c") - 1).cast("bigint").alias("n_repeated"),
        F.sum(F.when(F.coalesce("_late", F.lit(False)), F.col("_c")).otherwise(0)).cast("bigint").alias("n_late"),
    )


def noun_counts(responses: DataFrame, stop_words: Sequence[str], word_tags: DataFrame,
                groups: Sequence[str]) -> DataFrame:
    """Noun counts per ``groups`` over answers without stop words."""
    cleaned = responses.select(*groups, text.remove_stopwords("response", stop_words).alias("cleaned"))
    counts = words.count_words(cleaned, "cleaned", word_tags, groups)
    return counts.filter(F.col("word_class") == "noun").drop("word_class")


def top_words_per_question(responses: DataFrame, stop_words: Sequence[str], word_tags: DataFrame,
                           top: int = 10) -> DataFrame:
    """The ``top`` nouns per exact question."""
    c = noun_counts(responses, stop_words, word_tags, ["question"])
    w = Window.partitionBy("question").orderBy(F.col("n").desc(), F.col("word").asc())
    return c.withColumn("rank", F.row_number().over(w).cast("bigint")).filter(F.col("rank") <= top)


def noun_trend_by_year(responses: DataFrame, stop_words: Sequence[str], word_tags: DataFrame,
                       top: int = 10) -> DataFrame:
    """The ``top`` nouns per survey year with their share of the year's noun tokens."""
    c = noun_counts(responses, stop_words, word_tags, ["year"])
    w = Window.partitionBy("year").orderBy(F.col("n").desc(), F.col("word").asc())
    total = F.sum("n").over(Window.partitionBy("year"))
    out = c.withColumn("share", (F.col("n") / total).cast("double")).withColumn(
        "rank", F.row_number().over(w).cast("bigint"))
    return out.filter(F.col("rank") <= top).select("year", "word", "n", "share", "rank")


def enrollment_vs_payment_words(responses: DataFrame, stop_words: Sequence[str], word_tags: DataFrame) -> DataFrame:
    """Noun use in enrollment answers against answers after payments."""
    phased = responses.withColumn("phase", F.when(F.col("payment") == 0, "enrollment").otherwise("payment"))
    c = noun_counts(phased.filter(F.col("payment").isNotNull()), stop_words, word_tags, ["phase"])
    # Phase totals from the counted nouns themselves (two small window partitions), not a second pass.
    c = c.withColumn("total", F.sum("n").over(Window.partitionBy("phase")))
    enr, pay = F.col("phase") == "enrollment", F.col("phase") == "payment"
    wide = c.groupBy("word").agg(
        F.sum(F.when(enr, F.col("n")).otherwise(0)).cast("bigint").alias("n_enrollment"),
        F.sum(F.when(pay, F.col("n")).otherwise(0)).cast("bigint").alias("n_payment"),
        F.sum(F.when(enr, F.col("n") / F.col("total")).otherwise(0.0)).alias("share_enrollment"),
        F.sum(F.when(pay, F.col("n") / F.col("total")).otherwise(0.0)).alias("share_payment"),
    )
    se, sp = F.col("share_enrollment").cast("double"), F.col("share_payment").cast("double")
    return wide.select("word", "n_enrollment", "n_payment", se.alias("share_enrollment"),
                       sp.alias("share_payment"), (sp - se).alias("delta"))


def new_surveys_between_months(pages: DataFrame, month: str = "202612", prev: str = "202611") -> DataFrame:
    """Surveys on a recipient's latest page of ``month`` that its latest page of ``prev`` lacks."""
    usable = extract.usable_pages(pages.filter(F.col("snapshot_month").isin(month, prev)))
    d = usable.select("recipient_id", "snapshot_month", "fetched_at", F.xxhash64("html").alias("_h"),
                      extract.discovered_surveys("html").alias("found"))
    w = Window.partitionBy("recipient_id", "snapshot_month").orderBy(F.col("fetched_at").desc(), F.col("_h"))
    latest = d.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    found = latest.select("recipient_id", "snapshot_month", F.explode("found").alias("survey")).withColumn(
        "payment", surveys.payment_number("survey"))
    cur = found.filter(F.col("snapshot_month") == month)
    old = found.filter(F.col("snapshot_month") == prev).select("recipient_id", "payment")
    both = cur.join(old.select("recipient_id").distinct(), "recipient_id", "left_semi")
    fresh = both.join(old, ["recipient_id", "payment"], "left_anti")
    return fresh.groupBy("recipient_id", "payment").agg(F.min("survey").alias("survey"))


def approx_respondents_by_campaign(versions: DataFrame, responses: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct respondents and surveys per (campaign, year).

    HyperLogLog sketches (``hll_sketch_agg``) combine map-side and merge
    across partitions; with ``lg_k`` 14 small groups are counted exactly (the
    sketch keeps individual hashes until it fills) and large ones within
    about 1% relative error.
    """
    j = responses.select("recipient_id", "year", "payment").join(latest_columns(versions, "campaign"), "recipient_id")
    key = surveys.survey_key("recipient_id", "payment")
    return j.groupBy("campaign", "year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("recipient_id", lg_k)).alias("approx_recipients"),
        F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k)).alias("approx_surveys"),
    )


def approx_amount_quantiles(versions: DataFrame, responses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of paid amounts per campaign."""
    q = F.percentile_approx("usdollar", [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = paid_surveys(versions, responses).groupBy("campaign").agg(
        F.count(F.lit(1)).alias("n_surveys"), q.alias("q"))
    return agg.select("campaign", "n_surveys", *[F.col("q")[i].cast("bigint").alias(n)
                                                for i, n in enumerate(["p25", "p50", "p75", "p90"])])


def approx_heavy_words(responses: DataFrame, support: float = 0.001, tracked: int = 1 << 16) -> DataFrame:
    """Words that make up ``support`` of all word-count tokens, with approximate counts (word, approx_n).

    ``approx_top_k`` tracks at most ``tracked`` words per task, whose counts
    are off by a few tokens in ``tracked``.  Words from 3/4 of ``support`` on
    are listed, so none above ``support`` is missed.
    """
    least = 0.75 * support
    words = responses.select(F.explode(text.word_tokens("response")).alias("word"))
    top = words.agg(F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(word, {int(2 / least)}, {tracked})").alias("top"))
    return top.select("total", F.inline("top").alias("word", "approx_n")).filter(
        F.col("approx_n") >= F.col("total") * F.lit(least)).select("word", F.col("approx_n").cast("bigint").alias("approx_n"))


def reconcile_surveys_with_pages(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Surveys stored and surveys on each recipient's latest page, compared by their distinct answers.

    One row per survey found on either side, with ``status`` 'not_stored', 'not_on_page', 'same'
    or 'changed' and the number of distinct question/answer pairs on each side. Recipients
    without a usable page are left out. White space around a text makes no difference.
    """
    parsed = extract.parse_profiles(latest_page_per_recipient(pages), ["recipient_id"])
    q, a = F.col("questions"), F.col("answers")
    pair = lambda question, answer: F.struct(question.alias("question"), answer.alias("response"))
    paired = F.transform(F.slice(F.arrays_zip(q, a), 1, F.least(F.size(q), F.size(a))), lambda p: pair(p["questions"], p["answers"]))
    shown = extract.survey_rows(parsed, ["recipient_id"]).select("recipient_id", "payment", F.array_distinct(paired).alias("shown"))
    shown = shown.filter("payment is not null and size(shown) > 0")
    outside = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"
    trimmed = lambda c: F.regexp_replace(c, outside, "")
    stored = (responses.join(parsed.select("recipient_id"), "recipient_id", "left_semi").groupBy("recipient_id", "payment")
              .agg(F.collect_set(pair(trimmed("question"), trimmed("response"))).alias("stored")))
    both = shown.join(stored, ["recipient_id", "payment"], "full")
    same = (F.size("shown") == F.size("stored")) & (F.size(F.array_except("shown", "stored")) == 0)
    status = (F.when(F.col("stored").isNull(), "not_stored").when(F.col("shown").isNull(), "not_on_page")
              .when(same, "same").otherwise("changed"))
    count = lambda c: F.coalesce(F.size(F.coalesce(c, F.array())), F.lit(0)).cast("bigint")
    return both.select("recipient_id", "payment", status.alias("status"), count("shown").alias("n_on_page"), count("stored").alias("n_stored"))


def distinctive_words_by_campaign(versions: DataFrame, responses: DataFrame, stop_words: Sequence[str], top: int = 20) -> DataFrame:
    """The ``top`` words of each campaign that its recipients use unusually often, by log-likelihood.

    Words are lower-cased word-cloud tokens without stop words. A word's count in the campaign is
    compared with what its share in all campaigns would give. All counts come from one table of
    words per campaign.
    """
    tokens = responses.select("recipient_id", F.explode(text.cloud_tokens("response")).alias("token"))
    tokens = tokens.groupBy("recipient_id", F.lower("token").alias("word")).agg(F.count("*").alias("n"))
    counts = (tokens.filter(~F.col("word").isin([w.lower() for w in stop_words])).join(latest_columns(versions, "campaign"), "recipient_id")
              .groupBy("campaign", "word").agg(F.sum("n").alias("n")))
    counts = materialize(counts, "campaign-words")
    own = counts.groupBy("campaign").agg(F.sum("n").alias("own"))
    every = counts.groupBy("word").agg(F.sum("n").alias("uses"))
    total = own.agg(F.sum("own").alias("total")).scalar()
    rows = counts.join(own, "campaign").join(every, "word").withColumn("total", total)
    rest, others = F.col("uses") - F.col("n"), F.col("total") - F.col("own")
    expected, elsewhere = F.col("own") * F.col("uses") / F.col("total"), others * F.col("uses") / F.col("total")
    part = lambda n, e: F.when(n > 0, n * F.log(n / e)).otherwise(0.0)
    rows = rows.filter(F.col("n") > expected).withColumn("score", 2 * (part(F.col("n"), expected) + part(rest, elsewhere)))
    best = Window.partitionBy("campaign").orderBy(F.desc("score"), "word")
    ranked = rows.withColumn("rank", F.row_number().over(best).cast("bigint")).filter(F.col("rank") <= top)
    return ranked.select("campaign", "word", "n", (F.col("n") / F.col("own")).alias("share"), "score", "rank")


PLAN_QUESTION = "What do you plan to do with the payments?"
SPENDING_QUESTION = "What did you spend this payment on?"


def planned_vs_spent(responses: DataFrame, word_tags: DataFrame, stop_words: Sequence[str], plan: str = PLAN_QUESTION,
                     spending: str = SPENDING_QUESTION) -> DataFrame:
    """Which nouns recipients use in their plans, in what they spent payments on, and in both.

    Only recipients who answered both questions count, each of them once for a noun. ``kept`` is
    the share of those who planned something and later spoke of it again.
    """
    asked = F.lower(F.trim("question"))
    kind = (F.when((asked == plan.strip().lower()) & (F.col("payment") == 0), "planned")
            .when((asked == spending.strip().lower()) & (F.col("payment") > 0), "spent"))
    rows = responses.select("recipient_id", kind.alias("kind"), "response").filter("kind is not null")
    both = rows.groupBy("recipient_id").agg(F.count_distinct("kind").alias("kinds")).filter("kinds = 2").select("recipient_id")
    said = rows.join(both, "recipient_id").select("recipient_id", "kind", F.explode(text.word_tokens("response")).alias("token")).distinct()
    nouns = words.tag_words(said.filter(~F.col("token").isin(list(stop_words))), word_tags).filter(text.word_class("tag") == "noun")
    uses = nouns.groupBy(F.lower("token").alias("word"), "recipient_id").agg(
        F.bool_or(F.col("kind") == "planned").alias("planned"), F.bool_or(F.col("kind") == "spent").alias("spent"))
    out = uses.groupBy("word").agg(F.count_if("planned").alias("n_planned"), F.count_if("spent").alias("n_spent"),
                                   F.count_if(F.col("planned") & F.col("spent")).alias("n_both"))
    return out.withColumn("kept", F.when(F.col("n_planned") > 0, F.col("n_both") / F.col("n_planned")))


def selection_sizes(facts: DataFrame) -> DataFrame:
    """Answers and respondents behind each choice of one gender, question and campaign, or all of them (NULL).

    Answers are counted per recipient first, so that the eight groupings see a row per recipient and question.
    """
    per = facts.groupBy("gender", "question", "campaign", "recipient_id").agg(F.count("*").alias("n"))
    return per.cube("gender", "question", "campaign").agg(
        F.sum("n").alias("n_responses"), F.count_distinct("recipient_id").alias("n_respondents"))


def noun_use_by_age(responses: DataFrame, versions: DataFrame, word_tags: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """For each noun, the mean age of the recipients who use it and of those who never do.

    Only recipients with an answer and a known age count, each of them once for a noun.
    ``mean_age_others`` is NULL for a noun that all of them use.
    """
    ages = incremental.latest_versions(versions).filter("age is not null").select("recipient_id", "age")
    everyone = ages.join(responses.select("recipient_id"), "recipient_id", "left_semi").agg(F.count("*").alias("n"), F.sum("age").alias("age")).first()
    said = responses.select("recipient_id", F.explode(text.word_tokens("response")).alias("token")).distinct()
    nouns = words.tag_words(said.filter(~F.col("token").isin(list(stop_words))), word_tags).filter(text.word_class("tag") == "noun")
    uses = nouns.select("recipient_id", F.lower("token").alias("word")).distinct().join(ages, "recipient_id")
    others = F.lit(everyone["n"]) - F.count("*")
    return uses.groupBy("word").agg(
        F.count("*").alias("n_recipients"), (F.sum("age") / F.count("*")).alias("mean_age"),
        F.when(others > 0, (F.lit(everyone["age"]) - F.sum("age")) / others).alias("mean_age_others"))
