"""Extraction from pages built in the test: the golden page and odd markup."""

import datetime as dt

from pyspark.sql import functions as F

from gleaner.operators import extract, html, incremental

# A made-up profile page in the markup the extractor reads.
GOLDEN = """
<div class="card-name card-name-profile"> Amina </div>
<div class="fact fact-age"><div class="fact-content">34</div></div>
<div class="fact fact-country"><div class="fact-content">Kenya</div></div>
<div class="fact fact-project"><div class="fact-content">Basic Income</div></div>
<div id="payment_1">
  <div class="phase-time">10 months ago</div>
  <div class="transfer-amount-content">55000 KES ($503)</div>
  <div class="survey-prompt">What did you buy?</div>
  <div class="survey-answer">I bought a <b>cow</b>.</div>
  <div class="survey-prompt">What changed?</div>
  <div class="survey-answer">My life is better</div>
  <div class="survey-prompt">Anything else?</div>
</div>
<div id="enrollment">
  <div class="phase-time">2 years ago</div>
  <div class="survey-prompt">What is hardest?</div>
  <div class="survey-answer">I lack money.</div>
</div>
<div class="no-updates-message">No more updates</div>
"""
AS_OF = dt.datetime(2022, 3, 31)
PAGE_SCHEMA = "recipient_id long, snapshot_month string, fetched_at timestamp, html string"


def _pages(spark, html_text, rid=200110):
    return spark.createDataFrame([(rid, "202203", AS_OF, html_text)], PAGE_SCHEMA)


def _responses(spark, pages, compat=False):
    keep = ["recipient_id", "fetched_at"]
    parsed = extract.parse_profiles(pages, keep)
    rows = extract.with_survey_values(extract.survey_rows(parsed, keep, compat=compat), compat=compat)
    return extract.explode_pairs(rows, keep).select(*extract.RESPONSE_COLUMNS)


def test_golden_page_recipient(spark):
    parsed = extract.parse_profiles(_pages(spark, GOLDEN), ["recipient_id", "fetched_at"]).first()
    assert (parsed["name"], parsed["age"], parsed["country"], parsed["occupation"], parsed["completed"],
            parsed["campaign"]) == ("Amina", 34, "Kenya", None, True, "Basic Income")


def test_golden_page_responses(spark):
    got = sorted(tuple(r) for r in _responses(spark, _pages(spark, GOLDEN)).collect())
    assert got == sorted([
        ("8460519881183894ce7cb3dccc93102a", 200110, 2021, 1, 503, 55000, "What did you buy?", "I bought a cow."),
        ("9eb9f895ee856576c95cbb28c4105bef", 200110, 2021, 1, 503, 55000, "What changed?", "My life is better"),
        ("f0ee283ecf3f30fa7d743a9ab393dd33", 200110, 2020, 0, None, None, "What is hardest?", "I lack money."),
    ])


def test_golden_page_compat(spark):
    got = sorted((r["payment"], r["year"], r["usdollar"]) for r in _responses(spark, _pages(spark, GOLDEN), True).collect())
    assert got == [(0, 2020, None), (1, 2022, 5), (1, 2022, 5)]


def test_container_match_exact_and_compat(spark):
    page = ('<div id="payment_12"><div class="phase-time">1 day ago</div>'
            '<div class="survey-prompt">Q12</div><div class="survey-answer">A12</div></div>'
            '<div id="payment_1"><div class="phase-time">1 day ago</div>'
            '<div class="survey-prompt">Q1</div><div class="survey-answer">A1</div></div>'
            '<div id="enrollment"></div>')
    keep = ["recipient_id", "fetched_at"]
    parsed = extract.parse_profiles(_pages(spark, page), keep)
    exact = {r["survey"]: r["questions"] for r in extract.survey_rows(parsed, keep).collect()}
    compat = {r["survey"]: r["questions"] for r in extract.survey_rows(parsed, keep, compat=True).collect()}
    assert exact["payment_1"] == ["Q1"] and exact["payment_12"] == ["Q12"]
    assert compat["payment_1"] == ["Q12"]


def test_parser_tolerates_odd_markup():
    scopes = (html.Scope(None, None, ("x",)),)
    # Made-up markup with a script holding tags, a comment, entities and unclosed tags.
    page = ('<script>var s = "<div class=\\"x\\">no</div>";</script><!-- <div class="x">hidden</div> -->'
            '<div class="x">a &amp; <p>b<br>c</div><div class="x">&rsquo;d</div><div class="x">e')
    records = html.collect(page, scopes)
    assert [i["text"] for i in records[0]["items"]] == ["a & bc", "’d", "e"]


def test_unanswered_and_missing_prompts(spark):
    page = ('<div class="card-name card-name-profile">N</div>'
            '<div class="fact fact-project"><div class="fact-content">P</div></div>'
            '<div id="payment_2"><div class="phase-time">1 day ago</div></div>'
            '<div id="payment_3"><div class="phase-time">1 day ago</div><div class="survey-prompt">Q</div></div>'
            '<div id="enrollment"><div class="phase-time">2 weeks ago</div><div class="survey-prompt">Q</div>'
            '<div class="survey-answer">A</div></div>')
    pages = _pages(spark, page)
    from gleaner.operators import status

    empty = spark.createDataFrame([], "response_id string, recipient_id long, year long, payment long, "
                                      "usdollar long, localfx long, question string, response string")
    got = {r["survey"]: r["status"] for r in status.survey_status(pages, empty).collect()}
    assert got == {"payment_2": "no_questions", "payment_3": "unknown_error", "enrollment": "time_parsing_error"}
    assert _responses(spark, pages).count() == 0


def test_latest_version_ties(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [(1, "A", 30, "K", None, False, "C", t), (1, "A", 30, "K", None, True, "C", t),
            (1, "A", 30, "K", None, True, "C", t), (2, "B", None, "U", "x", False, "C", t),
            (2, "B", 40, "U", "x", False, "C", t)]
    df = spark.createDataFrame(rows, "recipient_id long, name string, age long, country string, occupation string, "
                                     "completed boolean, campaign string, last_updated timestamp")
    got = {r["recipient_id"]: (r["completed"], r["age"]) for r in incremental.latest_versions(df).collect()}
    assert got == {1: (True, 30), 2: (False, None)}
    again = incremental.latest_versions(incremental.latest_versions(df))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, incremental.latest_versions(df).collect()))


def test_not_found_forms(spark):
    from gleaner.functions import pages

    forms = ["Sorry, the recipient you're looking for can't be found", "Sorry, the recipient you&#39;re looking for can&#39;t be found",
             "Sorry, the recipient you&rsquo;re looking for can’t be found", "Sorry, the recipient is here", None]
    df = spark.createDataFrame([(f,) for f in forms], "h string")
    got = [r[0] for r in df.select(F.coalesce(pages.is_not_found("h"), F.lit(False))).collect()]
    assert got == [True, True, True, False, False]


def test_pages_leave_the_parser_in_small_batches():
    import pyarrow as pa

    from gleaner.operators import html

    pages = ["<p class='a'>x</p>", None, ""] * 100
    batch = pa.RecordBatch.from_pydict({"id": list(range(300)), "html": pages})
    parts = list(html._parsed_parts(batch, (html.Scope(None, None, ("a",)),), "html", ["id"], ["scopes", "error"]))
    assert max(p.num_rows for p in parts) == html.PAGES_AT_ONCE
    rows = pa.Table.from_batches(parts).to_pylist()
    assert [r["id"] for r in rows] == list(range(300))
    assert [r["scopes"] and [i["text"] for i in r["scopes"][0]["items"]] for r in rows] == [["x"], None, []] * 100
