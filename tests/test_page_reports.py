"""Page statuses and batch reports over pages made up for the tests, one for each outcome."""

import datetime as dt

from gleaner import schemas
from gleaner.operators import status

FETCHED = dt.datetime(2026, 11, 20)
NAMED = ('<div class="card-name card-name-profile">Amina</div>'
         '<div class="fact fact-project"><div class="fact-content">Basic Income</div></div>')
SURVEY = ('<div id="payment_{}"><div class="phase-time">3 months ago</div><div class="survey-prompt">Why?</div>'
          '<div class="survey-answer">A cow</div></div>')
ENROLLED = SURVEY.replace("payment_{}", "enrollment")
PAGES = {  # recipient: (html, fetch_error, expected status)
    10: (NAMED + SURVEY.format(2) + ENROLLED, None, "parsed"),
    20: (NAMED + SURVEY.format(1) + ENROLLED, None, "no_updates"),
    30: (NAMED + SURVEY.format(2), None, "skipped"),
    40: ("", None, "no_file"),
    50: (None, "timeout", "request_error"),
    60: (NAMED + SURVEY.format(2), "reset", "request_error"),
    70: ("<p>Sorry, the recipient you&#39;re looking for can't be found</p>", None, "no_profile"),
    80: ("<p>Service unavailable</p>", None, "unknown_error"),
    90: (None, None, "request_error"),
}


def tables(spark):
    pages = spark.createDataFrame(
        [(i, "202611", FETCHED, html, error) for i, (html, error, _) in PAGES.items()],
        "recipient_id long, snapshot_month string, fetched_at timestamp, html string, fetch_error string")
    versions = spark.createDataFrame([(30, "Ben", None, None, None, True, "Basic Income", FETCHED)], schemas.RECIPIENT_VERSIONS)
    responses = spark.createDataFrame([(None, i, 2026, p, None, None, "Why?", "A cow") for i in (20, 40, 50) for p in (0, 1)],
                                      schemas.SURVEY_RESPONSES)
    return pages, versions, responses


def test_each_page_gets_its_status_in_one_pass(spark):
    found = status.profile_status(*tables(spark))
    assert {r["recipient_id"]: r["status"] for r in found.collect()} == {i: page[2] for i, page in PAGES.items()}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") + plan.count("MapInPandas") == 1


def test_batch_report_counts_statuses_and_surveys(spark):
    frontier = spark.createDataFrame([(i, i // 60) for i in [*PAGES, 100]], "recipient_id long, batch long")
    first, second = (r.asDict() for r in status.batch_report(frontier, *tables(spark), "202611").orderBy("batch").collect())
    counts = lambda row: {k: v for k, v in row.items() if v and k != "batch"}
    assert counts(first) == {"n_ids": 5, "n_parsed": 1, "n_no_updates": 1, "n_skipped": 1, "n_no_file": 1, "n_request_error": 1,
                             "surveys_scraped": 3, "surveys_skipped": 2}
    assert counts(second) == {"n_ids": 5, "n_request_error": 2, "n_no_profile": 1, "n_unknown_error": 1, "n_no_file": 1,
                              "surveys_scraped": 1}
