"""Surveys already stored were loaded from earlier pages: extracting the same
surveys from the current pages must give the same rows."""

from pyspark.sql import functions as F

from gleaner import jobs


def test_extraction_reproduces_stored_surveys(spark, sf001):
    ext = jobs.extract_responses(spark, sf001).filter(F.col("snapshot_month") == "202612")
    stored = jobs.table(spark, sf001, "survey_responses")
    both = ext.select("recipient_id", "payment").distinct().join(
        stored.select("recipient_id", "payment").distinct(), ["recipient_id", "payment"])
    cols = ["recipient_id", "payment", "question", "response", "usdollar", "localfx", "response_id"]
    got = ext.join(both, ["recipient_id", "payment"]).select(*cols).distinct()
    want = stored.join(both, ["recipient_id", "payment"]).select(*cols).distinct()
    assert both.count() > 100
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0
