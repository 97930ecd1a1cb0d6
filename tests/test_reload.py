"""The refresh that re-reads pages: stops between writes, ranges, and pages that must not hide others."""

import tempfile

import pytest
from pyspark.sql import functions as F

from gleaner import schemas
from gleaner.operators import incremental
from gleaner.plans import refresh
from gleaner.tables import TableStore
from tests.compare import normalised

TABLES = ("survey_responses", "recipient_versions", "gender", "aggregate")


class Stopped(Exception):
    pass


class StoppingStore(TableStore):
    """A store whose next write, after ``left`` others, doesn't take place."""

    left = 10**9

    def _write(self):
        if self.left == 0:
            raise Stopped
        self.left -= 1

    def replace(self, *args):
        self._write()
        super().replace(*args)

    def append(self, *args):
        self._write()
        return super().append(*args)


def _tables(store):
    return {t: normalised(store.read(t).collect()) for t in TABLES}


PAGE = """<div class="card-name card-name-profile">Made Up</div><div class="fact fact-country"><span class="fact-content">X</span></div>
<div class="fact fact-project"><span class="fact-content">C</span></div>
<div id="payment_1"><div class="phase-time">2 months ago</div><div class="survey-prompt">Q</div><div class="survey-answer">{}</div></div>"""


def test_failed_fetches_hide_no_good_page_and_unchanged_recipients_stay(spark):
    # Made-up pages: id, day of the fetch, status, answer.
    fetches = [(1, 1, 200, "good"), (1, 2, 503, "busy"), (2, 1, 500, "error"), (3, 1, None, "from a file"), (4, 1, 200, "old")]
    pages = spark.createDataFrame(
        [(i, "202612", f"2026-12-0{day}", "u", status, PAGE.format(answer), None) for i, day, status, answer in fetches],
        "recipient_id long, snapshot_month string, fetched_at string, url string, http_status int, html string, fetch_error string")
    pages = pages.withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
    versions = spark.createDataFrame([(4, "Made Up", None, "X", None, False, "C", None)], schemas.RECIPIENT_VERSIONS)
    stored = spark.createDataFrame([("a", 4, 2026, 1, None, None, "Q", "old")], schemas.SURVEY_RESPONSES)
    ext = incremental.extraction(pages, versions.withColumn("last_updated", F.current_timestamp()), stored, "202612").cache()
    assert {(r["recipient_id"], r["response"]) for r in incremental.new_responses(ext).collect()} == {(1, "good"), (3, "from a file")}
    assert {r["recipient_id"] for r in incremental.changed_details(ext).collect()} == {1, 3}
