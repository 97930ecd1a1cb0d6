"""Checked loading, name requests and downloads, with stops between their writes."""

import json
import tempfile

from gleaner import schemas
from gleaner.plans import load
from gleaner.tables import TableStore


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="gleaner-store-"))


def test_bad_records_are_set_aside_and_good_ones_loaded(spark):
    # Made-up records: the fault of each is its expected reason.
    good = dict(response_id="a", recipient_id="1", year="2025", payment="2", usdollar=None, localfx=" 30 ", question="", response="x")
    cases = [(None, {}), ("missing_year", {"year": None}), ("bad_payment", {"payment": "eleven"}), ("bad_usdollar", {"usdollar": "n/a"}),
             ("missing_question", {"question": None}), ("bad_localfx", {"localfx": "12.5"}), ("bad_year", {"year": ""}), (None, {}),
             ("missing_recipient_id", {"recipient_id": None, "payment": "x"})]
    columns = schemas.SURVEY_RESPONSES.fieldNames()
    rows = [tuple({**good, **change, "response": str(reason)}[c] for c in columns) + ("more",) for reason, change in cases]
    records = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in [*columns, "extra"]))
    store = _store(spark)
    for _ in range(2):  # the second load replaces the first
        got = load.append_checked(store, "survey_responses", records, "one")
        assert all(str(r["reason"]) == r["response"] and r["accepted"] == (r["reason"] is None) for r in got.collect())
        loaded = store.read("survey_responses").collect()
        assert [tuple(r)[:7] for r in loaded] == [("a", 1, 2025, 2, None, 30, "")] * 2
        rejected = spark.read.option("recursiveFileLookup", "true").parquet(store.path("rejected_survey_responses"))
        assert rejected.count() == 7 and rejected.filter("payment = 'eleven'").count() == 1
