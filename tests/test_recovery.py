"""Tables survive stops and late arrivals. Pages and rows here are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gleaner.functions.surveys import relative_year
from gleaner.plans import refresh
from gleaner.session import fresh_folder
from gleaner.tables import TableStore, read_table


@pytest.mark.parametrize("stop", range(1, 4))
def test_replacement_stopped_anywhere_loses_no_row(spark, sf0001, monkeypatch, stop):
    store = TableStore(spark, fresh_folder(spark, "stop"), sf0001)
    rows = store.read("recipient_versions")
    store.replace("recipient_versions", rows)
    before = rows.count()
    calls = {"n": 0}

    def stopping(call):
        def run(*args):
            calls["n"] += 1
            if calls["n"] == stop + 1:  # the first call marks the staged folder
                raise RuntimeError("stopped")
            return call(*args)
        return run

    with monkeypatch.context() as m:
        m.setattr(store.fs, "touch", stopping(store.fs.touch))
        m.setattr(store.fs, "rename", stopping(store.fs.rename))
        with pytest.raises(RuntimeError):
            store.replace("recipient_versions", store.read("recipient_versions").filter("completed"))
    again = TableStore(spark, store.root, sf0001)
    refresh.ensure_tables(again)
    done = rows.filter("completed").count()
    assert again.read("recipient_versions").count() == (before if stop == 1 else done)


def test_pages_that_arrive_late_are_ingested(spark, sf0001):
    pages = read_table(spark, sf0001, "profile_pages")
    whole, parts = (TableStore(spark, fresh_folder(spark, "late"), sf0001) for _ in range(2))
    refresh.ingest_month(whole, pages, "202612")
    refresh.ingest_month(parts, pages.filter("recipient_id % 20 = 0"), "202612")
    refresh.ingest_month(parts, pages, "202612")
    key = ["recipient_id", "payment", "question", "response"]
    rows = [sorted(map(tuple, s.read("survey_responses").select(key).collect())) for s in (whole, parts)]
    assert rows[0] == rows[1]


def test_numbers_beyond_the_calendar_give_no_year(spark):
    df = spark.createDataFrame([("999999999 years ago",), ("99999999999 months ago",), ("2 years ago",)], "t string")
    got = df.select(relative_year("t", F.lit(dt.datetime(2026, 1, 1)))).collect()
    assert [r[0] for r in got] == [None, None, 2024]
