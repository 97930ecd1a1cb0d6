"""Streams over tables that are stored as folders of part files."""

import tempfile

import pytest
from pyspark.sql import functions as F

from gleaner import jobs
from gleaner.operators import words


@pytest.fixture(scope="module")
def folder(spark, sf0001):
    out = tempfile.mkdtemp(prefix="gleaner-parts-")
    for name in ("survey_responses", "profile_pages", "recipient_versions", "word_tags"):
        jobs.table(spark, sf0001, name).repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_word_counts_of_a_table_in_parts(spark, folder, sf0001):
    want = words.rank_words(jobs.word_counts(spark, sf0001)).select("word_class", "word", "n", "rank")
    assert _rows(jobs.stream_word_counts(spark, folder)) == _rows(want) != []


def test_sentiment_and_pages_of_tables_in_parts(spark, folder, sf0001):
    for job in (jobs.stream_response_sentiment, jobs.stream_ingest_pages):
        assert _rows(job(spark, folder)) == _rows(job(spark, sf0001)) != []


def test_no_answers_give_no_word_counts(spark, folder, sf0001):
    out = tempfile.mkdtemp(prefix="gleaner-none-")
    jobs.table(spark, folder, "word_tags").write.parquet(f"{out}/word_tags.parquet")
    jobs.table(spark, folder, "survey_responses").filter(F.lit(False)).write.parquet(f"{out}/survey_responses.parquet")
    assert jobs.stream_word_counts(spark, out).collect() == []
