"""Writing jobs: idempotence, dry runs, restarts, exports and archives."""

import os
import tempfile

from pyspark.sql import functions as F

from gleaner import jobs
from gleaner.plans import refresh
from gleaner.tables import TableStore, read_table
from tests.compare import normalised


def _store(spark, base):
    return TableStore(spark, tempfile.mkdtemp(prefix="gleaner-store-"), base=base)


def _rows(df):
    return normalised(df.collect())


def test_refresh_is_idempotent_and_dry_run_writes_nothing(spark, sf0001):
    pages = read_table(spark, sf0001, "profile_pages")
    genders = read_table(spark, sf0001, "name_genders")
    stops = jobs.stop_words_of(spark, sf0001)
    store = _store(spark, sf0001)
    dry = _rows(refresh.monthly_refresh(store, pages, genders, stops, "202612", dry_run=True))
    assert not os.path.exists(store.path("aggregate"))
    assert not os.path.exists(store.path("survey_responses"))
    first = _rows(refresh.monthly_refresh(store, pages, genders, stops, "202612"))
    assert first == dry
    tables = {t: _rows(store.read(t)) for t in ("survey_responses", "recipient_versions", "gender")}
    second = _rows(refresh.monthly_refresh(store, pages, genders, stops, "202612"))
    assert second == first
    assert {t: _rows(store.read(t)) for t in tables} == tables


def test_stop_between_writes_then_rerun(spark, sf0001):
    pages = read_table(spark, sf0001, "profile_pages")
    full = _store(spark, sf0001)
    all_rows = _rows(refresh.ingest_in_batches(spark, full, pages, "202612", 158000, 160000, 10, 20))
    stopped = _store(spark, sf0001)
    refresh.ingest_in_batches(spark, stopped, pages, "202612", 158000, 160000, 10, 20, stop_after=2)
    resumed = _rows(refresh.ingest_in_batches(spark, stopped, pages, "202612", 158000, 160000, 10, 20))
    assert resumed == all_rows
    for t in ("survey_responses", "recipient_versions"):
        assert _rows(stopped.read(t)) == _rows(full.read(t))


def test_batches_equal_month_ingest_in_frontier(spark, sf0001):
    got = jobs.batched_ingest_with_restart(spark, sf0001)
    want = jobs.ingest_new_responses(spark, sf0001)
    assert _rows(got.drop("batch")) == _rows(want)
    assert got.filter(F.col("batch") != F.floor((F.col("recipient_id") - 158000) / 1000)).count() == 0


def test_ensure_tables_leaves_existing_tables(spark, sf0001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="gleaner-store-"))
    first = {r["table_name"]: r["row_count"] for r in refresh.ensure_tables(store).collect()}
    assert first == {"recipient_versions": 0, "survey_responses": 0}
    based = _store(spark, sf0001)
    counts = {r["table_name"]: r["row_count"] for r in refresh.ensure_tables(based).collect()}
    assert counts["survey_responses"] == read_table(spark, sf0001, "survey_responses").count()


def test_full_reload_is_idempotent(spark, sf0001):
    pages = read_table(spark, sf0001, "profile_pages")
    store = _store(spark, sf0001)
    once = _rows(refresh.full_reload_responses(store, pages, "202612"))
    twice = _rows(refresh.full_reload_responses(store, pages, "202612"))
    assert once == twice


def test_word_counts_do_not_depend_on_partitioning(spark, sf0001):
    from gleaner.operators import words

    r = read_table(spark, sf0001, "survey_responses")
    tags = read_table(spark, sf0001, "word_tags")
    a = words.count_words(r, "response", tags)
    b = words.count_words(r.repartition(7, "response_id"), "response", tags)
    assert _rows(a) == _rows(b)


def test_stream_word_counts_equal_batch(spark, sf0001):
    got = _rows(jobs.stream_word_counts(spark, sf0001))
    from gleaner.operators import words

    counts = jobs.word_counts(spark, sf0001)
    want = _rows(words.rank_words(counts).select("word_class", "word", "n", "rank"))
    assert got == want


def test_refresh_after_crash_between_writes_equals_uninterrupted(spark, sf0001):
    pages = read_table(spark, sf0001, "profile_pages")
    genders = read_table(spark, sf0001, "name_genders")
    stops = jobs.stop_words_of(spark, sf0001)
    clean = _store(spark, sf0001)
    want = _rows(refresh.monthly_refresh(clean, pages, genders, stops, "202612"))

    crashed = _store(spark, sf0001)
    refresh.ensure_tables(crashed)
    key = refresh.month_key(pages, "202612")
    staged = refresh.stage_extraction(crashed, pages, "202612", key)
    # The run stops after the responses were moved in, before the recipient versions.
    crashed.adopt("survey_responses", f"{staged.part('responses')}/batch_part=0", f"{key}-0")
    got = _rows(refresh.monthly_refresh(crashed, pages, genders, stops, "202612"))
    assert got == want
    for t in ("survey_responses", "recipient_versions", "gender", "aggregate"):
        assert _rows(crashed.read(t)) == _rows(clean.read(t)), t


def test_commit_dry_run_writes_nothing(spark, sf0001):
    pages = read_table(spark, sf0001, "profile_pages")
    store = _store(spark, sf0001)
    dry = _rows(refresh.ingest_month(store, pages, "202612", dry_run=True))
    assert not os.path.exists(store.path("survey_responses"))
    assert dry == _rows(refresh.ingest_month(store, pages, "202612"))


def test_aggregate_pieces_join_in_order(spark, sf0001):
    from gleaner.operators import aggregate

    facts = jobs.response_facts(spark, sf0001)
    stops = jobs.stop_words_of(spark, sf0001)
    narrow = aggregate.aggregate_responses(facts, stops, piece_width=20)
    whole = aggregate.aggregate_responses(facts, stops, piece_width=1 << 40)
    assert aggregate.aggregate_pieces(facts, stops, piece_width=20).count() > whole.count()
    assert _rows(narrow) == _rows(whole)


def test_rejected_pages_are_quarantined_with_reason(spark, sf0001):
    pages = read_table(spark, sf0001, "profile_pages")
    store = _store(spark, sf0001)
    refresh.ingest_month(store, pages, "202612")
    rejected = store.read("rejected_profiles")
    ext = jobs.validate_profiles(spark, sf0001)
    assert rejected.filter("reason is null").count() == 0
    assert set(r["reason"] for r in rejected.collect()) <= {"missing_name", "missing_campaign", "missing_country", "bad_age"}
    assert rejected.count() > 0 or ext.filter("not valid").count() == 0


def test_refresh_on_an_empty_store_creates_and_fills_tables(spark, sf0001):
    pages = read_table(spark, sf0001, "profile_pages")
    genders = read_table(spark, sf0001, "name_genders")
    store = TableStore(spark, tempfile.mkdtemp(prefix="gleaner-empty-"))
    out = refresh.monthly_refresh(store, pages, genders, jobs.stop_words_of(spark, sf0001), "202612")
    responses = store.read("survey_responses")
    assert responses.count() > 0 and out.count() > 0
    assert store.read("recipient_versions").groupBy("recipient_id").count().filter("count > 1").count() == 0
    assert _rows(responses) == _rows(refresh.ingest_month(_store(spark, None), pages, "202612", dry_run=True))


def test_ingest_into_a_store_without_tables(spark, sf0001):
    pages = read_table(spark, sf0001, "profile_pages")
    store = TableStore(spark, tempfile.mkdtemp(prefix="gleaner-bare-"))
    rows = refresh.ingest_month(store, pages, "202612")
    assert rows.count() > 0 and _rows(store.read("survey_responses")) == _rows(rows)
