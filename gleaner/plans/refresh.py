"""The monthly refresh and its steps, over a :class:`~gleaner.tables.TableStore`.

Ingestion is restart-safe.  The month's extraction is computed once against
the tables as they were before the run and written to staging; the new
responses and recipient versions are derived from it and staged too.  Only
then are they moved into the tables, responses first, under batch names
recorded in a commit log.  A run stopped between any two writes and started
again reuses the staged rows, so it ends in the same tables as an
uninterrupted run, and a finished month is never ingested twice.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gleaner import schemas
from gleaner.operators import aggregate, extract, incremental, names
from gleaner.session import materialize
from gleaner.tables import TableStore, conform

RESPONSES = "survey_responses"
RECIPIENTS = "recipient_versions"
REJECTED = "rejected_profiles"
GENDER = "gender"
AGGREGATE = "aggregate"


def ensure_tables(store: TableStore) -> DataFrame:
    """Create empty recipient and response tables when absent; report row counts."""
    for name in (RECIPIENTS, RESPONSES):
        store.ensure(name)
    counts = [store.read(n).select(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
              for n in (RECIPIENTS, RESPONSES)]
    return counts[0].unionByName(counts[1])


def compact_recipients(store: TableStore) -> None:
    """Replace recipient_versions with the newest version of each recipient (staged first)."""
    store.replace(RECIPIENTS, incremental.latest_versions(store.read(RECIPIENTS)))


def refresh_name_genders(store: TableStore, classify) -> None:
    """Classify the distinct recipient names and replace the gender table.

    ``classify`` maps a names DataFrame to gender rows.  With no names, it
    is not called and the table is replaced by an empty one.
    """
    found = names.distinct_names(store.read(RECIPIENTS))
    if found.isEmpty():
        store.replace(GENDER, store.spark.createDataFrame([], schemas.NAME_GENDERS))
        return
    store.replace(GENDER, classify(found))


def rebuild_aggregate(store: TableStore, genders: DataFrame, stop_words: Iterable[str]) -> None:
    """Recompute and replace the aggregate table from the current tables."""
    facts = aggregate.response_facts(store.read(RECIPIENTS), genders, store.read(RESPONSES))
    store.replace(AGGREGATE, aggregate.aggregate_responses(facts, stop_words))


@dataclass
class StagedIngest:
    """Where one ingest unit's staged rows live."""

    store: TableStore
    key: str

    @property
    def root(self) -> str:
        return self.store.staging_path(f"ingest-{self.key}")

    def part(self, kind: str) -> str:
        return f"{self.root}/{kind}"

    def ready(self, kind: str) -> bool:
        return self.store.fs.exists(f"{self.part(kind)}/_SUCCESS")


def stage_extraction(store: TableStore, pages: DataFrame, month: str, key: str, compat: bool = False,
                     frontier: DataFrame | None = None) -> StagedIngest:
    """Compute and stage the month's extraction, new responses, new versions and rejects.

    Each piece is written once; a rerun finds it and skips it.  With
    ``frontier`` (recipient_id, batch), only its ids are ingested and every
    row carries its batch.
    """
    staged = StagedIngest(store, key)
    spark = store.spark
    if not staged.ready("extraction"):
        if frontier is not None:
            pages = pages.join(frontier.select("recipient_id"), "recipient_id", "left_semi")
        ext = incremental.extraction(pages, _read_or_empty(store, RECIPIENTS), _read_or_empty(store, RESPONSES),
                                     month, compat=compat)
        if frontier is not None:
            ext = ext.join(frontier.select("recipient_id", "batch"), "recipient_id", "left")
        else:
            ext = ext.withColumn("batch", F.lit(0).cast("bigint"))
        ext.write.mode("overwrite").parquet(staged.part("extraction"))
    ext = spark.read.parquet(staged.part("extraction"))
    pieces = {
        "responses": _with_batch(incremental.new_responses, ext, compat),
        "details": _with_batch(incremental.changed_details, ext, compat),
        "rejected": ext.filter(F.col("reason").isNotNull() & (F.col("reason") != "skipped")).select(
            "recipient_id", "snapshot_month", "fetched_at", "reason", "batch").withColumn("batch_part", F.col("batch")),
    }
    for kind, df in pieces.items():
        if not staged.ready(kind):
            if frontier is not None:  # batches are small: one file each
                df = df.repartition("batch_part")
            df.write.mode("overwrite").partitionBy("batch_part").parquet(staged.part(kind))
    return staged


def _with_batch(fn, ext: DataFrame, compat: bool) -> DataFrame:
    # The batch survives through each derivation as a plain column.
    out = fn(ext, compat=compat)
    batch = ext.select("recipient_id", "batch").distinct()
    return out.join(batch, "recipient_id", "left").withColumn("batch_part", F.col("batch"))


def commit_staged(staged: StagedIngest, batches: list[int] | None = None, stop_after: int | None = None) -> list[int]:
    """Move staged rows into the tables batch by batch: responses, then versions,
    then the rejected pages (the quarantine table, with the reason).

    Batches already in the commit log are skipped.  ``stop_after`` ends the
    run after that many commits (to resume later).  Returns committed batches.
    """
    store = staged.store
    log = f"ingest-{staged.key}"
    available = _staged_batches(staged)
    todo = sorted(set(available) | set(batches or []))
    done = []
    for b in todo:
        if store.is_committed(log, str(b)):
            continue
        if stop_after is not None and len(done) >= stop_after:
            break
        for kind, table in (("responses", RESPONSES), ("details", RECIPIENTS), ("rejected", REJECTED)):
            folder = f"{staged.part(kind)}/batch_part={b}"
            if store.fs.exists(folder):
                store.adopt(table, folder, f"{staged.key}-{b}")
        store.mark_committed(log, str(b))
        done.append(b)
    return done


def _staged_batches(staged: StagedIngest) -> list[int]:
    out = set()
    for kind in ("responses", "details", "rejected"):
        for entry in staged.store.fs.list_names(staged.part(kind)):
            if entry.startswith("batch_part="):
                out.add(int(entry.split("=", 1)[1]))
    return sorted(out)


def committed_rows(store: TableStore, key: str, table: str = RESPONSES, any_unit: bool = False) -> DataFrame:
    """Rows moved into ``table`` by ingest unit ``key``, with their batch.

    With ``any_unit``, rows of every unit whose key starts with ``key``.
    """
    schema = T.StructType(schemas.TABLES[table].fields + [T.StructField("batch", T.LongType())])
    prefix = f"batch-{key}-"
    folders = [n for n in store.fs.list_names(store.path(table))
               if n.startswith(prefix) and (any_unit or n[len(prefix):].isdigit())]
    if not folders:
        return store.spark.createDataFrame([], schema)
    return store.spark.read.schema(schema).parquet(*[f"{store.path(table)}/{n}" for n in folders])


def arrivals(pages: DataFrame, month: str) -> str:
    """A name for the month's pages as they are now: it changes when a page arrives, so that late pages are ingested."""
    sums = pages.filter(F.col("snapshot_month") == month).agg(
        F.count("*"), F.sum(F.xxhash64("recipient_id", "fetched_at", "http_status") % 1_000_003)).first()
    return f"{sums[0]}x{abs(sums[1] or 0)}"


def month_key(pages: DataFrame, month: str, compat: bool = False) -> str:
    """The ingest unit of one month's pages: a stopped run finds its staged rows under it."""
    return f"month-{month}-{arrivals(pages, month)}" + ("-compat" if compat else "")


def ingest_month(store: TableStore, pages: DataFrame, month: str, compat: bool = False,
                 dry_run: bool = False) -> DataFrame:
    """Stage and commit one month (responses before versions); returns its new responses.

    With ``dry_run`` the new responses are computed and returned and nothing
    is written.
    """
    if dry_run:
        ext = incremental.extraction(pages, _read_or_empty(store, RECIPIENTS), _read_or_empty(store, RESPONSES),
                                     month, compat=compat)
        return incremental.new_responses(ext, compat=compat)
    key = month_key(pages, month, compat)
    staged = stage_extraction(store, pages, month, key, compat=compat)
    commit_staged(staged, [0])
    return committed_rows(store, key).drop("batch")


def dry_run_tables(store: TableStore, pages: DataFrame, month: str) -> tuple[DataFrame, DataFrame]:
    """(responses, versions) as they would be after ingesting ``month``; nothing is written.

    The extraction is written once under the checkpoint folder (not to a
    table) so the pages are parsed once.
    """
    old_responses, old_versions = _read_or_empty(store, RESPONSES), _read_or_empty(store, RECIPIENTS)
    ext = materialize(incremental.extraction(pages, old_versions, old_responses, month), "dry-run-extraction")
    responses = old_responses.unionByName(incremental.new_responses(ext))
    versions = old_versions.unionByName(incremental.changed_details(ext))
    return responses, versions


def _read_or_empty(store: TableStore, name: str) -> DataFrame:
    if store.exists(name):
        return store.read(name)
    return store.spark.createDataFrame([], schemas.TABLES[name])


def monthly_refresh(store: TableStore, pages: DataFrame, name_genders: DataFrame, stop_words: Iterable[str],
                    month: str, refresh_gender: bool = True, dry_run: bool = False) -> DataFrame:
    """ensure_tables; ingest (responses, then versions); compact; refresh genders; rebuild the aggregate.

    Returns the aggregate rows.  With ``dry_run`` the same rows are computed
    and no table changes.
    """
    return reload_refresh(store, pages, names.table_service(name_genders), stop_words, month, only_update=True,
                          refresh_gender=refresh_gender, dry_run=dry_run, known=name_genders)


def merge_recipient_details(store: TableStore, pages: DataFrame, month: str) -> DataFrame:
    """Upsert the month's extracted versions into the compacted recipient table."""
    ext = incremental.extraction(pages, store.read(RECIPIENTS), store.read(RESPONSES), month)
    merged = incremental.latest_versions(store.read(RECIPIENTS).unionByName(incremental.changed_details(ext)))
    store.replace(RECIPIENTS, merged)
    return store.read(RECIPIENTS)


def full_reload_responses(store: TableStore, pages: DataFrame, month: str) -> DataFrame:
    """Re-extract every survey of the month and replace those surveys' rows.

    Existing rows of other surveys stay, with their repeats; a survey that
    vanished from its page keeps its old rows.  Replacing is staged, and a
    second run gives the same table.
    """
    ext = _everything(store, pages, month)
    fresh = materialize(incremental.new_responses(ext), "reloaded")
    store.replace(RESPONSES, _with_surveys_replaced(store.read(RESPONSES), fresh))
    return store.read(RESPONSES)


def _everything(store: TableStore, pages: DataFrame, month: str) -> DataFrame:
    """The month's extraction with completed recipients and loaded surveys read again."""
    return incremental.extraction(pages, _read_or_empty(store, RECIPIENTS), _read_or_empty(store, RESPONSES), month,
                                  skip_completed=False, skip_loaded=False)


def _with_surveys_replaced(responses: DataFrame, fresh: DataFrame) -> DataFrame:
    """``responses`` with the surveys that ``fresh`` holds taken from there."""
    keys = fresh.select("recipient_id", "payment").distinct()
    kept = responses.join(keys, ["recipient_id", "payment"], "left_anti")
    return kept.unionByName(conform(fresh, schemas.SURVEY_RESPONSES))


def reload_refresh(store: TableStore, pages: DataFrame, service: names.Service, stop_words: Iterable[str], month: str,
                   start: int | None = None, end: int | None = None, only_update: bool = False,
                   refresh_gender: bool = True, dry_run: bool = False, known: DataFrame | None = None) -> DataFrame:
    """Refresh all tables from the month's pages of recipients from ``start`` up to ``end``.

    With ``only_update`` only what is new is loaded, as in ``monthly_refresh``. Without it every
    page is read again: its surveys replace the stored ones and its recipient gets a version, so
    that corrected extraction reaches stored data. Rows of other recipients, and of surveys
    without a valid page, stay. Rejected pages are set aside with their reason. Each step can be
    repeated, so a stopped run is completed by running it again. Without ``refresh_gender`` no
    name is sent to ``service``, and the stored genders are used, or ``known`` if there are none.
    Returns the aggregate rows; ``dry_run`` computes them and changes no table.
    """
    if start is not None:
        pages = pages.filter(F.col("recipient_id") >= start)
    if end is not None:
        pages = pages.filter(F.col("recipient_id") < end)
    stops = sorted(set(stop_words))
    if only_update:
        if dry_run:
            return _aggregate_of(store, *dry_run_tables(store, pages, month), service, stops, refresh_gender, known)
        ensure_tables(store)
        ingest_month(store, pages, month)
        return _finish(store, service, stops, refresh_gender, known)
    ext = materialize(_everything(store, pages, month), "reload-extraction")
    fresh, details = incremental.new_responses(ext), incremental.all_details(ext)
    if dry_run:
        responses = _with_surveys_replaced(_read_or_empty(store, RESPONSES), fresh)
        versions = _read_or_empty(store, RECIPIENTS).unionByName(details)
        return _aggregate_of(store, responses, versions, service, stops, refresh_gender, known)
    ensure_tables(store)
    unit = f"reload-{month}-{start}-{end}-{arrivals(pages, month)}"
    store.replace(RESPONSES, _with_surveys_replaced(store.read(RESPONSES), fresh))
    store.append(RECIPIENTS, details, unit)
    store.append(REJECTED, incremental.rejected_profiles(ext), unit)
    return _finish(store, service, stops, refresh_gender, known)


def classify_names(found: DataFrame, service: names.Service) -> DataFrame:
    """Gender rows of ``found`` (name): each distinct name is sent once, at most 100 in a request."""
    replies = materialize(service(materialize(names.name_payloads(names.distinct_names(found)), "name-requests")), "name-replies")
    return names.read_replies(replies).drop("batch")


def _aggregate_of(store: TableStore, responses: DataFrame, versions: DataFrame, service: names.Service, stops: list[str],
                  refresh_gender: bool, known: DataFrame | None) -> DataFrame:
    """The aggregate that these tables would give; nothing is written to the store."""
    latest = incremental.latest_versions(versions)
    genders = classify_names(latest, service) if refresh_gender else _stored_genders(store, known)
    return aggregate.aggregate_responses(aggregate.response_facts(latest, genders, responses), stops)


def _stored_genders(store: TableStore, known: DataFrame | None) -> DataFrame:
    return known if known is not None and not store.exists(GENDER) else _read_or_empty(store, GENDER)


def _finish(store: TableStore, service: names.Service, stops: list[str], refresh_gender: bool, known: DataFrame | None) -> DataFrame:
    """Compact recipients, classify their names unless switched off, and rebuild the aggregate."""
    compact_recipients(store)
    if refresh_gender:
        refresh_name_genders(store, lambda found: classify_names(found, service))
    rebuild_aggregate(store, _stored_genders(store, known), stops)
    return store.read(AGGREGATE)


def ingest_in_batches(spark: SparkSession, store: TableStore, pages: DataFrame, month: str, start: int, end: int,
                      step: int, batch_size: int = 100, stop_after: int | None = None) -> DataFrame:
    """Ingest the frontier's ids batch by batch, resuming at the first uncommitted batch.

    All batches are extracted in one distributed pass and staged by batch;
    each batch is then committed (responses, then versions) and logged.
    Returns every response appended by this frontier so far, with its batch.
    """
    frontier = incremental.id_frontier(spark, start, end, step, batch_size)
    key = f"frontier-{month}-{start}-{end}-{step}-{batch_size}"
    staged = stage_extraction(store, pages, month, f"{key}-{arrivals(pages, month)}", frontier=frontier)
    commit_staged(staged, stop_after=stop_after)
    return committed_rows(store, key, any_unit=True).select(*extract.RESPONSE_COLUMNS, "batch")
