"""Streams over arriving files.

Both jobs read Parquet files with a fixed schema (no inference), keep their
progress in a checkpoint folder and write each micro-batch with
``foreachBatch`` under its epoch id, so a restart replays an unfinished
epoch without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleaner import schemas
from gleaner.functions import text
from gleaner.operators import words
from gleaner.plans import refresh
from gleaner.tables import _FS, TableStore


def _source(spark: SparkSession, path: str, schema, glob: str | None, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if glob and _FS(spark).is_folder(f"{path.rstrip('/')}/{glob}"):
        # A table stored as a folder: its part files have names of their own.
        path, glob = f"{path.rstrip('/')}/{glob}", None
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def word_count_stream(spark: SparkSession, source: str, word_tags: DataFrame, state_path: str,
                      checkpoint: str, glob: str | None = None, max_files: int | None = None):
    """Start the running word-count stream; returns the StreamingQuery.

    Tokens are tagged with a stream-static join to the lexicon and counted
    per (word_class, word) in checkpointed state.  Each micro-batch writes
    the updated totals under ``epoch=<id>``; :func:`current_word_counts`
    reads the newest total of every word.
    """
    responses = _source(spark, source, schemas.SURVEY_RESPONSES, glob, max_files)
    tokens = responses.select(F.explode(text.word_tokens("response")).alias("token"))
    tagged = words.tag_words(tokens, word_tags).select(text.word_class("tag").alias("word_class"),
                                                       F.col("token").alias("word"))
    counts = tagged.filter(F.col("word_class").isNotNull()).groupBy("word_class", "word").count()

    def write(batch: DataFrame, epoch: int) -> None:
        batch.select("word_class", "word", F.col("count").alias("n")).write.mode("overwrite").parquet(
            f"{state_path}/epoch={epoch}")

    return (counts.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_word_counts(spark: SparkSession, state_path: str) -> DataFrame:
    """Newest running total per word, ranked per class (n descending, then word)."""
    if not _FS(spark).exists(state_path):  # nothing has arrived yet
        return spark.createDataFrame([], "word_class string, word string, n long, rank long")
    df = spark.read.parquet(state_path)
    newest = Window.partitionBy("word_class", "word").orderBy(F.col("epoch").desc())
    latest = df.withColumn("_rn", F.row_number().over(newest)).filter(F.col("_rn") == 1)
    ranked = words.rank_words(latest.select("word_class", "word", F.col("n").cast("bigint").alias("n")))
    return ranked.select("word_class", "word", "n", "rank")


POSITIVE = ("good", "happy", "grateful", "able", "better", "easier", "happier", "healthier", "best", "happiest", "improved", "thank", "hope")
NEGATIVE = ("poor", "sick", "hard", "difficult", "harder", "hardest", "hardship", "struggling", "debt", "debts", "worry")


def sentiment_stream(spark: SparkSession, source: str, recipients: DataFrame, state_path: str, checkpoint: str,
                     glob: str | None = None, max_files: int | None = None, positive=POSITIVE, negative=NEGATIVE):
    """Start the running sentiment of survey answers per campaign and payment; returns the StreamingQuery.

    An answer scores its positive words minus its negative ones. ``recipients`` (recipient_id,
    campaign) has one row per recipient; answers of others have no campaign. State is five whole
    numbers per group, so any order and number of arrivals gives the same figures. Each
    micro-batch writes all groups under ``epoch=<id>``, and :func:`current_sentiment` reads the
    newest; a replayed epoch replaces its own rows.
    """
    tokens = F.transform(text.word_tokens("response"), F.lower)
    count = lambda words: F.size(F.filter(tokens, lambda t: t.isin(list(words))))
    answers = _source(spark, source, schemas.SURVEY_RESPONSES, glob, max_files).select(
        "recipient_id", "payment", (count(positive) - count(negative)).alias("score"))
    totals = answers.join(recipients.select("recipient_id", "campaign"), "recipient_id", "left").groupBy("campaign", "payment").agg(
        F.count_if(F.col("score") > 0).alias("n_positive"), F.count_if(F.col("score") == 0).alias("n_neutral"),
        F.count_if(F.col("score") < 0).alias("n_negative"), F.sum("score").alias("total"), F.count("score").alias("n"))

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state_path}/epoch={epoch}")

    return (totals.writeStream.outputMode("complete").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_sentiment(spark: SparkSession, state_path: str) -> DataFrame:
    """The newest sentiment figures of every group."""
    epochs = [int(n.split("=")[1]) for n in _FS(spark).list_names(state_path) if n.startswith("epoch=")]
    newest = max((e for e in epochs if _FS(spark).exists(f"{state_path}/epoch={e}/_SUCCESS")), default=None)
    if newest is None:
        return spark.createDataFrame(
            [], "campaign string, payment long, n_positive long, n_neutral long, n_negative long, mean_score double")
    return spark.read.parquet(f"{state_path}/epoch={newest}").select(
        "campaign", "payment", "n_positive", "n_neutral", "n_negative", (F.col("total") / F.col("n")).alias("mean_score"))


def page_ingest_stream(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                       glob: str | None = None, max_files: int | None = None):
    """Start the page-ingestion stream; returns the StreamingQuery.

    Every micro-batch is landed under its snapshot months, then each month it
    holds is ingested in month order (reading only that month's landed pages)
    against the store, which already holds what earlier months and epochs
    appended.  Each month of an epoch is one
    staged, logged ingest unit, so a replayed epoch adds nothing twice.
    Months are expected to arrive in order.
    """
    pages = _source(spark, source, schemas.PROFILE_PAGES, glob, max_files)
    landing = f"{store.root}/_landing"

    def write(batch: DataFrame, epoch: int) -> None:
        if store.is_committed("stream", str(epoch)):
            return
        staged = f"{landing}/_epoch={epoch}"
        batch.write.mode("overwrite").parquet(staged)
        landed = spark.read.schema(schemas.PROFILE_PAGES).parquet(staged)
        months = sorted(r[0] for r in landed.select("snapshot_month").distinct().collect() if r[0] is not None)
        for month in months:
            # Pages land under their month, so a month is read alone, however long the stream runs.
            landed.filter(F.col("snapshot_month") == month).write.mode("overwrite").parquet(
                f"{landing}/month={month}/epoch={epoch}")
        for month in months:
            month_pages = spark.read.schema(schemas.PROFILE_PAGES).option("recursiveFileLookup", "true").parquet(
                f"{landing}/month={month}")
            staged_ingest = refresh.stage_extraction(store, month_pages, month, f"stream-{epoch}-{month}")
            refresh.commit_staged(staged_ingest, [0])
        store.mark_committed("stream", str(epoch))

    refresh.ensure_tables(store)
    return (pages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def streamed_responses(store: TableStore) -> DataFrame:
    """Every response row the page stream has appended."""
    return refresh.committed_rows(store, "stream", any_unit=True).drop("batch")
