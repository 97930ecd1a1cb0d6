"""Quality rules: fixed limits, then robust outlier detection within each language and source.

Each text's statistics are turned into a vector of roughly normal measures. For every language
and source the minimum-covariance-determinant estimate is found by concentration steps: take
the three quarters of the texts nearest to the centre, estimate centre and covariance from
them, repeat until the determinant stops falling. Texts far from the centre by Mahalanobis
distance are rejected. All steps are grouped aggregates over one small row per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gleaner.llm.tokens import Words, shingles
from gleaner.session import materialize
from gleaner.workers import ship

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Texts that a language and source needs for an estimate of its own.
LEAST_ROWS = 100
#: Share of texts in a concentration step, and most steps.
CORE, STEPS = 0.75, 20
#: Least standard deviation of each measure: a measure that hardly varies rejects nobody alone.
FLOORS = [1.5, 0.5, 0.5, 1.0, 1.0]
#: Chi-squared with five degrees of freedom: its median, and the quantile of 1 in 100,000.
MEDIAN, CUTOFF = 4.351, 30.856
#: Estimates up to this number are broadcast; more are joined by key.
BROADCAST_ROWS = 100_000

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True


def _measure(text: bytes | None) -> tuple[int, int, int, int, int]:
    words = Words(text, lower=False)
    if not len(words):
        return 0, 0, int(_SYMBOL[np.frombuffer(text or b"", dtype=np.uint8)].sum()), 0, 0
    raw = np.frombuffer(text, dtype=np.uint8)
    starts_char = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    lines = [x for x in text.split(b"\n") if x.strip(b" \t\r\x0b\x0c")]
    repeated = 0
    if len(words) > 3:
        grams = shingles(words.hash, 3)
        order = np.argsort(grams)
        same = grams[order][1:] == grams[order][:-1]
        twice = np.zeros(len(grams) + 2, dtype=bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        repeated = int((twice | np.roll(twice, 1) | np.roll(twice, 2)).sum())
    return (len(words), int((starts_char[words.end] - starts_char[words.start]).sum()), int(_SYMBOL[raw].sum()),
            len(lines) - len(set(lines)), repeated)


@F.arrow_udf(T.StructType([T.StructField(c, T.LongType()) for c in STATISTICS]))
def text_statistics(texts: pa.Array) -> pa.Array:
    """Statistics of each whole text, given as binary; null texts have no words.

    Code points in words, symbol characters, lines equal to an earlier line, and words in
    three-word windows that the text holds twice or more. Letter case counts.
    """
    rows = np.array([_measure(x) for x in texts.to_pylist()], dtype=np.int64).reshape(-1, len(STATISTICS))
    return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], STATISTICS)


# Spark may move a filter on a result below other uses of it, and then measures each text twice; not so here.
text_statistics = text_statistics.asNondeterministic()


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` (text, lang, source, ...) as (row, stats, failed, vector, grp): what the rules look at."""
    share = lambda c: F.log1p(100 * F.col(f"stats.{c}") / F.greatest("stats.n_words", F.lit(1)))
    text = lambda c: F.coalesce(F.concat(F.lit("="), F.col(f"row.{c}").cast("string")), F.lit(""))
    return (docs.select(F.struct("*").alias("row"), text_statistics(F.col("text").cast("binary")).alias("stats"))
            .select("row", "stats",
                    F.expr("stats.n_words < 50 or 100 * stats.n_repeat_words > 50 * stats.n_words").alias("failed"),
                    F.array(F.log1p("stats.n_words"), F.col("stats.word_chars") / F.greatest("stats.n_words", F.lit(1)),
                            share("n_symbols"), share("n_dup_lines"), share("n_repeat_words")).alias("vector"),
                    F.array(F.xxhash64(text("lang"), text("source")), F.xxhash64(text("lang")), F.lit(0).cast("long")).alias("groups")))


def _distance() -> Column:
    """Squared Mahalanobis distance of ``vector`` from ``centre`` under ``precision``."""
    n = len(STATISTICS)
    off = [F.col("vector")[i] - F.col("centre")[i] for i in range(n)]
    return reduce(lambda a, b: a + b, (off[i] * off[j] * F.col("precision")[n * i + j] for i in range(n) for j in range(n)))


def _invert(moments: DataFrame) -> DataFrame:
    """(grp, centre, precision, spread) from each group's means and mean products."""
    n = len(STATISTICS)

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            means = np.array(batch.column("means").to_pylist()).reshape(-1, n)
            products = np.array(batch.column("products").to_pylist()).reshape(-1, n, n)
            cov = products - means[:, :, None] * means[:, None, :] + np.diag(np.square(FLOORS))
            yield pa.RecordBatch.from_arrays(
                [batch.column("grp"), pa.array(means.tolist(), pa.list_(pa.float64())),
                 pa.array(np.linalg.inv(cov).reshape(-1, n * n).tolist(), pa.list_(pa.float64())),
                 pa.array(np.linalg.slogdet(cov)[1], pa.float64())], ["grp", "centre", "precision", "spread"])

    return moments.mapInArrow(invert, "grp long, centre array<double>, precision array<double>, spread double")


def _small(estimates: DataFrame) -> DataFrame:
    return F.broadcast(estimates) if estimates.count() <= BROADCAST_ROWS else estimates


def estimates(rows: DataFrame) -> DataFrame:
    """(grp, centre, precision) of each group of ``rows`` (groups, vector), by concentration steps.

    A row counts in its language and source, in its language and in the whole table, so that
    small groups can fall back on the next larger one.
    """
    n = len(STATISTICS)
    rows = materialize(rows.select(F.explode("groups").alias("grp"), "vector"), "vectors")
    middle = lambda c: F.percentile_approx(c, 0.5, 1000)
    found = rows.groupBy("grp").agg(F.count("*").alias("n"), F.array(*(middle(F.col("vector")[i]) for i in range(n))).alias("centre"))
    found = materialize(found.filter(F.col("n") >= LEAST_ROWS), "centres")
    small = F.broadcast if found.count() <= BROADCAST_ROWS else lambda x: x
    off = [F.abs(F.col("vector")[i] - F.col("centre")[i]) for i in range(n)]
    spread = [F.greatest(1.4826 * middle(off[i]), F.lit(FLOORS[i])) for i in range(n)]
    found = materialize(
        rows.join(small(found), "grp").groupBy("grp", "centre").agg(F.array(*spread).alias("s"))
        .select("grp", "centre", F.array(*(1 / F.col("s")[i] ** 2 if i == j else F.lit(0.0) for i in range(n) for j in range(n)))
                .alias("precision"), F.lit(float("inf")).alias("spread")), "start")
    for _ in range(STEPS):
        near = rows.join(small(found), "grp").select("grp", "vector", _distance().alias("d"))
        limit = near.groupBy("grp").agg(F.percentile_approx("d", CORE, 1000).alias("limit"))
        x = F.col("vector")
        moments = near.join(small(limit), "grp").filter("d <= limit").groupBy("grp").agg(
            F.array(*(F.avg(x[i]) for i in range(n))).alias("means"),
            F.array(*(F.avg(x[i] * x[j]) for i in range(n) for j in range(n))).alias("products"))
        new = materialize(_invert(moments), "estimates")
        falls = new.join(found.select("grp", F.col("spread").alias("before")), "grp").filter("spread < before - 0.01")
        found, done = new, falls.isEmpty()
        if done:
            break
    scale = rows.join(small(found), "grp").groupBy("grp").agg((middle(_distance()) / MEDIAN).alias("scale"))
    return found.join(scale, "grp").select(
        "grp", "centre", F.transform("precision", lambda p: p / F.greatest("scale", F.lit(1.0))).alias("precision"))


def judge(rows: DataFrame, found: DataFrame) -> DataFrame:
    """``rows`` of ``with_statistics`` with ``distance`` and ``kept``.

    A row is measured by the estimate of its language and source, else of its language, else of
    all. Without any (a table of few texts) the distance is null and the fixed limits decide.
    """
    found = _small(found)
    for k in range(3):
        own = found.select(F.col("grp").alias(f"grp{k}"), F.struct("centre", "precision").alias(f"own{k}"))
        rows = rows.withColumn(f"grp{k}", F.col("groups")[k]).join(own, f"grp{k}", "left")
    rows = rows.withColumn("own", F.coalesce("own0", "own1", "own2"))
    rows = rows.withColumn("centre", F.col("own.centre")).withColumn("precision", F.col("own.precision"))
    return (rows.withColumn("distance", _distance())
            .withColumn("kept", ~F.col("failed") & F.coalesce(F.col("distance") <= CUTOFF, F.lit(True)))
            .select("row", "stats", "failed", "distance", "kept"))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, lang, source): its statistics and verdict.

    Gives (doc_id, the statistics, base_failed, distance, kept). ``base_failed`` marks texts of
    fewer than 50 words, null and empty ones included, and texts with more than half their words
    in repeated windows. Estimates come from all texts that pass. A null language or source is a
    group of its own. An empty table gives no rows.
    """
    rows = materialize(with_statistics(docs.select("doc_id", "text", "lang", "source")).withColumn(
        "row", F.struct("row.doc_id")), "statistics")
    return judge(rows, materialize(estimates(rows.filter("not failed")), "estimates")).select(
        "row.doc_id", "stats.*", F.col("failed").alias("base_failed"), "distance", "kept")


def keep_typical(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``quality_verdicts`` keeps, with all their columns."""
    rows = with_statistics(docs)
    found = materialize(rows.filter("not failed").select("groups", "vector"), "statistics")
    return judge(rows, materialize(estimates(found), "estimates")).filter("kept").select("row.*")


ship(__name__)
