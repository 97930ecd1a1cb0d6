"""Passages that occur more than once in a corpus, found with a sparse suffix array.

A full suffix array has one suffix per word. Here only suffixes at minimisers are retained:
word positions that have the least hash of some window. Every passage of ``passage`` words
holds one, and its copies hold the same one, so no repeat is missed. Retained suffixes are
sorted by their first words, and those that agree with a neighbour are extended left and right
to whole passages, which are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleaner.llm.tokens import Words, pieces, shingles
from gleaner.workers import ship

#: Words by which retained suffixes are sorted.
SEED = 10


def _slide(values: np.ndarray, size: int, least: bool) -> np.ndarray:
    """The least (or greatest) of every ``size`` values in a row."""
    pick, done = (np.minimum if least else np.maximum), 1
    while done < size:
        step = min(done, size - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def minimisers(words: np.ndarray, passage: int, seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the retained suffixes and the hashes of their first ``seed`` words."""
    if len(words) < passage:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    heads, size = shingles(words, seed), passage - seed + 1
    lows = np.pad(_slide(heads, size, True), size - 1)
    at = np.flatnonzero(_slide(lows, size, False) == heads)
    return at, heads[at]


def _suffixes(docs: DataFrame, passage: int) -> DataFrame:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                at, heads = minimisers(Words(text).hash, passage)
                if len(at):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(heads.view(np.int64)), pa.array(np.full(len(at), doc_id)), pa.array(at.astype(np.int32))],
                        ["head", "doc_id", "at"])

    return docs.mapInArrow(build, "head long, doc_id long, at int")


def _passages(docs: DataFrame, passage: int) -> DataFrame:
    """Every passage around the suffixes ``at`` of each text: its hash and its first word."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            for doc_id, text, at in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "at")), strict=True):
                every = shingles(Words(text).hash, passage)
                near = np.zeros(len(every) + 1, dtype=np.int64)
                np.add.at(near, np.maximum(np.array(at) - (passage - SEED), 0), 1)
                np.add.at(near, np.minimum(np.array(at) + 1, len(every)), -1)
                first = np.flatnonzero(np.cumsum(near[:-1]) > 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(every[first].view(np.int64)), pa.array(np.full(len(first), doc_id)),
                     pa.array(first.astype(np.int32))], ["passage", "doc_id", "start"])

    return docs.mapInArrow(build, "passage long, doc_id long, start int")


def _repeated(rows: DataFrame, key: str, place: Column) -> DataFrame:
    """Rows that agree in ``key`` with a row at another place, with the first such place."""
    same = Window.partitionBy(key)
    return (rows.withColumn("first", F.min(place).over(same)).withColumn("last", F.max(place).over(same))
            .filter("first <> last").drop("last"))


def repeated_spans(docs: DataFrame, passage: int = 50) -> DataFrame:
    """Spans of ``docs`` (doc_id, text) made of passages of ``passage`` words that occur again.

    Gives (doc_id, start, end, copied, source_id): the words from ``start`` up to ``end``, counted
    from 0 and compared in lower case. ``copied`` is false for a passage's first occurrence, by
    doc_id and position, and true for all others, whose first occurrence is in ``source_id`` (for
    a span of several passages, that of its first). A text may repeat itself. Texts that are null
    or shorter than a passage have no spans; rows with the same doc_id and text count once; rows
    without a doc_id are left out. No repeats or an empty table give no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).filter(
        "doc_id is not null and text is not null")
    suffixes = _repeated(_suffixes(texts, passage), "head", F.struct("doc_id", "at"))
    at = suffixes.groupBy("doc_id").agg(F.collect_list("at").alias("at"))
    place = F.struct("doc_id", "start")
    found = (_repeated(_passages(texts.join(at, "doc_id"), passage), "passage", place)
             .withColumn("copied", place != F.col("first")).groupBy("doc_id", "copied")
             .agg(F.sort_array(F.collect_set(F.struct("start", F.col("first.doc_id").alias("source_id")))).alias("starts")))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = []
            for doc_id, copied, starts in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "copied", "starts")), strict=True):
                open_at = end = source = None
                for x in starts:
                    if end is None or x["start"] > end:
                        if end is not None:
                            rows.append((doc_id, open_at, end, copied, source))
                        open_at, source = x["start"], x["source_id"]
                    end = x["start"] + passage
                rows.append((doc_id, open_at, end, copied, source))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)],
                                                 ["doc_id", "start", "end", "copied", "source_id"])

    return found.mapInArrow(merge, "doc_id long, start long, end long, copied boolean, source_id long")


def cut_repeats(docs: DataFrame, passage: int = 50) -> DataFrame:
    """``docs`` with every copied passage cut out of ``text``; first occurrences stay.

    All rows and columns are kept. What is left of a text is unchanged, and texts without a
    copied passage, null ones included, are not touched.
    """
    spans = (repeated_spans(docs, passage).filter("copied").groupBy(F.col("doc_id").alias("of_doc"))
             .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                if spans:
                    words, kept, done = Words(text), [], 0
                    for span in spans:
                        kept.append(text[done : words.start[span["start"]]])
                        done = words.start[span["end"]] if span["end"] < len(words) else words.end[-1]
                    text = b"".join([*kept, text[done:]])
                texts.append(text)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.binary())], ["row", "text"])

    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("of_doc"), F.col("text").cast("binary"))
    rows = rows.withColumn("row", F.col("row").dropFields("text")) if len(docs.columns) > 1 else rows
    rows = rows.join(spans, "of_doc", "left").select("row", "text", "spans")
    kept = rows.mapInArrow(cut, f"row {rows.schema['row'].dataType.simpleString()}, text binary")
    return kept.select(*(F.col("text").cast("string").alias("text") if c == "text" else F.col("row")[c].alias(c)
                         for c in docs.columns))


ship(__name__)
