"""Best-fit packing of documents into training sequences, with conflicts.

A sequence never holds two documents of one source or of one cluster of copies. Within each
block of documents the longest are placed first. Open sequences are ordered by the room left in
them, and carry a bitmap of their sources and clusters; the search starts at the first with
enough room and goes on until it meets one without a conflict, which is the tightest fit.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.session import materialize
from gleaner.workers import ship

#: Documents that are packed together in one task. Blocks are dealt by hash, so each has the table's mix.
BLOCK = 4096


def word_tokens(text: Column) -> Column:
    """Length of a text in tokens: its words and one end mark."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)) + 1


def best_fit(sizes: list[int], marks: list[int], capacity: int) -> list[tuple[int, int]]:
    """The bin and the offset there of each piece; pieces whose marks share a bit never share a bin."""
    room: list[tuple[int, int]] = []  # (room left, bin), ascending
    held: list[int] = []
    placed = [(0, 0)] * len(sizes)
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        at = bisect_left(room, (sizes[k], -1))
        while at < len(room) and held[room[at][1]] & marks[k]:
            at += 1
        if at < len(room):
            left, one = room.pop(at)
        else:
            left, one = capacity, len(held)
            held.append(0)
        held[one] |= marks[k]
        placed[k] = one, capacity - left
        if left > sizes[k]:
            insort(room, (left - sizes[k], one))
    return placed


def _pack_block(capacity: int):
    def pack(docs: pa.Table) -> pa.Table:
        docs = docs.sort_by([("doc_id", "ascending"), ("cluster", "ascending")])
        block, ids, sources, clusters, sizes = (docs.column(c).to_pylist() for c in ("block", "doc_id", "source", "cluster", "n_tokens"))
        bits: dict[tuple[str, object], int] = {}
        pieces, marks = [], []
        for k, size in enumerate(sizes):
            mark = (1 << bits.setdefault(("source", sources[k]), len(bits))) | (1 << bits.setdefault(("copy", clusters[k]), len(bits)))
            for start in range(0, size, capacity):
                pieces.append((k, start, min(capacity, size - start)))
                marks.append(mark)
        placed = best_fit([p[2] for p in pieces], marks, capacity)
        return pa.table({
            "block": pa.array([block[0]] * len(pieces), pa.int32()), "bin": pa.array([b for b, _ in placed], pa.int32()),
            "offset": pa.array([o for _, o in placed], pa.int32()), "doc_id": pa.array([ids[k] for k, _, _ in pieces], pa.int64()),
            "start": pa.array([s for _, s, _ in pieces], pa.int64()), "n_tokens": pa.array([n for _, _, n in pieces], pa.int32())})

    return pack


def pack(docs: DataFrame, capacity: int = 2048, tokens: Column | None = None, cluster: Column | None = None) -> DataFrame:
    """Where each document of ``docs`` (doc_id, text, source) goes: (block, bin, offset, doc_id, start, n_tokens).

    (block, bin) names a sequence of ``capacity`` tokens; ``n_tokens`` tokens of the document from
    token ``start`` on stand there at ``offset``. Longer documents are split: full sequences, then
    a rest that is packed like a short document. ``tokens`` is a document's length (default: words
    and an end mark) and ``cluster`` its cluster of copies (default: equal texts). Null and empty
    texts are an end mark only. Null sources count as one source, and so do null texts as copies.
    Repeated rows are packed each. An empty table gives no rows.
    """
    rows = docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), (F.xxhash64("text") if cluster is None else cluster).alias("cluster"),
        (word_tokens(F.col("text")) if tokens is None else tokens).cast("long").alias("n_tokens"))
    rows = materialize(rows, "lengths")
    blocks = -(-rows.count() // BLOCK) or 1
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "cluster"), F.lit(blocks)).cast("int"))
    return rows.groupBy("block").applyInArrow(
        _pack_block(capacity), "block int, bin int, offset int, doc_id long, start long, n_tokens int")


ship(__name__)
