"""Ranked lexical search over an inverted index, for many queries at once.

The index has one row for each block of documents: the postings of all its terms, by document.
A query first adds up its short posting lists into accumulators, one per document that they
name (term at a time). These then act as one more posting list, bounded by the greatest sum, in
a search that goes through documents in order (document at a time): lists whose bounds together
can't lift a document into the results are only looked up for documents that the other lists
name, and the others are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleaner.llm.tokens import Words, pieces
from gleaner.session import materialize
from gleaner.workers import ship

#: Documents and bytes of text in a block of the index.
BLOCK_DOCS, BLOCK_BYTES = 5000, 8 << 20
#: A list is short if it names at most one in so many of a block's documents.
SHORT = 50
#: Documents that are looked at before the least score of the results is raised.
STRIDE = 512
#: Queries that are sent to all tasks at once; more are taken in several passes.
PASS_QUERIES = 20_000

_LETTER = np.zeros(256, dtype=np.int8)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_PART = 1 << 18


def terms(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of each term of ``texts``: runs of ASCII letters and digits and of all other characters, A-Z lower-cased."""
    rows, hashes, some, size = [], [], [], 0
    for k, text in enumerate(texts):
        some.append(text or b"")
        size += len(some[-1]) + 1
        if size > _PART or k == len(texts) - 1:
            words = Words(b"\n".join(some), letters=_LETTER)
            ends = np.cumsum([len(x) + 1 for x in some])
            rows.append(np.searchsorted(ends, words.start, side="right") + k + 1 - len(some))
            hashes.append(words.hash)
            some, size = [], 0
    return (np.concatenate(rows), np.concatenate(hashes)) if rows else (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64))


def build_index(docs: DataFrame) -> DataFrame:
    """The index of ``docs`` (doc_id, text), one row for each block of documents.

    ``terms`` are the sorted hashes of the block's terms and ``sizes`` how many documents hold
    each; ``rows`` and ``counts`` are all their lists in a row: a document's place in ``docs``
    and how often it has the term. ``lengths`` are the documents' lengths in terms. Rows without
    a doc_id or a term are left out.
    """
    names = ["docs", "lengths", "terms", "sizes", "rows", "counts"]

    def block(ids: list[int], texts: list[bytes | None]) -> pa.RecordBatch:
        row, key = terms(texts)
        lengths = np.bincount(row, minlength=len(ids))
        full = np.flatnonzero(lengths)
        row = (np.cumsum(lengths > 0) - 1)[row]
        order = np.argsort(key, kind="stable")  # documents stay in order
        row, key = row[order], key[order]
        new = np.flatnonzero((np.diff(key, prepend=~key[:1]) != 0) | (np.diff(row, prepend=-1) != 0))
        own = key[new]
        start = np.flatnonzero(np.concatenate([own[:1] == own[:1], own[1:] != own[:-1]]))
        arrays = [np.array(ids, dtype=np.int64)[full], lengths[full].astype(np.int32), own[start],
                  np.diff(start, append=len(new)).astype(np.int32), row[new].astype(np.int16), np.diff(new, append=len(key)).astype(np.int32)]
        return pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in arrays], names)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in pieces(batches, 100):
            ids += batch.column("doc_id").to_pylist()
            texts += batch.column("text").to_pylist()
            size += batch.column("text").nbytes
            if size > BLOCK_BYTES or len(ids) >= BLOCK_DOCS:
                yield block(ids, texts)
                ids, texts, size = [], [], 0
        if ids:
            yield block(ids, texts)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).filter("doc_id is not null and text is not null")
    return rows.mapInArrow(build, ", ".join(f"{c} binary" for c in names))


class _Block:
    """One row of the index, with what a document's length does to its scores."""

    def __init__(self, row: dict[str, bytes], n_docs: int, n_terms: int) -> None:
        read = lambda name, kind: np.frombuffer(row[name], dtype=kind)
        self.docs, self.terms = read("docs", np.int64), read("terms", np.uint64)
        ends = np.cumsum(read("sizes", np.int32), dtype=np.int64)
        self.bounds = np.concatenate([[0], ends])
        self.rows, self.counts = read("rows", np.int16), read("counts", np.int32)
        self.slow = 8 * (10 + 90 * read("lengths", np.int32).astype(np.int64) * n_docs // max(n_terms, 1))

    def postings(self, key: int, weight: int) -> tuple[np.ndarray, np.ndarray] | None:
        """The documents that hold a term, in order, and what it adds to their scores."""
        at = int(np.searchsorted(self.terms, np.uint64(key)))
        if at == len(self.terms) or self.terms[at] != key:
            return None
        own = slice(self.bounds[at], self.bounds[at + 1])
        rows, counts = self.rows[own], self.counts[own].astype(np.int64)
        return rows, weight * (1_000_000_000 * counts // (1000 * counts + self.slow[rows]))


class _Best:
    """The best documents of a query so far: highest score first, then least doc_id."""

    def __init__(self, size: int) -> None:
        self.size, self.least = size, 1
        self.docs, self.scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        docs, scores = np.concatenate([self.docs, docs]), np.concatenate([self.scores, scores])
        order = np.lexsort((docs, -scores))[: self.size]
        self.docs, self.scores = docs[order], scores[order]
        if len(order) == self.size:
            self.least = max(self.least, int(self.scores[-1]))


def _look_up(lists: list[tuple[np.ndarray, np.ndarray]], k: int, rows: np.ndarray) -> np.ndarray:
    """What list ``k`` adds to the scores of ``rows``."""
    own, adds = lists[k]
    at = np.minimum(np.searchsorted(own, rows), len(own) - 1)
    return np.where(own[at] == rows, adds[at], 0)


def search_block(block: _Block, query: list[tuple[int, int]], best: _Best) -> None:
    """Put the documents of ``block`` into ``best`` that score high enough for ``query`` (term, weight)."""
    found = [x for x in (block.postings(*t) for t in query) if x is not None]
    short = [x for x in found if SHORT * len(x[0]) <= len(block.docs)]
    lists = [x for x in found if SHORT * len(x[0]) > len(block.docs)]
    if short:
        rows, of = np.unique(np.concatenate([r for r, _ in short]), return_inverse=True)
        sums = np.zeros(len(rows), dtype=np.int64)
        np.add.at(sums, of, np.concatenate([a for _, a in short]))
        lists.append((rows, sums))
    if not lists:
        return
    # The lists with the lowest bounds come last; bounds[k] is the most that lists k and later add together.
    lists.sort(key=lambda x: -int(x[1].max()))
    bounds = np.append(np.cumsum([int(x[1].max()) for x in lists][::-1])[::-1], 0)
    at, place, needed, candidates = 0, -1, len(lists) + 1, np.zeros(0, dtype=np.int16)
    while True:
        # Only documents in a list before ``enough`` can reach the results.
        enough = int(np.searchsorted(-bounds, -best.least, side="right"))
        if enough < needed:
            needed = enough
            if not needed:
                return
            some = np.zeros(len(block.docs), dtype=bool)
            for rows, _ in lists[:needed]:
                some[rows] = True
            candidates = (np.flatnonzero(some[place + 1 :]) + place + 1).astype(np.int16)
            at = 0
        rows = candidates[at : at + STRIDE]
        if not len(rows):
            return
        at, place = at + STRIDE, int(rows[-1])
        scores = np.zeros(len(rows), dtype=np.int64)
        for k in range(len(lists)):
            keep = scores + bounds[k] >= best.least
            if not keep.all():
                rows, scores = rows[keep], scores[keep]
            if not len(rows):
                break
            scores = scores + _look_up(lists, k, rows)
        good = scores >= best.least
        if good.any():
            best.add(block.docs[rows[good]], scores[good])


def _weights(index: DataFrame, keys: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents, their terms, and how many documents hold each of the sorted ``keys``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_docs, n_terms = np.zeros(len(keys), dtype=np.int64), 0, 0
        for batch in pieces(batches, 1):
            lengths, own, sizes = (np.frombuffer(batch.column(c)[0].as_py(), dtype=kind) for c, kind in (
                ("lengths", np.int32), ("terms", np.uint64), ("sizes", np.int32)))
            n_docs, n_terms = n_docs + len(lengths), n_terms + int(lengths.sum(dtype=np.int64))
            if len(own):
                at = np.minimum(np.searchsorted(own, keys), len(own) - 1)
                held += np.where(own[at] == keys, sizes[at], 0)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([[-2, -1], some])), pa.array(np.concatenate([[n_docs, n_terms], held[some]]))],
                                         ["at", "n"])

    rows = index.select("lengths", "terms", "sizes").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    sums = dict(zip(rows.column("at").to_pylist(), rows.column("n").to_pylist(), strict=True))
    return sums.get(-2, 0), sums.get(-1, 0), np.array([sums.get(k, 0) for k in range(len(keys))], dtype=np.int64)


def search(index: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents of ``index`` for each row of ``queries`` (item_id, text): (item_id, rank, doc_id, score).

    A term held by df of N documents weighs floor(1000 * ln((2N + 2) / (2df + 1))). A document
    that has it tf times scores weight * (10^9 tf div (1000 tf + 8m)), with m = 10 + 90 times the
    document's length over the mean length, rounded down, summed over the query's distinct terms.
    Only scores above 0 count; equal scores are ranked by doc_id. Queries without a term give no
    rows, and neither does an empty index. Queries with the same item_id are taken as one text.
    """
    queries = queries.groupBy(F.col("item_id").cast("long")).agg(
        F.concat_ws("\n", F.sort_array(F.collect_set("text"))).cast("binary").alias("text"))
    passes = -(-queries.count() // PASS_QUERIES) or 1
    found = None
    for part in range(passes):
        rows = queries.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == part).toArrow()
        one = _search(index, rows.column("item_id").to_pylist(), rows.column("text").to_pylist(), top)
        found = one if found is None else found.union(one)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def _search(index: DataFrame, ids: list[int | None], texts: list[bytes], top: int) -> DataFrame:
    """The best documents of each task for each query."""
    of, key = terms(texts)
    keys = np.unique(key)
    n_docs, n_terms, held = _weights(index, keys)
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()]
    each = [np.unique(np.searchsorted(keys, key[of == k])) for k in range(len(ids))]
    queries = [[(int(keys[t]), weights[t]) for t in own if held[t]] for own in each]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(top) for _ in queries]
        for batch in pieces(batches, 1):
            block = _Block(batch.to_pylist()[0], n_docs, n_terms)
            for query, own in zip(queries, best, strict=True):
                search_block(block, query, own)
        sizes = [len(b.docs) for b in best]
        if sum(sizes):
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()).take(pa.array(np.repeat(np.arange(len(ids)), sizes))), pa.array(np.concatenate([b.docs for b in best])),
                 pa.array(np.concatenate([b.scores for b in best]))], ["item_id", "doc_id", "score"])

    return index.mapInArrow(find, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """``search`` in ``docs`` (doc_id, text), with an index that is stored for this call."""
    return search(materialize(build_index(docs), "index"), queries, top)


ship(__name__)
