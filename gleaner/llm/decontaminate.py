"""Training documents that contain test items, also edited or paraphrased ones.

Three-word seeds of the items are looked up in every text. Around each place with a seed, the
words and seeds that the passage shares with the item bound the score that it can reach. Every
passage that can reach the least score is aligned with the item word by word (Smith-Waterman),
however common its seeds are. Only copies that keep no three words in a row are missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.llm.tokens import Words, pieces, shingles
from gleaner.session import materialize
from gleaner.workers import ship

SEED = 3
#: Bytes of test items that are sent to all tasks at once; more are taken in several passes.
PASS_BYTES = 16 << 20


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment (match 1, mismatch and gap -1): score, last word in the item and in the passage."""
    steps = np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1, dtype=np.int64), (0, 0, 0)
    for i, word in enumerate(item):
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, 1, -1))
        row = np.maximum.accumulate(new + steps) - steps
        j = int(row.argmax())
        if row[j] > best[0]:
            best = int(row[j]), i, j - 1
    return best


def _seeds(every: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All items' seed hashes, sorted, each with its item and its place there."""
    hashes = np.concatenate([*every, np.zeros(0, dtype=np.uint64)])
    of = np.repeat(np.arange(len(every)), [len(x) for x in every])
    at = np.concatenate([*(np.arange(len(x)) for x in every), np.zeros(0, dtype=np.int64)])
    order = np.argsort(hashes, kind="stable")
    return hashes[order], of[order], at[order]


def most_points(item: np.ndarray, seeds: np.ndarray, passage: np.ndarray, grams: np.ndarray) -> float:
    """No alignment of ``item`` with ``passage`` scores more; ``seeds`` and ``grams`` are their three-word shingles.

    With m matches and e edits the matches form at most e + 1 runs, which hold m - 2 (e + 1) common
    seeds or more; so m - e is at most half of m and the common seeds together, plus one.
    """
    return (np.isin(item, passage).sum() + np.isin(seeds, grams).sum()) / 2 + 1


def contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """Where ``docs`` (doc_id, text) hold items of ``benchmark`` (item_id, text).

    Gives (doc_id, item_id, score, start, end), the best place for each pair: the words from
    ``start`` up to ``end`` align with the item with ``score``, the alignment's score over that of
    a perfect copy, of ``least`` or more. Null texts match nothing, and neither do items of fewer
    than three words. Items that occur twice under different ids each get a row; rows without a
    doc_id are left out. An empty table on either side gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).filter(
        "doc_id is not null and text is not null")
    tests = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("binary")).filter("text is not null").distinct()
    size = tests.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-size // PASS_BYTES) or 1
    found = None
    for part in range(passes):
        rows = tests.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).toArrow()
        one = _aligned(texts, rows.column("item_id").to_pylist(), rows.column("text").to_pylist(), least)
        found = one if found is None else found.union(one)
    best = F.max_by(F.struct("score", "start", "end"), F.struct("score", -F.col("start"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def keep_clean(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs``, with all columns, without the documents that hold an item of ``benchmark``."""
    found = materialize(contaminated(docs, benchmark, least).select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def _aligned(texts: DataFrame, ids: list[int | None], items_text: list[bytes], least: float) -> DataFrame:
    """A row for each place of a text that aligns with an item: (doc_id, item_id, score, start, end)."""
    items = [Words(x).hash for x in items_text]
    every = [shingles(x, SEED) if len(x) >= SEED else np.zeros(0, dtype=np.uint64) for x in items]
    seeds, of, at = _seeds(every)
    names = ["doc_id", "item_id", "score", "start", "end"]

    def places(grams: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(item, first word, end) of each passage around seeds of an item."""
        left = np.searchsorted(seeds, grams)
        here = np.flatnonzero(seeds[np.minimum(left, len(seeds) - 1)] == grams)
        if not len(here):
            return
        many = np.searchsorted(seeds, grams[here], side="right") - left[here]
        place = np.repeat(here, many)
        seed = np.repeat(left[here], many) + np.arange(len(place)) - np.repeat(np.cumsum(many) - many, many)
        begin = place - at[seed]  # where the item would begin
        order = np.lexsort((begin, of[seed]))
        item, begin = of[seed[order]], begin[order]
        sizes = np.array([len(items[k]) for k in item], dtype=np.int64)
        new = np.flatnonzero((np.diff(item, prepend=-1) != 0) | (np.diff(begin, prepend=-1) > sizes))
        last = np.append(new[1:], len(item)) - 1
        margin = ((1 - least) * sizes[new]).astype(np.int64) + 1  # an alignment has no more edits
        yield from zip(item[new].tolist(), np.maximum(begin[new] - margin, 0).tolist(), (begin[last] + sizes[new] + margin).tolist(),
                       strict=True)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                words = Words(text).hash
                if len(words) < SEED or not len(seeds):
                    continue
                grams = shingles(words, SEED)
                for k, low, high in places(grams):
                    item, passage = items[k], words[low:high]
                    if most_points(item, every[k], passage, grams[low : high - SEED + 1]) < least * len(item):
                        continue
                    points, i, j = align(item, passage)
                    if points >= least * len(item):
                        # The same alignment from its end backwards shows where it begins.
                        back = align(item[i::-1], passage[j::-1])[2]
                        rows.append((doc_id, ids[k], points / len(item), low + j - back, low + j + 1))
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return texts.mapInArrow(score, "doc_id long, item_id long, score double, start long, end long")


ship(__name__)
