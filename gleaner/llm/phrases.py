"""Frequent phrases of each language, found by their hashes first and then counted exactly.

Most phrases of a corpus are rare, so they never travel as text. Blocks of documents send the
hashes of their distinct phrases, packed, to groups that add up the counts and return a bitmap of
the frequent ones. A second pass sends and counts only phrases that the bitmap holds. Phrases that
share a bit with a frequent one are counted needlessly, and none is missed, so the counts are exact.

Phrases that are frequent in a sample of the documents are so in all of them. They go into the
bitmap at once, and no block sends their hashes. What the sample misses is found all the same.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleaner.llm.katz import pack, unpack
from gleaner.llm.tokens import Words, mix, pieces
from gleaner.session import materialize
from gleaner.workers import ship

#: One document in so many is in the sample.
SAMPLE = 8
#: The bitmap of frequent phrases has 2 ** BITS bits; a phrase's bit is given by the first bits of its key.
BITS = 26
#: So many first bits of a key tell phrases apart in the groups.
KEY = 40
#: Keys that a block sends together, and bytes of text whose phrases are counted in one group.
BLOCK, GROUP = 1_000_000, 16 << 20
#: Bytes of text whose hashes are collected at once, and whose frequent phrases are counted at once.
HASHED, CHUNK = 1 << 20, 4 << 20
_PART = 1 << 18

_BREAK = np.zeros(256, dtype=bool)
_BREAK[[ord(c) for c in ".,;:!?\n\x0b\x0c\r"]] = True
_LETTER = (~_BREAK).astype(np.int8)
_LETTER[[32, 9]] = 0


class _Tokens:
    """The words of some texts in a row: hashes, the piece each stands in, and their bytes."""

    def __init__(self, texts: list[bytes], langs: list[str]) -> None:
        names, of = np.unique(np.array(langs, dtype=object), return_inverse=True)
        seeds = np.array([Words(b"=" + x.encode(), lower=False, letters=np.ones(256, dtype=np.int8)).hash[0] for x in names], dtype=np.uint64)
        ends = np.cumsum([len(t) + 1 for t in texts])
        parts, done, pieces_done = [], 0, 0
        while done < len(texts):  # arrays of a few hundred thousand bytes stay in the processor's cache
            upto = max(done + 1, int(np.searchsorted(ends, (ends[done - 1] if done else 0) + _PART)))
            text = b"\n".join([*texts[done:upto], b""]).lower()
            words, raw = Words(text, lower=False, letters=_LETTER), np.frombuffer(text, dtype=np.uint8)
            breaks = np.flatnonzero(_BREAK[raw])
            piece = np.searchsorted(breaks, words.start) + pieces_done
            row = np.searchsorted(ends[done:upto] - (ends[done - 1] if done else 0), words.start, side="right") + done
            # The words alone, with one space after each.
            letters = _LETTER[raw] == 1
            kept = letters.copy()
            kept[words.end] = True
            parts.append((mix(words.hash ^ seeds[of[row]]), piece, of[row], words.end - words.start, np.where(letters, raw, np.uint8(32))[kept]))
            done, pieces_done = upto, pieces_done + len(breaks)
        self.langs = names
        self.hash, self.piece, self.lang, self.size, self.bytes = (np.concatenate(x) for x in zip(*parts, strict=True))
        self.start = np.cumsum(self.size + 1) - self.size - 1

    def phrases(self, at: np.ndarray, length: int) -> pa.Array:
        """The phrases of ``length`` words from the words ``at`` on."""
        start, last = self.start[at], at + length - 1
        sizes = self.start[last] + self.size[last] - start
        ends = np.cumsum(sizes)
        take = np.repeat((start - ends + sizes).astype(np.int32), sizes)
        take += np.arange(len(take), dtype=np.int32)
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(self.bytes[take]))


def _longer(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Keys of phrases with one more word: ``words`` follow the phrases that ``keys`` stand for."""
    return mix(keys * np.uint64(3) + words)


def _holds(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = (keys >> np.uint64(64 - BITS)).astype(np.int64)
    return (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def _chunks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[_Tokens]:
    """All texts of a task, about ``most`` bytes at a time."""
    texts, langs, size = [], [], 0
    for batch in pieces(batches, 200):
        texts += [x or b"" for x in batch.column("text").to_pylist()]
        langs += batch.column("lang").to_pylist()
        size += batch.column("text").nbytes
        if size > most:
            yield _Tokens(texts, langs)
            texts, langs, size = [], [], 0
    if texts:
        yield _Tokens(texts, langs)


def _keys(tokens: _Tokens, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, first word, key) of every phrase of 1 to ``longest`` words within a piece."""
    at, keys = np.arange(len(tokens.hash)), tokens.hash
    for length in range(1, longest + 1):
        if length > 1:
            more = at + length - 1 < len(tokens.hash)
            at, keys = at[more], keys[more]
            same = tokens.piece[at] == tokens.piece[at + length - 1]
            at, keys = at[same], _longer(keys[same], tokens.hash[at[same] + length - 1])
        yield length, at, keys


def _frequent(texts: DataFrame, longest: int, least: int, known: np.ndarray, parts: int) -> np.ndarray:
    """The bitmap ``known`` with all phrases that occur ``least`` times; 2 ** ``parts`` groups count them."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some, size = [], 0
        for tokens in itertools.chain(_chunks(batches, HASHED), [None]):
            if tokens is not None:
                some += [keys[~_holds(known, keys)] >> np.uint64(64 - KEY) for _, _, keys in _keys(tokens, longest)]
                size += sum(map(len, some[-longest:]))
            if size and (tokens is None or size > BLOCK):
                keys, some, size = np.concatenate(some), [], 0
                keys, n = np.unique(keys, return_counts=True)
                groups, starts = np.unique(keys >> np.uint64(KEY - parts), return_index=True)
                gaps = [pack(np.diff(x, prepend=np.uint64(0))) for x in np.split(keys, starts[1:])]
                counts = [pack(x) for x in np.split(n.astype(np.uint32), starts[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(groups.view(np.int64)), pa.array(gaps, pa.binary()), pa.array(counts, pa.binary())],
                                                 ["part", "gaps", "n"])

    def count(table: pa.Table) -> pa.Table:
        keys = np.concatenate([np.cumsum(unpack(x, np.uint64)) for x in table.column("gaps").to_pylist()])
        n = np.concatenate([unpack(x, np.uint32) for x in table.column("n").to_pylist()])
        keys, same = np.unique(keys, return_inverse=True)
        bits = np.zeros(1 << (BITS - parts), dtype=bool)
        bits[(keys[np.bincount(same, n) >= least] >> np.uint64(KEY - BITS)).astype(np.int64) & (len(bits) - 1)] = True
        return pa.table({"part": table.column("part")[:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    found = texts.mapInArrow(send, "part long, gaps binary, n binary").groupBy("part").applyInArrow(count, "part long, bits binary")
    out = known.copy().reshape(1 << parts, -1)
    for part, bits in found.collect():  # no more bytes than the bitmap has
        out[part] |= np.frombuffer(bits, dtype=np.uint8)
    return out.reshape(-1)


def _counted(texts: DataFrame, longest: int, frequent: np.ndarray) -> DataFrame:
    """(lang, phrase, n) of the phrases that the bitmap ``frequent`` holds with all their parts.

    A row with an empty phrase has the number of words of each language.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _chunks(batches, CHUNK):
            names = pa.array(tokens.langs, pa.string())
            n = np.bincount(tokens.lang, minlength=len(names))
            yield pa.RecordBatch.from_arrays([names, pa.array([""] * len(names)), pa.array(n)], ["lang", "phrase", "n"])
            held = np.ones(len(tokens.hash) + 1, dtype=bool)  # for each word: may the phrase that begins there be frequent?
            for length, at, keys in _keys(tokens, longest):
                wanted = held[at] & held[at + 1] & _holds(frequent, keys)
                held = np.zeros(len(tokens.hash) + 1, dtype=bool)
                held[at] = wanted
                found, first, n = np.unique(keys[wanted], return_index=True, return_counts=True)
                first = at[wanted][first]
                if len(found):
                    yield pa.RecordBatch.from_arrays(
                        [names.take(pa.array(tokens.lang[first])), tokens.phrases(first, length), pa.array(n)], ["lang", "phrase", "n"])

    rows = texts.mapInArrow(lambda batches: pieces(build(batches), 20_000), "lang string, phrase string, n long")
    return rows.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, least: int = 10, longest: int = 3) -> DataFrame:
    """(lang, phrase, n) of all phrases of 1 to ``longest`` words that occur ``least`` times in a language of ``docs`` (text, lang).

    Phrases are in lower case (A-Z), with one space between words, and don't cross ``.,;:!?`` or a
    line end. Overlapping occurrences count. Each language also has a row with an empty phrase and
    the number of all its words. A null language is ``und``; null and empty texts have no words.
    Repeated rows count again. An empty table gives no rows.
    """
    texts = docs.select(F.col("text").cast("binary").alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = min(BITS - 3, (size // GROUP).bit_length())
    sample = texts.filter(F.pmod(F.xxhash64("text"), F.lit(SAMPLE)) == 0)
    frequent = _frequent(sample, longest, least, np.zeros(1 << (BITS - 3), dtype=np.uint8), parts)
    frequent = _frequent(texts, longest, least, frequent, parts)
    return materialize(_counted(texts, longest, frequent).filter((F.col("n") >= least) | (F.col("phrase") == "")), "phrases")


def _joined(words: Column, start: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def collocations(docs: DataFrame, least: int = 10, longest: int = 3, share: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (text, lang) whose parts attract each other most.

    Gives (lang, rank, phrase, a, l, r, n, score). ``a`` counts the phrase; cut in two, its parts
    occur ``l`` and ``r`` times, and ``score`` is a * a / (l * r) in millionths, rounded down, for
    the cut with the lowest score (of equal ones the first); ``n`` counts the language's words. A
    phrase is left out if a longer one holds it in ``share`` percent of its occurrences. Equal
    scores are ranked by ``a``, then by phrase. Texts are read as in ``frequent_phrases``.
    """
    counts = frequent_phrases(docs, least, longest).withColumn("words", F.split("phrase", " "))
    counts = counts.withColumn("size", F.when(F.col("phrase") == "", 0).otherwise(F.size("words")))
    known = counts.filter("size > 0").select("lang", "phrase", F.col("n").alias("a"))
    phrases = counts.filter("size > 1").select("lang", "phrase", F.col("n").alias("a"), "words", "size")

    inner = (phrases.filter("size > 2").withColumn("part", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
             .select("lang", "a", "words", "part", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("part") + 1)).alias("from"))
             .groupBy("lang", _joined(F.col("words"), F.col("from"), F.col("part")).alias("phrase")).agg(F.max("a").alias("longer")))
    phrases = phrases.join(inner, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("a")))

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k", _joined(F.col("words"), 1, F.col("k")).alias("first"),
        _joined(F.col("words"), F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    part = lambda key, n: known.select("lang", F.col("phrase").alias(key), F.col("a").alias(n))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    cuts = cuts.withColumn("top", exact("a") * exact("a") * F.lit(1_000_000)).withColumn("below", exact("l") * exact("r"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("top div below").alias("score"), "k", "l", "r")).alias("cut"))

    order = [F.desc("score"), F.desc("a"), "phrase"]
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    # Parts of a language are ranked first, so that no task sorts all phrases of a large one.
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(some)).filter(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top)
    total = counts.filter("size = 0").select("lang", "n")
    return best.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


ship(__name__)
