"""Scores of whole texts under a Katz backoff model of word pairs, learned from a corpus.

A token's probability comes from the pair of it and the token before, if the training texts hold
that pair, else from the token alone times the backoff weight of the token before. Counts up to
five are discounted by Good-Turing; weights are computed from what is left, so that probabilities
sum to one after every token, over the vocabulary, the end of a text and one event for all
unknown words.

All words and all pairs count, whatever their number. Texts are handled in blocks. Each block sends
its distinct pairs, packed, to the groups that count them, and gets back only the counts, in the
order it sent them; the pairs themselves cross the network once. The most frequent words, ``SHARE``
at most, are also held in memory with their counts and backoff weights. There they are known by
their rank, which takes less room than a hash; all other words are counted in the groups too.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.llm.tokens import mix, pieces, words_of
from gleaner.session import intermediates, materialize
from gleaner.workers import ship

SHARE = 500_000
#: Largest count that Good-Turing discounts.
SMALL = 5
#: What larger counts of pairs lose, so that something is left for unseen pairs after every token.
CUT = 0.01
#: Bytes of text in a block, and tokens whose pairs are counted in one group.
BLOCK, GROUP = 8 << 20, 2_000_000
#: The end of a text, which also stands before its first word.
END = np.uint64(1)
#: Set in the codes of words that aren't held in memory; the others' codes are their ranks.
RARE = np.uint64(1 << 63)
#: How many pairs occur once, twice and so on, and how many more often.
TIMES = [*(f"n{r}" for r in range(1, SMALL + 2)), "more"]


def pack(values: np.ndarray) -> bytes:
    """Compressed bytes of an array of integers; the high bytes, mostly alike, stand side by side."""
    raw = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes() if len(values) else b""
    return len(values).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def unpack(raw: bytes, kind: type) -> np.ndarray:
    n, size = int.from_bytes(raw[:8], "little"), np.dtype(kind).itemsize
    flat = np.frombuffer(pa.decompress(raw[8:], decompressed_size=n * size, codec="zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(flat.reshape(size, n).T).view(kind).reshape(n)


def _unpack_all(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [unpack(x, kind) for x in column.to_pylist()]


def discounts(of_count: dict[int, int]) -> np.ndarray:
    """Good-Turing factors for counts 0 to SMALL + 1 from how many types have each count; 1 where the counts say nothing."""
    n = [of_count.get(r, 0) for r in range(SMALL + 2)]
    factors = np.ones(SMALL + 2)
    rest = (SMALL + 1) * n[SMALL + 1] / n[1] if n[1] else 1.0
    for r in range(1, SMALL + 1):
        if n[r] and rest < 1:
            factor = ((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest)
            factors[r] = factor if 0 < factor <= 1 else 1.0
    return factors


class Model:
    """Discounts, and the hashes, ranks, counts and backoff weights of the words that every task holds."""

    def __init__(self, tokens: int, types: int, all_tokens: int, of_count: dict[int, int]) -> None:
        self.tokens, self.types, self.groups = tokens, types, 1 + all_tokens // GROUP
        self.factors = discounts(of_count)
        seen = tokens - sum((1 - self.factors[r]) * r * of_count.get(r, 0) for r in range(1, SMALL + 1))
        self.unknown = max(1 - seen / tokens, 1 / (tokens + 1)) if tokens else 1.0
        self.scale = (1 - self.unknown) / seen if tokens else 0.0

    def hold(self, words: np.ndarray, counts: np.ndarray, totals: np.ndarray) -> None:
        """Keep these words, ranked by their occurrences in all texts; ``counts`` are those in training texts."""
        ranked = np.argsort(-totals, kind="stable")
        self.counts, self.totals = counts[ranked], totals[ranked]
        self.ranks = np.argsort(words[ranked])
        self.words = words[ranked][self.ranks]

    def codes(self, words: np.ndarray) -> np.ndarray:
        """Ranks of the words held in memory, marked hashes of the others."""
        if not len(self.words):
            return words | RARE
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.ranks[at].astype(np.uint64), words | RARE)

    def word(self, n: np.ndarray) -> np.ndarray:
        """Probabilities of words that occur ``n`` times; 0: of any unknown word."""
        return np.where(n > 0, n * self.factors[np.minimum(n, SMALL + 1)] * self.scale, self.unknown)

    def learn_pairs(self, of_count: dict[int, int]) -> None:
        counts = np.arange(SMALL + 2)
        self.kept = np.minimum(discounts(of_count) * counts, counts - CUT)

    def pair(self, n: np.ndarray) -> np.ndarray:
        """What is left of pairs' counts ``n`` after discounting."""
        return np.where(n > SMALL, n - CUT, self.kept[np.minimum(n, SMALL)])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Some rows at a time, the hashes of their tokens (each text's words, then END), and how many tokens each text has."""
    some, size = [], 0
    for piece in itertools.chain(pieces(batches), [None]):
        if piece is not None:
            some.append(piece)
            size += piece.column("text").nbytes
        if some and (piece is None or size > BLOCK):
            rows = pa.Table.from_batches(some)
            parts = [(np.insert(words, ends, END), np.diff(ends, prepend=0) + 1) for words, ends in words_of(rows.column("text").to_pylist())]
            yield rows, *(np.concatenate(x) for x in zip(*parts, strict=True))
            some, size = [], 0


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n, total): occurrences in the training texts and in all texts of a block."""
    for rows, tokens, lengths in _blocks(batches):
        word, at, total = np.unique(tokens, return_inverse=True, return_counts=True)
        n = np.bincount(at, np.repeat(~np.array(rows.column("held_out")), lengths))
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n.astype(np.int64)), pa.array(total)], ["word", "n", "total"])


def _encode(model: Model) -> Callable:
    """One row for each block: its texts' ids and lengths, its distinct words' codes, and which of them each token is."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tokens, lengths in _blocks(batches):
            words, at = np.unique(tokens, return_inverse=True)
            codes = model.codes(words)
            order = np.argsort(codes)
            place = np.empty(len(order), dtype=np.uint32)
            place[order] = np.arange(len(order))
            one = lambda x: pa.ListArray.from_arrays(pa.array([0, len(lengths)], pa.int32()), x)
            yield pa.RecordBatch.from_arrays(
                [*(one(rows.column(c).combine_chunks()) for c in ("doc_id", "held_out")), one(pa.array(lengths)),
                 pa.array([pack(codes[order])], pa.binary()), pa.array([pack(place[at])], pa.binary())],
                ["doc_id", "held_out", "n_tokens", "words", "tokens"])

    return encode


def _pairs(model: Model, words: bytes, tokens: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's distinct pairs by group (first and second word, group), and which of them each token ends.

    All pairs that end in a rare word meet in one group, where their counts add up to the word's.
    Other pairs go by their first word, and those of a very frequent one to several groups.
    """
    codes, at = unpack(words, np.uint64), unpack(tokens, np.uint32).astype(np.uint64)
    # Every text ends with END, so the token before a text's first word is END, too.
    keys, of_token = np.unique(np.roll(at, 1) << np.uint64(32) | at, return_inverse=True)
    first, second = codes[keys >> np.uint64(32)], codes[keys & np.uint64(0xFFFFFFFF)]
    several = np.ones(len(keys), dtype=np.uint64)
    held = first < RARE
    several[held] += (model.totals[first[held]] // GROUP).astype(np.uint64)
    by = np.where(second < RARE, mix(first) + second % several, second)
    group = (mix(by) % np.uint64(model.groups)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    return first[order], second[order], group[order], place[of_token]


def _send_pairs(model: Model) -> Callable:
    """For each block and group, the pairs to count and their occurrences in the block's training texts."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            first, second, group, of_token = _pairs(model, row["words"], row["tokens"])
            n = np.bincount(of_token, np.repeat(~np.array(row["held_out"]), row["n_tokens"])).astype(np.uint32)
            groups, starts = np.unique(group, return_index=True)
            parts = [[pack(x) for x in np.split(values, starts[1:])] for values in (first, second, n)]
            yield pa.RecordBatch.from_arrays([pa.array(groups), pa.array([row["block"]] * len(groups)), *(pa.array(x, pa.binary()) for x in parts)],
                                             ["group", "block", "first", "second", "n"])

    return send


def _count_pairs(model: Model) -> Callable:
    """Count the pairs of one group.

    Gives each block the counts of its pairs, in its order, and those of the rare words they end in
    (block, group, n, n_second); and for each first word how many of its pairs occur how often, and
    the sum of their second words' probabilities (first, n1 and so on, taken).
    """
    def count(table: pa.Table) -> pa.Table:
        sent = _unpack_all(table.column("first"), np.uint64)
        ends = np.cumsum([len(x) for x in sent])[:-1]
        first, second = np.concatenate(sent), np.concatenate(_unpack_all(table.column("second"), np.uint64))
        _, some, same = np.unique(mix(first) + mix(~second), return_index=True, return_inverse=True)
        n = np.bincount(same, np.concatenate(_unpack_all(table.column("n"), np.uint32))).astype(np.int64)
        every, first, second = second, first[some], second[some]
        rare = second >= RARE
        n_second = np.zeros(len(n), dtype=np.int64)
        n_second[~rare] = model.counts[second[~rare]]
        _, of_word = np.unique(second[rare], return_inverse=True)
        n_second[rare] = np.bincount(of_word, n[rare])[of_word]
        answers = pa.table({
            "block": table.column("block"), "group": table.column("group"),
            "n": pa.array([pack(x) for x in np.split(n[same], ends)], pa.binary()),
            "n_second": pa.array([pack(x[y >= RARE]) for x, y in zip(np.split(n_second[same], ends), np.split(every, ends), strict=True)], pa.binary())})
        seen = n > 0
        words, of_word = np.unique(first[seen], return_inverse=True)
        times = np.minimum(n[seen], len(TIMES))
        sums = {name: pa.array(np.bincount(of_word, times == r + 1, len(words)).astype(np.int64)) for r, name in enumerate(TIMES)}
        weights = pa.table({"first": pa.array(words.view(np.int64)), **sums, "taken": pa.array(np.bincount(of_word, model.word(n_second[seen]), len(words)))})
        return pa.concat_tables([answers, weights], promote_options="default")

    return count


def _score(model: Model) -> Callable:
    """Scores of a block's texts; ``rare`` are the rare words whose backoff weights are still to be added."""
    def score(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        row = blocks.select(["words", "tokens"]).to_pylist()[0]
        first, second, _, of_token = _pairs(model, row["words"], row["tokens"])
        answers = answers.sort_by("group")
        n = np.concatenate(_unpack_all(answers.column("n"), np.int64))
        n_second = np.zeros(len(n), dtype=np.int64)
        rare = second >= RARE
        n_second[~rare] = model.counts[second[~rare]]
        n_second[rare] = np.concatenate(_unpack_all(answers.column("n_second"), np.int64))
        known, new, held = n_second > 0, n == 0, first < RARE
        # Every token but the last stands before another one, and the end before the first: their counts divide once each.
        value = np.log10(np.where(new, model.word(n_second), model.pair(np.maximum(n, 1)))) - np.log10(np.maximum(n_second, 1))
        value[new & held] += model.backoffs[first[new & held]]
        doc_id, held_out, n_tokens = (blocks.column(c).combine_chunks().flatten() for c in ("doc_id", "held_out", "n_tokens"))
        starts = np.cumsum(np.array(n_tokens)) - np.array(n_tokens)
        of_text = lambda values: pa.array(np.add.reduceat(values[of_token], starts))
        ask = (new & ~held)[of_token]
        ends = np.cumsum(np.concatenate([[0], np.add.reduceat(ask.astype(np.int32), starts)])).astype(np.int32)
        return pa.table({"doc_id": doc_id, "held_out": held_out, "n_tokens": n_tokens, "n_known": of_text(known.astype(np.int64)),
                         "plain": of_text(np.log10(n_second + 1)), "score": of_text(value),
                         "rare": pa.ListArray.from_arrays(pa.array(ends), pa.array(first[of_token[ask]].view(np.int64)))})

    return score


def _most_frequent(words: DataFrame) -> DataFrame:
    """The words with the most occurrences in all texts, ``SHARE`` at most."""
    level = F.floor(8 * F.log2("total"))
    sizes = sorted(words.groupBy(level.alias("level")).count().collect(), reverse=True)
    held = [x["level"] for x, n in zip(sizes, itertools.accumulate(x["count"] for x in sizes), strict=True) if n <= SHARE]
    return words.filter(level >= held[-1]) if held else words.limit(0)


def learn_words(texts: DataFrame) -> Model:
    """The model of single words of ``texts`` (text, held_out)."""
    words = materialize(texts.select("text", "held_out").mapInArrow(_count_words, "word long, n long, total long")
                 .groupBy("word").agg(F.sum("n").alias("n"), F.sum("total").alias("total")), "words")
    tokens, types, total = words.agg(*(F.coalesce(x, F.lit(0)) for x in (F.sum("n"), F.count_if(F.col("n") > 0), F.sum("total")))).first()
    model = Model(tokens, types, total, dict(words.filter(F.col("n").between(1, SMALL + 1)).groupBy("n").count().collect()))
    held = _most_frequent(words).toArrow()
    model.hold(held.column("word").to_numpy().view(np.uint64), held.column("n").to_numpy(), held.column("total").to_numpy())
    return model


def learn_backoffs(model: Model, weights: DataFrame, keep: Callable) -> DataFrame:
    """(first, backoff): the log10 of every word's backoff weight times its count, from its groups' sums."""
    of_count = weights.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in TIMES)).first()
    model.learn_pairs(dict(enumerate(of_count[:-1], 1)))
    lost = sum(F.col(c) * float(r - model.pair(np.array(r))) for r, c in enumerate(TIMES, 1))
    backoffs = keep(weights.select("first", lost.alias("lost"), "taken").groupBy("first").agg(
        F.log10(F.sum("lost") / F.greatest(1 - F.sum("taken"), F.lit(model.unknown))).alias("backoff")), "backoffs")
    held = backoffs.filter("first >= 0").toArrow()
    model.backoffs = np.zeros(len(model.words))
    model.backoffs[held.column("first").to_numpy()] = held.column("backoff").to_numpy()
    return backoffs.filter("first < 0")


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score each row of ``docs`` (doc_id, text) with a model of the rows that aren't ``held_out``.

    Gives (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score). ``score`` is the
    log10 probability of the text, ``base_score`` that under single words with one added to each
    count; ``n_known`` tokens occur in the training texts. Null and empty texts are their end
    alone. Repeated rows count and come back each. Without training texts every token is unknown.
    """
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    with intermediates(docs.sparkSession) as keep:
        with intermediates(docs.sparkSession):
            model = learn_words(rows)
        blocks = materialize(rows.mapInArrow(
            _encode(model), f"doc_id array<{kind}>, held_out array<boolean>, n_tokens array<long>, words binary, tokens binary")
            .withColumn("block", F.monotonically_increasing_id()), "blocks")
        counted = materialize(
            blocks.select("block", "held_out", "n_tokens", "words", "tokens")
            .mapInArrow(_send_pairs(model), "group long, block long, first binary, second binary, n binary")
            .groupBy("group").applyInArrow(_count_pairs(model), "block long, group long, n binary, n_second binary, first long, "
                                           + ", ".join(f"{c} long" for c in TIMES) + ", taken double"), "pairs")
        backoffs = learn_backoffs(model, counted.filter("first is not null").select("first", *TIMES, "taken"), keep)
        answers = counted.filter("block is not null").select("block", "group", "n", "n_second")
        scores = keep(blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
            _score(model), f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, plain double, score double, rare array<long>")
            .withColumn("id", F.monotonically_increasing_id()), "scores")
    base = float(np.log10(model.tokens + model.types + 1))
    rest = scores.select("id", F.explode("rare").alias("first")).join(backoffs, "first").groupBy("id").agg(F.sum("backoff").alias("more"))
    return scores.join(rest, "id", "left").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(int(model.tokens)).cast("long").alias("train_tokens"),
        (F.col("plain") - F.col("n_tokens") * base).alias("base_score"), (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"))


ship(__name__)
