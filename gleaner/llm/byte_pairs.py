"""Byte-pair encoding of texts into token ids, and decoding of ids back into token strings.

Texts are normalised and split into words; each distinct word of a batch is encoded once. The
symbols of all these words stand in one flat array. Every round looks up all neighbouring pairs
at once, by binary search over the sorted keys of the merge table, and merges each word's
lowest-ranked pair; words without a pair left drop out. A round costs a few array operations,
however many words there are.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from gleaner.workers import ship

#: Distinct words a task remembers between batches.
REMEMBERED = 100_000
_NONE = np.iinfo(np.int64).max


def _byte_letters() -> list[str]:
    """The character that stands for each byte in token strings.

    Printable bytes stand for themselves, the others for the characters from 256 on, in order.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class _Codes(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = code = len(self)
        return code


class BytePairs:
    """The vocabulary and merge table of a tokenizer file (JSON, byte-level BPE with word ends).

    The file's special tokens are recognised inside texts, as they stand.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, added = spec["model"], spec["added_tokens"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        letters = _byte_letters()
        self.inner = np.array([vocab[c] for c in letters], dtype=np.int64)
        self.final = np.array([vocab[c + end] for c in letters], dtype=np.int64)
        left, right = (np.array([vocab[m[k]] for m in model["merges"]], dtype=np.int64) for k in (0, 1))
        keys = left << 32 | right
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        self.merged = np.array([vocab[a + b] for a, b in model["merges"]], dtype=np.int64)[self.ranks]
        self.special = {t["content"]: t["id"] for t in added}
        self.strings = np.full(1 + max([*vocab.values(), *self.special.values()]), "", dtype=object)
        for token, number in {**vocab, **self.special}.items():
            self.strings[number] = token
        self.words = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all ``words`` (none empty), one after the other, and how many each word has."""
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        raw, last = np.frombuffer(b"".join(words), dtype=np.uint8), np.cumsum(sizes) - 1
        symbols = self.inner[raw]
        symbols[last] = self.final[raw[last]]
        of = np.repeat(np.arange(len(words)), sizes)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            keys = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            rank = np.full(len(symbols), _NONE)
            rank[:-1] = np.where((self.keys[at] == keys) & (of[1:] == of[:-1]), self.ranks[at], _NONE)
            new = np.concatenate([[True], of[1:] != of[:-1]])
            least = np.minimum.reduceat(rank, np.flatnonzero(new))[np.cumsum(new) - 1]
            ended = least == _NONE
            done.append((of[ended], symbols[ended]))
            hits = np.flatnonzero((rank == least) & ~ended)
            # In a row of equal symbols pairs overlap; every second one is merged.
            first = np.concatenate([[True], np.diff(hits) != 1]) if len(hits) else np.zeros(0, dtype=bool)
            row = np.arange(len(hits))
            hits = hits[(row - np.maximum.accumulate(np.where(first, row, 0))) % 2 == 0]
            symbols[hits] = self.merged[at[hits]]
            keep = ~ended
            keep[hits + 1] = False
            symbols, of = symbols[keep], of[keep]
        if not done:
            return np.zeros(0, dtype=np.uint32), sizes
        of = np.concatenate([x for x, _ in done])
        ids = np.concatenate([x for _, x in done])[np.argsort(of, kind="stable")]
        return ids.astype(np.uint32), np.bincount(of, minlength=len(words))


class _Encoder:
    """Encodes texts, remembering the words it has met."""

    def __init__(self, pairs: BytePairs) -> None:
        self.pairs = pairs
        self.find = regex.compile(pairs.words).findall
        special = "|".join(map(re.escape, sorted(pairs.special, key=len, reverse=True))) or "(?!)"
        self.cut = re.compile(f"({special})").split
        self.forget()

    def forget(self) -> None:
        self.codes, self.ids = _Codes(), np.zeros(0, dtype=np.uint32)
        self.counts = self.starts = np.zeros(0, dtype=np.int64)

    def split(self, text: str) -> list[str]:
        """Words of a text without special tokens: composed characters in lower case, without white space."""
        # A final sigma is written like any other: each character is lower-cased alone.
        return self.find(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.codes) > REMEMBERED:
            self.forget()
        known, special, number = len(self.codes), self.pairs.special, self.codes.__getitem__
        every = []
        for text in texts:
            if text and "<" in text and len(parts := self.cut(text)) > 1:
                # Special tokens are numbered below zero.
                codes = [c for k, part in enumerate(parts) for c in ([~special[part]] if k % 2 else map(number, self.split(part)))]
            else:
                codes = list(map(number, self.split(text))) if text else []
            every.append(np.array(codes, dtype=np.int64))
        if len(self.codes) > known:
            ids, counts = self.pairs.merge([w.encode() for w in list(self.codes)[known:]])
            self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])
            self.starts = np.cumsum(self.counts) - self.counts
        return [self._ids(codes).astype("<u4").tobytes() for codes in every]

    def _ids(self, codes: np.ndarray) -> np.ndarray:
        special = codes < 0
        if special.any():
            at = np.flatnonzero(special)
            return np.concatenate([x for k, part in enumerate(np.split(codes, at)) for x in (
                [~part[:1], self._ids(part[1:])] if k else [self._ids(part)])])
        counts = self.counts[codes]
        ends = np.cumsum(counts)
        return self.ids[np.repeat(self.starts[codes] - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]


def _in_parts(values: pa.Array, build: Callable[[list], pa.Array], kind: pa.DataType, rows: int = 200) -> pa.Array:
    """``build`` applied to a few values at a time, which bounds what Python holds of them."""
    return pa.chunked_array([build(values.slice(k, rows).to_pylist()) for k in range(0, len(values), rows)], kind).combine_chunks()


def encode(text: Column, pairs: BytePairs) -> Column:
    """Token ids of whole texts, as little-endian unsigned 32-bit integers in one binary value.

    A null or empty text has no tokens, and neither has white space.
    """
    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(pairs)
        for texts in batches:
            yield _in_parts(texts, lambda some: pa.array(encoder.encode(some), pa.binary()), pa.binary())

    return ids(text)


def decode(ids: Column, pairs: BytePairs) -> Column:
    """The token strings of ``encode``'s ids with a space between them; no ids or null give an empty text."""
    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        strings = lambda some: [" ".join(pairs.strings[np.frombuffer(x or b"", dtype="<u4")].tolist()) for x in some]
        for rows in batches:
            yield _in_parts(rows, lambda some: pa.array(strings(some), pa.string()), pa.string())

    return text(ids)


ship(__name__)
