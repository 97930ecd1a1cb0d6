"""Words and word shingles of whole texts, as 64-bit hashes.

A word is a run of characters other than space and the control characters tab to carriage
return; A-Z may be lower-cased, every other character is left alone. Texts are handled as UTF-8
bytes, so a text is hashed with a few array operations and no loop over its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from gleaner.workers import ship

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_SAME = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER = _SAME.copy()
_LOWER[65:91] += np.uint64(32)
_WORD = np.ones(256, dtype=np.int8)
_WORD[[9, 10, 11, 12, 13, 32]] = 0
_TABLES: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly over all bits (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """Powers 0 to n - 1 of ``base``, modulo 2**64."""
    table = _TABLES.get(base)
    if table is None or len(table) < n:
        table = np.full(max(2 * n, 1 << 14), base, dtype=np.uint64)
        table[0] = 1
        _TABLES[base] = table = np.multiply.accumulate(table)
    return table[:n]


class Words:
    """Hashes and byte positions of the words of one text.

    ``letters`` says for each byte whether words may hold it.
    """

    def __init__(self, text: bytes | None, lower: bool = True, letters: np.ndarray = _WORD) -> None:
        raw = np.frombuffer(text or b"", dtype=np.uint8)
        inside = np.zeros(len(raw) + 2, dtype=np.int8)
        inside[1:-1] = letters[raw]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.start, self.end = edges[::2], edges[1::2]
        sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum((_LOWER if lower else _SAME)[raw] * _powers(_BASE, len(raw)), out=sums[1:])
        # Times a power of the inverse, a word's hash no longer depends on where it stands.
        self.hash = mix((sums[self.end] - sums[self.start]) * _powers(_INVERSE, len(raw) + 1)[self.start])

    def __len__(self) -> int:
        return len(self.start)


def words_of(texts: list[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of some of the texts in a row, and where each text's words end among them.

    Texts are hashed together as long as their arrays stay in the processor's cache.
    """
    some, size = [], 0
    for k, text in enumerate(texts):
        some.append(text or b"")
        size += len(some[-1]) + 1
        if size > 1 << 18 or k == len(texts) - 1:
            words = Words(b"\n".join(some))
            yield words.hash, np.searchsorted(words.start, np.cumsum([len(x) + 1 for x in some]))
            some, size = [], 0


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each window of ``size`` words, in text order; one for all words if fewer."""
    if not len(words):
        return np.zeros(0, dtype=np.uint64)
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + words[k : len(words) - size + 1 + k]
    return mix(out + np.uint64(size))


def pieces(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of a few rows, which bounds what a task holds besides its batch."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The sorted distinct hashes."""
    hashes = np.sort(hashes)
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])] if len(hashes) else hashes


ship(__name__)
