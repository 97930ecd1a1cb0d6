"""Tokenisers, stop-word removal and word classes as native array expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of non-whitespace, with Python's whitespace set: Unicode White_Space
# (no-break spaces included) plus the separators U+001C to U+001F.
WHITESPACE_TOKEN = r"(?U)[^\s\x{1c}-\x{1f}]+"
# A word character (letter, number or underscore) followed by word characters
# or apostrophes.
CLOUD_TOKEN = r"[\p{L}\p{N}_][\p{L}\p{N}_']*"
# The characters the word counter treats as spaces.
COUNT_PUNCTUATION = ".,!?"

# Part-of-speech tags counted for each word class.  Plain adjectives (JJ) and
# plural proper nouns (NNPS) are not counted.
WORD_CLASS_TAGS = {
    "noun": ["NN", "NNP", "NNS"],
    "verb": ["VB", "VBD", "VBG", "VBN", "VBP", "VBZ"],
    "adjective": ["JJR", "JJS"],
}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def whitespace_tokens(text: Column | str) -> Column:
    """Split on runs of Unicode whitespace; no empty tokens."""
    return F.regexp_extract_all(_c(text), F.lit(WHITESPACE_TOKEN), 0)


def word_tokens(text: Column | str) -> Column:
    """Word-count tokens: '.', ',', '!', '?' become spaces, then whitespace split.

    Case and all other punctuation are kept ('Fees;' stays one token).
    """
    spaced = F.translate(_c(text), COUNT_PUNCTUATION, " " * len(COUNT_PUNCTUATION))
    return whitespace_tokens(spaced)


def remove_stopwords(text: Column | str, stop_words: Iterable[str]) -> Column:
    """Whitespace-split ``text``, drop tokens exactly equal to a stop word, rejoin with one space."""
    stops = sorted(set(stop_words))
    kept = F.filter(whitespace_tokens(text), lambda t: ~t.isin(stops)) if stops else whitespace_tokens(text)
    return F.array_join(kept, " ")


def cloud_tokens(text: Column | str) -> Column:
    """Word-cloud tokens: a final "'s" removed and all-digit tokens dropped."""
    raw = F.regexp_extract_all(_c(text), F.lit(CLOUD_TOKEN), 0)
    stripped = F.transform(raw, lambda t: F.when(t.endswith("'s") | t.endswith("'S"),
                                                 t.substr(F.lit(1), F.length(t) - 2)).otherwise(t))
    return F.filter(stripped, lambda t: ~t.rlike(r"^\p{Nd}+$"))


def word_class(tag: Column | str, tag_map: dict[str, list[str]] | None = None) -> Column:
    """'noun', 'verb' or 'adjective' for the counted tags, else NULL."""
    tag = _c(tag)
    tag_map = tag_map or WORD_CLASS_TAGS
    expr = None
    for cls, tags in tag_map.items():
        expr = F.when(tag.isin(tags), F.lit(cls)) if expr is None else expr.when(tag.isin(tags), F.lit(cls))
    return expr
