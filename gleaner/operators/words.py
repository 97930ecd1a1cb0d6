"""Part-of-speech tagging with a lexicon, word counts and ranks.

Tagging is context-free, so tokens are counted first and only the distinct
vocabulary is tagged: the lexicon join touches one row per distinct word,
not one per token.  Counting is a hash aggregation with map-side partial
counts, so frequent words combine before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleaner.functions import text


def best_tags(word_tags: DataFrame) -> DataFrame:
    """One tag per lexicon word: the largest freq, ties by tag ascending."""
    key = F.struct((-F.col("freq")).alias("f"), F.col("tag"))
    return word_tags.groupBy("word").agg(F.min_by("tag", key).alias("tag"))


def tag_words(df: DataFrame, word_tags: DataFrame, word_col: str = "token") -> DataFrame:
    """Add ``tag``: the lexicon tag of the word, else of its lower case, else NULL."""
    tags = best_tags(word_tags)
    exact = tags.select(F.col("word").alias("_w1"), F.col("tag").alias("_t1"))
    lower = tags.select(F.col("word").alias("_w2"), F.col("tag").alias("_t2"))
    out = df.join(exact, F.col(word_col) == F.col("_w1"), "left")
    out = out.join(lower, F.lower(F.col(word_col)) == F.col("_w2"), "left")
    return out.withColumn("tag", F.coalesce("_t1", "_t2")).drop("_w1", "_t1", "_w2", "_t2")


def token_rows(df: DataFrame, text_col: str, keep: Sequence[str]) -> DataFrame:
    """One row per word-count token, with its 0-based position."""
    return df.select(*keep, F.posexplode(text.word_tokens(text_col)).alias("pos", "token"))


def count_words(df: DataFrame, text_col: str, word_tags: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each tagged noun, verb and adjective, per ``groups``.

    Columns: groups, word_class, word, n.  Case-sensitive: 'Cow' and 'cow'
    are different words.
    """
    tokens = df.select(*groups, F.explode(text.word_tokens(text_col)).alias("token"))
    counts = tokens.groupBy(*groups, "token").agg(F.count(F.lit(1)).alias("n"))
    tagged = tag_words(counts, word_tags)
    return tagged.select(
        *groups, text.word_class("tag").alias("word_class"), F.col("token").alias("word"), "n"
    ).filter(F.col("word_class").isNotNull())


def rank_words(counts: DataFrame, groups: Sequence[str] = (), top: int | None = None) -> DataFrame:
    """Number each class (within ``groups``) from 1 by n descending, then word.

    The window is partitioned by class and groups; its size is bounded by the
    tagged vocabulary, since every counted word must be in the lexicon.
    ``top`` keeps ranks 1..top (a top-k report).
    """
    w = Window.partitionBy(*groups, "word_class").orderBy(F.col("n").desc(), F.col("word").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("bigint"))
    if top is not None:
        ranked = ranked.filter(F.col("rank") <= top)
    return ranked
