"""Small, bounded reference lists (stop words) loaded for use as literals.

Stop-word lists are natural-language word lists of fixed size; they are
read once and placed in the plan as a literal set, so that filtering stays
a native, codegen-friendly expression.  The size is checked first: a list
beyond ``MAX_STOP_WORDS`` is refused rather than shipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_STOP_WORDS = 100_000


def stop_word_list(stop_words: DataFrame, lower: bool = False, lists: tuple[str, ...] | None = None) -> list[str]:
    """The distinct stop words (optionally lower-cased by Spark, optionally some lists only)."""
    df = stop_words.filter(F.col("word").isNotNull())
    if lists:
        df = df.filter(F.col("list_name").isin(list(lists)))
    word = F.lower("word") if lower else F.col("word")
    rows = df.select(word.alias("w")).distinct().limit(MAX_STOP_WORDS + 1).collect()
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"stop-word list exceeds {MAX_STOP_WORDS} words; filter it with a join instead")
    return sorted(r["w"] for r in rows)
