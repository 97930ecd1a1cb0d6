"""Response facts (recipients x genders x responses) and the aggregate table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.functions import text
from gleaner.operators import incremental

GROUP_KEYS = ["gender", "campaign", "payment", "usdollar", "question"]
GENDER_COLUMNS = ["name", "gender", "genderScale", "score", "probabilityCalibrated"]


def best_gender_rows(name_genders: DataFrame, classified_only: bool = True) -> DataFrame:
    """One classifier row per exact name.

    Exact repeats collapse; a name with differing rows keeps the one with the
    largest probabilityCalibrated, then the smallest gender.  With
    ``classified_only`` rows with NULL gender are dropped first.
    """
    df = name_genders.filter(F.col("name").isNotNull())
    if classified_only:
        df = df.filter(F.col("gender").isNotNull())
    p = F.col("probabilityCalibrated")
    key = F.struct(p.isNull(), -p, F.col("gender").isNull(), "gender", "genderScale", "score")
    best = F.min_by(F.struct(*GENDER_COLUMNS), key)
    return df.groupBy("name").agg(best.alias("g")).select(*[F.col("g")[c].alias(c) for c in GENDER_COLUMNS])


def response_facts(versions: DataFrame, name_genders: DataFrame, responses: DataFrame) -> DataFrame:
    """Each response of a recipient whose latest name has a classified gender.

    Inner joins on recipient_id and on exact name; unclassified names drop
    out; repeated response rows stay repeated.  Names join once per recipient,
    so a common name weighs no more than its recipients; the responses then
    join on recipient_id alone.
    """
    recipients = incremental.latest_versions(versions).select("recipient_id", "name", "campaign")
    genders = best_gender_rows(name_genders).select("name", "gender")
    answers = responses.select("recipient_id", "payment", "usdollar", "year", "question", "response")
    facts = answers.join(recipients.join(genders, "name"), "recipient_id")
    return facts.select("recipient_id", "gender", "campaign", "payment", "usdollar", "year", "question", "response")


def cleaned_facts(facts: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """Facts with ``cleaned``: the response without stop words (exact, case-sensitive)."""
    return facts.withColumn("cleaned", text.remove_stopwords("response", stop_words))


# Width of the recipient-id ranges that split a group's answers (ids step by 10,
# so a range holds about 1,600 recipients).
PIECE_WIDTH = 1 << 14


def aggregate_pieces(facts: DataFrame, stop_words: Iterable[str], piece_width: int = PIECE_WIDTH) -> DataFrame:
    """The aggregate text in ordered pieces: one row per group and recipient-id range.

    Each answer loses its stop words; the non-empty ones are joined with one
    space in order of recipient_id, then response, within each range of
    ``piece_width`` ids.  A group's text is its pieces joined with one space
    in ``piece`` order, so a hot group is built by many tasks in parallel and
    its pieces stay bounded in size.
    """
    cleaned = cleaned_facts(facts, stop_words).withColumn(
        "cleaned", F.when(F.length("cleaned") > 0, F.col("cleaned"))
    ).withColumn("piece", F.floor(F.col("recipient_id") / F.lit(piece_width)).cast("bigint"))
    text = F.expr("listagg(cleaned, ' ') WITHIN GROUP (ORDER BY recipient_id, response)")
    return cleaned.groupBy(*GROUP_KEYS, "piece").agg(text.alias("text"))


def aggregate_responses(facts: DataFrame, stop_words: Iterable[str], piece_width: int = PIECE_WIDTH) -> DataFrame:
    """One row per (gender, campaign, payment, usdollar, question).

    Each answer loses its stop words first; non-empty results are joined with
    one space in order of recipient_id, then response.  NULL usdollar is its
    own group; a group of only stop words gives ''.  Built in two steps (see
    :func:`aggregate_pieces`): only the final join of a group's few pieces
    runs in one task.  One group's text is still one value, so analysis
    queries read :func:`cleaned_facts` rather than this table.
    """
    pieces = aggregate_pieces(facts, stop_words, piece_width)
    joined = F.expr("listagg(text, ' ') WITHIN GROUP (ORDER BY piece)")
    return pieces.groupBy(*GROUP_KEYS).agg(F.coalesce(joined, F.lit("")).alias("agg_response"))


def aggregate_responses_compat(facts: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """The legacy rule: answers joined with ',' first, stop words removed afterwards,
    so boundary words fuse ('cow,the') and survive.  Built from ordered pieces, as :func:`aggregate_responses`."""
    piece = F.floor(F.col("recipient_id") / F.lit(PIECE_WIDTH)).cast("bigint")
    inner = F.expr("listagg(response, ',') WITHIN GROUP (ORDER BY recipient_id, response)")
    pieces = facts.withColumn("piece", piece).groupBy(*GROUP_KEYS, "piece").agg(inner.alias("text"))
    joined = pieces.groupBy(*GROUP_KEYS).agg(F.expr("listagg(text, ',') WITHIN GROUP (ORDER BY piece)").alias("joined"))
    return joined.select(*GROUP_KEYS, text.remove_stopwords("joined", stop_words).alias("agg_response"))
