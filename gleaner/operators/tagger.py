"""A part-of-speech tagger that uses context, learned from tagged sentences.

Each token is described by its spelling, its endings and those of its neighbours, so that unseen
words are tagged too. A multinomial logistic regression over these hashed descriptions is fitted
and applied by Spark. A token's neighbours are read from the array of its sentence, so tagging
needs no grouping and no Python. A fitted tagger is stored once and loaded by every job that tags.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.functions import text
from gleaner.session import materialize

#: Places for hashed descriptions. Two that share one are told apart by the token's others.
WIDTH = 1 << 13
#: Neighbours on either side that are looked at.
REACH = 2
#: Passes over the tagged sentences, and how strongly rare descriptions are held back.
PASSES, PENALTY = 25, 0.001
#: Answers that one task tags, in about ten seconds.
ANSWERS_PER_TASK = 10_000


@dataclass
class Tagger:
    """A fitted model and its tags, in the order of the model's classes."""

    model: LogisticRegressionModel
    tags: list[str]

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the tagger in the new folder ``path``."""
        spark.createDataFrame(list(enumerate(self.tags)), "class int, tag string").write.parquet(f"{path}/tags")
        self.model.save(f"{path}/model")

    @staticmethod
    def load(spark: SparkSession, path: str) -> Tagger:
        """The tagger stored in ``path``."""
        tags = spark.read.parquet(f"{path}/tags").orderBy("class").collect()
        return Tagger(LogisticRegressionModel.load(f"{path}/model"), [r["tag"] for r in tags])


def _described(tokens: Column, at: Column) -> Column:
    """What the model sees of the token at ``at`` of a sentence."""
    token, parts = F.get(tokens, at), []
    for k in range(-REACH, REACH + 1):
        lower = F.coalesce(F.lower(F.get(tokens, at + k)), F.lit("\n"))  # no token: the sentence begins or ends
        parts.append(F.concat(F.lit(f"word{k}="), lower))
        parts += [F.concat(F.lit(f"end{n}{k}="), F.right(lower, F.lit(n))) for n in (1, 2, 3)[: 3 - abs(k)]]
        if k in (-1, 0):
            after = F.coalesce(F.lower(F.get(tokens, at + k + 1)), F.lit("\n"))
            parts.append(F.concat(F.lit(f"pair{k}="), lower, F.lit(" "), after))
    shape = F.concat(F.lit("shape="), token.rlike(r"^\p{Lu}").cast("string"), (at == 0).cast("string"), token.rlike(r"\p{Nd}").cast("string"))
    return F.array(*parts, shape)


def _with_features(sentences: DataFrame, *keep: str) -> DataFrame:
    """(keep, pos, token, features) of each token of ``sentences`` (keep, tokens)."""
    rows = sentences.select(*keep, "tokens", F.posexplode("tokens").alias("pos", "token"))
    rows = rows.select(*keep, "pos", "token", _described(F.col("tokens"), F.col("pos")).alias("described"))
    return HashingTF(numFeatures=WIDTH, inputCol="described", outputCol="features", binary=True).transform(rows).drop("described")


def _sentences(tagged: DataFrame) -> DataFrame:
    """(sentence_id, tokens, tags, places) from rows (sentence_id, pos, token, tag), in order of ``pos``."""
    words = F.sort_array(F.collect_list(F.struct("pos", "token", "tag"))).alias("words")
    return tagged.groupBy("sentence_id").agg(words).select(
        "sentence_id", F.col("words.token").alias("tokens"), F.col("words.tag").alias("tags"), F.col("words.pos").alias("places"))


def train(tagged: DataFrame) -> Tagger:
    """Learn from ``tagged`` (sentence_id, pos, token, tag). The order of its rows makes no difference."""
    tags = [r["tag"] for r in tagged.select("tag").distinct().orderBy("tag").collect()]
    rows = _with_features(_sentences(tagged), "sentence_id", "tags")
    number = F.array_position(F.array(*map(F.lit, tags)), F.get("tags", F.col("pos"))) - 1
    rows = materialize(rows.select("sentence_id", "pos", number.cast("double").alias("label"), "features")
                       .repartition("sentence_id").sortWithinPartitions("sentence_id", "pos"), "tagger-rows")
    fit = LogisticRegression(family="multinomial", maxIter=PASSES, regParam=PENALTY, standardization=False)
    return Tagger(fit.fit(rows.cache()), tags)


def _predicted(rows: DataFrame, tagger: Tagger) -> DataFrame:
    found = tagger.model.setRawPredictionCol("").setProbabilityCol("").transform(rows)
    return found.withColumn("predicted", F.get(F.array(*map(F.lit, tagger.tags)), F.col("prediction").cast("int")))


def tag_sentences(tagged: DataFrame, tagger: Tagger) -> DataFrame:
    """``tagged`` (sentence_id, pos, token, tag) with ``predicted``, found from the tokens alone."""
    rows = _with_features(_sentences(tagged), "sentence_id", "tags", "places")
    return _predicted(rows, tagger).select("sentence_id", F.get("places", F.col("pos")).alias("pos"), "token",
                                           F.get("tags", F.col("pos")).alias("tag"), "predicted")


def _in_small_tasks(responses: DataFrame) -> DataFrame:
    """``responses`` dealt to so many tasks that none grows with the table: a small file holds many tokens."""
    tasks = -(-responses.count() // ANSWERS_PER_TASK)
    return responses.repartition(max(tasks, responses.sparkSession.sparkContext.defaultParallelism))


def tag_in_context(responses: DataFrame, tagger: Tagger) -> DataFrame:
    """(response_id, pos, token, tag) for every word-count token of the answers, tagged in context."""
    answers = _in_small_tasks(responses.select("response_id", "response"))
    rows = answers.select("response_id", text.word_tokens("response").alias("tokens"))
    return _predicted(_with_features(rows, "response_id"), tagger).select("response_id", "pos", "token", F.col("predicted").alias("tag"))
