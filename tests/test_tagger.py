"""The contextual tagger: held-out accuracy, repeatability, and tags for every answer token."""

from pyspark.sql import functions as F

from gleaner import jobs
from gleaner.operators import tagger


def test_unseen_sentences_are_tagged_better_than_by_the_commonest_tag(spark, sf001):
    got = jobs.train_pos_tagger(spark, sf001).cache()
    tagged = jobs.table(spark, sf001, "tagged_sentences")
    seen = tagged.filter("sentence_id % 5 <> 0").groupBy(F.lower("token").alias("word"), "tag").count()
    usual = seen.groupBy("word").agg(F.max_by("tag", "count").alias("usual"))
    commonest = seen.groupBy("tag").agg(F.sum("count").alias("n")).orderBy(F.desc("n")).first()["tag"]
    rows = got.join(usual, F.lower("token") == F.col("word"), "left")
    n, wrong, plain = rows.agg(F.count("*"), F.count_if(F.col("predicted") != F.col("tag")),
                               F.count_if(F.coalesce("usual", F.lit(commonest)) != F.col("tag"))).first()
    assert n == tagged.filter("sentence_id % 5 = 0").count() and got.filter("predicted is null").isEmpty()
    assert wrong <= 0.1 * n and wrong <= 0.5 * plain


def test_training_again_on_shuffled_rows_gives_the_same_tags(spark, sf0001):
    tagged = jobs.table(spark, sf0001, "tagged_sentences").filter("sentence_id < 200")
    one, two = (tagger.tag_sentences(tagged, tagger.train(rows)).orderBy("sentence_id", "pos").collect()
                for rows in (tagged, tagged.orderBy(F.desc("token")).repartition(3)))
    assert one == two


def test_every_answer_token_is_tagged(spark, sf0001):
    out = jobs.pos_tag_statistical(spark, sf0001)
    assert out.filter(F.col("tag").isNull()).count() == 0
    assert out.count() == jobs.tokenize(spark, sf0001).count()


def test_more_answers_are_tagged_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(tagger, "ANSWERS_PER_TASK", 10)
    answers = spark.range(300).coalesce(1).select(F.col("id").cast("string").alias("response_id"), F.lit("a cow").alias("response"))
    sizes = tagger._in_small_tasks(answers).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 30 and max(r["count"] for r in sizes) <= 20
