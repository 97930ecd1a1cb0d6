"""Column functions on hand-written edge cases, in default and compat modes."""

import datetime as dt

from pyspark.sql import functions as F

from gleaner.functions import surveys, text


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_payment_number(spark):
    names = ["enrollment", "payment_3", "payment_10", "payment_20", "other"]
    assert _one(spark, names, surveys.payment_number) == [0, 3, 10, 20, None]
    assert _one(spark, names[:4], lambda c: surveys.payment_number(c, compat=True)) == [0, 3, 1, 2]


def test_relative_year(spark):
    as_of = dt.datetime(2022, 3, 31)
    rows = [("3 months ago",), ("5 hours ago",), ("100 days ago",), ("2 weeks ago",), ("a year ago",),
            ("10 months ago",), (None,)]
    df = spark.createDataFrame(rows, "t string").withColumn("at", F.lit(as_of))
    default = [r[0] for r in df.select(surveys.relative_year("t", "at")).collect()]
    compat = [r[0] for r in df.select(surveys.relative_year("t", "at", compat=True)).collect()]
    assert default == [2021, 2022, 2021, None, None, 2021, None]
    assert compat == [2021, 2022, 2022, None, None, 2022, None]


def test_response_id_matches_hashlib(spark):
    import hashlib

    df = spark.createDataFrame([(200110, "payment_1", "I bought a cow.")], "r long, s string, a string")
    got = df.select(surveys.response_id("r", "s", "a")).first()[0]
    assert got == hashlib.md5(b"200110payment_1I bought a cow.").hexdigest()


def test_word_tokens_keep_other_punctuation(spark):
    got = _one(spark, ["cow,goat! Fees; ok?"], text.word_tokens)[0]
    assert got == ["cow", "goat", "Fees;", "ok"]


def test_whitespace_includes_no_break_space(spark):
    got = _one(spark, ["a b c\x1fd  e"], text.whitespace_tokens)[0]
    assert got == ["a", "b", "c", "d", "e"]


def test_remove_stopwords_is_exact(spark):
    got = _one(spark, ["I spent the money on money.", "the money"], lambda c: text.remove_stopwords(c, ["the", "on", "money"]))
    assert got == ["I spent money.", ""]


def test_cloud_tokens(spark):
    got = _one(spark, ["Amina's cows 2022 it's x'y"], text.cloud_tokens)[0]
    assert got == ["Amina", "cows", "it", "x'y"]
