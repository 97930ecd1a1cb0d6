"""Fixed schemas of the stored tables.  Tables are always read with these,
never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

PROFILE_PAGES = T.StructType([
    T.StructField("recipient_id", T.LongType()),
    T.StructField("snapshot_month", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("url", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetch_error", T.StringType()),
])

RECIPIENT_VERSIONS = T.StructType([
    T.StructField("recipient_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("completed", T.BooleanType()),
    T.StructField("campaign", T.StringType()),
    T.StructField("last_updated", T.TimestampType()),
])

SURVEY_RESPONSES = T.StructType([
    T.StructField("response_id", T.StringType()),
    T.StructField("recipient_id", T.LongType()),
    T.StructField("year", T.LongType()),
    T.StructField("payment", T.LongType()),
    T.StructField("usdollar", T.LongType()),
    T.StructField("localfx", T.LongType()),
    T.StructField("question", T.StringType()),
    T.StructField("response", T.StringType()),
])

NAME_GENDERS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("genderScale", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("probabilityCalibrated", T.DoubleType()),
])

WORD_TAGS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("freq", T.LongType()),
])

TAGGED_SENTENCES = T.StructType([
    T.StructField("sentence_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("token", T.StringType()),
    T.StructField("tag", T.StringType()),
])

STOP_WORDS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("list_name", T.StringType()),
])

AGGREGATE = T.StructType([
    T.StructField("gender", T.StringType()),
    T.StructField("campaign", T.StringType()),
    T.StructField("payment", T.LongType()),
    T.StructField("usdollar", T.LongType()),
    T.StructField("question", T.StringType()),
    T.StructField("agg_response", T.StringType()),
])

WORD_COUNTS = T.StructType([
    T.StructField("word_class", T.StringType()),
    T.StructField("word", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("rank", T.LongType()),
])

CLOUD_WEIGHTS = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("weight", T.DoubleType()),
])

REJECTED_PROFILES = T.StructType([
    T.StructField("recipient_id", T.LongType()),
    T.StructField("snapshot_month", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])

# One row for each name that a classifier was asked about, also if it didn't know it.
NAME_REPLIES = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("asked_in", T.StringType()),
    T.StructField("request", T.StringType()),
    *NAME_GENDERS.fields[1:],
])

TABLES = {
    "profile_pages": PROFILE_PAGES,
    "recipient_versions": RECIPIENT_VERSIONS,
    "survey_responses": SURVEY_RESPONSES,
    "name_genders": NAME_GENDERS,
    "gender": NAME_GENDERS,
    "name_replies": NAME_REPLIES,
    "word_tags": WORD_TAGS,
    "tagged_sentences": TAGGED_SENTENCES,
    "stop_words": STOP_WORDS,
    "aggregate": AGGREGATE,
    "rejected_profiles": REJECTED_PROFILES,
}

# Columns a stored row must carry; Parquet does not enforce NOT NULL.
REQUIRED = {
    "recipient_versions": ["recipient_id", "name", "country", "completed", "campaign", "last_updated"],
    "survey_responses": ["response_id", "recipient_id", "year", "payment", "question", "response"],
    "aggregate": ["gender", "campaign", "payment", "question", "agg_response"],
}
