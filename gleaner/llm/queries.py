"""The operators applied to a folder of tables, ``<folder>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm import byte_pairs, decontaminate, katz, language_id, layouts, ngram_join, outliers, packing, page_content, phrases, ranked_search, suffix_dedup
from gleaner.session import intermediates


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates: Jaccard similarity of 0.8 on five-word shingles."""
    return ngram_join.similar_groups(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words and more that documents share, with where they first occur."""
    return suffix_dedup.repeated_spans(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that quote or paraphrase benchmark items, with the place and the alignment score."""
    return decontaminate.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text statistics and whether it passes the quality rules."""
    return outliers.quality_verdicts(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document goes in training sequences of 2,048 tokens, near duplicates always in different ones."""
    docs = _table(spark, folder, "documents")
    with intermediates(spark) as keep:
        groups = keep(ngram_join.similar_groups(docs).groupBy("doc_id").agg(F.min("component_id").alias("near"), F.max("n_words").alias("n_words")), "groups")
    rows = docs.select("doc_id", "source").join(groups, "doc_id")
    # Texts without words are in no group; they count as copies of each other.
    cluster = F.when(F.col("n_words") > 0, F.xxhash64("near"))
    return packing.pack(rows, tokens=F.col("n_words") + 1, cluster=cluster)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each web page's main text and its length in characters."""
    model = page_content.train(layouts.labelled_pages())
    texts = page_content.extract(_table(spark, folder, "pages"), model)
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each web page's language, from its text, its declarations and its host; learned from ``documents``."""
    langs, model = language_id.train(_table(spark, folder, "documents"))
    return language_id.identify(_table(spark, folder, "pages"), langs, model)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log probability under a backoff model; one document in seven is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return katz.score_texts(_table(spark, folder, "documents"), held_out)


def token_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """How many tokens each document has, with digests of its token ids and of the text decoded from them.

    ``tokenizer`` is a tokenizer file; the default is the lower-case one in the folder ``TOKENIZER_DIR``.
    """
    pairs = byte_pairs.BytePairs(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = _table(spark, folder, "documents").select("doc_id", byte_pairs.encode(F.col("text"), pairs).alias("ids"))
    return rows.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(byte_pairs.decode(F.col("ids"), pairs).cast("binary"), 256).alias("decoded_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 two- and three-word phrases whose words attract each other most."""
    return phrases.collocations(_table(spark, folder, "documents"))


def item_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return ranked_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
