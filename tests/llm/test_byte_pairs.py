"""Byte-pair encoding against the tokenizers library, on small texts made up for the test."""

import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gleaner.llm import byte_pairs

TEXTS = [
    None, "", " \n\t ", "Hello, WORLD! don't they'll 1234", "aaaa aaa ababababa " * 50, "a" * 3000, "ΑΣ ΟΔΟΣ'S İstanbul",
    "café café 漢字 😀😀  x", "<|endoftext|>one<|startoftext|><|endoftext|> two <|endoftext|", "x\x00y \x1c z", "Hello, WORLD!",
    "the quick brown fox " * 20_000]


def test_ids_and_decoded_text_equal_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pairs, library = byte_pairs.BytePairs(path), Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    rows = docs.withColumn("ids", byte_pairs.encode(F.col("text"), pairs)).withColumn("back", byte_pairs.decode(F.col("ids"), pairs)).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], dtype="<u4").tolist() == ids
        assert row["back"] == library.decode(ids, skip_special_tokens=False)


def test_empty_table_gives_no_rows(spark):
    pairs = byte_pairs.BytePairs(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert spark.createDataFrame([], "text string").select(byte_pairs.encode(F.col("text"), pairs)).collect() == []
