"""Language of web pages, by fusing several kinds of evidence with Bayes' rule.

The text gives likelihoods from byte trigrams. Two declarations, the page's markup language and
the language in its address, are trusted as far as they agree with the texts of the corpus: how
often pages of each language declare what is counted over all pages. The prior is the host's own
mix of languages, smoothed towards the mix under its address suffix and that towards the mix of
all pages, so that a host with few pages says little.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.session import materialize
from gleaner.workers import ship

#: Trigrams are hashed to so many counters.
BUCKETS = 1 << 15
#: Labelled texts that the trigram model learns from, about so many for each language.
SAMPLE = 2000
#: Pages that the mix one level up counts as, at a host and at an address suffix.
WEIGHT = 5.0
#: Most that a text's likelihoods may differ between languages: words of a text aren't independent.
CERTAIN = 12.0


def _trigrams(text: bytes | None) -> np.ndarray:
    raw = np.frombuffer(b" " + (text or b"").lower() + b" ", dtype=np.uint8).astype(np.int64)
    return ((raw[:-2] * 961 + raw[1:-1]) * 961 + raw[2:]) % BUCKETS if len(raw) > 2 else np.zeros(0, dtype=np.int64)


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of ``labelled`` (text, lang) and log probabilities of trigrams in each.

    Learns from ``SAMPLE`` texts or so of each language, picked by hash; the bound keeps training
    the same size for any corpus. Rows without a text or a language are left out.
    """
    rows = labelled.select(F.col("text").cast("binary"), "lang").filter("text is not null and lang is not null")
    counts = dict(rows.groupBy("lang").count().collect())
    share = F.create_map(*(x for k, n in counts.items() for x in (F.lit(k), F.lit(min(1.0, SAMPLE / n))))) if counts else None

    def count(batches):
        for batch in batches:
            sums: dict[str, np.ndarray] = {}
            for text, lang in zip(*(batch.column(c).to_pylist() for c in ("text", "lang")), strict=True):
                sums[lang] = sums.get(lang, 0) + np.bincount(_trigrams(text), minlength=BUCKETS)
            for lang, n in sums.items():
                at = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(n[at])], ["lang", "at", "n"])

    langs = sorted(counts)
    table = np.full((len(langs), BUCKETS), 0.5)
    if langs:
        picked = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
        found = picked.mapInArrow(count, "lang string, at long, n long").groupBy("lang", "at").agg(F.sum("n").alias("n")).toArrow()
        row = np.array([langs.index(x) for x in found.column("lang").to_pylist()], dtype=np.int64)
        table[row, found.column("at").to_numpy()] += found.column("n").to_numpy()
    return langs, np.log(table / table.sum(axis=1, keepdims=True)) if langs else table


def page_text(html: Column) -> Column:
    """The visible text of a page, near enough for telling its language."""
    bare = F.regexp_replace(html, r"(?is)<(script|style|head)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;?", " ")
    return F.trim(F.regexp_replace(bare, r"[\s\d\p{Punct}]+", " "))


def markup_language(html: Column) -> Column:
    """The language that a page's html element declares, in lower case; empty without one. Comments and scripts don't count."""
    bare = F.regexp_replace(html, r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?</\1\s*>", " ")
    return F.regexp_extract(F.lower(bare), r"<html[^>]*\slang\s*=\s*[\"']?([a-z]+)", 1)


def _mix(langs: list[str], of: str) -> list[Column]:
    return [F.sum(F.col(of)[k]).alias(f"n{k}") for k in range(len(langs))]


def identify(pages: DataFrame, langs: list[str], model: np.ndarray) -> DataFrame:
    """(page_id, url, host, lang, probability, text_lang, markup_lang, address_lang) for each row of ``pages`` (page_id, url, html).

    ``model`` is what ``train`` gives. A page without text or declarations gets its host's
    likeliest language; pages without an address share one host. ``text_lang`` is what the text
    alone says, null without text; declarations in languages that the model doesn't know are null.
    Without any language ``lang`` is null. Repeated rows count and come back each.
    """
    ids = pages.select("page_id", "url", markup_language(F.col("html")).alias("declared"), page_text(F.col("html")).alias("text"))
    if not langs:
        nothing = [F.lit(None).cast(t).alias(c) for c, t in (("host", "string"), ("lang", "string"), ("probability", "double"),
                                                             ("text_lang", "string"), ("markup_lang", "string"), ("address_lang", "string"))]
        return ids.select("page_id", "url", *nothing)

    @F.arrow_udf("array<double>")
    def likelihoods(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            scores = model[:, _trigrams(text)].sum(axis=1) if text else np.zeros(len(langs))
            # Flattened for long texts, so that no text outweighs everything else by itself.
            gap = scores.max() - scores.min()
            p = np.exp((scores - scores.max()) * min(1.0, CERTAIN / gap if gap else 1.0))
            rows.append((p / p.sum()).tolist())
        return pa.array(rows, pa.list_(pa.float64()))

    known = lambda c: F.when(c.isin(langs), c)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://([^/:?#]*)", 1))
    rows = ids.select(
        "page_id", "url", host.alias("host"), F.regexp_extract(host, r"([^.]*)$", 1).alias("suffix"),
        known(F.col("declared")).alias("markup_lang"),
        F.coalesce(known(F.lower(F.regexp_extract("url", r"^\w+://[^/]*/([A-Za-z]{2})(?:[-_][A-Za-z]+)?(?:/|$)", 1))),
                   known(F.regexp_extract(host, r"([^.]*)$", 1))).alias("address_lang"),
        (F.length("text") > 0).alias("has_text"), likelihoods(F.col("text").cast("binary")).alias("p"))
    rows = materialize(rows, "evidence")

    count = len(langs)
    sure = rows.filter("has_text")
    mixes = materialize(sure.groupBy("host", "suffix").agg(*_mix(langs, "p")), "hosts")
    add = lambda df: df.agg(*(F.sum(f"n{k}").alias(f"n{k}") for k in range(count)))
    total = np.array([x or 0.0 for x in add(mixes).first()]) + 1.0
    whole = total / total.sum()
    level = lambda up, name: F.array(*((F.col(f"n{k}") + WEIGHT * up[k]) / (sum(F.col(f"n{j}") for j in range(count)) + WEIGHT)
                                       for k in range(count))).alias(name)
    suffixes = add(mixes.groupBy("suffix")).select("suffix", level([F.lit(float(x)) for x in whole], "above"))
    priors = mixes.join(suffixes, "suffix").select("host", level([F.col("above")[k] for k in range(count)], "prior"))

    # How often pages in language k declare d: counted over all pages, with one page of doubt for each d.
    def trust(declared: str) -> Column:
        table = np.ones((count, count))
        for d, *n in sure.filter(F.col(declared).isNotNull()).groupBy(declared).agg(*_mix(langs, "p")).collect():
            table[langs.index(d)] += n
        table /= table.sum(axis=0)
        cases = F.create_map(*(x for d in range(count) for x in (F.lit(langs[d]), F.array(*(F.lit(float(v)) for v in table[d])))))
        return F.coalesce(cases[F.col(declared)], F.array(*[F.lit(1.0)] * count))

    rows = (rows.join(priors, "host", "left").withColumn("a", trust("markup_lang")).withColumn("b", trust("address_lang"))
            .withColumn("prior", F.coalesce("prior", F.array(*(F.lit(float(x)) for x in whole)))))
    joint = [F.col("p")[k] * F.col("prior")[k] * F.col("a")[k] * F.col("b")[k] for k in range(count)]
    best = lambda of: reduce(lambda a, b: F.greatest(a, b), of) if count > 1 else of[0]
    name = lambda array: F.element_at(F.array(*map(F.lit, langs)), F.array_position(array, F.array_max(array)).cast("int"))
    return (rows.withColumn("joint", F.array(*joint)).select(
        "page_id", "url", "host", name(F.col("joint")).alias("lang"), (best(joint) / sum(joint)).alias("probability"),
        F.when(F.col("has_text"), name(F.col("p"))).alias("text_lang"), "markup_lang", "address_lang"))


ship(__name__)
