"""Near duplicates by exact Jaccard similarity of word shingles, through a token-group matrix.

Documents with the same shingle set are one node. A pair as similar as asked for shares several
of the rarest shingles of both sides (those that it can't do without), so only nodes that
share as many are looked at:

1. Nodes with rare shingles in common are dealt into groups of similar nodes, of bounded size.
2. Each group's first node is compared with the group's nodes. That joins most copies of a
   text, however many there are, without comparing them pairwise.
3. The token-group matrix (shingle, group) shows which groups a node may still have links in,
   outside its own component. There the overlap of the node with the union of the group's
   shingles bounds its overlap with every member; only groups that can reach the threshold
   are opened, and the node is compared with their members.

Counts are compared exactly. A group's members and the nodes that are compared with them
arrive in blocks of bounded size, so no task holds a whole group of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleaner.llm.components import connected_components
from gleaner.llm.tokens import distinct, mix, pieces, shingles, words_of
from gleaner.session import intermediates, materialize
from gleaner.workers import ship

#: Nodes in a group, and nodes compared with a group in one task.
GROUP, QUERIES = 256, 1024
#: So many shingles at most are ranked by frequency; the order of the rest is by hash.
RANKED = 1 << 18
#: A linked pair shares so many rare shingles at least, or a tenth of a large set, or all that a small set needs.
SHARED = 8
#: Bits of the filter that keeps sets without a candidate from being shuffled.
FILTER_BITS = 1 << 24


def pack(hashes: np.ndarray) -> bytes:
    """Sorted hashes by their upper six bytes, which tell shingles apart as well as comparisons of two sets need."""
    return (hashes >> np.uint64(16)).view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unpack(raw: bytes) -> np.ndarray:
    """The hashes of one or several packed sets."""
    out = np.zeros((len(raw) // 6, 8), dtype=np.uint8)
    out[:, :6] = np.frombuffer(raw, dtype=np.uint8).reshape(-1, 6)
    return out.view(np.uint64)[:, 0]


def _sets(texts: list[bytes | None], size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each text's number of words and its sorted distinct shingles."""
    for words, ends in words_of(texts):
        every, start = shingles(words, size), 0
        for end in ends.tolist():
            own = every[start : end - size + 1] if end - start >= size else shingles(words[start:end], size)
            yield end - start, distinct(own)
            start = end


def shingle_sets(docs: DataFrame, size: int = 5) -> DataFrame:
    """(doc_id, n_words, n_shingles, node, tokens) per row: the set's size, its hash and its packed hashes.

    A null or blank text has an empty set and no node.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            n_words, sets = zip(*_sets(batch.column("text").to_pylist(), size), strict=True)
            nodes = [int(mix(s * np.uint64(3)).sum(dtype=np.uint64).astype(np.int64)) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(map(pack, sets), pa.binary())], ["doc_id", "n_words", "n_shingles", "node", "tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(build, "doc_id long, n_words long, n_shingles long, node long, tokens binary")


def frequent_shingles(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The commonest shingles and their counts, sorted by hash; at most ``RANKED``.

    Any order of the shingles gives the same links. Rare ones first gives fewer candidates.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 4000):
            tokens = unpack(b"".join(batch.column("tokens").to_pylist()))
            values, counts = np.unique(tokens.view(np.int64), return_counts=True)
            often = counts > 1
            yield pa.RecordBatch.from_arrays([pa.array(values[often]), pa.array(counts[often].astype(np.int64))],
                                             ["token", "n"])

    rows = (sets.select("tokens").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "token").limit(RANKED).toArrow())
    tokens, counts = (rows.column(c).to_numpy() for c in ("token", "n"))
    order = np.argsort(tokens.view(np.uint64))
    return tokens.view(np.uint64)[order], counts[order]


def rare_shingles(sets: DataFrame, percent: int, ranked: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """(token, node, need): of each set, its rarest shingles. Any linked set has ``need`` of them among its own."""
    common, counts = ranked
    overlap = lambda size: -(-percent * size // 100)  # what a linked set has of this one; also the least size of such a set
    share = lambda size: min(overlap(size), max(SHARED, size // 10))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            picked, nodes, needs = [], [], []
            for node, raw in zip(batch.column("node").to_pylist(), batch.column("tokens").to_pylist(), strict=True):
                tokens = unpack(raw)
                rank = np.zeros(len(tokens), dtype=np.int64)
                if len(common):
                    at = np.minimum(np.searchsorted(common, tokens), len(common) - 1)
                    rank = np.where(common[at] == tokens, counts[at], 0)
                keep = len(tokens) - overlap(len(tokens)) + share(len(tokens))
                need = share(overlap(len(tokens)))
                picked.append(tokens[np.argsort(rank, kind="stable")[:keep]])
                nodes.append(np.full(keep, node, dtype=np.int64))
                needs.append(np.full(keep, need, dtype=np.int32))
            if picked:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x)) for x in ([p.view(np.int64) for p in picked], nodes, needs)],
                    ["token", "node", "need"])

    return sets.filter("node is not null").select("node", "tokens").mapInArrow(pick, "token long, node long, need int")


def _sets_of(sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, tokens) of ``nodes``. A filter of fixed size drops most other sets before the shuffle."""
    words = (nodes.select(F.pmod("node", F.lit(FILTER_BITS)).cast("int").alias("bit"))
             .groupBy(F.expr("bit div 32").alias("word")).agg(F.expr("bit_or(shiftleft(1L, bit % 32))").alias("bits")).toArrow())
    seen = np.zeros(FILTER_BITS // 32, dtype=np.uint32)
    seen[words.column("word").to_numpy()] = words.column("bits").to_numpy()

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            at = batch.column("node").to_numpy() % FILTER_BITS
            yield batch.filter(pa.array((seen[at // 32] >> (at % 32).astype(np.uint32)) & 1 == 1))

    return (sets.filter("node is not null").select("node", "tokens").mapInArrow(keep, "node long, tokens binary")
            .join(nodes, "node", "left_semi").dropDuplicates(["node"]))


def _compare(percent: int):
    """Links between the members of a group and the nodes sent to it, across components only.

    A link is left out where earlier ones already connect its ends, so there are fewer links than rows.
    """
    def overlap(tokens: np.ndarray, sorted_set: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(sorted_set, tokens), len(sorted_set) - 1)
        return sorted_set[at] == tokens

    def links(members: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[int, int]] = []
        if len(members) and len(queries):
            nodes, roots = members.column("node").to_pylist(), members.column("root").to_numpy()
            sets = [unpack(x) for x in members.column("tokens").to_pylist()]
            sizes, every = np.array([len(s) for s in sets]), np.concatenate(sets)
            starts, union = np.cumsum(sizes) - sizes, distinct(every)
            joined: dict[int, int] = {}

            def top(root: int) -> int:
                while root in joined:
                    root = joined[root]
                return root

            for node, root, raw in zip(*(queries.column(c).to_pylist() for c in ("node", "root", "tokens")), strict=True):
                tokens = unpack(raw)
                if 100 * overlap(tokens, union).sum() < percent * len(tokens):
                    continue
                shared = np.add.reduceat(overlap(every, tokens), starts, dtype=np.int64)
                alike = (100 * shared >= percent * (sizes + len(tokens) - shared)) & (roots != root)
                for k in np.flatnonzero(alike):
                    one, other = sorted((top(root), top(int(roots[k]))))
                    if one != other:
                        joined[other] = one
                        found.append((node, nodes[k]))
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return links


def _open_groups(members: DataFrame, queries: DataFrame, percent: int) -> DataFrame:
    """Links between the members of each group's block and the queries sent to it, both (grp, block, node, root, tokens)."""
    parts = queries.groupBy("grp", "block").agg(F.ceil(F.count("*") / QUERIES).cast("int").alias("parts"))
    parts = materialize(parts, "parts")
    left = (members.join(parts, ["grp", "block"])
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    right = (queries.join(parts, ["grp", "block"])
             .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")))
    key, columns = ["grp", "block", "part"], ["grp", "block", "part", "node", "root", "tokens"]
    left, right = left.select(columns).toDF(*columns), right.select(columns).toDF(*columns)
    return (left.groupBy(key).cogroup(right.groupBy(key))
            .applyInArrow(_compare(percent), "a long, b long"))


def _shared(sets: DataFrame, percent: int) -> DataFrame:
    """(token, node, need, n, weight): the rare shingles of nodes that share enough of them, ``n`` nodes each."""
    rare = rare_shingles(sets, percent, frequent_shingles(sets))
    same = Window.partitionBy("token")
    rare = (rare.withColumn("least", F.min("node").over(same)).withColumn("most", F.max("node").over(same))
            .filter("least <> most").select("token", "node", "need").distinct())
    rare = materialize(rare, "shared")
    enough = rare.groupBy("node", "need").count().filter("count >= need").select("node")
    rare = materialize(rare.join(enough, "node", "left_semi"), "enough")
    # Shingles of one passage have the same nodes; one of them, weighed, stands for all.
    lists = rare.groupBy("token").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("x"),
                                      F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y")).filter("n > 1")
    lists = lists.groupBy("n", "x", "y").agg(F.min("token").alias("token"), F.count("*").alias("weight"))
    return rare.join(lists.select("token", "n", "weight"), "token")


def similar_groups(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id, n_words) for each row of ``docs`` (doc_id, text).

    Two documents link when their sets of ``size``-word shingles have a Jaccard similarity of
    ``percent`` / 100 or more; ``component_id`` is the least doc_id that a document reaches by
    links, itself included. Null, empty and blank texts have no shingles and link with nothing;
    texts with fewer words have one shingle of all their words. Repeated rows come back as often
    as they came. An empty table gives no rows; other columns are ignored.
    """
    sets = materialize(shingle_sets(docs, size), "shingles")
    with intermediates(docs.sparkSession) as keep:
        rare = keep(_shared(sets, percent), "lists")

    groups = rare.groupBy("node").agg(F.max_by("token", F.struct("n", "token")).alias("grp"))
    sizes = groups.groupBy("grp").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("blocks"), F.min("node").alias("first"),
                                          F.count("*").alias("n"))
    groups = groups.join(sizes, "grp").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    groups = materialize(groups, "groups")
    groups = materialize(groups.join(_sets_of(sets, groups.select("node")), "node"), "groups")

    alone = groups.filter("n > 1").withColumn("root", F.col("node"))
    first = alone.filter("node = first").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    links = materialize(_open_groups(alone, first, percent), "links")

    roots = groups.select("node", "grp", "block").join(connected_components(links), "node", "left")
    roots = materialize(roots.withColumn("root", F.coalesce("root", "node")), "roots")
    open_ = rare.join(roots, "node")
    mixed = open_.groupBy("token").agg(F.min("root").alias("least"), F.max("root").alias("most")).filter("least <> most")
    open_ = materialize(open_.join(mixed, "token", "left_semi"), "open")
    matrix = open_.groupBy("token", "grp", "block").agg(F.min("root").alias("least"), F.max("root").alias("most"))
    queries = (open_.select("token", "node", "root", "need", "weight").join(matrix, "token")
               .filter("root <> least or root <> most").groupBy("node", "root", "need", "grp", "block")
               .agg(F.sum("weight").alias("shared")).filter("shared >= need").select("node", "root", "grp", "block"))
    queries = materialize(queries, "queries")
    members = materialize(roots.join(queries, ["grp", "block"], "left_semi"), "members")
    some = materialize(_sets_of(groups, members.select("node").union(queries.select("node"))), "sets")
    more = materialize(_open_groups(members.join(some, "node"), queries.join(some, "node"), percent), "links")

    final = connected_components(links.union(more))
    found = (sets.select("doc_id", "n_shingles", "node", "n_words").join(final, "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    least = found.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (found.join(least, "root", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "n_words"))


def keep_one(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """``docs`` without the documents that ``similar_groups`` puts behind another: of each group the
    least doc_id stays, with all its columns. Texts without words stay, as they resemble nothing."""
    with intermediates(docs.sparkSession) as keep:
        others = keep(similar_groups(docs, percent, size).filter("doc_id <> component_id").select("doc_id"), "duplicates")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


ship(__name__)
