"""Training conversations from reply trees.

Self-joins that double their reach give every leaf its path to the root in a number of rounds
that grows with the logarithm of the depth. Paths are ranked by their messages' mean score, and
the best of each tree are formatted as one conversation each, with the spans that a model learns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleaner.session import materialize

#: Marks around each turn, as chat models read them.
START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Put one more backslash between ``<`` and ``|``, so that no text holds a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def leaf_paths(messages: DataFrame) -> DataFrame:
    """(tree_id, leaf_id, message_id, up) for each leaf of ``messages`` (tree_id, message_id, parent_id) and each message above it.

    ``up`` counts steps from the leaf, which is on its own path. A message whose parent is missing
    begins a path; messages that hang on a cycle have none.
    """
    ids = messages.select("tree_id", "message_id", "parent_id")
    known = ids.select("tree_id", F.col("message_id").alias("parent_id"))
    steps = [materialize(ids.join(known, ["tree_id", "parent_id"], "left_semi").select("tree_id", "message_id", "parent_id"), "steps")]
    deepest = math.log2(ids.count() + 1) + 1
    while not steps[-1].isEmpty() and len(steps) <= deepest:
        next_up = steps[-1].select("tree_id", F.col("message_id").alias("parent_id"), F.col("parent_id").alias("above"))
        steps.append(materialize(steps[-1].join(next_up, ["tree_id", "parent_id"]).select(
            "tree_id", "message_id", F.col("above").alias("parent_id")), "steps"))
    endless = steps.pop()  # empty, but for cycles
    paths = (ids.join(ids.select("tree_id", F.col("parent_id").alias("message_id")), ["tree_id", "message_id"], "left_anti")
             .join(endless, ["tree_id", "message_id"], "left_anti")
             .select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).alias("up")))
    for k in reversed(range(len(steps))):
        here, above = F.struct("message_id", "up"), F.struct(F.col("parent_id").alias("message_id"), (F.col("up") + (1 << k)).alias("up"))
        paths = (paths.join(steps[k], ["tree_id", "message_id"], "left")
                 .withColumn("to", F.explode(F.when(F.col("parent_id").isNull(), F.array(here)).otherwise(F.array(here, above))))
                 .select("tree_id", "leaf_id", "to.message_id", "to.up"))
    return paths


def format_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best paths of each tree of ``messages`` (tree_id, message_id, parent_id, role, text, score).

    Gives (tree_id, leaf_id, branch, path_score, formatted, loss_spans): ``branch`` is the path's
    rank by mean score, ties by leaf; ``loss_spans`` are (start, length) in characters of
    ``formatted``, one for each assistant's text. Null texts, roles and scores count as empty and
    0; line breaks in roles become spaces. Rows without a tree or message id are left out. Of rows
    with the same ids the least counts, so repeated rows count once. An empty table gives no rows.
    """
    rows = (messages.filter("tree_id is not null and message_id is not null").groupBy("tree_id", "message_id")
            .agg(F.min(F.struct("parent_id", "role", "text", "score")).alias("m")).select("tree_id", "message_id", "m.*"))
    rows = materialize(rows, "messages")
    paths = materialize(leaf_paths(rows), "paths")
    scores = (paths.join(rows.select("tree_id", "message_id", "score"), ["tree_id", "message_id"])
              .groupBy("tree_id", "leaf_id").agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("path_score")))
    best = scores.withColumn("branch", F.row_number().over(
        Window.partitionBy("tree_id").orderBy(F.desc("path_score"), "leaf_id"))).filter(F.col("branch") <= branches)

    role = F.regexp_replace(F.coalesce("role", F.lit("")), r"[\r\n]", " ")
    turns = (paths.join(best, ["tree_id", "leaf_id"]).join(rows.drop("score", "parent_id"), ["tree_id", "message_id"])
             .withColumn("head", F.concat(F.lit(START), escape(role), F.lit("\n")))
             .withColumn("body", escape(F.coalesce("text", F.lit(""))))
             .withColumn("turn", F.concat("head", "body", F.lit(END + "\n"))))
    before = (Window.partitionBy("tree_id", "leaf_id").orderBy(F.desc("up")).rowsBetween(Window.unboundedPreceding, -1))
    span = F.struct((F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.length("head")).cast("int").alias("start"),
                    F.length("body").alias("length"))
    turns = turns.withColumn("span", F.when(F.col("role") == "assistant", span))
    return (turns.groupBy("tree_id", "leaf_id", "branch", "path_score")
            .agg(F.sort_array(F.collect_list(F.struct((-F.col("up")).alias("at"), "turn", "span"))).alias("all"))
            .select("tree_id", "leaf_id", "branch", "path_score", F.array_join("all.turn", "").alias("formatted"),
                    F.filter("all.span", lambda s: s.isNotNull()).alias("loss_spans")))


def read_back(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before."""
    pieces = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0))), lambda piece: F.struct(
        unescape(F.substring_index(piece, "\n", 1)).alias("role"),
        unescape(F.substr(piece, F.length(F.substring_index(piece, "\n", 1)) + 2,
                          F.length(piece) - F.length(F.substring_index(piece, "\n", 1)) - (len(END) + 2))).alias("text")))
