"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for each node of ``links`` (a, b): the least node that it reaches.

    Each round gives a node the least label among itself and its neighbours and then follows
    that label to its own label, so the rounds grow with the logarithm of the longest path.
    Every round is stored, so a lost executor costs one round at most. No links, no rows.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct(), "links")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("root")), "labels")
    while True:
        near = (both.join(labels, both["b"] == labels["node"])
                .select(F.col("a").alias("node"), "root").union(labels)
                .groupBy("node").agg(F.min("root").alias("root")))
        ahead = labels.select(F.col("node").alias("root"), F.col("root").alias("next"))
        old = labels.select("node", F.col("root").alias("old"))
        new = materialize(near.join(ahead, "root", "left").join(old, "node")
                          .select("node", F.least("root", "next").alias("root"), "old"), "labels")
        labels = new.select("node", "root")
        if new.filter("root <> old").isEmpty():
            return labels
