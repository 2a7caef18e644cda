"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairwatch.llm.stored import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (a, b: long), the smallest node that it is connected to.

    Every round gives a node the smallest label among its neighbours and then the label of
    that label, so paths shorten by half or more.  Each round is written to the shared
    checkpoint folder, which keeps plans short and survives lost executors.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.min("b").alias("near"))
                    .select(F.col("a").alias("node"), F.least("a", "near").alias("label")), "labels")
    while True:
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near")))
        nearer = (labels.join(near, F.col("node") == F.col("a"))
                  .select("node", F.col("label").alias("old"), F.least("label", "near").alias("label")))
        ahead = labels.select(F.col("node").alias("via"), F.col("label").alias("next"))
        labels = stored(nearer.join(ahead, F.col("label") == F.col("via"))
                        .select("node", F.least("label", "next").alias("label"),
                                (F.least("label", "next") < F.col("old")).alias("changed")), "labels")
        changed = labels.where("changed").limit(1).count()
        labels = labels.select("node", "label")
        if not changed:
            return labels
