"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """node, component: the smallest node reachable from each node of the links (a, b).

    Each step gives a node the least label among its neighbours and then the label of that label, so
    the number of steps grows with the logarithm of the longest path.  Only aggregates and joins
    run; a node with very many links is combined before it is shuffled.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        hooked = labels.join(near, labels.node == near.a).select("node", F.least("component", "near").alias("component"))
        root = hooked.select(F.col("node").alias("component"), F.col("component").alias("root"))
        after = stored(hooked.join(root, "component").select("node", F.col("root").alias("component")), "labels")
        if after.join(labels, ["node", "component"], "left_anti").isEmpty():
            return after
        labels = after
