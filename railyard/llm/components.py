"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.llm.text import staged


def connected(links: DataFrame) -> DataFrame:
    """node and component, a node that stands for all it is linked to directly
    or not, for every node that has a link (columns a and b).

    Each round merges every node into its smallest neighbour and keeps only the
    links between different merged nodes, so a star takes one round and the
    links left shrink by a constant share, as long as node numbers don't follow
    the links.  Smallest neighbours are partial minima, so a node with very
    many links is spread over the tasks."""
    edges = links.where("a <> b").select("a", "b")
    labels = None
    while True:
        both = edges.union(edges.select("b", "a"))
        parents = staged(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("parent")), "parents")
        if labels is None:
            labels = parents
        else:
            further = parents.select(F.col("node").alias("component"), F.col("parent").alias("further"))
            labels = labels.join(further, "component", "left").select("node", F.coalesce("further", "component").alias("component"))
        labels = labels.withColumnRenamed("parent", "component")
        a, b = (parents.select(F.col("node").alias(end), F.col("parent").alias(f"{end}_parent")) for end in "ab")
        merged = edges.join(a, "a").join(b, "b").where("a_parent <> b_parent")
        edges = staged(merged.select(F.least("a_parent", "b_parent").alias("a"), F.greatest("a_parent", "b_parent").alias("b")).distinct(), "links")
        if edges.isEmpty():
            return labels
