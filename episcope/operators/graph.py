"""Connected components of a large graph, by alternating star operations.

Each round links every node to the smallest node that it or its neighbours know. The number of
rounds grows with the logarithm of the longest chain, and no component is ever gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episcope.operators.joins import by_shuffle
from episcope.sources.storage import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or else the smaller) neighbours of each node to its smallest one."""
    ends = edges.select("a", "b")
    if larger:
        ends = ends.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ends.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        out = ends.join(by_shuffle(least), "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:  # every edge already points from its larger end to its smaller one
        least = ends.groupBy("a").agg(F.min("b").alias("m"))
        out = ends.join(by_shuffle(least), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        out = out.union(least.select("a", F.col("m").alias("b")))
    return out.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``edges`` (``a``, ``b``) that isn't its own root.

    The root is the smallest node of the component. Self-links, repeated links and links given
    both ways are fine; rows with a null end are ignored. Nodes must be of an ordered type.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(edges.where("a != b").distinct(), "links")
    state = None
    while True:
        mark = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        now = edges.agg(F.count("*"), mark).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        edges = stored(_star(_star(edges, larger=True), larger=False), "links")
