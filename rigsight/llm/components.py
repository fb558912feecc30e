"""Connected components of a link table, as Spark joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigsight.session import stored


def _hang_on_minimum(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    lowest = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("low"))
    return (
        both.where("dst > src").join(lowest, "src")
        .select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    )


def _contract(links: DataFrame) -> DataFrame:
    """Tie every smaller neighbour of a node, and the node, to the smallest of them."""
    lowest = links.groupBy("src").agg(F.min("dst").alias("low"))
    moved = links.join(lowest, "src").where("dst <> low").select(
        F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.unionByName(lowest.withColumnRenamed("low", "dst")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, component) for each node of ``links`` (src, dst).

    The component is the smallest node that links reach.  The two steps alternate
    until every node hangs directly on its smallest one; a graph of n nodes takes
    about log(n) squared rounds at most, usually three or four.  Each round is written to the shared
    folder, so a lost executor costs one round and not the whole loop.  Links with a
    null end, and a node's links to itself, are ignored.
    """
    links = stored(
        links.where("src <> dst").select(
            F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(),
        "links",
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(
                links.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct())
        before = state
        links = stored(_contract(_hang_on_minimum(links)), "links")
