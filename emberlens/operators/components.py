"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlens.session import stored


def _hang(pairs: DataFrame, smaller_only: bool) -> DataFrame:
    """Link the neighbours of each node to the least node among them and itself.

    With ``smaller_only`` these are the smaller neighbours and the node itself, otherwise the greater ones.
    """
    least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = pairs.join(least, "a")
    if smaller_only:
        moved = joined.where("b < a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The least node ``root`` that each ``node`` of the links (``a``, ``b``) can reach.

    Nodes are numbers; those without a link to another node are left out. Each
    round hangs neighbours under ever smaller nodes, first greater neighbours
    and then smaller ones, until every node hangs under its root. Even long
    chains take few rounds, and a hub's links are never gathered: they are
    reduced to their least node first. Each round's links are stored.
    """
    both = lambda df: df.unionByName(df.select(F.col("b").alias("a"), F.col("a").alias("b")))
    now, seen = stored(links.select("a", "b").where("a <> b").distinct(), "links"), None
    while True:
        greater = _hang(both(now), smaller_only=False)
        now = stored(_hang(greater, smaller_only=True), "links")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
        seen = state
