"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.tables import Workspace


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it is connected to, ``root``, for each node of ``links`` (a, b) that isn't its own root.

    Alternates two steps until no link changes: each node links its larger
    neighbours, then its smaller ones, to the smallest node among them. Trees
    shrink to stars in a few passes whose number grows with the logarithm of
    the longest chain. Minima are aggregated before the join back, so a node
    with very many neighbours is never gathered in one task.
    """
    work = Workspace(links.sparkSession)
    links = work.store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    state = None
    while True:
        both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = work.store(_to_smallest(both, both.where("b > a")))
        links = work.store(_to_smallest(links, links, own=True))
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        work.keep_only_last()


def _to_smallest(neighbours: DataFrame, moved: DataFrame, own: bool = False) -> DataFrame:
    """Link the ``moved`` neighbours of each node to the smallest of its neighbours and itself."""
    smallest = neighbours.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    linked = moved.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    if own:
        linked = linked.unionAll(smallest.select("a", F.col("low").alias("b")))
    return linked.where("a <> b").distinct()
