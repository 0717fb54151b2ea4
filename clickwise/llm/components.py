"""Connected components of a graph given by its links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.tables import saved


def _to_least(links: DataFrame, only_larger: bool) -> DataFrame:
    """Relink neighbours of each node ``a`` to the least of them and the node itself."""
    least = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    least = least.select("node", F.least("least", "node").alias("least"))
    joined = links.join(least, F.col("a") == F.col("node"))
    if only_larger:
        joined = joined.where("b > a")
        return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    own = least.select(F.col("node").alias("a"), F.col("least").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(own).where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it is linked with over any path.

    ``links`` has columns ``a`` and ``b``.  Each round relinks every node's larger
    neighbours, then its smaller ones, to the least of them, until every component is a
    star around its least node.  That takes a number of rounds that grows with the
    logarithm of the graph's size.  Rounds are saved, so lineage stays short.
    """
    stars = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    state = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars = saved(_to_least(_to_least(both, True), False), "links")
    centres = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)
