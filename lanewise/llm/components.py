"""Connected components of a graph of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is linked to over any path.

    ``links`` has columns ``a`` and ``b``.  Each turn links the larger neighbours of
    every node, and then the smaller ones, to its smallest neighbour, until only stars
    are left.  Nodes without links to others aren't listed.

    Both sides of each join are shuffled: a broadcast in every turn would gather the
    links in the driver's memory.
    """
    now = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    state = None
    while True:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest.hint("merge"), "a").where("b <> m").select("b", "m").union(lowest.select("a", "m"))
        now = checkpointed(small.where("b <> m").toDF("a", "b").distinct())
        seen = now.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if seen == state:
            return now.toDF("node", "root")
        state = seen
