"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecast.llm.scratch import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has the node ids ``a`` and ``b``; links with a null end and links
    of a node to itself say nothing and are ignored. Returns node and component
    for every node with a link.

    Two steps alternate until nothing changes. In the first, a node links its
    larger neighbours to the smallest one it knows; in the second, its smaller
    neighbours and itself. Long chains so shrink by halves instead of by single
    links. Each round is checkpointed, which keeps plans short and lets a lost
    executor's part be read again.
    """
    ends = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    pairs = checkpointed(links.where(F.col("a") != F.col("b")).select(*ends).distinct())
    state = None
    while state != (state := _state(pairs)):
        both = pairs.union(pairs.select("v", "u"))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        pairs = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = pairs.groupBy("u").agg(F.min("v").alias("m"))
        below = pairs.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = checkpointed(below.union(smallest).distinct())
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())
