"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.common import cut


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return ``node, component`` for every linked node; ``component`` is the smallest node id reachable.

    Alternates two steps until nothing changes. First every node hands its
    larger neighbours to its smallest neighbour, then its smaller ones. The link
    table never grows, and it ends as one star around each smallest node. Each
    round is written to the shared checkpoint folder. Repeated links, links in
    both directions and links of a node to itself are allowed.
    """
    links = cut(links.where(F.col(a) != F.col(b))
                .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select("node", F.col("to").alias("component")).union(
                links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())
        seen = state
        both = links.union(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        lowest = both.groupBy("node").agg(F.least("node", F.min("to")).alias("low"))
        outward = (both.join(lowest, "node").where(F.col("to") > F.col("node"))
                   .select(F.col("to").alias("node"), F.col("low").alias("to")).distinct())
        lowest = outward.groupBy("node").agg(F.min("to").alias("low"))
        inward = outward.join(lowest, "node")
        links = cut(inward.where(F.col("to") != F.col("low")).select(F.col("to").alias("node"), F.col("low").alias("to"))
                    .union(lowest.select("node", F.col("low").alias("to"))).distinct())
