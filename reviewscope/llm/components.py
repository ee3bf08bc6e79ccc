"""Connected components of a link table, by rounds of star-shaped rewiring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.llm.tables import stored


def _to_least_neighbour(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the least node next to it."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    both = both.toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    return both.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))


def _to_least_below(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    below = links.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return below.unionByName(least.toDF("high", "low"))


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every linked node but each component's smallest, which names it.

    ``links`` has the integer columns ``a`` and ``b``; nulls and links of a node
    to itself are ignored. Every round is written out. The number of rounds
    grows with the logarithm of the largest component's size.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    seen = None
    while True:
        links = stored(links, "components")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(20)"))).first()
        if state == seen or not state[0]:
            return links.toDF("node", "component")
        seen = state
        links = _to_least_below(stored(_to_least_neighbour(links).distinct(), "components")).distinct()
