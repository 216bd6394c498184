"""Connected components of a graph given as links, by alternating stars.

Each round points every node's neighbours to the smallest node around it, first
the larger neighbours, then the smaller ones, until only stars remain. All
links stay in Spark; a round is written to the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.llm.common import stored


def _signature(links: DataFrame) -> tuple:
    # In decimals, for a sum of hashes leaves the range of a long.
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with a link; a component is named by its smallest node.

    ``links`` has ``a`` and ``b``. Links with a null end or from a node to
    itself are ignored.
    """
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    seen, now = None, _signature(links)
    while now != seen and now[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select("b", "least").where("b <> least").toDF("a", "b")
        links = stored(least.toDF("a", "b").unionByName(smaller).distinct(), "links")
        seen, now = now, _signature(links)
    return links.toDF("node", "component").unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
