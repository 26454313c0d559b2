"""Connected components of a graph given as a table of links, by rounds of joins.

Alternates two star contractions until nothing changes: every node hands its larger
neighbours, then its smaller ones, to the smallest node it knows. The number of rounds grows
with the logarithm of the longest chain. Each round is a grouped minimum (combined before the
shuffle) and a join that Spark can split when one node has a large share of the links; no
component is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.tables import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Relink each node ``u``'s neighbours ``v`` (the larger or the smaller ones) to the least."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    if larger:
        least = least.select("u", F.least("u", "m").alias("m"))
        return links.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    moved = links.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v")))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component`` (its smallest member) for every node that has a link.

    Links may repeat, point either way or join a node to itself; links with a null end are
    ignored. The smallest node of a component is listed too.
    """
    u, v = F.greatest(left, right), F.least(left, right)
    stars = links.where(F.col(left).isNotNull() & F.col(right).isNotNull()).select(
        u.alias("u"), v.alias("v")).where("u <> v").distinct()
    stars = stored(stars, "components")
    seen = _fingerprint(stars)
    while seen[0]:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        stars = stored(_star(_star(both, True).distinct(), False).distinct(), "components")
        now = _fingerprint(stars)
        if now == seen:
            break
        seen = now
    roots = stars.select(F.col("v").alias("node")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
