"""Connected components of an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlens.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for every node of ``edges`` (columns a, b).

    Alternates two star steps: every node's larger neighbours move to its
    smallest neighbour, then its smaller neighbours do.  Chains halve, so the
    rounds grow with the logarithm of the longest chain and there is no limit
    on them.  Both steps are grouped minima and joins, which combine on the map
    side and split under skew.  NULL ends and loops are ignored, except that a
    node with only a loop is still listed.
    """
    shared_dir(edges.sparkSession)
    given = edges.select("a", "b").filter(F.col("a").isNotNull() & F.col("b").isNotNull())
    links = (given.filter(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())

    def mark(rows: DataFrame):
        return rows.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()

    before, now = None, mark(links)
    while now != before:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        links = (both.join(lowest, "a").filter(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        links = (links.join(lowest, "a").filter(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.withColumnRenamed("low", "b")).distinct().checkpoint())
        before, now = now, mark(links)
    tied = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    nodes = given.select(F.col("a").alias("node")).unionByName(given.select(F.col("b").alias("node"))).distinct()
    return nodes.join(tied, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
