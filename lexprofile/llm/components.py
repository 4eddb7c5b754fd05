"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexprofile.session import stage_table


def _least_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its least node.

    Alternates two steps until nothing changes: each node's larger neighbours
    are linked to its least neighbour, then the same with its smaller ones.
    Both keep the components and never add links, and chains shorten by half
    or more each time, so the number of passes grows with the logarithm of the
    longest chain.  A node with very many links only passes through sums and
    joins on its links, which Spark can split.  The links are stored after
    every pass.  No links give no rows; links of a node to itself, repeated links and nulls
    are passed over.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs, state = stage_table(pairs.distinct(), "links"), None
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _least_neighbours(both).withColumn("least", F.least("a", "least"))
        larger = (
            both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        )
        smaller = larger.where("a <> b").distinct()
        least = _least_neighbours(smaller)
        joined = smaller.join(least, "a")
        shorter = (
            joined.select(F.explode(F.array(F.struct("b", "least"), F.struct(F.col("a").alias("b"), "least"))).alias("p"))
            .select(F.col("p.b").alias("a"), F.col("p.least").alias("b"))
            .where("a <> b")
            .distinct()
        )
        pairs = stage_table(shorter, "links")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = pairs.select(F.col("b").alias("node")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
