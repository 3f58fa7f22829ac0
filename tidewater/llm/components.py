"""Connected components of a graph of links, as joins and aggregations.

Every round ties each node's larger neighbours to its smallest one, then each
node and its smaller neighbours to the smallest of those. Links turn into stars
around the components' smallest nodes within a number of rounds that grows with
the logarithm of the graph's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.scratch import written


def in_stars(links: DataFrame) -> bool:
    """Whether every node is either a centre or linked to exactly one centre. links: (centre a, node b)."""
    ends = links.select(F.col("a").alias("id"), F.lit(0).alias("outer")).unionByName(links.select(F.col("b").alias("id"), F.lit(1).alias("outer")))
    roles = ends.groupBy("id").agg(F.sum("outer").alias("outer"), F.count("*").alias("ends"))
    return roles.where("outer > 1 OR (outer = 1 AND ends > 1)").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every linked node; component is its smallest node. links: a and b, in any order."""
    now = written(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    while not in_stars(now):
        both = now.select("a", "b").unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(smallest, "a").select(F.col("m").alias("a"), "b")
        least = large.groupBy("b").agg(F.min("a").alias("m"))
        small = large.join(least, "b").where("a <> m").select(F.col("m").alias("a"), F.col("a").alias("b"))
        now = written(small.unionByName(least.select(F.col("m").alias("a"), "b")).distinct(), "links")
    return now.select(F.col("b").alias("id"), F.col("a").alias("component")).unionByName(
        now.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct())
