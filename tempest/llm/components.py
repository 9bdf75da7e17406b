"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.llm.tables import save_table


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("low"))
    return (both.join(lowest, "u").where("v > u")
            .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
    joined = edges.join(lowest, "u")
    return (joined.select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
            .where("u != v").distinct())


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component) for every node that has an edge; component is its smallest member.

    ``edges`` has two bigint columns ``u`` and ``v`` in any order; loops and
    repeated edges are allowed. Alternates large-star and small-star steps
    until every node points straight at its smallest member, which takes a
    number of steps that grows with the logarithm of the graph. Only two
    numbers per step reach the driver.
    """
    current = save_table(spark, edges.where("u != v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    seen = None
    while True:
        digest = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if digest == seen or not digest[0]:
            break
        seen = digest
        current = save_table(spark, _small_star(_large_star(current)), "edges")
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
