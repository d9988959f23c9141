"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm.rows import materialise


def _towards_least(edges: DataFrame) -> DataFrame:
    """Links every node's neighbours, and the node itself, to the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("root"))
    return edges.join(least, "a")


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The least node of the component (root) of each linked node (node).

    ``links`` has two columns of nodes of one type.  Stars replace the links in
    alternate steps: first each node hands its larger neighbours to its least
    neighbour, then its smaller ones.  The number of steps grows with the
    logarithm of the number of nodes; every step is a grouping and a join.
    """
    first, second = links.columns
    edges = (links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
             .where("a > b").distinct())
    edges, before = materialise(spark, edges, "links"), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_towards_least(both).where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "root").alias("b")))
        small = _towards_least(large.where("a > b").distinct())
        stars = small.select(F.explode(F.array(F.struct("a", F.col("root").alias("b")),
                                               F.struct(F.col("b").alias("a"),
                                                        F.col("root").alias("b")))).alias("e"))
        edges = materialise(spark, stars.select("e.a", "e.b").where("a > b").distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        before = state
