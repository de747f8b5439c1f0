"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.common import materialize


def components(edges: DataFrame) -> DataFrame:
    """Rows of (id, component) for every node of the edges (a, b): the smallest node reachable from it.

    Alternates large-star and small-star steps, which join each node's neighbours to its smallest one, until
    every node that points to another has no other edge.  Each step is an aggregate and a join, so no group is
    ever held in one task, and each round is written to the checkpoint folder.
    """
    stars = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while _unsettled(stars):
        both = stars.union(stars.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = materialize(small.union(low).distinct())
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())


def _unsettled(stars: DataFrame) -> bool:
    """Whether some node both points to another and has a further edge."""
    ends = stars.select("a", F.lit(1).alias("out")).union(stars.select("b", F.lit(0)))
    nodes = ends.groupBy("a").agg(F.max("out").alias("out"), F.count("*").alias("edges"))
    return nodes.where("out = 1 and edges > 1").count() > 0
