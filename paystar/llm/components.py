"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.llm.storage import stored


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest reachable node (``root``) of each ``node`` of ``links`` (columns a, b: long).

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest node it knows. Each step is one
    aggregation and one join, and the number of steps grows with the logarithm of
    the graph. Nodes without links are not listed.
    """
    edges = stored(spark, links.filter("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        own = lowest.filter("low < a").select("a", F.col("low").alias("b"))
        edges = stored(spark, larger.union(own).distinct(), "links")
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        smaller = edges.join(lowest, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(spark, smaller.union(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    found = edges.groupBy("a").agg(F.min("b").alias("root")).withColumnRenamed("a", "node")
    return found.union(edges.select("b", "b").distinct().toDF("node", "root")).groupBy("node").agg(
        F.min("root").alias("root"))
