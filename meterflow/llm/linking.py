"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.storage import new_folder


def written(df: DataFrame, purpose: str) -> DataFrame:
    """df, written to the shared folder and read back: computed once, and there for every later task."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that has a link to another; component is its smallest reachable node.

    Every round points each node's larger neighbours, then each node itself and
    its smaller neighbours, at the smallest node among them, until all links
    lead from a node to its component. Rounds grow with the logarithm of the
    longest path. Each round's minima are aggregated before they are joined
    back, so a node with very many links is never gathered in one task.
    """
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    links, state = written(links, "links"), None
    while True:
        both = links.union(links.select("b", "a").toDF("a", "b"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.where("a > least")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        down = links.join(least, "a")
        links = down.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least).distinct()
        links = written(links, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        state = now
