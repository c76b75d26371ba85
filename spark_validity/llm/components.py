"""Connected components of a table of links, by joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_validity.llm.staging import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``links`` (a, b); component is the smallest node reachable.

    Star contraction: all larger neighbours of a node move to its smallest
    neighbour, then all smaller ones do.  Each step keeps what is connected and
    the number of links does not grow, so a node with very many links costs no
    more than its links.  Ends when every node hangs on its component's smallest.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u <> v").distinct(), "links")
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.filter("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = stored(large.filter("u <> v").distinct(), "links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m").alias("v")))
        edges = stored(small.filter("u <> v").distinct(), "links")
        # done when no node hangs on another one that hangs on a third, and none on two
        hanging = edges.groupBy("u").agg(F.count("*").alias("n"))
        tops = edges.select(F.col("v").alias("u")).distinct()
        if hanging.filter("n > 1").isEmpty() and hanging.join(tops, "u", "left_semi").isEmpty():
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
