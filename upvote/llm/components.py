"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upvote.llm.rows import free_shuffle_files, persisted


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest node reachable from every node of an edge.

    Each round points every node's larger neighbours, then its smaller ones, at
    the smallest node it can see; rounds grow with the logarithm of the
    graph's size and end when the edges stop changing.  A node with very many
    neighbours is only aggregated and joined on, never gathered in one task.

    Returns ``node`` and ``component``, one row per node.  Null ends are
    ignored, and so are repeated edges; an edge from a node to itself gives
    that node its own component.  No edges give no rows.
    """
    known = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    pairs = persisted(known.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    while True:
        both = pairs.where("u <> v").union(pairs.where("u <> v").select("v", "u").toDF("u", "v"))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(pairs.where("u = v")).distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u")
        pairs = persisted(small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                          .union(lowest.select("u", F.col("m").alias("v"))).distinct())
        free_shuffle_files(pairs.sparkSession)
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return pairs.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
