"""Connected components of a link table, on DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.sources.storage import cut_lineage


def _nearest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node that has a link.

    ``links`` has two columns of node ids.  Two steps repeat until nothing
    changes: each node passes the smallest id among its neighbours to its
    larger neighbours, then to its smaller ones.  Neighbours only meet in a
    minimum and in joins, so a node with very many links is no burden.
    """
    pairs = links.toDF("a", "b").where("a <> b")
    stars = cut_lineage(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _nearest(both).select("a", F.least("a", "least").alias("least"))
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        down = up.join(_nearest(up), "a")
        stars = cut_lineage(down.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                            .unionByName(down.select("a", F.col("least").alias("b"))).distinct())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.toDF("node", "component").unionByName(roots)
