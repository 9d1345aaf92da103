"""Connected groups of linked ids, found by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from craftmart.sources import tables


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each id's neighbours (only its larger ones, or its smaller ones and itself) to its smallest neighbour."""
    if larger:
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = both.join(least, "a")
    if larger:
        return joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            least.where(F.col("low") < F.col("a")).select("a", F.col("low").alias("b"))).distinct()
    return joined.where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
        least.select("a", F.col("low").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``id, group`` for every id in ``links`` (``a, b``): the smallest id that a chain of links reaches.

    Large-star and small-star steps alternate until every id points at its group's smallest.  Each round
    shortens chains to about half, and each step moves at most one row per link.
    """
    edges = tables.reliable_checkpoint(links.where("a != b").select("a", "b").distinct())
    before = None
    while True:
        edges = tables.reliable_checkpoint(_star(_star(edges, True), False))
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("group")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("group")).distinct())
        before = now
