"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``links`` (columns a and b); a component has its smallest node's id.

    Each round hangs every node's larger neighbours, then its smaller ones, on
    the smallest node around it, until only stars are left. Only minima are
    gathered by node, so a node with very many links does not burden one task.
    """

    def hang(pairs: DataFrame, which: str) -> DataFrame:
        least = pairs.groupBy("a").agg(F.min("b").alias("least"))
        near = pairs.join(least, "a").withColumn("least", F.least("a", "least"))
        if which == "larger":
            moved = near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            moved = near.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(near.select("a", F.col("least").alias("b")))
        return moved.where("a != b").distinct()

    mark = lambda t: tuple(t.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    stars = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, now = None, mark(stars)
    while now != before:
        both = stars.unionAll(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars = stored(hang(hang(both, "larger"), "smaller"), "links")
        before, now = now, mark(stars)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
