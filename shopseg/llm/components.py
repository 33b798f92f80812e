"""Connected components of a table of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopseg.sources.storage import materialize


def _nearest(links: DataFrame) -> DataFrame:
    """The smallest node among each node and its neighbours."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    """Move each node's larger neighbours to its smallest neighbour."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.join(_nearest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Move each node and its smaller neighbours to the smallest of them."""
    moved = links.join(_nearest(links), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    own = _nearest(links).select("a", F.col("low").alias("b"))
    return moved.unionAll(own).where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, of every node with a link to another.

    ``links`` has two long columns ``a`` and ``b`` in any direction; null ends
    and loops are ignored.  Every round is written to the shared folder.  Rounds
    grow with the logarithm of the number of nodes; they end once nothing moves.
    """
    now = materialize(
        links.toDF("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = None
    while True:
        found = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
                now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        state = found
        now = materialize(_small_star(_large_star(now)), "links")
