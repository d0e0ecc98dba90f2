"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum("b")).first())


def components(links: DataFrame) -> DataFrame:
    """Every node of ``links`` (a, b) that is not the smallest of its component: id and component.

    Each round ties all larger neighbours of a node to its smallest one, then the node itself and its smaller
    neighbours, until only stars around the smallest nodes remain. Every round is checkpointed. Minima are
    aggregated before they are joined back, so the centre of a large star is no hot group.
    """
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    stars = stars.checkpoint()
    before = None
    while (now := _state(stars)) != before:
        before = now
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = small.union(lowest).distinct().checkpoint()
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component"))
