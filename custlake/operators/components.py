"""Connected components of a graph whose links do not fit one machine.

Alternating star steps (large-star, then small-star) move every link towards
the smallest node of its component.  A step needs only the smallest neighbour
of each node, which Spark pre-aggregates before the shuffle; those minima are
written to a table first, so the join that follows them has plain shuffles on
both sides and adaptive execution can split a node that holds many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlake.session import stored


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two columns of one orderable type.  Returns ``node`` and
    ``component``; links with a null end and nodes linked only to themselves
    do not appear.
    """
    stars = stored(
        links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
        .distinct(), "links")
    before = None
    while (now := _digest(stars)) != before:
        before = now
        stars = _small_star(_large_star(stars))
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        stars.select("low", "low").distinct())


def _digest(stars: DataFrame) -> tuple:
    return tuple(stars.agg(
        F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def _large_star(stars: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = stars.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
        stars.select("low", "high"))
    least = stored(both.groupBy("node").agg(F.min("other").alias("least")), "stars")
    return stored(
        both.join(least, "node").where(F.col("other") > F.col("node"))
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct(),
        "links")


def _small_star(stars: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = stored(stars.groupBy("high").agg(F.min("low").alias("least")), "stars")
    joined = stars.join(least, "high")
    moved = joined.where(F.col("low") != F.col("least")).select(
        F.col("low").alias("high"), F.col("least").alias("low"))
    return stored(moved.union(least.select("high", "least")).distinct(), "links")
