"""Connected parts of a graph, by joins that shrink it to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.operators.storage import Rounds


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def least_connected(links: DataFrame) -> DataFrame:
    """For each linked node the least node of its connected part, as (node, root).

    ``links`` has the columns ``a`` and ``b``, of any type that has an order;
    nodes without links to others are absent.  Each pass links every node's
    larger neighbours to its least one, then its smaller neighbours too, until
    nothing changes.  The number of passes grows with the logarithm of the
    longest chain.
    """
    rounds = Rounds(links.sparkSession)
    links = rounds.keep(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, state = None, _state(links)
    while state[0] and state != before:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = rounds.keep(smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        before, state = state, _state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
