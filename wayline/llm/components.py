"""Connected components of a link table, by joins that shrink it to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.llm.corpus import stored


def _checksum(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
    return tuple(row)


def component_roots(links: DataFrame) -> DataFrame:
    """For each linked node its component's smallest node, as (node, root).

    ``links`` has the columns ``a`` and ``b``; nodes without links are absent.
    Each pass links every node's larger neighbours to its smallest one, then
    its smaller neighbours too, until nothing changes; the number of passes
    grows with the logarithm of the longest chain.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _checksum(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        links = stored(small)
        last, state = state, _checksum(links)
        if state == last:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
