"""Expressions and storage shared by the text-corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.operators.storage import stored

__all__ = ["WHITESPACE", "hashed_sample", "lower_ascii", "split_words", "stored"]

WHITESPACE = " \t\n\x0b\x0c\r"


def hashed_sample(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """At most ``size`` rows of ``df``, chosen by a hash of ``keys`` that should tell rows apart.

    Only about as many rows as are wanted pass the hash limit, so ordering
    them stays cheap however many partitions there are.
    """
    count = df.count()
    chance = F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)
    spare = size + 6 * size ** 0.5 + 20
    return (df.withColumn("_chance", chance).where(F.col("_chance") <= spare / max(count, 1))
            .orderBy("_chance", *keys).limit(size).drop("_chance"))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())


def split_words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; NULL has none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITESPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, "[ \\t-\\r]+", -1))
