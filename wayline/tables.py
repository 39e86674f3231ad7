"""Access to the raw input tables by name inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the folder ``base``."""
    return spark.read.parquet(table_path(base, name))
