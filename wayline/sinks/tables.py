"""Catalog table sink: create or replace a table from a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame


def replace_table(df: DataFrame, table_name: str, replace: bool = True,
                  partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    """Write ``df`` as the catalog table ``table_name``.

    With ``replace`` an existing table is dropped and rewritten (a rerun never
    appends); without it an existing table makes the write fail.
    """
    writer = df.write.format(fmt).mode("overwrite" if replace else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table_name)
