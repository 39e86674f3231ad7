"""Snapshot archives: one JSON feed document per object, keyed by
``ST/YYYY-MM-DD/ST_YYYY-MM-DD_HH-MM-SS.json``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Object key from the last three path segments of a stored file.
_KEY_OF_PATH = r"([^/]+/[^/]+/[^/]+)$"


def object_key_of_path(path: Column) -> Column:
    """Archive object key (state/date/file) of a file path or URI."""
    return F.regexp_extract(F.url_decode(path), _KEY_OF_PATH, 1)


def scan_snapshot_documents(spark: SparkSession, root: str) -> DataFrame:
    """Read every document under an archive folder: ``object_key, body``.

    Each file is one document, read whole; ``recursiveFileLookup`` walks the
    bare ``ST/date/`` layout.  The body is parsed later with an explicit
    schema (see ``wayline.operators.snapshots``).
    """
    docs = spark.read.option("recursiveFileLookup", "true").text(root, wholetext=True)
    return docs.select(
        object_key_of_path(F.col("_metadata.file_path")).alias("object_key"),
        F.col("value").alias("body"),
    )


def list_archive_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """List archived objects with their byte size, without reading content.

    Returns ``object_key, size_bytes, modified`` for keys starting with
    ``prefix``; the ``binaryFile`` source skips file content when only the
    path and length are selected.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(root).select("path", "length", "modificationTime"))
    listed = files.select(
        object_key_of_path(F.col("path")).alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified"),
    )
    return listed.filter(F.col("object_key").startswith(prefix)) if prefix else listed
