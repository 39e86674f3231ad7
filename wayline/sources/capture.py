"""Capture folders: text files holding one JSON alert per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.sources.text import numbered_lines

# Capture files up to this size are read as one value.
WHOLE_FILE_BYTES = 16 * 1024 * 1024


def scan_capture_lines(spark: SparkSession, folder: str, line_numbers: bool = True,
                       ignore_corrupt_files: bool = False, recursive: bool = False,
                       whole_file_bytes: int = WHOLE_FILE_BYTES) -> DataFrame:
    """Read every line of every file in ``folder``.

    Returns ``file_path, file_name, line_no, line``.  With ``line_numbers``
    lines are numbered from 1 in each file: files of up to ``whole_file_bytes``,
    as capture files usually are, are read whole and split, which needs no
    shuffle; larger ones are read in blocks by several tasks.  Without it lines
    are read by Spark's splittable line reader and ``line_no`` is NULL.  A trailing line
    break does not add an empty last line.  Unreadable files are skipped when
    ``ignore_corrupt_files`` is set.
    """
    reader = spark.read.option("ignoreCorruptFiles", str(ignore_corrupt_files).lower())
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if not line_numbers:
        return reader.text(folder).select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_name").alias("file_name"),
            F.lit(None).cast("int").alias("line_no"),
            F.col("value").alias("line"),
        )
    small = F.col("_metadata.file_size") <= whole_file_bytes
    files = reader.text(folder, wholetext=True).where(small).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.split(F.col("value"), "\n").alias("_lines"),
    )
    exploded = files.select(
        "file_path", "file_name", F.size("_lines").alias("_n"),
        F.posexplode("_lines").alias("_pos", "line"),
    )
    last_empty = (F.col("_pos") == F.col("_n") - 1) & (F.col("line") == "")
    return exploded.filter(~last_empty).select(
        "file_path", "file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "line"
    ).unionByName(numbered_lines(reader.text(folder, wholetext=False, lineSep="\n").where(~small)))


def count_input_files(spark: SparkSession, folder: str, recursive: bool = True) -> int:
    """Number of files under ``folder``, empty files included."""
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return len(reader.text(folder).inputFiles())
