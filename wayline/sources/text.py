"""Delimited and fixed-width text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A field separator that does not occur in text records, so that the CSV
# reader returns each whole line as one value.
_LINE_SEPARATOR_SENTINEL = "\u0000\u0001\u0002"


def scan_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read text lines in any encoding: ``file_name, line``.

    Spark's text source decodes only UTF-8; the CSV reader decodes any
    charset, so it is used with quoting off and a separator that never
    occurs.  Fixed-width files are single-byte (ISO-8859-1), so one character
    is one byte.
    """
    if encoding.upper().replace("_", "-") in ("UTF-8", "UTF8"):
        lines = spark.read.text(path).withColumnRenamed("value", "line")
    else:
        lines = (spark.read.option("encoding", encoding).option("sep", _LINE_SEPARATOR_SENTINEL)
                 .option("quote", "").option("escape", "").option("comment", "")
                 .option("ignoreLeadingWhiteSpace", "false")
                 .option("ignoreTrailingWhiteSpace", "false")
                 .schema("line string").csv(path))
    return lines.select(F.col("_metadata.file_name").alias("file_name"), "line")


def scan_delimited(spark: SparkSession, path: str, first_row: int = 2) -> DataFrame:
    """Read comma-, tab- or pipe-delimited files line by line.

    Returns ``file_name, line_no, line`` with line numbers per file.  Lines
    before ``first_row`` (the header when it is 2) are dropped.  Splitting and
    type checks are done by ``wayline.operators.validation``.

    A large file is read in blocks by several tasks.
    """
    lines = numbered_lines(spark.read.text(path, lineSep="\n"))
    return lines.select("file_name", "line_no", F.regexp_replace("line", r"\r\z", "").alias("line")).filter(F.col("line_no") >= first_row)


def numbered_lines(text: DataFrame) -> DataFrame:
    """Lines of a text source as ``file_path, file_name, line_no, line``, numbered from 1 in each file.

    The lines of each block of a file are counted first; a line's number is its
    place in the block plus the lines of the blocks before it.
    """
    lines = text.select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_row"), F.col("value").alias("line"))
    before = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("file_path", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
              .select("file_path", "_block", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1)
                      .alias("_shift")))
    return lines.join(blocks, ["file_path", "_block"]).select(
        "file_path", "file_name", (F.col("_row") + F.col("_shift")).cast("int").alias("line_no"), "line")
