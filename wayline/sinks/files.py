"""File sinks.  Each writes a folder of part files with Spark's writers.

Part files are numbered in partition order, so a globally sorted DataFrame
reads back in order when its parts are concatenated by name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayline.functions.timefuncs import format_utc

def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def unsafe_for_unquoted(df: DataFrame, delimiter: str) -> Column:
    """True when a text value holds the delimiter, a double quote, CR or LF,
    any of which would corrupt an unquoted delimited file."""
    bad = F.lit(False)
    for name in _text_columns(df):
        value = F.coalesce(F.col(name), F.lit(""))
        bad = bad | value.contains(delimiter) | value.contains('"') | value.rlike("[\r\n]")
    return bad


def write_study_file(study: DataFrame, path: str, rejects_path: str | None = None,
                     delimiter: str = "|", session_zone: str = "UTC") -> None:
    """Write study rows as an unquoted delimited file with a header.

    Rows of one uuid are adjacent: the rows are sorted globally by uuid and
    time, which range-partitions them so a busy uuid spans several part
    files in sequence.  ``report_time_utc`` prints with six fraction digits
    and '+00:00'.  Rows with the delimiter, a double quote, CR or LF in a
    text value go to ``rejects_path`` (as JSON lines) instead of the file.
    """
    from wayline.operators.alerts import STUDY_COLUMNS

    order = [c for c in ("uuid", "pub_millis", "line_id") if c in study.columns]
    flagged = study.withColumn("_unsafe", unsafe_for_unquoted(study.select(*STUDY_COLUMNS), delimiter))
    good = flagged.filter(~F.col("_unsafe"))
    rendered = good.select(
        *order, *[format_utc(F.col(c), session_zone).alias(f"_out_{c}") if c == "report_time_utc"
                  else F.col(c).alias(f"_out_{c}") for c in STUDY_COLUMNS]
    ).orderBy(*order).select(*[F.col(f"_out_{c}").alias(c) for c in STUDY_COLUMNS])
    write_with_header_rows(rendered, [STUDY_COLUMNS], path, delimiter=delimiter, quoting=False)
    if rejects_path:
        (flagged.filter(F.col("_unsafe")).drop("_unsafe")
         .write.mode("overwrite").json(rejects_path))


# Quotes inside a value are doubled and nothing else is escaped, so any text comes back unchanged.
_QUOTED_OPTIONS = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n",
                   "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_quoted_file(rows: DataFrame, path: str, delimiter: str = "|",
                      max_rows_per_part: int = 1_000_000) -> None:
    """Write ``rows`` as a delimited file whose text is quoted where needed.

    NULL is written as nothing and empty text as two quotes.  Every part has
    a header and a bounded number of rows, since quoted line breaks make a
    part readable only as a whole.
    """
    (rows.write.mode("overwrite").options(**_QUOTED_OPTIONS, sep=delimiter)
     .option("maxRecordsPerFile", max_rows_per_part).csv(path))


def read_quoted_file(spark: SparkSession, path: str, schema: T.StructType, delimiter: str = "|") -> DataFrame:
    """Read back what ``write_quoted_file`` wrote."""
    # Spark would read two quotes as NULL, so a mark that no text holds stands for empty text.
    empty = uuid.uuid4().hex
    reader = spark.read.options(**_QUOTED_OPTIONS, sep=delimiter, multiLine=True, mode="FAILFAST", emptyValue=empty)
    return reader.schema(schema).csv(path).replace(empty, "")


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as JSON lines (used for reject and quarantine outputs)."""
    df.write.mode(mode).json(path)


def write_duplicates_report(report: DataFrame, path: str) -> None:
    """CSV with header ``line,file_name``: each repeated line and, in the second
    column, the JSON list of its files (a file once per repeat)."""
    rendered = report.select("line", F.to_json("file_names").alias("file_name"))
    write_with_header_rows(rendered, [["line", "file_name"]], path)


def write_text_lines(lines: DataFrame, path: str, column: str = "value") -> None:
    """Write one text line per row from the string column ``column``."""
    lines.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def write_with_header_rows(rows: DataFrame, header_rows: list[list[str]], path: str,
                           order_col: str | None = None, delimiter: str = ",",
                           quoting: bool = True) -> None:
    """CSV text with one or more header rows, written once.

    The header rows form a one-partition DataFrame placed before the data in
    a union, so the first part file holds the headers and the data follow in
    the next part files (sorted by ``order_col`` when given, which
    range-partitions them in order).  No single task gathers the data.
    Without ``quoting`` values are written as they are (callers reject
    values holding the delimiter first).
    """
    spark = rows.sparkSession
    data_cols = [c for c in rows.columns if c != order_col]
    body = rows.orderBy(order_col) if order_col else rows
    options = {"sep": delimiter, "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "emptyValue": ""}
    if quoting:
        options.update(quote='"', escape='"')
    else:
        options.update(quote="", escape="")
    fields = F.struct(*[F.col(c).cast("string") for c in data_cols])
    body = body.select(F.to_csv(fields, options).alias("value"))
    head = spark.createDataFrame([(delimiter.join(r),) for r in header_rows], "value string").coalesce(1)
    head.union(body).write.mode("overwrite").text(path)
