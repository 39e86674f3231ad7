"""Plan helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayline.functions.text import strip_ws


def bind(df: DataFrame, name: str, expr: Column, keep: list[str] | None = None) -> DataFrame:
    """Add ``expr`` as the column ``name``, evaluated once per row.

    When a projection only extracts fields or items from an expression (a
    parsed JSON struct, a split line), the optimizer may copy the expression
    into every extraction, parsing the same text once per field.  Producing
    the value through a one-element ``explode`` makes it a real column that
    later projections read instead of recomputing.  A NULL value stays NULL.
    """
    cols = keep if keep is not None else df.columns
    return df.select(*cols, F.explode(F.array(expr)).alias(name))


def bind_json_object(df: DataFrame, name: str, text: Column, schema: T.StructType,
                     keep: list[str] | None = None) -> DataFrame:
    """Add ``text``, parsed once per row as one JSON object, as the column ``name``.

    The result is NULL unless the whole text is a single object: text after
    it, a second object or single quotes make it unreadable.  A value that is
    not of its field's type is NULL and leaves the other fields alone.
    """
    staged = bind(df, name, strip_ws(text), keep)
    trimmed = F.col(name)
    listed = F.when(trimmed.startswith("{") & trimmed.endswith("}"), F.concat(F.lit("["), trimmed, F.lit("]")))
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    staged = bind(staged, name, F.from_json(listed, T.ArrayType(schema), options), staged.columns[:-1])
    return staged.withColumn(name, F.when(F.size(name) == 1, F.get(name, 0)))


def json_number(text: Column) -> Column:
    """``text`` as a double where it has the form of a JSON number, else NULL."""
    return F.when(text.rlike(r"^-?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?\z"), text.try_cast("double"))
