"""Field specifications and their enforcement on text fields.

A field spec is an ordered list of (name, type, nullable).  Enforcement casts
each text field to its declared type and lists every violated check, in a
single projection: rows with an empty violation list are valid, the others
go to a reject output.  valid rows + rejected rows = input rows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.operators.common import bind

# Inclusive ranges of the integer types of the specs.
INT_RANGES = {
    "tinyint": (0, 255),
    "smallint": (-32768, 32767),
    "int": (-2147483648, 2147483647),
    "bigint": (-9223372036854775808, 9223372036854775807),
}

# Spark type that holds each declared type.
SPARK_TYPES = {"tinyint": "smallint", "smallint": "smallint", "int": "int", "bigint": "bigint",
               "bit": "boolean", "float": "double"}


@dataclass(frozen=True)
class Field:
    name: str
    kind: str            # tinyint, smallint, int, bigint, decimal, bit, float, text
    nullable: bool = False
    length: int | None = None      # text: maximum characters
    precision: int | None = None   # decimal
    scale: int | None = None       # decimal

    @property
    def spark_type(self) -> str:
        if self.kind == "decimal":
            return f"decimal({self.precision},{self.scale})"
        if self.kind == "text":
            return "string"
        return SPARK_TYPES[self.kind]


def parse_spec(text: str) -> list[Field]:
    """Parse 'NAME type, NAME type NULL, ...' with types tinyint, smallint, int,
    bigint, bit, float, decimal(p,s), varchar(n), nvarchar(n)."""
    fields = []
    items = re.split(r",(?![^()]*\))", text.replace("\n", " "))
    for item in (p.strip() for p in items if p.strip()):
        parts = item.split()
        name, kind = parts[0], parts[1].lower()
        nullable = len(parts) > 2 and parts[2].upper() == "NULL"
        m = re.fullmatch(r"n?varchar\((\d+)\)", kind)
        if m:
            fields.append(Field(name, "text", nullable, length=int(m.group(1))))
            continue
        m = re.fullmatch(r"decimal\((\d+),(\d+)\)", kind)
        if m:
            fields.append(Field(name, "decimal", nullable, precision=int(m.group(1)),
                                scale=int(m.group(2))))
            continue
        fields.append(Field(name, kind, nullable))
    return fields


# \z is the end of the text; $ would also match before a final line break.
_INTEGER = r"^-?[0-9]+\z"
_NUMBER = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _decimal_pattern(precision: int, scale: int) -> str:
    whole = precision - scale
    return r"^-?([0-9]{1,%d}(\.[0-9]{0,%d})?|\.[0-9]{1,%d})\z" % (whole, scale, scale)


def field_check(field: Field, value: Column, label: str | None = None) -> tuple[Column, Column]:
    """(typed value, violation code or NULL) of one text field.

    Codes: '<LABEL>:not_null' for an empty number that is not nullable,
    '<LABEL>:type' for text that is not a number of the kind,
    '<LABEL>:range' for a number outside its type, '<LABEL>:length' for
    over-long text.  Empty text is '' and allowed.
    """
    label = label or field.name.upper()
    empty = value == ""
    if field.kind == "text":
        too_long = F.lit(False) if field.length is None else F.length(value) > field.length
        return value, F.when(too_long, F.lit(f"{label}:length"))
    if field.kind == "bit":
        ok = value.isin("0", "1")
        typed = F.when(ok, value == "1")
        bad = F.when(empty, F.lit(None if field.nullable else f"{label}:not_null")) \
            .when(~ok, F.lit(f"{label}:type"))
        return typed, bad
    if field.kind == "decimal":
        well_formed = value.rlike(_NUMBER)
        fits = value.rlike(_decimal_pattern(field.precision, field.scale))
        typed = F.when(fits, value.try_cast(field.spark_type))
        bad = (F.when(empty, F.lit(None if field.nullable else f"{label}:not_null"))
               .when(~well_formed, F.lit(f"{label}:type"))
               .when(~fits, F.lit(f"{label}:range")))
        return typed, bad
    if field.kind == "float":
        well_formed = value.rlike(_NUMBER)
        typed = F.when(well_formed, value.try_cast("double"))
        bad = (F.when(empty, F.lit(None if field.nullable else f"{label}:not_null"))
               .when(~well_formed, F.lit(f"{label}:type")))
        return typed, bad
    lo, hi = INT_RANGES[field.kind]
    is_int = value.rlike(_INTEGER)
    wide = value.try_cast("decimal(38,0)")
    in_range = wide.between(lo, hi) & (F.length(value) <= 38)
    typed = F.when(is_int & in_range, value.try_cast(field.spark_type))
    bad = (F.when(empty, F.lit(None if field.nullable else f"{label}:not_null"))
           .when(~is_int, F.lit(f"{label}:type"))
           .when(~F.coalesce(in_range, F.lit(False)), F.lit(f"{label}:range")))
    return typed, bad


def enforce_delimited(lines: DataFrame, spec: list[Field], line_col: str = "line",
                      delimiter: str = ",", keep: tuple[str, ...] = (),
                      lower_names: bool = True) -> DataFrame:
    """Split each line on ``delimiter`` (no quoting) and enforce ``spec``.

    Returns ``keep`` columns, one typed column per field (lower-case names),
    and ``reasons``: sorted distinct violation codes, ['field_count'] alone
    when the number of fields differs from the spec.  Everything is one
    projection over the input, so it streams with no shuffle.
    """
    parts = F.split(F.col(line_col), re.escape(delimiter), -1)
    staged = bind(lines, "_f", parts, list(keep))
    fields = F.col("_f")
    typed, codes = [], []
    for i, field in enumerate(spec):
        value = F.get(fields, i)
        t, bad = field_check(field, value)
        typed.append(t.alias(field.name.lower() if lower_names else field.name))
        codes.append(bad)
    count_ok = F.size(fields) == len(spec)
    reasons = F.when(~count_ok, F.array(F.lit("field_count"))).otherwise(
        F.sort_array(F.array_distinct(F.array_compact(F.array(*codes)))))
    return staged.select(*keep, *typed, reasons.alias("reasons"))
