"""Fatal-crash file loading and analysis.

The crash file is comma-delimited with no quoting and one header line per
file; every column is NOT NULL.  The state code file has no header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.functions.timefuncs import crash_datetime
from wayline.operators.validation import enforce_delimited, parse_spec

# Columns of the crash file, in order, with their declared types.
CRASH_SPEC_TEXT = """
STATE tinyint, ST_CASE int, VE_TOTAL smallint, VE_FORMS smallint, PVH_INVL smallint,
PEDS tinyint, PERNOTMVIT tinyint, PERMVIT smallint, PERSONS smallint, COUNTY smallint,
CITY smallint, DAY tinyint, MONTH tinyint, YEAR smallint, DAY_WEEK tinyint,
HOUR tinyint, MINUTE tinyint, NHS tinyint, RUR_URB tinyint, FUNC_SYS tinyint,
RD_OWNER tinyint, ROUTE tinyint, TWAY_ID nvarchar(30), TWAY_ID2 nvarchar(30), MILEPT int,
LATITUDE decimal(9,6), LONGITUD decimal(9,6), SP_JUR tinyint, HARM_EV tinyint, MAN_COLL tinyint,
RELJCT1 tinyint, RELJCT2 tinyint, TYP_INT tinyint, WRK_ZONE tinyint, REL_ROAD tinyint,
LGT_COND tinyint, WEATHER1 tinyint, WEATHER2 tinyint, WEATHER tinyint, SCH_BUS bit,
RAIL varchar(7), NOT_HOUR tinyint, NOT_MIN tinyint, ARR_HOUR tinyint, ARR_MIN tinyint,
HOSP_HR tinyint, HOSP_MN tinyint, CF1 tinyint, CF2 tinyint, CF3 tinyint,
FATALS tinyint, DRUNK_DR tinyint
"""
CRASH_SPEC = parse_spec(CRASH_SPEC_TEXT)

# Columns of the state code file.
STATE_SPEC_TEXT = "code int, statename varchar(20)"
STATE_SPEC = parse_spec(STATE_SPEC_TEXT)

CRASH_COLUMNS = [f.name.lower() for f in CRASH_SPEC] + ["crash_datetime"]

# Clock zones by state code; all other states keep New York time.
STATE_ZONES = {
    "America/Chicago": (1, 5, 17, 19, 20, 22, 27, 28, 29, 31, 38, 40, 46, 47, 48, 55),
    "America/Denver": (8, 16, 30, 35, 49, 56),
    "America/Phoenix": (4,),
    "America/Los_Angeles": (6, 32, 41, 53),
    "America/Anchorage": (2,),
    "Pacific/Honolulu": (15,),
    "America/Puerto_Rico": (72, 78),
}

_LINE_KEYS = ("line_id", "file_name", "line_no")


def check_crash_lines(lines: DataFrame, max_year: int = 2015) -> DataFrame:
    """Enforce the crash spec on non-header lines (line_no 1 is a header).

    Returns the line keys, the 52 typed columns, ``crash_datetime`` and
    ``reasons``.
    """
    keep = tuple(c for c in _LINE_KEYS if c in lines.columns)
    body = lines.filter(F.col("line_no") != 1) if "line_no" in lines.columns else lines
    checked = enforce_delimited(body, CRASH_SPEC, keep=keep)
    stamp = crash_datetime(F.col("year"), F.col("month"), F.col("day"), F.col("hour"),
                           F.col("minute"), max_year)
    return checked.withColumn("crash_datetime", stamp)


def crash_zone(state: Column) -> Column:
    """Clock zone of a crash's state code."""
    zone = F.lit("America/New_York")
    for name, codes in STATE_ZONES.items():
        zone = F.when(state.isin(*codes), name).otherwise(zone)
    return zone


def loaded_crashes(checked: DataFrame) -> DataFrame:
    """Valid crash rows: the 52 typed columns and ``crash_datetime``."""
    return checked.filter(F.size("reasons") == 0).select(*CRASH_COLUMNS)


def crash_rejects(checked: DataFrame) -> DataFrame:
    """Invalid non-header lines with every failed check."""
    keep = [c for c in _LINE_KEYS if c in checked.columns]
    return checked.filter(F.size("reasons") > 0).select(*keep, "reasons")


def check_state_lines(lines: DataFrame) -> DataFrame:
    """Enforce ``code int, statename varchar(20)`` on every line (no header)."""
    keep = tuple(c for c in ("line_no",) if c in lines.columns)
    return enforce_delimited(lines, STATE_SPEC, keep=keep)


def loaded_states(checked: DataFrame) -> DataFrame:
    return checked.filter(F.size("reasons") == 0).select("code", "statename")


def state_rejects(checked: DataFrame) -> DataFrame:
    keep = [c for c in ("line_no",) if c in checked.columns]
    return checked.filter(F.size("reasons") > 0).select(*keep, "reasons")


def with_state_name(crashes: DataFrame, states: DataFrame) -> DataFrame:
    """Each crash paired with every state row of its code; crashes without
    one keep a NULL name."""
    names = states.select("code", "statename")
    return crashes.join(names, crashes["state"] == names["code"], "left").drop("code")


def counts_by_state(crashes: DataFrame, states: DataFrame) -> DataFrame:
    """Crashes, fatalities and drunk-driver crashes per state, with the least
    state name of its code.  Both sides are aggregated before the join."""
    per_state = crashes.groupBy("state").agg(
        F.count(F.lit(1)).alias("crashes"),
        F.sum("fatals").cast("bigint").alias("fatalities"),
        F.count_if(F.col("drunk_dr") > 0).alias("drunk_crashes"),
    )
    names = states.groupBy("code").agg(F.min("statename").alias("statename"))
    joined = per_state.join(names, per_state["state"] == names["code"], "left")
    return joined.select("state", "statename", "crashes", "fatalities", "drunk_crashes")


def counts_by_hour_weekday(crashes: DataFrame) -> DataFrame:
    """Crashes and fatalities by recorded day of week and hour 0-23."""
    return (crashes.filter(F.col("hour").between(0, 23))
            .groupBy("day_week", "hour")
            .agg(F.count(F.lit(1)).alias("crashes"), F.sum("fatals").cast("bigint").alias("fatalities")))
