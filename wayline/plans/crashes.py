"""Queries and jobs over the fatal-crash file and the state code file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayline.operators import crashes as C
from wayline.operators.validation import INT_RANGES, Field
from wayline.sinks.files import write_json_lines
from wayline.sinks.tables import replace_table
from wayline.tables import read_table


def _checked(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_crash_lines(read_table(spark, data_dir, "crash_csv"))


def _states(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.loaded_states(C.check_state_lines(read_table(spark, data_dir, "state_lookup")))


def load_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid crash lines as 52 typed columns plus the derived timestamp."""
    return C.loaded_crashes(_checked(spark, data_dir))


def crash_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.crash_rejects(_checked(spark, data_dir))


def crash_datetime_derive(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_crashes(spark, data_dir).select(
        "st_case", "year", "month", "day", "hour", "minute", "crash_datetime")


def load_state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _states(spark, data_dir)


def crashes_with_state_name(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = C.with_state_name(load_crashes(spark, data_dir), _states(spark, data_dir))
    return joined.select("st_case", "state", "statename", "year", "fatals")


def crash_counts_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.counts_by_state(load_crashes(spark, data_dir), _states(spark, data_dir))


def crash_counts_by_hour_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.counts_by_hour_weekday(load_crashes(spark, data_dir))


def run_load_crashes(spark: SparkSession, crash_lines: DataFrame, state_lines: DataFrame,
                     crash_table: str, state_table: str, rejects_dir: str,
                     replace: bool = True) -> None:
    """Load both tables, replacing them, and quarantine invalid lines.

    ``crash_lines`` has ``file_name, line_no, line`` (see
    ``wayline.sources.text.scan_delimited``); ``state_lines`` has
    ``line_no, line``.  A rerun replaces the tables, never appends.
    """
    checked = C.check_crash_lines(crash_lines)
    replace_table(C.loaded_crashes(checked), crash_table, replace=replace)
    write_json_lines(C.crash_rejects(checked), f"{rejects_dir}/crashes")
    states = C.check_state_lines(state_lines)
    replace_table(C.loaded_states(states), state_table, replace=replace)
    write_json_lines(C.state_rejects(states), f"{rejects_dir}/states")


# ---------------------------------------------------------------- reference SQL

def _sql_field(f: Field, idx: int) -> tuple[str, str]:
    """(typed value, violation) SQL of field ``idx`` (1-based) of list ``p``."""
    v = f"p[{idx}]"
    label = f.name.upper()
    if f.kind == "text":
        return v, f"CASE WHEN length({v}) > {f.length} THEN '{label}:length' END"
    if f.kind == "bit":
        return (f"CASE WHEN {v} IN ('0', '1') THEN {v} = '1' END",
                f"CASE WHEN {v} = '' THEN '{label}:not_null' WHEN {v} NOT IN ('0', '1') "
                f"THEN '{label}:type' END")
    if f.kind == "decimal":
        whole = f.precision - f.scale
        fits = (f"regexp_matches({v}, '^-?([0-9]{{1,{whole}}}(\\.[0-9]{{0,{f.scale}}})?"
                f"|\\.[0-9]{{1,{f.scale}}})$')")
        number = f"regexp_matches({v}, '^-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')"
        return (f"CASE WHEN {fits} THEN CAST({v} AS DECIMAL({f.precision},{f.scale})) END",
                f"CASE WHEN {v} = '' THEN '{label}:not_null' WHEN NOT {number} THEN '{label}:type' "
                f"WHEN NOT {fits} THEN '{label}:range' END")
    lo, hi = INT_RANGES[f.kind]
    is_int = f"regexp_matches({v}, '^-?[0-9]+$')"
    in_range = f"(TRY_CAST({v} AS DECIMAL(38,0)) BETWEEN {lo} AND {hi})"
    spark_type = {"tinyint": "SMALLINT", "smallint": "SMALLINT", "int": "INTEGER",
                  "bigint": "BIGINT"}[f.kind]
    return (f"CASE WHEN {is_int} AND {in_range} THEN CAST({v} AS {spark_type}) END",
            f"CASE WHEN {v} = '' THEN '{label}:not_null' WHEN NOT {is_int} THEN '{label}:type' "
            f"WHEN NOT COALESCE({in_range}, false) THEN '{label}:range' END")


def _sql_checked(spec: list[Field], source: str, keep: str) -> str:
    typed, codes = [], []
    for i, f in enumerate(spec, start=1):
        t, c = _sql_field(f, i)
        typed.append(f"{t} AS {f.name.lower()}")
        codes.append(c)
    reasons = (f"CASE WHEN len(p) <> {len(spec)} THEN ['field_count'] ELSE "
               f"list_sort(list_distinct([{', '.join(codes)}])) END")
    return (f"SELECT {keep}, {', '.join(typed)}, {reasons} AS reasons "
            f"FROM (SELECT *, string_split(line, ',') AS p FROM {source})")


_SQL_CRASH_CHECKED = _sql_checked(C.CRASH_SPEC, "crash_csv WHERE line_no <> 1",
                                  "line_id, file_name, line_no")
_SQL_CRASH_DATETIME = (
    "CASE WHEN year <= 2015 AND month <= 12 AND day <= 31 AND hour < 24 AND minute < 60 "
    "THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d', year, month, day, hour, minute), "
    "'%Y-%m-%d %H:%M') END"
)
_SQL_CRASHES = (
    f"crashes AS (SELECT {', '.join(f.name.lower() for f in C.CRASH_SPEC)}, "
    f"{_SQL_CRASH_DATETIME} AS crash_datetime FROM ({_SQL_CRASH_CHECKED}) WHERE len(reasons) = 0)"
)
_SQL_STATES = (
    f"states AS (SELECT code, statename FROM ({_sql_checked(C.STATE_SPEC, 'state_lookup', 'line_no')}) "
    "WHERE len(reasons) = 0)"
)

LOADED_CRASHES_SQL = f"WITH {_SQL_CRASHES} SELECT * FROM crashes"

CRASH_REJECTS_SQL = (
    f"SELECT line_id, file_name, line_no, reasons FROM ({_SQL_CRASH_CHECKED}) WHERE len(reasons) > 0"
)

CRASH_DATETIMES_SQL = (
    f"WITH {_SQL_CRASHES} SELECT st_case, year, month, day, hour, minute, crash_datetime FROM crashes"
)

STATE_CODES_SQL = f"WITH {_SQL_STATES} SELECT code, statename FROM states"

CRASHES_WITH_STATE_SQL = (
    f"WITH {_SQL_CRASHES}, {_SQL_STATES} SELECT st_case, state, statename, year, fatals "
    "FROM crashes LEFT JOIN states ON crashes.state = states.code"
)

CRASHES_BY_STATE_SQL = f"""
WITH {_SQL_CRASHES}, {_SQL_STATES},
names AS (SELECT code, min(statename) AS statename FROM states GROUP BY code)
SELECT state, statename, count(*) AS crashes, CAST(sum(fatals) AS BIGINT) AS fatalities,
       count(*) FILTER (WHERE drunk_dr > 0) AS drunk_crashes
FROM crashes LEFT JOIN names ON crashes.state = names.code
GROUP BY state, statename
"""

CRASHES_BY_HOUR_WEEKDAY_SQL = f"""
WITH {_SQL_CRASHES}
SELECT day_week, hour, count(*) AS crashes, CAST(sum(fatals) AS BIGINT) AS fatalities
FROM crashes WHERE hour BETWEEN 0 AND 23 GROUP BY day_week, hour
"""
