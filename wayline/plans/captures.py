"""Queries and jobs over the captured alert lines (table ``alert_lines``)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.codes import ALERT_SUBTYPES, ALERT_TYPES
from wayline.operators import alerts as A
from wayline.operators.geo import points_in_rings, region_rings
from wayline.session import new_work_dir
from wayline.sinks.files import (read_quoted_file, write_duplicates_report, write_json_lines,
                                 write_quoted_file, write_study_file)
from wayline.tables import read_table


def capture_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_lines")


def _decoded(spark: SparkSession, data_dir: str, raw_fields=()) -> DataFrame:
    lines = A.drop_jam_lines(capture_lines(spark, data_dir))
    return A.decode_alerts(lines, raw_fields=raw_fields)


def alert_study_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded study rows of in-window alerts (14 study columns)."""
    study = A.alert_study(capture_lines(spark, data_dir))
    return A.decoded_alerts(study).select(*A.STUDY_COLUMNS)


def alert_study_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study rows that satisfy the alert table spec, positions as decimal(9,6)."""
    checked = A.check_study_rows(alert_study_extract(spark, data_dir))
    return checked.filter(F.size("reasons") == 0).select(*A.STUDY_COLUMNS)


def load_study_table(study: DataFrame, table: str, rejects_path: str,
                     replace: bool = False) -> None:
    """Write valid study rows as ``table`` and rejected rows with their checks.

    Without ``replace`` an existing table makes the load fail; with it the
    table is replaced, never appended to.
    """
    from wayline.sinks.tables import replace_table

    checked = A.check_study_rows(study)
    replace_table(checked.filter(F.size("reasons") == 0).select(*A.STUDY_COLUMNS), table,
                  replace=replace)
    write_json_lines(checked.filter(F.size("reasons") > 0), rejects_path)


def capture_file_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture files holding at least one qualifying line."""
    return A.matching_files(capture_lines(spark, data_dir))


def lines_of_matching_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the capture files selected by the file filter."""
    lines = capture_lines(spark, data_dir)
    return A.lines_of_matching_files(lines, A.matching_files(lines)).select(
        "line_id", "file_name", "line_no", "line")


def capture_ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters of a study run with the default parameters."""
    return A.ingest_stats(capture_lines(spark, data_dir))


def capture_corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and lines of the whole capture corpus."""
    return A.corpus_counts(capture_lines(spark, data_dir))


def drop_jam_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture lines without the raw substring 'jams'."""
    return A.drop_jam_lines(capture_lines(spark, data_dir)).select("line_id", "file_name", "line_no")


def regex_line_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-jam lines matching the default pattern, with their pubMillis."""
    lines = A.drop_jam_lines(capture_lines(spark, data_dir))
    return A.regex_line_filter(lines).select("line_id", "pub_millis")


def epoch_window_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pattern-matched lines published in the default half-open window."""
    return A.qualifying_lines(capture_lines(spark, data_dir)).select("line_id", "pub_millis")


def decode_alert_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decodable non-jam line as 14 typed alert columns."""
    return A.decoded_alerts(_decoded(spark, data_dir)).select("line_id", *A.STUDY_COLUMNS)


def alert_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-jam lines that do not decode, with the first failing reason."""
    return A.alert_rejects(_decoded(spark, data_dir))


def subtype_files_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.subtype_files_parsed(capture_lines(spark, data_dir))


def subtype_files_regex_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.subtype_files_regex_parse(capture_lines(spark, data_dir))


def subtype_files_regex_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.subtype_files_regex_only(capture_lines(spark, data_dir))


def file_filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many capture files each file filter examined and matched."""
    lines = capture_lines(spark, data_dir)
    return A.file_filter_report(lines, {name: find(lines) for name, find in A.FILE_FILTERS.items()})


def run_file_filters(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the files that each filter matches to ``out_dir/<filter>`` and return the report."""
    matched = {}
    for name, find in A.FILE_FILTERS.items():
        find(lines).write.mode("overwrite").parquet(f"{out_dir}/{name}")
        matched[name] = lines.sparkSession.read.parquet(f"{out_dir}/{name}")
    return A.file_filter_report(lines, matched)


def in_file_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-jam lines repeated inside one file, with the repeat count."""
    return A.in_file_duplicates(capture_lines(spark, data_dir))


def duplicates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repeated line text, its files listed once per repeat."""
    return A.duplicates_report(A.in_file_duplicates(capture_lines(spark, data_dir)))


def collapse_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per alert uuid with its latest captured state."""
    return A.collapse_alerts(A.decoded_alerts(_decoded(spark, data_dir)))


def alert_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each alert's reported state, in capture order."""
    return A.alert_history(A.decoded_alerts(_decoded(spark, data_dir)))


def alert_study_quoted_file(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """The study rows, written as a quoted file and read back from it."""
    study = A.alert_study(capture_lines(spark, data_dir))
    return run_quoted_study(study, new_work_dir(spark, "quoted-study"), strict)


def alert_type_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = A.decoded_alerts(_decoded(spark, data_dir, raw_fields=("type",)))
    return A.type_code_counts(decoded)


def alert_subtype_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = A.decoded_alerts(_decoded(spark, data_dir, raw_fields=("subtype",)))
    return A.subtype_code_counts(decoded)


def alert_counts_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study alerts counted by hour, road type, subtype, type and type+subtype."""
    study = A.decoded_alerts(A.alert_study(capture_lines(spark, data_dir)))
    return A.alert_counts(study)


def approx_distinct_alerts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.distinct_alerts_by_day(A.decoded_alerts(_decoded(spark, data_dir)))


def alert_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded alerts inside each state's query rings, with distinct uuids."""
    decoded = A.decoded_alerts(_decoded(spark, data_dir)).select(
        "uuid", F.col("longitude").alias("lon"), F.col("latitude").alias("lat"))
    rings = region_rings(read_table(spark, data_dir, "region_polygons"))
    per_state = (points_in_rings(decoded, rings, id_cols=["uuid"]).groupBy("state")
                 .agg(F.count(F.lit(1)).alias("alerts"), F.count_distinct("uuid").alias("uuids")))
    states = rings.select("state").distinct()
    return (states.join(per_state, "state", "left")
            .select("state", F.coalesce("alerts", F.lit(0)).alias("alerts"),
                    F.coalesce("uuids", F.lit(0)).alias("uuids")))


# ---------------------------------------------------------------- the study job

@dataclass
class StudyOutputs:
    """Folders written by ``run_alert_study``."""

    study_file: str
    study_rejects: str
    decode_rejects: str
    staged_subset: str
    stats: str


def run_alert_study(lines: DataFrame, out_dir: str,
                    first_epoch: int = A.DEFAULT_FIRST_EPOCH,
                    last_epoch: int = A.DEFAULT_LAST_EPOCH,
                    file_regex: str = A.DEFAULT_PATTERN,
                    record_regex: str = A.DEFAULT_PATTERN) -> StudyOutputs:
    """Capture lines -> study file, with staging, quarantine and counters.

    Writes under ``out_dir``: the staged full content of the matching files
    (Parquet, replaced on each run, ``file_name`` kept), the '|'-delimited
    study file, rows unsafe for it, lines that qualify but do not decode,
    and the ingest counters (one-row JSON).
    """
    out = StudyOutputs(
        study_file=f"{out_dir}/study", study_rejects=f"{out_dir}/study_rejects",
        decode_rejects=f"{out_dir}/decode_rejects", staged_subset=f"{out_dir}/staged",
        stats=f"{out_dir}/stats",
    )
    spark = lines.sparkSession
    files = A.matching_files(lines, file_regex, first_epoch, last_epoch)
    A.lines_of_matching_files(lines, files).write.mode("overwrite").parquet(out.staged_subset)
    staged = spark.read.parquet(out.staged_subset)
    decoded = A.decode_alerts(A.qualifying_lines(staged, record_regex, first_epoch, last_epoch))
    # Decoded once; the study file, its rejects and the quarantine read the result.
    decoded.write.mode("overwrite").parquet(f"{out_dir}/decoded")
    decoded = spark.read.parquet(f"{out_dir}/decoded")
    zone = spark.conf.get("spark.sql.session.timeZone")
    write_study_file(A.decoded_alerts(decoded), out.study_file, out.study_rejects, session_zone=zone)
    write_json_lines(A.alert_rejects(decoded), out.decode_rejects)
    write_json_lines(A.ingest_stats(staged, first_epoch, last_epoch, file_regex, record_regex),
                     out.stats)
    return out


def run_quoted_study(study: DataFrame, out_dir: str, strict: bool = False) -> DataFrame:
    """Write ``A.alert_study`` rows to ``out_dir/study``, any text included, and read them back.

    Qualifying lines that do not decode go to ``out_dir/decode_rejects``.
    With ``strict`` the first of them raises an error instead, and no study
    is written.  Rows of one uuid are adjacent.
    """
    spark = study.sparkSession
    study.write.mode("overwrite").parquet(f"{out_dir}/decoded")
    decoded = spark.read.parquet(f"{out_dir}/decoded")
    rejects = A.alert_rejects(decoded)
    bad = rejects.orderBy("file_name", "line_no").first() if strict else None
    if bad:
        raise ValueError(f"{bad.file_name}, line {bad.line_no} does not decode: {bad.reason}")
    write_json_lines(rejects, f"{out_dir}/decode_rejects")
    rows = A.decoded_alerts(decoded).select(*A.STUDY_COLUMNS)
    write_quoted_file(rows.orderBy("uuid", "pub_millis"), f"{out_dir}/study")
    return read_quoted_file(spark, f"{out_dir}/study", rows.schema)


def store_captures(lines: DataFrame, table: str, buckets: int = 64, replace: bool = True) -> None:
    """Store capture lines as a table bucketed and sorted by ``file_name``.

    File selection, the semi join that stages the selected files' lines, and
    the in-file duplicate count all key on ``file_name``; on a bucketed table
    Spark plans them bucket by bucket, without shuffling the lines.  Choose
    ``buckets`` so that one bucket of lines fits a task comfortably.
    """
    (lines.repartition(buckets, "file_name")
     .write.mode("overwrite" if replace else "errorifexists")
     .bucketBy(buckets, "file_name").sortBy("file_name", "line_no")
     .saveAsTable(table))


def write_duplicates(lines: DataFrame, path: str) -> None:
    """Write the in-file duplicates report for a capture DataFrame."""
    write_duplicates_report(A.duplicates_report(A.in_file_duplicates(lines)), path)


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements over the raw tables (registered as views under their
# names) that state what the queries above return.  The tests compare both.

def _sql_code_case(expr: str, mapping: dict) -> str:
    whens = " ".join(f"WHEN '{k}' THEN {v}" for k, v in mapping.items())
    return f"CAST(CASE upper({expr}) {whens} ELSE 0 END AS SMALLINT)"


def _sql_window(millis: str, first: int, last: int) -> str:
    return f"({millis} >= {first * 1000} AND {millis} < {last * 1000})"


_SQL_STRIP = "trim(line, chr(32) || chr(9) || chr(13) || chr(10))"
_SQL_PATTERN = r"(.*)(?P<pubMillis>\d{13})}$"

# Non-jam lines with their stripped text, pattern match and pubMillis.
_SQL_MATCHED = f"""
matched AS (
  SELECT line_id, file_name, line_no, line,
         TRY_CAST(regexp_extract({_SQL_STRIP}, '{_SQL_PATTERN}', 2) AS BIGINT) AS pub_millis
  FROM alert_lines
  WHERE NOT contains(line, 'jams') AND regexp_matches({_SQL_STRIP}, '{_SQL_PATTERN}')
),
qualifying AS (
  SELECT * FROM matched
  WHERE {_sql_window('pub_millis', A.DEFAULT_FIRST_EPOCH, A.DEFAULT_LAST_EPOCH)}
)"""


def _sql_num(key: str) -> str:
    return f"json_extract_string(s, '$.{key}')"


# Decoding of non-jam lines: every key as text, then cast; 'reason' as in the
# Spark decoder.
_SQL_DECODE = f"""
stripped AS (
  SELECT line_id, file_name, line_no, {_SQL_STRIP} AS s
  FROM src WHERE NOT contains(line, 'jams')
),
fields AS (
  SELECT line_id, file_name, line_no, s,
         json_valid(s) AND left(s, 1) = '{{' AS ok
  FROM stripped
),
typed AS (
  SELECT line_id, file_name, line_no, ok,
    CASE WHEN ok THEN json_extract_string(s, '$.uuid') END AS uuid,
    CASE WHEN ok THEN json_extract_string(s, '$.city') END AS city,
    CASE WHEN ok THEN json_extract_string(s, '$.street') END AS street,
    CASE WHEN ok THEN json_extract_string(s, '$.type') END AS type_text,
    CASE WHEN ok THEN json_extract_string(s, '$.subtype') END AS subtype_text,
    CASE WHEN ok THEN {_sql_num('reportRating')} END AS raw_rating,
    CASE WHEN ok THEN {_sql_num('confidence')} END AS raw_confidence,
    CASE WHEN ok THEN {_sql_num('reliability')} END AS raw_reliability,
    CASE WHEN ok THEN {_sql_num('roadType')} END AS raw_road_type,
    CASE WHEN ok THEN {_sql_num('magvar')} END AS raw_magvar,
    CASE WHEN ok AND json_type(s, '$.pubMillis') <> 'VARCHAR' THEN TRY_CAST({_sql_num('pubMillis')} AS BIGINT) END AS pub_millis,
    CASE WHEN ok AND json_type(s, '$.location.x') <> 'VARCHAR'
      THEN TRY_CAST(json_extract_string(s, '$.location.x') AS DOUBLE) END AS longitude,
    CASE WHEN ok AND json_type(s, '$.location.y') <> 'VARCHAR'
      THEN TRY_CAST(json_extract_string(s, '$.location.y') AS DOUBLE) END AS latitude
  FROM fields
),
decoded_all AS (
  SELECT *,
    CASE
      WHEN NOT ok THEN 'bad_json'
      WHEN pub_millis IS NULL THEN 'no_pub_millis'
      WHEN longitude IS NULL OR latitude IS NULL THEN 'no_location'
      WHEN (raw_rating IS NOT NULL AND TRY_CAST(raw_rating AS SMALLINT) IS NULL)
        OR (raw_confidence IS NOT NULL AND TRY_CAST(raw_confidence AS SMALLINT) IS NULL)
        OR (raw_reliability IS NOT NULL AND TRY_CAST(raw_reliability AS SMALLINT) IS NULL)
        OR (raw_road_type IS NOT NULL AND TRY_CAST(raw_road_type AS SMALLINT) IS NULL)
        OR (raw_magvar IS NOT NULL AND TRY_CAST(raw_magvar AS SMALLINT) IS NULL)
        THEN 'bad_number'
    END AS reason
  FROM typed
),
decoded AS (
  SELECT line_id, file_name, line_no, uuid, city,
    TRY_CAST(raw_rating AS SMALLINT) AS report_rating,
    COALESCE(TRY_CAST(raw_confidence AS SMALLINT), 0)::SMALLINT AS confidence,
    COALESCE(TRY_CAST(raw_reliability AS SMALLINT), 0)::SMALLINT AS reliability,
    {_sql_code_case('type_text', ALERT_TYPES)} AS alert_type,
    {_sql_code_case('subtype_text', ALERT_SUBTYPES)} AS alert_subtype,
    TRY_CAST(raw_road_type AS SMALLINT) AS road_type,
    TRY_CAST(raw_magvar AS SMALLINT) AS magvar,
    street, pub_millis, epoch_ms(pub_millis) AS report_time_utc, latitude, longitude,
    type_text, subtype_text
  FROM decoded_all WHERE reason IS NULL
)"""

_SQL_STUDY_COLUMNS = ", ".join(A.STUDY_COLUMNS)

DECODED_ALERT_LINES_SQL = f"""
WITH src AS (SELECT * FROM alert_lines), {_SQL_DECODE}
SELECT line_id, {_SQL_STUDY_COLUMNS} FROM decoded
"""

ALERT_LINE_REJECTS_SQL = f"""
WITH src AS (SELECT * FROM alert_lines), {_SQL_DECODE}
SELECT line_id, file_name, line_no, reason FROM decoded_all WHERE reason IS NOT NULL
"""

STUDY_ROWS_SQL = f"""
WITH {_SQL_MATCHED.strip()},
src AS (SELECT line_id, file_name, line_no, line FROM qualifying), {_SQL_DECODE}
SELECT {_SQL_STUDY_COLUMNS} FROM decoded
"""

MATCHING_FILES_SQL = f"""
WITH {_SQL_MATCHED.strip()}
SELECT DISTINCT file_name FROM qualifying
"""

LINES_OF_MATCHING_FILES_SQL = f"""
WITH {_SQL_MATCHED.strip()}
SELECT line_id, file_name, line_no, line FROM alert_lines
WHERE file_name IN (SELECT file_name FROM qualifying)
"""

INGEST_STATS_SQL = f"""
WITH {_SQL_MATCHED.strip()},
staged AS (SELECT * FROM alert_lines WHERE file_name IN (SELECT file_name FROM qualifying)),
src AS (SELECT line_id, file_name, line_no, line FROM qualifying), {_SQL_DECODE}
SELECT
  (SELECT count(DISTINCT file_name) FROM staged) AS files,
  (SELECT count(*) FROM staged) AS lines,
  (SELECT count(*) FROM staged WHERE contains(line, 'jams')) AS jam_lines,
  (SELECT count(*) FROM staged WHERE NOT contains(line, 'jams')) AS kept_lines,
  (SELECT count(*) FROM decoded) AS study_rows,
  (SELECT count(DISTINCT uuid) FROM decoded) AS study_uuids
"""

CORPUS_COUNTS_SQL = """
SELECT count(DISTINCT file_name) AS files, count(*) AS lines FROM alert_lines
"""

NON_JAM_LINES_SQL = """
SELECT line_id, file_name, line_no FROM alert_lines WHERE NOT contains(line, 'jams')
"""

PATTERN_LINES_SQL = f"""
WITH {_SQL_MATCHED.strip()}
SELECT line_id, pub_millis FROM matched
"""

WINDOW_LINES_SQL = f"""
WITH {_SQL_MATCHED.strip()}
SELECT line_id, pub_millis FROM qualifying
"""

_SQL_SUBTYPES = ", ".join(f"'{s}'" for s in A.STUDY_SUBTYPES)
_SQL_SUBTYPE_WINDOW = (
    f"(TRY_CAST(json_extract_string(line, '$.pubMillis') AS DOUBLE) / 1000.0 >= {A.SUBTYPE_FIRST_EPOCH}"
    f" AND TRY_CAST(json_extract_string(line, '$.pubMillis') AS DOUBLE) / 1000.0 < {A.SUBTYPE_LAST_EPOCH})"
)
_SQL_OBJECT_LINES = (
    "SELECT file_name, line FROM alert_lines WHERE NOT contains(line, 'jams') "
    f"AND json_valid({_SQL_STRIP}) AND left({_SQL_STRIP}, 1) = '{{'"
)

SUBTYPE_FILES_PARSED_SQL = f"""
SELECT DISTINCT file_name FROM ({_SQL_OBJECT_LINES})
WHERE json_extract_string(line, '$.subtype') IN ({_SQL_SUBTYPES}) AND {_SQL_SUBTYPE_WINDOW}
"""

SUBTYPE_FILES_REGEX_PARSE_SQL = f"""
SELECT DISTINCT file_name FROM ({_SQL_OBJECT_LINES})
WHERE ({' OR '.join(f"contains(line, '{s}')" for s in A.STUDY_SUBTYPES)}) AND {_SQL_SUBTYPE_WINDOW}
"""

_SQL_SUBTYPE_PATTERN = A.subtype_pattern()
SUBTYPE_FILES_REGEX_ONLY_SQL = f"""
SELECT DISTINCT file_name FROM (
  SELECT file_name,
         TRY_CAST(regexp_extract({_SQL_STRIP}, '{_SQL_SUBTYPE_PATTERN}', 3) AS BIGINT) AS pub_millis
  FROM alert_lines
  WHERE NOT contains(line, 'jams') AND regexp_matches({_SQL_STRIP}, '{_SQL_SUBTYPE_PATTERN}')
) WHERE {_sql_window('pub_millis', A.SUBTYPE_FIRST_EPOCH, A.SUBTYPE_LAST_EPOCH)}
"""

FILE_FILTER_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS filter, (SELECT count(DISTINCT file_name) FROM alert_lines) AS files_examined, "
    f"count(*) AS files_matched FROM ({files})"
    for name, files in (
        ("capture_file_filter", MATCHING_FILES_SQL), ("subtype_files_parsed", SUBTYPE_FILES_PARSED_SQL),
        ("subtype_files_regex_parse", SUBTYPE_FILES_REGEX_PARSE_SQL),
        ("subtype_files_regex_only", SUBTYPE_FILES_REGEX_ONLY_SQL)))

IN_FILE_DUPLICATES_SQL = """
SELECT file_name, line, count(*) - 1 AS repeats
FROM alert_lines WHERE NOT contains(line, 'jams')
GROUP BY file_name, line HAVING count(*) > 1
"""

DUPLICATES_REPORT_SQL = f"""
WITH dup AS ({IN_FILE_DUPLICATES_SQL})
SELECT line, list(file_name ORDER BY file_name) AS file_names
FROM (SELECT line, file_name FROM dup, range(repeats))
GROUP BY line
"""

COLLAPSED_ALERTS_SQL = f"""
WITH src AS (SELECT * FROM alert_lines), {_SQL_DECODE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY file_name DESC, line_no DESC) AS rn,
         count(*) OVER (PARTITION BY uuid) AS reports,
         min(file_name) OVER (PARTITION BY uuid) AS first_file,
         max(file_name) OVER (PARTITION BY uuid) AS last_file
  FROM decoded WHERE uuid IS NOT NULL
),
files AS (SELECT uuid, count(DISTINCT file_name) AS files FROM decoded WHERE uuid IS NOT NULL GROUP BY uuid)
SELECT r.uuid, reports, files, first_file, last_file, pub_millis, alert_type, alert_subtype,
       confidence, reliability, latitude, longitude, street
FROM ranked r JOIN files f ON r.uuid = f.uuid WHERE rn = 1
"""

_SQL_STATE_COLUMNS = ", ".join(c for c in A.STUDY_COLUMNS if c != "uuid")
ALERT_HISTORY_SQL = f"""
WITH src AS (SELECT * FROM alert_lines), {_SQL_DECODE},
numbered AS (
  SELECT *, row({_SQL_STATE_COLUMNS})::VARCHAR AS state,
         row_number() OVER (PARTITION BY uuid ORDER BY file_name, line_no, line_id) AS n
  FROM decoded WHERE uuid IS NOT NULL
),
marked AS (
  SELECT *, (n = 1 OR state <> lag(state) OVER (PARTITION BY uuid ORDER BY n))::INT AS changed FROM numbered
),
versions AS (
  SELECT *, CAST(sum(changed) OVER (PARTITION BY uuid ORDER BY n) AS BIGINT) AS version FROM marked
)
SELECT uuid, version, count(*) AS reports, min(file_name) AS first_file, max(file_name) AS last_file,
       {_SQL_STATE_COLUMNS}
FROM versions GROUP BY uuid, version, {_SQL_STATE_COLUMNS}
"""

TYPE_CODE_COUNTS_SQL = f"""
WITH src AS (SELECT * FROM alert_lines), {_SQL_DECODE}
SELECT type_text, any_value(alert_type) AS alert_type, count(*) AS lines
FROM decoded GROUP BY type_text
"""

SUBTYPE_CODE_COUNTS_SQL = f"""
WITH src AS (SELECT * FROM alert_lines), {_SQL_DECODE}
SELECT subtype_text, any_value(alert_subtype) AS alert_subtype, count(*) AS lines
FROM decoded GROUP BY subtype_text
"""

ALERT_COUNTS_SQL = f"""
WITH {_SQL_MATCHED.strip()},
src AS (SELECT line_id, file_name, line_no, line FROM qualifying), {_SQL_DECODE},
study AS (SELECT CAST(hour(report_time_utc) AS INTEGER) AS hour, road_type, alert_type, alert_subtype FROM decoded)
SELECT CASE grouping_id(hour, road_type, alert_type, alert_subtype)
         WHEN 7 THEN 'hour' WHEN 11 THEN 'road_type' WHEN 14 THEN 'subtype'
         WHEN 13 THEN 'type' WHEN 12 THEN 'type_subtype' END AS grouping,
       hour, road_type, alert_type, alert_subtype, count(*) AS alerts
FROM study
GROUP BY GROUPING SETS ((hour), (road_type), (alert_subtype), (alert_type), (alert_type, alert_subtype))
"""

# Even-odd test of every decoded alert against every ring edge.
_SQL_RINGS = """
rings AS (
  SELECT state AS ring_code, regexp_replace(state, '[0-9]+$', '') AS st,
         string_split(polygon, ';') AS pts
  FROM region_polygons
),
vertices AS (
  SELECT ring_code, st, i,
         CAST(string_split(pts[i], ',')[1] AS DOUBLE) AS lon,
         CAST(string_split(pts[i], ',')[2] AS DOUBLE) AS lat
  FROM rings, range(1, len(pts) + 1) t(i)
),
edges AS (
  SELECT a.ring_code, a.st, a.lon AS alon, a.lat AS alat, b.lon AS blon, b.lat AS blat
  FROM vertices a JOIN vertices b ON a.ring_code = b.ring_code AND b.i = a.i + 1
)"""

REGION_ALERT_COUNTS_SQL = f"""
WITH src AS (SELECT * FROM alert_lines), {_SQL_DECODE}, {_SQL_RINGS.strip()},
inside AS (
  SELECT d.row_no, d.uuid, e.ring_code, e.st
  FROM (SELECT *, row_number() OVER () AS row_no FROM decoded) d
  JOIN edges e ON (e.alat > d.latitude) <> (e.blat > d.latitude)
  WHERE d.longitude < e.alon + (d.latitude - e.alat) * (e.blon - e.alon) / (e.blat - e.alat)
  GROUP BY d.row_no, d.uuid, e.ring_code, e.st HAVING count(*) % 2 = 1
),
per_state AS (
  SELECT st, count(DISTINCT row_no) AS alerts, count(DISTINCT uuid) AS uuids FROM inside GROUP BY st
)
SELECT s.st AS state, COALESCE(alerts, 0) AS alerts, COALESCE(uuids, 0) AS uuids
FROM (SELECT DISTINCT st FROM rings) s LEFT JOIN per_state p ON s.st = p.st
"""

STUDY_TABLE_ROWS_SQL = f"""
WITH study AS ({STUDY_ROWS_SQL})
SELECT uuid, city, report_rating, confidence, reliability, alert_type, alert_subtype, road_type,
       magvar, street, pub_millis, report_time_utc,
       CAST(latitude AS DECIMAL(9,6)) AS latitude, CAST(longitude AS DECIMAL(9,6)) AS longitude
FROM study
WHERE uuid IS NOT NULL
  AND regexp_matches(uuid, '{A.UUID_PATTERN}')
  AND (city IS NULL OR length(city) <= 64) AND (street IS NULL OR length(street) <= 128)
  AND abs(latitude) < 999.9999995 AND abs(longitude) < 999.9999995
"""
