"""Queries and jobs over archived feed snapshots (table ``feed_snapshots``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.codes import ROAD_TYPES
from wayline.plans.captures import _SQL_RINGS
from wayline.operators import snapshots as S
from wayline.operators.geo import inside_ring, region_rings
from wayline.sinks.files import write_json_lines, write_with_header_rows
from wayline.tables import read_table


def snapshot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_snapshots")


def _flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.flatten_snapshots(S.parse_documents(snapshot_table(spark, data_dir)))


def _explored(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = S.enrich(_flat(spark, data_dir).filter(F.col("pub_millis").isNotNull()))
    return S.filter_local_period(enriched)


def list_snapshot_archive(spark: SparkSession, data_dir: str, prefix: str = "") -> DataFrame:
    """Archived snapshots under a key prefix with region, date, poll time, size."""
    return S.list_archive(snapshot_table(spark, data_dir), prefix)


def repartition_snapshot_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archived object with its parsed key fields, ready to be stored
    partitioned by region and date (see ``write_partitioned_archive``)."""
    return S.parse_archive_keys(snapshot_table(spark, data_dir)).select(
        "object_key", "state", "date", "poll_time", "stored_at", "body")


def flatten_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per alert of each parsed snapshot document."""
    return _flat(spark, data_dir).select(*S.FLAT_COLUMNS)


def snapshot_document_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot documents whose body does not parse."""
    return S.document_rejects(S.parse_documents(snapshot_table(spark, data_dir)))


def explore_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched snapshot alerts of the study period on the New York clock."""
    return _explored(spark, data_dir).select(*S.ENRICHED_COLUMNS)


def snapshot_describe_by(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.describe_by(_explored(spark, data_dir))


def approx_snapshot_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_quartiles(_explored(spark, data_dir))


def snapshot_overall_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.overall_means(_explored(spark, data_dir))


def snapshot_weekday_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.weekday_hour_counts(_explored(spark, data_dir))


def road_type_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.road_type_label_counts(_explored(spark, data_dir))


def snapshot_alert_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.alert_lifetimes(_flat(spark, data_dir))


def snapshot_counts_by_region_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.counts_by_region_day(S.parse_documents(snapshot_table(spark, data_dir))).select(
        "state", "date", "documents", "parsed_documents", "alerts", "uuids")


def snapshot_alerts_outside_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot alerts lying outside the ring of the region that returned them.

    Ring codes are unique, so each alert meets at most one ring.  The
    left join keeps alerts of
    regions without a ring, which are all reported.
    """
    flat = _flat(spark, data_dir).filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    flat = flat.withColumn("region", S.key_state(F.col("object_key")))
    rings = region_rings(read_table(spark, data_dir, "region_polygons")).select(
        F.col("ring_code").alias("region"), "edges")
    joined = flat.join(rings, "region", "left")
    inside = F.coalesce(inside_ring(F.col("lon"), F.col("lat"), F.col("edges")), F.lit(False))
    return joined.filter(~inside).select("object_key", "alert_index", "uuid", "lon", "lat")


# ---------------------------------------------------------------- jobs

def run_explore_snapshots(spark: SparkSession, archive_root: str, out_dir: str,
                          zone: str = S.DEFAULT_LOCAL_ZONE,
                          period: tuple[str, str] = S.DEFAULT_PERIOD) -> DataFrame:
    """Archive folder -> enriched, period-filtered CSV export and rejects.

    Every document is read with the explicit snapshot schema.  Writes
    ``out_dir/enriched`` (CSV with header, no index column) and
    ``out_dir/rejects`` (documents that do not parse); returns the enriched
    rows.
    """
    from wayline.sources.snapshots import scan_snapshot_documents

    docs = S.parse_documents(scan_snapshot_documents(spark, archive_root))
    flat = S.flatten_snapshots(docs).filter(F.col("pub_millis").isNotNull())
    enriched = S.filter_local_period(S.enrich(flat, zone), *period).select(*S.ENRICHED_COLUMNS)
    write_with_header_rows(enriched, [S.ENRICHED_COLUMNS], f"{out_dir}/enriched")
    write_json_lines(S.document_rejects(docs), f"{out_dir}/rejects")
    return enriched


def write_partitioned_archive(archive: DataFrame, path: str, salt_buckets: int = 8,
                              fmt: str = "parquet") -> None:
    """Store archive rows partitioned by ``state`` and ``date``, replacing the store.

    Rows are spread over ``salt_buckets`` tasks per (state, date) by a hash
    of the object key, so a region polled far more often than the others is
    written by several tasks; each task writes only its own partitions.
    ``fmt`` is any file format of Spark's writers (parquet, json, ...).
    """
    salt = F.pmod(F.xxhash64("object_key"), F.lit(salt_buckets))
    (archive.repartition("state", "date", salt)
     .sortWithinPartitions("state", "date", "object_key")
     .write.mode("overwrite").partitionBy("state", "date").format(fmt).save(path))


# ---------------------------------------------------------------- reference SQL

_SQL_DOCS = """
docs AS (
  SELECT object_key, body, stored_at,
         json_valid(body) AND left(trim(body, chr(32) || chr(9) || chr(13) || chr(10)), 1) = '{' AS ok
  FROM feed_snapshots
),
arr AS (
  SELECT object_key, body, CAST(json_extract(body, '$.alerts') AS JSON[]) AS alerts
  FROM docs WHERE ok
),
flat AS (
  SELECT object_key, CAST(i - 1 AS INTEGER) AS alert_index, alerts[i] AS a, body
  FROM arr, range(1, COALESCE(len(alerts), 0) + 1) t(i)
),
flat_cols AS (
  SELECT object_key, alert_index,
    json_extract_string(a, '$.uuid') AS uuid,
    json_extract_string(a, '$.city') AS city,
    json_extract_string(a, '$.street') AS street,
    json_extract_string(a, '$.type') AS type,
    json_extract_string(a, '$.subtype') AS subtype,
    TRY_CAST(json_extract_string(a, '$.reportRating') AS INTEGER) AS report_rating,
    TRY_CAST(json_extract_string(a, '$.confidence') AS INTEGER) AS confidence,
    TRY_CAST(json_extract_string(a, '$.reliability') AS INTEGER) AS reliability,
    TRY_CAST(json_extract_string(a, '$.roadType') AS INTEGER) AS road_type,
    TRY_CAST(json_extract_string(a, '$.magvar') AS INTEGER) AS magvar,
    TRY_CAST(json_extract_string(a, '$.nThumbsUp') AS INTEGER) AS n_thumbs_up,
    TRY_CAST(json_extract_string(a, '$.pubMillis') AS BIGINT) AS pub_millis,
    TRY_CAST(json_extract_string(a, '$.location.x') AS DOUBLE) AS lon,
    TRY_CAST(json_extract_string(a, '$.location.y') AS DOUBLE) AS lat,
    json_extract_string(body, '$.startTime') AS start_time,
    json_extract_string(body, '$.endTime') AS end_time,
    TRY_CAST(json_extract_string(body, '$.startTimeMillis') AS BIGINT) AS start_time_millis,
    TRY_CAST(json_extract_string(body, '$.endTimeMillis') AS BIGINT) AS end_time_millis
  FROM flat
)"""

_SQL_ROAD_LABEL = "CASE WHEN road_type IS NULL THEN 'N/A' " + " ".join(
    f"WHEN road_type = {k} THEN '{v}'" for k, v in ROAD_TYPES.items()) + " END"

_SQL_EXPLORED = f"""{_SQL_DOCS},
localized AS (
  SELECT *, CAST((epoch_ms(pub_millis) AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS TIMESTAMP) AS local_time
  FROM flat_cols
),
enriched AS (
  SELECT *,
    hour(local_time) + minute(local_time) / 60.0 + second(local_time) / 3600.0 AS hour,
    CAST(isodow(local_time) - 1 AS INTEGER) AS weekday,
    CAST(local_time AS DATE) AS local_date,
    {_SQL_ROAD_LABEL} AS road_type_label
  FROM localized
),
explored AS (
  SELECT * FROM enriched
  WHERE local_time > TIMESTAMP '{S.DEFAULT_PERIOD[0]}' AND local_time < TIMESTAMP '{S.DEFAULT_PERIOD[1]}'
)"""

_SQL_FLAT_COLUMNS = ", ".join(S.FLAT_COLUMNS)

ENRICHED_SNAPSHOT_ALERTS_SQL = f"""
WITH {_SQL_EXPLORED.strip()}
SELECT {", ".join(S.ENRICHED_COLUMNS)} FROM enriched
"""

FLAT_SNAPSHOT_ALERTS_SQL = f"""
WITH {_SQL_DOCS.strip()}
SELECT {_SQL_FLAT_COLUMNS} FROM flat_cols
"""

EXPLORED_SNAPSHOT_ALERTS_SQL = f"""
WITH {_SQL_EXPLORED.strip()}
SELECT {", ".join(S.ENRICHED_COLUMNS)} FROM explored
"""


def _sql_describe(metric: str, grouping: str) -> str:
    return f"""
SELECT '{metric}' AS metric, '{grouping}' AS grouping, {grouping} AS group_value,
  count({metric}) AS count, avg({metric}) AS mean, stddev_samp({metric}) AS std,
  CAST(min({metric}) AS DOUBLE) AS min,
  quantile_cont({metric}, 0.25) AS q25, quantile_cont({metric}, 0.5) AS q50,
  quantile_cont({metric}, 0.75) AS q75, CAST(max({metric}) AS DOUBLE) AS max
FROM explored WHERE {grouping} IS NOT NULL GROUP BY {grouping}"""


SNAPSHOT_STATISTICS_SQL = f"""
WITH {_SQL_EXPLORED.strip()}
""" + "\nUNION ALL\n".join(_sql_describe(m, g) for m in S.METRICS for g in S.GROUPINGS)

SNAPSHOT_MEANS_SQL = f"""
WITH {_SQL_EXPLORED.strip()}
SELECT avg(report_rating) AS mean_report_rating, avg(reliability) AS mean_reliability FROM explored
"""

WEEKDAY_HOUR_COUNTS_SQL = f"""
WITH {_SQL_EXPLORED.strip()}
SELECT weekday, CAST(floor(hour) AS INTEGER) AS hour_of_day, count(*) AS alerts,
       count(DISTINCT uuid) AS uuids
FROM explored GROUP BY ALL
"""

ROAD_TYPE_LABEL_COUNTS_SQL = f"""
WITH {_SQL_EXPLORED.strip()}
SELECT road_type_label, count(*) AS alerts FROM explored GROUP BY road_type_label
"""

ALERT_LIFETIMES_SQL = f"""
WITH {_SQL_DOCS.strip()}
SELECT uuid, count(DISTINCT object_key) AS snapshots, min(end_time_millis) AS first_seen_millis,
       max(end_time_millis) AS last_seen_millis, min(pub_millis) AS first_pub_millis,
       list(DISTINCT split_part(object_key, '/', 1) ORDER BY split_part(object_key, '/', 1)) AS regions
FROM flat_cols WHERE uuid IS NOT NULL GROUP BY uuid
"""

_SQL_KEY_DATE = (
    "CASE WHEN regexp_matches(split_part(object_key, '/', 2), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
    "THEN TRY_CAST(split_part(object_key, '/', 2) AS DATE) END"
)
_SQL_POLL_PATTERN = r"^(.*)_([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{2})-([0-9]{2})-([0-9]{2})\.json$"
_SQL_FILE = "split_part(object_key, '/', -1)"
_SQL_POLL_TIME = (
    f"CASE WHEN regexp_matches({_SQL_FILE}, '{_SQL_POLL_PATTERN}') "
    f"AND regexp_extract({_SQL_FILE}, '{_SQL_POLL_PATTERN}', 1) = split_part(object_key, '/', 1) "
    f"THEN TRY_CAST(regexp_extract({_SQL_FILE}, '{_SQL_POLL_PATTERN}', 2) || ' ' || "
    f"regexp_extract({_SQL_FILE}, '{_SQL_POLL_PATTERN}', 3) || ':' || "
    f"regexp_extract({_SQL_FILE}, '{_SQL_POLL_PATTERN}', 4) || ':' || "
    f"regexp_extract({_SQL_FILE}, '{_SQL_POLL_PATTERN}', 5) AS TIMESTAMP) END"
)

ARCHIVE_LISTING_SQL = f"""
SELECT object_key, split_part(object_key, '/', 1) AS state, {_SQL_KEY_DATE} AS date,
       {_SQL_POLL_TIME} AS poll_time, CAST(octet_length(encode(body)) AS BIGINT) AS size_bytes,
       CAST(stored_at AS TIMESTAMP) AS stored_at
FROM feed_snapshots
"""

PARTITIONED_ARCHIVE_SQL = f"""
SELECT object_key, split_part(object_key, '/', 1) AS state, {_SQL_KEY_DATE} AS date,
       {_SQL_POLL_TIME} AS poll_time, CAST(stored_at AS TIMESTAMP) AS stored_at, body
FROM feed_snapshots
"""

REGION_DAY_COUNTS_SQL = f"""
WITH {_SQL_DOCS.strip()},
per_doc AS (
  SELECT split_part(object_key, '/', 1) AS state, {_SQL_KEY_DATE} AS date, count(*) AS documents,
         count(*) FILTER (WHERE ok) AS parsed_documents
  FROM docs GROUP BY ALL
),
per_alert AS (
  SELECT split_part(object_key, '/', 1) AS state, {_SQL_KEY_DATE} AS date, count(*) AS alerts,
         count(DISTINCT uuid) AS uuids
  FROM flat_cols GROUP BY ALL
)
SELECT d.state, d.date, documents, parsed_documents, COALESCE(alerts, 0) AS alerts,
       COALESCE(uuids, 0) AS uuids
FROM per_doc d LEFT JOIN per_alert a
  ON d.state = a.state AND d.date IS NOT DISTINCT FROM a.date
"""

ALERTS_OUTSIDE_REGION_SQL = f"""
WITH {_SQL_DOCS.strip()}, {_SQL_RINGS.strip()},
located AS (SELECT * FROM flat_cols WHERE lon IS NOT NULL AND lat IS NOT NULL),
inside AS (
  SELECT f.object_key, f.alert_index
  FROM located f JOIN edges e
    ON e.ring_code = split_part(f.object_key, '/', 1) AND (e.alat > f.lat) <> (e.blat > f.lat)
  WHERE f.lon < e.alon + (f.lat - e.alat) * (e.blon - e.alon) / (e.blat - e.alat)
  GROUP BY f.object_key, f.alert_index HAVING count(*) % 2 = 1
)
SELECT l.object_key, l.alert_index, l.uuid, l.lon, l.lat
FROM located l LEFT JOIN inside i ON l.object_key = i.object_key AND l.alert_index = i.alert_index
WHERE i.object_key IS NULL
"""

DOCUMENT_REJECTS_SQL = """
SELECT object_key, 'bad_json' AS reason FROM feed_snapshots
WHERE NOT (json_valid(body) AND left(trim(body, chr(32) || chr(9) || chr(13) || chr(10)), 1) = '{')
"""
