"""Queries over alerts in time: incidents, activity and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.operators import snapshots as S
from wayline.operators import timelines as T
from wayline.operators.common import bind
from wayline.operators.geo import points_in_rings, region_rings
from wayline.plans.captures import _SQL_RINGS, COLLAPSED_ALERTS_SQL, collapse_alerts
from wayline.plans.snapshots import _SQL_DOCS
from wayline.tables import read_table


def alert_incidents(spark: SparkSession, data_dir: str, max_nm: float = 3.0, max_hours: float = 2.0) -> DataFrame:
    """The incident that each alert belongs to, for incidents reported under several ids."""
    return T.alert_incidents(collapse_alerts(spark, data_dir), max_nm, max_hours)


def peak_active_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and day the most alerts active at one instant, and when."""
    alerts = T.with_active_span(collapse_alerts(spark, data_dir)).select(
        "uuid", "first_millis", "last_millis", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    inside = points_in_rings(alerts, region_rings(read_table(spark, data_dir, "region_polygons")),
                             id_cols=["uuid", "first_millis", "last_millis"])
    return T.active_peaks(inside)


def snapshot_alert_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts that vanished from a region's feed and came back, with the polls that missed them."""
    docs = S.parse_documents(read_table(spark, data_dir, "feed_snapshots").select("object_key", "body")).where("parsed")
    uuids = F.transform(F.coalesce("doc.alerts", F.array().cast("array<string>")),
                        lambda a: F.from_json(a, S.ALERT_SCHEMA)["uuid"])
    polls = bind(docs.select(S.key_state(F.col("object_key")).alias("region"),
                             F.col("doc.endTimeMillis").try_cast("bigint").alias("end_millis"), "doc"), "uuids", uuids)
    return T.presence_gaps(polls)


# ---------------------------------------------------------------- reference SQL

# Counts the alerts active at every instant at which one starts or a day begins.
PEAK_ACTIVE_ALERTS_SQL = f"""
WITH alerts AS ({COLLAPSED_ALERTS_SQL}), {_SQL_RINGS.strip()},
spans AS (
  SELECT *, greatest(pub_millis, coalesce(epoch_ms(TRY_CAST(
    regexp_replace(regexp_extract(last_file, '^capture_([0-9-]+T[0-9-]+)Z', 1), 'T([0-9]+)-([0-9]+)-([0-9]+)$', ' \\1:\\2:\\3')
    AS TIMESTAMP)), pub_millis)) AS until
  FROM alerts
),
inside AS (
  SELECT a.uuid, a.pub_millis, a.until, e.ring_code, e.st
  FROM spans a JOIN edges e ON (e.alat > a.latitude) <> (e.blat > a.latitude)
  WHERE a.longitude < e.alon + (a.latitude - e.alat) * (e.blon - e.alon) / (e.blat - e.alat)
  GROUP BY ALL HAVING count(*) % 2 = 1
),
located AS (SELECT DISTINCT st, uuid, pub_millis, until FROM inside),
daily AS (
  SELECT *, unnest(range(pub_millis // {T.DAY_MILLIS}, until // {T.DAY_MILLIS} + 1)) AS day_no FROM located
),
instants AS (SELECT DISTINCT st, day_no, greatest(pub_millis, day_no * {T.DAY_MILLIS}) AS moment FROM daily),
counted AS (
  SELECT i.st, i.day_no, i.moment, count(*) AS active
  FROM instants i JOIN daily d ON d.st = i.st AND d.day_no = i.day_no AND i.moment BETWEEN d.pub_millis AND d.until
  GROUP BY ALL
),
totals AS (SELECT st, day_no, count(*) AS alerts FROM daily GROUP BY ALL)
SELECT t.st AS state, CAST(make_timestamp(t.day_no * {T.DAY_MILLIS} * 1000) AS DATE) AS day, t.alerts, c.active AS peak,
       make_timestamp(c.moment * 1000) AS peak_at
FROM totals t JOIN (
  SELECT *, row_number() OVER (PARTITION BY st, day_no ORDER BY active DESC, moment) AS rn FROM counted
) c ON c.st = t.st AND c.day_no = t.day_no AND c.rn = 1
"""

SNAPSHOT_ALERT_GAPS_SQL = f"""
WITH {_SQL_DOCS.strip()},
polls AS (
  SELECT region, millis, row_number() OVER (PARTITION BY region ORDER BY millis) AS no FROM (
    SELECT DISTINCT split_part(object_key, '/', 1) AS region,
           TRY_CAST(json_extract_string(body, '$.endTimeMillis') AS BIGINT) AS millis
    FROM docs WHERE ok) WHERE millis IS NOT NULL
),
sightings AS (
  SELECT DISTINCT p.region, f.uuid, p.millis, p.no
  FROM flat_cols f JOIN polls p ON p.region = split_part(f.object_key, '/', 1) AND p.millis = f.end_time_millis
  WHERE f.uuid IS NOT NULL
),
pairs AS (
  SELECT region, uuid, lag(millis) OVER w AS last_seen_millis, millis AS back_millis, no - lag(no) OVER w - 1 AS absent_polls
  FROM sightings WINDOW w AS (PARTITION BY region, uuid ORDER BY no)
)
SELECT * FROM pairs WHERE absent_polls > 0
"""
