"""Alerts over time: incidents, how many are active at once, and gaps in their presence."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayline.functions.geodesy import unit_normal
from wayline.operators.geo import CELL_REACHES, CROWD, proximity_join, valid_coordinates
from wayline.operators.graph import least_connected
from wayline.operators.storage import stored

DAY_MILLIS = 86_400_000
METRES_PER_NM = 1852
# Greatest radius of curvature of the WGS-84 ellipsoid, at the poles.
GREATEST_RADIUS = 6_399_594


# ---------------------------------------------------------------- incidents

def alert_incidents(alerts: DataFrame, max_nm: float = 3.0, max_hours: float = 2.0) -> DataFrame:
    """Group alerts of one type that lie close together in space and time.

    ``alerts`` has one row per alert.  Alerts closer than ``max_nm`` whose
    ``pub_millis`` differ by at most ``max_hours`` are linked; an incident is
    all that links join.  Alerts are first gathered in cells so small that all
    in one cell are linked; a crowded place thus needs no pairs of its own, and
    between two cells a single link counts.  Returns ``uuid``, ``incident``
    (the least uuid in it), ``alerts``, ``first_pub_millis``, ``last_pub_millis``.
    """
    span = int(max_hours * 3_600_000)
    side = max_nm * METRES_PER_NM / GREATEST_RADIUS / math.sqrt(3) * (1 - 1e-6)
    every = stored(alerts.select("uuid", "alert_type", "pub_millis", F.col("latitude").alias("lat"), F.col("longitude").alias("lon")))
    period = F.floor(F.col("pub_millis") / (span + 1))
    cell = [F.floor(c / side) for c in unit_normal(F.col("lat"), F.col("lon"))]
    placed = every.where(valid_coordinates(F.col("lat"), F.col("lon"))).withColumn("cell", F.struct("alert_type", period, *cell))
    heads = placed.groupBy("cell").agg(F.min("uuid").alias("head"))
    placed = stored(placed.join(heads, "cell").drop("cell"))
    # Times are cut into stretches of several spans.  The later alert of a pair looks back into those its span touches.
    stretch = CELL_REACHES * (span + 1)
    touched = F.sequence(F.floor((F.col("pub_millis") - span) / stretch), F.floor(F.col("pub_millis") / stretch))
    left = placed.select("lat", "lon", "alert_type", "head", "pub_millis", F.explode(touched).alias("stretch"))
    right = placed.select("lat", "lon", "alert_type", F.floor(F.col("pub_millis") / stretch).alias("stretch"),
                          F.col("head").alias("other_head"), F.col("pub_millis").alias("other_millis"))
    near = proximity_join(left, right, max_nm, left_id="head", right_id="other_head",
                          extra_keys=("stretch", "alert_type"), crowd=CROWD)
    links = near.where((F.col("pub_millis") - F.col("other_millis")).between(0, span)).select(
        F.col("head").alias("a"), F.col("other_head").alias("b")).distinct()
    roots = least_connected(links).withColumnRenamed("node", "head")
    joined = every.join(placed.select("uuid", "head"), "uuid", "left").join(roots, "head", "left").select(
        "uuid", "pub_millis", F.coalesce("root", "head", "uuid").alias("incident"))
    sizes = joined.groupBy("incident").agg(F.count(F.lit(1)).alias("alerts"), F.min("pub_millis").alias("first_pub_millis"),
                                           F.max("pub_millis").alias("last_pub_millis"))
    return joined.drop("pub_millis").join(sizes, "incident").select("uuid", "incident", "alerts", "first_pub_millis", "last_pub_millis")


# ---------------------------------------------------------------- activity

def with_active_span(alerts: DataFrame) -> DataFrame:
    """Add ``first_millis`` and ``last_millis``: publication and last capture.

    The last capture is read from the name of ``last_file``.  Without a valid
    time there, or one before the publication, the span is the publication alone.
    """
    text = F.regexp_extract("last_file", r"^capture_([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}-[0-9]{2}-[0-9]{2}Z)", 1)
    captured = F.unix_millis(F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH-mm-ssX")))
    return alerts.withColumns({
        "first_millis": F.col("pub_millis"),
        "last_millis": F.greatest(F.col("pub_millis"), F.coalesce(captured, F.col("pub_millis")))})


def active_peaks(spans: DataFrame, by: str = "state") -> DataFrame:
    """Per ``by`` and UTC day: spans active on it, the most at one instant, and the first such instant.

    Spans are cut at midnight.  Starts count up and ends count down, and the
    running sum over a day's instants is the number active.
    """
    day = F.explode(F.sequence(F.floor(F.col("first_millis") / DAY_MILLIS), F.floor(F.col("last_millis") / DAY_MILLIS)))
    daily = spans.select(by, "first_millis", "last_millis", day.alias("day_no"))
    start = F.greatest("first_millis", F.col("day_no") * DAY_MILLIS)
    moves = daily.select(by, "day_no", F.inline(F.array(
        F.struct(start.alias("at"), F.lit(1).alias("change")),
        F.struct((F.col("last_millis") + 1).alias("at"), F.lit(-1).alias("change")))))
    moves = moves.where(F.col("at") < (F.col("day_no") + 1) * DAY_MILLIS).groupBy(by, "day_no", "at").agg(
        F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("started"))
    active = F.sum("change").over(Window.partitionBy(by, "day_no").orderBy("at"))
    return (moves.withColumn("active", active).groupBy(by, "day_no")
            .agg(F.sum("started").alias("alerts"), F.max(F.struct("active", -F.col("at"))).alias("most"))
            .select(by, F.date_from_unix_date(F.col("day_no").cast("int")).alias("day"), "alerts",
                    F.col("most.active").alias("peak"), F.timestamp_millis(-F.col("most.col2")).alias("peak_at")))


# ---------------------------------------------------------------- presence in the feed

def presence_gaps(polls: DataFrame) -> DataFrame:
    """Runs of a region's polls that miss an alert which earlier and later polls carry.

    ``polls`` has ``region``, ``end_millis`` and ``uuids``, one row per readable
    document; documents of one instant are one poll.  Polls are numbered within
    their region, so a missing poll never counts.  Numbers and neighbours are
    found within days first and then across days, so that no task needs all
    polls of a region or all sightings of an alert.
    """
    seen = stored(polls.where("end_millis is not null").select(
        "region", "end_millis", F.floor(F.col("end_millis") / DAY_MILLIS).alias("day"), F.array_distinct("uuids").alias("uuids")))
    distinct = seen.select("region", "day", "end_millis").distinct()
    earlier = distinct.groupBy("region", "day").agg(F.count(F.lit(1)).alias("n")).select(
        "region", "day", (F.sum("n").over(Window.partitionBy("region").orderBy("day")) - F.col("n")).alias("earlier"))
    numbered = distinct.withColumn("no", F.row_number().over(Window.partitionBy("region", "day").orderBy("end_millis"))).join(
        earlier, ["region", "day"]).select("region", "end_millis", (F.col("no") + F.col("earlier")).alias("no"))
    sightings = stored(seen.select("region", "day", "end_millis", F.explode("uuids").alias("uuid")).where("uuid is not null")
                       .distinct().join(numbered, ["region", "end_millis"])
                       .select("region", "uuid", "day", F.struct("no", F.col("end_millis").alias("millis")).alias("poll")))
    same_day = sightings.select("region", "uuid", F.lag("poll").over(
        Window.partitionBy("region", "uuid", "day").orderBy("poll")).alias("before"), F.col("poll").alias("after"))
    days = sightings.groupBy("region", "uuid", "day").agg(F.min("poll").alias("after"), F.max("poll").alias("last"))
    over_days = days.select("region", "uuid", F.lag("last").over(
        Window.partitionBy("region", "uuid").orderBy("day")).alias("before"), "after")
    return same_day.unionByName(over_days).where("after.no > before.no + 1").select(
        "region", "uuid", F.col("before.millis").alias("last_seen_millis"), F.col("after.millis").alias("back_millis"),
        (F.col("after.no") - F.col("before.no") - 1).cast("bigint").alias("absent_polls"))
