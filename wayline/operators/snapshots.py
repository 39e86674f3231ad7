"""Operators over archived feed snapshots.

A snapshot document is one JSON object: an ``alerts`` array and four time
range fields.  Documents are parsed with an explicit schema in which every
alert value is read as text and cast afterwards, so keys missing from some
documents simply come out NULL and a stray value type cannot hide a record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayline.functions.codes import road_type_label
from wayline.operators.common import bind, bind_json_object, json_number
from wayline.functions.timefuncs import (DEFAULT_LOCAL_ZONE, fractional_hour, monday_weekday,
                                         safe_date, to_local_time)

_S = T.StringType()

ALERT_KEYS = ["uuid", "city", "street", "type", "subtype", "reportRating", "confidence",
              "reliability", "roadType", "magvar", "nThumbsUp", "pubMillis"]

ALERT_SCHEMA = T.StructType(
    [T.StructField(k, _S) for k in ALERT_KEYS]
    + [T.StructField("location", T.StructType([T.StructField("x", _S), T.StructField("y", _S)]))])

# Alerts stay text at first, so that an odd one cannot spoil its document.
SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("alerts", T.ArrayType(_S)),
    T.StructField("startTime", _S),
    T.StructField("endTime", _S),
    T.StructField("startTimeMillis", _S),
    T.StructField("endTimeMillis", _S),
])

# Output columns of a flattened alert row.
FLAT_COLUMNS = [
    "object_key", "alert_index", "uuid", "city", "street", "type", "subtype",
    "report_rating", "confidence", "reliability", "road_type", "magvar", "n_thumbs_up",
    "pub_millis", "lon", "lat", "start_time", "end_time", "start_time_millis", "end_time_millis",
]
ENRICHED_COLUMNS = FLAT_COLUMNS + ["local_time", "hour", "weekday", "local_date", "road_type_label"]

# Study period on the local clock: both bounds exclusive.
DEFAULT_PERIOD = ("2017-07-01 00:00:00", "2017-07-29 00:00:00")


# ---------------------------------------------------------------- archive keys

def key_state(key: Column) -> Column:
    """Region code: the key text before the first '/'."""
    return F.substring_index(key, "/", 1)


def key_date(key: Column) -> Column:
    """Second key segment read as YYYY-MM-DD; NULL when it is not a real date."""
    seg = F.split_part(key, F.lit("/"), F.lit(2))
    pat = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
    return F.when(seg.rlike(pat), safe_date(F.regexp_extract(seg, pat, 1),
                                            F.regexp_extract(seg, pat, 2),
                                            F.regexp_extract(seg, pat, 3)))


def key_poll_time(key: Column) -> Column:
    """UTC poll instant from a file name '<state>_YYYY-MM-DD_HH-MM-SS.json'."""
    name = F.substring_index(key, "/", -1)
    pat = r"^(.*)_([0-9]{4})-([0-9]{2})-([0-9]{2})_([0-9]{2})-([0-9]{2})-([0-9]{2})\.json$"

    def g(i: int) -> Column:
        return F.regexp_extract(name, pat, i).cast("int")

    stamp = F.try_make_timestamp(g(2), g(3), g(4), g(5), g(6),
                                 F.regexp_extract(name, pat, 7).cast("decimal(16,6)"), F.lit("UTC"))
    return F.when(name.rlike(pat) & (F.regexp_extract(name, pat, 1) == key_state(key)), stamp)


def parse_archive_keys(docs: DataFrame, key_col: str = "object_key") -> DataFrame:
    """Add ``state``, ``date`` and ``poll_time`` parsed from the object key."""
    key = F.col(key_col)
    return docs.withColumns({"state": key_state(key), "date": key_date(key),
                             "poll_time": key_poll_time(key)})


def list_archive(snapshots: DataFrame, prefix: str = "") -> DataFrame:
    """Archived objects under ``prefix`` with region, date, poll time and size."""
    listed = snapshots.filter(F.col("object_key").startswith(prefix)) if prefix else snapshots
    return parse_archive_keys(listed).select(
        "object_key", "state", "date", "poll_time",
        F.octet_length("body").cast("bigint").alias("size_bytes"), "stored_at")


# ---------------------------------------------------------------- documents

def parse_documents(docs: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``doc`` (the parsed document) and ``parsed`` (whether it parsed)."""
    staged = bind_json_object(docs, "doc", F.col(body_col), SNAPSHOT_SCHEMA)
    return staged.withColumn("parsed", F.col("doc").isNotNull())


def document_rejects(parsed_docs: DataFrame) -> DataFrame:
    """Documents whose body does not parse: ``object_key, reason``."""
    return parsed_docs.filter(~F.col("parsed")).select("object_key", F.lit("bad_json").alias("reason"))


def _alert_columns(a: Column) -> list[Column]:
    return [
        a["uuid"].alias("uuid"), a["city"].alias("city"), a["street"].alias("street"),
        a["type"].alias("type"), a["subtype"].alias("subtype"),
        a["reportRating"].try_cast("int").alias("report_rating"),
        a["confidence"].try_cast("int").alias("confidence"),
        a["reliability"].try_cast("int").alias("reliability"),
        a["roadType"].try_cast("int").alias("road_type"),
        a["magvar"].try_cast("int").alias("magvar"),
        a["nThumbsUp"].try_cast("int").alias("n_thumbs_up"),
        a["pubMillis"].try_cast("bigint").alias("pub_millis"),
        json_number(a["location"]["x"]).alias("lon"),
        json_number(a["location"]["y"]).alias("lat"),
    ]


def flatten_snapshots(parsed_docs: DataFrame) -> DataFrame:
    """One row per alert of each parsed document (``alert_index`` 0-based),
    carrying the document's time range; values as given, NULL when absent."""
    ok = parsed_docs.filter(F.col("parsed"))
    exploded = ok.select(
        "object_key", F.posexplode("doc.alerts").alias("alert_index", "_text"),
        F.col("doc.startTime").alias("start_time"), F.col("doc.endTime").alias("end_time"),
        F.col("doc.startTimeMillis").try_cast("bigint").alias("start_time_millis"),
        F.col("doc.endTimeMillis").try_cast("bigint").alias("end_time_millis"),
    )
    parsed = bind(exploded, "_a", F.from_json("_text", ALERT_SCHEMA))
    return parsed.select(
        "object_key", F.col("alert_index").cast("int").alias("alert_index"),
        *_alert_columns(F.col("_a")),
        "start_time", "end_time", "start_time_millis", "end_time_millis",
    )


def enrich(flat: DataFrame, zone: str = DEFAULT_LOCAL_ZONE) -> DataFrame:
    """Add the local clock of ``zone`` and its features, and road-type labels."""
    local = to_local_time(F.col("pub_millis"), zone)
    staged = flat.withColumn("local_time", local)
    lt = F.col("local_time")
    return staged.withColumns({
        "hour": fractional_hour(lt),
        "weekday": monday_weekday(lt),
        "local_date": F.to_date(lt),
        "road_type_label": road_type_label(F.col("road_type")),
    })


def filter_local_period(enriched: DataFrame, start: str = DEFAULT_PERIOD[0],
                        end: str = DEFAULT_PERIOD[1], city: str | None = None) -> DataFrame:
    """Rows strictly between two local clock times; optionally one city."""
    lt = F.col("local_time")
    kept = enriched.filter((lt > F.lit(start).cast("timestamp_ntz"))
                           & (lt < F.lit(end).cast("timestamp_ntz")))
    return kept.filter(F.col("city") == city) if city is not None else kept


# ---------------------------------------------------------------- statistics

METRICS = ("report_rating", "reliability", "confidence")
GROUPINGS = ("type", "subtype")


def _grouped_stats(df: DataFrame, per_metric, metrics, groupings) -> DataFrame:
    staged = df.select(*groupings, *[F.col(m).cast("double").alias(m) for m in metrics])
    aggs = [F.grouping_id().alias("_gid")]
    for m in metrics:
        aggs.extend(e.alias(f"{m}__{n}") for n, e in per_metric(F.col(m)).items())
    sets = [[g] for g in groupings]
    result = staged.groupingSets(sets, *groupings).agg(*aggs)
    stat_names = list(per_metric(F.col(metrics[0])).keys())
    n = len(groupings)
    rows = []
    for m in metrics:
        for i, g in enumerate(groupings):
            gid = (1 << n) - 1 - (1 << (n - 1 - i))
            rows.append(F.when(F.col("_gid") == gid, F.struct(
                F.lit(m).alias("metric"), F.lit(g).alias("grouping"),
                F.col(g).alias("group_value"),
                *[F.col(f"{m}__{s}").alias(s) for s in stat_names])))
    stacked = result.select(F.explode(F.filter(F.array(*rows), lambda r: r.isNotNull())).alias("r"))
    return stacked.select("r.*").filter(F.col("group_value").isNotNull())


def describe_by(df: DataFrame, metrics=METRICS, groupings=GROUPINGS) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each metric by each
    grouping, from one grouping-sets aggregation.

    Quartiles interpolate linearly at p(count - 1) of the sorted values
    (``percentile``), which keeps one counter per distinct value and
    combines partially, so a large group is not gathered in one task.
    """
    def stats(c: Column) -> dict[str, Column]:
        q = F.percentile(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
        return {"count": F.count(c), "mean": F.avg(c), "std": F.stddev_samp(c), "min": F.min(c),
                "q25": q[0], "q50": q[1], "q75": q[2], "max": F.max(c)}

    return _grouped_stats(df, stats, metrics, groupings)


def approx_quartiles(df: DataFrame, metrics=METRICS, groupings=GROUPINGS,
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles (rank error at most 1/accuracy of the count) with
    exact counts, for groups with at least one value."""
    def stats(c: Column) -> dict[str, Column]:
        q = F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy)
        return {"count": F.count(c), "q25": q[0], "q50": q[1], "q75": q[2]}

    return _grouped_stats(df, stats, metrics, groupings).filter(F.col("count") > 0)


def overall_means(df: DataFrame) -> DataFrame:
    """Mean report rating and reliability, ignoring missing values."""
    return df.agg(F.avg("report_rating").alias("mean_report_rating"),
                  F.avg("reliability").alias("mean_reliability"))


def weekday_hour_counts(enriched: DataFrame) -> DataFrame:
    """Alerts and distinct uuids by local weekday and whole local hour."""
    return (enriched.groupBy("weekday", F.floor("hour").cast("int").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("alerts"), F.count_distinct("uuid").alias("uuids")))


def road_type_label_counts(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("road_type_label").agg(F.count(F.lit(1)).alias("alerts"))


def alert_lifetimes(flat: DataFrame) -> DataFrame:
    """Per uuid: snapshots carrying it, first and last seen, first pubMillis,
    and the sorted distinct regions whose polls returned it."""
    return (flat.filter(F.col("uuid").isNotNull())
            .groupBy("uuid")
            .agg(F.count_distinct("object_key").alias("snapshots"),
                 F.min("end_time_millis").alias("first_seen_millis"),
                 F.max("end_time_millis").alias("last_seen_millis"),
                 F.min("pub_millis").alias("first_pub_millis"),
                 F.sort_array(F.collect_set(key_state(F.col("object_key")))).alias("regions")))


def counts_by_region_day(parsed_docs: DataFrame) -> DataFrame:
    """Per (state, date) of the key: documents, parsed documents, alerts and
    distinct alert uuids, in one aggregation over documents and their alerts."""
    keyed = parse_archive_keys(parsed_docs)
    alerts = F.when(F.col("parsed"), F.col("doc.alerts"))
    rows = keyed.select("state", "date", "parsed",
                        F.posexplode_outer(alerts).alias("_i", "_a"))
    first_row = F.col("_i").isNull() | (F.col("_i") == 0)
    return rows.groupBy("state", "date").agg(
        F.count_if(first_row).alias("documents"),
        F.count_if(first_row & F.col("parsed")).alias("parsed_documents"),
        F.count("_i").alias("alerts"),
        F.count_distinct(F.get_json_object("_a", "$.uuid")).alias("uuids"),
    )


def union_snapshots(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL of flattened or enriched frames by column name; a column
    missing from a frame is NULL in its rows and duplicates stay."""
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame, allowMissingColumns=True)
    return result
