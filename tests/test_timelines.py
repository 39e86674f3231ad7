"""Incidents, activity and gaps of alerts, against SQL and plain searches."""

import os
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import data_root
from wayline.functions.geodesy import ellipsoid_distance_nm
from wayline.operators import alerts as A
from wayline.operators import timelines as T
from wayline.plans import timelines as P

HOUR = 3_600_000


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [(P.peak_active_alerts, P.PEAK_ACTIVE_ALERTS_SQL),
                                       (P.snapshot_alert_gaps, P.SNAPSHOT_ALERT_GAPS_SQL)])
def test_query_matches_sql(spark, folder, query, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, data_dir), sql, data_dir)


def test_incidents_equal_a_search_of_all_pairs(spark):
    draw = random.Random(4)
    rows = [(f"u{i:03}", draw.randrange(2), draw.randrange(12 * HOUR), 41 + draw.random() * 0.4, 179.8 + draw.random() * 0.4)
            for i in range(250)]
    # A crowd at one place, positions across the antimeridian, exact limits of time, and an impossible latitude.
    rows += [(f"c{i:03}", 1, draw.randrange(HOUR), 10.0, 20.0 + draw.random() * 0.01) for i in range(80)]
    rows = [(u, k, t, lat, lon if lon <= 180 else lon - 360) for u, k, t, lat, lon in rows]
    rows += [("t1", 5, 0, 0.0, 0.0), ("t2", 5, 2 * HOUR, 0.0, 0.0), ("t3", 5, 4 * HOUR + 1, 0.0, 0.0),
             ("x1", 5, 0, 95.0, 0.0), ("x2", 5, 0, 95.0, 0.0)]
    alerts = spark.createDataFrame(rows, "uuid string, alert_type short, pub_millis long, latitude double, longitude double")
    a, b = alerts.alias("a"), alerts.alias("b")
    near = a.join(b, (F.col("a.alert_type") == F.col("b.alert_type")) & (F.col("a.uuid") < F.col("b.uuid"))
                  & (F.abs(F.col("a.pub_millis") - F.col("b.pub_millis")) <= 2 * HOUR)
                  & (F.col("a.latitude") <= 90) & (F.col("b.latitude") <= 90))
    nm = ellipsoid_distance_nm(*[F.col(c) for c in ("a.latitude", "a.longitude", "b.latitude", "b.longitude")])
    group = {row[0]: row[0] for row in rows}
    for one, other in near.where(nm < 3).select("a.uuid", "b.uuid").collect():
        low, high = sorted((group[one], group[other]))
        group = {uuid: low if head == high else head for uuid, head in group.items()}
    found = {r.uuid: r for r in T.alert_incidents(alerts).collect()}
    assert {uuid: r.incident for uuid, r in found.items()} == group
    assert len(set(group.values())) < len(group) - 100
    members = [row[2] for row in rows if group[row[0]] == "c000"]
    assert tuple(found["c007"])[2:] == (len(members), min(members), max(members))


def test_peaks_equal_a_count_of_every_instant(spark):
    draw = random.Random(6)
    day = T.DAY_MILLIS
    spans = []
    for _ in range(60):
        first = draw.randrange(-day, 2 * day) // 1000
        spans.append((draw.choice("AB"), first, first + draw.choice([0, 5, day // 2000])))
    # One unit here stands for a second of the day.
    rows = spark.createDataFrame([(s, a * 1000, b * 1000) for s, a, b in spans], "state string, first_millis long, last_millis long")
    expected = {}
    for state in "AB":
        for d in range(-1, 4):
            seconds = range(d * day // 1000, (d + 1) * day // 1000)
            own = [(a, b) for s, a, b in spans if s == state and a < seconds.stop and b >= seconds.start]
            if own:
                peak, at = max((sum(a <= t <= b for a, b in own), -t) for t in {max(a, seconds.start) for a, _ in own})
                expected[state, d] = (len(own), peak, -at * 1000)
    found = T.active_peaks(rows).select("state", F.unix_date("day"), "alerts", "peak", F.unix_millis("peak_at"))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found.collect()} == expected


def test_active_span_needs_a_valid_capture_time(spark):
    names = ["capture_1970-01-01T00-00-05Z_h1_2.json", "capture_1970-13-01T00-00-05Z_h1.json", "other.json", None,
             "capture_1970-01-01T00-00-00Z_h1.json"]
    rows = spark.createDataFrame([(2000, n) for n in names], "pub_millis long, last_file string")
    assert [r.last_millis for r in T.with_active_span(rows).collect()] == [5000, 2000, 2000, 2000, 2000]


def test_missed_polls_are_no_gaps(spark):
    day = T.DAY_MILLIS
    polls = [("R", 1, ["a", "b"]), ("R", 2, ["a"]), ("R", None, ["b"]), ("R", 3, []), ("R", 3, ["a", None]),
             ("R", day + 1, ["b"]), ("R", 3 * day, ["a", "b"]), ("S", 2, ["b"]), ("S", 5, ["b"])]
    found = T.presence_gaps(spark.createDataFrame(polls, "region string, end_millis long, uuids array<string>"))
    assert sorted(map(tuple, found.collect())) == [("R", "a", 3, 3 * day, 1), ("R", "b", 1, day + 1, 2)]


def test_history_of_one_busy_alert(spark):
    draw = random.Random(8)
    ratings = [draw.choice([1, 1, 1, 2, None]) for _ in range(2000)]
    rows = [(i, f"f{i:05}", 1, "busy", r) for i, r in enumerate(ratings)] + [(9999, "f00000", 2, "quiet", 1)]
    draw.shuffle(rows)
    state = {c: F.lit(None).cast("string") for c in A.STUDY_COLUMNS if c not in ("uuid", "report_rating")}
    decoded = spark.createDataFrame(
        rows, "line_id long, file_name string, line_no int, uuid string, report_rating short").withColumns(state)
    found = {(r.uuid, r.version): (r.reports, r.report_rating, r.first_file) for r in A.alert_history(decoded).collect()}
    expected, version = {("quiet", 1): (1, 1, "f00000")}, 0
    for i, rating in enumerate(ratings):
        if not i or rating != ratings[i - 1]:
            version += 1
            expected["busy", version] = (0, rating, f"f{i:05}")
        expected["busy", version] = (expected["busy", version][0] + 1, *expected["busy", version][1:])
    assert found == expected


def test_history_keeps_runs_instead_of_reports(spark):
    """Made-up reports of one alert whose state changes once."""
    lines = spark.range(2000).select(
        F.col("id").alias("line_id"), F.format_string("f%04d", "id").alias("file_name"), F.lit(1).alias("line_no"),
        F.format_string('{"uuid":"u","confidence":%d,"pubMillis":1490000000000,"location":{"x":-86.0,"y":40.0}}',
                        F.floor(F.col("id") / 1500)).alias("line"))
    history = A.alert_history(A.decoded_alerts(A.decode_alerts(lines)))
    assert spark.read.parquet(*history.inputFiles()).count() < 100
    assert sorted((r.version, r.reports, r.first_file, r.last_file) for r in history.collect()) == [
        (1, 1500, "f0000", "f1499"), (2, 500, "f1500", "f1999")]
