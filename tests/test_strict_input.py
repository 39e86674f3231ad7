"""Odd input that must be rejected, or must not take good rows with it.

All lines and documents here are made up or deliberately corrupted for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wayline.functions.geodesy import METRES_PER_NM, ellipsoid_distance_nm
from wayline.functions.timefuncs import instant_in_zone
from wayline.operators import alerts as A
from wayline.operators import snapshots as S
from wayline.operators.crashes import crash_zone
from wayline.operators.validation import Field, field_check
from wayline.plans import captures, rail

GOOD = '{"uuid":"a","subtype":"ACCIDENT_MINOR","location":{"x":1,"y":2},"pubMillis":1496900000000}'


def test_only_one_whole_json_object_decodes(spark):
    lines = {GOOD: None, f" {GOOD}\r": None, GOOD + GOOD: "bad_json", GOOD + "," + GOOD: "bad_json",
             GOOD + " x": "bad_json", GOOD.replace('"', "'"): "bad_json",
             GOOD.replace('"x":1', '"x":NaN'): "bad_json", GOOD.replace('"x":1', '"x":"NaN"'): "no_location",
             GOOD.replace('"x":1', '"x":"1d"'): "no_location",
             GOOD.replace('{"x":1,"y":2}', '"here"'): "no_location"}
    df = spark.createDataFrame([(i, f"f{i}", t) for i, t in enumerate(lines)], "line_id int, file_name string, line string")
    found = {r.line_id: r.reject_reason for r in A.decode_alerts(df).collect()}
    assert [found[i] for i in range(len(lines))] == list(lines.values())
    broken = {f"f{i}" for i, reason in enumerate(lines.values()) if reason == "bad_json"}
    for find in (A.subtype_files_parsed, A.subtype_files_regex_parse):
        assert {r.file_name for r in find(df).collect()} == {f"f{i}" for i in range(len(lines))} - broken


def test_odd_alert_leaves_its_document_readable(spark):
    bodies = ['{"alerts":[{"uuid":"a","location":"text"},{"uuid":"b","location":{"x":1,"y":2}},7],"startTime":"q"}',
              '{"alerts":[]} tail']
    docs = S.parse_documents(spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "object_key string, body string"))
    rows = S.flatten_snapshots(docs).orderBy("alert_index").collect()
    assert [(r.uuid, r.lon, r.start_time) for r in rows] == [("a", None, "q"), ("b", 1.0, "q"), (None, None, "q")]
    assert [r.object_key for r in S.document_rejects(docs).collect()] == ["1"]


@pytest.mark.parametrize("end", ["\n", "\r"])
def test_line_break_after_a_number_is_rejected(spark, end):
    df = spark.createDataFrame([("12" + end,)], "v string")
    for field in (Field("n", "int"), Field("n", "float"), Field("n", "decimal", precision=5, scale=1)):
        assert df.select(field_check(field, F.col("v"))[1]).first()[0] == "N:type"
    uuid = "0a0a0a0a-0000-0000-0000-0a0a0a0a0a0a"
    assert spark.createDataFrame([(uuid, uuid + end)], "a string, b string").select(
        F.col("a").rlike(A.UUID_PATTERN), F.col("b").rlike(A.UUID_PATTERN)).first()[:] == (True, False)


def test_distances_near_the_antipode(spark):
    # Published test distances in metres; exact antipodes lie half a meridian apart.
    cases = [(0.0, 0.0, 0.5, 179.5, 19936288.579), (0.0, 0.0, 0.5, 179.7, 19944127.421),
             (0.0, 0.0, 0.0, 180.0, 20003931.459), (30.0, 10.0, -30.0, -170.0, 20003931.459)]
    df = spark.createDataFrame(cases, "a double, b double, c double, d double, metres double")
    nm = ellipsoid_distance_nm(*map(F.col, "abcd"))
    for row in df.select("metres", (nm * METRES_PER_NM).alias("found")).collect():
        assert row.found == pytest.approx(row.metres, abs=0.01)


def test_file_filters_report_files_examined(spark, scratch_dir):
    df = spark.createDataFrame([("f1", GOOD), ("f2", "jams"), ("f3", "broken")], "file_name string, line string")
    report = {r["filter"]: (r.files_examined, r.files_matched) for r in captures.run_file_filters(df, scratch_dir).collect()}
    assert report == {"capture_file_filter": (3, 0), "subtype_files_parsed": (3, 1),
                      "subtype_files_regex_parse": (3, 1), "subtype_files_regex_only": (3, 1)}


def test_crash_clock_follows_the_state(spark):
    rows = [(17, "2017-06-01 12:00:00", "2017-06-01 17:00:00"), (6, "2017-06-01 12:00:00", "2017-06-01 19:00:00"),
            (26, "2016-11-06 01:30:00", "2016-11-06 05:30:00"), (26, "2017-03-12 02:30:00", "2017-03-12 07:30:00")]
    df = spark.createDataFrame(rows, "state int, clock string, utc string")
    got = df.select(F.unix_seconds(instant_in_zone(F.col("clock").cast("timestamp_ntz"), crash_zone(F.col("state")))).alias("s"), "utc")
    for row in got.collect():
        assert row.s == dt.datetime.fromisoformat(row.utc + "+00:00").timestamp()


def test_tab_in_a_key_field_is_reported(spark, scratch_dir):
    records = spark.createDataFrame([(1, "1" * 900), (2, "\t" * 900), (3, "short")], "record_id bigint, record string")
    assert rail.fixed_width_to_tsv(records, f"{scratch_dir}/tsv", f"{scratch_dir}/rejects") == 1
    found = {r.record_id: r.reason for r in spark.read.json(f"{scratch_dir}/rejects").collect()}
    assert found == {2: "tab_in_field", 3: "short_record"}
