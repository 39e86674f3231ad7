"""Edge cases of the capture operators on small made-up capture lines."""

import json
import os

from wayline.operators import alerts as A
from wayline.plans.captures import run_alert_study

FIRST, LAST = 1451606400, 1483228799


def alert(uuid="0a0b0c0d-0000-4000-8000-000000000001", **kw):
    body = {"country": "US", "city": "Gary, IN", "reportRating": 2, "confidence": 1,
            "reliability": 7, "type": "ACCIDENT", "uuid": uuid, "roadType": 3, "magvar": 90,
            "subtype": "ACCIDENT_MINOR", "street": "I-65 N",
            "location": {"x": -87.3, "y": 41.5}, "pubMillis": 1460000000000}
    body.update(kw)
    return json.dumps({k: v for k, v in body.items() if v is not ...}, ensure_ascii=False)


def frame(spark, rows):
    data = [(i + 1, f, n, line) for i, (f, n, line) in enumerate(rows)]
    return spark.createDataFrame(data, "line_id bigint, file_name string, line_no int, line string")


def test_jam_substring_drops_streets_but_keeps_jam_type(spark):
    lines = frame(spark, [
        ("a", 1, alert(street="Jamsville jams Rd")),
        ("a", 2, alert(type="JAM", street="Jams Rd")),
        ("a", 3, '{"jams":[{"street":"x"}]}'),
    ])
    kept = sorted(r.line_no for r in A.drop_jam_lines(lines).collect())
    assert kept == [2]


def test_pattern_needs_pub_millis_last_and_window_is_half_open(spark):
    after = alert(pubMillis=1460000000000)[:-1] + ', "extra": 1}'
    lines = frame(spark, [
        ("a", 1, alert(pubMillis=FIRST * 1000)),            # first instant: kept
        ("a", 2, alert(pubMillis=LAST * 1000 - 1)),         # last ms before the end: kept
        ("a", 3, alert(pubMillis=LAST * 1000)),             # end second: dropped
        ("a", 4, alert(pubMillis=FIRST * 1000 - 1)),        # before: dropped
        ("a", 5, after),                                    # key after pubMillis: no match
        ("a", 6, "  " + alert() + " \r"),                   # blanks and CR are stripped
    ])
    got = sorted(r.line_no for r in A.qualifying_lines(lines, A.DEFAULT_PATTERN, FIRST, LAST).collect())
    assert got == [1, 2, 6]


def test_decode_defaults_codes_and_reasons(spark):
    lines = frame(spark, [
        ("a", 1, alert(confidence=..., reliability="7", type="accident", subtype="")),
        ("a", 2, alert(confidence=None, roadType=..., magvar=...)),
        ("a", 3, alert(location=...)),
        ("a", 4, alert()[:40]),
        ("a", 5, alert(magvar="north")),
        ("a", 6, alert(pubMillis=...)),
        ("a", 7, alert(type="POLICE", subtype="POLICE_VISIBLE", street="Ünïcode 🚗 st")),
        ("a", 8, "[1, 2]"),
    ])
    rows = {r.line_no: r for r in A.decode_alerts(lines).collect()}
    assert rows[1].reject_reason is None
    assert (rows[1].confidence, rows[1].reliability, rows[1].alert_type, rows[1].alert_subtype) == (0, 7, 1, 0)
    assert rows[2].confidence == 0 and rows[2].road_type is None and rows[2].magvar is None
    assert rows[3].reject_reason == "no_location"
    assert rows[4].reject_reason == "bad_json"
    assert rows[5].reject_reason == "bad_number"
    assert rows[6].reject_reason == "no_pub_millis"
    assert rows[7].alert_type == 0 and rows[7].street == "Ünïcode 🚗 st"
    assert rows[8].reject_reason == "bad_json"
    assert rows[1].latitude == 41.5 and rows[1].longitude == -87.3


def test_time_and_position_must_be_numbers(spark):
    lines = frame(spark, [
        ("a", 1, alert(pubMillis="1460000000000")),
        ("a", 2, alert(pubMillis=1460000000000.5)),
        ("a", 3, alert(pubMillis=10 ** 30)),
        ("a", 4, alert(location={"x": "-87.3", "y": 41.5})),
        ("a", 5, alert(location={"x": -87.3, "y": "NaN"})),
        ("a", 6, alert(location="here")),
        ("a", 7, alert(location={"x": -87, "y": 4.15e1}, street=12)),
        ("a", 8, alert(location={"x": None, "y": 4.15e1})),
    ])
    rows = {r.line_no: r for r in A.decode_alerts(lines).collect()}
    assert [rows[i].reject_reason for i in range(1, 9)] == ["no_pub_millis"] * 3 + ["no_location"] * 3 + [None, "no_location"]
    assert (rows[7].longitude, rows[7].latitude, rows[7].street, rows[7].report_rating) == (-87.0, 41.5, "12", rows[8].report_rating)


def test_in_file_duplicates_compare_exact_text_within_a_file(spark):
    line = alert()
    lines = frame(spark, [("a", 1, line), ("a", 2, line), ("a", 3, line), ("a", 4, line + " "),
                          ("b", 1, line), ("b", 2, line), ("c", 1, line)])
    dups = {(r.file_name, r.line): r.repeats for r in A.in_file_duplicates(lines).collect()}
    assert dups == {("a", line): 2, ("b", line): 1}
    report = A.duplicates_report(A.in_file_duplicates(lines)).collect()
    assert [list(r.file_names) for r in report] == [["a", "a", "b"]]


def test_subtype_strategies_differ_only_on_unclean_lines(spark):
    t = 1496900000000
    clean = frame(spark, [("f1", 1, alert(subtype="ACCIDENT_MAJOR", pubMillis=t)),
                          ("f2", 1, alert(subtype="JAM_HEAVY_TRAFFIC", pubMillis=t))])
    results = [sorted(r.file_name for r in fn(clean).collect()) for fn in
               (A.subtype_files_parsed, A.subtype_files_regex_parse, A.subtype_files_regex_only)]
    assert results == [["f1"], ["f1"], ["f1"]]
    named_in_street = frame(spark, [("f3", 1, alert(subtype="JAM_HEAVY_TRAFFIC",
                                                    street="ACCIDENT_MINOR Ave", pubMillis=t))])
    assert A.subtype_files_parsed(named_in_street).count() == 0
    assert A.subtype_files_regex_parse(named_in_street).count() == 1


def test_collapse_takes_last_report_in_capture_order(spark):
    u = "0a0b0c0d-0000-4000-8000-000000000009"
    lines = frame(spark, [
        ("capture_2017-01-01T00-00-00Z_h00_000001.json", 2, alert(uuid=u, confidence=5)),
        ("capture_2017-01-01T00-00-00Z_h00_000001.json", 1, alert(uuid=u, confidence=4)),
        ("capture_2016-12-31T00-00-00Z_h00_000000.json", 7, alert(uuid=u, confidence=9)),
    ])
    row = A.collapse_alerts(A.decoded_alerts(A.decode_alerts(lines))).first()
    assert (row.reports, row.files, row.confidence) == (3, 2, 5)
    assert row.first_file.startswith("capture_2016") and row.last_file.startswith("capture_2017")


def test_study_job_writes_clustered_file_and_rejects_unsafe_rows(spark, scratch_dir):
    u1 = "0a0b0c0d-0000-4000-8000-000000000001"
    u2 = "0a0b0c0d-0000-4000-8000-000000000002"
    lines = frame(spark, [
        ("f1", 1, alert(uuid=u2, pubMillis=1460000000002)),
        ("f1", 2, alert(uuid=u1, pubMillis=1460000000001)),
        ("f2", 1, alert(uuid=u2, pubMillis=1460000000003)),
        ("f2", 2, alert(uuid=u1, street='a "quoted" | piped street')),
        ("f2", 3, '{"jams":[]}'),
        ("f3", 1, alert(uuid=u1, pubMillis=1)),
    ])
    out = run_alert_study(lines, os.path.join(scratch_dir, "study"), FIRST, LAST)
    parts = sorted(p for p in os.listdir(out.study_file) if p.startswith("part-"))
    text = "".join(open(os.path.join(out.study_file, p), encoding="utf-8").read() for p in parts)
    header, *rows = text.splitlines()
    assert header == "|".join(A.STUDY_COLUMNS)
    assert [r.split("|")[0] for r in rows] == [u1, u2, u2]
    assert rows[0].split("|")[11] == "2016-04-07 03:33:20.001000+00:00"
    assert spark.read.json(out.study_rejects).count() == 1
    stats = spark.read.json(out.stats).first()
    assert (stats.files, stats.lines, stats.jam_lines, stats.study_rows, stats.study_uuids) == (2, 5, 1, 4, 2)
    staged = spark.read.parquet(out.staged_subset)
    assert staged.count() == 5 and "file_name" in staged.columns


def test_without_patterns_the_parsed_time_selects(spark):
    after = alert(pubMillis=1460000000000)[:-1] + ', "extra": 1}'
    lines = frame(spark, [("f1", 1, after), ("f1", 2, alert(pubMillis=1)), ("f2", 1, alert(location=...))])
    study = A.alert_study(lines, FIRST, LAST, file_regex=None, record_regex=None)
    got = sorted((r.file_name, r.line_no, r.reject_reason) for r in study.collect())
    assert got == [("f1", 1, None), ("f2", 1, "no_location")]
    assert sorted(r.file_name for r in A.matching_files(lines, None, FIRST, LAST).collect()) == ["f1", "f2"]
