"""Snapshot operators on small made-up documents."""

import json

import pandas as pd

from wayline.operators import snapshots as S


def docs(spark, items):
    return spark.createDataFrame([(k, b) for k, b in items], "object_key string, body string")


def alert(pm, **kw):
    a = {"uuid": "u1", "type": "JAM", "subtype": "", "reportRating": 3, "reliability": 6,
         "confidence": 1, "roadType": 1, "location": {"x": -86.1, "y": 39.7}, "pubMillis": pm}
    a.update(kw)
    return {k: v for k, v in a.items() if v is not ...}


def doc(*alerts, **meta):
    body = {"alerts": list(alerts), "startTime": "s", "endTime": "e",
            "startTimeMillis": 1, "endTimeMillis": 2}
    body.update(meta)
    return json.dumps(body)


def test_keys_flatten_and_rejects(spark):
    d = docs(spark, [
        ("IN/2017-07-02/IN_2017-07-02_08-00-00.json", doc(alert(1), alert(2, nThumbsUp="4"))),
        ("IN/2017-07-02/IN_2017-07-02_08-00-00 (1).json", doc()),
        ("MA/2017-02-30/MA_2017-02-30_08-00-00.json", json.dumps({"startTime": "x"})),
        ("OH/2017-07-03/OH_2017-07-03_09-00-00.json", '{"alerts":[{"uuid"'),
    ])
    listed = {r.object_key: r for r in S.list_archive(d.withColumn("stored_at", d.object_key)).collect()}
    first = listed["IN/2017-07-02/IN_2017-07-02_08-00-00.json"]
    assert (first.state, str(first.date), str(first.poll_time)) == ("IN", "2017-07-02", "2017-07-02 08:00:00")
    assert listed["IN/2017-07-02/IN_2017-07-02_08-00-00 (1).json"].poll_time is None
    assert listed["MA/2017-02-30/MA_2017-02-30_08-00-00.json"].date is None
    parsed = S.parse_documents(d)
    flat = S.flatten_snapshots(parsed).collect()
    assert [(r.alert_index, r.n_thumbs_up) for r in sorted(flat, key=lambda r: r.alert_index)] == [(0, None), (1, 4)]
    assert [r.object_key for r in S.document_rejects(parsed).collect()] == ["OH/2017-07-03/OH_2017-07-03_09-00-00.json"]
    counts = {(r.state, str(r.date)): (r.documents, r.parsed_documents, r.alerts, r.uuids)
              for r in S.counts_by_region_day(parsed).collect()}
    assert counts[("IN", "2017-07-02")] == (2, 2, 2, 1)
    assert counts[("OH", "2017-07-03")] == (1, 0, 0, 0)


def test_local_time_daylight_saving_and_period(spark):
    # 2017-03-12 06:59:59 UTC is 01:59:59 EST; one second later is 03:00:00 EDT.
    # 1498881600000 is 2017-07-01 00:00:00 and 1501300800000 2017-07-29 00:00:00 in New York.
    pms = [1489301999000, 1489302000000, 1498881600000, 1498881601000, 1501300799000, 1501300800000]
    d = docs(spark, [("IN/k/IN_x.json", doc(*[alert(pm, uuid=f"u{i}") for i, pm in enumerate(pms)]))])
    enriched = S.enrich(S.flatten_snapshots(S.parse_documents(d))).orderBy("pub_millis").collect()
    assert [str(r.local_time) for r in enriched[:2]] == ["2017-03-12 01:59:59", "2017-03-12 03:00:00"]
    assert enriched[0].hour == 1 + 59 / 60 + 59 / 3600 and enriched[0].weekday == 6
    kept = S.filter_local_period(S.enrich(S.flatten_snapshots(S.parse_documents(d)))).collect()
    assert sorted(r.pub_millis for r in kept) == [1498881601000, 1501300799000]


def test_describe_matches_pandas(spark):
    alerts = [alert(1, type="JAM", subtype="", reportRating=1, reliability=5, confidence=...),
              alert(2, type="JAM", subtype="", reportRating=4, reliability=7, confidence=...),
              alert(3, type="JAM", subtype="JAM_X", reportRating=10, reliability=9, confidence=...),
              alert(4, type="HAZARD", subtype=..., reportRating=2, reliability=..., confidence=...)]
    d = docs(spark, [("IN/k/IN_x.json", doc(*alerts))])
    flat = S.flatten_snapshots(S.parse_documents(d))
    got = {(r.metric, r.grouping, r.group_value): r for r in S.describe_by(flat).collect()}
    pdf = flat.toPandas()
    for metric in S.METRICS:
        for grouping in S.GROUPINGS:
            want = pdf.groupby(grouping)[metric].describe()
            for value, stats in want.iterrows():
                row = got[(metric, grouping, value)]
                assert row["count"] == stats["count"]
                for name, col in (("mean", "mean"), ("std", "std"), ("min", "min"), ("q25", "25%"),
                                  ("q50", "50%"), ("q75", "75%"), ("max", "max")):
                    w, g = stats[col], getattr(row, name)
                    assert (pd.isna(w) and g is None) or abs(w - g) < 1e-9, (metric, grouping, value, name)
    assert got[("confidence", "type", "JAM")]["count"] == 0


def test_union_and_partitioned_archive(spark, scratch_dir):
    from wayline.plans.snapshots import write_partitioned_archive

    a = spark.createDataFrame([("k1", 1)], "object_key string, x int")
    b = spark.createDataFrame([("k1", "t")], "object_key string, y string")
    rows = S.union_snapshots([a, b]).collect()
    assert len(rows) == 2 and {r.x for r in rows} == {1, None}
    d = docs(spark, [("IN/2017-07-02/IN_2017-07-02_08-00-00.json", doc()),
                     ("IN/2017-07-02/IN_2017-07-02_08-00-00 (1).json", doc()),
                     ("MA/bad-date/MA_x.json", doc())])
    keyed = S.parse_archive_keys(d)
    for _ in range(2):
        write_partitioned_archive(keyed, f"{scratch_dir}/store")
    back = spark.read.parquet(f"{scratch_dir}/store")
    assert back.count() == 3
    assert sorted(r.object_key for r in back.filter("state = 'IN'").collect())[0].startswith("IN/")


def test_explore_job_exports_csv_with_one_header(spark, scratch_dir):
    import os

    from wayline.plans.snapshots import run_explore_snapshots

    root = os.path.join(scratch_dir, "archive")
    items = {
        "IN/2017-07-10/IN_2017-07-10_12-00-00.json": doc(alert(1499700000000), alert(1499700001000, roadType=14)),
        "IN/2017-07-11/IN_2017-07-11_12-00-00.json": doc(alert(1499786400000, street="Main, St")),
        "OH/2017-07-12/OH_2017-07-12_12-00-00.json": '{"alerts":[',
    }
    for key, body in items.items():
        path = os.path.join(root, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write(body)
    out = os.path.join(scratch_dir, "explore")
    enriched = run_explore_snapshots(spark, root, out)
    assert enriched.count() == 3
    import csv
    import io

    folder = f"{out}/enriched"
    text = "".join(open(os.path.join(folder, p), encoding="utf-8").read()
                   for p in sorted(os.listdir(folder)) if p.startswith("part-"))
    header, *rows = list(csv.reader(io.StringIO(text)))
    assert header == S.ENRICHED_COLUMNS and len(rows) == 3
    streets = sorted(r[header.index("street")] for r in rows)
    assert "Main, St" in streets
    assert spark.read.json(f"{out}/rejects").count() == 1
