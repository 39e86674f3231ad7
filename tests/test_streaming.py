"""Streaming jobs on small made-up input: once each, across a restart."""

import json
import os

from wayline.operators import alerts as A
from wayline.operators import snapshots as S
from wayline.streaming.captures import start_capture_decode
from wayline.streaming.common import read_sink
from wayline.streaming.latest import latest_alerts, start_latest_alerts
from wayline.streaming.snapshots import start_snapshot_ingest


def _line(i, **kw):
    body = {"uuid": f"u{i % 3}", "type": "JAM", "subtype": "", "confidence": 1,
            "location": {"x": -86.0 + i / 100, "y": 40.0}, "pubMillis": 1490000000000 + i}
    body.update(kw)
    return json.dumps(body)


def test_capture_stream_decodes_each_line_once_across_restart(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    rows = []
    for f in range(6):
        for n in range(1, 5):
            i = f * 10 + n
            line = _line(i)
            if n == 3 and f % 2:
                line = '{"jams":[]}'
            if n == 4 and f == 5:
                line = line[:20]
            rows.append((i, f"capture_{f:02d}.json", n, line))
    rows.append((999, "capture_03.json", 5, rows[12][3]))   # repeated line in one file
    df = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")
    paths = dict(sink=f"{scratch_dir}/sink", rejects=f"{scratch_dir}/rejects",
                 checkpoint=f"{scratch_dir}/checkpoint")
    early = df.filter("file_name < 'capture_03.json'")
    late = df.filter("file_name >= 'capture_03.json'")
    for phase, part in (("p1", early), ("p2", late)):
        part.repartition(3, "file_name").write.parquet(f"{landing}/{phase}")
        q = start_capture_decode(spark, f"{landing}/*/*.parquet", paths["sink"], paths["rejects"],
                                 paths["checkpoint"], max_files_per_trigger=1)
        q.awaitTermination()
    want = A.decoded_alerts(A.decode_alerts(A.drop_jam_lines(df))).select("line_id", *A.STUDY_COLUMNS)
    got = read_sink(spark, paths["sink"])
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert read_sink(spark, paths["rejects"]).count() == 1


def test_snapshot_stream_reads_archive_documents(spark, scratch_dir):
    root = os.path.join(scratch_dir, "archive")
    docs = {
        "IN/2017-07-02/IN_2017-07-02_08-00-00.json":
            {"alerts": [json.loads(_line(1)), json.loads(_line(2, roadType=8))],
             "startTime": "2017-07-02 07:59:00:000", "endTime": "2017-07-02 08:00:00:000",
             "startTimeMillis": 1498982340000, "endTimeMillis": 1498982400000},
        "IN/2017-07-02/IN_2017-07-02_08-00-00 (1).json": {"alerts": []},
        "MA/2017-07-03/MA_2017-07-03_09-00-00.json": None,
    }
    checkpoint, sink, rejects = (f"{scratch_dir}/{n}" for n in ("checkpoint", "sink", "rejects"))
    for i, (key, doc) in enumerate(docs.items()):
        path = os.path.join(root, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            # Documents span several lines, as archived feed responses may.
            fh.write('{"alerts":[{"uuid"' if doc is None else json.dumps(doc, indent=1))
        q = start_snapshot_ingest(spark, root, sink, rejects, checkpoint, layout="documents")
        q.awaitTermination()
    got = read_sink(spark, sink)
    assert got.columns == S.ENRICHED_COLUMNS
    rows = sorted(got.collect(), key=lambda r: r.alert_index)
    assert [r.object_key for r in rows] == ["IN/2017-07-02/IN_2017-07-02_08-00-00.json"] * 2
    assert rows[1].road_type_label == "4x4 Trails"
    assert [r.object_key for r in read_sink(spark, rejects).collect()] == [
        "MA/2017-07-03/MA_2017-07-03_09-00-00.json"]


def test_latest_states_survive_restarts_and_late_files(spark, scratch_dir):
    """Made-up reports of three alerts; the file with the earliest name arrives last."""
    rows = [(n * 10 + k, f"f{n}", k, _line(k % 3, confidence=n)) for n in range(9) for k in range(4)]
    lines = spark.createDataFrame([*rows, (999, "f3", 9, "{broken")], "line_id bigint, file_name string, line_no int, line string")
    for names in (["f5", "f1"], ["f8"], ["f2", "f3", "f7"], ["f4", "f6"], ["f0"]):
        for name in names:
            lines.where(lines.file_name == name).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        start_latest_alerts(spark, f"{scratch_dir}/in", f"{scratch_dir}/table", f"{scratch_dir}/rejects",
                            f"{scratch_dir}/checkpoint", max_files_per_trigger=1, merge_every=3).awaitTermination()
        arrived = spark.read.parquet(f"{scratch_dir}/in")
        expected = A.collapse_alerts(A.decoded_alerts(A.decode_alerts(A.drop_jam_lines(arrived))))
        found = latest_alerts(spark, f"{scratch_dir}/table")
        assert found.columns == expected.columns
        assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
    assert read_sink(spark, f"{scratch_dir}/rejects").count() == 1
