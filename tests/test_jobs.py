"""Jobs that write tables and report files, on small made-up inputs."""

import csv
import io
import json
import os
import uuid

import pytest

from wayline.operators import alerts as A
from wayline.plans.captures import load_study_table, write_duplicates


def _parts(folder):
    return "".join(open(os.path.join(folder, p), encoding="utf-8").read()
                   for p in sorted(os.listdir(folder)) if p.startswith("part-"))


def _study(spark):
    good = {"uuid": "0a0b0c0d-0000-4000-8000-000000000001", "city": "Gary, IN", "type": "JAM",
            "location": {"x": -87.3, "y": 41.5}, "pubMillis": 1460000000000}
    bad_uuid = dict(good, uuid="not-a-uuid")
    long_street = dict(good, street="s" * 129)
    rows = [(i + 1, "f", i + 1, json.dumps(d)) for i, d in enumerate([good, bad_uuid, long_street])]
    lines = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")
    return A.decoded_alerts(A.decode_alerts(lines))


def test_study_table_load_fails_unless_replacing(spark, scratch_dir):
    table = f"study_{uuid.uuid4().hex[:8]}"
    study = _study(spark)
    load_study_table(study, table, f"{scratch_dir}/rejects1")
    assert spark.table(table).count() == 1
    assert str(spark.table(table).schema["latitude"].dataType) == "DecimalType(9,6)"
    with pytest.raises(Exception):
        load_study_table(study, table, f"{scratch_dir}/rejects2")
    load_study_table(study, table, f"{scratch_dir}/rejects3", replace=True)
    assert spark.table(table).count() == 1
    reasons = sorted(tuple(r.reasons) for r in spark.read.json(f"{scratch_dir}/rejects3").collect())
    assert reasons == [("street:length",), ("uuid:format",)]


def test_duplicates_csv_lists_a_file_once_per_repeat(spark, scratch_dir):
    line = '{"a": "x, y"}'
    rows = [(1, "f1", 1, line), (2, "f1", 2, line), (3, "f1", 3, line), (4, "f2", 1, line), (5, "f2", 2, line)]
    lines = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")
    write_duplicates(lines, f"{scratch_dir}/dups")
    header, *body = list(csv.reader(io.StringIO(_parts(f"{scratch_dir}/dups"))))
    assert header == ["line", "file_name"]
    assert body == [[line, '["f1","f1","f2"]']]
