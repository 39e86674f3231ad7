"""Sources on small made-up files."""

import os

import pytest

from wayline.operators import waybills as W
from wayline.operators.alerts import alert_study
from wayline.plans.captures import run_quoted_study
from wayline.sinks.files import read_quoted_file, write_quoted_file
from wayline.sources.capture import count_input_files, scan_capture_lines
from wayline.sources.snapshots import list_archive_files, scan_snapshot_documents
from wayline.sources.text import scan_delimited, scan_lines


def write(path, data, mode="w", encoding="utf-8"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    if "b" in mode:
        with open(path, mode) as fh:
            fh.write(data)
    else:
        with open(path, mode, encoding=encoding, newline="") as fh:
            fh.write(data)


def test_capture_folder_lines_and_numbers(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "captures")
    write(f"{folder}/a.json", '{"x":1}\r\n{"x":2}\r\n')
    write(f"{folder}/b.json", '{"y":1}\n\n{"y":3}')
    write(f"{folder}/empty.json", "")
    rows = sorted((r.file_name, r.line_no, r.line) for r in scan_capture_lines(spark, folder).collect())
    assert rows == [("a.json", 1, '{"x":1}\r'), ("a.json", 2, '{"x":2}\r'),
                    ("b.json", 1, '{"y":1}'), ("b.json", 2, ""), ("b.json", 3, '{"y":3}')]
    plain = scan_capture_lines(spark, folder, line_numbers=False)
    assert plain.count() == 5 and plain.filter("line_no IS NULL").count() == 5
    assert count_input_files(spark, folder) == 3


def test_large_capture_files_are_read_in_blocks(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "captures")
    write(f"{folder}/small.json", "one\n\ntwo\r\n")
    write(f"{folder}/large.json", "".join(f"line {i}\n" for i in range(1, 3000)) + "\n")
    block = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(block)
    spark.conf.set(block, "4096")
    try:
        rows = sorted((r.file_name, r.line_no, r.line) for r in scan_capture_lines(spark, folder, whole_file_bytes=100).collect())
    finally:
        spark.conf.set(block, before)
    assert rows == [("large.json", i, f"line {i}") for i in range(1, 3000)] + [
        ("large.json", 3000, ""), ("small.json", 1, "one"), ("small.json", 2, ""), ("small.json", 3, "two\r")]


def test_latin1_fixed_width_lines(spark, scratch_dir):
    rec = ("É" + "x" * 899).encode("latin-1")
    write(f"{scratch_dir}/wb/w.txt", rec + b"\n" + rec[:10] + b"\n", mode="wb")
    lines = scan_lines(spark, f"{scratch_dir}/wb", encoding="ISO-8859-1")
    got = sorted((len(r.line), r.line[0]) for r in lines.collect())
    assert got == [(10, "É"), (900, "É")]
    checked = W.check_records(lines.withColumnRenamed("line", "record"), keep=("file_name",))
    assert sorted(len(r.reasons) > 0 for r in checked.collect()) == [True, True]


def test_delimited_skips_header_per_file(spark, scratch_dir):
    write(f"{scratch_dir}/csv/a.csv", "A,B\r\n1,2\r\n3,4\r\n")
    write(f"{scratch_dir}/csv/b.csv", "A,B\n5,6")
    rows = sorted((r.file_name, r.line_no, r.line) for r in scan_delimited(spark, f"{scratch_dir}/csv").collect())
    assert rows == [("a.csv", 2, "1,2"), ("a.csv", 3, "3,4"), ("b.csv", 2, "5,6")]


def test_large_delimited_file_is_read_in_blocks(spark, scratch_dir):
    for name in ("a", "b"):
        write(f"{scratch_dir}/csv/{name}.csv", "A,B\n" + "".join(f"{name},{i}\r\n" for i in range(2, 3000)))
    block = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(block)
    spark.conf.set(block, "4096")
    try:
        lines = scan_delimited(spark, f"{scratch_dir}/csv")
        assert spark.read.text(f"{scratch_dir}/csv").rdd.getNumPartitions() > 4
        rows = sorted((r.file_name, r.line_no, r.line) for r in lines.collect())
    finally:
        spark.conf.set(block, before)
    assert rows == [(f"{name}.csv", i, f"{name},{i}") for name in ("a", "b") for i in range(2, 3000)]


def test_quoted_file_keeps_every_text(spark, scratch_dir):
    texts = [None, "", " ", " a ", "a|b", '"', '""', 'say "hi"', "\\", '\\"', "a\tb", "a\nb", "a\r\nb", "\r", "\n",
             "é日本😀", "#x", "null", "'", '"a|b"', "a\\"]
    rows = spark.createDataFrame([(t, i, u) for i, t in enumerate(texts) for u in texts], "a string, n int, b string")
    write_quoted_file(rows, f"{scratch_dir}/quoted")
    back = read_quoted_file(spark, f"{scratch_dir}/quoted", rows.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, rows.collect()))


def test_strict_study_names_the_first_bad_line(spark, scratch_dir):
    # Capture lines made up for this test; the second and third end like an alert but are broken.
    good = '{"uuid":"u","location":{"x":1,"y":2},"pubMillis":1460000000000}'
    lines = spark.createDataFrame([(1, "a.json", 1, good), (2, "b.json", 7, '{"uuid" 1460000000000}'),
                                   (3, "b.json", 2, "{1460000000000}")],
                                  "line_id long, file_name string, line_no int, line string")
    assert run_quoted_study(alert_study(lines), f"{scratch_dir}/lenient").count() == 1
    assert spark.read.json(f"{scratch_dir}/lenient/decode_rejects").count() == 2
    with pytest.raises(ValueError, match="b.json, line 2 "):
        run_quoted_study(alert_study(lines), f"{scratch_dir}/strict", strict=True)
    assert not os.path.exists(f"{scratch_dir}/strict/study")


def test_snapshot_archive_documents_and_listing(spark, scratch_dir):
    root = f"{scratch_dir}/archive"
    write(f"{root}/IN/2017-07-01/IN_2017-07-01_08-00-00.json", '{"alerts":[]}')
    write(f"{root}/IN/2017-07-01/IN_2017-07-01_08-00-00 (1).json", '{"alerts":[{}]}')
    write(f"{root}/MA/2017-07-02/MA_2017-07-02_09-00-00.json", "{")
    docs = {r.object_key: r.body for r in scan_snapshot_documents(spark, root).collect()}
    assert docs["IN/2017-07-01/IN_2017-07-01_08-00-00 (1).json"] == '{"alerts":[{}]}'
    listed = {r.object_key: r.size_bytes for r in list_archive_files(spark, root, prefix="IN/").collect()}
    assert listed == {"IN/2017-07-01/IN_2017-07-01_08-00-00.json": 13,
                      "IN/2017-07-01/IN_2017-07-01_08-00-00 (1).json": 15}
