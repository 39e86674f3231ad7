"""Physical plan shape: no nested loops, no Python evaluation, pruned scans."""

import re

import pytest

from wayline.plans import captures, crashes, rail, snapshots

ALL_QUERIES = [
    captures.alert_study_extract, captures.capture_ingest_stats, captures.collapse_alerts,
    captures.alert_counts_by_dimension, captures.alert_region_counts,
    captures.subtype_files_parsed, captures.duplicates_report,
    snapshots.explore_snapshots, snapshots.snapshot_describe_by,
    snapshots.snapshot_counts_by_region_day, snapshots.snapshot_alerts_outside_region,
    crashes.load_crashes, crashes.crash_counts_by_state, crashes.crashes_with_state_name,
    rail.load_waybills, rail.flow_quality_report, rail.worst_flagged_legs, rail.legs_for_roster,
    
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", ALL_QUERIES, ids=[q.__name__ for q in ALL_QUERIES])
def test_no_python_and_no_nested_loop(spark, sf0001, query):
    text = plan_text(query(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                 "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert node not in text, node


def test_worst_legs_limits_before_the_shuffle(spark, sf0001):
    text = plan_text(rail.worst_flagged_legs(spark, sf0001))
    assert "WindowGroupLimit" in text and "Partial" in text


def read_schemas(text: str) -> dict[str, str]:
    """Table name -> ReadSchema of each Parquet scan in a plan."""
    found = re.findall(r"Location: [^\n]*?(\w+)\.parquet\][^\n]*?ReadSchema: (struct<[^\n]*?>)", text)
    return dict(found)


def test_scans_read_only_needed_columns(spark, sf0001):
    schemas = read_schemas(plan_text(rail.flow_quality_report(spark, sf0001)))
    assert "orig_splc_or_rule260" not in schemas["route_legs"]
    assert "freq" not in schemas["railroad_roster"]
    schemas = read_schemas(plan_text(snapshots.list_snapshot_archive(spark, sf0001)))
    assert "snapshot_id" not in schemas["feed_snapshots"]


def test_bucketed_captures_stage_matching_files_without_shuffling_lines(spark, sf0001):
    from wayline.operators import alerts as A

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        captures.store_captures(captures.capture_lines(spark, sf0001), "capture_store_test", buckets=4)
        lines = spark.table("capture_store_test")
        staged = A.lines_of_matching_files(lines, A.matching_files(lines))
        text = plan_text(staged)
        assert "SortMergeJoin" in text and "Exchange" not in text
        want = captures.lines_of_matching_files(spark, sf0001).count()
        assert staged.count() == want
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("query", [captures.capture_file_filter, captures.alert_study_extract, captures.capture_ingest_stats,
                                   captures.subtype_files_regex_only], ids=lambda q: q.__name__)
def test_each_read_line_is_searched_once(spark, sf0001, query):
    text = query(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"regexp_extract_all\(|RLIKE \(\?d\)|regexp_extract\([^\n]*pubMillis", text)) == text.count("Relation [")


def test_json_texts_are_trimmed_once(spark, sf0001):
    for query in (captures.decode_alert_lines, snapshots.flatten_snapshots):
        assert plan_text(query(spark, sf0001)).count("trim(") == 1
