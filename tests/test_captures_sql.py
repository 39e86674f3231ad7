"""Capture queries against their DuckDB statements at sf0.01 and on the odd tables."""

import os

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_root
from wayline.plans import captures as C

CASES = [
    (C.alert_study_extract, C.STUDY_ROWS_SQL),
    (C.capture_file_filter, C.MATCHING_FILES_SQL),
    (C.lines_of_matching_files, C.LINES_OF_MATCHING_FILES_SQL),
    (C.capture_ingest_stats, C.INGEST_STATS_SQL),
    (C.capture_corpus_counts, C.CORPUS_COUNTS_SQL),
    (C.drop_jam_lines, C.NON_JAM_LINES_SQL),
    (C.regex_line_filter, C.PATTERN_LINES_SQL),
    (C.epoch_window_filter, C.WINDOW_LINES_SQL),
    (C.decode_alert_lines, C.DECODED_ALERT_LINES_SQL),
    (C.alert_line_rejects, C.ALERT_LINE_REJECTS_SQL),
    (C.subtype_files_parsed, C.SUBTYPE_FILES_PARSED_SQL),
    (C.subtype_files_regex_parse, C.SUBTYPE_FILES_REGEX_PARSE_SQL),
    (C.subtype_files_regex_only, C.SUBTYPE_FILES_REGEX_ONLY_SQL),
    (C.in_file_duplicate_lines, C.IN_FILE_DUPLICATES_SQL),
    (C.duplicates_report, C.DUPLICATES_REPORT_SQL),
    (C.collapse_alerts, C.COLLAPSED_ALERTS_SQL),
    (C.alert_type_codes, C.TYPE_CODE_COUNTS_SQL),
    (C.alert_subtype_codes, C.SUBTYPE_CODE_COUNTS_SQL),
    (C.alert_counts_by_dimension, C.ALERT_COUNTS_SQL),
    (C.alert_region_counts, C.REGION_ALERT_COUNTS_SQL),
    (C.file_filter_report, C.FILE_FILTER_REPORT_SQL),
    (C.alert_state_history, C.ALERT_HISTORY_SQL),
    (C.alert_study_quoted_file, C.STUDY_ROWS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_capture_query_matches_sql(spark, folder, query, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, data_dir), sql, data_dir)
