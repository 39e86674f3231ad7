"""Crash queries against their DuckDB statements at sf0.01 and on the odd tables."""

import os

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_root
from wayline.plans import crashes as P

CASES = [
    (P.load_crashes, P.LOADED_CRASHES_SQL),
    (P.crash_line_rejects, P.CRASH_REJECTS_SQL),
    (P.crash_datetime_derive, P.CRASH_DATETIMES_SQL),
    (P.load_state_codes, P.STATE_CODES_SQL),
    (P.crashes_with_state_name, P.CRASHES_WITH_STATE_SQL),
    (P.crash_counts_by_state, P.CRASHES_BY_STATE_SQL),
    (P.crash_counts_by_hour_weekday, P.CRASHES_BY_HOUR_WEEKDAY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_crash_query_matches_sql(spark, folder, query, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, data_dir), sql, data_dir)
