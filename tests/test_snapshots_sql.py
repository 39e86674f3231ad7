"""Snapshot queries against their DuckDB statements at sf0.01 and on the odd tables."""

import os

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_root
from wayline.plans import snapshots as P

CASES = [
    (P.list_snapshot_archive, P.ARCHIVE_LISTING_SQL),
    (P.repartition_snapshot_archive, P.PARTITIONED_ARCHIVE_SQL),
    (P.flatten_snapshots, P.FLAT_SNAPSHOT_ALERTS_SQL),
    (P.explore_snapshots, P.EXPLORED_SNAPSHOT_ALERTS_SQL),
    (P.snapshot_describe_by, P.SNAPSHOT_STATISTICS_SQL),
    (P.snapshot_overall_means, P.SNAPSHOT_MEANS_SQL),
    (P.snapshot_weekday_hour_counts, P.WEEKDAY_HOUR_COUNTS_SQL),
    (P.road_type_label_counts, P.ROAD_TYPE_LABEL_COUNTS_SQL),
    (P.snapshot_alert_lifetimes, P.ALERT_LIFETIMES_SQL),
    (P.snapshot_counts_by_region_day, P.REGION_DAY_COUNTS_SQL),
    (P.snapshot_alerts_outside_region, P.ALERTS_OUTSIDE_REGION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_snapshot_query_matches_sql(spark, folder, query, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, data_dir), sql, data_dir)
