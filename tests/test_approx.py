"""Approximate queries against exact answers, within their stated error."""

import math

from pyspark.sql import functions as F

from wayline.operators import alerts as A
from wayline.plans import captures, snapshots


def test_distinct_alerts_by_day_within_error(spark, sf001):
    got = {r.day: r for r in captures.approx_distinct_alerts_by_day(spark, sf001).collect()}
    decoded = A.decoded_alerts(A.decode_alerts(A.drop_jam_lines(captures.capture_lines(spark, sf001))))
    exact = (decoded.filter(F.col("uuid").isNotNull())
             .groupBy(F.to_date("report_time_utc").alias("day"))
             .agg(F.count_distinct("uuid").alias("n"), F.count(F.lit(1)).alias("lines")).collect())
    assert len(got) == len(exact)
    for row in exact:
        est = got[row.day]
        assert est.lines == row.lines
        allowed = 2 if row.n <= 100 else 0.05 * row.n
        assert abs(est.approx_uuids - row.n) <= allowed


def test_approx_quartiles_rank_error(spark, sf001):
    explored = snapshots.explore_snapshots(spark, sf001).toPandas()
    got = snapshots.approx_snapshot_quartiles(spark, sf001).collect()
    assert got
    for r in got:
        values = sorted(explored.loc[explored[r.grouping] == r.group_value, r.metric].dropna())
        assert r["count"] == len(values)
        slack = math.ceil(0.01 * len(values))
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(k - p * len(values)) for k in ranks) <= slack
