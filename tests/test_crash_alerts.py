"""Crashes and alerts together: coverage by state and counts by map cell."""

import datetime as dt
import os
import statistics

import pytest
from pyspark.sql import functions as F
from wayline.operators.crash_alerts import alert_coverage, cell_hour_counts

CRASH = "state short, lat double, lon double, event_time timestamp, fatals short"
ALERT = "lat double, lon double, pub_millis long, alert_type short"
NOON = 1_475_323_200_000


def crashes(spark, rows):
    return spark.createDataFrame(
        [(s, lat, lon, None if ms is None else dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc), f) for s, lat, lon, ms, f in rows], CRASH)


def alerts(spark, rows):
    return spark.createDataFrame(rows, ALERT).withColumn("event_time", F.timestamp_millis("pub_millis"))


def test_coverage_counts_repeated_crashes_and_early_reports(spark):
    minute = 60_000
    found = alert_coverage(
        crashes(spark, [(1, 40.0, -86.0, NOON, 1), (1, 40.0, -86.0, NOON, 1), (1, 41.0, -86.0, NOON, 1), (1, 44.0, -86.0, NOON, 2),
                        (2, 50.0, -86.0, NOON, 1), (2, 95.0, -86.0, NOON, 1), (3, None, -86.0, NOON, 1), (3, 40.0, -86.0, None, 1)]),
        alerts(spark, [(40.0, -86.0, NOON - 3 * minute, 1), (40.01, -86.0, NOON + minute, 1), (41.0, -86.0, NOON + 90_000, 1),
                       (44.0, -86.0, NOON, 2), (50.0, -86.0, NOON + 121 * minute, 1), (50.0, -86.0, None, 1)]), 3.0, 7200)
    assert {tuple(r) for r in found.collect()} == {(1, 4, 4, 3, -3.0), (2, 1, 0, 0, None)}


def test_grid_cells_start_at_their_lower_edge(spark):
    found = cell_hour_counts(
        alerts(spark, [(-0.05, 0.3, -1, 0), (-0.05, 0.29999999, -1, 7), (0.0, -180.0, 0, 3), (91.0, 0.0, 0, 1), (0.0, None, 0, 1)]),
        crashes(spark, [(1, -0.1, 0.39, -3_600_000, 2), (1, -0.1, 0.39, None, 9)]))
    rows = {(r.cell_lat, r.cell_lon, r.hour.timestamp()): (r.other_alerts, r.closures, r.weather_hazards, r.crashes, r.fatalities)
            for r in found.collect()}
    assert rows == {(-1, 3, -3600.0): (1, 1, 0, 1, 2), (0, -1800, 0.0): (0, 0, 1, 0, 0)}
