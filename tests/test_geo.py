"""Geo queries: DuckDB statements where SQL can state them, brute force elsewhere."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import duckdb_rows
from wayline.functions.geodesy import normal_angle_bound
from wayline.operators.geo import (_CELL, CELL_REACHES, _in_blocks, _in_reached_cells, _with_normal, proximity_pairs,
                                   space_time_join)


A, F_ = 6378137.0, 1 / 298.257223563
B = A * (1 - F_)


def vincenty_nm(lat1, lon1, lat2, lon2):
    """Vincenty's inverse formula in NumPy, used as an independent check."""
    lat1, lon1, lat2, lon2 = map(np.radians, (lat1, lon1, lat2, lon2))
    L = lon2 - lon1
    U1, U2 = np.arctan((1 - F_) * np.tan(lat1)), np.arctan((1 - F_) * np.tan(lat2))
    sU1, cU1, sU2, cU2 = np.sin(U1), np.cos(U1), np.sin(U2), np.cos(U2)
    lam = L.copy()
    for _ in range(200):
        sl, cl = np.sin(lam), np.cos(lam)
        ss = np.sqrt((cU2 * sl) ** 2 + (cU1 * sU2 - sU1 * cU2 * cl) ** 2)
        cs = sU1 * sU2 + cU1 * cU2 * cl
        sig = np.arctan2(ss, cs)
        with np.errstate(invalid="ignore", divide="ignore"):
            sa = np.where(ss == 0, 0.0, cU1 * cU2 * sl / ss)
            c2a = 1 - sa * sa
            c2m = np.where(c2a == 0, 0.0, cs - 2 * sU1 * sU2 / c2a)
        C = F_ / 16 * c2a * (4 + F_ * (4 - 3 * c2a))
        lam = L + (1 - C) * F_ * sa * (sig + C * ss * (c2m + C * cs * (-1 + 2 * c2m * c2m)))
    u2 = c2a * (A * A - B * B) / (B * B)
    AA = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    BB = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    ds = BB * ss * (c2m + BB / 4 * (cs * (-1 + 2 * c2m * c2m) - BB / 6 * c2m * (-3 + 4 * ss * ss)
                                    * (-3 + 4 * c2m * c2m)))
    return np.where(ss == 0, 0.0, B * AA * (sig - ds)) / 1852.0


def _current_points(data_dir):
    _, rows = duckdb_rows(
        "SELECT apt_id, lat, lon FROM (SELECT *, row_number() OVER (PARTITION BY apt_id "
        "ORDER BY point_seq DESC) rn FROM location_points) WHERE rn = 1 AND lat BETWEEN -90 AND 90 "
        "AND lon BETWEEN -180 AND 180", data_dir)
    return rows


def test_crowded_cells_are_compared_in_blocks(spark):
    # A dense cluster at one place, and scattered points around it.
    rng = np.random.default_rng(5)
    rows = [(f"c{i}", 41.0, -87.0 + i * 1e-7) for i in range(300)]
    rows += [(f"s{i}", *map(float, p)) for i, p in enumerate(rng.uniform((40.8, -87.2), (41.2, -86.8), (100, 2)))]
    points = spark.createDataFrame(rows, "apt_id string, lat double, lon double")
    whole = proximity_pairs(points, crowd=None)
    blocks = proximity_pairs(points, crowd=20)
    expected = sorted(map(tuple, whole.collect()))
    assert len(expected) > 300 * 299 and sorted(map(tuple, blocks.collect())) == expected


def test_blocks_hold_few_rows(spark):
    rows = spark.range(1000).select(F.col("id").cast("string").alias("a"), *[F.lit(0).alias(c) for c in _CELL])
    reaching = rows.groupBy(*_CELL).agg(F.count(F.lit(1)).alias("_n"))
    left, right = _in_blocks(rows, rows.withColumnRenamed("a", "b"), list(_CELL), reaching, 100)
    block = ["_lpart", "_rpart"]
    for side in (left, right):
        sizes = [r["count"] for r in side.groupBy(*block).count().collect()]
        assert len(sizes) == 100 and max(sizes) < 200
    assert left.join(right, block).select("a", "b").distinct().count() == left.join(right, block).count() == 1_000_000


def test_points_are_copied_to_few_cells(spark):
    points = spark.range(5000).select((F.rand(1) * 10 + 38).alias("lat"), (F.rand(2) * 10 - 90).alias("lon"))
    reach = normal_angle_bound(3.0)
    copies = _in_reached_cells(_with_normal(points, "lat", "lon", "_l"), "_l", CELL_REACHES * reach, reach)
    assert 5000 < copies.count() < 5 * 5000


def test_space_time_join_equals_all_pairs(spark):
    """Made-up events, with gaps of exactly the window and just over it."""
    events = spark.range(400).select(
        F.col("id").alias("a"), (41 + F.rand(3) * 0.3).alias("lat"), (F.rand(4) * 0.3 - 87).alias("lon"),
        F.timestamp_seconds(F.floor(F.rand(5) * 60) * 600 - 7200).alias("event_time")).localCheckpoint()
    other = events.withColumnRenamed("a", "b").withColumn(
        "event_time", F.timestamp_micros(F.unix_micros("event_time") + F.when(F.col("b") % 2 == 0, 1).otherwise(0)))
    found = space_time_join(events, other, 3.0, 1200, "a", "b").select("a", "b").collect()
    rows, others = events.collect(), other.collect()
    lat, lon = (np.array([r[c] for r in rows]) for c in ("lat", "lon"))
    expected = {(r.a, o.b) for r in rows for o, nm in zip(others, vincenty_nm(np.full(400, r.lat), np.full(400, r.lon), lat, lon))
                if nm < 3 and abs((r.event_time - o.event_time).total_seconds()) <= 1200}
    assert len(found) == len(expected) > 1000 and {tuple(r) for r in found} == expected


def test_space_time_join_matches_brute_force(spark):
    import datetime as dt
    import random

    from wayline.operators.geo import space_time_join

    rng = random.Random(7)
    base = dt.datetime(2017, 6, 1, 12, 0, 0)
    # Made-up crash and alert positions around one junction, spread over a day.
    crashes = [(i, 41.0 + rng.uniform(-0.05, 0.05), -87.0 + rng.uniform(-0.05, 0.05),
                base + dt.timedelta(minutes=rng.uniform(0, 1440))) for i in range(40)]
    alerts = [(1000 + j, 41.0 + rng.uniform(-0.05, 0.05), -87.0 + rng.uniform(-0.05, 0.05),
               base + dt.timedelta(minutes=rng.uniform(0, 1440))) for j in range(200)]
    schema = "id bigint, lat double, lon double, event_time timestamp"
    left = spark.createDataFrame(crashes, schema).withColumnRenamed("id", "st_case")
    right = spark.createDataFrame(alerts, schema).withColumnRenamed("id", "line_id")
    window = 3600
    got = {(r.st_case, r.line_id) for r in space_time_join(left, right, 1.0, window, "st_case", "line_id").collect()}
    want = set()
    for c in crashes:
        for a in alerts:
            if abs((a[3] - c[3]).total_seconds()) <= window:
                d = vincenty_nm(np.array([c[1]]), np.array([c[2]]), np.array([a[1]]), np.array([a[2]]))[0]
                if d < 1.0:
                    want.add((c[0], a[0]))
    assert got == want and len(want) > 0
