"""Geographic operators: point lists, proximity joins and point-in-polygon.

Both joins avoid a nested loop.  Points are bucketed in grid cells, the other
side is copied to the cells it can reach, and an equi-join on the cell
brings together only the candidates; the exact test runs on those.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.functions.geodesy import (ellipsoid_distance_nm, normal_angle_bound,
                                       unit_normal)
from wayline.operators.common import bind
from wayline.operators.storage import stored

# Rows of a grid cell above which a proximity join compares it in blocks.
CROWD = 5000

# Default grid cell of the point-in-polygon join, in degrees.
RING_CELL_DEGREES = 1.0


# ---------------------------------------------------------------- point lists

def valid_coordinates(lat: Column, lon: Column) -> Column:
    """Non-NULL latitude in [-90, 90] and longitude in [-180, 180]."""
    return (lat.isNotNull() & lon.isNotNull() & lat.between(-90.0, 90.0)
            & lon.between(-180.0, 180.0))


def last_point_per_id(points: DataFrame, id_col: str = "apt_id",
                      order_col: str = "point_seq") -> DataFrame:
    """One row per id: the row read last (greatest ``order_col``) wins, even
    when its coordinates are NULL or out of range.  Partial aggregation keeps
    a repeated id to one row per partition before the shuffle."""
    return points.groupBy(id_col).agg(
        F.max(order_col).alias(order_col),
        *[F.max_by(c, order_col).alias(c) for c in ("lat", "lon")])


def current_points(points: DataFrame) -> DataFrame:
    """Last point per id, keeping only valid coordinates."""
    last = last_point_per_id(points)
    return last.filter(valid_coordinates(F.col("lat"), F.col("lon")))


# ---------------------------------------------------------------- proximity

_CELL = ("_cx", "_cy", "_cz")
_OFFSETS = list(itertools.product((-1, 0, 1), repeat=3))

# Width of a grid cell, and of a time bucket, in reaches of a join.  Most points
# lie further than one reach from their cell's edge, so few need a second copy.
CELL_REACHES = 4


def _with_normal(df: DataFrame, lat: str, lon: str, prefix: str) -> DataFrame:
    x, y, z = unit_normal(F.col(lat), F.col(lon))
    return df.select("*", x.alias(f"{prefix}x"), y.alias(f"{prefix}y"), z.alias(f"{prefix}z"))


def _in_cell(df: DataFrame, prefix: str, side: float) -> DataFrame:
    """Each row with the cell that holds it."""
    return df.withColumns({cell: F.floor(F.col(f"{prefix}{axis}") / side) for cell, axis in zip(_CELL, "xyz")})


def _in_reached_cells(df: DataFrame, prefix: str, side: float, reach: float) -> DataFrame:
    """Each row once for every cell that a cube of ``reach`` to each side of it touches."""
    for cell, axis in zip(_CELL, "xyz"):
        at = F.col(f"{prefix}{axis}")
        df = df.select("*", F.explode(F.sequence(F.floor((at - reach) / side), F.floor((at + reach) / side))).alias(cell))
    return df


def _reaching(lhs: DataFrame, keys: list[str], crowd: int) -> DataFrame:
    """Cells that many left rows may reach, with ``_n``: the rows in and around each.

    Cells of few rows are left out first; all those around a cell add up to
    less than ``crowd``.
    """
    held = lhs.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > crowd / len(_OFFSETS))
    offsets = F.array(*[F.array(*[F.lit(v) for v in o]) for o in _OFFSETS])
    around = held.select("*", F.explode(offsets).alias("_o")).withColumns({c: F.col(c) + F.col("_o")[i] for i, c in enumerate(_CELL)})
    return around.groupBy(*keys).agg(F.sum("_n").alias("_n"))


def _in_blocks(lhs: DataFrame, rhs: DataFrame, keys: list[str], reaching: DataFrame,
               crowd: int) -> tuple[DataFrame, DataFrame]:
    """Give both sides the join columns ``_lpart`` and ``_rpart``.

    ``reaching`` counts the left rows of each cell.  In a crowded cell the rows
    of each side are dealt into parts by a hash of their values, and each part is copied to every part of the other side, so each
    pair still meets exactly once.  Other cells are a single block.  Few cells
    are crowded; their list is stored first, so that it can be joined without moving the rows.
    """
    held = rhs.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m")).where(F.col("_m") > crowd)
    counts = reaching.where(F.col("_n") > crowd).select(*keys, "_n", F.lit(1).alias("_m")).unionByName(
        held.select(*keys, F.lit(1).alias("_n"), "_m"))
    crowded = stored(counts.groupBy(*keys).agg(F.ceil(F.max("_n") / crowd).alias("_lparts"), F.ceil(F.max("_m") / crowd).alias("_rparts")))

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        parts = {side: F.coalesce(f"{side}s", F.lit(1)) for side in (own, other)}
        return df.join(crowded, keys, "left").select(
            *df.columns, F.pmod(F.xxhash64(*df.columns), parts[own]).alias(own),
            F.explode(F.sequence(F.lit(0).cast("bigint"), parts[other] - 1)).alias(other))

    return dealt(lhs, "_lpart", "_rpart"), dealt(rhs, "_rpart", "_lpart")


def proximity_join(left: DataFrame, right: DataFrame, max_nm: float = 3.0,
                   left_id: str = "apt_id", right_id: str = "other_id",
                   exclude_same_id: bool = True, min_nm: float | None = None,
                   extra_keys: tuple[str, ...] = (), crowd: int | None = None) -> DataFrame:
    """All pairs (left row, right row) closer than ``max_nm`` on WGS-84.

    Inputs have ``lat`` and ``lon`` columns (degrees) and an id column.  Each
    point's surface normal is bucketed in a 3-D grid whose cell is several
    times as wide as the widest normal angle two points ``max_nm`` apart can
    have (``normal_angle_bound``); a left row is copied only to the cells that
    lie within that angle, so each candidate pair meets exactly once in an
    equi-join, with no special case at the poles or the antimeridian.  A chord test on the
    normals drops most candidates cheaply before the exact geodesic.
    Output: both sides' columns (right coordinates as ``other_lat``,
    ``other_lon``) and ``nm``; pairs at distance 0 count.  ``extra_keys``
    are further equi-join columns present on both sides (such as a time
    bucket); they are dropped from the output.

    With ``crowd``, a cell that holds more rows than that is compared in
    blocks of about ``crowd`` by ``crowd`` rows, so that a dense cluster is
    spread over tasks.  Both inputs are then read twice, first to be counted.
    """
    bound = normal_angle_bound(max_nm)
    reach = bound * (1 + 1e-6)
    side = CELL_REACHES * reach
    chord_sq = (2 * math.sin(min(bound, math.pi) / 2)) ** 2 * (1 + 1e-9)
    placed = _with_normal(left, "lat", "lon", "_l")
    lhs = _in_reached_cells(placed, "_l", side, reach)
    rhs = right.select(*[F.col(c).alias(f"other_{c}") if c in ("lat", "lon") else F.col(c)
                         for c in right.columns])
    rhs = _in_cell(_with_normal(rhs, "other_lat", "other_lon", "_r"), "_r", side)

    keys = [*_CELL, *extra_keys]
    if crowd:
        lhs, rhs = _in_blocks(lhs, rhs, keys, _reaching(_in_cell(placed, "_l", side), keys, crowd), crowd)
        keys += ["_lpart", "_rpart"]
    pairs = lhs.join(rhs, keys, "inner").drop(*extra_keys)
    if exclude_same_id:
        pairs = pairs.filter(F.col(left_id) != F.col(right_id))
    chord = (F.pow(F.col("_lx") - F.col("_rx"), 2) + F.pow(F.col("_ly") - F.col("_ry"), 2)
             + F.pow(F.col("_lz") - F.col("_rz"), 2))
    # As one expression, since the optimizer may test the costly distance before other conditions.
    nm = F.when(chord <= F.lit(chord_sq),
                ellipsoid_distance_nm(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon")))
    keep = [c for c in pairs.columns if not c.startswith("_")]
    result = pairs.select(*keep, nm.alias("nm")).filter(F.col("nm") < max_nm)
    if min_nm is not None:
        result = result.filter(F.col("nm") >= min_nm)
    return result


def proximity_pairs(points: DataFrame, max_nm: float = 3.0, crowd: int | None = CROWD) -> DataFrame:
    """Ordered pairs (apt_id, other_id, nm) of distinct ids closer than max_nm."""
    pts = points.select("apt_id", "lat", "lon")
    other = pts.withColumnRenamed("apt_id", "other_id")
    return proximity_join(pts, other, max_nm, crowd=crowd).select("apt_id", "other_id", "nm")


def neighbor_lists(pairs: DataFrame) -> DataFrame:
    """Per id, its (other_id, nm) neighbours sorted by nm, then other_id."""
    ordered = F.sort_array(F.collect_list(F.struct("nm", "other_id")))
    return (pairs.groupBy("apt_id").agg(ordered.alias("_n"))
            .select("apt_id", F.transform("_n", lambda s: F.struct(
                s["other_id"].alias("other_id"), s["nm"].alias("nm"))).alias("neighbors")))


def neighbor_report_line(neighbors: DataFrame) -> DataFrame:
    """Text line ``id -> [['other', nm], ...]`` per row of ``neighbor_lists``."""
    def item(s: Column) -> Column:
        return F.concat(F.lit("['"), s["other_id"], F.lit("', "), s["nm"].cast("string"), F.lit("]"))

    text = F.concat(F.col("apt_id"), F.lit(" -> ["),
                    F.array_join(F.transform("neighbors", item), ", "), F.lit("]"))
    return neighbors.select(text.alias("value"))


# ---------------------------------------------------------------- rings

def parse_ring(text: Column) -> Column:
    """'lon,lat;lon,lat;...' -> array<struct<lon double, lat double>>, closed."""
    pts = F.transform(
        F.split(text, ";"),
        lambda v: F.struct(F.split(v, ",")[0].try_cast("double").alias("lon"),
                           F.split(v, ",")[1].try_cast("double").alias("lat")),
    )
    closed = F.element_at(pts, 1) == F.element_at(pts, -1)
    return F.when(closed, pts).otherwise(F.concat(pts, F.array(F.element_at(pts, 1))))


def ring_edges(ring: Column) -> Column:
    """Edges (alon, alat, blon, blat) between consecutive vertices of a ring."""
    return F.transform(
        F.sequence(F.lit(0), F.size(ring) - 2),
        lambda i: F.struct(ring[i]["lon"].alias("alon"), ring[i]["lat"].alias("alat"),
                           ring[i + 1]["lon"].alias("blon"), ring[i + 1]["lat"].alias("blat")),
    )


def region_rings(polygons: DataFrame, code_col: str = "state",
                 ring_col: str = "polygon") -> DataFrame:
    """Query rings with their edges and bounding box.

    ``ring_code`` is the code as given; ``state`` drops trailing digits, so
    TX1 and TX2 are both TX.
    """
    parsed = polygons.select(
        F.col(code_col).alias("ring_code"),
        F.regexp_replace(F.col(code_col), "[0-9]+$", "").alias("state"),
        parse_ring(F.col(ring_col)).alias("_ring"),
    )
    return parsed.select(
        "ring_code", "state", ring_edges(F.col("_ring")).alias("edges"),
        F.array_min(F.transform("_ring", lambda p: p["lon"])).alias("min_lon"),
        F.array_max(F.transform("_ring", lambda p: p["lon"])).alias("max_lon"),
        F.array_min(F.transform("_ring", lambda p: p["lat"])).alias("min_lat"),
        F.array_max(F.transform("_ring", lambda p: p["lat"])).alias("max_lat"),
    )


def inside_ring(lon: Column, lat: Column, edges: Column) -> Column:
    """Even-odd rule: edge (a, b) counts when (a.lat > lat) differs from
    (b.lat > lat) and lon < a.lon + (lat - a.lat) * (b.lon - a.lon) / (b.lat - a.lat);
    the point is inside when the count is odd."""
    def count(acc: Column, e: Column) -> Column:
        straddles = (e["alat"] > lat) != (e["blat"] > lat)
        x_cross = e["alon"] + (lat - e["alat"]) * (e["blon"] - e["alon"]) / (e["blat"] - e["alat"])
        # The division runs only for straddling edges, whose latitudes differ.
        return acc + F.when(straddles, F.when(lon < x_cross, 1).otherwise(0)).otherwise(0)

    return F.aggregate(edges, F.lit(0), count) % 2 == 1


def ring_cells(rings: DataFrame, cell_deg: float = RING_CELL_DEGREES) -> DataFrame:
    """One row per (ring, grid cell) that the ring's bounding box touches."""
    return rings.select(
        "*",
        F.explode(F.sequence(F.floor(F.col("min_lon") / cell_deg),
                             F.floor(F.col("max_lon") / cell_deg))).alias("_gx"),
    ).select(
        "*",
        F.explode(F.sequence(F.floor(F.col("min_lat") / cell_deg),
                             F.floor(F.col("max_lat") / cell_deg))).alias("_gy"),
    )


def points_in_rings(points: DataFrame, rings: DataFrame, id_cols: list[str],
                    cell_deg: float = RING_CELL_DEGREES) -> DataFrame:
    """Pair each point (``lon``, ``lat``) with every state that has a ring containing it.

    Each grid cell lists the rings whose bounding boxes touch it.  A point
    meets one cell and is tested against that list, so a state with several
    rings around the point comes out once, without removing repeats later.
    Spark broadcasts the cells or shuffles both sides, by their sizes in bytes.
    Output: ``id_cols``, lon, lat, state.
    """
    ring = F.struct("state", "edges", "min_lon", "max_lon", "min_lat", "max_lat")
    cells = ring_cells(rings, cell_deg).groupBy("_gx", "_gy").agg(F.collect_list(ring).alias("_rings"))
    pts = points.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull()).select(
        *id_cols, "lon", "lat",
        F.floor(F.col("lon") / cell_deg).alias("_gx"),
        F.floor(F.col("lat") / cell_deg).alias("_gy"),
    )

    def holds_point(r: Column) -> Column:
        return (F.col("lon").between(r["min_lon"], r["max_lon"]) & F.col("lat").between(r["min_lat"], r["max_lat"])
                & inside_ring(F.col("lon"), F.col("lat"), r["edges"]))

    states = F.array_distinct(F.transform(F.filter("_rings", holds_point), lambda r: r["state"]))
    keep = [*id_cols, "lon", "lat"]
    found = bind(pts.join(cells, ["_gx", "_gy"]), "_states", states, keep=keep)
    return found.select(*keep, F.explode("_states").alias("state"))


def space_time_join(left: DataFrame, right: DataFrame, max_nm: float, window_seconds: int,
                    left_id: str, right_id: str, time_col: str = "event_time") -> DataFrame:
    """Pairs closer than ``max_nm`` whose ``time_col`` instants differ by at
    most ``window_seconds``.

    Both sides carry ``lat``, ``lon`` and ``time_col`` (TIMESTAMP).  Time is
    cut into buckets a few windows wide and a left row is copied to those its
    window touches, so the equi-join key is (space cell, time bucket): a place
    reported all year long meets only the left rows of nearby times.  The
    right side's time comes out as ``other_<time_col>``.
    """
    def bucket(c: str, shift: int = 0) -> Column:
        return F.floor((F.unix_seconds(F.col(c)) + shift) / (CELL_REACHES * window_seconds))

    touched = F.sequence(bucket(time_col, -window_seconds), bucket(time_col, window_seconds))
    lhs = left.select("*", F.explode(touched).alias("time_bucket"))
    rhs = right.withColumnRenamed(time_col, f"other_{time_col}").withColumn(
        "time_bucket", bucket(f"other_{time_col}"))
    pairs = proximity_join(lhs, rhs, max_nm, left_id=left_id, right_id=right_id,
                           exclude_same_id=False, extra_keys=("time_bucket",))
    gap = F.abs(F.unix_micros(F.col(time_col)) - F.unix_micros(F.col(f"other_{time_col}")))
    return pairs.filter(gap <= window_seconds * 1_000_000)
