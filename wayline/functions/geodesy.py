"""Distances on the sphere and on the WGS-84 ellipsoid, as Spark Columns.

``ellipsoid_distance_nm`` solves Vincenty's inverse problem (Survey Review,
1975) inside one ``aggregate`` expression, so it runs in the JVM without
Python.  Between nearly antipodal points that iteration does not converge;
there the azimuth of the geodesic is found by bisection instead, which always
does (Karney, Journal of Geodesy, 2013).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS-84 ellipsoid: semi-major axis (m) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)

# Metres per international nautical mile.
METRES_PER_NM = 1852.0

# Earth radius in nautical miles and statute miles per nautical mile, as used
# by the great-circle formula.
GREAT_CIRCLE_RADIUS_NM = 3440.2769
STATUTE_MILES_PER_NM = 1.15078

VINCENTY_ITERATIONS = 30
VINCENTY_TOLERANCE = 1e-12
# Halvings of pi radians down to the precision of a double.
BISECTIONS = 52


def normal_angle_bound(max_nm: float) -> float:
    """Largest angle between surface normals of two points closer than ``max_nm``.

    Along any curve on the ellipsoid the normal turns at most at the largest
    principal curvature a / b**2, so a geodesic of length s joins points whose
    normals differ by at most s * a / b**2 radians.
    """
    return max_nm * METRES_PER_NM * WGS84_A / (WGS84_B * WGS84_B)


def unit_normal(lat_deg: Column, lon_deg: Column) -> tuple[Column, Column, Column]:
    """Geodetic surface normal (x, y, z) of a point given in degrees."""
    lat = F.radians(lat_deg)
    lon = F.radians(lon_deg)
    return F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)


def great_circle_miles(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Haversine distance in statute miles; longitude comes first.

    h = sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlon/2), clamped to [0, 1];
    miles = 3440.2769 * 1.15078 * 2 atan2(sqrt(h), sqrt(1 - h)).
    """
    rlat1, rlat2 = F.radians(lat1), F.radians(lat2)
    dlat = F.radians(lat2) - F.radians(lat1)
    dlon = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(rlat1) * F.cos(rlat2) * F.pow(F.sin(dlon / 2), 2)
    h = F.least(F.greatest(h, F.lit(0.0)), F.lit(1.0))
    c = 2 * F.atan2(F.sqrt(h), F.sqrt(1 - h))
    return F.lit(GREAT_CIRCLE_RADIUS_NM * STATUTE_MILES_PER_NM) * c


def _safe_div(num: Column, den: Column) -> Column:
    """num / den, or NULL when den is 0 (the division is not evaluated then)."""
    return F.when(den != 0, num / F.when(den != 0, den))


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a one-element transform)."""
    return F.element_at(F.transform(F.array(value), body), 1)


def ellipsoid_distance_nm(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Geodesic distance on WGS-84 in nautical miles (Vincenty's inverse formula).

    The per-pair constants travel in the ``aggregate`` accumulator and each
    iteration binds its intermediate terms once, so the interpreted lambda
    does a fixed, small amount of work per iteration.
    """
    f, a, b = WGS84_F, WGS84_A, WGS84_B
    dlon = F.radians(lon2) - F.radians(lon1)
    u1 = F.atan((1 - f) * F.tan(F.radians(lat1)))
    u2 = F.atan((1 - f) * F.tan(F.radians(lat2)))
    big_l = F.atan2(F.sin(dlon), F.cos(dlon))

    def consts(pair: Column) -> Column:
        return F.struct(
            pair["L"].alias("L"), pair["L"].alias("lam"), F.lit(math.inf).alias("delta"),
            (F.cos(pair["u1"]) * F.cos(pair["u2"])).alias("cc"),
            (F.sin(pair["u1"]) * F.sin(pair["u2"])).alias("ss12"),
            F.cos(pair["u2"]).alias("cu2"),
            (F.cos(pair["u1"]) * F.sin(pair["u2"])).alias("cs12"),
            (F.sin(pair["u1"]) * F.cos(pair["u2"])).alias("sc12"),
            F.lit(0.0).alias("sin_sigma"), F.lit(1.0).alias("cos_sigma"),
            F.lit(0.0).alias("sigma"), F.lit(1.0).alias("cos2_alpha"), F.lit(0.0).alias("cos_2sm"),
        )

    carried = ["L", "cc", "ss12", "cu2", "cs12", "sc12"]

    def step(acc: Column, _i: Column) -> Column:
        def with_trig(t: Column) -> Column:
            sin_sigma = F.sqrt(F.pow(acc["cu2"] * t["sl"], 2)
                               + F.pow(acc["cs12"] - acc["sc12"] * t["cl"], 2))
            cos_sigma = acc["ss12"] + acc["cc"] * t["cl"]
            return _let(F.struct(t["sl"].alias("sl"), sin_sigma.alias("ss"), cos_sigma.alias("cs")),
                        with_sigma)

        def with_sigma(t: Column) -> Column:
            sin_alpha = F.coalesce(_safe_div(acc["cc"] * t["sl"], t["ss"]), F.lit(0.0))
            return _let(F.struct(t["ss"].alias("ss"), t["cs"].alias("cs"),
                                 F.atan2(t["ss"], t["cs"]).alias("sig"), sin_alpha.alias("sa"),
                                 (1 - sin_alpha * sin_alpha).alias("c2a")), with_alpha)

        def with_alpha(t: Column) -> Column:
            cos_2sm = F.coalesce(t["cs"] - _safe_div(2 * acc["ss12"], t["c2a"]), F.lit(0.0))
            c = f / 16 * t["c2a"] * (4 + f * (4 - 3 * t["c2a"]))
            return _let(F.struct(t["ss"].alias("ss"), t["cs"].alias("cs"), t["sig"].alias("sig"),
                                 t["sa"].alias("sa"), t["c2a"].alias("c2a"), cos_2sm.alias("c2m"),
                                 c.alias("C")), update)

        def update(t: Column) -> Column:
            lam = acc["lam"]
            new_lam = acc["L"] + (1 - t["C"]) * f * t["sa"] * (
                t["sig"] + t["C"] * t["ss"] * (t["c2m"] + t["C"] * t["cs"] * (-1 + 2 * t["c2m"] * t["c2m"])))
            new_lam = F.when(t["ss"] == 0, lam).otherwise(new_lam)
            return F.struct(
                *[acc[k].alias(k) for k in carried[:1]], new_lam.alias("lam"),
                F.abs(new_lam - lam).alias("delta"), *[acc[k].alias(k) for k in carried[1:]],
                t["ss"].alias("sin_sigma"), t["cs"].alias("cos_sigma"), t["sig"].alias("sigma"),
                t["c2a"].alias("cos2_alpha"), t["c2m"].alias("cos_2sm"),
            )

        again = _let(F.struct(F.sin(acc["lam"]).alias("sl"), F.cos(acc["lam"]).alias("cl")), with_trig)
        return F.when(acc["delta"] < VINCENTY_TOLERANCE, acc).otherwise(again)

    def finish(acc: Column) -> Column:
        def series(t: Column) -> Column:
            u_sq = t["u"]
            big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
            big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
            return _let(F.struct(big_a.alias("A"), big_b.alias("B")), distance)

        def distance(t: Column) -> Column:
            m, bb = acc["cos_2sm"], t["B"]
            delta_sigma = bb * acc["sin_sigma"] * (
                m + bb / 4 * (acc["cos_sigma"] * (-1 + 2 * m * m)
                              - bb / 6 * m * (-3 + 4 * acc["sin_sigma"] * acc["sin_sigma"])
                              * (-3 + 4 * m * m)))
            metres = F.when(acc["sin_sigma"] == 0, F.lit(0.0)).otherwise(
                b * t["A"] * (acc["sigma"] - delta_sigma))
            converged = (acc["delta"] < VINCENTY_TOLERANCE) & (F.abs(acc["lam"]) <= math.pi)
            return F.when(converged, metres / METRES_PER_NM)

        u = acc["cos2_alpha"] * (a * a - b * b) / (b * b)
        return _let(F.struct(u.alias("u")), series)

    pair = F.struct(big_l.alias("L"), u1.alias("u1"), u2.alias("u2"))
    return _let(pair, lambda p: F.coalesce(
        F.aggregate(F.sequence(F.lit(1), F.lit(VINCENTY_ITERATIONS)), consts(p), step, finish),
        _distance_by_azimuth(p["u1"], p["u2"], F.abs(p["L"]))))


def _distance_by_azimuth(u1: Column, u2: Column, lon_gap: Column) -> Column:
    """Distance in nautical miles, from reduced latitudes and a longitude gap in [0, pi].

    Seen from the end farther from the equator, taken as southern, the
    longitude that a geodesic gains on its way to the other latitude grows with
    its starting azimuth; so halving the range of azimuths finds the right one.
    """
    swap = F.abs(u1) >= F.abs(u2)
    far, near = F.when(swap, u1).otherwise(u2), F.when(swap, u2).otherwise(u1)
    ends = F.struct(F.least(-F.abs(far), F.lit(-1e-15)).alias("b1"),
                    F.when(far > 0, -near).otherwise(near).alias("b2"), lon_gap.alias("gap"))

    def path(p: Column, azimuth: Column, use) -> Column:
        """Pass ``use`` the arc and longitude of the geodesic that leaves at ``azimuth``."""
        sin_0 = F.sin(azimuth) * F.cos(p["b1"])
        along_1 = F.cos(azimuth) * F.cos(p["b1"])
        along_2 = F.sqrt(F.greatest(F.lit(0.0), along_1 * along_1 + F.pow(F.cos(p["b2"]), 2) - F.pow(F.cos(p["b1"]), 2)))

        def arcs(t: Column) -> Column:
            s1, s2 = F.atan2(F.sin(p["b1"]), t["a1"]), F.atan2(F.sin(p["b2"]), t["a2"])
            w1 = F.atan2(t["s0"] * F.sin(p["b1"]), t["a1"])
            w2 = F.atan2(t["s0"] * F.sin(p["b2"]), t["a2"])
            return _let(F.struct((s2 - s1).alias("sigma"), F.cos(s1 + s2).alias("m"), (w2 - w1).alias("omega"),
                                 t["s0"].alias("s0"), (1 - t["s0"] * t["s0"]).alias("c2")), use)

        return _let(F.struct(sin_0.alias("s0"), along_1.alias("a1"), along_2.alias("a2")), arcs)

    def longitude(g: Column) -> Column:
        c = WGS84_F / 16 * g["c2"] * (4 + WGS84_F * (4 - 3 * g["c2"]))
        return g["omega"] - (1 - c) * WGS84_F * g["s0"] * (g["sigma"] + c * F.sin(g["sigma"]) * (
            g["m"] + c * F.cos(g["sigma"]) * (2 * g["m"] * g["m"] - 1)))

    def metres(g: Column) -> Column:
        u = g["c2"] * (WGS84_A**2 - WGS84_B**2) / WGS84_B**2
        big_a = 1 + u / 16384 * (4096 + u * (-768 + u * (320 - 175 * u)))
        big_b = u / 1024 * (256 + u * (-128 + u * (74 - 47 * u)))
        sin_s, m = F.sin(g["sigma"]), g["m"]
        bend = big_b * sin_s * (m + big_b / 4 * (F.cos(g["sigma"]) * (2 * m * m - 1)
                                                 - big_b / 6 * m * (4 * sin_s * sin_s - 3) * (4 * m * m - 3)))
        return WGS84_B * big_a * (g["sigma"] - bend)

    def halve(p: Column, range_: Column) -> Column:
        middle = (range_["low"] + range_["high"]) / 2
        return _let(path(p, middle, longitude) < p["gap"], lambda short: F.struct(
            F.when(short, middle).otherwise(range_["low"]).alias("low"),
            F.when(short, range_["high"]).otherwise(middle).alias("high")))

    return _let(ends, lambda p: F.aggregate(
        F.sequence(F.lit(1), F.lit(BISECTIONS)), F.struct(F.lit(0.0).alias("low"), F.lit(math.pi).alias("high")),
        lambda r, _i: halve(p, r), lambda r: path(p, r["high"], metres) / METRES_PER_NM))
