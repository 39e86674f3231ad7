"""Fatal crashes and traffic alerts together: coverage by state and counts by map cell.

Crashes have ``state``, ``lat``, ``lon``, ``event_time`` and ``fatals``, one row
per crash line; alerts have ``lat``, ``lon``, ``event_time``, ``pub_millis`` and
``alert_type``, one row per alert.  Rows without a time or a real position take
no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.functions.codes import ALERT_TYPES
from wayline.operators.geo import space_time_join, valid_coordinates
from wayline.operators.storage import stored

ACCIDENT = ALERT_TYPES["ACCIDENT"]


def placed_in_time(events: DataFrame) -> DataFrame:
    """Events that have a time and a real position."""
    return events.where(valid_coordinates(F.col("lat"), F.col("lon")) & F.col("event_time").isNotNull())


def alert_coverage(crashes: DataFrame, alerts: DataFrame, max_nm: float, window_seconds: int) -> DataFrame:
    """Per state: crashes, those with an alert nearby, and the wait for an accident report.

    ``median_minutes`` runs from the crash to its earliest accident alert and is
    negative when the alert came first.  Crashes of one place and instant share
    their alerts, so they are matched once and then counted as many times.
    """
    spot = ["state", "lat", "lon", "event_time"]
    spots = stored(placed_in_time(crashes).groupBy(*spot).agg(F.count(F.lit(1)).alias("crashes")))
    near = space_time_join(spots.drop("crashes"), placed_in_time(alerts).select("lat", "lon", "event_time", "pub_millis", "alert_type"),
                           max_nm, window_seconds, "state", "pub_millis")
    reported = near.groupBy(*spot).agg(
        F.min(F.when(F.col("alert_type") == ACCIDENT, F.col("pub_millis"))).alias("accident_millis"),
        F.lit(True).alias("alerted"))
    minutes = (F.col("accident_millis") - F.unix_millis("event_time")) / 60_000
    return spots.join(reported, spot, "left").groupBy("state").agg(
        F.sum("crashes").alias("crashes"),
        _total(F.col("alerted"), "crashes").alias("alerted"),
        _total(F.col("accident_millis").isNotNull(), "crashes").alias("accident_alerted"),
        F.percentile(minutes, 0.5, F.col("crashes")).alias("median_minutes"))


def _total(condition: Column, count: str) -> Column:
    return F.sum(F.when(condition, F.col(count)).otherwise(0))


# ---------------------------------------------------------------- map cells

# Cells per degree of latitude and longitude.
CELLS_PER_DEGREE = 10

# Count column of each alert type, in the order of the type codes from 0.
TYPE_COUNTS = ("other_alerts", "accidents", "jams", "weather_hazards", "hazards", "misc", "constructions", "closures")


def cell_hour_counts(alerts: DataFrame, crashes: DataFrame) -> DataFrame:
    """Alerts by type, crashes and fatalities per map cell and UTC hour.

    Positions are rounded to six decimal places before they are placed, so that
    a point on a cell's edge belongs to the cell that starts there.
    """
    events = alerts.select("lat", "lon", "event_time", "alert_type", F.lit(0).alias("crash"), F.lit(0).alias("fatals")).unionByName(
        crashes.select("lat", "lon", "event_time", F.lit(None).alias("alert_type"), F.lit(1).alias("crash"), "fatals"))
    exact = events.withColumns({c: F.col(c).try_cast("decimal(9,6)") for c in ("lat", "lon")})
    cell = {f"cell_{c}": F.floor(F.col(c) * CELLS_PER_DEGREE).cast("int") for c in ("lat", "lon")}
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / 3600) * 3600)
    columns = [F.count_if(F.col("alert_type") == code).alias(name) for code, name in enumerate(TYPE_COUNTS)]
    return (placed_in_time(exact).withColumns(cell).groupBy("cell_lat", "cell_lon", hour.alias("hour"))
            .agg(*columns[1:], columns[0], F.sum("crash").alias("crashes"), F.sum("fatals").alias("fatalities")))
