"""Code tables of the traffic-alert feed and the functions that apply them.

Lookups are literal maps, folded into the plan as constants, so they run
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alert type text (upper case) -> numeric code used in the study table.
ALERT_TYPES = {
    "ACCIDENT": 1,
    "JAM": 2,
    "WEATHERHAZARD": 3,
    "HAZARD": 4,
    "MISC": 5,
    "CONSTRUCTION": 6,
    "ROAD_CLOSED": 7,
}

# Alert subtype text (upper case) -> numeric code used in the study table.
ALERT_SUBTYPES = {
    "ACCIDENT_MINOR": 1,
    "ACCIDENT_MAJOR": 2,
    "JAM_MODERATE_TRAFFIC": 3,
    "JAM_HEAVY_TRAFFIC": 4,
    "JAM_STAND_STILL_TRAFFIC": 5,
    "JAM_LIGHT_TRAFFIC": 6,
    "HAZARD_ON_ROAD": 7,
    "HAZARD_ON_SHOULDER": 8,
    "HAZARD_WEATHER": 9,
    "HAZARD_ON_ROAD_OBJECT": 10,
    "HAZARD_ON_ROAD_POT_HOLE": 11,
    "HAZARD_ON_ROAD_ROAD_KILL": 12,
    "HAZARD_ON_SHOULDER_CAR_STOPPED": 13,
    "HAZARD_ON_SHOULDER_ANIMALS": 14,
    "HAZARD_ON_SHOULDER_MISSING_SIGN": 15,
    "HAZARD_WEATHER_FOG": 16,
    "HAZARD_WEATHER_HAIL": 17,
    "HAZARD_WEATHER_HEAVY_RAIN": 18,
    "HAZARD_WEATHER_HEAVY_SNOW": 19,
    "HAZARD_WEATHER_FLOOD": 20,
    "HAZARD_WEATHER_MONSOON": 21,
    "HAZARD_WEATHER_TORNADO": 22,
    "HAZARD_WEATHER_HEAT_WAVE": 23,
    "HAZARD_WEATHER_HURRICANE": 24,
    "HAZARD_WEATHER_FREEZING_RAIN": 25,
    "HAZARD_ON_ROAD_LANE_CLOSED": 26,
    "HAZARD_ON_ROAD_OIL": 27,
    "HAZARD_ON_ROAD_ICE": 28,
    "HAZARD_ON_ROAD_CONSTRUCTION": 29,
    "HAZARD_ON_ROAD_CAR_STOPPED": 30,
    "ROAD_CLOSED_HAZARD": 31,
    "ROAD_CLOSED_CONSTRUCTION": 32,
    "ROAD_CLOSED_EVENT": 33,
}

# Road type code -> label; 8 and 14 share a label, 12 and 13 have none.
ROAD_TYPES = {
    1: "Streets",
    2: "Primary Street",
    3: "Freeways",
    4: "Ramps",
    5: "Trails",
    6: "Primary",
    7: "Secondary",
    8: "4x4 Trails",
    9: "Walkway",
    10: "Pedestrian",
    11: "Exit",
    14: "4x4 Trails",
    15: "Ferry Crossing",
    16: "Stairway",
    17: "Private Road",
    18: "Railroads",
    19: "Runway/Taxiway",
    20: "Parking Lot Road",
    21: "Service Road",
}

# Label given to an alert without a road type.
MISSING_ROAD_TYPE = "N/A"


def literal_map(mapping: dict) -> Column:
    """A constant MapType column holding ``mapping``."""
    items = []
    for key, value in mapping.items():
        items.extend([F.lit(key), F.lit(value)])
    return F.create_map(*items)


def _code(text: Column, mapping: dict) -> Column:
    looked_up = F.try_element_at(literal_map(mapping), F.upper(text))
    return F.coalesce(looked_up, F.lit(0)).cast("smallint")


def alert_type_code(text: Column) -> Column:
    """Upper-cased alert type -> 1..7; unknown, empty or absent -> 0."""
    return _code(text, ALERT_TYPES)


def alert_subtype_code(text: Column) -> Column:
    """Upper-cased alert subtype -> 1..33; unknown, empty or absent -> 0."""
    return _code(text, ALERT_SUBTYPES)


def road_type_label(code: Column) -> Column:
    """Road type code -> label; NULL code -> 'N/A'; unknown code -> NULL."""
    return F.when(code.isNull(), F.lit(MISSING_ROAD_TYPE)).otherwise(
        F.try_element_at(literal_map(ROAD_TYPES), code.cast("int"))
    )
