"""Route-distance quality of routed rail legs.

A leg is one railroad's origin-destination flow after routing, with its
frequency, the median waybill distance and the routed (flowed) distance.
Legs are checked for railroads on an ordered roster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Distance tolerance of the quality check, in miles (or percent).
DEFAULT_TOLERANCE = 15.0

LEG_COLUMNS = ["leg_id", "railroad", "orig_splc_or_rule260", "dest_splc_or_rule260", "freq",
               "wb_median_miles", "flow_dist_miles"]

# Header rows of the overview report and the header of the flagged-leg report.
OVERVIEW_HEADER_ROWS = [
    ["Statistics", "Overall", "", "Did not flow", "", "", "", "Flow did not match Waybill", "", "", ""],
    ["Railroad", "Number of Legs", "Total frequency", "Number of legs", "Percent of legs",
     "Total frequency", "Percent of frequency", "Number of legs", "Percent of legs",
     "Total frequency", "Percent of frequency"],
]
FLAGGED_HEADER = ["Railroad", "Leg Origin", "Leg Destination", "Frequency", "Waybill Distance",
                  "Flowed Distance"]


def roster_legs(legs: DataFrame, roster: DataFrame) -> DataFrame:
    """Legs of railroads on the roster (exact text), via a semi join."""
    return legs.join(roster.select("railroad").distinct(), "railroad", "left_semi")


def leg_flag(tolerance: float = DEFAULT_TOLERANCE, mode: str = "miles") -> Column:
    """'no_flow' when flowed miles are 0 or NULL; else 'mismatch' when waybill
    miles are non-zero and the routed distance lies outside waybill miles
    +/- the tolerance (miles, or percent of waybill miles); else NULL."""
    if mode not in ("miles", "percent"):
        raise ValueError("mode is 'miles' or 'percent'")
    wb, flow = F.col("wb_median_miles"), F.col("flow_dist_miles")
    t = F.lit(tolerance) if mode == "miles" else wb * F.lit(tolerance) / F.lit(100)
    outside = (flow < wb - t) | (flow > wb + t)
    return (F.when(flow.isNull() | (flow == 0), F.lit("no_flow"))
            .when(wb.isNotNull() & (wb != 0) & outside, F.lit("mismatch")))


def flag_legs(legs: DataFrame, roster: DataFrame, tolerance: float = DEFAULT_TOLERANCE,
              mode: str = "miles") -> DataFrame:
    """Flagged legs of the roster's railroads: leg columns and ``flag``."""
    flagged = roster_legs(legs, roster).withColumn("flag", leg_flag(tolerance, mode))
    return flagged.filter(F.col("flag").isNotNull()).select(*LEG_COLUMNS, "flag")


def _pct(part: Column, total: Column) -> Column:
    return F.when(total == 0, F.lit(0.0)).otherwise(F.lit(100) * part / total)


def flow_overview(legs: DataFrame, roster: DataFrame, tolerance: float = DEFAULT_TOLERANCE,
                  mode: str = "miles") -> DataFrame:
    """One row per roster row: legs, frequency, and for each flag its legs,
    frequency and their percentages (0-100, unrounded; 0 for a zero total).

    Legs are aggregated per railroad first; only the small aggregate meets
    the roster, so every roster row appears, a railroad without legs with
    zeros.
    """
    flag = leg_flag(tolerance, mode)
    freq = F.col("freq")
    per_rr = roster_legs(legs, roster).withColumn("_flag", flag).groupBy("railroad").agg(
        F.count(F.lit(1)).alias("legs"),
        F.sum(freq).alias("freq"),
        F.count_if(F.col("_flag") == "no_flow").alias("no_flow_legs"),
        F.sum(F.when(F.col("_flag") == "no_flow", freq)).alias("no_flow_freq"),
        F.count_if(F.col("_flag") == "mismatch").alias("mismatch_legs"),
        F.sum(F.when(F.col("_flag") == "mismatch", freq)).alias("mismatch_freq"),
    )
    joined = roster.select("position", "railroad").join(per_rr, "railroad", "left")
    z = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in
         ("legs", "freq", "no_flow_legs", "no_flow_freq", "mismatch_legs", "mismatch_freq")}
    return joined.select(
        "position", "railroad", z["legs"].alias("legs"), z["freq"].alias("freq"),
        z["no_flow_legs"].alias("no_flow_legs"),
        _pct(z["no_flow_legs"], z["legs"]).alias("pct_no_flow_legs"),
        z["no_flow_freq"].alias("no_flow_freq"),
        _pct(z["no_flow_freq"], z["freq"]).alias("pct_no_flow_freq"),
        z["mismatch_legs"].alias("mismatch_legs"),
        _pct(z["mismatch_legs"], z["legs"]).alias("pct_mismatch_legs"),
        z["mismatch_freq"].alias("mismatch_freq"),
        _pct(z["mismatch_freq"], z["freq"]).alias("pct_mismatch_freq"),
    )


def worst_legs(flagged: DataFrame, n: int = 15) -> DataFrame:
    """Top ``n`` flagged legs per flag by score (freq for no_flow,
    freq * |flowed - waybill miles| for mismatch), ties by leg_id.

    Spark plans ``row_number() <= n`` with a partial per-partition limit
    before the shuffle, so each flag's exchange carries at most n rows per
    partition however many legs are flagged.
    """
    from pyspark.sql import Window

    score = F.when(F.col("flag") == "no_flow", F.col("freq").cast("double")).otherwise(
        F.col("freq") * F.abs(F.col("flow_dist_miles") - F.col("wb_median_miles")))
    w = Window.partitionBy("flag").orderBy(F.col("score").desc_nulls_last(), F.col("leg_id").asc())
    return (flagged.withColumn("score", score).withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= n)
            .select("flag", F.col("rank").cast("int").alias("rank"), "leg_id", "railroad", "score"))


def legs_for_roster(legs: DataFrame, roster: DataFrame) -> DataFrame:
    """Every roster row paired with each of its railroad's legs; a railroad
    without legs gets one row with NULL leg columns.

    Written as an inner join against the roster plus the roster
    rows missing from the (small) set of railroads that have legs, so the
    legs are never shuffled by railroad, whose sizes are very uneven.
    """
    small_roster = roster.select("position", "railroad")
    matched = legs.join(small_roster, "railroad", "inner")
    with_legs = legs.select("railroad").distinct()
    missing = roster.select("position", "railroad").join(with_legs, "railroad", "left_anti")
    leg_cols = [c for c in LEG_COLUMNS if c != "railroad"]
    out = ["position", "railroad"] + leg_cols
    missing = missing.select("position", "railroad",
                             *[F.lit(None).cast(legs.schema[c].dataType).alias(c) for c in leg_cols])
    return matched.select(*out).unionByName(missing.select(*out))
