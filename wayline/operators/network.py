"""Waybill legs on the rail network: connectivity, shortest routes and link loads.

Links are stored with the railroads that may use them, so every railroad has
a network of its own.  Routes are found for all origins at once: a table of
known distances is relaxed over the links, round by round, and only nodes that
came closer take part in the next round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.operators.graph import least_connected
from wayline.operators.storage import Rounds, stored
from wayline.operators.waybills import CARRIER_COLUMNS

FEET_PER_MILE = 5280
LEG_KEY = ["railroad", "orig_splc_or_rule260", "dest_splc_or_rule260"]


# ---------------------------------------------------------------- legs of waybills

def waybill_moves(waybills: DataFrame) -> DataFrame:
    """One row per railroad that moves a waybill, in travel order from junction to junction.

    Each row has the waybill's whole ``tons`` and ``carloads``.  Moves with a
    blank railroad, origin or destination are left out.
    """
    junction = [F.when(F.trim(f"intrchng_{i}_rule_260") != "", F.col(f"intrchng_{i}_rule_260")) for i in range(1, 8)]
    names = {"orig_rr_alpha": "r0", "orig_splc": "o", "dest_splc": "d", "term_rr_alpha": "r7", "total_distance": "whole",
             "rr_dist_1": "m0", "term_rr_dist": "m7", "expanded_tons": "tons", "expanded_carloads": "carloads"}
    names |= {f"intrchng_rr_{i}_alpha": f"r{i}" for i in range(1, 7)} | {f"rr_dist_{i + 1}": f"m{i}" for i in range(1, 7)}
    # Stored, so that fields are not cut from the record again wherever a move names them.
    cut = stored(waybills.select(*[F.col(c).alias(name) for c, name in names.items()],
                                 *[code.alias(f"j{i}") for i, code in enumerate(junction, 1)]))
    later = {i: F.coalesce(*[F.col(f"j{k}") for k in range(i + 1, 8)], F.lit(None)) for i in range(7)}

    def move(railroad: str, orig: Column, dest: Column, miles: Column) -> Column:
        return F.struct(F.col(railroad).alias("railroad"), orig.alias(LEG_KEY[1]), dest.alias(LEG_KEY[2]), miles.alias("miles"))

    moves = [move("r0", F.col("o"), F.coalesce(later[0], "d"), F.when(later[0].isNull(), F.col("whole")).otherwise(F.col("m0"))),
             *[move(f"r{i}", F.col(f"j{i}"), later[i], F.col(f"m{i}")) for i in range(1, 7)],
             move("r7", F.coalesce(*[F.col(f"j{i}") for i in range(7, 0, -1)]), F.col("d"), F.col("m7"))]
    return (cut.select("tons", "carloads", F.inline(F.array(*moves)))
            .where(" and ".join(f"trim({c}) != ''" for c in LEG_KEY)))


def leg_totals(moves: DataFrame) -> DataFrame:
    """Moves summed by railroad, origin and destination, with the median of their miles."""
    return moves.groupBy(*LEG_KEY).agg(
        F.count(F.lit(1)).alias("freq"), F.coalesce(F.sum("tons"), F.lit(0)).cast("bigint").alias("tons"),
        F.coalesce(F.sum("carloads"), F.lit(0)).cast("bigint").alias("carloads"),
        F.median(F.col("miles").cast("double")).alias("wb_median_miles"))


def waybill_railroads(waybills: DataFrame) -> DataFrame:
    """Every railroad that a carrier column names."""
    return (waybills.select(F.explode(F.array(*CARRIER_COLUMNS)).alias("railroad"))
            .where("trim(railroad) != ''").distinct())


# ---------------------------------------------------------------- the network

def open_links(links: DataFrame) -> DataFrame:
    """One row per railroad and link that it may use; links without a length are closed."""
    return links.where("feet >= 1").select(
        F.explode(F.array_distinct("railroads")).alias("railroad"), "link_id", "from_node", "to_node", "feet").where(
        "railroad is not null")


def network_islands(railroads: DataFrame, links: DataFrame, stations: DataFrame) -> DataFrame:
    """The separate parts of every railroad's network, with their size.

    ``island`` is a part's least node.  A railroad without links has one row
    with a NULL island.
    """
    usable = open_links(links).join(railroads, "railroad", "left_semi")
    ends = usable.select("railroad", F.explode(F.array("from_node", "to_node")).alias("node")).distinct()
    joined = least_connected(usable.select(F.struct("railroad", F.col("from_node").alias("node")).alias("a"),
                                           F.struct("railroad", F.col("to_node").alias("node")).alias("b")))
    roots = joined.select("node.railroad", "node.node", F.col("root.node").alias("island"))
    placed = ends.join(roots, ["railroad", "node"], "left").withColumn("island", F.coalesce("island", "node"))
    codes = stations.groupBy(F.col("node_id").alias("node")).agg(F.count(F.lit(1)).alias("codes"))
    nodes = placed.join(codes, "node", "left").groupBy("railroad", "island").agg(
        F.count(F.lit(1)).alias("nodes"), F.coalesce(F.sum("codes"), F.lit(0)).alias("stations"))
    tracks = usable.join(placed.withColumnRenamed("node", "from_node"), ["railroad", "from_node"]).groupBy(
        "railroad", "island").agg(F.count(F.lit(1)).alias("links"), F.sum("feet").alias("feet"))
    found = nodes.join(tracks, ["railroad", "island"])

    def or_zero(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).alias(name)

    return railroads.join(found, "railroad", "left").select(
        "railroad", "island", or_zero("nodes"), or_zero("links"),
        F.coalesce(F.col("feet") / FEET_PER_MILE, F.lit(0.0)).alias("miles"), or_zero("stations"))


def _both_ways(usable: DataFrame) -> DataFrame:
    ways = F.array(F.struct(F.col("from_node").alias("a"), F.col("to_node").alias("b")),
                   F.struct(F.col("to_node").alias("a"), F.col("from_node").alias("b")))
    return usable.where("from_node != to_node").select("railroad", "link_id", "feet", F.inline(ways))


def shortest_feet(origins: DataFrame, usable: DataFrame, doublings: int = 2) -> DataFrame:
    """Least feet from every origin to every node it reaches, per railroad.

    ``origins`` has ``railroad`` and ``origin`` (a node).  The links are first
    joined with themselves ``doublings`` times, so that one round covers
    2**doublings links and fewer rounds are needed.
    """
    steps = _both_ways(usable).groupBy("railroad", "a", "b").agg(F.min("feet").alias("feet"))
    for _ in range(doublings):
        onward = steps.select("railroad", F.col("a").alias("b"), F.col("b").alias("c"), F.col("feet").alias("more"))
        longer = steps.join(onward, ["railroad", "b"]).where("a != c").select(
            "railroad", "a", F.col("c").alias("b"), (F.col("feet") + F.col("more")).alias("feet"))
        steps = stored(steps.unionByName(longer).groupBy("railroad", "a", "b").agg(F.min("feet").alias("feet")))
    steps = steps.select("railroad", F.col("a").alias("node"), F.col("b").alias("next"), F.col("feet").alias("more"))
    rounds = Rounds(origins.sparkSession)
    known = rounds.keep(origins.distinct().select(
        "railroad", "origin", F.col("origin").alias("node"), F.lit(0).cast("long").alias("feet"), F.lit(1).alias("fresh")))
    while not known.where("fresh = 1").isEmpty():
        reached = known.where("fresh = 1").join(steps, ["railroad", "node"]).select(
            "railroad", "origin", F.col("next").alias("node"), (F.col("feet") + F.col("more")).alias("feet"), F.lit(1).alias("fresh"))
        # Of equal distances the old one is the lesser struct, so only nodes that came closer are fresh.
        known = rounds.keep(known.withColumn("fresh", F.lit(0)).unionByName(reached)
                            .groupBy("railroad", "origin", "node").agg(F.min(F.struct("feet", "fresh")).alias("best"))
                            .select("railroad", "origin", "node", "best.*"))
    return known.drop("fresh")


def _at_nodes(legs: DataFrame, stations: DataFrame) -> DataFrame:
    """Legs with the nodes ``origin`` and ``node`` (their destination), NULL where a code has none."""
    for code, node in ((LEG_KEY[1], "origin"), (LEG_KEY[2], "node")):
        legs = legs.join(stations.groupBy(F.col("code").alias(code)).agg(F.min("node_id").alias(node)), code, "left")
    return legs


def _routed(legs: DataFrame, links: DataFrame, stations: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Usable links, legs at their nodes, and the distances from all their origins."""
    placed = stored(_at_nodes(legs, stations))
    usable = open_links(links)
    origins = placed.where("origin is not null and node is not null and origin != node").select("railroad", "origin")
    return usable, placed, shortest_feet(origins, usable)


def route_legs(legs: DataFrame, links: DataFrame, stations: DataFrame) -> DataFrame:
    """Legs with ``flow_dist_miles``, the length of the shortest route over links open to their railroad.

    It is 0 where a code has no station, no route exists, or both codes lie at one node.
    """
    _, placed, distances = _routed(legs, links, stations)
    return placed.join(distances, ["railroad", "origin", "node"], "left").select(
        *legs.columns, F.coalesce(F.col("feet") / FEET_PER_MILE, F.lit(0.0)).alias("flow_dist_miles"))


def link_loads(legs: DataFrame, links: DataFrame, stations: DataFrame) -> DataFrame:
    """``freq`` and ``tons`` that each railroad carries over each link, with every leg on its shortest route.

    Seen from an origin, every node is entered over one link: of the links on
    a shortest route, the one with the least id.  These links form a tree.  A
    link carries what goes to the nodes behind it, summed by doubling: each
    round adds the sums found twice as far down the tree.
    """
    usable, placed, distances = _routed(legs, links, stations)
    before = distances.select("railroad", "origin", F.col("node").alias("a"), F.col("feet").alias("start"))
    entered = (distances.join(_both_ways(usable).select("railroad", "link_id", "a", F.col("b").alias("node"), F.col("feet").alias("length")),
                              ["railroad", "node"])
               .join(before, ["railroad", "origin", "a"]).where("start + length = feet")
               .groupBy("railroad", "origin", "node").agg(F.min(F.struct("link_id", F.col("a").alias("up"))).alias("way")))
    bound = placed.where("origin != node").groupBy("railroad", "origin", "node").agg(
        F.sum("freq").alias("freq"), F.sum("tons").alias("tons"))
    tree = ["railroad", "origin", "node"]
    rounds = Rounds(legs.sparkSession)
    loads = rounds.keep(entered.join(bound, tree, "left").select(
        *tree, "way.link_id", F.when(F.col("way.up") != F.col("origin"), F.col("way.up")).alias("up"),
        F.coalesce("freq", F.lit(0)).alias("freq"), F.coalesce("tons", F.lit(0)).alias("tons")))
    while not loads.where("up is not null").isEmpty():
        passed = loads.where("up is not null").groupBy("railroad", "origin", F.col("up").alias("node")).agg(
            F.sum("freq").alias("more_freq"), F.sum("tons").alias("more_tons"))
        above = loads.select("railroad", "origin", F.col("node").alias("up"), F.col("up").alias("further"))
        loads = rounds.keep(loads.join(passed, tree, "left").join(above, ["railroad", "origin", "up"], "left").select(
            *tree, "link_id", F.col("further").alias("up"),
            (F.col("freq") + F.coalesce("more_freq", F.lit(0))).alias("freq"),
            (F.col("tons") + F.coalesce("more_tons", F.lit(0))).alias("tons")))
    return (loads.where("freq > 0").groupBy("railroad", "link_id").agg(F.sum("freq").alias("freq"), F.sum("tons").alias("tons"))
            .join(links.groupBy("link_id").agg(F.min("from_node").alias("from_node"), F.min("to_node").alias("to_node")), "link_id")
            .select("railroad", "link_id", "from_node", "to_node", "freq", "tons"))
