"""Rail network: routes, link loads and islands against plain graph searches."""

import heapq
import random
from collections import defaultdict

import pytest

from wayline.operators import network as N

LINKS = "link_id long, from_node long, to_node long, feet long, railroads array<string>"
LEGS = "railroad string, orig_splc_or_rule260 string, dest_splc_or_rule260 string, freq long, tons long"


@pytest.fixture(scope="module")
def network(spark):
    """A made-up network with long chains, equal routes, closed links, parallel links and loops."""
    draw = random.Random(2)
    links = [(i, i, i + 1, 10, ["AA"]) for i in range(1, 40)]
    links += [(i, draw.randrange(50, 80), draw.randrange(50, 80), draw.choice([None, 0, 10, 10, 20]),
               draw.choice([None, [], ["AA"], ["BB", "AA"], ["BB", "BB"], ["BB", None]])) for i in range(100, 190)]
    stations = [(f"s{n}", n) for n in range(1, 85)] + [("t60", 60)]
    legs = [(draw.choice(["AA", "BB", "CC"]), f"s{draw.randrange(1, 90)}", f"s{draw.randrange(1, 90)}",
             draw.randrange(1, 5), draw.randrange(100)) for _ in range(300)]
    legs = list({leg[:3]: leg for leg in [*legs, ("AA", "s1", "s40", 2, 7), ("AA", "t60", "s60", 1, 1)]}.values())
    return links, dict(stations), legs, (spark.createDataFrame(legs, LEGS), spark.createDataFrame(links, LINKS),
                                         spark.createDataFrame(stations, "code string, node_id long"))


def tracks_of(links):
    tracks = defaultdict(lambda: defaultdict(list))
    for link, a, b, feet, railroads in links:
        for railroad in set(railroads or []) - {None} if feet else ():
            tracks[railroad][a].append((b, feet, link))
            tracks[railroad][b].append((a, feet, link))
    return tracks


def distances(tracks, origin):
    found, queue = {origin: 0}, [(0, origin)]
    while queue:
        feet, node = heapq.heappop(queue)
        for other, length, _ in tracks[node]:
            if feet + length < found.get(other, 1e9):
                found[other] = feet + length
                heapq.heappush(queue, (feet + length, other))
    return found


def test_routes_and_loads_equal_dijkstra(network):
    links, stations, legs, frames = network
    tracks = tracks_of(links)
    miles = {tuple(r)[:3]: r.flow_dist_miles for r in N.route_legs(*frames).collect()}
    assert len(miles) == len(legs)
    loads = defaultdict(lambda: [0, 0])
    for railroad, orig, dest, freq, tons in legs:
        a, b = stations.get(orig), stations.get(dest)
        found = distances(tracks[railroad], a) if a and b else {}
        assert miles[railroad, orig, dest] == pytest.approx(found.get(b, 0) / 5280)
        while found.get(b):
            link, b = min((link, other) for other, length, link in tracks[railroad][b]
                          if found.get(other, 1e9) + length == found[b])
            loads[railroad, link][0] += freq
            loads[railroad, link][1] += tons
    assert miles["AA", "s1", "s40"] == pytest.approx(390 / 5280)
    assert {(r.railroad, r.link_id): [r.freq, r.tons] for r in N.link_loads(*frames).collect()} == dict(loads)


def test_islands_equal_a_search(spark, network):
    links, stations, _, (_, link_table, station_table) = network
    expected = {("CC", None): (0, 0, 0.0, 0)}
    for railroad, tracks in tracks_of(links).items():
        for node in list(tracks):
            part = distances(tracks, node)
            own = [(a, feet) for _, a, _, feet, rr in links if feet and railroad in (rr or []) and a in part]
            expected[railroad, min(part)] = (len(part), len(own), pytest.approx(sum(f for _, f in own) / 5280),
                                             sum(n in part for n in stations.values()))
    railroads = spark.createDataFrame([("AA",), ("BB",), ("CC",)], "railroad string")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in N.network_islands(railroads, link_table, station_table).collect()}
    assert found == expected


def test_no_legs(network):
    legs, links, stations = network[3]
    assert N.route_legs(legs.limit(0), links, stations).count() == 0
    assert N.link_loads(legs.limit(0), links, stations).count() == 0
