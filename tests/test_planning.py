"""Planning jobs against plain versions. Small rides and links are made up for the tests."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from velograph.operators import trips as T
from velograph.operators.arrivals import earliest_arrivals
from velograph.operators.merging import merged_zones, strongest_forest
from velograph.plans import graphs, planning
from velograph.plans.common import load_trips
from velograph.sources.tables import rides, stations

START = datetime(2024, 5, 1)
LINKS = "a string, b string, n long"


def edges_of(spark, folder):
    return T.graph_edges(load_trips(spark, folder, T.EDGE_COLUMNS)).collect()


def arrivals(edges, start, since):
    """Goes over all rides again until nothing changes."""
    earliest, before = {start: since}, None
    while before != earliest:
        before = dict(earliest)
        for src, dst, out, back in edges:
            if src in earliest and earliest[src] <= out <= back:
                earliest[dst] = min(back, earliest.get(dst, back))
    return earliest


@pytest.mark.parametrize("seed", range(3))
def test_arrivals_equal_repeated_passes(spark, seed):
    """Few places and instants, so that rides start just when others end, take no time, or end before they start."""
    draw = random.Random(seed)
    at = lambda: START + timedelta(minutes=draw.randrange(40))
    edges = [(f"s{draw.randrange(25)}", f"s{draw.randrange(25)}", t, t + timedelta(minutes=draw.randrange(-1, 5))) for t in (at() for _ in range(150))]
    frame = spark.createDataFrame(edges, "src string, dst string, started_at timestamp_ntz, ended_at timestamp_ntz")
    start = spark.createDataFrame([("s0", START)], "id string, earliest timestamp_ntz")
    assert {r["id"]: r["earliest"] for r in earliest_arrivals(frame, start).collect()} == arrivals(edges, "s0", START)


def test_trace_of_a_missing_bike(spark, sf001):
    edges = [(e["src"], e["dst"], e["started_at"], e["ended_at"]) for e in edges_of(spark, sf001)]
    found = {r["id"]: r["earliest"] for r in planning.missing_bike_trace(spark, sf001).collect()}
    leaves = Counter(src for src, _, out, back in edges if out <= back)
    assert found == arrivals(edges, min(leaves, key=lambda s: (-leaves[s], s)), datetime(2024, 4, 15))
    assert {r["id"] for r in planning.missing_bike_trace(spark, sf001, "nowhere").collect()} == {"nowhere"}


def forest(links):
    """Takes links from the strongest on, unless their ends are connected already."""
    part, taken = {}, set()

    def root(x):
        while part.get(x, x) != x:
            x = part[x]
        return x

    for a, b, n in sorted(links, key=lambda x: (-x[2], x[0], x[1])):
        if root(a) != root(b):
            part[root(a)] = root(b)
            taken.add((a, b, n))
    return taken


@pytest.mark.parametrize("seed", range(2))
def test_forest_equals_taking_links_one_by_one(spark, seed):
    """Many equally strong links, and parts that nothing connects."""
    draw = random.Random(seed)
    pairs = {tuple(sorted(draw.sample(range(g * 30, g * 30 + 30), 2))) for g in range(3) for _ in range(70)}
    links = [(f"s{a:02d}", f"s{b:02d}", draw.randrange(1, 4)) for a, b in pairs]
    assert {tuple(r) for r in strongest_forest(spark.createDataFrame(links, LINKS)).collect()} == forest(links)


def test_forest_and_zones_without_links(spark):
    none = spark.createDataFrame([], LINKS)
    assert strongest_forest(none).count() == 0
    assert [tuple(r) for r in merged_zones(spark.createDataFrame([("a",), ("a",)], "id string"), none).collect()] == [("a", "a")]


def test_backbone_of_the_station_network(spark, sf001):
    trips = Counter(tuple(sorted((e["src"], e["dst"]))) for e in edges_of(spark, sf001) if e["src"] != e["dst"])
    assert {tuple(r) for r in planning.network_backbone(spark, sf001).collect()} == forest([(*pair, n) for pair, n in trips.items()])


def zone_quality(edges, zone):
    """The share of rides within a zone, less what chance would put there."""
    ends = Counter(zone[x] for e in edges for x in e)
    return sum(zone[a] == zone[b] for a, b in edges) / len(edges) - sum((n / 2 / len(edges)) ** 2 for n in ends.values())


def test_zones_hold_more_rides_than_districts(spark, sf001):
    edges = [(e["src"], e["dst"]) for e in edges_of(spark, sf001) if e["src"] != e["dst"]]
    rows = planning.station_zones(spark, sf001).collect()
    zone = {r["id"]: r["zone"] for r in rows}
    members = defaultdict(set)
    for i, z in zone.items():
        members[z].add(i)
    assert len(rows) == len(zone) and set(zone) == {x for e in edges for x in e}
    assert all(z == min(ids) for z, ids in members.items())
    latest = {r["station_id"]: r["district"] for r in stations(spark, sf001).orderBy("updated_at").collect()}
    assert zone_quality(edges, zone) >= 0.05 + zone_quality(edges, {i: latest.get(i) for i in zone})


def test_two_groups_with_one_link_between_are_two_zones(spark):
    inside = [(g + a, g + b, 3) for g in "xy" for a, b in ("12", "13", "23")]
    links = spark.createDataFrame(inside + [("x3", "y1", 1)], LINKS)
    ids = links.select(F.explode(F.array("a", "b")).alias("id"))
    assert {r["id"]: r["zone"] for r in merged_zones(ids, links).collect()} == {g + n: g + "1" for g in "xy" for n in "123"}


def test_ride_times_of_held_out_rides(spark, sf01, tmp_path):
    rows = {(r["src"], r["dst"]): r["expected_s"] for r in planning.expected_ride_times(spark, sf01).collect()}
    edges = edges_of(spark, sf01)
    ids = {x for e in edges for x in (e["src"], e["dst"])}
    assert set(rows) == {(a, b) for a in ids for b in ids if a != b} and all(0 < s < math.inf for s in rows.values())
    timed = [(e["src"], e["dst"], (e["ended_at"] - e["started_at"]).total_seconds(), e["ride_id"][-1] == "0") for e in edges if e["src"] != e["dst"]]
    timed = [t for t in timed if 0 < t[2] <= 86400]
    usual = statistics.median(s for *_, s, held in timed if not held)
    error = lambda guess: sum(abs(guess(a, b) - s) for a, b, s, held in timed if held)
    assert error(lambda a, b: rows[a, b]) <= 0.5 * error(lambda a, b: usual)

    slower = F.when(F.col("ride_id").endswith("0"), F.col("ended_at") + F.expr("INTERVAL 5 HOURS")).otherwise(F.col("ended_at"))
    rides(spark, sf01).withColumn("ended_at", slower).write.parquet(str(tmp_path / "rides.parquet"))
    again = {(r["src"], r["dst"]): r["expected_s"] for r in planning.expected_ride_times(spark, str(tmp_path)).collect()}
    assert again == pytest.approx(rows)


def test_reach_is_close_to_the_exact_number(spark, sf001):
    ids, edges = graphs._follower_ids(spark, sf001)
    followers = defaultdict(set)
    for e in edges.collect():
        followers[e["dst"]].add(e["src"])
    rows = graphs.follower_reach(spark, sf001).collect()
    assert len(rows) == ids.count()
    for r in rows:
        seen = edge = {r["id"]}
        for _ in range(3):
            edge = {f for v in edge for f in followers[v]} - seen
            seen = seen | edge
        assert abs(r["reach"] - (len(seen) - 1)) <= max(1, 0.1 * (len(seen) - 1))
