"""Fleet jobs, nearest places and core numbers against plain versions. Small inputs are made up for the tests."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from comparison import normalise
from velograph.functions.geo import haversine_km
from velograph.operators import trips as T
from velograph.operators import cores
from velograph.operators.cores import core_numbers
from velograph.operators.nearest import nearest_places
from velograph.plans import operations as O
from velograph.plans.common import load_trips
from velograph.sources.tables import rides


def km(a, b):
    (lat1, lng1), (lat2, lng2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


@pytest.mark.parametrize("places", [1, 60])
def test_nearest_places_all_over_the_globe(spark, places):
    """Clusters in a city, at both poles and on both sides of the date line, and positions far from everything."""
    draw = random.Random(places)
    centres = [(40.7, -74.0), (89.99, 10.0), (-89.99, 170.0), (5.0, 179.999), (5.0, -179.999)]
    near = lambda spread: tuple(c + draw.uniform(-spread, spread) for c in draw.choice(centres))
    known = [(f"p{i:02d}", *near(0.005)) for i in range(places)]
    known += [("same-b", *known[0][1:]), ("same-a", *known[0][1:])]
    asked = [near(0.02) for _ in range(60)] + [(0.0, 0.0), (0.0, 0.0), (90.0, 0.0), (-45.0, 100.0), known[0][1:]]
    found = nearest_places(spark.createDataFrame(asked, "lat double, lng double"), spark.createDataFrame(known, "id string, lat double, lng double"))
    got = {(r["lat"], r["lng"]): (r["id"], r["km"]) for r in found.collect()}
    assert set(got) == set(asked)
    for spot, (place, distance) in got.items():
        away = {p: km(spot, at) for p, *at in known}
        assert distance == pytest.approx(min(away.values()), abs=1e-6) and away[place] == pytest.approx(distance, abs=1e-6)
    assert got[known[0][1:]][0] == min(p for p, *at in known if tuple(at) == known[0][1:])


def test_no_places_or_no_positions(spark):
    some, none = [("a", 1.0, 2.0)], []
    frame = lambda rows: spark.createDataFrame(rows, "id string, lat double, lng double")
    assert nearest_places(frame(none), frame(some)).count() == 0
    assert nearest_places(frame(some), frame(none)).count() == 0


def peeled(n, edges):
    """Core numbers by taking away the vertex with fewest neighbours again and again."""
    linked = defaultdict(set)
    for a, b in edges:
        if a != b:
            linked[a].add(b)
            linked[b].add(a)
    left, cores, k = set(range(n)), {}, 0
    while left:
        v = min(left, key=lambda x: (len(linked[x] & left), x))
        k = max(k, len(linked[v] & left))
        cores[v] = k
        left.remove(v)
    return cores


@pytest.mark.parametrize("seed", [1, 2])
def test_core_numbers_equal_peeling(spark, seed):
    draw = random.Random(seed)
    dense = [(draw.randrange(12), draw.randrange(12)) for _ in range(60)]
    edges = dense + [(draw.randrange(50), draw.randrange(12)) for _ in range(60)] + [(50, 51), (51, 50), (52, 52)]
    found = core_numbers(spark.range(54), spark.createDataFrame(edges, "src long, dst long"))
    assert {r["id"]: r["core"] for r in found.collect()} == peeled(54, edges)


def test_core_numbers_leave_links_in_place(spark):
    """A path of 40, settled but for one end: one neighbour hears of it, and only what is told is dealt anew."""
    pairs = spark.range(39).selectExpr("inline(array(struct(id as src, id + 1 as dst), struct(id + 1 as src, id as dst)))")
    votes = spark.range(40).selectExpr("id", "if(id in (0, 39), 1L, 2L) as value", "if(id = 0, 2L, if(id = 39, 1L, 2L)) as before")
    links = cores.placed_links(pairs, votes).persist()
    links.count()
    news = cores.told(links, votes.hint("merge"))
    assert sorted(tuple(r) for r in news.collect()) == [(1, 1, 1), (1, 2, -1)]
    plan = news._jdf.queryExecution().sparkPlan().toString()
    executed = news._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    above_links = executed.split("InMemoryTableScan")[0]
    assert "Exchange" not in above_links
    links.unpersist()


def test_core_numbers_without_edges(spark):
    assert [tuple(r) for r in core_numbers(spark.range(1), spark.createDataFrame([], "src long, dst long")).collect()] == [(0, 0)]


def one_by_one(lat, lng, net):
    """Serves the closest pair, then the next closest, and so on."""
    left, moves = [abs(n) for n in net], []
    pairs = sorted(
        (math.floor(1000 * km((lat[g], lng[g]), (lat[t], lng[t])) + 0.5), g, t) for g in range(len(net)) for t in range(len(net)) if net[g] > 0 > net[t]
    )
    for metres, g, t in pairs:
        if bikes := min(left[g], left[t]):
            left[g] -= bikes
            left[t] -= bikes
            moves.append((g, t, bikes, metres))
    return moves


@pytest.mark.parametrize("seed", range(5))
def test_moves_equal_serving_one_pair_after_another(seed):
    """Stations on a coarse grid, so that many pairs are equally far apart."""
    draw = random.Random(seed)
    n = draw.choice([0, 1, 12, 40])
    lat, lng = ([draw.randrange(6) / 100 for _ in range(n)] for _ in range(2))
    net = [draw.randint(-6, 6) for _ in range(n)]
    assert sorted(O._moves(np.array(lat), np.array(lng), np.array(net, dtype=int))) == sorted(one_by_one(lat, lng, net))


def test_each_day_moves_the_lesser_of_surplus_and_shortage(spark, sf001):
    plan = O.nightly_rebalancing_plan(spark, sf001).groupBy("day").agg(F.sum("bikes").alias("bikes")).collect()
    edges = T.graph_edges(load_trips(spark, sf001, T.EDGE_COLUMNS)).collect()
    nets = defaultdict(lambda: defaultdict(int))
    for e in edges:
        nets[e["ended_at"].date()][e["dst"]] += 1
        nets[e["started_at"].date()][e["src"]] -= 1
    want = {d: min(sum(n for n in net.values() if n > 0), -sum(n for n in net.values() if n < 0)) for d, net in nets.items()}
    assert {r["day"]: r["bikes"] for r in plan} == {d: b for d, b in want.items() if b}


def test_closure_writes_the_graph_that_remains(spark, sf001, tmp_path):
    report = O.station_closure_impact(spark, sf001, str(tmp_path)).collect()
    vertices, edges = (spark.read.parquet(str(tmp_path / t)) for t in ("vertices", "edges"))
    assert {r["id"] for r in report} == {r["id"] for r in vertices.select("id").collect()}
    assert edges.count() == sum(r["departures"] for r in report) == sum(r["arrivals"] for r in report)
    assert sum(r["lost_departures"] + r["lost_arrivals"] for r in report) > 0


def test_forecast_beats_the_mean_and_ignores_held_out_rides(spark, sf01, tmp_path):
    forecast = O.station_demand_forecast(spark, sf01)
    rows = {(r["id"], r["hour"]): r["expected"] for r in forecast.collect()}
    feed = T.latest_deliveries(rides(spark, sf01), ["started_at", "start_station_id"]).where("start_station_id <> ''").collect()
    last = max(r["started_at"] for r in feed).date()
    held = lambda r: (last - r["started_at"].date()).days < 14
    actual, trained = defaultdict(int), defaultdict(int)
    for r in feed:
        if held(r):
            actual[r["start_station_id"], r["started_at"].replace(minute=0, second=0, microsecond=0)] += 1
        else:
            trained[r["start_station_id"]] += 1
    hours = 24 * len({r["started_at"].date() for r in feed if not held(r)})
    assert len(rows) == 336 * len(trained) and all(0 <= x < math.inf for x in rows.values())
    error = lambda guess: sum((guess(k) - actual.get(k, 0)) ** 2 for k in rows)
    assert error(rows.get) <= 0.98 * error(lambda k: trained[k[0]] / hours)

    # Move all held-out rides to one station; the latest date stays.
    late = F.col("started_at") >= F.date_sub(F.lit(last), 13)
    rides(spark, sf01).withColumn("start_station_id", F.when(late, "ZZ999").otherwise(F.col("start_station_id"))).write.parquet(str(tmp_path / "rides.parquet"))
    again = O.station_demand_forecast(spark, str(tmp_path))
    assert normalise(again.collect()) == normalise(forecast.collect())
