"""Sketch accuracy against exact answers, and plan shapes of key jobs."""

import math

from pyspark.sql import functions as F

from velograph.functions.instants import duration_seconds
from velograph.operators import trips as T
from velograph.plans import busiest, flows, ingest, stations
from velograph.plans.common import load_trips


def test_distinct_destinations_within_five_percent(spark, sf01):
    got = {r.id: (r.trips, r.destinations) for r in flows.approx_distinct_destinations(spark, sf01).collect()}
    edges = T.graph_edges(load_trips(spark, sf01, T.EDGE_COLUMNS))
    exact = {r.src: (r.t, r.d) for r in edges.groupBy("src").agg(F.count("*").alias("t"), F.countDistinct("dst").alias("d")).collect()}
    assert set(got) == set(exact)
    for k, (t, d) in exact.items():
        assert got[k][0] == t
        if d <= 20:
            assert got[k][1] == d
        else:
            assert abs(got[k][1] - d) <= 0.05 * d


def test_quantiles_are_station_values_near_the_rank(spark, sf01):
    got = {r.id: r for r in flows.ride_duration_quantiles(spark, sf01).collect()}
    edges = T.graph_edges(load_trips(spark, sf01, T.EDGE_COLUMNS))
    d = edges.select("src", duration_seconds("started_at", "ended_at").alias("d")).where("d > 0")
    per = {}
    for r in d.collect():
        per.setdefault(r.src, []).append(r.d)
    for k, values in per.items():
        values.sort()
        n = len(values)
        assert got[k].n == n
        for q, v in ((0.5, got[k].p50_s), (0.9, got[k].p90_s)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_a_distributed_top_k_without_python(spark, sf001):
    plan = _plan(busiest.top_outgoing(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert bad not in plan


def test_window_applies_after_the_latest_delivery_is_chosen(spark, sf001):
    df = stations.subgraph_time_window(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: []" in plan and plan.index("2024-04-01") < plan.index("Window")
    assert "ReadSchema" in plan and "start_station_name" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_ingest_stays_in_the_jvm(spark, sf001):
    plan = _plan(ingest.trip_ingest(spark, sf001))
    assert "Python" not in plan
