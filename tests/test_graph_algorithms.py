"""Graph operators against brute-force versions on small made-up graphs."""

import heapq
import itertools
import random

import pytest
from pyspark.sql import functions as F

from fixtures import FOLLOW_LINES, USER_LINES, lines_frame
from velograph.operators import components as C
from velograph.operators import graph as G
from velograph.operators import pregel as PG
from velograph.operators.triangles import triangle_counts
from velograph.session import LoopFrames
from velograph.sources import follower_lines as FL


def random_graph(seed, n=12, m=30, self_loops=True):
    rnd = random.Random(seed)
    ids = [f"v{i:02d}" for i in range(n)]
    edges = []
    for _ in range(m):
        a, b = rnd.choice(ids), rnd.choice(ids)
        if a == b and not self_loops:
            continue
        edges.append((a, b, float(rnd.randint(1, 9))))
    return ids, edges


def frames(spark, ids, edges):
    v = spark.createDataFrame([(i,) for i in ids], "id string")
    e = spark.createDataFrame(edges, "src string, dst string, w double")
    return v, e


def dijkstra(ids, edges, source):
    adj = {}
    for a, b, w in edges:
        if a != b:
            adj.setdefault(a, []).append((b, w))
    best = {source: (0.0, 0)}
    heap = [(0.0, 0, source)]
    while heap:
        d, h, u = heapq.heappop(heap)
        if (d, h) > best[u]:
            continue
        for v, w in adj.get(u, []):
            cand = (d + w, h + 1)
            if v not in best or cand < best[v]:
                best[v] = cand
                heapq.heappush(heap, (cand[0], cand[1], v))
    return best


def test_vertex_program_reproduces_shortest_distances(spark):
    ids, edges = random_graph(4)
    v, e = frames(spark, ids, edges)
    pairs = e.where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.min("w").alias("w"))
    seeded = v.withColumn("_is_source", F.col("id") == "v00")
    state = PG.vertex_program(
        seeded,
        pairs,
        initial={"dist": F.when(F.col("_is_source"), F.lit(0.0))},
        to_dst=F.when(
            F.col("src_dist").isNotNull() & (F.col("dst_dist").isNull() | (F.col("src_dist") + F.col("w") < F.col("dst_dist"))),
            F.col("src_dist") + F.col("w"),
        ),
        merge=F.min,
        update=lambda: {"dist": F.least(F.col("dist"), F.col("msg"))},
        direction="out",
    )
    got = {r.id: r.dist for r in state.where(F.col("dist").isNotNull()).collect()}
    assert got == {k: d for k, (d, _) in dijkstra(ids, edges, "v00").items()}


def test_follower_graph_degrees_and_capped_walks(spark):
    users = FL.parse_user_lines(lines_frame(spark, USER_LINES, "users.txt"))
    edges = FL.parse_edge_lines(lines_frame(spark, FOLLOW_LINES, "followers.txt"))
    nick = {r.id: r.nickname for r in users.collect()}
    assert nick[18] == "NOT DEFINED" and len(nick) == 8
    outs = {r.id: r.out_degree for r in G.out_degrees(edges).collect()}
    assert outs == {11: 1, 12: 1, 13: 1, 14: 1, 15: 2, 16: 1, 17: 1}
    ids = FL.follower_vertices(users, edges).select("id")
    depth = {r.id: r.depth for r in PG.capped_walk_depth(ids, edges, 2).collect()}
    assert depth == {11: 2, 12: 2, 13: 2, 14: 2, 15: 2, 16: 1, 17: 0, 18: 0}
    depth5 = {r.id: r.depth for r in PG.capped_walk_depth(ids, edges, 5).collect()}
    assert depth5 == {11: 5, 12: 5, 13: 5, 14: 3, 15: 2, 16: 1, 17: 0, 18: 0}


def _components_brute(ids, edges, directed):
    reach = {i: {i} for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b, _ in edges:
            pairs = [(a, b)] if directed else [(a, b), (b, a)]
            for x, y in pairs:
                for s in ids:
                    if x in reach[s] and y not in reach[s]:
                        reach[s].add(y)
                        changed = True
    if directed:
        return {i: min(j for j in ids if j in reach[i] and i in reach[j]) for i in ids}
    return {i: min(reach[i]) for i in ids}


@pytest.mark.parametrize("seed", [11, 12])
def test_weak_and_strong_components(spark, seed):
    ids, edges = random_graph(seed, n=14, m=16)
    v, e = frames(spark, ids, edges)
    weak = {r.id: r.component for r in C.weak_components(v, e).collect()}
    assert weak == _components_brute(ids, edges, directed=False)
    strong = C.strong_components(v, e).collect()
    want = _components_brute(ids, edges, directed=True)
    assert {r.id: r.component for r in strong} == want
    sizes = {c: list(want.values()).count(c) for c in set(want.values())}
    assert all(r.size == sizes[r.component] for r in strong)


def test_triangles(spark):
    ids, edges = random_graph(21, n=9, m=30)
    v, e = frames(spark, ids, edges)
    links = {frozenset((a, b)) for a, b, _ in edges if a != b}
    want = {i: 0 for i in ids}
    for x, y, z in itertools.combinations(ids, 3):
        if {frozenset((x, y)), frozenset((y, z)), frozenset((x, z))} <= links:
            for k in (x, y, z):
                want[k] += 1
    got = {r.id: r.triangles for r in triangle_counts(v, e).collect()}
    assert got == want


def test_label_propagation_goes_on_until_labels_settle(spark):
    chain = [(i, i + 1) for i in range(14)]
    edges = spark.createDataFrame(chain, "src bigint, dst bigint")
    got = {r.id: r.community for r in C.label_propagation(G.endpoint_ids(edges), edges).collect()}
    for i in range(15):
        votes = [got[j] for j in (i - 1, i, i + 1) if j in got]
        assert got[i] == min(votes, key=lambda label: (-votes.count(label), label))


def test_components_of_a_long_chain_and_a_hub(spark):
    rows = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(200)] + [("hub", f"s{i:03d}") for i in range(300)] + [("x", "x")]
    edges = spark.createDataFrame(rows, "src string, dst string")
    got = {r.id: r.component for r in C.weak_components(G.endpoint_ids(edges), edges).collect()}
    assert all(c == {"c": "c000", "x": "x"}.get(i[0], "hub") for i, c in got.items()) and len(got) == 503


def test_aggregate_messages(spark):
    e = spark.createDataFrame([("a", "b", 1.0), ("a", "c", 2.0), ("c", "b", 5.0)], "src string, dst string, w double")
    got = {r.id: r.msg for r in G.aggregate_messages(e, F.sum, to_dst=F.col("w")).collect()}
    assert got == {"b": 6.0, "c": 2.0}


def test_component_plans_stay_small_over_many_rounds(spark, monkeypatch):
    """Chains laid out so that rewiring takes many rounds; each round's plan reads one checkpoint."""
    sizes = []
    keep = LoopFrames.keep

    def measured(self, name, df, *args, **kwargs):
        sizes.append(len(df._jdf.queryExecution().optimizedPlan().toString()))
        return keep(self, name, df, *args, **kwargs)

    monkeypatch.setattr(LoopFrames, "keep", measured)
    n = 3000
    order = random.Random(4).sample(range(n), n)
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    found = C.weak_components(spark.range(n), edges)
    assert {r["component"] for r in found.collect()} == {0}
    assert len(sizes) >= 6 and max(sizes) < 20_000
    assert len(found._jdf.queryExecution().optimizedPlan().toString()) < 20_000
