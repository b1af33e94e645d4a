"""Graph-algorithm jobs on the station graph and the follower graph: PageRank,
components, triangles, communities, suggestions, capped walks and the general
neighbourhood aggregate and vertex program."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velograph.operators import components as C
from velograph.operators import graph as G
from velograph.operators import pregel as PG
from velograph.operators import trips as T
from velograph.operators.cores import core_numbers
from velograph.operators.paths import distance_pairs
from velograph.operators.ranking import pagerank
from velograph.operators.reach import reach_counts
from velograph.operators.suggestions import most_shared
from velograph.operators.triangles import triangle_counts
from velograph.plans.common import TRIPS_CTE_SQL, TRIPS_RECURSIVE_CTE_SQL, busiest_origin_frame, load_trips
from velograph.plans.followers import FOLLOWER_LINES_SQL, load_follow_edges, load_users
from velograph.session import checkpoint_root
from velograph.sources import follower_lines as FL


def _station_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.graph_edges(load_trips(spark, data_dir, T.EDGE_COLUMNS))


def station_pagerank(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """PageRank of stations over trip flows; an ordered pair's weight is its number of trips."""
    edges = _station_edges(spark, data_dir)
    return pagerank(None, edges.select("src", "dst", F.lit(1.0).alias("weight")), damping=damping)


def rider_pagerank(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """PageRank of follower-graph users over distinct follows (self-follows ignored)."""
    rel = FL.follow_relation(load_follow_edges(spark, data_dir))
    return pagerank(None, rel.select("src", "dst", F.lit(1.0).alias("weight")), damping=damping)


def station_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weakly connected parts of the trip network: id, component (smallest id in it)."""
    edges = _station_edges(spark, data_dir)
    return C.weak_components(G.endpoint_ids(edges), edges)


def follower_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weakly connected communities of users and edge endpoints: id, component (smallest id)."""
    users = FL.distinct_users(load_users(spark, data_dir))
    edges = load_follow_edges(spark, data_dir)
    ids = users.select("id").unionByName(G.endpoint_ids(edges))
    return C.weak_components(ids, edges)


def strongly_connected_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strongly connected parts of the trip network: id, component (smallest id), size."""
    edges = _station_edges(spark, data_dir)
    return C.strong_components(G.endpoint_ids(edges), edges)


def station_triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, the triangles of mutually linked stations it belongs to (links undirected)."""
    edges = _station_edges(spark, data_dir)
    return triangle_counts(G.endpoint_ids(edges), edges)


def rider_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Community label per user and edge endpoint by label propagation over follows."""
    users = FL.distinct_users(load_users(spark, data_dir))
    edges = load_follow_edges(spark, data_dir)
    ids = users.select("id").unionByName(G.endpoint_ids(edges))
    return C.label_propagation(ids, edges)


def follow_suggestions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per user, the k accounts most followed by the accounts they follow and not followed yet.

    shared = number of distinct followed accounts that follow the candidate.
    """
    checkpoint_root(spark)
    rel = FL.follow_relation(load_follow_edges(spark, data_dir)).checkpoint()
    top = most_shared(rel, k)
    return top.select(F.col("u").alias("user_id"), F.col("rank").cast("int").alias("rank"), F.col("w").alias("suggested_id"), "shared")


def _follower_ids(spark, data_dir):
    users = FL.distinct_users(load_users(spark, data_dir))
    edges = load_follow_edges(spark, data_dir)
    return users.select("id").unionByName(G.endpoint_ids(edges)).distinct(), edges


def follower_reach(spark: SparkSession, data_dir: str, passes: int = 3) -> DataFrame:
    """About how many other users see a user's post when followers pass it on at most ``passes`` times: id, reach."""
    ids, edges = _follower_ids(spark, data_dir)
    return reach_counts(ids, edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")), passes)


def longest_walk(spark: SparkSession, data_dir: str, rounds: int = 2) -> DataFrame:
    """Per user or endpoint: edges on the longest walk of at most ``rounds`` edges ending there."""
    ids, edges = _follower_ids(spark, data_dir)
    return PG.capped_walk_depth(ids, edges, rounds)


def longest_outgoing_walk(spark: SparkSession, data_dir: str, rounds: int = 2) -> DataFrame:
    """Per user or endpoint: edges on the longest walk of at most ``rounds`` edges starting there."""
    ids, edges = _follower_ids(spark, data_dir)
    reversed_edges = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return PG.capped_walk_depth(ids, reversed_edges, rounds)


def follower_graph_report(spark: SparkSession, data_dir: str, rounds: int = 2) -> DataFrame:
    """The follower graph loaded from raw files: id, name, nickname, out_degree, depth."""
    users = load_users(spark, data_dir)
    edges = load_follow_edges(spark, data_dir)
    vertices = FL.follower_vertices(users, edges)
    depth = PG.capped_walk_depth(vertices.select("id"), edges, rounds)
    outs = G.out_degrees(edges)
    report = vertices.join(outs, "id", "left").join(depth, "id", "left")
    return report.select(
        "id", "name", "nickname", F.coalesce("out_degree", F.lit(0)).alias("out_degree"), F.col("depth").cast("int")
    )


def aggregate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbourhood aggregate on the station graph: per station, the longest single ride
    touching it (each trip sends its duration to both ends, merged with max)."""
    edges = T.with_duration(_station_edges(spark, data_dir))
    dur = F.col("duration_s")
    out = G.aggregate_messages(edges, F.max, to_src=dur, to_dst=dur, name="longest_ride_s")
    return out


def vertex_program(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """The general vertex program running shortest-distance rules from the source
    (default: busiest origin): id, distance_km for every reached station."""
    trips = load_trips(spark, data_dir, T.OBSERVATION_COLUMNS)
    edges = T.graph_edges(trips)
    vertices = T.station_vertices(trips).join(G.endpoint_ids(edges), "id", "left_semi")
    pairs = distance_pairs(edges, vertices)
    start = busiest_origin_frame(edges) if source is None else spark.createDataFrame([(source,)], "id string")
    seeded = vertices.join(start.withColumn("_is_source", F.lit(True)), "id", "left")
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
    return state.where(F.col("dist").isNotNull()).select("id", F.col("dist").alias("distance_km"))


# Iterations the reference SQL runs for PageRank; the error after them is far below 1e-9.
SQL_PAGERANK_ITERATIONS = 250

_PAGERANK_BODY = f""", t AS (
  SELECT src, dst, weight / sum(weight) OVER (PARTITION BY src) AS p
  FROM (SELECT src, dst, sum(weight) AS weight FROM we GROUP BY src, dst)
), n AS (SELECT count(*) AS n FROM pv
), it(i, id, x) AS (
  SELECT 0, id, 0.15 / (SELECT n FROM n) FROM pv
  UNION ALL
  SELECT i + 1, id, sum(c) FROM (
    SELECT it.i, t.dst AS id, 0.85 * it.x * t.p AS c FROM it JOIN t ON t.src = it.id WHERE it.i < {SQL_PAGERANK_ITERATIONS}
    UNION ALL
    SELECT it.i, it.id, 0.15 / (SELECT n FROM n) FROM it WHERE it.i < {SQL_PAGERANK_ITERATIONS}
  ) GROUP BY i, id
)
SELECT id, x / sum(x) OVER () AS rank FROM it WHERE i = {SQL_PAGERANK_ITERATIONS}"""

# Reference SQL (DuckDB): station PageRank by power iteration.
STATION_PAGERANK_SQL = (
    TRIPS_RECURSIVE_CTE_SQL
    + """, we AS (SELECT src, dst, 1e0 AS weight FROM edges
), pv AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges)"""
    + _PAGERANK_BODY
)

# Reference SQL (DuckDB): rider PageRank by power iteration.
RIDER_PAGERANK_SQL = (
    FOLLOWER_LINES_SQL.replace("WITH u0", "WITH RECURSIVE u0", 1)
    + """, we AS (SELECT src, dst, 1e0 AS weight FROM rel
), pv AS (SELECT src AS id FROM rel UNION SELECT dst FROM rel)"""
    + _PAGERANK_BODY
)

_STATION_UNDIRECTED_SQL = """, ud AS (
  SELECT src, dst FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst
), gv AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges)"""

# Reference SQL (DuckDB): weak components of the station graph.
STATION_COMPONENTS_SQL = (
    TRIPS_RECURSIVE_CTE_SQL
    + _STATION_UNDIRECTED_SQL
    + """, cc(id, label) AS (
  SELECT id, id FROM gv UNION SELECT ud.dst, cc.label FROM cc JOIN ud ON ud.src = cc.id
)
SELECT id, min(label) AS component FROM cc GROUP BY id"""
)

# Reference SQL (DuckDB): weak components of the follower graph.
FOLLOWER_COMPONENTS_SQL = (
    FOLLOWER_LINES_SQL.replace("WITH u0", "WITH RECURSIVE u0", 1)
    + """, ud AS (
  SELECT src, dst FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst
), gv AS (SELECT id FROM users UNION SELECT src FROM edges UNION SELECT dst FROM edges
), cc(id, label) AS (
  SELECT id, id FROM gv UNION SELECT ud.dst, cc.label FROM cc JOIN ud ON ud.src = cc.id
)
SELECT id, min(label) AS component FROM cc GROUP BY id"""
)

# Reference SQL (DuckDB): strong components by mutual reachability.
STRONGLY_CONNECTED_STATIONS_SQL = (
    TRIPS_RECURSIVE_CTE_SQL
    + """, de AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst
), gv AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges
), reach(a, b) AS (
  SELECT id, id FROM gv UNION SELECT reach.a, de.dst FROM reach JOIN de ON de.src = reach.b
), comp AS (
  SELECT r1.a AS id, min(r1.b) AS component FROM reach r1 JOIN reach r2 ON r2.a = r1.b AND r2.b = r1.a GROUP BY r1.a
)
SELECT id, component, count(*) OVER (PARTITION BY component) AS size FROM comp"""
)

# Reference SQL (DuckDB): triangles per station.
STATION_TRIANGLE_COUNTS_SQL = (
    TRIPS_CTE_SQL
    + """, l AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM edges WHERE src <> dst
), tri AS (
  SELECT l1.a AS x, l1.b AS y, l2.b AS z FROM l l1 JOIN l l2 ON l2.a = l1.a AND l2.b > l1.b
  JOIN l l3 ON l3.a = l1.b AND l3.b = l2.b
), gv AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges
), per AS (SELECT id, count(*) AS n FROM (SELECT x AS id FROM tri UNION ALL SELECT y FROM tri UNION ALL SELECT z FROM tri) GROUP BY id)
SELECT gv.id, coalesce(per.n, 0) AS triangles FROM gv LEFT JOIN per ON per.id = gv.id"""
)

# Reference SQL (DuckDB): top five follow suggestions per user.
FOLLOW_SUGGESTIONS_SQL = (
    FOLLOWER_LINES_SQL
    + """, cand AS (
  SELECT a.src AS u, b.dst AS w, count(*) AS shared FROM rel a JOIN rel b ON b.src = a.dst
  WHERE b.dst <> a.src AND NOT EXISTS (SELECT 1 FROM rel c WHERE c.src = a.src AND c.dst = b.dst)
  GROUP BY a.src, b.dst
)
SELECT u AS user_id, CAST(rank AS INTEGER) AS rank, w AS suggested_id, shared FROM (
  SELECT *, row_number() OVER (PARTITION BY u ORDER BY shared DESC, w) AS rank FROM cand) WHERE rank <= 5"""
)

_WALK_SQL = """, gv AS (SELECT id FROM users UNION SELECT src FROM edges UNION SELECT dst FROM edges
), p AS (SELECT DISTINCT {a} AS src, {b} AS dst FROM edges
), d1 AS (
  SELECT gv.id, coalesce(max(1), 0) * (count(p.src) > 0)::INT AS depth FROM gv LEFT JOIN p ON p.dst = gv.id GROUP BY gv.id
), d2 AS (
  SELECT gv.id, greatest(max(d0.depth), coalesce(max(d1.depth + 1), 0)) AS depth
  FROM gv JOIN d1 d0 ON d0.id = gv.id LEFT JOIN p ON p.dst = gv.id LEFT JOIN d1 ON d1.id = p.src GROUP BY gv.id
)"""

# Reference SQL (DuckDB): longest walk of at most two edges ending at each vertex.
LONGEST_WALK_SQL = FOLLOWER_LINES_SQL + _WALK_SQL.format(a="src", b="dst") + "\nSELECT id, CAST(depth AS INTEGER) AS depth FROM d2"

# Reference SQL (DuckDB): longest walk of at most two edges starting at each vertex.
LONGEST_OUTGOING_WALK_SQL = (
    FOLLOWER_LINES_SQL + _WALK_SQL.format(a="dst", b="src") + "\nSELECT id, CAST(depth AS INTEGER) AS depth FROM d2"
)

# Reference SQL (DuckDB): the follower graph report.
FOLLOWER_GRAPH_REPORT_SQL = (
    FOLLOWER_LINES_SQL
    + _WALK_SQL.format(a="src", b="dst")
    + """
SELECT v.id, v.name, v.nickname, coalesce(o.n, 0) AS out_degree, CAST(d2.depth AS INTEGER) AS depth
FROM vertices v LEFT JOIN (SELECT src, count(*) AS n FROM edges GROUP BY src) o ON o.src = v.id
LEFT JOIN d2 ON d2.id = v.id"""
)

# Reference SQL (DuckDB): the longest ride touching each station.
AGGREGATE_MESSAGES_SQL = (
    TRIPS_CTE_SQL
    + """
SELECT id, max(d) AS longest_ride_s FROM (
  SELECT src AS id, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS d FROM edges
  UNION ALL SELECT dst, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 FROM edges) GROUP BY id"""
)


def follower_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep each user lies in the follower graph: id and core number (0 for users without a link to others)."""
    edges = load_follow_edges(spark, data_dir)
    return core_numbers(FL.follower_vertices(load_users(spark, data_dir), edges).select("id"), edges)
