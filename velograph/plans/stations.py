"""Station-graph jobs: edges, observations, vertex tables, triplets, edge weights,
windowed and anchored subgraphs, nearest linked stations and numeric vertex ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velograph.functions.hashing import java_string_hash_unsigned
from velograph.functions.instants import duration_millis
from velograph.operators import graph as G
from velograph.operators import neighbors as N
from velograph.operators import trips as T
from velograph.plans.common import (
    DEFAULT_HI,
    DEFAULT_LO,
    TRIPS_CTE_SQL,
    busiest_origin_frame,
    haversine_sql,
    load_graph,
    load_trips,
)
from velograph.session import scratch_path
from velograph.sources.tables import rides


def trip_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One directed edge per trip, station ids as reported (null and '' kept)."""
    return T.trip_edges(load_trips(spark, data_dir)).select(
        "src", "dst", "ride_id", "start_station_name", "end_station_name", "started_at", "ended_at"
    )


def station_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two station observations per trip, origin and destination, as reported."""
    obs = T.station_observations(load_trips(spark, data_dir, T.OBSERVATION_COLUMNS))
    return obs.select("ride_id", "side", "id", "name", "lat", "lng", "started_at")


def _write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def station_vertices_build(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Writes the station vertex table (first-observed name and position, observation count)."""
    vertices = T.station_vertices(load_trips(spark, data_dir, T.OBSERVATION_COLUMNS))
    return _write_and_read(spark, vertices, target or scratch_path(spark, "station-vertices"))


def trip_graph_export(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Writes the station graph as ``<target>/edges`` and ``<target>/vertices``; returns the edges.

    The cleaned trips are persisted once, so both tables come from one pass of
    de-duplication over the feed.
    """
    target = (target or scratch_path(spark, "trip-graph")).rstrip("/")
    trips = load_trips(spark, data_dir).persist()
    try:
        edges = T.graph_edges(trips).select(
            "src", "dst", "ride_id", "start_station_name", "end_station_name", "started_at", "ended_at"
        )
        edges.write.mode("overwrite").parquet(f"{target}/edges")
        vertices = T.graph_vertices(trips, edges)
        vertices.write.mode("overwrite").parquet(f"{target}/vertices")
    finally:
        trips.unpersist()
    return spark.read.parquet(f"{target}/edges")


def triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edge with the origin's and destination's vertex name and position."""
    edges, vertices = load_graph(spark, data_dir)
    t = G.triplets(edges, vertices, ["name", "lat", "lng"])
    return t.select(
        "ride_id", "started_at", "ended_at", "src", "src_name", "src_lat", "src_lng", "dst", "dst_name", "dst_lat", "dst_lng"
    )


def edge_distances(spark: SparkSession, data_dir: str, swap_axes: bool = False) -> DataFrame:
    """Every edge weighted by the great-circle length between its stations' vertex positions."""
    edges, vertices = load_graph(spark, data_dir)
    t = G.with_distance(G.triplets(edges, vertices, ["lat", "lng"]), swap_axes=swap_axes)
    return t.select("ride_id", "src", "dst", "distance_km")


def edge_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edge weighted by its ride time, in whole milliseconds and in seconds."""
    edges = T.graph_edges(load_trips(spark, data_dir, T.EDGE_COLUMNS))
    ms = duration_millis("started_at", "ended_at")
    return edges.select("ride_id", "src", "dst", ms.alias("duration_ms"), (ms / 1000.0).alias("duration_s"))


def subgraph_time_window(spark: SparkSession, data_dir: str, lo=DEFAULT_LO, hi=DEFAULT_HI) -> DataFrame:
    """Edges wholly inside the closed window [lo, hi]."""
    edges = T.graph_edges(load_trips(spark, data_dir, T.EDGE_COLUMNS))
    return T.within_window(edges, lo, hi).select("ride_id", "src", "dst", "started_at", "ended_at")


def _anchor(edges: DataFrame, anchor: str | None):
    """The given anchor id, or the busiest origin as a one-row frame (nothing reaches the driver)."""
    return anchor if anchor is not None else busiest_origin_frame(edges)


def anchor_edges(spark: SparkSession, data_dir: str, anchor: str | None = None) -> DataFrame:
    """Trips with exactly one end at the anchor (default: the busiest origin), addressed from it."""
    edges = T.graph_edges(load_trips(spark, data_dir, T.EDGE_COLUMNS))
    return N.anchor_edges(edges, _anchor(edges, anchor))


def map_vertices(spark: SparkSession, data_dir: str, anchor: str | None = None) -> DataFrame:
    """Seeded path state per vertex: distance 0 and a one-station route at the anchor, null elsewhere."""
    trips = load_trips(spark, data_dir)
    edges = T.graph_edges(trips)
    a = _anchor(edges, anchor)
    vertices = T.graph_vertices(trips, edges)
    if isinstance(a, DataFrame):
        vertices = vertices.join(F.broadcast(a.select("id", F.lit(True).alias("_at")).limit(1)), "id", "left")
        at = F.coalesce(F.col("_at"), F.lit(False))
    else:
        at = F.col("id") == F.lit(a)
    return G.map_vertices(
        vertices,
        distance_km=F.when(at, F.lit(0.0)),
        path=F.when(at, F.array(F.col("id"))),
    ).select("id", "name", "lat", "lng", "distance_km", "path")


def neighbor_distances(spark: SparkSession, data_dir: str, anchor: str | None = None, swap_axes: bool = False) -> DataFrame:
    """Great-circle distance from the anchor to every station directly linked to it."""
    edges, vertices = load_graph(spark, data_dir)
    return N.neighbor_distances(edges, vertices, _anchor(edges, anchor), swap_axes=swap_axes)


def neighbor_durations(spark: SparkSession, data_dir: str, anchor: str | None = None) -> DataFrame:
    """Shortest single ride between the anchor and each linked station, either direction."""
    edges, vertices = load_graph(spark, data_dir)
    return N.neighbor_durations(edges, vertices, _anchor(edges, anchor))


def nearest_by_distance(spark: SparkSession, data_dir: str, anchor: str | None = None, swap_axes: bool = False) -> DataFrame:
    """The linked station nearest the anchor by great-circle distance (one row, or none)."""
    edges, vertices = load_graph(spark, data_dir)
    return N.nearest(N.neighbor_distances(edges, vertices, _anchor(edges, anchor), swap_axes=swap_axes), "distance_km")


def nearest_by_duration(spark: SparkSession, data_dir: str, anchor: str | None = None) -> DataFrame:
    """The linked station reached from or to the anchor in the shortest single ride."""
    edges, vertices = load_graph(spark, data_dir)
    return N.nearest(N.neighbor_durations(edges, vertices, _anchor(edges, anchor)), "duration_s")


def nearest_station_report(spark: SparkSession, data_dir: str, anchor: str | None = None, swap_axes: bool = False) -> DataFrame:
    """Up to two rows: the linked station nearest by distance and the one nearest by ride time."""
    edges, vertices = load_graph(spark, data_dir)
    a = _anchor(edges, anchor)
    by_km = N.nearest(N.neighbor_distances(edges, vertices, a, swap_axes=swap_axes), "distance_km").select(
        F.lit("distance").alias("metric"), "id", "name", F.col("distance_km").alias("value")
    )
    by_time = N.nearest(N.neighbor_durations(edges, vertices, a), "duration_s").select(
        F.lit("duration").alias("metric"), "id", "name", F.col("duration_s").alias("value")
    )
    return by_km.unionByName(by_time)


def vertex_id_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station id used in the feed with its unsigned 32-bit string-hash number and a collision flag."""
    feed = rides(spark, data_dir)
    ids = feed.select(F.explode(F.array("start_station_id", "end_station_id")).alias("id"))
    ids = ids.where(T.is_station("id")).distinct()
    numbered = ids.withColumn("numeric_id", java_string_hash_unsigned("id"))
    clashes = numbered.groupBy("numeric_id").agg((F.count(F.lit(1)) > 1).alias("collides"))
    return numbered.join(clashes, "numeric_id").select("id", "numeric_id", "collides")


# Reference SQL (DuckDB): one edge per trip.
TRIP_EDGES_SQL = (
    TRIPS_CTE_SQL
    + """
SELECT start_station_id AS src, end_station_id AS dst, ride_id, start_station_name, end_station_name, started_at, ended_at
FROM trips"""
)

# Reference SQL (DuckDB): origin and destination observations.
STATION_OBSERVATIONS_SQL = (
    TRIPS_CTE_SQL
    + """
SELECT ride_id, CASE WHEN side = 0 THEN 'origin' ELSE 'destination' END AS side, id, name, lat, lng, started_at
FROM obs"""
)

# Reference SQL (DuckDB): the station vertex table.
STATION_VERTICES_BUILD_SQL = TRIPS_CTE_SQL + "\nSELECT id, name, lat, lng, n_observations FROM vertices"

# Reference SQL (DuckDB): the exported edge table.
TRIP_GRAPH_EXPORT_SQL = (
    TRIPS_CTE_SQL
    + "\nSELECT src, dst, ride_id, start_station_name, end_station_name, started_at, ended_at FROM edges"
)

# Reference SQL (DuckDB): triplets with vertex attributes.
TRIPLETS_SQL = (
    TRIPS_CTE_SQL
    + """
SELECT e.ride_id, e.started_at, e.ended_at, e.src, s.name AS src_name, s.lat AS src_lat, s.lng AS src_lng,
       e.dst, d.name AS dst_name, d.lat AS dst_lat, d.lng AS dst_lng
FROM edges e LEFT JOIN vertices s ON s.id = e.src LEFT JOIN vertices d ON d.id = e.dst"""
)

# Reference SQL (DuckDB): great-circle weight per edge.
EDGE_DISTANCES_SQL = (
    TRIPS_CTE_SQL
    + f"""
SELECT e.ride_id, e.src, e.dst, {haversine_sql('s.lat', 's.lng', 'd.lat', 'd.lng')} AS distance_km
FROM edges e LEFT JOIN vertices s ON s.id = e.src LEFT JOIN vertices d ON d.id = e.dst"""
)

# Reference SQL (DuckDB): ride time per edge.
EDGE_DURATIONS_SQL = (
    TRIPS_CTE_SQL
    + """
SELECT ride_id, src, dst, CAST(trunc((epoch_us(ended_at) - epoch_us(started_at)) / 1000) AS BIGINT) AS duration_ms,
       CAST(trunc((epoch_us(ended_at) - epoch_us(started_at)) / 1000) AS BIGINT) / 1000e0 AS duration_s
FROM edges"""
)

# Reference SQL (DuckDB): edges inside the default window.
SUBGRAPH_TIME_WINDOW_SQL = (
    TRIPS_CTE_SQL
    + f"""
SELECT ride_id, src, dst, started_at, ended_at FROM edges
WHERE started_at >= TIMESTAMP '{DEFAULT_LO}' AND ended_at <= TIMESTAMP '{DEFAULT_HI}'"""
)

_ANCHOR_SQL = (
    TRIPS_CTE_SQL
    + """, a AS (
  SELECT ride_id, CASE WHEN src = (SELECT id FROM anchor) THEN dst ELSE src END AS other_id,
         CASE WHEN src = (SELECT id FROM anchor) THEN 'out' ELSE 'in' END AS direction,
         started_at, ended_at, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_s
  FROM edges WHERE (src = (SELECT id FROM anchor)) <> (dst = (SELECT id FROM anchor))
), nd AS (
  SELECT v.id, v.name, """
    + haversine_sql("x.lat", "x.lng", "v.lat", "v.lng")
    + """ AS distance_km
  FROM (SELECT DISTINCT other_id FROM a) o JOIN vertices v ON v.id = o.other_id
  JOIN vertices x ON x.id = (SELECT id FROM anchor)
), nt AS (
  SELECT o.id, v.name, o.duration_s FROM (SELECT other_id AS id, min(duration_s) AS duration_s FROM a GROUP BY 1) o
  LEFT JOIN vertices v ON v.id = o.id
)"""
)

# Reference SQL (DuckDB): edges touching the default anchor once.
ANCHOR_EDGES_SQL = _ANCHOR_SQL + "\nSELECT ride_id, other_id, direction, started_at, ended_at, duration_s FROM a"

# Reference SQL (DuckDB): distances to the anchor's linked stations.
NEIGHBOR_DISTANCES_SQL = _ANCHOR_SQL + "\nSELECT id, name, distance_km FROM nd"

# Reference SQL (DuckDB): least ride time to each linked station.
NEIGHBOR_DURATIONS_SQL = _ANCHOR_SQL + "\nSELECT id, name, duration_s FROM nt"

# Reference SQL (DuckDB): nearest linked station by distance.
NEAREST_BY_DISTANCE_SQL = _ANCHOR_SQL + "\nSELECT id, name, distance_km FROM nd ORDER BY distance_km, id LIMIT 1"

# Reference SQL (DuckDB): nearest linked station by single ride time.
NEAREST_BY_DURATION_SQL = _ANCHOR_SQL + "\nSELECT id, name, duration_s FROM nt ORDER BY duration_s, id LIMIT 1"

# Reference SQL (DuckDB): both nearest stations in one report.
NEAREST_STATION_REPORT_SQL = (
    _ANCHOR_SQL
    + """
(SELECT 'distance' AS metric, id, name, distance_km AS value FROM nd ORDER BY distance_km, id LIMIT 1)
UNION ALL
(SELECT 'duration', id, name, duration_s FROM nt ORDER BY duration_s, id LIMIT 1)"""
)

# Reference SQL (DuckDB): seeded vertex state at the default anchor.
MAP_VERTICES_SQL = (
    TRIPS_CTE_SQL
    + """
SELECT v.id, v.name, v.lat, v.lng,
       CASE WHEN v.id = (SELECT id FROM anchor) THEN 0e0 END AS distance_km,
       CASE WHEN v.id = (SELECT id FROM anchor) THEN [v.id] END AS path
FROM vertices v WHERE v.id IN (SELECT src FROM edges UNION SELECT dst FROM edges)"""
)

# Reference SQL (DuckDB): numeric ids of station ids by the Java string hash.
VERTEX_ID_MAPPING_SQL = """
WITH ids AS (
  SELECT DISTINCT id FROM (SELECT start_station_id AS id FROM rides UNION ALL SELECT end_station_id FROM rides)
  WHERE id IS NOT NULL AND id <> ''
), h AS (
  SELECT id, list_reduce(list_transform(string_split(id, ''), lambda c: CAST(unicode(c) AS BIGINT)),
                         lambda acc, c: (acc * 31 + c) % 4294967296, CAST(0 AS BIGINT)) AS numeric_id
  FROM ids
)
SELECT id, numeric_id, count(*) OVER (PARTITION BY numeric_id) > 1 AS collides FROM h"""


def graph_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station graph's vertex table as handed to callers: id, name, lat, lng, in_degree, out_degree.

    Degrees count every edge (parallel edges and self-loops included); the
    matching edge table is ``trip_edges`` restricted to non-empty ids.
    """
    trips = load_trips(spark, data_dir, T.EDGE_COLUMNS + T.OBSERVATION_COLUMNS)
    return T.station_summary(trips).select(
        "id", "name", "lat", "lng", F.col("in_count").alias("in_degree"), F.col("out_count").alias("out_degree")
    )


def label_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station arrivals and departures over all trips, with ids resolved to station names."""
    trips = load_trips(spark, data_dir, T.EDGE_COLUMNS + T.OBSERVATION_COLUMNS)
    return T.station_summary(trips).select("id", "name", "in_count", "out_count")


# Reference SQL (DuckDB): vertex table with degrees.
GRAPH_TABLES_SQL = (
    TRIPS_CTE_SQL
    + """, d AS (
  SELECT id, CAST(sum(i) AS BIGINT) AS in_degree, CAST(sum(o) AS BIGINT) AS out_degree FROM (
    SELECT dst AS id, 1 AS i, 0 AS o FROM edges UNION ALL SELECT src, 0, 1 FROM edges) GROUP BY id
)
SELECT v.id, v.name, v.lat, v.lng, d.in_degree, d.out_degree FROM vertices v JOIN d ON d.id = v.id"""
)

# Reference SQL (DuckDB): degrees with station names.
LABEL_VERTICES_SQL = (
    TRIPS_CTE_SQL
    + """, d AS (
  SELECT id, CAST(sum(i) AS BIGINT) AS in_count, CAST(sum(o) AS BIGINT) AS out_count FROM (
    SELECT dst AS id, 1 AS i, 0 AS o FROM edges UNION ALL SELECT src, 0, 1 FROM edges) GROUP BY id
)
SELECT d.id, v.name, d.in_count, d.out_count FROM d LEFT JOIN vertices v ON v.id = d.id"""
)
