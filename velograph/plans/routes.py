"""Network distances and routes from a source station along observed trips.

Each hop costs the great-circle distance between the two stations' vertex
positions (``swap_axes=True`` reads latitude as longitude and back, to
reproduce figures computed with the axes exchanged) (or, for ride times, the fastest positive ride observed on the
pair). Parallel trips collapse to one weighted pair before the iterative part,
so the loop's size follows the number of linked station pairs, not trips.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velograph.operators import paths as P
from velograph.operators import trips as T
from velograph.operators.graph import endpoint_ids
from velograph.plans.common import TRIPS_RECURSIVE_CTE_SQL, busiest_origin_frame, haversine_sql, load_trips

# Rounds the reference SQL iterates; far above the hop count of any shortest route here.
SQL_ROUNDS = 30


class _StationGraph:
    """Cleaned trips persisted once per job, with the edges and vertices derived from them.

    Pairs, vertices and the default source all read the same de-duplicated
    trips, so the feed is scanned and shuffled by ride once per job.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.trips = load_trips(spark, data_dir, T.OBSERVATION_COLUMNS + ["ended_at"]).persist(StorageLevel.MEMORY_AND_DISK)
        self.edges = T.graph_edges(self.trips)
        vertices = T.station_vertices(self.trips).join(endpoint_ids(self.edges), "id", "left_semi")
        self.vertices = vertices.select("id", "name", "lat", "lng").persist(StorageLevel.MEMORY_AND_DISK)

    def source(self, source: str | None):
        return source if source is not None else busiest_origin_frame(self.edges)

    def close(self) -> None:
        self.trips.unpersist()


def _relaxed(spark, data_dir, source, *, with_hops=False, with_path=False, durations=False, swap_axes=False):
    g = _StationGraph(spark, data_dir)
    try:
        if durations:
            pairs = P.duration_pairs(T.with_duration(g.edges))
        else:
            pairs = P.distance_pairs(g.edges, g.vertices, swap_axes=swap_axes)
        seeds = P.single_source_seed(g.vertices, g.source(source))
        state = P.relax(pairs, seeds, with_hops=with_hops, with_path=with_path)
    finally:
        g.close()
    return state, g.vertices


def shortest_distances(spark: SparkSession, data_dir: str, source: str | None = None, swap_axes: bool = False) -> DataFrame:
    """Least total distance from the source (default: busiest origin) to every reachable station."""
    state, _ = _relaxed(spark, data_dir, source, swap_axes=swap_axes)
    return state.select("id", F.col("dist").alias("distance_km"))


def shortest_paths(spark: SparkSession, data_dir: str, source: str | None = None, swap_axes: bool = False) -> DataFrame:
    """Least-distance route to every reachable station: id, distance_km, hops, path.

    Among equal distances the route with fewer hops wins, then the smaller id sequence.
    """
    state, _ = _relaxed(spark, data_dir, source, with_hops=True, with_path=True, swap_axes=swap_axes)
    return state.select("id", F.col("dist").alias("distance_km"), F.col("hops").cast("int"), "path")


def _top(state: DataFrame, k: int) -> DataFrame:
    reach = state.where(F.col("id") != F.col("source"))
    best = reach.orderBy(F.col("dist"), F.col("id")).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy("dist", "id")).cast("int"))


def closest_by_network(spark: SparkSession, data_dir: str, source: str | None = None, k: int = 10, swap_axes: bool = False) -> DataFrame:
    """The k stations nearest the source along directed trips: rank, id, distance_km."""
    state, _ = _relaxed(spark, data_dir, source, swap_axes=swap_axes)
    return _top(state, k).select("rank", "id", F.col("dist").alias("distance_km"))


def network_distance_report(spark: SparkSession, data_dir: str, source: str | None = None, k: int = 10, swap_axes: bool = False) -> DataFrame:
    """The k stations closest along observed trips, with names: rank, id, name, distance_km."""
    state, vertices = _relaxed(spark, data_dir, source, swap_axes=swap_axes)
    return _top(state, k).join(vertices.select("id", "name"), "id", "left").select(
        "rank", "id", "name", F.col("dist").alias("distance_km")
    )


def label_paths(routes: DataFrame, vertices: DataFrame, default: str | None = None) -> DataFrame:
    """Adds ``path_names``: each id of ``path`` resolved to its vertex name, in order.

    Unknown ids get ``default``. Work is per route hop (explode, join, ordered collect).
    """
    hops = routes.select("id", F.posexplode("path").alias("pos", "vid"))
    named = hops.join(vertices.select(F.col("id").alias("vid"), "name"), "vid", "left")
    label = F.coalesce(F.col("name"), F.lit(default)) if default is not None else F.col("name")
    names = named.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("pos", label.alias("n")))).alias("_n"))
    return routes.join(names.select("id", F.col("_n.n").alias("path_names")), "id", "left")


def closest_with_route(spark: SparkSession, data_dir: str, source: str | None = None, k: int = 10, swap_axes: bool = False) -> DataFrame:
    """The k nearest stations with their routes: rank, id, distance_km, path, path_names."""
    state, vertices = _relaxed(spark, data_dir, source, with_hops=True, with_path=True, swap_axes=swap_axes)
    return label_paths(_top(state, k), vertices).select(
        "rank", "id", F.col("dist").alias("distance_km"), "path", "path_names"
    )


def distance_text(c) -> F.Column:
    """Kilometres rounded half up to two decimals, two digits always shown."""
    return F.format_string("%.2f", F.round(c, 2))


def route_report(spark: SparkSession, data_dir: str, source: str | None = None, swap_axes: bool = False) -> DataFrame:
    """Every reachable station's route as text: id, 'A -> B -> C', distance like '1.50'."""
    state, _ = _relaxed(spark, data_dir, source, with_hops=True, with_path=True, swap_axes=swap_axes)
    reach = state.where(F.col("id") != F.col("source"))
    return reach.select("id", F.array_join("path", " -> ").alias("route"), distance_text(F.col("dist")).alias("distance_text"))


def closest_routes_report(spark: SparkSession, data_dir: str, source: str | None = None, k: int = 10, swap_axes: bool = False) -> DataFrame:
    """The k closest stations with names, hops, route text and rounded distance."""
    state, vertices = _relaxed(spark, data_dir, source, with_hops=True, with_path=True, swap_axes=swap_axes)
    top = _top(state, k).join(vertices.select("id", "name"), "id", "left")
    return top.select(
        "rank",
        "id",
        "name",
        F.col("dist").alias("distance_km"),
        F.col("hops").cast("int"),
        F.array_join("path", " -> ").alias("route"),
        distance_text(F.col("dist")).alias("distance_text"),
    )


def multi_source_shortest_distances(spark: SparkSession, data_dir: str, sources: list[str] | None = None) -> DataFrame:
    """Least distances and hops from each source (default: every station) to every station it reaches.

    All sources advance together in one loop keyed by (source, id). Stations go
    by number in it, which keeps the many pairs small.
    """
    g = _StationGraph(spark, data_dir)
    try:
        if sources is None:
            seeds = g.vertices.select(F.col("id").alias("source"), "id")
        else:
            wanted = spark.createDataFrame([(s,) for s in sources], "id string")
            seeds = g.vertices.join(wanted, "id", "left_semi").select(F.col("id").alias("source"), "id")
        numbers = F.broadcast(g.vertices.select("id", F.row_number().over(Window.orderBy("id")).alias("n")).persist())
        numbered = lambda df, column: df.join(numbers.withColumnRenamed("id", column), column).drop(column).withColumnRenamed("n", column)
        pairs = numbered(numbered(P.distance_pairs(g.edges, g.vertices), "src"), "dst")
        seeds = numbered(seeds.select("source"), "source").select("source", F.col("source").alias("id"))
        state = P.relax(pairs, seeds, with_hops=True, many_sources=True)
    finally:
        g.close()
    named = lambda df, column: df.withColumnRenamed(column, "n").join(numbers.withColumnRenamed("id", column), "n").drop("n")
    return named(named(state, "source"), "id").select("source", "id", F.col("dist").alias("distance_km"), F.col("hops").cast("int"))


def shortest_ride_times(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Least total riding time from the source, each hop costing its fastest positive ride: id, duration_s, hops."""
    state, _ = _relaxed(spark, data_dir, source, with_hops=True, durations=True)
    return state.select("id", F.col("dist").alias("duration_s"), F.col("hops").cast("int"))


def k_hop_reachable_stations(spark: SparkSession, data_dir: str, source: str | None = None, k: int = 3) -> DataFrame:
    """Stations reachable from the source within k directed hops, with the fewest hops (source: 0)."""
    g = _StationGraph(spark, data_dir)
    try:
        state = P.bfs_hops(g.edges, P.single_source_seed(g.vertices, g.source(source)), k)
    finally:
        g.close()
    return state.select("id", F.col("hops").cast("int"))


_WEIGHTS_SQL = (
    TRIPS_RECURSIVE_CTE_SQL
    + f""", gv AS (
  SELECT id FROM (SELECT src AS id FROM edges UNION SELECT dst FROM edges)
), w AS MATERIALIZED (
  SELECT p.src, p.dst, {haversine_sql('a.lat', 'a.lng', 'b.lat', 'b.lng')} AS km
  FROM (SELECT DISTINCT src, dst FROM edges WHERE src <> dst) p
  JOIN vertices a ON a.id = p.src JOIN vertices b ON b.id = p.dst
  UNION ALL SELECT id, id, 0e0 FROM gv
), bf(i, id, dist, hops, path) AS (
  SELECT 0, id, 0e0, 0, [id] FROM anchor
  UNION ALL
  SELECT i + 1, id, dist, hops, path FROM (
    SELECT b.i, w.dst AS id, b.dist + w.km AS dist,
           CASE WHEN w.src = w.dst THEN b.hops ELSE b.hops + 1 END AS hops,
           CASE WHEN w.src = w.dst THEN b.path ELSE list_append(b.path, w.dst) END AS path
    FROM bf b JOIN w ON w.src = b.id WHERE b.i < {SQL_ROUNDS})
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY dist, hops, path) = 1
), best AS (SELECT id, dist, hops, path FROM bf WHERE i = {SQL_ROUNDS}
), top AS (
  SELECT CAST(row_number() OVER (ORDER BY dist, id) AS INTEGER) AS rank, * FROM best
  WHERE id <> (SELECT id FROM anchor) ORDER BY dist, id LIMIT 10
)"""
)

_TEXT_SQL = "printf('%.2f', round(CAST(CAST(dist AS VARCHAR) AS DECIMAL(38, 15)), 2))"

# Reference SQL (DuckDB): least distance from the default source.
SHORTEST_DISTANCES_SQL = _WEIGHTS_SQL + "\nSELECT id, dist AS distance_km FROM best"

# Reference SQL (DuckDB): least-distance routes from the default source.
SHORTEST_PATHS_SQL = _WEIGHTS_SQL + "\nSELECT id, dist AS distance_km, hops, path FROM best"

# Reference SQL (DuckDB): the ten nearest stations by network distance.
CLOSEST_BY_NETWORK_SQL = _WEIGHTS_SQL + "\nSELECT rank, id, dist AS distance_km FROM top"

# Reference SQL (DuckDB): the ten nearest stations with names.
NETWORK_DISTANCE_REPORT_SQL = (
    _WEIGHTS_SQL + "\nSELECT rank, t.id, v.name, dist AS distance_km FROM top t LEFT JOIN vertices v ON v.id = t.id"
)

# Reference SQL (DuckDB): the ten nearest stations with routes and route names.
CLOSEST_WITH_ROUTE_SQL = (
    _WEIGHTS_SQL
    + """, names AS (
  SELECT t.id, list(v.name ORDER BY u.pos) AS path_names
  FROM top t, unnest(t.path) WITH ORDINALITY AS u(vid, pos) LEFT JOIN vertices v ON v.id = u.vid
  GROUP BY t.id
)
SELECT rank, t.id, dist AS distance_km, path, n.path_names FROM top t LEFT JOIN names n ON n.id = t.id"""
)

# Reference SQL (DuckDB): every route as text.
ROUTE_REPORT_SQL = (
    _WEIGHTS_SQL
    + f"""
SELECT id, array_to_string(path, ' -> ') AS route, {_TEXT_SQL} AS distance_text
FROM best WHERE id <> (SELECT id FROM anchor)"""
)

# Reference SQL (DuckDB): the ten closest stations with route text.
CLOSEST_ROUTES_REPORT_SQL = (
    _WEIGHTS_SQL
    + f"""
SELECT rank, t.id, v.name, dist AS distance_km, hops, array_to_string(path, ' -> ') AS route, {_TEXT_SQL} AS distance_text
FROM top t LEFT JOIN vertices v ON v.id = t.id"""
)

# Reference SQL (DuckDB): least distance and hops between every pair of stations.
MULTI_SOURCE_SHORTEST_DISTANCES_SQL = (
    TRIPS_RECURSIVE_CTE_SQL
    + f""", gv AS (
  SELECT id FROM (SELECT src AS id FROM edges UNION SELECT dst FROM edges)
), w AS MATERIALIZED (
  SELECT p.src, p.dst, {haversine_sql('a.lat', 'a.lng', 'b.lat', 'b.lng')} AS km
  FROM (SELECT DISTINCT src, dst FROM edges WHERE src <> dst) p
  JOIN vertices a ON a.id = p.src JOIN vertices b ON b.id = p.dst
  UNION ALL SELECT id, id, 0e0 FROM gv
), bf(i, source, id, dist, hops) AS (
  SELECT 0, id, id, 0e0, 0 FROM gv
  UNION ALL
  SELECT i + 1, source, id, dist, hops FROM (
    SELECT b.i, b.source, w.dst AS id, b.dist + w.km AS dist,
           CASE WHEN w.src = w.dst THEN b.hops ELSE b.hops + 1 END AS hops
    FROM bf b JOIN w ON w.src = b.id WHERE b.i < {SQL_ROUNDS})
  QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY dist, hops) = 1
)
SELECT source, id, dist AS distance_km, hops FROM bf WHERE i = {SQL_ROUNDS}"""
)

# Reference SQL (DuckDB): least riding time and hops from the default source.
SHORTEST_RIDE_TIMES_SQL = (
    TRIPS_RECURSIVE_CTE_SQL
    + f""", gv AS (
  SELECT id FROM (SELECT src AS id FROM edges UNION SELECT dst FROM edges)
), w AS MATERIALIZED (
  SELECT src, dst, s AS km FROM (
    SELECT src, dst, min((epoch_us(ended_at) - epoch_us(started_at)) / 1e6) AS s
    FROM edges WHERE src <> dst GROUP BY src, dst) WHERE s > 0
  UNION ALL SELECT id, id, 0e0 FROM gv
), bf(i, id, dist, hops) AS (
  SELECT 0, id, 0e0, 0 FROM anchor
  UNION ALL
  SELECT i + 1, id, dist, hops FROM (
    SELECT b.i, w.dst AS id, b.dist + w.km AS dist,
           CASE WHEN w.src = w.dst THEN b.hops ELSE b.hops + 1 END AS hops
    FROM bf b JOIN w ON w.src = b.id WHERE b.i < {SQL_ROUNDS})
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY dist, hops) = 1
)
SELECT id, dist AS duration_s, hops FROM bf WHERE i = {SQL_ROUNDS}"""
)

# Reference SQL (DuckDB): stations within three hops of the default source.
K_HOP_REACHABLE_STATIONS_SQL = (
    TRIPS_RECURSIVE_CTE_SQL
    + """, p AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst
), r(id, hops) AS (
  SELECT id, 0 FROM anchor
  UNION
  SELECT p.dst, r.hops + 1 FROM r JOIN p ON p.src = r.id WHERE r.hops < 3
)
SELECT id, CAST(min(hops) AS INTEGER) AS hops FROM r GROUP BY id"""
)


# Label given to path ids that are not vertices of the graph.
UNKNOWN_STATION = "Unknown Station"


def reachable_vertices(spark: SparkSession, data_dir: str, source: str | None = None, swap_axes: bool = False) -> DataFrame:
    """Stations reached from the source along directed trips, the source itself left out: id, distance_km."""
    state, _ = _relaxed(spark, data_dir, source, swap_axes=swap_axes)
    return state.where(F.col("id") != F.col("source")).select("id", F.col("dist").alias("distance_km"))


def label_paths_job(spark: SparkSession, data_dir: str, source: str | None = None, swap_axes: bool = False) -> DataFrame:
    """Every least-distance route from the source with each station id resolved to its name
    (ids without a vertex read 'Unknown Station'): id, path, path_names."""
    state, vertices = _relaxed(spark, data_dir, source, with_hops=True, with_path=True, swap_axes=swap_axes)
    return label_paths(state.select("id", "path"), vertices, UNKNOWN_STATION).select("id", "path", "path_names")


# Reference SQL (DuckDB): reachable stations other than the default source.
REACHABLE_VERTICES_SQL = _WEIGHTS_SQL + "\nSELECT id, dist AS distance_km FROM best WHERE id <> (SELECT id FROM anchor)"

# Reference SQL (DuckDB): routes with station names.
LABEL_PATHS_SQL = (
    _WEIGHTS_SQL
    + """, names AS (
  SELECT b.id, list(coalesce(v.name, 'Unknown Station') ORDER BY u.pos) AS path_names
  FROM best b, unnest(b.path) WITH ORDINALITY AS u(vid, pos) LEFT JOIN vertices v ON v.id = u.vid
  GROUP BY b.id
)
SELECT b.id, b.path, n.path_names FROM best b JOIN names n ON n.id = b.id"""
)
