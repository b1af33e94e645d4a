"""Data-quality jobs: feed problems, implausible rides, station naming conflicts and
checks of trip stations against the station catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velograph.functions.geo import haversine_km
from velograph.functions.instants import duration_seconds
from velograph.operators import trips as T
from velograph.operators.graph import endpoint_ids
from velograph.plans.common import TRIPS_CTE_SQL, haversine_sql, load_trips
from velograph.sources.tables import rides, stations

# Feed problems counted by the quality report, in report order.
QUALITY_ISSUES = [
    "exact_repeat",
    "redelivered",
    "corrected_trip",
    "missing_end",
    "non_positive_duration",
    "blank_station",
    "zero_position",
    "late_arrival",
]


def station_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station ids observed with more than one name or position: id, names, n_positions, observations."""
    obs = T.station_observations(load_trips(spark, data_dir, T.OBSERVATION_COLUMNS)).where(T.is_station("id"))
    per = obs.groupBy("id").agg(
        F.array_sort(F.collect_set("name")).alias("names"),
        F.count_distinct(F.struct("lat", "lng")).alias("n_positions"),
        F.count(F.lit(1)).alias("observations"),
    )
    return per.where((F.size("names") > 1) | (F.col("n_positions") > 1)).select("id", "names", "n_positions", "observations")


def ride_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the feed showing each known problem; always all eight issues.

    The feed is first reduced to distinct rows with their copy counts (one
    shuffle with map-side combining); every other count is taken from that
    table, weighted by copies, so the raw rows are shuffled once.
    """
    feed = rides(spark, data_dir)
    cols = T.RIDE_COLUMNS
    distinct = feed.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    latest = F.max("received_at").over(Window.partitionBy("ride_id"))
    versions = F.size(F.collect_set(F.struct(*[c for c in cols if c != "received_at"])).over(Window.partitionBy("ride_id")))
    rows = distinct.select(
        "*", latest.alias("_latest"), versions.alias("_versions"), F.row_number().over(Window.partitionBy("ride_id").orderBy("received_at")).alias("_first")
    )
    n = F.col("copies")
    ref = F.coalesce(F.col("ended_at"), F.col("started_at"))
    flags = {
        "exact_repeat": n - 1,
        "redelivered": F.when(F.col("received_at") < F.col("_latest"), n).otherwise(0),
        "corrected_trip": F.when((F.col("_first") == 1) & (F.col("_versions") >= 2), F.lit(1)).otherwise(0),
        "missing_end": F.when(F.col("ended_at").isNull() | F.col("end_station_id").isNull(), n).otherwise(0),
        "non_positive_duration": F.when(F.col("ended_at") <= F.col("started_at"), n).otherwise(0),
        "blank_station": F.when((F.col("start_station_id") == "") | (F.col("end_station_id") == ""), n).otherwise(0),
        "zero_position": F.when(
            ((F.col("start_lat") == 0) & (F.col("start_lng") == 0)) | ((F.col("end_lat") == 0) & (F.col("end_lng") == 0)), n
        ).otherwise(0),
        "late_arrival": F.when(F.col("received_at") > ref + F.expr("INTERVAL 1 HOUR"), n).otherwise(0),
    }
    totals = rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(k) for k, c in flags.items()])
    stacked = ", ".join(f"'{k}', `{k}`" for k in QUALITY_ISSUES)
    return totals.selectExpr(f"stack({len(QUALITY_ISSUES)}, {stacked}) AS (issue, rows)")


def implausible_speed_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with a non-positive duration, over a day long, or faster than 40 km/h between
    their own reported positions: ride_id, duration_s, km, reason."""
    trips = load_trips(spark, data_dir, ["started_at", "ended_at", "start_lat", "start_lng", "end_lat", "end_lng"])
    d = duration_seconds("started_at", "ended_at")
    km = haversine_km("start_lat", "start_lng", "end_lat", "end_lng")
    t = trips.select("ride_id", d.alias("duration_s"), km.alias("km"))
    reason = (
        F.when(F.col("duration_s") <= 0, F.lit("non_positive"))
        .when(F.col("duration_s") > 86400, F.lit("over_a_day"))
        .when(F.col("km") / F.col("duration_s") * 3600 > 40, F.lit("too_fast"))
    )
    return t.withColumn("reason", reason).where(F.col("reason").isNotNull())


def unknown_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip station ids absent from every catalogue version: id, trips, first_seen, last_seen.

    A round trip counts once. The catalogue side is small and bounded by the
    number of stations, so adaptive execution broadcasts it at run time.
    """
    trips = load_trips(spark, data_dir, ["started_at", "start_station_id", "end_station_id"])
    used = trips.select(
        "ride_id", "started_at", F.explode(F.array_distinct(F.array("start_station_id", "end_station_id"))).alias("id")
    ).where(T.is_station("id"))
    known = stations(spark, data_dir).select(F.col("station_id").alias("id"))
    unknown = used.join(known, "id", "left_anti")
    return unknown.groupBy("id").agg(
        F.count(F.lit(1)).alias("trips"), F.min("started_at").alias("first_seen"), F.max("started_at").alias("last_seen")
    )


def current_catalog(catalog: DataFrame) -> DataFrame:
    """The latest version (greatest updated_at) of every station in the catalogue."""
    w = Window.partitionBy("station_id").orderBy(F.col("updated_at").desc())
    return catalog.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def station_catalog_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of each catalogued station, all columns unchanged."""
    return current_catalog(stations(spark, data_dir))


def station_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip-graph station against its current catalogue entry: names agree?
    and how far the first-observed position lies from the catalogued dock."""
    trips = load_trips(spark, data_dir, T.OBSERVATION_COLUMNS)
    edges = T.graph_edges(trips)
    vertices = T.station_vertices(trips).join(endpoint_ids(edges), "id", "left_semi")
    cat = current_catalog(stations(spark, data_dir)).select(
        F.col("station_id").alias("id"), F.col("name").alias("catalog_name"), "district", F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng")
    )
    m = vertices.join(cat, "id", "left")
    same = F.when(
        F.col("name").isNotNull() & F.col("catalog_name").isNotNull(),
        F.lower(F.trim(F.col("name"))) == F.lower(F.trim(F.col("catalog_name"))),
    )
    return m.select(
        "id",
        F.col("name").alias("trip_name"),
        "catalog_name",
        "district",
        same.alias("same_name"),
        haversine_km("lat", "lng", "c_lat", "c_lng").alias("offset_km"),
    )


# Reference SQL (DuckDB): stations with conflicting names or positions.
STATION_NAME_CONFLICTS_SQL = (
    TRIPS_CTE_SQL
    + """
SELECT id, list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)) AS names,
       count(DISTINCT (lat, lng)) AS n_positions, count(*) AS observations
FROM obs WHERE id IS NOT NULL AND id <> '' GROUP BY id
HAVING count(DISTINCT name) > 1 OR count(DISTINCT (lat, lng)) > 1"""
)

# Reference SQL (DuckDB): feed quality counts.
RIDE_QUALITY_REPORT_SQL = """
WITH m AS (SELECT *, max(received_at) OVER (PARTITION BY ride_id) AS latest FROM rides),
d AS (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rides)) AS n FROM rides),
c AS (SELECT count(*) AS n FROM (
  SELECT ride_id FROM (SELECT DISTINCT ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id,
         end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual FROM rides)
  GROUP BY ride_id HAVING count(*) >= 2))
SELECT 'exact_repeat' AS issue, CAST((SELECT n FROM d) AS BIGINT) AS rows
UNION ALL SELECT 'redelivered', count(*) FILTER (WHERE received_at < latest) FROM m
UNION ALL SELECT 'corrected_trip', (SELECT n FROM c)
UNION ALL SELECT 'missing_end', count(*) FILTER (WHERE ended_at IS NULL OR end_station_id IS NULL) FROM rides
UNION ALL SELECT 'non_positive_duration', count(*) FILTER (WHERE ended_at <= started_at) FROM rides
UNION ALL SELECT 'blank_station', count(*) FILTER (WHERE start_station_id = '' OR end_station_id = '') FROM rides
UNION ALL SELECT 'zero_position', count(*) FILTER (WHERE (start_lat = 0 AND start_lng = 0) OR (end_lat = 0 AND end_lng = 0)) FROM rides
UNION ALL SELECT 'late_arrival', count(*) FILTER (WHERE received_at > coalesce(ended_at, started_at) + INTERVAL 1 HOUR) FROM rides"""

# Reference SQL (DuckDB): implausible rides.
IMPLAUSIBLE_SPEED_RIDES_SQL = (
    TRIPS_CTE_SQL
    + f""", t AS (
  SELECT ride_id, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_s,
         {haversine_sql('start_lat', 'start_lng', 'end_lat', 'end_lng')} AS km FROM trips
), r AS (
  SELECT *, CASE WHEN duration_s <= 0 THEN 'non_positive' WHEN duration_s > 86400 THEN 'over_a_day'
                 WHEN km / duration_s * 3600 > 40 THEN 'too_fast' END AS reason FROM t
)
SELECT ride_id, duration_s, km, reason FROM r WHERE reason IS NOT NULL"""
)

# Reference SQL (DuckDB): trip station ids missing from the catalogue.
UNKNOWN_STATION_IDS_SQL = (
    TRIPS_CTE_SQL
    + """, u AS (
  SELECT DISTINCT ride_id, started_at, id FROM (
    SELECT ride_id, started_at, start_station_id AS id FROM trips UNION ALL SELECT ride_id, started_at, end_station_id FROM trips)
  WHERE id IS NOT NULL AND id <> '' AND id NOT IN (SELECT station_id FROM stations)
)
SELECT id, count(*) AS trips, min(started_at) AS first_seen, max(started_at) AS last_seen FROM u GROUP BY id"""
)

# Reference SQL (DuckDB): current catalogue versions.
STATION_CATALOG_CURRENT_SQL = """
SELECT station_id, name, lat, lng, capacity, district, is_active, updated_at FROM stations
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY updated_at DESC) = 1"""

# Reference SQL (DuckDB): trip stations against the current catalogue.
STATION_CATALOG_MATCH_SQL = (
    TRIPS_CTE_SQL
    + f""", cat AS ({STATION_CATALOG_CURRENT_SQL}
)
SELECT v.id, v.name AS trip_name, c.name AS catalog_name, c.district,
       CASE WHEN v.name IS NOT NULL AND c.name IS NOT NULL THEN lower(trim(v.name)) = lower(trim(c.name)) END AS same_name,
       {haversine_sql('v.lat', 'v.lng', 'c.lat', 'c.lng')} AS offset_km
FROM vertices v LEFT JOIN cat c ON c.station_id = v.id
WHERE v.id IN (SELECT src FROM edges UNION SELECT dst FROM edges)"""
)
