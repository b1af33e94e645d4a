"""Shared pieces of the named jobs: loading trips and edges from a data folder, defaults,
and the reference SQL fragments that state the trip rules for DuckDB tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velograph.operators import trips as T
from velograph.sources.tables import rides

# Default report window: trips wholly inside April 2024 (bounds inclusive, dates at midnight).
DEFAULT_LO = "2024-04-01"
DEFAULT_HI = "2024-05-01"


def load_trips(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return T.current_trips(rides(spark, data_dir), columns)


def load_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Edges and station vertices (attributes of every observed station).

    Each side reads the feed itself, with only the columns that it needs. No
    copy of the trips outlives a query, so every call sees the files there are.
    """
    trips = load_trips(spark, data_dir, T.EDGE_COLUMNS + T.OBSERVATION_COLUMNS)
    return T.graph_edges(trips), T.station_vertices(trips)


def busiest_origin_frame(edges: DataFrame) -> DataFrame:
    """The default anchor as a one-row frame (column ``id``), for use in joins without a driver round-trip."""
    counts = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("id").asc()).limit(1).select("id")


# DuckDB statement of the trip rules: latest delivery per ride, validity, edges,
# observations and earliest-observation vertex attributes. Queries append a final SELECT.
TRIPS_CTE_SQL = """
WITH latest AS (
  SELECT * FROM rides
  QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY received_at DESC) = 1
), trips AS (
  SELECT * FROM latest
  WHERE started_at IS NOT NULL AND ended_at IS NOT NULL
    AND start_lat IS NOT NULL AND start_lng IS NOT NULL
    AND end_lat IS NOT NULL AND end_lng IS NOT NULL
    AND member_casual IS NOT NULL
), edges AS (
  SELECT start_station_id AS src, end_station_id AS dst, ride_id, started_at, ended_at,
         start_station_name, end_station_name
  FROM trips
  WHERE start_station_id IS NOT NULL AND start_station_id <> ''
    AND end_station_id IS NOT NULL AND end_station_id <> ''
), obs AS (
  SELECT ride_id, started_at, 0 AS side, start_station_id AS id, start_station_name AS name,
         start_lat AS lat, start_lng AS lng FROM trips
  UNION ALL
  SELECT ride_id, started_at, 1, end_station_id, end_station_name, end_lat, end_lng FROM trips
), vertices AS (
  SELECT id, name, lat, lng, count(*) OVER (PARTITION BY id) AS n_observations FROM obs
  WHERE id IS NOT NULL AND id <> ''
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY started_at, ride_id, side) = 1
), anchor AS (
  SELECT src AS id FROM edges GROUP BY src ORDER BY count(*) DESC, src LIMIT 1
)"""


# The same rules opening a recursive WITH, for iterative reference queries.
TRIPS_RECURSIVE_CTE_SQL = TRIPS_CTE_SQL.replace("WITH latest", "WITH RECURSIVE latest", 1)


def haversine_sql(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    """The haversine expression in DuckDB, in the same operation order as the Spark column."""
    a = (
        f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
        f" * pow(sin((radians({lng2}) - radians({lng1})) / 2), 2)"
    )
    return f"(asin(sqrt(CASE WHEN ({a}) > 1 THEN 1e0 ELSE ({a}) END)) * 2 * 6371e0)"
