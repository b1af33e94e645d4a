"""Busiest stations: arrivals and departures among trips wholly inside a time window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velograph.operators import trips as T
from velograph.plans.common import DEFAULT_HI, DEFAULT_LO, TRIPS_CTE_SQL, load_trips


def _window_summary(spark: SparkSession, data_dir: str, lo, hi) -> DataFrame:
    trips = load_trips(spark, data_dir, T.EDGE_COLUMNS + T.OBSERVATION_COLUMNS)
    return T.station_summary(trips, lo, hi).select("id", "name", "in_count", "out_count")


def trip_degrees(spark: SparkSession, data_dir: str, lo=DEFAULT_LO, hi=DEFAULT_HI) -> DataFrame:
    """Per station with a window edge at either end: id, in_count, out_count."""
    edges = T.graph_edges(load_trips(spark, data_dir, T.EDGE_COLUMNS))
    return T.trip_degrees(T.within_window(edges, lo, hi)).select("id", "in_count", "out_count")


def top_outgoing(spark: SparkSession, data_dir: str, lo=DEFAULT_LO, hi=DEFAULT_HI, k: int = 10) -> DataFrame:
    """The k stations with most departures in the window, ties by id, with names."""
    best = T.top_k(_window_summary(spark, data_dir, lo, hi), "out_count", k)
    return best.select("rank", "id", "name", "out_count", "in_count")


def top_incoming(spark: SparkSession, data_dir: str, lo=DEFAULT_LO, hi=DEFAULT_HI, k: int = 10) -> DataFrame:
    """The k stations with most arrivals in the window, ties by id, reporting the arrival count."""
    best = T.top_k(_window_summary(spark, data_dir, lo, hi), "in_count", k)
    return best.select("rank", "id", "name", "in_count", "out_count")


def busiest_stations_report(
    spark: SparkSession, data_dir: str, lo=DEFAULT_LO, hi=DEFAULT_HI, k: int = 10
) -> DataFrame:
    """Both rankings in one table: ranking ('out' or 'in'), rank, id, name, in_count, out_count.

    Both top-k branches read the same shuffled station sums.
    """
    summary = _window_summary(spark, data_dir, lo, hi)
    out_rank = T.top_k(summary, "out_count", k).withColumn("ranking", F.lit("out"))
    in_rank = T.top_k(summary, "in_count", k).withColumn("ranking", F.lit("in"))
    return out_rank.unionByName(in_rank).select("ranking", "rank", "id", "name", "in_count", "out_count")


_WINDOW_SQL = (
    TRIPS_CTE_SQL
    + f""", win AS (
  SELECT * FROM edges WHERE started_at >= TIMESTAMP '{DEFAULT_LO}' AND ended_at <= TIMESTAMP '{DEFAULT_HI}'
), degrees AS (
  SELECT id, CAST(sum(i) AS BIGINT) AS in_count, CAST(sum(o) AS BIGINT) AS out_count FROM (
    SELECT dst AS id, 1 AS i, 0 AS o FROM win UNION ALL SELECT src, 0, 1 FROM win) GROUP BY id
)"""
)

# Reference SQL (DuckDB) for the degree table in the default window.
TRIP_DEGREES_SQL = _WINDOW_SQL + "\nSELECT id, in_count, out_count FROM degrees"

# Reference SQL (DuckDB) for the ten busiest origins in the default window.
TOP_OUTGOING_SQL = (
    _WINDOW_SQL
    + """
SELECT CAST(row_number() OVER (ORDER BY out_count DESC, d.id) AS INTEGER) AS rank, d.id, v.name, out_count, in_count
FROM degrees d LEFT JOIN vertices v ON v.id = d.id
ORDER BY out_count DESC, d.id LIMIT 10"""
)

# Reference SQL (DuckDB) for the ten busiest destinations in the default window.
TOP_INCOMING_SQL = (
    _WINDOW_SQL
    + """
SELECT CAST(row_number() OVER (ORDER BY in_count DESC, d.id) AS INTEGER) AS rank, d.id, v.name, in_count, out_count
FROM degrees d LEFT JOIN vertices v ON v.id = d.id
ORDER BY in_count DESC, d.id LIMIT 10"""
)

# Reference SQL (DuckDB) for both rankings of the busiest-stations report.
BUSIEST_STATIONS_REPORT_SQL = (
    _WINDOW_SQL
    + """, ranked AS (
  SELECT 'out' AS ranking, CAST(row_number() OVER (ORDER BY out_count DESC, id) AS INTEGER) AS rank, *
  FROM degrees
  UNION ALL
  SELECT 'in', CAST(row_number() OVER (ORDER BY in_count DESC, id) AS INTEGER), * FROM degrees
)
SELECT ranking, rank, r.id, v.name, in_count, out_count
FROM ranked r LEFT JOIN vertices v ON v.id = r.id WHERE rank <= 10"""
)
