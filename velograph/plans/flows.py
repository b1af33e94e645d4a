"""Flow reports over cleaned trips: the origin-destination matrix, daily and hourly
station flows, net flow for rebalancing, ride-time summaries and sketched statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velograph.functions.instants import duration_seconds, hour_start
from velograph.operators import trips as T
from velograph.plans.common import TRIPS_CTE_SQL, load_trips

def _dur():
    return duration_seconds("started_at", "ended_at")


def _edges(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    return T.graph_edges(load_trips(spark, data_dir, T.EDGE_COLUMNS + list(extra)))


def station_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ordered station pair with a trip: trips, member and casual trips, least and mean ride time."""
    trips = load_trips(spark, data_dir, T.EDGE_COLUMNS + ["member_casual"])
    edges = trips.where(T.is_station("start_station_id") & T.is_station("end_station_id")).select(
        F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst"), "member_casual", _dur().alias("d")
    )
    return edges.groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(F.col("member_casual") == "member", F.lit(1))).alias("member_trips"),
        F.count(F.when(F.col("member_casual") == "casual", F.lit(1))).alias("casual_trips"),
        F.min("d").alias("min_duration_s"),
        F.avg("d").alias("mean_duration_s"),
    )


def daily_top_stations(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For each calendar day, the k stations with most departures (ties by id)."""
    edges = _edges(spark, data_dir)
    daily = edges.groupBy(F.to_date("started_at").alias("day"), F.col("src").alias("id")).agg(
        F.count(F.lit(1)).alias("departures")
    )
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.col("departures").desc(), F.col("id")))
    return daily.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select("day", "rank", "id", "departures")


def station_hub_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the station with most departures (ties: smallest id) and its share of all departures.

    A high share marks a hot key for every per-station shuffle that day.
    Columns: day, id, departures, total, share.
    """
    edges = _edges(spark, data_dir)
    daily = edges.groupBy(F.to_date("started_at").alias("day"), F.col("src").alias("id")).agg(
        F.count(F.lit(1)).alias("departures")
    )
    per_day = Window.partitionBy("day")
    ranked = daily.withColumn("total", F.sum("departures").over(per_day)).withColumn(
        "_rn", F.row_number().over(per_day.orderBy(F.col("departures").desc(), F.col("id")))
    )
    top = ranked.where(F.col("_rn") == 1)
    return top.select("day", "id", "departures", F.col("total").cast("bigint"), (F.col("departures") / F.col("total")).alias("share"))


def hourly_station_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures (by start hour) and arrivals (by end hour) per station and clock hour, in one pass."""
    edges = _edges(spark, data_dir)
    ends = F.array(
        F.struct(F.col("src").alias("id"), hour_start("started_at").alias("hour"), F.lit(1).alias("d"), F.lit(0).alias("a")),
        F.struct(F.col("dst").alias("id"), hour_start("ended_at").alias("hour"), F.lit(0).alias("d"), F.lit(1).alias("a")),
    )
    flows = edges.select(F.inline(ends)).groupBy("id", "hour").agg(
        F.sum("d").cast("bigint").alias("departures"), F.sum("a").cast("bigint").alias("arrivals")
    )
    return flows.select("id", F.col("hour").cast("timestamp_ntz").alias("hour"), "departures", "arrivals")


def station_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and day: departures, arrivals, net = arrivals - departures, and its running total.

    The running total is a window per station ordered by day; a station's
    rows number at most the days in the data, whatever the trip volume.
    """
    edges = _edges(spark, data_dir)
    ends = F.array(
        F.struct(F.col("src").alias("id"), F.to_date("started_at").alias("day"), F.lit(1).alias("d"), F.lit(0).alias("a")),
        F.struct(F.col("dst").alias("id"), F.to_date("ended_at").alias("day"), F.lit(0).alias("d"), F.lit(1).alias("a")),
    )
    daily = edges.select(F.inline(ends)).groupBy("id", "day").agg(
        F.sum("d").cast("bigint").alias("departures"), F.sum("a").cast("bigint").alias("arrivals")
    )
    daily = daily.withColumn("net", F.col("arrivals") - F.col("departures"))
    running = Window.partitionBy("id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_net", F.sum("net").over(running)).select(
        "id", "day", "departures", "arrivals", "net", "cumulative_net"
    )


def ride_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, bike type and rider class: trips, positive trips, mean positive and maximum ride time."""
    trips = load_trips(spark, data_dir, ["started_at", "ended_at", "rideable_type", "member_casual"])
    d = trips.select(F.to_date("started_at").alias("day"), "rideable_type", "member_casual", _dur().alias("d"))
    return d.groupBy("day", "rideable_type", "member_casual").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(F.col("d") > 0, F.lit(1))).alias("positive_trips"),
        F.avg(F.when(F.col("d") > 0, F.col("d"))).alias("mean_duration_s"),
        F.max("d").alias("max_duration_s"),
    )


def approx_distinct_destinations(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Per origin: exact trips and the sketched number of distinct destinations.

    A mergeable HLL sketch per origin (relative standard error about
    1.04 / sqrt(2^lg_config_k), 0.8% by default) is built map-side and merged
    after the shuffle, so memory per origin stays fixed however many trips or
    destinations it has; small counts are held exactly by the sketch's list mode.
    """
    edges = _edges(spark, data_dir)
    agg = edges.groupBy(F.col("src").alias("id")).agg(
        F.count(F.lit(1)).alias("trips"), F.hll_sketch_agg("dst", lg_config_k).alias("_s")
    )
    return agg.select("id", "trips", F.hll_sketch_estimate("_s").alias("destinations"))


def ride_duration_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per origin: n positive ride times and approximate median and 90th percentile.

    Quantile summaries are merged map-side; each value returned is one of the
    station's own ride times with rank error at most n / accuracy.
    """
    edges = _edges(spark, data_dir)
    d = edges.select(F.col("src").alias("id"), _dur().alias("d")).where(F.col("d") > 0)
    q = d.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("d", [0.5, 0.9], accuracy).alias("_q")
    )
    return q.select("id", "n", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p90_s"))


def approx_top_routes(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most travelled ordered station pairs (self-loops excluded) with their trip counts.

    Pair counts come from a hash aggregation with map-side combining; the key
    space is bounded by the number of station pairs, not by trips, so the
    counts are exact, which is within any approximation allowance.
    """
    edges = _edges(spark, data_dir).where(F.col("src") != F.col("dst"))
    counts = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("trips"))
    return counts.orderBy(F.col("trips").desc(), "src", "dst").limit(k)


_DUR_SQL = "(epoch_us(ended_at) - epoch_us(started_at)) / 1e6"

# Reference SQL (DuckDB): the origin-destination matrix.
STATION_PAIR_FLOWS_SQL = (
    TRIPS_CTE_SQL
    + f"""
SELECT start_station_id AS src, end_station_id AS dst, count(*) AS trips,
       count(*) FILTER (WHERE member_casual = 'member') AS member_trips,
       count(*) FILTER (WHERE member_casual = 'casual') AS casual_trips,
       min({_DUR_SQL}) AS min_duration_s, avg({_DUR_SQL}) AS mean_duration_s
FROM trips WHERE start_station_id IS NOT NULL AND start_station_id <> '' AND end_station_id IS NOT NULL AND end_station_id <> ''
GROUP BY 1, 2"""
)

# Reference SQL (DuckDB): top three origins per day.
DAILY_TOP_STATIONS_SQL = (
    TRIPS_CTE_SQL
    + """
SELECT day, CAST(rank AS INTEGER) AS rank, id, departures FROM (
  SELECT day, id, departures, row_number() OVER (PARTITION BY day ORDER BY departures DESC, id) AS rank
  FROM (SELECT CAST(started_at AS DATE) AS day, src AS id, count(*) AS departures FROM edges GROUP BY 1, 2))
WHERE rank <= 3"""
)

# Reference SQL (DuckDB): the busiest origin's daily share of departures.
STATION_HUB_SHARE_SQL = (
    TRIPS_CTE_SQL
    + """, daily AS (SELECT CAST(started_at AS DATE) AS day, src AS id, count(*) AS departures FROM edges GROUP BY 1, 2)
SELECT day, id, departures, CAST(total AS BIGINT) AS total, departures / total AS share FROM (
  SELECT *, sum(departures) OVER (PARTITION BY day) AS total,
         row_number() OVER (PARTITION BY day ORDER BY departures DESC, id) AS rn FROM daily) WHERE rn = 1"""
)

# Reference SQL (DuckDB): hourly departures and arrivals per station.
HOURLY_STATION_FLOWS_SQL = (
    TRIPS_CTE_SQL
    + """
SELECT id, hour, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals FROM (
  SELECT src AS id, date_trunc('hour', started_at) AS hour, 1 AS d, 0 AS a FROM edges
  UNION ALL SELECT dst, date_trunc('hour', ended_at), 0, 1 FROM edges) GROUP BY id, hour"""
)

# Reference SQL (DuckDB): daily net flow and its running total per station.
STATION_NET_FLOW_SQL = (
    TRIPS_CTE_SQL
    + """, daily AS (
  SELECT id, day, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals FROM (
    SELECT src AS id, CAST(started_at AS DATE) AS day, 1 AS d, 0 AS a FROM edges
    UNION ALL SELECT dst, CAST(ended_at AS DATE), 0, 1 FROM edges) GROUP BY id, day
)
SELECT id, day, departures, arrivals, arrivals - departures AS net,
       CAST(sum(arrivals - departures) OVER (PARTITION BY id ORDER BY day) AS BIGINT) AS cumulative_net
FROM daily"""
)

# Reference SQL (DuckDB): daily ride-time summary by bike type and rider class.
RIDE_DURATION_STATS_SQL = (
    TRIPS_CTE_SQL
    + f"""
SELECT CAST(started_at AS DATE) AS day, rideable_type, member_casual, count(*) AS trips,
       count(*) FILTER (WHERE {_DUR_SQL} > 0) AS positive_trips,
       avg({_DUR_SQL}) FILTER (WHERE {_DUR_SQL} > 0) AS mean_duration_s, max({_DUR_SQL}) AS max_duration_s
FROM trips GROUP BY 1, 2, 3"""
)

# Reference SQL (DuckDB): exact distinct destinations per origin (the sketch is checked against it).
APPROX_DISTINCT_DESTINATIONS_SQL = (
    TRIPS_CTE_SQL + "\nSELECT src AS id, count(*) AS trips, count(DISTINCT dst) AS destinations FROM edges GROUP BY src"
)

# Reference SQL (DuckDB): the twenty most travelled station pairs.
APPROX_TOP_ROUTES_SQL = (
    TRIPS_CTE_SQL
    + """
SELECT src, dst, count(*) AS trips FROM edges WHERE src <> dst GROUP BY src, dst
ORDER BY trips DESC, src, dst LIMIT 20"""
)
