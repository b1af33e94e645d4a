"""Planning from observed rides: fleet size, service zones, bike lanes, ride times, and where a missing bike can be."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velograph.functions.geo import haversine_km
from velograph.functions.instants import hour_start, to_instant
from velograph.operators import trips as T
from velograph.operators.arrivals import earliest_arrivals
from velograph.operators.merging import merged_zones, strongest_forest, undirected_links
from velograph.plans.common import TRIPS_CTE_SQL, busiest_origin_frame, load_trips
from velograph.session import checkpoint_root
from velograph.sources.tables import rides

LAST_SEEN = "2024-04-15"
# Unlocking, docking and crossings take about as long as riding half a kilometre.
OVERHEAD_KM = 0.5
# Half doublings of the length, from the overhead alone to half around the earth.
SHORTEST_BAND, LONGEST_BAND = -2, 29
# The pace assumed where no ride of any length is known: 12 km/h.
SECONDS_PER_KM = 300.0
# A pair's own rides count as much as the pace of its distance once there are this many.
PAIR_RIDES = 4


def missing_bike_trace(spark: SparkSession, data_dir: str, station: str | None = None, since: str = LAST_SEEN) -> DataFrame:
    """Every station that a bike last seen at ``station`` can have reached since, and how early: id, earliest.

    The default station is the one that most rides leave.
    """
    edges = T.graph_edges(load_trips(spark, data_dir, T.EDGE_COLUMNS)).where("ended_at >= started_at")
    start = busiest_origin_frame(edges) if station is None else spark.range(1).select(F.lit(station).alias("id"))
    moment = to_instant(since)
    return earliest_arrivals(edges.where(F.col("started_at") >= moment), start.select("id", moment.alias("earliest")))


def network_backbone(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest links that together still connect all stations that rides connect: station_a, station_b, trips."""
    links = undirected_links(T.graph_edges(load_trips(spark, data_dir, T.EDGE_COLUMNS)))
    return strongest_forest(links).select(F.col("a").alias("station_a"), F.col("b").alias("station_b"), F.col("n").alias("trips"))


def station_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones that most rides stay within: id, zone (the smallest id in it). Round trips to the same station don't count."""
    edges = T.graph_edges(load_trips(spark, data_dir, T.EDGE_COLUMNS)).where("src <> dst")
    links = undirected_links(edges).persist()
    try:
        return merged_zones(links.select(F.explode(F.array("a", "b")).alias("id")), links)
    finally:
        links.unpersist()


def peak_bikes_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most bikes out at one moment of each day, and the first such moment: day, peak, peak_at.

    Rides are summed by instant, then by hour. Only the hours, which more
    rides don't add to, are summed up in one task; each hour then counts on
    from the bikes that were out before it.
    """
    checkpoint_root(spark)
    latest = T.latest_deliveries(rides(spark, data_dir), ["started_at", "ended_at"]).where("ended_at > started_at")
    ends = F.array(F.struct(F.col("started_at").alias("at"), F.lit(1).alias("change")), F.struct(F.col("ended_at").alias("at"), F.lit(-1).alias("change")))
    changes = latest.select(F.inline(ends)).groupBy("at").agg(F.sum("change").alias("change")).checkpoint()

    # Bikes still out at midnight count for the new day, also when nothing happens in it.
    days = changes.agg(F.to_date(F.min("at")).alias("first"), F.to_date(F.max("at")).alias("last")).where("first is not null")
    midnights = days.select(F.explode(F.sequence("first", "last")).alias("at")).select(F.col("at").cast("timestamp_ntz"), F.lit(0).cast("long").alias("change"))
    moments = changes.unionByName(midnights).groupBy("at").agg(F.sum("change").alias("change")).withColumn("hour", hour_start("at"))
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy("hour").agg(F.sum("change").alias("change")).select("hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("out"))
    in_use = F.col("out") + F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    busiest = moments.join(hours, "hour").select("at", in_use.alias("n")).groupBy(F.to_date("at").alias("day")).agg(F.min(F.struct((-F.col("n")).alias("n"), "at")).alias("top"))
    return busiest.where("top.n < 0").select("day", (-F.col("top.n")).alias("peak"), F.col("top.at").alias("peak_at"))


def expected_ride_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long a ride takes between any two stations, ridden or not: src, dst, expected_s.

    Learnt from nine tenths of the rides; those whose id ends in 0 are left for
    checking. The pace is the median among rides of about the same distance,
    and gives way to the median of the pair's own rides the more there are.
    There is a row for every two stations, which is what a planner looks up:
    their number depends on the stations, not on the rides. Stations are few
    beside these pairs, so they are sent to every task, and the pairs are made
    in as many tasks as there are to share them.
    """
    checkpoint_root(spark)
    trips = load_trips(spark, data_dir, T.EDGE_COLUMNS + T.OBSERVATION_COLUMNS)
    edges = T.graph_edges(trips)
    middle = lambda c: F.percentile_approx(c, 0.5, 10000).alias(c)
    places = T.station_observations(trips).where(T.is_station("id")).groupBy("id").agg(middle("lat"), middle("lng"))
    places = places.join(T.edge_endpoints(edges), "id", "left_semi").checkpoint()
    known = T.with_duration(edges).where("src <> dst and not endswith(ride_id, '0') and duration_s > 0 and duration_s <= 86400").select("src", "dst", "duration_s")

    place = lambda end: places.select(F.col("id").alias(end), F.col("lat").alias(f"{end}_lat"), F.col("lng").alias(f"{end}_lng"))
    length = F.coalesce(haversine_km("src_lat", "src_lng", "dst_lat", "dst_lng"), F.lit(0.0)) + OVERHEAD_KM
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = place("src").repartition(tasks, "src").join(F.broadcast(place("dst")), F.col("src") != F.col("dst")).select("src", "dst", length.alias("km"))
    band = F.round(2 * F.log2("km")).cast("int").alias("band")
    own = known.groupBy("src", "dst").agg(middle("duration_s"), F.count(F.lit(1)).alias("n"))
    paces = known.join(F.broadcast(place("src")), "src").join(F.broadcast(place("dst")), "dst").select((F.col("duration_s") / length).alias("pace"), length.alias("km")).groupBy(band).agg(middle("pace"))
    # Distances that nobody has ridden take the pace of the next shorter ones, or of the shortest.
    by_band = Window.orderBy("band")
    first = F.when(F.row_number().over(by_band) > 1, F.col("band")).otherwise(SHORTEST_BAND)
    last = F.coalesce(F.lead("band").over(by_band) - 1, F.lit(LONGEST_BAND))
    bands = paces.select("pace", F.sequence(first, last).alias("bands")).select("pace", F.explode("bands").alias("band"))
    guess = F.coalesce("pace", F.lit(SECONDS_PER_KM)) * F.col("km")
    rides_known = F.coalesce("n", F.lit(0))
    expected = (rides_known * F.coalesce("duration_s", F.lit(0.0)) + PAIR_RIDES * guess) / (rides_known + PAIR_RIDES)
    return pairs.withColumn("band", band).join(F.broadcast(bands), "band", "left").join(own, ["src", "dst"], "left").select("src", "dst", expected.alias("expected_s"))


# Reference SQL (DuckDB): a running total over all instants and midnights.
PEAK_BIKES_IN_USE_SQL = (
    TRIPS_CTE_SQL
    + """, used AS (SELECT started_at, ended_at FROM latest WHERE ended_at > started_at
), changes AS (
  SELECT started_at AS moment, 1 AS change FROM used UNION ALL SELECT ended_at, -1 FROM used
  UNION ALL SELECT unnest(generate_series(min(started_at)::DATE::TIMESTAMP, max(ended_at)::DATE::TIMESTAMP, INTERVAL 1 DAY)), 0 FROM used
), totals AS (
  SELECT moment, sum(sum(change)) OVER (ORDER BY moment) AS n FROM changes GROUP BY moment
)
SELECT moment::DATE AS day, CAST(n AS BIGINT) AS peak, moment AS peak_at FROM totals WHERE n > 0
QUALIFY row_number() OVER (PARTITION BY moment::DATE ORDER BY n DESC, moment) = 1"""
)
