"""Running the fleet: docks that run short, bikes to move at night, stations that close, rides without a dock, and demand ahead."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velograph.functions.geo import EARTH_RADIUS_KM
from velograph.functions.instants import hour_start
from velograph.operators import graph as G
from velograph.operators import trips as T
from velograph.operators.nearest import nearest_places
from velograph.plans.common import TRIPS_CTE_SQL, haversine_sql, load_trips
from velograph.plans.quality import current_catalog
from velograph.session import scratch_path
from velograph.sources.tables import rides, stations

FORECAST_DAYS = 14
# A station's own hour counts as much as the common pattern once it was seen on this many days.
PATTERN_DAYS = 20


def dockless_ride_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every ride end without a dock the nearest catalogued station: ride_id, trip_end, station_id, name, km.

    With it, dockless rides can join the station graph. Ends at the same spot
    are looked up once.
    """
    fields = [f"{end}_{c}" for end in ("start", "end") for c in ("station_id", "lat", "lng")]
    latest = T.latest_deliveries(rides(spark, data_dir), fields)
    ends = [F.struct(F.lit(name).alias("trip_end"), *[F.col(f"{end}_{c}").alias(c) for c in ("station_id", "lat", "lng")]) for name, end in (("origin", "start"), ("destination", "end"))]
    finite = F.lit(True)
    for c in ("lat", "lng"):
        finite = finite & (F.abs(c) < float("inf"))  # NaN counts as greater
    dockless = latest.select("ride_id", F.inline(F.array(*ends))).where((F.col("station_id") == "") & finite).drop("station_id")
    catalogue = current_catalog(stations(spark, data_dir)).where("lat is not null and lng is not null").select(F.col("station_id").alias("id"), "name", "lat", "lng")
    found = nearest_places(dockless, catalogue).join(catalogue.select("id", "name"), "id")
    return dockless.join(found, ["lat", "lng"]).select("ride_id", "trip_end", F.col("id").alias("station_id"), "name", "km")


def _moves(lat: np.ndarray, lng: np.ndarray, net: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Moves (giver, taker, bikes, metres) that always serve the closest pair first; ties go to the first rows.

    All pairs in which each side is the other's closest are served at once:
    neither would be served otherwise before.
    """
    givers, takers = np.flatnonzero(net > 0), np.flatnonzero(net < 0)
    left = np.abs(net)
    phi, lam = np.radians(lat), np.radians(lng)
    a = np.sin((phi[takers] - phi[givers, None]) / 2) ** 2 + np.cos(phi[givers, None]) * np.cos(phi[takers]) * np.sin((lam[takers] - lam[givers, None]) / 2) ** 2
    metres = np.floor(2000 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(a, 1))) + 0.5)
    moves = []
    while len(givers) and len(takers):
        taker, giver = metres.argmin(axis=1), metres.argmin(axis=0)
        mutual = np.flatnonzero(giver[taker] == np.arange(len(givers)))
        for g in mutual:
            t = taker[g]
            bikes = min(left[givers[g]], left[takers[t]])
            left[[givers[g], takers[t]]] -= bikes
            moves.append((givers[g], takers[t], bikes, metres[g, t]))
        rows, columns = left[givers] > 0, left[takers] > 0
        givers, takers, metres = givers[rows], takers[columns], metres[rows][:, columns]
    return moves


def _day_plan(day: pd.DataFrame) -> pd.DataFrame:
    """For applyInPandas: one day's stations (day, id, lat, lng, net) -> its moves."""
    day = day.sort_values("id", ignore_index=True)
    moves = _moves(*[day[c].to_numpy() for c in ("lat", "lng", "net")])
    ids = day["id"].to_numpy()
    rows = [(day["day"].iat[0], ids[g], ids[t], bikes, metres) for g, t, bikes, metres in moves]
    return pd.DataFrame(rows, columns=["day", "from_id", "to_id", "bikes", "metres"])


def nightly_rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes to move each night from stations that gained some to the closest that lost some: day, from_id, to_id, bikes, metres.

    Rides are reduced to one number for each station and day first. A task then
    plans whole days, so it holds no more than one row for each station there is.
    """
    trips = load_trips(spark, data_dir, T.EDGE_COLUMNS + T.OBSERVATION_COLUMNS)
    ends = F.array(
        F.struct(F.to_date("ended_at").alias("day"), F.col("dst").alias("id"), F.lit(1).alias("change")),
        F.struct(F.to_date("started_at").alias("day"), F.col("src").alias("id"), F.lit(-1).alias("change")),
    )
    nets = T.graph_edges(trips).select(F.inline(ends)).groupBy("day", "id").agg(F.sum("change").alias("net")).where("net <> 0")
    placed = nets.join(T.station_vertices(trips).select("id", "lat", "lng"), "id")
    return placed.groupBy("day").applyInPandas(_day_plan, "day date, from_id string, to_id string, bikes bigint, metres bigint")


def dock_shortage_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each station's stock of bikes swung each day, and whether its docks could hold that: id, day, lowest, highest, capacity, short.

    The balance starts each day at 0. Rides at the same instant count together.
    """
    edges = T.graph_edges(load_trips(spark, data_dir, T.EDGE_COLUMNS))
    ends = F.array(
        F.struct(F.col("dst").alias("id"), F.col("ended_at").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("src").alias("id"), F.col("started_at").alias("at"), F.lit(-1).alias("change")),
    )
    changes = edges.select(F.inline(ends)).groupBy("id", F.to_date("at").alias("day"), "at").agg(F.sum("change").alias("change"))
    balance = F.sum("change").over(Window.partitionBy("id", "day").orderBy("at"))
    swings = changes.select("id", "day", balance.alias("balance")).groupBy("id", "day").agg(
        F.least(F.min("balance"), F.lit(0)).alias("lowest"), F.greatest(F.max("balance"), F.lit(0)).alias("highest")
    )
    docks = current_catalog(stations(spark, data_dir)).select(F.col("station_id").alias("id"), "capacity")
    short = F.col("highest") - F.col("lowest") > F.col("capacity")
    return swings.join(docks, "id", "left").select("id", "day", "lowest", "highest", "capacity", short.alias("short"))


def station_closure_impact(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The rides that each open station keeps and loses when closed stations leave the graph.

    Writes the graph that remains as ``<target>/vertices`` and ``<target>/edges``.
    Returns id, departures, arrivals, lost_departures, lost_arrivals.
    """
    target = (target or scratch_path(spark, "open-stations")).rstrip("/")
    trips = load_trips(spark, data_dir, T.EDGE_COLUMNS + T.OBSERVATION_COLUMNS)
    edges = T.graph_edges(trips)
    closed = current_catalog(stations(spark, data_dir)).where("not is_active").select(F.col("station_id").alias("id"), F.lit(True).alias("closed"))
    vertices = T.graph_vertices(trips, edges).join(closed, "id", "left")
    still_open, kept = G.subgraph(vertices, edges.select("src", "dst", "ride_id", "started_at", "ended_at"), vertex_predicate=F.col("closed").isNull())
    still_open.drop("closed").write.mode("overwrite").parquet(f"{target}/vertices")
    kept.write.mode("overwrite").parquet(f"{target}/edges")

    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    for end in ("src", "dst"):
        pairs = pairs.join(closed.select(F.col("id").alias(end), F.col("closed").alias(f"{end}_closed")), end, "left")
    count = lambda at, other: F.struct(
        F.col(at).alias("id"), F.col(f"{at}_closed").alias("closed"), F.col(f"{other}_closed").isNotNull().alias("lost"), F.lit(at == "src").alias("leaves"), "n"
    )
    ends = pairs.select(F.inline(F.array(count("src", "dst"), count("dst", "src")))).where("closed is null")
    total = lambda condition, name: F.sum(F.when(F.expr(condition), F.col("n")).otherwise(0)).alias(name)
    return ends.groupBy("id").agg(
        total("leaves and not lost", "departures"), total("not leaves and not lost", "arrivals"),
        total("leaves and lost", "lost_departures"), total("not leaves and lost", "lost_arrivals"),
    )


def station_demand_forecast(spark: SparkSession, data_dir: str, days: int = FORECAST_DAYS) -> DataFrame:
    """Expected departures of each station in each hour of the last ``days`` days of the feed: id, hour, expected.

    Only departures before those days are learnt from. A station's mean is
    spread over the day by the pattern that all stations share, on working days
    and at weekends, and that pattern gives way to the station's own the more
    days it was seen.
    """
    latest = T.latest_deliveries(rides(spark, data_dir), ["start_station_id", "started_at"])
    departures = latest.where(T.is_station("start_station_id")).select(F.col("start_station_id").alias("id"), hour_start("started_at").alias("hour"))
    hourly = departures.groupBy("id", "hour").agg(F.count(F.lit(1)).alias("n"))
    end = hourly.agg(F.to_date(F.max("hour")).alias("end"))
    known = hourly.join(F.broadcast(end)).where(F.to_date("hour") <= F.date_sub("end", days))

    weekend, clock = (F.weekday("hour") >= 5).alias("weekend"), F.hour("hour").alias("clock")
    profile = known.groupBy("id", weekend, clock).agg(F.sum("n").alias("n"))
    common = profile.groupBy("weekend", "clock").agg(F.sum("n").alias("all"))
    first = known.agg(F.to_date(F.min("hour")).alias("first"))
    day = F.explode(F.sequence("first", F.date_sub("end", days)))
    calendar = first.where("first is not null").join(F.broadcast(end)).select(day.alias("day"))
    kinds = calendar.groupBy((F.weekday("day") >= 5).alias("weekend")).agg(F.count(F.lit(1)).alias("days"))
    totals = profile.groupBy("id").agg(F.sum("n").alias("total"))
    everyone = totals.agg(F.sum("total").alias("everyone"))

    ahead = F.explode(F.sequence(F.date_sub("end", days - 1).cast("timestamp_ntz"), F.date_add("end", 1).cast("timestamp_ntz") - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR")))
    hours = end.where("end is not null").select(ahead.alias("hour")).select("hour", weekend, clock)
    hours = hours.join(common, ["weekend", "clock"], "left").join(kinds, "weekend", "left").join(F.broadcast(everyone))
    grid = totals.join(F.broadcast(hours)).join(profile, ["id", "weekend", "clock"], "left")
    seen = F.coalesce("days", F.lit(0))
    shared = F.coalesce(F.col("total") * F.col("all") / F.col("everyone") / F.col("days"), F.lit(0.0))
    return grid.select("id", "hour", ((F.coalesce("n", F.lit(0)) + PATTERN_DAYS * shared) / (seen + PATTERN_DAYS)).alias("expected"))


_STATIONS_SQL = ", current_stations AS (SELECT * FROM stations QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY updated_at DESC) = 1)"

# Reference SQL (DuckDB): the nearest station by comparing each dockless end with all.
DOCKLESS_RIDE_STATIONS_SQL = (
    TRIPS_CTE_SQL
    + _STATIONS_SQL
    + f""", ends AS (
  SELECT ride_id, 'origin' AS trip_end, start_lat AS lat, start_lng AS lng FROM latest WHERE start_station_id = ''
  UNION ALL SELECT ride_id, 'destination', end_lat, end_lng FROM latest WHERE end_station_id = ''
), compared AS (
  SELECT ride_id, trip_end, s.station_id, s.name, {haversine_sql('e.lat', 'e.lng', 's.lat', 's.lng')} AS km
  FROM ends e JOIN current_stations s ON s.lat IS NOT NULL AND s.lng IS NOT NULL
  WHERE isfinite(e.lat) AND isfinite(e.lng)
)
SELECT * FROM compared QUALIFY row_number() OVER (PARTITION BY ride_id, trip_end ORDER BY km, station_id) = 1"""
)

# Reference SQL (DuckDB): extremes of each station's running balance.
DOCK_SHORTAGE_DAYS_SQL = (
    TRIPS_CTE_SQL
    + _STATIONS_SQL
    + """, changes AS (
  SELECT id, moment, sum(change) AS change FROM (
    SELECT dst AS id, ended_at AS moment, 1 AS change FROM edges UNION ALL SELECT src, started_at, -1 FROM edges) GROUP BY id, moment
), balances AS (
  SELECT id, CAST(moment AS DATE) AS day, sum(change) OVER (PARTITION BY id, CAST(moment AS DATE) ORDER BY moment) AS balance FROM changes
), swings AS (
  SELECT id, day, CAST(least(min(balance), 0) AS BIGINT) AS lowest, CAST(greatest(max(balance), 0) AS BIGINT) AS highest
  FROM balances GROUP BY id, day
)
SELECT id, day, lowest, highest, capacity, highest - lowest > capacity AS short
FROM swings LEFT JOIN current_stations ON station_id = id"""
)

# Reference SQL (DuckDB): rides kept and lost by open stations.
STATION_CLOSURE_IMPACT_SQL = (
    TRIPS_CTE_SQL
    + _STATIONS_SQL
    + """, closed AS (SELECT station_id FROM current_stations WHERE NOT is_active
), ends AS (
  SELECT src AS id, 1 AS leaves, dst IN (FROM closed) AS lost FROM edges
  UNION ALL SELECT dst, 0, src IN (FROM closed) FROM edges
)
SELECT id, count(*) FILTER (leaves = 1 AND NOT lost) AS departures, count(*) FILTER (leaves = 0 AND NOT lost) AS arrivals,
       count(*) FILTER (leaves = 1 AND lost) AS lost_departures, count(*) FILTER (leaves = 0 AND lost) AS lost_arrivals
FROM ends WHERE id NOT IN (FROM closed) GROUP BY id"""
)
