"""Trip cleaning and the station graph built from trips.

The ride feed delivers the same trip more than once: re-deliveries with a later
``received_at``, corrections, and exact copies. A *trip* is the latest-received
row of its ``ride_id``, kept only if both instants, all four coordinates and the
rider class are present. An *edge* is a trip whose two station ids are both
present and non-empty; parallel edges and self-loops are kept. A station's
*vertex* attributes (name, position) come from its earliest observation, ordered
by ``(started_at, ride_id, origin before destination)``, over all trips.

Everything is expressed as DataFrame transformations, so Catalyst prunes the
columns a caller does not use and pushes window filters towards the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velograph.functions.instants import duration_seconds, to_instant

# The 13 trip columns in export order.
TRIP_COLUMNS = [
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
]
# The feed adds the delivery instant.
RIDE_COLUMNS = TRIP_COLUMNS + ["received_at"]
# Columns that must be present for a trip to count.
REQUIRED_COLUMNS = ["started_at", "ended_at", "start_lat", "start_lng", "end_lat", "end_lng", "member_casual"]
# Columns every edge query needs.
EDGE_COLUMNS = ["ride_id", "start_station_id", "end_station_id", "started_at", "ended_at"]
# Columns the vertex attributes are drawn from.
OBSERVATION_COLUMNS = [
    "ride_id",
    "started_at",
    "start_station_id",
    "start_station_name",
    "start_lat",
    "start_lng",
    "end_station_id",
    "end_station_name",
    "end_lat",
    "end_lng",
]


def latest_deliveries(rides: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per ``ride_id``: the delivery with the greatest ``received_at``.

    Only ``columns`` (plus the key) are carried through the shuffle on
    ``ride_id``. Rows equal in ``(ride_id, received_at)`` are copies, so any one
    of them is the answer. Planned as a ranked window with a per-group limit,
    which Spark applies partially before the shuffle as well as after it.
    """
    cols = list(dict.fromkeys(c for c in (columns or RIDE_COLUMNS) if c != "ride_id"))
    if "received_at" not in cols:
        cols.append("received_at")
    w = Window.partitionBy("ride_id").orderBy(F.col("received_at").desc())
    ranked = rides.select("ride_id", *cols).withColumn("_rn", F.row_number().over(w))
    return ranked.where(F.col("_rn") == 1).drop("_rn")


def current_trips(rides: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Valid trips: latest delivery per ride, with instants, coordinates and rider class present."""
    wanted = list(dict.fromkeys(["ride_id"] + list(columns or TRIP_COLUMNS)))
    carried = list(dict.fromkeys(wanted + REQUIRED_COLUMNS))
    latest = latest_deliveries(rides, carried)
    return latest.where(_all_present()).select(*wanted)


def _all_present() -> Column:
    cond = F.lit(True)
    for c in REQUIRED_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def is_station(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (c != "")


def trip_edges(trips: DataFrame) -> DataFrame:
    """One directed edge row per trip, station ids kept exactly as reported (null or '' included).

    Carries ride_id, the two station names and both instants when ``trips`` has them.
    """
    extra = [c for c in ("ride_id", "start_station_name", "end_station_name", "started_at", "ended_at") if c in trips.columns]
    return trips.select(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst"), *extra)


def graph_edges(trips: DataFrame, *, keep_blank_ids: bool = False) -> DataFrame:
    """Edges of the station graph: trips whose two station ids are present and non-empty.

    ``keep_blank_ids=True`` keeps ``''`` as a real (phantom) station id.
    """
    edges = trip_edges(trips)
    if keep_blank_ids:
        return edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    return edges.where(is_station("src") & is_station("dst"))


def station_observations(trips: DataFrame) -> DataFrame:
    """Two rows per trip, origin then destination, with the id, name and position reported."""
    sides = F.array(
        F.struct(
            F.lit("origin").alias("side"),
            F.lit(0).alias("side_order"),
            F.col("start_station_id").alias("id"),
            F.col("start_station_name").alias("name"),
            F.col("start_lat").alias("lat"),
            F.col("start_lng").alias("lng"),
        ),
        F.struct(
            F.lit("destination").alias("side"),
            F.lit(1).alias("side_order"),
            F.col("end_station_id").alias("id"),
            F.col("end_station_name").alias("name"),
            F.col("end_lat").alias("lat"),
            F.col("end_lng").alias("lng"),
        ),
    )
    return trips.select("ride_id", "started_at", F.inline(sides))


def station_vertices(trips: DataFrame, *, keep_blank_ids: bool = False) -> DataFrame:
    """One row per station id with the name and position of its earliest observation.

    Columns: id, name, lat, lng, n_observations. The aggregation is partial
    (map-side) first, so a hub station that starts a large share of all trips
    is reduced in every map task before the shuffle.
    """
    obs = station_observations(trips)
    obs = obs.where(F.col("id").isNotNull() if keep_blank_ids else is_station("id"))
    first = F.min(F.struct("started_at", "ride_id", "side_order", "name", "lat", "lng"))
    agg = obs.groupBy("id").agg(first.alias("_first"), F.count(F.lit(1)).alias("n_observations"))
    return agg.select(
        "id",
        F.col("_first.name").alias("name"),
        F.col("_first.lat").alias("lat"),
        F.col("_first.lng").alias("lng"),
        "n_observations",
    )


def station_summary(trips: DataFrame, lo=None, hi=None) -> DataFrame:
    """Vertex attributes and degrees from one pass over the trips: id, name, lat, lng, in_count, out_count.

    Attributes come from each station's earliest observation over all trips.
    Degrees count the edges inside the closed window [lo, hi]; a station without
    one is left out.
    """
    counted = is_station("start_station_id") & is_station("end_station_id")
    if lo is not None:
        counted = counted & (F.col("started_at") >= to_instant(lo))
    if hi is not None:
        counted = counted & (F.col("ended_at") <= to_instant(hi))

    def end(order: int, side: str) -> Column:
        first = F.struct("started_at", "ride_id", F.lit(order).alias("side_order"), *[F.col(f"{side}_{c}").alias(c) for c in ("station_name", "lat", "lng")])
        arrival = counted if order else F.lit(False)
        departure = F.lit(False) if order else counted
        return F.struct(F.col(f"{side}_station_id").alias("id"), first.alias("first"), arrival.cast("int").alias("i"), departure.cast("int").alias("o"))

    ends = trips.select(F.inline(F.array(end(0, "start"), end(1, "end")))).where(is_station("id"))
    summed = ends.groupBy("id").agg(F.min("first").alias("first"), F.sum("i").alias("in_count"), F.sum("o").alias("out_count"))
    counts = summed.where(F.col("in_count") + F.col("out_count") > 0)
    return counts.select("id", F.col("first.station_name").alias("name"), "first.lat", "first.lng", "in_count", "out_count")


def edge_endpoints(edges: DataFrame) -> DataFrame:
    """Distinct station ids at either end of an edge."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.distinct()


def graph_vertices(trips: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertex attributes restricted to stations at an end of an edge (id, name, lat, lng)."""
    return station_vertices(trips).join(edge_endpoints(edges), "id", "left_semi").select("id", "name", "lat", "lng")


def within_window(edges: DataFrame, lo, hi) -> DataFrame:
    """Edges wholly inside the closed window: ``started_at >= lo`` and ``ended_at <= hi``."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("started_at") >= to_instant(lo))
    if hi is not None:
        cond = cond & (F.col("ended_at") <= to_instant(hi))
    return edges.where(cond)


def trip_degrees(edges: DataFrame) -> DataFrame:
    """Arrivals and departures per station in one pass: id, in_count, out_count.

    Each edge contributes an arrival to its destination and a departure to its
    origin, so a self-loop counts once each way. One shuffle, with partial
    aggregation absorbing hub stations.
    """
    ends = F.array(
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
        F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
    )
    return (
        edges.select(F.inline(ends))
        .groupBy("id")
        .agg(F.sum("i").cast("bigint").alias("in_count"), F.sum("o").cast("bigint").alias("out_count"))
    )


def top_k(df: DataFrame, metric: str, k: int, key: str = "id") -> DataFrame:
    """The ``k`` rows with the largest ``metric``, ties by ``key`` ascending, ranked 1..k.

    Planned as a distributed top-k (``TakeOrderedAndProject``); the ranking
    window then sees only ``k`` rows.
    """
    from pyspark.sql import Window

    best = df.orderBy(F.col(metric).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(metric).desc(), F.col(key).asc())
    return best.withColumn("rank", F.row_number().over(w).cast("int"))


def with_duration(edges: DataFrame) -> DataFrame:
    return edges.withColumn("duration_s", duration_seconds("started_at", "ended_at"))
