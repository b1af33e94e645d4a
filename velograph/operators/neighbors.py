"""Stations directly linked to an anchor: incident edges, distances and ride times.

The anchor filter runs first, on the edge table, so only edges touching the
anchor reach any join or aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velograph.functions.geo import haversine_km
from velograph.functions.instants import duration_seconds


def _touching(edges: DataFrame, anchor) -> DataFrame:
    """Edges with exactly one end at the anchor, with ``anchor_id``, ``other_id`` and ``direction``.

    ``anchor`` is a station id, or a one-row frame with column ``id`` (for
    example a data-driven default); the frame is broadcast, its size being
    one row by construction, and applied with a join per direction.
    """
    loops_out = edges.where(F.col("src") != F.col("dst"))
    if isinstance(anchor, DataFrame):
        a = F.broadcast(anchor.select(F.col("id").alias("anchor_id")).limit(1))
        out = loops_out.join(a, F.col("src") == F.col("anchor_id")).select(
            "*", F.col("dst").alias("other_id"), F.lit("out").alias("direction")
        )
        inn = loops_out.join(a, F.col("dst") == F.col("anchor_id")).select(
            "*", F.col("src").alias("other_id"), F.lit("in").alias("direction")
        )
        return out.unionByName(inn)
    at_src = F.col("src") == F.lit(anchor)
    at_dst = F.col("dst") == F.lit(anchor)
    return edges.where(at_src != at_dst).select(
        "*",
        F.lit(anchor).alias("anchor_id"),
        F.when(at_src, F.col("dst")).otherwise(F.col("src")).alias("other_id"),
        F.when(at_src, F.lit("out")).otherwise(F.lit("in")).alias("direction"),
    )


def anchor_edges(edges: DataFrame, anchor) -> DataFrame:
    """Edges with exactly one end at ``anchor`` (self-loops excluded), addressed from the anchor.

    Columns: ride_id, other_id, direction ('out' when the anchor is the source,
    else 'in'), started_at, ended_at, duration_s.
    """
    return _touching(edges, anchor).select(
        "ride_id",
        "other_id",
        "direction",
        "started_at",
        "ended_at",
        duration_seconds("started_at", "ended_at").alias("duration_s"),
    )


def neighbor_distances(edges: DataFrame, vertices: DataFrame, anchor, *, swap_axes: bool = False) -> DataFrame:
    """Every station other than the anchor linked to it: id, name, distance_km between vertex positions."""
    linked = _touching(edges, anchor).select("anchor_id", F.col("other_id").alias("id")).distinct()
    here = vertices.select(F.col("id").alias("anchor_id"), F.col("lat").alias("a_lat"), F.col("lng").alias("a_lng"))
    near = linked.join(vertices.select("id", "name", "lat", "lng"), "id").join(here, "anchor_id")
    return near.select(
        "id", "name", haversine_km("a_lat", "a_lng", "lat", "lng", swap_axes=swap_axes).alias("distance_km")
    )


def neighbor_durations(edges: DataFrame, vertices: DataFrame, anchor) -> DataFrame:
    """Every station linked to the anchor: id, name, least single-ride duration_s either direction."""
    best = anchor_edges(edges, anchor).groupBy(F.col("other_id").alias("id")).agg(F.min("duration_s").alias("duration_s"))
    return best.join(vertices.select("id", "name"), "id", "left").select("id", "name", "duration_s")


def nearest(df: DataFrame, metric: str, k: int = 1) -> DataFrame:
    """The ``k`` rows with the smallest ``metric``, ties by id."""
    return df.orderBy(F.col(metric).asc(), F.col("id").asc()).limit(k)
