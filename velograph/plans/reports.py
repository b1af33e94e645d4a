"""The trip program end to end, from raw export lines to the four station reports."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velograph.operators import neighbors as N
from velograph.operators import paths as P
from velograph.operators import trips as T
from velograph.operators.graph import endpoint_ids
from velograph.plans.common import DEFAULT_HI, DEFAULT_LO, busiest_origin_frame
from velograph.plans.routes import distance_text
from velograph.sources import trip_lines as TL
from velograph.sources.tables import ride_lines

REPORT_SCHEMA = "report string, rank int, id string, name string, value double, detail string"


def export_trips(lines: DataFrame) -> DataFrame:
    """Valid export lines as trips, one per ride_id (its first line by file and line number)."""
    valid = TL.valid_trips(lines)
    w = Window.partitionBy("ride_id").orderBy("file_name", "line_no")
    return valid.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(*T.TRIP_COLUMNS)


def trip_reports_run(
    spark: SparkSession, data_dir: str, lo=DEFAULT_LO, hi=DEFAULT_HI, anchor: str | None = None, k: int = 10
) -> DataFrame:
    """Loads the export, builds the station graph and returns all reports in one table:
    report, rank, id, name, value, detail.

    Reports: 'busiest_out' and 'busiest_in' (trips wholly inside [lo, hi]),
    'nearest_distance' and 'nearest_duration' (directly linked to the anchor),
    and 'network_distance' (the k closest along trips, route text as detail).
    The anchor defaults to the busiest origin.
    """
    trips = export_trips(ride_lines(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        edges = T.graph_edges(trips)
        vertices = T.station_vertices(trips).join(endpoint_ids(edges), "id", "left_semi").select("id", "name", "lat", "lng")
        vertices = vertices.persist(StorageLevel.MEMORY_AND_DISK)
        a = anchor if anchor is not None else busiest_origin_frame(edges)
        degrees = T.trip_degrees(T.within_window(edges, lo, hi))
        names = vertices.select("id", "name")
        parts = []
        for report, metric in (("busiest_out", "out_count"), ("busiest_in", "in_count")):
            top = T.top_k(degrees, metric, k).join(names, "id", "left")
            parts.append(top.select(F.lit(report).alias("report"), "rank", "id", "name", F.col(metric).cast("double").alias("value"), F.lit(None).cast("string").alias("detail")))
        by_km = N.nearest(N.neighbor_distances(edges, vertices, a), "distance_km")
        parts.append(by_km.select(F.lit("nearest_distance").alias("report"), F.lit(1).alias("rank"), "id", "name", F.col("distance_km").alias("value"), F.lit(None).cast("string").alias("detail")))
        by_s = N.nearest(N.neighbor_durations(edges, vertices, a), "duration_s")
        parts.append(by_s.select(F.lit("nearest_duration").alias("report"), F.lit(1).alias("rank"), "id", "name", F.col("duration_s").alias("value"), F.lit(None).cast("string").alias("detail")))
        state = P.relax(P.distance_pairs(edges, vertices), P.single_source_seed(vertices, a), with_hops=True, with_path=True)
        reach = state.where(F.col("id") != F.col("source")).orderBy("dist", "id").limit(k)
        ranked = reach.withColumn("rank", F.row_number().over(Window.orderBy("dist", "id")).cast("int")).join(names, "id", "left")
        parts.append(
            ranked.select(
                F.lit("network_distance").alias("report"),
                "rank",
                "id",
                "name",
                F.col("dist").alias("value"),
                F.concat_ws(" ", F.array_join("path", " -> "), distance_text(F.col("dist"))).alias("detail"),
            )
        )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        result = out.persist(StorageLevel.MEMORY_AND_DISK)
        result.count()
        vertices.unpersist()
    finally:
        trips.unpersist()
    return result
