"""Property-graph primitives over plain vertex and edge DataFrames.

A graph is a vertex table keyed by ``id`` and an edge table with ``src`` and
``dst`` (directed; parallel edges and self-loops allowed). The functions here
are the user-level graph vocabulary -- triplets, subgraphs, vertex mapping,
neighbourhood aggregation and degrees -- each one a short DataFrame plan.
Joins against the vertex table are left to Catalyst and adaptive execution,
which broadcast the vertex side at run time only when its measured size is
under the broadcast threshold, and otherwise shuffle both sides.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velograph.functions.geo import haversine_km


def prefixed(vertices: DataFrame, prefix: str, columns: list[str] | None = None) -> DataFrame:
    cols = columns if columns is not None else [c for c in vertices.columns if c != "id"]
    return vertices.select(F.col("id").alias(prefix), *[F.col(c).alias(f"{prefix}_{c}") for c in cols])


def triplets(edges: DataFrame, vertices: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every edge with its endpoints' attributes as ``src_<attr>`` and ``dst_<attr>`` columns.

    Endpoints missing from ``vertices`` get null attributes (the edge is kept).
    """
    return edges.join(prefixed(vertices, "src", columns), "src", "left").join(
        prefixed(vertices, "dst", columns), "dst", "left"
    )


def with_distance(triplet_df: DataFrame, *, swap_axes: bool = False, name: str = "distance_km") -> DataFrame:
    """Adds the great-circle length between the two endpoints' vertex positions."""
    return triplet_df.withColumn(
        name, haversine_km("src_lat", "src_lng", "dst_lat", "dst_lng", swap_axes=swap_axes)
    )


def subgraph(
    vertices: DataFrame,
    edges: DataFrame,
    edge_predicate: Column | None = None,
    vertex_predicate: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Keep vertices satisfying ``vertex_predicate`` and edges satisfying ``edge_predicate``
    whose two endpoints are both kept. Without a vertex predicate all vertices stay."""
    v = vertices if vertex_predicate is None else vertices.where(vertex_predicate)
    e = edges if edge_predicate is None else edges.where(edge_predicate)
    if vertex_predicate is not None:
        ids = v.select("id")
        e = e.join(ids.withColumnRenamed("id", "src"), "src", "left_semi").join(
            ids.withColumnRenamed("id", "dst"), "dst", "left_semi"
        )
    return v, e


def map_vertices(vertices: DataFrame, **columns: Column) -> DataFrame:
    """Rewrite or add vertex attributes; the edges are untouched."""
    return vertices.withColumns(columns)


def aggregate_messages(
    triplet_df: DataFrame,
    merge: Callable[[Column], Column],
    to_src: Column | None = None,
    to_dst: Column | None = None,
    name: str = "msg",
) -> DataFrame:
    """General neighbourhood aggregate.

    Each row of ``triplet_df`` (an edge, optionally with endpoint attributes)
    may send ``to_src`` to its source and ``to_dst`` to its destination; a null
    message sends nothing. Messages are merged per receiving vertex with
    ``merge`` (an aggregate such as ``F.sum``, ``F.min`` or ``F.max``).
    Vertices that receive nothing are absent. One explode and one partial +
    final aggregation, so hub vertices are combined map-side.
    """
    sends = []
    if to_src is not None:
        sends.append(F.struct(F.col("src").alias("id"), to_src.alias(name)))
    if to_dst is not None:
        sends.append(F.struct(F.col("dst").alias("id"), to_dst.alias(name)))
    if not sends:
        raise ValueError("aggregate_messages needs to_src, to_dst or both")
    msgs = triplet_df.select(F.inline(F.array(*sends))).where(F.col(name).isNotNull())
    return msgs.groupBy("id").agg(merge(F.col(name)).alias(name))


def out_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def in_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def endpoint_ids(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
