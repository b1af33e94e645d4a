"""Triangle counts per vertex of the undirected simple graph.

Each undirected link is oriented from the endpoint of lower (degree, id) rank
to the higher one. Every triangle then appears exactly once as a wedge
``u -> v, u -> w`` closed by the link ``v -> w``, found at its lowest-ranked
vertex. With this orientation a vertex's out-neighbourhood holds at most about
sqrt(2 * links) vertices, so a hub's wedges stay bounded instead of growing
with the square of its degree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def undirected_links(edges: DataFrame) -> DataFrame:
    """Distinct unordered links (a, b) with a < b, self-loops dropped."""
    e = edges.where(F.col("src") != F.col("dst"))
    return e.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()


def triangle_counts(vertex_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, triangles) for every vertex in ``vertex_ids``; vertices in no triangle get 0."""
    links = undirected_links(edges)
    ends = links.select(F.col("a").alias("id")).unionByName(links.select(F.col("b").alias("id")))
    degree = ends.groupBy("id").agg(F.count(F.lit(1)).alias("deg"))
    ranked = (
        links.join(degree.select(F.col("id").alias("a"), F.col("deg").alias("da")), "a")
        .join(degree.select(F.col("id").alias("b"), F.col("deg").alias("db")), "b")
    )
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = ranked.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v"),
        F.when(a_first, F.col("db")).otherwise(F.col("da")).alias("dv"),
    )
    left = oriented.select("u", F.col("v").alias("v1"), F.col("dv").alias("d1"))
    right = oriented.select("u", F.col("v").alias("v2"), F.col("dv").alias("d2"))
    # Wedges whose two ends are ordered by rank: (v1 before v2).
    wedges = left.join(right, "u").where(
        (F.col("d1") < F.col("d2")) | ((F.col("d1") == F.col("d2")) & (F.col("v1") < F.col("v2")))
    )
    closing = oriented.select(F.col("u").alias("v1"), F.col("v").alias("v2"))
    tri = wedges.join(closing, ["v1", "v2"], "left_semi").select("u", "v1", "v2")
    per_vertex = tri.select(F.explode(F.array("u", "v1", "v2")).alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("triangles")
    )
    return vertex_ids.select("id").join(per_vertex, "id", "left").select(
        "id", F.coalesce(F.col("triangles"), F.lit(0)).cast("bigint").alias("triangles")
    )
