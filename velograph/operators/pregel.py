"""Vertex programs: user rules for send, merge and update, run in rounds.

``vertex_program`` is the general form. The state is a vertex table; each
round, edges touching the active vertices (those updated in the previous
round; all vertices in the first round) produce messages from the two
endpoints' states, messages are merged per receiving vertex, and the update
rule runs on every vertex that received something. It stops when no message
is sent or after ``max_rounds``.

``capped_walk_depth`` is a dedicated form for one common program: the length
of the longest walk of at most ``rounds`` edges ending at each vertex.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velograph.operators.paths import sized_for_join
from velograph.session import LoopFrames, broadcast_row_limit


def _state_view(state: DataFrame, prefix: str, fields: list[str]) -> DataFrame:
    return state.select(F.col("id").alias(prefix), *[F.col(f).alias(f"{prefix}_{f}") for f in fields])


def vertex_program(
    vertices: DataFrame,
    edges: DataFrame,
    *,
    initial: dict[str, Column],
    merge: Callable[[Column], Column],
    update: Callable[[], dict[str, Column]],
    to_dst: Column | None = None,
    to_src: Column | None = None,
    direction: str = "either",
    max_rounds: int | None = None,
) -> DataFrame:
    """Run a vertex program and return the final state (id plus the ``initial`` fields).

    * ``initial``: state columns computed from the vertex table's columns.
    * ``to_dst`` / ``to_src``: message columns over a triplet whose columns are
      the edge's own plus ``src_<field>`` and ``dst_<field>`` for each state
      field; null sends nothing.
    * ``merge``: aggregate over the column ``msg`` (e.g. ``F.min``).
    * ``update``: returns the new state fields as columns over the old fields
      and ``msg``; it runs only on vertices that received a message.
    * ``direction``: which edges send after the first round -- ``'out'`` (the
      source was active), ``'in'`` (the destination was active) or ``'either'``.

    The state is checkpointed every round, since each round reads it three
    times (as source, as destination and for the update).
    """
    if direction not in {"out", "in", "either"}:
        raise ValueError("direction must be 'out', 'in' or 'either'")
    spark = vertices.sparkSession
    fields = list(initial)
    loop = LoopFrames(spark, every=1)
    e = sized_for_join(loop, "edges", edges)
    state = loop.keep("state", vertices.select("id", *[c.alias(n) for n, c in initial.items()], F.lit(True).alias("_active")))
    rounds = 0
    while max_rounds is None or rounds < max_rounds:
        rounds += 1
        t = e.join(_state_view(state, "src", fields + ["_active"]), "src").join(
            _state_view(state, "dst", fields + ["_active"]), "dst"
        )
        if direction == "out":
            t = t.where(F.col("src__active"))
        elif direction == "in":
            t = t.where(F.col("dst__active"))
        else:
            t = t.where(F.col("src__active") | F.col("dst__active"))
        sends = []
        if to_dst is not None:
            sends.append(F.struct(F.col("dst").alias("id"), to_dst.alias("msg")))
        if to_src is not None:
            sends.append(F.struct(F.col("src").alias("id"), to_src.alias("msg")))
        msgs = t.select(F.inline(F.array(*sends))).where(F.col("msg").isNotNull())
        merged = msgs.groupBy("id").agg(merge(F.col("msg")).alias("msg"))
        joined = state.join(merged, "id", "left")
        got = F.col("msg").isNotNull()
        new_cols = update()
        nxt = joined.select(
            "id",
            *[F.when(got, new_cols[f]).otherwise(F.col(f)).alias(f) for f in fields],
            got.alias("_active"),
        )
        state = loop.keep("state", nxt, force_checkpoint=True, metric=F.count(F.when(F.col("_active"), F.lit(1))))
        if loop.last_metric == 0:
            break
    loop.drop("edges")
    return state.select("id", *fields)


def capped_walk_depth(vertex_ids: DataFrame, edges: DataFrame, rounds: int) -> DataFrame:
    """Per vertex: the most edges (at most ``rounds``) on a walk ending there; 0 with no incoming edge.

    Walks may repeat vertices and edges, so a vertex on a cycle reaches
    ``rounds``. Each round is one job: the depths join the distinct pairs
    (plus a flagged self pair that carries each vertex's own value), and the
    maximum per vertex is kept; the loop stops early once nothing grows.
    """
    spark = vertex_ids.sparkSession
    loop = LoopFrames(spark, every=5)
    pairs = edges.select("src", "dst").distinct().select("src", "dst", F.lit(False).alias("self"))
    loops = vertex_ids.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(True).alias("self"))
    ext = loop.keep("pairs", pairs.unionByName(loops), force_checkpoint=True)
    if loop.last_count <= broadcast_row_limit(spark):
        ext = F.broadcast(ext)
    state = loop.keep("state", vertex_ids.select("id", F.lit(0).alias("depth")), force_checkpoint=True)
    for r in range(rounds):
        step = state.join(ext, state["id"] == ext["src"]).select(
            F.col("dst").alias("id"),
            F.when(F.col("self"), F.col("depth")).otherwise(F.least(F.col("depth") + 1, F.lit(rounds))).alias("cand"),
            F.when(F.col("self"), F.col("depth")).alias("old"),
        )
        nxt = step.groupBy("id").agg(F.max("cand").alias("depth"), F.max("old").alias("old"))
        state = loop.keep("state", nxt, metric=F.count(F.when(F.col("depth") > F.col("old"), F.lit(1))))
        if loop.last_metric == 0:
            break
    loop.drop("pairs")
    return state.select("id", F.col("depth").cast("int").alias("depth"))
