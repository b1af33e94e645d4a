"""Connected parts of a graph: weak components, strong components and label propagation.

All three are label-propagation loops over DataFrames. Each round reads the
state once: the state joins an edge table extended with a flagged self pair
per vertex, which carries the vertex's own label into the round's single
aggregation next to its neighbours' labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velograph.session import LoopFrames, broadcast_row_limit


def _with_self_pairs(pairs: DataFrame, ids: DataFrame) -> DataFrame:
    real = pairs.select("src", "dst", F.lit(False).alias("self"))
    loops = ids.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(True).alias("self"))
    return real.unionByName(loops)


def _keep_sized(loop: LoopFrames, name: str, df: DataFrame) -> DataFrame:
    kept = loop.keep(name, df, force_checkpoint=True)
    return F.broadcast(kept) if loop.last_count <= broadcast_row_limit(df.sparkSession) else kept


def min_label_propagation(
    ids: DataFrame, pairs: DataFrame, loop: LoopFrames, labels: DataFrame | None = None
) -> DataFrame:
    """Each vertex's smallest label among vertices that reach it along ``pairs`` (src -> dst), itself included.

    Starts from ``labels`` (id, label) or from each vertex's own id. Only
    vertices whose label dropped in the previous round send.
    """
    ext = _keep_sized(loop, "lp_pairs", _with_self_pairs(pairs, ids))
    start = labels if labels is not None else ids.select("id", F.col("id").alias("label"))
    state = loop.keep("lp_state", start.withColumn("fresh", F.lit(True)), force_checkpoint=True)
    while True:  # labels only ever drop, so this ends
        step = state.join(ext, (state["id"] == ext["src"]) & (state["fresh"] | ext["self"])).select(
            F.col("dst").alias("id"),
            F.when(~F.col("self"), F.col("label")).alias("new"),
            F.when(F.col("self"), F.col("label")).alias("old"),
        )
        agg = step.groupBy("id").agg(F.min("new").alias("new"), F.min("old").alias("old"))
        wins = F.col("new").isNotNull() & (F.col("new") < F.col("old"))
        nxt = agg.select("id", F.when(wins, F.col("new")).otherwise(F.col("old")).alias("label"), wins.alias("fresh"))
        state = loop.keep("lp_state", nxt, metric=F.count(F.when(F.col("fresh"), F.lit(1))))
        if loop.last_metric == 0:
            break
    loop.drop("lp_pairs")
    return state.select("id", "label")


def weak_components(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component): component is the smallest id joined to the vertex by edges in either direction.

    Alternates two rewirings until the edges stop changing. The first links
    every larger neighbour of a vertex to the vertex's smallest neighbour, the
    second does so for the smaller ones. Both keep the components as they are
    and bend long chains into stars, so rounds grow with the logarithm of the
    graph's size, not with its diameter. A hub's smallest neighbour is a
    pre-aggregated minimum, so its edges never meet in one task. A round reads
    the edges several times, so each is a checkpoint: plans would multiply otherwise.
    """
    loop = LoopFrames(ids.sparkSession, every=1)
    down = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")
    )
    fingerprint = F.bit_xor(F.xxhash64("u", "v"))
    links = loop.keep("wc_links", down.distinct(), metric=fingerprint)
    seen = None
    while loop.last_count and (loop.last_count, loop.last_metric) != seen:
        seen = (loop.last_count, loop.last_metric)
        directions = F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))
        both = links.select(F.inline(directions))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(lowest, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        rewired = larger.join(lowest, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        rewired = rewired.where(F.col("u") != F.col("v"))
        links = loop.keep("wc_links", rewired.distinct(), metric=fingerprint)
    found = ids.select("id").distinct().join(links.withColumnRenamed("u", "id"), "id", "left")
    return found.select("id", F.coalesce("v", "id").alias("component"))


def strong_components(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component, size): component is the smallest id of the vertex's strongly connected component.

    Forward-backward colouring: each phase trims vertices without an incoming
    or outgoing edge (singletons), colours every vertex with the smallest id
    that reaches it, and from each root (a vertex whose colour is its own id)
    walks edges backwards inside its colour; the vertices reached form the
    root's component, and the root is its smallest id. Assigned vertices
    leave, and phases repeat on the rest.
    """
    spark = ids.sparkSession
    loop = LoopFrames(spark, every=5)
    v = loop.keep("scc_v", ids.select("id").distinct(), force_checkpoint=True)
    remaining = loop.last_count
    e = loop.keep("scc_e", edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct(), force_checkpoint=True)
    found: list[DataFrame] = []
    phase = 0
    while remaining > 0:
        phase += 1
        outs = e.select(F.col("src").alias("id")).distinct()
        ins = e.select(F.col("dst").alias("id")).distinct()
        trimmed = v.join(outs, "id", "left_anti").unionByName(v.join(ins, "id", "left_anti")).distinct()
        single = loop.keep(f"scc_part_{phase}", trimmed.select("id", F.col("id").alias("component")), force_checkpoint=True)
        if loop.last_count > 0:
            comp = single
        else:
            loop.drop(f"scc_part_{phase}")
            colour = loop.keep("scc_colour", min_label_propagation(v, e, loop), force_checkpoint=True)
            roots = colour.where(F.col("id") == F.col("label")).select("id", F.col("label").alias("component"))
            same = (
                e.join(colour.select(F.col("id").alias("src"), F.col("label").alias("cs")), "src")
                .join(colour.select(F.col("id").alias("dst"), F.col("label").alias("cd")), "dst")
                .where(F.col("cs") == F.col("cd"))
                .select("src", "dst")
            )
            e = loop.keep("scc_e", same, force_checkpoint=True)
            backwards = e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
            comp = loop.keep(f"scc_part_{phase}", _reach_within(v, backwards, roots, loop), force_checkpoint=True)
        found.append(comp)
        v = loop.keep("scc_v", v.join(comp, "id", "left_anti"), force_checkpoint=True)
        remaining = loop.last_count
        ids_gone = comp.select("id")
        e = loop.keep(
            "scc_e",
            e.join(ids_gone.withColumnRenamed("id", "src"), "src", "left_anti").join(
                ids_gone.withColumnRenamed("id", "dst"), "dst", "left_anti"
            ),
            force_checkpoint=True,
        )
    if not found:
        return spark.createDataFrame([], f"id {dict(ids.dtypes)['id']}, component {dict(ids.dtypes)['id']}, size bigint")
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    sizes = result.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return result.join(sizes, "component").select("id", "component", "size")


def _reach_within(ids: DataFrame, pairs: DataFrame, roots: DataFrame, loop: LoopFrames) -> DataFrame:
    """Vertices reached from each root along ``pairs``: (id, component)."""
    ext = _keep_sized(loop, "reach_pairs", _with_self_pairs(pairs, ids))
    state = loop.keep("reach", roots.select("id", "component", F.lit(True).alias("fresh")), force_checkpoint=True)
    while True:
        step = state.join(ext, (state["id"] == ext["src"]) & (state["fresh"] | ext["self"])).select(
            F.col("dst").alias("id"), "component", F.col("self")
        )
        agg = step.groupBy("id").agg(
            F.min("component").alias("component"), F.max(F.col("self").cast("int")).alias("had")
        )
        nxt = agg.select("id", "component", (F.col("had") == 0).alias("fresh"))
        state = loop.keep("reach", nxt, metric=F.count(F.when(F.col("fresh"), F.lit(1))))
        if loop.last_metric == 0:
            break
    loop.drop("reach_pairs")
    return state.select("id", "component")


def label_propagation(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Community labels by synchronous label propagation: (id, community).

    Every vertex starts with its own id and, each round, takes the label most
    common among its neighbours and itself (follow direction ignored, each
    neighbour once), ties to the smallest label. Counting the vertex's own
    label damps the two-cycle oscillation of purely synchronous updates.
    Rounds go on until the labels settle. Synchronous voting may also end in a
    cycle of states; then the first state that comes back is the result.
    Label counts per (vertex, label) are combined map-side, so a vertex with
    a very large neighbourhood is never gathered in one place.
    """
    spark = ids.sparkSession
    loop = LoopFrames(spark, every=5)
    both = edges.where(F.col("src") != F.col("dst")).select("src", "dst")
    undirected = both.unionByName(both.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    v = loop.keep("ids", ids.select("id").distinct(), force_checkpoint=True)
    ext = _keep_sized(loop, "pairs", _with_self_pairs(undirected, v))
    fingerprint = F.bit_xor(F.xxhash64("id", "label"))
    state = loop.keep("labels", v.select("id", F.col("id").alias("label")), force_checkpoint=True, metric=fingerprint)
    seen = set()
    while loop.last_metric not in seen:
        seen.add(loop.last_metric)
        step = state.join(ext, state["id"] == ext["src"]).select(F.col("dst").alias("id"), "label", "self")
        votes = step.groupBy("id", "label").agg(F.count(F.lit(1)).alias("votes"))
        best = votes.groupBy("id").agg(F.max(F.struct(F.col("votes"), (-F.col("label")).alias("neg"))).alias("top"))
        nxt = best.select("id", (-F.col("top.neg")).alias("label"))
        state = loop.keep("labels", nxt, metric=fingerprint)
    loop.drop("pairs")
    return state.select("id", F.col("label").alias("community"))
