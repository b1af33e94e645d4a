"""Parts of a network that grow by merging: the strongest links that connect it, and zones that most links stay within."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velograph.operators.components import weak_components
from velograph.session import LoopFrames


def undirected_links(edges: DataFrame) -> DataFrame:
    """(a, b, n): the number of edges between two different vertices in both directions together, a < b."""
    return edges.where("src <> dst").groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(F.count(F.lit(1)).alias("n"))


def strongest_forest(links: DataFrame) -> DataFrame:
    """The ``links`` (a, b, n) that connect what all of them connect, without a cycle and with the greatest total n.

    Links are ordered by n descending, then a and b. In each round every part
    takes the first link that leaves it, and the parts joined become one. At
    least half of the parts go each round, so rounds grow with the logarithm
    of the number of vertices.
    """
    loop = LoopFrames(links.sparkSession, every=1)
    # u and v are the parts that a link's ends lie in.
    open_links = loop.keep("open", links.select("a", "b", "n", F.col("a").alias("u"), F.col("b").alias("v")))
    chosen = loop.keep("chosen", links.select("a", "b", "n").limit(0))
    loop.last_count = 1
    while loop.last_count:
        first = F.min(F.struct((-F.col("n")).alias("order"), "a", "b", "u", "v")).alias("first")
        picked = open_links.select("*", F.explode(F.array("u", "v")).alias("part")).groupBy("part").agg(first).select("first.*").distinct()
        picked = loop.keep("picked", picked)
        if not loop.last_count:
            break
        chosen = loop.keep("chosen", chosen.unionByName(picked.select("a", "b", (-F.col("order")).alias("n"))))
        joined = picked.select(F.col("u").alias("src"), F.col("v").alias("dst"))
        parts = weak_components(joined.select(F.explode(F.array("src", "dst")).alias("id")), joined)
        for end in ("u", "v"):
            moved = parts.select(F.col("id").alias(end), "component")
            open_links = open_links.join(moved, end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
        open_links = loop.keep("open", open_links.where("u <> v"))
    loop.drop("open")
    loop.drop("picked")
    return chosen


def merged_zones(ids: DataFrame, links: DataFrame) -> DataFrame:
    """(id, zone): zones that hold more of the ``links`` (a, b, n) than chance would put there; zone is its smallest id.

    Every vertex starts as a zone. Merging two zones gains the share of links
    between them, less the share expected from their numbers of link ends. In
    each round, two zones merge if each is the other's best partner: the one
    with the greatest gain for each link end of the smaller zone. The best pair
    of all always merges, so rounds go on until no merger gains anything.
    """
    loop = LoopFrames(ids.sparkSession, every=4)
    total = links.agg(F.sum("n")).first()[0]
    zones = loop.keep("zones", ids.select("id", F.col("id").alias("zone")).distinct(), force_checkpoint=True)
    if not total:
        return zones
    ends = links.select("n", F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.sum("n").alias("ends"))
    pairs = links
    for end in ("a", "b"):
        pairs = pairs.join(ends.select(F.col("id").alias(end), F.col("ends").alias(f"ends_{end}")), end)
    pairs = loop.keep("pairs", pairs, force_checkpoint=True)
    while True:
        gain = F.col("n") - F.col("ends_a") * F.col("ends_b") / (2.0 * total)
        offers = pairs.withColumn("score", gain / F.least("ends_a", "ends_b")).where("score > 0")
        best = offers.select("a", "b", "score", (F.col("ends_a") + F.col("ends_b")).alias("ends"), F.explode(F.array("a", "b")).alias("id"))
        best = best.groupBy("id").agg(F.max(F.struct("score", "a", "b", "ends")).alias("best")).select("best.*")
        mutual = best.groupBy("a", "b").agg(F.count(F.lit(1)).alias("sides"), F.max("ends").alias("ends")).where("sides = 2")
        mergers = loop.keep("mergers", mutual.select(F.col("b").alias("id"), F.col("a").alias("into"), "ends"))
        if not loop.last_count:
            break
        zones = zones.join(mergers.select(F.col("id").alias("zone"), "into"), "zone", "left")
        zones = loop.keep("zones", zones.select("id", F.coalesce("into", "zone").alias("zone")))
        moves = mergers.select(F.inline(F.array(F.struct("id", "into", "ends"), F.struct(F.col("into").alias("id"), "into", "ends"))))
        for end in ("a", "b"):
            moved = moves.select(F.col("id").alias(end), "into", "ends")
            pairs = pairs.join(moved, end, "left").withColumns({end: F.coalesce("into", end), f"ends_{end}": F.coalesce("ends", f"ends_{end}")}).drop("into", "ends")
        swap = F.col("a") > F.col("b")
        ordered = pairs.where("a <> b").select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "n",
            F.when(swap, F.col("ends_b")).otherwise(F.col("ends_a")).alias("ends_a"), F.when(swap, F.col("ends_a")).otherwise(F.col("ends_b")).alias("ends_b"),
        )
        pairs = loop.keep("pairs", ordered.groupBy("a", "b", "ends_a", "ends_b").agg(F.sum("n").alias("n")), force_checkpoint=True)
    loop.drop("pairs")
    loop.drop("mergers")
    return zones.select("id", "zone")
