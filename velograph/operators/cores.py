"""Core numbers: how deep a vertex lies in the densely linked part of a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velograph.llm.frames import saved
from velograph.session import broadcast_row_limit

# Above every number of neighbours.
UNKNOWN = 1 << 62


def core_numbers(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, core): the largest k for which the vertex is in a set whose members each have k neighbours in the set.

    Directions, repeated edges and self-loops don't matter. Every vertex starts
    with its number of neighbours. In each round it takes the largest k that at
    least k of its neighbours have reached; these values only ever fall, and
    where they settle they are the core numbers. A vertex remembers how many
    neighbours are at each value up to its own, so only those whose value fell
    tell their neighbours, and links stay where they are through all rounds.
    """
    ends = F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
    pairs = saved(edges.where("src <> dst").select(F.inline(ends)).distinct(), "linked-pairs")
    degrees = pairs.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    votes = saved(degrees.select("id", F.col("n").alias("value"), "n", F.lit(UNKNOWN).alias("before")), "core-votes")
    links = placed_links(pairs, votes).persist()
    few = broadcast_row_limit(ids.sparkSession)
    while heard := (news := saved(told(links, votes), "core-news")).count():
        if heard > few:
            votes = saved(_counted(votes, news), "core-votes")
            continue
        # Late rounds touch few vertices; the votes of all others aren't moved.
        touched = F.broadcast(news.select("id").distinct())
        others = votes.join(touched, "id", "left_anti").withColumn("before", F.lit(None).cast("long"))
        votes = saved(others.unionByName(_counted(votes.join(touched, "id", "left_semi"), news)), "core-votes")
    links.unpersist()
    cores = votes.groupBy("id").agg(F.max("value").alias("core"))
    return ids.select("id").distinct().join(cores, "id", "left").select("id", F.coalesce("core", F.lit(0)).cast("int").alias("core"))


def placed_links(pairs: DataFrame, degrees: DataFrame) -> DataFrame:
    """(src, dst, most) dealt by ``src``, which tells ``dst`` its value; ``most`` is the number of neighbours of ``dst``."""
    return pairs.join(degrees.select(F.col("id").alias("dst"), F.col("value").alias("most")), "dst").repartition("src")


def told(links: DataFrame, votes: DataFrame) -> DataFrame:
    """What vertices hear of neighbours whose value fell: (id, value, n), one less at the old value and one more at the new."""
    fallen = votes.where("value < before").select(F.col("id").alias("src"), "value", "before")
    moves = F.array(
        F.struct(F.least("before", "most").alias("value"), F.lit(-1).cast("long").alias("n")), F.struct("value", F.lit(1).cast("long").alias("n"))
    )
    return links.join(fallen, "src").where("value < most").select(F.col("dst").alias("id"), F.inline(moves))


def _counted(votes: DataFrame, news: DataFrame) -> DataFrame:
    """The next votes: (id, value, n, before), with n neighbours at ``value``.

    The highest value of a vertex is its own and counts all neighbours at it or
    above; that row alone has ``before``, the vertex's value before this round.
    """
    vertex = Window.partitionBy("id")
    own = votes.select("id", "value", "n", F.col("value").alias("own"))
    rows = own.unionByName(news.withColumn("own", F.lit(None).cast("long"))).repartition("id")
    rows = rows.groupBy("id", "value").agg(F.sum("n").alias("n"), F.max("own").alias("own")).withColumn("before", F.max("own").over(vertex))
    rows = rows.groupBy("id", "before", F.least("value", "before").alias("value")).agg(F.sum("n").alias("n"))
    rows = rows.withColumn("reached", F.sum("n").over(vertex.orderBy(F.col("value").desc())))
    rows = rows.withColumn("core", F.max(F.least("value", "reached")).over(vertex))
    rows = rows.groupBy("id", "before", "core", F.least("value", "core").alias("value")).agg(F.sum("n").alias("n")).where("n > 0")
    return rows.select("id", "value", "n", F.when(F.col("value") == F.col("core"), F.col("before")).alias("before"))
