"""Earliest arrivals: where something can have got to by rides that follow each other in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velograph.operators.paths import sized_for_join
from velograph.session import LoopFrames, broadcast_row_limit


def earliest_arrivals(edges: DataFrame, start: DataFrame) -> DataFrame:
    """(id, earliest): the least ``ended_at`` of a chain of edges from ``start`` (id, earliest) to each place.

    Every edge of a chain leaves where the one before ended, and not before it
    ended. A place that is reached earlier than before passes on only the edges
    that leave between its new and its old time, since later ones were passed
    on already. So each edge is used at most once in all rounds together.
    """
    loop = LoopFrames(edges.sparkSession, every=1)
    rides = sized_for_join(loop, "rides", edges.where("ended_at >= started_at").select("src", "dst", "started_at", "ended_at"))
    state = start.select("id", "earliest", F.lit(None).cast("timestamp_ntz").alias("before"), F.lit(True).alias("fresh"))
    news = F.count(F.when(F.col("fresh"), F.lit(1)))
    state = loop.keep("state", state, metric=news)
    while loop.last_metric:
        senders = state.where("fresh").select(F.col("id").alias("src"), "earliest", "before")
        if loop.last_metric <= broadcast_row_limit(edges.sparkSession):
            senders = F.broadcast(senders)
        in_time = (F.col("started_at") >= F.col("earliest")) & (F.col("before").isNull() | (F.col("started_at") < F.col("before")))
        found = rides.join(senders, "src").where(in_time).groupBy(F.col("dst").alias("id")).agg(F.min("ended_at").alias("found"))
        better = F.col("found").isNotNull() & (F.col("earliest").isNull() | (F.col("found") < F.col("earliest")))
        step = state.drop("before", "fresh").join(found, "id", "full")
        step = step.select("id", F.least("earliest", "found").alias("earliest"), F.col("earliest").alias("before"), better.alias("fresh"))
        state = loop.keep("state", step, metric=news)
    loop.drop("rides")
    return state.select("id", "earliest")
