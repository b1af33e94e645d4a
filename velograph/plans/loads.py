"""Batch merge of the ride feed into the keyed current-trips table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velograph.operators.trips import RIDE_COLUMNS
from velograph.session import scratch_path
from velograph.sources.tables import rides
from velograph.streaming.tables import current_rides, merge_rides


def ride_feed_upsert(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merges the feed into a table keyed by ride_id (latest received_at wins) and returns it.

    Running it again on the same target, or merging the feed split into
    batches in any order, leaves the same table.
    """
    feed, table = rides(spark, data_dir), target or scratch_path(spark, "ride-table")
    merge_rides(feed, table)
    return current_rides(spark, table, feed.schema)


_RIDE_COLS_SQL = ", ".join(RIDE_COLUMNS)

# Reference SQL (DuckDB): the latest delivery of every ride.
RIDE_FEED_UPSERT_SQL = f"""
SELECT {_RIDE_COLS_SQL} FROM rides
QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY received_at DESC) = 1"""
