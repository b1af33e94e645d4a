"""Merge tables, restartable loads and streams: idempotent, order-free and exactly once."""

import os
import tempfile

from pyspark.sql import functions as F

from comparison import normalise
from velograph.operators.trips import RIDE_COLUMNS, latest_deliveries
from velograph.plans.ingest import TripLogLoader
from velograph.sources import trip_lines as TL
from velograph.sources.tables import ride_lines


def _fresh(name):
    return tempfile.mkdtemp(prefix=f"velograph-{name}-")


def test_trip_log_load_resumes_without_duplicates(spark, sf001):
    # The small table has one file, so its lines are dealt over three.
    lines = ride_lines(spark, sf001).withColumn("file_name", F.concat("file_name", (F.col("line_no") % 3).cast("string")))
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    loader = TripLogLoader(spark, _fresh("trip-log"))
    first = lines.where(F.col("file_name").isin(files[: len(files) // 2]))
    loader.load(first)
    loader.load(lines)  # a restart over all files loads only the rest
    assert loader.load(lines) is None
    want = normalise(TL.valid_trips(lines).collect())
    assert normalise(loader.trips().collect()) == want
    assert loader.quarantine().count() == TL.rejected_lines(lines).count()
