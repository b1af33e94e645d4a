"""Trip jobs read the feed as it is when they are called, and keep nothing in the session."""

import os

import pytest

from comparison import normalise
from velograph.plans import busiest, stations
from velograph.sources.tables import rides

JOBS = [
    busiest.top_outgoing,
    busiest.top_incoming,
    busiest.busiest_stations_report,
    stations.triplets,
    stations.edge_distances,
    stations.neighbor_distances,
    stations.neighbor_durations,
    stations.nearest_by_distance,
    stations.nearest_by_duration,
    stations.nearest_station_report,
    stations.graph_tables,
    stations.label_vertices,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_rides_added_by_another_process_are_seen(spark, sf001, tmp_path, job):
    """Rides from the busiest station are linked in as files, so the session has no part in adding them."""
    feed, table = rides(spark, sf001), tmp_path / "rides.parquet"
    hub = spark.createDataFrame([("HV003",)], "start_station_id string")
    from_hub = feed.join(hub, "start_station_id", "left_semi").select(*feed.columns)
    feed.subtract(from_hub).coalesce(1).write.parquet(str(table))
    from_hub.coalesce(1).write.parquet(str(tmp_path / "later"))
    held = spark.sparkContext._jsc.getPersistentRDDs().size()
    before = normalise(job(spark, str(tmp_path)).collect())
    for part in (tmp_path / "later").glob("part-*"):
        os.link(part, table / f"added-{part.name}")
    after = normalise(job(spark, str(tmp_path)).collect())
    assert after != before
    assert after == normalise(job(spark, sf001).collect())
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == held
