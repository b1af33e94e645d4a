"""Trip parsing, cleaning and the station graph on a hand-made export."""

import pytest
from pyspark.sql import functions as F

from fixtures import TRIP_EXPORT, lines_frame, rides_from_export, ts
from velograph.operators import neighbors as N
from velograph.operators import trips as T
from velograph.operators.graph import endpoint_ids
from velograph.sources import trip_lines as TL


def test_export_lines_split_into_trips_and_rejects(spark):
    lines = lines_frame(spark, TRIP_EXPORT)
    valid = {r.ride_id for r in TL.valid_trips(lines).collect()}
    assert valid == {"r01", "r02", "r03", "r04", "r05", "r06", "r07", "r08", "r13"}
    reasons = {r.line_no: r.reason for r in TL.rejected_lines(lines).collect()}
    assert reasons == {1: "bad_instant", 10: "bad_coordinate", 11: "bad_instant", 12: "too_few_fields", 13: "too_few_fields"}


def test_instants_drop_fraction_but_millis_keep_it(spark):
    lines = lines_frame(spark, TRIP_EXPORT)
    row = TL.instant_texts(lines).where(F.col("line_no") == 3).first()
    assert row.started_at == ts("2021-12-10 08:00:00")
    assert row.started_ms - row.ended_ms == -(4 * 60 * 1000) + 250


@pytest.mark.parametrize(
    "text,ok",
    [
        ("2024-03-05 10:00:00", True),
        ("2024-03-05 10:00:00.5", True),
        ("2024-3-05 10:00:00", False),
        ("2024-13-05 10:00:00", False),
        ("2024-04-31 10:00:00", False),
        ("2024-03-05T10:00:00Z", False),
        ("2024-03-05 10:00:00 ", False),
        ("yesterday", False),
    ],
)
def test_strict_instants(spark, text, ok):
    from velograph.functions.instants import parse_instant

    got = spark.createDataFrame([(text,)], "t string").select(parse_instant("t").alias("x")).first().x
    assert (got is not None) == ok


def test_quoted_fields_and_trailing_empties(spark):
    from velograph.functions.text import csv_fields

    df = spark.createDataFrame([('a,"b, c",d,,\r',), ("",), ("x,,y",), (",b,,c",)], "line string")
    got = [r.f for r in df.select(csv_fields("line").alias("f")).collect()]
    assert got == [["a", "b, c", "d"], [], ["x", "", "y"], ["", "b", "", "c"]]


@pytest.fixture(scope="module")
def graph(spark):
    trips = T.current_trips(rides_from_export(spark))
    edges = T.graph_edges(trips)
    vertices = T.station_vertices(trips).join(endpoint_ids(edges), "id", "left_semi")
    return trips, edges, vertices


def test_vertices_take_the_earliest_observation(graph):
    _, edges, vertices = graph
    v = {r.id: (r.lat, r.lng) for r in vertices.collect()}
    assert sorted(v) == ["S001", "S002", "S003", "S004", "S005"]
    assert v["S001"] == (40.715, -74.043)
    assert edges.count() == 8


def test_window_degrees(graph):
    _, edges, _ = graph
    deg = T.trip_degrees(T.within_window(edges, "2021-12-05", "2021-12-25"))
    got = {r.id: (r.in_count, r.out_count) for r in deg.collect()}
    assert got == {"S001": (1, 4), "S002": (2, 1), "S003": (1, 1), "S004": (2, 0)}


def test_neighbour_distances_and_durations(graph):
    _, edges, vertices = graph
    km = {r.id: round(r.distance_km, 6) for r in N.neighbor_distances(edges, vertices, "S001").collect()}
    assert km == {"S003": 0.674254, "S002": 1.111949, "S005": 1.813732}
    swapped = {r.id: round(r.distance_km, 6) for r in N.neighbor_distances(edges, vertices, "S001", swap_axes=True).collect()}
    assert swapped == {"S002": 0.305692, "S003": 0.889559, "S005": 1.914846}
    secs = {r.id: r.duration_s for r in N.neighbor_durations(edges, vertices, "S001").collect()}
    assert secs == {"S005": 45.0, "S002": 240.0, "S003": 360.0}
    assert N.neighbor_distances(edges, vertices, "NOPE").count() == 0


def test_latest_delivery_wins(spark):
    # Made-up feed rows: a redelivery, a correction with an exact copy, and a lost bike.
    rows = [
        ("r1", "S1", "S2", ts("2024-03-01 10:00:00"), ts("2024-03-01 10:10:00"), ts("2024-03-01 10:11:00")),
        ("r1", "S1", "S3", ts("2024-03-01 10:00:00"), ts("2024-03-01 10:12:00"), ts("2024-03-01 12:00:00")),
        ("r1", "S1", "S3", ts("2024-03-01 10:00:00"), ts("2024-03-01 10:12:00"), ts("2024-03-01 12:00:00")),
        ("r2", "S2", None, ts("2024-03-01 11:00:00"), None, ts("2024-03-01 11:30:00")),
    ]
    df = spark.createDataFrame(
        rows, "ride_id string, start_station_id string, end_station_id string, started_at timestamp_ntz, ended_at timestamp_ntz, received_at timestamp_ntz"
    )
    latest = {r.ride_id: r.end_station_id for r in T.latest_deliveries(df, df.columns).collect()}
    assert latest == {"r1": "S3", "r2": None}
