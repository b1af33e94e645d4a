"""Small hand-made inputs. All rows are made up for the tests."""

from datetime import datetime

from pyspark.sql import functions as F

# A hand-made trip export: a header, nine valid lines and four broken ones.
TRIP_EXPORT = [
    "ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,end_station_name,end_station_id,start_lat,start_lng,end_lat,end_lng,member_casual",
    "r01,classic_bike,2021-12-05 00:00:00,2021-12-05 00:05:00,Anchor,S001,North,S002,40.715,-74.043,40.725,-74.043,member",
    "r02,classic_bike,2021-12-10 08:00:00.250,2021-12-10 08:04:00,Anchor,S001,North,S002,40.716,-74.044,40.725,-74.043,casual",
    "r03,classic_bike,2021-12-11 09:00:00,2021-12-11 09:06:00,Anchor,S001,East,S003,40.715,-74.043,40.715,-74.035,member,extra",
    "r04,classic_bike,2021-12-12 10:00:00,2021-12-12 10:08:00,North,S002,Far,S004,40.725,-74.043,40.725,-74.030,member",
    "r05,classic_bike,2021-12-24 23:50:00,2021-12-25 00:00:00,East,S003,Far,S004,40.715,-74.035,40.725,-74.030,member",
    "r06,classic_bike,2021-12-04 23:59:30,2021-12-05 00:00:15,Feeder,S005,Anchor,S001,40.705,-74.060,40.715,-74.043,casual",
    "r07,classic_bike,2021-12-15 12:00:00,2021-12-15 12:00:10,Anchor,S001,Anchor,S001,40.715,-74.043,40.715,-74.043,member",
    "r08,classic_bike,2021-12-25 00:00:00,2021-12-25 00:07:00,Far,S004,North,S002,40.725,-74.030,40.725,-74.043,member",
    "r09,classic_bike,2021-12-13 10:00:00,2021-12-13 10:09:00,Anchor,S001,,,40.715,-74.043,,,member",
    "r10,classic_bike,yesterday,2021-12-13 10:09:00,Anchor,S001,East,S003,40.715,-74.043,40.715,-74.035,member",
    "r11,classic_bike,2021-12-13 11:00:00,2021-12-13 11:09:00,Anchor",
    "r12,classic_bike,2021-12-14 10:00:00,2021-12-14 10:09:00,Anchor,S001,East,S003,40.715,-74.043,40.715,-74.035,",
    "r13,classic_bike,2021-12-16 10:00:00,2021-12-16 10:09:00,North,S002,,,40.725,-74.043,40.730,-74.050,casual",
]

# Made-up user and follow lines in the shape of a small follower graph.
# A ring of three (11, 12, 13), a chain that leads into it, and one user without follows.
USER_LINES = ["11,ada,a", "12,bo,b", "13,cy,c", "14,di,d", "15,ed,e", "16,fay,f", "17,gus,g", "18,hal"]
FOLLOW_LINES = ["11 12", "12 13", "13 11", "14 13", "15 14", "15 11", "16 15", "17 16"]


def lines_frame(spark, lines, file_name="f.txt"):
    rows = [(file_name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def rides_from_export(spark):
    """The valid export lines as a ride feed, each delivered once at its end time."""
    from velograph.sources.trip_lines import valid_trips

    trips = valid_trips(lines_frame(spark, TRIP_EXPORT))
    return trips.drop("file_name", "line_no").withColumn("received_at", F.col("ended_at"))


def ts(text):
    return datetime.fromisoformat(text)
