"""Trip export ingestion: typed parsing, rejection reasons, instant conversion, preview,
and a restartable load into a partitioned trips table with a quarantine."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velograph.session import path_exists, scratch_path
from velograph.sources import trip_lines as TL
from velograph.sources.tables import ride_lines


def trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export line as 13 typed trip columns by position, unparseable fields null."""
    return TL.parse_trip_lines(ride_lines(spark, data_dir))


def trip_reject_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines failing validation with the first rule broken: file_name, line_no, line, reason."""
    return TL.rejected_lines(ride_lines(spark, data_dir))


def trip_epoch_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and end text of each line with four or more fields, as instants and epoch millis."""
    return TL.instant_texts(ride_lines(spark, data_dir))


def trip_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` valid trips in file order (smallest file_name, line_no)."""
    valid = TL.valid_trips(ride_lines(spark, data_dir))
    return valid.orderBy("file_name", "line_no").limit(n)


class TripLogLoader:
    """Loads export lines into ``<target>/trips`` (partitioned by start date) and
    ``<target>/quarantine``, exactly once per file across restarts.

    Each run takes the files not yet committed, writes their trips and rejected
    lines under a fresh ``load_id`` partition, and only then appends the file
    names to ``<target>/_manifest``. Readers see committed loads only, so a run
    stopped half-way leaves nothing visible and its files are simply loaded
    again by the next run; no line lands twice.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target.rstrip("/")
        self.manifest_path = f"{self.target}/_manifest"
        self.trips_path = f"{self.target}/trips"
        self.quarantine_path = f"{self.target}/quarantine"

    def committed(self) -> DataFrame | None:
        if not path_exists(self.spark, self.manifest_path):
            return None
        return self.spark.read.parquet(self.manifest_path)

    def load(self, lines: DataFrame) -> str | None:
        """Load every not-yet-committed file of ``lines``; returns the load id, or None if nothing was new."""
        done = self.committed()
        pending = lines if done is None else lines.join(done.select("file_name").distinct(), "file_name", "left_anti")
        files = pending.select("file_name").distinct().persist()
        try:
            if files.isEmpty():
                return None
            load_id = uuid.uuid4().hex
            judged = TL.judged_lines(pending.join(files, "file_name", "left_semi")).withColumn("load_id", F.lit(load_id))
            judged = judged.persist()
            trips = judged.where(F.col("reason").isNull()).select(
                *TL.TRIP_SCHEMA.fieldNames(), "load_id", F.to_date("started_at").alias("start_date")
            )
            # Rebalancing by date keeps few files per date partition; adaptive
            # execution splits a date that holds unusually many trips.
            trips = trips.hint("rebalance", "start_date")
            trips.write.mode("append").partitionBy("load_id", "start_date").parquet(self.trips_path)
            rejects = judged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason", "load_id")
            rejects.write.mode("append").partitionBy("load_id").parquet(self.quarantine_path)
            # One file, which appears whole or not at all, so a crash never leaves half a manifest.
            files.withColumn("load_id", F.lit(load_id)).coalesce(1).write.mode("append").parquet(self.manifest_path)
            judged.unpersist()
            return load_id
        finally:
            files.unpersist()

    def _committed_rows(self, path: str) -> DataFrame | None:
        done = self.committed()
        if done is None or not path_exists(self.spark, path):
            return None
        return self.spark.read.parquet(path).join(done.select("load_id").distinct(), "load_id", "left_semi")

    def trips(self) -> DataFrame:
        rows = self._committed_rows(self.trips_path)
        if rows is None:
            return self.spark.createDataFrame([], TL.TRIP_SCHEMA)
        return rows.select(*TL.TRIP_SCHEMA.fieldNames())

    def quarantine(self) -> DataFrame:
        rows = self._committed_rows(self.quarantine_path)
        if rows is None:
            return self.spark.createDataFrame([], "file_name string, line_no bigint, line string, reason string")
        return rows.select("file_name", "line_no", "line", "reason")


def trip_log_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the export lines into a validated trips table and return the committed trips."""
    loader = TripLogLoader(spark, target or scratch_path(spark, "trip-log"))
    loader.load(ride_lines(spark, data_dir))
    return loader.trips()


# DuckDB statement of the export line rules: fields, typed columns and reason.
_LINES_SQL = r"""
WITH l0 AS (
  SELECT file_name, line_no, line,
         list_transform(regexp_extract_all(',' || regexp_replace(line, '\r$', ''), ',("[^"]*"[^,]*|[^,]*)', 1),
           lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                     THEN f[2:length(f) - 1] ELSE f END) AS raw
  FROM ride_lines
), l1 AS (
  SELECT *, raw[1:coalesce(list_max(list_transform(raw, lambda f, i: CASE WHEN f <> '' THEN i ELSE 0 END)), 0)] AS f
  FROM l0
), typed AS (
  SELECT file_name, line_no, line, f, len(f) AS n,
    f[1] AS ride_id, f[2] AS rideable_type,
    CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
         THEN try_cast(f[3][1:19] AS TIMESTAMP) END AS started_at,
    CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
         THEN try_cast(f[4][1:19] AS TIMESTAMP) END AS ended_at,
    f[5] AS start_station_name, f[6] AS start_station_id, f[7] AS end_station_name, f[8] AS end_station_id,
    CASE WHEN isfinite(try_cast(f[9] AS DOUBLE)) THEN try_cast(f[9] AS DOUBLE) END AS start_lat,
    CASE WHEN isfinite(try_cast(f[10] AS DOUBLE)) THEN try_cast(f[10] AS DOUBLE) END AS start_lng,
    CASE WHEN isfinite(try_cast(f[11] AS DOUBLE)) THEN try_cast(f[11] AS DOUBLE) END AS end_lat,
    CASE WHEN isfinite(try_cast(f[12] AS DOUBLE)) THEN try_cast(f[12] AS DOUBLE) END AS end_lng,
    f[13] AS member_casual
  FROM l1
), judged AS (
  SELECT *, CASE WHEN n < 13 THEN 'too_few_fields'
                 WHEN started_at IS NULL OR ended_at IS NULL THEN 'bad_instant'
                 WHEN start_lat IS NULL OR start_lng IS NULL OR end_lat IS NULL OR end_lng IS NULL
                   THEN 'bad_coordinate' END AS reason
  FROM typed
)"""

_TRIP_COLS_SQL = (
    "ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id, end_station_name, "
    "end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual, file_name, line_no"
)

# Reference SQL (DuckDB): every line parsed by position.
TRIP_INGEST_SQL = _LINES_SQL + f"\nSELECT {_TRIP_COLS_SQL} FROM judged"

# Reference SQL (DuckDB): rejected lines with their first broken rule.
TRIP_REJECT_MALFORMED_SQL = _LINES_SQL + "\nSELECT file_name, line_no, line, reason FROM judged WHERE reason IS NOT NULL"

# Reference SQL (DuckDB): the ten first valid trips in file order.
TRIP_PREVIEW_SQL = (
    _LINES_SQL + f"\nSELECT {_TRIP_COLS_SQL} FROM judged WHERE reason IS NULL ORDER BY file_name, line_no LIMIT 10"
)

# Reference SQL (DuckDB): the committed trips of a full load, i.e. every valid line.
TRIP_LOG_LOAD_SQL = _LINES_SQL + f"\nSELECT {_TRIP_COLS_SQL} FROM judged WHERE reason IS NULL"

# Reference SQL (DuckDB): instant texts, parsed instants and epoch milliseconds.
TRIP_EPOCH_MILLIS_SQL = (
    _LINES_SQL
    + r"""
SELECT file_name, line_no, f[3] AS started_text, f[4] AS ended_text, started_at, ended_at,
  epoch_ms(started_at) + CASE WHEN regexp_matches(f[3], '\.[0-9]+$')
    THEN CAST(rpad(regexp_extract(f[3], '\.([0-9]+)$', 1)[1:3], 3, '0') AS BIGINT) ELSE 0 END AS started_ms,
  epoch_ms(ended_at) + CASE WHEN regexp_matches(f[4], '\.[0-9]+$')
    THEN CAST(rpad(regexp_extract(f[4], '\.([0-9]+)$', 1)[1:3], 3, '0') AS BIGINT) ELSE 0 END AS ended_ms
FROM judged WHERE n >= 4"""
)
