"""Reading the parquet tables of a data folder.

A data folder holds one parquet dataset per table, ``<folder>/<table>.parquet``.
Instants are stored zone-free and load as ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip feed: one row per delivery of a trip record."""
    return read_table(spark, data_dir, "rides")


def ride_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip export files, one row per text line: file_name, line_no, line."""
    return read_table(spark, data_dir, "ride_lines")


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station catalogue, one row per version of a station."""
    return read_table(spark, data_dir, "stations")


def rider_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw user files of the follower graph: ``id,name[,nickname]`` lines."""
    return read_table(spark, data_dir, "rider_lines")


def follow_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw follower edge files: ``src dst`` lines, meaning src follows dst."""
    return read_table(spark, data_dir, "follow_lines")
