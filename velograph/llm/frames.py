"""Shared pieces of the corpus operators: table reading, word splitting, durable intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velograph.session import scratch_path
from velograph.sources.tables import read_table

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = ASCII_UPPER.lower()
# Words are runs of ASCII letters, digits and any character beyond ASCII.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NOT_WORD_ANY_CASE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Words are runs of anything but white space.
SPACE = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def ascii_lower(text: Column) -> Column:
    """The text with A-Z lower-cased and every other character kept; null gives ''."""
    return F.translate(F.coalesce(text, F.lit("")), ASCII_UPPER, ASCII_LOWER)


def folded(text: Column) -> Column:
    """The text lower-cased by Unicode rules, many times faster than ``ascii_lower``; null gives ''.

    Texts equal under ``ascii_lower`` are equal here too, and words stand at
    the same positions, so it serves to find candidates. Of characters beyond
    ASCII, only the Kelvin sign becomes an ASCII letter. A final sigma becomes a
    plain one: which of them a capital gives depends on the text around the word.
    """
    return F.replace(F.lower(F.coalesce(text, F.lit(""))), F.lit("ς"), F.lit("σ"))


def split_words(text: Column, separators: str) -> Column:
    """The non-empty pieces between runs of ``separators``."""
    return F.array_remove(F.split(text, separators), "")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    Later steps then start from files that every executor reaches, so a lost
    executor costs only its running tasks, and the planner knows the size.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, row_bytes: int | Column, max_bytes: int = 32 << 20) -> DataFrame:
    """Mark a saved table for broadcast if its rows fit in ``max_bytes``.

    ``row_bytes`` is the size of each row, or the most that one can have. A
    larger table is returned unmarked, and its joins shuffle.
    """
    size = df.agg(F.sum(F.lit(row_bytes) if isinstance(row_bytes, int) else row_bytes)).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def covered_length(intervals: Column) -> Column:
    """How many integers lie in the union of ``intervals``, an array of (start, end, ...) with end excluded."""
    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("reached"))

    def add(seen: Column, i: Column) -> Column:
        new = F.greatest(F.lit(0).cast("long"), i["end"] - F.greatest(i["start"], seen["reached"]))
        return F.struct((seen["total"] + new).alias("total"), F.greatest(seen["reached"], i["end"]).alias("reached"))

    return F.aggregate(F.sort_array(intervals), start, add, lambda seen: seen["total"])
