"""Parsing the follower graph's raw user and edge lines.

User lines are ``id,name[,nickname]``: split on commas, trailing empty fields
dropped; valid when the id is an unsigned decimal that fits a long and a name
field exists. A missing or empty nickname becomes a default. Edge lines are
``src dst`` separated by single spaces (``src`` follows ``dst``); valid when
both fields are decimal longs. Invalid lines are dropped, never fatal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velograph.functions.text import comma_fields, decimal_long, field, space_fields

# Nickname given to users whose line has none.
DEFAULT_NICKNAME = "NOT DEFINED"


def parse_user_lines(lines: DataFrame, default_nickname: str = DEFAULT_NICKNAME) -> DataFrame:
    """Valid user lines: file_name, line_no, id, name, nickname (repeated ids kept)."""
    df = lines.select("file_name", "line_no", comma_fields("line").alias("_f"))
    id_ = decimal_long(field("_f", 1), signed=False)
    nick = field("_f", 3)
    out = df.select(
        "file_name",
        "line_no",
        id_.alias("id"),
        field("_f", 2).alias("name"),
        F.when(nick.isNull() | (nick == ""), F.lit(default_nickname)).otherwise(nick).alias("nickname"),
    )
    return out.where(F.col("id").isNotNull() & F.col("name").isNotNull())


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Valid edge lines: file_name, line_no, src, dst, attr = 1 (repeats and self-follows kept)."""
    df = lines.select("file_name", "line_no", space_fields("line").alias("_f"))
    out = df.select(
        "file_name",
        "line_no",
        decimal_long(field("_f", 1), signed=True).alias("src"),
        decimal_long(field("_f", 2), signed=True).alias("dst"),
        F.lit(1).alias("attr"),
    )
    return out.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def distinct_users(users: DataFrame) -> DataFrame:
    """One row per user id, from its first line by (file_name, line_no): id, name, nickname."""
    first = F.min(F.struct("file_name", "line_no", "name", "nickname"))
    agg = users.groupBy("id").agg(first.alias("_u"))
    return agg.select("id", F.col("_u.name").alias("name"), F.col("_u.nickname").alias("nickname"))


def follower_vertices(users: DataFrame, edges: DataFrame) -> DataFrame:
    """Users plus edge endpoints no user line defines: id, name, nickname, is_user.

    Endpoints are found with one distinct over both ends and an anti-join, so
    a celebrity followed by many users contributes one row after map-side
    de-duplication.
    """
    people = distinct_users(users)
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    missing = ends.join(people.select("id"), "id", "left_anti")
    known = people.withColumn("is_user", F.lit(True))
    unknown = missing.select(
        "id",
        F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("string").alias("nickname"),
        F.lit(False).alias("is_user"),
    )
    return known.unionByName(unknown)


def follow_relation(edges: DataFrame) -> DataFrame:
    """Distinct (src, dst) follow pairs without self-follows."""
    return edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
