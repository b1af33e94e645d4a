"""Follower-graph jobs: loading users and follow edges from raw lines, degrees,
mutual follows and the source-name subgraph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velograph.sources import follower_lines as FL
from velograph.sources.tables import follow_lines, rider_lines


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.parse_user_lines(rider_lines(spark, data_dir))


def load_follow_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.parse_edge_lines(follow_lines(spark, data_dir))


def vertex_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid user lines as file_name, line_no, id, name, nickname (default 'NOT DEFINED')."""
    return load_users(spark, data_dir)


def edge_list_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid edge lines as file_name, line_no, src, dst, attr = 1."""
    return load_follow_edges(spark, data_dir)


def graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The follower vertex table: users from their first line, plus edge endpoints with no user line."""
    return FL.follower_vertices(load_users(spark, data_dir), load_follow_edges(spark, data_dir))


def out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid outgoing edges (repeats and self-follows counted) per user that follows anyone."""
    edges = load_follow_edges(spark, data_dir)
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def follower_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per followed id: in_edges (edge lines into it) and followers (distinct other users).

    Pairs are counted first, so the second aggregation sees each (dst, src)
    once and needs no distinct-expansion; both aggregations combine map-side,
    which absorbs users followed by a large share of everyone.
    """
    edges = load_follow_edges(spark, data_dir)
    pairs = edges.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy(F.col("dst").alias("id")).agg(
        F.sum("n").cast("bigint").alias("in_edges"),
        F.count(F.when(F.col("src") != F.col("dst"), F.lit(1))).alias("followers"),
    )


def mutual_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered pairs who follow each other, as user_a < user_b."""
    rel = FL.follow_relation(load_follow_edges(spark, data_dir))
    back = rel.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    both = rel.where(F.col("src") < F.col("dst")).join(back, ["src", "dst"], "left_semi")
    return both.select(F.col("src").alias("user_a"), F.col("dst").alias("user_b"))


def most_followed_names(users: DataFrame, edges: DataFrame, n: int = 5) -> DataFrame:
    """Names of the ``n`` users with most incoming edge lines (ties: smaller id), as a one-column frame."""
    ins = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    known = ins.join(FL.distinct_users(users), "id")
    return known.orderBy(F.col("n").desc(), F.col("id")).limit(n).select("name")


def subgraph_by_source(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    """Edges whose follower's name is in ``names``: src, src_name, dst, dst_name.

    Without ``names``, the names of the five most-followed users are used. The
    name list is applied as a semi-join, so it never passes through the driver.
    """
    users = load_users(spark, data_dir)
    edges = load_follow_edges(spark, data_dir)
    people = FL.distinct_users(users)
    if names is None:
        wanted = most_followed_names(users, edges)
    else:
        wanted = spark.createDataFrame([(x,) for x in names], "name string")
    sources = people.join(wanted, "name", "left_semi").select(F.col("id").alias("src"), F.col("name").alias("src_name"))
    targets = people.select(F.col("id").alias("dst"), F.col("name").alias("dst_name"))
    return edges.join(sources, "src").join(targets, "dst", "left").select("src", "src_name", "dst", "dst_name")


# DuckDB statement of the user and edge line rules.
FOLLOWER_LINES_SQL = r"""
WITH u0 AS (SELECT file_name, line_no, string_split(line, ',') AS raw FROM rider_lines),
u1 AS (SELECT *, raw[1:coalesce(list_max(list_transform(raw, lambda f, i: CASE WHEN f <> '' THEN i ELSE 0 END)), 0)] AS f
       FROM u0),
user_lines AS (
  SELECT file_name, line_no, CAST(f[1] AS BIGINT) AS id, f[2] AS name,
         CASE WHEN f[3] IS NULL OR f[3] = '' THEN 'NOT DEFINED' ELSE f[3] END AS nickname
  FROM u1 WHERE regexp_full_match(f[1], '[0-9]+') AND try_cast(f[1] AS BIGINT) IS NOT NULL AND len(f) >= 2
),
users AS (
  SELECT id, name, nickname FROM user_lines
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name, line_no) = 1
),
e0 AS (SELECT file_name, line_no, string_split(line, ' ') AS raw FROM follow_lines),
e1 AS (SELECT *, raw[1:coalesce(list_max(list_transform(raw, lambda f, i: CASE WHEN f <> '' THEN i ELSE 0 END)), 0)] AS f
       FROM e0),
edges AS (
  SELECT file_name, line_no, CAST(f[1] AS BIGINT) AS src, CAST(f[2] AS BIGINT) AS dst, 1 AS attr
  FROM e1
  WHERE regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+')
    AND try_cast(f[1] AS BIGINT) IS NOT NULL AND try_cast(f[2] AS BIGINT) IS NOT NULL
),
rel AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst),
vertices AS (
  SELECT id, name, nickname, true AS is_user FROM users
  UNION ALL
  SELECT id, NULL, NULL, false FROM (SELECT src AS id FROM edges UNION SELECT dst FROM edges)
  WHERE id NOT IN (SELECT id FROM users)
)"""

# Reference SQL (DuckDB): valid user lines.
VERTEX_INGEST_SQL = FOLLOWER_LINES_SQL + "\nSELECT file_name, line_no, id, name, nickname FROM user_lines"

# Reference SQL (DuckDB): valid edge lines.
EDGE_LIST_INGEST_SQL = FOLLOWER_LINES_SQL + "\nSELECT file_name, line_no, src, dst, attr FROM edges"

# Reference SQL (DuckDB): the follower vertex table.
GRAPH_BUILD_SQL = FOLLOWER_LINES_SQL + "\nSELECT id, name, nickname, is_user FROM vertices"

# Reference SQL (DuckDB): out-degree per follower.
OUT_DEGREE_SQL = FOLLOWER_LINES_SQL + "\nSELECT src AS id, count(*) AS out_degree FROM edges GROUP BY src"

# Reference SQL (DuckDB): incoming edge lines and distinct followers per followed id.
FOLLOWER_IN_DEGREE_SQL = (
    FOLLOWER_LINES_SQL
    + """
SELECT dst AS id, count(*) AS in_edges, count(DISTINCT CASE WHEN src <> dst THEN src END) AS followers
FROM edges GROUP BY dst"""
)

# Reference SQL (DuckDB): mutual follow pairs.
MUTUAL_FOLLOWS_SQL = (
    FOLLOWER_LINES_SQL
    + """
SELECT a.src AS user_a, a.dst AS user_b FROM rel a JOIN rel b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst"""
)

# Reference SQL (DuckDB): edges from the five most-followed users, with both names.
SUBGRAPH_BY_SOURCE_SQL = (
    FOLLOWER_LINES_SQL
    + """, wanted AS (
  SELECT u.name FROM (SELECT dst AS id, count(*) AS n FROM edges GROUP BY dst) i JOIN users u ON u.id = i.id
  ORDER BY n DESC, i.id LIMIT 5
)
SELECT e.src, s.name AS src_name, e.dst, d.name AS dst_name
FROM edges e JOIN users s ON s.id = e.src LEFT JOIN users d ON d.id = e.dst
WHERE s.name IN (SELECT name FROM wanted)"""
)
