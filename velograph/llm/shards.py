"""Stable assignment of documents to shards with a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a prime-sized
table. Shards take turns, each claiming its next free slot, until the table is
full; every shard then owns nearly the same number of slots, and adding or
removing a shard moves few of them. A document's key hashes to a slot, and the
broadcast table names its shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velograph.llm.frames import documents

# A prime, at least a hundred times the largest shard count in use.
TABLE_SIZE = 65_537
DEFAULT_SHARDS = [f"shard-{i:03d}" for i in range(64)]


def preferences(spark: SparkSession, shards: list[str], table_size: int = TABLE_SIZE) -> list[tuple[int, int]]:
    """Each shard's first slot and step, hashed from its name; stepping visits every slot of a prime-sized table."""
    rows = spark.range(1).select(
        F.array(*[
            F.struct(
                F.pmod(F.xxhash64(F.lit(s), F.lit("first")), F.lit(table_size)).alias("first"),
                (F.pmod(F.xxhash64(F.lit(s), F.lit("step")), F.lit(table_size - 1)) + 1).alias("step"),
            )
            for s in shards
        ]).alias("p")
    )
    return [(r["first"], r["step"]) for r in rows.first()["p"]]


def fill_slots(starts: list[tuple[int, int]], table_size: int = TABLE_SIZE) -> list[int]:
    """The owner of each slot after shards have taken turns claiming their next free preference."""
    owner = [-1] * table_size
    at = [first for first, _ in starts]
    left = table_size
    while left:
        for shard, (_, step) in enumerate(starts):
            if not left:
                break
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step) % table_size
            owner[at[shard]] = shard
            left -= 1
    return owner


def slot_table(spark: SparkSession, shards: list[str], table_size: int = TABLE_SIZE) -> DataFrame:
    """(slot, shard) for every slot. Its size depends on ``table_size`` alone, never on the data."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be distinct, and there must be at least one")
    if table_size < len(shards) or any(table_size % d == 0 for d in range(2, int(table_size**0.5) + 1)):
        raise ValueError("table_size must be a prime no smaller than the number of shards")
    owner = fill_slots(preferences(spark, shards, table_size), table_size)
    names = F.split(F.lit("\n".join(shards)), "\n")
    listed = spark.range(1).select(F.posexplode(F.split(F.lit(",".join(map(str, owner))), ",")).alias("slot", "owner"))
    return listed.select("slot", F.get(names, F.col("owner").cast("int")).alias("shard"))


def assign_shards(rows: DataFrame, key: Column, shards: list[str], table_size: int = TABLE_SIZE) -> DataFrame:
    """``rows`` with two more columns: ``slot`` and ``shard``.

    Equal keys share a shard, and a null key has a slot like any other value.
    No row moves between tasks: the table is broadcast. Columns of ``rows``
    named slot or shard are replaced.
    """
    placed = rows.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(table_size)).cast("int"))
    return placed.join(F.broadcast(slot_table(rows.sparkSession, shards, table_size)), "slot", "left")


def write_shards(rows: DataFrame, key: Column, shards: list[str], path: str, files_per_shard: int = 1) -> None:
    """Write ``rows`` as Parquet, one folder per shard, each shard dealt over ``files_per_shard`` tasks."""
    placed = assign_shards(rows, key, shards)
    part = F.pmod(F.spark_partition_id(), F.lit(files_per_shard))
    placed.repartition(len(shards) * files_per_shard, "shard", part).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document: doc_id, n_bytes, slot, shard. Documents without an id go by their text."""
    docs = documents(spark, data_dir)
    key = F.coalesce(F.col("doc_id").cast("string"), F.col("text"))
    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    return assign_shards(sized, key, DEFAULT_SHARDS).select("doc_id", "n_bytes", "slot", "shard")
