"""Near-duplicate documents by word shingles, found with MinHash and confirmed exactly.

Each document's set of shingles is hashed once and dealt into bins; the least
hash of a bin is one row of its signature (one-permutation hashing). An empty
bin borrows from the first filled bin in an order of its own (optimal
densification), so short texts compare as well as long ones. Rows are grouped
into bands, and sets that agree on a band share a bucket. A bucket links each
member to one centre, a star, so its candidates grow with its size and not
with its square. Candidates are confirmed on their full sets.

A star can miss two members that resemble each other but not the centre. So
buckets whose members ended up in different components are searched again:
there an exact prefix filter over shingles, rarest first, finds every pair
that could still join two components.

Equal sets are handled once. They are told apart by a 64-bit fingerprint: among
a thousand million different sets, the chance of any two sharing one is 3 %.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velograph.llm.frames import broadcast_if_small, documents, saved
from velograph.llm.text_hashes import MIX_1, MIX_2, mixed, shingle_set
from velograph.operators.components import weak_components

BAND_ROWS = 6
# Chance that a pair just at the similarity limit shares no bucket.
MAX_MISS = 1e-6
# 64-bit words of a set's parity bitmap.
PARITY_WORDS = 4
# Rows held at a time while a task computes signatures.
CHUNK_ROWS = 500


def band_count(min_percent: int) -> int:
    return math.ceil(math.log(MAX_MISS) / math.log(1 - (min_percent / 100) ** BAND_ROWS))


def signature(shingles: np.ndarray, bins: int, borrow: np.ndarray) -> np.ndarray:
    """The least hash of each bin of a sorted, non-empty set; ``borrow`` lists for each bin where to look if it is empty."""
    bin_of = ((shingles >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
    first = np.flatnonzero(np.diff(bin_of.astype(np.int64), prepend=-1))
    filled = np.zeros(bins, dtype=bool)
    rows = np.zeros(bins, dtype=np.uint64)
    filled[bin_of[first]] = True
    rows[bin_of[first]] = shingles[first]
    empty = np.flatnonzero(~filled)
    if len(empty):
        order = borrow[empty]
        rows[empty] = rows[order[np.arange(len(empty)), filled[order].argmax(axis=1)]]
    return rows


def _sketcher(shingle_words: int, bands: int):
    """For mapInPandas: doc_id, text_key, text -> doc_id, text_key, n_shingles, set_id, bands."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bins = bands * BAND_ROWS
        draw = np.random.default_rng(1)
        borrow = np.array([draw.permutation(bins) for _ in range(bins)])
        weights = draw.integers(1, 1 << 63, (bands, BAND_ROWS), dtype=np.uint64) | np.uint64(1)

        def one(text):
            shingles = shingle_set(text, shingle_words)
            if not len(shingles):
                return 0, None, []
            total = np.bitwise_xor.reduce(shingles * MIX_1, keepdims=True) + shingles.sum(keepdims=True) * MIX_2 + np.uint64(len(shingles))
            rows = signature(shingles, bins, borrow).reshape(bands, BAND_ROWS)
            keys = mixed((rows * weights).sum(axis=1) + np.arange(bands, dtype=np.uint64))
            return len(shingles), int(mixed(total).view(np.int64)[0]), keys.view(np.int64)

        for batch in batches:
            for at in range(0, len(batch), CHUNK_ROWS):
                part = batch.iloc[at : at + CHUNK_ROWS]
                n, ids, keys = zip(*map(one, part["text"]))
                out = part[["doc_id", "text_key"]].copy()
                out["n_shingles"], out["set_id"], out["bands"] = n, pd.array(ids, dtype="Int64"), list(keys)
                yield out

    return sketch


def parities(shingles: np.ndarray) -> np.ndarray:
    """For each bit, whether an odd number of shingles hash to it. Sets differ in at least as many shingles as their bitmaps do in bits."""
    odd = np.bincount((shingles & np.uint64(64 * PARITY_WORDS - 1)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _set_reader(shingle_words: int):
    """For mapInPandas: set_id, text -> set_id, shingles, parities."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), CHUNK_ROWS):
                part = batch.iloc[at : at + CHUNK_ROWS]
                sets = [shingle_set(t, shingle_words) for t in part["text"]]
                yield pd.DataFrame({
                    "set_id": part["set_id"].to_numpy(), "shingles": [s.view(np.int64) for s in sets], "parities": list(map(parities, sets))
                })

    return read


def _full_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """The full set of each set_id of ``texts`` (set_id, text), once however many rows repeat it."""
    schema = "set_id long, shingles array<long>, parities array<long>"
    return texts.dropDuplicates(["set_id"]).mapInPandas(_set_reader(shingle_words), schema)


def _confirmed(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The (a, b) whose full sets are similar enough."""
    side = lambda name: sets.select(F.col("set_id").alias(name), F.col("shingles").alias(f"{name}_set"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    common = F.size(F.array_intersect("a_set", "b_set"))
    compared = both.select("a", "b", common.alias("common"), (F.size("a_set") + F.size("b_set")).alias("sizes"))
    return compared.where(100 * F.col("common") >= min_percent * (F.col("sizes") - F.col("common"))).select("a", "b")


def _links_between(nodes: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """All similar pairs of different components among ``nodes`` (set_id, component).

    Two sets of the required similarity share one of the rarest shingles of
    each: with n shingles, one of the first n - ceil(n * limit) + 1. From the
    first shingle they share, enough must follow in both sets to reach the limit,
    and their parity bitmaps must not differ more than such sets can.
    """
    shingles = nodes.join(sets, "set_id").select("set_id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    spread = shingles.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("found"), (F.min("component") < F.max("component")).alias("joins")
    )
    ranked = (
        shingles.join(spread, "shingle")
        .groupBy("set_id", "component", "n")
        .agg(F.sort_array(F.collect_list(F.struct("found", "shingle", "joins"))).alias("ranked"))
    )
    length = F.col("n") - F.ceil(F.col("n") * min_percent / 100).cast("int") + 1
    prefix = ranked.select("set_id", "component", "n", F.posexplode(F.slice("ranked", F.lit(1), length)).alias("pos", "r"))
    left = (F.col("n") - F.col("pos")).alias("left")
    prefix = prefix.where("r.joins").select("set_id", "component", "n", left, "r.shingle")
    prefix = saved(prefix.join(sets.select("set_id", "parities"), "set_id"), "set-prefixes")
    side = lambda name: prefix.select("shingle", F.col("set_id").alias(name), F.struct("component", "n", "left", "parities").alias(f"{name}_of"))
    a, b = F.col("a_of"), F.col("b_of")
    sizes = a["n"] + b["n"]
    enough = (100 + min_percent) * F.least(a["left"], b["left"]) >= min_percent * sizes
    differing = sum(F.bit_count(a["parities"][i].bitwiseXOR(b["parities"][i])) for i in range(PARITY_WORDS))
    near = (a["component"] < b["component"]) & enough & ((100 + min_percent) * differing <= (100 - min_percent) * sizes)
    return _confirmed(side("a").join(side("b"), "shingle").where(near).select("a", "b").distinct(), sets, min_percent)


def _grouped(docs: DataFrame, shingle_words: int, min_percent: int) -> tuple[DataFrame, DataFrame]:
    """Each row's sketch, and for each set_id the first row of its group: (no_id, doc_id, text_key), rows with an id first."""
    source = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long, n_shingles long, set_id long, bands array<long>"
    sketches = saved(source.mapInPandas(_sketcher(shingle_words, band_count(min_percent)), schema), "sketches")

    # Stars: every member of a bucket with more than one set is a candidate link of the bucket's smallest.
    members = sketches.select("set_id", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.min("set_id").alias("centre"), F.max("set_id").alias("other")).where("centre < other")
    shared = saved(members.join(buckets.drop("other"), "bucket").distinct(), "shared-buckets")
    nodes = saved(shared.select("set_id").distinct(), "similar-sets")

    # Full sets, only of the sets in shared buckets, each from one of its documents.
    id_key = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id_key")
    chosen = sketches.join(nodes, "set_id").groupBy("set_id").agg(F.min(F.struct(id_key, "text_key")).alias("c"))
    chosen = broadcast_if_small(saved(chosen.select("set_id", "c.id_key", "c.text_key"), "chosen-documents"), row_bytes=64)
    texts = source.select(id_key, "text_key", "text").join(chosen, ["id_key", "text_key"]).select("set_id", "text")
    sets = saved(_full_sets(texts, shingle_words), "shingle-sets")

    stars = shared.where("set_id <> centre").select(F.col("set_id").alias("a"), F.col("centre").alias("b")).distinct()
    links = saved(_confirmed(stars, sets, min_percent), "links")
    as_edges = lambda pairs: pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    ids = nodes.withColumnRenamed("set_id", "id")
    parts = saved(weak_components(ids, as_edges(links)).withColumnRenamed("id", "set_id"), "star-components")

    placed = shared.select("bucket", "set_id").join(parts, "set_id")
    unsettled = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rest = saved(placed.join(unsettled, "bucket", "left_semi").select("set_id", "component").distinct(), "unsettled-sets")
    if not rest.isEmpty():
        more = saved(_links_between(rest, sets, min_percent), "links-between")
        parts = saved(weak_components(ids, as_edges(links.unionByName(more))).withColumnRenamed("id", "set_id"), "components")

    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    smallest = sketches.where("set_id is not null").groupBy("set_id").agg(F.min(row).alias("first"))
    smallest = smallest.join(parts, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    groups = smallest.groupBy("component").agg(F.min("first").alias("first"))
    return sketches, smallest.drop("first").join(groups, "component").select("set_id", "first")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """Groups of documents linked by similarity: doc_id, n_shingles, component_id, kept.

    Two documents are linked if their shared shingles are at least
    ``min_percent`` of all shingles of both. component_id is the smallest
    doc_id that links lead to, itself included; ``kept`` marks that document.
    A text without words (null, empty or white space) is linked with nothing.
    Each input row gives one row, so every row with the kept id is kept. A row
    without doc_id takes the smallest id of its group, or null if none has one.
    """
    sketches, firsts = _grouped(docs, shingle_words, min_percent)
    named = firsts.select("set_id", F.col("first.doc_id").alias("component_id"))
    component_id = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return sketches.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", component_id.alias("component_id"), F.col("doc_id").eqNullSafe(component_id).alias("kept")
    )


def one_of_each(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: one row of each group that ``near_duplicates`` finds.

    The row with the smallest doc_id stays. Ids may be null or repeat: rows are
    told apart by id and text, and of rows equal in both one stays. Texts
    without words are in no group, and stay.
    """
    sketches, firsts = _grouped(docs, shingle_words, min_percent)
    wordless = sketches.where("set_id is null").select("doc_id", "text_key")
    kept = firsts.select("first.doc_id", "first.text_key").union(wordless).distinct()
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    same_row = keyed["doc_id"].eqNullSafe(kept["doc_id"]) & (keyed["text_key"] == kept["text_key"])
    copies = Window.partitionBy("doc_id", "text_key").orderBy(F.xxhash64(*docs.columns))
    return keyed.join(kept, same_row, "left_semi").withColumn("copy", F.row_number().over(copies)).where("copy = 1").select(*docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: shingles of three words, similarity of 0.85 or more."""
    return near_duplicates(documents(spark, data_dir), shingle_words=3, min_percent=85)
