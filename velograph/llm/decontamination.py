"""Finding benchmark passages in documents with a prefix-filtered, positional set join.

Benchmark items are cut into windows of ten words. A window can only occur
where its rarest shingle (two neighbouring words) occurs, so each window is
indexed by that one shingle and its offset: the necessary prefix when the
whole window must be contained. Document shingles that match give a start
position, which must leave room for the window in the document, and the words
there are then compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velograph.llm.frames import NOT_WORD, NOT_WORD_ANY_CASE, ascii_lower, broadcast_if_small, covered_length, documents, folded, saved, split_words
from velograph.sources.tables import read_table

WINDOW_WORDS = 10


def item_windows(items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of all items: window_id, words, length, item_ids.

    An item shorter than ``window`` is one window; one without words has none.
    """
    words = items.select(
        F.col("item_id").cast("string").alias("item_id"),
        split_words(ascii_lower(F.col("text")), NOT_WORD).alias("words"),
    ).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    cut = words.select("item_id", "words", F.explode(starts).alias("start")).select(
        "item_id", F.slice("words", F.col("start"), F.lit(window)).alias("words")
    )
    return cut.groupBy("words").agg(F.collect_set("item_id").alias("item_ids")).select(
        F.xxhash64("words").alias("window_id"), "words", F.size("words").alias("length"), "item_ids"
    )


def _shingles(words: Column, single_words: bool) -> Column:
    """Hashes of neighbouring word pairs by position; with ``single_words`` a second run of single-word hashes follows."""
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.xxhash64(a, b))
    return F.concat(pairs, F.transform(words, lambda a: F.xxhash64(a))) if single_words else pairs


def _window_shingles(windows: DataFrame) -> DataFrame:
    """(window_id, length, shingle, offset) for every shingle of every window; one-word windows have their word."""
    words = F.transform("words", folded)
    pairs = F.slice(_shingles(words, False), F.lit(1), F.greatest(F.col("length") - 1, F.lit(1)))
    return windows.select("window_id", "length", F.posexplode(pairs).alias("offset", "shingle"))


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Where benchmark windows occur: the documents' columns, ``n_words`` and ``hits``.

    ``hits`` is an array of (start, end, item_ids), word positions from 0 with
    the end excluded, null if no candidate was found. Every input row gives
    one row; null texts have no words. Columns of ``docs`` named n_words, hits,
    text_key, id_key or candidates are replaced.
    """
    docs = docs.drop("n_words", "hits", "text_key", "id_key", "candidates")
    windows = saved(item_windows(items, window), "benchmark-windows")
    in_windows = _window_shingles(windows)
    single_words = not windows.where("length = 1").isEmpty()
    vocabulary = broadcast_if_small(saved(in_windows.select("shingle").distinct(), "benchmark-shingles"), row_bytes=64)

    # A document is found again by its id and text, so equal rows share their candidates.
    no_id = F.lit("-1").cast(docs.schema["doc_id"].dataType)
    keyed = docs.withColumns({"text_key": F.xxhash64("text"), "id_key": F.coalesce("doc_id", no_id)})
    words = split_words(folded(F.col("text")), NOT_WORD)
    shingles = (
        keyed.select("id_key", "text_key", words.alias("words"))
        .select("id_key", "text_key", F.size("words").alias("n_words"), _shingles(F.col("words"), single_words).alias("shingles"))
        # The outer form keeps the planner from adding a filter that would build the array twice.
        .select("id_key", "text_key", "n_words", F.posexplode_outer("shingles").alias("pos", "shingle"))
    )
    shared = saved(shingles.join(vocabulary, "shingle"), "shared-shingles")

    # The rarest shingle of each window over all documents, with its place in the window.
    counts = shared.groupBy("shingle").agg(F.count(F.lit(1)).alias("found"))
    rarest = (
        in_windows.join(counts, "shingle")
        .groupBy("window_id", "length")
        .agg(F.min(F.struct("found", "shingle", "offset")).alias("rare"), F.count(F.lit(1)).alias("known"))
        .where(F.col("known") >= F.greatest(F.col("length") - 1, F.lit(1)))  # else a part of it occurs nowhere
        .select("window_id", "length", "rare.shingle", "rare.offset")
    )
    start = F.col("pos") % F.greatest(F.col("n_words"), F.lit(1)) - F.col("offset")
    prefixes = saved(rarest.join(windows.drop("length"), "window_id"), "window-prefixes")
    row_bytes = 64 + sum(F.octet_length(F.array_join(c, "")) + 16 * F.size(c) for c in ("words", "item_ids"))
    candidates = (
        shared.join(broadcast_if_small(prefixes, row_bytes), "shingle")
        .withColumn("start", start)
        .where((F.col("start") >= 0) & (F.col("start") + F.col("length") <= F.col("n_words")))
        .groupBy("id_key", "text_key")
        .agg(F.collect_set(F.struct(F.col("start").cast("long").alias("start"), (F.col("start") + F.col("length")).cast("long").alias("end"), "words", "item_ids")).alias("candidates"))
    )
    candidates = saved(candidates, "window-candidates")
    # Candidates were found on folded words; the exact comparison needs the slower case rule, for documents that have any.
    exact_text = F.when(F.col("candidates").isNull(), F.coalesce("text", F.lit(""))).otherwise(ascii_lower(F.col("text")))
    found = keyed.join(candidates, ["id_key", "text_key"], "left")
    found = found.withColumn("doc_words", split_words(exact_text, NOT_WORD_ANY_CASE))
    same = lambda c: F.slice("doc_words", (c["start"] + 1).cast("int"), F.size(c["words"])) == c["words"]
    exact = F.transform(F.filter("candidates", same), lambda c: F.struct(c["start"].alias("start"), c["end"].alias("end"), c["item_ids"].alias("item_ids")))
    return found.select(*docs.columns, F.size("doc_words").cast("long").alias("n_words"), exact.alias("hits"))


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document is benchmark text.

    The documents' columns, then n_words, n_hit (words inside any occurring
    window), n_items, item_ids (sorted strings) and contaminated. Clashing
    columns of ``docs`` are replaced. Items without an id count as hits but
    aren't listed.
    """
    added = ["n_hit", "n_items", "item_ids", "contaminated"]
    hits = benchmark_hits(docs.drop(*added), items, window)
    none = F.array().cast("array<string>")
    named = F.coalesce(F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda h: h["item_ids"])))), none)
    return (
        hits.withColumns({"n_hit": F.coalesce(covered_length(F.col("hits")), F.lit(0)).cast("long"), "item_ids": named})
        .withColumns({"n_items": F.size("item_ids").cast("long"), "contaminated": F.col("n_hit") > 0})
        .drop("hits")
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document, with a digest of the items found."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = contamination(docs, read_table(spark, data_dir, "benchmark"))
    digest = F.sha2(F.array_join("item_ids", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), "contaminated")
