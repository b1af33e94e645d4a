"""Quality rules whose cutoffs limit, with proof, how many good documents they reject.

Each rule rejects documents in which some share (symbols, repeated lines,
repeated phrases, capitals, word length) exceeds a cutoff. Cutoffs come from
labelled documents: for each stratum of text length and each share, cutoffs
are tried from the loosest to the strictest, and the last is taken for which
an exact binomial test still shows a false rejection rate below the limit.
The tests' error is divided over all strata and shares, and so is the limit
over the shares, so both hold jointly. Where labels are too few to show it, a
rule rejects nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velograph.llm.frames import SPACE, covered_length, documents, saved, split_words
from velograph.sources.tables import read_table

SYMBOL = r"[#*$%&|<>]"
NOT_SPACE = r"[^\x20\x09-\x0D]"
CAPITAL = r"[A-Z]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Texts up to this many words form the first stratum, longer ones the second.
SHORT_TEXT_WORDS = 250
SHARES = ["symbol_share", "dup_line_share", "repeat_share", "capital_share", "long_word_share"]
# Cutoffs are multiples of 1 / STEPS.
STEPS = 200
MAX_FALSE_REJECTION = 0.02
MAX_ERROR = 0.05


def _repeated_words(placed: Column) -> Column:
    """Words inside three-word windows that occur more than once; ``placed`` holds (hash, start) of each window, sorted."""
    # Equal hashes are neighbours here, so comparing each window with the next one finds all of them.
    following = F.slice(placed, F.lit(2), F.size(placed))
    pairs = F.zip_with(placed, following, lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["start"], b["start"])))
    starts = F.flatten(F.filter(pairs, lambda p: p.isNotNull()))
    return covered_length(F.transform(starts, lambda s: F.struct(s.alias("start"), (s + 3).alias("end"))))


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts and shares of each document's text: one row per row of ``docs``, with its doc_id.

    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    the shares named in SHARES (0 to 1), stratum and text_hash. A null text has no words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    parts = docs.select("doc_id", text.alias("text"), split_words(text, SPACE).alias("words"))
    pairs = F.zip_with("words", F.slice("words", F.lit(2), F.size("words")), lambda a, b: F.xxhash64(a, b))
    triples = F.zip_with(pairs, F.slice("words", F.lit(3), F.size("words")), lambda ab, c: F.xxhash64(ab, c))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(NOT_SPACE))
    parts = parts.select(
        "doc_id", "text", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.slice(triples, F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))).alias("windows"),
        lines.alias("lines"), F.xxhash64("text").alias("text_hash"),
    )
    long = lambda c: c.cast("long")
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.cast("long").alias("start"))))
    counts = parts.select(
        "doc_id", "n_words", "word_chars",
        long(F.regexp_count("text", F.lit(SYMBOL))).alias("n_symbols"),
        long(F.regexp_count("text", F.lit(CAPITAL))).alias("n_capitals"),
        long(F.size("lines")).alias("n_lines"),
        long(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        # Most texts repeat no window; only the others need sorting.
        F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed).alias("placed"), "text_hash",
    ).withColumn("n_repeat_words", F.coalesce(_repeated_words(F.col("placed")), F.lit(0)).cast("long"))
    share = lambda part, whole: F.least(F.lit(1.0), F.coalesce(F.try_divide(part, whole), F.lit(0.0)))
    return counts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))).alias("base_failed"),
        share(F.col("n_symbols"), F.col("word_chars")).alias("symbol_share"),
        share(F.col("n_dup_lines"), F.col("n_lines")).alias("dup_line_share"),
        share(F.col("n_repeat_words"), F.col("n_words")).alias("repeat_share"),
        share(F.col("n_capitals"), F.col("word_chars")).alias("capital_share"),
        share(F.col("word_chars"), 32 * F.col("n_words")).alias("long_word_share"),
        F.when(F.col("n_words") <= SHORT_TEXT_WORDS, "short").otherwise("long").alias("stratum"), "text_hash",
    )


def allowed_rejections(n: int, rate: float, error: float) -> int:
    """The most rejections among ``n`` that still show a true rate below ``rate``, or -1 if none do.

    Exact binomial test: with a true rate of ``rate``, so few rejections have
    a probability of at most ``error``.
    """
    total, k = 0.0, 0
    while k <= n:
        log_p = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(rate) + (n - k) * math.log1p(-rate)
        total += math.exp(log_p)
        if total > error:
            break
        k += 1
    return k - 1


def choose_cutoffs(
    measures: DataFrame, labels: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION, max_error: float = MAX_ERROR
) -> dict[tuple[str, str], float]:
    """Cutoffs by (stratum, share) from documents that ``labels`` (doc_id, quality) marks as good.

    A document labelled both ways doesn't count as good. Documents with the
    same text count once: copies are no further evidence. Only counts by stratum, share and step reach the driver, a number that the data don't change.
    """
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id")
    steps = F.array(*[F.struct(F.lit(s).alias("share"), F.ceil(F.col(s) * STEPS).cast("int").alias("step")) for s in SHARES])
    counted = (
        measures.where("not base_failed").join(good, "doc_id").select("text_hash", "stratum", *SHARES).distinct().select("stratum", F.inline(steps))
        .groupBy("stratum", "share", "step").count().collect()
    )
    strata = sorted({r["stratum"] for r in counted})
    cutoffs = {}
    for stratum in strata:
        for share in SHARES:
            by_step = {r["step"]: r["count"] for r in counted if (r["stratum"], r["share"]) == (stratum, share)}
            allowed = allowed_rejections(sum(by_step.values()), max_false_rejection / len(SHARES), max_error / (2 * len(SHARES)))
            rejected, step = 0, STEPS
            while allowed >= 0 and step > 0 and rejected + by_step.get(step, 0) <= allowed:
                rejected += by_step.get(step, 0)
                step -= 1
            cutoffs[stratum, share] = step / STEPS
    return cutoffs


def apply_rules(measures: DataFrame, cutoffs: dict[tuple[str, str], float]) -> DataFrame:
    """``measures`` with failed_rules (shares above their cutoff) and kept (neither base_failed nor a failed rule)."""
    above = [
        F.when((F.col("stratum") == stratum) & (F.ceil(F.col(share) * STEPS) > round(cutoff * STEPS)), F.lit(share))
        for (stratum, share), cutoff in cutoffs.items()
    ]
    failed = F.array_compact(F.array(*above)) if above else F.array().cast("array<string>")
    return measures.withColumn("failed_rules", failed).withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document, with cutoffs chosen from the labels table."""
    measures = saved(text_measures(documents(spark, data_dir)), "text-measures")
    judged = apply_rules(measures, choose_cutoffs(measures, read_table(spark, data_dir, "labels")))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )
