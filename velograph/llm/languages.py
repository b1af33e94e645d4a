"""Language identification with a bit-sliced Bloom filter over byte n-grams.

The filter is one table of bit masks with a bit for each language, in as many
64-bit words as that takes. An n-gram
hashes to a few slots, and the bits set in all of them name every language that
uses the n-gram. A document's n-grams vote with those masks; each language's
count is corrected for the share of false positives its filter gives, and the
largest corrected count decides.

A language's filter holds every n-gram that makes up at least one part in
``RARE_SHARE`` of its text, so no more than that many.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velograph.llm.frames import documents, saved
from velograph.llm.text_hashes import mixed

GRAM_BYTES = 4
SLOTS = 1 << 20
PROBES = 3
RARE_SHARE = 50_000
WORD_BITS = 63
UNDETERMINED = "und"
PIECE_CHARS = 1 << 20
NOT_LETTERS = re.compile(r"[\W\d_]+")


def gram_ids(text: str) -> np.ndarray:
    """Every run of four bytes of the lower-cased text as an integer; anything but letters counts as one space."""
    data = np.frombuffer(f" {NOT_LETTERS.sub(' ', text.lower())} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    n = max(0, len(data) - GRAM_BYTES + 1)
    return sum((data[i : i + n] << np.uint32(8 * i) for i in range(GRAM_BYTES)), np.zeros(n, np.uint32))


def slots(grams: np.ndarray) -> np.ndarray:
    """The filter slots of each n-gram, one row for each probe."""
    h = mixed(grams.astype(np.uint64))
    return np.array([(h >> np.uint64(21 * i)) & np.uint64(SLOTS - 1) for i in range(PROBES)], dtype=np.int64)


def _pieces(text: str) -> Iterator[str]:
    return (text[i : i + PIECE_CHARS] for i in range(0, len(text), PIECE_CHARS))


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For mapInPandas: lang, text -> lang, gram, n, summed over each batch."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            held, size = [], 0
            for piece in (p for t in texts for p in _pieces(t)):
                held.append(gram_ids(piece))
                size += len(held[-1])
                if size > 4 * PIECE_CHARS:
                    yield _counted(lang, held)
                    held, size = [], 0
            if held:
                yield _counted(lang, held)


def _counted(lang: str, grams: list[np.ndarray]) -> pd.DataFrame:
    ids, n = np.unique(np.concatenate(grams), return_counts=True)
    return pd.DataFrame({"lang": lang, "gram": ids.astype(np.int64), "n": n})


def learn_languages(samples: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their filter from ``samples`` (text, lang); rows without either are skipped.

    Every sample text is counted whole. The driver receives the filter's used
    slots, at most ``SLOTS`` of them for 63 languages, and the list of languages.
    """
    known = samples.select("lang", "text").where("lang is not null and text is not null")
    counts = known.mapInPandas(_count_grams, "lang string, gram long, n long")
    counts = saved(counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "language-grams")
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).orderBy("lang").collect()}
    table = np.zeros((SLOTS, 1 + len(totals) // WORD_BITS), dtype=np.int64)
    if not totals:
        return [], table
    places = [(lang, n, i // WORD_BITS, 1 << i % WORD_BITS) for i, (lang, n) in enumerate(totals.items())]
    bits = samples.sparkSession.createDataFrame(places, "lang string, total long, word int, bit long")
    common = counts.join(F.broadcast(bits), "lang").where(F.col("n") * RARE_SHARE >= F.col("total"))
    masks = common.groupBy("gram", "word").agg(F.bit_or("bit").alias("mask"))

    def to_slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            at = slots(b["gram"].to_numpy())
            yield pd.DataFrame({"slot": at.ravel(), "word": np.tile(b["word"].to_numpy(), PROBES), "mask": np.tile(b["mask"].to_numpy(), PROBES)})

    placed = masks.mapInPandas(to_slots, "slot long, word int, mask long").groupBy("slot", "word").agg(F.bit_or("mask").alias("mask"))
    used = placed.toPandas()
    table[used["slot"].to_numpy(), used["word"].to_numpy()] = used["mask"].to_numpy()
    return list(totals), table


def identify(docs: DataFrame, languages: list[str], table: np.ndarray) -> DataFrame:
    """``docs`` with lang_pred, score (0 to 1, the winner's share of all corrected votes) and known_share.

    known_share is the share of the text's n-grams that the winner uses. Unlike
    score, it doesn't fall where several languages use the same n-grams. A text
    that is null or has no letter is 'und' with score and known_share 0. If no
    language was learnt, every text is 'und' with score 0, and known_share is 1
    for texts with letters, as nothing speaks against them. Ties go to the
    language first in the alphabet. Clashing columns of ``docs`` are replaced.
    """
    docs = docs.drop("lang_pred", "score", "known_share")
    shared = docs.sparkSession.sparkContext.broadcast(table)  # 8 bytes for each slot and 63 languages
    bits = [divmod(i, WORD_BITS) for i in range(len(languages))]
    false_positives = np.array([np.mean(table[:, word] >> bit & 1) ** PROBES for word, bit in bits])

    def decide(text: str | None) -> tuple[str, float, float]:
        if text is None or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0
        if not languages:
            return UNDETERMINED, 0.0, 1.0
        votes, n = np.zeros(len(languages)), 0
        for piece in _pieces(text):
            at = slots(gram_ids(piece))
            masks = np.bitwise_and.reduce(shared.value[at])
            votes += [np.count_nonzero(masks[:, word] >> bit & 1) for word, bit in bits]
            n += len(masks)
        votes = np.maximum(0, (votes - n * false_positives) / (1 - false_positives))
        best = int(votes.argmax())
        return languages[best], float(votes[best] / votes.sum()) if votes.sum() else 0.0, float(votes[best] / max(n, 1))

    @F.pandas_udf("lang_pred string, score double, known_share double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([decide(t) for t in texts], columns=["lang_pred", "score", "known_share"])

    return docs.withColumn("found", predict("text")).select(*docs.columns, "found.*")


def in_fold(folds: int, fold: int):
    """Whether a row's doc_id falls into one of ``folds`` fixed parts; a null id falls into none."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of those with a known one."""
    docs = documents(spark, data_dir).withColumn("held_out", in_fold(4, 2))
    languages, table = learn_languages(docs.where("not held_out"))
    return identify(docs.select("doc_id", "text", "held_out"), languages, table).drop("text", "known_share")
