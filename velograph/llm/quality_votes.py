"""Document quality by nearest labelled neighbours in a latent semantic space.

The terms of a text are its words and its shapes: letters, capitals, digits,
symbols and breaks in short runs, and words that repeat the one before. Words
tell what a text is about, shapes tell noise whose words nobody has seen. A
truncated singular value decomposition of labelled texts turns the weighted
counts into short vectors. Every document is compared with every labelled vector, one block
of documents at a time, and the nearest labels vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velograph.llm.frames import documents
from velograph.llm.languages import in_fold
from velograph.llm.text_hashes import PIECE_BYTES, word_hashes
from velograph.sources.tables import read_table

# At most this many labelled documents are compared with, the ones with the smallest id hashes.
MAX_LABELLED = 2_000
LATENT_SIZE = 64
NEIGHBOURS = 25
BLOCK_ROWS = 500
GOOD_FROM = 0.3
# Shapes of single bytes: space, line break, lower-case or non-ASCII letter, capital, digit, common marks, others by value.
N_SHAPES = 16
SHAPE_RUN = 3
# Words are counted by this many of their hash's leading bits.
WORD_BITS = 12
N_WORDS = 1 << WORD_BITS
N_FEATURES = N_WORDS + N_SHAPES**SHAPE_RUN + 2


def _shape_table() -> bytes:
    groups = [" \t\r", "\n", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:'\"-()?", "!", "|", "#", "*", "$%", "&", "<>", "=_/\\", "@"]
    table = bytearray([15] * 128 + [2] * 128)
    for shape, characters in enumerate(groups):
        for c in characters:
            table[ord(c)] = shape
    return bytes(table)


SHAPES = _shape_table()


def term_counts(text: str | None) -> np.ndarray:
    """How often each word and each run of three shapes occurs, then the numbers of repeating and other words."""
    data = (text or "").encode("utf-8", "replace")
    counts = np.zeros(N_FEATURES, np.float32)
    for at in range(0, len(data), PIECE_BYTES):
        s = np.frombuffer(data[at : at + PIECE_BYTES + SHAPE_RUN - 1].translate(SHAPES), np.uint8).astype(np.int64)
        if len(s) >= SHAPE_RUN:
            runs = (s[:-2] * N_SHAPES + s[1:-1]) * N_SHAPES + s[2:]
            counts[N_WORDS:-2] += np.bincount(runs, minlength=N_SHAPES**SHAPE_RUN)
    words = word_hashes(text)
    counts[:N_WORDS] = np.bincount((words >> np.uint64(64 - WORD_BITS)).astype(np.int64), minlength=N_WORDS)
    repeats = np.count_nonzero(words[1:] == words[:-1]) if len(words) else 0
    counts[-2:] = repeats, len(words) - repeats
    return counts


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(1e-12, np.linalg.norm(vectors, axis=1, keepdims=True))


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Relative frequencies on a root scale, weighted by rarity; words weigh as much as shapes with repetition."""
    share = np.empty_like(counts)
    for kind in (slice(N_WORDS), slice(N_WORDS, -2), slice(-2, None)):
        share[:, kind] = np.sqrt(counts[:, kind] / np.maximum(1, counts[:, kind].sum(axis=1, keepdims=True)))
    share *= idf
    return np.hstack([_unit(share[:, :N_WORDS]), _unit(share[:, N_WORDS:])])


def _count_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For mapInPandas: quality, text -> quality, used features and their counts."""
    for batch in batches:
        rows = [term_counts(t) for t in batch["text"]]
        used = [np.flatnonzero(r) for r in rows]
        yield pd.DataFrame({"quality": batch["quality"].to_numpy(), "features": used, "counts": [r[u] for r, u in zip(rows, used)]})


def _fit(sample: pd.DataFrame) -> pd.DataFrame:
    """For applyInPandas: the counted texts -> one row with the model's arrays as bytes."""
    counts = np.zeros((len(sample), N_FEATURES), np.float32)
    for row, features, n in zip(counts, sample["features"], sample["counts"]):
        row[features] = n
    idf = np.log1p(len(sample) / (1 + np.count_nonzero(counts, axis=0))).astype(np.float32)
    weighted = _weighted(counts, idf)
    # The products of all texts with each other give the same axes as the far wider table of terms.
    strength, mix = np.linalg.eigh((weighted @ weighted.T).astype(np.float64))
    kept = np.flatnonzero(strength > 1e-6 * strength[-1])[-LATENT_SIZE:]
    axes = (weighted.T @ (mix[:, kept] / np.sqrt(strength[kept]))).astype(np.float32)
    model = {"idf": idf, "axes": axes, "vectors": _unit(weighted @ axes), "labels": sample["quality"].to_numpy(dtype=float)}
    return pd.DataFrame({name: [array.tobytes()] for name, array in model.items()})


def learn_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> dict:
    """A model from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, quality 0 or 1) marks.

    Fitted in one task from at most ``max_labelled`` labels, drawn by the hash
    of their id; the driver gets only the finished model, a few megabytes. Null
    labels are skipped; of several labels for a document the lowest counts.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").dropDuplicates(["doc_id"])
    sample = texts.select("quality", "text").mapInPandas(_count_texts, "quality int, features array<long>, counts array<double>")
    fitted = sample.groupBy().applyInPandas(_fit, "idf binary, axes binary, vectors binary, labels binary").first()
    if fitted is None:
        return {}
    model = {name: np.frombuffer(fitted[name], np.float32) for name in ("idf", "axes", "vectors")}
    model["labels"] = np.frombuffer(fitted["labels"], np.float64)
    model["vectors"] = model["vectors"].reshape(len(model["labels"]), -1)
    model["axes"] = model["axes"].reshape(-1, model["vectors"].shape[1])
    return model


def vote(counts: np.ndarray, model: dict) -> np.ndarray:
    """Similarity-weighted share of good labels among each row's nearest labelled neighbours."""
    near = _unit(_weighted(counts, model["idf"]) @ model["axes"]) @ model["vectors"].T
    k = min(NEIGHBOURS, near.shape[1])
    top = np.argpartition(-near, k - 1, axis=1)[:, :k]
    # Cosines of like texts are all close to 1; a high power tells them apart.
    weight = np.maximum(1e-12, np.take_along_axis(near, top, axis=1)) ** 32 + 1e-12
    return np.clip((weight * model["labels"][top]).sum(axis=1) / weight.sum(axis=1), 0.0, 1.0)


def score_quality(docs: DataFrame, model: dict) -> DataFrame:
    """``docs`` with score (0 to 1, higher: likelier good) and predicted (1 from a score of 0.3).

    Null and empty texts are scored like any text. Without labels every score
    is 0.5. Clashing columns of ``docs`` are replaced.
    """
    docs = docs.drop("score", "predicted")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the number of labelled rows

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not shared.value:
            return pd.Series(0.5, index=texts.index)
        blocks = [texts.iloc[i : i + BLOCK_ROWS] for i in range(0, len(texts), BLOCK_ROWS)]
        return pd.Series(np.concatenate([vote(np.array([term_counts(t) for t in b]), shared.value) for b in blocks] or [np.empty(0)]))

    return docs.withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learnt from four fifths of the labels."""
    docs = documents(spark, data_dir).select("doc_id", "text", in_fold(5, 0).alias("held_out"))
    labels = read_table(spark, data_dir, "labels").where(~in_fold(5, 0))
    return score_quality(docs, learn_quality(docs, labels)).drop("text")
