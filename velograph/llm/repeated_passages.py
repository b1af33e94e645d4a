"""Removal of passages that stand earlier in the corpus already, word for word.

A window is a run of words of fixed length. Counting every window of a corpus
would move many times its size, so lengths double: a short part is looked for
first, and only windows whose part is repeated are looked at with a part twice
as long, until the part is the window itself or no window is left.

The part that stands for a window is the one with the least hash among all parts
inside it, so equal windows choose equal parts. Neighbouring windows mostly
choose the same one and form a run. Runs are compared with all words that their
windows cover. If all runs around a part are equal, they are settled: the first
one stays and the others are repeats. Only where they differ, at the edges of a
repeated passage, do the windows of each first run go on to the next length.

Runs are paired by hash. Equal ones are reduced to the first in every task's
chunks before rows are exchanged, so a passage that very many documents share doesn't
gather its copies anywhere. Each document then learns which of its runs were
first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velograph.llm.frames import documents, saved
from velograph.llm.text_hashes import range_hasher, word_hashes

# In a large corpus shorter parts are often repeated by chance.
SHORTEST_PART = 8
# Words handled at a time while a task looks for runs.
CHUNK_WORDS = 1 << 19
# Broadcast the spans to remove up to this size, as measured; larger ones are joined by shuffling.
BROADCAST_BYTES = 32 << 20
# A piece is told by its document, those without an id last, and its first word.
DOCUMENT = ["no_id", "doc_id", "text_key"]
PIECE = [*DOCUMENT, "at"]
SPANS = "array<struct<start int, end int>>"


def part_lengths(window: int) -> list[int]:
    lengths = [window]
    while lengths[0] >= 2 * SHORTEST_PART:
        lengths.insert(0, lengths[0] // 2)
    return lengths


def least_parts(parts: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` parts, the place of the least; of equal ones the first."""
    at, covered = np.arange(len(parts)), 1
    while covered < width:
        step = min(covered, width - covered)
        left, right = at[:-step], at[step:]
        at = np.where(parts[right] < parts[left], right, left)
        covered += step
    return at


def runs(words: np.ndarray, of: np.ndarray, window: int, part: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share their least part: first window, last window, part's hash, hash of all words covered.

    ``of`` numbers the piece of each word; no window reaches over two pieces.
    """
    if len(words) < window:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 2
    hashed = range_hasher(words)
    places = np.arange(len(words) - part + 1)
    parts = hashed(places, places + part)
    chosen = least_parts(parts, window - part + 1)
    chosen[of[: len(chosen)] != of[window - 1 :]] = -1
    changes = np.flatnonzero(np.diff(chosen, prepend=-1, append=-1))
    first, last = changes[:-1], changes[1:] - 1
    inside = chosen[first] >= 0
    first, last = first[inside], last[inside]
    return first, last, parts[chosen[first]], hashed(first, last + window)


def _words(content: str | np.ndarray | None) -> np.ndarray:
    """Hashes of the words of a text, or of a piece that holds them already."""
    return np.asarray(content).view(np.uint64) if isinstance(content, np.ndarray) else word_hashes(content, fold=False)


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[np.ndarray]]]:
    """Pieces with their words, some ``CHUNK_WORDS`` at a time."""
    for batch in batches:
        start, held, size = 0, [], 0
        for i, content in enumerate(batch["content"], 1):
            held.append(_words(content))
            size += len(held[-1])
            if size > CHUNK_WORDS or i == len(batch):
                yield batch[PIECE].iloc[start:i].reset_index(drop=True), held
                start, held, size = i, [], 0


def _run_finder(window: int, part: int):
    """For mapInPandas: a piece and its content -> the piece, its runs, and those that are the first of their kind in a chunk."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pieces, words in _chunks(batches):
            sizes = np.array([len(w) for w in words])
            first, last, parts, covered = runs(np.concatenate(words), of := np.repeat(np.arange(len(words)), sizes), window, part)
            piece = of[first]
            begins = (np.cumsum(sizes) - sizes)[piece]
            order = np.empty(len(pieces), np.int64)
            order[pieces.sort_values(PIECE).index] = np.arange(len(pieces))
            found = pd.DataFrame({"piece": piece, "order": order[piece], "starts": (first - begins).astype(np.int32), "lasts": (last - begins).astype(np.int32)})
            found["parts"], found["covered"] = parts.view(np.int64), covered.view(np.int64)
            leading = found.sort_values(["order", "starts"], kind="stable").drop_duplicates(["parts", "covered"]).sort_index()

            def dealt(rows: pd.DataFrame, name: str) -> list[np.ndarray]:
                return np.split(rows[name].to_numpy(), np.searchsorted(rows["piece"].to_numpy(), np.arange(1, len(pieces))))

            yield pieces.assign(
                firsts=dealt(found, "starts"), lasts=dealt(found, "lasts"),
                starts=dealt(leading, "starts"), parts=dealt(leading, "parts"), covered=dealt(leading, "covered"),
            )

    return find


def _settler(window: int):
    """For mapInPandas: a piece's runs and its leading ones -> spans of repeated words, and windows still open."""

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            repeated, opened = [], []
            for at, firsts, lasts, leading in zip(batch["at"], batch["firsts"], batch["lasts"], batch["leading"]):
                held = {r["start"]: r["open"] for r in leading} if leading is not None else {}
                state = np.array([held.get(f, 2) for f in firsts.tolist()], dtype=np.int8)
                repeated.append(_joined(at + firsts[state == 2], at + lasts[state == 2] + window))
                opened.append(_joined(firsts[state == 1], lasts[state == 1] + 1))
            yield batch[PIECE].assign(repeated=repeated, opened=opened)

    return settle


def _joined(starts: np.ndarray, ends: np.ndarray) -> list[dict]:
    """Ordered spans, with those that touch or overlap made one."""
    if not len(starts):
        return []
    apart = np.flatnonzero(starts[1:] > ends[:-1])
    return [{"start": int(s), "end": int(e)} for s, e in zip(starts[np.append(0, apart + 1)], ends[np.append(apart, len(ends) - 1)])]


def _cutter(window: int):
    """For mapInPandas: a piece, its content and open windows -> a smaller piece for each run of open windows."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for *document, at, content, opened in zip(*[batch[c] for c in (*PIECE, "content", "opened")]):
                words = _words(content).view(np.int64)
                rows += [(*document, at + o["start"], words[o["start"] : o["end"] + window - 1]) for o in opened]
            yield pd.DataFrame(rows, columns=[*PIECE, "content"])

    return cut


def _document(docs: DataFrame) -> list:
    """The columns that tell a document."""
    no_id = F.lit("0").cast(docs.schema["doc_id"].dataType)
    return [F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", no_id).alias("doc_id"), F.xxhash64("text").alias("text_key")]


def _leading(found: DataFrame) -> DataFrame:
    """For each piece its runs that are the corpus's first of their kind: start, and open = 1 if others differ around the same part."""
    flat = found.select(*PIECE, F.inline(F.arrays_zip("starts", "parts", "covered")))
    place = F.struct(*DOCUMENT, (F.col("at") + F.col("starts")).alias("word"), "at")
    firsts = flat.repartition("parts").groupBy("parts", "covered").agg(F.min(place).alias("p"))
    around = Window.partitionBy("parts").orderBy("covered")
    differ = F.lag("covered").over(around).isNotNull() | F.lead("covered").over(around).isNotNull()
    rows = firsts.select(*[f"p.{c}" for c in PIECE], F.struct((F.col("p.word") - F.col("p.at")).alias("start"), differ.cast("int").alias("open")).alias("run"))
    return rows.groupBy(*PIECE).agg(F.collect_list("run").alias("leading"))


def repeated_spans(docs: DataFrame, window: int = 20) -> DataFrame:
    """Words covered by a window that starts earlier already: no_id, doc_id, text_key (of the text), spans of word numbers."""
    piece = f"no_id boolean, doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long, at int"
    source = docs.select(*_document(docs), F.lit(0).alias("at"), F.col("text").alias("content"))
    levels = []
    for part in part_lengths(window):
        arrays = "firsts array<int>, lasts array<int>, starts array<int>, parts array<long>, covered array<long>"
        found = saved(source.mapInPandas(_run_finder(window, part), f"{piece}, {arrays}").where("size(firsts) > 0"), f"runs-{part}")
        both = found.drop("starts", "parts", "covered").join(_leading(found), PIECE, "left")
        settled = saved(both.mapInPandas(_settler(window), f"{piece}, repeated {SPANS}, opened {SPANS}"), f"settled-{part}")
        levels.append(settled.where("size(repeated) > 0").select(*DOCUMENT, "repeated"))
        opened = settled.where("size(opened) > 0").select(*PIECE, "opened").distinct()
        if opened.isEmpty():
            break
        pieces = source.join(_small(opened, "opened"), PIECE)
        source = saved(pieces.mapInPandas(_cutter(window), f"{piece}, content array<long>"), f"pieces-{part}")
    spans = levels[0]
    for level in levels[1:]:
        spans = spans.unionByName(level)
    return spans.groupBy(*DOCUMENT).agg(F.array_distinct(F.flatten(F.collect_list("repeated"))).alias("spans"))


def _small(df: DataFrame, spans: str) -> DataFrame:
    """``df`` marked for broadcast if its rows, as measured, are small enough."""
    size = df.agg(F.sum(F.size(spans) * 24 + 64)).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def without_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """``docs`` (doc_id, text) with n_words, n_removed and kept_text, the words left, joined by single spaces.

    A word goes if a window of ``window`` words that covers it also starts
    earlier: in a document with a smaller doc_id, or earlier in the same one.
    Windows are judged on the texts as given. Words are runs without ASCII white
    space; a null or blank text has none, and one shorter than a window keeps all.

    Rows equal in doc_id and text are one document, and all get its result.
    Different texts under one doc_id, or under none, are different documents;
    those without an id come last. Columns with the names of new ones are replaced.
    """
    docs = docs.drop("n_words", "n_removed", "kept_text")
    spans = saved(repeated_spans(docs.select("doc_id", "text"), window), "repeated-spans")
    spans = _small(spans, "spans").select(F.struct(*DOCUMENT).alias("_of"), F.col("spans").alias("_spans"))

    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def keep(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, removed in zip(texts, spans):
            words = (text or "").encode("utf-8", "surrogatepass").split()
            n = len(words)
            if removed is not None:
                gone = np.zeros(n + 1, dtype=np.int64)
                for span in removed:
                    gone[span["start"]] += 1
                    gone[span["end"]] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(gone)[:n] == 0)]
            rows.append((n, n - len(words), b" ".join(words).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])

    keyed = docs.withColumn("_of", F.struct(*_document(docs)))
    return keyed.join(spans, "_of", "left").withColumn("_kept", keep("text", "_spans")).select(*docs.columns, "_kept.*")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document are repeats of 20 words or more, and the digest of what is left."""
    found = without_repeats(documents(spark, data_dir).select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
