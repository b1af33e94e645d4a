"""Byte-level BPE encoding and decoding, with long texts encoded in parallel pieces.

Short texts are encoded as they are. A long text is cut into pieces that any
task can encode, and the pieces are joined pairwise, as in a tree. At each join
the tokens around the cut may differ from those of the uncut text, so a window
around it is encoded again. It grows until its outer tokens are the ones
already there on both sides; from there on the cut has no influence. This holds
since a sequence of BPE tokens is the encoding of its text exactly if every two
neighbours are the encoding of theirs.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velograph.llm.frames import documents

TOKENIZER_FILE = "byte_bpe_50k.json"
# How byte-level BPE splits a text before merging: contractions, then runs of letters, digits, symbols and spaces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts of more characters are cut into pieces of this size.
PIECE_CHARS = 32_768
# Tokens on each side of a join that are encoded again at first; more than any special token has characters.
FIRST_WINDOW = 32
# Outer tokens of a window that must be the ones already there.
AGREEING = 4


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_characters() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write for the 256 bytes."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def _load(path: str):
    """The encoder for a byte-level BPE file of the tokenizers library, and the bytes of each of its tokens.

    tiktoken gives the same tokens several times faster, provided that ids
    follow the order of merges; other files are refused.
    """
    import tiktoken

    with open(path, encoding="utf-8") as f:
        file = json.load(f)
    vocabulary, merges = file["model"]["vocab"], file["model"]["merges"]
    special = {t["content"]: t["id"] for t in file["added_tokens"]}
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
    if file["pre_tokenizer"]["type"] != "ByteLevel" or merged != list(range(256, 256 + len(merges))):
        raise ValueError(f"{path} is not a byte-level BPE file with ids in the order of its merges")
    to_byte = _byte_characters()
    ranks = {bytes(map(to_byte.get, token)): i for token, i in vocabulary.items() if token not in special}
    encoding = tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    sizes = np.zeros(encoding.n_vocab, dtype=np.int64)
    for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
        sizes[i] = len(token)
    return encoding, sizes


def encode_texts(texts: list[str], path: str) -> list[np.ndarray]:
    encoding, _ = _load(path)
    return [np.array(encoding.encode(t, allowed_special="all"), dtype=np.int32) for t in texts]


def join_encodings(left: tuple[bytes, np.ndarray], right: tuple[bytes, np.ndarray], path: str) -> tuple[bytes, np.ndarray]:
    """The text and tokens of two neighbouring pieces, each given as its UTF-8 text and its tokens."""
    (a, a_ids), (b, b_ids) = left, right
    if not len(a) or not len(b):
        return a + b, np.concatenate([a_ids, b_ids])
    _, sizes = _load(path)
    a_starts = np.concatenate([[0], np.cumsum(sizes[a_ids])])
    b_starts = np.concatenate([[0], np.cumsum(sizes[b_ids])])
    inside = lambda text, at: 0 < at < len(text) and text[at] & 0xC0 == 0x80  # within a character
    window = FIRST_WINDOW
    while True:
        i, j = max(0, len(a_ids) - window), min(len(b_ids), window)
        while inside(a, a_starts[i]):
            i -= 1
        while inside(b, b_starts[j]):
            j += 1
        middle = encode_texts([(a[a_starts[i] :] + b[: b_starts[j]]).decode()], path)[0]
        if (i == 0 or np.array_equal(middle[:AGREEING], a_ids[i : i + AGREEING])) and (
            j == len(b_ids) or np.array_equal(middle[-AGREEING:], b_ids[j - AGREEING : j])
        ):
            return a + b, np.concatenate([a_ids[:i], middle, b_ids[j:]])
        window *= 2


def join_tree(pieces: list[tuple[bytes, np.ndarray]], path: str) -> np.ndarray:
    """Tokens of the whole text from its encoded pieces, joined in pairs until one is left."""
    while len(pieces) > 1:
        pairs = [pieces[i : i + 2] for i in range(0, len(pieces), 2)]
        pieces = [join_encodings(*p, path) if len(p) == 2 else p[0] for p in pairs]
    return pieces[0][1]


def token_lists(arrays: list[np.ndarray]) -> pa.ListArray:
    """Tokens as Arrow lists. Pandas would have each token as a Python object on the way, at many times the memory."""
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *arrays]), pa.int32()))


def _encoder(path: str):
    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield token_lists(encode_texts(texts.to_pylist(), path))

    return encode


def encode(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with ``ids``, the tokens of each whole text as the tokenizers library gives them for
    the file at ``path``.

    Special strings in a text become special tokens, as is the library's
    default; no others are added. Null and empty texts have no tokens. ``path``
    must exist on every executor. Columns of ``docs`` named ids, row_key, piece
    or piece_text are replaced.
    """
    docs = docs.drop("ids", "row_key", "piece", "piece_text")
    text, encoder = F.coalesce(F.col("text"), F.lit("")), _encoder(path)
    short = docs.where(F.length(text) <= PIECE_CHARS).withColumn("ids", encoder(text))

    long = docs.where(F.length(text) > PIECE_CHARS).withColumn("row_key", F.monotonically_increasing_id())
    numbers = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / PIECE_CHARS).cast("int"))
    pieces = long.select("row_key", "text", F.explode(numbers).alias("piece")).select(
        "row_key", "piece", F.substring("text", F.col("piece") * PIECE_CHARS + 1, F.lit(PIECE_CHARS)).alias("piece_text")
    )
    encoded = pieces.repartition("row_key", "piece").withColumn("ids", encoder("piece_text"))

    def whole(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("piece")
        parts = [(t.encode(), np.asarray(i, dtype=np.int32)) for t, i in zip(group["piece_text"], group["ids"])]
        return pd.DataFrame({"row_key": group["row_key"].iloc[:1].to_numpy(), "ids": [join_tree(parts, path)]})

    joined = encoded.groupBy("row_key").applyInPandas(whole, "row_key long, ids array<int>")
    return short.unionByName(long.join(joined, "row_key").drop("row_key"))


def decode(ids: Column, path: str) -> Column:
    """The text of each array of tokens, special tokens included; null gives null."""

    @F.arrow_udf("string")
    def decoder(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding, _ = _load(path)
        for lists in batches:
            yield pa.array([encoding.decode(i.values.to_pylist()) if i.is_valid else None for i in lists], pa.string())

    return decoder(ids)


def document_tokens(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its tokens and of the text they decode to."""
    path = path or tokenizer_path(TOKENIZER_FILE)
    encoded = encode(documents(spark, data_dir).select("doc_id", "text"), path).drop("text")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), path), 256).alias("decoded_sha256"),
    )
