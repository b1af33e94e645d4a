"""Token counts with a cache keyed by text and tokenizer, so that no text is encoded twice.

The cache is a Parquet folder of (tokenizer, text_digest, n_tokens). A run joins
the digests of its texts to it, encodes each distinct text that is missing once,
and appends the new counts. Texts enter the digest with null as empty and
otherwise unchanged, since any other change could alter the count; the
tokenizer enters by the digest of its file.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velograph.llm.bpe import tokenizer_path
from velograph.llm.frames import documents
from velograph.session import path_exists, scratch_path

TOKENIZER_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
CHUNK_ROWS = 200
CACHE_SCHEMA = "tokenizer string, text_digest binary, n_tokens long"


@lru_cache(maxsize=2)
def _load(path: str):
    """A function from texts to token counts."""
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def tokenizer_version(path: str) -> str:
    with open(path, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()


def count_tokens(docs: DataFrame, path: str, cache: str) -> DataFrame:
    """``docs`` with n_tokens, the number of tokens of each whole text under the tokenizer file at ``path``.

    ``cache`` is a folder that all executors reach; it is made if it doesn't
    exist, and only added to. Two runs at once may both add a count; readers
    take one. Null and empty texts have the tokens of ''. Columns of ``docs``
    named n_tokens or text_digest are replaced.
    """
    spark, version = docs.sparkSession, tokenizer_version(path)
    docs = docs.drop("n_tokens", "text_digest").withColumn("text_digest", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)))

    def stored() -> DataFrame:
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache) if path_exists(spark, cache) else spark.createDataFrame([], CACHE_SCHEMA)
        return rows.where(F.col("tokenizer") == version).groupBy("text_digest").agg(F.max("n_tokens").alias("n_tokens"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _load(path)
        for batch in batches:
            for i in range(0, len(batch), CHUNK_ROWS):
                part = batch.iloc[i : i + CHUNK_ROWS]
                yield pd.DataFrame({"tokenizer": version, "text_digest": part["text_digest"], "n_tokens": counter(part["text"].tolist())})

    texts = docs.select("text_digest", F.coalesce("text", F.lit("")).alias("text"))
    # Copies of a text are dropped before the shuffle too, so one that is copied often doesn't flood a task.
    missing = texts.join(stored(), "text_digest", "left_anti").dropDuplicates(["text_digest"])
    missing.mapInPandas(count, CACHE_SCHEMA).write.mode("append").parquet(cache)
    return docs.join(stored(), "text_digest", "left").drop("text_digest")


def document_token_counts(spark: SparkSession, data_dir: str, path: str | None = None, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit. Without ``cache``, a new one is made."""
    docs = documents(spark, data_dir)
    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    counted = count_tokens(sized, path or tokenizer_path(TOKENIZER_FILE), cache or scratch_path(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
