"""From raw documents to tokens for training: each stage filters or encodes what the one before it kept.

Every stage takes the documents left so far and returns them with the columns
of the documents table; the last returns tokens. Between stages the documents
are written as Parquet, so a lost executor never reaches back past one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velograph.llm.bpe import TOKENIZER_FILE, encode, tokenizer_path
from velograph.llm.decontamination import contamination
from velograph.llm.frames import documents, saved
from velograph.llm.languages import identify, learn_languages
from velograph.llm.near_duplicates import one_of_each
from velograph.llm.quality_votes import learn_quality, score_quality
from velograph.sources.tables import read_table

# A text is in no known language if the likeliest one uses less than this share of its n-grams.
MIN_KNOWN_SHARE = 0.2


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = learn_quality(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model).where("predicted = 1").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or in none of the languages learnt from ``docs``, if any were."""
    found = identify(docs, *learn_languages(docs))
    return found.where(F.col("known_share") >= MIN_KNOWN_SHARE).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates (five-word shingles, similarity of 0.8 or more)."""
    return one_of_each(docs)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark."""
    return contamination(docs, read_table(spark, data_dir, "benchmark")).where("not contaminated").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The tokens of each document: doc_id, lang, source, n_tokens, ids."""
    encoded = encode(docs.select("doc_id", "lang", "source", "text"), tokenizer_path(TOKENIZER_FILE)).drop("text")
    return encoded.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", drop_benchmarks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table of ``data_dir``."""
    docs = documents(spark, data_dir)
    for i, (name, stage) in enumerate(STAGES):
        docs = saved(stage(spark, docs, data_dir), f"stage-{i}-{name.replace(' ', '-')}")
    return docs
