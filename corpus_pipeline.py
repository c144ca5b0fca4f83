"""Prepare a training corpus: reject poor documents, keep one of each near-duplicate group, remove
secrets, mix the sources, and pack the result into sequences.

Each stage takes the documents that the one before kept, as reread from Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.llm import jaccard, mixing, packing, quality, queries, secret_scan
from linepulse.session import fresh_dir


def _slices(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def reject_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model, fitted on the folder's labels, scores at its threshold or above."""
    score = quality.quality_score(queries.quality_model(spark, folder), F.col("text"))
    return docs.withColumn("__score", score).where(F.col("__score") >= quality.THRESHOLD).drop("__score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose 5-word shingles agree to 75 % or more."""
    return jaccard.keep_one_of_each(docs, fragments=2 * _slices(spark))


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and ``n_chars`` corrected where that changed a text."""
    cleaned = docs.withColumn("__clean", secret_scan.redact_secrets(F.col("text")))
    changed = ~F.col("text").eqNullSafe(F.col("__clean"))
    kind = dict(docs.dtypes)["n_chars"]
    return (cleaned.withColumn("n_chars", F.when(changed, F.length("__clean").cast(kind)).otherwise(F.col("n_chars")))
            .withColumn("text", F.col("__clean")).select(*docs.columns))


def mix_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix of the sources by weight: a document occurs as often as the mix takes it."""
    mixed = mixing.mix_sources(docs, mixing.word_count(F.col("text")), ranges=_slices(spark))
    return mixing.apply_mix(mixed).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of 4,096 ids, one row for each piece of a document."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", reject_poor),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("mix", mix_by_weight),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; each result is written to the shared folder
    and read again."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
