"""Jobs that apply the corpus operators to the whole tables of a folder, and digest their results.

Each takes a session and the folder that holds ``documents``, ``labels``, ``benchmark`` and ``embeddings``
as Parquet, and returns one row per document, piece, neighbour or component.
"""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.llm import (inner_product, jaccard, lexical_search, mixing, packing, piece_counts, quality, repeats,
                           secret_scan, sharding, toxicity, vantage, whitening)
from linepulse.llm.labelled import all_labelled, labelled_sample

FIT_ROWS = 10_000
SHARDS = 40
TOKEN_LIMIT = 4096


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _slices(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _remainder(doc_id: Column, parts: int) -> Column:
    """CRC-32 of the id as text, modulo ``parts``; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts


def _scored(documents: DataFrame, score: Column, held_out: Column) -> DataFrame:
    return (documents.select("doc_id", held_out.alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= quality.THRESHOLD).cast("int")))


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """Quality model of a folder's labels, fitted on all labelled documents that are not held out."""
    fit_on = _remainder(F.col("doc_id"), 4) != 2
    # traits are much smaller than texts, so they are what is joined with the labels
    documents = _table(spark, folder, "documents").where(fit_on).select("doc_id", quality.traits(F.col("text")).alias("traits"))
    return quality.fit_traits(all_labelled(documents, _table(spark, folder, "labels"), "quality", fit_on))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out from fitting."""
    model = quality_model(spark, folder)
    return _scored(_table(spark, folder, "documents"), quality.quality_score(model, F.col("text")),
                   _remainder(F.col("doc_id"), 4) == 2)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a third of the labels is held out from fitting."""
    documents = _table(spark, folder, "documents")
    fit_on = _remainder(F.col("doc_id"), 3) != 1
    model = toxicity.fit_toxicity(labelled_sample(documents, _table(spark, folder, "labels"), "toxic", fit_on, FIT_ROWS))
    return _scored(documents, toxicity.toxicity_score(model, F.col("text")), _remainder(F.col("doc_id"), 3) == 1)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of the sources, weighted 1, 2, 3 in turn, takes from each document."""
    documents = _table(spark, folder, "documents")
    mixed = mixing.mix_sources(documents, mixing.word_count(F.col("text")), ranges=_slices(spark))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def find_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per fixed pattern, all spans, and a digest of the fixed ones."""
    def digest(spans: pd.Series) -> pd.DataFrame:
        rows = []
        for found in spans:
            texts = [(s["kind"], f"{s['kind']}:{s['start']}:{s['end']}") for s in found]
            base = ",".join(t for kind, t in texts if kind != "novel")
            rows.append([sum(kind == k for kind, _ in texts) for k in ("assign", "access", "hex")]
                        + [hashlib.sha256(base.encode()).hexdigest(), ",".join(t for _, t in texts)])
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    parts = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    found = _table(spark, folder, "documents").select("doc_id", secret_scan.find_secrets(F.col("text")).alias("found"))
    return found.select("doc_id", F.pandas_udf(digest, parts)("found").alias("d")).select("doc_id", "d.*")


def pack_corpus(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Pieces of all documents in sequences of 4,096 tokens. The folder of tokenizer files comes from
    TOKENIZER_DIR unless given."""
    tokenizer = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer, with_ids=False)


def search_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest inner products of every 20th vector with all others, on a grid of 1/64."""
    return inner_product.search_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20, scale=64.0)


def search_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every 100th vector."""
    return vantage.search_nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, 10)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document by its id, its place there, and its shard once one more is appended."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    rows = sharding.with_shards(rows, "doc_id", SHARDS)
    rows = sharding.with_shards(rows, "doc_id", SHARDS + 1, into="grown_shard")
    return (sharding.with_slots(rows, ["doc_id"], _slices(spark)).withColumn("law", F.lit("key"))
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document, by 5-word shingles at a similarity of 0.75."""
    return jaccard.near_duplicates(_table(spark, folder, "documents"), fragments=2 * _slices(spark))


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    digest = ("n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
              F.sha2("kept", 256).alias("kept_sha256"))
    return repeats.remove_repeats(_table(spark, folder, "documents"), fragments=2 * _slices(spark), columns=digest)


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates of every vector along the four main directions, each with variance 1."""
    return whitening.whiten(_table(spark, folder, "embeddings"), 4)


def count_document_tokens(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4,096. The folder of tokenizer files
    comes from TOKENIZER_DIR unless given."""
    model = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = piece_counts.count_tokens(_table(spark, folder, "documents"), model)
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def search_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that match each benchmark item best by their words."""
    return lexical_search.search_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), 10)
