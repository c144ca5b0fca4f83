"""Labelled rows for fitting: all of them, or a bounded sample for small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _labels(labels: DataFrame, label: str, usable: Column, key: str) -> DataFrame:
    return (labels.where(usable & F.col(label).isNotNull() & F.col(key).isNotNull())
            .groupBy(F.col(key).alias("__key")).agg(F.max(F.col(label).cast("int")).alias("label")))


def all_labelled(rows: DataFrame, labels: DataFrame, label: str, usable: Column, key: str = "doc_id") -> DataFrame:
    """``rows`` that have a label, with it as 0 or 1 in ``label``.

    Null labels and keys are left out, and so are labels where ``usable`` (over the columns of
    ``labels``) doesn't hold.
    """
    marks = _labels(labels, label, usable, key).withColumnRenamed("__key", key)
    return rows.join(marks, key)


def labelled_sample(rows: DataFrame, labels: DataFrame, label: str, usable: Column, limit: int,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``text``, ``label`` as 0 or 1) of at most ``limit`` labelled keys, picked by a hash of the key.

    Null labels and keys are left out, and so are labels where ``usable`` (over the columns of
    ``labels``) doesn't hold. A key that several rows have gives its least text only, so ``limit``
    bounds the rows of the sample as well as what is broadcast.
    """
    picked = _labels(labels, label, usable, key).orderBy(F.xxhash64("__key"), "__key").limit(limit)
    return (rows.select(F.col(key).alias("__key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
            .join(F.broadcast(picked), "__key").groupBy("__key", "label").agg(F.min("text").alias("text"))
            .select("text", "label"))
