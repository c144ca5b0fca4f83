"""Document quality by Bradley-Terry ranking: good documents should beat poor ones in pairs.

The strength of a document is a weighted sum of text traits. The weights minimise the logistic
loss on trait differences over preference pairs (a document labelled good against one labelled
poor). A quantile of all strengths, the one that parts the labels best, becomes the threshold, and
strengths map to scores so that the threshold scores ``THRESHOLD``.

Every labelled document takes part. They are dealt into blocks, pairs are made inside a block, and each
step of the fit adds up what the blocks contribute; only these sums reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.session import cut_lineage

THRESHOLD = 0.7
BLOCK_ROWS = 5_000
BLOCK_PAIRS = 40_000
LEAST_RARER = 50  # documents of the rarer label in a block; if there are fewer, some are in several blocks
# groups of characters whose share in a text tells prose from markup and noise
CHARACTERS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r", "|", "!", "*", "$", "%", "&", "#", "<>{}[]=/;_~^",
              ".", ",", "\"'()-:?"]


def text_traits(text: str) -> list[float]:
    """Traits of one whole text; an empty text has zeros but for the emptiness flag."""
    raw = text.encode()
    words = text.split()
    if not words:
        return [0.0] * (2 * len(CHARACTERS) + 10) + [1.0]
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    shares = [float(counts[list(group.encode())].sum()) / len(raw) for group in CHARACTERS]
    n = len(words)
    repeats = sum(map(str.__eq__, words, words[1:])) / n
    lines = [line for line in text.split("\n") if line]
    distinct = len(set(words)) / n
    return ([float(s ** 0.5) for s in shares] + [min(1.0, 50 * s) for s in shares]
            + [repeats, min(1.0, 20 * repeats), distinct, min(1.0, distinct * n ** 0.25 / 3),
               1 - len(set(lines)) / max(1, len(lines)), np.log1p(n) / 10, float(n < 20), float(n < 6),
               min(3.0, len(text) / n / 10), len(lines) / n, 0.0])


@dataclass(frozen=True)
class QualityModel:
    """Trait weights, the threshold on their sum, and the scale of the score."""

    weights: np.ndarray
    cut: float
    spread: float

    def strengths(self, texts) -> np.ndarray:
        traits = np.array([text_traits(t or "") for t in texts], float).reshape(-1, len(self.weights))
        return traits @ self.weights

    def scores(self, texts) -> np.ndarray:
        ahead = (self.strengths(texts) - self.cut) / self.spread
        return 1 / (1 + (1 - THRESHOLD) / THRESHOLD * np.exp(-np.clip(ahead, -30, 30)))


def _blocks(rows: DataFrame, good: int, poor: int) -> DataFrame:
    """(``good``, ``poor``): packed traits of the documents of each label, in blocks of about ``BLOCK_ROWS``."""
    blocks = -(-(good + poor) // BLOCK_ROWS)
    copies = min(blocks, -(-LEAST_RARER * blocks // min(good, poor)))
    dealt = rows.withColumn("order", F.xxhash64(*rows.columns)).withColumn("copy", F.explode(F.sequence(
        F.lit(0), F.when(F.col("label") == int(good < poor), copies - 1).otherwise(0))))

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["order", "copy"])
        return pd.DataFrame([[np.array(block["traits"][block["label"] == label].tolist(), float).tobytes() for label in (1, 0)]],
                            columns=["good", "poor"])

    return (dealt.select("label", "traits", "order", "copy", F.pmod(F.col("order") % blocks + F.col("copy"), F.lit(blocks)).alias("block"))
            .groupBy("block").applyInPandas(pack, "good binary, poor binary"))


def fit_pairs(blocks: DataFrame, width: int, ridge: float = 3.0, seed: int = 11) -> np.ndarray:
    """Weights of the traits, from pairs in which each document of a block occurs."""
    weights = np.zeros(width)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, used = np.zeros((width, width + 1)), 0
        for batch in batches:
            for packed in batch[["good", "poor"]].itertuples(index=False, name=None):
                good, poor = (np.frombuffer(side).reshape(-1, width) for side in packed)
                if not len(good) or not len(poor):
                    continue
                rng, pairs = np.random.default_rng(seed), max(BLOCK_PAIRS, len(good), len(poor))
                ahead = good[np.arange(pairs) % len(good)] - poor[rng.permutation(pairs) % len(poor)]
                wins = 1 / (1 + np.exp(-np.clip(ahead @ weights, -30, 30)))
                total += np.column_stack([(ahead * (wins * (1 - wins))[:, None]).T @ ahead, ahead.T @ (1 - wins)])
                used += 1
        yield pd.DataFrame({"sums": [total.tobytes()], "used": [used]})

    for _ in range(15):  # Newton steps on the convex logistic loss
        parts = blocks.mapInPandas(sums, "sums binary, used long").collect()
        total = sum(np.frombuffer(p["sums"]).reshape(width, -1) for p in parts) / max(1, sum(p["used"] for p in parts))
        step = np.linalg.solve(total[:, :-1] + ridge * np.eye(width), total[:, -1] - ridge * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def best_cut(strengths: DataFrame) -> tuple[float, float]:
    """The quantile of ``strength`` that parts the labels best, and the deviation of all strengths."""
    found = strengths.agg(F.percentile_approx("strength", np.linspace(0.002, 0.998, 499).tolist(), 10_000),
                          F.stddev_pop("strength")).first()
    cuts = np.unique(found[0])
    cuts = (cuts[1:] + cuts[:-1]) / 2 if len(cuts) > 1 else cuts  # between documents, not at one
    reached = F.pandas_udf(lambda s: pd.Series(np.searchsorted(cuts, s, "right")), "long")
    counts = np.zeros((2, len(cuts) + 1))
    for label, cut, many in strengths.groupBy("label", reached("strength").alias("cut")).count().collect():
        counts[label, cut] = many
    below = np.cumsum(counts, axis=1)[:, :-1] / counts.sum(axis=1, keepdims=True)
    return float(cuts[np.argmax(below[0] - below[1])]), float(found[1])


def traits(text: Column) -> Column:
    """Traits of a text column; null counts as empty."""
    return F.pandas_udf(lambda t: pd.Series([[float(x) for x in text_traits(one or "")] for one in t]), "array<double>")(text)


def fit_traits(rows: DataFrame) -> QualityModel:
    """Fit on all ``rows`` (``label`` 0 or 1, ``traits``; other columns only spread copies over the blocks).

    With a single label, every score is neutral.
    """
    rows, width = cut_lineage(rows), len(text_traits(""))
    many = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    good, poor = many.get(1, 0), many.get(0, 0)
    if not good or not poor:
        return QualityModel(np.zeros(width), 0.0 if good or not poor else 1.0, 1.0)
    weights = fit_pairs(cut_lineage(_blocks(rows, good, poor)), width)
    strength = F.pandas_udf(lambda t: pd.Series(np.array(t.tolist(), float).reshape(-1, width) @ weights), "double")
    cut, deviation = best_cut(cut_lineage(rows.select("label", strength("traits").alias("strength"))))
    return QualityModel(weights, cut, max(deviation, 1e-9) / 2)


def fit_quality(rows: DataFrame) -> QualityModel:
    """Fit on all ``rows`` with columns ``text`` and ``label``."""
    return fit_traits(rows.withColumn("traits", traits(F.col("text"))).drop("text"))


def quality_score(model: QualityModel, text: Column) -> Column:
    """Score from 0 to 1 of a text column; null counts as empty. ``THRESHOLD`` parts good from poor."""
    return F.pandas_udf(lambda t: pd.Series(model.scores(t), dtype="float64"), "double")(text)
