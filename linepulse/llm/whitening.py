"""Whitening: coordinates of vectors along their main directions, each with variance 1.

The covariance comes from sums over all distinct vectors. Its eigenvectors are found in single precision
and then corrected in double precision by the matrix-multiplication steps of Ogita and Aishima (2018), which
square the error each time. Where eigenvalues lie too close together for these steps, the directions they
share are found by solving the problem again inside their own small space.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.llm.vectors import usable_vectors
from linepulse.session import cut_lineage


def refined_eigenvectors(matrix: np.ndarray, steps: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, in double precision."""
    size = np.abs(matrix).max() or 1.0
    scaled = matrix / size
    vectors = np.linalg.eigh(scaled.astype(np.float32))[1].astype(float)
    norm = np.linalg.norm(scaled, 2)
    for _ in range(steps):
        lack = np.eye(len(matrix)) - vectors.T @ vectors  # how far from orthonormal
        turned = vectors.T @ scaled @ vectors
        values = np.diag(turned) / (1 - np.diag(lack))
        off = turned - np.diag(values)
        # closer than this, rounding errors over the gap would undo what the steps gain
        near = max(2 * (np.linalg.norm(off, 2) + norm * np.linalg.norm(lack, 2)), 1e-7 * norm)
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > near
        change = np.where(apart, (turned + values[None, :] * lack) / np.where(apart, gaps, 1.0), lack / 2)
        vectors = vectors + vectors @ change
        # neighbours among the sorted eigenvalues that are not apart form a cluster
        order = np.argsort(values)
        ends = np.flatnonzero(np.diff(values[order]) > near) + 1
        for cluster in np.split(order, ends):
            if len(cluster) > 1:
                basis = np.linalg.qr(vectors[:, cluster])[0]
                inner = basis.T @ scaled @ basis
                middle = np.trace(inner) / len(cluster)  # what they share hides their differences
                vectors[:, cluster] = basis @ np.linalg.eigh(inner - middle * np.eye(len(cluster)))[1]
        if np.abs(change).max() < 1e-15:
            break
    vectors = vectors / np.linalg.norm(vectors, axis=0)
    values = np.einsum("ij,ij->j", vectors, scaled @ vectors)
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(matrix))])
    return values[order] * size, vectors * signs


def _summed(vectors: DataFrame, of_block: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``of_block(block of vectors)`` over all rows.

    Each task adds up its blocks; about as many tasks as the square root of theirs add up the results, so few
    reach the Spark driver.
    """
    groups = math.isqrt(vectors.rdd.getNumPartitions()) + 1

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(of_block(np.stack(batch["x"].to_numpy())) for batch in batches if len(batch))
        if isinstance(total, np.ndarray):
            yield pd.DataFrame({"group": [TaskContext.get().partitionId() % groups], "total": [total.tobytes()],
                                "whole": [total.dtype == np.int64]})

    def merged(parts: pd.DataFrame) -> pd.DataFrame:
        kind = np.int64 if parts["whole"].all() else float
        return parts.head(1).assign(total=[sum(np.frombuffer(p, kind) for p in parts["total"]).tobytes()])

    schema = "group int, total binary, whole boolean"
    found = vectors.select("x").mapInPandas(partial, schema).groupBy("group").applyInPandas(merged, schema).collect()
    return sum(np.frombuffer(r["total"], np.int64 if r["whole"] else float) for r in sorted(found))


def whiten(rows: DataFrame, components: int, scale: float = 256.0, vec_id: str = "vec_id",
           vector: str = "embedding") -> DataFrame:
    """One row per usable vector and component, numbered from 1 by falling variance.

    Entries first become the whole numbers ``floor(scale * entry)``. The fit counts each distinct vector once.
    Returns ``vec_id``, ``component``, ``n`` (distinct vectors), ``deviation`` (squared distance from the mean,
    times n squared, exact; null beyond 64 bits), ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error`` (how far the covariance of the fitted coordinates is from the identity).

    Vectors that are null, empty or hold a null or non-finite entry take no part, nor do null ids; equal ids
    stay rows of their own. All vectors must have one length. Directions without variance are left out, so
    an empty table or one with a single distinct vector gives no rows.
    """
    usable = usable_vectors(rows, vec_id, vector, zero=True).select(
        "vec_id", F.transform("vector", lambda c: F.floor(c * scale).cast("long")).alias("x"))
    fit = cut_lineage(usable.select("x").distinct())
    n = fit.count()
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if n < 2:
        return rows.sparkSession.createDataFrame([], schema)
    sums = _summed(fit, lambda x: x.sum(axis=0))
    mean = sums / n
    covariance = _summed(fit, lambda x: (x - mean).T @ (x - mean)).reshape(len(mean), -1) / n
    values, vectors = refined_eigenvectors((covariance + covariance.T) / 2)
    kept = int((values[:components] > 1e-12 * values[0]).sum()) if values[0] > 0 else 0
    if not kept:
        return rows.sparkSession.createDataFrame([], schema)
    project = vectors[:, :kept] / np.sqrt(values[:kept])
    explained = values[:kept] / np.trace(covariance)

    def moments(x: np.ndarray) -> np.ndarray:
        z = np.column_stack([(x - mean) @ project, np.ones(len(x))])
        return z.T @ z

    fitted = _summed(fit, moments).reshape(kept + 1, -1) / n
    spread = fitted[:-1, :-1] - np.outer(fitted[-1, :-1], fitted[-1, :-1])
    error = float(np.abs(spread - np.eye(kept)).max())

    def coordinates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            x = np.stack(batch["x"].to_numpy())
            # differences of whole numbers are exact where their squares fit 64 bits; a float sum tells
            fits = ((n * x.astype(float) - sums) ** 2).sum(axis=1) < 2.0**62
            apart = np.where(fits[:, None], n * x - sums, 0)
            yield pd.DataFrame({
                "vec_id": np.repeat(batch["vec_id"].to_numpy(), kept), "component": np.tile(np.arange(1, kept + 1), len(x)),
                "n": n, "deviation": pd.array((apart**2).sum(axis=1), "Int64").repeat(kept),
                "whitened": ((x - mean) @ project).ravel(), "explained": np.tile(explained, len(x)), "identity_error": error,
                "fits": np.repeat(fits, kept)})

    found = usable.mapInPandas(coordinates, schema + ", fits boolean")
    return found.withColumn("deviation", F.when(F.col("fits"), F.col("deviation"))).drop("fits")
