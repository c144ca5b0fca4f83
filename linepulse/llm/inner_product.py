"""Exact top-k search by inner product, with bounds that skip most of the arithmetic.

Vectors are processed by descending length. A rotation to their principal axes puts most of an
inner product into its first few terms; Cauchy-Schwarz bounds the rest by the lengths of the
remainders. Only vectors whose bound reaches some query's k-th best score are multiplied in full,
and once the longest one left can't reach any, the search ends.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame

from linepulse.llm.vectors import best_rows, search_blocks, usable_vectors


def top_products(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
                 axes: int = 24, step: int = 2048, rows: int = 1024) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of the query, id, minus the score) of each query's ``k`` largest inner products, ties to
    the smaller id; an entry with the query's own id is left out."""
    length = np.linalg.norm(vectors, axis=1)
    order = np.lexsort((ids, -length))
    ids, vectors, length = ids[order], vectors[order], length[order]
    rotation = np.linalg.svd(vectors.T @ vectors)[0]
    turned, asked = vectors @ rotation, queries @ rotation
    rest = np.linalg.norm(turned[:, axes:], axis=1)
    asked_rest, asked_length = np.linalg.norm(asked[:, axes:], axis=1), np.linalg.norm(queries, axis=1)
    out = []
    for low in range(0, len(queries), rows):
        part = slice(low, low + rows)
        many = len(queries[part])
        worst = np.full(many, -np.inf)
        best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        for at in range(0, len(ids), step):
            slack = 1e-9 * (1 + asked_length[part] * length[at])  # for rounding, as bounds are in doubles
            if (asked_length[part] * length[at] + slack < worst).all():
                break
            block = slice(at, at + step)
            bound = (asked[part, :axes] @ turned[block, :axes].T + np.outer(asked_rest[part], rest[block])
                     + slack[:, None])
            able = np.flatnonzero((bound >= worst[:, None]).any(axis=0))
            if not len(able):
                continue
            scores = queries[part] @ vectors[block][able].T
            scores[query_ids[part][:, None] == ids[block][able][None, :]] = -np.inf
            reach = worst if len(able) <= k else np.maximum(worst, np.partition(scores, -k, axis=1)[:, -k])
            row, column = np.nonzero((scores >= reach[:, None]) & (scores > -np.inf))
            row, found, bad = (np.concatenate(pair) for pair in zip(
                best, (row, ids[block][able][column], -scores[row, column])))
            keep = best_rows(row, bad, found, k)
            best = row[keep], found[keep], bad[keep]
            full = np.bincount(best[0], minlength=many) >= k
            last = np.full(many, -np.inf)
            np.maximum.at(last, best[0], best[2])
            worst = np.where(full, -last, -np.inf)
        out.append((best[0] + low, best[1], best[2]))
    return tuple(np.concatenate(pair) for pair in zip(*out))


def search_products(rows: DataFrame, is_query: Column, k: int, vec_id: str = "vec_id",
                    vector: str = "embedding", scale: float | None = None) -> DataFrame:
    """(``query_id``, ``rank``, ``vec_id``, ``score``) of each query's ``k`` largest inner products.

    Queries are the rows where ``is_query`` (over ``vec_id``) holds; candidates are all rows with
    another id. With ``scale``, components are first turned into floor(scale * x), and scores are
    whole numbers. Vectors that are null, empty or hold a null or non-finite component take no
    part, nor do null ids. All vectors must have one length. With fewer than ``k`` candidates, all
    are returned.
    """
    def search(query_ids, queries, ids, vectors):
        if scale is not None:
            queries, vectors = np.floor(scale * queries), np.floor(scale * vectors)
        return top_products(query_ids, queries, ids, vectors, k)

    found = search_blocks(usable_vectors(rows, vec_id, vector, zero=True), is_query, k, search)
    kind = "double" if scale is None else "long"
    return found.selectExpr("query_id", "rank", "vec_id", f"cast(-badness as {kind}) as score")
