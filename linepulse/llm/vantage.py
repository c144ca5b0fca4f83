"""Nearest neighbours by vantage-point trees, one per shard, with adjustable pruning.

A node holds a vantage point and the median distance to it; nearer vectors go inside, others
outside. The triangle inequality tells when the far side can't hold a nearer neighbour. Pruning
needs the query to be ``factor`` times the current search radius away from the border: 1 is
exact, less skips more and may miss some.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame

from linepulse.llm.vectors import best_rows, search_blocks, usable_vectors

LEAF = 256


def distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Euclidean distance of each query to each vector, from the differences themselves."""
    out = np.empty((len(queries), len(vectors)))
    for i, one in enumerate(queries):
        out[i] = np.sqrt(((vectors - one) ** 2).sum(axis=1))
    return out


class VantageTree:
    """A tree over one shard; every vector is in a leaf."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.root = self._grow(np.arange(len(ids)), np.random.default_rng(3))

    def _grow(self, rows: np.ndarray, rng):
        if len(rows) <= LEAF:
            return rows
        centre = self.vectors[rng.choice(rows)]
        away = distances(centre[None], self.vectors[rows])[0]
        border = float(np.median(away))
        inside = away <= border
        if inside.all():  # more than half the vectors are equally far: cut by count, with no pruning
            if away.min() == away.max():
                half = len(rows) // 2
                return centre, np.nan, self._grow(rows[:half], rng), self._grow(rows[half:], rng)
            inside = away < border
            border = float(np.nextafter(border, 0))
        return centre, border, self._grow(rows[inside], rng), self._grow(rows[~inside], rng)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple:
        """(row of the query, id, distance) of the ``k`` nearest found, ties to the smaller id."""
        near = np.full((len(queries), k), np.inf)
        names = np.full((len(queries), k), np.iinfo(np.int64).max)

        def leaf(rows: np.ndarray, asked: np.ndarray) -> None:
            away = distances(queries[asked], self.vectors[rows])
            away[query_ids[asked][:, None] == self.ids[rows][None, :]] = np.inf
            row, column = np.nonzero((away <= near[asked, -1:]) & (away < np.inf))
            old = np.repeat(np.arange(len(asked)), k)
            row = np.concatenate([old, row])
            bad = np.concatenate([near[asked].ravel(), away[row[len(old):], column]])
            name = np.concatenate([names[asked].ravel(), self.ids[rows][column]])
            keep = best_rows(row, bad, name, k)
            near[asked], names[asked] = bad[keep].reshape(-1, k), name[keep].reshape(-1, k)

        def visit(node, asked: np.ndarray) -> None:
            if not len(asked):
                return
            if isinstance(node, np.ndarray):
                return leaf(node, asked)
            centre, border, inner, outer = node
            if np.isnan(border):
                visit(inner, asked)
                return visit(outer, asked)
            gap = distances(centre[None], queries[asked])[0] - border
            visit(inner, asked[gap <= 0])
            visit(outer, asked[gap > 0])
            open_far = np.abs(gap) <= factor * near[asked, -1] * (1 + 1e-12)
            visit(outer, asked[(gap <= 0) & open_far])
            visit(inner, asked[(gap > 0) & open_far])

        visit(self.root, np.arange(len(queries)))
        row, column = np.nonzero(near < np.inf)
        return row, names[row, column], near[row, column]


def search_nearest(rows: DataFrame, is_query: Column, k: int, factor: float = 0.5, vec_id: str = "vec_id",
                   vector: str = "embedding") -> DataFrame:
    """(``query_id``, ``rank``, ``vec_id``, ``score``) of each query's ``k`` nearest vectors found.

    ``score`` is the Euclidean distance in double precision. Every usable row is in an index.
    Queries are the rows where ``is_query`` (over ``vec_id``) holds; candidates are all rows with
    another id. Vectors that are null, empty, all zero or hold a null or non-finite component take
    no part, nor do null ids. All vectors must have one length.
    """
    def search(query_ids, queries, ids, vectors):
        return VantageTree(ids, vectors).search(query_ids, queries, k, factor)

    found = search_blocks(usable_vectors(rows, vec_id, vector, zero=False), is_query, k, search)
    return found.selectExpr("query_id", "rank", "vec_id", "badness as score")
