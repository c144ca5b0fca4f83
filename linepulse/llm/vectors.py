"""Search a stated set of query vectors against all vectors, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 8192
VECTOR_BLOCK = 32768


def usable_vectors(rows: DataFrame, vec_id: str, vector: str, zero: bool) -> DataFrame:
    """(``vec_id``, ``vector`` of doubles) without null ids, and vectors that are null, empty or hold a
    null or non-finite component; ``zero`` says whether all-zero vectors stay."""
    finite = F.forall(F.col("vector"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.where("vec_id is not null and size(vector) > 0").where(finite)
    return rows if zero else rows.where(F.exists("vector", lambda x: x != 0))


def best_rows(query: np.ndarray, badness: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` entries of least badness, ties to the smaller id."""
    order = np.lexsort((ids, badness, query))
    ranked = query[order]
    first = np.searchsorted(ranked, ranked)
    return order[np.arange(len(order)) - first < k]


def search_blocks(vectors: DataFrame, is_query: Column, k: int,
                  search: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple]) -> DataFrame:
    """Meet every block of queries with every block of vectors, and merge the best of each.

    ``search(query_ids, queries, ids, vectors)`` gives arrays (row of the query, id, badness) with
    at most ``k`` entries for each query. Block counts follow the row counts, so a task holds at
    most about ``QUERY_BLOCK`` queries and ``VECTOR_BLOCK`` vectors, whatever the table's size.
    Returns (``query_id``, ``rank``, ``vec_id``, ``badness``).
    """
    spark = vectors.sparkSession
    queries = vectors.where(is_query).dropDuplicates(["vec_id"])
    rows = vectors.count()
    tasks = spark.sparkContext.defaultParallelism
    groups = max(1, -(-queries.count() // QUERY_BLOCK))
    parts = max(-(-rows // VECTOR_BLOCK), min(2 * tasks, rows // 1024), 1)
    of = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("g", of(groups, 1)).withColumn("p", every(parts)).repartition(groups * parts, "g", "p")
    right = vectors.withColumn("p", of(parts, 2)).withColumn("g", every(groups)).repartition(groups * parts, "g", "p")

    def meet(one: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        if not len(one) or not len(other):
            return pd.DataFrame({"query_id": [], "vec_id": [], "badness": []})
        query_ids, ids = one["vec_id"].to_numpy(), other["vec_id"].to_numpy()
        row, found, badness = search(query_ids, np.stack(one["vector"]), ids, np.stack(other["vector"]))
        return pd.DataFrame({"query_id": query_ids[row], "vec_id": found, "badness": badness})

    near = (left.groupBy("g", "p").cogroup(right.groupBy("g", "p"))
            .applyInPandas(meet, "query_id long, vec_id long, badness double"))
    order = Window.partitionBy("query_id").orderBy("badness", "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
