"""How large a tree or an ensemble the training rows support.

Candidates run from the plain mean upward. Each is fitted on two thirds of the training rows and judged
on the rest, three times over, so every row is judged once. The smallest candidate wins whose squared
error is within one standard error of the least (after Breiman et al., 1984). Where a few rows that no
input explains dominate the error, as orders do that last for weeks, that is the mean; where a pattern
holds, it is the model that has found it. The model is then fitted on all rows at that size.
"""

from __future__ import annotations

from statistics import median_low

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.models import families as fam
from linepulse.models.parallel import parallel

PARTS = 3
TREE_DEPTHS = (0, 1, 3)  # and the family's own limit
JUDGED_TREES = 25  # as many trees of a forest tell whether it beats the mean


def candidates(family: str, params: dict | None = None) -> list[dict]:
    """Settings from the plain mean to the full size; a single one for families without a size."""
    p = {**fam.DEFAULTS[family], **(params or {})}
    if family == "tree":
        return [{"max_depth": d} for d in TREE_DEPTHS if d < p["max_depth"]] + [{"max_depth": p["max_depth"]}]
    if "trees" in p:
        return [{"trees": 0}, {"trees": p["trees"]}]
    return [{}]


def smallest_good(sums: np.ndarray) -> int:
    """First candidate whose mean squared error is within one standard error of the least.

    ``sums``: for each candidate its summed squared errors, then for each two candidates the summed
    products of those; the last value is the number of rows.
    """
    n = max(sums[-1], 1.0)
    k = int((np.sqrt(4 * len(sums) - 3) - 1) / 2)
    mean, products = sums[:k] / n, sums[k:-1].reshape(k, k) / n
    best = int(np.argmin(mean))
    for i in range(k):
        gap = mean[i] - mean[best]
        variance = products[i, i] + products[best, best] - 2 * products[i, best] - gap ** 2
        if gap <= np.sqrt(max(variance, 0.0) / n):
            return i
    return best


def sized_params(family: str, train: DataFrame, label: str, params: dict | None = None, features: int = 0) -> dict:
    """``params`` with the size that the rows of ``train`` support."""
    params = dict(params or {})
    sizes = candidates(family, params)
    if len(sizes) == 1:
        return params
    rows = (train.where(F.col(label).isNotNull())
            .withColumn("__part", F.pmod(F.xxhash64(F.lit("size"), "row_id"), F.lit(PARTS)).cast("int")))
    boosted = family.startswith("gbt_")

    def fitted(part: int, size: dict) -> PipelineModel:
        held = F.col("__part") == part
        if boosted and size["trees"]:
            return fam.fit(family, rows.withColumn("__held", held), label, {**params, **size}, features, stop_on="__held")
        fewer = {"trees": min(size["trees"], JUDGED_TREES)} if family == "forest" else {}
        return fam.fit(family, rows.where(~held), label, {**params, **size, **fewer}, features)

    def judged(part: int, models: list[PipelineModel]) -> np.ndarray:
        scored = rows.where(F.col("__part") == part).select("features", F.col(label).cast("double").alias("__y"))
        for i, model in enumerate(models):
            scored = model.transform(scored).withColumn(f"__e{i}", F.pow(F.col("__y") - F.col("prediction"), 2)).select(
                "features", "__y", *[f"__e{j}" for j in range(i + 1)])
        errors = [F.col(f"__e{i}") for i in range(len(models))]
        sums = scored.agg(*[F.sum(e).alias(f"s{i}") for i, e in enumerate(errors)],
                          *[F.sum(a * b).alias(f"p{i}_{j}") for i, a in enumerate(errors) for j, b in enumerate(errors)],
                          F.count(F.lit(1)).cast("double").alias("n")).first()
        return np.array([v or 0.0 for v in sums])

    tasks = [(part, size) for part in range(PARTS) for size in sizes]
    occupied = {r[0] for r in rows.groupBy("__part").count().collect()}
    if len(occupied) < PARTS:  # too few rows to hold any out
        return {**params, **sizes[0]}
    models = parallel([lambda t=t: fitted(*t) for t in tasks], len(tasks))
    each = [models[i * len(sizes):(i + 1) * len(sizes)] for i in range(PARTS)]
    chosen = sizes[smallest_good(sum(parallel([lambda i=i: judged(i, each[i]) for i in range(PARTS)], PARTS)))]
    if boosted and chosen["trees"]:
        chosen = {"trees": median_low(m[-1].stages[-1].getNumTrees for m in each)}
    return {**params, **chosen}
