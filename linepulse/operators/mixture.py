"""One-dimensional Gaussian mixtures fitted with EM over a distributed table.

Each EM step is one Spark job: every partition computes the sufficient
statistics of its rows (responsibility-weighted counts, sums and squared sums,
and its log-likelihood) with NumPy; those few rows per partition are summed
on the Spark driver. Only k means, variances and weights per column are kept there. Several
value columns are fitted side by side in the same jobs.

Initialisation is deterministic - the smallest value, the largest value, then
repeatedly the value farthest from the chosen centres, refined by k-means
steps - so labels never depend on row order; components are numbered by
increasing mean.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.session import cut_lineage

_STATS_SCHEMA = "col string, comp int, n double, s double, q double, ll double"


def _partition_stats(cols: list[str], mode: str, state: dict[str, list]):
    """mapInPandas function: per column and component, weighted n, sum, sum of squares.

    The returned closure uses only NumPy and pandas, so Python workers need nothing
    but those libraries to run it.

    ``mode`` 'kmeans' assigns rows to the nearest centre; 'em' weights rows by their
    posterior under the current mixture and also returns the log-likelihood.
    """

    def log_densities(x, params):
        m = np.array([p[0] for p in params])
        v = np.array([p[1] for p in params])
        w = np.array([max(p[2], 1e-300) for p in params])
        return np.log(w) - 0.5 * np.log(2 * np.pi * v) - (x[:, None] - m) ** 2 / (2 * v)

    def run(batches):
        acc = {}
        for pdf in batches:
            wts = pdf["__w"].to_numpy(dtype=float)
            for c in cols:
                x = pdf[c].to_numpy(dtype=float)
                k = len(state[c])
                if mode == "kmeans":
                    centres = np.array(state[c])
                    near = np.argmin(np.abs(x[:, None] - centres), axis=1)
                    resp = np.zeros((len(x), k))
                    resp[np.arange(len(x)), near] = 1.0
                    ll = np.zeros(len(x))
                else:
                    logs = log_densities(x, state[c])
                    top = logs.max(axis=1)
                    e = np.exp(logs - top[:, None])
                    tot = e.sum(axis=1)
                    resp = e / tot[:, None]
                    ll = top + np.log(tot)
                for j in range(k):
                    r = resp[:, j] * wts
                    stats = np.array([r.sum(), (r * x).sum(), (r * x * x).sum(),
                                      (wts * ll).sum() if j == 0 else 0.0])
                    acc[(c, j)] = acc.get((c, j), 0.0) + stats
        rows = [(c, j, *vals) for (c, j), vals in acc.items()]
        yield pd.DataFrame(rows, columns=["col", "comp", "n", "s", "q", "ll"])

    return run


def _reduce_stats(df: DataFrame, cols: list[str], mode: str, state: dict[str, list]) -> dict:
    """Sum the per-partition statistics; at most (partitions x columns x k) small rows arrive."""
    out: dict[tuple[str, int], list[float]] = {}
    for r in df.mapInPandas(_partition_stats(cols, mode, state), _STATS_SCHEMA).collect():
        acc = out.setdefault((r["col"], r["comp"]), [0.0, 0.0, 0.0, 0.0])
        for i, name in enumerate(("n", "s", "q", "ll")):
            acc[i] += r[name]
    return {key: tuple(v) for key, v in out.items()}


def _init_centres(df: DataFrame, col: str, k: int) -> list[float]:
    row = df.agg(F.min(col), F.max(col)).first()
    centres = [float(row[0]), float(row[1])][:k]
    while len(centres) < k:
        dist = F.least(*[F.abs(F.col(col) - F.lit(m)) for m in centres])
        centres.append(float(df.agg(F.max_by(F.col(col), dist)).first()[0]))
    return sorted(centres)


def fit_mixtures(values: DataFrame, cols: list[str], k: int = 3, max_iter: int = 100, tol: float = 1e-3,
                 kmeans_steps: int = 20) -> dict[str, list[tuple[float, float, float]]]:
    """Fit a k-component mixture to each column; returns [(mean, variance, weight)] by increasing mean.

    ``values`` holds the value columns (non-null) and may carry a row weight ``__w``;
    columns with fewer than k distinct values get that many components. EM stops when
    the mean log-likelihood per row changes by less than ``tol`` (or after ``max_iter``
    steps); k-means stops when no centre moves by more than 1e-6 of the value spread.
    """
    df = values if "__w" in values.columns else values.withColumn("__w", F.lit(1.0))
    # every EM step is a separate job: start them from a materialised copy, so each one
    # neither re-plans nor recomputes the (long) lineage of the values
    df = cut_lineage(df.select(*cols, F.col("__w").cast("double").alias("__w"))).persist()
    try:
        stats = df.agg(*[F.count_distinct(c).alias(f"d_{c}") for c in cols],
                       *[F.var_pop(c).alias(f"v_{c}") for c in cols],
                       *[F.avg(c).alias(f"m_{c}") for c in cols], F.sum("__w").alias("n")).first()
        n = stats["n"] or 0.0
        ks = {c: int(min(k, stats[f"d_{c}"])) for c in cols}
        params: dict[str, list[tuple[float, float, float]]] = {}
        for c in cols:
            if ks[c] == 1:
                params[c] = [(float(stats[f"m_{c}"]), 1.0, 1.0)]
            elif ks[c] == 0:
                params[c] = []
        live = [c for c in cols if ks[c] >= 2]
        if not live:
            return params
        floors = {c: max((stats[f"v_{c}"] or 0.0) * 1e-6, 1e-12) for c in live}
        centres = {c: _init_centres(df, c, ks[c]) for c in live}
        spreads = {c: centres[c][-1] - centres[c][0] for c in live}
        for _ in range(kmeans_steps):
            r = _reduce_stats(df, live, "kmeans", centres)
            new = {c: sorted(r[(c, j)][1] / r[(c, j)][0] if r.get((c, j), (0,))[0] else centres[c][j]
                             for j in range(ks[c])) for c in live}
            moved = max(abs(a - b) / max(spreads[c], 1e-12) for c in live for a, b in zip(new[c], centres[c]))
            if moved <= 1e-6:
                centres = new
                break
            centres = new
        r = _reduce_stats(df, live, "kmeans", centres)
        for c in live:
            ps = []
            for j in range(ks[c]):
                nj, s, q, _ = r.get((c, j), (0.0, 0.0, 0.0, 0.0))
                m = s / nj if nj else centres[c][j]
                v = max(q / nj - m * m, floors[c]) if nj else floors[c]
                ps.append((m, v, max(nj / n, 1e-6)))
            params[c] = ps
        prev_ll = {c: -math.inf for c in live}
        active = list(live)
        for _ in range(max_iter):
            if not active:
                break
            r = _reduce_stats(df, active, "em", {c: params[c] for c in active})
            still = []
            for c in active:
                ps = []
                for j, old in enumerate(params[c]):
                    nj, s, q, _ = r[(c, j)]
                    if nj <= 1e-12:
                        ps.append(old)
                        continue
                    m = s / nj
                    ps.append((m, max(q / nj - m * m, floors[c]), nj / n))
                ll = r[(c, 0)][3] / n
                params[c] = ps
                if abs(ll - prev_ll[c]) > tol:
                    still.append(c)
                prev_ll[c] = ll
            active = still
        return {c: sorted(p) for c, p in params.items()}
    finally:
        df.unpersist()


def mixture_label(x: Column, params: list[tuple[float, float, float]]) -> Column:
    """Index (by increasing mean) of the component of highest posterior; null for null x."""
    if not params:
        return F.lit(None).cast("int")
    if len(params) == 1:
        return F.when(x.isNotNull(), F.lit(0))
    logs = [F.lit(math.log(max(w, 1e-300)) - 0.5 * math.log(2 * math.pi * v)) - (x - F.lit(m)) ** 2 / F.lit(2.0 * v)
            for m, v, w in params]
    label = F.lit(0)
    best = logs[0]
    for j in range(1, len(logs)):
        label = F.when(logs[j] > best, F.lit(j)).otherwise(label)
        best = F.greatest(best, logs[j])
    return F.when(x.isNotNull(), label)
