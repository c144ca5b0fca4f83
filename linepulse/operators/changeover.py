"""Product-changeover features.

History rows are usable orders that have a non-blank previous product on their
line. Each carries three stop times of its order, in hours: changeover
('Auftragswechsel'), primary error ('Primär') and secondary error ('Sekundär'),
0 where the order has none. Per (previous product, product) pair the job gives
low percentiles and minima of the capped times; per product it gives the mean
uncapped times, the fallback for changeovers never seen.

Exact percentiles come from ``operators.quantiles``, which splits a hot pair over many
tasks; ``changeover_percentiles_approx`` offers the mergeable sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.functions.columns import clip, has_text, ms_to_hours
from linepulse.operators import kpi
from linepulse.operators.kpi import kept_states
from linepulse.operators.quantiles import exact_percentiles

# state categories of the three stop times, as named in the MES (exact, case-sensitive),
# and the short names used in column names
STOP_CATEGORIES = {"co": "Auftragswechsel", "pe": "Primär", "se": "Sekundär"}
STOP_CAP_HOURS = 100.0
PERCENTILES = (0.0, 0.1, 0.25)
# width of the value ranges that exact percentiles are found by: capped hours span 1,000 of them
RANGE_HOURS = 0.1
PAIR = ["previous_product_code", "product_code"]


def order_stop_hours(mda_state: DataFrame, mes_segment: DataFrame, mda_operation: DataFrame,
                     state_kind: DataFrame, categories: dict[str, str] = STOP_CATEGORIES,
                     summary: DataFrame | None = None, summary_categories: list[str] | None = None) -> DataFrame:
    """Per order with kept states in a stop category: uncapped hours per stop time.

    A ``segment_state_summary`` built for ``summary_categories`` (which must include the
    stop categories) replaces the pass over the states; orders then also appear with
    kept states of other categories only, with 0 hours.
    """
    if summary is not None:
        names = kpi.summary_category_columns(summary_categories)
        per_seg = summary.where(F.col("has_kept")).select(
            "segment_key", *[F.col(names[name]).alias(short) for short, name in categories.items()])
    else:
        dur = F.coalesce(F.col("duration_ms"), F.lit(0))
        cat = F.col("category_name")
        states = kept_states(mda_state, state_kind).where(cat.isin(list(categories.values())))
        per_seg = states.groupBy("segment_key").agg(
            *[F.sum(F.when(cat == name, dur).otherwise(0)).alias(short) for short, name in categories.items()])
    ops = mda_operation.select("operation_key", "order_code")
    return (per_seg.join(mes_segment.select("segment_key", "operation_key"), "segment_key")
            .join(ops, "operation_key").where(F.col("order_code").isNotNull())
            .groupBy("order_code")
            .agg(*[ms_to_hours(F.sum(short)).alias(f"{short}_h") for short in categories]))


def changeover_history(predecessors: DataFrame, usable_orders: DataFrame, stop_hours: DataFrame,
                       cap_hours: float = STOP_CAP_HOURS) -> DataFrame:
    """History rows with raw (``co_h``...) and capped (``co_c``...) stop hours.

    Pass only training orders as ``usable_orders`` to keep holdout orders out of the features.
    """
    rows = (predecessors.where(has_text("previous_product_code"))
            .join(usable_orders.select("order_code"), "order_code", "left_semi")
            .join(stop_hours, "order_code", "left"))
    out = rows.withColumns({f"{s}_h": F.coalesce(F.col(f"{s}_h"), F.lit(0.0)) for s in STOP_CATEGORIES})
    return out.withColumns({f"{s}_c": clip(F.col(f"{s}_h"), hi=cap_hours) for s in STOP_CATEGORIES})


def changeover_percentiles(history: DataFrame, percentiles=PERCENTILES, by: tuple[str, ...] = ()) -> DataFrame:
    """Exact low percentiles of the capped stop hours per product pair (and value of the ``by`` columns)."""
    keys = [*by, *PAIR]
    long = history.select(*keys, *[F.col(f"{s}_c").alias(s) for s in STOP_CATEGORIES]).unpivot(
        keys, list(STOP_CATEGORIES), "stop", "hours")
    q = exact_percentiles(long, [*keys, "stop"], "hours", list(percentiles), RANGE_HOURS)
    wide = q.groupBy(*keys).agg(*[F.max(F.when(F.col("stop") == s, F.col("q"))).alias(s) for s in STOP_CATEGORIES])
    return wide.select(*keys, *[F.col(s)[i].alias(f"p{int(round(p * 100))}_{s}")
                                for s in STOP_CATEGORIES for i, p in enumerate(percentiles)])


def changeover_minimum(history: DataFrame) -> DataFrame:
    return history.groupBy(*PAIR).agg(*[F.min(f"{s}_c").alias(f"min_{s}") for s in STOP_CATEGORIES])


def historic_stop_times(history: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return history.groupBy(*by, "product_code").agg(*[F.avg(f"{s}_h").alias(f"avg_{s}") for s in STOP_CATEGORIES])


def changeover_percentiles_approx(history: DataFrame, percentiles=(0.1, 0.25), accuracy: int = 10_000) -> DataFrame:
    """Percentiles from a mergeable quantile sketch; rank error at most 1/accuracy of the group size."""
    aggs, cols = [], []
    for s in STOP_CATEGORIES:
        aggs.append(F.percentile_approx(F.col(f"{s}_c"), list(percentiles), accuracy).alias(f"q_{s}"))
        for i, p in enumerate(percentiles):
            cols.append(F.col(f"q_{s}")[i].cast("double").alias(f"q{int(round(p * 100))}_{s}"))
    return history.groupBy(*PAIR).agg(*aggs).select(*PAIR, *cols)


def changeover_matrix_by_line(history: DataFrame, percentiles=(0.0, 0.1, 0.25, 0.5)) -> DataFrame:
    """Per line and product pair: number of changes, percentiles of capped and mean of raw changeover hours.

    Changeover time depends on the line as well as on the two products, so this is
    the per-line refinement of ``changeover_percentiles`` for planners of one line.
    """
    keys = ["line", *PAIR]
    cols = [F.col("q")[i].alias(f"p{int(round(p * 100))}_co") for i, p in enumerate(percentiles)]
    stats = history.groupBy(*keys).agg(F.count(F.lit(1)).alias("changes"), F.avg("co_h").alias("mean_co"))
    q = exact_percentiles(history, keys, "co_c", list(percentiles), RANGE_HOURS)
    return stats.join(q, keys).select(*keys, "changes", *cols, "mean_co")


def changeover_percentiles_long(percentiles: DataFrame) -> DataFrame:
    value_cols = [c for c in percentiles.columns if c not in PAIR]
    return percentiles.unpivot(PAIR, value_cols, "percentile", "hours")


def changeover_clusters(minimum: DataFrame, k: int = 3, max_iter: int = 200) -> DataFrame:
    """Changeover class per pair and stop time from a k-component 1-D Gaussian mixture of the minima.

    Labels 0..k-1 follow increasing component mean; columns with fewer than k distinct
    values use fewer labels.
    """
    from linepulse.operators.mixture import fit_mixtures, mixture_label

    cols = [f"min_{s}" for s in STOP_CATEGORIES]
    params = fit_mixtures(minimum.select(*[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in cols]),
                          cols, k=k, max_iter=max_iter)
    return minimum.select(*PAIR, *[mixture_label(F.col(f"min_{s}"), params[f"min_{s}"]).alias(f"cluster_{s}")
                                   for s in STOP_CATEGORIES])


def _history_sql() -> str:
    from linepulse.operators import kpi, orders

    stop = ",\n    ".join(
        f"sum(CASE WHEN k.category_name = '{name}' THEN coalesce(m.duration_ms, 0) ELSE 0 END) / 3600000.0 AS {s}_h"
        for s, name in STOP_CATEGORIES.items())
    raw = ", ".join(f"coalesce(d.{s}_h, 0) AS {s}_h" for s in STOP_CATEGORIES)
    capped = ", ".join(f"least(coalesce(d.{s}_h, 0), {STOP_CAP_HOURS}) AS {s}_c" for s in STOP_CATEGORIES)
    return f"""
WITH kpis AS ({kpi.ORDER_KPIS_SQL}),
f AS ({orders.FILTERED_ORDERS_FROM_KPIS_SQL}),
pr AS ({orders.ORDER_PREDECESSOR_SQL}),
d AS (
  SELECT o.order_code,
    {stop}
  FROM mda_state m
  JOIN state_kind k ON m.state_key = k.state_key AND k.kind IS NOT NULL
  JOIN mes_segment s ON m.segment_key = s.segment_key
  JOIN mda_operation o ON s.operation_key = o.operation_key
  WHERE o.order_code IS NOT NULL
  GROUP BY o.order_code)
SELECT pr.order_code, pr.product_code, pr.line, pr.previous_product_code, {raw}, {capped}
FROM pr LEFT JOIN d ON pr.order_code = d.order_code
WHERE regexp_matches(pr.previous_product_code, '\\S') AND pr.order_code IN (SELECT order_code FROM f)
"""


# DuckDB reference SQL: history rows and the per-pair / per-product aggregates over them
HISTORY_SQL = _history_sql()

CHANGEOVER_PERCENTILES_SQL = f"""
WITH h AS ({HISTORY_SQL}),
q AS (SELECT previous_product_code, product_code,
        quantile_cont(co_c, [0, 0.1, 0.25]) AS co, quantile_cont(pe_c, [0, 0.1, 0.25]) AS pe,
        quantile_cont(se_c, [0, 0.1, 0.25]) AS se
      FROM h GROUP BY 1, 2)
SELECT previous_product_code, product_code, co[1] AS p0_co, co[2] AS p10_co, co[3] AS p25_co,
       pe[1] AS p0_pe, pe[2] AS p10_pe, pe[3] AS p25_pe, se[1] AS p0_se, se[2] AS p10_se, se[3] AS p25_se
FROM q
"""

CHANGEOVER_MINIMUM_SQL = f"""
WITH h AS ({HISTORY_SQL})
SELECT previous_product_code, product_code, min(co_c) AS min_co, min(pe_c) AS min_pe, min(se_c) AS min_se
FROM h GROUP BY 1, 2
"""

HISTORIC_STOP_TIMES_SQL = f"""
WITH h AS ({HISTORY_SQL})
SELECT product_code, avg(co_h) AS avg_co, avg(pe_h) AS avg_pe, avg(se_h) AS avg_se
FROM h GROUP BY 1
"""

CHANGEOVER_MATRIX_BY_LINE_SQL = f"""
WITH h AS ({HISTORY_SQL})
SELECT line, previous_product_code, product_code, count(*) AS changes,
       quantile_cont(co_c, 0) AS p0_co, quantile_cont(co_c, 0.1) AS p10_co,
       quantile_cont(co_c, 0.25) AS p25_co, quantile_cont(co_c, 0.5) AS p50_co, avg(co_h) AS mean_co
FROM h GROUP BY 1, 2, 3
"""

CHANGEOVER_PERCENTILES_LONG_SQL = f"""
WITH p AS ({CHANGEOVER_PERCENTILES_SQL})
UNPIVOT p ON p0_co, p10_co, p25_co, p0_pe, p10_pe, p25_pe, p0_se, p10_se, p25_se
INTO NAME percentile VALUE hours
"""
