"""Statistics of usable orders: moments, histograms, counts, top products, OEE by line and product."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linepulse.operators.prepare import RATIO_TARGETS

N_BINS = 100


def kpi_statistics(usable_kpis: DataFrame, kpis=RATIO_TARGETS) -> DataFrame:
    long = usable_kpis.unpivot([], list(kpis), "kpi", "v")
    return long.groupBy("kpi").agg(F.avg("v").alias("mean"), F.var_samp("v").alias("variance"),
                                   F.stddev_samp("v").alias("stddev"))


def histograms(values: DataFrame, bins: int = N_BINS) -> DataFrame:
    """Equal-width histograms of a long (measure, v) table; last bin closed, empty bins kept.

    Bounds are one small aggregate per measure; the bin grid is generated from them
    (``sequence``), and counts are a single grouped aggregation.
    """
    v = values.where(F.col("v").isNotNull())
    bounds = v.groupBy("measure").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    span = F.col("hi") - F.col("lo")
    idx = F.when(span == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("v") - F.col("lo")) / span * bins), F.lit(bins - 1))).cast("int")
    # rounding can put a value next to an edge one bin off; the reported bounds decide
    width = span / bins
    edge = lambda i: F.col("lo") + i * width
    near = F.col("near")
    bin_ = (F.when(span == 0, F.lit(0))
            .when((near < bins - 1) & (F.col("v") >= edge(near + 1)), near + 1)
            .when((near > 0) & (F.col("v") < edge(near)), near - 1).otherwise(near))
    counts = v.join(bounds, "measure").withColumn("near", idx).groupBy("measure", bin_.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select("measure", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(counts, ["measure", "bin"], "left")
            .select("measure", "bin", (F.col("lo") + F.col("bin") * width).alias("lower"),
                    (F.col("lo") + (F.col("bin") + 1) * width).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def kpi_histograms(usable_kpis: DataFrame, training: DataFrame, bins: int = N_BINS) -> DataFrame:
    # one pass over the order KPIs (unpivoted), not one scan per ratio
    ratios = usable_kpis.select(*[F.col(k).cast("double").alias(k) for k in RATIO_TARGETS]) \
        .unpivot([], list(RATIO_TARGETS), "measure", "v")
    quantity = training.select(F.lit("order_quantity").alias("measure"), F.col("order_quantity").cast("double").alias("v"))
    return histograms(ratios.unionByName(quantity), bins)


def orders_per(training: DataFrame, col: str) -> DataFrame:
    return training.groupBy(col).agg(F.count(F.lit(1)).alias("orders"))


def mean_quantity_per_line(training: DataFrame) -> DataFrame:
    return training.groupBy("line").agg(F.avg("order_quantity").alias("mean_quantity"))


def top_products(per_product: DataFrame, k: int = 150) -> DataFrame:
    """The k products with most orders (ties by code); a distributed top-k, then ranks on k rows."""
    top = per_product.orderBy(F.desc("orders"), F.asc("product_code")).limit(k)
    w = Window.orderBy(F.desc("orders"), F.asc("product_code"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_code", "orders")


def top_product_mean_quantity(top: DataFrame, training: DataFrame) -> DataFrame:
    means = (training.join(top.select("product_code"), "product_code", "left_semi")
             .groupBy("product_code").agg(F.avg("order_quantity").alias("mean_quantity")))
    return top.join(means, "product_code", "left").select("rank", "product_code", "mean_quantity")


def oee_by_line_product(training: DataFrame) -> DataFrame:
    return training.groupBy("line", "product_code").agg(
        F.count(F.lit(1)).alias("orders"), *[F.avg(c).alias(c) for c in RATIO_TARGETS])


def _sql():
    from linepulse.operators import kpi, orders, prepare

    usable = f"""(SELECT k.* FROM ({kpi.ORDER_KPIS_SQL}) k
  WHERE NOT coalesce(contains(lower(k.order_code), 'test'), false)
    AND NOT (starts_with(k.order_code, '5') AND length(k.order_code) > 6)
    AND k.oee > 0.01 AND k.oee <= 1.25)"""
    t = f"({prepare.TRAINING_SET_SQL})"
    out = {}
    out["kpi_statistics"] = f"""
WITH u AS {usable}, l AS (UNPIVOT (SELECT avail, perf, qual, oee FROM u) ON avail, perf, qual, oee
                         INTO NAME kpi VALUE v)
SELECT kpi, avg(v) AS mean, var_samp(v) AS variance, stddev_samp(v) AS stddev FROM l GROUP BY kpi
"""
    out["kpi_histograms"] = f"""
WITH u AS {usable},
v AS (SELECT 'avail' AS measure, avail AS v FROM u UNION ALL SELECT 'perf', perf FROM u
      UNION ALL SELECT 'qual', qual FROM u UNION ALL SELECT 'oee', oee FROM u
      UNION ALL SELECT 'order_quantity', order_quantity FROM {t}),
w AS (SELECT * FROM v WHERE v IS NOT NULL),
b AS (SELECT measure, min(v) AS lo, max(v) AS hi FROM w GROUP BY measure),
g AS (SELECT measure, lo, hi, CAST(unnest(range(0, 100)) AS INT) AS bin FROM b),
c AS (SELECT g.measure, g.bin, count(*) AS n FROM w JOIN g ON w.measure = g.measure
       AND (v >= lo + g.bin * ((hi - lo) / 100) OR g.bin = 0)
       AND (v < lo + (g.bin + 1) * ((hi - lo) / 100) AND hi > lo OR g.bin = CASE WHEN hi > lo THEN 99 ELSE 0 END)
      GROUP BY 1, 2)
SELECT g.measure, g.bin, lo + g.bin * ((hi - lo) / 100) AS lower, lo + (g.bin + 1) * ((hi - lo) / 100) AS upper,
       CAST(coalesce(n, 0) AS BIGINT) AS count
FROM g LEFT JOIN c ON g.measure = c.measure AND g.bin = c.bin
"""
    out["orders_per_line"] = f"SELECT line, count(*) AS orders FROM {t} GROUP BY line"
    out["orders_per_product"] = f"SELECT product_code, count(*) AS orders FROM {t} GROUP BY product_code"
    out["mean_quantity_per_line"] = f"SELECT line, avg(order_quantity) AS mean_quantity FROM {t} GROUP BY line"
    out["top_products"] = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, product_code) AS INT) AS rank, product_code,
       count(*) AS orders
FROM {t} GROUP BY product_code ORDER BY rank LIMIT 150
"""
    out["top_product_mean_quantity"] = f"""
WITH tp AS ({out['top_products']})
SELECT tp.rank, tp.product_code, (SELECT avg(order_quantity) FROM {t} x WHERE x.product_code = tp.product_code)
       AS mean_quantity
FROM tp
"""
    out["oee_by_line_product"] = f"""
SELECT line, product_code, count(*) AS orders, avg(avail) AS avail, avg(perf) AS perf, avg(qual) AS qual,
       avg(oee) AS oee
FROM {t} GROUP BY line, product_code
"""
    return out


# DuckDB reference SQL of the statistics queries, by query name
STATISTICS_SQL = _sql()
KPI_STATISTICS_SQL = STATISTICS_SQL["kpi_statistics"]
KPI_HISTOGRAMS_SQL = STATISTICS_SQL["kpi_histograms"]
ORDERS_PER_LINE_SQL = STATISTICS_SQL["orders_per_line"]
ORDERS_PER_PRODUCT_SQL = STATISTICS_SQL["orders_per_product"]
MEAN_QUANTITY_PER_LINE_SQL = STATISTICS_SQL["mean_quantity_per_line"]
TOP_PRODUCTS_SQL = STATISTICS_SQL["top_products"]
TOP_PRODUCT_MEAN_QUANTITY_SQL = STATISTICS_SQL["top_product_mean_quantity"]
OEE_BY_LINE_PRODUCT_SQL = STATISTICS_SQL["oee_by_line_product"]
