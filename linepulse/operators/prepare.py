"""Training rows and model-input preparation.

* training_set          usable orders with quantity, line, product, changeover features and targets
* value_codes           ordinal codes (sorted distinct values, 'Missing' for null)
* line_indicators       one 0/1 indicator per training row and line
* standardized          z-scores with population standard deviation
* holdout / folds       seeded, partition-independent splits from an MD5 of the row id
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linepulse.functions.columns import clip, has_text, ms_to_hours
from linepulse.operators.joins import bounded_broadcast
from linepulse.session import cut_lineage

RATIO_TARGETS = ["avail", "perf", "qual", "oee"]
HOUR_TARGETS = ["apt_h", "pbt_h"]
TARGETS = RATIO_TARGETS + HOUR_TARGETS
RATIO_MAX = 1.25
CHANGEOVER_FEATURES = ["p10_co", "p10_pe", "p10_se"]
HISTORIC_FEATURES = ["avg_co", "avg_pe", "avg_se"]
ENCODED_COLUMNS = ["product_code", "previous_product_code", "line"]
MISSING = "Missing"
NUMERIC_FEATURES = ["order_quantity", *CHANGEOVER_FEATURES, *HISTORIC_FEATURES,
                    "product_code_enc", "previous_product_code_enc"]
ROW_KEY = ["order_code", "product_code", "line"]
TRAINING_COLUMNS = ["order_code", "product_code", "line", "previous_product_code", "order_quantity",
                    *CHANGEOVER_FEATURES, *HISTORIC_FEATURES, *TARGETS]
SPLIT_SEED = 42
HOLDOUT_RATIO = 0.1
N_FOLDS = 5


def training_set(predecessors: DataFrame, usable_orders: DataFrame, quantities: DataFrame,
                 percentiles: DataFrame, historic: DataFrame, kpis: DataFrame) -> DataFrame:
    rows = (predecessors.where(has_text("previous_product_code"))
            .join(usable_orders.select("order_code"), "order_code", "left_semi")
            .join(quantities.where(F.col("order_quantity").isNotNull()), "order_code", "inner"))
    p10 = percentiles.select("previous_product_code", "product_code", *CHANGEOVER_FEATURES)
    hist = historic.select("product_code", *HISTORIC_FEATURES)
    k = kpis.select("order_code", *RATIO_TARGETS, "apt_ms", "pbt_ms")
    out = (rows.join(p10, ["previous_product_code", "product_code"], "left")
           .join(hist, "product_code", "left")
           .join(k, "order_code", "inner"))
    out = out.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in CHANGEOVER_FEATURES + HISTORIC_FEATURES})
    out = out.withColumns({c: clip(F.col(c), 0.0, RATIO_MAX) for c in RATIO_TARGETS})
    out = out.withColumns({"apt_h": clip(ms_to_hours("apt_ms"), lo=0.0),
                           "pbt_h": clip(ms_to_hours("pbt_ms"), lo=0.0)})
    return out.select(*TRAINING_COLUMNS)


def value_codes(rows: DataFrame, columns: list[str] = ENCODED_COLUMNS, missing: str = MISSING,
                by: tuple[str, ...] = ()) -> DataFrame:
    """(column_name, value, code): 0-based rank of each value among the column's sorted distinct values.

    With ``by``, ranks count within each value of those columns, which come first in the result. The values
    are cut into ranges, each put in order on its own; the counts of the ranges before give where its ranks
    start. So a column with very many values spans many tasks.
    """
    parts = [rows.select(*by, F.lit(c).alias("column_name"), F.coalesce(F.col(c), F.lit(missing)).alias("value"))
             .distinct() for c in columns]
    group = [*by, "column_name"]
    # the borders of the ranges come from a sample, so the cut is made once and kept
    values = cut_lineage(reduce(DataFrame.unionByName, parts).repartitionByRange(*group, "value")
                         .withColumn("__range", F.spark_partition_id()))
    before = Window.partitionBy(*group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (values.groupBy(*group, "__range").agg(F.count(F.lit(1)).alias("__held"))
              .select(*group, "__range", F.coalesce(F.sum("__held").over(before), F.lit(0)).alias("__start")))
    inside = Window.partitionBy(*group, "__range").orderBy("value")
    return (values.join(bounded_broadcast(starts), [*group, "__range"])
            .select(*group, "value", (F.col("__start") + F.row_number().over(inside) - 1).cast("int").alias("code")))


def encode(rows: DataFrame, codes: DataFrame, columns: list[str], missing: str = MISSING,
           suffix: str = "_enc") -> DataFrame:
    """Attach ``<col><suffix>`` codes from a ``value_codes`` dictionary; unknown values give null."""
    out = rows
    for c in columns:
        d = codes.where(F.col("column_name") == c).select(F.col("value").alias("__v"),
                                                          F.col("code").alias(f"{c}{suffix}"))
        out = (out.withColumn("__v", F.coalesce(F.col(c), F.lit(missing)))
               .join(d, "__v", "left").drop("__v"))
    return out


def row_id(cols: list[str] = ROW_KEY):
    return F.concat_ws("|", *[F.col(c) for c in cols])


def line_indicators(rows: DataFrame) -> DataFrame:
    """One row per training row and distinct line of ``rows`` (a small set), 1.0 on its own line."""
    lines = rows.select(F.sort_array(F.collect_set("line"))).scalar()
    return (rows.select(*ROW_KEY).withColumn("indicator_line", F.explode(lines))
            .withColumn("indicator", F.when(F.col("line") == F.col("indicator_line"), 1.0).otherwise(0.0)))


def feature_stats(rows: DataFrame, features: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation per feature (nulls as 0); sd 0 is returned as 1."""
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features]
    r = rows.agg(*[F.avg(x).alias(f"m_{c}") for x, c in zip(filled, features)],
                 *[F.stddev_pop(x).alias(f"s_{c}") for x, c in zip(filled, features)]).first()
    out = {}
    for c in features:
        sd = r[f"s_{c}"] or 0.0
        out[c] = (r[f"m_{c}"] or 0.0, sd if sd > 0 else 1.0)
    return out


def standardized(rows: DataFrame, features: list[str], stats: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """Long table (row key, feature, z-score) using ``stats`` (by default fitted on ``rows``)."""
    stats = stats or feature_stats(rows, features)
    cells = F.array(*[F.struct(F.lit(c).alias("feature"),
                               ((F.coalesce(F.col(c).cast("double"), F.lit(0.0)) - F.lit(stats[c][0]))
                                / F.lit(stats[c][1])).alias("value")) for c in features])
    return rows.select(*ROW_KEY, F.inline(cells))


def hash_unit(salt: str, rid) -> F.Column:
    """First 8 hex digits of md5(salt + row id), as an unsigned 32-bit integer."""
    return F.conv(F.substring(F.md5(F.concat(F.lit(salt), rid)), 1, 8), 16, 10).cast("bigint")


def holdout_split(rows: DataFrame, seed: int = SPLIT_SEED, ratio: float = HOLDOUT_RATIO) -> DataFrame:
    rid = row_id()
    return rows.select(rid.alias("row_id"),
                       (hash_unit(f"{seed}:", rid) < F.lit(ratio * 2 ** 32)).alias("is_holdout"))


def fold_assignment(split: DataFrame, seed: int = SPLIT_SEED, n_folds: int = N_FOLDS) -> DataFrame:
    train = split.where(~F.col("is_holdout"))
    return train.select("row_id", (hash_unit(f"fold{seed}:", F.col("row_id")) % n_folds).cast("int").alias("fold"))


def _training_sql() -> str:
    from linepulse.operators import changeover, kpi, orders

    return f"""
WITH h AS ({changeover.HISTORY_SQL}),
pc AS ({changeover.CHANGEOVER_PERCENTILES_SQL}),
hs AS ({changeover.HISTORIC_STOP_TIMES_SQL}),
qty AS ({orders.ORDER_QUANTITY_UNAMBIGUOUS_SQL}),
kp AS ({kpi.ORDER_KPIS_SQL})
SELECT h.order_code, h.product_code, h.line, h.previous_product_code, qty.order_quantity,
  coalesce(pc.p10_co, 0) AS p10_co, coalesce(pc.p10_pe, 0) AS p10_pe, coalesce(pc.p10_se, 0) AS p10_se,
  coalesce(hs.avg_co, 0) AS avg_co, coalesce(hs.avg_pe, 0) AS avg_pe, coalesce(hs.avg_se, 0) AS avg_se,
  least(greatest(kp.avail, 0), 1.25) AS avail, least(greatest(kp.perf, 0), 1.25) AS perf,
  least(greatest(kp.qual, 0), 1.25) AS qual, least(greatest(kp.oee, 0), 1.25) AS oee,
  greatest(kp.apt_ms / 3600000.0, 0) AS apt_h, greatest(kp.pbt_ms / 3600000.0, 0) AS pbt_h
FROM h
JOIN qty ON h.order_code = qty.order_code AND qty.order_quantity IS NOT NULL
JOIN kp ON h.order_code = kp.order_code
LEFT JOIN pc ON h.previous_product_code = pc.previous_product_code AND h.product_code = pc.product_code
LEFT JOIN hs ON h.product_code = hs.product_code
"""


# DuckDB reference SQL for the training rows and their encodings, splits and scaling
TRAINING_SET_SQL = _training_sql()

PRODUCT_ENCODING_SQL = f"""
WITH t AS ({TRAINING_SET_SQL}),
v AS (SELECT DISTINCT 'product_code' AS column_name, coalesce(product_code, 'Missing') AS value FROM t
      UNION SELECT DISTINCT 'previous_product_code', coalesce(previous_product_code, 'Missing') FROM t
      UNION SELECT DISTINCT 'line', coalesce(line, 'Missing') FROM t)
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INT) AS code
FROM v
"""

LINE_ONE_HOT_SQL = f"""
WITH t AS ({TRAINING_SET_SQL}), l AS (SELECT DISTINCT line AS indicator_line FROM t)
SELECT t.order_code, t.product_code, t.line, l.indicator_line,
       CASE WHEN t.line = l.indicator_line THEN 1.0 ELSE 0.0 END AS indicator
FROM t CROSS JOIN l
"""

STANDARDIZED_FEATURES_SQL = f"""
WITH t AS ({TRAINING_SET_SQL}), c AS ({PRODUCT_ENCODING_SQL}),
e AS (SELECT t.order_code, t.product_code, t.line,
        CAST(coalesce(t.order_quantity, 0) AS DOUBLE) AS order_quantity,
        CAST(coalesce(t.p10_co, 0) AS DOUBLE) AS p10_co, CAST(coalesce(t.p10_pe, 0) AS DOUBLE) AS p10_pe,
        CAST(coalesce(t.p10_se, 0) AS DOUBLE) AS p10_se, CAST(coalesce(t.avg_co, 0) AS DOUBLE) AS avg_co,
        CAST(coalesce(t.avg_pe, 0) AS DOUBLE) AS avg_pe, CAST(coalesce(t.avg_se, 0) AS DOUBLE) AS avg_se,
        CAST(coalesce(pc.code, 0) AS DOUBLE) AS product_code_enc,
        CAST(coalesce(pp.code, 0) AS DOUBLE) AS previous_product_code_enc
      FROM t
      LEFT JOIN c pc ON pc.column_name = 'product_code' AND pc.value = coalesce(t.product_code, 'Missing')
      LEFT JOIN c pp ON pp.column_name = 'previous_product_code'
                    AND pp.value = coalesce(t.previous_product_code, 'Missing')),
u AS (UNPIVOT e ON order_quantity, p10_co, p10_pe, p10_se, avg_co, avg_pe, avg_se, product_code_enc,
      previous_product_code_enc INTO NAME feature VALUE x)
SELECT order_code, product_code, line, feature,
  (x - avg(x) OVER (PARTITION BY feature))
  / CASE WHEN stddev_pop(x) OVER (PARTITION BY feature) = 0 THEN 1
         ELSE stddev_pop(x) OVER (PARTITION BY feature) END AS value
FROM u
"""

HOLDOUT_SPLIT_SQL = f"""
WITH t AS ({TRAINING_SET_SQL}),
r AS (SELECT concat_ws('|', order_code, product_code, line) AS row_id FROM t)
SELECT row_id, CAST(('0x' || substr(md5('42:' || row_id), 1, 8)) AS BIGINT) < 0.1 * 4294967296 AS is_holdout
FROM r
"""

FOLD_ASSIGNMENT_SQL = f"""
WITH s AS ({HOLDOUT_SPLIT_SQL})
SELECT row_id, CAST(CAST(('0x' || substr(md5('fold42:' || row_id), 1, 8)) AS BIGINT) % 5 AS INT) AS fold
FROM s WHERE NOT is_holdout
"""
