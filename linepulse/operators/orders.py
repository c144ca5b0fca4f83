"""Order-level context derived from segments and machine states.

* order_context       product, group and line of each order, as recorded on its segments
* order_start_time    earliest state start per (order, product, line)
* order_predecessor   previous product and order run on the same line
* order_quantity      planned quantity where the order's operations agree on one value
* order_state_durations  duration per order and state category (long form of a pivot)
* maintenance_flag    maintenance orders by code pattern
* filtered_orders     usable orders: no test codes, no maintenance, plausible OEE
* integration_funnel  orders left after each of those filters
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.functions.columns import contains_test, is_maintenance_code
from linepulse.operators.joins import bounded_broadcast
from linepulse.operators import kpi
from linepulse.operators.kpi import kept_states, segment_context
from linepulse.operators.windows import bucketed_lag

OEE_LOW, OEE_HIGH = 0.01, 1.25


def order_context(mes_segment: DataFrame, workcenter: DataFrame, mda_operation: DataFrame) -> DataFrame:
    """Distinct (order_code, product_code, product_group_code, line) with order and line known."""
    ctx = segment_context(mes_segment, workcenter, mda_operation)
    return (ctx.where(F.col("order_code").isNotNull() & F.col("line").isNotNull())
            .select("order_code", "product_code", "product_group_code", "line").distinct())


def order_start_time(mda_state: DataFrame, mes_segment: DataFrame, workcenter: DataFrame,
                     mda_operation: DataFrame, first_starts: DataFrame | None = None) -> DataFrame:
    """Earliest state start per (order, product, line); every state row counts, whatever its kind.

    ``first_starts`` (segment_key, start_time) replaces the per-segment minimum where known.
    """
    first = first_starts if first_starts is not None else \
        mda_state.groupBy("segment_key").agg(F.min("start_time").alias("start_time"))
    ctx = segment_context(mes_segment, workcenter, mda_operation)
    return (first.join(ctx, "segment_key", "inner")
            .where(F.col("order_code").isNotNull() & F.col("product_code").isNotNull()
                   & F.col("line").isNotNull())
            .groupBy("order_code", "product_code", "line")
            .agg(F.min("start_time").alias("start_time")))


def order_predecessor(start_times: DataFrame, bucket: str = "day") -> DataFrame:
    """Previous product and order on the same line, by start time, then order and product code.

    Rows without a start time are dropped. Test and maintenance orders take part;
    an order on two lines or with two products has one row each.
    """
    rows = start_times.where(F.col("start_time").isNotNull())
    return bucketed_lag(
        rows, ["line"], ["start_time", "order_code", "product_code"],
        ["product_code", "order_code"], F.date_trunc(bucket, F.col("start_time"))
    ).select("order_code", "product_code", "line", "start_time", "previous_product_code",
             "previous_order_code")


def order_quantity_unambiguous(mda_state: DataFrame, mes_segment: DataFrame,
                               mda_operation: DataFrame, state_segments: DataFrame | None = None) -> DataFrame:
    """Planned quantity per order with state rows, or null unless exactly one non-null value occurs.

    ``state_segments`` (segment_key, distinct) replaces the scan for segments with state rows.
    """
    with_states = state_segments if state_segments is not None else mda_state.select("segment_key").distinct()
    segs = mes_segment.join(with_states, "segment_key", "left_semi")
    q = F.col("order_quantity")
    return (segs.select("operation_key")
            .join(mda_operation.select("operation_key", "order_code", "order_quantity"), "operation_key")
            .where(F.col("order_code").isNotNull())
            .groupBy("order_code")
            .agg(F.count_distinct(q).alias("n_values"), F.max(q.isNull()).alias("has_null"),
                 F.max(q).alias("q"))
            .select("order_code",
                    F.when((F.col("n_values") == 1) & ~F.col("has_null"), F.col("q"))
                    .cast("double").alias("order_quantity")))


def state_categories(state_kind: DataFrame) -> list[str]:
    """Distinct non-null category names of the (small, fixed) state dimension."""
    rows = (state_kind.where(F.col("category_name").isNotNull()).select("category_name")
            .distinct().orderBy("category_name").collect())
    return [r[0] for r in rows]


def order_state_durations(mda_state: DataFrame, mes_segment: DataFrame, mda_operation: DataFrame,
                          state_kind: DataFrame, categories: list[str] | None = None,
                          summary: DataFrame | None = None, summary_categories: list[str] | None = None) -> DataFrame:
    """Duration per order and category, 0 where an order has none of a category.

    The categories are the dimension's names; the sums are one pivot-style
    aggregation per order (no join of orders against categories), then unpivoted.
    A ``segment_state_summary`` built for ``summary_categories`` (a superset of the
    categories) replaces the pass over the states.
    """
    cats = categories if categories is not None else state_categories(state_kind)
    ops = mda_operation.select("operation_key", "order_code")
    if summary is not None:
        names = kpi.summary_category_columns(summary_categories)
        per_seg = summary.where(F.col("has_kept")).select("segment_key", *[names[c] for c in cats])

        def total(c):
            return F.sum(names[c])
    else:
        dur = F.coalesce(F.col("duration_ms"), F.lit(0))
        per_seg = (kept_states(mda_state, state_kind)
                   .groupBy("segment_key", "category_name").agg(F.sum(dur).alias("d")))

        def total(c):
            return F.sum(F.when(F.col("category_name") == F.lit(c), F.col("d")))
    with_order = (per_seg.join(mes_segment.select("segment_key", "operation_key"), "segment_key")
                  .join(ops, "operation_key").where(F.col("order_code").isNotNull()))
    cells = F.array(*[
        F.struct(F.lit(c).alias("category_name"),
                 F.coalesce(total(c), F.lit(0)).cast("bigint").alias("duration_ms"))
        for c in cats]) if cats else F.array().cast("array<struct<category_name:string,duration_ms:bigint>>")
    return (with_order.groupBy("order_code").agg(cells.alias("cells"))
            .select("order_code", F.inline("cells")))


def maintenance_flag(mda_operation: DataFrame) -> DataFrame:
    codes = mda_operation.where(F.col("order_code").isNotNull()).select("order_code").distinct()
    return codes.withColumn("is_maintenance", is_maintenance_code("order_code"))


def usable_order_condition(oee_low: float = OEE_LOW, oee_high: float = OEE_HIGH):
    code = F.col("order_code")
    return (~contains_test(code) & ~F.coalesce(is_maintenance_code(code), F.lit(False))
            & (F.col("oee") > oee_low) & (F.col("oee") <= oee_high))


def filtered_orders(kpis: DataFrame, oee_low: float = OEE_LOW, oee_high: float = OEE_HIGH) -> DataFrame:
    """Usable orders: no 'test' in the code, not maintenance, ``oee_low < oee <= oee_high``."""
    return kpis.where(usable_order_condition(oee_low, oee_high))


def integration_funnel(kpis: DataFrame, oee_low: float = OEE_LOW, oee_high: float = OEE_HIGH) -> DataFrame:
    """Orders left after each filter step, counted in one pass."""
    code = F.col("order_code")
    no_test = ~contains_test(code)
    no_maint = no_test & ~F.coalesce(is_maintenance_code(code), F.lit(False))
    plausible = no_maint & (F.col("oee") > oee_low) & (F.col("oee") <= oee_high)
    counts = kpis.agg(F.count(F.lit(1)).alias("kpis"), F.count_if(no_test).alias("no_test"),
                      F.count_if(no_maint).alias("no_maintenance"),
                      F.count_if(plausible).alias("plausible_oee"))
    return counts.unpivot([], ["kpis", "no_test", "no_maintenance", "plausible_oee"], "step", "orders")


def usable_context(kpis: DataFrame, context: DataFrame) -> DataFrame:
    return context.join(filtered_orders(kpis).select("order_code"), "order_code", "left_semi")


def known_lines(mes_segment: DataFrame, workcenter: DataFrame) -> DataFrame:
    lines = bounded_broadcast(workcenter.select("line_key", "line"))
    return mes_segment.select("line_key").distinct().join(lines, "line_key").select("line")


ORDER_CONTEXT_SQL = """
SELECT DISTINCT o.order_code, o.product_code, o.product_group_code, w.line
FROM mes_segment s
LEFT JOIN workcenter w ON s.line_key = w.line_key
LEFT JOIN mda_operation o ON s.operation_key = o.operation_key
WHERE o.order_code IS NOT NULL AND w.line IS NOT NULL
"""

ORDER_START_TIME_SQL = """
SELECT o.order_code, o.product_code, w.line, min(m.start_time) AS start_time
FROM mda_state m
JOIN mes_segment s ON m.segment_key = s.segment_key
LEFT JOIN workcenter w ON s.line_key = w.line_key
LEFT JOIN mda_operation o ON s.operation_key = o.operation_key
WHERE o.order_code IS NOT NULL AND o.product_code IS NOT NULL AND w.line IS NOT NULL
GROUP BY 1, 2, 3
"""

ORDER_PREDECESSOR_SQL = f"""
WITH st AS ({ORDER_START_TIME_SQL})
SELECT order_code, product_code, line, start_time,
  lag(product_code) OVER w AS previous_product_code,
  lag(order_code) OVER w AS previous_order_code
FROM st WHERE start_time IS NOT NULL
WINDOW w AS (PARTITION BY line ORDER BY start_time, order_code, product_code)
"""

ORDER_QUANTITY_UNAMBIGUOUS_SQL = """
WITH v AS (
  SELECT DISTINCT o.order_code,
         CASE WHEN isfinite(o.order_quantity) OR isinf(o.order_quantity) THEN o.order_quantity END AS q
  FROM mda_state m
  JOIN mes_segment s ON m.segment_key = s.segment_key
  JOIN mda_operation o ON s.operation_key = o.operation_key
  WHERE o.order_code IS NOT NULL)
SELECT order_code, CASE WHEN count(*) = 1 THEN max(q) ELSE NULL END AS order_quantity
FROM v GROUP BY order_code
"""

ORDER_STATE_DURATIONS_SQL = """
WITH kept AS (
  SELECT o.order_code, k.category_name, coalesce(m.duration_ms, 0) AS d
  FROM mda_state m
  JOIN state_kind k ON m.state_key = k.state_key AND k.kind IS NOT NULL
  JOIN mes_segment s ON m.segment_key = s.segment_key
  JOIN mda_operation o ON s.operation_key = o.operation_key
  WHERE o.order_code IS NOT NULL),
orders AS (SELECT DISTINCT order_code FROM kept),
cats AS (SELECT DISTINCT category_name FROM state_kind WHERE category_name IS NOT NULL)
SELECT o.order_code, c.category_name,
  CAST(coalesce((SELECT sum(d) FROM kept k WHERE k.order_code = o.order_code
                 AND k.category_name = c.category_name), 0) AS BIGINT) AS duration_ms
FROM orders o CROSS JOIN cats c
"""

MAINTENANCE_FLAG_SQL = """
SELECT DISTINCT order_code, (starts_with(order_code, '5') AND length(order_code) > 6) AS is_maintenance
FROM mda_operation WHERE order_code IS NOT NULL
"""

FILTERED_ORDERS_FROM_KPIS_SQL = """
SELECT order_code, oee FROM kpis
WHERE NOT coalesce(contains(lower(order_code), 'test'), false)
  AND NOT (starts_with(order_code, '5') AND length(order_code) > 6)
  AND oee > 0.01 AND oee <= 1.25
"""

INTEGRATION_FUNNEL_FROM_KPIS_SQL = """
f AS (
  SELECT NOT coalesce(contains(lower(order_code), 'test'), false) AS t,
         NOT (starts_with(order_code, '5') AND length(order_code) > 6) AS m,
         oee > 0.01 AND oee <= 1.25 AS p
  FROM kpis)
SELECT 'kpis' AS step, count(*) AS orders FROM f
UNION ALL SELECT 'no_test', count(*) FILTER (WHERE t) FROM f
UNION ALL SELECT 'no_maintenance', count(*) FILTER (WHERE t AND m) FROM f
UNION ALL SELECT 'plausible_oee', count(*) FILTER (WHERE t AND m AND p) FROM f
"""

FILTERED_ORDERS_SQL = f"WITH kpis AS ({kpi.ORDER_KPIS_SQL})\n{FILTERED_ORDERS_FROM_KPIS_SQL}"
INTEGRATION_FUNNEL_SQL = f"WITH kpis AS ({kpi.ORDER_KPIS_SQL}),\n{INTEGRATION_FUNNEL_FROM_KPIS_SQL}"
