"""Line-level OEE reports per calendar month: time-weighted OEE and the loss waterfall.

The order KPIs average nothing: each is a ratio of one order's sums. A line's OEE
over a month is likewise a ratio of sums - of all its segments in that month - so
long orders weigh by their time, not as one vote each. Only segments of usable
orders count (no test or maintenance orders, plausible OEE), the same population
the models learn from. A segment belongs to the month of its earliest kept state.

The loss waterfall splits planned busy time (pbt) into hours lost to unplanned
stops (availability), to running below the rated speed (performance), to pieces
not good (quality), and the fully productive rest:

  availability_loss_h = dt
  performance_loss_h  = apt - net,        net = not1 + not2 (net operating time)
  quality_loss_h      = net * (1 - qual)
  productive_h        = net * qual        = oee * pbt

so the four parts add up to pbt exactly. Performance loss is negative where a line
ran faster than its rated cycle time.

Plan shape: one pass over each fact, reduced per segment as for the order KPIs,
then to (order, line, month); usable orders are recognised from a window total
per order on those few rows, and the report is a ``groupBy(line, month)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linepulse.functions.columns import guarded_ratio, ms_to_hours
from linepulse.operators import kpi
from linepulse.operators.orders import usable_order_condition


def line_month_sums(mda_state: DataFrame, mda_counter: DataFrame, mes_segment: DataFrame,
                    workcenter: DataFrame, mda_operation: DataFrame, state_kind: DataFrame,
                    counter_kind: DataFrame) -> DataFrame:
    """Summed measures and KPI ratios per line and month, over segments of usable orders.

    The facts are read once: segment measures are summed to (order, line, month) rows,
    whose window total per order gives the order's own OEE (the usable-order test),
    and the usable rows are summed to (line, month). Rows per order are few (its lines
    times its months), so a hot order is reduced map-side before any shuffle.
    """
    seg = kpi.segment_measures(mda_state, mda_counter, mes_segment, workcenter, mda_operation,
                               state_kind, counter_kind, with_first_start=True)
    seg = (seg.where(F.col("order_code").isNotNull())
           .withColumn("month", F.date_trunc("month", F.col("first_start"))))
    return usable_line_month(kpi.sum_measures(seg, ["order_code", "line", "month"]))


def usable_line_month(per_order_line_month: DataFrame) -> DataFrame:
    """Sum (order, line, month) measure rows of usable orders to (line, month), with KPI ratios.

    An order is usable by its OEE over all its rows, including those of an unknown line
    or month; only rows with both known are reported.
    """
    measures = list(kpi.SUMMED_MEASURES)
    w = Window.partitionBy("order_code")
    with_order = per_order_line_month.select(
        "order_code", "line", "month", *[F.col(c).alias(f"__own_{c}") for c in measures],
        *[F.sum(c).over(w).alias(c) for c in measures])
    usable = (kpi.kpis_from_sums(with_order)
              .where(usable_order_condition() & F.col("line").isNotNull() & F.col("month").isNotNull())
              .select("line", "month", *[F.col(f"__own_{c}").alias(c) for c in measures]))
    sums = usable.groupBy("line", "month").agg(
        F.count(F.lit(1)).alias("orders"), *[F.sum(c).alias(c) for c in measures])
    return kpi.kpis_from_sums(sums)


def oee_by_line_month(sums: DataFrame) -> DataFrame:
    """Per line and month: orders, planned busy and available hours, and ratio-of-sums OEE factors."""
    return sums.select("line", "month", "orders", ms_to_hours(F.col("pbt_ms")).alias("pbt_h"),
                    ms_to_hours(F.col("apt_ms")).alias("apt_h"), "avail", "perf", "qual", "oee")


def oee_loss_waterfall(sums: DataFrame) -> DataFrame:
    """Per line and month: planned stops, and planned busy time split into three losses and productive time."""
    net = F.col("not1_ms") + F.col("not2_ms")
    qual = guarded_ratio(F.col("gq") + F.col("rq"), F.col("tq"))
    return sums.select(
        "line", "month",
        ms_to_hours(F.col("ot_ms")).alias("planned_stop_h"),
        ms_to_hours(F.col("pbt_ms")).alias("pbt_h"),
        ms_to_hours(F.col("dt_ms")).alias("availability_loss_h"),
        ms_to_hours(F.col("apt_ms") - net).alias("performance_loss_h"),
        ms_to_hours(net * (F.lit(1.0) - qual)).alias("quality_loss_h"),
        ms_to_hours(net * qual).alias("productive_h"))


def _sql() -> dict[str, str]:
    from linepulse.operators import orders

    seg = f"""
WITH ctx AS ({kpi.SEGMENT_CONTEXT_SQL}),
st AS ({kpi.SEGMENT_STATE_MEASURES_SQL}),
ct AS ({kpi.SEGMENT_COUNTER_MEASURES_SQL}),
fs AS (SELECT m.segment_key, min(m.start_time) AS first_start
       FROM mda_state m JOIN state_kind k ON m.state_key = k.state_key AND k.kind IS NOT NULL
       GROUP BY m.segment_key),
kpis AS ({kpi.ORDER_KPIS_SQL}),
f AS ({orders.FILTERED_ORDERS_FROM_KPIS_SQL}),
s AS (
  SELECT c.line, date_trunc('month', fs.first_start) AS month, c.order_code,
         st.rt_ms, st.ot_ms, st.dt_ms, st.not2_ms, coalesce(ct.not1_ms, 0) AS not1_ms,
         coalesce(ct.gq, 0) AS gq, coalesce(ct.sq, 0) AS sq, coalesce(ct.rq, 0) AS rq
  FROM st JOIN fs ON st.segment_key = fs.segment_key
  LEFT JOIN ct ON st.segment_key = ct.segment_key
  LEFT JOIN ctx c ON st.segment_key = c.segment_key
  WHERE c.line IS NOT NULL AND fs.first_start IS NOT NULL
    AND c.order_code IN (SELECT order_code FROM f)),
g AS (
  SELECT line, month, count(DISTINCT order_code) AS orders,
         sum(rt_ms) - sum(ot_ms) AS pbt, sum(rt_ms) - sum(ot_ms) - sum(dt_ms) AS apt,
         sum(ot_ms) AS ot, sum(dt_ms) AS dt, sum(not1_ms) + sum(not2_ms) AS net,
         CASE WHEN sum(gq) + sum(sq) <> 0 THEN (sum(gq) + sum(rq)) / (sum(gq) + sum(sq)) ELSE 0 END AS qual
  FROM s GROUP BY line, month)"""
    return {
        "oee_by_line_month": seg + """
SELECT line, month, orders, pbt / 3600000.0 AS pbt_h, apt / 3600000.0 AS apt_h,
       CASE WHEN pbt <> 0 THEN apt / pbt ELSE 0 END AS avail,
       CASE WHEN apt <> 0 THEN net / apt ELSE 0 END AS perf, qual,
       (CASE WHEN pbt <> 0 THEN apt / pbt ELSE 0 END) * (CASE WHEN apt <> 0 THEN net / apt ELSE 0 END) * qual AS oee
FROM g""",
        "oee_loss_waterfall": seg + """
SELECT line, month, ot / 3600000.0 AS planned_stop_h, pbt / 3600000.0 AS pbt_h,
       dt / 3600000.0 AS availability_loss_h, (apt - net) / 3600000.0 AS performance_loss_h,
       net * (1 - qual) / 3600000.0 AS quality_loss_h, net * qual / 3600000.0 AS productive_h
FROM g""",
    }


# DuckDB reference SQL over the raw tables, written from the definitions above
OEE_BY_LINE_MONTH_SQL = _sql()["oee_by_line_month"]
OEE_LOSS_WATERFALL_SQL = _sql()["oee_loss_waterfall"]
