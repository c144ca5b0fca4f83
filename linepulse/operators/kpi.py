"""Machine states and piece counters rolled up to OEE per production order.

Plan shape (per fact): the fixed, tiny kind dimension is broadcast onto the raw
fact rows (a map-side hash join, no shuffle), then one ``groupBy(segment_key)``
reduces the facts with partial aggregation before the shuffle, so a segment
holding a large share of all rows is summed inside each map task first. Only the
reduced per-segment rows meet the segment context (segment, line, operation),
and the order roll-up shuffles by ``order_code``.

Definitions, per segment:
  rt_ms   all durations of states with a known kind
  ot_ms   'Planned Stop' durations,   where availability is enabled on the line
  dt_ms   'Unplanned Stop' durations, where availability is enabled
  ut_ms   'Production' durations,     where availability is enabled
  not2_ms all durations where performance is disabled, or both cycle times are exactly 0
  gq      'OK' pieces, plus 'NOK' pieces where quality is disabled
  sq, rq  'NOK' and 'Rework' pieces where quality is enabled
  not1_ms sum(pieces * t * 1000) over 'OK'/'NOK' where performance is enabled and t > 0,
          t = operation cycle seconds, else line cycle seconds, else 0
Per order: pbt = rt - ot, apt = pbt - dt, tq = gq + sq,
  avail = apt / pbt, perf = (not1 + not2) / apt, qual = (gq + rq) / tq (each 0 on a zero
  divisor), oee = avail * perf * qual.
A null flag matches no branch; null durations and piece values add 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.functions.columns import guarded_ratio
from linepulse.operators.joins import bounded_broadcast

PLANNED_STOP = "Planned Stop"
UNPLANNED_STOP = "Unplanned Stop"
PRODUCTION = "Production"
OK, NOK, REWORK = "OK", "NOK", "Rework"

KPI_COLUMNS = ["order_code", "rt_ms", "ot_ms", "dt_ms", "pbt_ms", "apt_ms", "not2_ms", "not1_ms",
               "gq", "tq", "avail", "perf", "qual", "oee"]


def segment_context(mes_segment: DataFrame, workcenter: DataFrame, mda_operation: DataFrame) -> DataFrame:
    """One row per segment with its line settings and operation (left joins; unknown keys give nulls)."""
    lines = bounded_broadcast(workcenter.select(
        "line_key", "line", "availability_enabled", "performance_enabled", "quality_enabled",
        "line_cycle_s"))
    ops = mda_operation.select("operation_key", "order_code", "product_code", "product_group_code",
                               "order_quantity", "cycle_s")
    return (mes_segment.select("segment_key", "line_key", "operation_key")
            .join(lines, "line_key", "left")
            .join(ops, "operation_key", "left"))


def _sum_if(cond: Column, value: Column) -> Column:
    return F.sum(F.when(cond, value).otherwise(F.lit(0)))


def kept_states(mda_state: DataFrame, state_kind: DataFrame) -> DataFrame:
    """State rows with a known (non-null) kind, carrying kind and category."""
    kinds = bounded_broadcast(state_kind.where(F.col("kind").isNotNull())
                              .select("state_key", "kind", "category_name"))
    return mda_state.join(kinds, "state_key", "inner")


def state_totals(mda_state: DataFrame, state_kind: DataFrame, with_first_start: bool = False) -> DataFrame:
    """Per segment with at least one kept state: total and per-kind durations (flags not yet applied).

    ``with_first_start`` adds ``first_start``, the earliest start of the segment's kept
    states, computed in the same aggregation (no second pass over the states).
    """
    dur = F.coalesce(F.col("duration_ms"), F.lit(0))
    kind = F.col("kind")
    extra = [F.min("start_time").alias("first_start")] if with_first_start else []
    return (kept_states(mda_state, state_kind)
            .groupBy("segment_key")
            .agg(F.sum(dur).alias("rt_ms"),
                 _sum_if(kind == PLANNED_STOP, dur).alias("planned_ms"),
                 _sum_if(kind == UNPLANNED_STOP, dur).alias("unplanned_ms"),
                 _sum_if(kind == PRODUCTION, dur).alias("production_ms"), *extra))


def summary_category_columns(categories: list[str]) -> dict[str, str]:
    """Column name of each category's duration in ``segment_state_summary`` (category names are free text)."""
    return {c: f"cat_{i}" for i, c in enumerate(categories)}


def segment_state_summary(mda_state: DataFrame, state_kind: DataFrame, categories: list[str]) -> DataFrame:
    """Everything the order jobs need from the machine states, in one pass over them.

    Per segment with state rows: ``any_start`` (earliest start of any state row, known
    kind or not), ``has_kept`` (some row has a known kind), the kept-state totals of
    ``state_totals``, and one kept-duration column per category in ``categories``
    (named by ``summary_category_columns``). The largest fact is scanned and shuffled
    once; start times, quantities, category durations and stop times all derive from
    this per-segment table, which is far smaller than the states.
    """
    kinds = bounded_broadcast(state_kind.select("state_key", "kind", "category_name"))
    dur = F.coalesce(F.col("duration_ms"), F.lit(0))
    kind = F.col("kind")
    kept = kind.isNotNull()
    cat = F.col("category_name")
    cols = summary_category_columns(categories)
    return (mda_state.join(kinds, "state_key", "left")
            .groupBy("segment_key")
            .agg(F.min("start_time").alias("any_start"),
                 F.max(kept).alias("has_kept"),
                 _sum_if(kept, dur).alias("rt_ms"),
                 _sum_if(kind == PLANNED_STOP, dur).alias("planned_ms"),
                 _sum_if(kind == UNPLANNED_STOP, dur).alias("unplanned_ms"),
                 _sum_if(kind == PRODUCTION, dur).alias("production_ms"),
                 *[_sum_if(kept & (cat == F.lit(c)), dur).alias(name) for c, name in cols.items()]))


def totals_from_summary(summary: DataFrame) -> DataFrame:
    """``state_totals`` rows taken from a ``segment_state_summary``."""
    return summary.where(F.col("has_kept")).select("segment_key", "rt_ms", "planned_ms", "unplanned_ms",
                                                   "production_ms")


def no_cycle_time(strict_zero: bool = True) -> Column:
    """Segments whose states all count as net operating time (performance not measured).

    By default a cycle time counts as missing only when both the operation's and the
    line's cycle times are exactly 0; ``strict_zero=False`` also treats null or negative
    cycle times as missing.
    """
    perf_off = F.col("performance_enabled") == F.lit(False)
    if strict_zero:
        both_zero = (F.col("cycle_s") == 0) & (F.col("line_cycle_s") == 0)
    else:
        both_zero = (F.coalesce(F.col("cycle_s"), F.lit(0.0)) <= 0) & \
                    (F.coalesce(F.col("line_cycle_s"), F.lit(0.0)) <= 0)
    return perf_off | both_zero


def _apply_state_flags(totals_with_ctx: DataFrame, strict_zero: bool = True) -> DataFrame:
    avail_on = F.col("availability_enabled")
    return totals_with_ctx.withColumns({
        "ot_ms": F.when(avail_on, F.col("planned_ms")).otherwise(F.lit(0)).cast("bigint"),
        "dt_ms": F.when(avail_on, F.col("unplanned_ms")).otherwise(F.lit(0)).cast("bigint"),
        "ut_ms": F.when(avail_on, F.col("production_ms")).otherwise(F.lit(0)).cast("bigint"),
        "not2_ms": F.when(no_cycle_time(strict_zero), F.col("rt_ms")).otherwise(F.lit(0)).cast("bigint"),
        "rt_ms": F.col("rt_ms").cast("bigint"),
    })


def segment_state_measures(mda_state: DataFrame, mes_segment: DataFrame, workcenter: DataFrame,
                           mda_operation: DataFrame, state_kind: DataFrame,
                           strict_zero: bool = True) -> DataFrame:
    """Per segment: rt_ms, ot_ms, dt_ms, ut_ms, not2_ms (see module docstring)."""
    ctx = segment_context(mes_segment, workcenter, mda_operation)
    seg = state_totals(mda_state, state_kind).join(ctx, "segment_key", "left")
    return _apply_state_flags(seg, strict_zero).select(
        "segment_key", "rt_ms", "ot_ms", "dt_ms", "ut_ms", "not2_ms")


def counter_totals(mda_counter: DataFrame, counter_kind: DataFrame) -> DataFrame:
    """Per non-null segment with counter rows: piece sums per counter kind (nulls add 0)."""
    kinds = bounded_broadcast(counter_kind.select("counter_key", "kind"))
    v = F.coalesce(F.col("value"), F.lit(0.0))
    kind = F.col("kind")
    return (mda_counter.where(F.col("segment_key").isNotNull())
            .join(kinds, "counter_key", "left")
            .groupBy("segment_key")
            .agg(_sum_if(kind == OK, v).alias("ok_pcs"),
                 _sum_if(kind == NOK, v).alias("nok_pcs"),
                 _sum_if(kind == REWORK, v).alias("rework_pcs")))


def _apply_counter_flags(totals_with_ctx: DataFrame) -> DataFrame:
    q_on = F.col("quality_enabled") == F.lit(True)
    q_off = F.col("quality_enabled") == F.lit(False)
    p_on = F.col("performance_enabled") == F.lit(True)
    t = F.coalesce(F.col("cycle_s"), F.col("line_cycle_s"), F.lit(0.0))
    ok, nok, rw = (F.coalesce(F.col(c), F.lit(0.0)) for c in ("ok_pcs", "nok_pcs", "rework_pcs"))
    zero = F.lit(0.0)
    return totals_with_ctx.withColumns({
        "gq": ok + F.when(q_off, nok).otherwise(zero),
        "sq": F.when(q_on, nok).otherwise(zero),
        "rq": F.when(q_on, rw).otherwise(zero),
        "not1_ms": F.when(p_on & (t > 0), (ok + nok) * t * F.lit(1000.0)).otherwise(zero),
    })


def segment_counter_measures(mda_counter: DataFrame, mes_segment: DataFrame, workcenter: DataFrame,
                             mda_operation: DataFrame, counter_kind: DataFrame) -> DataFrame:
    """Per segment with counter rows: gq, sq, rq, not1_ms (see module docstring)."""
    ctx = segment_context(mes_segment, workcenter, mda_operation)
    seg = counter_totals(mda_counter, counter_kind).join(ctx, "segment_key", "left")
    return _apply_counter_flags(seg).select("segment_key", "gq", "sq", "rq", "not1_ms")


def segment_measures(mda_state: DataFrame, mda_counter: DataFrame, mes_segment: DataFrame,
                     workcenter: DataFrame, mda_operation: DataFrame, state_kind: DataFrame,
                     counter_kind: DataFrame, strict_zero: bool = True,
                     with_first_start: bool = False, totals: DataFrame | None = None) -> DataFrame:
    """All measures per segment with kept states, plus its order, product and line.

    Counters of segments without kept states are dropped, as the KPI definition requires.
    ``totals`` replaces ``state_totals(mda_state, state_kind)`` where it is already computed.
    """
    ctx = segment_context(mes_segment, workcenter, mda_operation)
    if totals is None:
        totals = state_totals(mda_state, state_kind, with_first_start)
    seg = (totals
           .join(ctx, "segment_key", "left")
           .join(counter_totals(mda_counter, counter_kind), "segment_key", "left"))
    return _apply_counter_flags(_apply_state_flags(seg, strict_zero))


def kpis_from_sums(sums: DataFrame) -> DataFrame:
    """Add pbt/apt/tq and the guarded ratios to summed measures."""
    out = sums.withColumns({
        "pbt_ms": F.col("rt_ms") - F.col("ot_ms"),
        "tq": F.col("gq") + F.col("sq"),
    })
    out = out.withColumn("apt_ms", F.col("pbt_ms") - F.col("dt_ms"))
    out = out.withColumns({
        "avail": guarded_ratio(F.col("apt_ms"), F.col("pbt_ms")),
        "perf": guarded_ratio(F.col("not1_ms") + F.col("not2_ms"), F.col("apt_ms")),
        "qual": guarded_ratio(F.col("gq") + F.col("rq"), F.col("tq")),
    })
    return out.withColumn("oee", F.col("avail") * F.col("perf") * F.col("qual"))


SUMMED_MEASURES = {"rt_ms": "bigint", "ot_ms": "bigint", "dt_ms": "bigint", "not2_ms": "bigint",
                   "not1_ms": "double", "gq": "double", "sq": "double", "rq": "double"}


def sum_measures(seg: DataFrame, keys: list[str]) -> DataFrame:
    """Sum the per-segment measures over ``keys`` (all-null sums become 0)."""
    aggs = [F.coalesce(F.sum(c), F.lit(0).cast(t)).cast(t).alias(c) for c, t in SUMMED_MEASURES.items()]
    return seg.groupBy(*keys).agg(*aggs)


def order_kpis(mda_state: DataFrame, mda_counter: DataFrame, mes_segment: DataFrame,
               workcenter: DataFrame, mda_operation: DataFrame, state_kind: DataFrame,
               counter_kind: DataFrame, strict_zero: bool = True, totals: DataFrame | None = None) -> DataFrame:
    """One row per non-null order code: summed measures, availability, performance, quality, OEE."""
    seg = segment_measures(mda_state, mda_counter, mes_segment, workcenter, mda_operation,
                           state_kind, counter_kind, strict_zero, totals=totals)
    sums = sum_measures(seg.where(F.col("order_code").isNotNull()), ["order_code"])
    return kpis_from_sums(sums).select(*KPI_COLUMNS)


# DuckDB reference SQL over the raw tables (NaN is tested as "neither finite nor infinite",
# which catches every NaN bit pattern), written row-by-row from the definitions above
# (no pre-aggregation), used by tests to cross-check the Spark plans.
SEGMENT_CONTEXT_SQL = """
SELECT s.segment_key, w.line, w.availability_enabled AS av, w.performance_enabled AS pe,
       w.quality_enabled AS qe,
       CASE WHEN isfinite(w.line_cycle_s) OR isinf(w.line_cycle_s) THEN w.line_cycle_s END AS line_cycle_s,
       o.order_code, o.product_code,
       CASE WHEN isfinite(o.cycle_s) OR isinf(o.cycle_s) THEN o.cycle_s END AS cycle_s
FROM mes_segment s
LEFT JOIN workcenter w ON s.line_key = w.line_key
LEFT JOIN mda_operation o ON s.operation_key = o.operation_key
"""

SEGMENT_STATE_MEASURES_SQL = f"""
WITH ctx AS ({SEGMENT_CONTEXT_SQL})
SELECT m.segment_key,
  CAST(sum(coalesce(m.duration_ms, 0)) AS BIGINT) AS rt_ms,
  CAST(sum(CASE WHEN c.av AND k.kind = 'Planned Stop' THEN coalesce(m.duration_ms, 0) ELSE 0 END) AS BIGINT) AS ot_ms,
  CAST(sum(CASE WHEN c.av AND k.kind = 'Unplanned Stop' THEN coalesce(m.duration_ms, 0) ELSE 0 END) AS BIGINT) AS dt_ms,
  CAST(sum(CASE WHEN c.av AND k.kind = 'Production' THEN coalesce(m.duration_ms, 0) ELSE 0 END) AS BIGINT) AS ut_ms,
  CAST(sum(CASE WHEN (NOT c.pe) OR (c.cycle_s = 0 AND c.line_cycle_s = 0)
                THEN coalesce(m.duration_ms, 0) ELSE 0 END) AS BIGINT) AS not2_ms
FROM mda_state m
JOIN state_kind k ON m.state_key = k.state_key AND k.kind IS NOT NULL
LEFT JOIN ctx c ON m.segment_key = c.segment_key
GROUP BY m.segment_key
"""

SEGMENT_COUNTER_MEASURES_SQL = f"""
WITH ctx AS ({SEGMENT_CONTEXT_SQL}),
n AS (SELECT segment_key, counter_key, CASE WHEN isfinite(value) OR isinf(value) THEN value END AS v
      FROM mda_counter WHERE segment_key IS NOT NULL)
SELECT n.segment_key,
  coalesce(sum(CASE WHEN k.kind = 'OK' OR (k.kind = 'NOK' AND c.qe = false) THEN n.v ELSE 0 END), 0) AS gq,
  coalesce(sum(CASE WHEN k.kind = 'NOK' AND c.qe THEN n.v ELSE 0 END), 0) AS sq,
  coalesce(sum(CASE WHEN k.kind = 'Rework' AND c.qe THEN n.v ELSE 0 END), 0) AS rq,
  coalesce(sum(CASE WHEN k.kind IN ('OK', 'NOK') AND c.pe
                     AND coalesce(c.cycle_s, c.line_cycle_s, 0) > 0
                THEN n.v * coalesce(c.cycle_s, c.line_cycle_s, 0) * 1000 ELSE 0 END), 0) AS not1_ms
FROM n
LEFT JOIN counter_kind k ON n.counter_key = k.counter_key
LEFT JOIN ctx c ON n.segment_key = c.segment_key
GROUP BY n.segment_key
"""

ORDER_KPIS_SQL = f"""
WITH ctx AS ({SEGMENT_CONTEXT_SQL}),
st AS ({SEGMENT_STATE_MEASURES_SQL}),
ct AS ({SEGMENT_COUNTER_MEASURES_SQL}),
o AS (
  SELECT c.order_code,
    CAST(sum(st.rt_ms) AS BIGINT) AS rt_ms, CAST(sum(st.ot_ms) AS BIGINT) AS ot_ms,
    CAST(sum(st.dt_ms) AS BIGINT) AS dt_ms, CAST(sum(st.not2_ms) AS BIGINT) AS not2_ms,
    coalesce(sum(ct.not1_ms), 0) AS not1_ms, coalesce(sum(ct.gq), 0) AS gq,
    coalesce(sum(ct.sq), 0) AS sq, coalesce(sum(ct.rq), 0) AS rq
  FROM st LEFT JOIN ct ON st.segment_key = ct.segment_key
  LEFT JOIN ctx c ON st.segment_key = c.segment_key
  WHERE c.order_code IS NOT NULL
  GROUP BY c.order_code),
r AS (
  SELECT order_code, rt_ms, ot_ms, dt_ms, rt_ms - ot_ms AS pbt_ms, rt_ms - ot_ms - dt_ms AS apt_ms,
         not2_ms, not1_ms, gq, gq + sq AS tq,
         CASE WHEN rt_ms - ot_ms <> 0 THEN (rt_ms - ot_ms - dt_ms) / (rt_ms - ot_ms) ELSE 0 END AS avail,
         CASE WHEN rt_ms - ot_ms - dt_ms <> 0 THEN (not1_ms + not2_ms) / (rt_ms - ot_ms - dt_ms) ELSE 0 END AS perf,
         CASE WHEN gq + sq <> 0 THEN (gq + rq) / (gq + sq) ELSE 0 END AS qual
  FROM o)
SELECT *, avail * perf * qual AS oee FROM r
"""
