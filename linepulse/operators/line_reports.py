"""Reports on shifts and failures.

* oee_by_shift       availability, performance, quality and OEE per work shift
* line_reliability   mean time between failures and to repair, per line
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linepulse.functions.columns import ms_to_hours
from linepulse.operators import kpi
from linepulse.operators.joins import bounded_broadcast

# a changeover is an unplanned stop in the MES, but no failure
CHANGEOVER = "Auftragswechsel"


def oee_by_shift(measures: DataFrame, mes_segment: DataFrame, shift_event: DataFrame) -> DataFrame:
    """KPIs of the summed segment measures per shift that a segment names.

    A segment counts wholly toward its own shift. A shift without measures has sums and ratios of 0; one
    that ``shift_event`` lacks has no times and crew.
    """
    segments = mes_segment.where(F.col("shift_key").isNotNull()).select("segment_key", "shift_key")
    sums = kpi.sum_measures(segments.join(measures.select("segment_key", *kpi.SUMMED_MEASURES), "segment_key", "left"),
                            ["shift_key"])
    shifts = shift_event.select("shift_key", "start_time", "end_time", "crew")
    return kpi.kpis_from_sums(sums).join(shifts, "shift_key", "left").select(
        "shift_key", "start_time", "end_time", "crew", "pbt_ms", "apt_ms", "tq", "avail", "perf", "qual", "oee")


def line_reliability(mda_state: DataFrame, mes_segment: DataFrame, workcenter: DataFrame,
                     state_kind: DataFrame) -> DataFrame:
    """Failures, hours of repair and production, and their means per line.

    Overlapping or touching intervals of a segment count once. An interval adds the time past the latest end
    before it. That end is a running maximum within a day, joined by the maximum of the segment's earlier
    days, so that a segment with very many intervals is spread over tasks.
    """
    kind, category = F.col("kind"), F.col("category_name")
    failure = (kind == kpi.UNPLANNED_STOP) & (category.isNull() | (category != CHANGEOVER))
    kinds = bounded_broadcast(state_kind.select("state_key", F.when(failure, True).when(kind == kpi.PRODUCTION, False)
                                                .alias("failure")).where("failure IS NOT NULL"))
    start = F.unix_micros(F.col("start_time").cast("timestamp"))
    spans = (mda_state.where(F.col("start_time").isNotNull() & (F.col("duration_ms") > 0)).join(kinds, "state_key")
             .select("segment_key", "failure", start.alias("a"), (start + F.col("duration_ms") * 1000).alias("b"))
             .distinct().withColumn("day", F.floor(F.col("a") / F.lit(86_400_000_000))))
    key = ["segment_key", "failure"]
    earlier = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (spans.groupBy(*key, "day").agg(F.max("b").alias("day_end"))
               .select(*key, "day", F.max("day_end").over(earlier).alias("carried")))
    before = Window.partitionBy(*key, "day").orderBy("a", "b").rowsBetween(Window.unboundedPreceding, -1)
    merged = (spans.withColumn("reached", F.max("b").over(before)).join(carried, [*key, "day"])
              .withColumn("reached", F.greatest("reached", "carried"))
              .withColumn("new", F.coalesce(F.col("a") > F.col("reached"), F.lit(True)))
              .withColumn("ms", F.greatest(F.lit(0), F.col("b") - F.greatest("a", "reached")) / 1000)
              .groupBy(*key).agg(F.count_if("new").alias("n"), F.sum("ms").alias("ms")))
    lines = bounded_broadcast(workcenter.select("line_key", "line"))
    sums = (merged.join(mes_segment.select("segment_key", "line_key"), "segment_key").join(lines, "line_key")
            .groupBy("line").agg(F.sum(F.when(F.col("failure"), F.col("n")).otherwise(0)).alias("failures"),
                                 ms_to_hours(F.sum(F.when(F.col("failure"), F.col("ms")).otherwise(0))).alias("repair_h"),
                                 ms_to_hours(F.sum(F.when(~F.col("failure"), F.col("ms")).otherwise(0)))
                                 .alias("production_h")))
    return sums.withColumns({"mttr_h": F.try_divide("repair_h", "failures"),
                             "mtbf_h": F.try_divide("production_h", "failures")})


OEE_BY_SHIFT_SQL = f"""
WITH st AS ({kpi.SEGMENT_STATE_MEASURES_SQL}), ct AS ({kpi.SEGMENT_COUNTER_MEASURES_SQL}),
s AS (SELECT g.shift_key, coalesce(sum(rt_ms - ot_ms), 0)::BIGINT AS pbt_ms,
             coalesce(sum(rt_ms - ot_ms - dt_ms), 0)::BIGINT AS apt_ms, coalesce(sum(not2_ms), 0) + coalesce(sum(not1_ms), 0) AS net,
             coalesce(sum(gq + sq), 0) AS tq, coalesce(sum(gq + rq), 0) AS good
      FROM mes_segment g LEFT JOIN st ON g.segment_key = st.segment_key LEFT JOIN ct ON st.segment_key = ct.segment_key
      WHERE g.shift_key IS NOT NULL GROUP BY g.shift_key),
r AS (SELECT *, CASE WHEN pbt_ms <> 0 THEN apt_ms / pbt_ms ELSE 0 END AS avail,
             CASE WHEN apt_ms <> 0 THEN net / apt_ms ELSE 0 END AS perf, CASE WHEN tq <> 0 THEN good / tq ELSE 0 END AS qual
      FROM s)
SELECT r.shift_key, e.start_time, e.end_time, e.crew, pbt_ms, apt_ms, tq, avail, perf, qual, avail * perf * qual AS oee
FROM r LEFT JOIN shift_event e ON r.shift_key = e.shift_key
"""

LINE_RELIABILITY_SQL = """
WITH i AS (
  SELECT m.segment_key, k.kind = 'Production' AS running, epoch_us(m.start_time) AS a,
         epoch_us(m.start_time) + m.duration_ms * 1000 AS b
  FROM mda_state m JOIN state_kind k ON m.state_key = k.state_key
  WHERE m.start_time IS NOT NULL AND m.duration_ms > 0 AND (k.kind = 'Production'
        OR (k.kind = 'Unplanned Stop' AND k.category_name IS DISTINCT FROM 'Auftragswechsel'))),
f AS (SELECT *, coalesce(a > max(b) OVER (PARTITION BY segment_key, running ORDER BY a, b
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)::INT AS fresh FROM i),
g AS (SELECT *, sum(fresh) OVER (PARTITION BY segment_key, running ORDER BY a, b ROWS UNBOUNDED PRECEDING) AS part FROM f),
p AS (SELECT segment_key, running, (max(b) - min(a)) / 3.6e9 AS h FROM g GROUP BY segment_key, running, part),
l AS (SELECT w.line, count(*) FILTER (NOT running) AS failures, coalesce(sum(h) FILTER (NOT running), 0) AS repair_h,
             coalesce(sum(h) FILTER (running), 0) AS production_h
      FROM p JOIN mes_segment s ON p.segment_key = s.segment_key JOIN workcenter w ON s.line_key = w.line_key GROUP BY w.line)
SELECT *, repair_h / nullif(failures, 0) AS mttr_h, production_h / nullif(failures, 0) AS mtbf_h FROM l
"""
