"""Data profiling and auditing of the MES tables.

* hot_segment_profile   rows and duration per segment, to spot segments dominating the data
* dangling_references   fact and segment rows whose keys point at no dimension row
* input_rule_counts     rows breaking each declared entry rule (with a quarantine writer)
* stop_hours_by_line    planned, unplanned and production hours per line and month
* distinct_products_lines  products and lines offered for what-if scoring

Facts are reduced per key before they meet a dimension, so a key that holds a
large share of the rows is pre-aggregated inside each map task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linepulse.functions.columns import ms_to_hours
from linepulse.operators.joins import bounded_broadcast
from linepulse.operators.kpi import PLANNED_STOP, PRODUCTION, UNPLANNED_STOP, kept_states


def hot_segment_profile(mda_state: DataFrame) -> DataFrame:
    total = mda_state.select(F.count(F.lit(1))).scalar()
    return (mda_state.groupBy("segment_key")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.sum("duration_ms"), F.lit(0)).cast("bigint").alias("total_ms"))
            .withColumn("share", F.col("rows") / total))


def _dangling(fact: DataFrame, key: str, dim: DataFrame, dim_key: str, reference: str) -> DataFrame:
    per_key = fact.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    known = dim.select(F.col(dim_key).alias(key)).distinct().withColumn("__known", F.lit(True))
    joined = per_key.join(known, key, "left")
    return joined.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNotNull() & F.col("__known").isNull(), F.col("n"))),
                   F.lit(0)).cast("bigint").alias("dangling"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
    ).select(F.lit(reference).alias("reference"), "dangling", "null_keys")


def dangling_references(mda_state: DataFrame, mda_counter: DataFrame, mes_segment: DataFrame,
                        workcenter: DataFrame, mda_operation: DataFrame, state_kind: DataFrame,
                        counter_kind: DataFrame) -> DataFrame:
    parts = [
        _dangling(mda_state, "segment_key", mes_segment, "segment_key", "state.segment"),
        _dangling(mda_state, "state_key", state_kind, "state_key", "state.state_kind"),
        _dangling(mda_counter, "segment_key", mes_segment, "segment_key", "counter.segment"),
        _dangling(mda_counter, "counter_key", counter_kind, "counter_key", "counter.counter_kind"),
        _dangling(mes_segment, "line_key", workcenter, "line_key", "segment.line"),
        _dangling(mes_segment, "operation_key", mda_operation, "operation_key", "segment.operation"),
    ]
    return reduce(DataFrame.unionByName, parts)


# entry rules of the MES fact tables: table -> [(rule name, condition a row breaks)]
def input_rules() -> dict[str, list[tuple[str, object]]]:
    return {
        "mda_state": [("null_start", F.col("start_time").isNull()),
                      ("bad_duration", F.col("duration_ms").isNull() | (F.col("duration_ms") < 0))],
        "mda_counter": [("null_segment", F.col("segment_key").isNull()),
                        ("bad_value", F.col("value").isNull() | F.isnan(F.col("value")))],
        "mes_segment": [("null_line", F.col("line_key").isNull()),
                        ("null_operation", F.col("operation_key").isNull())],
    }


def input_rule_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking each rule, per table and rule (0 when none); one pass per table."""
    parts = []
    for table, rules in input_rules().items():
        counts = tables[table].agg(*[F.count_if(cond).alias(name) for name, cond in rules])
        parts.append(counts.unpivot([], [name for name, _ in rules], "rule", "bad_rows")
                     .select(F.lit(table).alias("table_name"), "rule", "bad_rows"))
    return reduce(DataFrame.unionByName, parts)


def split_by_rules(df: DataFrame, rules: list[tuple[str, object]]) -> tuple[DataFrame, DataFrame]:
    """(clean rows unchanged, breaking rows with an array column ``broken_rules``)."""
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
                      lambda x: x.isNotNull())
    marked = df.withColumn("broken_rules", broken)
    clean = marked.where(F.size("broken_rules") == 0).drop("broken_rules")
    bad = marked.where(F.size("broken_rules") > 0)
    return clean, bad


def quarantine(tables: dict[str, DataFrame], quarantine_root: str) -> dict[str, DataFrame]:
    """Write each table's breaking rows (raw columns plus the rules broken) under
    ``quarantine_root/<table>`` and return the clean rows, unchanged, per table."""
    clean_tables = {}
    for table, rules in input_rules().items():
        clean, bad = split_by_rules(tables[table], rules)
        bad.write.mode("append").parquet(f"{quarantine_root.rstrip('/')}/{table}")
        clean_tables[table] = clean
    return clean_tables


def stop_hours_by_line(mda_state: DataFrame, mes_segment: DataFrame, workcenter: DataFrame,
                       state_kind: DataFrame) -> DataFrame:
    dur = F.coalesce(F.col("duration_ms"), F.lit(0))
    kind = F.col("kind")
    per_seg = (kept_states(mda_state.where(F.col("start_time").isNotNull()), state_kind)
               .withColumn("month", F.trunc(F.to_date("start_time"), "month"))
               .groupBy("segment_key", "month")
               .agg(F.sum(F.when(kind == PLANNED_STOP, dur).otherwise(0)).alias("p"),
                    F.sum(F.when(kind == UNPLANNED_STOP, dur).otherwise(0)).alias("u"),
                    F.sum(F.when(kind == PRODUCTION, dur).otherwise(0)).alias("r")))
    lines = bounded_broadcast(workcenter.select("line_key", "line"))
    seg_line = mes_segment.select("segment_key", "line_key").join(lines, "line_key").where(F.col("line").isNotNull())
    return (per_seg.join(seg_line, "segment_key")
            .groupBy("line", "month")
            .agg(ms_to_hours(F.sum("p")).alias("planned_h"), ms_to_hours(F.sum("u")).alias("unplanned_h"),
                 ms_to_hours(F.sum("r")).alias("production_h")))


def downtime_pareto(mda_state: DataFrame, mes_segment: DataFrame, workcenter: DataFrame,
                    state_kind: DataFrame) -> DataFrame:
    """Unplanned-stop hours per line and stop category, ranked, with share and cumulative share.

    The classic downtime Pareto: which few stop reasons make up most of a line's
    unplanned downtime. States of kind 'Unplanned Stop' with a category count; the
    states are summed per segment and category map-side, then per line and category,
    and ranks and shares are a window over those few rows per line (ties by name).
    """
    dur = F.coalesce(F.col("duration_ms"), F.lit(0))
    stops = kept_states(mda_state, state_kind).where(
        (F.col("kind") == UNPLANNED_STOP) & F.col("category_name").isNotNull())
    per_seg = stops.groupBy("segment_key", "category_name").agg(
        F.sum(dur).alias("ms"), F.count(F.lit(1)).alias("events"))
    lines = bounded_broadcast(workcenter.select("line_key", "line"))
    seg_line = mes_segment.select("segment_key", "line_key").join(lines, "line_key").where(F.col("line").isNotNull())
    per_line = (per_seg.join(seg_line, "segment_key")
                .groupBy("line", "category_name")
                .agg(F.sum("ms").alias("ms"), F.sum("events").alias("events")))
    ranked = Window.partitionBy("line").orderBy(F.desc("ms"), F.asc("category_name"))
    whole = Window.partitionBy("line")
    total = F.sum("ms").over(whole)
    return per_line.select(
        "line", F.row_number().over(ranked).alias("rank"), "category_name", "events",
        ms_to_hours(F.col("ms")).alias("hours"),
        F.try_divide(F.col("ms").cast("double"), total).alias("share"),
        F.try_divide(F.sum("ms").over(ranked.rowsBetween(Window.unboundedPreceding, Window.currentRow))
                     .cast("double"), total).alias("cumulative_share"))


def distinct_products_lines(mda_operation: DataFrame, mes_segment: DataFrame, workcenter: DataFrame) -> DataFrame:
    products = (mda_operation.where(F.col("product_code").isNotNull())
                .select(F.lit("product").alias("kind"), F.col("product_code").alias("value")).distinct())
    lines = bounded_broadcast(workcenter.select("line_key", "line"))
    used = (mes_segment.select("line_key").distinct().join(lines, "line_key")
            .where(F.col("line").isNotNull())
            .select(F.lit("line").alias("kind"), F.col("line").alias("value")).distinct())
    return products.unionByName(used)


HOT_SEGMENT_PROFILE_SQL = """
SELECT segment_key, count(*) AS rows, CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS total_ms,
       count(*) / (SELECT count(*) FROM mda_state) AS share
FROM mda_state GROUP BY segment_key
"""

DANGLING_REFERENCES_SQL = """
SELECT 'state.segment' AS reference,
  count(*) FILTER (WHERE f.segment_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mes_segment d WHERE d.segment_key = f.segment_key)) AS dangling,
  count(*) FILTER (WHERE f.segment_key IS NULL) AS null_keys FROM mda_state f
UNION ALL SELECT 'state.state_kind',
  count(*) FILTER (WHERE f.state_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM state_kind d WHERE d.state_key = f.state_key)),
  count(*) FILTER (WHERE f.state_key IS NULL) FROM mda_state f
UNION ALL SELECT 'counter.segment',
  count(*) FILTER (WHERE f.segment_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mes_segment d WHERE d.segment_key = f.segment_key)),
  count(*) FILTER (WHERE f.segment_key IS NULL) FROM mda_counter f
UNION ALL SELECT 'counter.counter_kind',
  count(*) FILTER (WHERE f.counter_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM counter_kind d WHERE d.counter_key = f.counter_key)),
  count(*) FILTER (WHERE f.counter_key IS NULL) FROM mda_counter f
UNION ALL SELECT 'segment.line',
  count(*) FILTER (WHERE f.line_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM workcenter d WHERE d.line_key = f.line_key)),
  count(*) FILTER (WHERE f.line_key IS NULL) FROM mes_segment f
UNION ALL SELECT 'segment.operation',
  count(*) FILTER (WHERE f.operation_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mda_operation d WHERE d.operation_key = f.operation_key)),
  count(*) FILTER (WHERE f.operation_key IS NULL) FROM mes_segment f
"""

MES_INPUT_VALIDATION_SQL = """
SELECT 'mda_state' AS table_name, 'null_start' AS rule, count(*) FILTER (WHERE start_time IS NULL) AS bad_rows FROM mda_state
UNION ALL SELECT 'mda_state', 'bad_duration', count(*) FILTER (WHERE duration_ms IS NULL OR duration_ms < 0) FROM mda_state
UNION ALL SELECT 'mda_counter', 'null_segment', count(*) FILTER (WHERE segment_key IS NULL) FROM mda_counter
UNION ALL SELECT 'mda_counter', 'bad_value', count(*) FILTER (WHERE NOT (isfinite(value) OR isinf(value)) OR value IS NULL) FROM mda_counter
UNION ALL SELECT 'mes_segment', 'null_line', count(*) FILTER (WHERE line_key IS NULL) FROM mes_segment
UNION ALL SELECT 'mes_segment', 'null_operation', count(*) FILTER (WHERE operation_key IS NULL) FROM mes_segment
"""

STOP_HOURS_BY_LINE_SQL = """
SELECT w.line, CAST(date_trunc('month', m.start_time) AS DATE) AS month,
  sum(CASE WHEN k.kind = 'Planned Stop' THEN coalesce(m.duration_ms, 0) ELSE 0 END) / 3600000.0 AS planned_h,
  sum(CASE WHEN k.kind = 'Unplanned Stop' THEN coalesce(m.duration_ms, 0) ELSE 0 END) / 3600000.0 AS unplanned_h,
  sum(CASE WHEN k.kind = 'Production' THEN coalesce(m.duration_ms, 0) ELSE 0 END) / 3600000.0 AS production_h
FROM mda_state m
JOIN state_kind k ON m.state_key = k.state_key AND k.kind IS NOT NULL
JOIN mes_segment s ON m.segment_key = s.segment_key
JOIN workcenter w ON s.line_key = w.line_key
WHERE w.line IS NOT NULL AND m.start_time IS NOT NULL
GROUP BY 1, 2
"""

DISTINCT_PRODUCTS_LINES_SQL = """
SELECT DISTINCT 'product' AS kind, product_code AS value FROM mda_operation WHERE product_code IS NOT NULL
UNION ALL
SELECT DISTINCT 'line', w.line FROM mes_segment s JOIN workcenter w ON s.line_key = w.line_key WHERE w.line IS NOT NULL
"""

DOWNTIME_PARETO_SQL = """
WITH per_line AS (
  SELECT w.line, k.category_name, sum(coalesce(m.duration_ms, 0)) AS ms, count(*) AS events
  FROM mda_state m
  JOIN state_kind k ON m.state_key = k.state_key
  JOIN mes_segment s ON m.segment_key = s.segment_key
  JOIN workcenter w ON s.line_key = w.line_key
  WHERE k.kind = 'Unplanned Stop' AND k.category_name IS NOT NULL AND w.line IS NOT NULL
  GROUP BY 1, 2)
SELECT line, row_number() OVER (PARTITION BY line ORDER BY ms DESC, category_name) AS rank,
       category_name, events, ms / 3600000.0 AS hours,
       CASE WHEN sum(ms) OVER (PARTITION BY line) <> 0 THEN ms / sum(ms) OVER (PARTITION BY line) END AS share,
       CASE WHEN sum(ms) OVER (PARTITION BY line) <> 0 THEN
         sum(ms) OVER (PARTITION BY line ORDER BY ms DESC, category_name
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / sum(ms) OVER (PARTITION BY line) END
         AS cumulative_share
FROM per_line
"""
