"""Order KPIs and order context against reference SQL, plus a hand-computed case."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql
from linepulse.operators import kpi, orders
from linepulse.plans import orders as jobs

CASES = [
    (jobs.order_kpis, kpi.ORDER_KPIS_SQL),
    (jobs.segment_state_measures, kpi.SEGMENT_STATE_MEASURES_SQL),
    (jobs.segment_counter_measures, kpi.SEGMENT_COUNTER_MEASURES_SQL),
    (jobs.order_context, orders.ORDER_CONTEXT_SQL),
    (jobs.order_start_time, orders.ORDER_START_TIME_SQL),
    (jobs.order_predecessor, orders.ORDER_PREDECESSOR_SQL),
    (jobs.order_quantity_unambiguous, orders.ORDER_QUANTITY_UNAMBIGUOUS_SQL),
    (jobs.order_state_durations, orders.ORDER_STATE_DURATIONS_SQL),
    (jobs.maintenance_flag, orders.MAINTENANCE_FLAG_SQL),
    (jobs.filtered_orders, orders.FILTERED_ORDERS_SQL),
    (jobs.integration_funnel, orders.INTEGRATION_FUNNEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_tables(spark, odd_root, job, sql):
    assert_matches_sql(job(spark, odd_root), sql, odd_root)


def _tables(spark):
    seg = spark.createDataFrame([(1, 10, 100), (2, 10, 100), (3, 20, 200), (4, None, 300)],
                                "segment_key long, line_key long, operation_key long")
    lines = spark.createDataFrame([(10, "L1", True, True, True, 2.0), (20, "L2", False, False, False, 0.0)],
                                  "line_key long, line string, availability_enabled boolean, "
                                  "performance_enabled boolean, quality_enabled boolean, line_cycle_s double")
    ops = spark.createDataFrame([(100, "A1", "P", "G", 10.0, 1.0), (200, "B2", "Q", None, 5.0, 0.0),
                                 (300, "C3", "R", None, None, None)],
                                "operation_key long, order_code string, product_code string, "
                                "product_group_code string, order_quantity double, cycle_s double")
    kinds = spark.createDataFrame([(1, "Production", "Produktion"), (2, "Planned Stop", "Pause"),
                                   (3, "Unplanned Stop", "Primär"), (4, None, "x")],
                                  "state_key long, kind string, category_name string")
    ckinds = spark.createDataFrame([(1, "OK"), (2, "NOK"), (3, "Rework")], "counter_key long, kind string")
    t = dt.datetime(2024, 1, 1)
    states = spark.createDataFrame(
        [(1, 1, t, 6000), (1, 1, t, 6000), (1, 2, t, 2000), (2, 3, t, 1000), (2, 4, t, 99999),
         (2, 9, t, 5000), (3, 1, t, 4000), (3, 2, t, None), (4, 1, t, 1000)],
        "segment_key long, state_key long, start_time timestamp_ntz, duration_ms long")
    counters = spark.createDataFrame(
        [(1, 1, 5.0), (1, 2, 1.0), (2, 3, 2.0), (2, 1, float("nan")), (3, 1, 3.0), (3, 2, 1.0), (5, 1, 7.0),
         (None, 1, 1.0)], "segment_key long, counter_key long, value double")
    return states, counters, seg, lines, ops, kinds, ckinds


def test_hand_computed_order(spark):
    states, counters, seg, lines, ops, kinds, ckinds = _tables(spark)
    counters = counters.withColumn("value", F.when(F.isnan("value"), None).otherwise(F.col("value")))
    out = {r["order_code"]: r for r in kpi.order_kpis(states, counters, seg, lines, ops, kinds, ckinds).collect()}
    a = out["A1"]
    # A1: segments 1 and 2 on L1 (all flags on, cycle 1 s); repeated row counts twice,
    # kind-less state (key 4) and unknown key 9 are dropped
    assert (a["rt_ms"], a["ot_ms"], a["dt_ms"]) == (15000, 2000, 1000)
    assert (a["pbt_ms"], a["apt_ms"], a["not2_ms"]) == (13000, 12000, 0)
    assert a["gq"] == 5.0 and a["tq"] == 6.0 and a["not1_ms"] == pytest.approx(6000.0)
    assert a["avail"] == pytest.approx(12 / 13) and a["perf"] == pytest.approx(0.5)
    assert a["qual"] == pytest.approx(7 / 6) and a["oee"] == pytest.approx(12 / 13 * 0.5 * 7 / 6)
    b = out["B2"]
    # B2 on L2: availability, performance and quality off, both cycle times 0
    assert (b["rt_ms"], b["ot_ms"], b["dt_ms"], b["not2_ms"]) == (4000, 0, 0, 4000)
    assert b["gq"] == 4.0 and b["tq"] == 4.0 and b["not1_ms"] == 0.0
    assert b["perf"] == pytest.approx(1.0) and b["qual"] == pytest.approx(1.0)
    c = out["C3"]
    # C3's segment has no line: flags are null and match no branch
    assert (c["rt_ms"], c["ot_ms"], c["not2_ms"], c["tq"]) == (1000, 0, 0, 0.0)
    assert c["qual"] == 0.0 and c["oee"] == 0.0


def test_law_total_covers_parts_without_negative_durations(spark, small_root):
    seg = jobs.segment_state_measures(spark, small_root)
    from linepulse.sources.tables import read_table

    neg = read_table(spark, small_root, "mda_state").where(F.col("duration_ms") < 0).select("segment_key")
    clean = seg.join(neg, "segment_key", "left_anti")
    assert clean.where(F.col("rt_ms") < F.col("ot_ms") + F.col("dt_ms") + F.col("ut_ms")).count() == 0


def test_kpi_plan_has_no_python_and_no_cartesian_product(spark, small_root):
    plan = jobs.order_kpis(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_maintenance_flag_examples(spark):
    from linepulse.functions.columns import is_maintenance_code

    df = spark.createDataFrame([("500000001",), ("500001",), ("1500001",), (" 5000001",)], "c string")
    got = dict(df.select("c", is_maintenance_code("c").alias("m")).collect())
    assert got == {"500000001": True, "500001": False, "1500001": False, " 5000001": False}
