"""Line-month OEE and loss waterfall: reference SQL, the additive identity, a hand-computed case."""

import datetime

import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql
from linepulse.operators import changeover as co
from linepulse.operators import losses
from linepulse.plans import features, orders

CASES = [
    (orders.oee_by_line_month, losses.OEE_BY_LINE_MONTH_SQL),
    (orders.oee_loss_waterfall, losses.OEE_LOSS_WATERFALL_SQL),
    (features.changeover_matrix_by_line, co.CHANGEOVER_MATRIX_BY_LINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_root, job, sql):
    assert_matches_sql(job(spark, small_root), sql, small_root)


@pytest.mark.parametrize("job,sql", CASES[:2], ids=[c[0].__name__ for c in CASES[:2]])
def test_matches_reference_sql_on_odd_rows(spark, odd_root, job, sql):
    assert_matches_sql(job(spark, odd_root), sql, odd_root)


def test_losses_add_up_to_planned_busy_time(spark, small_root):
    w = orders.oee_loss_waterfall(spark, small_root)
    parts = F.col("availability_loss_h") + F.col("performance_loss_h") + F.col("quality_loss_h") + F.col("productive_h")
    assert w.count() > 0
    assert w.where(F.abs(parts - F.col("pbt_h")) > 1e-6).count() == 0


def test_hand_computed_line_month(spark):
    month = datetime.datetime(2024, 3, 1)
    h = 3_600_000
    # (order, line, month) rows: order a has rt 8 h, planned stops 2 h, unplanned 1 h, net time 4 h,
    # 60 good and 10 scrap; order b runs 2 h without cycle times (all net) with 30 good; order c has
    # no pieces (OEE 0) and is left out; order d's OEE is usable but its line is unknown
    rows = [("a", "L1", month, 8 * h, 2 * h, 1 * h, 0, 4.0 * h, 60.0, 10.0, 0.0),
            ("b", "L1", month, 2 * h, 0, 0, 2 * h, 0.0, 30.0, 0.0, 0.0),
            ("c", "L1", month, 1 * h, 0, 0, 0, 0.0, 0.0, 0.0, 0.0),
            ("d", None, month, 1 * h, 0, 0, 1 * h, 0.0, 5.0, 0.0, 0.0)]
    per_order = spark.createDataFrame(
        rows, "order_code string, line string, month timestamp, rt_ms bigint, ot_ms bigint, dt_ms bigint, "
              "not2_ms bigint, not1_ms double, gq double, sq double, rq double")
    sums = losses.usable_line_month(per_order)
    r = losses.oee_by_line_month(sums).collect()
    assert len(r) == 1
    r = r[0]
    assert (r["line"], r["orders"], r["pbt_h"], r["apt_h"]) == ("L1", 2, 8.0, 7.0)
    assert r["avail"] == pytest.approx(7 / 8)
    assert r["perf"] == pytest.approx(6 / 7)
    assert r["qual"] == pytest.approx(0.9)
    assert r["oee"] == pytest.approx(6 * 0.9 / 8)
    w = losses.oee_loss_waterfall(sums).first()
    assert (w["planned_stop_h"], w["availability_loss_h"]) == (2.0, 1.0)
    assert w["performance_loss_h"] == pytest.approx(1.0)
    assert w["quality_loss_h"] == pytest.approx(0.6)
    assert w["productive_h"] == pytest.approx(5.4)
