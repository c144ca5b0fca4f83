"""Shift, failure and audit reports against reference SQL and hand-computed cases."""

import datetime

import pytest
from compare import assert_matches_sql

from linepulse.operators import audits, line_reports
from linepulse.plans import reports

CASES = {"segment_oee_by_shift": line_reports.OEE_BY_SHIFT_SQL, "line_reliability": line_reports.LINE_RELIABILITY_SQL,
         "join_fan_out": audits.JOIN_FAN_OUT_SQL, "restated_order_kpis": audits.RESTATED_ORDER_KPIS_SQL}


@pytest.mark.parametrize("folder", ["small_root", "odd_root"])
@pytest.mark.parametrize("name", CASES)
def test_report_matches_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    assert_matches_sql(getattr(reports, name)(spark, root), CASES[name], root)


def test_touching_failures_count_once_also_across_midnight(spark):
    day = datetime.datetime(2024, 5, 1)
    at = [(8, 0, 10), (8, 5, 15), (9, 0, 10), (23, 50, 20), (24, 10, 5)]  # hour, minute, minutes of duration
    states = spark.createDataFrame([(1, 7, day + datetime.timedelta(hours=h, minutes=m), d * 60_000) for h, m, d in at],
                                   "segment_key long, state_key long, start_time timestamp_ntz, duration_ms long")
    row = line_reports.line_reliability(
        states, spark.createDataFrame([(1, 3)], "segment_key long, line_key long"),
        spark.createDataFrame([(3, "L")], "line_key long, line string"),
        spark.createDataFrame([(7, "Unplanned Stop", None)], "state_key long, kind string, category_name string")).first()
    assert row["failures"] == 3 and row["repair_h"] == pytest.approx(55 / 60) and row["mtbf_h"] == 0


def test_nothing_is_restated_after_the_last_load(spark, small_root):
    assert reports.restated_order_kpis(spark, small_root, datetime.datetime(2100, 1, 1)).isEmpty()
