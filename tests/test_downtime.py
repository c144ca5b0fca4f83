"""Downtime Pareto: reference SQL on clean and odd rows, and shares that close at one."""

import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql
from linepulse.operators import profile
from linepulse.plans import master_data


@pytest.mark.parametrize("root_name", ["small_root", "odd_root"])
def test_matches_reference_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    assert_matches_sql(master_data.downtime_pareto(spark, root), profile.DOWNTIME_PARETO_SQL, root)


def test_ranks_and_cumulative_share(spark):
    states = spark.createDataFrame(
        [(1, 10, 3_600_000), (1, 10, 3_600_000), (1, 11, 7_200_000), (2, 12, 1_800_000), (1, 13, 9_000_000)],
        "segment_key long, state_key long, duration_ms long")
    kinds = spark.createDataFrame(
        [(10, "Unplanned Stop", "jam"), (11, "Unplanned Stop", "alarm"), (12, "Unplanned Stop", "jam"),
         (13, "Production", "run")], "state_key long, kind string, category_name string")
    segments = spark.createDataFrame([(1, 100), (2, 100)], "segment_key long, line_key long")
    lines = spark.createDataFrame([(100, "L1")], "line_key long, line string")
    got = [r.asDict() for r in profile.downtime_pareto(states, segments, lines, kinds).orderBy("rank").collect()]
    # jam: 2 h + 0.5 h over three events; alarm: 2 h; production states do not count
    assert [(r["rank"], r["category_name"], r["events"], r["hours"]) for r in got] == [
        (1, "jam", 3, 2.5), (2, "alarm", 1, 2.0)]
    assert got[0]["share"] == pytest.approx(2.5 / 4.5)
    assert got[-1]["cumulative_share"] == pytest.approx(1.0)
