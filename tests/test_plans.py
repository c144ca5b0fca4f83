"""Plan shape and skew: facts are pruned and pre-aggregated before shuffles; a hot segment changes nothing."""

import glob
import os
import shutil
import tempfile

import pandas as pd
import pyarrow.parquet as pq

from compare import assert_matches_sql
from linepulse.operators import kpi
from linepulse.plans import orders


def _executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_state_scan_is_pruned_and_pre_aggregated(spark, small_root):
    df = orders.order_kpis(spark, small_root)
    df.write.format("noop").mode("overwrite").save()
    plan = _executed(df)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "mda_state" in line]
    assert scans, plan
    for line in scans:
        # the audit columns are never read
        assert "insert_date" not in line and "update_date" not in line
    # facts are summed per segment inside each map task before the shuffle by segment
    assert "partial_sum" in plan


def test_hot_segment_with_a_third_of_all_states(spark, small_root):
    # made-up skew for the test: one segment's first state is repeated until it holds a third of all rows
    work = tempfile.mkdtemp(prefix="hot-segment-")
    for path in glob.glob(os.path.join(small_root, "*.parquet")):
        shutil.copyfile(path, os.path.join(work, os.path.basename(path)))
    states = pq.read_table(os.path.join(small_root, "mda_state.parquet")).to_pandas()
    hot = states.iloc[[0]]
    extra = pd.concat([hot] * (len(states) // 2), ignore_index=True)
    skewed = pd.concat([states, extra], ignore_index=True)
    skewed.to_parquet(os.path.join(work, "mda_state.parquet"), index=False)
    share = (skewed["segment_key"] == hot["segment_key"].iloc[0]).mean()
    assert share >= 1 / 3
    assert_matches_sql(orders.order_kpis(spark, work), kpi.ORDER_KPIS_SQL, work)
