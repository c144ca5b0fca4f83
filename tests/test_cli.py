"""The command line runs a named job over a folder of tables and writes its result."""

import os
import tempfile

from linepulse.__main__ import jobs, main


def test_jobs_are_found():
    names = jobs()
    assert {"order_kpis", "training_set", "greedy_sequence", "oee_loss_waterfall"} <= set(names)


def test_runs_a_job(spark, small_root):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-test-"), "order_kpis")
    assert main(["order_kpis", small_root, out]) == 0
    assert spark.read.parquet(out).count() == jobs()["order_kpis"](spark, small_root).count()
