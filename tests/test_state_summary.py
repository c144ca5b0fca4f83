"""The one-pass state summary gives the same pieces as reading the states for each piece."""

import pytest

from compare import assert_same_rows
from linepulse.models import training as tr
from linepulse.operators import prepare
from linepulse.plans import training as plans
from linepulse.plans.features import FeatureJobs

PIECES = ["kpis", "start_times", "predecessors", "quantities", "durations", "history"]


@pytest.mark.parametrize("piece", PIECES)
def test_shared_pass_matches_direct_reads(spark, odd_root, piece):
    direct = getattr(FeatureJobs(spark, odd_root, shared_state_pass=False), piece)
    shared = getattr(FeatureJobs(spark, odd_root, shared_state_pass=True), piece)
    assert_same_rows(shared, direct.toPandas())


def test_stop_hours_agree_where_direct_has_rows(spark, odd_root):
    direct = FeatureJobs(spark, odd_root, shared_state_pass=False).stop_hours
    shared = FeatureJobs(spark, odd_root, shared_state_pass=True).stop_hours
    # the summary also lists orders whose kept states are all outside the stop categories, at 0 hours
    assert shared.join(direct, "order_code", "left_anti").where("co_h + pe_h + se_h <> 0").count() == 0
    assert_same_rows(shared.join(direct.select("order_code"), "order_code", "left_semi"), direct.toPandas())


@pytest.mark.parametrize("search,trials", [("grid_search", "grid_search"), ("custom_metric_search", "metric_search")])
def test_searches_build_training_rows_without_reading_machine_data_again(spark, odd_root, monkeypatch, search, trials):
    files, whole = [], prepare.training_set

    def seen(predecessors, usable, *parts):
        files.extend(table.inputFiles() for table in (predecessors, usable, parts[-1]))
        return whole(predecessors, usable, *parts)

    monkeypatch.setattr(tr, trials, lambda _, design, *metrics: design)
    want = plans.ModelJobs(spark, odd_root).design.drop("features").toPandas()
    monkeypatch.setattr(prepare, "training_set", seen)
    assert_same_rows(getattr(plans, search)(spark, odd_root).drop("features"), want)
    assert files == [[], [], []]
