"""Evaluation tables on a small hand-made predictions table."""

import math

import pytest

from linepulse.models import evaluation as ev


@pytest.fixture()
def predictions(spark):
    rows = []
    for exp, shift in (("e1", 0.0), ("e2", 0.1)):
        for fam, scale in (("a", 1.0), ("b", 0.5)):
            for t in ("avail", "perf", "qual", "oee"):
                for i, y in enumerate((0.2, 0.4, 0.6, 0.8)):
                    rows.append((exp, t, fam, f"r{i}", y, y * scale + shift))
    return spark.createDataFrame(rows, "experiment string, target string, family string, row_id string, "
                                       "actual double, predicted double")


def test_metrics_by_hand(predictions):
    m = {(r["experiment"], r["target"], r["family"]): r for r in ev.holdout_metrics(predictions).collect()}
    r = m[("e2", "oee", "a")]
    assert r["rmse"] == pytest.approx(0.1) and r["mae"] == pytest.approx(0.1) and r["n"] == 4
    assert r["r2"] == pytest.approx(1 - 0.04 / 0.2)


def test_composite_and_correlations(spark, predictions):
    comp = {(r["experiment"], r["family"]): r for r in ev.composite_oee_metrics(predictions).collect()}
    errs = [y - y ** 3 for y in (0.2, 0.4, 0.6, 0.8)]
    assert comp[("e1", "a")]["rmse"] == pytest.approx(math.sqrt(sum(e * e for e in errs) / 4))
    corr = {(r["experiment"], r["target"], r["family_a"], r["family_b"]): r["correlation"]
            for r in ev.error_correlation(ev.residuals(predictions)).collect()}
    assert corr[("e1", "oee", "a", "a")] is None
    assert corr[("e1", "oee", "b", "b")] == pytest.approx(1.0)


def test_comparisons_are_variant_minus_baseline(predictions):
    m = ev.holdout_metrics(predictions)
    p = {(r["family"], r["target"]): r for r in ev.paired_comparison(m).collect()}
    assert p[("a", "oee")]["diff"] == pytest.approx(0.1)
    best = {(r["experiment"], r["target"]): r["family"] for r in ev.best_model_per_target(m).collect()}
    assert best[("e1", "oee")] == "a"
    layout = {(r["target"], r["family"], r["metric"]): (r["e1"], r["e2"]) for r in ev.metric_layout(m).collect()}
    assert layout[("oee", "a", "rmse")] == pytest.approx((0.0, 0.1))
