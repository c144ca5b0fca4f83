"""Model families against closed forms, planted signals and persistence."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from compare import data_dir
from linepulse.models import estimators
from linepulse.models import evaluation as ev
from linepulse.models import families as fam
from linepulse.models import sizing
from linepulse.models import training as tr
from linepulse.models.design import with_code_indicators
from linepulse.plans.training import ModelJobs


def _design(spark, n=300, seed=1, step=False):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    y = (np.where(x[:, 0] > 0, 1.0, 0.0) if step else 1.5 * x[:, 0] - 0.5 * x[:, 1] + 0.2) \
        + rng.normal(0, 0.05, n)
    rows = [(f"r{i}", bool(i % 10 == 0), int(i % 5), float(y[i]), *map(float, x[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "row_id string, is_holdout boolean, fold int, y double, a double, b double, "
                                     "c double")
    return VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df), x, y


def _closed_form(x, y, alpha):
    n, p = x.shape
    x1 = np.hstack([x, np.ones((n, 1))])
    reg = alpha * np.eye(p + 1)
    reg[-1, -1] = 0.0
    return np.linalg.solve(x1.T @ x1 + reg, x1.T @ y)


@pytest.mark.parametrize("family,alpha", [("linear", 0.0), ("ridge", 1.0), ("ridge", 50.0)])
def test_least_squares_match_closed_form(spark, family, alpha):
    df, x, y = _design(spark)
    train = df.where(~F.col("is_holdout"))
    idx = [i for i in range(len(y)) if i % 10 != 0]
    w = _closed_form(x[idx], y[idx], alpha)
    model = fam.fit(family, train, "y", {"alpha": alpha}, 3)
    got = np.array([r["prediction"] for r in model.transform(df).orderBy(F.col("row_id")).collect()])
    order = sorted(range(len(y)), key=lambda i: f"r{i}")
    want = np.hstack([x, np.ones((len(y), 1))])[order] @ w
    assert np.allclose(got, want, atol=1e-6)


def _relative_error(predictions, design, target):
    """Holdout RMSE as a multiple of that of the training mean."""
    mean = design.where(~F.col("is_holdout")).agg(F.avg(target)).first()[0]
    both = predictions.where(F.col("target") == target).join(design.select("row_id", F.col(target).alias("y")), "row_id")
    return both.agg(F.sqrt(F.sum((F.col("y") - F.col("predicted")) ** 2) / F.sum((F.col("y") - mean) ** 2))).first()[0]


LEARNED = ["tree", "forest", "gbt_depthwise", "gbt_leafwise", "gbt_symmetric", "kernel", "network"]


@pytest.mark.parametrize("family", ["poly", *LEARNED])
def test_families_learn_a_planted_signal(spark, family):
    df, _, _ = _design(spark, step=family in ("tree", "forest"))
    df = df.withColumn("pbt_h", F.col("y") + 10)
    params = {"epochs": 400, "rate": 0.01} if family == "network" else {}
    assert _relative_error(tr.holdout_predictions(df, family, ["pbt_h"], params), df, "pbt_h") < 0.8


@pytest.mark.parametrize("family", ["tree", "forest", "gbt_depthwise", "gbt_leafwise", "gbt_symmetric"])
def test_a_high_step_that_covers_a_tenth_of_the_rows_is_learned(spark, family):
    df, _, _ = _design(spark, n=600)
    df = df.withColumn("pbt_h", F.when(F.col("a") > 1.28, 200.0).otherwise(5.0) + F.col("b"))
    assert _relative_error(tr.holdout_predictions(df, family, ["pbt_h"]), df, "pbt_h") < 0.4


@pytest.fixture(scope="module")
def orders_design(spark):
    return ModelJobs(spark, data_dir("sf0.01")).design


@pytest.mark.parametrize("family", LEARNED)
def test_holdout_error_on_orders_stays_near_that_of_the_mean_or_below(orders_design, family):
    got = tr.holdout_predictions(orders_design, family).persist()
    assert {t: e for t in tr.TARGETS if (e := _relative_error(got, orders_design, t)) > 1.1} == {}
    got.unpersist()


def test_polynomial_reaches_the_least_residual(spark):
    df, x, y = _design(spark)
    model = fam.fit("poly", df, "y", {}, 3)
    terms = np.column_stack([np.ones(len(x)), x, *[x[:, i] * x[:, j] for i in range(3) for j in range(i, 3)]])
    least = np.linalg.lstsq(terms, y, rcond=None)[1][0]
    got = model.transform(df).agg(F.sum((F.col("y") - F.col("prediction")) ** 2)).first()[0]
    assert got == pytest.approx(least, rel=1e-6)


@pytest.mark.parametrize("family,params", [("network", {"epochs": 40, "rate": 0.01}), ("kernel", {"steps": 8})])
def test_custom_families_do_not_depend_on_partitions(spark, family, params):
    df, _, _ = _design(spark)

    def predicted(parts):
        model = fam.fit(family, df.repartition(parts), "y", params, 3)
        return [r["prediction"] for r in model.transform(df).orderBy("row_id").collect()]

    assert np.allclose(predicted(1), predicted(2), atol=1e-6)
    assert np.allclose(predicted(2), predicted(16), atol=1e-6)


def test_a_network_learns_from_several_blocks_in_few_jobs(spark, monkeypatch):
    monkeypatch.setattr(estimators, "SHARD_ROWS", 100, raising=False)
    df, _, y = _design(spark)

    def predicted(parts):
        spark.sparkContext.setJobGroup(f"blocks-{parts}", "network")
        model = fam.fit("network", df.repartition(parts), "y", {"epochs": 600, "rate": 0.01}, 3)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup(f"blocks-{parts}")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert len(jobs) < 100
        return {r["row_id"]: r["prediction"] for r in model.transform(df).collect()}

    two, many = predicted(2), predicted(16)
    assert two == pytest.approx(many, abs=1e-2)
    assert np.mean([(two[f"r{i}"] - y[i]) ** 2 for i in range(len(y))]) < 0.1 * np.var(y)


def test_a_network_needs_few_epochs_for_large_tables(spark, monkeypatch):
    monkeypatch.setattr(estimators, "SHARD_ROWS", 200)
    monkeypatch.setattr(estimators, "CHUNK_ROWS", 10)
    df, _, y = _design(spark)
    model = fam.fit("network", df, "y", {"epochs": 60}, 3)
    got = {r["row_id"]: r["prediction"] for r in model.transform(df).collect()}
    assert np.mean([(got[f"r{i}"] - y[i]) ** 2 for i in range(len(y))]) < 0.1 * np.var(y)


def test_smallest_size_within_a_standard_error_wins():
    e = np.array([[4.0, 5.0, 6.0, 5.0], [1.0, 1.1, 0.9, 1.0], [1.0, 1.0, 0.9, 1.05]])  # squared errors of 3 sizes
    sums = np.concatenate([e.sum(1), (e @ e.T).ravel(), [4.0]])
    assert sizing.smallest_good(sums) == 1


def test_a_search_tunes_by_the_callers_metric(spark):
    df, _, _ = _design(spark)
    # one made-up outlier a fold rules the squared error, but not the median
    df = df.withColumn("pbt_h", F.col("y") + 10 + F.when(F.col("row_id").isin("r1", "r2", "r3", "r4", "r5"), 500).otherwise(0))
    own = {"rmse": ev.rmse, "median_ae": ev.median_ae, "worst": lambda actual, predicted: F.max(F.abs(actual - predicted))}
    got = tr.metric_search(spark, df, own, ["pbt_h"]).collect()
    by_grid = {r["alpha"]: r["mean_rmse"] for r in tr.grid_search(spark, df, ["pbt_h"]).collect()}
    assert {r["alpha"]: r["mean_error"] for r in got if r["metric"] == "rmse"} == pytest.approx(by_grid)
    assert all(r["mean_error"] > 400 for r in got if r["metric"] == "worst")
    assert all(sum(r["is_best"] for r in got if r["metric"] == m) == 1 for m in own)
    found = tr.random_search(spark, df, "ridge", "pbt_h", draws=3, metric=ev.median_ae).collect()
    assert all(r["mean_rmse"] < 20 for r in found)


def test_products_as_indicators_share_one_for_the_unseen(spark):
    rows = [("r1", False, 0, 1.0, 0, 1), ("r2", False, 1, 2.0, 1, 0), ("r3", True, None, 3.0, 2, None), ("r4", True, None, 3.0, 3, 1)]
    df = spark.createDataFrame(rows, "row_id string, is_holdout boolean, fold int, x double, product_code_enc_raw int, "
                                     "previous_product_code_enc_raw int")
    df = VectorAssembler(inputCols=["x"], outputCol="features").transform(df)
    out = {r["row_id"]: list(r["features"].toArray()) for r in with_code_indicators(df, ["x"]).collect()}
    assert out["r1"] == [1, 1, 0, 0, 0, 1, 0] and out["r2"] == [2, 0, 1, 0, 1, 0, 0]
    assert out["r3"] == [3, 0, 0, 1, 0, 0, 1] and out["r4"] == [3, 0, 0, 1, 0, 1, 0]


def test_saved_model_reloads_and_scores_the_same(spark, tmp_path):
    df, _, _ = _design(spark)
    model = fam.fit("kernel", df, "y", {}, 3)
    path = str(tmp_path / "m")
    model.write().overwrite().save(path)
    again = PipelineModel.load(path)
    a = [r["prediction"] for r in model.transform(df).orderBy("row_id").collect()]
    b = [r["prediction"] for r in again.transform(df).orderBy("row_id").collect()]
    assert np.allclose(a, b)


def test_cross_validation_pools_out_of_fold_rows(spark):
    df, _, _ = _design(spark)
    hours = df.withColumn("pbt_h", F.col("y") + 10.0)
    cv = tr.cross_validation(hours, "linear", ["pbt_h"]).first()
    assert cv["n"] == 270 and cv["cv_rmse"] < 0.1


def test_best_model_lookup_breaks_ties_by_family_then_experiment(spark):
    reg = spark.createDataFrame([("e2", "oee", "tree", 0.5, "p1"), ("e1", "oee", "tree", 0.5, "p2"),
                                 ("e1", "oee", "ridge", 0.5, "p3"), ("e1", "oee", "linear", None, "p4"),
                                 ("e1", "qual", "linear", 0.1, "p5")],
                                "experiment string, target string, family string, val_rmse double, path string")
    got = {r["target"]: r["path"] for r in tr.best_model_lookup(reg).collect()}
    assert got == {"oee": "p3", "qual": "p5"}


def test_models_are_fitted_for_the_targets_asked_for_only(spark, monkeypatch):
    df, _, _ = _design(spark)
    jobs, fitted, whole = ModelJobs(spark, ""), [], tr.training_matrix
    jobs.design_and_names = df, ["a", "b", "c"]

    def one_family(spark, design, experiment, store, families, targets, **options):
        fitted.extend(targets)
        return whole(spark, design, experiment, store, ["linear"], targets, **options)

    monkeypatch.setattr(tr, "training_matrix", one_family)
    assert set(jobs.best_models(["y"])) == {"y"} == set(fitted)


def test_grid_of_a_family_is_tried_in_full(spark):
    df, _, _ = _design(spark)
    got = tr.family_grid_search(spark, df, "tree", "y", {"max_depth": [1, 5], "min_leaf": [2]}).collect()
    assert {(r["params"]["max_depth"], r["is_best"]) for r in got} == {("1", False), ("5", True)}


def test_every_tuned_parameter_is_one_of_its_family():
    for family in fam.FAMILIES[1:]:
        assert set(tr.search_space(family)) <= set(fam.DEFAULTS[family]), family
        if family != "network":
            assert set(tr.default_grid(family)) <= set(fam.DEFAULTS[family]), family
