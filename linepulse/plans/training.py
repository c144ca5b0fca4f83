"""Model training, tuning, registry and what-if scoring jobs."""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.models import backtest
from linepulse.models import design as dsg
from linepulse.models import explain
from linepulse.models import families as fam
from linepulse.models import training as tr
from linepulse.models.evaluation import Metric
from linepulse.models.parallel import parallel
from linepulse.operators import prepare
from linepulse.operators import scheduling as sch
from linepulse.plans.scheduling import PlanJobs
from linepulse.session import cut_lineage, fresh_dir


class ModelJobs(PlanJobs):
    @cached_property
    def stats(self):
        return prepare.feature_stats(self.encoded, prepare.NUMERIC_FEATURES)

    @cached_property
    def lines(self):
        return dsg.line_list(self.training)

    @cached_property
    def design_and_names(self):
        d, names = dsg.design_table(self.encoded, self.split, self.folds, self.stats, self.lines)
        return cut_lineage(d), names

    @property
    def design(self) -> DataFrame:
        return self.design_and_names[0]

    def holdout(self, family: str, params: dict | None = None) -> DataFrame:
        return tr.holdout_predictions(self.design, family, params=params)

    def best_models(self, targets=dsg.TARGETS):
        """The best saved model of each of ``targets``; only their models are fitted."""
        return tr.load_best_models(tr.best_model_lookup(tr.read_registry(self.spark, self.model_store(targets=targets))))

    @cached_property
    def requests(self) -> DataFrame:
        return sch.request_features(self.plan_orders, self.percentiles, self.historic, self.codes)

    def model_store(self, experiment: str = "base", families=tuple(fam.FAMILIES), targets=dsg.TARGETS) -> str:
        store = fresh_dir(self.spark, "model-store")
        tr.training_matrix(self.spark, self.design, experiment, store, families, targets, cross_validate=False)
        return store


class SearchJobs(ModelJobs):
    """Design rows for the ridge searches, without going through the machine data again for the training rows.

    The changeover history already holds the usable orders with their predecessors, and their KPIs are kept.
    """

    @cached_property
    def usable(self) -> DataFrame:
        return cut_lineage(super().usable)

    @cached_property
    def training(self) -> DataFrame:
        return cut_lineage(prepare.training_set(self.history, self.usable, self.quantities, self.percentiles,
                                                self.historic, self.usable))


def _train(family: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return ModelJobs(spark, root).holdout(family)

    job.__name__ = f"train_{family}"
    job.__doc__ = f"Holdout predictions (row_id, target, predicted) of the {family} family for every target."
    return job


train_linear = _train("linear")
train_ridge = _train("ridge")
train_poly = _train("poly")
train_tree = _train("tree")
train_forest = _train("forest")
train_gbt_depthwise = _train("gbt_depthwise")
train_gbt_leafwise = _train("gbt_leafwise")
train_gbt_symmetric = _train("gbt_symmetric")
train_kernel_regressor = _train("kernel")
train_neural_regressor = _train("network")


def cross_validation(spark: SparkSession, root: str) -> DataFrame:
    return tr.cross_validation(ModelJobs(spark, root).design, "linear")


def grid_search(spark: SparkSession, root: str) -> DataFrame:
    return tr.grid_search(spark, SearchJobs(spark, root).design)


def custom_metric_search(spark: SparkSession, root: str, metrics: dict[str, Metric] | None = None) -> DataFrame:
    """Ridge penalties judged by the caller's error functions (median absolute error and RMSE unless given)."""
    return tr.metric_search(spark, SearchJobs(spark, root).design, metrics)


def monthly_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Error of predicting each month's orders from the months before, per target."""
    jobs = ModelJobs(spark, root)
    return backtest.monthly_backtest(jobs.training, jobs.history, jobs.predecessors)


def random_search(spark: SparkSession, root: str) -> DataFrame:
    return tr.random_search(spark, ModelJobs(spark, root).design, "tree", "oee")


def adaptive_search(spark: SparkSession, root: str) -> DataFrame:
    return tr.adaptive_search(spark, ModelJobs(spark, root).design, "tree", "oee")


def network_tuning(spark: SparkSession, root: str) -> DataFrame:
    return tr.adaptive_search(spark, ModelJobs(spark, root).design, "network", "oee", n_folds=1)


def training_matrix(spark: SparkSession, root: str) -> DataFrame:
    jobs = ModelJobs(spark, root)
    store = fresh_dir(spark, "model-store")
    return tr.training_matrix(spark, jobs.design, "e1", store, families=fam.FAMILIES)


def best_model_lookup(spark: SparkSession, root: str) -> DataFrame:
    jobs = ModelJobs(spark, root)
    return tr.best_model_lookup(tr.read_registry(spark, jobs.model_store()))


def multi_target_scoring(spark: SparkSession, root: str) -> DataFrame:
    jobs = ModelJobs(spark, root)
    rows = dsg.scoring_rows(jobs.requests, jobs.historic, jobs.stats, jobs.lines, jobs.design_and_names[1])
    scored = tr.score(rows, jobs.best_models())
    return scored.select("plan_id", "position",
                         *[(F.col(t) * 100.0).alias(f"{t}_pct") for t in dsg.RATIO_TARGETS], "apt_h", "pbt_h")


def plan_line_choice(spark: SparkSession, root: str) -> DataFrame:
    """Every plan scored on every line with the best saved models, to find the line that ends soonest."""
    jobs = ModelJobs(spark, root)
    offered = (jobs.requests.withColumnRenamed("line", "own_line")
               .withColumn("line", F.explode(F.array(*[F.lit(line) for line in jobs.lines]))))
    keys = ("plan_id", "position", "line")
    rows = dsg.scoring_rows(offered, jobs.historic, jobs.stats, jobs.lines, jobs.design_and_names[1], keys)
    targets = ("pbt_h", "oee")
    return sch.line_choice(offered, tr.score(rows, jobs.best_models(targets), targets, keys), jobs.training)


def _explained(jobs: ModelJobs, target: str = "oee") -> DataFrame:
    design, names = jobs.design_and_names
    background = explain.background_sample(design.where(~F.col("is_holdout")))
    return explain.shapley_values(jobs.best_models([target])[target], design.where(F.col("is_holdout")), background, names)


def shapley_values(spark: SparkSession, root: str) -> DataFrame:
    """Contributions of each input to each holdout OEE prediction of the best saved model."""
    return _explained(ModelJobs(spark, root))


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    return explain.feature_importance(_explained(ModelJobs(spark, root)))


def contribution_against_value(spark: SparkSession, root: str, features=("order_quantity", "p10_co")) -> DataFrame:
    """Feature values of each holdout order against their contributions to its predicted OEE."""
    jobs = ModelJobs(spark, root)
    rows = jobs.training.withColumn("row_id", prepare.row_id())
    return explain.contribution_against_value(_explained(jobs), rows, list(features))


SWEEP_RATIOS = (0.30, 0.25, 0.20, 0.15, 0.10, 0.05)
SWEEP_TRIALS = 4


def experiment_sweep(spark: SparkSession, root: str, families=tuple(fam.FAMILIES), targets=("oee", "pbt_h"),
                     cross_validate: bool = False) -> DataFrame:
    """Training-matrix runs of every family for each setting, as one runs table.

    One setting is varied at a time from the base experiment (holdout 10 %, z-scored inputs, product codes as
    numbers, default parameters): the holdout ratio, no scaling, products as indicators, and tuned parameters.
    The size of trees and ensembles is found in the base experiment and kept in all others.
    """
    jobs = ModelJobs(spark, root)
    store, sizes = fresh_dir(spark, "sweep-store"), {}

    def design(ratio: float = prepare.HOLDOUT_RATIO, stats=None) -> DataFrame:
        split = prepare.holdout_split(jobs.training, ratio=ratio)
        rows, _ = dsg.design_table(jobs.encoded, split, prepare.fold_assignment(split), stats or jobs.stats, jobs.lines)
        return cut_lineage(rows)

    def run(name: str, rows: DataFrame, params: dict | None = None) -> DataFrame:
        return tr.training_matrix(spark, rows, name, store, families, targets, params, cross_validate, sizes=sizes)

    def tuned(family: str) -> dict:
        if family == "linear":
            return {}
        settings, errors = tr.guided_trials(jobs.design, family, targets[0], trials=SWEEP_TRIALS, n_folds=1,
                                            fixed=sizes[targets[0], family])
        return settings[min(range(len(errors)), key=errors.__getitem__)]

    runs = [run("base", jobs.design)]
    runs += [run(f"holdout_{round(r * 100):02d}", design(r)) for r in SWEEP_RATIOS if r != prepare.HOLDOUT_RATIO]
    runs.append(run("unscaled", design(stats={c: (0.0, 1.0) for c in prepare.NUMERIC_FEATURES})))
    runs.append(run("product_indicators", cut_lineage(dsg.with_code_indicators(jobs.design, jobs.design_and_names[1]))))
    runs.append(run("tuned", jobs.design, dict(zip(families, parallel([lambda f=f: tuned(f) for f in families], 4)))))
    return reduce(DataFrame.unionByName, runs)
