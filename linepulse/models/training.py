"""Fitting, validation, tuning and the model registry.

Every fit reads one cached design table; fits of different targets, folds or
parameter draws are independent Spark jobs submitted from a thread pool, the
same scheme ``CrossValidator(parallelism=...)`` uses. Only metrics and model
parameters reach the Spark driver.
"""

from __future__ import annotations

import itertools
import math
import uuid
from functools import reduce

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linepulse.models import families as fam
from linepulse.models.design import TARGETS, clip_prediction
from linepulse.models.evaluation import Metric, error_metrics, median_ae, rmse
from linepulse.models.parallel import parallel
from linepulse.models.sizing import sized_params

N_FOLDS = 5
RIDGE_GRID = [0.01, 0.1, 1.0, 10.0, 100.0]


def predict(model: PipelineModel, rows: DataFrame, target: str, keep: list[str], clip: bool = True) -> DataFrame:
    pred = model.transform(rows).select(*keep, F.col("prediction").alias("predicted"))
    if clip:
        pred = pred.withColumn("predicted", clip_prediction(target, F.col("predicted")))
    return pred


def n_features(design: DataFrame) -> int:
    return design.schema["features"].metadata.get("ml_attr", {}).get("num_attrs") or \
        design.select("features").first()[0].size


def holdout_predictions(design: DataFrame, family: str, targets=TARGETS, params: dict | None = None,
                        parallelism: int = 8) -> DataFrame:
    """Fit on training rows at the size they support, predict holdout rows: (row_id, target, predicted), clipped."""
    train = design.where(~F.col("is_holdout"))
    hold = design.where(F.col("is_holdout"))
    nf = n_features(design)

    def one(t):
        model = fam.fit(family, train, t, sized_params(family, train, t, params, nf), nf)
        return predict(model, hold, t, ["row_id"]).withColumn("target", F.lit(t))

    parts = parallel([lambda t=t: one(t) for t in targets], parallelism)
    return reduce(DataFrame.unionByName, parts).select("row_id", "target", "predicted")


def out_of_fold(design: DataFrame, family: str, target: str, params: dict | None = None, clip: bool = True,
                n_folds: int = N_FOLDS, parallelism: int = 8) -> DataFrame:
    """Out-of-fold predictions of one target: (row_id, fold, actual, predicted)."""
    train = design.where(~F.col("is_holdout"))
    nf = n_features(design)

    def one(k):
        model = fam.fit(family, train.where(F.col("fold") != k), target, params, nf)
        rows = train.where((F.col("fold") == k) & F.col(target).isNotNull())
        return predict(model, rows, target, ["row_id", "fold", F.col(target).alias("actual")], clip)

    return reduce(DataFrame.unionByName, parallel([lambda k=k: one(k) for k in range(n_folds)], parallelism))


def cross_validation(design: DataFrame, family: str, targets=TARGETS, params: dict | None = None,
                     parallelism: int = 8) -> DataFrame:
    """Pooled RMSE and MAE of clipped out-of-fold predictions per target."""
    parts = [out_of_fold(design, family, t, params, parallelism=parallelism).withColumn("target", F.lit(t))
             for t in targets]
    pooled = error_metrics(reduce(DataFrame.unionByName, parts), ["target"])
    return pooled.select("target", F.col("rmse").alias("cv_rmse"), F.col("mae").alias("cv_mae"), "n")


def mean_fold_errors(design: DataFrame, family: str, target: str, params: dict | None,
                     metrics: dict[str, Metric] | None = None, parallelism: int = 8,
                     n_folds: int = N_FOLDS) -> dict[str, float]:
    """Each metric on the unclipped predictions of the first ``n_folds`` folds, held out in turn, averaged
    over the folds; one fold makes a single inner validation split."""
    metrics = metrics or {"rmse": rmse}
    per = error_metrics(out_of_fold(design, family, target, params, False, n_folds, parallelism), ["fold"], metrics)
    return per.agg(*[F.avg(name).alias(name) for name in metrics]).first().asDict()


def metric_search(spark: SparkSession, design: DataFrame, metrics: dict[str, Metric] | None = None, targets=TARGETS,
                  grid: list[float] = RIDGE_GRID, parallelism: int = 8) -> DataFrame:
    """Mean error over the folds of each ridge penalty by each of the caller's metrics (smaller is better).

    All metrics judge the same fits. ``is_best`` marks the smallest error per metric and target, ties to
    the smaller penalty.
    """
    metrics = metrics or {"median_ae": median_ae, "rmse": rmse}
    jobs = [(t, a) for t in targets for a in grid]
    errors = parallel([lambda t=t, a=a: mean_fold_errors(design, "ridge", t, {"alpha": a}, metrics, 1) for t, a in jobs],
                      parallelism)
    rows = [(name, t, a, e[name]) for (t, a), e in zip(jobs, errors) for name in metrics]
    df = spark.createDataFrame(rows, "metric string, target string, alpha double, mean_error double")
    w = Window.partitionBy("metric", "target").orderBy(F.asc_nulls_last("mean_error"), "alpha")
    return df.withColumn("is_best", F.row_number().over(w) == 1)


def grid_search(spark: SparkSession, design: DataFrame, targets=TARGETS, grid: list[float] = RIDGE_GRID,
                parallelism: int = 8) -> DataFrame:
    """Mean per-fold RMSE of each ridge penalty; is_best marks the smallest (ties to smaller alpha)."""
    found = metric_search(spark, design, {"rmse": rmse}, targets, grid, parallelism)
    return found.select("target", "alpha", F.col("mean_error").alias("mean_rmse"), "is_best")


# how far a grid reaches to both sides of a family's default, by parameter: factors for those that act by
# their order of magnitude, steps for counts
GRID_FACTORS = {"trees": (0.5, 1, 2), "rate": (0.5, 1, 2), "leaves": (0.5, 1, 2), "borders": (0.25, 1), "C": (0.1, 1, 10),
                "epsilon": (0.2, 1, 5), "row_sample": (0.75, 1), "feature_sample": (0.75, 1), "min_leaf": (0.4, 1, 3)}
GRID_STEPS = {"max_depth": (-3, 0, 4), "degree": (0, 1)}


def default_grid(family: str) -> dict[str, list]:
    """Values below and above each default of a family; the ridge penalty has a grid of its own."""
    if family == "ridge":
        return {"alpha": RIDGE_GRID}
    defaults = fam.DEFAULTS[family]
    scaled = {name: [type(defaults[name])(defaults[name] * f) for f in factors]
              for name, factors in GRID_FACTORS.items() if name in defaults}
    return scaled | {name: [defaults[name] + s for s in steps] for name, steps in GRID_STEPS.items() if name in defaults}


def family_grid_search(spark: SparkSession, design: DataFrame, family: str, target: str,
                       grid: dict[str, list] | None = None, parallelism: int = 8, metric: Metric = rmse) -> DataFrame:
    """Every combination of a family's grid (``default_grid`` unless given), scored by its mean error per fold."""
    grid = grid or default_grid(family)
    settings = [dict(zip(grid, values)) for values in itertools.product(*grid.values())]
    return _search_frame(spark, list(enumerate(settings)), _scores(design, family, target, settings, metric, parallelism))


def _scores(design: DataFrame, family: str, target: str, settings: list[dict], metric: Metric, parallelism: int,
            n_folds: int = N_FOLDS) -> list[float]:
    return parallel([lambda p=p: mean_fold_errors(design, family, target, p, {"error": metric}, 1, n_folds)["error"]
                     for p in settings], parallelism)


def search_space(family: str) -> dict[str, tuple]:
    """Range of each tuned parameter, spanning the family's grid: (kind, low, high).

    Kinds: ``log`` is uniform in the logarithm, ``int`` a whole number in [low, high], ``uniform`` any
    number between, ``choice`` one of the listed values.
    """
    if family == "network":
        return {"epochs": ("int", 200, 2000), "rate": ("log", 0.0005, 0.05), "patience": ("int", 20, 400)}
    space = {}
    for name, values in default_grid(family).items():
        whole = isinstance(values[0], int)
        space[name] = ("int" if whole else "uniform" if name.endswith("_sample") else "log", min(values), max(values))
    if family == "kernel":
        space["kernel"] = ("choice", "rbf", "linear")
    if family == "forest":
        space["bootstrap"] = ("choice", True, False)
    return space


def _draw(space: dict[str, tuple], rng: np.random.Generator, centre: dict | None = None, radius: float = 1.0) -> dict:
    out = {}
    for name, (kind, *rest) in space.items():
        if kind == "choice":
            out[name] = rest[int(rng.integers(len(rest)))] if centre is None or rng.random() < radius / 2 \
                else centre[name]
            continue
        lo, hi = rest
        if kind in ("log", "uniform"):
            a, b = (math.log(lo), math.log(hi)) if kind == "log" else (lo, hi)
            if centre is None:
                u = rng.uniform(a, b)
            else:
                c = math.log(centre[name]) if kind == "log" else centre[name]
                u = float(np.clip(c + rng.normal(0, radius * (b - a) / 4), a, b))
            out[name] = float(math.exp(u)) if kind == "log" else float(u)
        else:
            if centre is None:
                out[name] = int(rng.integers(lo, hi + 1))
            else:
                out[name] = int(np.clip(round(centre[name] + rng.normal(0, radius * (hi - lo) / 4)), lo, hi))
    return out


def _search_frame(spark: SparkSession, draws: list[tuple[int, dict]], scores: list[float]) -> DataFrame:
    df = spark.createDataFrame([(i, {k: str(v) for k, v in p.items()}, s) for (i, p), s in zip(draws, scores)],
                               "draw int, params map<string,string>, mean_rmse double")
    w = Window.orderBy(F.asc_nulls_last("mean_rmse"), "draw")
    return df.withColumn("is_best", F.row_number().over(w) == 1)


def random_search(spark: SparkSession, design: DataFrame, family: str, target: str, draws: int = 25,
                  seed: int = 42, parallelism: int = 8, metric: Metric = rmse) -> DataFrame:
    """``draws`` seeded parameter settings, each scored by its mean error per fold (RMSE unless given)."""
    rng = np.random.default_rng(seed)
    settings = [_draw(search_space(family), rng) for _ in range(draws)]
    return _search_frame(spark, list(enumerate(settings)), _scores(design, family, target, settings, metric, parallelism))


def guided_trials(design: DataFrame, family: str, target: str, trials: int = 25, seed: int = 42, batch: int = 5,
                  parallelism: int = 8, n_folds: int = N_FOLDS, metric: Metric = rmse,
                  fixed: dict | None = None) -> tuple[list[dict], list[float]]:
    """Settings and their errors, in batches: the first random, later ones drawn around the best settings so
    far with a shrinking radius. Parameters in ``fixed`` keep those values."""
    rng = np.random.default_rng(seed)
    space = {name: r for name, r in search_space(family).items() if name not in (fixed or {})}
    done: list[dict] = []
    scores: list[float] = []
    while len(done) < trials:
        n = min(batch, trials - len(done))
        if not done:
            settings = [_draw(space, rng) for _ in range(n)]
        else:
            ranked = sorted(range(len(done)), key=lambda i: (scores[i], i))
            radius = max(0.1, 1.0 - len(done) / trials)
            settings = [_draw(space, rng, done[ranked[i % min(3, len(ranked))]], radius) for i in range(n)]
        scores += _scores(design, family, target, [{**s, **(fixed or {})} for s in settings], metric, parallelism, n_folds)
        done += settings
    return done, scores


def adaptive_search(spark: SparkSession, design: DataFrame, family: str, target: str, **options) -> DataFrame:
    """``guided_trials`` as a table, the best one marked."""
    settings, scores = guided_trials(design, family, target, **options)
    return _search_frame(spark, list(enumerate(settings)), scores)


RUN_SCHEMA = ("experiment string, target string, family string, cv_rmse double, cv_mae double, val_rmse double, "
              "val_mae double, val_r2 double, path string")


def training_matrix(spark: SparkSession, design: DataFrame, experiment: str, store: str,
                    families=tuple(fam.FAMILIES), targets=TARGETS, params: dict[str, dict] | None = None,
                    cross_validate: bool = True, parallelism: int = 8, sizes: dict | None = None) -> DataFrame:
    """Fit every (target, family), validate on the holdout, save the model and record the run.

    Trees and ensembles get the size that the training rows support. ``sizes`` keeps the parameters found, by
    target and family; pass it on to a later experiment that is to differ in nothing else.

    Each run gets an id of its own. When it ends, its model (refitted on all training rows), its holdout
    rows and its row in ``store/runs`` are written, so runs that ended stay recorded if a later one fails,
    and a repeated experiment never replaces a model that an older row names. Returns the run rows.
    """
    params = params or {}
    sizes = sizes if sizes is not None else {}
    train = design.where(~F.col("is_holdout"))
    hold = design.where(F.col("is_holdout"))
    nf = n_features(design)
    store = store.rstrip("/")

    def one(target, family):
        if (target, family) not in sizes:
            sizes[target, family] = sized_params(family, train, target, params.get(family), nf)
        p = {**params.get(family, {}), **sizes[target, family]}
        cv = (None, None)
        if cross_validate and family != "network":
            r = cross_validation(design, family, [target], p, parallelism=1).first()
            cv = (r["cv_rmse"], r["cv_mae"]) if r else (None, None)
        model = fam.fit(family, train, target, p, nf)
        run = uuid.uuid4().hex[:12]
        path = f"{store}/models/{experiment}/{target}/{family}/{run}"
        model.write().save(path)
        pred = predict(model, hold.where(F.col(target).isNotNull()), target,
                       ["row_id", F.col(target).alias("actual")])
        # one folder per run: concurrent fits never share a write
        rows_path = f"{store}/predictions/experiment={experiment}/target={target}/family={family}/run={run}"
        pred.select("row_id", "actual", "predicted").write.parquet(rows_path)
        m = error_metrics(spark.read.parquet(rows_path), []).first()
        row = (experiment, target, family, *cv, m["rmse"], m["mae"], m["r2"], path)
        (spark.createDataFrame([row], RUN_SCHEMA).withColumn("saved_at", F.current_timestamp())
         .coalesce(1).write.parquet(f"{store}/runs/run={run}"))
        return row

    rows = parallel([lambda t=t, f=f: one(t, f) for f in families for t in targets], parallelism)
    return spark.createDataFrame(rows, RUN_SCHEMA)


def read_registry(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(f"{store.rstrip('/')}/runs").drop("run")


def read_predictions(spark: SparkSession, store: str) -> DataFrame:
    """The long predictions table (experiment, target, family, row_id, actual, predicted)."""
    return spark.read.parquet(f"{store.rstrip('/')}/predictions").select(
        "experiment", "target", "family", "row_id", "actual", "predicted")


def best_model_lookup(registry: DataFrame) -> DataFrame:
    """Per target, the run with the smallest validation RMSE (ties: family, then experiment)."""
    best = (registry.where(F.col("val_rmse").isNotNull()).groupBy("target")
            .agg(F.min(F.struct("val_rmse", "family", "experiment", "path")).alias("b")))
    return best.select("target", "b.experiment", "b.family", "b.val_rmse", "b.path")


def load_best_models(best: DataFrame) -> dict[str, PipelineModel]:
    """Load the chosen model of each target (the lookup table has one row per target)."""
    return {r["target"]: PipelineModel.load(r["path"]) for r in best.collect()}


def score(rows: DataFrame, models: dict[str, PipelineModel], targets=TARGETS, keys=("plan_id", "position")) -> DataFrame:
    """Apply each target's model in turn (no joins): clipped predictions, null without a model."""
    keys = list(keys)
    out = rows
    base = list(rows.columns)
    for t in targets:
        if t in models:
            out = models[t].transform(out).select(*base, *[c for c in targets if c in out.columns and c not in base],
                                                  clip_prediction(t, F.col("prediction")).alias(t))
        else:
            out = out.withColumn(t, F.lit(None).cast("double"))
    return out.select(*keys, *targets)
