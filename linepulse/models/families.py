"""Model families as Spark ML estimators with named presets.

* linear    least squares with intercept
* ridge     L2-penalised least squares, penalty ``alpha * |w|^2`` on the summed squared error
* poly      least squares on all monomials of the inputs up to ``degree``
* tree      regression tree
* forest    random forest, all features considered at each split
* gbt_depthwise   boosted trees with row and feature sampling, bounded by a depth
* gbt_leafwise    boosted trees bounded by a number of leaves
* gbt_symmetric   boosted trees on few value borders per feature
* kernel    epsilon-insensitive regression on random Fourier features (RBF) or raw inputs
* network   two-hidden-layer rectified-linear network

Every family learns from every training row. ``fit`` takes the parameters as they are; ``sizing`` says how
large a tree or an ensemble the rows support. Every fitted model is returned as a ``PipelineModel``, so it
saves and loads the same way.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PolynomialExpansion, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.models import estimators

FAMILIES = ["linear", "ridge", "poly", "tree", "forest", "gbt_depthwise", "gbt_leafwise", "gbt_symmetric",
            "kernel", "network"]

DEFAULTS: dict[str, dict] = {
    "linear": {},
    "ridge": {"alpha": 1.0},
    "poly": {"degree": 2},
    "tree": {"max_depth": 6, "min_leaf": 5},
    "forest": {"trees": 100, "bootstrap": True, "max_depth": 8, "min_leaf": 5, "seed": 42},
    "gbt_depthwise": {"trees": 100, "max_depth": 6, "rate": 0.3, "row_sample": 0.8, "feature_sample": 0.8,
                      "min_gain": 0.0, "min_leaf": 5, "seed": 42},
    "gbt_leafwise": {"trees": 100, "leaves": 31, "rate": 0.1, "row_sample": 1.0, "feature_sample": 1.0,
                     "min_leaf": 20, "seed": 42},
    "gbt_symmetric": {"trees": 100, "max_depth": 6, "rate": 0.1, "borders": 254, "min_leaf": 10, "seed": 42},
    "kernel": {"C": 1.0, "epsilon": 0.1, "kernel": "rbf", "gamma": None, "components": 100, "steps": 30, "seed": 42},
    "network": {"hidden": 20, "rate": 0.001, "epochs": 2000, "patience": 100, "seed": 42},
}

# with more inputs than this, the normal equations no longer fit Spark's exact solver
NORMAL_SOLVER_INPUTS = 4096


def _label_scale(train: DataFrame, label: str) -> tuple[int, float]:
    r = train.agg(F.count(F.lit(1)), F.stddev_pop(label)).first()
    return int(r[0]), float(r[1] or 0.0)


def _lsq(label: str, inputs: int, reg: float = 0.0, features: str = "features") -> LinearRegression:
    # where inputs depend on each other, the solver iterates over the normal equations (not the data);
    # tight bounds bring it to the least-squares minimum
    exact = inputs <= NORMAL_SOLVER_INPUTS
    return LinearRegression(featuresCol=features, labelCol=label, regParam=reg, elasticNetParam=0.0,
                            solver="normal" if exact else "l-bfgs", standardization=False, fitIntercept=True,
                            maxIter=20_000 if exact else 200, tol=1e-14 if exact else 1e-8)


def _poly(train: DataFrame, label: str, degree: int, inputs: int) -> list:
    """Monomials of all inputs; one-hot code indicators, if the rows have them apart, are only added."""
    codes = "code_indicators" in train.columns
    dense = train.schema["numbers"].metadata["ml_attr"]["num_attrs"] if codes else inputs
    terms = math.comb(dense + degree, degree) + (inputs - dense)
    expand = PolynomialExpansion(degree=degree, inputCol="numbers" if codes else "features", outputCol="monomials")
    if not codes:
        return [expand, _lsq(label, terms, features="monomials")]
    join = VectorAssembler(inputCols=["monomials", "code_indicators"], outputCol="terms")
    return [expand, join, _lsq(label, terms, features="terms")]


def _trees(label: str, p: dict) -> dict:
    return {"featuresCol": "features", "labelCol": label, "maxDepth": min(int(p.get("max_depth", 30)), 30),
            "minInstancesPerNode": int(p["min_leaf"]), "seed": int(p.get("seed", 42))}


def make_pipeline(family: str, label: str, params: dict, train: DataFrame, features: int,
                  stop_on: str | None = None) -> Pipeline:
    """``stop_on`` names a boolean column of rows that only tell boosting when to stop adding trees."""
    p = {**DEFAULTS[family], **(params or {})}
    if family == "linear":
        stages = [_lsq(label, features)]
    elif family == "ridge":
        n, sd = _label_scale(train, label)
        # Spark minimises (1/2n)|r|^2 + (reg/2)|w|^2 on a label scaled by its deviation;
        # this regParam makes that equal to |r|^2 + alpha |w|^2 on the raw label
        stages = [_lsq(label, features, float(p["alpha"]) * (sd if sd > 0 else 1.0) / max(n, 1))]
    elif family == "poly":
        stages = _poly(train, label, int(p["degree"]), features)
    elif family == "tree" or int(p.get("trees", 1)) == 0:  # no trees: the mean, which is a tree without splits
        stages = [DecisionTreeRegressor(**_trees(label, {**p, "max_depth": p["max_depth"] if family == "tree" else 0}))]
    elif family == "forest":
        stages = [RandomForestRegressor(**_trees(label, p), numTrees=int(p["trees"]), bootstrap=bool(p["bootstrap"]),
                                        featureSubsetStrategy="all")]
    elif family.startswith("gbt_"):
        depth = math.ceil(math.log2(int(p["leaves"]))) if "leaves" in p else p["max_depth"]
        stages = [GBTRegressor(**_trees(label, {**p, "max_depth": depth}), maxIter=int(p["trees"]),
                               stepSize=float(p["rate"]), subsamplingRate=float(p.get("row_sample", 1.0)),
                               featureSubsetStrategy=str(float(p.get("feature_sample", 1.0))),
                               minInfoGain=float(p.get("min_gain", 0.0)), maxBins=int(p.get("borders", 31)) + 1,
                               **({"validationIndicatorCol": stop_on, "validationTol": 0.0} if stop_on else {}))]
    elif family in ("kernel", "network"):
        custom = estimators.KernelRegressor if family == "kernel" else estimators.NetworkRegressor
        stages = [custom(label=label, params=p)]
    else:
        raise ValueError(f"unknown model family {family}")
    return Pipeline(stages=stages)


def fit(family: str, train: DataFrame, label: str, params: dict | None = None, features: int = 0,
        stop_on: str | None = None) -> PipelineModel:
    """Fit ``family`` on ``train`` (columns ``row_id``, ``features`` vector and ``label``)."""
    train = train.where(F.col(label).isNotNull())
    return make_pipeline(family, label, params or {}, train, features, stop_on).fit(train)
