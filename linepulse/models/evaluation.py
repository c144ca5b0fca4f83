"""Evaluation of model runs over long tables.

``predictions`` has one row per (experiment, target, family, row_id) with
``actual`` and ``predicted``; ``metrics`` is the output of ``holdout_metrics``.
Every function is a grouped aggregation or a keyed join, so it applies to any
model's output and scales with the number of runs and rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.models.design import RATIO_TARGETS

RUN_KEY = ["experiment", "target", "family"]

# turns the actual and predicted values of a set of rows into one number
Metric = Callable[[Column, Column], Column]


def rmse(actual: Column, predicted: Column) -> Column:
    return F.sqrt(F.avg((actual - predicted) * (actual - predicted)))


def mae(actual: Column, predicted: Column) -> Column:
    return F.avg(F.abs(actual - predicted))


def r2(actual: Column, predicted: Column) -> Column:
    """1 - SSE/SST, null when SST is 0."""
    e = actual - predicted
    return F.lit(1.0) - F.try_divide(F.sum(e * e), F.count(F.lit(1)) * F.var_pop(actual))


def median_ae(actual: Column, predicted: Column) -> Column:
    """Median absolute error, exact; for groups of very many rows pass one built on ``percentile_approx``."""
    return F.median(F.abs(actual - predicted))


ERROR_METRICS: dict[str, Metric] = {"rmse": rmse, "mae": mae, "r2": r2}
METRICS = list(ERROR_METRICS)


def error_metrics(pred: DataFrame, keys: list[str], metrics: dict[str, Metric] | None = None) -> DataFrame:
    """One column for each named metric, and the row count ``n``, per key."""
    metrics = metrics or ERROR_METRICS
    return pred.groupBy(*keys).agg(*[f(F.col("actual"), F.col("predicted")).alias(name) for name, f in metrics.items()],
                                   F.count(F.lit(1)).alias("n"))


def holdout_metrics(predictions: DataFrame, metrics: dict[str, Metric] | None = None) -> DataFrame:
    """RMSE, MAE and R squared per run, or the caller's own ``metrics``."""
    return error_metrics(predictions, RUN_KEY, metrics)


def composite_oee_metrics(predictions: DataFrame) -> DataFrame:
    """Predicted avail * perf * qual against actual OEE, for rows predicted for all four."""
    keyed = predictions.where(F.col("target").isin(*RATIO_TARGETS))
    wide = (keyed.groupBy("experiment", "family", "row_id").pivot("target", RATIO_TARGETS)
            .agg(F.first("predicted").alias("p"), F.first("actual").alias("a")))
    full = wide.where(F.col("avail_p").isNotNull() & F.col("perf_p").isNotNull() & F.col("qual_p").isNotNull()
                      & F.col("oee_p").isNotNull())
    comp = full.select("experiment", "family", F.col("oee_a").alias("actual"),
                       (F.col("avail_p") * F.col("perf_p") * F.col("qual_p")).alias("predicted"))
    return error_metrics(comp, ["experiment", "family"]).drop("n")


def experiment_summary(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("experiment", "target").agg(F.min("rmse").alias("rmse_min"),
                                                        F.avg("rmse").alias("rmse_mean"),
                                                        F.max("rmse").alias("rmse_max"))


def run_listing(metrics: DataFrame) -> DataFrame:
    """Sorted RMSEs of each family and target over experiments (one value per experiment)."""
    return metrics.groupBy("family", "target").agg(F.sort_array(F.collect_list("rmse")).alias("rmses"))


def paired_comparison(metrics: DataFrame, baseline: str = "e1", variant: str = "e2") -> DataFrame:
    b = metrics.where(F.col("experiment") == baseline).select("family", "target", F.col("rmse").alias("rmse_base"))
    v = metrics.where(F.col("experiment") == variant).select("family", "target", F.col("rmse").alias("rmse_variant"))
    return b.join(v, ["family", "target"], "left").withColumn("diff", F.col("rmse_variant") - F.col("rmse_base"))


def family_effect(paired: DataFrame) -> DataFrame:
    rows = paired.where(F.col("target").isin(*RATIO_TARGETS) & F.col("diff").isNotNull())
    return rows.groupBy("family").agg(F.avg("rmse_base").alias("rmse_base"),
                                      F.avg("rmse_variant").alias("rmse_variant"), F.avg("diff").alias("diff"))


def _long_metrics(metrics: DataFrame) -> DataFrame:
    return metrics.unpivot(RUN_KEY, METRICS, "metric", "value")


def tuning_gain(metrics: DataFrame, untuned: str = "e1", tuned: str = "e2") -> DataFrame:
    m = _long_metrics(metrics)
    u = m.where(F.col("experiment") == untuned).select("target", "family", "metric", F.col("value").alias("untuned"))
    t = m.where(F.col("experiment") == tuned).select("target", "family", "metric", F.col("value").alias("tuned"))
    return u.join(t, ["target", "family", "metric"], "left").withColumn("diff", F.col("tuned") - F.col("untuned"))


def residuals(predictions: DataFrame) -> DataFrame:
    return predictions.select(*RUN_KEY, "row_id", "actual", "predicted",
                              (F.col("actual") - F.col("predicted")).alias("residual"))


def error_correlation(resid: DataFrame) -> DataFrame:
    """Pearson correlation of residuals between families on shared rows (null on zero variance).

    The self-join pairs families of one experiment, target and row: the fan-out per
    row is the number of families squared, a small fixed factor.
    """
    a = resid.select("experiment", "target", "row_id", F.col("family").alias("family_a"), F.col("residual").alias("ra"))
    b = resid.select("experiment", "target", "row_id", F.col("family").alias("family_b"), F.col("residual").alias("rb"))
    j = a.join(b, ["experiment", "target", "row_id"])
    return j.groupBy("experiment", "target", "family_a", "family_b").agg(
        F.try_divide(F.covar_samp("ra", "rb"), F.stddev_samp("ra") * F.stddev_samp("rb")).alias("r0"),
        F.stddev_samp("ra").alias("sa"), F.stddev_samp("rb").alias("sb")
    ).select("experiment", "target", "family_a", "family_b",
             F.when((F.col("sa") > 0) & (F.col("sb") > 0), F.col("r0")).alias("correlation"))


def best_model_per_target(metrics: DataFrame, metric: str = "rmse") -> DataFrame:
    best = metrics.where(F.col(metric).isNotNull()).groupBy("experiment", "target").agg(
        F.min(F.struct(F.col(metric).alias("error"), F.col("family"))).alias("b"))
    return best.select("experiment", "target", "b.family", "b.error")


def metric_layout(metrics: DataFrame, experiments=("e1", "e2")) -> DataFrame:
    m = _long_metrics(metrics)
    return m.groupBy("target", "family", "metric").pivot("experiment", list(experiments)).agg(F.first("value"))


def metrics_report(predictions: DataFrame, untuned: str = "e1", tuned: str = "e2") -> DataFrame:
    """``tuning_gain`` of every target, with OEE composed from its predicted factors as 'oee_composite'
    for the families that have it in both experiments."""
    composite = (composite_oee_metrics(predictions).where(F.col("experiment").isin(untuned, tuned))
                 .withColumn("target", F.lit("oee_composite")))
    both = composite.groupBy("family").agg(F.count_distinct("experiment").alias("k")).where("k = 2")
    composite = composite.join(both, "family", "left_semi").select(*RUN_KEY, *METRICS)
    return tuning_gain(holdout_metrics(predictions).select(*RUN_KEY, *METRICS).unionByName(composite), untuned, tuned)
