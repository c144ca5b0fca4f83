"""Changeover features: reference SQL, the percentile example, planted mixture classes."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql, assert_same_rows
from linepulse.operators import changeover as co
from linepulse.operators.mixture import fit_mixtures, mixture_label
from linepulse.plans import features as jobs

CASES = [
    (jobs.changeover_percentiles, co.CHANGEOVER_PERCENTILES_SQL),
    (jobs.changeover_minimum, co.CHANGEOVER_MINIMUM_SQL),
    (jobs.historic_stop_times, co.HISTORIC_STOP_TIMES_SQL),
    (jobs.changeover_percentiles_long, co.CHANGEOVER_PERCENTILES_LONG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_root, job, sql):
    assert_matches_sql(job(spark, small_root), sql, small_root)


def _history(spark, rows):
    df = spark.createDataFrame(rows, "previous_product_code string, product_code string, co_h double")
    df = df.withColumn("pe_h", F.lit(0.0)).withColumn("se_h", F.lit(0.0))
    return df.withColumns({f"{s}_c": F.least(F.col(f"{s}_h"), F.lit(100.0)) for s in ("co", "pe", "se")})


def test_percentile_examples(spark):
    h = _history(spark, [("a", "b", 1.0), ("a", "b", 2.0), ("a", "b", 4.0), ("a", "b", 10.0), ("c", "d", 150.0)])
    got = {(r["previous_product_code"]): (r["p0_co"], r["p10_co"], r["p25_co"])
           for r in co.changeover_percentiles(h).collect()}
    assert got["a"] == pytest.approx((1.0, 1.3, 1.75))
    assert got["c"] == (100.0, 100.0, 100.0)
    assert co.historic_stop_times(h).where("product_code = 'd'").first()["avg_co"] == 150.0


def test_approximate_percentiles_stay_within_rank_tolerance(spark, small_root):
    j = jobs.FeatureJobs(spark, small_root)
    approx = co.changeover_percentiles_approx(j.history)
    exact = j.history.groupBy("previous_product_code", "product_code").agg(
        F.min("co_c").alias("lo"), F.max("co_c").alias("hi"))
    bad = approx.join(exact, ["previous_product_code", "product_code"]).where(
        (F.col("q10_co") < F.col("lo")) | (F.col("q10_co") > F.col("hi")))
    assert bad.count() == 0


def test_planted_groups_get_ordered_labels(spark):
    rng = np.random.default_rng(3)
    groups = [rng.normal(0.5, 0.05, 30), rng.normal(5.0, 0.2, 40), rng.normal(20.0, 0.5, 20)]
    rows = [(float(v), g) for g, vals in enumerate(groups) for v in vals]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "x double, g int").repartition(3)
    params = fit_mixtures(df.select("x"), ["x"])
    labels = df.select("g", mixture_label(F.col("x"), params["x"]).alias("label")).distinct().collect()
    assert sorted((r["g"], r["label"]) for r in labels) == [(0, 0), (1, 1), (2, 2)]


def test_fewer_distinct_values_use_fewer_labels(spark):
    df = spark.createDataFrame([(0.0,), (0.0,), (3.0,)], "x double")
    params = fit_mixtures(df, ["x"])
    assert len(params["x"]) == 2
    got = {r[0]: r[1] for r in df.select("x", mixture_label(F.col("x"), params["x"])).distinct().collect()}
    assert got == {0.0: 0, 3.0: 1}


@pytest.mark.parametrize("root_name", ["small_root", "odd_root"])
def test_percentiles_equal_the_built_in_aggregate(spark, request, root_name):
    history = jobs.FeatureJobs(spark, request.getfixturevalue(root_name)).history
    want = history.groupBy(*co.PAIR).agg(F.percentile("co_c", 0.1).alias("p10_co"), F.percentile("se_c", 0.25).alias("p25_se"))
    assert_same_rows(co.changeover_percentiles(history).select(*want.columns), want.toPandas())


def test_line_matrix_equals_the_built_in_aggregate(spark, odd_root):
    history = jobs.FeatureJobs(spark, odd_root).history
    want = history.groupBy("line", *co.PAIR).agg(F.count("*").alias("changes"), F.percentile("co_c", 0.5).alias("p50_co"))
    assert_same_rows(co.changeover_matrix_by_line(history).select(*want.columns), want.toPandas())
