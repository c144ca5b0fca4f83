"""Training set, encodings, splits, scaling and order statistics."""

import pytest

from compare import assert_matches_sql
from linepulse.operators import prepare, statistics
from linepulse.plans import features as jobs

CASES = [
    (jobs.training_set, prepare.TRAINING_SET_SQL), (jobs.product_encoding, prepare.PRODUCT_ENCODING_SQL),
    (jobs.line_one_hot, prepare.LINE_ONE_HOT_SQL), (jobs.standardized_features, prepare.STANDARDIZED_FEATURES_SQL),
    (jobs.holdout_split, prepare.HOLDOUT_SPLIT_SQL), (jobs.fold_assignment, prepare.FOLD_ASSIGNMENT_SQL),
    (jobs.kpi_statistics, statistics.KPI_STATISTICS_SQL), (jobs.kpi_histograms, statistics.KPI_HISTOGRAMS_SQL),
    (jobs.orders_per_line, statistics.ORDERS_PER_LINE_SQL),
    (jobs.orders_per_product, statistics.ORDERS_PER_PRODUCT_SQL),
    (jobs.mean_quantity_per_line, statistics.MEAN_QUANTITY_PER_LINE_SQL),
    (jobs.top_products, statistics.TOP_PRODUCTS_SQL),
    (jobs.top_product_mean_quantity, statistics.TOP_PRODUCT_MEAN_QUANTITY_SQL),
    (jobs.oee_by_line_product, statistics.OEE_BY_LINE_PRODUCT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_root, job, sql):
    assert_matches_sql(job(spark, small_root), sql, small_root, rel=1e-7, abs_=1e-9)


def test_encoding_example(spark):
    df = spark.createDataFrame([("B",), (None,), ("A",)], "product_code string")
    got = {r["value"]: r["code"] for r in prepare.value_codes(df, ["product_code"]).collect()}
    assert got == {"A": 0, "B": 1, "Missing": 2}


def test_codes_are_ranks_over_many_ranges(spark):
    words = sorted({f"{(i * 7919) % 10007:x}" for i in range(3000)})
    df = spark.createDataFrame([(w, "k") for w in words] * 2, "a string, b string").repartition(7)
    got = {(r["column_name"], r["value"]): r["code"] for r in prepare.value_codes(df, ["a", "b"]).collect()}
    assert got == {**{("a", w): i for i, w in enumerate(words)}, ("b", "k"): 0}


def test_split_hash_and_scaling_examples(spark):
    df = spark.createDataFrame([("A",)], "r string")
    from pyspark.sql import functions as F

    assert df.select(prepare.hash_unit("42:", F.col("r"))).first()[0] == 1086311199
    rows = spark.createDataFrame([("o1", "p", "l", 1.0), ("o2", "p", "l", 3.0)],
                                 "order_code string, product_code string, line string, x double")
    got = sorted(r["value"] for r in prepare.standardized(rows, ["x"]).collect())
    assert got == [-1.0, 1.0]


def test_histogram_example(spark):
    v = spark.createDataFrame([("m", 0.0), ("m", 1.0), ("m", 2.0), ("k", 5.0)], "measure string, v double")
    got = {(r["measure"], r["bin"]): r["count"] for r in statistics.histograms(v, 2).collect()}
    assert got == {("m", 0): 1, ("m", 1): 2, ("k", 0): 1, ("k", 1): 0}
