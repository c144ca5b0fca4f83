"""Values at the edge of a rule: numbers in plan texts, histogram borders, several packaging sizes."""

import numpy as np
import pytest

from linepulse.models.families import fit
from linepulse.operators import master_data as md
from linepulse.operators.scheduling import plan_orders
from linepulse.operators.statistics import histograms
from linepulse.plans.integration import one_size_per_product


def test_only_plain_numbers_are_quantities(spark):
    text = "a 1200d\nb 5f\nc NaN\nd 12.5\ne 1e3\nf Infinity\ng"
    plans = spark.createDataFrame([(1, "L", None, text)],
                                  "plan_id long, line string, start_product string, orders_text string")
    got = {r["product_code"]: r["order_quantity"] for r in plan_orders(plans).collect()}
    assert got == {"a": None, "b": None, "c": None, "d": 12.5, "e": 1000.0, "f": None, "g": None}


def test_a_value_on_a_border_is_in_the_bin_that_starts_there(spark):
    values = spark.createDataFrame([("m", i / 100) for i in range(101)], "measure string, v double")
    got = {r["bin"]: r for r in histograms(values).collect()}
    assert sum(r["count"] for r in got.values()) == 101
    for i in range(101):
        home = [b for b, r in got.items() if r["lower"] <= i / 100 and (i / 100 < r["upper"] or b == 99)]
        assert home and all(got[b]["count"] for b in home)


def test_an_unreadable_size_hides_no_good_one(spark):
    columns = ", ".join(f"{c} double" for c in md.DIMENSION_COLUMNS)
    good, none = [float(i) for i in range(len(md.DIMENSION_COLUMNS))], [None] * len(md.DIMENSION_COLUMNS)
    larger = [x + 1 for x in good]
    rows = spark.createDataFrame([("p", *none), ("p", *larger), ("p", *good), ("q", *none)], f"product_code string, {columns}")
    got = {r["product_code"]: r for r in one_size_per_product(rows).collect()}
    assert [got["p"][c] for c in md.DIMENSION_COLUMNS] == good and len(got["p"]["packaging_sizes"]) == 2
    assert got["q"]["packaging_sizes"] == []


def test_polynomial_reaches_the_least_squares_minimum(spark):
    from pyspark.ml.linalg import Vectors

    # made-up design with a pair of inputs that always add to one
    rng = np.random.default_rng(6)
    x = rng.normal(size=(300, 4)) * [1, 20, 1, 1]
    flag = rng.integers(0, 2, 300)
    x = np.column_stack([x, flag, 1 - flag])
    y = x[:, 0] ** 2 - 0.01 * x[:, 1] * x[:, 2] + flag + rng.normal(size=300)
    rows = spark.createDataFrame([(Vectors.dense(a), float(b)) for a, b in zip(x, y)], ["features", "y"])
    model = fit("poly", rows, "y", {"degree": 2}, 6)
    found = sum((r["prediction"] - r["y"]) ** 2 for r in model.transform(rows).collect())
    terms = np.column_stack([np.ones(300), x] + [x[:, i] * x[:, j] for i in range(6) for j in range(i, 6)])
    least = ((terms @ np.linalg.lstsq(terms, y, rcond=None)[0] - y) ** 2).sum()
    assert found == pytest.approx(least, rel=1e-4)
