"""Distributed exact percentiles against NumPy on a hot group, ties, a single value and an all-null group."""

import numpy as np
import pytest

from linepulse.operators.quantiles import exact_percentiles


@pytest.mark.parametrize("width", [0.3, 7.0, 1000.0])
def test_matches_numpy_linear_percentiles(spark, width):
    rng = np.random.default_rng(7)
    # made-up values: group 'hot' holds a third of the rows; many ties; every 11th value missing
    rows = [("hot" if i % 3 == 0 else f"g{i % 13}", float(rng.integers(0, 40)) if i % 11 else None)
            for i in range(6000)]
    rows += [("single", 4.5), ("nulls", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    ps = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = {r["k"]: r["q"] for r in exact_percentiles(df, ["k"], "v", ps, width).collect()}
    assert set(got) == {k for k, _ in rows}
    assert got["nulls"] is None
    for k in got:
        values = np.array([v for kk, v in rows if kk == k and v is not None])
        if len(values):
            assert got[k] == pytest.approx(list(np.percentile(values, [p * 100 for p in ps])), abs=1e-12)
