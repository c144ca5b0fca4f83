"""Monthly backtest: the past alone decides, and each month equals a fit made for it by hand."""

import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from linepulse.models import backtest
from linepulse.operators import changeover, prepare
from linepulse.plans.training import ModelJobs


@pytest.fixture(scope="module")
def jobs(spark, small_root):
    return ModelJobs(spark, small_root)


@pytest.fixture(scope="module")
def whole(jobs):
    return backtest.monthly_backtest(jobs.training, jobs.history, jobs.predecessors).toPandas()


def test_later_orders_never_change_an_earlier_month(jobs, whole):
    months = sorted(whole["month"].unique())
    end = months[len(months) // 2]
    early = F.col("start_time") < F.lit(end)
    past = jobs.predecessors.where(early)
    got = backtest.monthly_backtest(jobs.training.join(past.select(*prepare.ROW_KEY), prepare.ROW_KEY, "left_semi"),
                                    jobs.history.where(early), past).toPandas()
    want = whole[whole["month"] < end]
    key = ["month", "target"]
    got, want = got.sort_values(key).reset_index(drop=True), want.sort_values(key).reset_index(drop=True)
    assert len(got) == len(want) > 0 and (got[["month", "target", "train_rows", "test_rows"]] == want[["month", "target", "train_rows", "test_rows"]]).all(None)
    assert np.allclose(got[["rmse", "baseline_rmse"]], want[["rmse", "baseline_rmse"]])


def test_a_month_equals_a_fit_by_hand(jobs, whole):
    month = whole.sort_values("test_rows")["month"].iloc[-1]
    start = jobs.predecessors.select(*prepare.ROW_KEY, "start_time")
    rows = jobs.training.join(start, prepare.ROW_KEY).toPandas()
    rows["m"] = rows["start_time"].dt.strftime("%Y-%m-01")
    old = jobs.history.where(F.col("start_time") < F.lit(month)).toPandas()
    train, test = rows[rows["m"] < str(month)], rows[rows["m"] == str(month)]
    codes = {c: {v: i for i, v in enumerate(sorted(train[c].unique()))} for c in ("product_code", "previous_product_code")}
    lines = sorted(train["line"].unique())[:-1]

    def features(part):
        out = []
        for r in part.itertuples():
            pair = old[(old["product_code"] == r.product_code) & (old["previous_product_code"] == r.previous_product_code)]
            same = old[old["product_code"] == r.product_code]
            out.append([r.order_quantity, *[np.percentile(pair[f"{s}_c"], 10) if len(pair) else 0 for s in ("co", "pe", "se")],
                        *[same[f"{s}_h"].mean() if len(same) else 0 for s in ("co", "pe", "se")],
                        codes["product_code"].get(r.product_code, 0), codes["previous_product_code"].get(r.previous_product_code, 0)])
        return np.array(out, float), np.array([[float(line == r.line) for line in lines] for r in part.itertuples()])

    (a, own), (b, other) = features(train), features(test)
    sd = np.where(a.std(0) > 0, a.std(0), 1)
    x = np.column_stack([(a - a.mean(0)) / sd, own, np.ones(len(a))])
    z = np.column_stack([(b - a.mean(0)) / sd, other, np.ones(len(b))])
    penalty = np.eye(x.shape[1])
    penalty[-1, -1] = 0
    for target in prepare.TARGETS:
        w = np.linalg.solve(x.T @ x + penalty, x.T @ train[target])
        predicted = np.clip(z @ w, 0, 1.25 if target in prepare.RATIO_TARGETS else None)
        got = whole[(whole["month"] == month) & (whole["target"] == target)].iloc[0]
        assert (got["train_rows"], got["test_rows"]) == (len(train), len(test))
        assert got["rmse"] == pytest.approx(math.sqrt(((test[target] - predicted) ** 2).mean()), rel=1e-6)
        assert got["baseline_rmse"] == pytest.approx(math.sqrt(((test[target] - train[target].mean()) ** 2).mean()), rel=1e-6)


def day(month, date=1):
    return datetime.date(2024, month, date)


def test_percentiles_hold_until_a_pair_has_new_history(spark, monkeypatch):
    read = []
    whole_history = changeover.changeover_percentiles

    def counted(history, *args):
        read.append(history.count())
        return whole_history(history, *args)

    monkeypatch.setattr(changeover, "changeover_percentiles", counted)
    stops = [f"{s}_{kind}" for s in ("co", "pe", "se") for kind in ("c", "h")]
    history = spark.createDataFrame([("a", "b", day(1, 9), *[2.0] * 6), ("a", "b", day(4, 9), *[12.0] * 6), ("c", "b", day(6, 9), *[5.0] * 6)],
                                    ["previous_product_code", "product_code", "start_time", *stops])
    pairs = spark.createDataFrame([("a", "b", day(2)), ("c", "b", day(5)), (None, "b", day(5)), ("a", "new", day(6))],
                                  "previous_product_code string, product_code string, month date")
    got = {(r["previous_product_code"], r["product_code"], r["as_of"].month): (r["is_test"], r["p10_co"], r["avg_co"])
           for r in backtest.features_as_of(pairs, history, [day(m) for m in range(2, 7)]).collect()}
    assert got == {("a", "b", 2): (True, 2.0, 2.0), ("a", "b", 3): (False, 2.0, 2.0), ("a", "b", 4): (False, 2.0, 2.0),
                   ("a", "b", 5): (False, 3.0, 7.0), ("a", "b", 6): (False, 3.0, 7.0),
                   ("c", "b", 5): (True, 0.0, 7.0), ("c", "b", 6): (False, 0.0, 7.0),
                   (None, "b", 5): (True, 0.0, 7.0), (None, "b", 6): (False, 0.0, 7.0), ("a", "new", 6): (True, 0.0, 0.0)}
    assert read == [3]  # the first order counts as of February and May, the second as of May, not once for every month


def test_repeated_orders_and_unknown_predecessors_count(spark):
    rows = [("o1", "b", "l1", "a", 1), ("o2", "b", "l1", None, 1), ("o3", "b", "l2", "a", 2), ("o3", "b", "l2", "a", 2), ("o4", "b", "l1", None, 3)]
    numbers = [c for c in prepare.TRAINING_COLUMNS if c not in (*prepare.ROW_KEY, "previous_product_code")]
    training = spark.createDataFrame([(*r[:4], *[0.5 + i] * len(numbers)) for i, r in enumerate(rows)],
                                     [*prepare.ROW_KEY, "previous_product_code", *numbers])
    starts = spark.createDataFrame(sorted({(*r[:3], day(r[4], 5)) for r in rows}), [*prepare.ROW_KEY, "start_time"])
    stops = [f"{s}_{kind}" for s in ("co", "pe", "se") for kind in ("c", "h")]
    history = training.where("previous_product_code is not null").join(starts, prepare.ROW_KEY).withColumns({c: F.lit(1.0) for c in stops})
    got = {(r["month"].month, r["train_rows"], r["test_rows"]) for r in backtest.monthly_backtest(training, history, starts).collect()}
    assert got == {(2, 2, 2), (3, 4, 1)}
