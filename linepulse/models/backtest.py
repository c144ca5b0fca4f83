"""How well a model trained on the past would have predicted the next month's orders.

For each month, the features of all rows are those that were known when it began: changeover percentiles and
historic stop times from earlier orders only, and codes, means and deviations from the training rows only. All
months are worked on in one plan, keyed by ``as_of``, the first day of the month that is predicted. Apart from an
order's own quantity and line, they depend on the two products of a changeover alone, so they are found once per
pair and month and then joined to the orders. Ridge regression needs only sums over the training rows, which the
tasks add up; what is left to solve is one small system of equations per month.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linepulse.models.design import clip_prediction
from linepulse.operators import changeover, prepare
from linepulse.operators.joins import bounded_broadcast
from linepulse.session import cut_lineage

CODED = ["product_code", "previous_product_code"]
AS_OF = ("as_of",)


def month_of(time: Column) -> Column:
    return F.trunc(time, "month")


def _percentiles_at_changes(history: DataFrame) -> DataFrame:
    """Low percentiles per product pair as of each month before which the pair has new history.

    ``history`` has ``known``, the first month that may use a row. Months in between would repeat the month before.
    """
    from_then_on = Window.partitionBy(*changeover.PAIR).orderBy(F.desc("known"))
    changes = (history.select(*changeover.PAIR, "known").distinct()
               .withColumn("as_of", F.collect_list("known").over(from_then_on)))
    past = history.join(changes, [*changeover.PAIR, "known"]).withColumn("as_of", F.explode("as_of"))
    return changeover.changeover_percentiles(past, (0.1,), AS_OF)


def features_as_of(pairs: DataFrame, history: DataFrame, months: list) -> DataFrame:
    """``pairs`` of products (with ``month``, their first) once for each of ``months`` from their own on, with the
    features known then.

    ``is_test`` marks those of the month itself, which no earlier order has.
    """
    listed = F.array(*[F.lit(m) for m in months])
    past = history.withColumn("later", F.filter(listed, lambda m: m > month_of(F.col("start_time"))))
    stops = changeover.historic_stop_times(past.withColumn("as_of", F.explode("later")), AS_OF)
    changes = _percentiles_at_changes(past.withColumn("known", F.array_min("later")).where("known is not null"))
    # each change holds until the pair's next one; the pair's own first month is there too, in case history starts later
    both = changes.unionByName(pairs.withColumn("as_of", F.col("month")), allowMissingColumns=True)
    pair = Window.partitionBy(*changeover.PAIR)
    so_far = pair.orderBy("as_of")
    held = both.select(*changeover.PAIR, F.min("month").over(pair).alias("month"), F.col("as_of").alias("since"),
                       F.lead("as_of").over(so_far).alias("until"),
                       *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in prepare.CHANGEOVER_FEATURES])
    valid = F.filter(listed, lambda m: (m >= F.col("month")) & (m >= F.col("since")) & (F.isnull("until") | (m < F.col("until"))))
    out = (held.withColumn("as_of", F.explode(valid)).withColumn("is_test", F.col("as_of") == F.col("month"))
           .drop("month", "since", "until").join(stops, [*AS_OF, "product_code"], "left"))
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in prepare.CHANGEOVER_FEATURES + prepare.HISTORIC_FEATURES})


def _with_codes(rows: DataFrame) -> DataFrame:
    """Products as ranks among those of the month's training rows; others have code 0."""
    codes = prepare.value_codes(rows.where("not is_test"), CODED, by=AS_OF)
    for c in CODED:
        one = codes.where(F.col("column_name") == c).select("as_of", F.col("value").alias("__value"), F.col("code").alias(f"{c}_enc"))
        rows = (rows.withColumn("__value", F.coalesce(F.col(c), F.lit(prepare.MISSING))).join(one, ["as_of", "__value"], "left")
                .withColumn(f"{c}_enc", F.coalesce(f"{c}_enc", F.lit(0))).drop("__value"))
    return rows


def _by_month(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Each of ``rows`` once for each month from its own on, with its pair's features ``known`` then."""
    own = rows.select("month", "line", "order_quantity", *prepare.TARGETS, *[F.col(c).alias(f"__{c}") for c in changeover.PAIR])
    same_pair = [F.col(f"__{c}").eqNullSafe(F.col(c)) for c in changeover.PAIR]
    return (own.join(known.drop("is_test"), same_pair).where(F.col("as_of") >= F.col("month"))
            .withColumn("is_test", F.col("as_of") == F.col("month")).drop("month", *changeover.PAIR, *[f"__{c}" for c in changeover.PAIR]))


def _inputs(rows: DataFrame, lines: list[str]) -> DataFrame:
    """(``as_of``, ``is_test``, ``x``, ``y``): scaled features with line indicators, and all targets."""
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in prepare.NUMERIC_FEATURES}
    scale = rows.where("not is_test").groupBy("as_of").agg(
        F.max("line").alias("__last"), *[F.avg(x).alias(f"__m_{c}") for c, x in filled.items()],
        *[F.stddev_pop(x).alias(f"__s_{c}") for c, x in filled.items()])
    scaled = [(x - F.col(f"__m_{c}")) / F.when(F.col(f"__s_{c}") > 0, F.col(f"__s_{c}")).otherwise(1.0) for c, x in filled.items()]
    # the last line has no indicator, so that they don't add up to the intercept
    shown = [F.when((F.col("line") == line) & (F.col("__last") != line), 1.0).otherwise(0.0) for line in lines]
    return rows.join(bounded_broadcast(scale), "as_of").select(
        "as_of", "is_test", F.array(*scaled, *shown).alias("x"), F.array(*[F.col(t).cast("double") for t in prepare.TARGETS]).alias("y"))


def ridge_by_month(train: DataFrame, alpha: float) -> DataFrame:
    """(``as_of``, ``train_rows``, ``means``, ``weights``) from ``x`` and ``y``; each target's last weight is the intercept."""
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict = {}
        for batch in batches:
            for month, part in batch.groupby("as_of"):
                x = np.column_stack([np.stack(part["x"]), np.ones(len(part))])
                total[month] = total.get(month, 0) + x.T @ np.column_stack([x, np.stack(part["y"])])
        yield pd.DataFrame({"as_of": list(total), "sums": [m.tobytes() for m in total.values()]})

    def solve(parts: pd.DataFrame) -> pd.DataFrame:
        both = sum(np.frombuffer(s) for s in parts["sums"])
        width = int((np.sqrt(len(prepare.TARGETS) ** 2 + 4 * len(both)) - len(prepare.TARGETS)) / 2)
        both = both.reshape(width, -1)
        penalty = np.diag([alpha] * (width - 1) + [0.0])
        weights = np.linalg.solve(both[:, :width] + penalty, both[:, width:]).T
        rows = both[-1, width - 1]
        return pd.DataFrame({"as_of": parts["as_of"][:1], "train_rows": [int(rows)], "means": [both[-1, width:] / rows],
                             "weights": [weights.tolist()]})

    return (train.select("as_of", "x", "y").mapInPandas(sums, "as_of date, sums binary").groupBy("as_of")
            .applyInPandas(solve, "as_of date, train_rows long, means array<double>, weights array<array<double>>"))


def monthly_backtest(training: DataFrame, history: DataFrame, predecessors: DataFrame, alpha: float = 1.0) -> DataFrame:
    """(``month``, ``target``, ``train_rows``, ``test_rows``, ``rmse``, ``baseline_rmse``) for every month but the first.

    The baseline always predicts the mean of the training rows. Each row is fitted or tested once for each later
    month, so the work grows with the number of months.
    """
    rows = cut_lineage(training.join(
        predecessors.select(*prepare.ROW_KEY, month_of(F.col("start_time")).alias("month")), prepare.ROW_KEY))
    found = rows.agg(F.sort_array(F.collect_set("month")), F.sort_array(F.collect_set("line"))).first()
    months, lines = found[0][1:], found[1]
    schema = "month date, target string, train_rows long, test_rows long, rmse double, baseline_rmse double"
    if not months:
        return training.sparkSession.createDataFrame([], schema)
    pairs = rows.groupBy(*changeover.PAIR).agg(F.min("month").alias("month"))
    known = _with_codes(cut_lineage(features_as_of(pairs, history, months)))
    inputs = cut_lineage(_inputs(cut_lineage(_by_month(rows, known)), lines))
    models = cut_lineage(ridge_by_month(inputs.where("not is_test"), alpha))
    scored = inputs.where("is_test").join(bounded_broadcast(models), "as_of")
    one = F.array_append("x", F.lit(1.0))
    errors = []
    for i, target in enumerate(prepare.TARGETS):
        raw = F.aggregate(F.zip_with(one, F.col("weights")[i], lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
        errors.append(F.struct(F.lit(target).alias("target"), (F.col("y")[i] - clip_prediction(target, raw)).alias("error"),
                               (F.col("y")[i] - F.col("means")[i]).alias("off")))
    return (scored.select(F.col("as_of").alias("month"), "train_rows", F.inline(F.array(*errors)))
            .groupBy("month", "target", "train_rows")
            .agg(F.count(F.lit(1)).alias("test_rows"), F.sqrt(F.avg(F.col("error") ** 2)).alias("rmse"),
                 F.sqrt(F.avg(F.col("off") ** 2)).alias("baseline_rmse"))
            .select("month", "target", "train_rows", "test_rows", "rmse", "baseline_rmse"))
