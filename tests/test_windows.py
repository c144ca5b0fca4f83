"""The bucketed previous-row lookup equals a plain lag over the whole partition."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from linepulse.operators.windows import bucketed_lag


def test_bucketed_lag_equals_plain_lag(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows = [(rng.choice(["L1", "L2", "L3"]), base + dt.timedelta(hours=rng.randint(0, 24 * 40)), f"o{i:04d}",
             rng.choice(["p1", "p2"])) for i in range(400)]
    rows += [("L1", base, "tie-b", "p1"), ("L1", base, "tie-a", "p2")]  # equal start times
    df = spark.createDataFrame(rows, "line string, start_time timestamp_ntz, order_code string, product_code string")
    got = bucketed_lag(df, ["line"], ["start_time", "order_code", "product_code"], ["order_code"],
                       F.date_trunc("day", "start_time"))
    w = Window.partitionBy("line").orderBy("start_time", "order_code", "product_code")
    want = df.withColumn("previous_order_code", F.lag("order_code").over(w))
    key = ["line", "order_code", "product_code"]
    a = sorted(tuple(r) for r in got.select(*key, "previous_order_code").collect())
    b = sorted(tuple(r) for r in want.select(*key, "previous_order_code").collect())
    assert a == b
