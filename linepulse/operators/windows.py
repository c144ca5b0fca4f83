"""Ordered "previous row" lookup that does not funnel a whole partition key into one task.

A plain ``lag(...).over(Window.partitionBy("line").orderBy(...))`` sorts every row
of a line inside a single task; with a handful of production lines that caps the
job at a handful of tasks however large the cluster is. Here rows are first
windowed per (partition key, time bucket) - many small, independent sorts - and
the first row of each bucket takes the last row of the nearest earlier non-empty
bucket, found on a summary table of one row per (key, bucket). The result is
exactly the lag over the whole partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucketed_lag(df: DataFrame, partition_cols: list[str], order_cols: list[str],
                 value_cols: list[str], bucket: Column, prefix: str = "previous_") -> DataFrame:
    """Add ``prefix + v`` = value of ``v`` on the preceding row of the same partition.

    ``order_cols`` must give a total order inside each partition and must start with
    the column ``bucket`` is derived from, monotonically (for example a day of a
    timestamp). All order columns must be non-null.
    """
    b = "__bucket"
    rn = "__rn"
    keyed = df.withColumn(b, bucket)
    w = Window.partitionBy(*partition_cols, b).orderBy(*order_cols)
    inner = keyed.withColumns({f"__lag_{v}": F.lag(v).over(w) for v in value_cols}) \
                 .withColumn(rn, F.row_number().over(w))
    last = (keyed.groupBy(*partition_cols, b)
            .agg(F.max_by(F.struct(*[F.col(v) for v in value_cols]),
                          F.struct(*[F.col(o) for o in order_cols])).alias("__last")))
    carry = last.withColumn("__carry", F.lag("__last").over(
        Window.partitionBy(*partition_cols).orderBy(b))).drop("__last")
    joined = inner.join(carry, [*partition_cols, b], "left")
    out = joined.withColumns({
        f"{prefix}{v}": F.when(F.col(rn) == 1, F.col(f"__carry.{v}")).otherwise(F.col(f"__lag_{v}"))
        for v in value_cols})
    return out.drop(b, rn, "__carry", *[f"__lag_{v}" for v in value_cols])
