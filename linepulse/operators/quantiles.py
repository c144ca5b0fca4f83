"""Exact group percentiles that never gather one group's values in one task.

Spark's ``percentile`` aggregate is exact, but its final step merges a group's whole
value -> count map in one task: a key holding a third of all rows would hold a third
of all distinct values there. Here equal values are first counted, in the map tasks
already. Row counts of value ranges of a fixed width then show which ranges hold the
needed ranks, and only the values of those ranges are put in order, each range on its
own. The percentile interpolates between closest ranks exactly as ``percentile`` does:
position p * (n - 1) over the group's non-null values in ascending order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, keys: list[str], value: str, percentiles: list[float],
                      width: float) -> DataFrame:
    """(keys..., q): q is the array of exact percentiles of ``value`` per group (null for all-null groups).

    ``width`` is that of the value ranges; choose it so that a group has some thousand of them at
    most. It never changes the result. Group keys must be non-null.
    """
    v = F.col("v")
    counts = (df.select(*keys, F.col(value).cast("double").alias("v")).groupBy(*keys, "v").agg(F.count("v").alias("c"))
              .withColumn("range", F.coalesce(F.floor(v / width), F.lit(0))))
    group, up_to_range = Window.partitionBy(*keys), Window.partitionBy(*keys).orderBy("range")
    ranges = (counts.groupBy(*keys, "range").agg(F.sum("c").alias("held"))
              .select(*keys, "range", F.sum("held").over(group).alias("n"),
                      F.sum("held").over(up_to_range).alias("end"), "held"))

    def ranks(p: float) -> tuple[Column, Column, Column]:
        at = F.lit(float(p)) * (F.col("n") - 1)
        return at, F.floor(at), F.ceil(at)

    needed = F.col("n") == 0
    for p in percentiles:
        for rank in ranks(p)[1:]:
            needed = needed | ((rank < F.col("end")) & (rank >= F.col("end") - F.col("held")))
    in_range = Window.partitionBy(*keys, "range").orderBy("v")
    placed = (counts.join(ranges.where(needed), [*keys, "range"])
              .withColumn("end", F.col("end") - F.col("held") + F.sum("c").over(in_range)))

    def value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("end") > rank, v))

    found = placed.groupBy(*keys, "n").agg(*[value_at(rank).alias(f"{side}{i}") for i, p in enumerate(percentiles)
                                             for side, rank in zip(("low", "high"), ranks(p)[1:])])
    between = [F.col(f"low{i}") + (ranks(p)[0] - ranks(p)[1]) * (F.col(f"high{i}") - F.col(f"low{i}"))
               for i, p in enumerate(percentiles)]
    return found.select(*keys, F.when(F.col("n") > 0, F.array(*between)).alias("q"))
