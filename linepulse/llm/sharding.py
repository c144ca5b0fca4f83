"""Stable assignment of rows to shards by jump consistent hashing, in SQL functions only.

A key's shard follows from the key and the number of shards alone; there is no ring table. When
shards are appended, a key either stays or moves to a new shard, so growing from n to n + 1
shards moves about one row in n + 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DRAW_BITS = 31


def jump_shard(key: Column, shards: int) -> Column:
    """Shard (0 to ``shards`` - 1) of a key of any type; null is a key of its own.

    The hash starts in shard 0 and jumps ahead while the next landing place is below ``shards``:
    from shard b it lands in floor((b + 1) / r), r uniform in (0, 1]. The i-th draw hashes the key
    with i, so a larger number of shards continues the same walk.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    span = 1 << DRAW_BITS

    def jump(walk: Column, step: Column) -> Column:
        draw = F.xxhash64(F.isnull(key), key, step).bitwiseAND(F.lit(span - 1)) + F.lit(1)
        ahead = F.floor((walk["landing"] + F.lit(1)) * F.lit(float(span)) / draw).cast("long")
        return F.when(walk["landing"] >= F.lit(shards), walk).otherwise(
            F.struct(walk["landing"].alias("shard"), ahead.alias("landing")))

    # every jump goes ahead by one shard or more, so `shards` steps are always enough
    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("landing"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump,
                       lambda walk: walk["shard"]).cast("int")


def with_shards(rows: DataFrame, key: str, shards: int, into: str = "shard") -> DataFrame:
    """``rows`` with the shard of each row's ``key`` as column ``into``; a column of that name is replaced."""
    return rows.withColumn(into, jump_shard(F.col(key), shards))


def with_slots(rows: DataFrame, order: list[str], slices: int, shard: str = "shard", into: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    A shard is numbered in ``slices`` hashed slices, each with its own sort; small per-slice counts
    give where each slice starts. So no task sorts a whole shard. Rows that agree in all ``order``
    columns are numbered in any order. ``rows`` is computed twice; its columns that neither
    ``order`` nor ``shard`` names are pruned from the counting pass.
    """
    sliced = rows.withColumn("__slice", F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int"))
    counts = sliced.groupBy(shard, "__slice").agg(F.count(F.lit(1)).alias("__rows"))
    ahead = Window.partitionBy(shard).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(shard, "__slice", F.coalesce(F.sum("__rows").over(ahead), F.lit(0)).alias("__start"))
    within = Window.partitionBy(shard, "__slice").orderBy(*order)
    return (sliced.join(starts, [shard, "__slice"])
            .withColumn(into, F.col("__start") + F.row_number().over(within) - F.lit(1))
            .drop("__slice", "__start"))


def write_shards(rows: DataFrame, path: str, key: str, shards: int) -> None:
    """Write ``rows`` below ``path`` as Parquet, one folder for each shard that has rows."""
    with_shards(rows, key, shards).write.partitionBy("shard").parquet(path)
