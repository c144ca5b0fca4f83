"""Mix sources to target weights: an exact word budget for each source, filled in random order.

Each row gets a hash-random key. A source is cut into key ranges, sorted within each, and prefix
sums of the sizes (small sums per range, then a running sum inside it) say where each row stands
in its source. The first rows up to the budget are taken; a budget above the source's size takes
whole epochs first. A source of any size spans as many tasks as there are ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_epochs: int) -> DataFrame:
    """Target per source from (``__none``, ``__source``, ``source_size``), one row per source.

    Sources in code-point order, null last, take ``weights`` in turn. Their targets share the sum
    of all sizes by weight, but none exceeds ``max_epochs`` times its source's size; what that
    leaves over is shared among the others by weight, again and again until it fits. That fixed
    point is min(cap, level * weight) for one common level, found by ordering the sources by
    cap / weight.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy("__none", "__source")
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))).cast("int")
    capped = (sizes.withColumn("__weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
              .withColumn("__cap", F.col("source_size") * F.lit(float(max_epochs)))
              .withColumn("__ratio", F.col("__cap") / F.col("__weight")))
    by_ratio = everything.orderBy("__ratio", "__none", "__source")
    full = F.coalesce(F.sum("__cap").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("__weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - full) / open_weight
    levels = capped.withColumn("__level", level)
    common = F.min(F.when(F.col("__level") <= F.col("__ratio"), F.struct("__ratio", "__level"))).over(everything)
    return levels.select("__none", "__source", "source_size",
                         F.least("__cap", F.coalesce(common["__level"], F.lit(float("inf"))) * F.col("__weight"))
                         .alias("target"))


def mix_sources(rows: DataFrame, size: Column, source: str = "source", key: tuple[str, ...] = ("doc_id", "text"),
                weights: tuple[float, ...] = (1.0, 2.0, 3.0), max_epochs: int = 3, ranges: int = 200,
                seed: int = 17) -> DataFrame:
    """``rows`` with ``size``, ``source_size``, ``target`` and ``taken``; columns of those names are replaced.

    ``taken`` is how many words (or whatever ``size`` counts) the mix takes from the row, repeats
    counted; the sum over a source is its target, rounded. One row per source and epoch can be
    taken in part. The order comes from a hash of ``key`` and ``seed``, so reruns agree; rows
    equal in ``key`` and size are interchangeable. Null is a source of its own. Empty rows take
    nothing. An empty table gives an empty result.
    """
    keyed = (rows.withColumn("size", size.cast("long"))
             .withColumn("__none", F.col(source).isNull())
             .withColumn("__source", F.coalesce(F.col(source).cast("string"), F.lit("")))
             .withColumn("__key", F.xxhash64(F.lit(seed), *key))
             .withColumn("__tie", F.xxhash64(F.lit(seed + 1), *key)))
    # the keys are uniform, so ranges of equal width hold equal shares of a source
    keyed = keyed.withColumn("__range", F.pmod(F.shiftrightunsigned("__key", 16), F.lit(ranges)).cast("int"))
    group = ["__none", "__source", "__range"]
    sums = keyed.groupBy(*group).agg(F.sum("size").alias("__range_size"))
    ahead = Window.partitionBy("__none", "__source").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("__start", F.coalesce(F.sum("__range_size").over(ahead), F.lit(0)))
    targets = source_targets(
        sums.groupBy("__none", "__source").agg(F.sum("__range_size").alias("source_size")), weights, max_epochs)
    plan = starts.join(targets, ["__none", "__source"]).drop("__range_size")
    inside = (Window.partitionBy(*group).orderBy("__key", "__tie", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0)).cast("long")
    ahead_of_row = F.col("__start") + F.sum("size").over(inside) - F.col("size")
    rest = budget - epochs * F.col("source_size") - ahead_of_row
    return (keyed.drop("source_size", "target", "taken").join(plan, group)
            .withColumn("taken", epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest)))
            .drop("__key", "__tie", "__start", *group))


def apply_mix(mixed: DataFrame) -> DataFrame:
    """Repeat each row of a mix as often as it was taken, to the nearest whole row, and drop the rest."""
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(F.lit(0)).cast("int")
    return (mixed.withColumn("__copies", copies).where("__copies > 0")
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
            .drop("__copies", "__copy", "size", "source_size", "target", "taken"))
