"""The model design table: one row per training row with an assembled feature vector.

Inputs are the z-scored numeric features (quantity, changeover percentiles,
historic stop times, product and predecessor codes) plus one 0/1 indicator per
production line except the last in binary order (so the indicators are not
collinear with the intercept). Each row carries its holdout flag and, for
training rows, its cross-validation fold.
"""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.operators import prepare

RATIO_TARGETS = prepare.RATIO_TARGETS
TARGETS = prepare.TARGETS


def line_list(training: DataFrame) -> list[str]:
    """Sorted distinct lines of the training rows (a small set: the plant's lines)."""
    return training.select(F.sort_array(F.collect_set("line"))).first()[0]


def feature_names(lines: list[str]) -> list[str]:
    return [*prepare.NUMERIC_FEATURES, *[f"line={ln}" for ln in lines[:-1]]]


def design_table(encoded: DataFrame, split: DataFrame, folds: DataFrame,
                 stats: dict[str, tuple[float, float]] | None = None,
                 lines: list[str] | None = None) -> tuple[DataFrame, list[str]]:
    """(design DataFrame, feature names). ``encoded`` is the training set with code columns.

    Rows are dealt and sorted by row id, so seeded fits repeat exactly.
    """
    feats = prepare.NUMERIC_FEATURES
    stats = stats or prepare.feature_stats(encoded, feats)
    lines = lines if lines is not None else line_list(encoded)
    z = {c: (F.coalesce(F.col(c).cast("double"), F.lit(0.0)) - F.lit(stats[c][0])) / F.lit(stats[c][1]) for c in feats}
    ind = {f"line={ln}": F.when(F.col("line") == ln, 1.0).otherwise(0.0) for ln in lines[:-1]}
    names = feature_names(lines)
    rows = encoded.select(prepare.row_id().alias("row_id"), *[F.col(t) for t in TARGETS],
                          *[e.alias(n) for n, e in {**z, **ind}.items()], *[F.col(c).alias(f"{c}_raw") for c in CODES])
    rows = rows.join(split, "row_id").join(folds, "row_id", "left")
    assembled = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    kept = assembled.select("row_id", "is_holdout", "fold", "features", *TARGETS, *names, *[f"{c}_raw" for c in CODES])
    return kept.repartition("row_id").sortWithinPartitions("row_id"), names


CODES = ["product_code_enc", "previous_product_code_enc"]


def with_code_indicators(design: DataFrame, names: list[str]) -> DataFrame:
    """The design with one sparse indicator per product and predecessor in place of their codes as numbers.

    Products that no training row has share one more indicator. The other inputs are also kept apart as
    ``numbers`` and the indicators as ``code_indicators``, for families that combine inputs.
    """
    train = design.where(~F.col("is_holdout"))
    raw, hot = [f"{c}_raw" for c in CODES], [f"{c}_indicators" for c in CODES]
    known = train.agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in raw]).first()
    seen = design
    for c in raw:
        of_train = train.where(F.col(c).isNotNull()).select(F.col(c).alias(f"__{c}")).distinct()
        # beyond the largest code of the training rows lies the shared indicator
        seen = (seen.join(of_train, F.col(c) == F.col(f"__{c}"), "left")
                .withColumn(c, F.coalesce(F.col(f"__{c}"), F.lit(known[c] + 1)).cast("double")).drop(f"__{c}"))
    encoder = OneHotEncoder(inputCols=raw, outputCols=hot, handleInvalid="keep", dropLast=False)
    out = encoder.fit(seen.where(~F.col("is_holdout"))).transform(seen)
    for parts, name in (([n for n in names if n not in CODES], "numbers"), (hot, "code_indicators"),
                        (["numbers", "code_indicators"], "features")):
        out = VectorAssembler(inputCols=parts, outputCol=name).transform(out.drop(name))
    return out.drop(*raw, *hot).repartition("row_id").sortWithinPartitions("row_id")


def clip_prediction(target: str, col):
    from linepulse.functions.columns import clip

    return clip(col, 0.0, prepare.RATIO_MAX) if target in RATIO_TARGETS else clip(col, lo=0.0)


def scoring_rows(requests: DataFrame, historic: DataFrame, stats: dict[str, tuple[float, float]],
                 lines: list[str], names: list[str], keys=("plan_id", "position")) -> DataFrame:
    """Model inputs of what-if requests, prepared exactly as the training rows were.

    ``requests`` carries product/predecessor codes and changeover hours; historic stop
    times are attached per product (0 when absent); an unknown line sets no indicator.
    """
    hist = historic.select("product_code", *prepare.HISTORIC_FEATURES)
    rows = (requests.withColumnRenamed("previous_product_enc", "previous_product_code_enc")
            .join(hist, "product_code", "left")
            .withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in prepare.HISTORIC_FEATURES}))
    z = {c: (F.coalesce(F.col(c).cast("double"), F.lit(0.0)) - F.lit(stats[c][0])) / F.lit(stats[c][1])
         for c in prepare.NUMERIC_FEATURES}
    ind = {f"line={ln}": F.when(F.col("line") == ln, 1.0).otherwise(0.0) for ln in lines[:-1]}
    out = rows.select(*keys, *[e.alias(n) for n, e in {**z, **ind}.items()])
    return VectorAssembler(inputCols=names, outputCol="features").transform(out)
