"""The encoded feature table: every model input of the training orders as one number per row and feature.

Sizes and pack size describe the product, ingredient and foil its setup. Text features become the rank of
their value, each line an indicator, and every feature also comes scaled to mean 0 and deviation 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.operators import master_data as md
from linepulse.operators import prepare

CATEGORIES = ["product_code", "previous_product_code", "ingredient", "foil"]
NUMBERS = ["order_quantity", *prepare.CHANGEOVER_FEATURES, *md.DIMENSION_COLUMNS, "pack_size"]


def smallest_size(sizes: DataFrame) -> DataFrame:
    """One row per product of a sheet: its smallest readable size, compared column by column."""
    columns = [c for c in sizes.columns if c != "product_code"]
    return (sizes.dropna(subset=columns).groupBy("product_code").agg(F.min(F.struct(*columns)).alias("size"))
            .select("product_code", "size.*"))


def with_product_data(training: DataFrame, sheets: list[DataFrame], setup_attr: DataFrame) -> DataFrame:
    """Training rows with the sizes and setup of their product; a product never multiplies rows."""
    setup = (setup_attr.groupBy("product_code").agg(F.max(F.struct("pack_size", "ingredient", "foil")).alias("setup"))
             .select("product_code", "setup.*"))
    rows = training
    for table in [*map(smallest_size, sheets), setup]:
        rows = rows.join(table, "product_code", "left")
    return rows


def encoded_features(rows: DataFrame, codes: DataFrame, lines: list[str]) -> DataFrame:
    """(row_id, feature, value, normalized) for rows of ``with_product_data``; null and NaN count as 0."""
    encoded = prepare.encode(rows, codes, CATEGORIES)
    inputs = {**{c: F.nanvl(F.col(c).cast("double"), F.lit(0.0)) for c in NUMBERS},
              **{c: F.col(f"{c}_enc").cast("double") for c in CATEGORIES},
              **{f"line_{name}": F.col("line").eqNullSafe(name).cast("double") for name in lines}}
    # columns by number, because line names are free text
    names = {f"f{i}": name for i, name in enumerate(inputs)}
    wide = encoded.select(prepare.row_id().alias("row_id"), *[F.coalesce(value, F.lit(0.0)).alias(column)
                                                              for column, value in zip(names, inputs.values())])
    stats = prepare.feature_stats(wide, list(names))
    cells = [F.struct(F.lit(name).alias("feature"), F.col(column).alias("value"),
                      ((F.col(column) - stats[column][0]) / stats[column][1]).alias("normalized"))
             for column, name in names.items()]
    return wide.select("row_id", F.inline(F.array(*cells)))


ENCODED_FEATURES_SQL = f"""
WITH t AS ({prepare.TRAINING_SET_SQL}),
b AS (SELECT product_code, min(struct_pack(w := box_width, l := box_length, d := box_depth)) AS s
      FROM ({md.BOX_FORMATS_SQL}) WHERE box_width IS NOT NULL GROUP BY 1),
f AS (SELECT product_code, min(struct_pack(l := leaflet_length, w := leaflet_width)) AS s
      FROM ({md.LEAFLET_FORMATS_SQL}) WHERE leaflet_length IS NOT NULL GROUP BY 1),
u AS (SELECT product_code, min(struct_pack(d := tube_diameter, l := tube_length)) AS s
      FROM ({md.TUBE_FORMATS_SQL}) WHERE tube_diameter IS NOT NULL GROUP BY 1),
r AS (SELECT t.*, concat_ws('|', order_code, t.product_code, line) AS row_id, b.s AS b, f.s AS f, u.s AS u,
        CASE WHEN NOT isnan(a.pack_size) THEN a.pack_size END AS pack_size, a.ingredient, a.foil
      FROM t LEFT JOIN b ON b.product_code = t.product_code LEFT JOIN f ON f.product_code = t.product_code
      LEFT JOIN u ON u.product_code = t.product_code LEFT JOIN setup_attr a ON a.product_code = t.product_code),
x AS (SELECT row_id, unnest([
        {{'n': 'order_quantity', 'v': order_quantity::DOUBLE}}, {{'n': 'p10_co', 'v': p10_co}},
        {{'n': 'p10_pe', 'v': p10_pe}}, {{'n': 'p10_se', 'v': p10_se}},
        {{'n': 'box_width', 'v': b.w}}, {{'n': 'box_length', 'v': b.l}}, {{'n': 'box_depth', 'v': b.d}},
        {{'n': 'leaflet_length', 'v': f.l}}, {{'n': 'leaflet_width', 'v': f.w}},
        {{'n': 'tube_diameter', 'v': u.d}}, {{'n': 'tube_length', 'v': u.l}}, {{'n': 'pack_size', 'v': pack_size}},
        {{'n': 'product_code', 'v': pc::DOUBLE}}, {{'n': 'previous_product_code', 'v': pp::DOUBLE}},
        {{'n': 'ingredient', 'v': i::DOUBLE}}, {{'n': 'foil', 'v': o::DOUBLE}}]) AS c
      FROM (SELECT *, dense_rank() OVER (ORDER BY coalesce(product_code, 'Missing')) - 1 AS pc,
              dense_rank() OVER (ORDER BY coalesce(previous_product_code, 'Missing')) - 1 AS pp,
              dense_rank() OVER (ORDER BY coalesce(ingredient, 'Missing')) - 1 AS i,
              dense_rank() OVER (ORDER BY coalesce(foil, 'Missing')) - 1 AS o FROM r)),
v AS (SELECT row_id, c.n AS feature, coalesce(c.v, 0) AS value FROM x
      UNION ALL SELECT r.row_id, 'line_' || l.line, CASE WHEN r.line = l.line THEN 1.0 ELSE 0.0 END::DOUBLE
      FROM r CROSS JOIN (SELECT DISTINCT line FROM r) l),
m AS (SELECT feature, avg(value) AS mean, stddev_pop(value) AS sd FROM v GROUP BY 1)
SELECT row_id, v.feature, value, (value - mean) / CASE WHEN sd = 0 THEN 1 ELSE sd END AS normalized
FROM v JOIN m ON v.feature = m.feature
"""
