"""Packaging master data: folding-box, leaflet and tube formats per product, setup attributes.

The sheets are all-string exports whose first row is a title. Sizes are parsed
with unanchored patterns that allow no spaces, so '35,5x20x100' yields a width
of 5 and 'Ø13,5x80,5' a length of 80; unparseable sizes give nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.operators import kpi, orders

# size patterns of the three sheets: box width x length x depth, leaflet length x width,
# tube diameter x length (after removing 'Ø' and turning decimal commas into points)
BOX_PATTERN = r"(\d+)x(\d+)x(\d+)"
LEAFLET_PATTERN = r"(\d+)x(\d+)"
TUBE_PATTERN = r"(\d+\.?\d*)x(\d+)"

DIMENSION_COLUMNS = ["box_width", "box_length", "box_depth", "leaflet_length", "leaflet_width",
                     "tube_diameter", "tube_length"]


def without_title_row(sheet: DataFrame) -> DataFrame:
    """Drop the sheet's first row (its title): the first row of its first Parquet file by name.

    A sheet that an export wrote as several files still has only one title.
    """
    marked = sheet.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("__place"))
    first = marked.agg(F.min("__place").alias("place")).first()["place"]
    if first is None:
        return sheet
    return marked.where((F.col("__place.file_path") != first["file_path"])
                        | (F.col("__place.row_index") != first["row_index"])).drop("__place")


def _number(text, pattern: str, group: int):
    return F.regexp_extract(text, pattern, group).try_cast("double")


def box_formats(box_sheet: DataFrame, pattern: str = BOX_PATTERN) -> DataFrame:
    rows = without_title_row(box_sheet).where(F.col("produkt").isNotNull() & F.col("fs_groesse").isNotNull())
    size = F.col("fs_groesse")
    return rows.select(F.col("produkt").alias("product_code"),
                       _number(size, pattern, 1).alias("box_width"),
                       _number(size, pattern, 2).alias("box_length"),
                       _number(size, pattern, 3).alias("box_depth")).distinct()


def leaflet_formats(leaflet_sheet: DataFrame, pattern: str = LEAFLET_PATTERN) -> DataFrame:
    """One row per product of a (possibly multi-line) leaflet cell and parsed size."""
    rows = without_title_row(leaflet_sheet).where(F.col("pbl_groesse").isNotNull())
    size = F.col("pbl_groesse")
    return (rows.select(F.explode(F.split(F.col("produkt"), "\n")).alias("product_code"),
                        _number(size, pattern, 1).alias("leaflet_length"),
                        _number(size, pattern, 2).alias("leaflet_width"))
            .where(F.col("product_code") != "").distinct())


def tube_formats(tube_sheet: DataFrame, pattern: str = TUBE_PATTERN) -> DataFrame:
    rows = without_title_row(tube_sheet).where(F.col("tuben_groesse").isNotNull())
    size = F.translate(F.col("tuben_groesse"), ",Ø", ".")
    return rows.select(F.col("produkt").alias("product_code"),
                       _number(size, pattern, 1).alias("tube_diameter"),
                       _number(size, pattern, 2).alias("tube_length")).distinct()


def packaging_formats(boxes: DataFrame, leaflets: DataFrame, tubes: DataFrame) -> DataFrame:
    """Box products with their leaflet and tube sizes (left joins on the exact code).

    The sheets grow with the product catalogue, not with the order history, so
    the planner is free to broadcast them at run time.
    """
    return (boxes.join(leaflets, "product_code", "left").join(tubes, "product_code", "left")
            .select("product_code", *DIMENSION_COLUMNS))


def setup_enrichment(usable_orders: DataFrame, context: DataFrame, setup_attr: DataFrame) -> DataFrame:
    """Pack size, ingredient and foil for each usable (order, product) pair."""
    pairs = (context.where(F.col("product_code").isNotNull())
             .join(usable_orders.select("order_code"), "order_code", "left_semi")
             .select("order_code", "product_code").distinct())
    return pairs.join(setup_attr.select("product_code", "pack_size", "ingredient", "foil"),
                      "product_code", "left").select("order_code", "product_code", "pack_size",
                                                     "ingredient", "foil")


def product_reference(mda_operation: DataFrame, packaging: DataFrame, setup_attr: DataFrame,
                      unknown_label: str = "Unbekannt", missing_label: str = "Missing") -> DataFrame:
    """One reference row per product (more if it has several packaging sizes) for scoring.

    Description and group come from the product's operation with the smallest key.
    """
    ops = mda_operation.where(F.col("product_code").isNotNull())
    first = (ops.groupBy("product_code")
             .agg(F.min_by(F.struct("product_description", "product_group_code"),
                           F.col("operation_key")).alias("f"))
             .select("product_code", F.col("f.product_description").alias("product_description"),
                     F.col("f.product_group_code").alias("product_group_code")))
    out = (first.join(packaging, "product_code", "left")
           .join(setup_attr.select("product_code", "pack_size", "ingredient", "foil"), "product_code", "left"))
    return out.select(
        "product_code",
        F.coalesce("product_description", F.lit(unknown_label)).alias("product_description"),
        F.coalesce("product_group_code", F.lit(unknown_label)).alias("product_group_code"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in DIMENSION_COLUMNS],
        F.coalesce("pack_size", F.lit(0.0)).alias("pack_size"),
        F.coalesce("ingredient", F.lit(missing_label)).alias("ingredient"),
        F.coalesce("foil", F.lit(missing_label)).alias("foil"))


def _no_title(table: str) -> str:
    return f"(SELECT * FROM {table} OFFSET 1)"


BOX_FORMATS_SQL = f"""
SELECT DISTINCT produkt AS product_code,
  TRY_CAST(NULLIF(regexp_extract(fs_groesse, '(\\d+)x(\\d+)x(\\d+)', 1), '') AS DOUBLE) AS box_width,
  TRY_CAST(NULLIF(regexp_extract(fs_groesse, '(\\d+)x(\\d+)x(\\d+)', 2), '') AS DOUBLE) AS box_length,
  TRY_CAST(NULLIF(regexp_extract(fs_groesse, '(\\d+)x(\\d+)x(\\d+)', 3), '') AS DOUBLE) AS box_depth
FROM {_no_title('box_sheet')} WHERE produkt IS NOT NULL AND fs_groesse IS NOT NULL
"""

LEAFLET_FORMATS_SQL = f"""
SELECT DISTINCT p AS product_code,
  TRY_CAST(NULLIF(regexp_extract(pbl_groesse, '(\\d+)x(\\d+)', 1), '') AS DOUBLE) AS leaflet_length,
  TRY_CAST(NULLIF(regexp_extract(pbl_groesse, '(\\d+)x(\\d+)', 2), '') AS DOUBLE) AS leaflet_width
FROM (SELECT unnest(string_split(produkt, chr(10))) AS p, pbl_groesse
      FROM {_no_title('leaflet_sheet')} WHERE pbl_groesse IS NOT NULL)
WHERE p <> ''
"""

TUBE_FORMATS_SQL = f"""
SELECT DISTINCT produkt AS product_code,
  TRY_CAST(NULLIF(regexp_extract(s, '(\\d+\\.?\\d*)x(\\d+)', 1), '') AS DOUBLE) AS tube_diameter,
  TRY_CAST(NULLIF(regexp_extract(s, '(\\d+\\.?\\d*)x(\\d+)', 2), '') AS DOUBLE) AS tube_length
FROM (SELECT produkt, replace(replace(tuben_groesse, 'Ø', ''), ',', '.') AS s
      FROM {_no_title('tube_sheet')} WHERE tuben_groesse IS NOT NULL)
"""

PACKAGING_FORMATS_SQL = f"""
WITH b AS ({BOX_FORMATS_SQL}), l AS ({LEAFLET_FORMATS_SQL}), t AS ({TUBE_FORMATS_SQL})
SELECT b.product_code, box_width, box_length, box_depth, leaflet_length, leaflet_width,
       tube_diameter, tube_length
FROM b LEFT JOIN l ON b.product_code = l.product_code LEFT JOIN t ON b.product_code = t.product_code
"""

PRODUCT_REFERENCE_SQL = f"""
WITH pf AS ({PACKAGING_FORMATS_SQL}),
p0 AS (SELECT product_code,
             arg_min(struct_pack(d := product_description, g := product_group_code), operation_key) AS f
      FROM mda_operation WHERE product_code IS NOT NULL GROUP BY product_code),
p AS (SELECT product_code, f.d AS d, f.g AS g FROM p0),
s AS (SELECT product_code, CASE WHEN isfinite(pack_size) OR isinf(pack_size) THEN pack_size END AS pack_size,
             ingredient, foil FROM setup_attr)
SELECT p.product_code, coalesce(d, 'Unbekannt') AS product_description,
  coalesce(g, 'Unbekannt') AS product_group_code,
  coalesce(box_width, 0) AS box_width, coalesce(box_length, 0) AS box_length,
  coalesce(box_depth, 0) AS box_depth, coalesce(leaflet_length, 0) AS leaflet_length,
  coalesce(leaflet_width, 0) AS leaflet_width, coalesce(tube_diameter, 0) AS tube_diameter,
  coalesce(tube_length, 0) AS tube_length, coalesce(s.pack_size, 0) AS pack_size,
  coalesce(s.ingredient, 'Missing') AS ingredient, coalesce(s.foil, 'Missing') AS foil
FROM p LEFT JOIN pf ON p.product_code = pf.product_code LEFT JOIN s ON p.product_code = s.product_code
"""

SETUP_ENRICHMENT_SQL = f"""
WITH kpis AS ({kpi.ORDER_KPIS_SQL}),
f AS ({orders.FILTERED_ORDERS_FROM_KPIS_SQL}),
c AS ({orders.ORDER_CONTEXT_SQL})
SELECT DISTINCT c.order_code, c.product_code,
  CASE WHEN isfinite(s.pack_size) OR isinf(s.pack_size) THEN s.pack_size END AS pack_size,
  s.ingredient, s.foil
FROM c JOIN f ON c.order_code = f.order_code
LEFT JOIN setup_attr s ON c.product_code = s.product_code
WHERE c.product_code IS NOT NULL
"""
