"""The integrated order dataset: everything known about each usable order, saved as a snapshot.

One row per usable (order, product, line): KPIs and their sums, product group, start
time and predecessor on the line, unambiguous quantity, state durations per
category (a map, since categories come from the dimension), the three stop times in
hours, the maintenance flag, packaging sizes and setup attributes. A product with
several packaging sizes has them all in ``packaging_sizes``; the single columns hold
its most complete size, the smallest of several. So the joins never multiply orders.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.operators import master_data as md
from linepulse.operators.orders import usable_order_condition
from linepulse.plans.features import FeatureJobs
from linepulse.plans.master_data import packaging_table
from linepulse.session import fresh_dir
from linepulse.sources.snapshots import read_latest_snapshot, write_snapshot

DATASET = "integrated_orders"


def one_size_per_product(packaging: DataFrame) -> DataFrame:
    missing = sum((F.isnull(c).cast("int") for c in md.DIMENSION_COLUMNS), F.lit(0))
    size = F.struct(*md.DIMENSION_COLUMNS)
    return (packaging.groupBy("product_code")
            .agg(F.min(F.struct(missing.alias("missing"), *md.DIMENSION_COLUMNS)).alias("s"),
                 F.sort_array(F.collect_set(F.when(missing < len(md.DIMENSION_COLUMNS), size))).alias("packaging_sizes"))
            .select("product_code", *[F.col(f"s.{c}").alias(c) for c in md.DIMENSION_COLUMNS], "packaging_sizes"))


def integrated_orders_frame(jobs: FeatureJobs) -> DataFrame:
    t = jobs.t
    durations = (jobs.durations.groupBy("order_code")
                 .agg(F.map_from_entries(F.collect_list(F.struct("category_name", "duration_ms")))
                      .alias("state_durations_ms")))
    context = jobs.context.where(F.col("product_code").isNotNull())
    rows = (context.join(jobs.kpis, "order_code")
            .where(usable_order_condition())
            .join(jobs.predecessors, ["order_code", "product_code", "line"], "left")
            .join(jobs.quantities, "order_code", "left")
            .join(durations, "order_code", "left")
            .join(jobs.stop_hours, "order_code", "left")
            .join(jobs.maintenance, "order_code", "left")
            .join(one_size_per_product(packaging_table(t)), "product_code", "left")
            .join(t.setup_attr.select("product_code", "pack_size", "ingredient", "foil"), "product_code", "left"))
    return rows.withColumns({f"{s}_h": F.coalesce(F.col(f"{s}_h"), F.lit(0.0)) for s in ("co", "pe", "se")})


def build_integrated_orders(spark: SparkSession, root: str, store: str,
                            ts: datetime.datetime | None = None) -> DataFrame:
    """Build the dataset from the tables of ``root`` and append it to ``store`` as a new snapshot."""
    frame = integrated_orders_frame(FeatureJobs(spark, root))
    write_snapshot({DATASET: frame}, store, ts or datetime.datetime.now())
    return read_latest_snapshot(spark, store, DATASET)


def integrated_orders(spark: SparkSession, root: str) -> DataFrame:
    return build_integrated_orders(spark, root, fresh_dir(spark, "integrated-store"))
