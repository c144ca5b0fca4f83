"""Audits of the order data.

* join_fan_out           keys that multiply order rows when orders are enriched
* restated_order_kpis    orders whose machine data arrived in part after a reporting time
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.operators import kpi, master_data, orders


def join_fan_out(context: DataFrame, by_order: dict[str, DataFrame], by_product: dict[str, DataFrame]) -> DataFrame:
    """Keys with several rows in a joined table, and how many orders each affects. Null keys never join."""
    def repeated(name, table, key):
        return (table.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key_value"))
                .agg(F.count(F.lit(1)).alias("matches")).where("matches > 1")
                .select(F.lit(name).alias("join_name"), "key_value", "matches"))

    affected = context.groupBy(F.col("product_code").alias("key_value")).agg(F.count_distinct("order_code").alias("orders"))
    products = reduce(DataFrame.unionByName, [repeated(n, t, "product_code") for n, t in by_product.items()])
    parts = [repeated(n, t, "order_code").withColumn("orders", F.lit(1).cast("bigint")) for n, t in by_order.items()]
    return reduce(DataFrame.unionByName, parts, products.join(affected, "key_value")).select(
        "join_name", "key_value", "matches", "orders")


def restated_order_kpis(tables: dict[str, DataFrame], since: datetime.datetime) -> DataFrame:
    """Order KPIs from the rows loaded before ``since`` and from all rows, for orders with rows on both sides.

    ``tables`` are the arguments of ``kpi.order_kpis``; states and counters carry ``insert_date``.
    """
    late = F.col("insert_date") >= F.lit(since).cast("timestamp_ntz")
    facts = ("mda_state", "mda_counter")
    known = kpi.order_kpis(**{n: t.where(~late) if n in facts else t for n, t in tables.items()})
    now = kpi.order_kpis(**tables)
    states = tables["mda_state"].groupBy("segment_key").agg(F.count_if(~late).alias("early"),
                                                            F.count_if(late).alias("late_states"))
    counters = tables["mda_counter"].where(late).groupBy("segment_key").agg(F.count(F.lit(1)).alias("late_counters"))
    arrived = (tables["mes_segment"].select("segment_key", "operation_key")
               .join(tables["mda_operation"].select("operation_key", "order_code"), "operation_key")
               .where(F.col("order_code").isNotNull())
               .join(states, "segment_key", "left").join(counters, "segment_key", "left").groupBy("order_code")
               .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("early", "late_states", "late_counters")])
               .where("early > 0 AND late_states + late_counters > 0"))
    figures = [k.select("order_code", F.col("pbt_ms").alias(f"pbt_ms_{when}"), F.col("oee").alias(f"oee_{when}"))
               for k, when in ((known, "known"), (now, "now"))]
    return reduce(lambda a, b: a.join(b, "order_code", "left"), figures, arrived).select(
        "order_code", "late_states", "late_counters", "pbt_ms_known", "pbt_ms_now", "oee_known", "oee_now")


JOIN_FAN_OUT_SQL = f"""
WITH c AS ({orders.ORDER_CONTEXT_SQL}), p AS ({orders.ORDER_PREDECESSOR_SQL}),
o AS (SELECT product_code, count(DISTINCT order_code) AS orders FROM c GROUP BY product_code),
t AS (SELECT 'box_formats' AS join_name, product_code FROM ({master_data.BOX_FORMATS_SQL})
      UNION ALL SELECT 'leaflet_formats', product_code FROM ({master_data.LEAFLET_FORMATS_SQL})
      UNION ALL SELECT 'tube_formats', product_code FROM ({master_data.TUBE_FORMATS_SQL}))
SELECT 'order_context' AS join_name, order_code AS key_value, count(*) AS matches, 1 AS orders
FROM c GROUP BY order_code HAVING count(*) > 1
UNION ALL SELECT 'order_predecessor', order_code, count(*), 1 FROM p GROUP BY order_code HAVING count(*) > 1
UNION ALL SELECT join_name, t.product_code, count(*), any_value(orders)
FROM t JOIN o ON t.product_code = o.product_code GROUP BY join_name, t.product_code HAVING count(*) > 1
"""

RESTATED_ORDER_KPIS_SQL = f"""
WITH k AS (WITH mda_state AS (SELECT * FROM main.mda_state WHERE insert_date < TIMESTAMP '2025-01-01'),
                mda_counter AS (SELECT * FROM main.mda_counter WHERE insert_date < TIMESTAMP '2025-01-01')
           SELECT * FROM ({kpi.ORDER_KPIS_SQL})),
n AS ({kpi.ORDER_KPIS_SQL}),
r AS (SELECT segment_key, insert_date >= TIMESTAMP '2025-01-01' AS late, true AS state FROM main.mda_state
      UNION ALL SELECT segment_key, insert_date >= TIMESTAMP '2025-01-01', false FROM main.mda_counter),
a AS (SELECT o.order_code, count(*) FILTER (late AND state) AS late_states, count(*) FILTER (late AND NOT state) AS late_counters
      FROM r JOIN mes_segment s ON r.segment_key = s.segment_key JOIN mda_operation o ON s.operation_key = o.operation_key
      WHERE o.order_code IS NOT NULL GROUP BY o.order_code
      HAVING count(*) FILTER (late) > 0 AND count(*) FILTER (state AND NOT late) > 0)
SELECT a.*, k.pbt_ms AS pbt_ms_known, n.pbt_ms AS pbt_ms_now, k.oee AS oee_known, n.oee AS oee_now
FROM a LEFT JOIN k ON a.order_code = k.order_code LEFT JOIN n ON a.order_code = n.order_code
"""
