"""Declared schemas of the MES, master-data and plan tables, and a checked reader.

Every table is read with its declared columns only (Catalyst prunes the rest
from the Parquet scan), NaN doubles become null, and the audit columns
``insert_date`` / ``update_date`` are dropped unless asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.functions.columns import nan_to_null

AUDIT_COLUMNS = ("insert_date", "update_date")

# table name -> ordered (column, Spark type) pairs, as the source system exports them
SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "mda_state": [
        ("segment_key", "bigint"), ("state_key", "bigint"), ("start_time", "timestamp_ntz"),
        ("duration_ms", "bigint"), ("insert_date", "timestamp_ntz"), ("update_date", "timestamp_ntz"),
    ],
    "mda_counter": [
        ("segment_key", "bigint"), ("counter_key", "bigint"), ("value", "double"),
        ("insert_date", "timestamp_ntz"), ("update_date", "timestamp_ntz"),
    ],
    "mes_segment": [
        ("segment_key", "bigint"), ("line_key", "bigint"), ("operation_key", "bigint"),
        ("shift_key", "bigint"), ("insert_date", "timestamp_ntz"), ("update_date", "timestamp_ntz"),
    ],
    "mda_operation": [
        ("operation_key", "bigint"), ("order_code", "string"), ("product_code", "string"),
        ("product_description", "string"), ("product_group_code", "string"),
        ("order_quantity", "double"), ("cycle_s", "double"),
        ("insert_date", "timestamp_ntz"), ("update_date", "timestamp_ntz"),
    ],
    "workcenter": [
        ("line_key", "bigint"), ("line", "string"), ("availability_enabled", "boolean"),
        ("performance_enabled", "boolean"), ("quality_enabled", "boolean"),
        ("line_cycle_s", "double"), ("cost_center", "string"),
        ("insert_date", "timestamp_ntz"), ("update_date", "timestamp_ntz"),
    ],
    "state_kind": [
        ("state_key", "bigint"), ("kind", "string"), ("category_name", "string"),
        ("insert_date", "timestamp_ntz"), ("update_date", "timestamp_ntz"),
    ],
    "counter_kind": [
        ("counter_key", "bigint"), ("kind", "string"),
        ("insert_date", "timestamp_ntz"), ("update_date", "timestamp_ntz"),
    ],
    "shift_event": [
        ("shift_key", "bigint"), ("start_time", "timestamp_ntz"), ("end_time", "timestamp_ntz"), ("crew", "string"),
        ("insert_date", "timestamp_ntz"), ("update_date", "timestamp_ntz"),
    ],
    "order_plans": [
        ("plan_id", "bigint"), ("line", "string"), ("start_product", "string"),
        ("orders_text", "string"), ("submitted_at", "timestamp_ntz"),
    ],
    "box_sheet": [("produkt", "string"), ("bezeichnung", "string"), ("fs_groesse", "string"),
                  ("bemerkung", "string")],
    "leaflet_sheet": [("produkt", "string"), ("pbl_groesse", "string"), ("sprachen", "string")],
    "tube_sheet": [("produkt", "string"), ("tuben_groesse", "string")],
    "setup_attr": [("product_code", "string"), ("pack_size", "double"), ("ingredient", "string"),
                   ("foil", "string")],
}

MES_TABLES = ("mda_state", "mda_counter", "mes_segment", "mda_operation", "workcenter",
              "state_kind", "counter_kind", "shift_event")


class SchemaError(ValueError):
    """A table lacks a declared column."""


def conform(df: DataFrame, name: str, keep_audit: bool = False) -> DataFrame:
    """Check that ``df`` has the declared columns of ``name`` and project/cast to them."""
    declared = SCHEMAS[name]
    present = set(df.columns)
    missing = [c for c, _ in declared if c not in present and c not in AUDIT_COLUMNS]
    if missing:
        raise SchemaError(f"table {name} lacks columns {missing}")
    cols = []
    for col, typ in declared:
        if col in AUDIT_COLUMNS and (not keep_audit or col not in present):
            continue
        c = F.col(col).cast(typ)
        if typ == "double":
            c = nan_to_null(c)
        cols.append(c.alias(col))
    return df.select(*cols)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, keep_audit: bool = False) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    return conform(spark.read.parquet(table_path(root, name)), name, keep_audit)


class MesTables:
    """Lazy accessors for the tables of one folder; each read is declared and checked once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
