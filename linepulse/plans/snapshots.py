"""Snapshot ingest job: copy the MES tables into the versioned store under one load time."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from linepulse.sources.snapshots import read_latest_snapshot, write_snapshot
from linepulse.sources.tables import MES_TABLES, table_path
from linepulse.session import fresh_dir


def ingest_tables(spark: SparkSession, root: str, store: str, ts: datetime.datetime,
                  tables=MES_TABLES) -> DataFrame:
    """Copy the listed tables of folder ``root`` (all columns, every row) into ``store`` under ``ts``."""
    return write_snapshot({t: spark.read.parquet(table_path(root, t)) for t in tables}, store, ts)


def mes_snapshot_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the eight MES tables of ``root`` into a new store under the current time (whole seconds)."""
    store = fresh_dir(spark, "mes-store")
    return ingest_tables(spark, root, store, datetime.datetime.now())


def latest(spark: SparkSession, store: str, table: str) -> DataFrame:
    return read_latest_snapshot(spark, store, table)
