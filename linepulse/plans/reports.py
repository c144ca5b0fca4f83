"""Shift, failure and audit jobs over one folder of tables."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from linepulse.operators import audits, kpi, line_reports
from linepulse.operators import master_data as md
from linepulse.plans.orders import OrderJobs
from linepulse.sources.tables import MES_TABLES, MesTables, read_table

REPORTING_TIME = datetime.datetime(2025, 1, 1)
KPI_TABLES = [t for t in MES_TABLES if t != "shift_event"]


def segment_oee_by_shift(spark: SparkSession, root: str) -> DataFrame:
    """OEE and its factors per work shift, with the shift's times and crew."""
    t = MesTables(spark, root)
    measures = kpi.segment_measures(**{n: getattr(t, n) for n in KPI_TABLES})
    return line_reports.oee_by_shift(measures, t.mes_segment, t.shift_event)


def line_reliability(spark: SparkSession, root: str) -> DataFrame:
    """Mean time between failures and mean time to repair per line."""
    t = MesTables(spark, root)
    return line_reports.line_reliability(t.mda_state, t.mes_segment, t.workcenter, t.state_kind)


def join_fan_out(spark: SparkSession, root: str) -> DataFrame:
    """Keys that multiply order rows when orders are enriched."""
    jobs = OrderJobs(spark, root)
    t = jobs.t
    return audits.join_fan_out(jobs.context, {"order_context": jobs.context, "order_predecessor": jobs.predecessors},
                               {"box_formats": md.box_formats(t.box_sheet), "leaflet_formats": md.leaflet_formats(t.leaflet_sheet),
                                "tube_formats": md.tube_formats(t.tube_sheet)})


def restated_order_kpis(spark: SparkSession, root: str, since: datetime.datetime = REPORTING_TIME) -> DataFrame:
    """Orders whose machine data arrived in part at ``since`` or later, with the KPIs known then and now."""
    return audits.restated_order_kpis({n: read_table(spark, root, n, keep_audit=True) for n in KPI_TABLES}, since)
