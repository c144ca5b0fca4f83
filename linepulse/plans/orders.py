"""Order-KPI and order-context jobs over one folder of MES tables.

``OrderJobs`` memoises the intermediate DataFrames (KPIs, start times,
predecessors, ...) so jobs built on one another share one lazy plan instead of
re-deriving each step.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.operators import kpi, losses, orders
from linepulse.session import cut_lineage
from linepulse.sources.tables import MesTables


class OrderJobs:
    """Lazily built order-level pieces over one folder of tables.

    With ``shared_state_pass`` the machine states - the largest table - are read once
    into a per-segment summary that is materialised under the shared checkpoint folder,
    and KPIs, start times, quantities and category durations all derive from it.
    Jobs that need several of those pieces (training rows, the integrated dataset)
    use it; single-piece jobs read the states directly.
    """

    SHARED_STATE_PASS = False

    def __init__(self, spark: SparkSession, root: str, strict_zero: bool = True,
                 shared_state_pass: bool | None = None):
        self.spark = spark
        self.t = MesTables(spark, root)
        self.strict_zero = strict_zero
        self.shared = self.SHARED_STATE_PASS if shared_state_pass is None else shared_state_pass

    @cached_property
    def summary_categories(self) -> list[str]:
        return orders.state_categories(self.t.state_kind)

    @cached_property
    def state_summary(self) -> DataFrame:
        t = self.t
        return cut_lineage(kpi.segment_state_summary(t.mda_state, t.state_kind, self.summary_categories))

    @cached_property
    def kpis(self) -> DataFrame:
        t = self.t
        totals = kpi.totals_from_summary(self.state_summary) if self.shared else None
        return kpi.order_kpis(t.mda_state, t.mda_counter, t.mes_segment, t.workcenter,
                              t.mda_operation, t.state_kind, t.counter_kind, self.strict_zero, totals=totals)

    @cached_property
    def segment_states(self) -> DataFrame:
        t = self.t
        return kpi.segment_state_measures(t.mda_state, t.mes_segment, t.workcenter, t.mda_operation,
                                          t.state_kind, self.strict_zero)

    @cached_property
    def segment_counters(self) -> DataFrame:
        t = self.t
        return kpi.segment_counter_measures(t.mda_counter, t.mes_segment, t.workcenter,
                                            t.mda_operation, t.counter_kind)

    @cached_property
    def context(self) -> DataFrame:
        return orders.order_context(self.t.mes_segment, self.t.workcenter, self.t.mda_operation)

    @cached_property
    def start_times(self) -> DataFrame:
        t = self.t
        first = self.state_summary.select("segment_key", F.col("any_start").alias("start_time")) \
            if self.shared else None
        return orders.order_start_time(t.mda_state, t.mes_segment, t.workcenter, t.mda_operation, first)

    @cached_property
    def predecessors(self) -> DataFrame:
        return orders.order_predecessor(self.start_times)

    @cached_property
    def quantities(self) -> DataFrame:
        segments = self.state_summary.select("segment_key") if self.shared else None
        return orders.order_quantity_unambiguous(self.t.mda_state, self.t.mes_segment, self.t.mda_operation,
                                                 segments)

    @cached_property
    def durations(self) -> DataFrame:
        t = self.t
        if self.shared:
            return orders.order_state_durations(t.mda_state, t.mes_segment, t.mda_operation, t.state_kind,
                                                summary=self.state_summary,
                                                summary_categories=self.summary_categories)
        return orders.order_state_durations(t.mda_state, t.mes_segment, t.mda_operation, t.state_kind)

    @cached_property
    def maintenance(self) -> DataFrame:
        return orders.maintenance_flag(self.t.mda_operation)

    @cached_property
    def usable(self) -> DataFrame:
        return orders.filtered_orders(self.kpis)

    @cached_property
    def funnel(self) -> DataFrame:
        return orders.integration_funnel(self.kpis)

    @cached_property
    def line_month(self) -> DataFrame:
        t = self.t
        return losses.line_month_sums(t.mda_state, t.mda_counter, t.mes_segment, t.workcenter,
                                      t.mda_operation, t.state_kind, t.counter_kind)


def order_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Availability, performance, quality and OEE per production order."""
    return OrderJobs(spark, root).kpis


def segment_state_measures(spark: SparkSession, root: str) -> DataFrame:
    return OrderJobs(spark, root).segment_states


def segment_counter_measures(spark: SparkSession, root: str) -> DataFrame:
    return OrderJobs(spark, root).segment_counters


def order_context(spark: SparkSession, root: str) -> DataFrame:
    return OrderJobs(spark, root).context


def order_start_time(spark: SparkSession, root: str) -> DataFrame:
    return OrderJobs(spark, root).start_times


def order_predecessor(spark: SparkSession, root: str) -> DataFrame:
    return OrderJobs(spark, root).predecessors


def order_quantity_unambiguous(spark: SparkSession, root: str) -> DataFrame:
    return OrderJobs(spark, root).quantities


def order_state_durations(spark: SparkSession, root: str) -> DataFrame:
    return OrderJobs(spark, root).durations


def maintenance_flag(spark: SparkSession, root: str) -> DataFrame:
    return OrderJobs(spark, root).maintenance


def filtered_orders(spark: SparkSession, root: str) -> DataFrame:
    return OrderJobs(spark, root).usable.select("order_code", "oee")


def integration_funnel(spark: SparkSession, root: str) -> DataFrame:
    return OrderJobs(spark, root).funnel


def oee_by_line_month(spark: SparkSession, root: str) -> DataFrame:
    """Time-weighted OEE and its factors per line and calendar month, over usable orders."""
    return losses.oee_by_line_month(OrderJobs(spark, root).line_month)


def oee_loss_waterfall(spark: SparkSession, root: str) -> DataFrame:
    """Planned busy hours per line and month split into availability, performance and quality losses."""
    return losses.oee_loss_waterfall(OrderJobs(spark, root).line_month)
