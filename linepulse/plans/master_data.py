"""Master-data and profiling jobs over one folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linepulse.operators import master_data as md
from linepulse.operators import profile
from linepulse.plans.orders import OrderJobs
from linepulse.session import fresh_dir
from linepulse.sources.tables import MesTables


def box_formats(spark: SparkSession, root: str) -> DataFrame:
    return md.box_formats(MesTables(spark, root).box_sheet)


def leaflet_formats(spark: SparkSession, root: str) -> DataFrame:
    return md.leaflet_formats(MesTables(spark, root).leaflet_sheet)


def tube_formats(spark: SparkSession, root: str) -> DataFrame:
    return md.tube_formats(MesTables(spark, root).tube_sheet)


def packaging_table(t: MesTables) -> DataFrame:
    return md.packaging_formats(md.box_formats(t.box_sheet), md.leaflet_formats(t.leaflet_sheet),
                                md.tube_formats(t.tube_sheet))


def packaging_formats(spark: SparkSession, root: str) -> DataFrame:
    return packaging_table(MesTables(spark, root))


def setup_enrichment(spark: SparkSession, root: str) -> DataFrame:
    jobs = OrderJobs(spark, root)
    return md.setup_enrichment(jobs.usable, jobs.context, jobs.t.setup_attr)


def product_reference(spark: SparkSession, root: str) -> DataFrame:
    t = MesTables(spark, root)
    return md.product_reference(t.mda_operation, packaging_table(t), t.setup_attr)


def hot_segment_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.hot_segment_profile(MesTables(spark, root).mda_state)


def dangling_references(spark: SparkSession, root: str) -> DataFrame:
    t = MesTables(spark, root)
    return profile.dangling_references(t.mda_state, t.mda_counter, t.mes_segment, t.workcenter,
                                       t.mda_operation, t.state_kind, t.counter_kind)


def mes_input_validation(spark: SparkSession, root: str) -> DataFrame:
    """Rows that break each entry rule. The rows themselves are written to a new quarantine folder
    in the shared folder, one table each."""
    t = MesTables(spark, root)
    tables = {"mda_state": t.mda_state, "mda_counter": t.mda_counter, "mes_segment": t.mes_segment}
    profile.quarantine(tables, fresh_dir(spark, "quarantine"))
    return profile.input_rule_counts(tables)


def stop_hours_by_line(spark: SparkSession, root: str) -> DataFrame:
    t = MesTables(spark, root)
    return profile.stop_hours_by_line(t.mda_state, t.mes_segment, t.workcenter, t.state_kind)


def distinct_products_lines(spark: SparkSession, root: str) -> DataFrame:
    t = MesTables(spark, root)
    return profile.distinct_products_lines(t.mda_operation, t.mes_segment, t.workcenter)


def downtime_pareto(spark: SparkSession, root: str) -> DataFrame:
    """Unplanned-stop hours per line and stop category, ranked with shares (the downtime Pareto)."""
    t = MesTables(spark, root)
    return profile.downtime_pareto(t.mda_state, t.mes_segment, t.workcenter, t.state_kind)
