"""Changeover-feature, training-set and usable-order statistics jobs."""

from __future__ import annotations

import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.operators import changeover as co
from linepulse.operators import prepare, statistics
from linepulse.plans.orders import OrderJobs
from linepulse.session import cut_lineage, fresh_dir
from linepulse.sources.snapshots import read_latest_snapshot, write_snapshot


class FeatureJobs(OrderJobs):
    # training rows need KPIs, start times, quantities and stop times: read the states once
    SHARED_STATE_PASS = True

    @cached_property
    def summary_categories(self) -> list[str]:
        return sorted(set(super().summary_categories) | set(co.STOP_CATEGORIES.values()))

    @cached_property
    def stop_hours(self) -> DataFrame:
        t = self.t
        if self.shared:
            return co.order_stop_hours(t.mda_state, t.mes_segment, t.mda_operation, t.state_kind,
                                       summary=self.state_summary, summary_categories=self.summary_categories)
        return co.order_stop_hours(t.mda_state, t.mes_segment, t.mda_operation, t.state_kind)

    @cached_property
    def history(self) -> DataFrame:
        # percentiles count it and then rank it, and most jobs need several features of it: compute it once
        return cut_lineage(co.changeover_history(self.predecessors, self.usable, self.stop_hours))

    @cached_property
    def percentiles(self) -> DataFrame:
        return co.changeover_percentiles(self.history)

    @cached_property
    def minimum(self) -> DataFrame:
        return co.changeover_minimum(self.history)

    @cached_property
    def historic(self) -> DataFrame:
        return co.historic_stop_times(self.history)

    @cached_property
    def training(self) -> DataFrame:
        # read by most model and statistics jobs, several times per plan: materialise once
        return cut_lineage(prepare.training_set(self.predecessors, self.usable, self.quantities,
                                                self.percentiles, self.historic, self.kpis))

    @cached_property
    def codes(self) -> DataFrame:
        return prepare.value_codes(self.training)

    @cached_property
    def encoded(self) -> DataFrame:
        return prepare.encode(self.training, self.codes, ["product_code", "previous_product_code"])

    @cached_property
    def split(self) -> DataFrame:
        return prepare.holdout_split(self.training)

    @cached_property
    def folds(self) -> DataFrame:
        return prepare.fold_assignment(self.split)

    @cached_property
    def usable_kpis(self) -> DataFrame:
        return self.usable


def changeover_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return FeatureJobs(spark, root).percentiles


def changeover_minimum(spark: SparkSession, root: str) -> DataFrame:
    return FeatureJobs(spark, root).minimum


def historic_stop_times(spark: SparkSession, root: str) -> DataFrame:
    return FeatureJobs(spark, root).historic


def changeover_clusters(spark: SparkSession, root: str) -> DataFrame:
    return co.changeover_clusters(FeatureJobs(spark, root).minimum)


def build_changeover_features(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Percentiles and changeover classes per product pair, saved with the historic stop times under one stamp."""
    jobs = FeatureJobs(spark, root)
    store = store or fresh_dir(spark, "changeover-features")
    pairs = jobs.percentiles.join(co.changeover_clusters(jobs.minimum), co.PAIR)
    write_snapshot({"changeover_features": pairs, "historic_stop_times": jobs.historic}, store, datetime.datetime.now())
    return read_latest_snapshot(spark, store, "changeover_features")


def changeover_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return co.changeover_percentiles_approx(FeatureJobs(spark, root).history)


def changeover_matrix_by_line(spark: SparkSession, root: str) -> DataFrame:
    return co.changeover_matrix_by_line(FeatureJobs(spark, root).history)


def changeover_percentiles_long(spark: SparkSession, root: str) -> DataFrame:
    return co.changeover_percentiles_long(FeatureJobs(spark, root).percentiles)


def training_set(spark: SparkSession, root: str) -> DataFrame:
    return FeatureJobs(spark, root).training


def product_encoding(spark: SparkSession, root: str) -> DataFrame:
    return FeatureJobs(spark, root).codes


def line_one_hot(spark: SparkSession, root: str) -> DataFrame:
    return prepare.line_indicators(FeatureJobs(spark, root).training)


def standardized_features(spark: SparkSession, root: str) -> DataFrame:
    return prepare.standardized(FeatureJobs(spark, root).encoded, prepare.NUMERIC_FEATURES)


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    return FeatureJobs(spark, root).split


def fold_assignment(spark: SparkSession, root: str) -> DataFrame:
    return FeatureJobs(spark, root).folds


def kpi_statistics(spark: SparkSession, root: str) -> DataFrame:
    return statistics.kpi_statistics(FeatureJobs(spark, root).usable)


def kpi_histograms(spark: SparkSession, root: str) -> DataFrame:
    jobs = FeatureJobs(spark, root)
    return statistics.kpi_histograms(jobs.usable, jobs.training)


def orders_per_line(spark: SparkSession, root: str) -> DataFrame:
    return statistics.orders_per(FeatureJobs(spark, root).training, "line")


def orders_per_product(spark: SparkSession, root: str) -> DataFrame:
    return statistics.orders_per(FeatureJobs(spark, root).training, "product_code")


def mean_quantity_per_line(spark: SparkSession, root: str) -> DataFrame:
    return statistics.mean_quantity_per_line(FeatureJobs(spark, root).training)


def top_products(spark: SparkSession, root: str) -> DataFrame:
    return statistics.top_products(statistics.orders_per(FeatureJobs(spark, root).training, "product_code"))


def top_product_mean_quantity(spark: SparkSession, root: str) -> DataFrame:
    training = FeatureJobs(spark, root).training
    top = statistics.top_products(statistics.orders_per(training, "product_code"))
    return statistics.top_product_mean_quantity(top, training)


def oee_by_line_product(spark: SparkSession, root: str) -> DataFrame:
    return statistics.oee_by_line_product(FeatureJobs(spark, root).training)
