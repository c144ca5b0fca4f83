"""Plan ingest, what-if scoring features and re-sequencing jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from linepulse.operators import scheduling as sch
from linepulse.plans.features import FeatureJobs
from linepulse.session import cut_lineage


class PlanJobs(FeatureJobs):
    @cached_property
    def plan_orders(self) -> DataFrame:
        return sch.plan_orders(self.t.order_plans)

    @cached_property
    def costs(self) -> DataFrame:
        costs = sch.rate_changeover_cost(sch.transition_pairs(self.plan_orders), self.percentiles, self.historic)
        return cut_lineage(costs)

    @cached_property
    def given(self) -> DataFrame:
        return sch.given_sequence(self.plan_orders, self.costs)

    @cached_property
    def greedy(self) -> DataFrame:
        return sch.greedy_sequence(self.costs)

    @cached_property
    def exact(self) -> DataFrame:
        return sch.exact_sequence(self.costs)


def plan_ingest(spark: SparkSession, root: str) -> DataFrame:
    return PlanJobs(spark, root).plan_orders


def request_features(spark: SparkSession, root: str) -> DataFrame:
    jobs = PlanJobs(spark, root)
    return sch.request_features(jobs.plan_orders, jobs.percentiles, jobs.historic, jobs.codes)


def transition_table(spark: SparkSession, root: str) -> DataFrame:
    return PlanJobs(spark, root).costs


def sequence_scoring(spark: SparkSession, root: str) -> DataFrame:
    return PlanJobs(spark, root).given


def greedy_sequence(spark: SparkSession, root: str) -> DataFrame:
    return PlanJobs(spark, root).greedy


def exact_sequence(spark: SparkSession, root: str) -> DataFrame:
    return PlanJobs(spark, root).exact


def annealed_sequence(spark: SparkSession, root: str) -> DataFrame:
    return sch.annealed_sequence(PlanJobs(spark, root).costs)


def plan_difference(spark: SparkSession, root: str) -> DataFrame:
    jobs = PlanJobs(spark, root)
    return sch.plan_difference(jobs.plan_orders, jobs.given, jobs.greedy)


def plan_summary(spark: SparkSession, root: str) -> DataFrame:
    jobs = PlanJobs(spark, root)
    return sch.plan_summary({"given": jobs.given, "greedy": jobs.greedy, "exact": jobs.exact})


def scenario_comparison(spark: SparkSession, root: str) -> DataFrame:
    jobs = PlanJobs(spark, root)
    return sch.scenario_comparison(jobs.plan_orders, jobs.percentiles, jobs.historic)
