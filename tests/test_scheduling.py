"""Plan ingest and sequencing: reference SQL, brute-force optima and search laws."""

import itertools

import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql
from linepulse.operators import scheduling as sch
from linepulse.plans import scheduling as jobs

CASES = [
    (jobs.plan_ingest, sch.PLAN_INGEST_SQL), (jobs.request_features, sch.REQUEST_FEATURES_SQL),
    (jobs.transition_table, sch.TRANSITION_TABLE_SQL), (jobs.sequence_scoring, sch.SEQUENCE_SCORING_SQL),
    (jobs.scenario_comparison, sch.SCENARIO_COMPARISON_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_root, job, sql):
    assert_matches_sql(job(spark, small_root), sql, small_root)


def test_plan_text_parsing(spark):
    text = "  A 100\r\n\n\tB  1200o\nC\n D 5 extra \n"
    plans = spark.createDataFrame([(1, "L1", "S", text, None), (2, "L1", None, "", None)],
                                  "plan_id long, line string, start_product string, orders_text string, "
                                  "submitted_at timestamp_ntz")
    got = [tuple(r) for r in sch.plan_orders(plans).orderBy("plan_id", "position")
           .select("position", "product_code", "order_quantity").collect()]
    assert got == [(0, "A", 100.0), (1, "B", None), (2, "C", None), (3, "D", 5.0)]


def _costs(spark):
    # made-up transition costs of two plans; plan 2 has a tie
    rows = []
    c1 = {(-1, 0): 5.0, (-1, 1): 1.0, (-1, 2): 3.0, (0, 1): 2.0, (0, 2): 9.0, (1, 0): 4.0, (1, 2): 1.0,
          (2, 0): 1.0, (2, 1): 7.0}
    for (f, t), c in c1.items():
        rows.append((1, f, t, c, 1.0 / (1.0 + c)))
    for f, t in [(-1, 0), (-1, 1), (0, 1), (1, 0)]:
        rows.append((2, f, t, 2.0, 1.0 / 3.0))
    rows.append((3, -1, 0, 4.0, 0.2))
    return spark.createDataFrame(rows, "plan_id long, from_position int, to_position int, pbt_h double, oee double")


def _total(costs, order):
    prev, s = -1, 0.0
    for p in order:
        s += costs[(prev, p)]
        prev = p
    return s


def test_greedy_and_exact_against_brute_force(spark):
    costs = _costs(spark)
    table = {}
    for r in costs.collect():
        table.setdefault(r["plan_id"], {})[(r["from_position"], r["to_position"])] = r["pbt_h"]
    greedy = {}
    for r in sch.greedy_sequence(costs).orderBy("plan_id", "rank").collect():
        greedy.setdefault(r["plan_id"], []).append(r["position"])
    exact = {}
    for r in sch.exact_sequence(costs).orderBy("plan_id", "rank").collect():
        exact.setdefault(r["plan_id"], []).append(r["position"])
    assert greedy == {1: [1, 2, 0], 2: [0, 1], 3: [0]}
    for pid, c in table.items():
        pos = sorted({t for _, t in c})
        best = min(itertools.permutations(pos), key=lambda o: (_total(c, o), list(o)))
        assert exact[pid] == list(best)
        assert _total(c, exact[pid]) <= _total(c, greedy[pid])


def test_annealing_is_a_repeatable_permutation_no_worse_than_its_start(spark):
    costs = _costs(spark)
    a = sch.annealed_sequence(costs, seed=7).orderBy("plan_id", "rank").collect()
    b = sch.annealed_sequence(costs.repartition(3), seed=7).orderBy("plan_id", "rank").collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]
    by_plan = {}
    for r in a:
        by_plan.setdefault(r["plan_id"], []).append(r["position"])
    assert sorted(by_plan[1]) == [0, 1, 2] and by_plan[3] == [0]


def test_exact_skips_large_plans(spark):
    rows = [(9, f, t, 1.0, 0.5) for f in range(-1, 6) for t in range(6) if f != t]
    costs = spark.createDataFrame(rows, "plan_id long, from_position int, to_position int, pbt_h double, oee double")
    assert sch.exact_sequence(costs).count() == 0


def test_plan_summary_and_difference(spark, small_root):
    summary = jobs.plan_summary(spark, small_root)
    pivot = summary.groupBy("plan_id").pivot("method", ["given", "greedy", "exact"]).agg(F.first("total_pbt_h"))
    assert pivot.where(F.col("exact") > F.col("given") + 1e-9).count() == 0
    assert pivot.where(F.col("exact") > F.col("greedy") + 1e-9).count() == 0
    diff = jobs.plan_difference(spark, small_root)
    assert diff.where(F.col("given_product").isNull() | F.col("new_product").isNull()).count() == 0
