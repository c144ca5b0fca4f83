"""Production plans: ingest, what-if request features, transition costs and re-sequencing.

A plan is a text of "product quantity" lines for one line, after a starting
product. Every method works on a table of many plans at once:

* plan_orders           positioned order rows parsed from the plan texts
* request_features      model inputs of each order after its predecessor
* transition_pairs      every (from, to) order pair of a plan, the start included
* rate_changeover_cost  a transparent cost model: run time at a fixed rate plus the
                        expected changeover (10th percentile of history)
* given / greedy / exact / annealed sequences and their summaries

Costs of all pairs are computed once per plan in one batch, so a search never
re-scores an order it has already seen after the same predecessor. Per-plan
searches run as grouped pandas functions keyed by ``plan_id``; the groups are
plans, so their size is that of a submitted plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linepulse.operators.prepare import MISSING

START = -1
PIECES_PER_HOUR = 10_000.0
UNSEEN_CHANGEOVER_HOURS = 1.0
EXACT_LIMIT = 5
SEQUENCE_SCHEMA = "plan_id bigint, rank int, position int, pbt_h double, oee double"


# casts alone would also take "1200d", "5f" and "NaN"
NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _strip(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def plan_orders(order_plans: DataFrame) -> DataFrame:
    """One row per plan and non-blank text line: position, product and quantity (null if not numeric)."""
    pieces = F.filter(F.transform(F.split(F.col("orders_text"), "\n"), _strip), lambda x: x != "")
    rows = order_plans.select("plan_id", "line", "start_product", F.posexplode(pieces).alias("position", "piece"))
    tokens = F.split(F.col("piece"), r"\s+")
    return rows.select("plan_id", F.col("position").cast("int").alias("position"), "line", "start_product",
                       F.try_element_at(tokens, F.lit(1)).alias("product_code"),
                       F.when(F.try_element_at(tokens, F.lit(2)).rlike(NUMBER), F.try_element_at(tokens, F.lit(2)))
                       .try_cast("double").alias("order_quantity"))


def changeover_hours(pairs: DataFrame, percentiles: DataFrame, historic: DataFrame,
                     unseen: float | None = 0.0) -> DataFrame:
    """Add p10_co/pe/se for (previous_product_code, product_code): the pair's percentiles,
    else the product's historic means, else ``unseen``."""
    p = percentiles.select(F.col("previous_product_code").alias("__pp"), F.col("product_code").alias("__pc"),
                           *[F.col(f"p10_{s}").alias(f"__p_{s}") for s in ("co", "pe", "se")],
                           F.lit(True).alias("__seen"))
    h = historic.select(F.col("product_code").alias("__hc"), *[F.col(f"avg_{s}").alias(f"__h_{s}")
                                                               for s in ("co", "pe", "se")])
    joined = (pairs.join(p, (F.col("previous_product_code") == F.col("__pp")) & (F.col("product_code") == F.col("__pc")),
                         "left")
              .join(h, F.col("product_code") == F.col("__hc"), "left"))
    out = joined.withColumns({
        f"p10_{s}": F.when(F.col("__seen"), F.col(f"__p_{s}"))
        .otherwise(F.coalesce(F.col(f"__h_{s}"), F.lit(unseen).cast("double"))) for s in ("co", "pe", "se")})
    return out.drop("__pp", "__pc", "__seen", "__hc", *[f"__p_{s}" for s in ("co", "pe", "se")],
                    *[f"__h_{s}" for s in ("co", "pe", "se")])


def kept_orders(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_quantity").isNotNull())


def request_features(orders: DataFrame, percentiles: DataFrame, historic: DataFrame, codes: DataFrame) -> DataFrame:
    """Model inputs of each order with a quantity, after the order at the prior position
    (the starting product at position 0); unknown codes encode to null."""
    prior = orders.select("plan_id", (F.col("position") + 1).alias("position"),
                          F.col("product_code").alias("__prior"))
    req = (kept_orders(orders).join(prior, ["plan_id", "position"], "left")
           .withColumn("previous_product_code",
                       F.when(F.col("position") == 0, F.col("start_product")).otherwise(F.col("__prior")))
           .drop("__prior"))
    feats = changeover_hours(req, percentiles, historic, unseen=0.0)
    for col, name in (("product_code", "product_code_enc"), ("previous_product_code", "previous_product_enc")):
        d = codes.where(F.col("column_name") == col).select(F.col("value").alias("__v"), F.col("code").alias(name))
        feats = feats.withColumn("__v", F.coalesce(F.col(col), F.lit(MISSING))).join(d, "__v", "left").drop("__v")
    return feats.select("plan_id", "position", "line", "previous_product_code", "product_code", "order_quantity",
                        "p10_co", "p10_pe", "p10_se", "product_code_enc", "previous_product_enc")


def line_choice(offered: DataFrame, scored: DataFrame, training: DataFrame) -> DataFrame:
    """Each plan's total hours and mean OEE per line it could run on, ranked by the hours.

    ``offered`` has a plan's requests once per line, with the plan's ``own_line``; ``scored`` has their
    predicted ``pbt_h`` and ``oee``. An order is unproven where its product never ran on the line.
    """
    proven = training.select("product_code", "line").distinct().withColumn("proven", F.lit(True))
    rows = (offered.select("plan_id", "position", "line", "own_line", "product_code")
            .join(scored, ["plan_id", "position", "line"]).join(proven, ["product_code", "line"], "left"))
    plans = rows.groupBy("plan_id", "line").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("proven").isNull()).alias("unproven_orders"),
        F.first(F.col("own_line").eqNullSafe(F.col("line"))).alias("own_line"),
        F.sum("pbt_h").alias("total_pbt_h"), (F.avg("oee") * 100.0).alias("mean_oee_pct"))
    return plans.withColumn("rank", F.row_number().over(Window.partitionBy("plan_id").orderBy("total_pbt_h", "line")))


def transition_pairs(orders: DataFrame) -> DataFrame:
    """Every ordered pair (from, to) of distinct kept orders of a plan, plus (start, to).

    ``from_position`` -1 stands for the plan's starting product.
    """
    kept = kept_orders(orders)
    to = kept.select("plan_id", "line", "start_product", F.col("position").alias("to_position"),
                     "product_code", "order_quantity")
    frm = kept.select("plan_id", F.col("position").alias("from_position"),
                      F.col("product_code").alias("previous_product_code"))
    pairs = to.join(frm, "plan_id").where(F.col("from_position") != F.col("to_position"))
    starts = to.select("plan_id", "line", "start_product", "to_position", "product_code", "order_quantity",
                       F.lit(START).alias("from_position"), F.col("start_product").alias("previous_product_code"))
    return pairs.unionByName(starts)


def rate_changeover_cost(pairs: DataFrame, percentiles: DataFrame, historic: DataFrame,
                         pieces_per_hour: float = PIECES_PER_HOUR,
                         unseen_hours: float = UNSEEN_CHANGEOVER_HOURS) -> DataFrame:
    """pbt_h = quantity / pieces_per_hour + expected changeover hours; oee = 1 / (1 + pbt_h)."""
    f = changeover_hours(pairs, percentiles, historic, unseen=unseen_hours)
    pbt = F.col("order_quantity") / F.lit(pieces_per_hour) + F.col("p10_co")
    return f.select("plan_id", F.col("from_position").cast("int").alias("from_position"),
                    F.col("to_position").cast("int").alias("to_position"), pbt.alias("pbt_h"),
                    (F.lit(1.0) / (F.lit(1.0) + pbt)).alias("oee"))


def given_sequence(orders: DataFrame, costs: DataFrame) -> DataFrame:
    """Cost of each kept order after the kept order before it (the start for the first)."""
    kept = kept_orders(orders).select("plan_id", F.col("position").alias("to_position"))
    w = Window.partitionBy("plan_id").orderBy("to_position")
    steps = kept.withColumn("from_position", F.coalesce(F.lag("to_position").over(w), F.lit(START)))
    return (steps.join(costs, ["plan_id", "from_position", "to_position"])
            .select("plan_id", F.col("to_position").alias("position"), "pbt_h", "oee"))


def _search(method: str, seed: int, initial_temp: float, cooling: float, iterations: int, patience: int):
    """Grouped pandas function running one sequencing search over a plan's cost rows.

    Uses only NumPy and pandas, so Python workers need nothing else.
    """
    import numpy as np
    import pandas as pd

    def matrices(pdf):
        pos = sorted(int(p) for p in pdf["to_position"].unique())
        idx = {p: i for i, p in enumerate(pos)}
        n = len(pos)
        pbt = np.full((n + 1, n), np.inf)
        oee = np.full((n + 1, n), -np.inf)
        for f, t, c, o in zip(pdf["from_position"], pdf["to_position"], pdf["pbt_h"], pdf["oee"]):
            row = 0 if f == -1 else idx[int(f)] + 1
            pbt[row, idx[int(t)]] = c
            oee[row, idx[int(t)]] = o
        return pos, pbt, oee

    def total(order, pbt):
        cost = pbt[0, order[0]]
        for a, b in zip(order[:-1], order[1:]):
            cost += pbt[a + 1, b]
        return cost

    def greedy(pbt, oee, n):
        cur, left, order = 0, list(range(n)), []
        while left:
            best = max(left, key=lambda j: (oee[cur, j], -j))
            order.append(best)
            left.remove(best)
            cur = best + 1
        return order

    def anneal(pbt, n, plan_id):
        rng = np.random.default_rng([seed, int(plan_id) & 0xFFFFFFFF, (int(plan_id) >> 32) & 0xFFFFFFFF])
        cur = list(rng.permutation(n))
        if n < 2:
            return cur
        cur_cost = total(cur, pbt)
        best, best_cost = list(cur), cur_cost
        temp, stall = initial_temp, 0
        for _ in range(iterations):
            i, j = rng.choice(n, size=2, replace=False)
            cand = list(cur)
            cand[i], cand[j] = cand[j], cand[i]
            cand_cost = total(cand, pbt)
            delta = cand_cost - cur_cost
            if delta < 0 or rng.random() < np.exp(-delta / temp):
                cur, cur_cost = cand, cand_cost
            if cur_cost < best_cost:
                best, best_cost, stall = list(cur), cur_cost, 0
            else:
                stall += 1
            temp *= cooling
            if stall >= patience:
                break
        return best

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        plan_id = int(pdf["plan_id"].iloc[0])
        pos, pbt, oee = matrices(pdf)
        n = len(pos)
        order = greedy(pbt, oee, n) if method == "greedy" else anneal(pbt, n, plan_id)
        rows, prev = [], 0
        for rank, j in enumerate(order):
            rows.append((plan_id, rank, pos[j], float(pbt[prev, j]), float(oee[prev, j])))
            prev = j + 1
        return pd.DataFrame(rows, columns=["plan_id", "rank", "position", "pbt_h", "oee"])

    return run


def greedy_sequence(costs: DataFrame) -> DataFrame:
    """Repeatedly take the remaining order with the highest OEE after the current one
    (ties to the lower position), starting after the starting product."""
    return costs.groupBy("plan_id").applyInPandas(_search("greedy", 0, 0, 0, 0, 0), SEQUENCE_SCHEMA)


def annealed_sequence(costs: DataFrame, seed: int = 42, initial_temp: float = 100.0, cooling: float = 0.95,
                      iterations: int = 500, patience: int = 100) -> DataFrame:
    """Simulated annealing over pair swaps from a seeded random order; the best order seen.

    The random stream of a plan is seeded by ``seed`` and the plan id, so results repeat
    and do not depend on how plans are partitioned.
    """
    return costs.groupBy("plan_id").applyInPandas(
        _search("anneal", seed, initial_temp, cooling, iterations, patience), SEQUENCE_SCHEMA)


def exact_sequence(costs: DataFrame, limit: int = EXACT_LIMIT) -> DataFrame:
    """Lowest total planned busy time over all orders of plans with at most ``limit`` orders.

    Paths grow one order per round by an equi-join with the cost table on (plan, last
    position); ties go to the lexicographically smallest list of positions. Larger
    plans give no rows.
    """
    sizes = costs.where(F.col("from_position") == START).groupBy("plan_id").agg(F.count(F.lit(1)).alias("n"))
    small = costs.join(sizes.where(F.col("n") <= limit), "plan_id", "left_semi")
    step = small.select("plan_id", F.col("from_position").alias("last"), "to_position", "pbt_h", "oee")
    paths = (small.where(F.col("from_position") == START)
             .select("plan_id", F.array("to_position").alias("path"), F.array("pbt_h").alias("pbts"),
                     F.array("oee").alias("oees"), F.col("pbt_h").alias("cost"),
                     F.col("to_position").alias("last")))
    frontier, done = paths, [paths]
    for _ in range(limit - 1):
        frontier = (frontier.join(step, ["plan_id", "last"])
                    .where(~F.array_contains(F.col("path"), F.col("to_position")))
                    .select("plan_id", F.concat("path", F.array("to_position")).alias("path"),
                            F.concat("pbts", F.array("pbt_h")).alias("pbts"),
                            F.concat("oees", F.array("oee")).alias("oees"),
                            (F.col("cost") + F.col("pbt_h")).alias("cost"), F.col("to_position").alias("last")))
        done.append(frontier)
    paths = done[0]
    for d in done[1:]:
        paths = paths.unionByName(d)
    full = paths.join(sizes, "plan_id").where(F.size("path") == F.col("n"))
    best = full.groupBy("plan_id").agg(F.min(F.struct(F.round("cost", 9).alias("c"), "path", "pbts", "oees"))
                                       .alias("b"))
    return best.select("plan_id", F.posexplode(F.arrays_zip("b.path", "b.pbts", "b.oees")).alias("rank", "s")) \
        .select("plan_id", F.col("rank").cast("int").alias("rank"), F.col("s.path").cast("int").alias("position"),
                F.col("s.pbts").alias("pbt_h"), F.col("s.oees").alias("oee"))


def plan_difference(orders: DataFrame, given: DataFrame, resequenced: DataFrame) -> DataFrame:
    """Align the k-th given order with rank k of a re-sequenced plan and flag product changes."""
    products = orders.select("plan_id", "position", "product_code")
    w = Window.partitionBy("plan_id").orderBy("position")
    g = (given.select("plan_id", "position").withColumn("rank", (F.row_number().over(w) - 1).cast("int"))
         .join(products, ["plan_id", "position"]).select("plan_id", "rank", F.col("product_code").alias("given_product")))
    r = (resequenced.select("plan_id", "rank", "position").join(products, ["plan_id", "position"])
         .select("plan_id", "rank", F.col("product_code").alias("new_product")))
    return (g.join(r, ["plan_id", "rank"], "full")
            .withColumn("changed", ~F.col("given_product").eqNullSafe(F.col("new_product"))))


def plan_summary(sequences: dict[str, DataFrame]) -> DataFrame:
    """Mean OEE and total planned busy time per plan and sequencing method."""
    parts = [df.select("plan_id", F.lit(method).alias("method"), "pbt_h", "oee") for method, df in sequences.items()]
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    return allrows.groupBy("plan_id", "method").agg(F.avg("oee").alias("mean_oee"),
                                                     F.sum("pbt_h").alias("total_pbt_h"))


def scenario_comparison(orders: DataFrame, percentiles: DataFrame, historic: DataFrame,
                        pieces_per_hour: float = PIECES_PER_HOUR) -> DataFrame:
    """Positions 0 and 1 of each plan as two scenarios after the starting product; b minus a."""
    two = (kept_orders(orders).where(F.col("position").isin(0, 1))
           .withColumn("previous_product_code", F.col("start_product")))
    scored = changeover_hours(two, percentiles, historic, unseen=0.0).select(
        "plan_id", "position", (F.col("order_quantity") / F.lit(pieces_per_hour) + F.col("p10_co")).alias("pbt"))
    scored = scored.withColumn("oee", F.lit(1.0) / (F.lit(1.0) + F.col("pbt")))
    a = scored.where(F.col("position") == 0).select("plan_id", F.col("oee").alias("oee_a"), F.col("pbt").alias("pbt_a"))
    b = scored.where(F.col("position") == 1).select("plan_id", F.col("oee").alias("oee_b"), F.col("pbt").alias("pbt_b"))
    return a.join(b, "plan_id").select("plan_id", "oee_a", "oee_b", (F.col("oee_b") - F.col("oee_a")).alias("oee_diff"),
                                       "pbt_a", "pbt_b", (F.col("pbt_b") - F.col("pbt_a")).alias("pbt_diff"))


def _plan_sql():
    from linepulse.operators import changeover, prepare

    ingest = r"""
WITH pieces AS (
  SELECT plan_id, line, start_product, unnest(string_split(orders_text, chr(10))) AS raw,
         unnest(range(length(string_split(orders_text, chr(10))))) AS idx
  FROM order_plans),
t AS (SELECT plan_id, line, start_product, idx, regexp_replace(raw, '^\s+|\s+$', '', 'g') AS piece FROM pieces),
k AS (SELECT *, row_number() OVER (PARTITION BY plan_id ORDER BY idx) - 1 AS position FROM t WHERE piece <> '')
SELECT plan_id, CAST(position AS INT) AS position, line, start_product,
       string_split_regex(piece, '\s+')[1] AS product_code,
       TRY_CAST(string_split_regex(piece, '\s+')[2] AS DOUBLE) AS order_quantity
FROM k
"""
    hist = f"""
pc AS ({changeover.CHANGEOVER_PERCENTILES_SQL}),
hs AS ({changeover.HISTORIC_STOP_TIMES_SQL})"""
    requests = f"""
WITH pi AS ({ingest}), {hist},
codes AS ({prepare.PRODUCT_ENCODING_SQL}),
r AS (SELECT a.*, CASE WHEN a.position = 0 THEN a.start_product ELSE b.product_code END AS previous_product_code
      FROM pi a LEFT JOIN pi b ON a.plan_id = b.plan_id AND b.position = a.position - 1
      WHERE a.order_quantity IS NOT NULL)
SELECT r.plan_id, r.position, r.line, r.previous_product_code, r.product_code, r.order_quantity,
  CASE WHEN pc.product_code IS NOT NULL THEN pc.p10_co ELSE coalesce(hs.avg_co, 0) END AS p10_co,
  CASE WHEN pc.product_code IS NOT NULL THEN pc.p10_pe ELSE coalesce(hs.avg_pe, 0) END AS p10_pe,
  CASE WHEN pc.product_code IS NOT NULL THEN pc.p10_se ELSE coalesce(hs.avg_se, 0) END AS p10_se,
  c1.code AS product_code_enc, c2.code AS previous_product_enc
FROM r
LEFT JOIN pc ON pc.previous_product_code = r.previous_product_code AND pc.product_code = r.product_code
LEFT JOIN hs ON hs.product_code = r.product_code
LEFT JOIN codes c1 ON c1.column_name = 'product_code' AND c1.value = coalesce(r.product_code, 'Missing')
LEFT JOIN codes c2 ON c2.column_name = 'previous_product_code'
                  AND c2.value = coalesce(r.previous_product_code, 'Missing')
"""
    transitions = f"""
WITH pi AS ({ingest}), {hist},
k AS (SELECT * FROM pi WHERE order_quantity IS NOT NULL),
p AS (SELECT t.plan_id, f.position AS from_position, t.position AS to_position, f.product_code AS prev,
             t.product_code AS cur, t.order_quantity AS q
      FROM k t JOIN k f ON t.plan_id = f.plan_id AND t.position <> f.position
      UNION ALL
      SELECT plan_id, -1, position, start_product, product_code, order_quantity FROM k),
c AS (SELECT p.*, CASE WHEN pc.product_code IS NOT NULL THEN pc.p10_co ELSE coalesce(hs.avg_co, 1.0) END AS ch
      FROM p LEFT JOIN pc ON pc.previous_product_code = p.prev AND pc.product_code = p.cur
      LEFT JOIN hs ON hs.product_code = p.cur)
SELECT plan_id, CAST(from_position AS INT) AS from_position, CAST(to_position AS INT) AS to_position,
       q / 10000.0 + ch AS pbt_h, 1.0 / (1.0 + q / 10000.0 + ch) AS oee
FROM c
"""
    sequence = f"""
WITH tt AS ({transitions}), pi AS ({ingest}),
k AS (SELECT plan_id, position,
        coalesce(lag(position) OVER (PARTITION BY plan_id ORDER BY position), -1) AS from_position
      FROM pi WHERE order_quantity IS NOT NULL)
SELECT k.plan_id, k.position, tt.pbt_h, tt.oee
FROM k JOIN tt ON tt.plan_id = k.plan_id AND tt.from_position = k.from_position AND tt.to_position = k.position
"""
    scenario = f"""
WITH pi AS ({ingest}), {hist},
s AS (SELECT pi.plan_id, pi.position,
        pi.order_quantity / 10000.0
        + CASE WHEN pc.product_code IS NOT NULL THEN pc.p10_co ELSE coalesce(hs.avg_co, 0) END AS pbt
      FROM pi
      LEFT JOIN pc ON pc.previous_product_code = pi.start_product AND pc.product_code = pi.product_code
      LEFT JOIN hs ON hs.product_code = pi.product_code
      WHERE pi.order_quantity IS NOT NULL AND pi.position IN (0, 1))
SELECT a.plan_id, 1 / (1 + a.pbt) AS oee_a, 1 / (1 + b.pbt) AS oee_b, 1 / (1 + b.pbt) - 1 / (1 + a.pbt) AS oee_diff,
       a.pbt AS pbt_a, b.pbt AS pbt_b, b.pbt - a.pbt AS pbt_diff
FROM s a JOIN s b ON a.plan_id = b.plan_id AND a.position = 0 AND b.position = 1
"""
    return ingest, requests, transitions, sequence, scenario


# DuckDB reference SQL of the plan queries that SQL states directly
PLAN_INGEST_SQL, REQUEST_FEATURES_SQL, TRANSITION_TABLE_SQL, SEQUENCE_SCORING_SQL, SCENARIO_COMPARISON_SQL = _plan_sql()
