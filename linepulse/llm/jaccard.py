"""Near-duplicate documents by Jaccard similarity of word shingles, with exact overlap counts.

The global order of shingles is cut into fragments, and each fragment tells its documents which
shingles recur and how often. By rarity, documents that could be similar must share one of their
rarest shingles (a quarter of the set and one more); that leaves small groups of candidates. In a
group, overlaps are counted fragment by fragment and summed for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.llm.components import connected_components
from linepulse.llm.hashing import word_shingles
from linepulse.llm.recurrence import recurring_hashes
from linepulse.session import cut_lineage

# Sets that are so large that they can only resemble sets of at least HALVED shingles send half of them (the
# even hashes). What a set doesn't share with a similar one is then halved too, give or take SPREAD times its
# root: the chance of more is below 1e-14 (Hoeffding).
HALVED = 256
SPREAD = 4.02
BLOCK = 1024


def even(hashes: np.ndarray) -> np.ndarray:
    return hashes & np.uint64(1) == 0


def overlaps(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """Matrix of common elements for each pair of sorted distinct arrays, summed over fragments."""
    every = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    names, place, counts = np.unique(every, return_inverse=True, return_counts=True)
    shared = counts > 1
    column = (np.cumsum(shared) - 1)[place]
    keep = shared[place]
    owner, column = owner[keep], column[keep]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(shared.sum()), width):
        part = slice(*np.searchsorted(column, [low, low + width]))
        holds = np.zeros((len(sets), width), np.float32)
        holds[owner[part], column[part] - low] = 1
        total += holds @ holds.T
    return total.astype(np.int64)


def spanning_links(names: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect just what all pairs of at least ``percent`` similarity connect."""
    common = overlaps(sets)
    sizes = np.array([len(s) for s in sets])
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    links, waiting = [], np.ones(len(sets), bool)
    for root in range(len(sets)):
        front = [root] if waiting[root] else []
        waiting[root] = False
        while front:
            at = front.pop()
            reached = np.flatnonzero(linked[at] & waiting)
            waiting[reached] = False
            front.extend(reached.tolist())
            links += [(int(names[root]), int(names[i])) for i in reached]
    return links


def candidate_groups(texts: DataFrame, sizes: DataFrame, percent: int, fragments: int) -> DataFrame:
    """(``node``, ``component``): owners in one component may be similar, others can't be."""
    def sent(values: tuple) -> np.ndarray:
        hashes = word_shingles(values[0])
        return hashes if len(hashes) * percent < 100 * HALVED else hashes[even(hashes)]

    def first(hashes: np.ndarray, counts: np.ndarray, size: int, unshared: float) -> np.ndarray:
        """What recurs among the ``unshared`` + 1 rarest of ``size`` hashes; those that don't recur are the rarest."""
        return hashes[np.lexsort((hashes, counts))][:max(int(unshared) + 1 - (size - len(hashes)), 0)]

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                hashes = np.frombuffer(row.hashes, np.uint64)
                counts = np.frombuffer(row.counts, "<u4")
                unshared = row.n - -(-percent * row.n // 100)
                if row.n * percent < 100 * HALVED:
                    out.append((row.owner, first(hashes, counts, row.n, unshared)))
                if row.n >= HALVED:  # inverted, as they only meet those of sets that are halved too
                    half = even(hashes)
                    fewer = min(unshared, unshared / 2 + SPREAD * unshared ** 0.5)
                    out.append((row.owner, ~first(hashes[half], counts[half], row.n_even, fewer)))
            owners = np.repeat(np.array([o for o, _ in out], np.int64), [len(h) for _, h in out])
            found = np.concatenate([h for _, h in out] or [np.zeros(0, np.uint64)])
            yield pd.DataFrame({"owner": owners, "hash": found.view(np.int64)})

    replies = recurring_hashes(texts, sent, fragments).join(sizes, "owner")
    rare = cut_lineage(replies.select("owner", "n", "n_even", "hashes", "counts")
                       .mapInPandas(rarest, "owner long, hash long"))
    leaders = rare.groupBy("hash").agg(F.min("owner").alias("leader"), F.count(F.lit(1)).alias("many")).where("many > 1")
    return connected_components(rare.join(leaders, "hash").select(F.col("owner").alias("a"), F.col("leader").alias("b")))


def units_of_work(texts: DataFrame, groups: DataFrame, fragments: int) -> DataFrame:
    """``owner`` and ``text`` of each candidate group, with the ``unit`` in which they are compared.

    A group is cut into blocks of about ``BLOCK`` owners, and each pair of blocks is one unit of
    work; small groups share units. Copies of a text count once, however many ``texts`` holds: they
    are dropped before a unit is gathered, so that its size depends on distinct texts only.
    """
    blocks = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / F.lit(float(BLOCK))).cast("int").alias("blocks"))
    members = (groups.join(blocks, "component")
               .withColumn("mine", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select(F.col("node").alias("owner"), "component", F.least("mine", "other").alias("low"),
                       F.greatest("mine", "other").alias("high"), "blocks"))
    unit = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(4 * fragments))).otherwise(
        F.xxhash64("component", "low", "high"))
    single = texts.groupBy("owner").agg(F.first("text").alias("text"))
    return single.join(members, "owner").withColumn("unit", unit)


def similar_links(texts: DataFrame, groups: DataFrame, percent: int, fragments: int) -> DataFrame:
    """Links (``a``, ``b``) that connect the similar owners of each candidate group; no other pair is emitted."""
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, part in rows.groupby(["component", "low", "high"], sort=False):
            if len(part) > 1:
                out += spanning_links(part["owner"].to_numpy(), [word_shingles(t) for t in part["text"]], percent)
        return pd.DataFrame(out, columns=["a", "b"])

    return units_of_work(texts, groups, fragments).groupBy("unit").applyInPandas(link, "a long, b long")


def duplicate_classes(rows: DataFrame, doc_id: str, text: str, percent: int, fragments: int) -> tuple[DataFrame, DataFrame]:
    """((``doc_id``, ``owner``, ``n``) of each row, (``owner``, ``component_id``, ``kept_owner``) of each
    text with words). Equal texts are one owner; a class's kept owner has its smallest id."""
    def measure(texts: pd.Series) -> pd.DataFrame:
        sets = [word_shingles(t) for t in texts]
        return pd.DataFrame({"n": [len(s) for s in sets], "n_even": [int(even(s).sum()) for s in sets]})

    texts = rows.select(text_owner(F.col(text)).alias("owner"), F.col(text).alias("text"))
    measured = cut_lineage(rows.select(
        F.col(doc_id).alias("doc_id"), text_owner(F.col(text)).alias("owner"),
        F.pandas_udf(measure, "n long, n_even long")(F.col(text)).alias("m")).select("doc_id", "owner", "m.*"))
    owners = measured.where("n > 0").groupBy("owner").agg(F.first("n").alias("n"), F.first("n_even").alias("n_even"),
                                                          F.min("doc_id").alias("least"))
    groups = candidate_groups(texts, owners.select("owner", "n", "n_even"), percent, fragments)
    links = connected_components(similar_links(texts, groups, percent, fragments))
    classes = owners.join(links.withColumnRenamed("node", "owner"), "owner", "left")
    classes = classes.select("owner", "least", F.coalesce("component", "owner").alias("class"))
    best = F.min(F.struct(F.isnull("least").alias("none"), "least", "owner"))
    names = classes.groupBy("class").agg(best.alias("best"))
    return measured, classes.join(names, "class").select(
        "owner", F.col("best.least").alias("component_id"), F.col("best.owner").alias("kept_owner"))


def text_owner(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def near_duplicates(rows: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 75,
                    fragments: int = 64) -> DataFrame:
    """(``doc_id``, ``n_shingles``, ``component_id``) of each row.

    Two documents are linked when their sets of 5-word shingles have a Jaccard similarity of at
    least ``percent`` / 100. ``component_id`` is the smallest id reachable by links, the own one
    included; null ids come last. Documents without words link with nothing, not even each other.
    Other columns are not read. An empty table gives no rows.
    """
    measured, classes = duplicate_classes(rows, doc_id, text, percent, fragments)
    return (measured.join(classes, "owner", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_of_each(rows: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 75,
                     fragments: int = 64) -> DataFrame:
    """``rows`` with one row of each near-duplicate class, that of the smallest id; all rows without
    words stay. Columns are those of ``rows``."""
    _, classes = duplicate_classes(rows, doc_id, text, percent, fragments)
    known = rows.withColumn("__owner", text_owner(F.col(text)))
    kept = classes.where("owner = kept_owner").select(F.col("owner").alias("__owner"),
                                                      F.col("component_id").alias("__least"))
    chosen = known.join(kept, "__owner").where(F.col(doc_id).eqNullSafe(F.col("__least"))).dropDuplicates(["__owner"])
    wordless = known.where(~F.coalesce(F.col(text), F.lit("")).rlike(r"[^\x20\x09-\x0D]"))
    return chosen.select(*rows.columns).union(wordless.select(*rows.columns))
