"""Ranked lexical search: the documents that match each item best, in whole-number arithmetic.

A document counts only by its terms that some item asks for, how often they occur, and its length class.
Documents that agree in all of that (copies, but also different texts) form a class, which is scored once;
its members share the score and are listed by ascending id.

A term's weight is ``floor(1000 * ln((2N + 2) / (2df + 1)))`` for N documents with terms, df of them with the
term. A document with n of the L terms in all has the length class ``m = 10 + (90 n N) div L``, and its score is
the sum of ``weight * ((10^9 tf) div (1000 tf + 8 m))`` over the item's terms.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linepulse.session import fresh_dir

# ASCII letters become lower case, other ASCII characters but digits part the terms, the rest belongs to them
TERM_BYTES = bytes(b if b > 127 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
                   for b in range(256))
ITEM_TERMS = 200_000  # pairs of item and term searched in one pass
HELD = 2_000_000  # scores and their parts that a task holds at once


def terms(text: str | None) -> list[bytes]:
    """Terms of a whole text in order, as UTF-8; null has none."""
    return (text or "").encode().translate(TERM_BYTES).split()


def _item_blocks(items: DataFrame, item_id: str, text: str) -> Iterator[list[tuple]]:
    """The items as (id, distinct terms), in blocks of about ``ITEM_TERMS`` pairs; equal ids are one item."""
    distinct = F.pandas_udf(lambda t: pd.Series([sorted(set(terms(x))) for x in t]), "array<binary>")
    rows = (items.where(F.col(item_id).isNotNull()).select(F.col(item_id).alias("item"), distinct(text).alias("terms"))
            .orderBy("item"))
    block, held, last = [], 0, None
    for r in rows.toLocalIterator():
        if last is not None and r["item"] == block[-1][0]:
            block[-1][1].update(map(bytes, r["terms"]))
            continue
        if held >= ITEM_TERMS:
            yield block
            block, held = [], 0
        block.append((r["item"], set(map(bytes, r["terms"]))))
        held, last = held + len(r["terms"]), r["item"]
    if block:
        yield block


def _bags(documents: DataFrame, vocabulary: dict[bytes, int], doc_id: str, text: str) -> DataFrame:
    """(``doc_id``, ``n`` terms, ``bag``): pairs of term number and frequency by term number, as bytes."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value.get
        for batch in batches:
            out = []
            for one, words in zip(batch["doc_id"], batch["text"]):
                found = terms(words)
                tf = Counter(map(known, found))
                tf.pop(None, None)
                out.append((one, len(found), np.array(sorted(tf.items()), "<i4").tobytes()))
            yield pd.DataFrame(out, columns=["doc_id", "n", "bag"])

    # ids travel as text, as pandas would turn whole numbers with nulls among them into floats
    rows = documents.select(F.col(doc_id).cast("string").alias("doc_id"), F.col(text).alias("text"))
    path = fresh_dir(documents.sparkSession, "term-bags")
    rows.mapInPandas(count, "doc_id string, n long, bag binary").where("n > 0").write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def _document_frequencies(bags: DataFrame, many: int) -> np.ndarray:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        df = np.zeros(many, np.int64)
        for batch in batches:
            df += np.bincount(np.frombuffer(b"".join(batch["bag"]), "<i4")[::2], minlength=many)
        held = np.flatnonzero(df)
        yield pd.DataFrame({"term": held, "df": df[held]})

    df = np.zeros(many, np.int64)
    for r in bags.select("bag").mapInPandas(count, "term int, df long").groupBy("term").agg(F.sum("df")).collect():
        df[r[0]] = r[1]
    return df


def _search(documents: DataFrame, block: list[tuple], k: int, doc_id: str, text: str) -> DataFrame:
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*(asked for _, asked in block))))}
    bags = _bags(documents, vocabulary, doc_id, text)
    total = bags.agg(F.count(F.lit(1)).alias("documents"), F.sum("n").alias("terms")).first()
    df = _document_frequencies(bags, len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * total["documents"] + 2) / (2 * int(d) + 1))) for d in df], np.int64)
    # for each term, the items that ask for it
    pairs = np.array([(vocabulary[t], i) for i, (_, asked) in enumerate(block) for t in asked], np.int64).reshape(-1, 2)
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    starts = np.searchsorted(pairs[:, 0], np.arange(len(vocabulary) + 1))
    index = documents.sparkSession.sparkContext.broadcast((weights, pairs[:, 1], starts))
    many = len(block)

    kind = dict(documents.select(doc_id).dtypes)[doc_id]
    classes = (bags.where("length(bag) > 0 and doc_id is not null")
               .select(F.col("doc_id").cast(kind).alias("doc_id"), "bag",
                       F.expr(f"10 + (90 * n * {total['documents']}L) div {total['terms'] or 1}L").alias("m")))
    # no item lists more than k members of a class, so each task passes on at most k of them
    member = Window.partitionBy("bag", "m").orderBy("doc_id")
    classes = (classes.withColumn("member", F.row_number().over(member)).where(F.col("member") <= k)
               .groupBy("bag", "m").agg(F.sort_array(F.collect_list("doc_id")).alias("members")))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, asking, starts = index.value
        for batch in batches:
            lengths = np.array([len(b) // 8 for b in batch["bag"]], np.int64)
            terms_of, tf = np.frombuffer(b"".join(batch["bag"]), "<i4").reshape(-1, 2).T.astype(np.int64)
            rows = np.repeat(np.arange(len(batch)), lengths)
            values = weights[terms_of] * (10**9 * tf // (1000 * tf + 8 * batch["m"].to_numpy()[rows]))
            asked = starts[terms_of + 1] - starts[terms_of]
            work = np.cumsum(np.bincount(rows, asked, len(batch)) + many) // HELD
            cuts = np.flatnonzero(np.diff(work, prepend=-1, append=np.inf))
            for low, high in zip(cuts, cuts[1:]):
                part = slice(*np.searchsorted(rows, [low, high]))
                times, first = asked[part], starts[terms_of[part]]
                # every (term of a class, item that asks for it); sums stay below 2^53, so doubles are exact
                entry = np.repeat(np.arange(len(times)), times)
                item = asking[np.arange(len(entry)) - np.repeat(np.cumsum(times) - times - first, times)]
                scores = np.bincount((rows[part][entry] - low) * many + item, values[part][entry],
                                     (high - low) * many).reshape(-1, many)
                least = np.partition(scores, -k, axis=0)[-k] if high - low > k else np.zeros(many)
                at, item = np.nonzero((scores > 0) & (scores >= least))
                yield pd.DataFrame({"item": item, "score": scores[at, item].astype(np.int64),
                                    "members": batch["members"].to_numpy()[low + at]})

    # classes by their first member: at most k of them can hold one of an item's best k documents
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.col("members")[0])
    scored = (classes.mapInPandas(score, f"item int, score long, members array<{kind}>")
              .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k))
    rank = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = (scored.select("item", "score", F.explode("members").alias("doc_id"))
              .withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= k))
    names = documents.sparkSession.createDataFrame(list(enumerate(i for i, _ in block)), "item int, item_id long")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search_items(documents: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text",
                 item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(``item_id``, ``rank``, ``doc_id``, ``score``) of the ``k`` best documents with a score above 0 per item.

    Equal scores go by ascending ``doc_id``; repeated rows are documents of their own. Documents without an
    id count in the statistics but aren't listed. Items without an id are left out, and items with one id
    are searched as one. Null and empty texts have no terms. Only the two columns of each table are read.
    Items are searched in blocks, so what each task holds of them is bounded.
    """
    found = None
    for block in _item_blocks(items, item_id, item_text):
        if any(asked for _, asked in block):
            part = _search(documents, block, k, doc_id, text)
            found = part if found is None else found.unionByName(part)
    if found is not None:
        return found
    kind = dict(documents.select(doc_id).dtypes)[doc_id]
    return documents.sparkSession.createDataFrame([], f"item_id long, rank int, doc_id {kind}, score long")
