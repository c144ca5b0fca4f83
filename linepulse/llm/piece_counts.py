"""Token counts of whole texts without making their ids.

A text is cut into pre-tokens where the tokenizer can never join pieces. What a pre-token comes to is
counted once: for common ones, found in a sample of texts, before all else, and for every other distinct
one in a table of its own. Each document keeps the frequencies of its uncommon pre-tokens,
which are joined to that table and summed. The sample only decides which way a pre-token is counted,
never the result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.session import fresh_dir

SPACE = "▁"  # what the vocabulary writes for a space
SAMPLE_TEXTS = 5_000
COMMON = 300_000  # most pre-tokens sent to every task
LONGEST = 64  # longer pre-tokens hardly ever repeat and are counted where they stand
# a run of spaces or a line end, with what follows up to the next; a text starts with a space of its own
PRE_TOKEN = re.compile(r" +[^ \n]*|\n[^ \n]*")


def pre_tokens(text: str) -> list[str]:
    """The parts of a text whose pieces add up to the text's; an empty text has none."""
    return PRE_TOKEN.findall(" " + text.replace(SPACE, " ")) if text else []


_loaded: dict = {}


def _processor(model_file: str):
    """The tokenizer of this process for a file, once it is known to work part by part."""
    if model_file not in _loaded:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in pieces):
            raise ValueError(f"{model_file} has pieces that cross words or lines")
        probe = " Ａ  ﬁx "
        if model.decode(model.encode(probe)) != probe or len(model.encode("\n")) != 2:
            raise ValueError(f"{model_file} changes texts before it cuts them")
        _loaded[model_file] = model
    return _loaded[model_file]


def piece_counts(parts: list[str], model_file: str) -> list[int]:
    """Number of pieces of each pre-token, within its text."""
    if not parts:
        return []
    # the tokenizer puts a space before each text; after it, a line end keeps the part by itself
    return [len(ids) - 2 for ids in _processor(model_file).encode(["\n" + p for p in parts], num_threads=1)]


def count_tokens(rows: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text",
                 sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """(``doc_id``, ``n_bytes``, ``n_tokens``) for each row: UTF-8 bytes and tokens of its whole text.

    Counts equal those of the tokenizer on the whole text, without begin or end tokens. A null or empty
    text has neither bytes nor tokens. Rows may repeat; each gets its own result. Other columns are not
    read. An empty table gives no rows.
    """
    spark = rows.sparkSession
    texts = rows.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = dict(texts.dtypes)["doc_id"]

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            often = Counter(part for words in batch["text"] for part in pre_tokens(words) if len(part) <= LONGEST)
            yield pd.DataFrame({"part": list(often), "times": list(often.values())})

    some = texts.select("text").sample(min(1.0, sample_texts / max(texts.count(), 1)), seed=7)
    often = (some.mapInPandas(frequencies, "part string, times long").groupBy("part").agg(F.sum("times").alias("times"))
             .orderBy(F.desc("times"), "part").limit(COMMON))
    parts = [r["part"] for r in often.collect()]
    common = spark.sparkContext.broadcast(dict(zip(parts, piece_counts(parts, model_file))))

    def sum_common(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = common.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            out, long = [], []
            for one, words in zip(batch["doc_id"], batch["text"]):
                found = pre_tokens(words)
                counts = [known.get(part, -1) for part in found]
                rare = Counter(part for part, n in zip(found, counts) if n < 0)
                total = sum(counts) + rare.total()  # without the -1 of each rare one
                long += [(len(out), part, rare.pop(part)) for part in list(rare) if len(part) > LONGEST]
                out.append((row, one, len(words.encode()), total, list(rare), list(rare.values())))
                row += 1
            done = pd.DataFrame(out, columns=["row", "doc_id", "n_bytes", "counted", "parts", "times"])
            # one call for the batch, as each call starts threads of its own
            totals = done["counted"].tolist()
            for (at, _, times), n in zip(long, piece_counts([part for _, part, _ in long], model_file)):
                totals[at] += n * times
            yield done.assign(counted=totals)

    # ids travel as text, as pandas would turn whole numbers with nulls among them into floats
    path = fresh_dir(spark, "token-counts")
    (texts.withColumn("doc_id", F.col("doc_id").cast("string"))
     .mapInPandas(sum_common, "row long, doc_id string, n_bytes long, counted long, parts array<string>, times array<int>")
     .write.parquet(path))
    documents = spark.read.parquet(path)

    rest = documents.select("row", F.inline(F.arrays_zip("parts", "times"))).withColumnRenamed("parts", "part")

    def count_once(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(pieces=piece_counts(batch["part"].tolist(), model_file))

    counted = rest.select("part").distinct().mapInPandas(count_once, "part string, pieces long")
    sums = rest.join(counted, "part").groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("more"))
    return (documents.select("row", "doc_id", "n_bytes", "counted").join(sums, "row", "left")
            .select(F.col("doc_id").cast(kind).alias("doc_id"), "n_bytes",
                    (F.col("counted") + F.coalesce("more", F.lit(0))).alias("n_tokens")))
