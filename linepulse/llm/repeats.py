"""Find and remove long byte strings that occur more than once in a corpus.

Every suffix of every text is in play, but most are settled without sorting. The smallest hash of
the ``GRAM``-byte strings inside a window of ``span`` bytes depends on the window alone, so equal
windows have the same one. Neighbouring windows with the same smallest hash form a run. A run
whose smallest hash occurs nowhere else holds no repeat; a run that occurs elsewhere as a whole is
repeated throughout. Only the suffixes of the other runs, at the edges of repeats, go on:
splitters sampled from the texts cut them into ranges by their leading bytes, and each range sorts
its suffixes by leading bytes, then by the rest of the window, and compares neighbours. Equal
windows have equal keys, so no repeat straddles two ranges.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.llm.hashing import mixed, prefix_sums, substring_hashes
from linepulse.llm.recurrence import COMMON, recurring_hashes
from linepulse.session import cut_lineage

SPLITTERS = 65_535


class Runs:
    """Runs of windows of one text that share their smallest inner hash."""

    def __init__(self, text: str, span: int):
        self.raw, self.span = np.frombuffer(text.encode(), np.uint8), span
        windows = max(0, len(self.raw) - span + 1)
        if not windows:
            self.starts = self.ends = np.zeros(0, np.int64)
            self.inner = self.whole = np.zeros(0, np.uint64)
            return
        gram = span // 2
        self.sums = prefix_sums(self.raw)
        at = np.arange(len(self.raw) - gram + 1)
        inner = least = substring_hashes(self.sums, at, at + gram)
        width, reached = span - gram + 1, 1
        while 2 * reached <= width:
            least, reached = np.minimum(least[:-reached], least[reached:]), 2 * reached
        least = np.minimum(least[:windows], least[width - reached:width - reached + windows])
        self.starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        self.ends = np.append(self.starts[1:], windows)
        self.inner = mixed(least[self.starts] + np.uint64(2))  # smallest hashes crowd at zero; this spreads them
        # a run goes on past its smallest inner string only if that occurs in it again
        past = np.flatnonzero((inner[:windows - 1] == least[:-1]) & (least[1:] == least[:-1]))
        self.periodic = np.zeros(len(self.starts), bool)
        self.periodic[np.searchsorted(self.starts, past, "right") - 1] = True
        self.whole = mixed(substring_hashes(self.sums, self.starts, self.ends - 1 + span) + np.uint64(1))

    def hashes(self) -> np.ndarray:
        return np.concatenate([self.inner, self.whole])

    def sorted_out(self, hashes: bytes | None, counts: bytes | None, first: bytes | None):
        """What other texts say about the runs: (repeated throughout, suffixes to compare with other
        texts, suffixes to compare within this text), one flag for each run."""
        known = np.frombuffer(hashes or b"", np.uint64)
        said = np.append(np.frombuffer(counts or b"", "<u4"), np.uint32(0))
        lead = np.append(np.frombuffer(first or b"", bool), False)

        def place(wanted: np.ndarray) -> np.ndarray:
            at = np.searchsorted(known, wanted)
            return np.where((at < len(known)) & (np.append(known, np.uint64(0))[at] == wanted), at, len(known))

        inner, whole = place(self.inner), place(self.whole)
        full = said[whole] > 1
        _, kind, often = np.unique(self.inner, return_inverse=True, return_counts=True)
        within = (often[kind] > 1) | self.periodic
        # one text speaks for all that hold a run, if other texts hold a part of it
        partner = full & lead[whole] & ((said[inner] > said[whole]) | (said[whole] == COMMON))
        return full, (said[inner] > 1) & (~full | partner), within

    def suffixes(self, runs: np.ndarray, splitters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(starts, keys) of the suffixes in the flagged runs. A key orders by the range of the first
        eight bytes, then by a hash of the window."""
        starts, sizes = self.starts[runs], (self.ends - self.starts)[runs]
        at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        if not len(at):
            return at, np.zeros(0, np.uint64)
        leading = np.searchsorted(splitters, leading_bytes(self.raw, at)).astype(np.uint64)
        rest = substring_hashes(self.sums, at, at + self.span) >> np.uint64(16)
        return at, leading << np.uint64(48) | rest


def leading_bytes(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each place, as numbers that sort like the bytes."""
    return np.ascontiguousarray(raw[at[:, None] + np.arange(8)]).view(">u8").ravel().astype(np.uint64)


def sampled_splitters(texts: DataFrame, span: int) -> np.ndarray:
    """Sorted leading bytes of at most ``SPLITTERS`` random suffixes, which cut all suffixes into ranges.

    They decide how evenly suffixes spread, not which repeats are found.
    """
    raw = F.col("text").cast("binary")
    place = F.pmod(F.xxhash64("owner"), F.octet_length("text") - 7).cast("int") + 1
    leads = texts.where(F.octet_length("text") >= span).select("owner", F.substring(raw, place, F.lit(8)).alias("lead"))
    picked = leads.groupBy(F.pmod("owner", F.lit(SPLITTERS))).agg(F.min_by("lead", "owner").alias("lead")).collect()
    return np.unique(np.frombuffer(b"".join(r["lead"] for r in picked), ">u8").astype(np.uint64))


def covered(windows: np.ndarray, span: int, size: int) -> list[tuple[int, int]]:
    """Maximal byte ranges covered by the windows that are flagged."""
    step = np.zeros(size + 1, np.int32)
    at = np.flatnonzero(windows)
    step[at] += 1
    step[at + span] -= 1
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(step[:-1]) > 0, [0]]).astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def remove_repeats(rows: DataFrame, doc_id: str = "doc_id", text: str = "text", span: int = 200,
                   fragments: int = 64, columns: tuple[Column | str, ...] = ("n_bytes", "spans", "kept")) -> DataFrame:
    """(``doc_id``, ``n_bytes``, ``spans``, ``kept``) of each row, with repeated strings removed.

    A byte of a text (as UTF-8; null is empty) goes if any ``span``-byte string that covers it also
    starts elsewhere, in the same text or another. Copies count as elsewhere, so of equal texts of
    ``span`` bytes or more none stays. ``spans`` holds the removed ranges (``start``, ``end``
    exclusive), as large as possible; ``kept`` the other bytes, which may break a character. Texts
    below ``span`` bytes stay whole. Other columns are not read. ``columns`` can ask for expressions
    over the three instead; they are computed once for each distinct text, and only they are shuffled
    to the rows that hold it.
    """
    owned = rows.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text")).withColumn(
        "owner", F.xxhash64("text"))
    texts = owned.groupBy("owner").agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
    splitters = sampled_splitters(owned.select("owner", "text"), span)
    told = cut_lineage(recurring_hashes(owned.select("owner", "text"), lambda v: Runs(v[0], span).hashes(), fragments))
    judged = texts.join(told, "owner", "left")

    def unsettled(values: tuple) -> np.ndarray:
        text, _, hashes, counts, first = values
        if hashes is None:
            return np.zeros(0, np.uint64)
        runs = Runs(text, span)
        return np.unique(runs.suffixes(runs.sorted_out(hashes, counts, first)[1], splitters)[1])

    # with the same columns as below, the texts are shuffled once for both
    found = recurring_hashes(judged.select("owner", "text", "copies", "hashes", "counts", "first"), unsettled, fragments)

    def cut(batches):
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                runs = Runs(row.text, span)
                size = len(runs.raw)
                if row.copies > 1 and size >= span:
                    spans = [(0, size)]
                elif not len(runs.starts):
                    spans = []
                else:
                    full, asked, within = runs.sorted_out(row.hashes, row.counts, row.first)
                    windows = np.repeat(full, runs.ends - runs.starts)
                    at, keys = runs.suffixes(asked | within, splitters)
                    _, kind, often = np.unique(keys, return_inverse=True, return_counts=True)
                    windows[at] |= (often[kind] > 1) | np.isin(keys, np.frombuffer(row.repeated or b"", np.uint64))
                    spans = covered(windows, span, size)
                keep = np.ones(size, bool)
                for start, end in spans:
                    keep[start:end] = False
                out.append((row.owner, size, [{"start": a, "end": b} for a, b in spans], runs.raw[keep].tobytes()))
            yield pd.DataFrame(out, columns=["owner", "n_bytes", "spans", "kept"])

    left = (judged.join(found.select("owner", F.col("hashes").alias("repeated")), "owner", "left")
            .mapInPandas(cut, "owner long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"))
    return owned.select("doc_id", "owner").join(left.select("owner", *columns), "owner").drop("owner")
