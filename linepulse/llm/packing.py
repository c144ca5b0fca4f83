"""Pack documents into training sequences so that similar documents share a sequence.

Each document gets a hashed vector, projected to a few dimensions and placed on a Hilbert curve.
The documents are range-sorted along the curve, tokenized, and laid end to end; every full
``length`` tokens make a sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.llm.tokens import chunk_ids

DIMENSIONS = 3
BITS = 16
BUCKETS = 256
HELD_TOKENS = 1_000_000  # packed before a task passes them on


def hashed_vector(text: str) -> np.ndarray:
    """Unit vector of the text's byte trigrams, hashed into ``BUCKETS`` counts; zero below three bytes."""
    raw = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    mixed = raw[:-2] * np.uint32(0x9E3779B1) + raw[1:-1] * np.uint32(0x85EBCA6B) + raw[2:] * np.uint32(0xC2B2AE35)
    counts = np.sqrt(np.bincount(mixed >> np.uint32(24), minlength=BUCKETS)) if len(raw) > 2 else np.zeros(BUCKETS)
    return counts / max(np.linalg.norm(counts), 1e-12)


def hilbert_key(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of grid cells (rows of ``bits``-bit coordinates)."""
    axes = [cells[:, i].astype(np.int64) for i in range(cells.shape[1])]
    for level in range(bits - 1, 0, -1):  # undo the turns and flips of each level, coarse to fine
        low = (1 << level) - 1
        for i in range(len(axes)):
            flip = (axes[i] >> level) & 1 == 1
            swap = np.where(flip, 0, (axes[0] ^ axes[i]) & low)
            axes[0] = np.where(flip, axes[0] ^ low, axes[0] ^ swap)
            if i:
                axes[i] = axes[i] ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    key = np.zeros_like(turn)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << 1) | (((axis ^ turn) >> level) & 1)
    return key


def curve_positions(texts: pd.Series) -> pd.Series:
    projection = np.random.default_rng(5).normal(size=(BUCKETS, DIMENSIONS)) / 2
    points = np.array([hashed_vector(t or "") for t in texts]).reshape(-1, BUCKETS) @ projection
    # logistic squashing keeps every point on the grid and spreads the crowded middle
    cells = np.floor((1 << BITS) / (1 + np.exp(-4 * points))).clip(0, (1 << BITS) - 1)
    return pd.Series(hilbert_key(cells, BITS), dtype="int64")


class _Packer:
    """Lays documents end to end; pieces of the open sequence wait until it is full."""

    def __init__(self, length: int, first_id: int, with_ids: bool):
        self.length, self.next_id, self.with_ids = length, first_id, with_ids
        self.open: list[tuple] = []
        self.filled = 0
        self.done: list[tuple] = []
        self.held = 0

    def add(self, doc_id, ids: bytes) -> None:
        tokens, start = len(ids) // 4, 0
        while start < tokens:
            take = min(tokens - start, self.length - self.filled)
            self.open.append((doc_id, start, ids[4 * start:4 * (start + take)], tokens))
            self.filled, start = self.filled + take, start + take
            if self.filled == self.length:
                self._close(self.length)

    def _close(self, size: int) -> None:
        """End a sequence after ``size`` tokens; what is open beyond stays open."""
        offset, rest = 0, []
        for doc_id, start, ids, tokens in self.open:
            take = min(len(ids) // 4, size - offset)
            if take:
                part = ids[:4 * take]
                self.done.append((doc_id, start, take, zlib.crc32(part), tokens, self.next_id, offset)
                                 + ((np.frombuffer(part, "<u4").astype("int32"),) if self.with_ids else ()))
                offset += take
                self.held += take
            if take < len(ids) // 4:
                rest.append((doc_id, start + take, ids[4 * take:], tokens))
        self.open, self.filled, self.next_id = rest, self.filled - size, self.next_id + 1

    def finish(self) -> None:
        """The last, short sequence becomes sequences of power-of-two lengths, which need no padding."""
        while self.filled:
            self._close(1 << (self.filled.bit_length() - 1))


def pack_documents(rows: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text",
                   length: int = 4096, end_id: int = 2, with_ids: bool = True) -> DataFrame:
    """Cut the token streams of all documents into sequences of ``length`` tokens.

    A document's stream is its text's ids (null: none) and ``end_id``, so an empty one has one
    token. Returns one row per piece: the document's id, ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers),
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and ``ids`` if asked for. Only
    the tail of each task's stretch of the curve is shorter than ``length``; it is cut into
    sequences whose lengths are powers of two. Rows with the same text lie side by side but may
    be in different tasks. Other columns are not read. An empty table gives no rows.
    """
    position = F.pandas_udf(curve_positions, "long")
    kind = dict(rows.select(doc_id).dtypes)[doc_id]
    # ids travel as text, as pandas would turn whole numbers with nulls among them into floats
    placed = (rows.select(F.col(doc_id).cast("string").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
              .withColumn("__curve", position("text")).withColumn("__tie", F.xxhash64("doc_id")))
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * with_ids

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store = chunk_ids(tokenizer_file)
        end = np.array([end_id], "<u4").tobytes()
        packer = _Packer(length, TaskContext.get().partitionId() << 40, with_ids)

        def taken() -> pd.DataFrame:
            done, packer.done, packer.held = packer.done, [], 0
            return pd.DataFrame(done, columns=names)

        for batch in batches:
            for one, words in zip(batch["doc_id"], batch["text"]):
                packer.add(one, store.of_text(words) + end)
                if packer.held >= HELD_TOKENS:
                    yield taken()
        packer.finish()
        yield taken()

    schema = ("doc_id string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
              "offset long" + ", ids array<int>" * with_ids)
    return (placed.repartitionByRange("__curve", "__tie").sortWithinPartitions("__curve", "__tie")
            .select("doc_id", "text").mapInPandas(pack, schema)
            .withColumn("doc_id", F.col("doc_id").cast(kind)))
