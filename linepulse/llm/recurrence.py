"""Find which hashes recur in several owners, without gathering the owners of a common hash.

Hashes travel as packed arrays, cut into fragments of their global order. A hash that many owners
of one batch share is settled there: those owners are told at once that it is ``COMMON``, and one
marker tells all others. So the task of its fragment gets a few entries from each batch, even if a
third of all owners have the hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

BATCH_HASHES = 500_000
MANY = 32
COMMON = np.uint32(0xFFFFFFFF)
PACKED = ["slot", "hashes", "names", "place", "counts", "first"]
PACKED_TYPES = "slot int, hashes binary, names binary, place binary, counts binary, first binary"


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    """True where any of the sorted columns differs from the entry before."""
    fresh = np.ones(len(columns[0]), bool)
    if len(fresh):
        fresh[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return fresh


def _slots(values: np.ndarray, many: int) -> np.ndarray:
    """Which of ``many`` equal ranges of 64-bit numbers each value is in."""
    return ((values >> np.uint64(32)) * np.uint64(many) >> np.uint64(32)).astype(np.int64)


def _pack(slot: np.ndarray, hashes: np.ndarray, owners: np.ndarray, counts: np.ndarray, first: np.ndarray) -> list:
    """One packed row for each slot; entries of a slot keep their order."""
    order = np.argsort(slot, kind="stable")
    starts = np.flatnonzero(_run_starts(slot[order]))
    out = []
    for part in np.split(order, starts[1:]) if len(order) else []:
        names, place = np.unique(owners[part], return_inverse=True)
        out.append((int(slot[part[0]]), hashes[part].tobytes(), names.tobytes(), place.astype("<u4").tobytes(),
                    counts[part].tobytes(), first[part].tobytes()))
    return out


def _unpack(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, owners, counts, first) of packed rows."""
    joined = lambda name, kind: np.frombuffer(b"".join(rows[name]), kind)
    owners = [np.frombuffer(n, np.int64)[np.frombuffer(p, "<u4")] for n, p in zip(rows["names"], rows["place"])]
    return joined("hashes", np.uint64), np.concatenate(owners), joined("counts", "<u4"), joined("first", bool)


def _counted(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct (hash, owner) pairs in order, with the owners of each hash and a flag for its first."""
    order = np.lexsort((owners, hashes))
    hashes, owners = hashes[order], owners[order]
    fresh = _run_starts(hashes, owners)
    hashes, owners = hashes[fresh], owners[fresh]
    first = _run_starts(hashes)
    sizes = np.diff(np.append(np.flatnonzero(first), len(hashes)))
    return hashes, owners, np.repeat(sizes, sizes).astype("<u4"), first


def recurring_hashes(rows: DataFrame, hashes_of: Callable[[tuple], np.ndarray], fragments: int) -> DataFrame:
    """Tell each owner which of its hashes other owners have too.

    The first column of ``rows`` is the owner (long, evenly spread); ``hashes_of`` takes the values
    of the others and gives an array of unsigned 64-bit hashes. Rows of one owner must be alike.
    Returns one row for each owner that shares a hash: ``owner`` and packed arrays ``hashes``;
    ``counts``, the number of owners (unsigned 32-bit, two or more, the same for all owners of a
    hash; ``COMMON`` if a batch held ``MANY`` or more); ``first``, true for one owner of each hash
    (for a common hash, one in each batch).
    """
    ranges = max(1, fragments // 2)  # of owners, to gather their replies

    def reply_slots(owners: np.ndarray) -> np.ndarray:
        return -1 - _slots(owners.view(np.uint64), ranges)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[tuple[int, np.ndarray]] = []
        size = 0

        def packed() -> pd.DataFrame:
            hashes, owners, counts, first = _counted(
                np.concatenate([h for _, h in waiting] or [np.zeros(0, np.uint64)]),
                np.repeat(np.array([o for o, _ in waiting], np.int64), [len(h) for _, h in waiting]))
            waiting.clear()
            many = counts >= MANY
            counts = np.where(many, COMMON, np.uint32(0)).astype("<u4")
            ask, tell = ~many | first, many
            return pd.DataFrame(
                _pack(_slots(hashes[ask], fragments), hashes[ask], owners[ask], counts[ask], first[ask])
                + _pack(reply_slots(owners[tell]), hashes[tell], owners[tell], counts[tell], first[tell]),
                columns=PACKED)

        for batch in batches:
            for owner, *values in batch.itertuples(index=False, name=None):
                found = hashes_of(tuple(values))
                if len(found):
                    waiting.append((owner, found))
                    size += len(found)
                if size >= BATCH_HASHES:
                    yield packed()
                    size = 0
        yield packed()

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        if rows["slot"].iloc[0] < 0:  # already told
            return rows[PACKED]
        hashes, owners, counts, _ = _unpack(rows)
        common = np.unique(hashes[counts == COMMON])
        told = counts == COMMON
        hashes, owners, counts, first = _counted(hashes[~told], owners[~told])
        counts = np.where(np.isin(hashes, common), COMMON, counts).astype("<u4")
        shared = counts > 1
        return pd.DataFrame(_pack(reply_slots(owners[shared]), hashes[shared], owners[shared], counts[shared],
                                  first[shared]), columns=PACKED)

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        hashes, owners, counts, first = _unpack(rows)
        order = np.lexsort((~first, hashes, owners))
        order = order[_run_starts(owners[order], hashes[order])]
        hashes, owners, counts, first = hashes[order], owners[order], counts[order], first[order]
        starts = np.flatnonzero(_run_starts(owners))
        return pd.DataFrame(
            [(int(owners[a]), hashes[a:b].tobytes(), counts[a:b].tobytes(), first[a:b].tobytes())
             for a, b in zip(starts, np.append(starts[1:], len(owners)))],
            columns=["owner", "hashes", "counts", "first"])

    replies = rows.mapInPandas(send, PACKED_TYPES).groupBy("slot").applyInPandas(meet, PACKED_TYPES)
    return replies.groupBy("slot").applyInPandas(gather, "owner long, hashes binary, counts binary, first binary")
