"""64-bit hashes of all words, word sequences or byte strings of a text at once."""

from __future__ import annotations

import hashlib

import numpy as np

_rng = np.random.default_rng(20240229)
BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
SPACES = np.zeros(256, bool)
SPACES[[32, 9, 10, 11, 12, 13]] = True
# modulo 2^64, running hashes can't tell some regular strings of 1,024 bytes or more apart (Thue-Morse words)
LONG_WORD = 256
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to ``n`` of the base and of its inverse, modulo 2^64."""
    if len(_powers[0]) <= n:
        size = max(n + 1, 1 << 16)
        for i, base in enumerate((BASE, BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n + 1], _powers[1][:n + 1]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def prefix_sums(raw: np.ndarray) -> np.ndarray:
    """Running hash of a byte array; differences of it, shifted back, hash its substrings."""
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[raw] * powers(len(raw))[0][:-1], out=sums[1:])
    return sums


def substring_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the substrings from ``starts`` to ``ends`` (exclusive); equal strings, equal hashes."""
    return mixed((sums[ends] - sums[starts]) * powers(len(sums) - 1)[1][starts] + (ends - starts).astype(np.uint64))


def word_shingles(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all ``size``-word sequences, with A-Z lower-cased.

    Words are separated by ASCII white space. With fewer words the whole sequence is the only
    shingle; without words there is none.
    """
    raw = np.frombuffer((text or "").encode().lower(), np.uint8)
    if not len(raw):
        return np.zeros(0, np.uint64)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], SPACES[raw], [True]]).astype(np.int8)))
    if not len(edges):
        return np.zeros(0, np.uint64)
    starts, ends = edges[::2], edges[1::2]
    words = substring_hashes(prefix_sums(raw), starts, ends)
    for i in np.flatnonzero(ends - starts >= LONG_WORD):
        words[i] = int.from_bytes(hashlib.blake2b(raw[starts[i]:ends[i]].tobytes(), digest_size=8).digest(), "little")
    width = min(size, len(words))
    sums = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        sums = sums * np.uint64(BASE) + words[i:len(words) - width + 1 + i]
    return np.unique(mixed(sums + np.uint64(width)))
