"""Find secrets in texts: fixed patterns, and strings that a primed compressor can't shorten.

A candidate is a long run of key characters near a sensitive word. Zstandard, primed with common
identifiers and the text around the candidate, shows how many bytes the candidate adds: names,
paths and repeated strings add few, random keys add nearly as many as any random string of their
alphabet and length.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
NAMED = ("password", "passwd", "secret", "token", "apikey", "api_key")
HINTS = ("password", "passwd", "passphrase", "pwd", "secret", "token", "credential", "bearer", "authorization",
         "signature", "key")
SENSITIVE = re.compile("|".join(HINTS), re.IGNORECASE | re.ASCII)
# the n of an escaped line break is no part of a key
CANDIDATE = re.compile(r"(?:(?<!\\)|(?![nrt]))[A-Za-z0-9+/_=-]{16,}")
# what can stand between a key's header and its first line
PREAMBLE = re.compile(r"(?:[\x20A-Z]*-----(?:\s|\\[rn])*(?:[A-Za-z-]+:\x20[^\n\\]*(?:\s|\\[rn])+)*)?")
# a real or escaped line break inside a value, with the marks and indents around it, and a line of its own
WRAP = re.compile(r"""["'\x20\t,.+\\]*?(?:\r?\n|(?:\\r)?\\n)[\x20\t>#*|"']*""")
LINE = re.compile(r"""[A-Za-z0-9+/_=-]++(?=["'<]|[\x20\t,;)\]}\\]*(?:[\r\n]|\\[rn]|\Z))""")
FOOTER = re.compile(r"(?:\s|\\[rn])*-----END")
BETWEEN = re.compile(r"(?:\\[nrt]|[^A-Za-z0-9])*")
# names and words that code around secrets is full of; the compressor knows them beforehand
IDENTIFIERS = ("client_id client_secret access_key_id secret_access_key private_key public_key api_key auth_token "
               "session_token refresh_token password username hostname localhost example changeme placeholder "
               "authorization bearer basic content-type application/json environment configuration settings "
               "https://www.example.com/path/index.html import from return function class static const default "
               "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 ")
# narrower ones first
ALPHABETS = ("0123456789abcdef", "0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
             "abcdefghijklmnopqrstuvwxyz234567", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "0123456789abcdefghijklmnopqrstuvwxyz",
             "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")


class Span(NamedTuple):
    """A find: code-point range, kind, and where the secret itself begins."""

    start: int
    end: int
    kind: str
    value: int


def base_spans(text: str) -> list[Span]:
    """Finds of the fixed patterns, leftmost and non-overlapping for each kind."""
    spans = []
    low = text.lower()
    if any(name in low for name in NAMED):
        spans += [Span(m.start(), m.end(), "assign", m.start(2)) for m in ASSIGN.finditer(text)
                  if m.end(2) - m.start(2) >= 8]
    if "AKIA" in text:
        spans += [Span(m.start(), m.end(), "access", m.start()) for m in ACCESS.finditer(text)
                  if m.end() - m.start() >= 16]
    return spans + [Span(m.start(), m.end(), "hex", m.start()) for m in HEX.finditer(text)]


def marginal_share(candidate: str, around: str) -> float:
    """Bytes that the candidate adds to a compressor that knows its surroundings, per character."""
    known = zstandard.ZstdCompressionDict((IDENTIFIERS + around).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=19, dict_data=known, write_content_size=False, write_dict_id=False)
    return (len(packer.compress(candidate.encode())) - len(packer.compress(b""))) / len(candidate)


@lru_cache(maxsize=4096)
def random_share(alphabet: str, size: int) -> float:
    """``marginal_share`` of a random string."""
    return marginal_share("".join(random.Random(size).choices(alphabet, k=size)), "")


def novelty(candidate: str, around: str) -> float:
    """Bytes that the candidate adds, as a share of what a random string of its alphabet and length adds."""
    used = {c for c in candidate if c.isalnum()}
    alphabet = next(a for a in ALPHABETS if used <= set(a))
    # the share hardly changes in longer strings
    return marginal_share(candidate, around) / random_share(alphabet, min(len(candidate), 4096))


def wrapped_lines(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """Ranges of the lines of a value whose first line is given: full ones have its width, the last may be shorter."""
    lines, width = [(start, end)], end - start
    while (gap := WRAP.match(text, lines[-1][1])) and (line := LINE.match(text, gap.end())):
        size = len(line[0])
        # after a single full line, a short one could be any word
        if size > width or (size < width and len(lines) == 1 and line[0][-1] != "=" and not FOOTER.match(text, line.end())):
            break
        lines.append(line.span())
        if size < width:
            break
    return lines


def is_novel(secret: str, around: str, least: float) -> bool:
    """Whether a string has letters and digits and can't be shortened much."""
    return (any(c.isdigit() for c in secret) and any(c.isalpha() for c in secret)
            and novelty(secret, around) >= least)


def novel_spans(text: str, found: list[Span], reach: int = 48, around: int = 256, least: float = 0.75) -> list[Span]:
    """Hard-to-compress strings that start within ``reach`` characters after a sensitive word, outside ``found``.

    A string is taken to its end, over all lines of a wrapped value. What directly follows a find is in reach too.
    A wrapped value is judged once as a whole; if it isn't novel, its lines are judged one by one.
    """
    spans, done, judged = [], 0, 0
    low = text.lower()
    if not any(hint in low for hint in HINTS):
        return spans
    covered: list[list[int]] = []  # found ranges, merged
    for s in sorted(found):
        if covered and s.start <= covered[-1][1]:
            covered[-1][1] = max(covered[-1][1], s.end)
        else:
            covered.append([s.start, s.end])
    ends = [end for _, end in covered]

    def is_covered(start: int, end: int) -> bool:
        at = bisect_right(ends, start)
        return at < len(ends) and covered[at][0] < end

    for word in SENSITIVE.finditer(text):
        done = max(done, word.end())
        limit = PREAMBLE.match(text, word.end()).end() + reach
        while near := CANDIDATE.search(text, done, min(len(text), limit + 16)):
            start, end = CANDIDATE.match(text, near.start()).span()
            lines = wrapped_lines(text, start, end) if start >= judged else [(start, end)]
            while True:
                last = lines[-1][1]
                free = [line for line in lines if not is_covered(*line)]
                novel = bool(free) and is_novel("".join(text[a:b] for a, b in lines),
                                                text[max(0, start - around):start] + text[last:last + around], least)
                if novel or not free or len(lines) == 1:
                    break
                judged, lines = last, lines[:1]
            done = last
            if novel:
                for a, b in free:
                    if spans and spans[-1].end >= start and not is_covered(spans[-1].end, a):
                        spans[-1] = spans[-1]._replace(end=b)
                    else:
                        spans.append(Span(a, b, "novel", a))
            if novel or not free:
                limit = max(limit, BETWEEN.match(text, done).end())
    return spans


def secret_spans(text: str | None) -> list[Span]:
    """All finds of one whole text, by start, then by kind as ``KINDS`` lists them; null has none."""
    if not text:
        return []
    found = base_spans(text)
    return sorted(found + novel_spans(text, found), key=lambda s: (s.start, KINDS.index(s.kind)))


def redacted(text: str | None, mark: str = "<secret>") -> str | None:
    """The text with each secret (for an assignment, the value only) replaced by ``mark``."""
    spans = secret_spans(text)
    if not spans:
        return text
    parts, at = [], 0
    for start, end in sorted((s.value, s.end) for s in spans):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_secrets(text: Column) -> Column:
    """Array of (``start``, ``end``, ``kind``) for a text column; empty for null and clean texts."""
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": s.start, "end": s.end, "kind": s.kind} for s in secret_spans(t)] for t in texts],
                         dtype=object)

    return F.pandas_udf(scan, "array<struct<start:long,end:long,kind:string>>")(text)


def redact_secrets(text: Column, mark: str = "<secret>") -> Column:
    """A text column without its secrets; null stays null."""
    return F.pandas_udf(lambda texts: pd.Series([redacted(t, mark) for t in texts], dtype=object), "string")(text)
