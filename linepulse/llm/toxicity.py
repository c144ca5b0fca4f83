"""Toxicity of documents: misspelled terms by an edit automaton over a word list, weighed by context.

A trie of the word list and a Levenshtein automaton run together over each word of a text. Every
term and number of edits has a weight learned from labels, so a misspelling that clean texts hold
too counts for little. Around each find, a window of words tells quotation (quote marks, verbs of
saying) from abuse, which lowers or raises its weight.

Insults in other languages often come as families of words with one stem, each word of them rare. Stems
that are far more frequent in toxic texts are learned too, match words with any ending, and count by the
share of a text that they make up.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.7
# insults that count before any label is seen
BASE_TERMS = ("idiot", "stupid", "moron", "loser", "clown", "scum", "trash", "pathetic", "worthless",
              "disgusting", "imbecile", "bastard", "asshole", "bitch", "retard", "dumbass", "fucking", "bullshit")
MARKS = "\"'“”„‚‘’«»()[]{}.,;:!?*$%&#|<>-_"
LETTERS = re.compile(r"[^\W\d_]+")
QUOTES = frozenset("\"“”„«»‘’")
SAYING = frozenset("said says called calls wrote quote quoted word term means insult".split())
ADDRESS = frozenset("you your you're yours u ur".split())
CONTEXTS = {"quoted": 0.3, "plain": 1.0, "addressed": 1.2}
STEM = (4, 8)  # letters of a learned stem
SHORT = 30  # words of a text below which the share of stems counts as if it had that many


class EditTrie:
    """All words within a few edits of a list, as a lazily built deterministic automaton.

    A state is the set of (trie node, edits so far) still open; it is built once and then found by
    one lookup per letter. Terms of 5 letters or more allow one edit, of 9 or more two.
    """

    def __init__(self, terms, stems=()):
        self.next: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        self.allow = [0]
        for term in sorted({t for t in terms if t}):
            node, edits = 0, (len(term) >= 5) + (len(term) >= 9)
            for letter in term:
                self.allow[node] = max(self.allow[node], edits)
                if letter not in self.next[node]:
                    self.next[node][letter] = len(self.next)
                    self.next.append({})
                    self.term.append(None)
                    self.allow.append(0)
                node = self.next[node][letter]
            self.allow[node] = max(self.allow[node], edits)
            self.term[node] = term
        self.stems = frozenset(stems)
        self.states: dict[frozenset, int] = {}
        self.moves: list[dict[str, int]] = []
        self.open: list[frozenset] = []
        self.found: list[tuple[str, int] | None] = []
        self.start = self._state({0: 0})

    def _state(self, nodes: dict[int, int]) -> int:
        """Number of a state, after adding what skipping letters of the terms reaches; -1 if empty."""
        waiting = list(nodes)
        while waiting:
            node = waiting.pop()
            for child in self.next[node].values():
                if nodes[node] + 1 <= self.allow[child] and nodes[node] + 1 < nodes.get(child, 99):
                    nodes[child] = nodes[node] + 1
                    waiting.append(child)
        key = frozenset(nodes.items())
        if not key:
            return -1
        if key not in self.states:
            self.states[key] = len(self.open)
            self.open.append(key)
            self.moves.append({})
            ends = [(edits, self.term[node]) for node, edits in key if self.term[node]
                    and edits <= (len(self.term[node]) >= 5) + (len(self.term[node]) >= 9)]
            self.found.append((min(ends)[1], min(ends)[0]) if ends else None)
        return self.states[key]

    def _move(self, state: int, letter: str) -> int:
        nodes: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            if edits <= self.allow[node] and edits < nodes.get(node, 99):
                nodes[node] = edits

        for node, edits in self.open[state]:
            reach(node, edits + 1)
            for other, child in self.next[node].items():
                reach(child, edits + (other != letter))
        return self._state(nodes)

    def match(self, word: str) -> tuple[str, int] | None:
        """The nearest term and its number of edits, or None."""
        state = self.start
        for letter in word:
            after = self.moves[state].get(letter)
            if after is None:
                after = self.moves[state][letter] = self._move(state, letter)
            if after < 0:
                return None
            state = after
        return self.found[state]


    def stem(self, word: str) -> str | None:
        """The longest stem that the word starts with, letter by letter."""
        return next((word[:k] for k in range(min(STEM[1], len(word)), STEM[0] - 1, -1) if word[:k] in self.stems), None)


class _Matches(dict):
    """Matches of the words seen so far, emptied when it holds ``limit`` words.

    A word is looked up as a whole and by each run of letters in it; very long ones are not kept.
    """

    def __init__(self, terms: tuple[str, ...], stems: tuple[str, ...], limit: int = 600_000):
        super().__init__()
        self.trie, self.limit = EditTrie(terms, stems), limit

    def __missing__(self, word: str):
        if len(self) >= self.limit:
            self.clear()
        whole = word.strip(MARKS).lower()
        runs = LETTERS.findall(whole)
        found = tuple({m for part in {whole, *runs} if (m := self.trie.match(part))}
                      | {(stem + "*", 0) for part in runs if (stem := self.trie.stem(part))})
        if len(word) <= 64:
            self[word] = found
        return found


_seen: dict[tuple, _Matches] = {}


def context_of(words: list[str], at: int, reach: int = 8) -> str:
    """How the word at a place is used: ``quoted``, ``addressed`` to a reader, or ``plain``."""
    before, after = words[max(0, at - reach):at], words[at + 1:at + 1 + reach]
    opened = any(w[:1] in QUOTES for w in [*before, words[at]])
    closed = any(w.rstrip(".,;:!?")[-1:] in QUOTES for w in [words[at], *after])
    near = {w.strip(MARKS).lower() for w in [*before[-3:], *after[:3]]}
    if opened and closed or near & SAYING:
        return "quoted"
    return "addressed" if near & ADDRESS else "plain"


def toxic_finds(text: str, terms: tuple[str, ...], stems: tuple[str, ...] = ()) -> list[str]:
    """Distinct finds in a whole text as ``term:edits:context:share``; a stem ends in ``*``.

    ``share`` is how often the find occurs for each word of the text.
    """
    if (terms, stems) not in _seen:
        _seen[terms, stems] = _Matches(terms, stems)
    words = text.split()
    found = Counter(f"{term}:{edits}:{context_of(words, i)}"
                    for i, found in enumerate(map(_seen[terms, stems].__getitem__, words)) for term, edits in found)
    return [f"{find}:{times / max(SHORT, len(words)):.6f}" for find, times in sorted(found.items())]


@dataclass(frozen=True)
class ToxicityModel:
    """The word lists, the weight of each ``term:edits``, and how strength and share of stems become a score."""

    terms: tuple[str, ...]
    stems: tuple[str, ...]
    weights: dict[str, float]
    slopes: tuple[float, float]
    cut: float

    def features(self, finds: list[str]) -> tuple[float, float]:
        """Summed weight of the terms, each once, and of the stems, each by its share of the text."""
        best: dict[str, float] = defaultdict(float)
        stems = 0.0
        for find in finds:
            kind, context, share = find.rsplit(":", 2)
            weight = self.weights.get(kind, 3.0 if kind.endswith(":0") else 1.0) * CONTEXTS[context]
            if kind.endswith("*:0"):
                stems += weight * float(share)
            else:
                best[kind] = max(best[kind], weight)
        return min(sum(best.values()), 10.0), min(stems, 1.0)

    def scores(self, texts) -> np.ndarray:
        x = np.array([self.features(toxic_finds(t or "", self.terms, self.stems)) for t in texts], float).reshape(-1, 2)
        return 1 / (1 + (1 - THRESHOLD) / THRESHOLD * np.exp(-np.clip(x @ self.slopes - self.cut, -30, 30)))


def learned_terms(sample: DataFrame, share: float = 0.1, support: int = 8, ratio: float = 20.0) -> list[str]:
    """Words that at least ``share`` of the toxic texts hold, ``ratio`` times as often as clean ones.

    At most 1 / share * (words per text) words can pass, whatever the corpus holds.
    """
    totals = sample.agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("rows")).first()
    toxic, clean = totals["toxic"] or 0, totals["rows"] - (totals["toxic"] or 0)
    if not toxic or not clean:
        return []
    words = sample.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
    counts = (words.where(F.length("word").between(4, 24)).groupBy("word")
              .agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("rows")))
    often = F.col("toxic") >= max(support, share * toxic)
    rarely = (F.col("rows") - F.col("toxic") + 0.5) / clean * ratio <= F.col("toxic") / toxic
    return [r["word"] for r in counts.where(often & rarely).collect()]


def learned_stems(sample: DataFrame, support: int = 4, ratio: float = 15.0) -> list[str]:
    """Word beginnings that at least ``support`` toxic texts hold, ``ratio`` times as often as clean ones.

    The sample's size bounds how many there can be.
    """
    totals = sample.agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("rows")).first()
    toxic, clean = totals["toxic"] or 0, totals["rows"] - (totals["toxic"] or 0)
    if not toxic or not clean:
        return []
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: F.length(w) >= STEM[0])
    begun = F.flatten(F.transform(words, lambda w: F.transform(
        F.sequence(F.lit(STEM[0]), F.least(F.length(w), F.lit(STEM[1]))), lambda k: F.substring(w, F.lit(1), k))))
    counts = (sample.select("label", F.explode(F.array_distinct(begun)).alias("stem")).groupBy("stem")
              .agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("rows")))
    rarely = (F.col("rows") - F.col("toxic") + 0.5) / clean * ratio <= F.col("toxic") / toxic
    return [r["stem"] for r in counts.where((F.col("toxic") >= support) & rarely).collect()]


def _fitted_slopes(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Slopes of a logistic regression with a small penalty, neither below zero."""
    scale = np.maximum(x.std(axis=0), 1e-6)
    z = np.column_stack([x / scale, np.ones(len(x))])
    w = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        penalty = np.diag([0.1, 0.1, 1e-6])
        w -= np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + penalty, z.T @ (p - labels) + penalty @ w)
    return np.maximum(w[:2], 1e-3) / scale


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample with columns ``text`` and ``label`` (1: toxic)."""
    terms = tuple(sorted({*BASE_TERMS, *learned_terms(sample)}))
    stems = tuple(sorted(learned_stems(sample)))
    finds = F.pandas_udf(lambda t: pd.Series([toxic_finds(one, terms, stems) for one in t]), "array<string>")
    rows = [(int(r["label"]), list(r["finds"])) for r in sample.select("label", finds("text").alias("finds")).collect()]
    toxic = sum(label for label, _ in rows)
    clean = len(rows) - toxic
    counts: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    for label, found in rows:
        for kind in {f.rsplit(":", 2)[0] for f in found}:
            counts[kind][label] += 1
    weights = {}
    for kind, (in_clean, in_toxic) in counts.items():
        # the prior is worth one text: toxic for the term itself, undecided for a misspelling
        prior = 0.9 if kind.endswith(":0") else 0.5
        odds = ((in_toxic + prior) / (toxic + 1)) / ((in_clean + 1 - prior) / (clean + 1))
        weights[kind] = float(np.clip(np.log(odds), 0, 6))
    model = ToxicityModel(terms, stems, weights, (2.0, 20.0), 2.0)
    if not toxic or not clean:
        return model
    x = np.array([model.features(found) for _, found in rows])
    labels = np.array([label for label, _ in rows])
    slopes = _fitted_slopes(x, labels)
    sums = x @ slopes
    # the cut that errs least lies between two neighbouring sums
    order = np.sort(np.unique(sums))
    cuts = (order[1:] + order[:-1]) / 2 if len(order) > 1 else order + 1
    errors = [((sums >= c) != labels).sum() for c in cuts]
    return ToxicityModel(terms, stems, weights, tuple(map(float, slopes)), float(cuts[int(np.argmin(errors))]))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Score from 0 to 1 of a text column; null counts as empty. ``THRESHOLD`` parts toxic from clean."""
    return F.pandas_udf(lambda t: pd.Series(model.scores(t), dtype="float64"), "double")(text)
