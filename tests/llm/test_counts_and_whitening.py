"""Token counts, ranked lexical search and whitening against plain versions over small made-up rows."""

import collections
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from linepulse.llm import lexical_search, piece_counts, whitening

MODEL = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def documents(spark):
    """Invented texts: copies, runs of spaces and lines, other scripts, random characters, odd rows."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(80)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    texts += ["".join(rng.choices(" \n\t\r▁ abéDF<s>{}();中1ﬁ\x00", k=30)) for _ in range(60)]
    texts += [texts[0]] * 12 + [" ".join(reversed(texts[0].split()))] * 3
    texts += [None, "", " ", "\n", "...", "a\n\n  b ", "</s>", "word " * 20_000, "x" * 9000, "tail  "]
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(5, texts[5], "extra"), (5, "another text", "extra"), (None, "no id", "extra")]
    return spark.createDataFrame(rows, "doc_id long, text string, times string").repartition(4).cache()


@pytest.mark.parametrize("sample_texts", [1, 1000])
def test_token_counts_equal_the_tokenizers(documents, sample_texts):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    model = SentencePieceProcessor(model_file=path)
    want = collections.Counter((r["doc_id"], len((r["text"] or "").encode()), len(model.encode(r["text"] or "")))
                               for r in documents.collect())
    got = piece_counts.count_tokens(documents, path, sample_texts=sample_texts).collect()
    assert collections.Counter(map(tuple, got)) == want
    assert piece_counts.count_tokens(documents.limit(0), path).count() == 0


def plain_search(documents, items, k):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    bags = [(d, collections.Counter(terms(t))) for d, t in documents]
    bags = [(d, b) for d, b in bags if b]
    total, length = len(bags), sum(b.total() for _, b in bags)
    df = collections.Counter(t for _, b in bags for t in b)
    out = []
    for item, asked in items.items():
        scored = []
        for d, b in bags:
            m = 10 + (90 * b.total() * total) // length
            s = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * b[t] // (1000 * b[t] + 8 * m))
                    for t in set(terms(asked)) if b[t])
            if s > 0 and d is not None:
                scored.append((-s, d))
        out += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [200_000, 10])
def test_lexical_search_equals_scoring_every_document(spark, documents, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "ITEM_TERMS", block)
    rows = [(r["doc_id"], r["text"]) for r in documents.collect()]
    texts = {i: t for i, t in rows if t}
    items = {1: texts[0], 2: texts[3][:40].upper() + " unseen", 3: None, 4: "?!", 5: "word x 1 é", 9: texts[7]}
    table = spark.createDataFrame([*items.items(), (None, "a b"), (1, texts[0])], "item_id long, text string")
    got = sorted(map(tuple, lexical_search.search_items(documents, table, 10).collect()))
    assert got == plain_search(rows, items, 10)
    assert lexical_search.search_items(documents.limit(0), table, 10).count() == 0
    assert lexical_search.search_items(documents, table.limit(0), 10).count() == 0


def test_refinement_reaches_double_precision_with_clusters():
    rng = np.random.default_rng(2)
    basis = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    true = np.concatenate([[9, 5, 5 - 1e-9, 5 - 2e-9, 2, 2], np.linspace(1, 0.1, 34)])
    matrix = (basis * true) @ basis.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.refined_eigenvectors(matrix)
    assert np.allclose(values, true, atol=1e-13)
    assert np.abs(vectors.T @ vectors - np.eye(40)).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13


def test_whitening_equals_a_plain_fit(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(300, 6)) @ np.diag([3, 2, 1, 0.5, 0.1, 0.01])
    rows = [(i, [float(v) for v in x], "extra") for i, x in enumerate(data)]
    rows += [(1000 + i, rows[0][1], "extra") for i in range(200)]  # copies don't pull the fit
    rows += [(2001, None, ""), (2002, [1.0, None, 0.0], ""), (2003, [float("nan")] * 6, ""), (None, rows[1][1], "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string").repartition(3)
    x = np.floor(256 * data).astype(int)
    n, sums = len(np.unique(x, axis=0)), np.unique(x, axis=0).sum(0)
    values, vectors = np.linalg.eigh(np.cov(np.unique(x, axis=0).T, bias=True))
    got = whitening.whiten(table, 4).collect()
    assert len(got) == 500 * 4 and {r["component"] for r in got} == {1, 2, 3, 4}
    signs = {}
    for r in got:
        one = x[r["vec_id"] if r["vec_id"] < 1000 else 0]
        want = (one - sums / n) @ vectors[:, -r["component"]] / math.sqrt(values[-r["component"]])
        sign = signs.setdefault(r["component"], np.sign(want * r["whitened"]))
        assert r["whitened"] == pytest.approx(sign * want, abs=1e-9)
        assert (r["n"], r["deviation"]) == (n, sum((n * int(a) - int(s)) ** 2 for a, s in zip(one, sums)))
        assert r["explained"] == pytest.approx(values[-r["component"]] / values.sum()) and r["identity_error"] < 1e-9
    same = table.withColumn("embedding", F.array(F.lit(1.0), F.lit(2.0)))
    assert whitening.whiten(same, 4).count() == whitening.whiten(table.limit(0), 4).count() == 0
