"""Quality and toxicity models on held-out made-up texts, and the edit automaton against edit distance."""

import random

import numpy as np
import pytest

from linepulse.llm import quality, toxicity


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_edit_trie_agrees_with_edit_distance():
    terms = ["clown", "pathetic", "worthless", "scum", "clone"]
    trie, rng = toxicity.EditTrie(terms), random.Random(1)
    for _ in range(3000):
        word = list(rng.choice(terms))
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(word) + 1)
            word[at:at + rng.randint(0, 1)] = rng.choice(["", "e", "x", "o"])
        word = "".join(word)
        near = [(edits(t, word), t) for t in terms if edits(t, word) <= (len(t) >= 5) + (len(t) >= 9)]
        found = trie.match(word)
        assert (found and (found[1], found[0])) == (min(near) if near else None), word


def made_up(rng, poor, toxic):
    """An invented text; poor ones shout or are cut by bars, toxic ones hold an insult."""
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(rng.randint(20, 80))]
    if toxic:
        words[rng.randrange(len(words))] = rng.choice(["idiot", "patheti", "you moron"])
    if poor:
        return rng.choice([" | ", "!! "]).join(words).upper()
    return " ".join(words).capitalize() + "."


@pytest.mark.parametrize("name", ["quality", "toxicity"])
def test_held_out_accuracy(spark, name):
    rng = random.Random(8)
    rows = [(made_up(rng, i % 4 == 0, i % 3 == 0), i) for i in range(900)]
    label = (lambda i: int(i % 4 != 0)) if name == "quality" else (lambda i: int(i % 3 == 0))
    sample = spark.createDataFrame([(t, label(i)) for t, i in rows[:600]], "text string, label int")
    model = quality.fit_quality(sample) if name == "quality" else toxicity.fit_toxicity(sample)
    scores = model.scores([t for t, _ in rows[600:]] + [None, "", "x" * 300_000])
    assert ((scores >= 0) & (scores <= 1)).all()
    right = (scores[:300] >= 0.7) == np.array([label(i) for _, i in rows[600:]], bool)
    assert right.mean() > 0.95


def test_one_label_only_gives_neutral_scores(spark):
    sample = spark.createDataFrame([("some text", 1)] * 5, "text string, label int")
    assert (quality.fit_quality(sample).scores(["a", None]) >= 0.7).all()
    toxicity.fit_toxicity(sample.limit(0)).scores(["a", None])


def test_quotation_counts_less_than_abuse():
    assert toxicity.context_of('he said "idiot" again'.split(), 2) == "quoted"
    assert toxicity.context_of("you are an idiot".split(), 3) == "addressed"
    assert toxicity.context_of("what an idiot thing".split(), 2) == "plain"


def test_joined_and_marked_insults_are_found():
    finds = lambda text: {f.rsplit(":", 2)[0] for f in toxicity.toxic_finds(text, toxicity.BASE_TERMS)}
    assert finds("scum/trash") == {"scum:0", "trash:0"}
    assert finds("what a-moron") == {"moron:0"} and finds("idiot" + "!" * 80) == {"idiot:0"}
    assert finds("a plain/simple text") == set()


def test_insults_of_another_language_are_learned_by_their_stems(spark):
    rng = random.Random(12)

    def foreign(toxic):
        # an invented language, where insults share a stem and each ending is rare
        words = ["".join(rng.choices(["ka", "lu", "mi", "so", "ne", "ri"], k=rng.randint(1, 4))) for _ in range(60)]
        for _ in range(3 * toxic):
            words[rng.randrange(60)] = "vorgash" + "".join(rng.choices("aeioulmn", k=4))
        return " ".join(words)

    rows = [(foreign(i % 5 == 0), int(i % 5 == 0)) for i in range(600)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows[:400], "text string, label int"))
    scores = model.scores([t for t, _ in rows[400:]])
    assert ((scores >= 0.7) == np.array([label for _, label in rows[400:]], bool)).mean() > 0.98


def test_every_labelled_document_counts(spark, monkeypatch):
    """Only 3 of 400 documents are poor, and blocks are small: each block still has pairs, and the sums are whole."""
    monkeypatch.setattr(quality, "BLOCK_ROWS", 50)
    rng = random.Random(5)
    texts = [(i, made_up(rng, i < 3, False), int(i >= 3)) for i in range(400)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, label int").withColumn("traits", quality.traits("text")).drop("text")
    blocks = [tuple(np.frombuffer(side).reshape(-1, len(quality.text_traits(""))) for side in b)
              for b in quality._blocks(rows, 397, 3).collect()]
    assert len(blocks) == 8 and all(len(poor) for _, poor in blocks)
    packed = sorted(map(tuple, np.concatenate([good for good, _ in blocks]).tolist()))
    assert packed == sorted(tuple(quality.text_traits(t)) for _, t, label in texts if label)
    model = quality.fit_traits(rows)
    assert (model.scores([t for _, t, _ in texts]) >= 0.7).astype(int).tolist() == [label for *_, label in texts]
