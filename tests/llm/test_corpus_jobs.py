"""Every corpus job and pipeline stage on a folder of small tables with odd rows, against plain versions."""

import collections
import hashlib
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from linepulse.llm import queries
from linepulse.llm.labelled import labelled_sample

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score string"
SOURCES = ["web", "book", None, "\U0001F600", "news"]


def made_up_documents():
    """Invented texts: good prose, shouted junk, insults, credentials, copies, near copies and odd rows."""
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(500)]
    texts = []
    for i in range(240):
        text = " ".join(rng.choices(words, k=rng.randint(20, 90)))
        if i % 5 == 0:
            text += " you idiot you moron"
        texts.append(" | ".join(text.upper().split()) if i % 4 == 0 else text.capitalize() + ".")
    # strings in the shape of credentials, invented for this test
    texts += [f"{texts[1]} password = 'hunter2hunter2' and Api_Key:{'q7' * 6} AKIA{'Z9' * 8}", "0af3" * 9 + " é token: short",
              "secret=aaaaaaaa secret=bbbbbbbb AKIAshort " + "f" * 31]
    texts += [texts[2]] * 4 + [texts[3] + " tail", None, "", " \n\t ", "one", "word " * 30_000]
    rows = [(i, t, "en", SOURCES[i % 7 % 5], len(t or ""), "extra") for i, t in enumerate(texts)]
    return rows + [rows[6], (7, texts[8], None, None, None, None), (None, "a text without an id", "en", "web", 20, "extra")]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, DOCUMENTS).repartition(5).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 4 != 0), int(i % 5 == 0)) for i in range(240)] + [(3, None, None), (None, 1, 1), (10**6, 0, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def empty_folder(spark, folder, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{path}/{name}.parquet")
    return path


def plain_secrets(text):
    """(kind, start, end) of the fixed patterns, by start and then kind."""
    keyed = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(keyed, text, re.I | re.A) if len(m[1]) >= 8]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_secret_digests_match_plain_patterns(spark, folder, rows):
    want = collections.Counter()
    for doc_id, text, *_ in rows:
        found = plain_secrets(text or "")
        spans = ",".join(f"{k}:{a}:{b}" for k, a, b in found)
        want[(doc_id, *[sum(k == kind for k, _, _ in found) for kind in ("assign", "access", "hex")],
              hashlib.sha256(spans.encode()).hexdigest())] += 1
    got = queries.find_document_secrets(spark, folder).collect()
    assert collections.Counter(tuple(r)[:5] for r in got) == want
    assert sum(r["n_assign"] for r in got) == 4 and sum(r["n_access"] + r["n_hex"] for r in got) == 2


def plain_targets(sizes):
    """Targets by sharing again and again what sources at their limit of three times their size leave."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    full = {}
    while True:
        left, open_ = sum(sizes.values()) - sum(full.values()), [s for s in names if s not in full]
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = {s: 3.0 * sizes[s] for s in open_ if share[s] > 3 * sizes[s]}
        if not above:
            return full | share
        full |= above


def test_mix_meets_plain_targets(spark, folder, rows):
    sizes, source_of = collections.Counter(), {}
    for doc_id, text, _, source, *_ in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    targets = plain_targets(sizes)
    got = queries.mix_documents(spark, folder).collect()
    assert len(got) == len(rows)
    assert collections.Counter((r["source_size"], round(r["target"], 3)) for r in got) == collections.Counter(
        (sizes[row[3]], round(targets[row[3]], 3)) for row in rows)
    taken = collections.Counter()
    for r in got:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source_size"]] += r["taken"]
    assert all(abs(taken[sizes[s]] - targets[s]) <= 1 for s in sizes)


def test_shards_hold_every_row_once(spark, folder, rows):
    got = queries.shard_documents(spark, folder).collect()
    raw = [(r[0], (r[1] or "").encode()) for r in rows]
    assert collections.Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == collections.Counter(
        (i, len(b) + 16, zlib.crc32(b)) for i, b in raw)
    slots = collections.defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], queries.SHARDS) and r["law"] == "key"
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and max(slots) < queries.SHARDS
    assert len({(r["doc_id"], r["shard"]) for r in got}) == len({i for i, _ in raw})


@pytest.mark.parametrize("job, parts, kept_out, right", [
    (queries.score_quality, 4, 2, lambda i: i % 4 != 0), (queries.score_toxicity, 3, 1, lambda i: i % 5 == 0)])
def test_scores_hold_out_by_id_and_follow_the_threshold(spark, folder, rows, job, parts, kept_out, right):
    got = job(spark, folder).collect()
    assert len(got) == len(rows)
    for r in got:
        key = "" if r["doc_id"] is None else str(r["doc_id"])
        assert r["held_out"] == (zlib.crc32(key.encode()) % parts == kept_out)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.7)
    unseen = [r["predicted"] == right(r["doc_id"]) for r in got if r["held_out"] and r["doc_id"] is not None and r["doc_id"] < 240]
    assert sum(unseen) >= 0.9 * len(unseen)


def test_repeat_digests_add_up(spark, folder, rows):
    got = collections.defaultdict(list)
    for r in queries.remove_repeated_strings(spark, folder).collect():
        got[r["doc_id"]].append((r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]))
    nothing = hashlib.sha256(b"").hexdigest()
    text = {r[0]: r[1] for r in rows}
    copied = next(i for i, t in text.items() if t == text[2] and i != 2)
    long = next(i for i, t in text.items() if t and t.startswith("word word"))
    assert got[2] == got[copied] == [(len(text[2]), len(text[2]), 1, nothing)]
    assert got[long] == [(150_000, 150_000, 1, nothing)]
    unique = text[9]
    assert got[9] == [(len(unique), 0, 0, hashlib.sha256(unique.encode()).hexdigest())]


def test_a_repeated_key_gives_one_row_of_the_sample(spark):
    texts = spark.createDataFrame([(1, "b"), (1, "a"), (1, None), (2, "c"), (3, "d")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 0), (3, None), (None, 1)], "doc_id long, quality int")
    got = labelled_sample(texts, labels, "quality", F.lit(True), 10).collect()
    assert sorted(map(tuple, got)) == [("", 1), ("c", 0)]


def test_each_stage_keeps_what_it_should(spark, folder, rows):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    kept = {name: stages[name](spark, docs, folder) for name in ("quality", "near_duplicates", "secrets", "mix")}
    assert all(k.columns == docs.columns for k in kept.values())

    good = {r["doc_id"] for r in kept["quality"].collect()}
    labelled = [i in good for i in range(240) if i % 4], [i in good for i in range(240) if i % 4 == 0]
    assert sum(labelled[0]) >= 0.95 * len(labelled[0]) and sum(labelled[1]) <= 0.05 * len(labelled[1])

    single = collections.Counter(r["text"] for r in kept["near_duplicates"].collect())
    text = {r[0]: r[1] for r in rows}
    assert single[text[2]] == 1 and single[text[3]] == 1 and single[text[3] + " tail"] == 0 and single[text[9]] == 1

    clean = {r["doc_id"]: r for r in kept["secrets"].collect()}
    assert len(clean) == len(text) and not any(plain_secrets(r["text"] or "") for r in clean.values())
    changed = {i for i in text if i != 7 and clean[i]["text"] != text[i]}
    assert changed == {i for i in text if i != 7 and plain_secrets(text[i] or "")}
    assert all(clean[i]["n_chars"] == len(clean[i]["text"]) for i in changed)

    times = collections.Counter(r["doc_id"] for r in kept["mix"].collect())
    assert max(times.values()) <= 6 and set(times) <= set(text)


def test_the_pipeline_runs_whole_and_on_empty_tables(spark, folder, empty_folder):
    pieces = corpus_pipeline.run(spark, folder)
    assert pieces.count() > 0 and pieces.agg(F.max("length")).first()[0] <= 4096
    assert corpus_pipeline.run(spark, empty_folder).count() == 0
    for job in (queries.score_quality, queries.score_toxicity, queries.mix_documents, queries.find_document_secrets,
                queries.shard_documents, queries.pack_corpus):
        assert job(spark, empty_folder).count() == 0
