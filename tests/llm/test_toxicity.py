"""Toxicity by nearest examples: the index against plain cosines, and accuracy on texts made up for the test."""

import numpy as np

from footfall.llm import toxicity


def test_index_finds_what_comparing_all_examples_finds(monkeypatch):
    monkeypatch.setattr(toxicity, "BLOCK_EXAMPLES", 4)
    rng = np.random.default_rng(3)
    table = np.where(rng.random((90, 30)) < 0.15, rng.integers(1, 4, (90, 30)), 0).astype(float)
    table[5], table[17] = 0, table[16]
    table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)
    index = toxicity.ExampleIndex([(np.flatnonzero(r), r[r > 0]) for r in table], 30)
    for i, row in enumerate(table):
        for k, without in ((1, -1), (7, i), (200, -1)):
            cosine = table @ row
            cosine[without] = 0 if without >= 0 else cosine[without]
            found, near = index.nearest(np.flatnonzero(row), row[row > 0], k, without)
            wanted = np.sort(cosine[cosine > 1e-12])[::-1][:k]
            assert np.allclose(near, wanted) and np.allclose(cosine[found], wanted) and len(set(found)) == len(wanted)


def made_up(count):
    """Texts of random words; every third one has some word that begins like an insult made up for the test."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(count):
        words = ["".join(rng.choice(list("abcdeimnorst"), rng.integers(3, 9))) for _ in range(rng.integers(5, 60))]
        if i % 3 == 0:
            words[i % len(words)], words[0] = "Grobl" + words[1], "knarz!"
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    return rows


def test_held_out_accuracy_and_evidence(spark):
    rows = made_up(600)
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in rows], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 5] + [(1, None), (None, 1)], "doc_id long, label int")
    model = toxicity.train(docs.select("doc_id", "text"), labels)
    got = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    assert docs.columns + ["score", "evidence"] == list(got[0].asDict())
    for i, _, toxic in rows:
        if i % 5 == 0:
            assert (got[i].score >= 0.5) == bool(toxic)
            assert all(e.doc_id % 3 == 0 and e.doc_id % 5 for e in got[i].evidence) and bool(got[i].evidence) == bool(toxic)


def test_odd_texts_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (3, "knarz " * 50_000), (None, "word")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, label int")
    assert [r.score for r in toxicity.score(docs, toxicity.train(docs, none)).collect()] == [0.5] * 5
    clean = spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, label int")
    assert all(r.score < 0.5 for r in toxicity.score(docs, toxicity.train(docs, clean)).collect())
    assert toxicity.score(docs.limit(0), toxicity.train(docs.limit(0), none)).collect() == []
