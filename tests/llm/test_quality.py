import random

import numpy as np

from footfall.llm import quality

SCHEMA = "doc_id long, text string, score string"


def texts(rng, n):
    """Prose and noise made up for the test; a bad text starts with a good passage."""
    words = ["stone", "river", "walks", "the", "a", "bright", "house", "of", "under"]
    rows = []
    for i in range(n):
        prose = ". ".join(" ".join(rng.choices(words, k=rng.randint(5, 12))).capitalize() for _ in range(rng.randint(2, 30))) + "."
        noise = " | ".join(rng.choices(words, k=rng.randint(60, 400)))
        rows.append((i, prose if i % 2 else prose[:200] + "\n" + noise, i % 2))
    return rows


def test_held_out_accuracy(spark):
    rows = texts(random.Random(1), 500)
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in rows], SCHEMA)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 400] + [(450, None), (None, 1), (9999, 1)], "doc_id long, label int")
    model = quality.train(docs, labels)
    scored = {r.doc_id: r.score for r in quality.score(docs, model).collect()}
    assert np.mean([(scored[i] >= 0.5) == y for i, _, y in rows if i >= 400]) >= 0.95
    kept = quality.keep_good(docs, model)
    assert kept.columns == docs.columns and {r.score for r in kept.collect()} == {"clash"}


def test_odd_texts_are_scored(spark):
    odd = [(1, None, None), (1, None, None), (2, "", None), (None, "word " * 100_000, None), (3, "é", None)]
    df = spark.createDataFrame(odd, SCHEMA)
    model = quality.train(df, spark.createDataFrame([], "doc_id long, label int"))
    scores = [r.score for r in quality.score(df, model).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    assert quality.score(df.limit(0), model).count() == 0


def test_gradients_match_differences():
    rng = np.random.default_rng(3)
    x, starts, y = rng.random((7, quality.FEATURES)), np.array([0, 3, 4]), np.array([1.0, 0.0, 1.0])
    model = quality.fit([], np.empty(0))

    def loss():
        p = model.forward(x, starts)["score"]
        return -(y * np.log(p) + (1 - y) * np.log(1 - p)).mean()

    for name, slope in model.gradients(x, starts, y).items():
        place = tuple(0 for _ in np.shape(slope))
        before = model.weights[name].copy()
        sides = []
        for step in (1e-5, -1e-5):
            model.weights[name] = before.copy()
            model.weights[name][place] += step
            sides.append(loss())
        model.weights[name] = before
        assert abs((sides[0] - sides[1]) / 2e-5 - slope[place]) < 1e-6, name
