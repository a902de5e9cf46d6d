import random
from collections import defaultdict

import pytest

from footfall.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string"


def plain_targets(sizes, weights=(1, 2, 3), most=3):
    """Share by weight, hold sources at their most, share the excess again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, full = {}, set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        free = sum(weight[s] for s in order if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / free for s in order}
        above = {s for s in order if s not in full and target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


def rows_of(rng, n):
    sources = [None, "a", "Z", "ä", "b", "c", "tiny"]
    return [(i, None if i % 17 == 0 else " ".join(["wörd"] * rng.randint(0, 30)) + rng.choice(["", "\n", "\t x"]),
             "tiny" if i == 3 else rng.choice([*sources[:6], "a", "a", "a"]), "clash") for i in range(n)]


def test_taken_words_meet_targets(spark):
    rows = rows_of(random.Random(2), 500)
    df = spark.createDataFrame(rows, SCHEMA)
    got = mixing.taken_words(df).collect()
    assert sorted(r.doc_id for r in got) == list(range(500))
    sizes, taken, source = defaultdict(int), defaultdict(int), {r[0]: r[2] for r in rows}
    for r in got:
        text = rows[r.doc_id][1]
        assert r.size == len((text or "").encode().split())
        assert 0 <= r.taken <= 3 * r.size
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
    targets = plain_targets(sizes)
    for r in got:
        assert r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(targets[source[r.doc_id]])
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    assert sorted(mixing.taken_words(df.repartition(5)).collect()) == sorted(got)


def test_mix_repeats_whole_documents(spark):
    df = spark.createDataFrame(rows_of(random.Random(6), 400), SCHEMA)
    want = {r.doc_id: r.taken / r.size for r in mixing.taken_words(df).collect() if r.size}
    mixed = mixing.mix(df)
    assert mixed.columns == df.columns
    copies = defaultdict(int)
    for r in mixed.collect():
        copies[r.doc_id] += 1
    assert all(abs(copies[d] - share) <= 0.5 for d, share in want.items())
    assert len(set(copies.values())) > 1


def test_odd_rows(spark):
    same = [(1, "a b", "s", None)] * 3 + [(None, None, None, None), (None, "x y z", None, None)]
    got = mixing.taken_words(spark.createDataFrame(same, SCHEMA)).collect()
    assert len(got) == 5 and len({r.taken for r in got if r.doc_id == 1}) == 1
    for rows in ([], [(1, None, "s", None)], [(1, "", None, None)]):
        df = spark.createDataFrame(rows, SCHEMA)
        assert [r.taken for r in mixing.taken_words(df).collect()] == [0] * len(rows)
        assert mixing.mix(df).count() <= len(rows)
