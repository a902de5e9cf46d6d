"""Vector compression against plain k-means over small vectors that the test makes up."""

import math

import numpy as np
import pytest

from footfall.llm import codebooks


def plain_codes(vectors, parts, entries, rounds):
    """(code, error) of each (id, components), by comparing every part with every entry, in Python's integers."""
    cut = len(vectors[0][1]) // parts
    whole = [[math.floor(256 * x) for x in v] for _, v in vectors]
    pieces = [[w[p * cut:(p + 1) * cut] for p in range(parts)] for w in whole]
    books = [[pieces[i][p] for i in sorted(range(len(vectors)), key=lambda i: vectors[i][0])[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda: [[min(range(len(books[p])), key=lambda e: (far(v[p], books[p][e]), e)) for p in range(parts)] for v in pieces]
    for _ in range(rounds):
        code = nearest()
        for p in range(parts):
            for e in range(len(books[p])):
                own = [v[p] for v, c in zip(pieces, code) if c[p] == e]
                if own:
                    books[p][e] = [sum(x) // len(own) for x in zip(*own)]
    code = nearest()
    return [(c, sum(far(v[p], books[p][c[p]]) for p in range(parts))) for v, c in zip(pieces, code)], books


def vectors(count, scale, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, scale, (9, 8))
    return [(i * 3, (centres[i % 9] + rng.normal(0, scale / 5, 8) * (i % 4)).tolist()) for i in range(count)]


@pytest.mark.parametrize("scale", [0.2, 1e6])
def test_same_codes_as_plain_k_means(spark, monkeypatch, scale):
    monkeypatch.setattr(codebooks, "BLOCK_ROWS", 50)
    rows = vectors(300, scale)
    df = spark.createDataFrame([(i, v, "clash", i % 2) for i, v in rows], "vec_id long, embedding array<double>, rows string, trees int").repartition(3)
    found, books = codebooks.compress(df, parts=4, entries=10)
    wanted, plain_books = plain_codes(rows, 4, 10, 2)
    assert books.tolist() == plain_books
    assert sorted(map(tuple, found.collect())) == [(i, "clash", i % 2, c, e) for (i, _), (c, e) in zip(rows, wanted)]


def test_odd_rows(spark):
    rows = [(1, [0.5, -0.001]), (1, [0.5, -0.001]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [1.0, float("inf")]), (None, [0.5, 0.0]), (6, [1e300, 0.0]), (7, [0.5])]
    found, books = codebooks.compress(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), parts=2, entries=2)
    got = sorted(found.collect(), key=str)
    assert [r.vec_id for r in got] == [1, 1, 6, 7, None]
    assert books.shape == (2, 2, 1)
    assert {tuple(r.code) for r in got if r.vec_id == 1} == {(0, 0)}
    assert max(r.error for r in got) < 2**63


def test_no_usable_vector(spark):
    found, books = codebooks.compress(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    assert found.collect() == [] and books.size == 0


def test_totals_join_nulls_and_stay_in_range(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), (None, 5), (None, 6), ("b", 2**63 - 1), ("b", 9)], "label string, error long")
    assert {(r.label, r.total) for r in codebooks.with_total(rows, "label", "error", "total").collect()} == {("a", 3), (None, 11), ("b", 2**63 - 1)}
