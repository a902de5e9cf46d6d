import math

import numpy as np
import pytest

from footfall.llm import graph_search, top_k

SCHEMA = "vec_id long, embedding array<float>, rank string, score string"
INF, NAN = float("inf"), float("nan")


def table(spark, vectors):
    """Vectors by id, then odd rows that take no part, one vector that is shorter and one row twice."""
    rows = [(i, [float(np.float32(c)) for c in v], "clash", None) for i, v in vectors.items()]
    odd = [(900, None), (901, [1.0, None]), (902, [NAN, 1.0]), (903, [INF, 1.0]), (904, []), (None, [9.0, 9.0])]
    return spark.createDataFrame([*rows, rows[0], *((i, v, None, None) for i, v in odd)], SCHEMA).repartition(3)


def clusters(rng, n, dims=8):
    centres = rng.normal(0, 0.3, (6, dims))
    x = centres[rng.integers(0, 6, n)] + rng.normal(0, 0.1, (n, dims))
    x[n // 2:n // 2 + n // 4] = x[n // 2]  # a common vector
    return dict(enumerate(np.float32(x).astype(float))) | {n: np.array([0.5, -0.25])}


@pytest.mark.parametrize("long", [{}, {40: [3e5, -7e5], 41: [4e5] * 8, 43: [1e12, 1.0]}], ids=["short", "some long"])
def test_products_match_brute_force(spark, monkeypatch, long):
    vectors = clusters(np.random.default_rng(1), 400) | {i: np.float32(v).astype(float) for i, v in long.items()}
    df = table(spark, vectors)
    codes = {i: [math.floor(256 * c) for c in v] for i, v in vectors.items()}
    want = []
    for q in range(0, 401, 40):
        scores = sorted((-max(-2**63, min(2**63 - 1, sum(a * b for a, b in zip(codes[q], codes[i])))), i) for i in codes if i != q)
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    monkeypatch.setattr(top_k, "CANDIDATE_ROWS", 90)
    monkeypatch.setattr(top_k, "QUERY_ROWS", 4)
    monkeypatch.setattr(top_k, "FIRST_CHUNK", 8)
    got = top_k.largest_products(df.filter("vec_id % 40 = 0"), df)
    assert sorted(map(tuple, got.collect())) == want


def test_few_candidates_and_no_rows(spark):
    df = table(spark, {1: [0.5, 0.5], 2: [0.0, 0.0], 3: [-0.5, 0.1]})
    got = sorted(map(tuple, top_k.largest_products(df.filter("vec_id = 1"), df).collect()))
    assert got == [(1, 1, 2, 0), (1, 2, 3, 128 * -128 + 128 * 25)]
    near = sorted(map(tuple, graph_search.nearest(df.filter("vec_id = 1"), df).collect()))
    assert [r[:3] for r in near] == [(1, 1, 3)]  # a zero vector takes no part
    for search in (top_k.largest_products, graph_search.nearest):
        assert search(df.limit(0), df).count() == 0 and search(df.limit(0), df.limit(0)).count() == 0


def test_recall_and_exact_distances(spark, monkeypatch):
    monkeypatch.setattr(graph_search, "SHARD_ROWS", 700)
    vectors = clusters(np.random.default_rng(2), 2000)
    df = table(spark, vectors)
    x = np.array([np.pad(v, (0, 8 - len(v))) for v in vectors.values()])
    got = graph_search.nearest(df.filter("vec_id % 50 = 0"), df).collect()
    hits = 0
    for q in range(0, 2001, 50):
        far = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11)) and q not in {r.vec_id for r in own}
        assert all(abs(r.score - far[r.vec_id]) < 1e-12 for r in own)
        assert [(r.score, r.vec_id) for r in own] == sorted((r.score, r.vec_id) for r in own)
        best = sorted((d, i) for i, d in enumerate(far) if i != q)[:10]
        hits += len({i for _, i in best} & {r.vec_id for r in own})
    assert hits / 410 >= 0.95
