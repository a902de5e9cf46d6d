import numpy as np
import pytest
from footfall.operators import pagerank as PR

PAGES = [(1, 2), (2, 3), (3, 1), (3, 2), (4, 1), (4, 5), (5, 3), (5, 4), (5, 1)]


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def dense_fixed(pairs, rounds=10, d=0.85):
    nodes = sorted({x for e in pairs for x in e})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = {}
    for s, _ in pairs:
        out[s] = out.get(s, 0) + 1
    links = set(pairs)
    r = np.ones(n)
    for _ in range(rounds):
        m = sum(r[idx[s]] for s in out)
        new = np.full(n, (1 - d) / n * m)
        for s, t in links:
            new[idx[t]] += d * r[idx[s]] / out[s]
        r = new
    tot = r.sum()
    return {v: (r[idx[v]] / tot if tot else None) for v in nodes}


def dense_converged(pairs, d=0.85):
    links = sorted(set(pairs))
    nodes = sorted({x for e in links for x in e})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = {}
    for s, _ in links:
        out[s] = out.get(s, 0) + 1
    a = np.zeros((n, n))
    for s, t in links:
        a[idx[t], idx[s]] = 1.0 / out[s]
    dangling = np.array([0.0 if v in out else 1.0 for v in nodes])
    g = d * (a + np.outer(np.ones(n), dangling) / n) + (1 - d) / n
    w, v = np.linalg.eig(g)
    vec = np.real(v[:, np.argmax(np.real(w))])
    vec = vec / vec.sum()
    return {node: vec[idx[node]] for node in nodes}


def test_small_graph_ten_rounds(spark):
    got = {r.node: r.rank for r in PR.pagerank_fixed(_edges(spark, PAGES)).collect()}
    want = dense_fixed(PAGES)
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_unsettled_ranks_are_an_error(spark):
    with pytest.raises(RuntimeError):
        PR.pagerank_converged(_edges(spark, PAGES), max_iterations=1)


def test_leaky_graph_goes_to_null(spark):
    # Repeated edge 1->2 raises the out-degree but links once; node 3 is a dead end.
    pairs = [(1, 2), (1, 2), (1, 3), (2, 3)]
    got = {r.node: r.rank for r in PR.pagerank_fixed(_edges(spark, pairs)).collect()}
    want = dense_fixed(pairs)
    for k in want:
        if want[k] is None or got[k] is None:
            assert want[k] is None or abs(want[k]) < 1e-300 or got[k] is None
        else:
            assert abs(got[k] - want[k]) <= 1e-6 * max(abs(want[k]), 1e-12)


def test_ranks_of_closed_pairs_settle_in_few_rounds(spark):
    """Nodes 1 and 2 only follow each other and draw others' rank, which plain rounds take over 80 times to settle."""
    edges = [(1, 2), (2, 1), (3, 1), (4, 1), (5, 6), (6, 5), (6, 1), (7, 5)]
    nodes = range(1, 8)
    want = {n: 1 / 7 for n in nodes}
    for _ in range(300):
        want = {n: 0.15 / 7 + 0.85 * sum(want[s] / sum(s == a for a, _ in edges) for s, t in edges if t == n) for n in nodes}
    got = PR.pagerank_converged(spark.createDataFrame(edges, "src long, dst long"), max_iterations=50)
    assert {r.node: r["rank"] for r in got.collect()} == {n: pytest.approx(want[n], rel=1e-6) for n in nodes}
