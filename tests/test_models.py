import numpy as np
import pytest
from footfall.operators import neighbours as N
from footfall.operators import similarity as S

RATINGS = [(1, 11, 4.0), (1, 12, 1.5), (1, 14, 3.0), (2, 11, 3.5), (2, 12, 2.0), (2, 13, 4.5), (3, 12, 5.0), (3, 13, 1.0),
           (3, 14, 2.0), (3, 15, 3.5), (4, 11, 1.0), (4, 14, 4.5), (4, 15, 2.5), (5, 13, 3.0), (5, 15, 5.0), (5, 16, 2.0),
           (6, 11, 2.5), (6, 12, 4.0), (6, 14, 1.0), (6, 16, 4.5)]


def prefs(spark):
    return spark.createDataFrame(RATINGS, "user_id bigint, item_id bigint, rating double")


def by_user():
    out = {}
    for u, i, r in RATINGS:
        out.setdefault(u, {})[i] = r
    return out


def plain_similarity(method, a, b):
    both = sorted(a.keys() & b.keys())
    x, y = (np.array([p[i] for i in both]) for p in (a, b))
    if method == "pearson":
        return np.corrcoef(x, y)[0, 1] if len(both) > 1 and x.std() and y.std() else None
    return {"euclidean": 1 / (1 + np.sqrt(((x - y) ** 2).mean())), "cosine": x @ y / np.sqrt((x @ x) * (y @ y)),
            "tanimoto": len(both) / len(a.keys() | b.keys()), "cityblock": 1 / (1 + len(a.keys() ^ b.keys()))}[method]


def test_similarities_match_plain_formulas(spark):
    users = by_user()
    for method in ("pearson", "euclidean", "cosine", "tanimoto", "cityblock"):
        want = {(a, b): plain_similarity(method, users[a], users[b]) for a in users for b in users if a < b and users[a].keys() & users[b].keys()}
        got = {(r.a, r.b): r.similarity for r in S.similarity(prefs(spark), method, "user").collect()}
        assert set(got) == {k for k, v in want.items() if v is not None}, method
        assert all(abs(v - want[k]) < 1e-9 for k, v in got.items()), method


def test_cityblock_of_chosen_pairs(spark):
    users, chosen = by_user(), [(5, 1), (2, 3), (1, 99), (4, 4)]
    got = {(r.a, r.b): (r.overlap, r.similarity) for r in S.similarity(
        prefs(spark), "cityblock", "user", spark.createDataFrame(chosen, "a bigint, b bigint")).collect()}
    assert got[1, 5] == (0, 1 / (1 + len(users[1]) + len(users[5]))) and got[2, 3][0] == 2
    assert all(got[p][0] > 0 for p in got if p != (1, 5)) and (1, 99) not in got


def test_ranking_tells_close_scores_apart(spark):
    rows = [(1, 7, 1 / 40002), (1, 9, 1 / 40001), (1, 8, 1 / 40001 * (1 + 1e-15)), (1, 5, 0.0), (1, 6, -2.0)]
    got = N.top_n(spark.createDataFrame(rows, "u bigint, i bigint, s double"), "u", "i", "s", 4).orderBy("rank").collect()
    assert [r.i for r in got] == [8, 9, 7, 5]


def plain_clusters(pairs, users, count, linkage):
    """Merge the best pair of clusters at a time."""
    pairs = pairs | {(b, a): s for (a, b), s in pairs.items()}
    found = {u: {u} for u in users}
    while len(found) > count:
        close = []
        for x in found:
            for y in found:
                if x < y and (defined := [pairs[u, v] for u in found[x] for v in found[y] if (u, v) in pairs]):
                    close.append((-(min if linkage == "complete" else max)(defined), x, y))
        if not close:
            break
        _, x, y = min(close)
        found[x] |= found.pop(y)
    return sorted(map(sorted, found.values()))
