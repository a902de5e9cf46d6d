"""Pairs measured in blocks: the same results however entities are dealt, and no pair is shuffled unfinished."""

import random

import numpy as np
import pytest

from footfall.operators import neighbours as N
from footfall.operators import pairs as P
from footfall.operators import similarity as S


@pytest.fixture(params=[1, 6])
def views(request, spark, monkeypatch):
    """Made-up preferences, which one group holds or several; item 1 is common."""
    dice = random.Random(3)
    sets = {user: {1} | {dice.randint(1, 40) for _ in range(dice.randint(0, 9))} for user in range(60)} | {60: {99}, 61: {98}}
    rows = [(user, item, float(dice.randint(1, 5))) for user, items in sets.items() for item in items]
    monkeypatch.setattr(P, "ROWS_PER_GROUP", -(-len(rows) // request.param))
    monkeypatch.setattr(P, "MEETINGS", 500)
    monkeypatch.setattr(P, "FIRST_COMPARED", 4)
    return sets, spark.createDataFrame(rows, "user_id long, item_id long, rating double")


def test_cityblock_neighbours_match_comparing_all(views):
    sets, prefs = views
    want = {(u, rank): (v, 1 / (1 + apart)) for u in sets
            for rank, (apart, v) in enumerate(sorted((len(sets[u] ^ sets[v]), v) for v in sets if v != u)[:3], 1)}
    got = {(r.user_id, r["rank"]): (r.neighbour_id, r.similarity) for r in N.cityblock_nearest(prefs, 3).collect()}
    assert got == want


@pytest.mark.parametrize("method", S.METHODS)
def test_nearest_by_a_similarity_are_the_best_of_all_pairs(views, method):
    _, prefs = views
    rows = lambda df: {(r.user_id, r["rank"]): (r.neighbour_id, pytest.approx(r.similarity)) for r in df.collect()}
    assert rows(N.most_similar(prefs, method, 2)) == rows(N.nearest_neighbours(S.similarity(prefs, method, "user"), 2))


def test_overlaps_of_all_pairs(views):
    sets, prefs = views
    want = {(u, v): len(sets[u] & sets[v]) for u in sets for v in sets if u < v and sets[u] & sets[v]}
    rows = S.similarity(prefs, "tanimoto", "user").collect()
    assert {(r.a, r.b): r.overlap for r in rows} == want and len(rows) == len(want)


@pytest.mark.parametrize("method", S.METHODS)
def test_pairs_are_not_shuffled(views, capsys, method):
    S.similarity(views[1], method, "user").explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and "hashpartitioning(a" not in plan


def test_search_for_the_nearest_compares_few_pairs(monkeypatch):
    """Everyone has key 0, so all pairs share one, but most can't be among the nearest."""
    dice, users, compared = np.random.default_rng(3), 2000, []
    rows = np.unique(np.r_[np.c_[np.arange(users), np.zeros(users, int)],
                           np.c_[dice.integers(0, users, 10 * users), dice.integers(1, 3000, 10 * users)]], axis=0)
    group, shared = P.Group(rows[:, 0], rows[:, 1], np.ones(len(rows))), P.Nearby._shared
    monkeypatch.setattr(P.Nearby, "_shared", lambda self, a, b, has: compared.append(len(b)) or shared(self, a, b, has))
    found = sum(len(a) for a, _, _ in P.Nearby(group, 2).search(group))
    assert found == 2 * users and sum(compared) < users * users / 20


def test_search_by_ratings_ends_once_others_agree_fully(monkeypatch):
    """Everyone rated item 0 and many gave it the same made-up rating, so the first of them are the nearest."""
    dice, users = np.random.default_rng(5), 3000
    rating, met, places = dice.integers(1, 6, users).astype(float), [], P.expand
    group = P.Group(np.arange(users), np.zeros(users, int), rating)
    monkeypatch.setattr(P, "in_groups", lambda prefs, entity, key, found, *rest: list(found(group, group)))
    monkeypatch.setattr(P, "expand", lambda first, length: met.append(length.sum()) or places(first, length))
    a, b, value = (np.concatenate(c) for c in zip(*(part[:3] for part in S.nearest(None, "euclidean", 2))))
    pairs = sorted(zip(a, -value, b))
    want = {u: [v for v in np.flatnonzero(rating == rating[u])[:3] if v != u][:2] for u in range(users)}
    assert {u: [v for x, _, v in pairs if x == u][:2] for u in range(0, users, 100)} == {u: want[u] for u in range(0, users, 100)}
    assert sum(met) < users * users / 5
