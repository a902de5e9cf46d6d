"""Ranked search against a plain scorer over small rows that the test makes up."""

import math
import re
from collections import Counter

from footfall.llm import lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def words(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, k):
    bags = [(d, Counter(words(t))) for d, t in docs]
    n, length = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in items:
        scored = []
        for d, b in bags:
            m = 50 + 50 * b.total() * n // max(1, length)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * b[t] // (1000 * b[t] + 20 * m))
                        for t in set(words(text)) if t in b)
            scored += [(-score, d)] if score > 0 else []
        out += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def found(spark, docs, items, k):
    rows = spark.createDataFrame([(d, t, "clash") for d, t in docs], "doc_id long, text string, bag string").repartition(3)
    asked = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, class int")
    return sorted(map(tuple, lexical_search.search(rows, asked, k).collect()))


DOCS = [(i, f"common word{i % 7} {'rare ' * (i % 3)}Été-{i % 5}x" + " filler" * (i % 4)) for i in range(60)]
ODD = [(100, None), (101, ""), (102, "--- \t\x1f"), (103, "RARE rare rare"), (104, "word1 " * 5000), (105, "0 zero"), (106, "[rare]^{word1}`_")]
COPIES = [(200 - i, "common copies rare") for i in range(40)]


def test_same_results_as_a_plain_scorer(spark):
    items = [(1, "Rare word1, common!"), (2, "été 0x 0"), (3, "copies copies"), (4, None), (5, "nowhere"), (6, "rare rare word3"), (7, "filler common")]
    for k in (3, 50):
        assert found(spark, DOCS + ODD + COPIES, items, k) == plain_search(DOCS + ODD + COPIES, items, k)


def test_queries_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 2)
    items = [(1, "rare"), (2, "common word2"), (3, "filler")]
    assert found(spark, DOCS, items, 5) == plain_search(DOCS, items, 5)


def test_empty_tables_and_rows_without_an_id(spark):
    assert found(spark, [], [(1, "rare")], 5) == []
    assert found(spark, DOCS, [], 5) == []
    assert found(spark, [(None, "rare"), (1, "rare"), (2, "x")], [(1, "rare"), (None, "rare")], 5) == plain_search([(1, "rare"), (2, "x")], [(1, "rare")], 5)


def test_repeated_documents_rank_one_by_one(spark):
    rows = [(1, "rare"), (1, "rare"), (2, "x"), (3, "x")]
    assert [r[1:3] for r in found(spark, rows, [(9, "rare")], 5)] == [(1, 1), (2, 1)]
