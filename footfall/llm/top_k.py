"""Exact search for the largest inner products, with most candidates ruled out by pivots.

With one more component that fills every candidate up to the greatest length, the largest
inner product is the smallest distance.  Distances of all vectors to a fixed set of pivots are
computed once.  By the triangle inequality, each pivot bounds a query's distance to each
candidate from below; candidates are scored in the order of their best bound, until no bound
left can reach the k-th score found.
"""

from __future__ import annotations

from heapq import nlargest
from operator import mul

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.vector_blocks import in_blocks, meet, padded, ranked, usable
from footfall.session import checkpoint_dir

K = 5
SCALE = 256
PIVOTS = 24
QUERY_ROWS = 4096
CANDIDATE_ROWS = 8192
FIRST_CHUNK = 256
#: Sums of squares up to here are exact in double precision.
EXACT = 2.0**52
LONGEST = (1 << 63) - 1


def largest_products(queries: DataFrame, vectors: DataFrame, k: int = K, scale: int = SCALE) -> DataFrame:
    """The ``k`` vectors with the largest integer inner product for every query, without its own row.

    Both tables have vec_id and embedding; a component x counts as floor(scale * x).  Null
    vectors, and those with null or non-finite components, take no part.  A shorter vector
    counts as ending in zeros, and rows repeated under one vec_id count once.  The few vectors
    so long that their square exceeds 2**52 would blur all bounds; their products are taken in
    full, as exact integers, and one beyond a long integer counts as the last of these.  Returns
    query_id, rank from 1, vec_id and score; ties go to the smaller vec_id.
    """
    checkpoint_dir(vectors.sparkSession)
    all_given, all_asked = _whole_numbers(vectors, scale).checkpoint(), _whole_numbers(queries, scale).checkpoint()
    given, asked = (t.filter(F.col("_square") <= EXACT) for t in (all_given, all_asked))
    most = given.agg(F.max("_square")).first()[0] or 0.0
    chosen = [r.embedding for r in given.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()]
    pivots = np.zeros((len(chosen), max(map(len, chosen), default=1)))
    for row, pivot in zip(pivots, chosen):
        row[:len(pivot)] = pivot
    lift = np.sqrt(np.maximum(0, most - (pivots**2).sum(axis=1)))

    def to_pivots(x: np.ndarray, own_lift: np.ndarray) -> np.ndarray:
        wide = max(x.shape[1], pivots.shape[1])
        products = padded(x, wide) @ padded(pivots, wide).T + np.outer(own_lift, lift)
        return np.sqrt(np.maximum(0, (x**2).sum(axis=1)[:, None] + own_lift[:, None] ** 2 + most - 2 * products))

    def block(lifted: bool):
        def make(ids: np.ndarray, x: np.ndarray) -> dict[str, bytes]:
            own = np.sqrt(np.maximum(0, most - (x**2).sum(axis=1))) if lifted else np.zeros(len(x))
            return {"ids": ids.tobytes(), "vectors": x.tobytes(), "to_pivots": to_pivots(x, own).tobytes()}
        return make

    def search(asked: pd.Series, given: pd.Series) -> pd.DataFrame:
        (query_ids, q, q_far), (ids, x, x_far) = _open(asked, "vectors", "to_pivots"), _open(given, "vectors", "to_pivots")
        wide = max(q.shape[1], x.shape[1])
        q, x, found = padded(q, wide), padded(x, wide), []
        for query_id, vector, far in zip(query_ids, q, q_far):
            nearest = np.abs(x_far - far).max(axis=1) if len(far) else np.zeros(len(x))
            length = vector @ vector + most
            bound = (length - nearest**2) / 2 + 1e-9 * length + 1e-6  # no product is above this, rounding included
            bound[ids == query_id] = -np.inf
            found.append(_first(query_id, vector, ids, x, bound, k))
        return pd.concat(found)

    found = meet(in_blocks(asked, QUERY_ROWS, "queries", block(False)), in_blocks(given, CANDIDATE_ROWS, "candidates", block(True)), search, "long")
    plain = lambda ids, x: {"ids": ids.tobytes(), "vectors": x.tobytes()}
    far = F.col("_square") > EXACT
    for some_asked, some_given in ((all_asked, all_given.filter(far)), (all_asked.filter(far), given)):
        if not some_asked.isEmpty() and not some_given.isEmpty():
            found = found.unionByName(meet(in_blocks(some_asked, QUERY_ROWS, "queries", plain), in_blocks(some_given, CANDIDATE_ROWS, "candidates", plain),
                                           lambda a, b: _all_products(a, b, k), "long"))
    return ranked(found, k, F.desc("score"))


def _first(query_id: int, vector: np.ndarray, ids: np.ndarray, x: np.ndarray, bound: np.ndarray, k: int) -> pd.DataFrame:
    """Score candidates by falling bound until the next bound is below the k-th score."""
    order = np.argsort(-bound)
    order = order[:np.count_nonzero(bound > -np.inf)]
    best, scores, at, size = np.empty(0, np.int64), np.empty(0), 0, FIRST_CHUNK
    while at < len(order) and (len(best) < k or bound[order[at]] >= scores[-1]):
        chunk = order[at:at + size]
        best, scores = np.r_[best, ids[chunk]], np.r_[scores, x[chunk] @ vector]
        keep = np.lexsort((best, -scores))[:k]
        best, scores, at, size = best[keep], scores[keep], at + size, 2 * size
    return pd.DataFrame({"query_id": query_id, "vec_id": best, "score": scores.astype(np.int64)})


def _whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    whole = usable(vectors).withColumn("embedding", F.transform("embedding", lambda x: F.rint(F.floor(x * scale)).cast("double")))
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    return whole.withColumn("_square", square)


def _all_products(asked: pd.Series, given: pd.Series, k: int) -> pd.DataFrame:
    """The ``k`` largest products of every query with all candidates of a block, in integers of any size."""
    (query_ids, q), (ids, x) = _open(asked, "vectors"), _open(given, "vectors")
    wide = max(q.shape[1], x.shape[1])
    whole = [[int(c) for c in row] for row in padded(x, wide)]
    found = []
    for query_id, vector in zip(query_ids.tolist(), padded(q, wide)):
        vector = [int(c) for c in vector]
        scored = ((max(-LONGEST - 1, min(LONGEST, sum(map(mul, row, vector)))), -i) for i, row in zip(ids.tolist(), whole) if i != query_id)
        found += [(query_id, -i, score) for score, i in nlargest(k, scored)]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def _open(block: pd.Series, *columns: str) -> tuple[np.ndarray, ...]:
    ids = np.frombuffer(block["ids"], np.int64)
    return ids, *(np.frombuffer(block[c], np.float64).reshape(len(ids), -1) for c in columns)
