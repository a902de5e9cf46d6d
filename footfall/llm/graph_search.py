"""Approximate nearest neighbours over robustly pruned directed graphs, one for each shard.

A vector enters its shard's graph by a greedy search for itself: the vectors that it meets are
proposed as neighbours, nearest first, and one is passed over if an accepted neighbour is
nearer to it, by a relaxed factor, than the new vector is.  That keeps a few edges in every
direction.  Queries walk the graph of every shard with a beam of the best vectors so far.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.vector_blocks import in_blocks, meet, padded, ranked, usable
from footfall.session import checkpoint_dir

K = 10
SHARD_ROWS = 4096
QUERY_ROWS = 4096
DEGREE = 32
BUILD_BEAM = 48
QUERY_BEAM = 96
RELAX = 1.2
BATCH = 256


def nearest(queries: DataFrame, vectors: DataFrame, k: int = K) -> DataFrame:
    """About the ``k`` vectors nearest to every query by Euclidean distance, without its own row.

    Both tables have vec_id and embedding.  Null and zero vectors, and those with null or
    non-finite components, take no part.  A shorter vector counts as ending in zeros, and rows
    repeated under one vec_id count once.  Every vector is indexed; equal vectors of a shard
    share a place in its graph and are all found there.  Returns query_id, rank from 1, vec_id
    and score, the exact distance; ties go to the smaller vec_id.
    """
    checkpoint_dir(vectors.sparkSession)
    nonzero = F.exists("embedding", lambda x: x != 0)
    asked, given = (usable(v).filter(nonzero) for v in (queries, vectors))
    shards, count = in_blocks(given.checkpoint(), SHARD_ROWS, "candidates", shard)
    plain = lambda ids, x: {"ids": ids.tobytes(), "vectors": x.tobytes()}
    found = meet(in_blocks(asked.checkpoint(), QUERY_ROWS, "queries", plain), (shards.checkpoint(), count),
                 lambda q, s: search_shard(q, s, k), "double")
    return ranked(found, k, F.asc("score"))


def shard(ids: np.ndarray, vectors: np.ndarray) -> dict[str, bytes]:
    """A shard's index: its distinct vectors, their graph, and the ids that share each vector."""
    distinct, place = np.unique(vectors, axis=0, return_inverse=True) if len(ids) else (vectors, ids)
    graph, entry = build_graph(distinct)
    return {"ids": ids.tobytes(), "place": place.astype(np.int32).tobytes(), "vectors": distinct.tobytes(),
            "graph": graph.tobytes(), "entry": np.int32(entry).tobytes()}


def search_shard(queries: pd.Series, index: pd.Series, k: int) -> pd.DataFrame:
    """The best ``k`` of one shard for each query of a block."""
    query_ids, ids = (np.frombuffer(x["ids"], np.int64) for x in (queries, index))
    place = np.frombuffer(index["place"], np.int32)
    q = np.frombuffer(queries["vectors"]).reshape(len(query_ids), -1)
    x = np.frombuffer(index["vectors"]).reshape(place.max() + 1, -1)
    wide = max(q.shape[1], x.shape[1])
    q, x = padded(q, wide), padded(x, wide)
    graph, entry = np.frombuffer(index["graph"], np.int32).reshape(len(x), -1), np.frombuffer(index["entry"], np.int32)[0]
    by_place = np.argsort(place, kind="stable")  # ids ascend, so a vector's ids do too
    start = np.searchsorted(place[by_place], np.arange(len(x) + 1))
    found = []
    for at in range(0, len(q), BATCH):
        nodes, _ = beam_search(x, graph, entry, q[at:at + BATCH], QUERY_BEAM)
        for query_id, vector, own in zip(query_ids[at:at + BATCH], q[at:at + BATCH], nodes):
            own = own[own >= 0]
            far = np.sqrt(((x[own] - vector) ** 2).sum(axis=1))
            members = [by_place[start[n]:min(start[n + 1], start[n] + k + 1)] for n in own]
            rows = pd.DataFrame({"query_id": query_id, "vec_id": ids[np.concatenate(members)], "score": np.repeat(far, [len(m) for m in members])})
            found.append(rows[rows["vec_id"] != query_id].sort_values(["score", "vec_id"]).head(k))
    return pd.concat(found)


def build_graph(x: np.ndarray) -> tuple[np.ndarray, int]:
    """Neighbours of every vector, -1 where there are fewer, and the vector at which searches enter."""
    n = len(x)
    graph = np.full((n, DEGREE), -1, np.int32)
    if not n:
        return graph, 0
    x = x.astype(np.float32)
    entry = int(((x - x.mean(axis=0)) ** 2).sum(axis=1).argmin())
    order = np.random.default_rng(0).permutation(n)
    order = np.r_[entry, order[order != entry]]
    for relax in (1.0, RELAX):
        at = 1
        while at < n:
            new = order[at:at + min(at, BATCH)] if relax == 1.0 else order[at:at + BATCH]
            at += len(new)
            met, far = beam_search(x, graph, entry, x[new], BUILD_BEAM)
            met, far = np.c_[met, graph[new]], np.c_[far, _distances(x, x[new], graph[new])]
            far[met == new[:, None]] = np.inf
            graph[new] = prune(x, met, far, relax)
            _link_back(x, graph, new, relax)
    return graph, entry


def beam_search(x: np.ndarray, graph: np.ndarray, entry: int, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Walk the graph towards all queries at once; returns the nearest vectors met and their squared distances."""
    rows = np.arange(len(queries))
    nodes = np.full((len(queries), width), -1, np.int32)
    far = np.full((len(queries), width), np.inf)
    nodes[:, 0], far[:, 0] = entry, ((queries - x[entry]) ** 2).sum(axis=1)
    walked = np.zeros((len(queries), width), bool)
    seen = np.zeros((len(queries), len(x) + 1), bool)  # the last column takes the missing neighbours
    seen[:, [entry, -1]] = True
    while True:
        open_far = np.where(walked, np.inf, far)
        step = open_far.argmin(axis=1)
        active = rows[np.isfinite(open_far[rows, step])]
        if not len(active):
            return nodes, far
        walked[active, step[active]] = True
        met = graph[nodes[active, step[active]]]
        fresh = ~seen[active[:, None], met]
        seen[active[:, None], met] = True
        new_far = np.where(fresh, _distances(x, queries[active], met), np.inf)
        all_far = np.c_[far[active], new_far]
        best = np.argsort(all_far, axis=1, kind="stable")[:, :width]
        far[active] = np.take_along_axis(all_far, best, axis=1)
        nodes[active] = np.where(np.isfinite(far[active]), np.take_along_axis(np.c_[nodes[active], met], best, axis=1), -1)
        walked[active] = np.take_along_axis(np.c_[walked[active], np.zeros_like(fresh)], best, axis=1)


def prune(x: np.ndarray, met: np.ndarray, far: np.ndarray, relax: float) -> np.ndarray:
    """Up to DEGREE diverse neighbours out of each row's candidates; far holds squared distances."""
    order = np.argsort(far, axis=1, kind="stable")
    met, far = np.take_along_axis(met, order, axis=1), np.take_along_axis(far, order, axis=1)
    left = np.isfinite(far) & (met >= 0)
    own = x[met]
    square = (own**2).sum(axis=2)
    between = square[:, :, None] + square[:, None, :] - 2 * own @ own.transpose(0, 2, 1)
    chosen, rows = np.full((len(met), DEGREE), -1, np.int32), np.arange(len(met))
    for place in range(DEGREE):
        pick = left.argmax(axis=1)
        some = left[rows, pick]
        if not some.any():
            break
        chosen[some, place] = met[rows, pick][some]
        left &= ~((relax**2 * between[rows, pick] <= far) | (met == met[rows, pick][:, None]))
        left[rows, pick] = False
    return chosen


def _link_back(x: np.ndarray, graph: np.ndarray, new: np.ndarray, relax: float) -> None:
    """Propose new vectors to their neighbours and prune those neighbours' edges anew."""
    to, source = graph[new].ravel(), np.repeat(new, DEGREE)
    order = np.argsort(to, kind="stable")
    to, source = to[order], source[order]
    to, source = to[to >= 0], source[to >= 0]
    if not len(to):
        return
    targets, first, count = np.unique(to, return_index=True, return_counts=True)
    incoming = np.full((len(targets), count.max()), -1, np.int32)
    incoming[np.repeat(np.arange(len(targets)), count), np.arange(len(to)) - np.repeat(first, count)] = source
    for at in range(0, len(targets), BATCH):
        own = targets[at:at + BATCH]
        met = np.c_[graph[own], incoming[at:at + BATCH]]
        graph[own] = prune(x, met, _distances(x, x[own], met), relax)


def _distances(x: np.ndarray, points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances of each point to its row of vectors; infinite for missing ones."""
    apart = x[others] - points[:, None, :]
    return np.where(others >= 0, np.einsum("ijk,ijk->ij", apart, apart), np.inf)
