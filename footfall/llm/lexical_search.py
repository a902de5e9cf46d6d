"""Exact ranked search for a set of queries over all documents, by the terms they share.

A query sees nothing of a document but its terms from the queries' vocabulary and its length
norm.  So documents are reduced to bags of those terms; documents with equal bags and norms form
one class, a class is scored once, and its members take their places by ascending doc_id.
All scores are integers, so results don't depend on the order of sums.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.session import stored

RESULTS = 50
#: One pass over the documents serves at most so many queries, and about so many bytes of their texts.
QUERIES_AT_ONCE, QUERY_BYTES = 256, 1 << 17
#: Terms counted, and cells of a table of documents by terms filled, before their memory is used again.
TERMS_AT_ONCE, CELLS_AT_ONCE = 1 << 21, 1 << 22
#: Sums over fewer terms than this stay below 2**53, so floating point gives them exactly.
EXACT_TERMS = 1 << 16

#: Terms are runs of ASCII letters, digits and anything beyond ASCII; of letters, A to Z are lowered.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a whole UTF-8 text in order, repeats included; a null text has none."""
    return (text or b"").translate(_TERM_BYTES).split()


def search(docs: DataFrame, queries: DataFrame, k: int = RESULTS) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents with a score above 0 for every query.

    ``docs`` has doc_id and text, ``queries`` item_id and text; other columns play no part.  Rows
    without an id are left out, and repeated documents rank one by one.  Of several texts with one
    item_id the least counts.  Null or empty texts, and queries whose terms occur nowhere, have no
    results.  Queries stream through the driver a bounded block at a time.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).filter("doc_id is not null")
    wanted = queries.filter("item_id is not null").groupBy("item_id").agg(F.min("text").cast("binary").alias("text"))
    found = [_search_block(docs, block, k) for block in _blocks(wanted.toLocalIterator())]
    schema = f"item_id {queries.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long"
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)


def _blocks(queries: Iterator) -> Iterator[list[tuple]]:
    """Queries that have terms, in blocks of bounded size; a longer text is a block of its own."""
    block, size = [], 0
    for item, text in queries:
        own = sorted(set(terms(text)))
        if own and block and (len(block) == QUERIES_AT_ONCE or size + len(text) > QUERY_BYTES):
            yield block
            block, size = [], 0
        if own:
            block.append((item, own))
            size += len(text)
    if block:
        yield block


def _search_block(docs: DataFrame, queries: list[tuple], k: int) -> DataFrame:
    """The results of one block of (item_id, distinct terms)."""
    vocabulary = {t: i for i, t in enumerate(sorted({t for _, own in queries for t in own}))}
    bags = stored(term_bags(docs, vocabulary), "term-bags")
    n, length = bags.agg(F.count_if(F.col("terms") > 0), F.coalesce(F.sum("terms"), F.lit(0))).first()
    weights = np.zeros((len(vocabulary), len(queries)))
    holding = document_frequencies(bags, len(vocabulary))
    for column, (_, own) in enumerate(queries):
        for row in (vocabulary[t] for t in own):
            weights[row, column] = math.floor(1000 * math.log((2 * n + 2) / (2 * holding[row] + 1)))
    norm = F.expr(f"50 + (50 * terms * {n}L) div {max(1, length)}L")
    bags = bags.filter(F.length("bag") > 0).select("doc_id", norm.alias("norm"), "bag").withColumn("class", F.xxhash64("norm", "bag"))

    # the hash finds the members of a class, comparing whole bags tells collisions apart
    classes = bags.groupBy("class", "norm", "bag").agg(F.min("doc_id").alias("first"))
    best = _top(score_classes(classes, weights, k), "item", [F.desc("score"), F.asc("first")], k).drop("place")
    best = stored(best, "best-classes")
    winners = bags.join(F.broadcast(best.select("class").distinct()), "class", "left_semi")  # at most k for each query
    members = _top(winners, ["class", "norm", "bag"], [F.asc("doc_id")], k)
    members = members.select("class", "doc_id", F.min("doc_id").over(Window.partitionBy("class", "norm", "bag")).alias("first"))
    ranked = _top(best.join(members, ["class", "first"]), "item", [F.desc("score"), F.asc("doc_id")], k)
    names = docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(queries)], ["item", "item_id"])
    return ranked.join(F.broadcast(names), "item").select("item_id", F.col("place").alias("rank"), "doc_id", "score")


def _top(rows: DataFrame, group: str | list[str], order: list, k: int) -> DataFrame:
    """The first ``k`` rows of each group, with their ``place``."""
    return rows.withColumn("place", F.row_number().over(Window.partitionBy(group).orderBy(*order))).filter(F.col("place") <= k)


def term_bags(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, terms, bag): the number of all terms of a document, and its bag.

    A bag holds a pair of unsigned 32-bit integers, place in the vocabulary and occurrences, for
    each vocabulary term in the document, in ascending order.
    """
    size = len(vocabulary)

    def bags_of(found: list[np.ndarray]) -> list[bytes]:
        key = np.concatenate([ids + i * size for i, ids in enumerate(found)])
        key, count = np.unique(key, return_counts=True)
        pairs = np.stack([key % size, count], axis=1).astype("<u4")
        ends = np.searchsorted(key, np.arange(1, len(found) + 1) * size)
        return [pairs[a:b].tobytes() for a, b in zip([0, *ends], ends)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, bags, found, waiting = [], [], [], 0
            for text in batch.column("text"):
                words = terms(text.as_py())
                ids = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words))
                lengths.append(len(words))
                found.append(ids[ids >= 0])
                waiting += len(words)
                if waiting >= TERMS_AT_ONCE:
                    bags += bags_of(found)
                    found, waiting = [], 0
            bags += bags_of(found) if found else []
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(bags, pa.binary())], ["doc_id", "terms", "bag"])

    return docs.mapInArrow(run, "doc_id long, terms long, bag binary")


def document_frequencies(bags: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each of the ``size`` vocabulary terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch.column("bag").to_pylist()), "<u4")[::2], minlength=size)
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[at])], ["term", "n"])

    out = np.zeros(size, np.int64)
    for term, n in bags.select("bag").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        out[term] = n
    return out


def score_classes(classes: DataFrame, weights: np.ndarray, k: int) -> DataFrame:
    """(item, score, first, class): each partition's ``k`` best classes for every column of ``weights``."""
    size, items = weights.shape

    def scores(bags: list[bytes], norm: np.ndarray) -> np.ndarray:
        pairs = np.frombuffer(b"".join(bags), "<u4").reshape(-1, 2).astype(np.int64)
        row = np.repeat(np.arange(len(bags)), [len(b) // 8 for b in bags])
        value = 1_000_000_000 * pairs[:, 1] // (1000 * pairs[:, 1] + 20 * norm[row])
        total = np.zeros((len(bags), items), np.int64)
        for a in range(0, size, EXACT_TERMS):
            part, width = (pairs[:, 0] >= a) & (pairs[:, 0] < a + EXACT_TERMS), min(EXACT_TERMS, size - a)
            table = np.zeros((len(bags), width))
            table[row[part], pairs[part, 0] - a] = value[part]
            total += (table @ weights[a:a + width]).astype(np.int64)
        return total

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, least = np.empty((0, 4), np.int64), np.ones(items, np.int64)
        for batch in batches:
            bags, norm = batch.column("bag").to_pylist(), batch.column("norm").to_numpy()
            named = np.stack([batch.column("first").to_numpy(), batch.column("class").to_numpy()], axis=1)
            step = max(1, CELLS_AT_ONCE // min(size, EXACT_TERMS))
            for a in range(0, len(bags), step):
                total = scores(bags[a:a + step], norm[a:a + step])
                row, item = np.nonzero(total >= least)
                best = np.concatenate([best, np.column_stack([item, total[row, item], named[a + row]])])
                best = best[np.lexsort((best[:, 2], -best[:, 1], best[:, 0]))]
                starts = np.searchsorted(best[:, 0], np.arange(items + 1))
                place = np.arange(len(best)) - starts[best[:, 0]]
                full = np.diff(starts) >= k
                least[full] = best[starts[:-1][full] + k - 1, 1]
                best = best[place < k]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best.T], ["item", "score", "first", "class"])

    return classes.select("class", "norm", "bag", "first").mapInArrow(run, "item long, score long, first long, class long")
