"""SimHash near-duplicates: fingerprint every text, link fingerprints a few bits apart, name the groups.

Links are found with a hierarchical index over the distinct fingerprints.  Its upper nodes are
bit patterns under a mask: two fingerprints at most ``d`` bits apart agree on at least one of
``d + 1`` masks that split the bits, so each node's members can be searched apart from all
others, in whichever task its pattern hashes to.  A node with very many members is factored
again over its remaining bits, as often as it takes.  Inside a node the members are sorted by
Gray rank, runs of neighbours are folded into the bits they share, and a pair of runs is
dropped as a whole once the differences of its shared bits exceed ``d``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from footfall.llm.components import connected_components
from footfall.session import checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
NODE_ROWS = 50_000
FAN_OUT = 8
CHUNK = 1 << 16
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the lower-cased (A-Z only) word shingles of a text, as an unsigned integer.

    Words are separated by ASCII white space and a repeated shingle counts each time.  A text
    of fewer words is one shingle; a null text or one without words gives zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k))))
    total, ones = len(words) - k + 1, np.zeros(64, np.int64)
    while len(h := np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in islice(shingles, CHUNK)), np.uint64)):
        bits = np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        whole = len(bits) // 255 * 255  # sums of 255 rows fit into a byte, which keeps the addition fast
        ones += np.add.reduce(bits[:whole].reshape(-1, 255, 64), axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        ones += bits[whole:].sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Replace the column ``text`` of ``docs`` by ``fingerprint``, a signed long with the 64 bits."""
    kept = [f for f in docs.schema if f.name != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(text)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(found.view(np.int64))],
                                             [*(f.name for f in kept), "fingerprint"])

    return docs.mapInArrow(run, StructType([*kept, StructField("fingerprint", LongType())]))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                          node_rows: int = NODE_ROWS) -> DataFrame:
    """One row per document with its fingerprint and the smallest doc_id of its group.

    Documents belong to one group when a chain of fingerprints, each at most ``max_bits`` from
    the next, joins them.  Repeated rows are returned as often as they came.  A document with a
    null doc_id is grouped like any other; a group of such documents alone has a null
    component_id.  Other columns of ``docs`` are ignored.  Returns doc_id, fingerprint (long)
    and component_id.
    """
    checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs.select("doc_id", "text"), shingle_words=shingle_words).checkpoint()
    return prints.join(group_names(prints, max_bits, node_rows), "fingerprint").select("doc_id", "fingerprint", "component_id")


def group_names(prints: DataFrame, max_bits: int = MAX_BITS, node_rows: int = NODE_ROWS) -> DataFrame:
    """Map every distinct fingerprint of (doc_id, fingerprint) rows to its group and the group's smallest doc_id."""
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("_first")).checkpoint()
    roots = connected_components(near_links(distinct.select("fingerprint"), max_bits, node_rows))
    rooted = (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .select("fingerprint", "_first", F.coalesce("component", "fingerprint").alias("group")))
    names = rooted.groupBy("group").agg(F.min("_first").alias("component_id"))
    return rooted.join(names, "group").select("fingerprint", "group", "component_id")


def keep_first(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one document of every near-duplicate group, the one with the smallest doc_id.

    Columns are unchanged.  Of repeated rows one stays.  Documents without a doc_id stay only
    in groups where no document has one.
    """
    checkpoint_dir(docs.sparkSession)
    # two hashes name a row; rows are then brought together by them once, to be picked and to drop repeats
    key = F.struct(F.xxhash64("doc_id", "text").alias("a"), F.xxhash64("text", F.lit("row"), "doc_id").alias("b"))
    prints = fingerprints(docs.select("doc_id", key.alias("key"), "text"), shingle_words=shingle_words).checkpoint()
    firsts = (prints.join(group_names(prints, max_bits), "fingerprint")
              .filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
              .groupBy("group").agg(F.min("key").alias("key")).select("key"))
    kept = docs.select(key.alias("key"), F.struct("*").alias("row")).join(firsts, "key", "left_semi")
    return kept.dropDuplicates(["key"]).select("row.*")


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS, node_rows: int = NODE_ROWS) -> DataFrame:
    """Links that join all distinct fingerprints at most ``max_bits`` apart, directly or over others.

    Each node of the index returns the links of a spanning forest, so a node of ``n`` members
    gives fewer than ``n`` links however many pairs lie close.  Returns columns a and b.
    """
    node_rows = max(node_rows, 1 << max_bits)  # below this, too few bits could be left to split
    masks = _split_bits((1 << 64) - 1, max_bits + 1)
    nodes = distinct.select("fingerprint", F.explode(F.array(*map(_long, masks))).alias("mask"))
    links = None
    while True:
        nodes = nodes.withColumn("pattern", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sizes = nodes.groupBy("mask", "pattern").count()
        heavy = sizes.filter(F.col("count") > node_rows).select("mask", "pattern").checkpoint()
        full = heavy.isEmpty()
        found = _search(nodes if full else nodes.join(heavy, ["mask", "pattern"], "left_anti"), max_bits)
        links = found if links is None else links.unionByName(found)
        if full:
            return links
        # a heavy node's members agree under its mask, so their differences lie in the remaining bits, which are split anew
        masks = {m["mask"]: _split_bits(~m["mask"] & ((1 << 64) - 1), max_bits + 1) for m in heavy.select("mask").distinct().collect()}
        finer = F.create_map(*(x for m, parts in masks.items() for x in (F.lit(m), F.array(*(_long((m & ((1 << 64) - 1)) | p) for p in parts)))))
        nodes = nodes.join(heavy, ["mask", "pattern"], "left_semi").select("fingerprint", F.explode(finer[F.col("mask")]).alias("mask")).checkpoint()


def _split_bits(bits: int, parts: int) -> list[int]:
    """Deal the set bits of a mask out to ``parts`` masks of contiguous runs."""
    places = [i for i in range(64) if bits >> i & 1]
    return [sum(1 << i for i in places[k * len(places) // parts:(k + 1) * len(places) // parts]) for k in range(parts)]


def _long(mask: int):
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


def _search(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Search every node's members for near ones; a task holds one node's members at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[np.ndarray] = [np.empty((3, 0), np.int64)]
        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy() for c in ("mask", "pattern", "fingerprint")])
            if not rows.shape[1]:
                continue
            last = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0))
            starts_new = rest[-1].shape[1] and (rest[-1][:2, -1] != rows[:2, 0]).any()
            cut = last[-1] + 1 if len(last) else 0
            if cut or starts_new:
                yield _links(np.concatenate([*rest, rows[:, :cut]], axis=1), max_bits)
                rest = []
            rest.append(rows[:, cut:])
        yield _links(np.concatenate(rest, axis=1), max_bits)

    return (nodes.repartition("mask", "pattern").sortWithinPartitions("mask", "pattern")
            .select("mask", "pattern", "fingerprint").mapInArrow(run, "a long, b long"))


def _links(rows: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """A spanning forest of the near members of each node; rows hold mask, pattern and fingerprint."""
    new = np.ones(rows.shape[1], bool)
    new[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
    node, codes = np.cumsum(new), rows[2].view(np.uint64)
    shared = np.bincount(node)[node] > 1 if len(node) else new
    node, codes = node[shared], codes[shared]
    order = np.lexsort((gray_rank(codes), node))
    node, codes = node[order], codes[order]
    root = np.arange(len(codes))
    for a, b in _near_pairs(codes, node, max_bits):
        root = _join(root, a, b)
    member = np.flatnonzero(root != np.arange(len(root)))
    return pa.RecordBatch.from_arrays([pa.array(codes[x].view(np.int64)) for x in (member, root[member])], ["a", "b"])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _near_pairs(codes: np.ndarray, node: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in one node at most ``max_bits`` apart; input sorted by node and Gray rank.

    Each level folds up to FAN_OUT neighbours into the bits they all share.  The search starts
    from every node's single top entry and opens a pair of entries only while the differences
    of the bits that both sides share stay within ``max_bits``.
    """
    levels = [(codes, np.full(len(codes), ~np.uint64(0)), np.arange(len(codes) + 1), node)]
    while len(levels[-1][3]) > len(np.unique(levels[-1][3])):
        pattern, mask, _, owner = levels[-1]
        first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        place = np.arange(len(owner)) - np.repeat(first, np.diff(np.r_[first, len(owner)]))
        starts = np.flatnonzero(place % FAN_OUT == 0)
        lead = np.repeat(pattern[starts], np.diff(np.r_[starts, len(owner)]))
        shared = np.bitwise_and.reduceat(mask & ~(pattern ^ lead), starts)
        levels.append((pattern[starts], shared, np.r_[starts, len(owner)], owner[starts]))
    top = np.arange(len(levels[-1][3]))
    work = [(len(levels) - 1, top, top)] if len(codes) else []
    while work:
        level, a, b = work.pop()
        if level == 0:
            yield a[a != b], b[a != b]
            continue
        if len(a) > PAIRS_AT_ONCE // FAN_OUT**2:  # the rest waits, so that few pairs are open at a time
            work.append((level, a[PAIRS_AT_ONCE // FAN_OUT**2:], b[PAIRS_AT_ONCE // FAN_OUT**2:]))
            a, b = a[:PAIRS_AT_ONCE // FAN_OUT**2], b[:PAIRS_AT_ONCE // FAN_OUT**2]
        starts, (pattern, mask, _, _) = levels[level][2], levels[level - 1]
        wide, high = starts[a + 1] - starts[a], starts[b + 1] - starts[b]
        pair = np.repeat(np.arange(len(a)), wide * high)
        place = np.arange(len(pair)) - np.repeat(np.cumsum(wide * high) - wide * high, wide * high)
        left, right = starts[a][pair] + place // high[pair], starts[b][pair] + place % high[pair]
        near = np.bitwise_count((pattern[left] ^ pattern[right]) & mask[left] & mask[right]) <= max_bits
        near &= left <= right
        work.append((level - 1, left[near], right[near]))


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the trees of each pair; every entry of ``root`` names the least position of its tree."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (root[root] != root).any():
            root = root[root]
