"""Pack tokenised documents into training sequences of one length with hardly any padding.

Every task packs the documents of its own partition, so nothing is shuffled.  Stretches of a
long document that fill a sequence stand alone; the rest is cut into parts and dealt out by
Karmarkar-Karp multiway differencing: the two partial partitions with the largest imbalance
are merged, the fullest window of one with the emptiest of the other, until one partition
with nearly equal windows is left.  Should a window exceed the length, one more is opened.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from footfall.llm.tokens import encoder, tokenizer_path

WINDOW = 2048
END_ID = 1
GROUP_WINDOWS = 64
SPARE_TOKENS = 6
#: Longest part of a document that doesn't fill a window, as a share of the window.
PARTS_A_WINDOW = 4
#: Sizes of the small parts that even out the windows; each size serves four windows.
CHANGE = (1, 2, 4, 8, 16, 32, 64, 96)
BATCH_TOKENS = 1 << 20


class Piece(NamedTuple):
    """Consecutive ids of one document; ``document`` holds its doc_id and number of ids."""

    document: tuple[object, int]
    start: int
    ids: np.ndarray


def pack(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Cut all documents into pieces and give each piece its place in a sequence.

    ``docs`` has doc_id and text; further columns are ignored.  A document's ids are its
    text's, then ``end_id``; a null or empty text has that id alone.  Repeated rows and rows
    with a null doc_id are packed like others.  A sequence holds at most ``window`` ids.  All
    are nearly full but for the last few of each partition, whose lengths are powers of two,
    so that batches of such lengths need no padding.

    Returns per piece doc_id, start (the document's ids before it), length, tokens (its ids,
    unsigned 32-bit little-endian), doc_tokens, sequence_id and offset (its place there).
    """
    path = tokenizer or tokenizer_path()
    names = ["start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]
    fields = [StructField(n, BinaryType() if n == "tokens" else LongType()) for n in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        encode, packer = encoder(path).encode, Packer(window)
        rows: list[tuple] = []
        size = 0

        def place(sequences: Iterator[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence, rows, size
            for pieces in sequences:
                offset = 0
                for p in pieces:
                    doc_id, total = p.document
                    rows.append((doc_id, p.start, len(p.ids), p.ids.tobytes(), total, sequence, offset))
                    offset += len(p.ids)
                sequence, size = sequence + 1, size + offset
                if size >= BATCH_TOKENS:
                    yield batch_of(rows)
                    rows, size = [], 0

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [[]] * 7
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [id_type, *arrow])], ["doc_id", *names])

        arrow = [pa.binary() if n == "tokens" else pa.int64() for n in names]
        id_type = pa.null()
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                yield from place(packer.add(Piece((doc_id, len(ids)), 0, ids)))
        yield from place(packer.finish())
        if rows:
            yield batch_of(rows)

    return docs.select("doc_id", "text").mapInArrow(run, StructType([docs.schema["doc_id"], *fields]))


class Packer:
    """Collects pieces until they fill a group of windows, then gives out the group's sequences."""

    def __init__(self, window: int = WINDOW, group: int = GROUP_WINDOWS):
        self.window, self.group = window, group
        self.room = max(1, window - SPARE_TOKENS)
        self.waiting: list[Piece] = []
        self.total = 0

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Take a whole document; give out every sequence that is then complete."""
        whole = len(piece.ids) // self.window * self.window
        for at in range(0, whole, self.window):
            yield [Piece(piece.document, piece.start + at, piece.ids[at:at + self.window])]
        piece = _cut(piece, whole)[1]
        need = self.group * self.room - self.total
        if len(piece.ids) >= need:
            last, piece = _cut(piece, need)
            group, self.waiting, self.total = [*self.waiting, last], [], 0
            yield from self._deal(group, self.group)
        if len(piece.ids):
            self.waiting.append(piece)
            self.total += len(piece.ids)

    def finish(self) -> Iterator[list[Piece]]:
        """Give out the rest: full windows, then sequences whose lengths are powers of two."""
        windows = self.total // self.room
        group, rest = _take(self.waiting, windows * self.room)
        if windows:
            yield from self._deal(group, windows)
        left = sum(len(p.ids) for p in rest)
        while left:
            sequence, rest = _take(rest, 1 << (left.bit_length() - 1))
            yield sequence
            left -= 1 << (left.bit_length() - 1)
        self.waiting, self.total = [], 0

    def _deal(self, pieces: list[Piece], windows: int) -> Iterator[list[Piece]]:
        longest = max(1, self.window // PARTS_A_WINDOW)
        change = [c for c in CHANGE if c <= longest] * (windows // 4)
        parts, small = _take(pieces, max(0, sum(len(p.ids) for p in pieces) - sum(change)))
        parts = [q for p in parts for q in _even_parts(p, longest)]
        for size in change:
            taken, small = _take(small, size)
            parts += taken
        sizes = [len(p.ids) for p in parts]
        dealt = differencing(sizes, windows)
        while max(sum(sizes[i] for i in w) for w in dealt) > self.window:
            windows += 1
            dealt = differencing(sizes, windows)
        yield from ([parts[i] for i in w] for w in dealt if w)


def differencing(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal items out to windows with nearly equal sums; returns the items' positions per window."""
    partial, merges = [], []
    for i, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[-1] = size
        partial.append((-size, i, sums))
    heapq.heapify(partial)
    while len(partial) > 1:
        _, a, sums = heapq.heappop(partial)
        _, b, others = heapq.heappop(partial)
        met = sums + others[::-1]  # sums ascend, so the fullest window of one meets the emptiest of the other
        order = np.argsort(met, kind="stable")
        met = met[order] - met[order[0]]
        heapq.heappush(partial, (-int(met[-1]), len(sizes) + len(merges), met))
        merges.append((a, b, order))
    # from the last merge back, every partial partition learns which window each of its sums ended in
    ends = {len(sizes) + len(merges) - 1: np.arange(windows)} if sizes else {}
    for made in range(len(merges) - 1, -1, -1):
        a, b, order = merges[made]
        ends[a] = np.empty(windows, np.int64)
        ends[a][order] = ends.pop(len(sizes) + made)
        ends[b] = ends[a][::-1]
    dealt: list[list[int]] = [[] for _ in range(windows)]
    for i in range(len(sizes)):
        dealt[ends[i][-1]].append(i)
    return dealt


def _cut(piece: Piece, at: int) -> tuple[Piece, Piece]:
    return Piece(piece.document, piece.start, piece.ids[:at]), Piece(piece.document, piece.start + at, piece.ids[at:])


def _take(pieces: list[Piece], tokens: int) -> tuple[list[Piece], list[Piece]]:
    """Split a list of pieces after so many tokens."""
    taken = []
    for i, piece in enumerate(pieces):
        if len(piece.ids) > tokens:
            head, tail = _cut(piece, tokens)
            return [*taken, head] if tokens else taken, [tail, *pieces[i + 1:]]
        taken.append(piece)
        tokens -= len(piece.ids)
    return taken, []


def _even_parts(piece: Piece, longest: int) -> Iterator[Piece]:
    count = -(-len(piece.ids) // longest)
    ends = [len(piece.ids) * k // count for k in range(count + 1)]
    return (Piece(piece.document, piece.start + a, piece.ids[a:b]) for a, b in zip(ends, ends[1:]))
