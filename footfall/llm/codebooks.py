"""Vectors compressed to one codebook entry per part, by exact k-means over metric trees.

Every part position has a codebook of its own.  Vectors are dealt out to blocks, and each block
keeps, for every part position, a tree of balls that is built once from the middle out: spread-out
anchors take the points nearest to them, close anchors are joined into the balls above, and large
anchors are divided again below.  A ball caches the sum and count of its points.  To assign points,
the list of candidate entries is handed down from ball to ball and shrinks on the way; once one
entry is left it owns the whole ball, and the cached sums stand for its points.

All components are integers and all sums exact, so results don't depend on blocks or their order.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, ShortType, StructField, StructType

from footfall.session import stored

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
BLOCK_ROWS, LEAF_POINTS = 16384, 16
#: Scaled components beyond this are set to it; the error of any larger one fits no long integer.
WIDEST = 1 << 31
#: Differences of smaller components can be squared and summed as 64-bit integers.
NARROW = 1 << 27
LONGEST = (1 << 63) - 1


def whole_numbers(embedding: str = "embedding") -> Column:
    """The components scaled and rounded down; null for a null vector or one with a null or non-finite component."""
    x = F.col(embedding).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    bounded = lambda v: F.greatest(F.least(F.floor(F.greatest(F.least(v * SCALE, F.lit(float(WIDEST))), F.lit(float(-WIDEST)))), F.lit(WIDEST)), F.lit(-WIDEST))
    return F.when(finite, F.transform(x, bounded))


# A ball's points lie from start to end in the tree's order; left and right are its two halves, or -1.
def _ball_type(width: int) -> np.dtype:
    return np.dtype([("start", "<i4"), ("end", "<i4"), ("left", "<i4"), ("right", "<i4"), ("radius", "<f8"), ("centre", "<f8", width), ("sum", "<i8", width)])


def _anchors(points: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``wanted`` anchors, each the point farthest from its own, and the anchor nearest to every point.

    A new anchor only looks at points that are farther from their own than half the way to it.
    """
    pivots = [0]
    owner, away = np.zeros(len(points), np.int64), _distances(points, points[0])
    while len(pivots) < wanted:
        new = int(away.argmax())
        if away[new] == 0:
            break
        gap = _distances(points[pivots], points[new])
        near = np.flatnonzero(away > gap[owner] / 2)
        other = _distances(points[near], points[new])
        taken = other < away[near]
        owner[near[taken]], away[near[taken]] = len(pivots), other[taken]
        pivots.append(new)
    return owner, np.array(pivots)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a - b) ** 2).sum(axis=-1))


def build_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Balls over integer points, root first, and the order that puts each ball's points side by side."""
    places, orders, balls = points.astype(np.float64), [], []

    def add(start: int, end: int, left: int = -1, right: int = -1) -> int:
        balls.append((start, end, left, right))
        return len(balls) - 1

    def grow(members: np.ndarray, start: int) -> int:
        """Add all balls over some points, which take the places from ``start`` on, and return the top one."""
        if len(members) > LEAF_POINTS:
            owner, pivots = _anchors(places[members], max(2, math.isqrt(len(members))))
            if len(pivots) > 1:
                return join(members, owner, places[members][pivots], start)
        orders.append(members)
        return add(start, start + len(members))

    def join(members: np.ndarray, owner: np.ndarray, pivots: np.ndarray, start: int) -> int:
        """Join the closest anchors again and again, then lay their points out in the resulting order."""
        count = len(pivots)
        weight, centre = np.bincount(owner, minlength=count).astype(float), pivots.copy()
        apart = np.sqrt(((pivots[:, None] - pivots) ** 2).sum(axis=-1))
        np.fill_diagonal(apart, np.inf)
        halves: list = list(range(count))
        for _ in range(count - 1):
            a, b = divmod(int(apart.argmin()), count)
            centre[a] = (weight[a] * centre[a] + weight[b] * centre[b]) / (weight[a] + weight[b])
            weight[a] += weight[b]
            halves[a] = (halves[a], halves[b])
            apart[b], apart[:, b] = np.inf, np.inf
            gaps = np.where(np.isinf(apart[a]), np.inf, _distances(centre, centre[a]))
            apart[a], apart[:, a] = gaps, gaps
            top = a
        own = np.split(members[np.argsort(owner, kind="stable")], np.cumsum(np.bincount(owner, minlength=count))[:-1])

        def lay(half, at: int) -> int:
            if isinstance(half, int):
                return grow(own[half], at)
            left = lay(half[0], at)
            right = lay(half[1], balls[left][1])
            return add(at, balls[right][1], left, right)

        return lay(halves[top], start)

    grow(np.arange(len(points)), 0)
    order = np.concatenate(orders)
    tree = np.zeros(len(balls), _ball_type(points.shape[1]))
    for name, column in zip(("start", "end", "left", "right"), np.array(balls).T):
        tree[name] = column
    total = np.concatenate([np.zeros((1, points.shape[1]), np.int64), points[order].cumsum(axis=0)])
    tree["sum"] = total[tree["end"]] - total[tree["start"]]
    tree["centre"] = tree["sum"] / (tree["end"] - tree["start"])[:, None]
    for ball in tree:
        ball["radius"] = _distances(places[order[ball["start"]:ball["end"]]], ball["centre"]).max()
    last = len(tree) - 1  # the root was added last and comes first
    for half in ("left", "right"):
        tree[half] = np.where(tree[half] < 0, -1, last - tree[half])
    return tree[::-1], order


def assign(tree: np.ndarray, points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owned balls with their entries, and the nearest entry of each point outside them.

    ``points`` are in the tree's order.  Returns rows (start, end, entry, ball) of owned balls, the
    other points' places, and their entries.  Of equally near entries the first one counts.
    """
    centres = entries.astype(np.float64)
    between = np.sqrt(((centres[:, None] - centres) ** 2).sum(axis=-1))
    ball = np.array([0])
    able = np.zeros((1, len(entries)), bool)
    able[0, np.unique(entries.astype(np.int64), axis=0, return_index=True)[1]] = True  # a repeat of an entry never comes first
    owned, places, nearest = [], [], []
    while len(ball):
        here = tree[ball]
        square = ((here["centre"][:, None] - centres) ** 2).sum(axis=-1)
        best = np.where(able, square, np.inf).argmin(axis=1)
        own = square[np.arange(len(ball)), best][:, None]
        # how much nearer the best entry is at the ball's least favourable point; the margin covers rounding
        able &= square - own - 2 * here["radius"][:, None] * between[best] <= 1e-9 * (square + own + here["radius"][:, None] ** 2) + 1e-6
        single, leaf = able.sum(axis=1) == 1, here["left"] < 0
        owned.append(np.column_stack([here["start"], here["end"], best, ball])[single])
        for i in np.flatnonzero(leaf & ~single):
            a, b, left = here["start"][i], here["end"][i], np.flatnonzero(able[i])
            places.append(np.arange(a, b))
            nearest.append(left[_squares(points[a:b, None], entries[left]).argmin(axis=1)])
        down = ~leaf & ~single
        ball = np.concatenate([here["left"][down], here["right"][down]])
        able = np.concatenate([able[down], able[down]])
    return np.concatenate(owned), np.concatenate([np.empty(0, np.int64), *places]), np.concatenate([np.empty(0, np.int64), *nearest])


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances along the last axis."""
    if max(np.abs(a).max(initial=0), np.abs(b).max(initial=0)) >= NARROW:
        a, b = a.astype(object), b.astype(object)
    return ((a - b) ** 2).sum(axis=-1)


def plant(vectors: DataFrame, parts: int, width: int) -> DataFrame:
    """One row per block of vectors: the rows without their components, and a tree for every part position."""
    kept = vectors.drop("_whole")
    names = kept.columns

    def block(rows: pa.Table) -> pa.RecordBatch:
        numbers = rows.column("_whole").combine_chunks()
        lengths = np.diff(numbers.offsets.to_numpy())
        whole = np.zeros((len(rows), parts * width), np.int64)
        whole[np.arange(parts * width) < lengths[:, None]] = numbers.flatten().to_numpy()
        trees = []
        for part in np.split(whole, parts, axis=1):
            tree, order = build_tree(part)
            trees.append({"balls": tree.tobytes(), "places": order.astype("<i4").tobytes(), "points": part[order].tobytes()})
        own = pa.StructArray.from_arrays([c.combine_chunks() for c in rows.drop_columns("_whole").columns], names=names)
        return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(rows)], own), pa.array([trees])], ["rows", "trees"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for batch in batches:
            waiting.append(batch)
            while sum(map(len, waiting)) >= BLOCK_ROWS:
                rows = pa.Table.from_batches(waiting)
                yield block(rows.slice(0, BLOCK_ROWS))
                waiting = rows.slice(BLOCK_ROWS).to_batches()
        if sum(map(len, waiting)):
            yield block(pa.Table.from_batches(waiting))

    schema = StructType([StructField("rows", ArrayType(kept.schema)), StructField("trees", ArrayType(StructType.fromDDL("balls binary, places binary, points binary")))])
    return vectors.mapInArrow(run, schema)


def _trees(batch: pa.RecordBatch, width: int) -> Iterator[list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """For each block its trees: balls, places of the points in the block, and the points."""
    for trees in batch.column("trees"):
        yield [(np.frombuffer(t["balls"], _ball_type(width)), np.frombuffer(t["places"], "<i4"), np.frombuffer(t["points"], np.int64).reshape(-1, width))
               for t in trees.as_py()]


def move_entries(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks of which every entry is the rounded-down mean of the points nearest to it; unused ones stay."""
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for trees in _trees(batch, width):
                for part, (tree, _, points) in enumerate(trees):
                    owned, places, nearest = assign(tree, points, codebooks[part])
                    np.add.at(sums[part], owned[:, 2], tree["sum"][owned[:, 3]])
                    np.add.at(counts[part], owned[:, 2], owned[:, 1] - owned[:, 0])
                    np.add.at(sums[part], nearest, points[places])
                    np.add.at(counts[part], nearest, 1)
        at = np.argwhere(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at[:, 0]), pa.array(at[:, 1]), pa.array(counts[counts > 0]), pa.array(list(sums[counts > 0]), pa.list_(pa.int64()))],
                                         ["part", "entry", "n", "sums"])

    # as many rows as entries come to the driver
    total = [F.sum(F.col("sums")[i].cast("decimal(20,0)")) for i in range(width)]
    moved = codebooks.copy()
    for part, entry, n, *sums in (blocks.select("trees").mapInArrow(run, "part long, entry long, n long, sums array<long>")
                                  .groupBy("part", "entry").agg(F.sum("n"), *total).collect()):
        moved[part, entry] = [int(s) // n for s in sums]
    return moved


def encode(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The vectors' other columns with ``code``, the nearest entry of every part, and ``error``, the summed squared distances."""
    parts, _, width = codebooks.shape
    own = blocks.schema["rows"].dataType.elementType
    names = [*own.names, "code", "error"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, trees in enumerate(_trees(batch, width)):
                rows = pa.RecordBatch.from_struct_array(batch.column("rows")[number].values)
                code, error = np.empty((len(rows), parts), np.int16), np.zeros(len(rows), np.int64)
                for part, (tree, order, points) in enumerate(trees):
                    owned, places, nearest = assign(tree, points, codebooks[part])
                    entry = np.empty(len(points), np.int64)
                    entry[places] = nearest
                    for a, b, e, _ in owned:
                        entry[a:b] = e
                    code[order, part] = entry
                    error = error + _in_order(_squares(points, codebooks[part][entry]), order)
                codes = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * parts, pa.array(code.ravel()))
                yield pa.RecordBatch.from_arrays([*rows.columns, codes, pa.array([min(int(e), LONGEST) for e in error], pa.int64())], names)

    return blocks.mapInArrow(run, StructType([*own, StructField("code", ArrayType(ShortType())), StructField("error", LongType())]))


def _in_order(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Values of points in a tree's order, back in the block's own order."""
    out = np.empty_like(values)
    out[order] = values
    return out


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Vectors as codes, and the codebooks (part, entry, component) that they refer to.

    ``vectors`` has vec_id and embedding; all columns but embedding are returned, with ``code`` and
    ``error`` in place of columns of those names.  Vectors that are null or hold a null or
    non-finite component are left out; repeated rows each get a code.  Shorter vectors count as
    filled up with zeros, as does the last part if the length isn't a multiple of ``parts``.
    Codebooks start as the vectors of the ``entries`` smallest ids (of several with one id, the
    least), or of all, if there are fewer; ties go to the first entry.  Components beyond 2**31
    after scaling count as 2**31, and an error beyond a long integer as the largest one.
    """
    others = [F.col(f"`{c}`") for c in vectors.columns if c not in ("embedding", "code", "error", "_whole")]
    kept = vectors.select(*others, whole_numbers().alias("_whole")).filter(F.col("_whole").isNotNull())
    width = max(1, math.ceil((kept.agg(F.max(F.size("_whole"))).first()[0] or 0) / parts))
    blocks = stored(plant(kept, parts, width), "metric-trees")
    ids = [r.vec_id for r in kept.select("vec_id").dropna().distinct().orderBy("vec_id").limit(entries).collect()]
    first = kept.filter(F.col("vec_id").isin(ids)).groupBy("vec_id").agg(F.min("_whole").alias("x")).orderBy("vec_id").collect()
    start = np.array([r.x + [0] * (parts * width - len(r.x)) for r in first], np.int64).reshape(len(first), parts, width)
    codebooks = start.transpose(1, 0, 2).copy()
    for _ in range(rounds if first else 0):
        codebooks = move_entries(blocks, codebooks)
    return encode(blocks, codebooks), codebooks


def with_total(rows: DataFrame, by: str, value: str, into: str) -> DataFrame:
    """Add the sum of ``value`` over all rows equal in ``by``, nulls together; at most the largest long integer."""
    total = F.least(F.sum(F.col(value).cast("decimal(20,0)")), F.lit(LONGEST).cast("decimal(20,0)")).cast("long")
    sums = rows.groupBy(F.col(by).alias("_by")).agg(total.alias(into))
    return rows.join(sums, F.col(by).eqNullSafe(F.col("_by"))).drop("_by")


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and position, as decimals with commas between."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
