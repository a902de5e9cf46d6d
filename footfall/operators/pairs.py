"""Measures over the keys that two entities share, for all pairs of entities, in blocks.

Joined row by row, every shared key of every pair would be shuffled before it meets the rest of
its pair.  Here entities are dealt to groups and every two groups meet in one task, where all
shared keys of a pair come together.  Only finished measures leave it, or just each entity's
nearest others, so what is shuffled is the input, once per group.  A key that most entities have
makes its pairs in all tasks alike.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.ties import comparable_values

#: Shared keys that a task should go through, and rows of a group.
MEETINGS_PER_TASK, ROWS_PER_GROUP = 300_000_000, 1_000_000
#: Shared keys held at a time.
MEETINGS = 1 << 20
#: Entities that a search for the nearest by a bounded measure looks at first.
FIRST_COMPARED = 256
#: About the share of all shared keys that a search for the nearest goes through.
SEARCHED = 0.02


class Group:
    """Rows (entity, key, value) of some entities, sorted by entity, and by key for others to look up."""

    def __init__(self, entity: np.ndarray, key: np.ndarray, value: np.ndarray):
        self.ids, number, self.sizes = np.unique(entity, return_inverse=True, return_counts=True)
        order = np.lexsort((key, number))
        self.number, self.key, self.value = number[order].astype(np.int32), key[order], value[order]
        self.starts = np.r_[0, np.cumsum(self.sizes)]
        by_key = np.argsort(self.key, kind="stable")
        self.holder, self.held_value = self.number[by_key], self.value[by_key]
        self.keys, self.first, self.held = np.unique(self.key[by_key], return_index=True, return_counts=True)


class Shared:
    """Pairs with a shared key: places ``one`` and ``other`` in their groups, number ``k`` of shared keys and profile sizes.

    ``x`` and ``y`` are the values of each shared key, and ``add`` sums such values for every pair.
    """

    def __init__(self, one: Group, other: Group, start: int, stop: int, mine: np.ndarray, theirs: np.ndarray, low: int, high: int):
        width = high - low
        self._groups, self._rows = (one, other), (mine, theirs)
        self.pair, self._cells = (one.number[mine] - start).astype(np.int64) * width + (other.holder[theirs] - low), (stop - start) * width
        found = None
        if self._cells > 8 * len(mine):  # few of the possible pairs share anything
            found, self.pair = np.unique(self.pair, return_inverse=True)
            self._cells = len(found)
        count = np.bincount(self.pair, minlength=self._cells)
        self._kept = np.flatnonzero(count)
        self.k = count[self._kept]
        self.one, self.other = np.divmod(self._kept if found is None else found, width)
        self.one += start
        self.other += low
        self.na, self.nb = one.sizes[self.one], other.sizes[self.other]

    @property
    def forward(self) -> np.ndarray:
        """Whether ``one`` has the smaller id."""
        return self._groups[0].ids[self.one] < self._groups[1].ids[self.other]

    @property
    def x(self) -> np.ndarray:
        return self._groups[0].value[self._rows[0]]

    @property
    def y(self) -> np.ndarray:
        return self._groups[1].held_value[self._rows[1]]

    def add(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.pair, values, self._cells)[self._kept]

    def ranks(self, values: np.ndarray) -> np.ndarray:
        """Rank of every value among those of its pair, ties averaged."""
        distinct, code = np.unique(values, return_inverse=True)
        code += self.pair * len(distinct)
        if self._cells * len(distinct) > 8 * len(code):
            found, code = np.unique(code, return_inverse=True)
            count, pair = np.bincount(code), found // len(distinct)
        else:
            count = np.bincount(code, minlength=self._cells * len(distinct))
            pair = np.repeat(np.arange(self._cells), len(distinct))
        before = np.r_[0, np.cumsum(np.bincount(self.pair, minlength=self._cells))][pair]
        return (np.cumsum(count) - before - (count - 1) / 2)[code]


#: From pairs to the columns to return; a masked array leaves out the pairs that it masks.
Measure = Callable[[Shared], dict[str, np.ndarray]]


def lookup(one: Group, other: Group, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """For every row of ``one``, where the holders of its key start among entities ``low`` to ``high`` of ``other`` and how many there are."""
    at = np.minimum(np.searchsorted(other.keys, one.key), len(other.keys) - 1)
    first, held = other.first, other.held
    if high - low < len(other.ids):  # the holders of a key are sorted
        numbers = np.arange(len(held)) * len(other.ids)
        holders = np.repeat(numbers, held) + other.holder
        first = np.searchsorted(holders, numbers + low)
        held = np.searchsorted(holders, numbers + high) - first
    return first[at], np.where(other.keys[at] == one.key, held[at], 0)


def expand(first: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, place) for each of the ``length`` places from ``first`` of every row."""
    row = np.repeat(np.arange(len(length)), length)
    return row, np.repeat(first - np.cumsum(length) + length, length) + np.arange(len(row))


def meetings(one: Group, other: Group, low: int = 0, high: int | None = None, done: np.ndarray | None = None) -> Iterator[Shared]:
    """All pairs of the groups' entities that share a key, those of a few entities of ``one`` at a time.

    Only entities ``low`` to ``high`` of ``other`` take part, and none of ``one`` that is ``done``.
    """
    high = len(other.ids) if high is None else high
    place, length = lookup(one, other, low, high)
    if done is not None:
        length[done[one.number]] = 0
    ends = np.r_[0, np.cumsum(length)][one.starts]
    start = 0
    while start < len(one.ids):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + MEETINGS, "right")) - 1)
        rows = slice(one.starts[start], one.starts[stop])
        if ends[stop] > ends[start]:
            mine, theirs = expand(place[rows], length[rows])
            mine += rows.start
            if one is other:
                apart = one.number[mine] != other.holder[theirs]
                mine, theirs = mine[apart], theirs[apart]
            if len(mine):
                yield Shared(one, other, start, stop, mine, theirs, low, high)
        start = stop


def _best(group: np.ndarray, score: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` best scores of every group; groups are sorted, and the first of equal scores wins."""
    level, left, out = comparable_values(score), np.arange(len(score)), []
    level[np.isnan(level)] = np.inf
    for _ in range(n):
        if not len(left):
            break
        starts = np.flatnonzero(np.r_[True, group[left][1:] != group[left][:-1]])
        most = np.repeat(np.maximum.reduceat(level[left], starts), np.diff(np.r_[starts, len(left)]))
        able = np.flatnonzero(level[left] == most)
        first = able[np.r_[True, group[left[able]][1:] != group[left[able]][:-1]]]
        out.append(left[first])
        left = np.delete(left, first)
    return np.sort(np.concatenate(out)) if out else left


def in_groups(prefs: DataFrame, entity: str, key: str, found: Callable[[Group, Group], Iterator[list[np.ndarray]]], columns: str,
              both_ways: bool = False, held: int = 1, passed: float = 1.0) -> DataFrame:
    """The ``columns`` that ``found`` makes of every two groups of entities, and of every group with itself.

    With ``both_ways`` two groups also meet the other way round.  Groups are ``held`` times as large,
    and ``passed`` is the share of shared keys that ``found`` goes through.
    """
    rows = prefs.select(F.col(entity).alias("_entity"), F.col(key).alias("_key"), F.col("rating").cast("double").alias("_value")).filter(
        F.col("_entity").isNotNull() & F.col("_key").isNotNull())
    total = rows.groupBy("_key").agg(F.count(F.lit(1)).alias("n")).agg(F.sum("n"), F.sum(F.col("n").cast("double") * F.col("n"))).first()
    size, work = total[0] or 0, (total[1] or 0) * passed / (1 if both_ways else 2)
    tasks = max(work / MEETINGS_PER_TASK, min(prefs.sparkSession.sparkContext.defaultParallelism * 2, work / MEETINGS))
    groups = max(1, math.ceil(size / (held * ROWS_PER_GROUP)), math.ceil(math.sqrt(2 * tasks)))
    own, other = F.col("_group"), F.col("_with")
    high, low = F.greatest(own, other), F.least(own, other)
    dealt = (rows.withColumn("_group", F.pmod(F.xxhash64("_entity"), F.lit(groups)).cast("int"))
             .withColumn("_with", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
             .select((high * (high + 1) / 2 + low).cast("int").alias("_task"), F.when(own == other, 0).when(own < other, 1).otherwise(2).alias("_side"),
                     "_entity", "_key", "_value"))
    names = [c.split()[0] for c in columns.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if len(b)]
        if not parts:
            return
        side, *rows = (np.concatenate([p.column(c).to_numpy(zero_copy_only=False) for p in parts]) for c in ("_side", "_entity", "_key", "_value"))
        del parts
        if not side.any():
            meet = [(Group(*rows),) * 2]
        elif len(np.unique(side)) == 2:
            one, two = (Group(*(c[side == k] for c in rows)) for k in (1, 2))
            meet = [(one, two), (two, one)] if both_ways else [(one, two)]
        else:
            return
        for pair in meet:
            for values in found(*pair):
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], names)

    return dealt.repartitionById(groups * (groups + 1) // 2, "_task").drop("_task").mapInArrow(run, columns)


def compare(prefs: DataFrame, entity: str, key: str, measure: Measure, columns: str, nearest: int | None = None, most: float | None = None) -> DataFrame:
    """(a, b, ...) with the ``columns`` that ``measure`` makes, for every pair a < b with a shared key.

    With ``nearest`` both directions count, and each a comes only with its ``nearest`` best b of
    every group by the first column; equal ones go to the smaller b.  ``most`` is a value that
    no pair exceeds, if there is one: an entity with so many pairs that reach it needs no larger b.
    """
    def found(one: Group, other: Group) -> Iterator[list[np.ndarray]]:
        for shared in meetings(one, other):
            values = list(measure(shared).values())
            kept = ~np.ma.getmaskarray(values[0])
            if one is other:
                kept &= shared.one < shared.other
            kept = np.flatnonzero(kept)
            a, b = one.ids[shared.one[kept]], other.ids[shared.other[kept]]
            yield [np.minimum(a, b), np.maximum(a, b), *(np.ma.getdata(v)[kept] for v in values)]

    def best(one: Group, other: Group) -> Iterator[list[np.ndarray]]:
        reached, low = np.zeros(len(one.ids), np.int64), 0
        while low < len(other.ids):
            high = len(other.ids) if most is None else min(len(other.ids), max(FIRST_COMPARED, 4 * low))
            for shared in meetings(one, other, low, high, reached >= nearest):
                values = list(measure(shared).values())
                kept = np.flatnonzero(~np.ma.getmaskarray(values[0]))
                kept = kept[_best(shared.one[kept], np.ma.getdata(values[0])[kept], nearest)]
                if most is not None:
                    full = comparable_values(np.ma.getdata(values[0])[kept]) >= comparable_values(np.float64(most))
                    reached += np.bincount(shared.one[kept[full]], minlength=len(reached))
                yield [one.ids[shared.one[kept]], other.ids[shared.other[kept]], *(np.ma.getdata(v)[kept] for v in values)]
            low = high

    return in_groups(prefs, entity, key, found if nearest is None else best, f"a long, b long, {columns}", nearest is not None)


class Nearby:
    """Entities of a group by their keys, each entity's rarest key first, to find those that differ from another in few keys.

    ``b`` differs from ``a`` in ``|a| + |b| - 2k`` keys if ``k`` are shared.  Where the first of b's keys
    that a has too is the one after ``r`` others, k is at most ``|b| - r``, so ``|b| - 2k`` is at least
    ``2r - |b|``.  Holders of a key are sorted by this bound, so a search ends once it passes the best found.
    """

    def __init__(self, group: Group, n: int):
        self.group, self.n, self.sizes = group, n, group.sizes
        code = np.searchsorted(group.keys, group.key)
        order = np.lexsort((group.held[code], group.number))
        holder, size = group.number, np.repeat(self.sizes, self.sizes)
        least = 2 * (np.arange(len(holder)) - np.repeat(group.starts[:-1], self.sizes)) - size
        self.code, self.low, self.span = code.astype(np.int32), -int(self.sizes.max()), 2 * int(self.sizes.max()) + 1
        place = code[order] * self.span + (least - self.low)
        order = np.argsort(place, kind="stable")
        self.place, self.holder = place[order], holder[order]
        self.smallest = np.lexsort((np.arange(len(self.sizes)), self.sizes))[:n + 1]

    def search(self, one: Group) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(place in ``one``, place in the group, ``|b| - 2k``) of the ``n`` nearest to every entity of ``one``."""
        keys = self.group.keys
        at = np.minimum(np.searchsorted(keys, one.key), len(keys) - 1)
        known = keys[at] == one.key
        step = max(1, min(1024, 32 * MEETINGS // len(keys)))
        has = np.zeros(step * len(keys), bool)
        for start in range(0, len(one.ids), step):
            stop = min(start + step, len(one.ids))
            rows = np.arange(one.starts[start], one.starts[stop])[known[one.starts[start]:one.starts[stop]]]
            number, code = one.number[rows].astype(np.int64) - start, at[rows]
            has[number * len(keys) + code] = True
            yield from self._nearest(one, start, stop - start, number, code, has)
            has[number * len(keys) + code] = False

    def _nearest(self, one: Group, start: int, count: int, number: np.ndarray, code: np.ndarray, has: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        worst = self.span
        best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        bound = np.full(count, worst)

        def meet(a: np.ndarray, b: np.ndarray) -> None:
            nonlocal best
            size, able = self.sizes[b], one.sizes[start + a]
            kept = size - 2 * np.minimum(size, able) <= bound[a]
            if one is self.group:
                kept &= a + start != b
            pair = np.unique(a[kept] * len(self.sizes) + b[kept])
            a, b = np.divmod(pair, len(self.sizes))
            value = self.sizes[b] - 2 * self._shared(a, b, has)
            kept = value <= bound[a]
            a, b, value = (np.concatenate(both) for both in zip(best, (a[kept], b[kept], value[kept])))
            order = np.lexsort((b, value, a))
            a, b, value = a[order], b[order], value[order]
            new = np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])][:len(a)]
            a, b, value = a[new], b[new], value[new]
            rank = np.arange(len(a)) - np.searchsorted(a, a)
            bound[a[rank == self.n - 1]] = value[rank == self.n - 1]
            best = a[rank < self.n], b[rank < self.n], value[rank < self.n]

        meet(np.repeat(np.arange(count), len(self.smallest)), np.tile(self.smallest, count))
        done, level = np.full(count, self.low - 1), self.low
        first = np.searchsorted(self.place, code * self.span)
        while len(number):
            level = level // 2 if level < -1 else level + 1
            until = np.minimum(bound, level)
            last = np.searchsorted(self.place, code * self.span + (np.minimum(until[number], -self.low) - self.low), "right")
            length = np.maximum(last - first, 0)
            ends = np.cumsum(length)
            cuts = np.searchsorted(ends, np.arange(MEETINGS, ends[-1] + MEETINGS, MEETINGS))
            for low, high in zip([0, *cuts], [*cuts, len(number)]):
                row, met = expand(first[low:high], length[low:high])
                if len(row):
                    meet(number[low:high][row], self.holder[met].astype(np.int64))
            done = until
            left = (bound > done)[number] & (level < -self.low)
            number, code, first = number[left], code[left], np.maximum(first, last)[left]
        yield best[0] + start, best[1], best[2]

    def _shared(self, a: np.ndarray, b: np.ndarray, has: np.ndarray) -> np.ndarray:
        """How many of b's keys a has."""
        ends, out, low = np.cumsum(self.sizes[b]), np.zeros(len(b), np.int64), 0
        while low < len(b):
            high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + MEETINGS, "right")))
            length = self.sizes[b[low:high]]
            row, place = expand(self.group.starts[b[low:high]], length)
            shared = has[np.repeat(a[low:high] * len(self.group.keys), length) + self.code[place]]
            out[low:high] = np.add.reduceat(shared, np.cumsum(length) - length, dtype=np.int64)
            low = high
        return out


def fewest_apart(prefs: DataFrame, entity: str, key: str, n: int) -> DataFrame:
    """(a, b, apart): for every a the ``n`` b of every group with the fewest keys that only one of them has.

    Pairs without a shared key count too; equal ones go to the smaller b.
    """
    def found(one: Group, other: Group) -> Iterator[list[np.ndarray]]:
        for a, b, value in Nearby(other, n).search(one):
            yield [one.ids[a], other.ids[b], value + one.sizes[a]]

    return in_groups(prefs, entity, key, found, "a long, b long, apart long", both_ways=True, held=2, passed=SEARCHED)
